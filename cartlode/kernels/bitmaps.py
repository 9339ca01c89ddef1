"""Bitmap operations on a block of baskets: one row per item, one bit per basket.

The baskets that contain an itemset are the bitwise AND of its items' rows, which tests 64 baskets
in one machine instruction. Itemsets use a CSR-style layout: itemset `i` consists of the rows
`members[offsets[i]:offsets[i + 1]]`.
"""

from collections.abc import Iterator

import numpy as np

from cartlode.kernels.blocks import (
    group_indices_by_label,
    lengths_to_offsets,
    enumerate_within_groups,
    concat_ranges,
)

WORD_BITS = 64
# Compute intersections in 256 KiB chunks so that they stay in the CPU cache.
_CHUNK_WORDS = 1 << 15
# Approximate fixed cost of projecting the matrix onto a subset of columns, in AND operations.
_NARROWING_COST = 100_000


def pack_bits(
    rows: np.ndarray, columns: np.ndarray, n_rows: int, n_columns: int
) -> np.ndarray:
    """Build a packed bit matrix with the bits at the given row and column indices set."""
    n_words = -(-n_columns // WORD_BITS)
    if n_rows * n_words < len(rows) // 2:
        cells = np.zeros(n_rows * n_words * WORD_BITS, bool)
        cells[rows * (n_words * WORD_BITS) + columns] = True
        return (
            np.packbits(cells, bitorder="little")
            .view(np.uint64)
            .reshape(n_rows, n_words)
        )
    words = np.zeros(n_rows * n_words, np.uint64)
    masks = np.uint64(1) << (columns & 63).view(np.uint64)
    np.bitwise_or.at(words, rows * n_words + (columns >> 6), masks)
    return words.reshape(n_rows, n_words)


def unpack_bits(bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of the set bits; the inverse of `pack_bits`."""
    words = bits.ravel()
    nonzero_indices = np.flatnonzero(words != 0)
    cells = np.unpackbits(
        words[nonzero_indices].view(np.uint8), bitorder="little"
    ).view(bool)
    cells = np.flatnonzero(cells)
    rows, word_columns = np.divmod(nonzero_indices, bits.shape[-1])
    return rows[cells >> 6], word_columns[cells >> 6] * WORD_BITS + (cells & 63)


def count_set_bits(bits: np.ndarray) -> np.ndarray:
    """Return the number of set bits (popcount) in each row."""
    return np.bitwise_count(bits).sum(axis=-1, dtype=np.int64)


def assign_aligned_columns(
    group_ids: np.ndarray, n_groups: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each basket's column and the group word offsets, aligning groups to word boundaries."""
    n_words = np.maximum(1, -(-np.bincount(group_ids, minlength=n_groups) // WORD_BITS))
    word_offsets = lengths_to_offsets(n_words)
    return (
        word_offsets[group_ids] * WORD_BITS + enumerate_within_groups(group_ids),
        word_offsets,
    )


def intersect_bitmaps(
    bits: np.ndarray, members: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield slices of the itemsets with bitmaps of their baskets. Itemsets must be non-empty."""
    chunk_size = max(4, _CHUNK_WORDS // bits.shape[1])
    for start in range(0, len(offsets) - 1, chunk_size):
        bounds = offsets[start : start + chunk_size + 1]
        first, last = bounds[:-1], bounds[1:] - 1
        matches = bits.take(members[first], axis=0)
        for shift in range(1, (last - first).max() + 1):
            matches &= bits.take(members[np.minimum(first + shift, last)], axis=0)
        yield slice(start, start + len(matches)), matches


def counts(
    bits: np.ndarray, word_offsets: np.ndarray, members: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield itemset indices and their support counts per basket group.

    `word_offsets` delimits the groups, as returned by `assign_aligned_columns`. When many itemsets
    share their rarest item, they are counted only in the baskets containing that item.
    """
    sizes = np.diff(offsets)
    for anchor, set_ids in group_indices_by_label(
        _select_anchor_rows(bits, len(word_offsets), members, offsets)
    ):
        set_ids = set_ids[np.argsort(sizes[set_ids], kind="stable")]
        matrix = bits
        bounds = word_offsets
        rows = members[concat_ranges(offsets[set_ids], sizes[set_ids])]
        if anchor < len(bits):
            unique_rows, rows = np.unique(rows, return_inverse=True)
            matrix, bounds = _select_columns(
                bits[unique_rows], word_offsets, unpack_bits(bits[anchor])[1]
            )
        for chunk, matches in intersect_bitmaps(
            matrix, rows, lengths_to_offsets(sizes[set_ids])
        ):
            yield set_ids[chunk], np.add.reduceat(
                np.bitwise_count(matches), bounds[:-1], 1, np.int32
            )


def _select_anchor_rows(
    bits: np.ndarray, n_word_offsets: int, members: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return each itemset's rarest row if projecting onto it is cheaper, otherwise `len(bits)`."""
    freq = count_set_bits(bits)
    by_freq = np.argsort(-freq)
    rank = np.argsort(by_freq)
    rarest = by_freq[np.maximum.reduceat(rank[members], offsets[:-1])]
    n_ands = np.bincount(rarest, np.diff(offsets), len(bits))
    savings = n_ands * (bits.shape[1] - n_word_offsets - freq / WORD_BITS)
    cost = _NARROWING_COST + np.minimum(rank, n_ands) * freq
    return np.where((savings > cost)[rarest], rarest, len(bits))


def _select_columns(
    bits: np.ndarray, word_offsets: np.ndarray, selected: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Project the matrix onto the `selected` columns and return it with its new word offsets."""
    group_ids = np.searchsorted(word_offsets, selected >> 6, side="right") - 1
    columns, word_offsets = assign_aligned_columns(group_ids, len(word_offsets) - 1)
    byte_indices = np.zeros(word_offsets[-1] * WORD_BITS, np.int64)
    masks = np.zeros(len(byte_indices), np.uint8)
    byte_indices[columns], masks[columns] = selected >> 3, 1 << (selected & 7)
    cells = bits.view(np.uint8).take(byte_indices, axis=1) & masks
    return np.packbits(cells, axis=1, bitorder="little").view(np.uint64), word_offsets
