"""Per-task pattern counting kernels. Spark sums the partial counts across tasks."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from cartlode.kernels.bitmaps import (
    counts,
    assign_aligned_columns,
    count_set_bits,
    pack_bits,
)
from cartlode.kernels.blocks import (
    Batches,
    encode,
    flatten,
    group_indices_by_label,
    encode_occurrences,
    lengths_to_offsets,
)
from cartlode.kernels.patterns import PatternIndex

_ITEMS_PER_CHUNK = 256


def count(table: pa.Table, batches: Batches, within: str | None) -> Iterator[pa.Table]:
    """Yield the `freq` of each `_pattern` that occurs at least once."""
    patterns = PatternIndex(table, within)
    freq = np.zeros(len(table), np.int64)
    for block in patterns.blocks(batches):
        for pattern_indices, block_counts in _count_block(
            patterns, block, np.zeros(len(block), np.int64)
        ):
            freq[pattern_indices] += block_counts[:, 0]
    yield pa.table({"_pattern": table["_pattern"], "freq": freq}).filter(freq > 0)


def count_per(table: pa.Table, batches: Batches, per: str) -> Iterator[pa.Table]:
    """Yield each block's nonzero counts, grouped by `_pattern` and the `per` column."""
    patterns = PatternIndex(table)
    pattern_ids = table["_pattern"].to_numpy()
    for block in patterns.blocks(batches):
        values, slots = encode(block[per])
        entries = []
        # Each distinct value needs at least one bitmap word, so chunk high-cardinality columns.
        for first_slot, basket_indices in group_indices_by_label(
            slots - slots % patterns.max_words
        ):
            for pattern_indices, chunk_counts in _count_block(
                patterns, block.take(basket_indices), slots[basket_indices] - first_slot
            ):
                row, slot = np.nonzero(chunk_counts)
                entries.append(
                    (
                        pattern_ids[pattern_indices[row]],
                        first_slot + slot,
                        chunk_counts[row, slot],
                    )
                )
        if entries:
            matched_ids, slot, freq = map(np.concatenate, zip(*entries))
            yield pa.table(
                {"_pattern": matched_ids, per: values.take(slot), "freq": freq}
            )


def count_any(table: pa.Table, batches: Batches, by: str) -> Iterator[pa.Table]:
    """Yield one pattern per `by` group, with the `freq` of baskets matching any in that group."""
    table = table.sort_by(by)
    patterns = PatternIndex(table)
    group_offsets = lengths_to_offsets(np.bincount(encode(table[by])[1]))
    freq = np.zeros(len(group_offsets) - 1, np.int64)
    for _, bits in patterns.matrices(batches):
        for group_index, bounds in enumerate(pairwise(group_offsets)):
            freq[group_index] += count_set_bits(patterns.matches_any(bits, *bounds))
    yield table.take(group_offsets[:-1]).append_column("freq", pa.array(freq))


def implied_items(table: pa.Table, batches: Batches) -> Iterator[pa.Table]:
    """Yield each pattern's closure within each block as (`_pattern`, `item`, `freq`) rows.

    The closure is the set of items present in every basket that matches the pattern.
    """
    patterns = PatternIndex(table)
    for block in patterns.blocks(batches):
        names, codes, baskets = encode_occurrences(block["items"])
        columns = np.arange(len(block))
        item_counts = np.bincount(codes)
        bits = patterns.matrix(block, patterns.rows_of(names)[codes], baskets, columns)
        items_by_freq = np.argsort(-item_counts)
        min_pattern_freq = 1
        chunk_ids, rows = np.divmod(np.argsort(items_by_freq)[codes], _ITEMS_PER_CHUNK)
        for chunk_id, occurrences in group_indices_by_label(chunk_ids):
            items = items_by_freq[chunk_id * _ITEMS_PER_CHUNK :][:_ITEMS_PER_CHUNK]
            if item_counts[items[0]] < min_pattern_freq:
                break
            absence_bits = ~pack_bits(
                rows[occurrences], baskets[occurrences], len(items), len(block)
            )
            (pattern_indices, item_indices, freq), min_pattern_freq = (
                _find_closure_items(patterns, bits, absence_bits)
            )
            closure = {
                "_pattern": table["_pattern"].take(pattern_indices),
                "item": names.take(items[item_indices]),
            }
            yield pa.table(closure | {"freq": freq})


def _find_closure_items(
    patterns: PatternIndex, bits: np.ndarray, absence_bits: np.ndarray
) -> tuple[np.ndarray, float]:
    """Find the items present in all of each pattern's matching baskets.

    Each row of `absence_bits` marks the baskets missing one item. Return the stacked pattern
    indices, item rows and pattern frequencies, along with the minimum nonzero pattern frequency
    (infinity if no pattern occurs).
    """
    entries = [np.empty((3, 0), np.int64)]
    min_freq = np.inf
    for pattern_indices, matches in patterns.matches(bits, 0, len(patterns.table)):
        # Prefilter on a single word (64 baskets), which prunes nearly all candidate items.
        freq = count_set_bits(matches)
        densest_word = np.bitwise_count(matches).argmax(axis=1)
        sample_bits = matches[np.arange(len(pattern_indices)), densest_word, None]
        match_rows, item_rows = np.nonzero(
            (sample_bits & absence_bits[:, densest_word].T == 0) & (sample_bits != 0)
        )
        entries.append(
            np.stack([pattern_indices[match_rows], item_rows, freq[match_rows]])[
                :, ~(matches[match_rows] & absence_bits[item_rows]).any(axis=1)
            ]
        )
        min_freq = np.where(freq > 0, freq, np.inf).min(initial=min_freq)
    return np.concatenate(entries, axis=1), min_freq


def _count_block(
    patterns: PatternIndex, block: pa.Table, slots: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of pattern indices and per-slot counts, given each basket's slot in `slots`."""
    items, baskets = flatten(block["items"])
    rows = patterns.rows_of(items)
    columns, slot_offsets = assign_aligned_columns(slots, slots.max() + 1)
    bits = patterns.matrix(block, rows, baskets, columns)

    is_wildcard = patterns.table["items"].is_null().to_numpy()
    for pattern_indices, slot_counts in counts(
        bits, slot_offsets, patterns.members, patterns.offsets
    ):
        slot_counts[is_wildcard[pattern_indices]] = 0
        yield pattern_indices, slot_counts
    if not is_wildcard.any():
        return

    # A wildcard takes the count of the most frequent item not listed in any pattern of its group.
    shape = n_groups, n_slots = len(patterns.groups) + 1, len(slot_offsets) - 1
    pattern_groups = patterns.groups_of(patterns.table)
    basket_groups = patterns.groups_of(block)
    if patterns.within:
        listed_keys = patterns.members * n_groups + np.repeat(
            pattern_groups, np.diff(patterns.offsets)
        )
        is_unlisted = ~np.isin(rows * n_groups + basket_groups[baskets], listed_keys)
    else:
        is_unlisted = rows < 0
    cells = (basket_groups * n_slots + slots)[baskets[is_unlisted]]
    max_counts = _max_item_counts(
        items.filter(is_unlisted), cells, n_groups * n_slots
    ).reshape(shape)
    yield np.flatnonzero(is_wildcard), max_counts[pattern_groups[is_wildcard]]


def _max_item_counts(items: pa.Array, cells: np.ndarray, n_cells: int) -> np.ndarray:
    """Return the count of the most frequent item in each cell."""
    item_cell_keys, freq = np.unique(
        encode(items)[1] * n_cells + cells, return_counts=True
    )
    max_counts = np.zeros(n_cells, np.int64)
    np.maximum.at(max_counts, item_cell_keys % n_cells, freq)
    return max_counts
