"""Utilities for splitting task input into blocks and converting Arrow lists to and from NumPy."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterable[pa.RecordBatch]

BLOCK_BYTES = 8 << 20
SLICE_BYTES = 512 << 10

_WHITESPACE_CHARS = "".join(map(chr, range(0x21)))


class Occurrences(NamedTuple):
    """Distinct (basket, item) pairs sorted by basket: `names[codes[i]]` occurs in `baskets[i]`."""

    names: pa.Array
    codes: np.ndarray
    baskets: np.ndarray


def blocks(batches: Batches, max_rows: int | None = None) -> Iterator[pa.Table]:
    """Coalesce a task's batches into non-empty tables of about `BLOCK_BYTES`."""
    batches = (batch for batch in batches if batch.num_rows)
    for first_batch in batches:
        buffered = [first_batch]
        buffered_bytes = first_batch.nbytes
        while (
            buffered_bytes < BLOCK_BYTES and (batch := next(batches, None)) is not None
        ):
            buffered.append(batch)
            buffered_bytes += batch.nbytes
        table = pa.Table.from_batches(buffered).combine_chunks()
        step = max_rows or table.num_rows
        yield from (
            table.slice(start, step) for start in range(0, table.num_rows, step)
        )


def iter_slices(
    batches: Batches, column: str, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.Table]:
    """Yield non-empty tables whose string or list `column` exceeds `max_bytes` by at most one row.

    Use this for operations that need much more memory than their input. Unlike `blocks`, it also
    splits batches by size, since they grow with basket length. A list element counts as 8 bytes.
    """
    buffered, remaining_bytes = [], max_bytes
    for batch in batches:
        is_list = pa.types.is_nested(batch[column].type)
        lengths = (pc.list_value_length if is_list else pc.binary_length)(batch[column])
        offsets = lengths_to_offsets(lengths.fill_null(0).to_numpy() + 1) * (
            8 if is_list else 1
        )
        start = 0
        while start < batch.num_rows:
            end = min(
                np.searchsorted(offsets, offsets[start] + remaining_bytes),
                batch.num_rows,
            )
            buffered.append(batch.slice(start, end - start))
            start, remaining_bytes = end, remaining_bytes - (
                offsets[end] - offsets[start]
            )
            if remaining_bytes <= 0:
                yield pa.Table.from_batches(buffered).combine_chunks()
                buffered, remaining_bytes = [], max_bytes
    if buffered:
        yield pa.Table.from_batches(buffered).combine_chunks()


def flatten(items: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Explode a column of lists or space-separated strings into items and their row indices.

    Strings are tokenized exactly as in `functions.text.split_tokens`, so duplicates are preserved.
    """
    is_text = not pa.types.is_nested(items.type)
    lists = items.chunk(0) if items.num_chunks == 1 else items.combine_chunks()
    if is_text:
        lists = pc.split_pattern(lists, " ")
    values = lists.flatten()
    row_indices = np.repeat(
        np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy()
    )
    if not is_text:
        return values, row_indices
    values = pc.ascii_trim(values, _WHITESPACE_CHARS)
    is_non_empty = pc.binary_length(values).to_numpy() > 0
    return values.filter(is_non_empty), row_indices[is_non_empty]


def encode_occurrences(items: pa.ChunkedArray) -> Occurrences:
    """Flatten and dictionary-encode the items, deduplicating within each basket."""
    values, row_indices = flatten(items)
    names, codes = encode(values)
    packed_keys = np.sort(row_indices << 32 | codes)
    packed_keys = packed_keys[find_run_starts(packed_keys)]
    return Occurrences(names, packed_keys & 0xFFFFFFFF, packed_keys >> 32)


def to_list_array(values: pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split `values` into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def encode(values: pa.Array | pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode `values`, including nulls, and return the dictionary and indices."""
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    encoded = values.dictionary_encode(null_encoding="encode")
    return encoded.dictionary, encoded.indices.to_numpy().astype(np.int64)


def lookup_indices(
    dictionary: pa.Array, values: pa.Array | pa.ChunkedArray
) -> np.ndarray:
    """Return each value's index in a `dictionary` of distinct values, or -1 if it is missing."""
    return pc.index_in(values, dictionary).fill_null(-1).to_numpy().astype(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.repeat(starts - lengths_to_offsets(lengths)[:-1], lengths) + np.arange(
        lengths.sum()
    )


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values. Values must be non-negative."""
    return np.flatnonzero(np.diff(values, prepend=-1))


def group_indices_by_label(labels: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return a (label, indices) pair for each distinct label. Labels must be non-negative."""
    order = np.argsort(labels, kind="stable")
    starts = find_run_starts(labels[order])
    return zip(labels[order[starts]], np.split(order, starts[1:]))


def enumerate_within_groups(group_ids: np.ndarray) -> np.ndarray:
    """Return each element's zero-based row number within its group."""
    sizes = np.bincount(group_ids)
    positions = np.empty_like(group_ids)
    positions[np.argsort(group_ids, kind="stable")] = concat_ranges(
        np.zeros_like(sizes), sizes
    )
    return positions
