"""Block-level kernels for finding duplicate byte windows in text.

A window's anchor is its minimizer: the substring with the smallest hash. Equal windows therefore
have equal anchors at the same offset from the window start, called the lead. A segment is a run of
consecutive windows sharing one anchor: `length` bytes from `start`, with `lead` taken from its
first window. Where Spark only passes these three values through, they are packed into a single
integer, the extent.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from cartlode.kernels.blocks import Batches, encode, lengths_to_offsets, concat_ranges
from cartlode.llm.frames import DOC_KEY, DOC_KEY_SCHEMA, iter_text_blocks
from cartlode.llm.suffix_sort import sort_suffixes
from cartlode.llm.words import (
    to_byte_buffer,
    from_byte_buffer,
    hash_spans,
    mix_bits,
    read_at_each_offset,
)

# Segment state within one block: undetermined, anchor recurs, or the whole segment is a duplicate.
UNKNOWN, SHARED, REPEATED = range(3)

ANCHOR_SCHEMA = f"{DOC_KEY_SCHEMA}, extent long, anchor long, state long"
SEGMENT_SCHEMA = (
    f"{DOC_KEY_SCHEMA}, start long, length long, lead long, bucket long, text binary"
)

MAX_WINDOW_BYTES = 1 << 12

# A hash and a position are packed into 32 bits, so anchors are chosen in chunks of this many bytes.
_CHUNK_BYTES = 1 << 16
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_EXTENT_FIELD_RADIX = 1 << 16


def pack_extents(start, length, lead=0):
    """Pack start, length and lead into extents. Accepts NumPy arrays or Spark columns."""
    return (start * _EXTENT_FIELD_RADIX + length) * _EXTENT_FIELD_RADIX + lead


def unpack_extents(extents: pa.ListArray) -> tuple[np.ndarray, ...]:
    """Return the parent list index, start, length and lead of each extent in a list array."""
    packed_spans, leads = np.divmod(extents.flatten().to_numpy(), _EXTENT_FIELD_RADIX)
    return (
        extents.value_parent_indices().to_numpy(),
        *np.divmod(packed_spans, _EXTENT_FIELD_RADIX),
        leads,
    )


@dataclass(frozen=True)
class Windows:
    """Duplicate detection over sliding windows of `size` bytes."""

    size: int

    @property
    def anchor_bytes(self) -> int:
        """Anchor length, about `size` / 3: chance matches are rare, yet many windows share one."""
        return 1 << max(2, (self.size // 3).bit_length() - 1)

    @property
    def n_leads(self) -> int:
        return self.size - self.anchor_bytes + 1

    def anchors(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Split texts into segments and yield each one's extent, `anchor` hash and state.

        An anchor that recurs within a block keeps its hash in one row only. The other rows are
        already known to be shared and are salted, so each hash has at most one row per block.
        """
        for block in iter_text_blocks(batches):
            data, offsets = to_byte_buffer(block["text"])
            row_ids, positions, lengths, leads = self._segments(data, offsets)
            starts = positions - offsets[row_ids]
            hashes = hash_spans(
                data, positions + leads, np.full(len(leads), self.anchor_bytes)
            )
            _, anchor_ids = encode(pa.array(hashes))
            sort_keys = _places(block, row_ids, starts)

            shared_idx = np.flatnonzero(np.bincount(anchor_ids)[anchor_ids] > 1)
            _, content_ids = encode(
                _gather_byte_spans(data, positions[shared_idx], lengths[shared_idx])
            )
            states = np.full(len(hashes), UNKNOWN)
            states[shared_idx] = np.where(
                _is_repeat_occurrence(sort_keys[shared_idx], content_ids),
                REPEATED,
                SHARED,
            )
            needs_salt = _is_repeat_occurrence(np.arange(len(anchor_ids)), anchor_ids)
            salts = mix_bits(block["doc"].to_numpy()) + mix_bits(
                block["variant"].to_numpy()
            )
            hashes[needs_salt] = mix_bits(
                salts[row_ids[needs_salt]] + np.flatnonzero(needs_salt).view(np.uint64)
            )
            extents = pack_extents(starts, lengths, leads)
            yield _rows(
                block,
                row_ids,
                extent=extents,
                anchor=hashes.view(np.int64),
                state=states,
            )

    def cut(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Extract the segments listed in each text's `extents`, with their bytes and bucket."""
        for block in iter_text_blocks(batches):
            data, offsets = to_byte_buffer(block["text"])
            row_ids, starts, lengths, leads = unpack_extents(block["extents"])
            segment_cols = self._fill(
                data, offsets[row_ids] + starts, lengths, leads, self.n_leads
            )
            yield _rows(block, row_ids, start=starts, **segment_cols)

    def sort(self, batches: Batches, next_band: int) -> Iterator[pa.RecordBatch]:
        """Suffix-sort segments ordered by bucket and yield duplicate spans with a null `text`.

        A block's first and last buckets may continue in other blocks. Their unresolved windows are
        re-emitted as segments, in narrower buckets of `next_band` leads each.
        """
        for block in iter_text_blocks(batches):
            data, offsets = to_byte_buffer(block["text"])
            n_windows = np.diff(offsets) - self.size + 1
            row_ids = np.repeat(np.arange(len(n_windows)), n_windows)
            window_idx = concat_ranges(np.zeros_like(n_windows), n_windows)
            positions = offsets[row_ids] + window_idx
            starts = block["start"].to_numpy()[row_ids] + window_idx
            leads = block["lead"].to_numpy()[row_ids] - window_idx
            buckets = encode(block["bucket"])[1][row_ids]

            group_ids = buckets * self.n_leads + leads
            order, is_group_start = sort_suffixes(data, positions, group_ids, self.size)
            is_repeated = np.empty(len(order), bool)
            is_repeated[order] = _is_repeat_occurrence(
                _places(block, row_ids, starts)[order], is_group_start.cumsum()
            )

            run_starts, lengths = self._runs(is_repeated, window_idx == 0)
            null_ints = pa.nulls(len(run_starts), pa.int64())
            null_texts = pa.nulls(len(run_starts), pa.binary())
            span_cols = {
                "length": lengths,
                "lead": null_ints,
                "bucket": null_ints,
                "text": null_texts,
            }
            yield _rows(
                block, row_ids[run_starts], start=starts[run_starts], **span_cols
            )

            is_unresolved = ~is_repeated & ((buckets == 0) | (buckets == buckets[-1]))
            run_starts, lengths = self._runs(
                is_unresolved, (window_idx == 0) | ((leads + 1) % next_band == 0)
            )
            segment_cols = self._fill(
                data, positions[run_starts], lengths, leads[run_starts], next_band
            )
            yield _rows(
                block, row_ids[run_starts], start=starts[run_starts], **segment_cols
            )

    def _segments(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the row index, position in `data`, length and lead of each segment in a block."""
        step = _CHUNK_BYTES - self.size + 1
        chunk_starts = range(0, len(data) - self.size + 1, step)
        chunk_anchors = [
            pos + self._choose_anchors(data[pos : pos + _CHUNK_BYTES])
            for pos in chunk_starts
        ]
        anchors = np.concatenate([*chunk_anchors, np.full(self.size, -1, np.int32)])
        stops = np.maximum(offsets[1:] - self.size + 1, offsets[:-1])
        is_boundary = np.append(True, anchors[1:] != anchors[:-1])
        is_boundary[offsets] = is_boundary[stops] = True
        boundaries = np.flatnonzero(is_boundary)
        row_ids = np.searchsorted(offsets, boundaries[:-1], "right") - 1
        in_bounds = boundaries[:-1] < stops[row_ids]
        positions = boundaries[:-1][in_bounds]
        n_windows = np.diff(boundaries)[in_bounds]
        return (
            row_ids[in_bounds],
            positions,
            n_windows + self.size - 1,
            anchors[positions] - positions,
        )

    def _choose_anchors(self, chunk: np.ndarray) -> np.ndarray:
        """Return each window's anchor position: its minimum hash, taking the leftmost on ties."""
        hashes = read_at_each_offset(chunk, "<u4")[:-3] * _HASH_MULTIPLIER
        width = 4
        while width < self.anchor_bytes:
            hashes = (
                (hashes ^ hashes >> 15)[:-width] + hashes[width:]
            ) * _HASH_MULTIPLIER
            width *= 2
        rolling_min = hashes & 0xFFFF0000 | np.arange(len(hashes), dtype=np.uint32)
        width = 1
        while width < self.n_leads:
            step = min(width, self.n_leads - width)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width = width + step
        return (rolling_min & 0xFFFF).view(np.int32)

    def _runs(
        self, mask: np.ndarray, is_boundary: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and byte length of each run of windows selected by `mask`.

        A new run also starts wherever `is_boundary` is true.
        """
        boundaries = np.flatnonzero(is_boundary | np.diff(mask, prepend=False))
        lengths = np.diff(boundaries, append=len(mask)) + self.size - 1
        return boundaries[mask[boundaries]], lengths[mask[boundaries]]

    def _fill(
        self,
        data: np.ndarray,
        positions: np.ndarray,
        lengths: np.ndarray,
        leads: np.ndarray,
        band_width: int,
    ) -> dict[str, np.ndarray | pa.Array]:
        """Build segment columns. The bucket hashes the bytes common to all windows in a band."""
        min_leads = leads // band_width * band_width
        lead_ranges = np.minimum(min_leads + band_width, self.n_leads) - 1 - min_leads
        buckets = hash_spans(
            data, positions + leads - min_leads, self.size - lead_ranges
        ).view(np.int64)
        texts = _gather_byte_spans(data, positions, lengths)
        return {"length": lengths, "lead": leads, "bucket": buckets, "text": texts}


def _gather_byte_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    view = memoryview(data)
    spans = zip(starts.tolist(), (starts + lengths).tolist())
    return from_byte_buffer(
        b"".join([view[start:stop] for start, stop in spans]),
        lengths_to_offsets(lengths),
    )


def _rows(block: pa.RecordBatch, row_ids: np.ndarray, **columns) -> pa.RecordBatch:
    return pa.record_batch(
        {name: block[name].take(row_ids) for name in DOC_KEY} | columns
    )


def _places(
    block: pa.RecordBatch, row_ids: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Return keys that sort byte positions in corpus order. Duplicate rows get equal keys."""
    docs, variants = (
        np.unique(block[name].to_numpy(), return_inverse=True)[1] for name in DOC_KEY
    )
    _, doc_ranks = np.unique(docs * len(docs) + variants, return_inverse=True)
    return doc_ranks[row_ids] << 32 | starts


def _is_repeat_occurrence(sort_keys: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the entries whose sort key exceeds the minimum in their group."""
    min_keys = np.full(group_ids.max(initial=0) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_keys, group_ids, sort_keys)
    return sort_keys > min_keys[group_ids]
