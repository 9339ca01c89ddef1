"""Split batches of texts into words, and compute 64-bit hashes of words and word n-grams."""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cartlode.kernels.blocks import lengths_to_offsets, concat_ranges

# The constants of the SplitMix64 generator: its increment and its two multipliers.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_BYTE_PREFIX_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def build_split_table(separator_pattern: bytes) -> bytes:
    """Build a byte translation table that lower-cases A-Z and maps separators to line feeds."""
    return re.sub(separator_pattern, b"\n", bytes(range(256)).lower())


WHITESPACE_SPLIT_TABLE = build_split_table(rb"[\x20\x09-\x0D]")
ALPHANUMERIC_SPLIT_TABLE = build_split_table(rb"[^0-9a-z\x80-\xFF]")


class Lists(NamedTuple):
    """A ragged array with one list per text: flattened `values` and list lengths in `counts`."""

    values: np.ndarray
    counts: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the list that each value belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def distinct(self) -> "Lists":
        """Return a copy with each list sorted and deduplicated."""
        values = self.values.copy()
        offsets = lengths_to_offsets(self.counts)
        for sublist in np.split(values, offsets[1:-1]):
            sublist.sort()
        is_first = np.ones(len(values) + 1, bool)
        is_first[1:-1] = values[1:] != values[:-1]
        is_first[offsets] = True
        first_indices = np.flatnonzero(is_first[:-1])
        return Lists(
            values[first_indices], np.diff(np.searchsorted(first_indices, offsets))
        )


class Words(NamedTuple):
    """The words of a batch as byte spans `data[starts[i]:ends[i]]`, with per-text word `counts`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, table: bytes) -> "Words":
        """Split `texts` into words using a table from `build_split_table`."""
        raw, offsets = to_byte_buffer(pc.binary_join_element_wise(texts, "\n", ""))
        data = np.frombuffer(raw.tobytes().translate(table), np.uint8)
        boundaries = np.flatnonzero(np.diff(data != ord("\n"), prepend=False))
        starts = boundaries[::2].copy()
        ends = boundaries[1::2]
        return cls(data, starts, ends, np.diff(np.searchsorted(starts, offsets)))

    def hashed(self) -> Lists:
        return Lists(
            hash_spans(self.data, self.starts, self.ends - self.starts), self.counts
        )

    def stems(self, sizes: Sequence[int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each prefix size in characters, yield the longer words' indices and prefix hashes."""
        char_offsets = np.flatnonzero(self.data & 0xC0 != 0x80)
        first_char_indices = np.searchsorted(char_offsets, self.starts)
        for size in sizes:
            prefix_ends = char_offsets.take(first_char_indices + size, mode="clip")
            word_indices = np.flatnonzero(prefix_ends < self.ends)
            yield word_indices, hash_spans(
                self.data,
                self.starts[word_indices],
                (prefix_ends - self.starts)[word_indices],
            )


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' concatenated bytes, and the offsets delimiting them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of `to_byte_buffer`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def read_at_each_offset(data: np.ndarray, dtype: str) -> np.ndarray:
    """Read a `dtype` value at every byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), dtype, padded, strides=1)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixer, so that every output bit depends on all input bits."""
    mixed = values.astype(np.uint64)
    mixed += _GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each non-empty byte span in 8-byte chunks."""
    chunks = read_at_each_offset(data, "<u8")
    hashes = mix_bits(chunks[starts] & _BYTE_PREFIX_MASKS[np.minimum(lengths, 8)])
    hashes += lengths.astype(np.uint64) * _GOLDEN_GAMMA
    long_spans = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_spans] - 1) // 8
    spans = np.repeat(long_spans, n_extra_chunks)
    offsets = 8 * concat_ranges(np.ones_like(n_extra_chunks), n_extra_chunks)
    extra_chunks = (
        chunks[starts[spans] + offsets]
        & _BYTE_PREFIX_MASKS[np.minimum(lengths[spans] - offsets, 8)]
    )
    np.add.at(hashes, spans, mix_bits(extra_chunks + mix_bits(offsets)))
    return mix_bits(hashes)


def hash_word_ngrams(word_hashes: Lists, size: int) -> Lists:
    """Combine word hashes into a hash for each n-gram of `size` words in a text, in order."""
    ngram_hashes = word_hashes.values.copy()
    for offset in range(1, size):
        ngram_hashes *= _GOLDEN_GAMMA
        ngram_hashes[:-offset] += word_hashes.values[offset:]
    counts = np.maximum(word_hashes.counts - size + 1, 0)
    return Lists(
        ngram_hashes[
            concat_ranges(lengths_to_offsets(word_hashes.counts)[:-1], counts)
        ],
        counts,
    )


def build_shingle_sets(texts: pa.Array, size: int) -> Lists:
    """Return each text's distinct hashed shingles of `size` whitespace-separated words.

    A text with at least one word but fewer than `size` is padded to a single shingle.
    """
    word_hashes = Words.split(texts, WHITESPACE_SPLIT_TABLE).hashed()
    pad_counts = np.where(
        word_hashes.counts > 0, np.maximum(size - word_hashes.counts, 0), 0
    )
    padded = np.insert(
        word_hashes.values,
        np.repeat(lengths_to_offsets(word_hashes.counts)[1:], pad_counts),
        0,
    )
    return hash_word_ngrams(
        Lists(padded, word_hashes.counts + pad_counts), size
    ).distinct()
