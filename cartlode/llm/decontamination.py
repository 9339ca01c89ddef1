"""Detect benchmark contamination in documents with a prefix-filtered join of shingle sets.

Each window of a benchmark item is a set of shingles with offsets. If a document span must contain
k of a window's n shingles, it contains at least one of any n - k + 1 of them. This is the prefix
filtering principle of Chaudhuri et al., "A Primitive Operator for Similarity Joins in Data
Cleaning" (2006). The steps are:

1. Count the benchmark's shingles across all documents and use each window's rarest as its prefix.
2. Join document shingles against those prefixes only.
3. Keep a candidate if the document is long enough and the aligned window is within its bounds.
4. Verify candidates against the aligned words, so hash collisions cannot cause false positives.

Before each of the two shuffles, a bounded-size bitmap filter drops shingles that cannot match. This
is only an optimisation: a benchmark too large to broadcast uses a shuffle join, with the same
result.
"""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlode.kernels.blocks import Batches, lengths_to_offsets, concat_ranges
from cartlode.llm.frames import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    add_document_key,
    map_texts,
    iter_text_blocks,
    unpack_row,
    sanitize_text,
)
from cartlode.llm.words import ALPHANUMERIC_SPLIT_TABLE, Words, hash_word_ngrams
from cartlode.plans.lookup import broadcast_if_small, join_lookup
from cartlode.plans.staging import stage

_SHINGLE_WORDS = 3
_FILTER_BITS_PER_SHINGLE = 1 << 10
_MAX_FILTER_BITS = 1 << 28
_PROBE_SCHEMA = (
    f"{DOC_KEY_SCHEMA}, shingle long, position long, n_words long, around string"
)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    containment: float = 1.0,
) -> DataFrame:
    """Add `n_words`, `hit_words` (sorted 0-based matching word positions) and `item_ids` (sorted).

    `benchmark` has `item_id` and `text`. A word is a run of ASCII letters, digits and non-ASCII
    characters, with A-Z lower-cased. A window is `window_words` consecutive words of an item, or
    the whole item if it is shorter. It matches a document span of equal length if at least the
    fraction `containment` of its three-word shingles appear at the same offsets; 1.0 requires an
    exact match. Every word in a matching span goes into `hit_words`, and the item into `item_ids`.

    Null texts and texts without words match nothing. An item with a null id contributes to
    `hit_words` but not `item_ids`. Duplicate items count once. A row's result depends only on its
    own text, so document ids may be null or duplicated.
    """
    hits = _find_benchmark_hits(documents, benchmark, window_words, containment)
    n_words = map_texts(lambda texts: pa.array(_split_words(texts).counts), "long")
    with_word_counts = add_document_key(documents).select(
        *DOC_KEY, "row", n_words.alias("n_words")
    )
    hit_columns = {
        name: F.coalesce(name, F.array()) for name in ("hit_words", "item_ids")
    }
    joined = with_word_counts.join(hits.hint("merge"), DOC_KEY, "left")
    return unpack_row(joined, {"n_words": F.col("n_words")} | hit_columns)


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    containment: float = 1.0,
) -> DataFrame:
    """Return the rows for which `find_contamination` finds no match."""
    hits = _find_benchmark_hits(documents, benchmark, window_words, containment).select(
        DOC_KEY
    )
    keyed_docs = add_document_key(documents).drop("text")
    return unpack_row(
        keyed_docs.join(broadcast_if_small(hits), DOC_KEY, "left_anti"), {}
    )


def _split_words(texts: pa.Array) -> Words:
    return Words.split(texts, ALPHANUMERIC_SPLIT_TABLE)


def _find_benchmark_hits(
    documents: DataFrame, benchmark: DataFrame, window_words: int, containment: float
) -> DataFrame:
    """Return `hit_words` and `item_ids` for each document with at least one match."""
    if window_words < 1 or not 0 < containment <= 1:
        raise ValueError(
            "window_words must be at least 1, and containment above 0 and at most 1"
        )
    texts = add_document_key(documents).select(*DOC_KEY, "text")
    shingles = stage(_build_window_shingles(benchmark, window_words))
    counts = stage(_count_corpus_shingles(texts, _ShingleFilter.of(shingles)))

    threshold = Fraction(containment).limit_denominator(10_000)
    n_shingles = F.col("width") - F.col("size") + 1
    min_overlap = F.ceil(n_shingles * threshold.numerator / threshold.denominator)
    by_rarity = Window.partitionBy("item_id", "window").orderBy("freq", "offset")
    ranked = shingles.join(counts, "shingle", "left").withColumn(
        "rank", F.rank().over(by_rarity)
    )
    prefixes = stage(
        ranked.filter(F.col("rank") <= n_shingles - min_overlap + 1).drop(
            "freq", "rank"
        )
    )

    probes = _build_probes(texts, _ShingleFilter.of(prefixes), window_words)
    start = F.col("position") - F.col("offset")
    matches = (
        join_lookup(probes, prefixes, ["shingle"], key_counts=counts)
        .filter(F.col("n_words") >= F.col("width"))
        .filter(start.between(0, F.col("n_words") - F.col("width")))
        .filter(_count_aligned_shingles(window_words) >= min_overlap)
    )
    hit_position = F.explode(F.sequence(start, start + F.col("width") - 1)).alias("hit")
    return stage(
        matches.select(*DOC_KEY, "item_id", hit_position)
        .groupBy(DOC_KEY)
        .agg(
            F.sort_array(F.collect_set("hit")).alias("hit_words"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )


def _count_aligned_shingles(window_words: int) -> Column:
    """Count the window's shingles that exactly match the probe's aligned words."""
    window_start = F.least("position", F.lit(window_words)) - F.col("offset")
    aligned = F.slice(
        F.split("around", "\n+"), F.greatest(window_start, F.lit(0)) + 1, F.col("width")
    )
    word_matches = F.zip_with(
        aligned, F.split("window", "\n+"), lambda a, b: a.eqNullSafe(b)
    )

    def update_state(state: Column, is_equal: Column) -> Column:
        run_length = F.when(is_equal, state["run"] + 1).otherwise(0)
        n_matches = state["found"] + (run_length >= F.col("size")).cast("int")
        return F.struct(run_length.alias("run"), n_matches.alias("found"))

    initial_state = F.struct(F.lit(0).alias("run"), F.lit(0).alias("found"))
    return F.aggregate(word_matches, initial_state, update_state)["found"]


def _extract_passages(words: Words, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
    """Return the text of each word range in a block, with words separated by line feeds."""
    data = words.data.tobytes()
    spans = zip(words.starts[starts], words.ends[stops - 1])
    return pa.array([data[start:end] for start, end in spans], pa.string())


def _build_window_shingles(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Explode items into one row per `window` (`width` words) and `shingle` (`size` words)."""

    def explode_windows(batches: Batches) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, 1 << 16):
            words = _split_words(block["text"])
            widths = np.minimum(words.counts, window_words)
            for width in np.unique(widths[widths > 0]):
                size, item_indices = min(width, _SHINGLE_WORDS), np.flatnonzero(
                    widths == width
                )
                n_windows = words.counts[item_indices] - width + 1
                ngrams = hash_word_ngrams(words.hashed(), size)
                word_starts = concat_ranges(
                    lengths_to_offsets(words.counts)[item_indices], n_windows
                )
                ngram_starts = concat_ranges(
                    lengths_to_offsets(ngrams.counts)[item_indices], n_windows
                )
                item_ids = block["item_id"].take(np.repeat(item_indices, n_windows))
                windows = _extract_passages(words, word_starts, word_starts + width)
                for offset in range(width - size + 1):
                    shingles = ngrams.values[ngram_starts + offset].view(np.int64)
                    metadata = [
                        np.full(len(word_starts), n, np.int32)
                        for n in (width, size, offset)
                    ]
                    yield pa.record_batch(
                        [item_ids, windows, shingles, *metadata], names
                    )

    names = ["item_id", "window", "shingle", "width", "size", "offset"]
    items = benchmark.select("item_id", sanitize_text().alias("text"))
    types = [items.dtypes[0][1], "string", "long", "int", "int", "int"]
    return items.mapInArrow(
        explode_windows, ", ".join(map(" ".join, zip(names, types)))
    ).distinct()


class _ShingleFilter(NamedTuple):
    """A bitmap filter over shingle hashes, with the `sizes` of those shingles in words."""

    bits: np.ndarray
    sizes: list[int]

    @staticmethod
    def of(shingles: DataFrame) -> Broadcast:
        """Build and broadcast `(bits, sizes)` for a staged table, capped at `_MAX_FILTER_BITS`."""
        n_shingles, sizes = shingles.agg(F.count("*"), F.collect_set("size")).first()
        target_bits = (n_shingles + 1) * _FILTER_BITS_PER_SHINGLE
        n_bits = min(_MAX_FILTER_BITS, 1 << target_bits.bit_length())
        bit = F.col("shingle").bitwiseAND(n_bits - 1)
        mask = F.bit_or(
            F.call_function("shiftleft", F.lit(1).cast("long"), (bit % 64).cast("int"))
        )
        indices, masks = (
            shingles.groupBy(F.shiftright(bit, 6)).agg(mask).toArrow().columns
        )
        bits = np.zeros(n_bits // 64, np.int64)
        bits[indices.to_numpy()] = masks.to_numpy()
        return shingles.sparkSession.sparkContext.broadcast((bits, sizes))

    def matches(
        self, words: Words
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each size, yield the shingles that pass, their row indices and word positions."""
        word_hashes = words.hashed()
        for size in self.sizes:
            ngrams = hash_word_ngrams(word_hashes, size)
            shingles = ngrams.values.view(np.int64)
            offsets = lengths_to_offsets(ngrams.counts)
            masks = self.bits[shingles >> 6 & len(self.bits) - 1]
            match_indices = np.flatnonzero(masks >> (shingles & 63) & 1)
            row_indices = np.searchsorted(offsets, match_indices, "right") - 1
            yield shingles[match_indices], row_indices, match_indices - offsets[
                row_indices
            ]


def _count_corpus_shingles(texts: DataFrame, shingle_filter: Broadcast) -> DataFrame:
    """Count the corpus frequency (`freq`) of each `shingle` that passes the filter."""

    def count_shingles(batches: Batches) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            for shingles, _, _ in _ShingleFilter(*shingle_filter.value).matches(
                _split_words(block["text"])
            ):
                yield pa.record_batch(
                    list(np.unique_counts(shingles)), ["shingle", "freq"]
                )

    counts = texts.select("text").mapInArrow(count_shingles, "shingle long, freq long")
    return counts.groupBy("shingle").agg(F.sum("freq").alias("freq"))


def _build_probes(
    texts: DataFrame, shingle_filter: Broadcast, context_words: int
) -> DataFrame:
    """Return shingles that pass the filter, with `context_words` words each side of their start."""

    def extract_probes(batches: Batches) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            words = _split_words(block["text"])
            for shingles, row_indices, positions in _ShingleFilter(
                *shingle_filter.value
            ).matches(words):
                doc_starts, n_words = (
                    lengths_to_offsets(words.counts)[row_indices],
                    words.counts[row_indices],
                )
                bounds = (
                    doc_starts + np.clip(positions + delta, 0, n_words)
                    for delta in (-context_words, context_words)
                )
                yield pa.record_batch(
                    {name: block[name].take(row_indices) for name in DOC_KEY}
                    | {"shingle": shingles, "position": positions, "n_words": n_words}
                    | {"around": _extract_passages(words, *bounds)}
                )

    return texts.mapInArrow(extract_probes, _PROBE_SCHEMA)
