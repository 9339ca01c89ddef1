"""Exact substring deduplication using a partitioned suffix array.

The task follows Lee et al., "Deduplicating Training Data Makes Language Models Better" (2022).
A full suffix array would be many times the size of the corpus, so only the part that can contain
long common prefixes is built, and each block is consumed and discarded by the task that sorts it:

1. Bucket suffixes by an anchor within their leading bytes (see `segments`). Only hashes are
   shuffled to find recurring anchors; a suffix with a unique anchor cannot be a duplicate.
2. Shuffle the remaining suffixes as overlapping segments, evenly range-partitioned by bucket. Sort
   each block with `suffix_sort` and mark all but the earliest of equal neighbours as duplicates.
3. A bucket may span partitions and blocks, so even a passage shared by a third of the corpus causes
   no skew. Re-sort the unresolved windows of such buckets in narrower buckets, then group the few
   remaining windows by their bytes.

Hashes are only used to partition suffixes. Every removal is verified by a byte comparison.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlode.kernels.blocks import to_list_array, lengths_to_offsets
from cartlode.llm.frames import (
    DOC_KEY,
    add_document_key,
    deduplicate_by_key,
    slice_by_bytes,
    stage_and_release,
    unpack_row,
)
from cartlode.llm.segments import (
    ANCHOR_SCHEMA,
    MAX_WINDOW_BYTES,
    REPEATED,
    SEGMENT_SCHEMA,
    UNKNOWN,
    Windows,
    pack_extents,
    unpack_extents,
)
from cartlode.llm.suffix_sort import KEY_BYTES
from cartlode.llm.words import to_byte_buffer, from_byte_buffer

# Number of leads (anchor offsets) per bucket in the second sort pass.
_NARROW_BAND = 8
_REMOVAL_RESULT_TYPE = (
    "struct<removed_spans: array<struct<start: long, end: long>>, kept_bytes: binary>"
)


def remove_repeated_passages(documents: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Add `removed_spans` (maximal byte ranges, `start` to exclusive `end`) and `kept_bytes`.

    A byte of the UTF-8 text is removed if it falls in a substring of `min_bytes` that also starts
    earlier in the input: in a document with a smaller id, or at a lower offset in the same one.
    Substrings may overlap but never cross documents. A removal may split a multi-byte character,
    so `kept_bytes` is binary.

    Nothing is removed from null, empty or short texts. Rows with the same id and text count as one
    document and get the same result. Null ids sort last, and different texts with the same id are
    ordered by hash.
    """
    if not KEY_BYTES <= min_bytes <= MAX_WINDOW_BYTES:
        raise ValueError(f"min_bytes must be from {KEY_BYTES} to {MAX_WINDOW_BYTES}")
    keyed_df = add_document_key(documents)
    spans_df = _find_repeated_spans(
        keyed_df.select(*DOC_KEY, "text"), Windows(min_bytes)
    )
    doc_spans_df = spans_df.groupBy(DOC_KEY).agg(F.collect_set("extent").alias("spans"))
    joined_df = keyed_df.join(
        stage_and_release(doc_spans_df).hint("merge"), DOC_KEY, "left"
    )
    deduped_df = joined_df.select(
        "row",
        F.arrow_udf(_remove_spans, _REMOVAL_RESULT_TYPE)("text", "spans").alias("cut"),
    )
    return unpack_row(
        deduped_df,
        {name: F.col("cut")[name] for name in ("removed_spans", "kept_bytes")},
    )


def _find_repeated_spans(texts_df: DataFrame, windows: Windows) -> DataFrame:
    """Return one `extent` per span. Spans may overlap and cover exactly the duplicate windows."""
    # Sort for determinism: a retried task must form the same blocks to salt the same rows.
    anchors_df = texts_df.sortWithinPartitions(DOC_KEY).mapInArrow(
        windows.anchors, ANCHOR_SCHEMA
    )
    is_recurring = (F.count("*").over(Window.partitionBy("anchor")) > 1) | (
        F.col("state") != UNKNOWN
    )
    recurring_df = stage_and_release(
        anchors_df.withColumn("recurs", is_recurring)
        .filter("recurs")
        .groupBy(*DOC_KEY, (F.col("state") == REPEATED).alias("is_settled"))
        .agg(F.collect_set("extent").alias("extents"))
    )
    confirmed_df = recurring_df.filter("is_settled").select(
        *DOC_KEY, F.explode("extents").alias("extent")
    )

    candidates_df = recurring_df.filter(~F.col("is_settled")).hint("merge")
    duplicate_dfs = []
    segments_df = (
        deduplicate_by_key(texts_df)
        .join(candidates_df, DOC_KEY)
        .mapInArrow(windows.cut, SEGMENT_SCHEMA)
    )
    for band_width in (_NARROW_BAND, 1):
        sorted_df = segments_df.orderBy("bucket", *DOC_KEY, "start")
        sort_blocks = partial(windows.sort, next_band=band_width)
        result_df = stage_and_release(sorted_df.mapInArrow(sort_blocks, SEGMENT_SCHEMA))
        duplicate_dfs.append(result_df.filter(F.isnull("text")))
        segments_df = result_df.filter(F.isnotnull("text"))

    occurrence = F.rank().over(Window.partitionBy("text").orderBy(*DOC_KEY, "start"))
    duplicate_dfs.append(
        segments_df.withColumn("occurrence", occurrence).filter(F.col("occurrence") > 1)
    )
    extent = pack_extents(F.col("start"), F.col("length"))
    return reduce(
        DataFrame.union,
        (df.select(*DOC_KEY, extent) for df in duplicate_dfs),
        confirmed_df,
    )


def _remove_spans(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for texts, spans in batches:
        yield from (
            _remove_spans_from_block(texts[rows], spans[rows])
            for rows in slice_by_bytes(texts)
        )


def _remove_spans_from_block(texts: pa.Array, spans: pa.Array) -> pa.StructArray:
    """Merge each text's overlapping or adjacent spans and remove the bytes they cover."""
    data, offsets = to_byte_buffer(texts)
    row_ids, starts, lengths, _ = unpack_extents(spans)
    # Pack the row index into the high bits so spans from different texts never merge.
    starts = row_ids << 32 | starts
    starts, ends = np.sort(starts), np.sort(starts + lengths)
    is_gap = np.append(starts, np.iinfo(np.int64).max) > np.append(-1, ends)
    starts = starts[is_gap[:-1]]
    ends = ends[is_gap[1:]]
    row_ids = starts >> 32
    starts = starts & 0xFFFFFFFF
    ends = ends & 0xFFFFFFFF

    boundaries = (np.stack([starts, ends]) + offsets[row_ids]).T.ravel()
    run_lengths = np.diff(boundaries, prepend=0, append=len(data))
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    n_removed = np.bincount(row_ids, ends - starts, len(texts)).astype(np.int64)
    merged_spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    removed_spans = to_list_array(
        merged_spans, np.bincount(row_ids, minlength=len(texts))
    )
    kept_bytes = from_byte_buffer(
        data[keep_mask], offsets - lengths_to_offsets(n_removed)
    )
    return pa.StructArray.from_arrays(
        [removed_spans, kept_bytes], ["removed_spans", "kept_bytes"]
    )
