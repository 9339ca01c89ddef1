"""DataFrame helpers for processing text in blocks and passing input columns through operators."""

from collections.abc import Callable, Iterator
from typing import Any, TypeVar

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlode.kernels.blocks import Batches, lengths_to_offsets, find_run_starts
from cartlode.plans.staging import stage

Built = TypeVar("Built")

# Documents are keyed by id and text hash, so rows with the same id but different text are distinct.
DOC_KEY = ["doc", "variant"]
DOC_KEY_SCHEMA = "doc long, variant long"

# Block functions use tens of bytes of memory per byte of text.
_BLOCK_BYTES = 1 << 20
_MAX_DOC_ID = (1 << 63) - 1
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 4 MB, unless the session already sets a limit.

    Document batches otherwise reach Spark's default of 64 MB. Each is copied several times
    off-heap, and executors do not release that memory.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, 4 << 20)


def sanitize_text() -> Column:
    """Return `text` with nulls converted to empty strings and invalid UTF-8 replaced."""
    return F.make_valid_utf8(F.coalesce("text", F.lit("")))


def add_document_key(documents: DataFrame) -> DataFrame:
    """Return `doc`, `variant` and `text`, with the input columns packed into the struct `row`.

    `doc` is the id, with null mapped to the maximum so it sorts last. `variant` is the text hash.
    """
    return documents.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_DOC_ID)).alias("doc"),
        F.xxhash64(F.coalesce("text", F.lit(""))).alias("variant"),
        sanitize_text().alias("text"),
        F.struct("*").alias("row"),
    )


def deduplicate_by_key(df: DataFrame) -> DataFrame:
    """Keep one row per `DOC_KEY`. Spark also deduplicates before the shuffle, avoiding hot keys."""
    row_number = F.row_number().over(Window.partitionBy(DOC_KEY).orderBy(DOC_KEY))
    return df.withColumn("copy", row_number).filter(F.col("copy") == 1).drop("copy")


def unpack_row(df: DataFrame, new_columns: dict[str, Column]) -> DataFrame:
    """Expand the struct `row` and append `new_columns`, replacing columns of the same name."""
    names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in new_columns
    ]
    columns = {name: F.col("row")[name] for name in names} | new_columns
    return df.select(*(column.alias(name) for name, column in columns.items()))


def map_texts(func: Callable[[pa.Array], pa.Array], return_type: str) -> Column:
    """Apply `func` to `text` in bounded-size blocks, producing one value per row."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from (func(texts[rows]) for rows in slice_by_bytes(texts))

    # Mark the UDF nondeterministic so Spark does not evaluate it twice when a filter also uses it.
    return F.arrow_udf(apply, return_type).asNondeterministic()(sanitize_text())


def iter_text_blocks(
    batches: Batches, block_bytes: int = _BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield a task's rows in blocks containing about `block_bytes` of `text`."""
    for batch in batches:
        yield from (batch[rows] for rows in slice_by_bytes(batch["text"], block_bytes))


def slice_by_bytes(texts: pa.Array, block_bytes: int = _BLOCK_BYTES) -> list[slice]:
    """Return contiguous slices that exceed `block_bytes` by at most the size of their last text."""
    starts = find_run_starts(
        lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1] // block_bytes
    ).tolist()
    return [
        slice(start, stop) for start, stop in zip(starts, [*starts[1:], len(texts)])
    ]


def cache_per_worker(
    spark: SparkSession, factory: Callable[[Any], Built], source: Any
) -> Callable[[], Built]:
    """Return a getter that lazily computes `factory(source)` once per Python worker.

    `source` is broadcast, so it must be plain data of a fixed size, such as a vocabulary file.
    """
    cache = spark.sparkContext.broadcast({"source": source})

    def get_or_create() -> Built:
        if "built" not in cache.value:
            cache.value["built"] = factory(cache.value["source"])
        return cache.value["built"]

    return get_or_create


def stage_and_release(df: DataFrame) -> DataFrame:
    """Like `stage`, but clean up shuffle files immediately, before the next large shuffle."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return stage(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
