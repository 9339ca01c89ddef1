"""Size limits for tasks and broadcasts. They affect the query plan but never the result."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, fields

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

SETTING_PREFIX = "spark.cartlode."

# Minimum memory footprint of a row once it is indexed in a hash table.
_MIN_ROW_BYTES = 128
# Fixed size of each value, excluding variable-length data such as text or array elements.
_SLOT_BYTES = 8


@dataclass(frozen=True)
class Limits:
    """Resource limits, each configurable on the session as `spark.cartlode.<field>`.

    Attributes:
        broadcast_bytes: Maximum size of a broadcast table. Larger tables are shuffled.
        task_baskets: Approximate number of baskets a task holds in memory at once.
        task_candidates: Maximum number of candidates a task may evaluate locally, per itemset size
            or for an item's neighbours.
        few_items: Maximum number of items handled as a list rather than a DataFrame. A basket
            with more items is treated as long.
    """

    broadcast_bytes: int = 64 << 20
    task_baskets: int = 100_000
    task_candidates: int = 2_000_000
    few_items: int = 1_000

    @classmethod
    def of(cls, spark: SparkSession) -> "Limits":
        return cls(
            *(
                int(spark.conf.get(SETTING_PREFIX + f.name, str(f.default)))
                for f in fields(cls)
            )
        )


@contextmanager
def small_batches(spark: SparkSession, n_bytes: int = 4 << 20) -> Iterator[None]:
    """Temporarily limit Arrow batches to about `n_bytes`. Intended for very wide rows."""
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    previous_value = spark.conf.get(conf_key, None)
    spark.conf.set(conf_key, n_bytes)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(conf_key)
        else:
            spark.conf.set(conf_key, previous_value)


def row_bytes(df: DataFrame) -> Column:
    """Estimate each row's size in memory, using the actual length of strings and nested values."""
    sizes = [
        _size_sql(_quote_identifier(field.name), field.dataType) for field in df.schema
    ]
    return F.expr(f"greatest({_MIN_ROW_BYTES}L, {' + '.join(sizes)})")


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether `df` fits the broadcast limit. This triggers a job, so stage `df` first."""
    [(n_bytes,)] = df.agg(F.zeroifnull(F.sum(row_bytes(df)))).collect()
    return n_bytes <= Limits.of(df.sparkSession).broadcast_bytes


def collect_if_small(df: DataFrame, fraction: float = 1) -> pa.Table | None:
    """Collect `df` if it fits in `fraction` of the broadcast limit, otherwise return None.

    A single job checks the size and collects the rows, stopping once the limit is exceeded. Since
    `limit` counts rows, not bytes, each wide row is preceded by null padding rows in proportion
    to its size.
    """
    max_rows = int(
        Limits.of(df.sparkSession).broadcast_bytes * fraction // _MIN_ROW_BYTES
    )
    n_padding_rows = ((row_bytes(df) - 1) / _MIN_ROW_BYTES).cast("int")
    padded = df.withColumn(
        "_countdown", F.explode(F.sequence(n_padding_rows, F.lit(0)))
    )
    masked_cols = {
        field.name: F.when(
            F.col("_countdown") == 0, F.col(field.name).cast(field.dataType)
        )
        for field in df.schema.toNullable()
    }
    collected = padded.withColumns(masked_cols).limit(max_rows + 1).toArrow()
    if len(collected) > max_rows:
        return None
    return collected.drop_columns("_countdown").filter(
        pc.equal(collected["_countdown"], 0)
    )


def _size_sql(expr: str, data_type: DataType) -> str:
    if isinstance(data_type, (StringType, BinaryType)):
        return f"{_SLOT_BYTES}L + zeroifnull(octet_length({expr}))"
    if isinstance(data_type, StructType):
        return " + ".join(
            _size_sql(f"{expr}.{_quote_identifier(f.name)}", f.dataType)
            for f in data_type
        )
    if isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        return _size_sql(f"map_entries({expr})", ArrayType(entry_type))
    if not isinstance(data_type, ArrayType):
        return f"{_SLOT_BYTES}L"
    if isinstance(data_type.elementType, StringType):
        overhead = f"{_SLOT_BYTES}L * (1 + zeroifnull(array_size({expr})))"
        return f"{overhead} + octet_length(concat_ws('', {expr}))"
    add_element = (
        f"(total, element) -> total + {_size_sql('element', data_type.elementType)}"
    )
    return f"{_SLOT_BYTES}L + zeroifnull(aggregate({expr}, 0L, {add_element}))"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
