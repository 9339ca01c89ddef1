"""Set-containment joins between baskets and patterns (itemsets or rules).

"Basket contains pattern" is not an equi-join condition, so Spark has no efficient join for it.
Patterns that fit the broadcast limit are broadcast, which avoids shuffling the baskets. Otherwise
both sides are split into chunks of bounded size and cogrouped into tiles (one basket block and one
pattern shard each), regardless of how large a single group is.
"""

import logging
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartlode.plans.limits import Limits, collect_if_small, row_bytes
from cartlode.plans.lookup import broadcast_if_small
from cartlode.plans.staging import stage

Kernel = Callable[[pa.Table, Iterable[pa.RecordBatch]], Iterator[pa.Table]]

# Most grouped patterns are irrelevant to a given basket, so shuffling pays off at a smaller size.
_GROUPED_FRACTION = 1 / 10

_log = logging.getLogger(__name__)


class PatternJoinResult(NamedTuple):
    """The kernel output, and whether any group's patterns were split across multiple shards."""

    rows: DataFrame
    is_sharded: bool


class BroadcastPatterns:
    """Patterns broadcast in full to every task."""

    def __init__(self, patterns: DataFrame, collected: pa.Table) -> None:
        self._spark = patterns.sparkSession
        self._schema = patterns.schema
        self._n_patterns = collected.num_rows
        indexed = collected.append_column(
            "_pattern", pa.array(np.arange(self._n_patterns))
        )
        self._shared = self._spark.sparkContext.broadcast(indexed.combine_chunks())

    def meet(
        self, baskets: DataFrame, kernel: Kernel, schema: StructType
    ) -> PatternJoinResult:
        """Run `kernel(patterns, batches)` on each partition of `baskets`, without a shuffle."""
        broadcast = self._shared
        run_kernel = _with_output_schema(kernel, schema)
        return PatternJoinResult(
            baskets.mapInArrow(
                lambda batches: run_kernel(broadcast.value, batches), schema
            ),
            False,
        )

    def numbers(self) -> DataFrame:
        """Return all `_pattern` IDs."""
        return self._spark.range(self._n_patterns, numPartitions=1).toDF("_pattern")

    def describe(self, df: DataFrame) -> DataFrame:
        """Replace each row's `_pattern` ID with that pattern's columns."""
        other_fields = [field for field in df.schema if field.name != "_pattern"]
        return self.meet(
            df,
            _lookup_patterns,
            StructType([*self._schema, *other_fields]).toNullable(),
        ).rows


class ShuffledPatterns:
    """Any number of patterns, joined to baskets by a shuffle. Same API as `BroadcastPatterns`."""

    def __init__(self, patterns: DataFrame, within: str | None) -> None:
        rebalanced = patterns.hint("rebalance")
        self._patterns = stage(
            rebalanced.withColumn("_pattern", F.monotonically_increasing_id())
        )
        # Wrap the group key in a struct to make joins on it null-safe.
        self._group = F.struct((F.col(within) if within else F.lit(0)).alias("key"))

    def meet(
        self, baskets: DataFrame, kernel: Kernel, schema: StructType
    ) -> PatternJoinResult:
        run_kernel = _with_output_schema(kernel, schema)
        arrow_schema = to_arrow_schema(schema)

        def process_tile(basket_table: pa.Table, pattern_table: pa.Table) -> pa.Table:
            batches = run_kernel(pattern_table, basket_table.to_batches())
            return pa.Table.from_batches(batches, arrow_schema)

        baskets = baskets.withColumn("_key", self._group)
        patterns = self._patterns.withColumn("_key", self._group)
        splits = _plan_group_splits(baskets, patterns)
        max_shards = splits.agg(F.max("_shards")).first()[0]
        tile_keys = ["_key"]
        if max_shards is not None:
            tile_keys = ["_key", "_block", "_shard"]
            splits = broadcast_if_small(splits)
            baskets = _salt_and_replicate(
                baskets, splits, F.xxhash64("basket_id"), "_block", "_shard"
            )
            patterns = _salt_and_replicate(
                patterns, splits, F.xxhash64("_pattern"), "_shard", "_block"
            )
        # Without fresh aliases, Spark prunes columns that both sides inherit from the same source.
        tiles = baskets.groupBy(tile_keys).cogroup(
            patterns.toDF(*patterns.columns).groupBy(tile_keys)
        )
        return PatternJoinResult(
            tiles.applyInArrow(process_tile, schema), (max_shards or 1) > 1
        )

    def numbers(self) -> DataFrame:
        return self._patterns.select("_pattern")

    def describe(self, df: DataFrame) -> DataFrame:
        return self._patterns.join(df.hint("merge"), "_pattern").drop("_pattern")


def distribute_patterns(
    patterns: DataFrame, within: str | None = None
) -> BroadcastPatterns | ShuffledPatterns:
    """Assign `_pattern` IDs and choose a join strategy that tests each basket-pattern pair once.

    If `within` names a grouping column present on both sides, a basket only needs to be tested
    against the patterns in its own group.
    """
    if within:
        # Grouped patterns often exceed the broadcast limit, so stage them to avoid recomputation.
        patterns = stage(patterns)
    collected = collect_if_small(patterns, _GROUPED_FRACTION if within else 1)
    if collected is None:
        _log.info("too many patterns to broadcast; shuffling the baskets to them")
        return ShuffledPatterns(patterns, within)
    return BroadcastPatterns(patterns, collected)


def _with_output_schema(
    kernel: Kernel, schema: StructType
) -> Callable[..., Iterator[pa.RecordBatch]]:
    arrow_schema = to_arrow_schema(schema)

    def wrapper(
        patterns: pa.Table, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for table in kernel(patterns, batches):
            yield from table.select(arrow_schema.names).cast(arrow_schema).to_batches()

    return wrapper


def _lookup_patterns(
    patterns: pa.Table, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.Table]:
    for batch in batches:
        matched = patterns.drop_columns("_pattern").take(batch["_pattern"])
        yield pa.table(
            [*matched.columns, *batch.columns],
            matched.column_names + batch.column_names,
        )


def _plan_group_splits(baskets: DataFrame, patterns: DataFrame) -> DataFrame:
    """Return the number of basket blocks and pattern shards for groups too large for one task."""
    limits = Limits.of(baskets.sparkSession)
    sizes = baskets.select(
        "_key", F.lit(1).alias("baskets"), F.lit(0).alias("bytes")
    ).union(patterns.select("_key", F.lit(0), row_bytes(patterns)))
    splits = sizes.groupBy("_key").agg(
        F.greatest(F.ceil(F.sum("baskets") / limits.task_baskets), F.lit(1)).alias(
            "_blocks"
        ),
        F.greatest(F.ceil(F.sum("bytes") / limits.broadcast_bytes), F.lit(1)).alias(
            "_shards"
        ),
    )
    return stage(splits.where((F.col("_blocks") > 1) | (F.col("_shards") > 1)))


def _salt_and_replicate(
    df: DataFrame, splits: DataFrame, row_hash: Column, salt_col: str, replica_col: str
) -> DataFrame:
    """Hash each row into one `salt_col` bucket and replicate it to every `replica_col` bucket."""
    n_salts, n_replicas = (
        F.coalesce(f"{name}s", F.lit(1)) for name in (salt_col, replica_col)
    )
    return df.join(splits, "_key", "left").select(
        *df.columns,
        F.pmod(row_hash, n_salts).alias(salt_col),
        F.explode(F.sequence(F.lit(0), n_replicas - 1)).alias(replica_col),
    )
