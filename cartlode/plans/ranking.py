"""Global row numbers and ranks without shuffling all rows into a single partition.

Rows are range-partitioned, numbered within each partition, then offset by the totals of the
preceding partitions. Only one total per partition is collected to the driver.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlode.plans.limits import fits_broadcast
from cartlode.plans.lookup import join_lookup
from cartlode.plans.staging import stage

Order = Sequence[Column | str]

# monotonically_increasing_id stores a row's position within its partition in the low 33 bits.
_POSITION_MASK = (1 << 33) - 1


def with_row_number(df: DataFrame, order: Order, output_col: str) -> DataFrame:
    """Sort by `order`, which must have no ties, and add a 1-based row number."""
    ranges = _range_partition_with_offsets(df, order, F.lit(1))
    return ranges.select(
        *df.columns, (F.col("_offset") + F.col("_position") + 1).alias(output_col)
    )


def with_exclusive_cumsum(
    df: DataFrame, order: Order, weight: str, output_col: str
) -> DataFrame:
    """Add the sum of `weight` over all preceding rows in `order`, which must have no ties."""
    cumsum = F.sum(weight).over(Window.partitionBy("_range").orderBy("_position"))
    ranges = _range_partition_with_offsets(df, order, F.col(weight))
    return ranges.select(
        *df.columns, (F.col("_offset") + cumsum - F.col(weight)).alias(output_col)
    )


def with_rank(df: DataFrame, by: Sequence[str], output_col: str) -> DataFrame:
    """Rank rows in descending order of `by`. Ties share a rank and leave gaps, as in SQL RANK.

    Ties are aggregated before sorting, so skewed values add no extra cost. `df` is scanned twice,
    and the `by` columns must not contain nulls.
    """
    tie_counts = df.groupBy(*by).agg(F.count("*").alias("_ties"))
    offsets = with_exclusive_cumsum(
        tie_counts, [F.desc(key) for key in by], "_ties", "_ahead"
    )
    ranks = stage(offsets.select(*by, (F.col("_ahead") + 1).alias(output_col)))
    return join_lookup(df, ranks, by).select(*df.columns, output_col)


def expand_grid(df: DataFrame, axis: DataFrame) -> DataFrame:
    """Cross join `df` with `axis`, whose rows must be distinct, for reports that include zeros.

    Use only when the result is the full grid, as the cost is proportional to the output size.
    """
    if fits_broadcast(axis):
        cells = axis.agg(F.collect_list(F.struct(*axis.columns))).scalar()
        return df.withColumn("_cells", cells).select(*df.columns, F.inline("_cells"))
    indexed_axis = with_row_number(axis, axis.columns, "_cell")
    cells = F.sequence(F.lit(1), F.lit(max(1, indexed_axis.count())).cast("long"))
    grid = join_lookup(
        df.withColumn("_cell", F.explode(cells)), indexed_axis, ["_cell"]
    )
    return grid.drop("_cell")


def _range_partition_with_offsets(
    df: DataFrame, order: Order, weight: Column
) -> DataFrame:
    """Range-partition `df` by `order` and add `_range`, `_position` and `_offset`.

    These hold the partition ID, the row's index within the partition, and the total `weight` of
    the preceding partitions.
    """
    position = F.monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
    ranges = stage(
        df.orderBy(*order).withColumns(
            {"_range": F.spark_partition_id(), "_position": position}
        )
    )
    totals = dict(ranges.groupBy("_range").agg(F.sum(weight)).collect())
    offsets = accumulate(
        (totals.get(n, 0) for n in range(max(totals, default=0))), initial=0
    )
    offset_array = F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")
    return ranges.withColumn("_offset", F.get(offset_array, "_range"))
