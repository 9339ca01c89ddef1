"""Itemset support trends over time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlode.functions.thresholds import Support
from cartlode.operators.containment import count_containing_per
from cartlode.operators.mining import itemsets_by_period
from cartlode.plans.ranking import expand_grid
from cartlode.plans.staging import single_row_df, stage


def count_with_totals(baskets: DataFrame, itemsets: DataFrame, per: str) -> DataFrame:
    """Return non-zero counts by `per`, adding the empty itemset to get totals in the same pass."""
    empty_itemset = single_row_df(baskets.sparkSession).select(F.array().alias("items"))
    valid_baskets = baskets.dropna(subset=[per])
    return count_containing_per(
        valid_baskets, itemsets.select("items").union(empty_itemset), per
    )


def weekly_trend(baskets: DataFrame, itemsets: DataFrame) -> DataFrame:
    """Compute `freq`, `support` and `previous_support` per itemset and basket `week_start`."""
    counts = stage(count_with_totals(baskets, itemsets, "week_start"))
    weeks = counts.filter(F.size("items") == 0).select(
        "week_start", F.col("freq").alias("total")
    )
    supports = (
        expand_grid(itemsets.select("items"), weeks)
        .join(counts, ["items", "week_start"], "left")
        .fillna(0, ["freq"])
        .withColumn("support", F.col("freq") / F.col("total"))
    )
    week_window = Window.partitionBy("items").orderBy("week_start")
    is_consecutive_week = F.lag("week_start").over(week_window) == F.date_sub(
        "week_start", 7
    )
    previous_support = F.when(is_consecutive_week, F.lag("support").over(week_window))
    return supports.withColumn("previous_support", previous_support).drop("total")


def emerging_itemsets(
    baskets: DataFrame, is_after: Column, min_support: Support, factor: int = 2
) -> DataFrame:
    """Find itemsets frequent in either of two periods whose support changed by `factor` or more.

    `is_after` assigns each basket to a period; baskets where it is null are excluded. Returns
    `items`, `freq_before`, `freq_after` and `growth`, or no rows if either period is empty.
    """
    counted = itemsets_by_period(
        baskets.withColumn("is_after", is_after),
        "is_after",
        lambda slices: slices.withColumn("period", F.col("is_after")),
        min_support,
    )
    sizes = dict(counted.select("period", "n_baskets").distinct().collect())
    if len(sizes) < 2:
        sizes = dict(baskets.groupBy(is_after).count().collect())
    n_before, n_after = (
        F.lit(sizes.get(key, 0)).cast("decimal(18,0)") for key in (False, True)
    )

    def sum_period_freq(period: bool) -> Column:
        return F.sum(F.when(F.col("period") == period, F.col("freq")).otherwise(0))

    pivoted = counted.groupBy("items").agg(
        sum_period_freq(False).alias("freq_before"),
        sum_period_freq(True).alias("freq_after"),
        F.bool_or("is_frequent").alias("is_frequent"),
    )
    # Cross-multiply by the period sizes to compare supports as exact integers.
    before = F.col("freq_before") * n_after
    after = F.col("freq_after") * n_before
    has_changed = (after >= before * factor) | (before >= after * factor)
    growth = F.try_divide(after.cast("double"), before.cast("double")).alias("growth")
    return pivoted.filter(
        F.col("is_frequent") & has_changed & (n_before * n_after > 0)
    ).select("items", "freq_before", "freq_after", growth)
