"""Approximate algorithms with error bounds, for when exact results are too expensive."""

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlode.kernels.items import common_items
from cartlode.operators.containment import count_containing
from cartlode.operators.mining import frequent_itemsets
from cartlode.plans.staging import stage
from cartlode.sources.baskets import with_item_lists


def mine_sampled_itemsets(
    baskets: DataFrame,
    min_support: float,
    max_error: float,
    failure_prob: float = 1e-4,
    seed: int = 1,
) -> DataFrame:
    """Mine frequent itemsets from a uniform sample, returning `items` and `support_estimate`.

    By Hoeffding's bound, an estimate's error exceeds `max_error` with probability below
    `failure_prob`. The sample size depends only on those two values, not on the number of baskets.
    """
    sample_size = math.log(2 / failure_prob) / (2 * max_error**2)
    sample = stage(
        baskets.sample(min(1.0, sample_size / max(baskets.count(), 1)), seed)
    )
    return frequent_itemsets(sample, min_support).select(
        "items", (F.col("freq") / F.col("n_baskets")).alias("support_estimate")
    )


def build_support_summary(
    baskets: DataFrame,
    relative_error: float = 0.05,
    absolute_error: float = 0.002,
    failure_prob: float = 1e-7,
    seed: int = 1,
) -> DataFrame:
    """Build a bounded-size summary that `estimate_supports` can query for any itemset.

    The summary is a uniform sample in which each basket represents `weight` baskets. By
    Bernstein's bound, the error for an itemset with support `s` exceeds
    `relative_error * s + absolute_error` with probability at most about `failure_prob`.
    """
    n_baskets = baskets.count()
    sample_size = math.log(2 / failure_prob) / (2 * relative_error * absolute_error)
    fraction = min(1.0, sample_size / max(n_baskets, 1))
    sample = stage(
        baskets.select("basket_id", "items").sample(fraction, seed).hint("rebalance")
    )
    return sample.withColumn("weight", F.lit(n_baskets / max(sample.count(), 1)))


def estimate_supports(summary: DataFrame, itemsets: DataFrame) -> DataFrame:
    """Add `freq_estimate` to each itemset. A superset's estimate never exceeds its subset's."""
    weight = summary.agg(F.max("weight")).first()[0] or 0.0
    estimate = F.round(F.col("freq") * weight).cast("long")
    return (
        count_containing(summary, itemsets)
        .withColumn("freq_estimate", estimate)
        .drop("freq")
    )


def find_heavy_hitters(
    baskets: DataFrame, min_share: float, max_error: float
) -> DataFrame:
    """Find every `item` in at least `min_share` of the baskets, with `freq_estimate`, in one pass.

    Each block of baskets emits only items whose share exceeds `max_error`, so the long tail is
    never shuffled. Estimates never overcount, and undercount by at most `max_error` of the baskets.
    """
    if not 0 <= max_error < min_share:
        raise ValueError("max_error must lie between 0 and min_share")
    summarise = partial(common_items, max_error=max_error)
    summaries = baskets.select("items").mapInArrow(summarise, "item string, freq long")
    totals = stage(summaries.groupBy("item").agg(F.sum("freq").alias("freq_estimate")))
    n_baskets = (
        totals.filter(F.col("item").isNull()).agg(F.sum("freq_estimate")).first()[0]
        or 0
    )
    return totals.dropna().filter(
        F.col("freq_estimate") >= (min_share - max_error) * n_baskets
    )


def estimate_item_reach(purchases: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate distinct `shopper_id`s per `item` with HyperLogLog, as `shoppers_estimate`.

    The standard error is about 1.04 / sqrt(2^precision). Sketches start sparse, so rare items
    take only a few bytes each and are counted exactly.
    """
    sketch = F.hll_sketch_agg("shopper_id", precision)
    valid = purchases.filter(F.col("shopper_id").isNotNull() & (F.col("item") != ""))
    return valid.groupBy("item").agg(
        F.hll_sketch_estimate(sketch).alias("shoppers_estimate")
    )


def compute_size_percentiles(
    baskets: DataFrame, by: str, percents: Sequence[int]
) -> DataFrame:
    """Return `n_baskets` and basket size percentiles (`p50`, for example) per group.

    Basket size has low cardinality, so a histogram is both exact and smaller than a sketch.
    """
    histogram = (
        with_item_lists(baskets).groupBy(by, F.size("items").alias("size")).count()
    )
    window = Window.partitionBy(by)
    cumulative_counts = histogram.select(
        by,
        "size",
        F.sum("count").over(window.orderBy("size")).alias("n_up_to"),
        F.sum("count").over(window).alias("n_baskets"),
    )

    def percentile(percent: int) -> Column:
        reaches_percentile = F.col("n_up_to") * 100 >= F.col("n_baskets") * percent
        return F.min(F.when(reaches_percentile, F.col("size"))).alias(f"p{percent}")

    return cumulative_counts.groupBy(by, "n_baskets").agg(*map(percentile, percents))
