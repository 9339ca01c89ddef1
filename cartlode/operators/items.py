"""Count and rank individual items."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlode.functions.thresholds import MinSupport, Support
from cartlode.plans.ranking import with_rank, with_row_number
from cartlode.plans.staging import stage
from cartlode.sources.baskets import with_item_lists


class ItemCounts(NamedTuple):
    """A staged DataFrame of `item`, `freq` and a unique `code`, plus the total basket count."""

    items: DataFrame
    n_baskets: int


def explode_items(baskets: DataFrame, *columns: str) -> DataFrame:
    """Return one row per basket and `item`, keeping the given basket columns."""
    # A plain explode makes Spark add a filter on the array, which parses each line twice more.
    exploded = with_item_lists(baskets).select(
        *columns, F.explode_outer("items").alias("item")
    )
    return exploded.filter(F.col("item").isNotNull())


def item_counts(baskets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each `item` with `freq`, the number of baskets that contain it, per `by` group."""
    return (
        explode_items(baskets, *by).groupBy(*by, "item").agg(F.count("*").alias("freq"))
    )


def compute_item_counts(baskets: DataFrame) -> ItemCounts:
    """Count items and baskets in one pass, using a null sentinel item to count the baskets."""
    item = F.explode(F.concat("items", F.array(F.lit(None)))).alias("item")
    counts = (
        with_item_lists(baskets)
        .select(item)
        .groupBy("item")
        .agg(F.count("*").alias("freq"))
    )
    counts = stage(counts.withColumn("code", F.monotonically_increasing_id()))
    totals = counts.filter(F.col("item").isNull()).collect()
    return ItemCounts(counts.dropna(), totals[0]["freq"] if totals else 0)


def find_frequent_items(baskets: DataFrame, min_support: Support) -> DataFrame:
    """Return `item`, `freq` and `n_baskets` for the items that meet `min_support`."""
    counts, n_baskets = compute_item_counts(baskets)
    frequent = counts.filter(
        F.col("freq") >= MinSupport.of(min_support).count(n_baskets)
    )
    return frequent.select(
        "item", "freq", F.lit(n_baskets).cast("long").alias("n_baskets")
    )


def number_items(counts: DataFrame, output_col: str) -> DataFrame:
    """Number items from 1 by descending `freq`, breaking ties in code-point order."""
    return with_row_number(counts, [F.desc("freq"), "item"], output_col)


def rank_items(baskets: DataFrame, min_support: Support) -> DataFrame:
    """Return each item with `freq`, `support`, `is_frequent` and `item_rank`; ties share a rank."""
    counts, n_baskets = compute_item_counts(baskets)
    return with_rank(counts, ["freq"], "item_rank").select(
        "item",
        "freq",
        F.try_divide("freq", F.lit(n_baskets)).alias("support"),
        (F.col("freq") >= MinSupport.of(min_support).count(n_baskets)).alias(
            "is_frequent"
        ),
        "item_rank",
    )
