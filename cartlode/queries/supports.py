"""Queries for itemset support counts and support trends over time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlode.functions.dates import timestamp_literal, week_start
from cartlode.functions.formats import format_itemset, support_line
from cartlode.functions.thresholds import DEFAULT_SUPPORT
from cartlode.jobs.itemset_table import ItemsetTable
from cartlode.jobs.rules import count_saved_itemsets
from cartlode.operators import trends
from cartlode.operators.itemsets import count_extensions, tag_baskets
from cartlode.operators.mining import frequent_itemsets
from cartlode.plans.staging import new_staging_path
from cartlode.queries.common import HOLDOUT_START, Output, itemset, line_id
from cartlode.sources.dataset import Dataset


def saved_itemset_support_job(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Write and return the support count for each line of the saved itemset file."""
    output = output or new_staging_path(spark, "supports")
    dataset = Dataset(spark, data_dir)
    counts = count_saved_itemsets(
        spark, dataset.table("itemset_lines"), dataset.table("basket_lines"), output
    )
    return counts.select(
        "line_id", itemset(), "freq", support_line().alias("support_line")
    )


def basket_itemset_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of saved itemsets each basket contains, and its largest match."""
    dataset = Dataset(spark, data_dir)
    tagged = tag_baskets(dataset.baskets(), dataset.listed_itemsets())
    return tagged.select(
        line_id(), "n_matched", format_itemset("largest").alias("largest_itemset")
    )


def itemset_extension_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each frequent itemset extended by each frequent item, keeping low and zero counts."""
    counts = count_extensions(Dataset(spark, data_dir).baskets(), DEFAULT_SUPPORT)
    return counts.withColumn("base", format_itemset("base")).withColumnRenamed(
        "base", "itemset"
    )


def itemset_weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each globally frequent itemset's weekly support alongside the previous week's."""
    baskets = Dataset(spark, data_dir).baskets("basket_lines", "sold_at")
    trend = trends.weekly_trend(
        baskets.withColumn("week_start", week_start("sold_at")),
        frequent_itemsets(baskets, DEFAULT_SUPPORT),
    )
    return trend.select(itemset(), "week_start", "freq", "support", "previous_support")


def emerging_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find itemsets frequent at 5% whose support at least doubled or halved from 2025-02-17 on."""
    baskets = Dataset(spark, data_dir).baskets("basket_lines", "sold_at")
    emerging = trends.emerging_itemsets(
        baskets, F.col("sold_at") >= timestamp_literal("2025-02-17"), 0.05
    )
    return emerging.select(itemset(), "freq_before", "freq_after", "growth")


def incremental_itemset_refresh(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Report the itemsets kept, added and dropped by an incremental refresh at 5% support."""
    output = output or new_staging_path(spark, "itemset-table")
    baskets = Dataset(spark, data_dir).baskets("basket_lines", "received_at")
    is_old = F.col("received_at") < timestamp_literal(HOLDOUT_START)
    old_baskets = baskets.filter(is_old)
    new_baskets = baskets.filter(~is_old)
    table = ItemsetTable(spark, output, 0.05)
    table.mirror([old_baskets, new_baskets])
    return table.changes(new_baskets).select(
        itemset(), "old_freq", "new_freq", "status"
    )
