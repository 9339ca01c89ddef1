"""Frequent itemset mining queries for each kind of basket data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlode.functions.thresholds import DEFAULT_SUPPORT
from cartlode.jobs.mining import mine_itemsets, mine_size_by_size, report_itemsets
from cartlode.operators import condensed
from cartlode.operators.itemsets import sweep_thresholds, find_thresholds_for_budgets
from cartlode.operators.mining import (
    frequent_itemsets,
    frequent_itemsets_by,
    itemsets_containing,
    top_itemsets,
    top_order,
)
from cartlode.plans.ranking import with_row_number
from cartlode.plans.staging import new_staging_path, stage
from cartlode.queries.common import (
    BRAND_SUPPORT,
    SMALL_GROUP_SUPPORT,
    Output,
    itemset,
    n_items,
    support,
)
from cartlode.sources.baskets import (
    baskets_from_rows,
    parse_baskets_from_texts,
    latest_revisions,
    live_carts,
    replicate,
    scan_baskets,
)
from cartlode.sources.dataset import Dataset


def frequent_itemsets_job(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Mine all frequent itemsets from the basket file and save them for downstream jobs."""
    itemsets = _mine_and_save_itemsets(spark, data_dir, "basket_lines", output)
    return itemsets.select(itemset(), n_items(), "freq", support())


def long_line_itemsets(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Mine documents that each have up to thousands of terms from a vocabulary of millions."""
    itemsets = _mine_and_save_itemsets(spark, data_dir, "term_lines", output)
    return itemsets.select(itemset(), n_items(), "freq")


def dense_trait_itemsets(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Mine the dense specimen data, where a few traits produce thousands of long itemsets."""
    itemsets = _mine_and_save_itemsets(spark, data_dir, "trait_lines", output)
    return itemsets.select(itemset(), n_items(), "freq")


def comma_file_report_job(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Report the frequent itemsets of the comma-separated file, with one line per itemset size."""
    output = output or new_staging_path(spark, "report")
    lines = Dataset(spark, data_dir).table("comma_lines")
    return report_itemsets(spark, lines, output)


def pasted_text_itemsets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine each pasted text as a separate dataset at 40% support."""
    texts = Dataset(spark, data_dir).table("pasted_texts")
    itemsets = frequent_itemsets_by(
        parse_baskets_from_texts(texts, "text_id", "body_text"), "text_id", 0.4
    )
    return itemsets.select("text_id", itemset(","), "freq", "n_baskets")


def itemsets_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine each store separately, with a threshold that scales with its basket count."""
    baskets = Dataset(spark, data_dir).baskets("basket_lines", "store_id")
    itemsets = frequent_itemsets_by(baskets, "store_id", SMALL_GROUP_SUPPORT)
    return itemsets.select("store_id", itemset(), "freq", "n_baskets")


def cart_list_itemsets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets from the latest revision of each active online cart."""
    carts = live_carts(
        latest_revisions(Dataset(spark, data_dir).table("cart_versions"))
    )
    return frequent_itemsets(stage(carts), DEFAULT_SUPPORT).select(
        itemset(), "freq", support()
    )


def event_day_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine event types that co-occur for the same user and day, at 1% support."""
    events = Dataset(spark, data_dir).table("events").dropna()
    daily_baskets = baskets_from_rows(
        events, F.struct("user_id", F.to_date("ts")), "event_type"
    )
    return frequent_itemsets(stage(daily_baskets), 0.01).select(
        itemset(","), "freq", support()
    )


def order_brand_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine brands that co-occur in warehouse orders, at 0.5% support."""
    itemsets = frequent_itemsets(Dataset(spark, data_dir).order_brands(), BRAND_SUPPORT)
    return itemsets.select(itemset(","), "freq", support())


def replicated_input_itemsets(
    spark: SparkSession, data_dir: str, n_copies: int = 3
) -> DataFrame:
    """Mine the basket file replicated `n_copies` times, as a load test."""
    baskets = replicate(Dataset(spark, data_dir).baskets(), n_copies)
    return frequent_itemsets(baskets, DEFAULT_SUPPORT).select(
        itemset(),
        F.col("freq").alias("replicated_freq"),
        (F.col("freq") / n_copies).cast("long").alias("freq"),
    )


def itemsets_containing_item(
    spark: SparkSession, data_dir: str, item: str = "4208", min_support: float = 0.01
) -> DataFrame:
    """Mine itemsets that contain `item`, at a support too low to mine all itemsets cheaply."""
    itemsets = itemsets_containing(
        Dataset(spark, data_dir).baskets(), item, min_support
    )
    item_share = F.try_divide("freq", "item_freq").alias("item_share")
    return itemsets.select(itemset(), n_items(), "freq", item_share)


def levelwise_itemsets(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Mine itemsets of up to four items at 0.5% support, saving them level by level."""
    output = output or new_staging_path(spark, "sizes")
    lines = Dataset(spark, data_dir).table("basket_lines")
    itemsets = mine_size_by_size(spark, lines, output, 0.005, max_size=4)
    return itemsets.select(itemset(), n_items(), "freq")


def closed_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine closed trait itemsets at 5% support, which determine every frequent itemset's count."""
    specimens = Dataset(spark, data_dir).baskets("trait_lines")
    return condensed.closed_itemsets(specimens, 0.05).select(
        itemset(), n_items(), "freq"
    )


def minimal_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine the specimens' minimal generators (itemsets with no redundant trait) at 5% support."""
    specimens = Dataset(spark, data_dir).baskets("trait_lines")
    return condensed.minimal_itemsets(specimens, 0.05).select(
        itemset(), n_items(), "freq"
    )


def maximal_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine maximal itemsets (those with no frequent superset) at 2% support."""
    baskets = Dataset(spark, data_dir).baskets()
    return condensed.maximal_itemsets(baskets, 0.02).select(
        itemset(), n_items(), "freq"
    )


def top_k_itemsets(spark: SparkSession, data_dir: str, k: int = 200) -> DataFrame:
    """Find the scan baskets' top `k` itemsets of two or more items, without a support threshold."""
    baskets = stage(scan_baskets(Dataset(spark, data_dir).table("basket_scans")))
    ranked = with_row_number(
        top_itemsets(baskets, k, min_size=2), top_order(), "itemset_rank"
    )
    return ranked.select(
        F.col("itemset_rank").cast("int"), itemset(), n_items(), "freq"
    )


def support_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count itemsets and rules at seven thresholds in both rounding modes, to tune the support."""
    permilles = [20, 50, 92, 200, 250, 300, 400]
    return sweep_thresholds(Dataset(spark, data_dir).baskets(), permilles)


def support_for_itemset_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the lowest thresholds that yield at most 100, 2,000 or 20,000 document itemsets."""
    baskets = Dataset(spark, data_dir).baskets("term_lines")
    return find_thresholds_for_budgets(baskets, [100, 2_000, 20_000]).drop("n_rules")


def _mine_and_save_itemsets(
    spark: SparkSession, data_dir: str, table_name: str, output: Output
) -> DataFrame:
    lines = Dataset(spark, data_dir).table(table_name)
    return mine_itemsets(spark, lines, output or new_staging_path(spark, "itemsets"))
