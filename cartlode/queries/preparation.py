"""Queries that validate, parse and transform baskets before mining."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlode.functions.dates import timestamp_literal
from cartlode.functions.formats import format_itemset
from cartlode.functions.thresholds import DEFAULT_SUPPORT
from cartlode.jobs.carts import CartTable
from cartlode.jobs.preparation import encode_names, export_scan_baskets, ingest_lines
from cartlode.operators.audit import audit_lines
from cartlode.operators.items import rank_items
from cartlode.operators.pruning import (
    conditional_patterns,
    merge_duplicate_baskets,
    prune_baskets,
)
from cartlode.plans.staging import new_staging_path
from cartlode.queries.common import Output, itemset, line_id, n_items
from cartlode.sources.dataset import Dataset


def basket_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, blank, anomalous and late basket lines per store as a data quality check."""
    return audit_lines(Dataset(spark, data_dir).table("basket_lines"))


def ingest_basket_lines(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Load the basket file into a table partitioned by sale date to avoid reparsing downstream."""
    output = output or new_staging_path(spark, "ingest")
    lines = spark.read.parquet(Dataset(spark, data_dir).path("basket_lines"))
    baskets = ingest_lines(lines, output)
    return baskets.select(line_id(), "store_id", "sale_date", itemset(), n_items())


def baskets_from_scans(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Aggregate point-of-sale scans into baskets and export a basket file for the mining jobs."""
    output = output or new_staging_path(spark, "scan-baskets")
    scans = Dataset(spark, data_dir).table("basket_scans")
    baskets = export_scan_baskets(scans, output)
    return baskets.select("basket_id", itemset(), n_items(), "n_scans", "started_at")


def encode_named_baskets(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Encode each basket's item names as space-separated codes and save the dictionary."""
    output = output or new_staging_path(spark, "coded-baskets")
    lines = Dataset(spark, data_dir).table("comma_lines")
    encoded = encode_names(spark, lines, output)
    return encoded.select(line_id(), format_itemset().alias("coded_line"), n_items())


def cart_table_upsert(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Upsert batches received before, during and after February 2025 and return active carts."""
    output = output or new_staging_path(spark, "carts")
    versions = Dataset(spark, data_dir).table("cart_versions")
    received = F.col("received_at")
    february = timestamp_literal("2025-02-01")
    march = timestamp_literal("2025-03-01")
    periods = [
        received < february,
        (received >= february) & (received < march),
        received >= march,
    ]
    carts = CartTable(spark, output)
    carts.mirror([versions.filter(period) for period in periods])
    return carts.baskets().select(
        F.col("basket_id").alias("cart_id"),
        "revision",
        format_itemset(F.sort_array("items")).alias("itemset"),
        n_items(),
    )


def item_support_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and rank of every item, flagging those that meet minimum support."""
    return rank_items(Dataset(spark, data_dir).baskets(), DEFAULT_SUPPORT)


def prune_baskets_by_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop infrequent items from each basket and sort the rest by descending frequency."""
    return prune_baskets(Dataset(spark, data_dir).baskets(), DEFAULT_SUPPORT).select(
        line_id(),
        format_itemset().alias("kept_items"),
        F.size("items").alias("n_kept"),
        "n_dropped",
    )


def merge_equal_pruned_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate pruned baskets into weighted rows, preserving frequent item counts."""
    pruned = prune_baskets(Dataset(spark, data_dir).baskets(), DEFAULT_SUPPORT)
    return merge_duplicate_baskets(pruned).select(itemset(), n_items(), "weight")


def conditional_pattern_bases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the conditional pattern base (weighted prefix paths) of each frequent item."""
    pruned = prune_baskets(Dataset(spark, data_dir).baskets(), DEFAULT_SUPPORT)
    prefix = format_itemset("prefix").alias("prefix_items")
    return conditional_patterns(pruned).select("item", prefix, "weight")
