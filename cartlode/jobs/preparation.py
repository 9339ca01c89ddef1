"""Jobs that convert raw data into the input formats of the mining jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlode.functions.formats import format_itemset
from cartlode.functions.text import Separator, has_content
from cartlode.operators.items import item_counts, number_items
from cartlode.operators.pruning import encode_baskets
from cartlode.plans.staging import stage
from cartlode.sources.baskets import (
    parse_baskets,
    read_baskets,
    scan_baskets,
    with_item_lists,
)
from cartlode.sources.lines import LINE_COLUMNS, LineSource, require_columns
from cartlode.sources.results import ResultFolder

BASKET_FILE = "baskets"
SCAN_SCHEMA = "scan_id bigint, basket_id bigint, item string, scanned_at timestamp_ntz"


def ingest_lines(lines: DataFrame, output: str) -> DataFrame:
    """Parse a raw line table once and write the `baskets` table, partitioned by `sale_date`.

    Lines without a date go to a separate partition. Null (unreadable) and blank lines go to the
    `skipped_lines` table. A rerun overwrites both tables.
    """
    require_columns(lines, f"{LINE_COLUMNS}, store_id bigint, sold_at timestamp_ntz")
    line = F.col("line_text")
    folder = ResultFolder(output)
    reason = F.when(line.isNull(), "unreadable").otherwise("blank").alias("reason")
    skipped = lines.filter(line.isNull() | ~has_content(line))
    folder.write_table("skipped_lines", skipped.select("line_id", "line_text", reason))

    baskets = with_item_lists(parse_baskets(lines)).select(
        "basket_id",
        "store_id",
        F.sort_array("items").alias("items"),
        F.to_date("sold_at").alias("sale_date"),
    )
    return folder.write_table("baskets", baskets, partition_by="sale_date")


def export_scan_baskets(scans: DataFrame, output: str) -> DataFrame:
    """Group scans into baskets with `n_scans` and `started_at`; write the `baskets` text file."""
    require_columns(scans, SCAN_SCHEMA)
    scan_stats = scans.groupBy("basket_id").agg(
        F.count_distinct("scan_id").alias("n_scans"),
        F.min("scanned_at").alias("started_at"),
    )
    # The distinct count is much cheaper when aggregated separately from collecting the items.
    baskets = scan_baskets(scans).join(scan_stats.hint("merge"), "basket_id")
    baskets = stage(baskets.withColumn("items", F.sort_array("items")))
    ResultFolder(output).write_lines(BASKET_FILE, baskets, format_itemset())
    return baskets


def encode_names(
    spark: SparkSession, baskets: LineSource, output: str, separator: Separator = ","
) -> DataFrame:
    """Dictionary-encode item names, which may contain spaces, for use in rule files.

    Codes start at 1 in descending order of frequency; 0 is reserved for "no recommendation". Writes
    the `dictionary` table and the space-separated `baskets` text file, in input line order.
    """
    baskets_df = stage(
        read_baskets(spark, baskets, separator, skip_comments=True, numbered=True)
    )
    dictionary = number_items(item_counts(baskets_df), "code")
    encoded_df = stage(
        encode_baskets(baskets_df, dictionary).select(
            "basket_id", F.col("codes").cast("array<string>").alias("items")
        )
    )
    folder = ResultFolder(output)
    folder.write_table("dictionary", dictionary.select("code", "item", "freq"))
    folder.write_lines(BASKET_FILE, encoded_df, format_itemset(), order=["basket_id"])
    return encoded_df
