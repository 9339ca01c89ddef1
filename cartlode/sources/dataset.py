"""Schemas and readers for a data directory with one `<name>.parquet` file or folder per table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cartlode.plans.lookup import join_lookup
from cartlode.plans.staging import stage
from cartlode.sources.baskets import baskets_from_rows, parse_baskets
from cartlode.sources.lines import LINE_COLUMNS
from cartlode.sources.pattern_files import read_distinct_itemsets, read_rules

# Read schema for each table.
TABLE_COLUMNS = {
    # Purchased baskets and baskets to generate recommendations for: space-separated item codes.
    "basket_lines": f"{LINE_COLUMNS}, store_id bigint, sold_at timestamp_ntz,"
    " received_at timestamp_ntz",
    "user_lines": f"{LINE_COLUMNS}, store_id bigint, received_at timestamp_ntz",
    # The same format with long baskets (document terms) and dense baskets (specimen traits).
    "term_lines": LINE_COLUMNS,
    "trait_lines": f"{LINE_COLUMNS}, class_label string",
    # Comma-separated item names, as a single file and as many short text snippets.
    "comma_lines": LINE_COLUMNS,
    "pasted_texts": "text_id bigint, body_text string",
    # Manually maintained itemset and rule files.
    "itemset_lines": LINE_COLUMNS,
    "rule_lines": LINE_COLUMNS,
    # One row per checkout scan, and one per online cart revision. Both may contain duplicates.
    "basket_scans": "scan_id bigint, basket_id bigint, store_id bigint, shopper_id bigint,"
    " item string, scanned_at timestamp_ntz, received_at timestamp_ntz",
    "cart_versions": "cart_id bigint, revision int, is_deleted boolean,"
    " received_at timestamp_ntz, item_list array<string>",
    # An event log, and warehouse order lines with their products.
    "events": "user_id bigint, ts timestamp_ntz, event_type string",
    "lineitem": "l_orderkey bigint, l_partkey bigint",
    "part": "p_partkey bigint, p_brand string",
}


@dataclass(frozen=True)
class Dataset:
    """Batch and streaming access to the tables in a data directory."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_COLUMNS[name]).parquet(self.path(name))

    def stream(self, name: str, batch_bytes: int = 8 << 30) -> DataFrame:
        """Read a table as a stream, with about `batch_bytes` of input files per micro-batch."""
        reader = self.spark.readStream.schema(TABLE_COLUMNS[name])
        # The streaming file source needs a glob pattern to read a single file.
        return reader.option("maxBytesPerTrigger", batch_bytes).parquet(
            self.path(f"{{{name}}}")
        )

    def baskets(self, name: str = "basket_lines", *extra_columns: str) -> DataFrame:
        """Read baskets from a space-separated line table, including any `extra_columns`."""
        return parse_baskets(
            self.table(name).select("line_id", "line_text", *extra_columns)
        )

    def order_brands(self) -> DataFrame:
        """Return a basket of brands per warehouse order, staged to avoid repeating the shuffle."""
        brands = self.table("part").dropna().withColumnRenamed("p_partkey", "l_partkey")
        order_lines = join_lookup(
            self.table("lineitem").dropna(), brands, ["l_partkey"]
        )
        return stage(baskets_from_rows(order_lines, "l_orderkey", "p_brand"))

    def listed_itemsets(self) -> DataFrame:
        """Read the distinct itemsets from `itemset_lines`."""
        return read_distinct_itemsets(self.spark, self.table("itemset_lines"))

    def kept_rules(self) -> DataFrame:
        """Read the valid rules from `rule_lines`."""
        return read_rules(self.spark, self.table("rule_lines")).rules
