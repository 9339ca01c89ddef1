"""Build baskets from lines, multiline text, lists and one-row-per-item tables."""

from collections.abc import Iterable
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cartlode.functions.text import (
    Separator,
    clean_items,
    has_content,
    is_comment,
    split_items,
    split_tokens,
)
from cartlode.sources.lines import LineSource, read_lines, spread


def parse_baskets(
    lines: DataFrame,
    separator: Separator = " ",
    skip_comments: bool = False,
    keep_blank: bool = False,
) -> DataFrame:
    """Parse each line into a basket, mapping `line_id` to `basket_id` and `line_text` to `items`.

    Null lines are skipped. Blank lines are skipped unless `keep_blank` keeps them as empty baskets.
    A line of only non-whitespace separators, like `,,,`, is always an empty basket. Supports
    streaming DataFrames.

    For space-separated lines, `items` remains a string: splitting it in the counting tasks is
    several times faster than passing them an array. Use `with_item_lists` to get arrays.
    """
    line = F.col("line_text")
    is_basket = line.isNotNull() if keep_blank else has_content(line)
    if skip_comments:
        is_basket &= ~is_comment(line)
    extra_columns = [
        name for name in lines.columns if name not in ("line_id", "line_text")
    ]
    items = line if separator == " " else split_items(line, separator)
    basket_id = F.col("line_id").alias("basket_id")
    return lines.filter(is_basket).select(
        basket_id, items.alias("items"), *extra_columns
    )


def require_baskets(baskets: DataFrame) -> DataFrame:
    """Return `baskets` if it has the schema the operators expect; otherwise raise ValueError."""
    dtypes = dict(baskets.dtypes)
    if "basket_id" not in dtypes or dtypes.get("items") not in (
        "array<string>",
        "string",
    ):
        raise ValueError(f"baskets need a basket_id and items as strings, got {dtypes}")
    return baskets


def with_item_lists(baskets: DataFrame) -> DataFrame:
    """Convert `items` to an array if it is a string column."""
    if _has_string_items(baskets):
        return baskets.withColumn("items", split_items(F.col("items")))
    return baskets


def holds(baskets: DataFrame, item: Column) -> Column:
    """Check whether a basket contains `item`. Strings are split only after a substring match."""
    items = F.col("items")
    if _has_string_items(baskets):
        return items.contains(item) & F.array_contains(split_tokens(items), item)
    return F.array_contains(items, item)


def has_more_items_than(baskets: DataFrame, n_items: int) -> Column:
    """Check whether a basket's size exceeds `n_items`. Strings are split only if long enough."""
    items = F.col("items")
    if _has_string_items(baskets):
        return (F.octet_length(items) > 2 * n_items) & (
            F.size(split_items(items)) > n_items
        )
    return F.size(items) > n_items


def read_baskets(
    spark: SparkSession,
    source: LineSource,
    separator: Separator = " ",
    *,
    skip_comments: bool = False,
    keep_blank: bool = False,
    numbered: bool = False,
    readings: int = 1,
    min_partitions: int | None = None,
) -> DataFrame:
    """Read a basket file or line table into `basket_id` and `items` columns.

    Args:
        numbered: assign ids to text input in line order (see `read_lines`).
        readings: number of times to read the input (see `replicate`).
        min_partitions: repartition to this count if the input has fewer splits, e.g. one gzip file.
    """
    lines = read_lines(spark, source, numbered).select("line_id", "line_text")
    baskets = parse_baskets(
        spread(lines, min_partitions), separator, skip_comments, keep_blank
    )
    return baskets if readings == 1 else replicate(baskets, readings)


def replicate(baskets: DataFrame, readings: int) -> DataFrame:
    """Union `readings` copies of the baskets to load test a cluster.

    `basket_id` becomes a struct of the copy index (`reading`) and the original id.
    """
    if readings < 1:
        raise ValueError(f"readings must be at least 1, got {readings}")
    return union_baskets([baskets] * readings)


def union_baskets(basket_dfs: Iterable[DataFrame]) -> DataFrame:
    """Union baskets, making `basket_id` a struct of the input index (`reading`) and original id."""
    indexed_dfs = (
        baskets.withColumn(
            "basket_id", F.struct(F.lit(index).alias("reading"), "basket_id")
        )
        for index, baskets in enumerate(basket_dfs)
    )
    return reduce(DataFrame.unionByName, indexed_dfs)


def parse_baskets_from_texts(texts: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Parse comma-separated baskets from a multiline text column, keeping each source text's id."""
    lines = texts.select(
        id_col, F.posexplode_outer(F.split(text_col, "\n")).alias("at", "line_text")
    )
    lines = lines.select(F.struct(id_col, "at").alias("line_id"), "line_text", id_col)
    return parse_baskets(lines, ",", skip_comments=True)


def baskets_from_text(spark: SparkSession, text: str) -> DataFrame:
    """Parse comma-separated baskets from an in-memory string."""
    texts = spark.createDataFrame(pa.table({"text_id": [1], "body": [text]}))
    return parse_baskets_from_texts(texts, "text_id", "body").drop("text_id")


def baskets_from_lists(
    spark: SparkSession, item_lists: Iterable[Iterable[str]]
) -> DataFrame:
    """Create baskets from in-memory item lists, with ids starting at 1."""
    items = pa.array([list(items) for items in item_lists], pa.list_(pa.string()))
    ids = pa.array(range(1, len(items) + 1), pa.int64())
    baskets = spark.createDataFrame(pa.table({"basket_id": ids, "items": items}))
    return baskets.withColumn("items", clean_items(F.col("items")))


def baskets_from_rows(
    df: DataFrame, basket_key: Column | str, item: Column | str
) -> DataFrame:
    """Group one-row-per-item data into baskets, casting items to strings.

    Null items are ignored, and keys with no items are dropped. Items are deduplicated before
    the shuffle. Pass a struct to group by a composite key.
    """
    key, item = (
        F.col(column) if isinstance(column, str) else column
        for column in (basket_key, item)
    )
    items = F.collect_set(item.cast("string")).alias("items")
    return df.filter(item.isNotNull()).groupBy(key.alias("basket_id")).agg(items)


def scan_baskets(scans: DataFrame) -> DataFrame:
    """Group checkout scans (`basket_id`, `item`) into baskets, dropping empty items as misreads."""
    return baskets_from_rows(scans.filter(F.col("item") != ""), "basket_id", "item")


def latest_revisions(cart_versions: DataFrame) -> DataFrame:
    """Return the latest revision of each cart: `cart_id`, `revision`, `is_deleted`, `items`."""
    state = F.struct("revision", "is_deleted", "item_list")
    latest = cart_versions.groupBy("cart_id").agg(
        F.max_by(state, "revision").alias("state")
    )
    items = clean_items(F.col("state.item_list")).alias("items")
    return latest.select("cart_id", "state.revision", "state.is_deleted", items)


def live_carts(cart_states: DataFrame) -> DataFrame:
    """Return non-deleted carts as baskets, including empty carts."""
    return cart_states.filter(~F.col("is_deleted")).withColumnRenamed(
        "cart_id", "basket_id"
    )


def _has_string_items(baskets: DataFrame) -> bool:
    return isinstance(baskets.schema["items"].dataType, StringType)
