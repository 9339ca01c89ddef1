"""Basket transforms: infrequent item pruning, weighted patterns and dictionary encoding."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from cartlode.functions.thresholds import Support
from cartlode.kernels.items import look_up_codes
from cartlode.operators.items import find_frequent_items, explode_items
from cartlode.plans.limits import Limits, collect_if_small
from cartlode.plans.lookup import join_lookup
from cartlode.plans.pattern_join import BroadcastPatterns
from cartlode.sources.baskets import with_item_lists


def prune_baskets(baskets: DataFrame, min_support: Support) -> DataFrame:
    """Keep each basket's frequent `items`, most frequent first, and count the rest in `n_dropped`.

    In the typical case of few frequent items, the baskets are pruned without a shuffle.
    """
    frequent = find_frequent_items(baskets, min_support).select("item", "freq")
    max_literal_items = Limits.of(baskets.sparkSession).few_items
    top_items = frequent.orderBy(F.desc("freq"), "item").take(max_literal_items + 1)
    with_size = with_item_lists(baskets).withColumn("n", F.size("items"))
    if len(top_items) <= max_literal_items:
        # array_intersect preserves the order of its first argument.
        frequent_array = F.lit([row.item for row in top_items]).cast("array<string>")
        pruned = with_size.withColumn(
            "kept", F.array_intersect(frequent_array, "items")
        )
    else:
        items = with_size.select(
            "basket_id", "n", F.explode_outer("items").alias("item")
        )
        sort_key = F.when(F.col("freq").isNotNull(), F.struct(-F.col("freq"), "item"))
        pruned = (
            join_lookup(items, frequent, ["item"], "left")
            .groupBy("basket_id", "n")
            .agg(F.sort_array(F.collect_list(sort_key))["item"].alias("kept"))
        )
    n_dropped = F.col("n") - F.size("kept")
    return pruned.select(
        "basket_id", F.col("kept").alias("items"), n_dropped.alias("n_dropped")
    )


def merge_duplicate_baskets(baskets: DataFrame) -> DataFrame:
    """Deduplicate non-empty baskets into sorted `items` and an occurrence count, `weight`."""
    merged = baskets.groupBy(F.sort_array("items").alias("items")).agg(
        F.count_if(F.size("items") > 0).alias("weight")
    )
    return merged.filter(F.col("weight") > 0)


def conditional_patterns(ordered_baskets: DataFrame) -> DataFrame:
    """Build conditional pattern bases by counting each non-empty `prefix` preceding each `item`."""
    exploded = ordered_baskets.select(
        "items", F.posexplode_outer("items").alias("place", "item")
    )
    return (
        exploded.filter(F.col("place") > 0)
        .groupBy("item", F.slice("items", 1, F.col("place")).alias("prefix"))
        .agg(F.count("*").alias("weight"))
    )


def encode_baskets(baskets: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return ascending `codes` per `basket_id`, using a dictionary of `item`, `freq` and `code`.

    Items missing from the dictionary are dropped, as are baskets with no remaining items. A small
    dictionary is broadcast to avoid shuffling the baskets.
    """
    codes = dictionary.select("item", "code")
    baskets = baskets.select("basket_id", "items")
    collected = collect_if_small(codes)
    if collected is not None:
        schema = StructType([baskets.schema["basket_id"]]).add(
            "codes", ArrayType(LongType())
        )
        broadcast_codes = BroadcastPatterns(codes, collected)
        return broadcast_codes.meet(baskets, look_up_codes, schema.toNullable()).rows
    encoded = join_lookup(
        explode_items(baskets, "basket_id"), codes, ["item"], key_counts=dictionary
    )
    return encoded.groupBy("basket_id").agg(
        F.sort_array(F.collect_list("code")).alias("codes")
    )
