"""Extend and summarise mined itemsets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlode.functions.formats import format_braced_itemset
from cartlode.functions.thresholds import ROUNDINGS, MinSupport, Support
from cartlode.operators.containment import find_best_matches, count_containing
from cartlode.operators.items import find_frequent_items
from cartlode.operators.lattice import generate_next_candidates
from cartlode.operators.mining import frequent_itemsets, top_itemsets
from cartlode.plans.ranking import expand_grid


def build_size_report(itemsets: DataFrame) -> DataFrame:
    """Return `n_itemsets` and a `report_line` like `[2] {a, b}, {a, c}` for each size `n_items`.

    All itemsets of a size go on one line, so this is intended for small, human-readable results.
    """
    formatted = F.array_join(
        F.sort_array(F.collect_list(format_braced_itemset())), ", "
    )
    by_size = itemsets.groupBy(F.size("items").alias("n_items")).agg(
        F.count("*").alias("n_itemsets"), formatted.alias("texts")
    )
    line = F.format_string("[%d] %s", "n_items", "texts")
    return by_size.select("n_items", "n_itemsets", line.alias("report_line"))


def count_extensions(baskets: DataFrame, min_support: Support) -> DataFrame:
    """Count every extension of a frequent itemset by one frequent item, including infrequent ones.

    Returns `base`, `added_item`, `base_freq`, `extended_freq` and `is_frequent`.
    """
    itemsets = frequent_itemsets(baskets, min_support)
    singletons = itemsets.filter(F.size("items") == 1).select(
        F.get("items", 0).alias("added_item")
    )
    bases = itemsets.withColumnsRenamed({"items": "base", "freq": "base_freq"})
    extensions = (
        expand_grid(bases, singletons)
        .filter(~F.array_contains("base", F.col("added_item")))
        .withColumn("items", F.array_append("base", F.col("added_item")))
    )
    min_count = MinSupport.of(min_support).count_column(F.col("n_baskets"))
    return count_containing(baskets, extensions).select(
        "base",
        "added_item",
        "base_freq",
        F.col("freq").alias("extended_freq"),
        (F.col("freq") >= min_count).alias("is_frequent"),
    )


def substitute_pairs(
    baskets: DataFrame, min_support: Support, max_lift: float
) -> DataFrame:
    """Return pairs of frequent items with `lift` below `max_lift`, even if they never co-occur."""
    items = find_frequent_items(baskets, min_support)
    singletons = items.select(F.array("item").alias("items"), "n_baskets")
    pairs = count_containing(
        baskets, generate_next_candidates(singletons, ["n_baskets"])
    )
    for index, side in enumerate("ab"):
        freqs = items.select(
            F.col("item").alias(f"item_{side}"), F.col("freq").alias(f"freq_{side}")
        )
        pairs = pairs.withColumn(f"item_{side}", F.get("items", index)).join(
            freqs, f"item_{side}"
        )
    freq_product = F.col("freq_a").cast("double") * F.col("freq_b")
    lift = (F.col("n_baskets").cast("double") * F.col("freq") / freq_product).alias(
        "lift"
    )
    scored = pairs.select("item_a", "item_b", "freq_a", "freq_b", "freq", lift)
    return scored.filter(F.col("lift") < max_lift)


def tag_baskets(baskets: DataFrame, itemsets: DataFrame) -> DataFrame:
    """Tag each basket with its number of matching itemsets (`n_matched`) and the `largest` one.

    Ties are broken by the lowest `line_id`.
    """
    patterns = itemsets.select("items", F.col("items").alias("largest"), "line_id")
    priority = [-F.size("items"), F.col("line_id")]
    return find_best_matches(baskets, patterns, priority, with_count=True).drop(
        "line_id"
    )


def sweep_thresholds(baskets: DataFrame, permilles: Sequence[int]) -> DataFrame:
    """Count itemsets and rules for each support threshold and rounding mode in one mining run."""
    n_baskets = baskets.count()
    min_counts = {
        (permille, rounding): MinSupport(permille / 1000, rounding).count(n_baskets)
        for permille in permilles
        for rounding in ROUNDINGS
    }
    lowest_support = MinSupport.baskets(min(min_counts.values()))
    itemsets = frequent_itemsets(baskets, lowest_support, n_baskets=n_baskets)
    rows = [
        F.struct(
            F.lit(permille).alias("support_permille"),
            F.lit(rounding).alias("rounding"),
            F.lit(n_baskets).cast("long").alias("n_baskets"),
            *_aggregates_at_threshold(min_count),
        )
        for (permille, rounding), min_count in min_counts.items()
    ]
    return itemsets.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))


def find_thresholds_for_budgets(
    baskets: DataFrame, budgets: Sequence[int]
) -> DataFrame:
    """For each `budget`, find the lowest `min_count` that yields at most that many itemsets."""
    top_k = top_itemsets(baskets, max(budgets) + 1)
    counts = sorted(top_k.select("freq").toArrow()["freq"].to_pylist(), reverse=True)
    rows = [
        F.struct(
            F.lit(budget).alias("budget"),
            *_aggregates_at_threshold(
                counts[budget] + 1 if budget < len(counts) else 1
            ),
        )
        for budget in budgets
    ]
    return top_k.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))


def _aggregates_at_threshold(min_count: int) -> list[Column]:
    """Build aggregate expressions that summarise the itemsets meeting `min_count`."""
    size = F.when(F.col("freq") >= min_count, F.size("items"))
    return [
        F.lit(min_count).cast("long").alias("min_count"),
        F.count(size).alias("n_itemsets"),
        F.zeroifnull(F.max(size)).alias("max_items"),
        F.zeroifnull(F.sum(F.when(size > 1, size))).alias("n_rules"),
    ]
