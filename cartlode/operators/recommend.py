"""Rule-based item recommendations. A rule matches a basket that contains its antecedent."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlode.operators.containment import find_best_matches
from cartlode.operators.rules import all_items, rank_rules, rule_order
from cartlode.plans.lookup import join_lookup
from cartlode.plans.staging import stage
from cartlode.sources.baskets import baskets_from_rows

# Sentinel item returned when no rule matches a basket.
NO_ITEM = "0"


def rules_to_patterns(rules: DataFrame, *columns: str) -> DataFrame:
    """Convert rules to patterns for `find_best_matches`, keeping `consequent` and `columns`."""
    return rules.select(F.col("antecedent").alias("items"), "consequent", *columns)


def recommend(
    baskets: DataFrame,
    rules: DataFrame,
    measure: str = "score",
    within: str | None = None,
) -> DataFrame:
    """Add the `item`, measure and `antecedent_size` of each basket's best matching rule.

    The item may already be in the basket. Unmatched baskets get `NO_ITEM` and zeros. If `within`
    names a column in both DataFrames, baskets only match rules from the same group.
    """
    group_cols = [within] if within else []
    # Rules with the same antecedent match the same baskets, so keep only the best one.
    best_rule = F.min(F.struct((-F.col(measure)).alias("loss"), "consequent")).alias(
        "best"
    )
    candidates = (
        # This is a sort-based aggregation; a leading hash key avoids most full array comparisons.
        rules.groupBy(F.xxhash64(*group_cols, "antecedent"), *group_cols, "antecedent")
        .agg(best_rule)
        .select(
            *group_cols,
            F.col("antecedent").alias("items"),
            "best.consequent",
            (-F.col("best.loss")).alias(measure),
            F.size("antecedent").alias("antecedent_size"),
        )
    )
    matches = find_best_matches(
        baskets, candidates, rule_order(measure, "items"), within=within
    )
    return _with_defaults(matches, measure).fillna(0, ["antecedent_size"])


def recommend_in_file_order(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the `item`, `score` and `rule_line_id` of each basket's first match in file order."""
    patterns = rules_to_patterns(rules, "score", "rule_line_id")
    return _with_defaults(
        find_best_matches(baskets, patterns, [F.col("rule_line_id")]), "score"
    )


def recommend_with_fallback(
    baskets: DataFrame, group_rules: DataFrame, global_rules: DataFrame, within: str
) -> DataFrame:
    """Recommend from each basket's group rules, falling back to global rules if none match.

    Returns `basket_id`, `item`, `score` and the flags `from_group` and `is_matched`.
    """
    recommendation = F.struct(
        "item", "score", (F.col("antecedent_size") > 0).alias("is_matched")
    )
    # Pass a copy of the items through the first lookup so both lookups share one basket scan.
    with_items_copy = baskets.select(
        "basket_id", within, "items", F.col("items").alias("carried")
    )
    group_matches = recommend(with_items_copy, group_rules, within=within).select(
        "basket_id", F.col("carried").alias("items"), recommendation.alias("own")
    )
    from_group = F.col("own.is_matched")
    selected = (
        F.when(from_group, F.col("own")).otherwise(recommendation).alias("chosen")
    )
    combined = recommend(group_matches, global_rules).select(
        "basket_id", from_group.alias("from_group"), selected
    )
    return combined.select("basket_id", "from_group", "chosen.*")


def recommend_new_items(
    baskets: DataFrame, rules: DataFrame, k: int, measure: str = "confidence"
) -> DataFrame:
    """Return the top `k` items not in each basket: `item`, its highest measure and `item_rank`."""
    matches = find_best_matches(
        baskets,
        rules_to_patterns(rules, measure),
        [-F.col(measure), F.col("consequent")],
        per="consequent",
        top=k,
        unless_owned="consequent",
    )
    return matches.withColumnsRenamed({"consequent": "item", "match_rank": "item_rank"})


def find_target_shoppers(purchases: DataFrame, rules: DataFrame) -> DataFrame:
    """Find the items that rules recommend to each shopper, excluding those already purchased.

    `purchases` has `shopper_id` and `item` columns. Returns those columns with `n_rules` and the
    highest `confidence`. Purchase histories are filtered to items referenced by a rule, so they
    stay small even for a hot key such as a loyalty card shared by a whole store.
    """
    rules = stage(rules)
    rule_item = F.explode(all_items()).alias("item")
    valid_purchases = purchases.select("shopper_id", "item").dropna()
    relevant = join_lookup(
        valid_purchases, stage(rules.select(rule_item).distinct()), ["item"]
    )
    matches = find_best_matches(
        baskets_from_rows(relevant, "shopper_id", "item"),
        rules_to_patterns(rules, "confidence"),
        [-F.col("confidence")],
        per="consequent",
        unless_owned="consequent",
        with_count=True,
    )
    column_mapping = {
        "basket_id": "shopper_id",
        "consequent": "item",
        "n_matched": "n_rules",
    }
    return matches.withColumnsRenamed(column_mapping)


def explain_basket(
    rules: DataFrame, basket: Iterable[str], measure: str = "score"
) -> DataFrame:
    """Return all rules matching `basket` with `match_rank`, or one `NO_ITEM` row if none match."""
    basket_items = F.lit(list(basket)).cast("array<string>")
    matching = rules.filter(F.size(F.array_except("antecedent", basket_items)) == 0)
    matching = stage(matching.select("antecedent", "consequent", measure))
    if matching.isEmpty():
        matching = rules.sparkSession.createDataFrame(
            [([], NO_ITEM, 0.0)], matching.schema
        )
    return rank_rules(matching, "match_rank", measure).orderBy(*rule_order(measure))


def _with_defaults(matches: DataFrame, measure: str) -> DataFrame:
    return matches.withColumnRenamed("consequent", "item").fillna(
        {"item": NO_ITEM, measure: 0.0}
    )
