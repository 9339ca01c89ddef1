"""Evaluate association rules and the recommendations they produce."""

from collections.abc import Callable, Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlode.functions.text import has_content, split_tokens
from cartlode.functions.thresholds import MinSupport
from cartlode.operators.containment import (
    find_best_matches,
    count_containing,
    count_containing_any,
    count_containing_per,
)
from cartlode.operators.mining import frequent_itemsets
from cartlode.operators.recommend import (
    rules_to_patterns,
    recommend,
    recommend_in_file_order,
)
from cartlode.operators.rules import all_items, confidence_rules, itemsets_to_rules
from cartlode.plans.lookup import join_lookup
from cartlode.plans.staging import single_row_df, stage
from cartlode.sources.baskets import holds

_THRESHOLD_COLUMNS = ["support_permille", "confidence_percent"]


def evaluate_on_holdout(itemsets: DataFrame, test_baskets: DataFrame) -> DataFrame:
    """Return each rule derived from `itemsets` with its training `confidence` and test metrics."""
    train_counts = itemsets.select("items", F.col("freq").alias("learned"))
    test_counts = stage(count_containing(test_baskets, train_counts))
    antecedents = test_counts.select(
        F.col("items").alias("antecedent"),
        F.col("learned").alias("learned_matches"),
        F.col("freq").alias("test_matches"),
    )
    rules = itemsets_to_rules(test_counts).join(antecedents, "antecedent")
    return rules.select(
        "antecedent",
        "consequent",
        (F.col("learned") / F.col("learned_matches")).alias("confidence"),
        "test_matches",
        F.col("freq").alias("test_hits"),
        F.try_divide("freq", "test_matches").alias("test_confidence"),
    )


def recount_rules(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """Compute `freq`, `measured_score` and `confidence` for each rule line from the baskets.

    A metric is null when no basket contains the items in its denominator.
    """
    parts = {
        "whole": all_items(),
        "given": F.col("antecedent"),
        "then": F.array("consequent"),
    }
    items_by_part = F.map_from_arrays(F.lit(list(parts)), F.array(*parts.values()))
    patterns = rules.select("*", F.explode(items_by_part).alias("part", "items"))
    counts = (
        count_containing(baskets, patterns)
        .groupBy(rules.columns)
        .pivot("part", list(parts))
    )
    return counts.sum("freq").select(
        *rules.columns,
        F.col("whole").alias("freq"),
        F.try_divide("whole", "then").alias("measured_score"),
        F.try_divide("whole", "given").alias("confidence"),
    )


def find_rule_deviations(
    baskets: DataFrame,
    itemsets: DataFrame,
    by: str,
    min_sigmas: float,
    min_matches: int,
) -> DataFrame:
    """Find the `by` groups where a rule derived from `itemsets` has unusual confidence.

    Returns the rule with its overall `confidence`, the group's `n_matched` and `n_hits`, and
    `z_score`: observed hits minus those expected at that confidence, in standard deviations.
    """
    # Cluster by group so a task handles few groups at a time, while skewed groups are still split.
    clustered = (
        baskets.dropna(subset=[by]).hint("rebalance", by).sortWithinPartitions(by)
    )
    counts = stage(count_containing_per(clustered, itemsets.select("items"), by))
    rules = confidence_rules(itemsets).select(
        "antecedent",
        "consequent",
        "confidence",
        F.sort_array(all_items()).alias("items"),
    )
    antecedent_counts = counts.withColumnsRenamed(
        {"items": "antecedent", "freq": "n_matched"}
    )
    matched_rules = join_lookup(antecedent_counts, stage(rules), ["antecedent"])
    observed = matched_rules.join(
        counts.withColumnRenamed("freq", "n_hits"), [by, "items"], "left"
    )

    expected = F.col("n_matched") * F.col("confidence")
    z_score = F.try_divide(
        F.col("n_hits") - expected, F.sqrt(expected * (1 - F.col("confidence")))
    )
    scored = observed.fillna(0, ["n_hits"]).withColumn("z_score", z_score)
    is_outlier = (F.abs("z_score") >= min_sigmas) & (F.col("n_matched") >= min_matches)
    return scored.filter(is_outlier).drop("items")


def count_rule_usage(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """Count the baskets that each rule line matches (`n_matched`) and is selected for (`n_won`).

    `n_won_owned` counts the selections where the basket already contains the recommended item.
    """
    rules = stage(rules)
    match_counts = count_containing(baskets, rules_to_patterns(rules, "rule_line_id"))
    predictions = _with_is_owned(recommend_in_file_order, baskets, rules)
    win_counts = predictions.groupBy("rule_line_id").agg(
        F.count("*").alias("n_won"), F.count_if("is_owned").alias("n_won_owned")
    )
    usage = match_counts.select("rule_line_id", F.col("freq").alias("n_matched"))
    return usage.join(win_counts, "rule_line_id", "left").fillna(
        0, ["n_won", "n_won_owned"]
    )


def compute_coverage(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """Return `n_baskets`, `n_owned` and the score range for each recommended `item`."""
    predictions = _with_is_owned(recommend, baskets, rules).filter(
        F.col("antecedent_size") > 0
    )
    return predictions.groupBy("item").agg(
        F.count("*").alias("n_baskets"),
        F.count_if("is_owned").alias("n_owned"),
        F.min("score").alias("lowest_score"),
        F.max("score").alias("highest_score"),
    )


def hold_out_last_item(lines: DataFrame) -> DataFrame:
    """Build test cases by holding out each line's last item as `hidden`; the rest are `items`.

    Lines must list their items in the order they were added to the basket.
    """
    tokens = F.explode(F.array(split_tokens(F.col("line_text")))).alias("tokens")
    tokenized = lines.filter(has_content(F.col("line_text"))).select("line_id", tokens)
    held_out_item = F.element_at("tokens", -1)
    cases = tokenized.select(
        F.col("line_id").alias("basket_id"),
        F.array_except("tokens", F.array(held_out_item)).alias("items"),
        held_out_item.alias("hidden"),
    )
    return cases.filter(F.size("items") > 0)


def compute_hit_rates(
    cases: DataFrame, rules: DataFrame, metrics: Sequence[str]
) -> DataFrame:
    """For each `ranking` metric, count the cases with a prediction and the hits on `hidden`."""
    patterns = rules_to_patterns(rules, *metrics).unpivot(
        ["items", "consequent"], list(metrics), "ranking", "value"
    )
    priority = [-F.col("value"), -F.size("items"), F.col("consequent")]
    predictions = find_best_matches(
        cases, patterns, priority, per="ranking", unless_owned="consequent"
    )
    n_cases = F.lit(cases.count()).cast("long").alias("n_cases")
    is_hit = F.col("consequent") == F.col("hidden")
    rows = [
        F.struct(
            F.lit(metric).alias("ranking"),
            n_cases,
            F.count_if(F.col("ranking") == metric).alias("n_answered"),
            F.count_if((F.col("ranking") == metric) & is_hit).alias("n_hits"),
        )
        for metric in metrics
    ]
    return predictions.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))


def evaluate_threshold_grid(
    train: DataFrame, test: DataFrame, permilles: Sequence[int], percents: Sequence[int]
) -> DataFrame:
    """Return `n_rules`, `n_predicted` and `n_correct` for each minimum support and confidence.

    A prediction is a pair of a test basket and an item that a matching rule recommends for it. The
    whole grid takes one mining run and one pass over the test baskets.
    """
    rules = confidence_rules(
        frequent_itemsets(train, min(permilles) / 1000), min(percents) / 100
    )
    grid = F.array(
        *(
            F.struct(
                F.lit(permille).alias(_THRESHOLD_COLUMNS[0]),
                F.lit(percent).alias(_THRESHOLD_COLUMNS[1]),
            )
            for permille, percent in product(permilles, percents)
        )
    )
    min_count = F.lit(None)
    for permille in permilles:
        threshold = MinSupport(permille / 1000).count_column(F.col("n_baskets"))
        min_count = F.when(F.col("support_permille") == permille, threshold).otherwise(
            min_count
        )
    is_confident = F.col("freq") * 100 >= F.col("confidence_percent") * F.col(
        "antecedent_freq"
    )
    qualifying_rules = stage(
        rules.select("*", F.inline(grid)).filter(
            (F.col("freq") >= min_count) & is_confident
        )
    )

    counter_items = F.create_map(
        F.lit("n_predicted"), "antecedent", F.lit("n_correct"), all_items()
    )
    patterns = qualifying_rules.select(
        "*", F.explode(counter_items).alias("counter", "items")
    )
    test_counts = count_containing_any(
        test, patterns, [*_THRESHOLD_COLUMNS, "counter", "consequent"]
    )
    zero_counts = single_row_df(train.sparkSession).select(
        F.inline(grid), F.lit("n_rules"), F.lit(0)
    )
    counts = (
        test_counts.drop("consequent")
        .union(qualifying_rules.select(*_THRESHOLD_COLUMNS, F.lit("n_rules"), F.lit(1)))
        .union(zero_counts)
    )
    return counts.groupBy(_THRESHOLD_COLUMNS).agg(
        *(
            F.sum(
                F.when(F.col("counter") == counter, F.col("freq")).otherwise(0)
            ).alias(counter)
            for counter in ("n_rules", "n_predicted", "n_correct")
        )
    )


def _with_is_owned(
    recommender: Callable[[DataFrame, DataFrame], DataFrame],
    baskets: DataFrame,
    rules: DataFrame,
) -> DataFrame:
    """Run the recommender and add `is_owned`: whether the basket already contains the `item`."""
    predictions = recommender(baskets.withColumn("held", F.col("items")), rules)
    predictions = predictions.withColumnRenamed("held", "items")
    return predictions.withColumn("is_owned", holds(predictions, F.col("item")))
