"""Classify baskets with class association rules, which map an itemset to a label."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlode.functions.thresholds import MinSupport, Support
from cartlode.operators.containment import find_best_matches, count_containing_per
from cartlode.operators.mining import frequent_itemsets


def learn_class_rules(
    baskets: DataFrame, label_col: str, min_support: Support, max_size: int
) -> DataFrame:
    """Mine rules `items` -> `predicted_label`, with their `confidence`, from labelled baskets.

    An itemset and a label form a rule if their joint support reaches `min_support`. A default rule,
    with no items and null confidence, predicts the most frequent label for unmatched baskets.
    """
    training = baskets.dropna(subset=[label_col]).withColumnRenamed(
        label_col, "predicted_label"
    )
    itemsets = frequent_itemsets(training, min_support, max_size).withColumnRenamed(
        "freq", "total"
    )
    confidence = (F.col("freq") / F.col("total")).alias("confidence")
    rules = (
        count_containing_per(training, itemsets, "predicted_label")
        .filter(
            F.col("freq") >= MinSupport.of(min_support).count_column(F.col("n_baskets"))
        )
        .select("items", "predicted_label", confidence)
    )
    label_counts = training.groupBy("predicted_label").count()
    most_frequent_label = label_counts.orderBy(
        F.desc("count"), "predicted_label"
    ).limit(1)
    default_rule = most_frequent_label.select(
        F.array().alias("items"), "predicted_label"
    )
    return rules.unionByName(default_rule, allowMissingColumns=True)


def classify(baskets: DataFrame, class_rules: DataFrame) -> DataFrame:
    """Add the `predicted_label` and `confidence` of each basket's most confident matching rule."""
    priority = [-F.zeroifnull("confidence"), F.col("predicted_label")]
    return find_best_matches(baskets, class_rules, priority)
