"""Queries that generate and evaluate rule-based recommendations for user baskets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlode.functions.dates import timestamp_literal
from cartlode.functions.formats import format_itemset
from cartlode.functions.thresholds import DEFAULT_SUPPORT
from cartlode.jobs.recommendation import mine_and_recommend, recommend_from_rule_file
from cartlode.operators import evaluation
from cartlode.operators.chaining import forward_chain_rules
from cartlode.operators.mining import frequent_itemsets, frequent_itemsets_by
from cartlode.operators.recommend import (
    recommend,
    recommend_new_items,
    recommend_with_fallback,
    find_target_shoppers,
)
from cartlode.operators.rules import association_rules, confidence_rules, scored_rules
from cartlode.plans.staging import new_staging_path
from cartlode.queries.common import (
    BRAND_SUPPORT,
    HOLDOUT_START,
    SMALL_GROUP_SUPPORT,
    Output,
    antecedent,
    line_id,
)
from cartlode.sources.dataset import Dataset


def mine_rules_recommend_job(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Run the main job: mine and rank rules, then recommend one item per user basket."""
    output = output or new_staging_path(spark, "recommendations")
    dataset = Dataset(spark, data_dir)
    basket_lines = dataset.table("basket_lines")
    user_lines = dataset.table("user_lines")
    recommendations = mine_and_recommend(spark, basket_lines, user_lines, output)
    return recommendations.select(line_id(), "item", "score", "antecedent_size")


def recommend_from_rule_file_job(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Recommend one item per user basket from the curated rule file, prioritized by line order."""
    output = output or new_staging_path(spark, "recommendations")
    dataset = Dataset(spark, data_dir)
    recommendations = recommend_from_rule_file(
        spark, dataset.table("rule_lines"), dataset.table("user_lines"), output
    )
    return recommendations.select(
        line_id(), "output_line", "item", "score", "rule_line_id"
    )


def recommend_by_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend one item per user basket from rules at 2% support, ranked by confidence."""
    dataset = Dataset(spark, data_dir)
    rules = confidence_rules(frequent_itemsets(dataset.baskets(), 0.02))
    recommendations = recommend(dataset.baskets("user_lines"), rules, "confidence")
    return recommendations.select(line_id(), "item", "confidence", "antecedent_size")


def recommend_top_new_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to three items not already in each user basket, using rules at 5% support."""
    dataset = Dataset(spark, data_dir)
    rules = confidence_rules(frequent_itemsets(dataset.baskets(), 0.05))
    recommendations = recommend_new_items(dataset.baskets("user_lines"), rules, k=3)
    return recommendations.select(line_id(), "item_rank", "item", "confidence")


def recommend_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend one item per user basket from its store's rules, falling back to global rules."""
    dataset = Dataset(spark, data_dir)
    baskets = dataset.baskets("basket_lines", "store_id")
    recommendations = recommend_with_fallback(
        dataset.baskets("user_lines", "store_id"),
        scored_rules(
            frequent_itemsets_by(baskets, "store_id", SMALL_GROUP_SUPPORT), ["store_id"]
        ),
        scored_rules(frequent_itemsets(baskets, SMALL_GROUP_SUPPORT)),
        within="store_id",
    )
    source = (
        F.when(F.col("from_group"), "store")
        .when(F.col("is_matched"), "all")
        .otherwise("none")
    )
    return recommendations.select(
        line_id(), source.alias("rule_source"), "item", "score"
    )


def order_brand_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend one brand per warehouse order using the highest-scoring matching brand rule."""
    orders = Dataset(spark, data_dir).order_brands()
    recommendations = recommend(
        orders, scored_rules(frequent_itemsets(orders, BRAND_SUPPORT))
    )
    return recommendations.select(
        F.col("basket_id").alias("l_orderkey"), "item", "score"
    )


def recommendation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the main job's recommendations per item and how many are already in the basket."""
    dataset = Dataset(spark, data_dir)
    rules = scored_rules(frequent_itemsets(dataset.baskets(), DEFAULT_SUPPORT))
    return evaluation.compute_coverage(dataset.baskets("user_lines"), rules)


def item_target_shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shoppers whose history matches a high-confidence rule for an item they never bought."""
    dataset = Dataset(spark, data_dir)
    rules = confidence_rules(
        frequent_itemsets(dataset.baskets(), 0.05), min_confidence=0.8
    )
    targets = find_target_shoppers(dataset.table("basket_scans"), rules)
    return targets.select("item", "shopper_id", "n_rules", "confidence")


def rule_chain_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return items added to each user basket by forward chaining saved rules with score >= 0.6."""
    dataset = Dataset(spark, data_dir)
    high_score_rules = dataset.kept_rules().filter(F.col("score") >= 0.6)
    return forward_chain_rules(dataset.baskets("user_lines"), high_score_rules).select(
        line_id(),
        format_itemset("gained").alias("added_items"),
        F.size("gained").alias("n_added"),
        F.col("n_steps").alias("n_rounds"),
    )


def rule_usage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each saved rule is used, to identify ineffective rules.

    Reports matches, selections, and selections whose consequent is already in the basket.
    """
    dataset = Dataset(spark, data_dir)
    return evaluation.count_rule_usage(
        dataset.baskets("user_lines"), dataset.kept_rules()
    )


def rule_holdout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate rules mined at 5% support on a holdout set of later baskets."""
    train, test = _train_test_split(spark, data_dir)
    metrics = evaluation.evaluate_on_holdout(frequent_itemsets(train, 0.05), test)
    return metrics.withColumn("antecedent", antecedent())


def rule_recommender_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hit rates of score and confidence rankings on each user's held-out last item."""
    dataset = Dataset(spark, data_dir)
    rules = association_rules(frequent_itemsets(dataset.baskets(), DEFAULT_SUPPORT))
    holdout_cases = evaluation.hold_out_last_item(dataset.table("user_lines"))
    return evaluation.compute_hit_rates(holdout_cases, rules, ["score", "confidence"])


def tune_rule_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a 3x3 grid of support and confidence thresholds on the holdout set."""
    train, test = _train_test_split(spark, data_dir)
    return evaluation.evaluate_threshold_grid(
        train, test, permilles=[30, 50, 92], percents=[50, 70, 90]
    )


def _train_test_split(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    baskets = Dataset(spark, data_dir).baskets("basket_lines", "sold_at")
    is_train = F.col("sold_at") < timestamp_literal(HOLDOUT_START)
    return baskets.filter(is_train), baskets.filter(~is_train)
