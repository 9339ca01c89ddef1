"""Streaming queries. Each runs until all available input has been processed."""

from pyspark.sql import DataFrame, SparkSession

from cartlode.functions.thresholds import DEFAULT_SUPPORT
from cartlode.operators.mining import frequent_itemsets
from cartlode.operators.rules import scored_rules
from cartlode.plans.staging import new_staging_path
from cartlode.queries.common import SMALL_GROUP_SUPPORT, Output, itemset, line_id
from cartlode.sources.dataset import Dataset
from cartlode.streaming import counts, recommend
from cartlode.streaming.visits import VisitTracker
from cartlode.streaming.windows import SlidingItemsets


def stream_recommend(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Recommend one item for each incoming user basket using precomputed rules."""
    output = output or new_staging_path(spark, "line-recommender")
    dataset = Dataset(spark, data_dir)
    rules = scored_rules(frequent_itemsets(dataset.baskets(), DEFAULT_SUPPORT))
    job = recommend.LineRecommender(spark, output, rules)
    return job.catch_up(dataset.stream("user_lines")).select(line_id(), "item", "score")


def stream_recommend_weekly_rules(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Recommend one item for each incoming user basket using rules recomputed weekly."""
    output = output or new_staging_path(spark, "weekly-rules")
    dataset = Dataset(spark, data_dir)
    history = dataset.baskets("basket_lines", "received_at")
    job = recommend.WeeklyRuleRecommender(spark, output, history, SMALL_GROUP_SUPPORT)
    return job.catch_up(dataset.stream("user_lines")).select(
        line_id(), "rules_as_of", "item", "score"
    )


def stream_open_basket_recommend(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Maintain a recommendation for each open checkout basket using manually curated rules."""
    output = output or new_staging_path(spark, "open-baskets")
    dataset = Dataset(spark, data_dir)
    job = recommend.OpenBasketRecommender(spark, output, dataset.kept_rules())
    return job.catch_up(dataset.stream("basket_scans")).select(
        "basket_id", "n_items", "item", "score"
    )


def stream_item_support(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Compute running item support from scans, counting each item once per basket."""
    output = output or new_staging_path(spark, "item-support")
    job = counts.ItemSupport(spark, output, DEFAULT_SUPPORT)
    return job.catch_up(Dataset(spark, data_dir).stream("basket_scans"))


def stream_daily_itemset_support(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Compute the support of saved itemsets per sale date as basket lines arrive."""
    output = output or new_staging_path(spark, "daily-support")
    dataset = Dataset(spark, data_dir)
    job = counts.DailyItemsetSupport(spark, output, dataset.listed_itemsets())
    daily_support = job.catch_up(dataset.stream("basket_lines"))
    return daily_support.select("sale_date", itemset(), "freq", "support")


def stream_cart_itemset_support(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Maintain counts of saved itemsets in active carts as carts are updated and deleted."""
    output = output or new_staging_path(spark, "cart-support")
    dataset = Dataset(spark, data_dir)
    job = counts.CartItemsetSupport(spark, output, dataset.listed_itemsets())
    return job.catch_up(dataset.stream("cart_versions")).select(itemset(), "freq")


def stream_rule_monitor(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Track the weekly confidence of saved rules on incoming baskets and flag weak rules."""
    output = output or new_staging_path(spark, "rule-monitor")
    dataset = Dataset(spark, data_dir)
    job = counts.RuleMonitor(spark, output, dataset.kept_rules())
    return job.catch_up(dataset.stream("basket_lines"))


def stream_sliding_itemsets(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Maintain the frequent itemsets of each four-week sliding window as baskets arrive."""
    output = output or new_staging_path(spark, "sliding-itemsets")
    job = SlidingItemsets(spark, output, SMALL_GROUP_SUPPORT)
    itemsets = job.catch_up(Dataset(spark, data_dir).stream("basket_lines"))
    return itemsets.select("window_start", itemset(), "freq", "n_baskets")


def stream_session_baskets(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Sessionize each shopper's scans into baskets, splitting on gaps longer than 30 minutes."""
    output = output or new_staging_path(spark, "visits")
    job = VisitTracker(spark, output)
    visits = job.catch_up(Dataset(spark, data_dir).stream("basket_scans"))
    return visits.select("shopper_id", "started_at", "ended_at", "n_scans", itemset())
