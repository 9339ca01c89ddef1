"""Queries that train and apply models on basket data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlode.functions.dates import timestamp_literal
from cartlode.functions.thresholds import DEFAULT_SUPPORT
from cartlode.jobs import learning
from cartlode.plans.staging import new_staging_path
from cartlode.queries.common import HOLDOUT_START, Output, line_id
from cartlode.sources.dataset import Dataset


def rule_classifier(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Predict a label for each unlabelled specimen, using rules of up to three traits."""
    output = output or new_staging_path(spark, "classifier")
    specimens = Dataset(spark, data_dir).baskets("trait_lines", "class_label")
    predictions = learning.label_baskets(
        specimens, "class_label", output, 0.02, max_size=3
    )
    return predictions.select(line_id(), "predicted_label", "confidence")


def shopper_taste_recommender(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Recommend ten long-tail items (too rare for rules) based on each shopper's preferences."""
    output = output or new_staging_path(spark, "tastes")
    scans = Dataset(spark, data_dir).table("basket_scans")
    return learning.recommend_long_tail(scans, timestamp_literal(HOLDOUT_START), output)


def basket_segments(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Cluster baskets into eight shopping-trip segments that can be mined separately."""
    output = output or new_staging_path(spark, "segments")
    baskets = Dataset(spark, data_dir).baskets()
    assignments = learning.find_segments(baskets, output, DEFAULT_SUPPORT, n_segments=8)
    return assignments.select(line_id(), F.size("items").alias("n_frequent"), "segment")


def item_vector_neighbours(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Find each item's five nearest neighbours by embedding, as a fallback when no rule matches."""
    output = output or new_staging_path(spark, "item-vectors")
    baskets = Dataset(spark, data_dir).baskets()
    return learning.find_neighbours(baskets, output, k=5)
