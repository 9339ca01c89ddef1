"""Jobs that train a model, save it, and run inference with the saved model."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlode.functions.thresholds import Support
from cartlode.models import tastes
from cartlode.models.classifier import classify, learn_class_rules
from cartlode.models.item_vectors import learn_item_vectors, find_nearest_items
from cartlode.models.segments import segment_baskets
from cartlode.operators.estimates import estimate_supports, build_support_summary
from cartlode.operators.visits import filter_valid_scans
from cartlode.plans.staging import stage
from cartlode.sources.results import ResultFolder


def label_baskets(
    baskets: DataFrame, label_col: str, output: str, min_support: Support, max_size: int
) -> DataFrame:
    """Learn and save `class_rules` from the labelled baskets, then classify the unlabelled ones."""
    class_rules = learn_class_rules(baskets, label_col, min_support, max_size)
    saved_rules = ResultFolder(output).write_table("class_rules", class_rules)
    return classify(
        baskets.filter(F.col(label_col).isNull()).drop(label_col), saved_rules
    )


def find_segments(
    baskets: DataFrame, output: str, min_support: Support, n_segments: int
) -> DataFrame:
    """Assign each basket to a segment, and save segment sizes and centroids to `segments`."""
    segmentation = segment_baskets(baskets, min_support, n_segments)
    ResultFolder(output).write_table("segments", segmentation.segments)
    return segmentation.baskets


def find_neighbours(baskets: DataFrame, output: str, k: int) -> DataFrame:
    """Learn and save `item_vectors`, then return each item's `k` nearest neighbours."""
    item_vectors = ResultFolder(output).write_table(
        "item_vectors", learn_item_vectors(baskets)
    )
    return find_nearest_items(item_vectors, k)


def estimate_from_summary(
    baskets: DataFrame, itemsets: DataFrame, output: str
) -> DataFrame:
    """Save a `summary` of the baskets, and estimate itemset support counts from it alone."""
    summary = ResultFolder(output).write_table(
        "summary", build_support_summary(baskets)
    )
    return estimate_supports(summary, itemsets)


def recommend_long_tail(
    scans: DataFrame, cutoff: Column, output: str, k: int = 10, n_popular: int = 100
) -> DataFrame:
    """Recommend `k` long-tail items per shopper, training on the scans before `cutoff`.

    Saves the `model` and a `hits` table. For both the model and a popularity baseline, `hits`
    counts the recommendations purchased in the holdout period (at or after `cutoff`).
    """
    scans = filter_valid_scans(scans)
    folder = ResultFolder(output)
    long_tail = tastes.extract_long_tail(
        scans.filter(F.col("scanned_at") < cutoff), n_popular
    )
    model = folder.write_table("model", tastes.learn_item_similarities(long_tail))
    recommended = stage(tastes.recommend_by_similarity(long_tail, model, k))

    recs_by_method = {
        "model": recommended,
        "popularity": tastes.recommend_by_popularity(long_tail, k),
    }
    holdout_scans = scans.filter(F.col("scanned_at") >= cutoff)
    folder.write_table("hits", tastes.count_hits(recs_by_method, holdout_scans))
    return recommended
