"""Basket segmentation using k-means on binary frequent-item features."""

from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlode.functions.thresholds import Support
from cartlode.operators.items import explode_items
from cartlode.operators.pruning import prune_baskets
from cartlode.plans.limits import collect_if_small
from cartlode.plans.staging import stage


class Segmentation(NamedTuple):
    """The result of `segment_baskets`.

    Attributes:
        baskets: `basket_id`, its frequent `items`, `segment`.
        segments: `segment`, `n_baskets`, and `mean_vector`, a map from each item to the fraction
            of the segment's baskets that contain it, omitting zeros.
    """

    baskets: DataFrame
    segments: DataFrame


def segment_baskets(
    baskets: DataFrame,
    min_support: Support,
    n_segments: int,
    iterations: int = 10,
    seed: int = 1,
) -> Segmentation:
    """Cluster baskets into `n_segments`, training on deduplicated baskets weighted by count."""
    pruned = stage(prune_baskets(baskets, min_support).drop("n_dropped"))
    weighted_baskets = stage(pruned.groupBy("items").agg(F.count("*").alias("weight")))
    # There are at most (mean basket size / support) frequent items, regardless of the basket count.
    if (items := collect_if_small(explode_items(weighted_baskets).distinct())) is None:
        raise ValueError(
            f"too many items are frequent at {min_support} to be a segment's features"
        )
    vocabulary = sorted(items["item"].to_pylist())
    if not vocabulary:
        single_segment = {"segment": F.lit(0)}
        return Segmentation(
            pruned.withColumns(single_segment),
            _summarise_segments(weighted_baskets.withColumns(single_segment)),
        )

    vectorizer = CountVectorizerModel.from_vocabulary(vocabulary, "items", "features")
    kmeans = KMeans(
        k=n_segments,
        maxIter=iterations,
        seed=seed,
        weightCol="weight",
        predictionCol="segment",
    )
    model = kmeans.fit(vectorizer.transform(weighted_baskets))

    def assign_segments(df: DataFrame) -> DataFrame:
        return model.transform(vectorizer.transform(df)).drop("features")

    return Segmentation(
        assign_segments(pruned), _summarise_segments(assign_segments(weighted_baskets))
    )


def _summarise_segments(weighted_baskets: DataFrame) -> DataFrame:
    """Compute each segment's size and mean vector, using a null sentinel item to count baskets."""
    item = F.explode(F.concat("items", F.array(F.lit(None)))).alias("item")
    counts = (
        weighted_baskets.select("segment", "weight", item)
        .groupBy("segment", "item")
        .agg(F.sum("weight").alias("freq"))
    )
    entries = F.collect_list(
        F.when(F.col("item").isNotNull(), F.struct("item", "freq"))
    )
    segments = counts.groupBy("segment").agg(
        F.max("freq").alias("n_baskets"),
        F.map_from_entries(F.sort_array(entries)).alias("counts"),
    )
    mean_vector = F.transform_values(
        "counts", lambda _, freq: freq / F.col("n_baskets")
    )
    return segments.select("segment", "n_baskets", mean_vector.alias("mean_vector"))
