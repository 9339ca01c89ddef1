"""Distributed connected components for graphs with nodes of any orderable type."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlode.kernels.graphs import contract
from cartlode.plans.limits import Limits
from cartlode.plans.lookup import join_lookup
from cartlode.plans.staging import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to the smallest node in its component, returned as `parent`.

    `edges` must be a staged two-column DataFrame. Component roots have no output row. Each task
    first contracts the edges in its partition. The remaining edges are merged with the large-star
    and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
    The number of iterations grows only logarithmically with path length.
    """
    edges = edges.toDF("node", "parent")
    n_tasks = edges.count() // Limits.of(edges.sparkSession).task_baskets + 1
    edges = stage(
        edges.coalesce(n_tasks).mapInArrow(contract, edges.schema.toNullable())
    )
    while not _is_star_forest(edges):
        min_parents = _get_min_parents(edges).withColumnRenamed("node", "parent")
        ancestors = join_lookup(edges, min_parents, ["parent"], "left")
        edges = stage(
            ancestors.select("node", F.coalesce("lowest", "parent").alias("parent"))
        )

        joined = join_lookup(edges, _get_min_parents(edges), ["node"])
        child = F.when(F.col("parent") == F.col("lowest"), F.col("node")).otherwise(
            F.col("parent")
        )
        edges = stage(joined.select(child, "lowest").toDF("node", "parent").distinct())
    return edges


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return stage(edges.groupBy("node").agg(F.min("parent").alias("lowest")))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has at most one parent and every parent is a root."""
    occurrences = edges.select("node").union(edges.select("parent").distinct())
    return occurrences.groupBy("node").count().filter(F.col("count") > 1).isEmpty()
