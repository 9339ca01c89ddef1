"""Group items by the connected components of the item link graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlode.plans.components import connected_components
from cartlode.plans.lookup import join_lookup
from cartlode.plans.staging import stage


def find_item_components(edges: DataFrame) -> DataFrame:
    """Find the connected component of each item in `edges` (`item_a`, `item_b`).

    Returns `item`, `group_item`, `group_size` and `n_links`. `group_item` is the component's first
    item in code-point order.
    """
    edges = stage(edges.select("item_a", "item_b").hint("rebalance", "item_a"))
    components = connected_components(edges)
    component_sizes = stage(
        components.groupBy("parent").agg((F.count("*") + 1).alias("freq"))
    )
    members = components.unionByName(
        component_sizes.select("parent", F.col("parent").alias("node"))
    )
    item_components = join_lookup(
        members, component_sizes, ["parent"], key_counts=component_sizes
    ).select(
        F.col("node").alias("item"),
        F.col("parent").alias("group_item"),
        F.col("freq").alias("group_size"),
    )
    endpoints = edges.select(F.explode(F.array("item_a", "item_b")).alias("item"))
    return item_components.join(
        endpoints.groupBy("item").agg(F.count("*").alias("n_links")), "item"
    )
