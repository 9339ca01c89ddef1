"""Queries for item co-occurrence, affinity and substitution."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlode.operators import itemsets
from cartlode.operators.affinity import find_item_components
from cartlode.operators.cover import greedy_cover
from cartlode.operators.mining import frequent_itemsets
from cartlode.operators.pairs import overlapping_pairs, top_partners
from cartlode.queries.common import itemset
from cartlode.sources.dataset import Dataset


def bought_together_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five co-purchased items for each item, including long-tail items."""
    partners = top_partners(Dataset(spark, data_dir).baskets(), k=5, min_count=2)
    confidence = (F.col("freq") / F.col("item_freq")).alias("confidence")
    return partners.select("item", "partner_rank", "partner", "freq", confidence)


def substitute_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely substitutes: pairs of frequent items with lift below 0.5."""
    return itemsets.substitute_pairs(
        Dataset(spark, data_dir).baskets(), 0.05, max_lift=0.5
    )


def rare_item_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find item pairs with high Jaccard similarity, including those with very low support."""
    return overlapping_pairs(
        Dataset(spark, data_dir).baskets(), min_count=5, min_overlap=0.5
    )


def item_affinity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of items linked by a Jaccard similarity of at least 0.25."""
    baskets = Dataset(spark, data_dir).baskets()
    return find_item_components(
        overlapping_pairs(baskets, min_count=3, min_overlap=0.25)
    )


def greedy_pair_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select 12 frequent pairs, each covering the most baskets not yet covered."""
    baskets = Dataset(spark, data_dir).baskets()
    candidates = frequent_itemsets(baskets, 0.05, max_size=2).filter(
        F.size("items") == 2
    )
    selected_pairs = greedy_cover(baskets, candidates, n_picks=12)
    return selected_pairs.select(
        "pick_number", itemset(), "newly_covered", "total_covered"
    )
