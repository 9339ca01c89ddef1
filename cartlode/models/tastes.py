"""Long-tail recommendations using item-to-item collaborative filtering.

For each long-tail item, the model stores the other items that its buyers purchase most often. The
most popular items are left to association rules, as they say little about individual preferences.
"""

from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlode.operators.items import number_items
from cartlode.operators.pairs import top_partners
from cartlode.plans.lookup import join_lookup
from cartlode.plans.staging import stage
from cartlode.sources.baskets import baskets_from_rows

_MIN_SHARED_BUYERS = 2
# Added to an item's buyer count to down-weight chance co-occurrences among very few buyers.
_SHRINKAGE = 5


class LongTail(NamedTuple):
    """Purchases with the most popular items excluded.

    Attributes:
        items: `item` and `place`, its popularity rank within the long tail, starting at 1.
        owned: `shopper_id`, `item`, `place`, `n_buyers` and `n_owned`, the number of long-tail
            items that the shopper bought.
        shoppers: every `shopper_id`, including those who bought only popular items.
    """

    items: DataFrame
    owned: DataFrame
    shoppers: DataFrame


def extract_long_tail(purchases: DataFrame, n_popular: int) -> LongTail:
    """Exclude the `n_popular` items with the most buyers from rows of `shopper_id`, `item`."""
    distinct_purchases = stage(purchases.select("shopper_id", "item").distinct())
    ranked_items = number_items(
        distinct_purchases.groupBy("item").agg(F.count("*").alias("freq")), "rank"
    )
    tail_rank = (F.col("rank") - n_popular).alias("place")
    tail_items = ranked_items.select(
        "item", tail_rank, F.col("freq").alias("n_buyers")
    ).filter("place > 0")
    tail_purchases = stage(
        join_lookup(distinct_purchases, tail_items, ["item"], key_counts=ranked_items)
    )
    history_sizes = stage(
        tail_purchases.groupBy("shopper_id").agg(F.count("*").alias("freq"))
    )
    tail_purchases = join_lookup(
        tail_purchases, history_sizes, ["shopper_id"], key_counts=history_sizes
    )
    shoppers = distinct_purchases.select("shopper_id").distinct()
    return LongTail(
        tail_items.drop("n_buyers"),
        tail_purchases.withColumnRenamed("freq", "n_owned"),
        shoppers,
    )


def learn_item_similarities(tail: LongTail, n_neighbours: int = 20) -> DataFrame:
    """Compute each item's top co-purchased items, as rows of `item`, `partner` and `weight`.

    Uses full purchase histories. Items with a single buyer can have no neighbours and are filtered
    out first, so even a shared store card's history is bounded by the regular catalogue's size.
    """
    eligible_purchases = tail.owned.filter(F.col("n_buyers") >= _MIN_SHARED_BUYERS)
    histories = stage(baskets_from_rows(eligible_purchases, "shopper_id", "item"))
    neighbours = top_partners(histories, n_neighbours, _MIN_SHARED_BUYERS)
    weight = F.col("freq") / (F.col("item_freq") + _SHRINKAGE)
    return neighbours.select("item", "partner", weight.alias("weight"))


def recommend_by_similarity(tail: LongTail, model: DataFrame, k: int) -> DataFrame:
    """Recommend the top `k` new items per shopper with `item_rank`, falling back to popularity."""
    partner_ranks = tail.items.toDF("partner", "suggested")
    model = stage(join_lookup(model, partner_ranks, ["partner"]).drop("partner"))
    candidates = join_lookup(tail.owned, model, ["item"]).select(
        "shopper_id", F.col("suggested").alias("place"), "weight"
    )
    return _top_k_new_items(
        tail, candidates.unionByName(_get_popular_candidates(tail, k)), k
    )


def recommend_by_popularity(tail: LongTail, k: int) -> DataFrame:
    """Recommend the `k` most popular new long-tail items per shopper, as a baseline."""
    return _top_k_new_items(tail, _get_popular_candidates(tail, k), k)


def count_hits(
    recommendations: Mapping[str, DataFrame], later_purchases: DataFrame
) -> DataFrame:
    """Count `n_hits` per `recommender`: the recommended items that the shopper later bought."""
    join_keys = ["shopper_id", "item"]
    tagged_dfs = (
        df.withColumn("name", F.lit(name)) for name, df in recommendations.items()
    )
    hits = reduce(DataFrame.union, tagged_dfs).join(
        later_purchases.select(join_keys).distinct(), join_keys
    )
    hit_counts = {
        name: F.count_if(F.col("name") == name).alias(name) for name in recommendations
    }
    return hits.agg(*hit_counts.values()).unpivot(
        [], list(hit_counts), "recommender", "n_hits"
    )


def _get_popular_candidates(tail: LongTail, k: int) -> DataFrame:
    """Return candidate ranks that include each shopper's `k` most popular unpurchased items.

    Each such item is in the top `k`, or at most `k` ranks after a high-ranking purchased item.
    """
    top_purchases = tail.owned.filter(F.col("place") < F.col("n_owned") + k).select(
        "shopper_id", "place"
    )
    start_ranks = top_purchases.union(tail.shoppers.withColumn("place", F.lit(0)))
    next_ranks = F.explode(F.sequence(F.col("place") + 1, F.col("place") + k))
    candidates = start_ranks.select(
        "shopper_id", next_ranks.alias("place"), F.lit(0.0).alias("weight")
    )
    return candidates.filter(F.col("place") <= tail.items.count())


def _top_k_new_items(tail: LongTail, candidates: DataFrame, k: int) -> DataFrame:
    join_keys = ["shopper_id", "place"]
    # Sum as decimals so that ties do not depend on task completion order.
    score = F.sum(F.col("weight").cast("decimal(8,7)")).alias("strength")
    unpurchased = (
        candidates.groupBy(join_keys).agg(score).join(tail.owned, join_keys, "anti")
    )
    rank_window = Window.partitionBy("shopper_id").orderBy(F.desc("strength"), "place")
    ranked = unpurchased.withColumn("item_rank", F.row_number().over(rank_window))
    top_items = join_lookup(
        ranked.filter(F.col("item_rank") <= k), tail.items, ["place"]
    )
    return top_items.select("shopper_id", "item_rank", "item")
