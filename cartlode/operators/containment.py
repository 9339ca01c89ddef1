"""Set containment joins for counting pattern support and finding each basket's best match."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartlode.kernels import counting, matching
from cartlode.plans.limits import collect_if_small
from cartlode.plans.pattern_join import BroadcastPatterns, distribute_patterns
from cartlode.sources.baskets import require_baskets


def count_containing(
    baskets: DataFrame, itemsets: DataFrame, *, within: str | None = None
) -> DataFrame:
    """Return `itemsets` with `freq`, the number of baskets that contain all of a row's `items`.

    Rows with a zero count are kept. Each task counts its own baskets, so only partial counts are
    shuffled.

    A row with null `items` is a wildcard. Its `freq` is an upper bound on the count of any single
    item that appears in no itemset of its group, which is far cheaper than counting each such item.

    Args:
        within: grouping column in both DataFrames; an itemset is counted only within its group.
    """
    patterns = distribute_patterns(itemsets.drop("freq"), within)
    partial_counts, _ = patterns.meet(
        require_baskets(baskets).select(
            "basket_id", "items", *([within] if within else [])
        ),
        partial(counting.count, within=within),
        StructType().add("_pattern", "long").add("freq", "long"),
    )
    zero_counts = patterns.numbers().withColumn("freq", F.lit(0))
    totals = (
        partial_counts.union(zero_counts)
        .groupBy("_pattern")
        .agg(F.sum("freq").alias("freq"))
    )
    return patterns.describe(totals)


def count_containing_per(
    baskets: DataFrame, itemsets: DataFrame, per: str
) -> DataFrame:
    """Like `count_containing`, but return one row per co-occurring itemset and value of `per`.

    `per` should be a basket column with low cardinality in each partition, such as the day.
    """
    patterns = distribute_patterns(itemsets.drop("freq"))
    counts, _ = patterns.meet(
        baskets.select("basket_id", "items", per),
        partial(counting.count_per, per=per),
        _fields(baskets, [per]).add("_pattern", "long").add("freq", "long"),
    )
    return patterns.describe(
        counts.groupBy("_pattern", per).agg(F.sum("freq").alias("freq"))
    )


def count_containing_any(
    baskets: DataFrame, itemsets: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Count the baskets that contain at least one itemset of each `by` group.

    Returns the non-null columns `by` and `freq`. Groups with a zero count are omitted.
    """
    baskets = baskets.select("basket_id", "items")
    itemsets = itemsets.select("items", *by, F.to_json(F.struct(*by)).alias("_set"))
    collected = collect_if_small(itemsets)
    if collected is None:
        counts = find_best_matches(
            baskets, itemsets, [F.lit(0)], per="_set"
        ).withColumn("freq", F.lit(1))
    else:
        kernel = partial(counting.count_any, by="_set")
        schema = _fields(itemsets, by)
        patterns = BroadcastPatterns(itemsets, collected)
        counts = patterns.meet(baskets, kernel, schema.add("freq", "long")).rows
    return (
        counts.filter(F.col("freq") > 0).groupBy(*by).agg(F.sum("freq").alias("freq"))
    )


def compute_closures(baskets: DataFrame, itemsets: DataFrame) -> DataFrame:
    """Return the closure (`items`) and `freq` of each itemset that occurs in the baskets.

    The closure is the set of items common to all baskets that contain the itemset.
    """
    partial_counts, _ = distribute_patterns(itemsets.select("items")).meet(
        require_baskets(baskets).select("basket_id", "items"),
        counting.implied_items,
        StructType.fromDDL("_pattern long, item string, freq long"),
    )
    # An item missing from any matching basket has a lower count than the itemset's own items.
    totals = partial_counts.groupBy("_pattern", "item").agg(F.sum("freq").alias("freq"))
    counts = F.map_from_entries(F.collect_list(F.struct("item", "freq"))).alias(
        "counts"
    )
    by_pattern = totals.groupBy("_pattern").agg(counts, F.max("freq").alias("freq"))
    closure = F.map_keys(F.map_filter("counts", lambda _, freq: freq == F.col("freq")))
    return by_pattern.select(F.sort_array(closure).alias("items"), "freq")


def find_best_matches(
    baskets: DataFrame,
    patterns: DataFrame,
    priority: Sequence[Column],
    *,
    within: str | None = None,
    per: str | None = None,
    top: int | None = None,
    unless_owned: str | None = None,
    with_count: bool = False,
) -> DataFrame:
    """Join each basket to the first pattern, by ascending `priority`, whose `items` it contains.

    The result has the columns of both DataFrames except `items`. Unmatched baskets are kept, with
    null pattern columns. Matches are reduced within each task and never fully materialised.

    Args:
        priority: sort keys, as non-null numeric or string expressions over `patterns`.
        within: grouping column in both DataFrames; a basket matches only patterns in its group.
        per: pattern column. If set, return the best match for each of its values, omitting values
            with no match.
        top: with `per`, keep this many best rows per basket and number them as `match_rank`.
        unless_owned: pattern column naming an item that the basket must not contain.
        with_count: add `n_matched`, the number of matching patterns the best was chosen from.
    """
    if top is not None and (top < 1 or with_count or not per):
        raise ValueError("top must be at least 1, needs per, and excludes with_count")
    basket_cols = [name for name in require_baskets(baskets).columns if name != "items"]
    pattern_cols = [name for name in patterns.columns if name not in ("items", within)]
    sort_keys = {f"_priority{position}": key for position, key in enumerate(priority)}
    patterns, payload_cols = patterns.withColumns(sort_keys), [
        *sort_keys,
        *pattern_cols,
    ]
    schema = StructType(
        [*_fields(baskets, basket_cols), *_fields(patterns, payload_cols)]
    )
    search = matching.MatchOptions(
        list(sort_keys), payload_cols, within, per, top, unless_owned, with_count
    )
    matches, is_sharded = distribute_patterns(patterns, within).meet(
        baskets,
        partial(matching.first_matches, search=search),
        schema.add("match_rank", "integer") if top else schema.add("n_matched", "long"),
    )
    if is_sharded:
        matches = _merge_shard_matches(matches, basket_cols, search)
    metric_cols = ["match_rank"] if top else ["n_matched"] if with_count else []
    return matches.select(*basket_cols, *pattern_cols, *metric_cols)


def _merge_shard_matches(
    matches: DataFrame, basket_cols: list[str], search: matching.MatchOptions
) -> DataFrame:
    """Merge each basket's partial results across pattern shards."""
    # The payload starts with the priority columns, so the minimum struct is the best match.
    best = F.min(
        F.when(F.col(search.priority[0]).isNotNull(), F.struct(*search.payload))
    )
    by_basket = matches.groupBy(*basket_cols, *([search.per] if search.per else []))
    if not search.top:
        merged = by_basket.agg(
            best.alias("_best"), F.sum("n_matched").alias("n_matched")
        )
        return merged.select(*basket_cols, "_best.*", "n_matched")
    rank = (
        F.row_number()
        .over(Window.partitionBy("basket_id").orderBy("_best"))
        .alias("match_rank")
    )
    ranked = by_basket.agg(best.alias("_best")).select(*basket_cols, "_best.*", rank)
    return ranked.filter(F.col("match_rank") <= search.top)


def _fields(df: DataFrame, names: Sequence[str]) -> StructType:
    return StructType([df.schema[name] for name in names]).toNullable()
