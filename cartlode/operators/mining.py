"""Exact frequent itemset mining using sampling and negative border verification.

1. Generate candidates by mining a bounded-size sample at a lowered support threshold.
2. Count all candidates against the full dataset in one distributed pass.
3. Use the counts to verify completeness or generate further candidates (see `lattice.settle`).

All reported counts come from the full dataset, so an unrepresentative sample affects runtime but
not results. Unlike in a prefix-tree miner, no task receives all baskets containing an item, so very
common items cause no skew, and an ungrouped dataset is mined without shuffling its baskets.

Based on Toivonen, "Sampling Large Databases for Association Rules" (1996).
"""

import logging
import math
from collections.abc import Callable, Iterator
from contextlib import nullcontext
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartlode.functions.formats import format_itemset
from cartlode.functions.thresholds import MinSupport, Support
from cartlode.kernels import lattice as kernels
from cartlode.operators.lattice import SingleSource, GroupedSource, PeriodSource, settle
from cartlode.plans.limits import Limits
from cartlode.plans.lookup import join_lookup
from cartlode.plans.staging import cached, single_row_df, stage
from cartlode.sources.baskets import holds, require_baskets, with_item_lists

# Samples are sized so that an itemset at the support threshold occurs about this many times.
_PILOT_HITS = 500
_SAMPLE_BYTES = 128 << 20
_SAMPLE_SEED = 1

_log = logging.getLogger(__name__)


def frequent_itemsets(
    baskets: DataFrame,
    min_support: Support,
    max_size: int | None = None,
    *,
    n_baskets: int | None = None,
    cache: bool = False,
) -> DataFrame:
    """Return all non-empty itemsets that meet `min_support` as `items`, `freq` and `n_baskets`.

    The baskets are scanned three times, but only one scan processes all their items.

    Args:
        max_size: Maximum number of items per itemset.
        n_baskets: Exact basket count, if known. Saves one scan.
        cache: Cache the baskets during the call. Useful if they are expensive to recompute.
    """
    support = MinSupport.of(min_support)
    limits = Limits.of(baskets.sparkSession)
    baskets = require_baskets(baskets)
    search = _search(support, max_size, limits)
    with cached(baskets) if cache else nullcontext():
        source = SingleSource(
            baskets, baskets.count() if n_baskets is None else n_baskets
        )
        counted = _generate_and_count_candidates(source, support, search)
        counted = settle(source, counted, partial(reaching, support), max_size)
    return reaching(support, counted).select("items", "freq", "n_baskets")


def itemsets_with_border(baskets: DataFrame, support: MinSupport) -> DataFrame:
    """Return the frequent itemsets together with their negative border (see `settle`)."""
    source = SingleSource(require_baskets(baskets), baskets.count())
    search = _search(support, None, Limits.of(baskets.sparkSession))
    counted = _generate_and_count_candidates(source, support, search)
    return settle(source, counted, partial(reaching, support), keep_border=True).drop(
        "is_edge"
    )


def free_itemsets(baskets: DataFrame, min_support: Support) -> DataFrame:
    """Return frequent singletons and frequent itemsets with lower support than every proper subset.

    This property is downward closed, so an itemset with the same count as a subset is not
    extended. For n items that always co-occur, only pairs are explored instead of 2^n subsets.
    """
    support, limits = MinSupport.of(min_support), Limits.of(baskets.sparkSession)
    subset_stats, is_rarer = None, ~F.col("freq").eqNullSafe(F.col("least"))

    def filter_free(counted: DataFrame) -> DataFrame:
        nonlocal subset_stats
        subset_stats = stage(_with_subset_counts(reaching(support, counted)))
        return subset_stats.where(is_rarer)

    source = SingleSource(require_baskets(baskets), baskets.count())
    search = partial(_search(support, None, limits), free_only=True)
    settle(source, _generate_and_count_candidates(source, support, search), filter_free)
    is_free = is_rarer & (F.size("items") == F.col("n_subsets"))
    return subset_stats.where(is_free | (F.size("items") == 1)).select(
        "items", "freq", "n_baskets"
    )


def _with_subset_counts(itemsets: DataFrame) -> DataFrame:
    """Add the number of immediate subsets found (`n_subsets`) and their minimum count (`least`)."""
    subsets = itemsets.select(
        F.col("items").alias("subset"), F.col("freq").alias("subset_freq")
    )
    exploded = itemsets.withColumn("left_out", F.explode_outer("items"))
    exploded = exploded.withColumn("subset", F.array_remove("items", F.col("left_out")))
    empty_set_freq = F.when(F.size("subset") == 0, F.col("n_baskets"))
    return (
        exploded.join(subsets, "subset", "left")
        .groupBy(itemsets.columns)
        .agg(
            F.min(F.coalesce("subset_freq", empty_set_freq)).alias("least"),
            F.count("subset_freq").alias("n_subsets"),
        )
    )


def frequent_itemsets_by(
    baskets: DataFrame, by: str, min_support: Support, max_size: int | None = None
) -> DataFrame:
    """Mine frequent itemsets per non-null value of `by`, with a threshold based on group size.

    Small groups are batched into shared tasks. For a large group, even one with most of the
    baskets, candidates come from a sample and counting is distributed according to group size.
    """
    support = MinSupport.of(min_support)
    limits = Limits.of(baskets.sparkSession)
    grouped = require_baskets(baskets).dropna(subset=[by])
    baskets = grouped.select("basket_id", "items", F.col(by).alias("_group"))
    source = GroupedSource(
        baskets, stage(baskets.groupBy("_group").agg(F.count("*").alias("n_baskets")))
    )
    max_unsampled = max(1, limits.task_baskets // 4)
    sample_size = min(_compute_sample_size(support.share, limits), max_unsampled)
    is_large = F.col("n_baskets") > max_unsampled
    n_rows, n_large = source.sizes.agg(
        F.sum(F.least("n_baskets", F.lit(max_unsampled))), F.count_if(is_large)
    ).first()

    if n_large:
        sizes = source.sizes.withColumn(
            "n_baskets", F.when(is_large, F.col("n_baskets"))
        )
        rows = source.joined_to(sizes).where(
            F.col("n_baskets").isNull() | _is_sampled(sample_size)
        )
    else:
        rows = baskets.withColumn("n_baskets", F.lit(None).cast("long"))
    counted = stage(
        _run_partitioned_search(rows, n_rows or 0, _search(support, max_size, limits))
    )
    if n_large:
        candidates = _with_wildcards(
            counted.where(is_large), source.sizes.where(is_large)
        )
        counted = counted.where(~is_large).unionByName(stage(source.count(candidates)))

    counted = settle(source, counted, partial(reaching, support), max_size)
    return reaching(support, counted).select(
        F.col("_group").alias(by), "items", "freq", "n_baskets"
    )


def itemsets_by_period(
    baskets: DataFrame,
    slice_column: str,
    assign_periods: Callable[[DataFrame], DataFrame],
    min_support: Support,
    keep_border: bool = False,
) -> DataFrame:
    """Mine possibly overlapping periods, such as sliding windows, in one shared pass.

    Args:
        slice_column: Basket column identifying the time slices that form periods, such as weeks.
        assign_periods: Adds `period` to a DataFrame of slices, with one row per (slice, period).
        keep_border: Also return each period's negative border (see `settle`).

    Returns `period`, `items`, `freq`, `n_baskets` and `is_frequent`. An itemset that is frequent
    in any period has a row for every period in which it occurs.
    """
    support = MinSupport.of(min_support)
    limits = Limits.of(baskets.sparkSession)
    slices = assign_periods(
        baskets.dropna(subset=[slice_column]).groupBy(slice_column).count()
    )
    period_slices = stage(
        slices.groupBy(F.col("period").alias("_group"))
        .agg(
            F.sum("count").alias("n_baskets"),
            F.collect_list(slice_column).alias("_slice"),
        )
        .withColumn("_slice", F.explode("_slice"))
    )
    baskets = baskets.select("basket_id", "items", F.col(slice_column).alias("_slice"))
    source = PeriodSource(baskets, period_slices)
    sample_size = _compute_sample_size(support.share, limits)
    periods = period_slices.drop("_slice").distinct()

    samples = join_lookup(baskets, period_slices, ["_slice"]).where(
        _is_sampled(sample_size)
    )
    candidates = _run_partitioned_search(
        samples, periods.count() * sample_size, _search(support, None, limits)
    )
    counted = stage(source.count(stage(_with_wildcards(candidates, periods))))
    return settle(
        source, counted, partial(reaching, support), keep_border=keep_border
    ).select(
        F.col("_group").alias("period"),
        "items",
        "freq",
        "n_baskets",
        (F.col("freq") >= support.count_column(F.col("n_baskets"))).alias(
            "is_frequent"
        ),
    )


def top_order() -> list[Column]:
    """Return sort keys: descending frequency, then size, then text. Subsets precede supersets."""
    return [F.desc("freq"), F.size("items"), format_itemset()]


def top_itemsets(baskets: DataFrame, k: int, min_size: int = 1) -> DataFrame:
    """Return the top `k` itemsets with at least `min_size` items, ranked by `top_order`.

    No support threshold is needed. Only the current best itemsets are extended, so cost scales
    with `k` even where a slightly lower threshold would cause a combinatorial explosion.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    limits = Limits.of(baskets.sparkSession)
    is_eligible = F.zeroifnull(F.array_size("items")) >= min_size

    def get_top_k(counted: DataFrame) -> DataFrame:
        return (
            counted.where(is_eligible & (F.col("freq") > 0))
            .orderBy(*top_order())
            .limit(k)
        )

    def filter_extendable(counted: DataFrame) -> DataFrame:
        top_k = stage(get_top_k(counted))
        n_found, lowest_freq = top_k.agg(F.count("*"), F.min("freq")).first()
        min_count = lowest_freq if n_found == k else 1
        below_min_size = counted.where(~is_eligible & (F.col("freq") >= min_count))
        return top_k.unionByName(below_min_size).withColumn(
            "min_count", F.lit(min_count)
        )

    source = SingleSource(require_baskets(baskets), baskets.count())
    search = partial(
        kernels.explore_top,
        k=k,
        min_size=min_size,
        max_candidates=limits.task_candidates,
    )
    counted = _count_initial_candidates(
        source, max(1, limits.task_baskets // 4), search
    )
    return stage(
        get_top_k(settle(source, counted, filter_extendable)).select(
            "items", "freq", "n_baskets"
        )
    )


def itemsets_containing(
    baskets: DataFrame, item: str, min_support: Support
) -> DataFrame:
    """Return frequent itemsets containing `item` as `items`, `freq` and the item's `item_freq`.

    Only baskets containing the item are mined, using the threshold for the full dataset.
    """
    contains_item = holds(baskets, F.lit(item))
    n_baskets, item_freq = baskets.agg(F.count("*"), F.count_if(contains_item)).first()
    min_count = MinSupport.of(min_support).count(n_baskets)
    item_baskets = with_item_lists(baskets.where(contains_item))
    projected = item_baskets.withColumn("items", F.array_remove("items", item))
    extensions = frequent_itemsets(
        projected, MinSupport.baskets(min_count), n_baskets=item_freq
    )
    empty_itemset = baskets.sparkSession.range(
        int(item_freq >= min_count), numPartitions=1
    ).select(F.array().alias("items"), F.lit(item_freq).alias("freq"))
    itemsets = extensions.drop("n_baskets").unionByName(empty_itemset)
    return itemsets.select(
        F.sort_array(F.array_append("items", item)).alias("items"),
        "freq",
        F.lit(item_freq).cast("long").alias("item_freq"),
    )


_SearchFn = Callable[[pa.Table], Iterator[pa.Table]]


def _search(support: MinSupport, max_size: int | None, limits: Limits) -> _SearchFn:
    if max_size is not None and max_size < 1:
        raise ValueError(f"max_size must be at least 1, got {max_size}")
    return partial(
        kernels.explore,
        min_count=support.count,
        max_size=max_size,
        max_candidates=limits.task_candidates,
    )


def _generate_and_count_candidates(
    source: SingleSource, support: MinSupport, search: _SearchFn
) -> DataFrame:
    min_count = support.count(source.n_baskets)
    _log.info(
        "mining the itemsets in %d or more of %d baskets", min_count, source.n_baskets
    )
    # A larger sample yields fewer candidates to count, which is worthwhile on large datasets.
    target_hits = min(max(min_count // 100, _PILOT_HITS), 4 * _PILOT_HITS)
    limits = Limits.of(source.baskets.sparkSession)
    sample_size = _compute_sample_size(
        min_count / max(source.n_baskets, 1), limits, target_hits
    )
    return _count_initial_candidates(source, sample_size, search)


def _count_initial_candidates(
    source: SingleSource, sample_size: int, search: _SearchFn
) -> DataFrame:
    """Generate candidates from a sample and count them against the full dataset."""
    sample = source.baskets.sample(
        min(1.0, sample_size / max(source.n_baskets, 1)), _SAMPLE_SEED
    )
    group_cols = {
        "_group": F.lit(""),
        "n_baskets": F.lit(source.n_baskets).cast("long"),
    }
    candidates = _run_partitioned_search(
        sample.withColumns(group_cols), sample_size, search, _SAMPLE_BYTES
    ).drop(*group_cols)
    return stage(
        source.count(_with_wildcards(candidates, single_row_df(sample.sparkSession)))
    )


def _run_partitioned_search(
    rows: DataFrame, n_rows: int, search: _SearchFn, max_bytes=math.inf
) -> DataFrame:
    """Run `search` on groups of bounded size, hashed into buckets to balance load across tasks.

    Samples only generate candidates, so those with very long baskets can be capped at `max_bytes`.
    """
    spark = rows.sparkSession
    result_fields = StructType.fromDDL(
        "n_baskets long, items array<string>, freq long, is_edge boolean"
    )
    schema = StructType([rows.schema["_group"], *result_fields]).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def search_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered, n_bytes = [], 0
        for batch in batches:
            if n_bytes < max_bytes:
                buffered.append(batch)
                n_bytes += batch.nbytes
        for level in search(pa.Table.from_batches(buffered).combine_chunks()):
            yield from level.cast(arrow_schema).to_batches()

    n_buckets = max(
        4 * spark.sparkContext.defaultParallelism,
        math.ceil(n_rows / Limits.of(spark).task_baskets),
    )
    bucket = F.pmod(F.xxhash64("_group"), n_buckets).alias("_bundle")
    buckets = rows.select(bucket, "_group", "n_baskets", "items").groupBy("_bundle")
    return buckets.applyInArrow(search_bucket, schema).withColumn(
        "items", F.sort_array("items")
    )


def _with_wildcards(candidates: DataFrame, groups: DataFrame) -> DataFrame:
    wildcards = groups.withColumn("is_edge", F.lit(True))
    return candidates.drop("freq").unionByName(wildcards, allowMissingColumns=True)


def _compute_sample_size(
    support_fraction: float, limits: Limits, target_hits: int = _PILOT_HITS
) -> int:
    return math.ceil(
        target_hits / max(support_fraction, target_hits / limits.task_baskets)
    )


def _is_sampled(sample_size: int) -> Column:
    return F.rand(_SAMPLE_SEED) * F.col("n_baskets") < sample_size


def reaching(support: MinSupport, counted: DataFrame) -> DataFrame:
    """Add the `min_count` threshold for each row's `n_baskets` and keep rows that meet it."""
    counted = counted.withColumn("min_count", support.count_column(F.col("n_baskets")))
    return counted.where(F.col("freq") >= F.col("min_count"))
