"""Expand a table of counted itemsets until it is guaranteed to contain every qualifying itemset.

Every subset of a frequent itemset is frequent (the Apriori property). The table therefore contains
all frequent itemsets once none of its border itemsets is frequent. Border itemsets (`is_edge`) are
those whose extensions have not been counted. The wildcard row (null `items`) is the border entry
that represents all unlisted items.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlode.operators.containment import count_containing, count_containing_per
from cartlode.operators.items import item_counts
from cartlode.operators.pairs import frequent_pairs
from cartlode.plans.limits import Limits
from cartlode.plans.lookup import join_lookup
from cartlode.plans.staging import stage

_log = logging.getLogger(__name__)


class BasketSource(Protocol):
    """One or more basket collections that are mined together.

    Attributes:
        labels: the columns that identify which collection a counted itemset belongs to.
        identity: the join keys used to exclude candidates that have already been counted.
    """

    baskets: DataFrame
    labels: tuple[str, ...]
    identity: tuple[str, ...]

    def count(self, candidates: DataFrame) -> DataFrame:
        """Return the candidates with their `labels` and `freq`."""

    def count_items(self, wildcards: DataFrame, min_count: int) -> DataFrame:
        """Count each `item` meeting `min_count` in the wildcards' collections; may return more."""


@dataclass(frozen=True)
class SingleSource:
    """A source that treats all baskets as one collection."""

    baskets: DataFrame
    n_baskets: int

    labels = ("n_baskets",)
    identity = ("items",)

    def count(self, candidates: DataFrame) -> DataFrame:
        return self._labelled(count_containing(self.baskets, candidates))

    def count_items(self, wildcards: DataFrame, min_count: int) -> DataFrame:
        return self._labelled(
            item_counts(self.baskets).filter(F.col("freq") >= min_count)
        )

    def _labelled(self, counts: DataFrame) -> DataFrame:
        return counts.withColumn("n_baskets", F.lit(self.n_baskets).cast("long"))


@dataclass(frozen=True)
class GroupedSource:
    """A source with one collection per `_group` value; `sizes` has each group's `n_baskets`."""

    baskets: DataFrame
    sizes: DataFrame

    labels = ("_group", "n_baskets")
    identity = ("_group", "items")

    def count(self, candidates: DataFrame) -> DataFrame:
        return count_containing(
            self._baskets_for(candidates), candidates, within="_group"
        )

    def count_items(self, wildcards: DataFrame, min_count: int) -> DataFrame:
        counts = item_counts(self._baskets_for(wildcards), self.labels)
        return counts.filter(F.col("freq") >= min_count)

    def joined_to(self, groups: DataFrame) -> DataFrame:
        counts = self.sizes.withColumnRenamed("n_baskets", "freq")
        return join_lookup(self.baskets, groups, ["_group"], key_counts=counts)

    def _baskets_for(self, itemsets: DataFrame) -> DataFrame:
        return self.joined_to(stage(itemsets.select(*self.labels).distinct()))


@dataclass(frozen=True)
class PeriodSource:
    """A source of overlapping periods; `spans` maps each `_group` to its `n_baskets` and `_slice`s.

    The candidates of all periods are counted once per slice and summed per period, so a basket
    is read once regardless of how many periods include it.
    """

    baskets: DataFrame
    spans: DataFrame

    labels = ("_group", "n_baskets")
    identity = ("items",)

    def count(self, candidates: DataFrame) -> DataFrame:
        slice_counts = count_containing_per(
            self.baskets, candidates.select("items").distinct(), "_slice"
        )
        non_border = candidates.filter(~F.col("is_edge")).select(
            "_group", "items", "is_edge"
        )
        counts = self._per_period(slice_counts, "items").join(
            non_border, ["_group", "items"], "left"
        )
        return counts.fillna(True, ["is_edge"])

    def count_items(self, wildcards: DataFrame, min_count: int) -> DataFrame:
        counts = item_counts(self.baskets, ["_slice"])
        with_totals = counts.withColumn(
            "overall", F.sum("freq").over(Window.partitionBy("item"))
        )
        return self._per_period(
            with_totals.filter(F.col("overall") >= min_count), "item"
        )

    def _per_period(self, counts: DataFrame, key: str) -> DataFrame:
        with_periods = join_lookup(counts, self.spans, ["_slice"])
        return with_periods.groupBy(*self.labels, key).agg(F.sum("freq").alias("freq"))


def settle(
    source: BasketSource,
    counted: DataFrame,
    accept: Callable[[DataFrame], DataFrame],
    max_size: int | None = None,
    keep_border: bool = False,
) -> DataFrame:
    """Expand the staged table `counted` until `accept` selects no border itemset, and return it.

    `accept` returns the qualifying rows, each with the `min_count` it had to meet. It must be
    downward closed (accept all subsets of an accepted itemset) and may only become stricter as
    rows are added. Each iteration takes one pass over the baskets; none is needed if the initial
    candidates are sufficient.

    With `keep_border`, the result also includes the wildcards and every itemset that occurs at
    least once and whose subsets are all accepted. It can then be passed to `settle` again after
    its counts have increased.
    """
    can_extend = F.lit(True) if max_size is None else _size() < max_size
    while True:
        accepted = accept(counted).filter(can_extend)
        border = accepted.filter("is_edge")
        thresholds = dict(border.groupBy(_size()).agg(F.min("min_count")).collect())
        if not thresholds:
            return counted if keep_border else counted.filter(_size() > 0)

        _log.info("the candidates so far may miss an itemset; taking another pass")
        if 0 in thresholds:
            # An unlisted item may qualify. Resolve that first, since it affects every extension.
            min_item_count = (thresholds[0] + 1) // 2 if keep_border else thresholds[0]
            counted = _expand_wildcards(
                source, counted, border.filter(_size() == 0), min_item_count
            )
        else:
            min_pair_count = 1 if keep_border and 1 in thresholds else thresholds.get(1)
            counted = _count_extension_candidates(
                source, counted, accepted, min_pair_count
            )


def _size() -> Column:
    """Return the itemset size, which is 0 for the wildcard."""
    return F.zeroifnull(F.array_size("items"))


def _expand_wildcards(
    source: BasketSource, counted: DataFrame, wildcards: DataFrame, min_count: int
) -> DataFrame:
    """Add items meeting `min_count` in the wildcards' collections and lower the wildcard bounds."""
    singletons = (
        source.count_items(wildcards, min_count)
        .withColumn("items", F.array("item"))
        .drop("item")
    )
    updated = wildcards.withColumn("freq", F.lit(min_count - 1)).select(counted.columns)
    unchanged = counted.filter(_size() == 0).join(
        wildcards, list(source.labels), "anti"
    )
    added = (
        _find_new_border_itemsets(source, singletons, counted)
        .unionByName(updated)
        .unionByName(unchanged)
    )
    return counted.filter(_size() > 0).unionByName(stage(added))


def _count_extension_candidates(
    source: BasketSource,
    counted: DataFrame,
    accepted: DataFrame,
    min_pair_count: int | None,
) -> DataFrame:
    """Count one-item extensions of accepted itemsets; pairs only if `min_pair_count` is set."""
    labels = list(source.labels)
    if not isinstance(source, SingleSource):
        active_groups = accepted.filter("is_edge").select(labels).distinct()
        accepted = stage(accepted.join(active_groups, labels, "semi"))
    candidates = generate_next_candidates(accepted.filter(_size() > 1), labels)
    if min_pair_count:
        singletons = accepted.filter(_size() == 1)
        candidates = candidates.union(
            generate_pair_candidates(source.baskets, singletons, min_pair_count, labels)
        )
    added = stage(_find_new_border_itemsets(source, candidates, counted))
    extended = counted.withColumn("is_edge", _size() == 0)
    return (
        extended
        if added.isEmpty()
        else extended.unionByName(stage(source.count(added)))
    )


def _find_new_border_itemsets(
    source: BasketSource, itemsets: DataFrame, counted: DataFrame
) -> DataFrame:
    uncounted = itemsets.join(counted, list(source.identity), "anti")
    return uncounted.withColumn("is_edge", F.lit(True))


def generate_pair_candidates(
    baskets: DataFrame, singletons: DataFrame, min_count: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return a superset of the pairs of `singletons` that meet `min_count`, per `by` group.

    With many items, most pairs never co-occur, so candidates are derived from the baskets.
    """
    members = singletons.select(*by, F.get("items", 0).alias("item"))
    items = members.select("item").distinct()
    if items.count() <= Limits.of(baskets.sparkSession).few_items:
        return generate_next_candidates(singletons, by)
    pairs = frequent_pairs(baskets, min_count, among=items)
    members = stage(members)
    pairs = join_lookup(pairs, members.withColumnRenamed("item", "item_a"), ["item_a"])
    pairs = join_lookup(
        pairs, members.withColumnRenamed("item", "item_b"), [*by, "item_b"]
    )
    return pairs.select(*by, F.array("item_a", "item_b").alias("items"))


def generate_next_candidates(itemsets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Generate the (k+1)-itemsets whose k-item subsets are all in `itemsets`, per `by` group.

    An itemset can be extended by the suffix items common to all of its immediate subsets. Suffix
    lists contain only frequent items, so their length is bounded by the support threshold rather
    than by the number of baskets.
    """
    last_item = F.element_at("items", -1)
    suffixes = itemsets.groupBy(
        *by, F.array_remove("items", last_item).alias("subset")
    ).agg(F.collect_list(last_item).alias("followers"))
    subsets = itemsets.select(
        *by, "items", F.explode("items").alias("left_out")
    ).select(*by, "items", F.array_remove("items", F.col("left_out")).alias("subset"))
    suffix_lists = (
        subsets.join(suffixes, [*by, "subset"])
        .groupBy(*by, "items")
        .agg(
            F.collect_list(F.filter("followers", lambda item: item > last_item)).alias(
                "lists"
            )
        )
        .filter(F.size("lists") == F.size("items"))
    )
    common_suffixes = F.reduce(
        "lists", F.col("lists")[0].cast("array<string>"), F.array_intersect
    )
    extended = suffix_lists.select(
        *by, "items", F.explode(common_suffixes).alias("added")
    )
    return extended.select(*by, F.array_append("items", F.col("added")).alias("items"))
