"""Incremental maintenance of frequent itemsets as new baskets arrive.

A watch list has the columns `items`, `freq` and `n_baskets`. It stores exact counts for the
frequent itemsets and their negative border (infrequent itemsets whose proper subsets are all
frequent), omitting those that never occur. One wildcard row holds an upper bound for the items
too rare to be listed. Every other itemset is a superset of a border itemset, so it cannot become
frequent before that one does (Thomas et al., "An Efficient Algorithm for the Incremental Updation
of Association Rules in Large Databases", 1997).
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlode.functions.thresholds import MinSupport
from cartlode.operators.lattice import (
    SingleSource,
    GroupedSource,
    generate_next_candidates,
    generate_pair_candidates,
    settle,
)
from cartlode.operators.mining import reaching
from cartlode.plans.staging import stage


@dataclass(frozen=True)
class WatchListPolicy:
    """Update policy for a single watch list, or for one list per value of the `within` column."""

    support: MinSupport
    within: str | None = None

    @property
    def is_frequent(self) -> Column:
        return F.col("freq") >= self.support.count_column(F.col("n_baskets"))

    def advance(
        self, watch_list: DataFrame, batch: DataFrame, history: DataFrame
    ) -> DataFrame:
        """Update the non-empty watch lists with a batch that has new baskets for each of them.

        `history` holds all baskets for these lists, including `batch`. It is read only when border
        itemsets become frequent, and only to count their untracked supersets.
        """
        by = ["_group"] if self.within else []
        renames = {self.within: "_group"} if self.within else {}
        watch_list = stage(watch_list.withColumnsRenamed(renames))
        batch, history = (
            baskets.withColumnsRenamed(renames) for baskets in (batch, history)
        )
        totals = (
            watch_list.select(*by, "n_baskets")
            .distinct()
            .union(batch.groupBy(by).count())
        )
        totals = stage(totals.groupBy(by).agg(F.sum("n_baskets").alias("n_baskets")))
        source_cls, size = (
            (GroupedSource, totals) if by else (SingleSource, totals.first()[0])
        )

        candidates = self._with_absent_border(watch_list, batch, by)
        counts = source_cls(batch, size).count(
            candidates.join(totals, by) if by else candidates
        )
        counts = counts.withColumn("freq", F.col("so_far") + F.col("freq")).drop(
            "so_far"
        )
        support_filter = partial(reaching, self.support)
        updated = settle(
            source_cls(history, size), stage(counts), support_filter, keep_border=True
        )
        result = updated.filter((F.col("freq") > 0) | F.col("items").isNull()).drop(
            "is_edge"
        )
        return result.withColumnsRenamed(
            {alias: original for original, alias in renames.items()}
        )

    def _with_absent_border(
        self, watch_list: DataFrame, batch: DataFrame, by: list[str]
    ) -> DataFrame:
        """Return the batch's candidates with their previous count as `so_far` (0 if untracked)."""
        frequent = watch_list.filter(self.is_frequent)
        is_singleton = F.size("items") == 1
        border = generate_next_candidates(frequent.filter(~is_singleton), by)
        border = border.union(
            generate_pair_candidates(batch, frequent.filter(is_singleton), 1, by)
        )
        border = border.union(watch_list.select(*by, F.lit(None)).distinct())
        candidates = watch_list.withColumn("is_edge", ~self.is_frequent).unionByName(
            border.withColumns({"freq": F.lit(0), "is_edge": F.lit(True)}),
            allowMissingColumns=True,
        )
        agg_exprs = F.max("freq").alias("so_far"), F.min("is_edge").alias("is_edge")
        return stage(candidates.groupBy(*by, "items").agg(*agg_exprs))
