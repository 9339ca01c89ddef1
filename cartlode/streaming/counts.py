"""Running counts of items, itemsets and rules. Each batch is added to the totals exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlode.functions.dates import week_start
from cartlode.functions.thresholds import MinSupport, Support
from cartlode.jobs.carts import CartTable
from cartlode.operators.containment import count_containing_per
from cartlode.operators.rules import all_items
from cartlode.operators.trends import count_with_totals
from cartlode.plans.lookup import join_lookup
from cartlode.plans.staging import stage
from cartlode.sources.baskets import parse_baskets
from cartlode.sources.tables import KeyedTable
from cartlode.streaming.job import StreamJob, deduplicate_stream


class ItemSupport(StreamJob):
    """Tracks each item's `freq`, `support` and `is_frequent` across baskets in a scan stream."""

    is_stateful = True

    # Sentinel item for the total basket count. Real items are never empty, so it cannot collide.
    _ANY_ITEM = ""

    def __init__(self, spark: SparkSession, folder: str, min_support: Support) -> None:
        super().__init__(spark, folder)
        self._support = MinSupport.of(min_support)
        self._counts = KeyedTable(
            spark, f"{folder}/counts", "item string, freq bigint", ["item"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        item = F.explode(F.array("item", F.lit(self._ANY_ITEM))).alias("item")
        return deduplicate_stream(
            stream.filter(F.col("item") != "").select("basket_id", item)
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        _increment_totals(
            self._counts,
            batch_id,
            batch_df.groupBy("item").agg(F.count("*").alias("freq")),
        )

    def result(self) -> DataFrame:
        counts = self._counts.read()
        is_total = F.col("item") == self._ANY_ITEM
        n_baskets = counts.filter(is_total).agg(F.sum("freq")).first()[0] or 0
        return counts.filter(~is_total).withColumns(
            {
                "support": F.try_divide("freq", F.lit(n_baskets)),
                "is_frequent": F.col("freq") >= self._support.count(n_baskets),
            }
        )


class DailyItemsetSupport(StreamJob):
    """Tracks `freq` and `support` of distinct `itemsets` by `sale_date`, including late data."""

    def __init__(self, spark: SparkSession, folder: str, itemsets: DataFrame) -> None:
        super().__init__(spark, folder)
        self._itemsets = self._pinned("itemsets", itemsets.select("items"))
        schema = "sale_date date, items array<string>, freq bigint"
        self._counts = KeyedTable(
            spark, f"{folder}/counts", schema, ["sale_date", "items"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        sale_date = F.to_date("sold_at").alias("sale_date")
        return parse_baskets(stream.select("line_id", "line_text", sale_date))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        _increment_totals(
            self._counts,
            batch_id,
            count_with_totals(batch_df, self._itemsets, "sale_date"),
        )

    def result(self) -> DataFrame:
        counts = self._counts.read()
        is_total = F.size("items") == 0
        totals = counts.filter(is_total).select(
            "sale_date", F.col("freq").alias("total")
        )
        return join_lookup(counts.filter(~is_total), totals, ["sale_date"]).select(
            "sale_date",
            "items",
            "freq",
            (F.col("freq") / F.col("total")).alias("support"),
        )


class RuleMonitor(StreamJob):
    """Tracks each rule line's confidence by week of sale.

    A rule is flagged `is_weak` for a week if it matches at least `min_matches` baskets and its
    confidence is below `min_confidence`.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: DataFrame,
        min_matches: int = 20,
        min_confidence: float = 0.1,
    ) -> None:
        super().__init__(spark, folder)
        self._min_matches = min_matches
        self._min_confidence = min_confidence
        patterns = F.array("antecedent", all_items())
        pattern = F.posexplode(patterns).alias("with_consequent", "items")
        self._patterns = self._pinned("rules", rules.select("rule_line_id", pattern))
        schema = "rule_line_id bigint, week_start date, n_matched bigint, n_hits bigint"
        key = ["rule_line_id", "week_start"]
        self._figures = KeyedTable(spark, f"{folder}/figures", schema, key)

    def prepare(self, stream: DataFrame) -> DataFrame:
        week = week_start("sold_at").alias("week_start")
        return parse_baskets(
            stream.dropna(subset=["sold_at"]).select("line_id", "line_text", week)
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        counts = count_containing_per(batch_df, self._patterns, "week_start")
        metrics = counts.groupBy(self._figures.key).agg(
            F.sum(F.col("freq") * (1 - F.col("with_consequent"))).alias("n_matched"),
            F.sum(F.col("freq") * F.col("with_consequent")).alias("n_hits"),
        )
        _increment_totals(self._figures, batch_id, metrics)

    def result(self) -> DataFrame:
        confidence = F.col("n_hits") / F.col("n_matched")
        is_weak = (F.col("n_matched") >= self._min_matches) & (
            confidence < self._min_confidence
        )
        return self._figures.read().withColumns(
            {"confidence": confidence, "is_weak": is_weak}
        )


class CartItemsetSupport(StreamJob):
    """Tracks `freq` of distinct `itemsets` in active carts, recounting only changed carts."""

    def __init__(self, spark: SparkSession, folder: str, itemsets: DataFrame) -> None:
        super().__init__(spark, folder)
        self._itemsets = self._pinned("itemsets", itemsets.select("items"))
        self._carts = CartTable(spark, f"{folder}/carts")
        schema = "items array<string>, freq bigint"
        self._counts = KeyedTable(spark, f"{folder}/counts", schema, ["items"])

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._carts.merge(batch_id, batch_df)
        counts = count_containing_per(
            self._carts.effect_of(batch_id), self._itemsets, "sign"
        )
        net_change = F.sum(F.col("sign") * F.col("freq")).alias("freq")
        _increment_totals(
            self._counts, batch_id, counts.groupBy("items").agg(net_change)
        )

    def result(self) -> DataFrame:
        return self._itemsets.join(self._counts.read(), "items", "left").fillna(
            0, ["freq"]
        )


def _increment_totals(table: KeyedTable, batch_id: int, increments: DataFrame) -> None:
    """Add `increments`, which has one row per key, to the stored totals."""
    if table.version(before=batch_id):
        increments = stage(increments)
        stored_df = table.read(before=batch_id, matching=increments.select(table.key))
        sums = [
            F.sum(name).alias(name)
            for name in increments.columns
            if name not in table.key
        ]
        increments = stored_df.unionByName(increments).groupBy(table.key).agg(*sums)
    table.merge(batch_id, increments)
