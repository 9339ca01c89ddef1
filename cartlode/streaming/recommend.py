"""Streaming recommendations for incoming baskets."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlode.functions.dates import week_start
from cartlode.functions.thresholds import Support
from cartlode.operators.mining import itemsets_by_period
from cartlode.operators.recommend import recommend, recommend_in_file_order
from cartlode.operators.rules import scored_rules
from cartlode.plans.staging import single_row_df, stage
from cartlode.sources.baskets import parse_baskets, scan_baskets
from cartlode.sources.tables import AppendTable, KeyedTable
from cartlode.streaming.job import StreamJob, collect_distinct_dates

_RECOMMENDATION_COLUMNS = "basket_id bigint, item string, score double"


class LineRecommender(StreamJob):
    """Appends one recommendation per incoming user line, using a fixed set of rules."""

    def __init__(self, spark: SparkSession, folder: str, rules: DataFrame) -> None:
        super().__init__(spark, folder)
        self._rules = stage(rules)
        self._answers = AppendTable(
            spark, f"{folder}/recommendations", _RECOMMENDATION_COLUMNS
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return parse_baskets(stream.select("line_id", "line_text"))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._answers.append(batch_id, recommend(batch_df, self._rules))

    def result(self) -> DataFrame:
        return self._answers.read()


class WeeklyRuleRecommender(StreamJob):
    """Recommends for each user line using rules from `history` baskets received before its week.

    A week's rules are mined when its first line arrives, and are versioned with that Monday as
    `rules_as_of`. New weeks in the same batch share one pass over the history. Pass `history` as
    a callable if its files change while the stream is running.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        history: DataFrame | Callable[[], DataFrame],
        min_support: Support,
    ) -> None:
        super().__init__(spark, folder)
        self._history = history
        self._min_support = min_support
        rule_schema = "antecedent array<string>, consequent string, score double, rules_as_of date"
        self.rules = AppendTable(spark, f"{folder}/rules", rule_schema, "rules_as_of")
        # Track versions separately, since a version may contain no rules.
        self._versions = AppendTable(spark, f"{folder}/versions", "rules_as_of date")
        self._answers = AppendTable(
            spark,
            f"{folder}/recommendations",
            f"{_RECOMMENDATION_COLUMNS}, rules_as_of date",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        week = week_start("received_at").alias("rules_as_of")
        return parse_baskets(stream.select("line_id", "line_text", week))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        weeks = collect_distinct_dates(batch_df, "rules_as_of")
        new_weeks = weeks - collect_distinct_dates(
            self._versions.read(before=batch_id), "rules_as_of"
        )
        if new_weeks:
            self.rules.append(batch_id, self._mine(sorted(new_weeks)))
            version_col = F.explode(F.lit(sorted(new_weeks))).alias("rules_as_of")
            self._versions.append(
                batch_id, single_row_df(self.spark).select(version_col)
            )
        rules = self.rules.read().filter(F.col("rules_as_of").isin(weeks))
        self._answers.append(batch_id, recommend(batch_df, rules, within="rules_as_of"))

    def result(self) -> DataFrame:
        return self._answers.read()

    def _mine(self, as_of_dates: list[date]) -> DataFrame:
        def assign_periods(weeks: DataFrame) -> DataFrame:
            exploded_df = weeks.withColumn("period", F.explode(F.lit(as_of_dates)))
            return exploded_df.filter(F.col("week") < F.col("period"))

        history = self._history() if callable(self._history) else self._history
        baskets = history.filter(
            F.col("received_at") < F.lit(as_of_dates[-1]).cast("timestamp_ntz")
        )
        itemset_counts = itemsets_by_period(
            baskets.withColumn("week", week_start("received_at")),
            "week",
            assign_periods,
            self._min_support,
        )
        rules = scored_rules(itemset_counts.filter("is_frequent"), ["period"])
        return rules.withColumnRenamed("period", "rules_as_of")


class OpenBasketRecommender(StreamJob):
    """Maintains one recommendation per basket, updating it as new scans arrive.

    `rules` come from a rule file and are applied in file order, using the first match.
    """

    is_stateful = True

    def __init__(self, spark: SparkSession, folder: str, rules: DataFrame) -> None:
        super().__init__(spark, folder)
        self._rules = stage(rules)
        self._answers = KeyedTable(
            spark,
            f"{folder}/recommendations",
            f"{_RECOMMENDATION_COLUMNS}, n_items int",
            ["basket_id"],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return scan_baskets(stream).withColumn("n_items", F.size("items"))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._answers.merge(batch_id, recommend_in_file_order(batch_df, self._rules))

    def result(self) -> DataFrame:
        return self._answers.read()
