"""Frequent itemset mining over sliding windows of whole weeks."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlode.functions.dates import week_start
from cartlode.functions.thresholds import MinSupport, Support
from cartlode.operators.mining import itemsets_by_period
from cartlode.operators.watching import WatchListPolicy
from cartlode.plans.staging import stage
from cartlode.sources.baskets import parse_baskets
from cartlode.sources.tables import AppendTable, KeyedTable
from cartlode.streaming.job import StreamJob, collect_distinct_dates

_BASKET_COLUMNS = "basket_id bigint, items string, week date"
_ITEMSET_COLUMNS = (
    "window_start date, items array<string>, freq bigint, n_baskets bigint"
)


class SlidingItemsets(StreamJob):
    """Tracks frequent itemsets over windows of `n_weeks` starting every Monday.

    The output columns are `window_start`, `items`, `freq` and `n_baskets`.

    Each window has a watch list (see `operators.watching`) whose counts are updated incrementally.
    Only new windows are mined, all at once. Baskets are partitioned by week of sale, so a window
    that needs to rescan history reads only its own weeks.
    """

    def __init__(
        self, spark: SparkSession, folder: str, min_support: Support, n_weeks: int = 4
    ) -> None:
        super().__init__(spark, folder)
        self._watch = WatchListPolicy(MinSupport.of(min_support), within="window_start")
        self._shifts = [timedelta(weeks=n) for n in range(n_weeks)]
        self._baskets = AppendTable(spark, f"{folder}/baskets", _BASKET_COLUMNS, "week")
        key = ["window_start", "items"]
        self._itemsets = KeyedTable(
            spark, f"{folder}/itemsets", _ITEMSET_COLUMNS, key, key[:1]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        week = week_start("sold_at").alias("week")
        return parse_baskets(
            stream.dropna(subset=["sold_at"]).select("line_id", "line_text", week)
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._baskets.append(batch_id, batch_df)
        new_df = self._baskets.read_batches([batch_id])
        windows = stage(
            self._by_window(new_df.select("week").distinct()).drop("week").distinct()
        )
        stored_df = self._itemsets.read(before=batch_id, matching=windows)
        mined_starts = collect_distinct_dates(stored_df, "window_start")

        updated_df = stored_df
        if mined_starts:
            history = self._copies(self._baskets_of(mined_starts), mined_starts)
            updated_df = self._watch.advance(
                stored_df, self._copies(new_df, mined_starts), history
            )
        if new_starts := collect_distinct_dates(windows, "window_start") - mined_starts:
            updated_df = updated_df.unionByName(self._mine(new_starts))
        self._itemsets.merge(batch_id, updated_df, replacing=stored_df)

    def result(self) -> DataFrame:
        return self._itemsets.read().filter(self._watch.is_frequent)

    def _by_window(self, df: DataFrame) -> DataFrame:
        """Explode each row into one row per `window_start` whose window contains its `week`."""
        window_starts = F.array(
            *(F.date_sub("week", offset.days) for offset in self._shifts)
        )
        return df.withColumn("window_start", F.explode(window_starts))

    def _copies(self, baskets: DataFrame, window_starts: set[date]) -> DataFrame:
        """Replicate each basket into the given windows that contain it, with a per-window ID."""
        windowed_df = self._by_window(baskets).filter(
            F.col("window_start").isin(window_starts)
        )
        return windowed_df.withColumn(
            "basket_id", F.struct("window_start", "basket_id")
        )

    def _baskets_of(self, window_starts: set[date]) -> DataFrame:
        weeks = {start + offset for start in window_starts for offset in self._shifts}
        return self._baskets.read().filter(F.col("week").isin(weeks))

    def _mine(self, window_starts: set[date]) -> DataFrame:
        def assign_periods(weeks: DataFrame) -> DataFrame:
            exploded_df = self._by_window(weeks).withColumnRenamed(
                "window_start", "period"
            )
            return exploded_df.filter(F.col("period").isin(window_starts))

        baskets = self._baskets_of(window_starts)
        support = self._watch.support
        counts = itemsets_by_period(
            baskets, "week", assign_periods, support, keep_border=True
        )
        return counts.drop("is_frequent").withColumnRenamed("period", "window_start")
