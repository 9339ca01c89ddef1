"""Sessionize a stream of scans into visits."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlode.operators.visits import (
    VISIT_COLUMNS,
    filter_valid_scans,
    merge_visits,
    scans_to_visits,
    time_slot,
)
from cartlode.plans.lookup import broadcast_if_small
from cartlode.plans.staging import stage
from cartlode.sources.tables import KeyedTable
from cartlode.streaming.job import StreamJob, deduplicate_stream


class VisitTracker(StreamJob):
    """Maintains a table of visits. An inactivity gap over `gap_minutes` starts a new visit.

    Spark's session windows require a watermark and would drop late scans. Here a late scan reopens
    the adjacent stored visits and may merge two of them.
    """

    is_stateful = True

    def __init__(self, spark: SparkSession, folder: str, gap_minutes: int = 30) -> None:
        super().__init__(spark, folder)
        self._gap_minutes = gap_minutes
        key = ["shopper_id", "started_at"]
        self._visits = KeyedTable(
            spark, f"{folder}/visits", VISIT_COLUMNS, key, ["shopper_id"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        scans = filter_valid_scans(stream).select(
            "scan_id", "shopper_id", "item", "scanned_at"
        )
        return scans_to_visits(deduplicate_stream(scans))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        reopened_df = (
            self._stored_near(batch_df) if self._visits.version() else batch_df.limit(0)
        )
        visits = stage(
            merge_visits(batch_df.unionByName(reopened_df), self._gap_minutes)
        )
        self._visits.merge(batch_id, visits, replacing=reopened_df)

    def result(self) -> DataFrame:
        return self._visits.read()

    def _stored_near(self, batch_df: DataFrame) -> DataFrame:
        """Return only the stored visits within the inactivity gap of their shopper's new scans.

        Scans in the same gap-sized time slot always belong to one visit, so they are aggregated
        into a single time range before the join.
        """
        gap = F.lit(timedelta(minutes=self._gap_minutes))
        time_ranges = stage(
            batch_df.groupBy(
                "shopper_id", time_slot(self._gap_minutes).alias("slot")
            ).agg(
                (F.min("started_at") - gap).alias("since"),
                (F.max("ended_at") + gap).alias("until"),
            )
        )
        stored_df = self._visits.read(matching=time_ranges.select("shopper_id"))
        overlaps = (F.col("ended_at") >= F.col("since")) & (
            F.col("started_at") <= F.col("until")
        )
        time_ranges = broadcast_if_small(
            time_ranges.withColumnRenamed("shopper_id", "scanned_by")
        )
        is_same_shopper = F.col("shopper_id") == F.col("scanned_by")
        return stage(stored_df.join(time_ranges, is_same_shopper & overlaps, "semi"))
