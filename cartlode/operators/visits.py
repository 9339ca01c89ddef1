"""Sessionize each shopper's scans into visits based on an inactivity gap."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlode.functions.dates import to_epoch_minutes
from cartlode.plans.lookup import join_lookup
from cartlode.plans.staging import stage

VISIT_COLUMNS = (
    "shopper_id bigint, started_at timestamp_ntz, ended_at timestamp_ntz, n_scans bigint,"
    " items array<string>"
)


def filter_valid_scans(scans: DataFrame) -> DataFrame:
    """Keep scans with a shopper ID, a timestamp and a non-empty item."""
    return scans.dropna(subset=["shopper_id", "scanned_at"]).filter(F.col("item") != "")


def scans_to_visits(scans: DataFrame) -> DataFrame:
    """Convert each scan to a single-scan visit for `merge_visits`."""
    return scans.select(
        "shopper_id",
        F.col("scanned_at").alias("started_at"),
        F.col("scanned_at").alias("ended_at"),
        F.lit(1).cast("long").alias("n_scans"),
        F.array("item").alias("items"),
    )


def time_slot(minutes: int) -> Column:
    """Return the index of the time slot of length `minutes` that contains `started_at`."""
    return F.floor(to_epoch_minutes("started_at") / minutes)


def merge_visits(visits: DataFrame, gap_minutes: int) -> DataFrame:
    """Merge each shopper's visits that are at most `gap_minutes` apart. Reads `visits` twice.

    Visits starting in the same `gap_minutes` time slot always merge, so only slots are sorted. The
    time range bounds the number of slots, even for a loyalty card with most of the scans.
    """
    slot_keys = ["shopper_id", "slot"]
    with_slot = visits.withColumn("slot", time_slot(gap_minutes))
    time_bounds = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
    ]
    slots = with_slot.groupBy(slot_keys).agg(*time_bounds, F.count("*").alias("freq"))

    slot_window = Window.partitionBy("shopper_id").orderBy("slot")
    previous_end = F.max("ended_at").over(
        slot_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_visit = F.col("started_at") - previous_end > F.lit(
        timedelta(minutes=gap_minutes)
    )
    visit_ids = stage(
        slots.withColumn("after_pause", is_new_visit).select(
            *slot_keys,
            "freq",
            F.count_if("after_pause").over(slot_window).alias("visit"),
        )
    )

    with_visit_id = join_lookup(
        with_slot, visit_ids.drop("freq"), slot_keys, key_counts=visit_ids
    )
    items = with_visit_id.select("*", F.posexplode("items").alias("position", "item"))
    # Pre-aggregate by item so that even a very long visit sends each item to its task only once.
    deduplicated = items.groupBy("shopper_id", "visit", "item").agg(
        *time_bounds,
        F.sum(F.when(F.col("position") == 0, F.col("n_scans"))).alias("n_scans"),
    )
    merged = deduplicated.groupBy("shopper_id", "visit").agg(
        *time_bounds,
        F.sum("n_scans").alias("n_scans"),
        F.sort_array(F.collect_list("item")).alias("items"),
    )
    return merged.drop("visit")
