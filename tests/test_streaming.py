"""Tests for micro-batch updates to stored tables. See `test_queries` for end-to-end streams."""

from datetime import date, datetime, timedelta

import pytest

from cartlode import MinSupport
from cartlode.sources.dataset import TABLE_COLUMNS
from cartlode.streaming.counts import DailyItemsetSupport
from cartlode.streaming.visits import VisitTracker
from cartlode.streaming.windows import SlidingItemsets
from tests import brute_force
from tests.helpers import collect_as_dict, table

MONDAY = datetime(2025, 1, 6)


def process_batch(job, batch_id, table_name, records):
    job.apply(
        job.prepare(table(job.spark, TABLE_COLUMNS[table_name], records)), batch_id
    )
    return job.result()


def test_late_scan_merges_two_stored_visits(spark, output):
    def make_scan(scan_id, item, minutes):
        return scan_id, 1, 7, 1, item, MONDAY + timedelta(minutes=minutes), MONDAY

    job = VisitTracker(spark, output)
    visits = process_batch(
        job,
        0,
        "basket_scans",
        [make_scan(1, "a", 0), make_scan(2, "b", 60), make_scan(3, "c", 90.01)],
    )
    assert visits.count() == 3

    visits = process_batch(job, 1, "basket_scans", [make_scan(4, "a", 30)])
    assert collect_as_dict(visits, "started_at", "n_scans items") == {
        MONDAY: (3, ("a", "b")),
        MONDAY + timedelta(minutes=90.01): (1, ("c",)),
    }


def test_late_scans_rewrite_only_adjacent_visits(spark, output):
    def make_scan(minutes):
        return minutes, 1, 7, 1, "a", MONDAY + timedelta(minutes=minutes), MONDAY

    job = VisitTracker(spark, output)
    process_batch(job, 0, "basket_scans", [make_scan(100 * i) for i in range(50)])
    assert (
        process_batch(job, 1, "basket_scans", [make_scan(130), make_scan(4810)]).count()
        == 50
    )
    changes_df = spark.read.parquet(f"{output}/visits/changes/1")
    start_times = (MONDAY + timedelta(minutes=minutes) for minutes in (100, 4800))
    assert collect_as_dict(changes_df, "started_at", "n_scans") == dict.fromkeys(
        start_times, 2
    )


def test_window_is_mined_once_then_updated_incrementally(spark, output, monkeypatch):
    support = MinSupport(0.2)
    base_baskets = brute_force.random_baskets(420)
    job = SlidingItemsets(spark, output, support, n_weeks=2)
    mine_calls, original_mine = [], job._mine
    monkeypatch.setattr(
        job, "_mine", lambda starts: mine_calls.append(starts) or original_mine(starts)
    )
    previous_week = date(2024, 12, 30)
    first_week = date(2025, 1, 6)
    second_week = date(2025, 1, 13)
    batches = [
        [(basket, i % 2) for i, basket in enumerate(base_baskets[:400])],
        [(basket, 0) for basket in base_baskets[400:]],
        [(["new"], 1)] * 60,
    ]

    for batch_id, batch in enumerate(batches):
        lines = [
            (
                line_id,
                " ".join(["bag", *basket]),
                7,
                MONDAY + timedelta(weeks=week),
                MONDAY,
            )
            for line_id, (basket, week) in enumerate(batch)
        ]
        actual = collect_as_dict(
            process_batch(job, batch_id, "basket_lines", lines),
            "window_start items",
            "freq",
        )
        ingested_baskets, expected = sum(batches[: batch_id + 1], []), {}
        for window_start, weeks in {
            previous_week: [0],
            first_week: [0, 1],
            second_week: [1],
        }.items():
            window_baskets = [
                ["bag", *items] for items, week in ingested_baskets if week in weeks
            ]
            itemsets = brute_force.itemsets(
                window_baskets, support.count(len(window_baskets))
            )
            expected |= {
                (window_start, items): freq for items, freq in itemsets.items()
            }
        assert actual == expected
    assert mine_calls == [{previous_week, first_week, second_week}]


def test_daily_support_rejects_resuming_with_different_itemsets(spark, output):
    DailyItemsetSupport(spark, output, table(spark, "items array<string>", [(["a"],)]))
    with pytest.raises(ValueError, match="has counted other itemsets"):
        DailyItemsetSupport(
            spark, output, table(spark, "items array<string>", [(["b"],)])
        )
