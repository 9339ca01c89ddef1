"""Check every deterministic catalog query against its reference SQL."""

import pytest
from pyspark.errors import StreamingQueryException

from cartlode.queries.catalog import QUERIES
from cartlode.queries.catalog_sql import SQL
from cartlode.sources.files import write_folder
from tests.helpers import assert_same_rows, physical_plan, run_sql
from tests.odd_tables import generate_edge_case_rows, write_tables

STREAMED_TABLES = {
    "stream_recommend": "user_lines",
    "stream_recommend_weekly_rules": "user_lines",
    "stream_open_basket_recommend": "basket_scans",
    "stream_item_support": "basket_scans",
    "stream_session_baskets": "basket_scans",
    "stream_daily_itemset_support": "basket_lines",
    "stream_rule_monitor": "basket_lines",
    "stream_sliding_itemsets": "basket_lines",
    "stream_cart_itemset_support": "cart_versions",
}

# Queries that still return rows, or take a separate code path, when the input is empty.
EMPTY_TABLE_QUERIES = [
    "mine_rules_recommend_job",
    "recommend_from_rule_file_job",
    "rule_lookup_for_basket",
    "rule_recommender_hit_rate",
    "support_threshold_sweep",
    "tune_rule_thresholds",
    "itemsets_per_store",
    "itemsets_containing_item",
    "emerging_itemsets",
    "top_k_itemsets",
    "item_affinity_groups",
    "greedy_pair_cover",
    "stream_sliding_itemsets",
]


def write_and_stop(*arguments, **options):
    write_folder(*arguments, **options)
    raise RuntimeError("stopped on purpose after the first table of a batch")


def check_query(spark, name, data_dir, **options):
    result_df = QUERIES[name](spark, str(data_dir), **options)
    assert_same_rows(result_df, run_sql(data_dir, SQL[name]))
    return result_df


@pytest.mark.parametrize("name", SQL)
def test_query_matches_reference_sql(spark, data_root, name):
    plan = physical_plan(check_query(spark, name, data_root / "sf0.001"))
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


@pytest.mark.parametrize("name", [name for name in SQL if name not in STREAMED_TABLES])
def test_query_matches_reference_sql_on_edge_cases(spark, odd_dir, name):
    check_query(spark, name, odd_dir)


@pytest.mark.parametrize("name", EMPTY_TABLE_QUERIES)
def test_query_matches_reference_sql_on_empty_tables(spark, empty_dir, name):
    check_query(spark, name, empty_dir)


@pytest.mark.parametrize(
    "name",
    [
        "stream_recommend",
        "stream_rule_monitor",
        "item_support_ranked",
        "productive_rules",
    ],
)
def test_query_matches_reference_sql_with_low_broadcast_threshold(
    spark, odd_dir, set_limits, name
):
    set_limits(broadcast_bytes=1000)
    check_query(spark, name, odd_dir)


@pytest.mark.parametrize("name, streamed", STREAMED_TABLES.items())
def test_stream_resumes_and_replays_without_loss_or_double_counting(
    spark, tmp_path, monkeypatch, name, streamed
):
    data_dir = tmp_path / "data"
    output = tmp_path / "output"
    tables = generate_edge_case_rows()
    stream_rows = tables.pop(streamed)
    write_tables(data_dir, tables | {streamed: stream_rows[::2]})
    check_query(spark, name, data_dir, output=str(output))

    write_tables(data_dir, {streamed: stream_rows[1::2]}, part="part-1")
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="on purpose"
    ):
        patch.setattr("cartlode.sources.tables.write_folder", write_and_stop)
        QUERIES[name](spark, str(data_dir), output=str(output))
    check_query(spark, name, data_dir, output=str(output))

    # Simulate a crash after all table writes but before the checkpoint commit, forcing a replay.
    for commit_file in ("1", ".1.crc"):
        (output / "progress" / "commits" / commit_file).unlink()
    check_query(spark, name, data_dir, output=str(output))
