"""Tests for stored tables versioned by batch ID and the jobs that maintain them."""

from pathlib import Path

import pytest

from cartlode import MinSupport, baskets_from_lists
from cartlode.jobs import itemset_table
from cartlode.jobs.carts import CartTable
from cartlode.jobs.itemset_table import ItemsetTable
from cartlode.jobs.rule_table import RuleTable
from cartlode.queries.catalog import QUERIES
from cartlode.queries.catalog_sql import SQL
from cartlode.sources.tables import AppendTable, KeyedTable
from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    line_table,
    collect_as_dict,
    rows,
    rule_table,
    run_sql,
    table,
    unreadable,
)
from tests.odd_tables import generate_edge_case_rows, write_tables

KEY_VALUE_SCHEMA = "key int, value string"
CART_SCHEMA = (
    "cart_id bigint, revision int, is_deleted boolean, item_list array<string>"
)


def test_append_is_idempotent_and_uncommitted_batches_are_ignored(spark, output):
    target = AppendTable(spark, output, KEY_VALUE_SCHEMA)
    assert rows(target.read()) == []
    target.append(0, table(spark, KEY_VALUE_SCHEMA, [(1, "first")]))
    target.append(0, table(spark, KEY_VALUE_SCHEMA, [(1, "again")]))
    target.append(1, table(spark, KEY_VALUE_SCHEMA, [(2, "broken off")]))
    Path(output, "batch=1", "_SUCCESS").unlink()
    assert rows(target.read()) == [(1, "first")]

    target.append(1, table(spark, KEY_VALUE_SCHEMA, [(2, "retried")]))
    assert sorted(rows(target.read())) == [(1, "first"), (2, "retried")]


def test_compaction_preserves_upserts_and_deletes(spark, output):
    target = KeyedTable(spark, output, KEY_VALUE_SCHEMA, ["key"])
    snapshots = [
        {1: "a", 2: "b", None: "c"},
        {2: "B", 3: None, None: "C"},
        {1: "back", 3: "d"},
    ] * 3
    for batch_id, snapshot in enumerate(snapshots):
        target.merge(
            batch_id,
            table(spark, KEY_VALUE_SCHEMA, snapshot.items()),
            replacing=target.read(),
        )
    for batch_id, snapshot in enumerate(snapshots):
        assert (
            collect_as_dict(target.read(before=batch_id + 1), "key", "value")
            == snapshot
        )
    assert rows(target.read(matching=table(spark, "key int", [(2,), (3,)]))) == [
        (3, "d")
    ]
    assert len(target.version().runs) < 6


def test_small_batch_reads_and_writes_a_fraction_of_a_large_table(spark, output):
    def sum_file_sizes(files):
        return sum(
            Path(str(file).removeprefix("file:")).stat().st_size for file in files
        )

    target = KeyedTable(spark, output, KEY_VALUE_SCHEMA, ["key"], bucket_bytes=50_000)
    target.merge(
        0, spark.range(40_000).selectExpr("id AS key", "md5(string(id)) AS value")
    )
    table_bytes = sum_file_sizes(target.read().inputFiles())
    initial_files = set(Path(output).rglob("*.parquet"))
    for batch_id in range(1, 8):
        updates_df = table(
            spark, KEY_VALUE_SCHEMA, [(0, f"v{batch_id}"), (39_999, f"v{batch_id}")]
        )
        target.merge(
            batch_id,
            updates_df,
            replacing=table(spark, KEY_VALUE_SCHEMA, [(20_000, None)]),
        )

    matched_df = target.read(
        matching=table(spark, "key bigint", [(0,), (20_000,), (39_999,)])
    )
    assert collect_as_dict(matched_df, "key", "value") == {0: "v7", 39_999: "v7"}
    assert sum_file_sizes(matched_df.inputFiles()) < table_bytes / 5
    assert (
        sum_file_sizes(set(Path(output).rglob("*.parquet")) - initial_files)
        < table_bytes / 20
    )
    assert target.read().count() == 39_999


def test_merge_rejects_out_of_order_batches(spark, output):
    target = KeyedTable(spark, output, KEY_VALUE_SCHEMA, ["key"])
    target.merge(5, table(spark, KEY_VALUE_SCHEMA, []))
    with pytest.raises(ValueError, match="cannot follow"):
        target.merge(4, table(spark, KEY_VALUE_SCHEMA, []))


def test_only_a_higher_revision_updates_or_restores_a_cart(spark, output):
    first = [
        (1, 2, False, ["a"]),
        (2, 2, True, ["a"]),
        (3, 2, True, None),
        (4, 1, False, ["a"]),
    ]
    second = [
        (1, 1, True, None),
        (2, 1, False, ["b"]),
        (3, 3, False, None),
        (4, 2, True, ["a"]),
    ]
    first, second = (
        table(spark, CART_SCHEMA, versions) for versions in (first, second)
    )
    for batch_df in (first, second, first):
        CartTable(spark, output).deliver(batch_df)
    active_df = CartTable(spark, output).baskets()
    assert collect_as_dict(active_df, "basket_id", "revision items") == {
        1: (2, ("a",)),
        3: (3, ()),
    }


def test_rule_merge_is_idempotent(spark, output):
    # The last line is intentionally malformed.
    lines = ["a ---> b conf: 0.1", "a ---> b conf: 0.2", "b ---> a conf: 0.3", "a -> b"]
    mined_df = rule_table(spark, [(["b"], "a", 0.8, 0), (["a", "b"], "c", 0.9, 0)])
    for _ in range(2):
        target = RuleTable(spark, output)
        target.load(line_table(spark, lines))
        assert collect_as_dict(
            target.merge(mined_df), "consequent", "old_score score status"
        ) == {
            "a": (0.3, 0.8, "updated"),
            "b": (0.1, 0.1, "kept"),
            "c": (None, 0.9, "inserted"),
        }
    assert rows(spark.read.parquet(f"{output}/malformed_rules"), "line_id") == [(4,)]


def test_incremental_itemsets_match_full_recompute_after_each_batch(
    spark, output, either_plan, monkeypatch
):
    support = MinSupport(0.15)
    target = ItemsetTable(spark, output, 0.15)
    base_baskets = brute_force.random_baskets(120, items="abcde") + [["x"], ["y"]] * 40
    # The second batch makes a new item, an unseen pair and a rare itemset frequent.
    # The third batch returns to the original distribution.
    batches = [
        base_baskets,
        [["new", "a"], ["x", "y"], ["c", "d", "e"]] * 70,
        base_baskets * 4,
    ]
    batch_dfs = [baskets_from_lists(spark, baskets) for baskets in batches]
    for batch_id, batch_df in enumerate(batch_dfs):
        target.deliver(batch_df, batch_dfs[:batch_id])
        monkeypatch.setattr(itemset_table, "itemsets_with_border", None)
        ingested_baskets = sum(batches[: batch_id + 1], [])
        expected = brute_force.itemsets(
            ingested_baskets, support.count(len(ingested_baskets))
        )
        assert collect_as_dict(target.itemsets(), "items", "freq") == expected


def test_itemset_just_below_min_support_avoids_subset_enumeration_and_rescans(
    spark, output
):
    baskets = [["bag", *(f"part{n}" for n in range(30))]] * 45 + [["bag"]] * 955
    target = ItemsetTable(spark, output, 0.05)
    first_batch_df = baskets_from_lists(spark, baskets)
    target.deliver(first_batch_df)
    for _ in range(2):
        target.deliver(
            baskets_from_lists(spark, baskets[::5]), [unreadable(first_batch_df)]
        )
    assert collect_as_dict(target.itemsets(), "items", "freq") == {("bag",): 1200}
    assert spark.read.parquet(f"{output}/watched/v1").count() == 32
    with pytest.raises(ValueError, match="another support"):
        ItemsetTable(spark, output, 0.04)


def test_itemset_just_below_min_support_avoids_subset_enumeration_in_pilot_sample(
    spark, output
):
    baskets = [["bag", *(f"part{n}" for n in range(30))]] * 48 + [["bag"]] * 952
    target = ItemsetTable(spark, output, 0.05)
    target.deliver(baskets_from_lists(spark, baskets * 40))
    assert collect_as_dict(target.itemsets(), "items", "freq") == {("bag",): 40_000}
    assert spark.read.parquet(f"{output}/watched/v0").count() < 50_000


@pytest.mark.parametrize(
    "name",
    [
        "incremental_itemset_refresh",
        "cart_table_upsert",
        "rule_table_merge",
        "levelwise_itemsets",
    ],
)
def test_rerun_reflects_changed_input_and_is_idempotent_on_unchanged_input(
    spark, tmp_path, name
):
    def run_and_list_files(dir_name, tables):
        data_dir = write_tables(tmp_path / dir_name, tables)
        result_df = QUERIES[name](spark, str(data_dir), output=str(tmp_path / "output"))
        assert_same_rows(result_df, run_sql(data_dir, SQL[name]))
        files = (tmp_path / "output").rglob("*.*")
        return {file for file in files if "malformed_rules" not in str(file)}

    run_and_list_files("first", generate_edge_case_rows(seed=5))
    changed_tables = generate_edge_case_rows(seed=6) | {
        "rule_lines": generate_edge_case_rows()["rule_lines"][2:]
    }
    assert run_and_list_files("second", changed_tables) == run_and_list_files(
        "third", changed_tables
    )
