"""Tests for size checks, skew joins, global ranking and staging."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from cartlode.plans.limits import collect_if_small, fits_broadcast
from cartlode.plans.lookup import join_lookup
from cartlode.plans.ranking import expand_grid, with_rank, with_row_number
from cartlode.plans.sampling import sample_by_key
from cartlode.plans.staging import new_staging_path, get_checkpoint_dir, stage
from tests.helpers import collect_as_dict, physical_plan, rows


@pytest.mark.parametrize(
    "value",
    [
        "repeat('x', 5000)",
        "array(repeat('x', 5000))",
        "sequence(1, 700)",
        "struct(1 AS a, array(struct(repeat('x', 5000) AS c)) AS b)",
        "map('key', repeat('x', 5000))",
    ],
)
def test_sizes_are_measured_in_bytes_not_rows(spark, set_limits, value):
    wide_df = spark.range(1).selectExpr("id", f"{value} AS value")
    set_limits(broadcast_bytes=4000)
    assert not fits_broadcast(wide_df) and collect_if_small(wide_df) is None
    set_limits(broadcast_bytes=8000)
    assert (
        fits_broadcast(wide_df)
        and collect_if_small(wide_df).to_pylist() == wide_df.toArrow().to_pylist()
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_matches_standard_join(spark, either_plan, how):
    facts = spark.range(300).withColumn(
        "key", F.expr("nullif(if(id % 3 = 0, 0, id % 20), 19)")
    )
    lookup = spark.range(30).selectExpr("id % 15 AS key", "id AS detail")
    joined_df = join_lookup(facts, lookup, ["key"], how)
    assert sorted(rows(joined_df), key=repr) == sorted(
        rows(facts.join(lookup, "key", how)), key=repr
    )


def test_hot_key_with_duplicate_rows_is_spread_across_partitions(
    spark, set_limits, many_partitions
):
    set_limits(broadcast_bytes=0, task_baskets=40)
    skewed_df = stage(
        spark.range(2000, numPartitions=16).select(F.lit(0).cast("long").alias("id"))
    )
    joined_df = join_lookup(skewed_df, spark.range(10), ["id"])
    partition_sizes = [
        size for _, size in rows(joined_df.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 2000 and max(partition_sizes) <= 1000


def test_rows_are_numbered_across_partitions(spark, many_partitions):
    numbered_df = with_row_number(spark.range(500), [F.desc("id")], "number")
    assert rows(numbered_df) == [
        (500 - row_number, row_number) for row_number in range(1, 501)
    ]
    assert numbered_df.rdd.getNumPartitions() > 1


def test_ties_share_a_rank(spark, either_plan, many_partitions):
    df = spark.range(200).withColumn("freq", F.expr("if(id < 100, 5, id % 13)"))
    ranked = collect_as_dict(
        with_rank(df, ["freq"], "rank"), "id", "freq rank"
    ).values()
    assert len(ranked) == 200
    assert all(
        rank == 1 + sum(other > freq for other, _ in ranked) for freq, rank in ranked
    )


@pytest.mark.parametrize("n_columns", [0, 12])
def test_expand_grid_returns_each_combination_once(spark, either_plan, n_columns):
    grid = expand_grid(spark.range(3), spark.range(n_columns).toDF("column"))
    assert sorted(rows(grid)) == [
        (row, column) for row in range(3) for column in range(n_columns)
    ]
    assert "NestedLoopJoin" not in physical_plan(grid)


def test_staging_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    existing_checkpoints = set(Path(checkpoint_dir).glob("*/rdd-*"))
    staged_df = stage(spark.range(3))
    assert set(Path(checkpoint_dir).glob("*/rdd-*")) - existing_checkpoints
    assert staged_df.count() == 3
    assert new_staging_path(spark, "test").startswith(checkpoint_dir)


def test_checkpoint_dir_is_required_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_sample_has_requested_size_and_is_independent_of_partitioning(spark):
    first, second = (
        rows(sample_by_key(spark.range(5000, numPartitions=n), 40, "id"))
        for n in (1, 7)
    )
    assert first == second and len(set(first)) == 40
    assert sorted(rows(sample_by_key(spark.range(3), 40, "id"))) == [(0,), (1,), (2,)]
