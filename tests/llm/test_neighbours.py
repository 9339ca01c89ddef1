"""Tests for nearest-neighbour search with the inverted multi-index."""

from dataclasses import replace

import numpy as np
import pytest

from cartlode.llm.neighbours import MultiIndex, iter_cells_by_distance
from tests.llm import brute_force
from tests.llm.samples import with_conflicting_columns


def table(spark, rows):
    vectors_df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    return with_conflicting_columns(vectors_df)


def answers(index, queries_df, k):
    neighbours = {}
    for row in index.search(queries_df, k).orderBy("query_id", "rank").collect():
        neighbours.setdefault(row.query_id, []).append(
            (row.vec_id, pytest.approx(row.score, abs=1e-12))
        )
        assert row.rank == len(neighbours[row.query_id])
    return neighbours


def test_yields_each_cell_once_in_ascending_distance_order():
    first_distances = np.array([3.0, 0, 1, 1])
    second_distances = np.array([2.0, 0.5, 7])
    cells = list(iter_cells_by_distance(first_distances, second_distances))
    cell_distances = list((first_distances[:, None] + second_distances).ravel()[cells])
    assert sorted(cells) == list(range(12)) and cell_distances == sorted(cell_distances)


def test_clustered_vectors_reach_high_recall_with_few_candidates(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(60, 16)).repeat(50, axis=0) + rng.normal(
        0, 0.25, (3000, 16)
    )
    vectors = dict(enumerate(rng.permutation(points).tolist()))
    vectors_df = table(spark, list(vectors.items()))
    index = MultiIndex.build(vectors_df, sample_size=1000, block_rows=200).tuned(5)
    assert index.cell_sizes.sum() == 3000 and index.candidates < 300

    neighbours = answers(index, vectors_df.filter("vec_id % 50 = 0"), 5)
    hits = sum(
        pair in neighbours[n]
        for n in neighbours
        for pair in brute_force.nearest_neighbours(vectors, n, 5)
    )
    assert len(neighbours) == 60 and hits >= 0.9 * 5 * 60


def test_skewed_cell_spanning_shards_breaks_ties_by_smallest_id(spark):
    points = np.random.default_rng(2).normal(size=(150, 7))
    points[::3] = points[0]
    vectors_df = table(spark, list(enumerate(points.tolist())))
    index = replace(MultiIndex.build(vectors_df, block_rows=16), candidates=1)
    neighbours = answers(index, vectors_df.filter("vec_id % 3 = 0"), 3)
    for query_id in range(0, 150, 3):
        assert (
            neighbours[query_id]
            == [(n, 1.0) for n in (0, 3, 6, 9) if n != query_id][:3]
        )


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [3e200, 4e200]),
        (3, [-1e-200, 0.0]),
        (1, [1.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, np.nan],
        [-np.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    vectors_df = table(
        spark,
        [
            *valid_rows,
            *enumerate(invalid_vectors, 10),
            (None, [1.0, 1.0]),
            (1, [2.0, 5.0]),
        ],
    )
    assert answers(MultiIndex.build(vectors_df).tuned(5), vectors_df, 5) == {
        1: [(2, 0.6), (3, -1)],
        2: [(1, 0.6), (3, -0.6)],
        3: [(2, -0.6), (1, -1)],
    }


def test_handles_empty_input(spark):
    empty_df = table(spark, [])
    single_row_df = table(spark, [(1, [1.0])])
    assert answers(MultiIndex.build(empty_df).tuned(5), single_row_df, 5) == {}
    index = MultiIndex.build(single_row_df).tuned(5)
    assert answers(index, single_row_df, 5) == answers(index, empty_df, 5) == {}
