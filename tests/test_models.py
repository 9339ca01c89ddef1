"""Tests that evaluate the models on synthetic data with known structure and on held-out purchases."""

import random
from collections import defaultdict
from datetime import datetime

import numpy as np
import pytest

from cartlode import baskets_from_lists
from cartlode.models import tastes
from cartlode.models.item_vectors import learn_item_vectors, find_nearest_items
from cartlode.queries import learning, preparation_sql
from tests.helpers import collect_as_dict, rows, run_sql, measure_shuffle_bytes, table

CUTOFF = datetime(2025, 3, 10)
PURCHASES_SQL = """SELECT shopper_id, item, scanned_at FROM basket_scans
    WHERE shopper_id NOTNULL AND scanned_at NOTNULL AND item <> ''"""


def check_recommendations_and_count_hits(spark, data_dir, output):
    """Assert that all recommended items are eligible and return the model and baseline hit counts."""
    items_by_shopper = defaultdict(set)
    shoppers_by_item = defaultdict(set)
    holdout_purchases = set()
    for scan in run_sql(data_dir, PURCHASES_SQL).to_pylist():
        shopper, item, scanned_at = scan.values()
        if scanned_at < CUTOFF:
            items_by_shopper[shopper].add(item)
            shoppers_by_item[item].add(shopper)
        else:
            holdout_purchases.add((shopper, item))
    long_tail_items = sorted(
        shoppers_by_item, key=lambda item: (-len(shoppers_by_item[item]), item)
    )[100:]

    result_df = learning.shopper_taste_recommender(spark, str(data_dir), output)
    recommendations = collect_as_dict(result_df, "shopper_id item_rank", "item")
    hits = {"model": 0, "popularity": 0}
    for shopper, items in items_by_shopper.items():
        candidates = [item for item in long_tail_items if item not in items]
        recommended_items = {
            recommendations.pop((shopper, rank))
            for rank, _ in enumerate(candidates[:10], 1)
        }
        assert len(recommended_items) == len(
            candidates[:10]
        ) and recommended_items <= set(candidates)
        hits["model"] += sum(
            (shopper, item) in holdout_purchases for item in recommended_items
        )
        hits["popularity"] += sum(
            (shopper, item) in holdout_purchases for item in candidates[:10]
        )
    assert not recommendations
    assert (
        collect_as_dict(spark.read.parquet(f"{output}/hits"), "recommender", "n_hits")
        == hits
    )
    return hits


def load_and_check_segments(spark, data_dir, output):
    """Validate saved segments against the assignments and return basket vectors and segment labels."""
    pruned_rows = run_sql(
        data_dir, preparation_sql.PRUNE_BASKETS_BY_FREQUENCY
    ).to_pylist()
    baskets = {
        row["line_id"]: frozenset(row["kept_items"].split(" ")) - {""}
        for row in pruned_rows
    }
    result_df = learning.basket_segments(spark, str(data_dir), output)
    assignments = collect_as_dict(result_df, "line_id", "n_frequent segment")
    assert {line_id: size for line_id, (size, _) in assignments.items()} == {
        k: len(v) for k, v in baskets.items()
    }
    assert len(
        {(items, assignments[line_id]) for line_id, items in baskets.items()}
    ) == len(set(baskets.values()))

    vocabulary = sorted(set().union(*baskets.values()))
    vectors = np.array(
        [[item in items for item in vocabulary] for items in baskets.values()], float
    )
    labels = np.array([assignments[line_id][1] for line_id in baskets])
    saved_segments = collect_as_dict(
        spark.read.parquet(f"{output}/segments"), "segment", "n_baskets mean_vector"
    )
    assert set(saved_segments) == set(labels) <= set(range(8))
    for segment, (n_baskets, centroid) in saved_segments.items():
        members = vectors[labels == segment]
        assert n_baskets == len(members)
        assert np.allclose(
            [centroid.get(item, 0) for item in vocabulary], members.mean(axis=0)
        )
    return vectors, labels


def test_recommender_beats_popularity_baseline_on_holdout(spark, data_root, output):
    hits = check_recommendations_and_count_hits(spark, data_root / "sf0.01", output)
    assert hits["model"] >= 3 * hits["popularity"] > 0


def test_recommender_handles_dirty_scans_and_empty_long_tail(spark, odd_dir, output):
    assert check_recommendations_and_count_hits(spark, odd_dir, output) == {
        "model": 0,
        "popularity": 0,
    }


def test_segments_explain_at_least_a_quarter_of_variance(spark, data_root, output):
    def sum_squared_deviations(points):
        return ((points - points.mean(axis=0)) ** 2).sum()

    vectors, labels = load_and_check_segments(spark, data_root / "sf0.01", output)
    assert sum(
        sum_squared_deviations(vectors[labels == label]) for label in set(labels)
    ) <= 0.75 * sum_squared_deviations(vectors)


@pytest.mark.parametrize("tables", ["odd_dir", "empty_dir"])
def test_segments_and_neighbours_handle_dirty_and_empty_tables(
    spark, request, tables, output
):
    data_dir = request.getfixturevalue(tables)
    load_and_check_segments(spark, data_dir, output)
    items = run_sql(data_dir, preparation_sql.ITEM_SUPPORT_RANKED)["item"].to_pylist()
    neighbours_df = learning.item_vector_neighbours(spark, str(data_dir))
    assert sorted(rows(neighbours_df, "item", "neighbour_rank")) == [
        (item, rank) for item in sorted(items) for rank in range(1, 6)
    ]


@pytest.fixture(scope="module")
def aisle_vectors(spark):
    """Train item vectors on baskets that each draw from one of 20 aisles, plus a shared "bag" item."""
    rng = random.Random(1)
    baskets = [
        ["bag", *(f"{i % 20}/{item}" for item in rng.sample(range(10), 4))]
        for i in range(1500)
    ]
    return learn_item_vectors(baskets_from_lists(spark, [*baskets, []])).checkpoint()


def test_nearest_neighbours_are_in_same_aisle(aisle_vectors):
    neighbour_pairs = rows(
        find_nearest_items(aisle_vectors, 3, block_size=16), "item", "neighbour"
    )
    same_aisle = [
        item.split("/")[0] == neighbour.split("/")[0]
        for item, neighbour in neighbour_pairs
    ]
    assert len(neighbour_pairs) == 3 * 201 and np.mean(same_aisle) > 0.95


def test_neighbour_search_is_exact_on_large_input_with_skewed_clusters(spark):
    rng = np.random.default_rng(1)
    # One third of the points form a single cluster, one third form 40 clusters, and the rest are noise.
    centres = rng.normal(size=(41, 128)).repeat([4000] + [100] * 40, axis=0)
    points = np.vstack([centres, np.zeros((4000, 128))]) + rng.normal(
        0, 0.2, (12_000, 128)
    )
    points = (points / np.linalg.norm(points, axis=1, keepdims=True)).astype(np.float32)
    vectors_df = table(
        spark, "item string, vector array<float>", zip(map(str, range(12_000)), points)
    )

    neighbours_pdf = (
        find_nearest_items(vectors_df, 5, block_size=1000)
        .toPandas()
        .astype({"item": int})
    )
    neighbours_pdf = neighbours_pdf.sort_values(["item", "neighbour_rank"])
    exact_similarities = [
        -np.partition(-chunk @ points.T, 6)[:, :6] for chunk in np.split(points, 12)
    ]
    assert np.allclose(
        neighbours_pdf["similarity"],
        np.sort(np.vstack(exact_similarities))[:, -2::-1].ravel(),
        atol=1e-5,
    )
    cosines = (
        points[neighbours_pdf["item"]] * points[neighbours_pdf["neighbour"].astype(int)]
    ).sum(axis=1)
    assert np.allclose(neighbours_pdf["similarity"], cosines, atol=1e-5)


def test_unclustered_vectors_are_shuffled_only_once(spark):
    points = np.random.default_rng(1).normal(size=(2000, 128))
    points = (points / np.linalg.norm(points, axis=1, keepdims=True)).astype(np.float32)
    vectors_df = table(
        spark, "item string, vector array<float>", zip(map(str, range(2000)), points)
    )
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: find_nearest_items(vectors_df, 5, block_size=100).collect()
    )
    assert 0.5 < shuffle_bytes / (2000 * 128 * 4) < 2


@pytest.mark.parametrize("task_candidates", [50, 2_000_000])
def test_similarity_ties_break_by_name_across_blocks_and_shards(
    spark, set_limits, task_candidates
):
    set_limits(task_candidates=task_candidates)
    # Cosine similarities between these one-hot vectors are exact in float32.
    points = np.eye(128, dtype=np.float32)[:3].repeat(60, axis=0)
    names = [f"{i:03}" for i in range(180)]
    vectors_df = table(spark, "item string, vector array<float>", zip(names, points))
    actual = collect_as_dict(
        find_nearest_items(vectors_df, 3, block_size=8),
        "item neighbour_rank",
        "neighbour",
    )
    assert actual == {
        (item, rank): neighbour
        for tied_items in (names[:60], names[60:120], names[120:])
        for item in tied_items
        for rank, neighbour in enumerate(
            [other for other in tied_items if other != item][:3], 1
        )
    }


def test_long_purchase_history_is_not_truncated(spark):
    purchases = [(shopper, f"i{i:03}") for shopper in (1, 2) for i in range(300)]
    long_tail = tastes.extract_long_tail(
        table(spark, "shopper_id bigint, item string", purchases), 0
    )
    assert (
        tastes.learn_item_similarities(long_tail, n_neighbours=299).count() == 300 * 299
    )
