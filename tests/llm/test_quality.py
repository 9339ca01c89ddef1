"""Tests for Bradley-Terry quality ranking. The low-quality texts are deliberately corrupted."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartlode.llm.linear import sigmoid
from cartlode.llm.quality import QualityRanker, fit_bradley_terry, flag_by_quantile
from tests.llm.samples import collect_and_check_passthrough, documents, random_text

LABEL_COLUMNS = "doc_id long, quality int"


def make_text(doc_id):
    words = random_text(doc_id, 30 + doc_id % 170).split()
    corrupted_texts = (
        " | ".join(words),
        "!! ".join(words).upper(),
        " ".join(sorted(words[:9] * 7)),
    )
    return (
        corrupted_texts[doc_id % 3]
        if doc_id % 4 == 0
        else " ".join(words).capitalize() + "."
    )


def corpus(spark, doc_ids):
    return documents(spark, [(doc_id, make_text(doc_id)) for doc_id in doc_ids])


@pytest.fixture(scope="module")
def ranker(spark):
    labels = [(n, int(n % 4 > 0)) for n in range(400)] + [
        (1, 0),
        (2, None),
        (None, 1),
        (3, 1),
    ]
    labels_df = spark.createDataFrame(labels, LABEL_COLUMNS)
    return QualityRanker.fit(
        corpus(spark, [*range(400), 5]), labels_df, max_examples=300
    )


def test_bradley_terry_recovers_weights_from_pairwise_comparisons():
    rng = np.random.default_rng(1)
    true_weights = np.array([1.5, -0.5, 0])
    first, second = rng.normal(size=(2, 20_000, 3))
    first_wins = (rng.random(20_000) < sigmoid((first - second) @ true_weights))[
        :, None
    ]
    fitted_weights = fit_bradley_terry(
        np.where(first_wins, first, second), np.where(first_wins, second, first)
    )
    assert np.allclose(fitted_weights, true_weights, atol=0.06)


def test_held_out_corrupted_texts_score_low_and_fall_below_quantile(spark, ranker):
    scored_df = ranker.score(
        corpus(spark, range(1000, 1200)).withColumn("score", F.lit("stale"))
    )
    for row in collect_and_check_passthrough(flag_by_quantile(scored_df, 0.25)):
        assert (row.score > 0.5) == row.kept == (row.doc_id % 4 > 0)


def test_edge_case_scores_are_valid_and_depend_only_on_text(spark, ranker):
    rows = [
        (1, None),
        (None, ""),
        (2, make_text(1)),
        (2, make_text(1)),
        (3, "\n"),
        (4, "é" * 10**6),
    ]
    scores = [row.score for row in ranker.score(documents(spark, rows)).collect()]
    assert all(0 <= score <= 1 for score in scores)
    assert scores[0] == scores[1] and scores[2] == scores[3]


def test_keeps_ties_at_quantile_threshold(spark):
    scored_df = spark.createDataFrame(
        [(0.0,), (1.0,), (1.0,), (1.0,), (None,)], "strength double"
    )
    assert [row.kept for row in flag_by_quantile(scored_df, 0.5).collect()] == [
        0,
        1,
        1,
        1,
        None,
    ]


@pytest.mark.parametrize(
    ("labels", "low", "high"), [([], 0.5, 0.5), ([(1, 1), (2, 1)], 0.9, 1)]
)
def test_texts_rank_equally_without_preference_pairs(spark, labels, low, high):
    docs_df = corpus(spark, range(8))
    ranker = QualityRanker.fit(docs_df, spark.createDataFrame(labels, LABEL_COLUMNS))
    assert all(
        r.strength == 0 and low <= r.score <= high
        for r in ranker.score(docs_df).collect()
    )
    assert flag_by_quantile(ranker.score(documents(spark, [])), 0.1).collect() == []
