"""Tests for tokenising and hashing blocks of texts."""

from functools import partial

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cartlode.llm import word_memo
from cartlode.llm.frames import slice_by_bytes, use_small_batches
from cartlode.llm.linear import Sparse, fit_logistic, sigmoid
from cartlode.llm.words import build_shingle_sets
from tests.llm import brute_force


@settings(deadline=None)
@given(
    st.lists(st.text("aAb \n\x0b\x00\xa0É", max_size=30), min_size=1), st.integers(1, 4)
)
def test_shingle_hashing_preserves_set_and_intersection_sizes(texts, size):
    shingle_sets = build_shingle_sets(pa.array(["skipped", *texts])[1:], size)
    hashed = [
        set(part)
        for part in np.split(shingle_sets.values, shingle_sets.counts.cumsum()[:-1])
    ]
    expected = [brute_force.shingles(text, size) for text in texts]
    assert list(shingle_sets.counts) == [len(shingles) for shingles in expected]
    assert [len(hashes & hashed[0]) for hashes in hashed] == [
        len(shingles & expected[0]) for shingles in expected
    ]


def test_long_word_hashes_depend_on_every_byte_and_its_position():
    words = ["a" * position + "b" + "a" * (40 - position) for position in range(41)]
    words += ["a" * length for length in range(1, 42)]
    assert len(set(build_shingle_sets(pa.array(words), 1).values)) == len(words)


def test_slices_cover_all_rows_and_end_after_oversized_text():
    texts = pa.array(["ab", "", "c" * 50, "d", "ef", ""])
    assert slice_by_bytes(texts, 10) == [slice(0, 3), slice(3, 6)]
    assert slice_by_bytes(texts[:0], 10) == []


def test_word_cache_returns_correct_results_after_eviction(monkeypatch):
    monkeypatch.setattr(word_memo, "_MAX_WORDS", 3)
    cache = word_memo.WordCache(
        lambda data: data == ord(" "), partial(map, len), pa.int32()
    )
    for _ in range(3):
        lengths, offsets = cache(
            pa.array(["a bb ccc dddd eeeee ffffff bb", "", "ggggggg a"])
        )
        assert lengths.to_pylist() == [1, 3, 4, 5, 6, 7, 3, 7, 2]
        assert list(offsets) == [0, 7, 7, 9]


def test_logistic_regression_recovers_weights_from_soft_labels():
    dense = np.random.default_rng(1).normal(size=(300, 3))
    rows, columns = np.nonzero(dense)
    targets = sigmoid(dense @ [2, -1, 0] + 0.5)
    for features in (dense, Sparse(rows, columns, dense.ravel(), dense.shape)):
        model = fit_logistic(features, targets, penalty=1e-6)
        assert np.allclose([*model.weights, model.bias], [2, -1, 0, 0.5], atol=0.01)


def test_small_batch_default_does_not_override_session_config(spark):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    default_session = spark.newSession()
    custom_session = spark.newSession()
    default_session.conf.unset(config_key)
    custom_session.conf.set(config_key, 1000)
    for session in (default_session, custom_session):
        use_small_batches(session)
    assert [
        s.conf.get(config_key).rstrip("b") for s in (default_session, custom_session)
    ] == ["4194304", "1000"]
