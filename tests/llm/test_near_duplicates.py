"""Tests for similarity sketches and near-duplicate grouping."""

import numpy as np
import pytest

from cartlode.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from cartlode.llm.sketches import Banding, compute_similarity_sketches
from cartlode.llm.words import Lists, mix_bits
from tests.llm import brute_force
from tests.llm.samples import (
    WORDS,
    collect_and_check_passthrough,
    documents,
    replace_random_words,
    random_text,
)


def make_hashed_sets(*ranges):
    return Lists(
        mix_bits(np.concatenate(ranges)), np.array([len(values) for values in ranges])
    )


def assert_matches_brute_force(spark, rows, config):
    actual = find_near_duplicate_groups(documents(spark, rows), config).collect()
    groups = brute_force.near_duplicate_groups(
        rows, config.shingle_words, config.threshold
    )
    shingle_counts = [
        len(brute_force.shingles(text, config.shingle_words)) for _, text in rows
    ]
    expected = [
        (n, count, groups.get(n), groups.get(n) == n)
        for (n, _), count in zip(rows, shingle_counts)
    ]
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)
    return groups


def test_sketch_fills_every_bin_and_union_is_elementwise_minimum():
    ranges = np.arange(1), np.arange(1, 900), np.arange(900)
    singleton, remainder, union = compute_similarity_sketches(
        make_hashed_sets(*ranges), 128
    )
    assert (singleton >> 40).max() < 256
    assert (np.minimum(singleton, remainder) == union).all()
    assert (
        compute_similarity_sketches(make_hashed_sets(ranges[0]), 128) == singleton
    ).all()


@pytest.mark.parametrize("size", [10, 100, 2000])
def test_sketches_estimate_jaccard_and_similar_pairs_share_a_band(size):
    banding = Banding.for_threshold(0.8, 1e-6)
    assert (1 - 0.8**banding.width) ** banding.n_bands <= 1e-6
    starts = (pair * size + shift for pair in range(100) for shift in (0, size // 10))
    sets = make_hashed_sets(
        *(np.arange(start, start + size * 9 // 10) for start in starts)
    )
    sketches = compute_similarity_sketches(sets, 256)
    band_keys = banding.keys(sets)
    estimates = (sketches[::2] == sketches[1::2]).mean(axis=1)
    assert abs(estimates.mean() - 0.8) < 0.01 and np.abs(estimates - 0.8).max() < 0.1
    assert (band_keys[::2] == band_keys[1::2]).any(axis=1).all()


def test_grouping_handles_thresholds_transitive_matches_and_edge_cases(spark):
    def join_words(start, stop):
        return " ".join(WORDS[start:stop])

    long_text = random_text(1, 30_000)
    rows = [
        (1, join_words(0, 22)),
        (2, join_words(0, 19)),
        (3, join_words(100, 121)),
        (4, join_words(100, 118)),
    ]
    rows += [(30 - n, join_words(200 + 5 * n, 300 + 5 * n)) for n in range(12)]
    rows += [
        (40, "Two words"),
        (41, "two\t WORDS\n"),
        (42, "two"),
        (43, "É"),
        (44, "é"),
    ]
    rows += [
        (50, None),
        (51, None),
        (52, ""),
        (53, " \n"),
        (60, long_text),
        (-61, replace_random_words(long_text, 1, 99)),
    ]
    rows += [(None, join_words(0, 22)), (1, join_words(0, 22)), (70, "two"), (70, "é")]
    groups = assert_matches_brute_force(spark, rows, SimilarityConfig(3, 0.85))
    assert [groups[n] for n in (2, 4, 30, 41, 43, 44, 51, 60)] == [
        1,
        4,
        19,
        40,
        43,
        42,
        51,
        -61,
    ]


def test_finds_matches_across_tiles_of_a_large_candidate_group(spark, either_plan):
    base = random_text(1, 80)
    template = random_text(2, 80)
    texts = [replace_random_words(base, n, 1 + n % 4) for n in range(60)] + [base] * 40
    texts += [f"{template} {random_text(n // 2, 16)} {n}" for n in range(10, 70)]
    rows = [(n * 53 % 163, text) for n, text in enumerate(texts)]
    rows += [(0, replace_random_words(base, n, 3)) for n in range(100, 104)]
    groups = assert_matches_brute_force(
        spark, rows, SimilarityConfig(3, 0.85, tile_shingles=600)
    )
    assert 40 < len(set(groups.values())) < 80


def test_deduplication_keeps_one_row_per_group(spark):
    base = random_text(1, 200)
    rows = [
        (3, base),
        (2, replace_random_words(base, 1, 1)),
        (2, replace_random_words(base, 1, 1)),
        (4, base),
        (5, None),
    ]
    rows += [(6, None), (None, base), (7, random_text(2, 9)), (7, random_text(3, 9))]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(
        row.doc_id or 0 for row in collect_and_check_passthrough(deduplicated_df)
    ) == [0, 2, 5, 6, 7, 7]


def test_handles_empty_input_and_rejects_invalid_config(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="out of range"):
        SimilarityConfig(threshold=0)
