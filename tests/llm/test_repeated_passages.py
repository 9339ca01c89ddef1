"""Tests for suffix sorting and repeated passage removal."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartlode.llm.repeated_passages import remove_repeated_passages
from cartlode.llm.segments import REPEATED, Windows
from cartlode.llm.suffix_sort import sort_suffixes
from tests.llm import brute_force
from tests.llm.samples import (
    collect_and_check_passthrough,
    documents,
    replace_random_words,
    random_text,
)


def run_passage_removal(spark, rows, min_bytes):
    result = collect_and_check_passthrough(
        remove_repeated_passages(documents(spark, rows), min_bytes)
    )
    assert len(result) == len(rows)
    return [
        (row, ([*map(tuple, row.removed_spans)], bytes(row.kept_bytes)))
        for row in result
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([b"a" * 30, b"ab" * 20, b"\x00", b"\xff", b"b", b"c"]),
        max_size=40,
    ),
    st.sampled_from([8, 13, 24, 37, 100]),
    st.integers(1, 9),
)
def test_suffix_sort_matches_lexicographic_order(fragments, depth, n_buckets):
    data = b"".join(fragments) + b"a" * depth
    positions = np.arange(len(data) - depth + 1)
    buckets = positions % n_buckets
    order, is_new = sort_suffixes(
        np.frombuffer(data, np.uint8), positions, buckets, depth
    )
    keys = [(buckets[start], data[start : start + depth]) for start in order]
    assert sorted(order) == list(positions) and keys == sorted(keys)
    assert list(is_new) == [
        key != previous_key for key, previous_key in zip(keys, [None, *keys])
    ]


@pytest.mark.parametrize("min_bytes", [8, 100])
def test_removal_matches_brute_force(spark, many_partitions, min_bytes):
    base = random_text(1, 300)
    shared_line = random_text(2, 11)
    passage = "".join(f"{n:03}." for n in range(25))
    texts = [
        *(base, replace_random_words(base, 1, 5), None, "", "short", "short"),
        *(
            f"<{passage}>",
            f"[{passage}]",
            f"({passage[:99]})",
            passage[:50],
            passage[50:],
        ),
        *(
            "é" * 300,
            "xyz" * 30_000,
            random_text(3, 40) * 3,
            random_text(4, 30_000) + base[100:900],
        ),
        *(
            f"{random_text(n % 7 + 10, 4)} {shared_line} {random_text(n % 5 + 20, 6)} {n}"
            for n in range(90)
        ),
        *[base] * 40,
    ]
    rows = [((n * 37) % 211 - 100, text) for n, text in enumerate(texts)]
    actual = {
        row.doc_id: result
        for row, result in run_passage_removal(spark, rows, min_bytes)
    }
    assert actual == brute_force.without_repeats(rows, min_bytes)


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    first_text = random_text(1, 50)
    second_text = random_text(2, 50)
    rows = [
        (None, first_text),
        (7, first_text),
        (7, first_text),
        (8, f"a{second_text}"),
        (8, f"b{second_text}"),
    ]
    rows.append((None, None))
    kept_sizes = sorted(
        (row.doc_id or 99, len(kept_bytes))
        for row, (_, kept_bytes) in run_passage_removal(spark, rows, 100)
    )
    first_size = len(first_text.encode())
    prefixed_size = len(second_text.encode()) + 1
    assert kept_sizes == [
        (7, first_size),
        (7, first_size),
        (8, 1),
        (8, prefixed_size),
        (99, 0),
        (99, 0),
    ]


def test_duplicates_within_a_batch_are_resolved_locally_with_unique_anchor_keys():
    batch = pa.record_batch(
        {"doc": range(50), "variant": [0] * 50, "text": [random_text(1, 100)] * 50}
    )
    [anchors] = Windows(100).anchors([batch])
    assert len(set(anchors["anchor"].to_pylist())) == len(anchors)
    assert {row["doc"] for row in anchors.to_pylist() if row["state"] != REPEATED} == {
        0
    }


def test_handles_empty_input_and_rejects_invalid_min_bytes(spark):
    assert run_passage_removal(spark, [], 100) == []
    with pytest.raises(ValueError, match="min_bytes"):
        remove_repeated_passages(documents(spark, []), 7)
