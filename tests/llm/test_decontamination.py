"""Tests for detecting benchmark contamination in documents."""

import pytest

from cartlode.llm.decontamination import drop_contaminated, find_contamination
from tests.llm import brute_force
from tests.llm.samples import (
    collect_and_check_passthrough,
    documents,
    replace_random_words,
    random_text,
)

BENCHMARK_WORDS = random_text(1, 16).split()
BENCHMARK_ITEMS = [
    *[(10, " ".join(BENCHMARK_WORDS))] * 2,
    (9, " ".join(BENCHMARK_WORDS[4:])),
    (2, "Solo"),
    (3, "two, WORDS"),
    (4, "echo " * 12),
    (5, None),
    (6, "?!"),
    (None, "an item without id"),
]
TEXTS = [
    " ".join(BENCHMARK_WORDS[:10]),
    " ".join(BENCHMARK_WORDS[:9]),
    " ".join(BENCHMARK_WORDS[7:]),
    " ".join(reversed(BENCHMARK_WORDS)),
    f"{random_text(2, 30)} {'_,-'.join(BENCHMARK_WORDS[3:])}\n{random_text(3, 20)} {' '.join(BENCHMARK_WORDS[:11])}",
    replace_random_words(" ".join(BENCHMARK_WORDS[:10]), 5, 1),
    "solo SOLO solos two\nwords two",
    "echo " * 9,
    "echo " * 25,
    "An item without ID.",
    f"{random_text(4, 3000)} {' '.join(BENCHMARK_WORDS[5:15])}",
    "",
    None,
]
ROWS = [*enumerate(TEXTS), (0, TEXTS[0]), (0, TEXTS[1]), (None, TEXTS[4])]


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def assert_matches_brute_force(spark, width, containment):
    input_dfs = documents(spark, ROWS), benchmark(spark, BENCHMARK_ITEMS)
    actual = collect_and_check_passthrough(
        find_contamination(*input_dfs, width, containment)
    )
    assert len(actual) == len(ROWS)
    for row in actual:
        expected = brute_force.contamination(
            row.text, BENCHMARK_ITEMS, width, containment
        )
        assert (row.n_words, row.hit_words, row.item_ids) == expected


def test_finds_exact_window_matches(spark, either_plan):
    assert_matches_brute_force(spark, 10, 1.0)


@pytest.mark.parametrize(("width", "containment"), [(10, 0.625), (2, 1.0)])
def test_partial_containment_and_narrow_windows(spark, width, containment):
    assert_matches_brute_force(spark, width, containment)


def test_only_contaminated_rows_are_dropped(spark):
    clean_rows = collect_and_check_passthrough(
        drop_contaminated(documents(spark, ROWS), benchmark(spark, BENCHMARK_ITEMS))
    )
    assert sorted(row.doc_id for row in clean_rows) == [0, 1, 2, 3, 5, 7, 11, 12]


def test_handles_empty_input(spark):
    assert (
        find_contamination(
            documents(spark, []), benchmark(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )
    actual = find_contamination(documents(spark, ROWS), benchmark(spark, [])).collect()
    assert [row.hit_words for row in actual] == [[]] * len(ROWS)
