"""Tests for reading baskets and pattern files, and writing result folders."""

import gzip
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from cartlode import (
    baskets_from_lists,
    baskets_from_rows,
    baskets_from_text,
    read_baskets,
    with_item_lists,
)
from cartlode.sources.files import REPLACED_MARKER
from cartlode.sources.lines import read_lines
from cartlode.sources.pattern_files import (
    read_distinct_itemsets,
    read_rules,
    read_supports,
)
from cartlode.sources.results import ResultFolder
from tests.helpers import (
    line_table,
    collect_as_dict,
    rows,
    table,
    read_text_lines,
    unreadable,
)

# Synthetic malformed rule lines, each mapped to its expected parse error.
MALFORMED_RULES = {
    "a --> b conf: 0.5": "no arrow",
    "a--->b conf: 0.5": "no arrow",
    "---> b conf: 0.5": "no antecedent",
    "a ---> conf: 0.5": "not exactly one consequent",
    "a ---> b c conf: 0.5": "not exactly one consequent",
    "a ---> b CONF: 0.5": "does not end in a labelled score",
    "a ---> b conf: 0.5 checked": "does not end in a labelled score",
    "a ---> b conf:": "does not end in a labelled score",
    "a ---> b conf: NaN": "the score is not a decimal number",
    "a ---> b conf: 0,4": "the score is not a decimal number",
    "a ---> b conf: 0.5d": "the score is not a decimal number",
}


def collect_items_by_basket_id(baskets):
    return collect_as_dict(with_item_lists(baskets), "basket_id", "items")


@pytest.mark.parametrize(
    "options, expected",
    [
        ({}, {1: ("a", "b"), 4: ("#", "x"), 5: ("#y",), 6: (",,",)}),
        ({"skip_comments": True}, {1: ("a", "b"), 5: ("#y",), 6: (",,",)}),
        (
            {"keep_blank": True},
            {1: ("a", "b"), 3: (), 4: ("#", "x"), 5: ("#y",), 6: (",,",)},
        ),
        ({"separator": ","}, {1: ("a  b a",), 4: ("# x",), 5: ("#y",), 6: ()}),
    ],
)
def test_read_baskets_applies_parsing_options(spark, options, expected):
    lines = line_table(spark, [" a  b a\r", None, " \t", "# x", " #y", ",,"])
    assert collect_items_by_basket_id(read_baskets(spark, lines, **options)) == expected


def test_line_numbers_are_consecutive_across_files_and_splits(
    spark, either_plan, tmp_path
):
    lines = [f"línea {number}" if number % 7 else "" for number in range(400)]
    (tmp_path / "a.txt").write_text("\n".join(lines[:20]), "utf-8")
    (tmp_path / "b.txt").write_bytes(
        "".join(f"{line}\r\n" for line in lines[20:380]).encode()
    )
    (tmp_path / "c.txt.gz").write_bytes(
        gzip.compress("\n".join(lines[380:] + [""]).encode())
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", 400)
    try:
        assert sorted(rows(read_lines(spark, str(tmp_path)))) == list(
            enumerate(lines, 1)
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_invalid_utf8_is_replaced(spark, tmp_path):
    # The invalid UTF-8 byte is intentional.
    (tmp_path / "baskets.txt").write_bytes(b"a \xff\n")
    assert list(
        collect_items_by_basket_id(read_baskets(spark, str(tmp_path))).values()
    ) == [("a", "\ufffd")]


def test_read_lines_rejects_invalid_schema(spark):
    with pytest.raises(
        ValueError, match="line_id must be bigint .*; line_text .* missing"
    ):
        read_lines(spark, table(spark, "line_id string", []))


def test_read_baskets_replicates_and_repartitions_input(spark):
    baskets = read_baskets(
        spark, line_table(spark, ["a", "b"]), readings=3, min_partitions=5
    )
    assert (
        sorted(collect_items_by_basket_id(baskets).values())
        == [("a",)] * 3 + [("b",)] * 3
    )
    assert baskets.rdd.getNumPartitions() >= 5


def test_builds_baskets_from_in_memory_text_and_lists(spark):
    from_text = baskets_from_text(spark, "# note\n a, b ,a\n\n,\nc")
    from_lists = baskets_from_lists(spark, [["a", "b", "a"], [], ["c"]])
    for baskets in (from_text, from_lists):
        assert sorted(collect_items_by_basket_id(baskets).values()) == [
            (),
            ("a", "b"),
            ("c",),
        ]


def test_rows_are_grouped_into_baskets(spark):
    sales = table(
        spark, "sale int, product int", [(1, 7), (1, 7), (1, 10), (1, None), (2, None)]
    )
    baskets = collect_items_by_basket_id(baskets_from_rows(sales, "sale", "product"))
    assert {sale_id: set(items) for sale_id, items in baskets.items()} == {
        1: {"7", "10"}
    }


def test_itemset_deduplication_keeps_first_line(spark):
    itemsets_df = read_distinct_itemsets(
        spark, line_table(spark, ["", "b a b", "a b", "c"])
    )
    assert collect_as_dict(itemsets_df, "items", "line_id") == {
        ("a", "b"): 2,
        ("c",): 4,
    }


def test_read_rules_separates_valid_and_malformed_lines(spark):
    valid_lines = [" b a  b ---> a conf: 7.1E-4\r", "---> ---> conf: conf: 1"]
    rule_file = read_rules(
        spark, line_table(spark, [*valid_lines, None, " ", *MALFORMED_RULES])
    )
    assert sorted(rows(rule_file.rules)) == [
        (1, ("a", "b"), "a", 7.1e-4),
        (2, ("--->",), "conf:", 1.0),
    ]
    assert (
        collect_as_dict(rule_file.malformed, "line_text", "problem") == MALFORMED_RULES
    )


def test_read_supports_parses_valid_lines_and_rejects_malformed_lines(spark):
    assert rows(read_supports(spark, line_table(spark, ["b a : 4", ""]))) == [
        (("a", "b"), 4)
    ]
    with pytest.raises(PySparkException, match="not a support line: a b 4"):
        read_supports(spark, line_table(spark, ["a b 4"])).collect()


def test_overwrite_backs_up_previous_result_and_preserves_others(spark, output):
    folder = ResultFolder(output)
    folder.write_lines("other", line_table(spark, ["untouched"]), "line_text")
    folder.write_lines("result", line_table(spark, ["old"]), "line_text")
    folder.write_lines(
        "result", line_table(spark, ["b", "a"]), "line_text", ["line_text"]
    )
    assert read_text_lines(output, "result") == ["a", "b"]
    assert read_text_lines(output, "other") == ["untouched"]
    [backup_dir] = Path(output, REPLACED_MARKER).iterdir()
    assert read_text_lines(backup_dir.parent, backup_dir.name) == ["old"]


def test_failed_overwrite_preserves_previous_result(spark, output):
    folder = ResultFolder(output)
    folder.write_lines("result", line_table(spark, ["old"]), "line_text")
    with pytest.raises(PySparkException, match="must not be read"):
        folder.write_table("result", unreadable(spark.range(1)))
    assert read_text_lines(output, "result") == ["old"]


@pytest.mark.parametrize("name", ["", "..", "a/b"])
def test_result_path_must_be_a_direct_child_of_the_folder(name):
    with pytest.raises(ValueError):
        ResultFolder("results").path(name)
