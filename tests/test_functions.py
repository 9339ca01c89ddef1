"""Tests for the parsing, formatting, threshold and date functions."""

import re
from datetime import date, datetime
from itertools import product

import pytest
from pyspark.sql import functions as F

from cartlode.functions import formats
from cartlode.functions.dates import to_epoch_minutes, week_start
from cartlode.functions.text import clean_items, has_content, split_items, split_tokens
from cartlode.functions.thresholds import ROUNDINGS, MinSupport
from tests import brute_force
from tests.helpers import line_table, collect_as_dict, rows, table

# All strings of up to four characters over a synthetic alphabet of edge-case characters.
LINES = [
    "".join(chars)
    for n in range(5)
    for chars in product("a ,|\t\x00\u00a0\u2028", repeat=n)
]


@pytest.mark.parametrize("separator", [" ", ",", "|", "\t", ", "])
def test_splits_on_literal_separator_and_trims_tokens(spark, separator):
    tokens = split_tokens(F.col("line_text"), separator)
    tokens_df = line_table(spark, LINES).withColumn("found", tokens)
    expected = {line: tuple(brute_force.tokens(line, separator)) for line in LINES}
    assert collect_as_dict(tokens_df, "line_text", "found") == expected


def test_splits_on_regex_separator(spark):
    items = split_items(F.col("line_text"), re.compile("[;,]"))
    assert rows(line_table(spark, ["a; b c,,a"]).select(items)) == [(("a", "b c"),)]


def test_has_content_requires_code_point_above_space(spark):
    non_blank_df = line_table(spark, [*LINES, None]).filter(
        has_content(F.col("line_text"))
    )
    assert {line for (line,) in rows(non_blank_df, "line_text")} == set(
        filter(brute_force.tokens, LINES)
    )


def test_clean_items_drops_null_empty_and_duplicate_items_without_trimming(spark):
    items_df = table(
        spark, "items array<string>", [(["a", None, "", "a", " a"],), (None,)]
    )
    assert rows(items_df.select(clean_items(F.col("items")))) == [(("a", " a"),), ((),)]


@pytest.mark.parametrize(
    "share, n_baskets, half_up, ceil",
    [
        (0.4, 16, 6, 7),
        (0.092, 16, 1, 2),
        (0.25, 16, 4, 4),
        (0.05, 50, 3, 3),
        (0.07, 100, 7, 7),
        (0.001, 16, 1, 1),
        (0.5, 0, 1, 1),
        (3, 7, 21, 21),
        (0.092, 10**13 + 1, 920_000_000_000, 920_000_000_001),
    ],
)
def test_threshold_rounding_matches_between_python_and_spark(
    spark, share, n_baskets, half_up, ceil
):
    supports = [MinSupport(share, rounding) for rounding in ROUNDINGS]
    assert [support.count(n_baskets) for support in supports] == [half_up, ceil]
    columns = [support.count_column(F.lit(n_baskets)) for support in supports]
    assert rows(spark.range(1).select(columns)) == [(half_up, ceil)]


@pytest.mark.parametrize(
    "arguments", [(-0.1,), (float("nan"),), (0.1, "down"), (0.1, "ceil", 0)]
)
def test_rejects_invalid_thresholds(arguments):
    with pytest.raises(ValueError):
        MinSupport(*arguments)


def test_formats_itemsets_and_rules_as_text(spark):
    schema = (
        "items array<string>, freq bigint, antecedent array<string>, consequent string,"
        " score double, confidence double"
    )
    df = table(spark, schema, [(["a", "b"], 4, ["a", "b"], "c", 0.00071, 0.5)])
    cases = {
        "a b": formats.format_itemset(),
        "a b : 4": formats.support_line(),
        "[a,b],4": formats.format_support_line(),
        "a b ---> c conf: 7.1E-4": formats.format_rule_line(),
        "a,b-->c-->0.5": formats.format_confidence_rule_line(),
        "{a, b} -> {c}": formats.format_readable_rule(),
    }
    assert rows(df.select(*cases.values())) == [tuple(cases)]


def test_date_functions_ignore_session_time_zone(spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 30),
        datetime(2025, 3, 9, 2, 30),
        datetime(2025, 3, 10),
    ]
    timestamps_df = table(spark, "at timestamp_ntz", zip(timestamps))
    assert rows(timestamps_df.select(week_start("at"), to_epoch_minutes("at"))) == [
        (date(1969, 12, 29), -1),
        (date(2025, 3, 3), 29_024_790),
        (date(2025, 3, 10), 29_026_080),
    ]
