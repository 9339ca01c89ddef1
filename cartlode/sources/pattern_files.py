"""Readers for saved itemset, support and rule files, whether generated or manually maintained."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlode.functions.formats import (
    RULE_ARROW,
    RULE_SCORE_LABEL,
    resolve_output_separator,
)
from cartlode.functions.text import Separator, has_content, split_tokens
from cartlode.sources.baskets import read_baskets, with_item_lists
from cartlode.sources.lines import LineSource, read_lines

_DECIMAL_NUMBER = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


class RuleFile(NamedTuple):
    """A rule file's non-blank lines, split into valid rules and malformed records.

    Attributes:
        rules: `rule_line_id`, `antecedent`, `consequent`, `score`.
        malformed: `line_id`, `line_text`, `problem`.
    """

    rules: DataFrame
    malformed: DataFrame


def read_itemsets(
    spark: SparkSession, source: LineSource, separator: Separator = " "
) -> DataFrame:
    """Read each non-empty line of an itemset file into `line_id` and `items`."""
    lines = with_item_lists(
        read_baskets(spark, source, resolve_output_separator(separator), numbered=True)
    )
    itemsets = lines.select(
        F.col("basket_id").alias("line_id"), F.sort_array("items").alias("items")
    )
    return itemsets.filter(F.size("items") > 0)


def read_distinct_itemsets(
    spark: SparkSession, source: LineSource, separator: Separator = " "
) -> DataFrame:
    """Like `read_itemsets`, but deduplicate itemsets, keeping the lowest `line_id` of each."""
    itemsets = read_itemsets(spark, source, separator)
    return itemsets.groupBy("items").agg(F.min("line_id").alias("line_id"))


def read_supports(
    spark: SparkSession, source: LineSource, separator: Separator = " "
) -> DataFrame:
    """Parse support lines like `a b : 4` into `items` and `freq`, failing on malformed lines."""
    freq = F.when(_token_from_end(2) == ":", _token_from_end(1).try_cast("long"))
    parse_error = F.raise_error(F.concat(F.lit("not a support line: "), "line_text"))
    return _with_tokens(
        read_lines(spark, source, numbered=False), separator, [":"]
    ).select(
        _items_before_last(2).alias("items"),
        F.coalesce(freq, parse_error).alias("freq"),
    )


def read_rules(
    spark: SparkSession, source: LineSource, separator: Separator = " "
) -> RuleFile:
    """Parse a rule file with lines like `a b ---> c conf: 0.5`. Earlier lines take priority."""
    error_reason = (
        F.when(~F.array_contains("tokens", RULE_ARROW), "no arrow")
        .when(
            ~_token_from_end(2).eqNullSafe(RULE_SCORE_LABEL),
            "does not end in a labelled score",
        )
        .when(
            ~_token_from_end(1).rlike(_DECIMAL_NUMBER),
            "the score is not a decimal number",
        )
        .when(~_token_from_end(4).eqNullSafe(RULE_ARROW), "not exactly one consequent")
        .when(F.size("tokens") == 4, "no antecedent")
    )
    lines = _with_tokens(
        read_lines(spark, source), separator, [RULE_ARROW, RULE_SCORE_LABEL]
    )
    validated = lines.withColumn("problem", error_reason)
    rules = validated.filter(F.col("problem").isNull()).select(
        F.col("line_id").alias("rule_line_id"),
        _items_before_last(4).alias("antecedent"),
        _token_from_end(3).alias("consequent"),
        _token_from_end(1).try_cast("double").alias("score"),
    )
    malformed = validated.dropna(subset=["problem"]).select(
        "line_id", "line_text", "problem"
    )
    return RuleFile(rules, malformed)


def _with_tokens(
    lines: DataFrame, separator: Separator, keywords: list[str]
) -> DataFrame:
    """Add a `tokens` column. `keywords` are delimited by spaces and items by `separator`."""
    line = F.col("line_text")
    separator = resolve_output_separator(separator)
    tokens = split_tokens(line)
    if separator != " ":
        pattern = r"(?s)\A(.*)" + "".join(f" {keyword} (.*)" for keyword in keywords)
        parts = [split_tokens(F.regexp_extract(line, pattern, 1), separator)]
        for group, keyword in enumerate(keywords, 2):
            group_separator = " " if keyword == keywords[-1] else separator
            group_tokens = split_tokens(
                F.regexp_extract(line, pattern, group), group_separator
            )
            parts.append(F.array_prepend(group_tokens, keyword))
        tokens = F.when(line.rlike(pattern), F.concat(*parts)).otherwise(F.array(line))
    # Use explode so that Spark computes the tokens once instead of inlining them into each check.
    return lines.filter(has_content(line)).withColumn(
        "tokens", F.explode(F.array(tokens))
    )


def _token_from_end(position: int) -> Column:
    return F.try_element_at("tokens", F.lit(-position))


def _items_before_last(n_tokens: int) -> Column:
    leading_tokens = F.slice(
        "tokens", 1, F.greatest(F.size("tokens") - n_tokens, F.lit(0))
    )
    return F.sort_array(F.array_distinct(leading_tokens))
