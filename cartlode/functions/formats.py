"""Text formatting of itemsets and rules for result files and reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartlode.functions.text import Separator, split_tokens

ColumnOrName = Column | str

# Literal tokens in a rule line, as in `a b ---> c conf: 0.5`.
RULE_ARROW = "--->"
RULE_SCORE_LABEL = "conf:"


def format_itemset(items: ColumnOrName = "items", separator: str = " ") -> Column:
    """Format an itemset as `a b`."""
    return F.array_join(items, separator)


def resolve_output_separator(separator: Separator) -> str:
    """Return the item separator for result files, based on the input separator.

    A string is used as is. A regex resolves to the first common delimiter it matches, or a space.
    """
    if isinstance(separator, str):
        return separator
    return next(filter(separator.fullmatch, " ,;|\t"), " ")


def format_itemset_line(
    items: ColumnOrName = "items", separator: Separator = " "
) -> Column:
    """Format an itemset as `a b` for a result file, raising if the items would not round-trip."""
    items = F.col(items) if isinstance(items, str) else items
    separator = resolve_output_separator(separator)
    line = format_itemset(items, separator)
    error_prefix = F.lit(
        f"these items cannot be written with the separator {separator!r}: "
    )
    round_trip_error = F.raise_error(F.concat(error_prefix, F.to_json(items)))
    return F.when(split_tokens(line, separator) == items, line).otherwise(
        round_trip_error
    )


def support_line(separator: Separator = " ") -> Column:
    """Format an itemset and its support count as `a b : 4`."""
    return F.concat_ws(" : ", format_itemset_line("items", separator), "freq")


def format_rule_line(
    score: ColumnOrName = "score", separator: Separator = " "
) -> Column:
    """Format a rule as `a b ---> c conf: 0.5`, with enough precision to round-trip the score."""
    # The parser splits on the last arrow, so only an arrow in the consequent is ambiguous.
    has_arrow = F.concat(F.lit(" "), "consequent").contains(f" {RULE_ARROW} ")
    arrow_error = F.raise_error(
        F.concat(F.lit("a consequent holds the arrow: "), "consequent")
    )
    sides = "antecedent", F.array(
        F.when(has_arrow, arrow_error).otherwise(F.col("consequent"))
    )
    left, right = (format_itemset_line(side, separator) for side in sides)
    return F.concat_ws(
        " ", left, F.lit(RULE_ARROW), right, F.lit(RULE_SCORE_LABEL), score
    )


def format_support_line() -> Column:
    """Format an itemset and its support count as `[a,b],4`."""
    return F.concat(F.lit("["), format_itemset(separator=","), F.lit("],"), "freq")


def format_confidence_rule_line() -> Column:
    """`a,b-->c-->0.5`"""
    return F.concat_ws(
        "-->", format_itemset("antecedent", ","), "consequent", "confidence"
    )


def format_braced_itemset(items: ColumnOrName = "items") -> Column:
    """Format an itemset as `{a, b}`."""
    return F.concat(F.lit("{"), format_itemset(items, ", "), F.lit("}"))


def format_readable_rule() -> Column:
    """Format a rule as `{a, b} -> {c}`."""
    return F.concat_ws(
        " -> ",
        format_braced_itemset("antecedent"),
        format_braced_itemset(F.array("consequent")),
    )
