"""Parse raw lines and arrays into items.

Items are opaque strings and are compared exactly. Whitespace means any character up to U+0020, so
tabs and carriage returns around an item are trimmed, while a no-break space is part of the item.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

Separator = str | re.Pattern

_WHITESPACE_RANGE = r"\x00-\x20"


def has_content(line: Column) -> Column:
    """Return whether the line contains a non-whitespace character, or null for a null line."""
    # Fast path: for nearly every line, comparing the first byte short-circuits the regex.
    return (line >= "!") | line.rlike(f"[^{_WHITESPACE_RANGE}]")


def is_comment(line: Column) -> Column:
    """Return whether the line starts with `#`, with no leading whitespace."""
    return line.startswith("#")


def split_tokens(line: Column, separator: Separator = " ") -> Column:
    """Split a line into trimmed, non-empty tokens, preserving order and duplicates.

    A string separator is taken literally; a compiled pattern is used as a regular expression.
    """
    if separator == "":
        raise ValueError("the separator must not be empty")
    if isinstance(separator, re.Pattern):
        return _split_and_trim(line, separator.pattern)
    escaped = "".join(f"\\x{{{ord(character):x}}}" for character in separator)
    if len(separator) > 1:
        return _split_and_trim(line, escaped)

    boundary_char = f"[^{_WHITESPACE_RANGE}{escaped}]"
    tokens = F.regexp_extract_all(
        line, F.lit(f"{boundary_char}(?:[^{escaped}]*{boundary_char})?"), 0
    )
    if separator != " ":
        return tokens
    # Most space-separated lines have nothing to trim, and a plain split is cheaper.
    has_no_control_chars = line.rlike(r"\A[\x20-\x{10ffff}]*\z")
    return F.when(
        has_no_control_chars, F.array_remove(F.split(line, " "), "")
    ).otherwise(tokens)


def split_items(line: Column, separator: Separator = " ") -> Column:
    """Split a line into distinct items, in order of first appearance."""
    return F.array_distinct(split_tokens(line, separator))


def clean_items(item_list: Column) -> Column:
    """Deduplicate an array and drop nulls and empty strings. A null array becomes empty."""
    invalid_items = F.array(F.lit(""), F.lit(None))
    return F.coalesce(
        F.array_except(item_list, invalid_items), F.array().cast("array<string>")
    )


def _split_and_trim(line: Column, pattern: str) -> Column:
    trim_pattern = f"(?s)[^{_WHITESPACE_RANGE}](?:.*[^{_WHITESPACE_RANGE}])?"
    tokens = F.transform(
        F.split(line, pattern), lambda x: F.regexp_extract(x, trim_pattern, 0)
    )
    return F.array_remove(tokens, "")
