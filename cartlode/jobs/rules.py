"""Jobs that count itemsets and write support and rule files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlode.functions import formats
from cartlode.functions.text import Separator
from cartlode.functions.thresholds import DEFAULT_SUPPORT, MinSupport, Support
from cartlode.operators.containment import count_containing
from cartlode.operators.mining import frequent_itemsets
from cartlode.operators.rules import confidence_rules, rule_order, scored_rules
from cartlode.plans.staging import stage
from cartlode.sources.baskets import read_baskets
from cartlode.sources.lines import LineSource
from cartlode.sources.pattern_files import read_itemsets
from cartlode.sources.results import ResultFolder

SUPPORT_FILE = "supports"
RULE_FILE = "rules"


def mine_rules(
    spark: SparkSession,
    baskets: LineSource,
    output: str,
    min_support: Support = DEFAULT_SUPPORT,
    separator: Separator = " ",
) -> DataFrame:
    """Mine a basket file and write its `supports` and ranked `rules`."""
    itemsets = frequent_itemsets(read_baskets(spark, baskets, separator), min_support)
    return write_rules(itemsets, output, separator)


def mine_confidence_rules(
    spark: SparkSession,
    baskets: LineSource,
    output: str,
    min_support: float = DEFAULT_SUPPORT,
    min_confidence: float = 0.0,
    *,
    min_partitions: int | None = None,
) -> DataFrame:
    """Mine using Spark MLlib's conventions and write `supports` and `rules` with their confidence.

    The support threshold is rounded up and blank lines count as baskets. Output lines are formatted
    as `[a,b],4` and `a,b-->c-->0.5`.
    """
    baskets_df = read_baskets(
        spark, baskets, keep_blank=True, min_partitions=min_partitions
    )
    itemsets = frequent_itemsets(baskets_df, MinSupport(min_support, "ceil"))
    rules = stage(confidence_rules(itemsets, min_confidence))
    folder = ResultFolder(output)
    folder.write_lines(SUPPORT_FILE, itemsets, formats.format_support_line())
    folder.write_lines(RULE_FILE, rules, formats.format_confidence_rule_line())
    return rules


def count_saved_itemsets(
    spark: SparkSession,
    itemsets: LineSource,
    baskets: LineSource,
    output: str,
    separator: Separator = " ",
) -> DataFrame:
    """Count support for each line of an itemset file and write `supports` in input line order."""
    saved_itemsets = read_itemsets(spark, itemsets, separator)
    counts = stage(
        count_containing(read_baskets(spark, baskets, separator), saved_itemsets)
    )
    line = formats.support_line(separator)
    ResultFolder(output).write_lines(SUPPORT_FILE, counts, line, ["line_id"])
    return counts


def rules_from_saved_itemsets(
    spark: SparkSession,
    itemsets: LineSource,
    baskets: LineSource,
    output: str,
    separator: Separator = " ",
) -> DataFrame:
    """Count saved itemsets in the baskets and write `supports` and `rules` without mining."""
    saved_itemsets = read_itemsets(spark, itemsets, separator)
    return write_listed_rules(
        saved_itemsets, read_baskets(spark, baskets, separator), output, separator
    )


def write_listed_rules(
    itemsets: DataFrame, baskets: DataFrame, output: str, separator: Separator
) -> DataFrame:
    """Count the itemsets and their singleton subsets, listed or not, then call `write_rules`."""
    singletons = itemsets.select(F.explode("items").alias("item")).select(
        F.array("item"), F.lit(False)
    )
    candidates = (
        itemsets.select("items", F.lit(True).alias("is_listed"))
        .union(singletons)
        .groupBy("items")
        .agg(F.bool_or("is_listed").alias("is_listed"))
    )
    counts = stage(count_containing(baskets, candidates))
    return write_rules(
        counts.drop("is_listed"), output, separator, counts.filter("is_listed")
    )


def write_rules(
    itemsets: DataFrame,
    output: str,
    separator: Separator,
    supports: DataFrame | None = None,
) -> DataFrame:
    """Write the support file from `supports` (default: all itemsets) and the ranked rule file."""
    rules = stage(
        scored_rules(itemsets).select("antecedent", "consequent", "freq", "score")
    )
    folder = ResultFolder(output)
    supports = itemsets if supports is None else supports
    folder.write_lines(SUPPORT_FILE, supports, formats.support_line(separator))
    folder.write_lines(
        RULE_FILE, rules, formats.format_rule_line(separator=separator), rule_order()
    )
    return rules
