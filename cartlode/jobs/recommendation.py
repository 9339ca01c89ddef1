"""Jobs that recommend one item per user basket."""

from collections.abc import Callable
from contextlib import nullcontext
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlode.functions.text import Separator, has_content
from cartlode.functions.thresholds import DEFAULT_SUPPORT, Support
from cartlode.jobs.mining import ITEMSET_FILE, mine_itemsets
from cartlode.jobs.rules import write_listed_rules, write_rules
from cartlode.operators.recommend import recommend, recommend_in_file_order
from cartlode.plans.ranking import with_row_number
from cartlode.plans.staging import cached, stage
from cartlode.sources.baskets import parse_baskets, read_baskets, replicate
from cartlode.sources.files import is_complete
from cartlode.sources.lines import LineSource, assign_line_numbers, scan_lines, spread
from cartlode.sources.pattern_files import read_itemsets, read_rules
from cartlode.sources.results import ResultFolder

RESULT_FILE = "recommendations"


def mine_and_recommend(
    spark: SparkSession,
    baskets: LineSource,
    users: LineSource,
    output: str,
    min_support: Support = DEFAULT_SUPPORT,
    separator: Separator = " ",
    resume: bool = False,
    *,
    readings: int = 1,
    min_partitions: int | None = None,
    cache: bool = False,
) -> DataFrame:
    """Run the full pipeline and write `itemsets`, `supports`, `rules` and `recommendations`.

    `recommendations` has one item per user basket, in input line order. A rerun overwrites all four
    outputs. With `resume`, a complete itemset file in `output` is reused and its supports are
    recounted instead of mining again. The read options apply to both inputs.
    """
    folder = ResultFolder(output)
    read_options = {"readings": readings, "min_partitions": min_partitions}
    if resume and is_complete(spark, folder.path(ITEMSET_FILE)):
        saved_itemsets = read_itemsets(spark, folder.path(ITEMSET_FILE), separator)
        baskets_df = read_baskets(spark, baskets, separator, **read_options)
        rules = write_listed_rules(saved_itemsets, baskets_df, output, separator)
    else:
        itemsets = mine_itemsets(
            spark, baskets, output, min_support, separator, cache=cache, **read_options
        )
        rules = write_rules(itemsets, output, separator)

    recommender = partial(recommend, rules=rules)
    recommended = _recommend_for_lines(
        scan_lines(spark, users), recommender, separator, cache, **read_options
    )
    folder.write_lines(RESULT_FILE, recommended, "item", order=["basket_id"])
    return recommended


def recommend_from_rule_file(
    spark: SparkSession,
    rules: LineSource,
    users: LineSource,
    output: str,
    separator: Separator = " ",
    *,
    readings: int = 1,
    min_partitions: int | None = None,
    cache: bool = False,
) -> DataFrame:
    """Apply the first matching rule in a rule file to each user basket, regardless of score.

    Writes `recommendations` and the `malformed_rules` table, which records why each invalid line
    was skipped. The returned `output_line` column is the line number in `recommendations`.
    """
    folder = ResultFolder(output)
    rule_file = read_rules(spark, rules, separator)
    folder.write_table("malformed_rules", rule_file.malformed)
    recommender = partial(recommend_in_file_order, rules=rule_file.rules)
    lines = scan_lines(spark, users)
    matched = _recommend_for_lines(
        lines, recommender, separator, cache, readings, min_partitions
    )
    recommended = with_row_number(matched, ["basket_id"], "output_line")
    folder.write_lines(RESULT_FILE, recommended, "item")
    return recommended


def _recommend_for_lines(
    lines: DataFrame,
    recommender: Callable[[DataFrame], DataFrame],
    separator: Separator,
    cache: bool,
    readings: int,
    min_partitions: int | None,
) -> DataFrame:
    """Return a recommendation per non-blank line; `basket_id` sorts by input replica, then line.

    Only the recommendations are staged. Blank lines are retained until line numbers are assigned.
    """
    lines = spread(lines, min_partitions)
    metadata_cols = {
        "position": F.col("line_id"),
        "is_basket": has_content(F.col("line_text")),
    }
    baskets = parse_baskets(
        lines.withColumns(metadata_cols), separator, keep_blank=True
    )
    with cached(baskets) if cache else nullcontext():
        recommended = stage(
            recommender(baskets if readings == 1 else replicate(baskets, readings))
        )
    numbered = assign_line_numbers(
        recommended.withColumnRenamed("position", "line_id")
    ).filter("is_basket")
    line_id = F.col("line_id")
    basket_id = (
        line_id if readings == 1 else F.col("basket_id").withField("basket_id", line_id)
    )
    return numbered.withColumn("basket_id", basket_id).drop("line_id", "is_basket")
