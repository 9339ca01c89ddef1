"""Jobs that mine a basket file and save its itemsets."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlode.functions.formats import format_itemset_line
from cartlode.functions.text import Separator
from cartlode.functions.thresholds import DEFAULT_SUPPORT, MinSupport, Support
from cartlode.operators.containment import count_containing
from cartlode.operators.items import item_counts
from cartlode.operators.itemsets import build_size_report
from cartlode.operators.lattice import (
    generate_next_candidates,
    generate_pair_candidates,
)
from cartlode.operators.mining import frequent_itemsets
from cartlode.plans.staging import stage
from cartlode.sources.baskets import read_baskets
from cartlode.sources.deliveries import Fingerprint
from cartlode.sources.files import is_complete, read_metadata, write_metadata
from cartlode.sources.lines import LineSource
from cartlode.sources.results import ResultFolder

ITEMSET_FILE = "itemsets"


def mine_itemsets(
    spark: SparkSession,
    baskets: LineSource,
    output: str,
    min_support: Support = DEFAULT_SUPPORT,
    separator: Separator = " ",
    *,
    readings: int = 1,
    min_partitions: int | None = None,
    cache: bool = False,
) -> DataFrame:
    """Mine all frequent itemsets and write them to `itemsets`, one per line, e.g. `a b`."""
    baskets_df = read_baskets(
        spark, baskets, separator, readings=readings, min_partitions=min_partitions
    )
    itemsets = frequent_itemsets(baskets_df, min_support, cache=cache)
    ResultFolder(output).write_lines(
        ITEMSET_FILE, itemsets, format_itemset_line("items", separator)
    )
    return itemsets


def report_itemsets(
    spark: SparkSession,
    baskets: LineSource,
    output: str,
    min_support: Support = DEFAULT_SUPPORT,
    separator: Separator = ",",
) -> DataFrame:
    """Mine a file, skipping `#` comments; write a `report` by size and a one-line `total`."""
    baskets_df = read_baskets(spark, baskets, separator, skip_comments=True)
    report = stage(
        build_size_report(frequent_itemsets(baskets_df, min_support)).orderBy("n_items")
    )
    total = report.agg(F.zeroifnull(F.sum("n_itemsets")).alias("n"))
    folder = ResultFolder(output)
    folder.write_lines("report", report, "report_line", order=["n_items"])
    folder.write_lines("total", total, F.format_string("Found %d itemsets", "n"))
    return report


def mine_size_by_size(
    spark: SparkSession,
    baskets: LineSource,
    output: str,
    min_support: Support,
    max_size: int,
    separator: Separator = " ",
) -> DataFrame:
    """Mine itemsets level by level, checkpointing each size to a table (`size_1`, `size_2`, ...).

    Intended for support thresholds so low that a run may have to be interrupted. A rerun with the
    same baskets and `output` resumes from the first incomplete level, and may use a larger
    `max_size`. Levels checkpointed for different baskets or a different threshold are recomputed.
    """
    if max_size < 1:
        raise ValueError(f"max_size must be at least 1, got {max_size}")
    baskets_df = read_baskets(spark, baskets, separator)
    folder = ResultFolder(output)
    fingerprint = Fingerprint.of(baskets_df.select("items"))
    min_count = MinSupport.of(min_support).count(fingerprint.n_rows)
    checkpoint_key = f"at least {min_count} of {fingerprint}"

    levels: list[DataFrame] = []
    for size in range(1, max_size + 1):
        path = folder.path(f"size_{size}")
        if (
            is_complete(spark, path)
            and read_metadata(spark, f"{path}/_origin.json") == checkpoint_key
        ):
            levels.append(spark.read.parquet(path))
            continue
        if size == 1:
            counts = item_counts(baskets_df).select(
                F.array("item").alias("items"), "freq"
            )
        elif levels[-1].isEmpty():
            if not is_complete(spark, path):
                break
            counts = levels[-1]
        elif size == 2:
            counts = count_containing(
                baskets_df, generate_pair_candidates(baskets_df, levels[-1], min_count)
            )
        else:
            counts = count_containing(baskets_df, generate_next_candidates(levels[-1]))
        levels.append(
            folder.write_table(
                f"size_{size}", counts.filter(F.col("freq") >= min_count)
            )
        )
        write_metadata(spark, f"{path}/_origin.json", checkpoint_key)
    return reduce(DataFrame.unionByName, levels)
