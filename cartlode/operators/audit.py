"""Data quality checks for raw basket files before mining."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlode.functions.text import is_comment, split_tokens


def audit_lines(
    lines: DataFrame, by: str = "store_id", late_after: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Count null, blank, valid, duplicate-item, `#` comment and late-arriving lines per group."""
    line = F.col("line_text")
    tokenized = lines.withColumn("tokens", split_tokens(line)).withColumns(
        {
            "n_tokens": F.array_size("tokens"),
            "n_items": F.array_size(F.array_distinct("tokens")),
        }
    )
    return tokenized.groupBy(by).agg(
        F.count("*").alias("n_lines"),
        F.count_if(line.isNull()).alias("n_null"),
        F.count_if(F.col("n_items") == 0).alias("n_blank"),
        F.count_if(F.col("n_items") > 0).alias("n_baskets"),
        F.count_if(F.col("n_tokens") > F.col("n_items")).alias("n_with_repeats"),
        F.count_if(is_comment(line)).alias("n_hash"),
        F.count_if(F.col("received_at") - F.col("sold_at") > F.lit(late_after)).alias(
            "n_late"
        ),
        F.zeroifnull(F.max("n_items")).alias("max_items"),
    )
