"""Skew-aware joins between a large DataFrame and a lookup table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlode.plans.limits import Limits, fits_broadcast
from cartlode.plans.staging import stage

MAX_HOT_KEYS = 100_000


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a staged DataFrame if it fits the broadcast limit."""
    return F.broadcast(df) if fits_broadcast(df) else df


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    key_counts: DataFrame | None = None,
    salt_by: Sequence[str] = (),
) -> DataFrame:
    """Inner- or left-join `df` to `lookup`, which has few rows per key and is cheap to re-read.

    The lookup is broadcast if it fits the limit. Otherwise both sides are shuffled, and each hot
    key is salted in proportion to its row count. Pass precomputed `key_counts` (the join keys and
    `freq`) to avoid an extra scan of `df`. Pass narrow columns as `salt_by` to hash only those
    for the salt instead of all columns.
    """
    on = list(on)
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), on, how)

    if key_counts is None:
        rows_per_key = stage(df.groupBy(on).agg(F.count("*").alias("_rows")))
    else:
        rows_per_key = key_counts.withColumn("_rows", F.col("freq"))
    n_rows = rows_per_key.agg(F.sum("_rows")).first()[0] or 0
    # A hot key has over 1/MAX_HOT_KEYS of the rows, which bounds the two broadcasts below.
    rows_per_salt = max(Limits.of(df.sparkSession).task_baskets, n_rows / MAX_HOT_KEYS)
    hot_keys = rows_per_key.filter(F.col("_rows") > rows_per_salt).select(
        *on, F.ceil(F.col("_rows") / rows_per_salt).alias("_salts")
    )
    n_salts = F.coalesce("_salts", F.lit(1))
    # The partition ID spreads out even duplicate rows and is stable across task retries.
    row_hash = F.xxhash64(F.spark_partition_id(), *(salt_by or df.columns))
    salted = df.join(F.broadcast(hot_keys), on, "left").select(
        *df.columns, F.pmod(row_hash, n_salts).alias("_salt")
    )
    replicated_lookup = lookup.join(F.broadcast(hot_keys), on, "left").select(
        *lookup.columns, F.explode(F.sequence(F.lit(0), n_salts - 1)).alias("_salt")
    )
    return salted.join(replicated_lookup.hint("merge"), [*on, "_salt"], how).drop(
        "_salt"
    )
