"""Deterministic, bounded-size sampling that is independent of partitioning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lot(*key_cols: Column | str) -> Column:
    """Hash the key columns to a deterministic value between 0 and 1."""
    return F.xxhash64(*key_cols) / 2.0**64 + 0.5


def sample_by_key(df: DataFrame, size: int, *key_cols: Column | str) -> DataFrame:
    """Return the `size` rows with the lowest key hash. Keys must be unique; `df` is scanned twice.

    A limit alone would fetch `size` rows from every partition. Prefiltering on the hash leaves
    only about twice `size` rows in total.
    """
    candidates = df.filter(lot(*key_cols) * df.count() <= 2 * size + 32)
    return candidates.orderBy(lot(*key_cols)).limit(size)
