"""Reliable checkpointing, so that intermediate results survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, which every machine of the cluster can reach.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="cartlode-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_staging_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return (
        f"{get_checkpoint_dir(spark).rstrip('/')}/cartlode/{prefix}-{uuid.uuid4().hex}"
    )


def stage(table: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the checkpoint directory and truncate its lineage."""
    get_checkpoint_dir(table.sparkSession)
    # Fresh column aliases avoid ambiguity when the result is joined back to its sources.
    return table.toDF(*table.columns).checkpoint()


@contextmanager
def cached(table: DataFrame) -> Iterator[None]:
    """Persist a DataFrame within the context. One that was already cached stays cached on exit."""
    if table.storageLevel.useMemory or table.storageLevel.useDisk:
        yield
        return
    table.persist()
    try:
        yield
    finally:
        table.unpersist()


def single_row_df(spark: SparkSession) -> DataFrame:
    """Return a DataFrame with one row and no columns, for selecting literals."""
    return spark.range(1, numPartitions=1).select()


def empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)
