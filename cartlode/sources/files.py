"""Write directories and check for completed writes on any Hadoop-compatible file system."""

import json
import logging
import re
import uuid
from contextlib import closing
from datetime import datetime, timezone
from typing import Any

from pyspark.sql import DataFrame, SparkSession

REPLACED_MARKER = "_replaced"

_SUCCESS_MARKER = "_SUCCESS"

_log = logging.getLogger(__name__)


def write_folder(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: str | None = None,
) -> None:
    """Write `df` to `path`, replacing any existing output.

    Nothing is deleted. Existing output stays in place until the new write completes, so a failed
    rerun loses no data. It is then archived in the sibling `_replaced` directory.
    """
    if partition_by is None:
        writer = df.write
    else:
        # Rebalancing coalesces small partitions and splits skewed ones.
        writer = df.hint("rebalance", partition_by).write.partitionBy(partition_by)
    writer.format(file_format).option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )

    _log.info("writing %s", path)
    spark = df.sparkSession
    file_system, target = _resolve(spark, path)
    if not file_system.exists(target):
        writer.save(path)
        return
    version = f"{target.getName()}-{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"
    archive_path = f"{target.getParent().toString()}/{REPLACED_MARKER}/{version}"
    writer.save(f"{archive_path}-successor")
    _rename(spark, path, archive_path)
    _rename(spark, f"{archive_path}-successor", path)
    _log.info("the earlier %s is kept as %s", path, archive_path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether `path` has the `_SUCCESS` marker of a completed write."""
    return exists(spark, f"{path}/{_SUCCESS_MARKER}")


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def folder_bytes(spark: SparkSession, path: str) -> int:
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def write_metadata(spark: SparkSession, path: str, metadata: object) -> None:
    """Atomically write a small JSON file to a path that does not exist yet."""
    temp_path = f"{path}-{uuid.uuid4().hex}.draft"
    file_system, target = _resolve(spark, temp_path)
    with closing(file_system.create(target, False)) as stream:
        stream.write(json.dumps(metadata).encode())
    _rename(spark, temp_path, path)


def read_metadata(spark: SparkSession, path: str) -> Any:
    """Read a JSON file written by `write_metadata`, or return None if it does not exist."""
    file_system, source = _resolve(spark, path)
    if not file_system.exists(source):
        return None
    with closing(file_system.open(source)) as stream:
        return json.loads(stream.readAllBytes())


def list_complete_subfolders(spark: SparkSession, path: str) -> list[str]:
    """List the names of the immediate subdirectories of `path` that have a `_SUCCESS` marker."""
    escaped_path = re.sub(r"([\\*?\[\]{}])", r"\\\1", path)
    file_system, pattern = _resolve(spark, f"{escaped_path}/*/{_SUCCESS_MARKER}")
    return [
        status.getPath().getParent().getName()
        for status in file_system.globStatus(pattern)
    ]


def _rename(spark: SparkSession, old_path: str, new_path: str) -> None:
    file_system, source = _resolve(spark, old_path)
    if not file_system.rename(source, _resolve(spark, new_path)[1]):
        raise OSError(f"could not rename {old_path} to {new_path}")


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
