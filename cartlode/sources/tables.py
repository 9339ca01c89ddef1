"""Plain Parquet tables updated in numbered batches.

Each batch is written to its own folder and becomes visible once the write completes. Reapplying a
batch ID is a no-op, and `before=` reads the snapshot preceding that batch. Together these make
jobs idempotent and safe to retry after a failure at any point.
"""

from bisect import bisect_left
from dataclasses import dataclass
from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartlode.plans.lookup import broadcast_if_small
from cartlode.plans.staging import empty_df
from cartlode.sources.files import (
    list_complete_subfolders,
    exists,
    folder_bytes,
    is_complete,
    read_metadata,
    write_folder,
    write_metadata,
)

_SEGMENTS_PER_COMPACTION = 6
_MAX_BUCKETS = 1 << 16


@dataclass(frozen=True)
class AppendTable:
    """An append-only table. `columns` is its schema as a DDL string."""

    spark: SparkSession
    path: str
    columns: str
    partition_by: str | None = None

    def batches(self, before: int | None = None) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        names = list_complete_subfolders(self.spark, self.path)
        batch_ids = sorted(int(name.removeprefix("batch=")) for name in names)
        return [
            batch_id for batch_id in batch_ids if before is None or batch_id < before
        ]

    def has(self, batch_id: int) -> bool:
        return is_complete(self.spark, self._folder(batch_id))

    def append(self, batch_id: int, df: DataFrame) -> None:
        if not self.has(batch_id):
            typed_df = _cast_to_schema(df, StructType.fromDDL(self.columns))
            write_folder(
                typed_df, self._folder(batch_id), partition_by=self.partition_by
            )

    def read(self, before: int | None = None) -> DataFrame:
        return self.read_batches(self.batches(before)).drop("batch")

    def read_batches(self, batch_ids: list[int]) -> DataFrame:
        """Read the given batches, with each row's batch ID in the `batch` column."""
        schema = StructType.fromDDL(f"{self.columns}, batch bigint")
        if not batch_ids:
            return empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*map(self._folder, batch_ids)).select(schema.names)

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id}"


class _Segment(NamedTuple):
    """The latest changes from consecutive batches up to `batch`, hashed into `n_buckets`."""

    folder: str
    batch: int
    n_buckets: int
    n_bytes: int


class TableVersion(NamedTuple):
    """A snapshot after `batch`: active segments (`runs`, oldest first) and the batch's `note`."""

    batch: int
    runs: list[_Segment]
    note: Any


class KeyedTable:
    """A table with one row per `key`, whose upsert and delete cost scales with the batch size.

    Each batch writes its changes and then a manifest of active segments, so the history never
    needs a directory listing. Reads keep the latest change per key. Similarly sized segments are
    compacted a few at a time, so segment count and write amplification grow only logarithmically
    with table size. Large segments are bucketed by the `lookup` columns (the key by default), and
    a lookup reads only the buckets containing its keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: str,
        key: list[str],
        lookup: list[str] | None = None,
        bucket_bytes: int = 16 << 20,
    ) -> None:
        self.key = key
        self._lookup = lookup or key
        self._bucket_bytes = bucket_bytes
        self._spark, self._path = spark, path
        self._schema = StructType.fromDDL(f"{columns}, is_removed boolean")

    def version(self, before: int | None = None) -> TableVersion | None:
        """Return the latest committed version, or None if there is none."""
        version_id = self._n_versions()
        while version_id:
            version_id -= 1
            batch_id, segments, note = read_metadata(
                self._spark, self._manifest(version_id)
            )
            if before is None or batch_id < before:
                return TableVersion(
                    batch_id, [_Segment(*seg) for seg in segments], note
                )
        return None

    def next_batch(self) -> int:
        return latest.batch + 1 if (latest := self.version()) else 0

    def has(self, batch_id: int) -> bool:
        return (
            found := self.version(before=batch_id + 1)
        ) is not None and found.batch == batch_id

    def merge(
        self,
        batch_id: int,
        df: DataFrame,
        replacing: DataFrame | None = None,
        note: Any = None,
    ) -> None:
        """Upsert `df` and delete the keys in `replacing` that are missing from `df`."""
        latest = self.version()
        if latest and batch_id <= latest.batch:
            if self.has(batch_id):
                return
            raise ValueError(f"batch {batch_id} cannot follow batch {latest.batch}")
        changes = df.withColumn("is_removed", F.lit(False))
        if replacing is not None and latest:
            tombstones = replacing.select(self.key).subtract(df.select(self.key))
            tombstones = tombstones.withColumn("is_removed", F.lit(True))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        segments = [
            *(latest.runs if latest else []),
            self._write("changes", batch_id, changes, 1),
        ]
        self._commit(TableVersion(batch_id, self._compacted(segments), note))

    def restore(self, version: TableVersion | None, note: Any = None) -> None:
        """Roll back to `version` (an empty table if None) as a new batch, without copying data."""
        self._commit(
            TableVersion(self.next_batch(), version.runs if version else [], note)
        )

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows, optionally filtered to the staged lookup keys in `matching`."""
        segments = version.runs if (version := self.version(before)) else []
        return (
            self._newest(segments, matching)
            .filter(~F.col("is_removed"))
            .drop("is_removed")
        )

    def upserted_by(self, batch_id: int) -> DataFrame:
        """Return the rows upserted by the given batch."""
        changes = self._spark.read.schema(self._schema).parquet(
            f"{self._path}/changes/{batch_id}"
        )
        return changes.filter(~F.col("is_removed")).drop("is_removed")

    def _newest(
        self, segments: list[_Segment], matching: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest change for each key across the given segments."""
        if not segments:
            return empty_df(self._spark, self._schema)
        buckets, n_buckets = None, max(seg.n_buckets for seg in segments)
        if matching is not None and n_buckets > 1:
            buckets = [
                n
                for (n,) in matching.select(self._bucket(n_buckets))
                .distinct()
                .collect()
            ]
        scans = (
            self._scan(seg, buckets).withColumn("batch", F.lit(seg.batch))
            for seg in segments
        )
        df = reduce(DataFrame.union, scans)
        if matching is not None:
            lookup_keys = broadcast_if_small(matching.select(self._lookup).distinct())
            df = df.join(lookup_keys, self._lookup, "semi")
        if len(segments) > 1:
            values = F.struct(*(name for name in df.columns if name not in self.key))
            latest_df = df.groupBy(self.key).agg(
                F.max_by(values, "batch").alias("values")
            )
            df = latest_df.select(*self.key, "values.*")
        return df.select(self._schema.names)

    def _scan(self, segment: _Segment, buckets: list[int] | None) -> DataFrame:
        paths = [f"{self._path}/{segment.folder}"]
        if buckets is not None and segment.n_buckets > 1:
            # Bucket counts are powers of two, so each finer bucket maps to one coarser bucket.
            bucket_paths = {
                f"{paths[0]}/bucket={bucket % segment.n_buckets}" for bucket in buckets
            }
            if 2 * len(bucket_paths) <= segment.n_buckets:
                paths = [
                    path for path in sorted(bucket_paths) if exists(self._spark, path)
                ]
        if not paths:
            return empty_df(self._spark, self._schema)
        return (
            self._spark.read.schema(self._schema)
            .parquet(*paths)
            .select(self._schema.names)
        )

    def _compacted(self, segments: list[_Segment]) -> list[_Segment]:
        """Compact the latest segments once enough accumulate or the last is too large to scan."""
        start = len(segments) - 1
        n_bytes = segments[-1].n_bytes
        while start and segments[start - 1].n_bytes <= max(
            2 * n_bytes, self._bucket_bytes
        ):
            start -= 1
            n_bytes += segments[start].n_bytes
        if (
            len(segments) - start < _SEGMENTS_PER_COMPACTION
            and segments[-1].n_bytes <= self._bucket_bytes
        ):
            return segments
        n_buckets = min(1 << (n_bytes // self._bucket_bytes).bit_length(), _MAX_BUCKETS)
        df = self._newest(segments[start:])
        df = df if start else df.filter(~F.col("is_removed"))
        return [
            *segments[:start],
            self._write("merged", segments[-1].batch, df, n_buckets),
        ]

    def _write(
        self, kind: str, batch_id: int, df: DataFrame, n_buckets: int
    ) -> _Segment:
        df = _cast_to_schema(df, self._schema)
        path = f"{self._path}/{kind}/{batch_id}"
        if n_buckets > 1:
            df = df.withColumn("bucket", self._bucket(n_buckets))
        write_folder(df, path, partition_by="bucket" if n_buckets > 1 else None)
        return _Segment(
            f"{kind}/{batch_id}", batch_id, n_buckets, folder_bytes(self._spark, path)
        )

    def _bucket(self, n_buckets: int) -> Column:
        types = {name: self._schema[name].dataType for name in self._lookup}
        return F.pmod(
            F.xxhash64(*(F.col(name).cast(types[name]) for name in types)), n_buckets
        )

    def _commit(self, version: TableVersion) -> None:
        write_metadata(self._spark, self._manifest(self._n_versions()), version)

    def _manifest(self, version_id: int) -> str:
        return f"{self._path}/manifests/{version_id}.json"

    def _n_versions(self) -> int:
        """Count versions by binary search, relying on manifests being numbered without gaps."""

        def is_missing(version_id: int) -> bool:
            return not exists(self._spark, self._manifest(version_id))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(upper_bound), True, lo=upper_bound // 2, key=is_missing
        )


def _cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    return df.select([F.col(field.name).cast(field.dataType) for field in schema])
