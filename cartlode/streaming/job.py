"""Base class and helpers for streaming jobs: checkpointing and idempotent micro-batches."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartlode.plans.staging import empty_df, stage
from cartlode.sources.files import is_complete
from cartlode.sources.results import ResultFolder

_STATE_STORE = "spark.sql.streaming.stateStore."
_ROCKSDB_STATE_SETTINGS = {
    "providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count adds a lookup to every write.
    "rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A resumable streaming job that stores its tables and checkpoint under `folder`.

    Spark replays an interrupted batch with the same ID, and the tables skip IDs they have already
    committed, giving exactly-once semantics. Arbitrarily late rows are accepted, so there is no
    watermark, and state is kept on disk in RocksDB unless the session configures another store.
    """

    # Whether `prepare` aggregates. If so, each batch contains only the updated groups.
    is_stateful = False

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before `foreachBatch`."""
        return stream

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the stored tables with one prepared micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result of all batches processed so far."""

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume the query, passing any keyword arguments to `DataStreamWriter.trigger`."""
        writer = (
            self.prepare(stream)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/progress")
            .foreachBatch(self._on_batch)
        )
        if trigger:
            writer = writer.trigger(**trigger)
        with _use_rocksdb_state_defaults(self.spark):
            return writer.start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(stream, availableNow=True).awaitTermination()
        return self.result()

    def _pinned(self, name: str, patterns: DataFrame) -> DataFrame:
        """Return a stored copy of `patterns`, writing it on the first run.

        Raises ValueError if the patterns have changed, as that would invalidate the totals.
        """
        folder = ResultFolder(self.folder)
        if not is_complete(self.spark, folder.path(name)):
            return folder.write_table(name, patterns)
        stored_df = self.spark.read.parquet(folder.path(name))
        if (
            not stored_df.subtract(patterns)
            .union(patterns.subtract(stored_df))
            .isEmpty()
        ):
            raise ValueError(
                f"{self.folder} has counted other {name}; these need a new folder"
            )
        return stored_df

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.is_stateful:
            # Reading the batch commits state, so it must be read exactly once, even on replay.
            batch_df = stage(batch_df)
        # The union moves the batch from the stream's session to ours, which has AQE enabled.
        self.apply(empty_df(self.spark, batch_df.schema).union(batch_df), batch_id)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first appears.

    Unlike `dropDuplicates`, this combines duplicates before the shuffle, so a hot key cannot
    overload a task. In a stream, `current_timestamp` is the batch timestamp, even on replay.
    """
    timestamped_df = stream.withColumn("_batch_time", F.current_timestamp())
    is_new = (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new")
    return (
        timestamped_df.groupBy(stream.columns)
        .agg(is_new)
        .filter("_is_new")
        .drop("_is_new")
    )


def collect_distinct_dates(df: DataFrame, column: str) -> set[date]:
    """Collect a column's distinct non-null dates. Low cardinality makes them safe to collect."""
    return {day for (day,) in df.select(column).dropna().distinct().collect()}


@contextmanager
def _use_rocksdb_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs. A query copies them at startup."""
    with ExitStack() as stack:
        for name, value in _ROCKSDB_STATE_SETTINGS.items():
            if spark.conf.get(_STATE_STORE + name, None) is None:
                spark.conf.set(_STATE_STORE + name, value)
                stack.callback(spark.conf.unset, _STATE_STORE + name)
        yield
