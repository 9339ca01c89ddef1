"""A persisted table of frequent itemsets, updated incrementally from deliveries of new baskets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlode.functions.thresholds import MinSupport, Support
from cartlode.operators.containment import count_containing
from cartlode.operators.mining import itemsets_with_border
from cartlode.operators.watching import WatchListPolicy
from cartlode.sources.baskets import union_baskets
from cartlode.sources.deliveries import DeliveryTrackingTable
from cartlode.sources.files import read_metadata, write_metadata
from cartlode.sources.results import ResultFolder
from cartlode.sources.tables import KeyedTable

_COLUMNS = "items array<string>, freq bigint, n_baskets bigint"


class ItemsetTable(DeliveryTrackingTable):
    """Maintains the frequent itemsets of all ingested baskets, matching a full recompute.

    Only the first delivery is mined. Later ones add their counts to a stored watch list (see
    `operators.watching`), and historical baskets are rescanned only if that list has to grow.
    """

    def __init__(self, spark: SparkSession, path: str, min_support: Support) -> None:
        super().__init__(KeyedTable(spark, f"{path}/frequent", _COLUMNS, ["items"]))
        self._spark = spark
        self._lists = ResultFolder(f"{path}/watched")
        self._watch = WatchListPolicy(MinSupport.of(min_support))
        if (stored_support := read_metadata(spark, f"{path}/support.json")) is None:
            write_metadata(spark, f"{path}/support.json", repr(self._watch.support))
        elif stored_support != repr(self._watch.support):
            raise ValueError(
                f"{path} is kept at {stored_support}; another support needs a new folder"
            )

    def itemsets(self) -> DataFrame:
        """Return the current frequent itemsets with columns `items`, `freq` and `n_baskets`."""
        return self._table.read()

    def changes(self, delivery: DataFrame) -> DataFrame:
        """Return the last delivery's diff: `items`, exact `old_freq` and `new_freq`, `status`."""
        _, batch_id = self._held()[-1]
        old, new = (
            self._table.read(before).select("items", F.col("freq").alias(name))
            for before, name in ((batch_id, "old_freq"), (batch_id + 1, "new_freq"))
        )
        old_freq = F.col("old_freq")
        new_freq = F.col("new_freq")
        delta_freq = F.col("freq")
        status = F.when(old_freq.isNull(), "added").when(new_freq.isNull(), "dropped")
        return count_containing(delivery, old.join(new, "items", "full")).select(
            "items",
            F.coalesce(old_freq, new_freq - delta_freq).alias("old_freq"),
            F.coalesce(new_freq, old_freq + delta_freq).alias("new_freq"),
            status.otherwise("kept").alias("status"),
        )

    def _changes(
        self, batch_id: int, delivery: DataFrame, history: Sequence[DataFrame]
    ) -> tuple[DataFrame, DataFrame]:
        if not (applied := self._held()):
            watch_list = itemsets_with_border(delivery, self._watch.support)
        elif not history:
            raise ValueError("a table with earlier deliveries needs their baskets")
        else:
            stored = self._spark.read.schema(_COLUMNS).parquet(
                self._lists.path(f"v{applied[-1][1]}")
            )
            watch_list = self._watch.advance(
                stored, delivery, union_baskets([*history, delivery])
            )
        watch_list = self._lists.write_table(f"v{batch_id}", watch_list)
        return watch_list.filter(self._watch.is_frequent), self.itemsets()
