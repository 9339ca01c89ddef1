"""A persisted table of current carts, updated incrementally from batches of cart revisions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlode.plans.staging import stage
from cartlode.sources.baskets import latest_revisions, live_carts
from cartlode.sources.deliveries import DeliveryTrackingTable
from cartlode.sources.tables import KeyedTable

_SCHEMA = "cart_id bigint, revision int, is_deleted boolean, items array<string>"


class CartTable(DeliveryTrackingTable):
    """Stores the latest revision of each cart. Replaying a revision is a no-op.

    A deleted cart is kept as a tombstone, so a late-arriving older revision cannot restore it.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(KeyedTable(spark, path, _SCHEMA, ["cart_id"]))

    def merge(self, batch_id: int, revisions: DataFrame) -> None:
        """Insert, update and delete carts from a micro-batch, using the stream's own batch ID."""
        if not self._table.has(batch_id):
            self._table.merge(batch_id, self._newer(revisions))

    def baskets(self) -> DataFrame:
        """Return the non-deleted carts with columns `basket_id`, `revision` and `items`."""
        return live_carts(self._table.read()).drop("is_deleted")

    def effect_of(self, batch_id: int) -> DataFrame:
        """Return a batch's changelog: baskets added (`sign` 1) and replaced or deleted (-1)."""
        added = self._table.upserted_by(batch_id)
        removed = self._table.read(before=batch_id, matching=added)
        changelog = added.withColumn("sign", F.lit(1)).union(
            removed.withColumn("sign", F.lit(-1))
        )
        return live_carts(changelog)

    def _changes(
        self, batch_id: int, delivery: DataFrame, history: Sequence[DataFrame]
    ) -> tuple[DataFrame, None]:
        return self._newer(delivery), None

    def _newer(self, revisions: DataFrame) -> DataFrame:
        incoming = stage(latest_revisions(revisions))
        stored = self._table.read(matching=incoming)
        stored_revisions = stored.select("cart_id", F.col("revision").alias("known"))
        is_newer = F.col("known").isNull() | (F.col("revision") > F.col("known"))
        return (
            incoming.join(stored_revisions, "cart_id", "left")
            .filter(is_newer)
            .drop("known")
        )
