"""Idempotent table loads that identify deliveries by content fingerprint, not position or name."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlode.sources.tables import KeyedTable


class Fingerprint(NamedTuple):
    """An order-independent DataFrame fingerprint: the row count and the sum of row hashes."""

    n_rows: int
    hash_sum: int

    @classmethod
    def of(cls, df: DataFrame) -> "Fingerprint":
        # Spark's hash skips nulls, so include a null indicator for each column.
        row_hash = F.xxhash64(
            *(part for name in df.columns for part in (F.isnull(name), name))
        )
        n_rows, hash_sum = df.agg(
            F.count("*"), F.sum(row_hash.cast("decimal(28)"))
        ).first()
        return cls(n_rows, int(hash_sum or 0))

    def __str__(self) -> str:
        return f"{self.n_rows} rows with the hash {self.hash_sum:x}"


class DeliveryTrackingTable(ABC):
    """A keyed table that records the applied deliveries and their batch ids with each version."""

    def __init__(self, table: KeyedTable) -> None:
        self._table = table

    def deliver(self, delivery: DataFrame, previous: Sequence[DataFrame] = ()) -> None:
        """Apply a delivery after the `previous` ones, unless an identical one is already loaded."""
        fingerprint = str(Fingerprint.of(delivery))
        if fingerprint not in dict(self._held()):
            self._add(fingerprint, delivery, previous)

    def mirror(self, deliveries: Sequence[DataFrame]) -> None:
        """Sync the table to exactly these deliveries, with the same result as a full rebuild.

        Processing resumes at the first uncommitted or changed delivery. If the table's history
        diverges there, the table is first rolled back to that point.
        """
        fingerprints = [str(Fingerprint.of(delivery)) for delivery in deliveries]
        applied = self._held()
        prefix_len = len(
            list(
                takewhile(
                    lambda pair: pair[0] == pair[1][0], zip(fingerprints, applied)
                )
            )
        )
        if prefix_len < len(applied):
            self._table.restore(
                self._table.version(before=applied[prefix_len][1]), applied[:prefix_len]
            )
        for index in range(prefix_len, len(deliveries)):
            self._add(fingerprints[index], deliveries[index], deliveries[:index])

    @abstractmethod
    def _changes(
        self, batch_id: int, delivery: DataFrame, previous: Sequence[DataFrame]
    ) -> tuple[DataFrame, DataFrame | None]:
        """Return the rows to upsert for this delivery's batch and the rows they replace, if any."""

    def _held(self) -> list[tuple[str, int]]:
        return (version := self._table.version()) and version.note or []

    def _add(
        self, fingerprint: str, delivery: DataFrame, previous: Sequence[DataFrame]
    ) -> None:
        batch_id = self._table.next_batch()
        upserts, replaced = self._changes(batch_id, delivery, previous)
        self._table.merge(
            batch_id, upserts, replaced, note=[*self._held(), (fingerprint, batch_id)]
        )
