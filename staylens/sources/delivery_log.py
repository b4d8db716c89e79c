"""A merge-on-read Parquet table that appends deliveries and resolves conflicts at read time."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from staylens.schemas import Schema, to_ddl
from staylens.session import create_local_df
from staylens.sources import filesystem
from staylens.sources.merge_table import resolve_delivery_name

_DELIVERY, _SNAPSHOT = "delivery", "snapshot"


class _LogEntry(NamedTuple):
    number: int
    kind: str
    attempt: str
    delivery: str

    def __str__(self) -> str:
        return f"{self.number:08}.{self.kind}.{self.attempt}.{self.delivery}"


@dataclass(frozen=True)
class DeliveryLog:
    """An append-only log of immutable files, whose write cost depends only on the delivery size.

    ``resolve`` deduplicates stored rows to one per key, and each delivery must already be
    deduplicated. An entry is written to its own directory under ``<path>/rows`` and becomes visible
    once its marker exists in ``<path>/committed``, so commits are atomic. Reads slow down as
    deliveries accumulate; ``compact`` merges them. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: Schema
    resolve: Callable[[DataFrame], DataFrame]

    def read(self) -> DataFrame:
        """Return the current rows."""
        active_entries = self._live()
        return (
            self.resolve(self._scan(active_entries))
            if len(active_entries) > 1
            else self._scan(active_entries)
        )

    def unresolved(self) -> DataFrame:
        """Return the current rows plus some superseded ones, for filtering before ``resolve``."""
        return self._scan(self._live())

    def deliveries_to_compact(self) -> int:
        return max(len(self._live()) - 1, 0)

    def append(self, df: DataFrame, delivery: str | None = None) -> DataFrame:
        """Append the rows and return them as stored.

        Appending a named ``delivery`` is idempotent: a replay returns the originally stored rows.
        """
        delivery, entries = resolve_delivery_name(delivery), self._entries()
        existing_entries = [entry for entry in entries if entry.delivery == delivery]
        return self._scan(
            existing_entries or [self._commit(df, entries, _DELIVERY, delivery)]
        )

    def compact(self) -> list[str]:
        """Write the current rows as one snapshot and return the directories it supersedes.

        These are left in place for in-flight reads and can be deleted afterwards.
        """
        active_entries = self._live()
        if len(active_entries) < 2:
            return []
        self._commit(self.read(), self._entries(), _SNAPSHOT, "_all")
        return list(map(self._folder, active_entries))

    def _commit(
        self, df: DataFrame, entries: list[_LogEntry], kind: str, delivery: str
    ) -> _LogEntry:
        sequence_number = entries[-1].number + 1 if entries else 0
        entry = _LogEntry(sequence_number, kind, uuid.uuid4().hex, delivery)
        typed_df = df.select(
            *[col(name).cast(self.schema[name]) for name in self.schema]
        )
        typed_df.write.parquet(self._folder(entry))
        filesystem.touch(self.spark, f"{self.path}/committed/{entry}")
        return entry

    def _entries(self) -> list[_LogEntry]:
        marker_names = filesystem.list_matching_names(
            self.spark, f"{self.path}/committed/[0-9]*"
        )
        name_parts = (name.split(".", 3) for name in marker_names)
        return sorted(_LogEntry(int(number), *rest) for number, *rest in name_parts)

    def _live(self) -> list[_LogEntry]:
        """Return the latest snapshot and the deliveries committed after it."""
        entries = self._entries()
        snapshot_indices = (
            i for i, entry in enumerate(entries) if entry.kind == _SNAPSHOT
        )
        return entries[max(snapshot_indices, default=0) :]

    def _folder(self, entry: _LogEntry) -> str:
        return f"{self.path}/rows/{entry}"

    def _scan(self, entries: list[_LogEntry]) -> DataFrame:
        if not entries:
            return create_local_df(self.spark, [], to_ddl(self.schema))
        return self.spark.read.schema(to_ddl(self.schema)).parquet(
            *map(self._folder, entries)
        )
