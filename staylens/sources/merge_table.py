"""A partitioned Parquet table that supports crash-safe merges of deliveries."""

import re
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from staylens.schemas import Schema, to_ddl
from staylens.session import create_local_df
from staylens.sources import filesystem

CombineFn = Callable[[DataFrame, DataFrame], DataFrame]

_PARTITION_COLUMN = "part"
_STAGED_MARKER = "_DELIVERY-"


def resolve_delivery_name(name: str | None) -> str:
    """Validate and return the delivery name, or generate one if none is given."""
    if name is not None and not re.fullmatch(r"[A-Za-z0-9][\w.-]*", name):
        raise ValueError(f"a delivery name must be usable as a file name: {name!r}")
    return name or uuid.uuid4().hex


@dataclass(frozen=True)
class MergeTable:
    """A table with one row per ``keys``, partitioned by an expression over those keys.

    A merge rewrites only the affected partitions, using dynamic partition overwrite. That
    overwrite is not atomic, so the new rows are fully staged first:

    - ``<path>/rows`` is the table, plain Parquet that any tool can read;
    - ``<path>/staged`` holds the partitions of the latest merge. If the overwrite is interrupted,
      readers load them from here and the next merge republishes them;
    - ``<path>/applied`` holds an empty marker file for each applied delivery.

    This suits data marts, whose partitions stay small. Use a ``DeliveryLog`` for tables that grow
    with the input data. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: Schema
    keys: Sequence[str]
    partition: Column

    def read(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """Return the current rows, optionally restricted to the given partitions."""
        df = self._published()
        if self._interrupted_delivery():
            staged_df = self._scan("staged")
            df = df.filter(
                ~col(_PARTITION_COLUMN).isin(self.partitions_of(staged_df))
            ).unionByName(staged_df)
        if partitions is not None:
            df = df.filter(col(_PARTITION_COLUMN).isin(list(partitions)))
        return df.select(*self.schema)

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values of the rows in ``df``."""
        return [
            row[_PARTITION_COLUMN]
            for row in df.select(self._part()).distinct().collect()
        ]

    def merge(
        self, changes_df: DataFrame, combine: CombineFn, delivery: str | None = None
    ) -> None:
        """Overwrite the affected partitions with ``combine(existing rows, changes_df)``.

        A named ``delivery`` is applied at most once, which makes additive merges such as counts
        safe to replay. A merge that selects one row per key is idempotent and needs no name.
        """
        delivery = resolve_delivery_name(delivery)
        if interrupted_delivery := self._interrupted_delivery():
            self._publish(self._scan("staged"), interrupted_delivery)
        if self._is_applied(delivery):
            return
        if self._is_new():
            # There is no data to lose yet, and a static overwrite cleans up after failed attempts.
            self._publish(
                self._with_part(combine(self.read(), changes_df)), delivery, "static"
            )
        elif affected_partitions := self.partitions_of(changes_df):
            merged_df = self._with_part(
                combine(self.read(affected_partitions), changes_df)
            )
            merged_df.write.parquet(f"{self.path}/staged", mode="overwrite")
            filesystem.touch(
                self.spark, f"{self.path}/staged/{_STAGED_MARKER}{delivery}"
            )
            self._publish(self._scan("staged"), delivery)

    def upsert(self, df: DataFrame) -> None:
        """Insert rows, replacing existing rows with the same keys. Keys must not be null."""
        keys = list(self.keys)
        self.merge(
            df,
            lambda existing_df, new_df: existing_df.join(
                new_df, keys, "anti"
            ).unionByName(new_df),
        )

    def _publish(
        self, df: DataFrame, delivery: str, overwrite_mode: str = "dynamic"
    ) -> None:
        # Rebalancing splits large partitions across tasks and coalesces small ones.
        df.hint("rebalance", _PARTITION_COLUMN).write.option(
            "partitionOverwriteMode", overwrite_mode
        ).parquet(f"{self.path}/rows", mode="overwrite", partitionBy=_PARTITION_COLUMN)
        filesystem.touch(self.spark, f"{self.path}/applied/{delivery}")

    def _published(self) -> DataFrame:
        if self._is_new():
            return self._with_part(create_local_df(self.spark, [], to_ddl(self.schema)))
        return self._scan("rows")

    def _scan(self, folder: str) -> DataFrame:
        reader = self.spark.read.schema(
            to_ddl({**self.schema, _PARTITION_COLUMN: "string"})
        )
        return reader.parquet(f"{self.path}/{folder}")

    def _part(self) -> Column:
        return coalesce(self.partition.cast("string"), lit("none")).alias(
            _PARTITION_COLUMN
        )

    def _with_part(self, df: DataFrame) -> DataFrame:
        columns = [col(name).cast(dtype) for name, dtype in self.schema.items()]
        return df.select(*columns, self._part())

    def _is_new(self) -> bool:
        return not filesystem.has_entries(self.spark, f"{self.path}/applied")

    def _is_applied(self, delivery: str) -> bool:
        return filesystem.exists(self.spark, f"{self.path}/applied/{delivery}")

    def _interrupted_delivery(self) -> str | None:
        """Return the delivery that was fully staged but not fully published, if any."""
        markers = filesystem.list_matching_names(
            self.spark, f"{self.path}/staged/{_STAGED_MARKER}*"
        )
        staged_deliveries = (marker.removeprefix(_STAGED_MARKER) for marker in markers)
        return next(
            (
                delivery
                for delivery in staged_deliveries
                if not self._is_applied(delivery)
            ),
            None,
        )
