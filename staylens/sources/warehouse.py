"""Full-refresh tables stored in a directory, in the Spark catalog or in a JDBC database."""

import logging
import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import pairwise
from typing import Protocol

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit, nullif

from staylens.schemas import quoted_col
from staylens.sources import filesystem

logger = logging.getLogger(__name__)

# Fibonacci hashing, with constants small enough to avoid integer overflow in any database.
_HASH_PRIME, _HASH_FACTOR = 28_657, 17_711
_NUM_HASH_COLUMNS = 4


class Warehouse(Protocol):
    """Storage interface for the tables that jobs read and write.

    Overwrites are not atomic: an interrupted write leaves the table incomplete until the job is
    rerun. Use a ``MergeTable`` for tables that cannot be rebuilt from their inputs.
    """

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table's schema and rows, storing empty strings as null; read it back."""

    def read(self, name: str) -> DataFrame:
        """Read the full table."""


@dataclass(frozen=True)
class ParquetWarehouse:
    """Stores each table as a Parquet directory under ``root``."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root}/{_validate_table_name(name)}"

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        _empty_text_to_null(df).write.parquet(self.path(name), mode="overwrite")
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def read(self, name: str) -> DataFrame:
        filesystem.require_complete(self.spark, self.path(name))
        return self.spark.read.parquet(self.path(name))


@dataclass(frozen=True)
class CatalogWarehouse:
    """Stores tables in an existing ``database`` of the session catalog, in its default format."""

    spark: SparkSession
    database: str

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        qualified_name = f"{self.database}.{_validate_table_name(name)}"
        _empty_text_to_null(df).write.saveAsTable(qualified_name, mode="overwrite")
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        return self.spark.table(f"{self.database}.{_validate_table_name(name)}")


@dataclass(frozen=True)
class DatabaseWarehouse:
    """Stores tables at a JDBC ``url``, using at most ``connections`` concurrent connections.

    ``properties`` holds the user, the password and any other Spark JDBC options.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    batch_rows: int = 10_000
    attempts: int = 3

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Bulk-load the table, retrying if the stored row count does not match.

        Each task commits its own rows, so losing an executor just after a commit makes Spark
        insert duplicates.
        """
        expected_count = df.count()
        writer = _empty_text_to_null(df).write.option("numPartitions", self.connections)
        for _ in range(self.attempts):
            writer.jdbc(
                self.url, _validate_table_name(name), "overwrite", self._options()
            )
            (actual_count,) = self._ask(f"SELECT COUNT(*) AS stored FROM {name}")
            if actual_count == expected_count:
                return self.read(name)
            logger.warning(
                "%s holds %d rows instead of %d", name, actual_count, expected_count
            )
        raise RuntimeError(f"could not load exactly {expected_count} rows into {name}")

    def read(self, name: str) -> DataFrame:
        """Read the full table in parallel, hash-partitioned on its integer columns.

        Unlike range partitioning on an ID, this avoids skew from clustered, outlying or null IDs.
        """
        table_df = self.spark.read.jdbc(
            self.url, _validate_table_name(name), properties=self._options()
        )
        integer_columns = [
            column for column, dtype in table_df.dtypes if dtype in ("bigint", "int")
        ]
        if not integer_columns:
            return table_df
        hash_expr = "0"
        for column in integer_columns[:_NUM_HASH_COLUMNS]:
            quoted_name = '"' + column.replace('"', '""') + '"'
            remainder_expr = f"ABS(MOD(COALESCE({quoted_name}, 0), {_HASH_PRIME}))"
            hash_expr = (
                f"MOD(({hash_expr} + {remainder_expr}) * {_HASH_FACTOR}, {_HASH_PRIME})"
            )
        boundaries = [
            _HASH_PRIME * i // self.connections for i in range(self.connections + 1)
        ]
        predicates = [
            f"{hash_expr} BETWEEN {low} AND {high - 1}"
            for low, high in pairwise(boundaries)
        ]
        return self.spark.read.jdbc(
            self.url, name, predicates=predicates, properties=self._options()
        )

    def _options(self) -> dict[str, str]:
        options = {"batchsize": str(self.batch_rows), "fetchsize": str(self.batch_rows)}
        if self.url.startswith("jdbc:derby:"):
            # Derby stores unbounded strings as CLOB, which does not support comparisons.
            options["pushDownPredicate"] = "false"
        return {**options, **self.properties}

    def _ask(self, query: str) -> Row:
        result_df = self.spark.read.jdbc(
            self.url, f"({query}) answer", properties=self._options()
        )
        return result_df.first()


def _validate_table_name(name: str) -> str:
    """Reject names that could resolve to the warehouse root or to a location outside it."""
    if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
        raise ValueError(f"not a table name: {name!r}")
    return name


def _empty_text_to_null(df: DataFrame) -> DataFrame:
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    return df.withColumns(
        {name: nullif(quoted_col(name), lit("")) for name in string_columns}
    )
