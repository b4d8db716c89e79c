"""Shared test helpers for building small tables and comparing results."""

import contextlib
import io
import math
import os
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from staylens.plans.sql import with_shared_ctes
from staylens.schemas import RAW_TABLE_SCHEMAS, to_ddl
from staylens.session import create_local_df
from staylens.sources.raw import RawTables


def data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def at(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC timestamp."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def create_raw_table(
    spark: SparkSession, name: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Build a raw table from partial rows. Omitted columns are null unless they have a default."""
    defaults = {"source_city": "Boston", "scraped_at": at("2016-09-01")}
    schema = RAW_TABLE_SCHEMAS[name]
    filled_rows = [
        [{**defaults, **row}.get(column) for column in schema] for row in rows
    ]
    return create_local_df(spark, filled_rows, to_ddl(schema))


def append_raw_rows(tables: RawTables, name: str, rows: Iterable[Mapping]) -> None:
    """Append rows to a raw table as a new Parquet part file."""
    table_dir = Path(tables.path(name))
    table_dir.mkdir(parents=True, exist_ok=True)
    part_file = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    # Spark ignores dotfiles, so writing to one and renaming it hides partial writes from streams.
    pq.write_table(
        create_raw_table(tables.spark, name, rows).toArrow(), table_dir / ".landing"
    )
    (table_dir / ".landing").rename(part_file)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def run_duckdb_query(tables: RawTables, query: str) -> list[tuple]:
    """Run a DuckDB query that can reference the raw tables and the shared CTEs."""
    return connect_duckdb(tables.folder).sql(with_shared_ctes(query)).fetchall()


def connect_duckdb(input_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with each raw table in the directory registered as a view."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for path in Path(input_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples in a canonical order, with timestamps in UTC."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return sort_rows(
        zip(*[column.to_pylist() for column in table.columns], strict=True)
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def assert_rows_equal(
    result: DataFrame | pa.Table, expected: Iterable[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that rows match in any order, with floats within a relative or absolute tolerance."""

    def values_equal(a, b) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
        return a == b

    actual_rows = collect_sorted_rows(result)
    expected_rows = sort_rows(expected)
    mismatches = [
        pair
        for pair in zip(actual_rows, expected_rows)
        if not all(map(values_equal, *pair))
    ]
    assert not mismatches, f"(actual, expected): {mismatches[:3]}"
    assert list(map(len, actual_rows)) == list(
        map(len, expected_rows)
    ), "other numbers of rows or columns"


def assert_matches_sql(result: DataFrame, input_dir: str, sql: str) -> None:
    expected = connect_duckdb(input_dir).sql(sql).to_arrow_table()
    actual = result.toArrow()
    assert actual.schema.names == expected.schema.names, actual.schema
    assert actual.schema.types == expected.schema.types, actual.schema
    assert_rows_equal(actual, collect_sorted_rows(expected))
