"""Ingestion jobs that store valid records and quarantine invalid ones."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, size

from staylens.operators import deliveries
from staylens.reports.quality import validate_calendar
from staylens.schemas import CALENDAR_SCHEMA, LISTING_SCHEMA, Schema
from staylens.session import run_concurrently

CALENDAR_DELIVERY: Schema = {**CALENDAR_SCHEMA, "minimum_nights": "bigint"}


def split_calendar(
    calendar: DataFrame, listings: DataFrame, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Write and return the valid calendar rows and the invalid rows with their ``reason``.

    Every input row is written unchanged to either ``checked_calendar/status=good`` or
    ``status=quarantined``. Each partition is written separately, because a single partitioned
    write would make every task sort all its rows in memory.
    """
    path = f"{output_dir}/checked_calendar"
    validated_df = validate_calendar(calendar, listings)
    is_valid = col("reason").isNull()
    writes = [
        partial(
            _write_and_reload,
            validated_df.filter(is_valid).drop("reason"),
            f"{path}/status=good",
        ),
        partial(
            _write_and_reload,
            validated_df.filter(~is_valid),
            f"{path}/status=quarantined",
        ),
    ]
    valid_df, quarantined_df = run_concurrently(calendar.sparkSession, writes)
    return valid_df, quarantined_df


def accept_listing_files(files: DataFrame, output_dir: str) -> DataFrame:
    """Parse the records of the listing files that contain every column of the warehouse schema.

    Other files are rejected entirely and recorded in ``refused_files`` with their missing columns.
    """
    validated_df = deliveries.with_missing_columns(files, LISTING_SCHEMA)
    is_complete = size("absent_columns") == 0
    _write_and_reload(
        validated_df.filter(~is_complete).drop("content"), f"{output_dir}/refused_files"
    )
    return deliveries.parse_typed_records(
        validated_df.filter(is_complete), LISTING_SCHEMA
    )


def store_calendar_union(files: DataFrame, output_dir: str) -> DataFrame:
    """Union calendar files by column name, keeping all columns, and write ``calendar_union``."""
    return _write_and_reload(
        deliveries.union_files_by_name(files, CALENDAR_DELIVERY),
        f"{output_dir}/calendar_union",
    )


def quarantine_invalid_records(files: DataFrame, output_dir: str) -> DataFrame:
    """Write records that would fail to load to ``quarantine``, with their fields and reason."""
    return _write_and_reload(
        deliveries.find_invalid_records(files), f"{output_dir}/quarantine"
    )


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path, mode="overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
