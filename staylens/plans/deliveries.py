"""Plans that ingest the small CSV files stored whole in the ``csv_files`` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from staylens.jobs import intake
from staylens.operators import deliveries
from staylens.schemas import REVIEW_SCHEMA
from staylens.session import resolve_output_dir
from staylens.sources.raw import RawTables


def read_review_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse review files with differing headers into typed rows, keeping their source position."""
    return deliveries.parse_typed_records(
        _files(spark, data_dir, "reviews"), REVIEW_SCHEMA
    )


def read_listing_files(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load listing files into the 19-column warehouse schema; reject files missing a column."""
    files = _files(spark, data_dir, "listings")
    return intake.accept_listing_files(files, resolve_output_dir(spark, target))


def union_calendar_files(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Union all calendar files by column name, write the table and return its typed columns."""
    files = _files(spark, data_dir, "calendar")
    calendar = intake.store_calendar_union(files, resolve_output_dir(spark, target))
    return calendar.select(
        "file_id", "row_index", "source_city", *intake.CALENDAR_DELIVERY
    )


def infer_csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's schema from its values to detect schema drift."""
    return deliveries.infer_column_types(RawTables(spark, data_dir)["csv_files"])


def quarantine_csv_records(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Quarantine invalid records and return their file, position and rejection reason."""
    files = RawTables(spark, data_dir)["csv_files"]
    quarantined = intake.quarantine_invalid_records(
        files, resolve_output_dir(spark, target)
    )
    return quarantined.drop("header", "fields")


def _files(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    return RawTables(spark, data_dir)["csv_files"].filter(col("entity") == entity)
