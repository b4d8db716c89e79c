"""Plans for data quality reports on the raw tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from staylens.jobs.intake import split_calendar
from staylens.operators import profile
from staylens.operators.conform import union_sources
from staylens.operators.snapshots import NIGHT_KEY
from staylens.reports import quality
from staylens.schemas import LISTING_SCHEMA
from staylens.session import resolve_output_dir
from staylens.sources.raw import RawTables


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column's stored type, non-null values and missing-value placeholders."""
    raw = RawTables(spark, data_dir)
    tables = ("listings", "calendar_nights", "reviews")
    return _union_table_reports(
        {
            name: profile.profile_table(spark.read.parquet(raw.path(name)))
            for name in tables
        }
    )


def parse_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct price string with its parsed amount, to identify parse failures."""
    raw = RawTables(spark, data_dir)
    tables = ("listings", "calendar_nights")
    return _union_table_reports(
        {name: quality.classify_prices(raw[name]) for name in tables}
    )


def validate_calendar(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Split the calendar into valid and quarantined rows, and return the quarantined rows."""
    raw = RawTables(spark, data_dir)
    output_dir = resolve_output_dir(spark, target)
    _, quarantined = split_calendar(raw["calendar_nights"], raw["listings"], output_dir)
    return quarantined


def audit_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each table's primary key and foreign key to listings, since neither is enforced."""
    raw = RawTables(spark, data_dir)
    listings = raw["listings"]
    audits = {
        "listings": quality.audit_table_keys(listings, ["id"]),
        "calendar_nights": quality.audit_table_keys(
            raw["calendar_nights"], NIGHT_KEY, listings
        ),
        "reviews": quality.audit_table_keys(raw["reviews"], ["id"], listings),
        "labelled_reviews": quality.audit_table_keys(
            raw["labelled_reviews"], ["id"], listings
        ),
    }
    return _union_table_reports(audits)


def audit_weather_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find city-days whose missing, duplicate or empty reports distort the weather mart."""
    raw = RawTables(spark, data_dir)
    return quality.weather_coverage_gaps(
        raw["calendar_nights"], raw["listings"], raw.weather_reports()
    )


def reconcile_booking_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the daily counts of the booking marts with and without the listings join."""
    raw = RawTables(spark, data_dir)
    return quality.reconcile_booking_marts(raw["calendar_nights"], raw["listings"])


def complete_case_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which columns' missing values exclude listings from the regressions."""
    return profile.complete_case_losses(
        RawTables(spark, data_dir)["listings"], list(LISTING_SCHEMA)
    )


def _union_table_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    return union_sources(
        report.select(lit(name).alias("table_name"), "*")
        for name, report in reports.items()
    )
