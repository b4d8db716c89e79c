"""Plans that incrementally merge the raw tables into target tables, batched by scrape time."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from staylens.functions.measures import truncate_to_month, utc_day
from staylens.jobs.review_updates import CurrentReviews
from staylens.jobs.upserts import (
    CurrentCalendar,
    CurrentListings,
    NeighbourhoodBookings,
)
from staylens.operators.conform import conform_calendar, conform_listings
from staylens.session import resolve_output_dir
from staylens.sources.raw import RawTables


def upsert_listings(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert each month's scrapes into the current listings table."""
    listings = RawTables(spark, data_dir)["listings"]
    table = CurrentListings(
        spark, f"{resolve_output_dir(spark, target)}/current_listings"
    )
    scrape_month = truncate_to_month(utc_day("scraped_at"))
    for (month,) in sorted(listings.select(scrape_month).distinct().collect()):
        table.merge(listings.filter(_scraped_in_month(month)))
    return table.read()


def upsert_calendar(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cutoff: datetime = datetime(2016, 10, 1, tzinfo=UTC),
) -> DataFrame:
    """Load the calendar rows scraped before the cutoff, then upsert the later scrapes."""
    table = CurrentCalendar(
        spark, f"{resolve_output_dir(spark, target)}/current_calendar"
    )
    for batch in _split_at_cutoff(
        RawTables(spark, data_dir)["calendar_nights"], cutoff
    ):
        table.merge(batch)
    return table.read()


def merge_review_lake(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cutoff: datetime = datetime(2016, 11, 1, tzinfo=UTC),
) -> DataFrame:
    """Backfill reviews scraped before the cutoff, then score and merge only the changes."""
    raw = RawTables(spark, data_dir)
    lake = CurrentReviews(
        spark, f"{resolve_output_dir(spark, target)}/current_reviews", raw.scorer()
    )
    backfill_df, updates_df = _split_at_cutoff(raw["reviews"], cutoff)
    lake.backfill(backfill_df)
    lake.merge(updates_df)
    return lake.read().select(
        "id", "listing_id", "date", "scraped_at", "sentiments", "change"
    )


def refresh_mart_incrementally(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cutoff: datetime = datetime(2016, 12, 1, tzinfo=UTC),
) -> DataFrame:
    """Backfill the neighbourhood mart up to the cutoff, then add the later calendar rows."""
    raw = RawTables(spark, data_dir)
    mart = NeighbourhoodBookings(
        spark, f"{resolve_output_dir(spark, target)}/neighbourhood_bookings"
    )
    listings = conform_listings(raw["listings"])
    backfill_df, updates_df = _split_at_cutoff(
        conform_calendar(raw["calendar_nights"]), cutoff
    )
    mart.add("backfill", backfill_df, listings)
    mart.add("update", updates_df, listings)
    return mart.read("update")


def _split_at_cutoff(df: DataFrame, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    return df.filter(col("scraped_at") < cutoff), df.filter(col("scraped_at") >= cutoff)


def _scraped_in_month(month: date) -> Column:
    """Match the UTC month with a timestamp range, so predicate pushdown can skip row groups."""
    start = datetime(month.year, month.month, 1, tzinfo=UTC)
    end = (start + timedelta(days=31)).replace(day=1)
    return (col("scraped_at") >= start) & (col("scraped_at") < end)
