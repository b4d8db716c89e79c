"""Deduplicate repeated scrapes into the current state of each listing, night or day.

Deduplication uses aggregates rather than ranking windows. Each task partially aggregates its own
rows first, so even a very frequently scraped listing shuffles only one row per key and task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, max_by, struct, unix_micros

from staylens.functions.evaluation import compute_once
from staylens.functions.parsing import parse_money
from staylens.operators.conform import filter_valid_dates, missing_to_null
from staylens.operators.weeks import pack_weeks, unpack_weeks
from staylens.schemas import BOOKED, AVAILABLE
from staylens.study import Period

NIGHT_KEY = ("listing_id", "date")


def latest_by(frame: DataFrame, key: str, order: str = "scraped_at") -> DataFrame:
    """Return the row with the greatest ``order`` per key. Ties are assumed to be duplicates."""
    value_columns = [name for name in frame.columns if name != key]
    latest_df = frame.groupBy(key).agg(
        max_by(struct(*value_columns), order).alias("latest")
    )
    return latest_df.select(key, "latest.*").select(*frame.columns)


def current_listings(
    listings: DataFrame,
    columns: Sequence[str] = (),
    markets: Sequence[str] | None = None,
) -> DataFrame:
    """Return one row per ``listing_id``, with the ``market`` and ``columns`` of its latest scrape.

    Missing-value markers become null, and requesting ``price`` also adds the parsed ``amount``.
    The ``markets`` filter is applied after deduplication, so a listing that has moved to another
    market is excluded.
    """
    latest_df = latest_by(listings.select("id", "market", *columns, "scraped_at"), "id")
    current_df = latest_df.select(col("id").alias("listing_id"), "market", *columns)
    if markets is not None:
        current_df = current_df.filter(col("market").isin(*markets))
    if "price" in columns:
        current_df = current_df.withColumn("amount", parse_money(col("price")))
    return missing_to_null(current_df, columns)


def filter_valid_observations(
    calendar: DataFrame, period: Period | None = None
) -> DataFrame:
    """Keep scraped rows with a listing id, a valid date and an available or booked status."""
    is_valid = col("listing_id").isNotNull() & col("available").isin(AVAILABLE, BOOKED)
    return filter_valid_dates(calendar.filter(is_valid), period)


def encode_scrape_version() -> Column:
    """Encode a version that orders a night's observations by scrape time, with booked winning ties.

    The booked flag is stored in the lowest bit. Taking the maximum of a number lets Spark use a
    hash aggregate, whereas the maximum of a struct would force it to sort every row.
    """
    return unix_micros("scraped_at") * 2 + (col("available") == BOOKED).cast("bigint")


def is_booked(version: Column) -> Column:
    return version.bitwiseAND(1) == 1


def get_latest_weeks(calendar: DataFrame, period: Period | None = None) -> DataFrame:
    """Return each night's latest scrape version, packed by week. Join before ``unpack_nights``."""
    return pack_weeks(
        filter_valid_observations(calendar, period),
        F.max,
        {"stamp": encode_scrape_version()},
    )


def unpack_nights(weeks: DataFrame) -> DataFrame:
    """Unpack to one row per listing and ``date``, ``booked`` if any of its latest rows is booked."""
    return unpack_weeks(weeks, ["stamp"]).withColumn("booked", is_booked(col("stamp")))


def booked_rows(calendar: DataFrame, period: Period | None = None) -> DataFrame:
    """Return all booked rows with a valid date, including duplicates."""
    return filter_valid_dates(calendar.filter(col("available") == BOOKED), period)


def filter_available_rows(calendar: DataFrame) -> DataFrame:
    """Return all available rows with a valid date, including duplicates."""
    return filter_valid_dates(calendar.filter(col("available") == AVAILABLE))


def get_asking_prices(calendar: DataFrame) -> DataFrame:
    """Return the parsed ``amount`` of each row from ``filter_available_rows`` with a valid price."""
    amount = compute_once(parse_money(col("price"))).alias("amount")
    return (
        filter_available_rows(calendar)
        .select(*NIGHT_KEY, amount)
        .filter(col("amount").isNotNull())
    )


def aggregate_daily_temperatures(reports: DataFrame) -> DataFrame:
    """Average ``fahrenheit`` per ``market`` and ``date``, omitting days without readings."""
    readings_df = reports.na.drop(subset=["report_date", "fahrenheit"])
    grouped = readings_df.groupBy(
        col("city").alias("market"), col("report_date").alias("date")
    )
    return grouped.agg(avg("fahrenheit").alias("fahrenheit"))
