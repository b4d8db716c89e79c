"""Plans that run a streaming job over all available raw data and return its stored output.

Rerunning a plan with the same ``target`` processes only the files added since the last run.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from staylens.operators.conform import weather_reports
from staylens.session import resolve_output_dir
from staylens.sources.raw import RawTables
from staylens.streaming import ingest, marts


def stream_review_lake(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Label incoming reviews with their sentiment and append each to the lake exactly once."""
    raw = RawTables(spark, data_dir)
    output_dir = f"{resolve_output_dir(spark, target)}/review_lake"
    lake = ingest.review_lake(
        raw.stream("reviews"), raw.scorer(), output_dir
    ).catch_up()
    return lake.select("id", "scraped_at", "listing_id", "date", "sentiments")


def stream_calendar_files(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Ingest each incoming calendar file exactly once and return the file ingestion log."""
    raw = RawTables(spark, data_dir)
    output_dir = f"{resolve_output_dir(spark, target)}/calendar_files"
    files = raw.stream("csv_files").filter(col("entity") == "calendar")
    return ingest.calendar_files(files, output_dir).catch_up()


def stream_booked_by_day(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Update the daily booked-nights mart from the calendar stream."""
    raw = RawTables(spark, data_dir)
    output_dir = f"{resolve_output_dir(spark, target)}/booked_by_day"
    return marts.booked_by_day(raw.stream("calendar_nights"), output_dir).catch_up()


def stream_asking_price_by_day(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Update the daily asking price mart from the calendar stream."""
    raw = RawTables(spark, data_dir)
    output_dir = f"{resolve_output_dir(spark, target)}/asking_price_by_day"
    calendar = raw.stream("calendar_nights")
    return marts.asking_price_by_day(calendar, raw["listings"], output_dir).catch_up()


def stream_booked_by_weather(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Join the booking and weather streams, regardless of arrival order."""
    raw = RawTables(spark, data_dir)
    output_dir = f"{resolve_output_dir(spark, target)}/booked_by_weather"
    calendar = raw.stream("calendar_nights")
    weather = weather_reports(
        raw.stream("weather_boston"), raw.stream("weather_seattle")
    )
    return marts.booked_by_weather(
        calendar, weather, raw["listings"], output_dir
    ).catch_up()


def stream_sentiment_windows(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Compute each city's share of negative reviews over sliding four-week windows."""
    raw = RawTables(spark, data_dir)
    output_dir = f"{resolve_output_dir(spark, target)}/sentiment_windows"
    reviews = raw.stream("labelled_reviews")
    return marts.sentiment_windows(reviews, raw["listings"], output_dir).catch_up()


def stream_current_occupancy(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain a running count of booked nights per day, net of cancellations."""
    raw = RawTables(spark, data_dir)
    output_dir = f"{resolve_output_dir(spark, target)}/current_occupancy"
    return marts.current_occupancy(raw.stream("calendar_nights"), output_dir).catch_up()
