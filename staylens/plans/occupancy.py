"""Plans for occupancy, stay and revenue reports on the raw tables."""

from pyspark.sql import DataFrame, SparkSession

from staylens.reports import occupancy
from staylens.sources.raw import RawTables


def occupancy_by_market_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly occupancy rate per city over deduplicated nights."""
    raw = RawTables(spark, data_dir)
    return occupancy.occupancy_by_market_month(raw["calendar_nights"], raw["listings"])


def booked_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily booked nights per city, with a seven-day moving average."""
    raw = RawTables(spark, data_dir)
    return occupancy.booked_moving_average(raw["calendar_nights"], raw["listings"])


def rising_neighbourhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the occupancy trend for each neighbourhood."""
    raw = RawTables(spark, data_dir)
    return occupancy.rising_neighbourhoods(raw["calendar_nights"], raw["listings"])


def neighbourhood_investment_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each city's neighbourhoods by revenue per listed night, at listed prices."""
    raw = RawTables(spark, data_dir)
    return occupancy.neighbourhood_investment_ranking(
        raw["calendar_nights"], raw["listings"]
    )


def booking_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bookings and cancellations per city by lead time in weeks."""
    raw = RawTables(spark, data_dir)
    return occupancy.booking_lead_times(raw["calendar_nights"], raw["listings"])


def temperature_booking_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between daily occupancy and temperature per city."""
    raw = RawTables(spark, data_dir)
    return occupancy.temperature_booking_correlation(
        raw["calendar_nights"], raw["listings"], raw.weather_reports()
    )


def occupancy_by_temperature_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the occupancy rate per city and five-degree temperature band."""
    raw = RawTables(spark, data_dir)
    return occupancy.occupancy_by_temperature_band(
        raw["calendar_nights"], raw["listings"], raw.weather_reports()
    )


def booked_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive booked nights to distinguish short stays from blocked calendars."""
    return occupancy.booked_streaks(RawTables(spark, data_dir)["calendar_nights"])


def listing_revenue_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate revenue per listing, valuing booked nights at the nearest known asking price."""
    return occupancy.listing_revenue_estimate(
        RawTables(spark, data_dir)["calendar_nights"]
    )


def occupancy_after_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean occupancy in the 30 days after a review, by sentiment label."""
    raw = RawTables(spark, data_dir)
    return occupancy.occupancy_after_reviews(
        raw["calendar_nights"], raw["labelled_reviews"]
    )
