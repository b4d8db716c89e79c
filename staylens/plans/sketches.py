"""Plans for approximate counts and percentiles on the raw tables."""

from pyspark.sql import DataFrame, SparkSession

from staylens.reports import pricing, sketches
from staylens.session import repartition_small_input
from staylens.sources.raw import RawTables


def approx_distinct_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct reviewers in each city, per year and overall."""
    raw = RawTables(spark, data_dir)
    return sketches.distinct_guests(raw["reviews"], raw["listings"])


def approx_booked_listings_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each day's distinct count of booked listings over a trailing four-week window."""
    raw = RawTables(spark, data_dir)
    return sketches.rolling_booked_listings(raw["calendar_nights"], raw["listings"])


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate asking price quantiles per city and month to show the spread of prices."""
    raw = RawTables(spark, data_dir)
    return pricing.asking_price_quantiles(raw["calendar_nights"], raw["listings"])


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent review words per city and flag those in the lexicon."""
    raw = RawTables(spark, data_dir)
    review_texts = repartition_small_input(
        raw["reviews"].select("source_city", "comments")
    )
    return sketches.frequent_words(review_texts, raw["sentiment_lexicon"])
