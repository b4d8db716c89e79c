"""Plans for price reports on the raw tables."""

from pyspark.sql import DataFrame, SparkSession

from staylens.reports import pricing
from staylens.sources.raw import RawTables


def price_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up listed prices by market, neighbourhood and property type, with subtotals."""
    return pricing.price_rollup(RawTables(spark, data_dir)["listings"])


def compare_markets_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare supply and median price in Boston and Seattle for each property segment."""
    return pricing.compare_markets_by_segment(RawTables(spark, data_dir)["listings"])


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listings whose outlier prices distort the mean price marts."""
    return pricing.price_outliers(RawTables(spark, data_dir)["listings"])


def listing_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each listing's price and market history, which a full refresh does not retain."""
    return pricing.listing_price_history(RawTables(spark, data_dir)["listings"])


def weekend_price_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the within-listing price premium for Friday and Saturday nights."""
    raw = RawTables(spark, data_dir)
    return pricing.weekend_price_premium(raw["calendar_nights"], raw["listings"])


def like_for_like_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly asking price index that controls for the mix of available listings."""
    raw = RawTables(spark, data_dir)
    return pricing.like_for_like_price_index(raw["calendar_nights"], raw["listings"])
