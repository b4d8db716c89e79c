"""The nine data marts derived from the warehouse tables.

Marts do not deduplicate: every scrape of a night and every duplicate listing row is counted.
A listing's city is its ``market``. Empty groups are omitted rather than zero-filled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, lit, try_divide

from staylens.functions.measures import review_score, room_ratio
from staylens.functions.parsing import parse_money
from staylens.operators.joins import aggregate_daily_totals
from staylens.schemas import BOOKED, AVAILABLE, NEIGHBOURHOOD_COLUMN
from staylens.study import CITIES, COMPARISON_PERIOD, PRICE_MARKETS, Period


def price_by_neighbourhood(
    listings: DataFrame, markets: Sequence[str] = CITIES
) -> DataFrame:
    """Compute the mean listed price per neighbourhood group and city, including null groups."""
    return (
        listings.filter(col("market").isin(*markets))
        .groupBy(NEIGHBOURHOOD_COLUMN, col("market").alias("city"))
        .agg(_mean_price())
        .select("avg_price_in_usd", NEIGHBOURHOOD_COLUMN, "city")
    )


def price_by_market(
    listings: DataFrame, markets: Sequence[str] = PRICE_MARKETS
) -> DataFrame:
    """Compute the mean listed price per market."""
    return (
        listings.filter(col("market").isin(*markets))
        .groupBy("market")
        .agg(_mean_price())
        .select("avg_price_in_usd", "market")
    )


def score_by_room_ratio(listings: DataFrame) -> DataFrame:
    """Compute the mean review score per bathroom-to-bedroom ratio, highest ratio first."""
    ratio = room_ratio(col("bathrooms"), col("bedrooms"))
    score = review_score(col("review_scores_rating"), col("number_of_reviews"))
    return (
        listings.select(ratio.alias("bathrooms_bedrooms_ratio"), score.alias("score"))
        .na.drop()
        .groupBy("bathrooms_bedrooms_ratio")
        .agg(avg("score").alias("average_score"))
        .orderBy(desc("bathrooms_bedrooms_ratio"))
    )


def booked_by_day(calendar: DataFrame, period: Period = COMPARISON_PERIOD) -> DataFrame:
    """Count booked nights per day. There is no listings join, so orphan rows are included."""
    return (
        _filter_booked(calendar, period)
        .groupBy("date")
        .agg(count("listing_id").alias("amount_of_listings"))
        .select("amount_of_listings", "date")
    )


def booked_by_neighbourhood(calendar: DataFrame, listings: DataFrame) -> DataFrame:
    """Count booked nights per day and neighbourhood group, across all dates and markets."""
    neighbourhoods = listings.select("id", NEIGHBOURHOOD_COLUMN).filter(
        col(NEIGHBOURHOOD_COLUMN).isNotNull()
    )
    totals = aggregate_daily_totals(
        _filter_booked(calendar), neighbourhoods, {"c_neighborhood": lit(1)}
    )
    return totals.select(NEIGHBOURHOOD_COLUMN, "date", "c_neighborhood")


def booked_by_property_type(
    calendar: DataFrame, listings: DataFrame, period: Period = COMPARISON_PERIOD
) -> DataFrame:
    """Count booked nights per day and property type across all markets, including null types."""
    property_types = listings.select("id", "property_type")
    totals = aggregate_daily_totals(
        _filter_booked(calendar, period), property_types, {"amount_of_listings": lit(1)}
    )
    return totals.select("property_type", "date", "amount_of_listings")


def booked_by_weather(
    calendar: DataFrame,
    listings: DataFrame,
    weather: DataFrame,
    period: Period = COMPARISON_PERIOD,
) -> DataFrame:
    """Count booked nights per day and city, joined with that day's temperature.

    A city-day without a weather report is dropped, two identical reports double its count, and two
    different temperatures produce two rows. Weather is joined after aggregating to city-day grain.
    """
    cities = listings.select("id", col("market").alias("city"))
    daily_totals = aggregate_daily_totals(
        _filter_booked(calendar, period), cities, {"nights": lit(1)}
    )
    return (
        daily_totals.join(
            weather.filter(period.contains(col("date"))), ["date", "city"]
        )
        .groupBy(col("date").alias("date_calendar"), "city", "avg_temp_in_celsius")
        .agg(F.sum("nights").alias("amount_of_listings"))
        .select("date_calendar", "city", "amount_of_listings", "avg_temp_in_celsius")
    )


def asking_price_totals(
    calendar: DataFrame, listings: DataFrame, markets: Sequence[str] = CITIES
) -> DataFrame:
    """Sum and count asking prices per day and city. Both measures are additive across batches."""
    available_nights = calendar.filter(col("available") == AVAILABLE).select(
        "listing_id", "date", parse_money(col("price")).alias("amount")
    )
    measures = {
        "dollars": col("amount"),
        "priced_pairs": col("amount").isNotNull().cast("int"),
    }
    return aggregate_daily_totals(
        available_nights, _get_listing_cities(listings, markets), measures
    )


def asking_price_by_day(
    calendar: DataFrame, listings: DataFrame, markets: Sequence[str] = CITIES
) -> DataFrame:
    """Compute the mean calendar price of available nights per day and city, across all dates."""
    avg_price = try_divide("dollars", "priced_pairs").alias("avg_price_in_usd")
    return asking_price_totals(calendar, listings, markets).select(
        "date", avg_price, "city"
    )


def sentiment_by_day(
    reviews: DataFrame, listings: DataFrame, markets: Sequence[str] = CITIES
) -> DataFrame:
    """Count reviews per day, label and city. Dashboards expect the city in column ``amount``."""
    totals = aggregate_daily_totals(
        reviews,
        _get_listing_cities(listings, markets),
        {"count": lit(1)},
        ["sentiments"],
    )
    return totals.select("date", "sentiments", "count", col("city").alias("amount"))


def _filter_booked(calendar: DataFrame, period: Period | None = None) -> DataFrame:
    booked = calendar.filter(col("available") == BOOKED)
    return booked.filter(period.contains(col("date"))) if period else booked


def _get_listing_cities(listings: DataFrame, markets: Sequence[str]) -> DataFrame:
    market_listings = listings.filter(col("market").isin(*markets))
    return market_listings.select("id", col("market").alias("city"))


def _mean_price() -> Column:
    return avg(parse_money(col("price"))).alias("avg_price_in_usd")
