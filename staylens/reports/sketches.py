"""Approximate aggregations using mergeable sketches, whose size is independent of row count."""

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    lower,
    sequence,
    year,
)

from staylens.functions.text import extract_letter_runs
from staylens.operators.grids import build_market_day_grid
from staylens.operators.joins import lookup_join
from staylens.operators.snapshots import booked_rows, current_listings
from staylens.operators.weeks import pack_weeks, unpack_weeks
from staylens.study import CITIES, COMPARISON_PERIOD, Period

# HyperLogLog with 2**14 registers has a standard error of 0.8% and takes 8 KB.
_HLL_LG_CONFIG_K = 14


def distinct_guests(
    reviews: DataFrame, listings: DataFrame, markets: Sequence[str] = CITIES
) -> DataFrame:
    """Estimate distinct reviewers per market and year. A null year marks the all-years total."""
    valid_reviews = reviews.filter(
        col("date").isNotNull() & col("reviewer_id").isNotNull()
    ).select("listing_id", year("date").alias("year"), "reviewer_id")
    return (
        lookup_join(
            valid_reviews, current_listings(listings, markets=markets), "listing_id"
        )
        .groupBy("market", "year")
        .agg(count("*").alias("rows"), _distinct_sketch("reviewer_id"))
        .groupingSets([["market", "year"], ["market"]], "market", "year")
        .agg(
            F.sum("rows").alias("review_rows"),
            _estimate_distinct_count().alias("reviewers"),
        )
    )


def rolling_booked_listings(
    calendar: DataFrame,
    listings: DataFrame,
    markets: Sequence[str] = CITIES,
    period: Period = COMPARISON_PERIOD,
    window_days: int = 28,
) -> DataFrame:
    """Estimate distinct booked listings per market and day over the trailing ``window_days`` days.

    Each booked night is added to one daily sketch. Only the sketches are exploded across windows.
    """
    extended_period = Period(period.first - timedelta(window_days - 1), period.last)
    window_end_dates = sequence("date", date_add("date", window_days - 1))
    weekly_df = pack_weeks(
        booked_rows(calendar, extended_period), F.max, {"booked": lit(True)}
    )
    listing_markets = current_listings(listings, markets=markets)
    rolling_counts = (
        unpack_weeks(weekly_df.join(listing_markets, "listing_id"), ["booked"])
        .groupBy("market", "date")
        .agg(_distinct_sketch("listing_id"))
        .withColumn("date", explode(window_end_dates))
        .groupBy("market", "date")
        .agg(_estimate_distinct_count().alias("listings"))
    )
    grid = build_market_day_grid(calendar.sparkSession, markets, period)
    return grid.join(rolling_counts, ["market", "date"], "left").na.fill(
        {"listings": 0}
    )


def frequent_words(
    reviews: DataFrame, lexicon: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Find words making up at least ``min_share`` of a city's words, and flag those in the lexicon.

    The frequency error is below a tenth of ``min_share``. The threshold is lowered by that margin,
    so there are no false negatives, but words just below ``min_share`` may be included.
    """
    threshold = 0.9 * min_share
    # The sketch's error is at most 3.5 * total words / number of items tracked.
    top_k = call_function(
        "approx_top_k",
        lower("run"),
        lit(math.ceil(2 / min_share)),
        lit(math.ceil(50 / min_share)),
    )
    lexicon_words = lexicon.select(
        col("token").alias("word"), lit(True).alias("in_lexicon")
    ).distinct()
    return (
        reviews.select(
            "source_city", explode(extract_letter_runs("comments")).alias("run")
        )
        .groupBy("source_city")
        .agg(count("*").alias("words"), top_k.alias("top"))
        .select("source_city", "words", inline("top").alias("word", "occurrences"))
        .filter(col("occurrences") >= threshold * col("words"))
        .join(lexicon_words, "word", "left")
        .select("source_city", "word", "occurrences", "in_lexicon")
        .na.fill({"in_lexicon": False})
    )


def _distinct_sketch(column: str) -> Column:
    return hll_sketch_agg(column, _HLL_LG_CONFIG_K).alias("sketch")


def _estimate_distinct_count() -> Column:
    return hll_sketch_estimate(hll_union_agg("sketch"))
