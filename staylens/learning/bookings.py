"""Predict whether a night gets booked."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, exp, lit, stack, try_divide

from staylens.learning.listings import (
    TYPE_COLUMNS,
    TYPE_FEATURES,
    LOCATION_FEATURES,
    SIZE_COLUMNS,
)
from staylens.learning.training import fit_and_save, is_held_out, build_tabular_pipeline
from staylens.operators.grids import build_market_day_grid
from staylens.operators.snapshots import (
    current_listings,
    get_latest_weeks,
    aggregate_daily_temperatures,
    unpack_nights,
)
from staylens.schemas import NEIGHBOURHOOD_COLUMN
from staylens.session import cached, materialise, run_concurrently
from staylens.study import CITIES, COMPARISON_PERIOD, Period

_NUMERIC_FEATURES = {
    "appeal": {
        **{name: f"log1p({name})" for name in SIZE_COLUMNS},
        "price": "ln(amount)",
        "rating": "review_scores_rating - 90",
        "reviews": "log1p(number_of_reviews)",
        "minimum_nights": "log1p(minimum_nights)",
    },
    "demand": {"warmth": "fahrenheit - 50"},
}
_CATEGORICAL_FEATURES = {
    "appeal": {**LOCATION_FEATURES, **TYPE_FEATURES},
    "demand": {
        "weekday": "weekday(date)",
        "season": "concat(market, '/', month(date))",
    },
}


def predict_bookings(
    calendar: DataFrame,
    listings: DataFrame,
    weather_reports: DataFrame,
    model_folder: str,
    markets: Sequence[str] = CITIES,
    period: Period = COMPARISON_PERIOD,
    slots: int = 4_096,
) -> DataFrame:
    """Predict the booking ``probability`` for each night of the held-out listings.

    A night's log-odds are the sum of two logistic regressions: ``appeal`` models the listing, and
    ``demand`` models the effect of date and temperature relative to the market's average. They
    train on and score one row per listing and one row per market and day respectively, so neither
    iterates over individual nights. ``slots`` is the number of feature hashing buckets.

    Calendar prices are excluded to avoid target leakage, since booked nights rarely have one.
    Without training data, the probability defaults to 0.5.
    """
    feature_cols = [
        "price",
        "review_scores_rating",
        "number_of_reviews",
        "minimum_nights",
    ]
    listings_df = materialise(
        current_listings(
            listings,
            [NEIGHBOURHOOD_COLUMN, *TYPE_COLUMNS, *SIZE_COLUMNS, *feature_cols],
            markets,
        )
    )
    held_out = is_held_out("listing_id")
    market_days_df = build_market_day_grid(calendar.sparkSession, markets, period).join(
        aggregate_daily_temperatures(weather_reports), ["market", "date"], "left"
    )

    with cached(get_latest_weeks(calendar.filter(~held_out), period)) as train_weeks_df:
        nights_df = unpack_nights(
            train_weeks_df.join(
                listings_df.select("listing_id", "market"), "listing_id"
            )
        )
        listing_counts_df = (
            nights_df.groupBy("listing_id")
            .agg(*_outcome_counts())
            .join(listings_df, "listing_id")
        )
        daily_counts_df = nights_df.groupBy("market", "date").agg(*_outcome_counts())
        daily_counts_df = _balance_classes(daily_counts_df, "market").join(
            market_days_df, ["market", "date"]
        )
        appeal_df, demand_df = run_concurrently(
            calendar.sparkSession,
            [
                partial(
                    _with_log_odds,
                    "appeal",
                    listing_counts_df,
                    listings_df,
                    model_folder,
                    slots,
                ),
                partial(
                    _with_log_odds,
                    "demand",
                    daily_counts_df,
                    market_days_df,
                    model_folder,
                    slots,
                ),
            ],
        )

    test_weeks_df = get_latest_weeks(calendar.filter(held_out), period).join(
        appeal_df.select("listing_id", "market", "appeal"), "listing_id"
    )
    # Safe to broadcast: one row per market and day, regardless of the input data volume.
    demand_df = broadcast(demand_df.select("market", "date", "demand"))
    probability = 1 / (1 + exp(-col("appeal") - col("demand")))
    return (
        unpack_nights(test_weeks_df)
        .join(demand_df, ["market", "date"])
        .select("listing_id", "date", "booked", probability.alias("probability"))
    )


def _with_log_odds(
    name: str, counts: DataFrame, subjects: DataFrame, model_folder: str, slots: int
) -> DataFrame:
    """Train the model ``name`` on outcome counts, and add its log-odds to ``subjects``."""
    estimator = LogisticRegression(regParam=0.01, maxIter=15, weightCol="weight")
    pipeline = build_tabular_pipeline(
        _NUMERIC_FEATURES[name], _CATEGORICAL_FEATURES[name], estimator, slots
    )
    model = fit_and_save(
        pipeline, materialise(_to_weighted_examples(counts)), model_folder, name
    )
    if model is None:
        return subjects.withColumn(name, lit(0.0))
    return model.transform(subjects).withColumn(
        name, vector_to_array("rawPrediction")[1]
    )


def _outcome_counts() -> list[Column]:
    return [count_if("booked").alias("booked"), count_if(~col("booked")).alias("free")]


def _balance_classes(counts: DataFrame, group_col: str) -> DataFrame:
    """Normalise the counts so that booked and free nights have equal total weight per group."""
    normalised_counts = {
        name: try_divide(name, F.sum(name).over(Window.partitionBy(group_col)))
        for name in ("booked", "free")
    }
    return counts.withColumns(normalised_counts)


def _to_weighted_examples(counts: DataFrame) -> DataFrame:
    """Unpivot each row into a booked and a free training example, weighted by their counts."""
    outcomes = stack(lit(2), lit(1.0), "booked", lit(0.0), "free").alias(
        "label", "weight"
    )
    return counts.select("*", outcomes).filter(col("weight") > 0)
