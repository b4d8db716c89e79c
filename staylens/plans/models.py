"""Plans that train a model on the raw tables and return its predictions."""

from pyspark.sql import DataFrame, SparkSession

from staylens.learning import bookings, forecast, listings, segments, sentiment
from staylens.session import resolve_output_dir, repartition_small_input
from staylens.sources.raw import RawTables
from staylens.sources.warehouse import ParquetWarehouse


def learn_listing_price(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Predict each listing's nightly price to identify under- and overpriced listings."""
    model_dir = f"{resolve_output_dir(spark, target)}/listing_price"
    return listings.predict_prices(RawTables(spark, data_dir)["listings"], model_dir)


def impute_square_feet(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Impute missing floor areas so that fewer listings are dropped from the regressions."""
    model_dir = f"{resolve_output_dir(spark, target)}/square_feet"
    return listings.impute_square_feet(
        RawTables(spark, data_dir)["listings"], model_dir
    )


def segment_listings(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Cluster both cities' listings into six segments by size and price."""
    model_store = ParquetWarehouse(spark, resolve_output_dir(spark, target))
    return segments.segment_listings(
        RawTables(spark, data_dir)["listings"], model_store
    )


def learn_booking_probability(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Predict each night's booking probability for listings held out from training."""
    raw = RawTables(spark, data_dir)
    model_dir = f"{resolve_output_dir(spark, target)}/booking_probability"
    return bookings.predict_bookings(
        raw["calendar_nights"], raw["listings"], raw.weather_reports(), model_dir
    )


def forecast_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each city's daily occupancy four weeks ahead, alongside the calendar actuals."""
    raw = RawTables(spark, data_dir)
    return forecast.forecast_occupancy(raw["calendar_nights"], raw["listings"])


def learn_sentiment_classifier(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Train a sentiment classifier on human-labelled reviews and classify unseen reviews."""
    raw = RawTables(spark, data_dir)
    model_dir = f"{resolve_output_dir(spark, target)}/sentiment_classifier"
    labelled = repartition_small_input(
        raw["labelled_reviews"].select("id", "comments", "sentiments")
    )
    unlabelled = repartition_small_input(raw["reviews"].select("id", "comments"))
    return sentiment.classify_reviews(labelled, unlabelled, model_dir)


def learn_lexicon_additions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate valences for review words that are missing from the sentiment lexicon."""
    raw = RawTables(spark, data_dir)
    labelled = repartition_small_input(
        raw["labelled_reviews"].select("id", "comments", "sentiments")
    )
    return sentiment.suggest_lexicon_additions(
        labelled, raw["sentiment_lexicon"], raw["sentiment_modifiers"]
    )
