"""Predict a listing's price and floor area from its attributes."""

from collections.abc import Mapping, Sequence

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, exp, greatest, least, lit, log, when

from staylens.learning.training import fit_and_save, is_held_out, build_tabular_pipeline
from staylens.operators.snapshots import current_listings
from staylens.schemas import NEIGHBOURHOOD_COLUMN
from staylens.session import materialise
from staylens.study import CITIES

SIZE_COLUMNS = ("accommodates", "bathrooms", "bedrooms", "beds")
TYPE_COLUMNS = ("property_type", "room_type")

SIZE_FEATURES = {
    **{name: name for name in SIZE_COLUMNS},
    **{f"log_{name}": f"log1p({name})" for name in SIZE_COLUMNS},
}
TYPE_FEATURES = {name: name for name in TYPE_COLUMNS}
LOCATION_FEATURES = {
    "market": "market",
    "place": f"concat(market, '/', {NEIGHBOURHOOD_COLUMN})",
}

# Default predictions for an empty training set, in dollars per night and square feet.
FALLBACK_PREDICTIONS = {"amount": 100.0, "known": 700.0}

# Keeps exp() finite and positive for listings with extreme feature values.
_MAX_LOG = 50.0


def predict_prices(
    listings: DataFrame,
    model_folder: str,
    markets: Sequence[str] = CITIES,
    num_buckets: int = 512,
) -> DataFrame:
    """Return each priced listing's ``amount`` and ``predicted`` price by size, type and location."""
    listings_df = current_listings(
        listings, [NEIGHBOURHOOD_COLUMN, *TYPE_COLUMNS, *SIZE_COLUMNS, "price"], markets
    )
    categorical_features = {**LOCATION_FEATURES, **TYPE_FEATURES}
    priced_df = listings_df.filter(col("amount") > 0)
    predictions_df = _fit_and_predict(
        priced_df, "amount", categorical_features, num_buckets, model_folder
    )
    return predictions_df.select(
        "id", is_held_out("id").alias("held_out"), "amount", "predicted"
    )


def impute_square_feet(
    listings: DataFrame, model_folder: str, num_buckets: int = 256
) -> DataFrame:
    """Return each listing's ``known`` and ``predicted`` floor area, coalesced into ``filled``."""
    area = col("square_feet")
    listings_df = current_listings(
        listings, [*TYPE_COLUMNS, *SIZE_COLUMNS, "square_feet"]
    )
    listings_df = listings_df.withColumn("known", when(area > 0, area))
    predictions_df = _fit_and_predict(
        listings_df, "known", TYPE_FEATURES, num_buckets, model_folder
    )
    return predictions_df.select(
        "id", "known", "predicted", coalesce("known", "predicted").alias("filled")
    )


def _fit_and_predict(
    df: DataFrame,
    target_col: str,
    categorical_features: Mapping[str, str],
    num_buckets: int,
    model_folder: str,
) -> DataFrame:
    """Fit a ridge regression on the log of a positive ``target_col`` and add ``predicted``.

    The log transform makes effects multiplicative and limits the influence of outliers. With up to
    4,096 features, MLlib fits the model in a single pass.
    """
    df = materialise(df.withColumnRenamed("listing_id", "id"))
    train_df = df.filter(~is_held_out("id") & col(target_col).isNotNull())
    pipeline = build_tabular_pipeline(
        SIZE_FEATURES,
        categorical_features,
        LinearRegression(regParam=0.005),
        num_buckets,
    )
    labelled_df = train_df.withColumn("label", log(target_col))
    model = fit_and_save(pipeline, labelled_df, model_folder, "model")
    if model is None:
        return df.withColumn("predicted", lit(FALLBACK_PREDICTIONS[target_col]))
    clipped_prediction = greatest(lit(-_MAX_LOG), least(lit(_MAX_LOG), "prediction"))
    return model.transform(df).withColumn("predicted", exp(clipped_prediction))
