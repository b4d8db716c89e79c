"""Cluster listings into segments of similar size and price."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    lit,
    log,
    stddev_pop,
    when,
)

from staylens.learning.listings import SIZE_COLUMNS
from staylens.learning.training import warn_if_not_converged
from staylens.operators.moments import varies
from staylens.operators.snapshots import current_listings
from staylens.session import materialise, create_local_df
from staylens.sources.warehouse import Warehouse
from staylens.study import CITIES

FEATURES = (*SIZE_COLUMNS, "log_amount")


def segment_listings(
    listings: DataFrame,
    model_store: Warehouse,
    markets: Sequence[str] = CITIES,
    num_segments: int = 6,
    seed: int = 0,
) -> DataFrame:
    """Assign each listing a ``segment`` using k-means on standardised size and log price.

    Listings with missing features are dropped. The ``segment_scaling`` and ``segment_centres``
    tables written to ``model_store`` are sufficient to assign segments to new listings.
    """
    features_df = materialise(
        current_listings(listings, [*SIZE_COLUMNS, "price"], markets)
        .filter(col("amount") > 0)
        .select(
            col("listing_id").alias("id"),
            "market",
            *SIZE_COLUMNS,
            log("amount").alias("log_amount"),
        )
        .na.drop()
    )
    scaling_stats = _compute_scaling_stats(features_df)
    scaled_cols = [
        (col(name) - mean) / std if std else lit(0.0)
        for name, mean, std in scaling_stats
    ]
    point = array(*scaled_cols)
    centroids = _fit_centroids(
        features_df.groupBy(point.alias("point")).count(), num_segments, seed
    )

    spark = listings.sparkSession
    model_store.replace(
        "segment_scaling",
        create_local_df(
            spark, scaling_stats, "feature string, mean double, std double"
        ),
    )
    centroid_schema = ", ".join(
        ["segment int", *(f"{name} double" for name in FEATURES)]
    )
    centroid_rows = [(segment, *centroid) for segment, centroid in enumerate(centroids)]
    model_store.replace(
        "segment_centres", create_local_df(spark, centroid_rows, centroid_schema)
    )
    points_df = features_df.withColumn("point", point)
    return points_df.select(
        "id", "market", _nearest(col("point"), centroids).alias("segment")
    )


def _compute_scaling_stats(features_df: DataFrame) -> list[tuple[str, float, float]]:
    """Return each feature's name, mean and population standard deviation."""
    std_exprs = [
        when(varies(name), stddev_pop(name)).otherwise(0.0) for name in FEATURES
    ]
    means, stds = features_df.agg(array(*map(avg, FEATURES)), array(*std_exprs)).first()
    return list(zip(FEATURES, means, stds, strict=True))


def _fit_centroids(
    points_df: DataFrame, num_segments: int, seed: int
) -> list[list[float]]:
    """Fit k-means on distinct points weighted by count; return centroids by ascending price."""
    points_df = materialise(points_df)
    centroids = [row.point for row in points_df.take(num_segments + 1)]
    if len(centroids) > num_segments:
        kmeans = KMeans(
            k=num_segments,
            weightCol="count",
            initSteps=3,
            maxIter=100,
            tol=5e-3,
            seed=seed,
        )
        model = kmeans.fit(points_df.withColumn("features", array_to_vector("point")))
        warn_if_not_converged("k-means", model.summary.numIter, kmeans.getMaxIter())
        centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    return sorted(centroids, key=lambda centroid: centroid[::-1])


def _nearest(point: Column, centroids: Sequence[Sequence[float]]) -> Column:
    def squared_distance(centroid: Sequence[float]) -> Column:
        return sum((point[i] - value) ** 2 for i, value in enumerate(centroid))

    distances = array(*map(squared_distance, centroids)).cast("array<double>")
    return (array_position(distances, array_min(distances)) - 1).cast("int")
