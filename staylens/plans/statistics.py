"""Plans for regressions and correlations on the raw listings."""

from pyspark.sql import DataFrame, SparkSession

from staylens.jobs import analysis
from staylens.operators.conform import conform_listings
from staylens.reports import statistics
from staylens.session import resolve_output_dir
from staylens.sources.raw import RawTables
from staylens.sources.warehouse import ParquetWarehouse


def analyse_listings(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load listings into the warehouse, run the analysis job and return its overview table."""
    output_dir = resolve_output_dir(spark, target)
    warehouse = ParquetWarehouse(spark, f"{output_dir}/warehouse")
    warehouse.replace(
        "listings", conform_listings(RawTables(spark, data_dir)["listings"])
    )
    results = analysis.analyse_listings(
        warehouse, ParquetWarehouse(spark, f"{output_dir}/analysis")
    )
    return results.tables["analysis_overview"]


def preview_complete_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first six rows of the analysis input in a deterministic order."""
    return _build_regressions(spark, data_dir).preview(order=["id", "scraped_at"])


def regression_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return coefficients and significance tests for both regressions on listing attributes."""
    return _build_regressions(spark, data_dir).coefficients()


def regression_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each regression's goodness of fit: residual error, R-squared and overall F-test."""
    return _build_regressions(spark, data_dir).goodness_of_fit()


def regression_residual_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact five-number summary of each regression's residuals."""
    return _build_regressions(spark, data_dir).residual_summary()


def approx_residual_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each regression's residuals in a single pass, using approximate quartiles."""
    return _build_regressions(spark, data_dir).approximate_residual_summary()


def listing_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unrounded correlations of the nine measures over complete cases, for plotting."""
    return _build_regressions(spark, data_dir).correlations()


def regression_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit both regressions separately for Boston and Seattle."""
    return statistics.regressions_by_market(RawTables(spark, data_dir)["listings"])


def robust_review_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a robust review-count regression to limit the influence of very popular listings."""
    return statistics.robust_review_regression(RawTables(spark, data_dir)["listings"])


def pairwise_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate price and the nine measures using pairwise-complete observations."""
    return statistics.price_and_measure_correlations(
        RawTables(spark, data_dir)["listings"]
    )


def _build_regressions(spark: SparkSession, data_dir: str) -> statistics.Regressions:
    return statistics.Regressions(RawTables(spark, data_dir)["listings"])
