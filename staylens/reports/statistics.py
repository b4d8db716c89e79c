"""Regressions of listing review counts and ratings, and correlations between listing measures."""

import itertools
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    inline,
    lit,
    percentile_approx,
    posexplode,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
)

from staylens.functions.measures import round_half_even
from staylens.functions.parsing import parse_money
from staylens.operators.conform import drop_incomplete_rows
from staylens.operators.moments import (
    Moments,
    moments,
    compute_moments_by_key,
    pairwise_correlations,
)
from staylens.operators.quantiles import exact_quantiles
from staylens.operators.regression import (
    LinearFit,
    f_test_p_value,
    fit_huber,
    fit_least_squares,
    t_test_p_value,
)
from staylens.schemas import LISTING_SCHEMA, MEASURES
from staylens.session import cached, create_local_df
from staylens.study import CITIES

TARGETS = ("number_of_reviews", "review_scores_rating")

_SUMMARY_QUANTILES = {"min": 0.0, "q1": 0.25, "median": 0.5, "q3": 0.75, "max": 1.0}

# Residuals below this tolerance are floating-point error from a perfect fit.
_NOISE_TOLERANCE = 1e-8


class Regressions:
    """Least-squares regressions of each target on the other measures, with summary tables.

    Rows with a missing value in any ``required`` column are dropped. By default all warehouse
    listing columns are required; pass ``required=MEASURES`` to drop fewer rows. All fits and
    correlations share a single pass over the data.
    """

    def __init__(
        self,
        df: DataFrame,
        measures: Sequence[str] = MEASURES,
        targets: Sequence[str] = TARGETS,
        required: Sequence[str] = tuple(LISTING_SCHEMA),
    ) -> None:
        self.measures, self.targets = measures, targets
        self.rows = drop_incomplete_rows(
            df, list(dict.fromkeys([*required, *measures]))
        )

    @cached_property
    def moments(self) -> Moments:
        return moments(self.rows, self.measures)

    @cached_property
    def fits(self) -> list[LinearFit]:
        return [fit_least_squares(self.moments, target) for target in self.targets]

    def coefficients(self) -> DataFrame:
        """Return each term's estimate and two-sided t-test, all null for a collinear predictor."""
        terms = self._table(
            [
                (
                    fit.target,
                    term,
                    fit.estimates.get(term),
                    fit.std_error(term),
                    fit.df_residual,
                )
                for fit in self.fits
                for term in fit.terms
            ],
            "target string, term string, estimate double, std_error double, df bigint",
        )
        return (
            terms.withColumn("t_value", try_divide("estimate", "std_error"))
            .withColumn(
                "p_value", F.round(t_test_p_value(col("t_value"), col("df")), 8)
            )
            .drop("df")
        )

    def goodness_of_fit(self) -> DataFrame:
        """Return each model's residual standard error, R-squared and overall F-test."""
        models = self._table(
            [
                (
                    fit.target,
                    fit.n,
                    fit.df_model,
                    fit.df_residual,
                    fit.r2,
                    fit.rss,
                    fit.tss,
                )
                for fit in self.fits
            ],
            "target string, n bigint, df_model bigint, df_residual bigint,"
            " r2 double, rss double, tss double",
        )
        n, df_model, df_residual, r2, rss, tss = map(col, models.columns[1:])
        residual_variance = try_divide(rss, df_residual)
        f_value = try_divide(try_divide(tss - rss, df_model), residual_variance)
        return models.select(
            "target",
            n,
            df_model,
            df_residual,
            sqrt(residual_variance).alias("sigma"),
            r2,
            (1 - (1 - r2) * try_divide(n - 1, df_residual)).alias("adj_r2"),
            f_value.alias("f_value"),
            F.round(f_test_p_value(f_value, df_model, df_residual), 8).alias(
                "f_p_value"
            ),
        )

    def residual_summary(self) -> DataFrame:
        """Return the exact minimum, quartiles and maximum of each model's residuals."""
        summary = exact_quantiles(
            self._residuals(), ["target"], "residual", _SUMMARY_QUANTILES
        )
        denoised_cols = [
            when(F.abs(name) < _NOISE_TOLERANCE, 0.0).otherwise(col(name)).alias(name)
            for name in _SUMMARY_QUANTILES
        ]
        return self._for_every_target(summary).select("target", *denoised_cols)

    def approximate_residual_summary(self, accuracy: int = 1_000) -> DataFrame:
        """Summarise residuals in one pass, with exact min and max and approximate quartiles.

        The rank error of the quartiles is at most ``n / accuracy``.
        """
        quartiles = percentile_approx("residual", [0.25, 0.5, 0.75], accuracy)
        summary = (
            self._residuals()
            .groupBy("target")
            .agg(
                count("*").alias("n"),
                F.min("residual").alias("min"),
                *[
                    quartiles[i].alias(name)
                    for i, name in enumerate(("q1", "median", "q3"))
                ],
                F.max("residual").alias("max"),
            )
        )
        return self._for_every_target(summary).na.fill({"n": 0})

    def correlations(self, digits: int | None = None) -> DataFrame:
        """Return Pearson's ``r`` for every ordered pair of measures ``x`` and ``y``."""
        pairs = itertools.product(self.measures, repeat=2)
        matrix = self._table(
            [(x, y, self.moments.correlation(x, y)) for x, y in pairs],
            "x string, y string, r double",
        )
        return (
            matrix
            if digits is None
            else matrix.withColumn("r", round_half_even("r", digits))
        )

    def overview(self) -> DataFrame:
        """Return estimates, R-squared and correlations (to two decimals) in long format."""
        rows = [("r2", fit.target, fit.target, fit.r2) for fit in self.fits]
        rows += [
            ("estimate", fit.target, term, fit.estimates.get(term))
            for fit in self.fits
            for term in fit.terms
        ]
        models = self._table(rows, "statistic string, x string, y string, value double")
        return models.union(
            self.correlations(2).select(lit("correlation"), "x", "y", "r")
        )

    def preview(self, order: Sequence[str], num_rows: int = 6) -> DataFrame:
        """Return the ``id`` and measures of the first complete rows, numbered by ``position``."""
        output_struct = struct("id", *self.measures).alias("shown")
        sorted_rows = sort_array(collect_list(struct(*order, output_struct)))["shown"]
        head_df = (
            self.rows.orderBy(*order).limit(num_rows).agg(sorted_rows.alias("rows"))
        )
        indexed_df = head_df.select(posexplode("rows").alias("place", "row"))
        return indexed_df.select((col("place") + 1).alias("position"), "row.*")

    def _residuals(self) -> DataFrame:
        residual_structs = [
            struct(lit(fit.target).alias("target"), fit.residual().alias("residual"))
            for fit in self.fits
        ]
        return self.rows.select(inline(array(*residual_structs)))

    def _for_every_target(self, summary: DataFrame) -> DataFrame:
        targets = self._table([(target,) for target in self.targets], "target string")
        return targets.join(summary, "target", "left")

    def _table(self, rows: Sequence[tuple], schema: str) -> DataFrame:
        return create_local_df(self.rows.sparkSession, rows, schema)


def regressions_by_market(
    listings: DataFrame, markets: Sequence[str] = CITIES
) -> DataFrame:
    """Fit both regressions separately per market, using every row that has all nine measures."""
    moments_by_market = compute_moments_by_key(
        drop_incomplete_rows(listings, MEASURES), MEASURES, "market", markets
    )
    rows = [
        (market, fit.target, term, fit.n, fit.estimates.get(term), fit.r2)
        for market, market_moments in moments_by_market.items()
        for fit in (fit_least_squares(market_moments, target) for target in TARGETS)
        for term in fit.terms
    ]
    schema = "market string, target string, term string, n bigint, estimate double, r2 double"
    return create_local_df(listings.sparkSession, rows, schema)


def robust_review_regression(listings: DataFrame, threshold: float = 10.0) -> DataFrame:
    """Fit review counts with Huber loss, which is linear for residuals beyond ``threshold``."""
    target = "number_of_reviews"
    predictors = [name for name in MEASURES if name != target]
    with cached(
        drop_incomplete_rows(listings, list(LISTING_SCHEMA)).select(*MEASURES)
    ) as training_df:
        fit = fit_huber(training_df, target, predictors, threshold)
    return create_local_df(
        listings.sparkSession,
        [(term, estimate, fit.n, fit.loss) for term, estimate in fit.estimates.items()],
        "term string, estimate double, n bigint, loss double",
    )


def price_and_measure_correlations(listings: DataFrame) -> DataFrame:
    """Correlate the price and the nine measures using pairwise-complete observations."""
    parsed_df = listings.withColumn("price", parse_money(col("price")))
    return pairwise_correlations(parsed_df, ["price", *MEASURES])
