"""Test regressions and correlations against NumPy, MLlib and hand-computed results."""

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression

from staylens.operators.moments import compute_moments_by_key
from staylens.operators.regression import fit_huber
from staylens.plans import statistics as plans
from staylens.reports.statistics import TARGETS, Regressions
from staylens.schemas import MEASURES
from staylens.session import create_local_df
from tests.support import run_duckdb_query, assert_rows_equal, collect_sorted_rows

X, Y = [1, 2, 3, 4, 5], [2, 4, 5, 4, 5]


@pytest.fixture(params=["sample", "messy"])
def filled(request):
    return request.getfixturevalue(request.param)


def load_complete_measures(
    tables, condition="COLUMNS(* EXCLUDE (amount)) IS NOT NULL"
) -> np.ndarray:
    rows = run_duckdb_query(
        tables, f"SELECT {', '.join(MEASURES)} FROM listing_rows WHERE {condition}"
    )
    values = np.array(rows, dtype=float)
    return values[~np.isnan(values).any(axis=1)]


def build_design_matrix(values: np.ndarray, target: str):
    """Return the term names, the design matrix and the target vector."""
    target_index = MEASURES.index(target)
    terms = ["intercept", *(name for name in MEASURES if name != target)]
    return (
        terms,
        np.c_[np.ones(len(values)), np.delete(values, target_index, axis=1)],
        values[:, target_index],
    )


def solve_least_squares(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    scale = np.abs(x).max(axis=0)
    return np.linalg.lstsq(x / scale, y)[0] / scale


def compute_residuals(tables, target: str) -> np.ndarray:
    _, x, y = build_design_matrix(load_complete_measures(tables), target)
    return y - x @ solve_least_squares(x, y)


def huber_loss(residuals: np.ndarray) -> float:
    abs_residuals = np.abs(residuals)
    return np.where(
        abs_residuals <= 10, abs_residuals**2 / 2, 10 * abs_residuals - 50
    ).sum()


def min_huber_loss(x: np.ndarray, y: np.ndarray) -> float:
    residuals = np.zeros(len(y))
    for _ in range(3_000):
        sqrt_weights = np.sqrt(10 / np.maximum(np.abs(residuals), 10))
        residuals = y - x @ solve_least_squares(
            x * sqrt_weights[:, None], y * sqrt_weights
        )
    return huber_loss(residuals)


def build_regressions(spark, **columns) -> Regressions:
    rows = [tuple(map(float, row)) for row in zip(*columns.values())]
    df = create_local_df(spark, rows, ", ".join(f"{name} double" for name in columns))
    return Regressions(df, measures=list(columns), targets=["y"], required=())


def test_fit_matches_hand_computed_values(spark):
    models = build_regressions(spark, x=X, y=Y)
    expected = [
        ("y", "intercept", 2.2, 0.88**0.5, 2.2 / 0.88**0.5, 0.10074346),
        ("y", "x", 0.6, 0.08**0.5, 4.5**0.5, 0.12402706),
    ]
    assert_rows_equal(models.coefficients(), expected)
    assert_rows_equal(
        models.goodness_of_fit(),
        [("y", 5, 1, 3, 0.8**0.5, 0.6, 7 / 15, 4.5, 0.12402706)],
    )
    assert_rows_equal(models.residual_summary(), [("y", -0.8, -0.6, -0.2, 0.6, 1.0)])


def test_constant_and_collinear_predictors_are_dropped(spark):
    models = build_regressions(
        spark, flat=[0.1] * 5, x=X, twice=[0.2 * x + 7 for x in X], y=Y
    )
    dropped_terms = [("y", term, None, None, None, None) for term in ("flat", "twice")]
    assert_rows_equal(
        models.coefficients(),
        collect_sorted_rows(build_regressions(spark, x=X, y=Y).coefficients())
        + dropped_terms,
    )
    assert models.goodness_of_fit().first().df_model == 1
    constant_correlations = {
        row.y: row.r for row in models.correlations().filter("x = 'flat'").collect()
    }
    assert constant_correlations == {"flat": 1.0, "x": None, "twice": None, "y": None}


def test_zero_degrees_of_freedom_yields_estimates_only(spark):
    models = build_regressions(spark, x=[1, 3], z=[5, 2], y=[1, 2])
    estimates = [("intercept", 0.5), ("x", 0.5), ("z", None)]
    assert_rows_equal(
        models.coefficients(), [("y", *pair, None, None, None) for pair in estimates]
    )
    assert_rows_equal(
        models.goodness_of_fit(), [("y", 2, 1, 0, None, 1.0, None, None, None)]
    )
    assert_rows_equal(
        models.residual_summary(), [("y", 0.0, 0.0, 0.0, 0.0, 0.0)], tolerance=0
    )


def test_constant_target_has_null_r_squared(spark):
    fit = build_regressions(spark, x=X, y=[0.3] * 5).goodness_of_fit()
    assert_rows_equal(fit, [("y", 5, 1, 3, 0.0, None, None, None, None)])


def test_fit_is_numerically_stable_with_large_offset(spark):
    slope = (
        build_regressions(spark, x=[1e9 + x for x in X], y=Y)
        .coefficients()
        .filter("term = 'x'")
        .first()
    )
    assert (slope.estimate, slope.std_error) == pytest.approx(
        (0.6, 0.08**0.5), rel=1e-6
    )


def test_empty_input_preserves_output_shape(empty):
    def count_and_distinct_values(plan, *excluded_columns):
        rows = plan(empty.spark, empty.folder).drop(*excluded_columns).collect()
        return len(rows), {value for row in rows for value in row}

    assert count_and_distinct_values(
        plans.regression_coefficients, "target", "term"
    ) == (18, {None})
    assert count_and_distinct_values(plans.regression_fit, "target") == (2, {0, None})
    assert count_and_distinct_values(plans.regression_residual_summary, "target") == (
        2,
        {None},
    )
    assert count_and_distinct_values(plans.approx_residual_quartiles, "target") == (
        2,
        {0, None},
    )
    assert count_and_distinct_values(plans.robust_review_regression, "term") == (
        9,
        {0, None},
    )
    assert count_and_distinct_values(plans.analyse_listings, "statistic", "x", "y") == (
        101,
        {1.0, None},
    )
    assert count_and_distinct_values(plans.regression_by_market) == (0, set())


@pytest.mark.parametrize("target", TARGETS)
def test_coefficient_statistics_and_fit_match_mllib(sample, target):
    models = Regressions(sample["listings"])
    predictors = [name for name in MEASURES if name != target]
    features_df = VectorAssembler(inputCols=predictors, outputCol="features").transform(
        models.rows
    )
    model = LinearRegression(labelCol=target, solver="normal").fit(features_df)
    summary = model.summary
    expected = zip(
        [*predictors, "intercept"],
        [*map(float, model.coefficients), model.intercept],
        summary.coefficientStandardErrors,
        summary.tValues,
        summary.pValues,
    )
    target_filter = f"target = '{target}'"
    coefficients = plans.regression_coefficients(sample.spark, sample.folder)
    assert_rows_equal(
        coefficients.filter(target_filter).drop("target"), expected, tolerance=1e-7
    )
    fit = (
        plans.regression_fit(sample.spark, sample.folder).filter(target_filter).first()
    )
    assert (fit.n, fit.df_residual) == (summary.numInstances, summary.degreesOfFreedom)
    assert (fit.r2, fit.adj_r2) == pytest.approx((summary.r2, summary.r2adj))


def test_analysis_job_matches_numpy_and_writes_all_outputs(filled, tmp_path):
    values = load_complete_measures(filled)
    corr_matrix = np.corrcoef(values.T).round(2)
    expected = [
        ("correlation", x, y, float(corr_matrix[i, j]))
        for i, x in enumerate(MEASURES)
        for j, y in enumerate(MEASURES)
    ]
    for target in TARGETS:
        terms, x, y = build_design_matrix(values, target)
        estimates = solve_least_squares(x, y)
        expected += [
            ("estimate", target, *pair) for pair in zip(terms, estimates.tolist())
        ]
        expected += [
            ("r2", target, target, float(1 - np.var(y - x @ estimates) / np.var(y)))
        ]
    assert_rows_equal(
        plans.analyse_listings(filled.spark, filled.folder, str(tmp_path)), expected
    )

    def read_output(name: str):
        return filled.spark.read.parquet(f"{tmp_path}/analysis/analysis_{name}")

    def get_expected(statistic: str) -> list[tuple]:
        return [row[1:] for row in expected if row[0] == statistic]

    assert_rows_equal(
        read_output("coefficients").select("target", "term", "estimate"),
        get_expected("estimate"),
    )
    assert_rows_equal(
        read_output("fit").select("target", "r2"),
        [row[1:] for row in get_expected("r2")],
    )
    assert_rows_equal(
        read_output("correlations"), get_expected("correlation"), tolerance=0.005
    )
    summaries = [
        np.quantile(compute_residuals(filled, t), np.linspace(0, 1, 5)).tolist()
        for t in TARGETS
    ]
    assert_rows_equal(
        read_output("residuals"),
        [(target, *summary) for target, summary in zip(TARGETS, summaries)],
    )
    preview_query = f"""SELECT {", ".join(MEASURES)} FROM listing_rows
                WHERE COLUMNS(* EXCLUDE (amount)) IS NOT NULL
                ORDER BY id, {", ".join(MEASURES)} LIMIT 6"""
    assert_rows_equal(
        read_output("preview").select(*MEASURES),
        run_duckdb_query(filled, preview_query),
    )


def test_exact_residual_summary(filled):
    expected = [
        (
            target,
            *np.quantile(
                compute_residuals(filled, target), [0, 0.25, 0.5, 0.75, 1]
            ).tolist(),
        )
        for target in TARGETS
    ]
    assert_rows_equal(
        plans.regression_residual_summary(filled.spark, filled.folder), expected
    )


def test_approx_quartiles_have_rank_error_within_one_percent(medium):
    for row in plans.approx_residual_quartiles(medium.spark, medium.folder).collect():
        residuals = compute_residuals(medium, row.target)
        assert row.n == len(residuals)
        assert (row["min"], row["max"]) == pytest.approx(
            (residuals.min(), residuals.max())
        )
        for p, estimate in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            assert np.mean(residuals <= estimate + 1e-6) == pytest.approx(p, abs=0.01)


def test_markets_are_fitted_separately_and_keep_rows_with_nulls_in_unused_columns(
    filled,
):
    expected = []
    for market in ("Boston", "Seattle"):
        for target in TARGETS:
            terms, x, y = build_design_matrix(
                load_complete_measures(filled, f"market = '{market}'"), target
            )
            estimates = solve_least_squares(x, y)
            r2 = float(1 - np.var(y - x @ estimates) / np.var(y))
            for term, estimate in zip(terms, estimates.tolist()):
                expected.append((market, target, term, len(y), estimate, r2))
    assert_rows_equal(plans.regression_by_market(filled.spark, filled.folder), expected)


@pytest.mark.parametrize("step", [1, -1], ids=["outliers last", "outliers first"])
def test_moments_are_unaffected_by_outliers_in_other_markets(spark, step):
    base_values = np.random.default_rng(0).integers(1, 30, (2000, 2))
    shifted_values = base_values[:60] + [2**31 - 31, 0]
    rows = [("near", *row) for row in base_values.tolist()] + [
        ("far", *row) for row in shifted_values.tolist()
    ]
    df = create_local_df(spark, rows[::step], "market string, x bigint, y bigint")
    moments = compute_moments_by_key(df, ["x", "y"], "market", ["near", "far"])
    for market, values in (("near", base_values), ("far", base_values[:60])):
        assert moments[market].scatter == pytest.approx(
            np.cov(values.T) * (len(values) - 1), rel=1e-9
        )


def test_robust_regression_minimises_huber_loss(filled):
    terms, x, y = build_design_matrix(
        load_complete_measures(filled), "number_of_reviews"
    )
    result = plans.robust_review_regression(filled.spark, filled.folder)
    rows_by_term = {row.term: row for row in result.collect()}
    actual_loss = huber_loss(y - x @ [rows_by_term[term].estimate for term in terms])
    assert (rows_by_term["intercept"].n, rows_by_term["intercept"].loss) == (
        len(y),
        pytest.approx(actual_loss),
    )
    assert actual_loss == pytest.approx(min_huber_loss(x, y), rel=1e-5)


@pytest.mark.parametrize(
    "noise", [0, 10_000], ids=["perfect fit", "nearly all rows are outliers"]
)
def test_robust_regression_handles_zero_and_extreme_noise(spark, noise):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(200, 2))
    y = 3 + x @ [2, -1] + noise * rng.standard_cauchy(200)
    rows = np.c_[x, 2 * x[:, 0], y].tolist()
    df = create_local_df(spark, rows, "a double, b double, twice double, y double")
    fit = fit_huber(df, "y", ["a", "b", "twice"], threshold=10)
    assert fit.estimates["twice"] == 0
    expected_loss = min_huber_loss(np.c_[np.ones(200), x], y)
    assert fit.loss == pytest.approx(expected_loss, rel=1e-5, abs=1e-9)
