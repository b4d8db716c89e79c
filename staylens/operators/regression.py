"""Linear regression that aggregates rows in Spark and solves only a small matrix on the driver.

MLlib cannot test coefficients when a predictor is constant or collinear. These fits drop such
predictors and report the rest, as statistics packages do.
"""

import itertools
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, reflect, try_divide, when

from staylens.operators.moments import Moments, moments, build_symmetric_matrix
from staylens.schemas import quoted_col

INTERCEPT = "intercept"

# A column is treated as collinear if the others leave less than this fraction of its variance
# unexplained. Rounding error in the sums stays well below this, even for very large tables.
_COLLINEARITY_TOLERANCE = 1e-10


@dataclass(frozen=True)
class LinearFit:
    """A least-squares fit, with its residual and centred total sums of squares.

    Dropped predictors have no entry in the mappings. Multiplying a term's variance factor by the
    residual variance gives the variance of its estimate.
    """

    target: str
    predictors: tuple[str, ...]
    n: int
    estimates: Mapping[str, float]
    variance_factors: Mapping[str, float]
    rss: float | None
    tss: float | None

    @property
    def terms(self) -> tuple[str, ...]:
        return (INTERCEPT, *self.predictors)

    @property
    def df_model(self) -> int | None:
        return len(self.estimates) - 1 if self.n else None

    @property
    def df_residual(self) -> int | None:
        return self.n - len(self.estimates) if self.n else None

    @property
    def r2(self) -> float | None:
        return 1 - self.rss / self.tss if self.tss else None

    def std_error(self, term: str) -> float | None:
        if term not in self.estimates or not self.df_residual:
            return None
        return (self.variance_factors[term] * self.rss / self.df_residual) ** 0.5

    def residual(self) -> Column:
        """Return each row's observed value minus its fitted value."""
        return _residual(self.target, self.estimates)


@dataclass(frozen=True)
class RobustFit:
    """The coefficients that minimise the Huber loss. Constant or collinear predictors get 0."""

    n: int
    estimates: Mapping[str, float | None]
    loss: float | None


def fit_least_squares(summary: Moments, target: str) -> LinearFit:
    """Regress ``target`` on an intercept and all other columns of ``summary``, in order."""
    predictors = tuple(name for name in summary.columns if name != target)
    if summary.n == 0:
        return LinearFit(target, predictors, 0, {}, {}, None, None)
    target_index = summary.columns.index(target)
    selected = _select_independent_predictors(
        summary, [summary.columns.index(name) for name in predictors]
    )
    inverse = _invert_scaled(summary.scatter[np.ix_(selected, selected)])
    slopes = inverse @ summary.scatter[selected, target_index]
    means = summary.means[selected]
    tss = float(summary.scatter[target_index, target_index])
    rss = tss - float(slopes @ summary.scatter[selected, target_index])

    terms = [INTERCEPT, *(summary.columns[i] for i in selected)]
    estimates = [summary.means[target_index] - slopes @ means, *slopes]
    factors = [1 / summary.n + means @ inverse @ means, *np.diag(inverse)]
    return LinearFit(
        target,
        predictors,
        summary.n,
        estimates=dict(zip(terms, map(float, estimates), strict=True)),
        variance_factors=dict(zip(terms, map(float, factors), strict=True)),
        rss=(
            rss
            if rss > _COLLINEARITY_TOLERANCE * tss and summary.n > len(terms)
            else 0.0
        ),
        tss=tss,
    )


def fit_huber(
    df: DataFrame,
    target: str,
    predictors: Sequence[str],
    threshold: float,
    tolerance: float = 1e-8,
    max_iterations: int = 200,
) -> RobustFit:
    """Minimise the Huber loss, quadratic for residuals within ``threshold`` and linear beyond.

    MLlib's Huber loss learns its own threshold, so this uses Newton's method instead, starting
    from the least-squares fit and running one aggregation per step. Outliers (rows beyond the
    threshold) add nothing to the Hessian, so they are given their iteratively reweighted least
    squares (IRLS) weight scaled by ``damping``. With a damping of 1 a step cannot increase the
    loss, so damping is reduced after a successful step and increased after an overshoot. ``df`` is
    scanned several times and should be cached.
    """
    summary = moments(df, [*predictors, target])
    ols_fit = fit_least_squares(summary, target)
    if summary.n == 0:
        return RobustFit(0, dict.fromkeys(ols_fit.terms), None)

    selected = [name for name in predictors if name in ols_fit.estimates]
    means = np.array([summary.means[summary.columns.index(name)] for name in selected])
    design = [
        lit(1.0),
        *(quoted_col(name) - float(mean) for name, mean in zip(selected, means)),
    ]
    evaluate = _build_huber_evaluator(df, quoted_col(target), design, threshold)

    coefs = np.array(
        [summary.means[-1], *(ols_fit.estimates[name] for name in selected)]
    )
    loss, neg_gradient, inlier_hessian, outlier_hessian = evaluate(coefs)
    damping = 0.1
    for _ in range(max_iterations):
        expected_decrease = (
            neg_gradient
            @ _invert_scaled(inlier_hessian + 1e-3 * outlier_hessian)
            @ neg_gradient
        )
        if expected_decrease <= tolerance * max(loss, tolerance):
            slopes = dict(zip(selected, map(float, coefs[1:]), strict=True))
            estimates = {**slopes, INTERCEPT: float(coefs[0] - coefs[1:] @ means)}
            return RobustFit(
                summary.n,
                {term: estimates.get(term, 0.0) for term in ols_fit.terms},
                loss,
            )
        trial_coefs = (
            coefs
            + _invert_scaled(inlier_hessian + damping * outlier_hessian) @ neg_gradient
        )
        result = evaluate(trial_coefs)
        if result[0] <= loss:
            coefs, (loss, neg_gradient, inlier_hessian, outlier_hessian), damping = (
                trial_coefs,
                result,
                max(damping / 10, 1e-4),
            )
        else:
            damping = min(damping * 10, 1.0)
    raise RuntimeError(
        f"the Huber fit of {target} did not converge in {max_iterations} passes"
    )


def f_test_p_value(f_value: Column, df_model: Column, df_residual: Column) -> Column:
    """Return the upper-tail F probability, using the incomplete beta function bundled with Spark."""
    x = try_divide(df_residual, df_residual + df_model * f_value)
    beta = reflect(
        lit("org.apache.commons.math3.special.Beta"),
        lit("regularizedBeta"),
        x,
        df_residual / 2,
        df_model / 2,
    )
    return when(x.isNotNull(), beta.cast("double"))


def t_test_p_value(t_value: Column, degrees_of_freedom: Column) -> Column:
    """Return the two-sided p-value under Student's t distribution."""
    return f_test_p_value(t_value * t_value, lit(1), degrees_of_freedom)


def _build_huber_evaluator(
    df: DataFrame, target: Column, design: Sequence[Column], threshold: float
):
    """Build a function that evaluates the Huber objective at the given coefficients.

    It returns the loss, the negative gradient, the inlier Hessian and the IRLS approximation of
    the outlier Hessian.
    """
    abs_residual = F.abs("residual")
    residual = col("residual")
    is_inlier = abs_residual <= threshold
    weight = when(is_inlier, 1.0).otherwise(threshold / abs_residual)
    loss = when(is_inlier, abs_residual * abs_residual / 2).otherwise(
        threshold * (abs_residual - threshold / 2)
    )
    pairs = itertools.combinations_with_replacement(design, 2)
    aggregates = [
        F.sum(loss).alias("loss"),
        array(*[F.sum(weight * residual * x) for x in design]).alias("pull"),
        array(*[F.sum(weight * a * b) for a, b in pairs]).alias("curvature"),
    ]

    def evaluate(coefs: np.ndarray) -> tuple[float, np.ndarray, np.ndarray, np.ndarray]:
        fitted = sum(x * float(coef) for x, coef in zip(design, coefs, strict=True))
        grouped = df.withColumn("residual", target - fitted).groupBy(
            is_inlier.alias("within")
        )
        rows = grouped.agg(*aggregates).collect()
        hessians = {row["within"]: row["curvature"] for row in rows}
        return (
            sum(row["loss"] for row in rows),
            np.sum([row["pull"] for row in rows], axis=0),
            build_symmetric_matrix(hessians.get(True, 0.0), len(design)),
            build_symmetric_matrix(hessians.get(False, 0.0), len(design)),
        )

    return evaluate


def _residual(target: str, estimates: Mapping[str, float]) -> Column:
    contributions = (
        quoted_col(term) * coef for term, coef in estimates.items() if term != INTERCEPT
    )
    return quoted_col(target) - sum(contributions, lit(estimates.get(INTERCEPT, 0.0)))


def _select_independent_predictors(
    summary: Moments, candidates: Sequence[int]
) -> list[int]:
    """Select the candidates not collinear with the intercept and previously selected predictors."""
    residual_scatter = summary.scatter.copy()
    selected = []
    for i in candidates:
        if (
            residual_scatter[i, i] > _COLLINEARITY_TOLERANCE * summary.scatter[i, i]
            and len(selected) < summary.n - 1
        ):
            selected.append(i)
            residual_scatter -= (
                np.outer(residual_scatter[i], residual_scatter[i])
                / residual_scatter[i, i]
            )
    return selected


def _invert_scaled(matrix: np.ndarray) -> np.ndarray:
    """Invert a matrix via scaling to a unit diagonal, so column units do not affect precision."""
    scale = np.sqrt(np.outer(np.diag(matrix), np.diag(matrix)))
    return np.linalg.inv(matrix / scale) / scale
