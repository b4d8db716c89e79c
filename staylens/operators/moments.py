"""Compute means, cross-products and correlations of numeric columns in two distributed passes."""

import itertools
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    greatest,
    least,
    lit,
    posexplode,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from staylens.functions.evaluation import collection_literal
from staylens.schemas import quoted_col
from staylens.session import create_local_df


@dataclass(frozen=True)
class Moments:
    """Sufficient statistics for least squares and correlation, of a size independent of row count.

    ``scatter`` is the scatter matrix: the sums of pairwise products of deviations from the means.
    """

    columns: tuple[str, ...]
    n: int
    means: np.ndarray
    scatter: np.ndarray

    def correlation(self, x: str, y: str) -> float | None:
        """Return Pearson's r: always 1 for a column with itself, else None if either is constant."""
        if x == y:
            return 1.0
        i = self.columns.index(x)
        j = self.columns.index(y)
        denominator = np.sqrt(self.scatter[i, i] * self.scatter[j, j])
        return (
            float(np.clip(self.scatter[i, j] / denominator, -1, 1))
            if denominator
            else None
        )


def moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    """Compute the moments of ``columns``, which must not contain null or NaN."""
    (means,) = df.agg(_column_means(columns)).first()
    sums = df.agg(
        *_moment_aggregates(columns, collection_literal(means, "array<double>"))
    ).first()
    return _moments_from_row(sums, columns, means)


def compute_moments_by_key(
    df: DataFrame, columns: Sequence[str], key: str, key_values: Sequence[str]
) -> dict[str, Moments]:
    """Compute the moments per ``key`` for each of ``key_values``, omitting those without rows."""
    grouped = df.filter(col(key).isin(*key_values)).groupBy(key)
    means = dict(grouped.agg(_column_means(columns)).collect())
    group_means = collection_literal(means, "map<string, array<double>>")[col(key)]
    sums = grouped.agg(*_moment_aggregates(columns, group_means)).collect()
    return {row[key]: _moments_from_row(row, columns, means[row[key]]) for row in sums}


def pearson(x: Column | str, y: Column | str) -> Column:
    """Aggregate Pearson's r over rows that have both values; null if either is constant."""
    r = try_divide(covar_pop(x, y), sqrt(var_pop(x) * var_pop(y)))
    return when(varies(x) & varies(y), greatest(lit(-1.0), least(lit(1.0), r)))


def varies(value: Column | str) -> Column:
    """Return an aggregate that checks for at least two distinct values.

    Compares min and max because rounding can give a constant column a non-zero variance.
    """
    return F.min(value) < F.max(value)


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``n`` and ``r`` for each ordered column pair ``x``, ``y`` over rows with both values.

    Each task computes one partial aggregate per pair, and only those are shuffled.
    """
    pairs = list(itertools.combinations_with_replacement(columns, 2))
    values = {name: quoted_col(name).cast("double") for name in columns}
    value_pairs = array(
        *[struct(values[x].alias("a"), values[y].alias("b")) for x, y in pairs]
    )
    correlations_df = (
        df.select(posexplode(value_pairs).alias("pair", "cell"))
        .select("pair", "cell.*")
        .na.drop()
        .groupBy("pair")
        .agg(count("*").alias("n"), pearson("a", "b").alias("r"))
    )
    ordered_pairs = {
        (pair_id, *xy)
        for pair_id, (x, y) in enumerate(pairs)
        for xy in ((x, y), (y, x))
    }
    pairs_df = create_local_df(
        df.sparkSession, sorted(ordered_pairs), "pair int, x string, y string"
    )
    return pairs_df.join(correlations_df, "pair", "left").na.fill({"n": 0}).drop("pair")


def build_symmetric_matrix(upper_triangle: Sequence[float], size: int) -> np.ndarray:
    """Build a symmetric matrix from its upper triangle, given in row-major order."""
    matrix = np.zeros((size, size))
    matrix[np.triu_indices(size)] = upper_triangle
    return matrix + np.triu(matrix, 1).T


def _column_means(columns: Sequence[str]) -> Column:
    return array(*[avg(quoted_col(name).cast("double")) for name in columns])


def _moment_aggregates(columns: Sequence[str], means: Column) -> list[Column]:
    """Build aggregates that sum the deviations from the means and their pairwise products.

    Summing uncentred products loses precision when a mean is large. Spark's built-in covariance
    avoids that, but needs so many buffers for a full matrix that it disables code generation.
    """
    deviations = [quoted_col(name) - means[i] for i, name in enumerate(columns)]
    products = [
        a * b for a, b in itertools.combinations_with_replacement(deviations, 2)
    ]
    return [
        count("*").alias("n"),
        array(*map(F.sum, deviations)).alias("sums"),
        array(*map(F.sum, products)).alias("products"),
        array(*map(varies, deviations)).alias("varies"),
    ]


def _moments_from_row(
    row: Row, columns: Sequence[str], means: Sequence[float]
) -> Moments:
    """Build ``Moments``, using the deviation sums to correct rounding error in the means."""
    n, size = row["n"], len(columns)
    if n == 0:
        return Moments(tuple(columns), 0, np.zeros(size), np.zeros((size, size)))
    sums = np.array(row["sums"])
    scatter = build_symmetric_matrix(row["products"], size) - np.outer(sums, sums) / n
    scatter *= np.outer(row["varies"], row["varies"])
    return Moments(tuple(columns), n, means + sums / n, scatter)
