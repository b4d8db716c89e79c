"""Compute exact quantiles for groups that are too large for one task.

Spark's ``percentile`` holds all distinct values of a group in one task's memory. Here a coarse
histogram locates the buckets containing the target ranks, a finer histogram of only those buckets
narrows them down, and only the few remaining buckets are sorted.
"""

import sys
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    exists,
    floor,
    greatest,
    least,
    lit,
    log2,
    signum,
    struct,
    when,
)

from staylens.session import materialise

# Buckets per power of two in each histogram. A double has 11 exponent bits and 52 mantissa bits,
# so no step sorts more than a few million rows in one task, whatever the value distribution.
_BUCKET_RESOLUTIONS = (2**8, 2**30)


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    probabilities: Mapping[str, float],
    weight: str | None = None,
    interpolate: bool = True,
) -> DataFrame:
    """Return one row per non-empty group with its ``keys``, count ``n`` and each named quantile.

    The quantile at ``p`` is the value at the 0-based position ``p * (n - 1)``, interpolated
    linearly. Without ``interpolate`` it is the smallest value whose cumulative fraction is at
    least ``p`` (nearest rank). Null values are ignored and null keys form their own group.
    ``weight`` names a frequency column giving the number of values each row represents.
    """
    value_counts_df = materialise(
        df.filter(col(value_column).isNotNull())
        .groupBy(
            struct(*keys).alias("group"),
            col(value_column).cast("double").alias("value"),
        )
        .agg(F.sum(weight or lit(1)).alias("rows"))
    )
    n = col("n")
    positions = {
        name: (n - 1) * p if interpolate else greatest(ceil(n * p) - 1, lit(0))
        for name, p in probabilities.items()
    }
    ranks = [
        round_fn(position)
        for position in positions.values()
        for round_fn in (floor, ceil)
    ]
    has_target_rank = exists(array(*ranks), _contains_rank)
    bucket_levels = [*map(_bucket_id, _BUCKET_RESOLUTIONS), col("value")]

    group_window = Window.partitionBy("group")
    parent_window = Window.partitionBy("group", "parent")
    target_buckets_df = (
        value_counts_df.groupBy("group", bucket_levels[0].alias("bucket"))
        .agg(F.sum("rows").alias("rows"))
        .withColumns(
            {
                "n": F.sum("rows").over(group_window),
                "below": _count_preceding_rows(group_window),
            }
        )
        .filter(has_target_rank)
    )
    for coarse, fine in zip(bucket_levels, bucket_levels[1:]):
        parents_df = target_buckets_df.select(
            "group", col("bucket").alias("parent"), "n", "below"
        )
        target_buckets_df = (
            value_counts_df.withColumn("parent", coarse)
            .join(parents_df, ["group", "parent"])
            .groupBy("group", "parent", "n", "below", fine.alias("bucket"))
            .agg(F.sum("rows").alias("rows"))
            .withColumn("below", col("below") + _count_preceding_rows(parent_window))
            .filter(has_target_rank)
        )

    def interpolate_at(position: Column) -> Column:
        low, high = (
            F.max(when(_contains_rank(round_fn(position)), col("bucket")))
            for round_fn in (floor, ceil)
        )
        return low + (position - floor(position)) * (high - low)

    quantiles = [
        interpolate_at(position).alias(name) for name, position in positions.items()
    ]
    return (
        target_buckets_df.groupBy("group", "n")
        .agg(*quantiles)
        .select("group.*", "n", *probabilities)
    )


def _bucket_id(resolution: int) -> Column:
    """Return a log-scale bucket id that is non-decreasing in the value. Zero has its own bucket."""
    log_magnitude = log2(least(F.abs("value"), lit(sys.float_info.max)))
    unsigned_id = floor(log_magnitude * resolution) + 1_100 * resolution
    return coalesce(signum("value").cast("bigint") * unsigned_id, lit(0))


def _count_preceding_rows(window: WindowSpec) -> Column:
    return F.sum("rows").over(window.orderBy("bucket")) - col("rows")


def _contains_rank(rank: Column) -> Column:
    """Check whether the 0-based ``rank`` is in the bucket's range ``[below, below + rows)``."""
    return (col("below") <= rank) & (rank < col("below") + col("rows"))
