"""Skew-resistant joins from facts to listings, where one listing may hold a third of the facts.

The listings table grows with the data, so it is broadcast only while it is under
``spark.sql.autoBroadcastJoinThreshold`` and is shuffled otherwise.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, call_function, col, lit

from staylens.operators.weeks import pack_weeks, unpack_weeks
from staylens.session import is_input_within_size, get_conf_bytes


def aggregate_daily_totals(
    facts: DataFrame,
    listings: DataFrame,
    measures: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Sum per ``date`` over the inner join of facts and listings, without expanding the join.

    ``listings`` holds ``id`` and the attributes to group by, ``by`` names additional fact columns
    to group by, and ``measures`` holds the fact values to sum. An id may be duplicated on both
    sides, and every matching pair counts. Facts are summed per listing and listings are counted
    per id before the join, so ``m`` facts and ``n`` listing rows cost one multiplication rather
    than ``m * n`` rows.
    """
    attributes = [name for name in listings.columns if name != "id"]
    weeks = pack_weeks(facts, F.sum, measures, by).join(
        deduplicate_with_counts(listings), "listing_id"
    )
    return (
        unpack_weeks(weeks, measures)
        .groupBy("date", *by, *attributes)
        .agg(*[F.sum(col(name) * col("copies")).alias(name) for name in measures])
    )


def deduplicate_with_counts(listings: DataFrame) -> DataFrame:
    """Deduplicate rows, renaming ``id`` to ``listing_id`` and counting occurrences as ``copies``."""
    keyed_df = listings.withColumnRenamed("id", "listing_id")
    return keyed_df.groupBy(*keyed_df.columns).agg(F.count("*").alias("copies"))


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str = "inner",
    num_partitions: int | None = None,
) -> DataFrame:
    """Inner or left join facts that cannot be pre-aggregated to a dimension with unique keys.

    If the dimension is too large to broadcast, facts with hot or null keys avoid the shuffle by
    joining to a broadcast of only those keys' dimension rows. The remaining, evenly distributed
    facts are shuffled into ``num_partitions`` partitions, or the session's shuffle partitions by
    default.
    """
    if _is_broadcastable(dimension):
        return facts.join(broadcast(dimension), key, how)
    is_hot = col(key).isin(find_hot_keys(facts, key)) | col(key).isNull()
    hot_joined_df = facts.filter(is_hot).join(
        broadcast(dimension.filter(is_hot)), key, how
    )
    remaining_df = facts.filter(~is_hot)
    if num_partitions:
        remaining_df = remaining_df.repartition(num_partitions, key)
    return hot_joined_df.unionByName(remaining_df.join(dimension, key, how))


def find_hot_keys(df: DataFrame, key: str, limit: int = 2_000) -> list:
    """Find keys with more than ``1 / limit`` of the rows, in one pass with a fixed-size sketch."""
    top_k = call_function("approx_top_k", col(key), lit(limit), lit(16 * limit))
    sketch = df.agg(top_k.alias("top"), F.count("*").alias("rows")).first()
    return [
        item
        for item, count in sketch["top"]
        if item is not None and count > max(sketch["rows"] / limit, 1)
    ]


def _is_broadcastable(df: DataFrame) -> bool:
    """Check whether the DataFrame's input files fit within the session's broadcast threshold."""
    threshold = get_conf_bytes(df.sparkSession, "spark.sql.autoBroadcastJoinThreshold")
    return is_input_within_size(df, threshold)
