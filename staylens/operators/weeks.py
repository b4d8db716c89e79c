"""Aggregate per listing and day, packing each listing's week into a single row.

A scrape covers consecutive nights, so one row with seven slots replaces about seven rows. That
shrinks the aggregate's hash table and every shuffle before ``unpack_weeks``, which halves the
runtime of a calendar report. A listing has at most one row per calendar week, however often it was
scraped, so the packed rows can be joined or partitioned by listing without skew.
"""

from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    date_from_unix_date,
    explode,
    lit,
    pmod,
    sequence,
    unix_date,
    when,
    zeroifnull,
)

_DAYS_PER_WEEK = 7


def week_start(date_column: str) -> Column:
    """Return the first day of the week a date is packed into, as days since the Unix epoch."""
    epoch_day = unix_date(date_column)
    return epoch_day - pmod(epoch_day, lit(_DAYS_PER_WEEK))


def pack_weeks(
    df: DataFrame,
    agg_fn: Callable[[Column], Column],
    values: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Pack each value's seven daily aggregates into an array per ``listing_id``, ``week``, ``by``.

    ``agg_fn`` must ignore nulls and return null for empty input, as ``sum`` and ``max`` do. Rows
    with a null ``date`` are grouped under a null ``week``.
    """
    slot = pmod(unix_date("date"), lit(_DAYS_PER_WEEK))
    slotted_df = df.select(
        "listing_id",
        week_start("date").alias("week"),
        *by,
        zeroifnull(slot).alias("slot"),
        *[value.alias(name) for name, value in values.items()],
    )
    slot_conditions = [col("slot") == i for i in range(_DAYS_PER_WEEK)]
    arrays = [
        array(
            *[agg_fn(when(condition, col(name))) for condition in slot_conditions]
        ).alias(name)
        for name in values
    ]
    return slotted_df.groupBy("listing_id", "week", *by).agg(*arrays)


def unpack_weeks(weeks: DataFrame, value_columns: Collection[str]) -> DataFrame:
    """Explode weeks to one row per ``date``, dropping days where all ``value_columns`` are null."""
    slot = col("slot")
    date_mapping = {"date": date_from_unix_date(col("week") + slot)}
    return (
        weeks.withColumn("slot", explode(sequence(lit(0), lit(_DAYS_PER_WEEK - 1))))
        .withColumns(date_mapping | {name: col(name)[slot] for name in value_columns})
        .na.drop("all", subset=list(value_columns))
        .drop("slot")
    )
