"""Detect changes in each key's ``state`` between consecutive scrapes.

A window over a key's full history would send a hot key to a single task. To avoid that skew,
scrapes are compared within each UTC day, and only daily aggregates are compared across days.
Both public functions expect one row per key and ``scraped_at``, with a non-null ``state``.
Input already partitioned by UTC ``scrape_day`` may include that column, which is then reused.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    when,
)

from staylens.functions.measures import utc_day


def compute_daily_changes(
    scrapes: DataFrame, keys: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """Return the ``changes`` count and ``opening``/``closing`` state per key and ``scrape_day``.

    A day's opening state is the previous day's closing state, so an overnight change counts
    towards the day it was observed. A key's first scrape does not count as a change. The cross-day
    comparison uses ``num_partitions`` partitions, defaulting to the session's shuffle partitions.
    """
    daily_df = _aggregate_by_day(
        _flag_intraday_changes(scrapes, keys), keys, num_partitions
    )
    opening = coalesce("previous", "first")
    change_count = col("inner_changes") + (opening != col("first")).cast("int")
    return daily_df.select(
        *keys,
        "scrape_day",
        change_count.alias("changes"),
        opening.alias("opening"),
        col("last").alias("closing"),
    )


def build_state_versions(scrapes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build an SCD Type 2 history with one row per consecutive run of the same state.

    Each row has a ``version`` starting at 1 and a ``valid_from`` to ``valid_to`` interval.
    """
    flagged_df = _flag_intraday_changes(scrapes, keys)

    key_window = Window.partitionBy(*keys)
    later_days_window = key_window.orderBy(desc("scrape_day")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    opens_version = ~col("previous").eqNullSafe(col("first"))
    version_count = col("inner_changes") + opens_version.cast("int")
    first_valid_from = when(opens_version, col("first_at")).otherwise(
        col("first_change_at")
    )
    daily_df = _aggregate_by_day(flagged_df, keys).select(
        *keys,
        "scrape_day",
        opens_version.alias("opens_version"),
        (
            F.sum(version_count).over(key_window.orderBy("scrape_day")) - version_count
        ).alias("versions_before"),
        F.min(first_valid_from).over(later_days_window).alias("next_start"),
    )

    intraday_window = Window.partitionBy(*keys, "scrape_day").orderBy("scraped_at")
    return (
        flagged_df.join(daily_df, [*keys, "scrape_day"])
        .filter(coalesce("changed", "opens_version"))
        .select(
            *keys,
            (col("versions_before") + row_number().over(intraday_window))
            .cast("int")
            .alias("version"),
            "state",
            col("scraped_at").alias("valid_from"),
            coalesce(lead("scraped_at").over(intraday_window), "next_start").alias(
                "valid_to"
            ),
        )
    )


def _flag_intraday_changes(scrapes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``scrape_day`` if missing and a ``changed`` flag, which is null for a day's first scrape."""
    intraday_window = Window.partitionBy(*keys, "scrape_day").orderBy("scraped_at")
    if "scrape_day" not in scrapes.columns:
        scrapes = scrapes.withColumn("scrape_day", utc_day("scraped_at"))
    return scrapes.withColumn(
        "changed", lag("state").over(intraday_window) != col("state")
    )


def _aggregate_by_day(
    flagged_df: DataFrame, keys: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    daily_df = flagged_df.groupBy(*keys, "scrape_day").agg(
        min_by("state", "scraped_at").alias("first"),
        max_by("state", "scraped_at").alias("last"),
        count_if("changed").alias("inner_changes"),
        F.min("scraped_at").alias("first_at"),
        F.min(when(col("changed"), col("scraped_at"))).alias("first_change_at"),
    )
    if num_partitions:
        daily_df = daily_df.repartition(num_partitions, *keys)
    daily_window = Window.partitionBy(*keys).orderBy("scrape_day")
    return daily_df.withColumn("previous", lag("last").over(daily_window))
