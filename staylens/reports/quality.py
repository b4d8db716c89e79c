"""Data quality checks on the raw tables, and the impact of bad records on the marts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    count_if,
    greatest,
    lit,
    when,
    zeroifnull,
)

from staylens.functions.parsing import is_malformed_price, is_real_date, parse_money
from staylens.operators.conform import union_sources
from staylens.operators.grids import build_market_day_grid
from staylens.operators.joins import (
    deduplicate_with_counts,
    aggregate_daily_totals,
    lookup_join,
)
from staylens.operators.snapshots import booked_rows
from staylens.operators.weeks import pack_weeks, unpack_weeks
from staylens.schemas import BOOKED, AVAILABLE
from staylens.session import materialise, estimate_num_partitions
from staylens.study import CITIES, COMPARISON_PERIOD, WEATHER_PERIOD, Period


def classify_prices(df: DataFrame) -> DataFrame:
    """Parse each distinct ``price`` string and classify it as ok, missing or malformed."""
    price = col("price")
    status = (
        when(col("amount").isNotNull(), "ok")
        .when(is_malformed_price(price), "malformed")
        .otherwise("missing")
    )
    return (
        df.groupBy(price)
        .agg(count("*").alias("row_count"))
        .withColumn("amount", parse_money(price))
        .select(price, "amount", status.alias("status"), "row_count")
    )


def validate_calendar(calendar: DataFrame, listings: DataFrame) -> DataFrame:
    """Add a ``reason`` column with the first validation rule each row fails, or null if valid.

    Orphan ids are found first with a single-column scan, so the full rows are only joined to that
    small set.
    """
    known_ids = listings.select(col("id").alias("listing_id")).distinct()
    orphan_ids = (
        calendar.select("listing_id").distinct().join(known_ids, "listing_id", "anti")
    )
    orphan_ids = materialise(orphan_ids.withColumn("is_orphan", lit(True)))
    reason = (
        when(col("listing_id").isNull(), "no_listing_id")
        .when(~is_real_date(col("date")), "bad_date")
        .when(
            col("available").isNull() | ~col("available").isin(AVAILABLE, BOOKED),
            "bad_flag",
        )
        .when(is_malformed_price(col("price")), "bad_price")
        .when(col("is_orphan"), "unknown_listing")
    )
    joined_df = lookup_join(
        calendar, orphan_ids, "listing_id", "left", estimate_num_partitions(calendar)
    )
    return joined_df.select(*calendar.columns, reason.alias("reason"))


def audit_table_keys(
    df: DataFrame, key: Sequence[str], listings: DataFrame | None = None
) -> DataFrame:
    """Return a one-row summary of null keys, duplicate keys and rows with no ``listings`` match."""
    row_count = col("rows")
    has_null = array_contains(array(*[col(name).isNull() for name in key]), True)
    # Keys are nearly unique, so map-side aggregation would hold a whole input split in memory.
    key_counts = (
        df.select(*key)
        .repartition(estimate_num_partitions(df), *key)
        .groupBy(*key)
        .agg(count("*").alias("rows"))
        .select(row_count, has_null.alias("has_null"), lit(0).alias("orphans"))
    )
    if listings is not None:
        orphan_counts = (
            df.filter(col("listing_id").isNotNull())
            .groupBy("listing_id")
            .agg(count("*").alias("orphans"))
            .join(
                listings.select(col("id").alias("listing_id")).distinct(),
                "listing_id",
                "anti",
            )
        )
        key_counts = union_sources([key_counts, orphan_counts.select("orphans")])
    rows_per_non_null_key = when(~col("has_null"), row_count)
    return key_counts.agg(
        F.sum(row_count).alias("row_count"),
        F.sum(when(col("has_null"), row_count)).alias("null_key_rows"),
        count(rows_per_non_null_key).alias("distinct_keys"),
        count_if(rows_per_non_null_key > 1).alias("repeated_keys"),
        F.max(rows_per_non_null_key).alias("max_rows_per_key"),
        F.sum("orphans").alias("orphan_rows"),
    ).na.fill(0)


def weather_coverage_gaps(
    calendar: DataFrame,
    listings: DataFrame,
    weather_reports: DataFrame,
    markets: Sequence[str] = CITIES,
    period: Period = WEATHER_PERIOD,
) -> DataFrame:
    """Find city-days with missing, duplicate or empty weather reports, and count booked rows."""
    listing_markets = (
        listings.filter(col("market").isin(*markets)).select("id", "market").distinct()
    )
    booked_counts = aggregate_daily_totals(
        booked_rows(calendar, period), listing_markets, {"booked_rows": lit(1)}
    )
    report_counts = weather_reports.groupBy(
        col("city").alias("market"), col("report_date").alias("date")
    ).agg(count("*").alias("reports"), count("fahrenheit").alias("readings"))
    problem = (
        when(col("reports") == 0, "missing")
        .when(col("reports") > 1, "repeated")
        .when(col("readings") == 0, "no_temperature")
    )
    return (
        build_market_day_grid(calendar.sparkSession, markets, period)
        .join(report_counts, ["market", "date"], "left")
        .join(booked_counts, ["market", "date"], "left")
        .na.fill(0)
        .select(
            col("market").alias("city"),
            "date",
            problem.alias("problem"),
            "reports",
            "booked_rows",
        )
        .filter(col("problem").isNotNull())
    )


def reconcile_booking_marts(
    calendar: DataFrame, listings: DataFrame, period: Period = COMPARISON_PERIOD
) -> DataFrame:
    """Reconcile daily booked row counts before and after the join to listings.

    The join drops orphan rows and fans out on duplicate listing ids.
    """
    booked_df = booked_rows(calendar.filter(col("listing_id").isNotNull()), period)
    weekly_df = pack_weeks(booked_df, F.sum, {"rows": lit(1)})
    joined_df = weekly_df.join(
        deduplicate_with_counts(listings.select("id")), "listing_id", "left"
    )
    row_count = col("rows")
    match_count = zeroifnull("copies")
    return (
        unpack_weeks(joined_df, ["rows"])
        .groupBy("date")
        .agg(
            F.sum(row_count).alias("booked_rows"),
            F.sum(when(match_count == 0, row_count).otherwise(0)).alias("orphan_rows"),
            F.sum(row_count * greatest(match_count - 1, lit(0))).alias("extra_rows"),
            F.sum(row_count * match_count).alias("joined_rows"),
        )
    )
