"""Data marts updated incrementally from streams of scrapes, reviews and weather reports.

Each converges to its batch equivalent, regardless of arrival order, batching or restarts.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    count_if,
    date_sub,
    explode,
    try_divide,
    weekday,
    year,
    zeroifnull,
)

from staylens.functions.measures import fahrenheit_to_celsius, truncate_to_month
from staylens.operators.conform import conform_calendar, union_sources
from staylens.operators.snapshots import (
    NIGHT_KEY,
    booked_rows,
    current_listings,
    is_booked,
    filter_valid_observations,
    encode_scrape_version,
)
from staylens.reports.marts import asking_price_totals
from staylens.reports.occupancy import occupancy
from staylens.reports.reviews import count_labels
from staylens.session import cached
from staylens.sources.delivery_log import DeliveryLog
from staylens.sources.merge_table import MergeTable
from staylens.streaming.job import (
    StreamJob,
    merge_batch_totals,
    accumulate_batch_totals,
)
from staylens.study import CITIES, COMPARISON_PERIOD, Period


def booked_by_day(
    calendar: DataFrame, base_dir: str, period: Period = COMPARISON_PERIOD
) -> StreamJob:
    """Track the booked row count and latest scrape time per day. State is one row per day."""
    schema = {
        "date": "date",
        "amount_of_listings": "bigint",
        "last_scraped_at": "timestamp",
    }
    table = MergeTable(
        calendar.sparkSession,
        f"{base_dir}/mart",
        schema,
        ["date"],
        truncate_to_month("date"),
    )
    daily_bookings = (
        booked_rows(calendar, period)
        .groupBy("date")
        .agg(
            count("listing_id").alias("amount_of_listings"),
            F.max("scraped_at").alias("last_scraped_at"),
        )
    )

    def upsert_batch(changed_days: DataFrame, _: int) -> None:
        with cached(changed_days):
            table.upsert(changed_days)

    return StreamJob(
        daily_bookings.writeStream.outputMode("update").foreachBatch(upsert_batch),
        base_dir,
        table.read,
    )


def asking_price_by_day(
    calendar: DataFrame,
    listings: DataFrame,
    base_dir: str,
    markets: Sequence[str] = CITIES,
) -> StreamJob:
    """Track the mean asking price of available nights per day and city, using static listings."""
    schema = {
        "date": "date",
        "city": "string",
        "dollars": "double",
        "priced_pairs": "bigint",
    }
    keys = ["date", "city"]
    table = MergeTable(
        calendar.sparkSession,
        f"{base_dir}/mart",
        schema,
        keys,
        truncate_to_month("date"),
    )
    writer = accumulate_batch_totals(
        conform_calendar(calendar.select(*NIGHT_KEY, "available", "price")),
        lambda batch_df: asking_price_totals(batch_df, listings, markets),
        table,
    )
    avg_price = try_divide("dollars", "priced_pairs").alias("avg_price_in_usd")
    return StreamJob(
        writer, base_dir, lambda: table.read().select(*keys, "priced_pairs", avg_price)
    )


def booked_by_weather(
    calendar: DataFrame,
    weather_reports: DataFrame,
    listings: DataFrame,
    base_dir: str,
    markets: Sequence[str] = CITIES,
    period: Period = COMPARISON_PERIOD,
) -> StreamJob:
    """Track the booked row count and mean temperature per day and city, from two streams.

    A stream-stream join would keep every booking in state until its weather report arrived.
    Instead, both streams update the same stored (date, city) row, which appears in the result once
    it has both bookings and readings.
    """
    schema = {
        "date": "date",
        "city": "string",
        "booked_rows": "bigint",
        "degrees": "double",
        "readings": "bigint",
    }
    keys = ["date", "city"]
    table = MergeTable(
        calendar.sparkSession,
        f"{base_dir}/mart",
        schema,
        keys,
        truncate_to_month("date"),
    )
    readings = weather_reports.select(
        F.col("report_date").alias("date"), "city", "fahrenheit"
    )
    combined_stream = union_sources(
        [
            booked_rows(calendar, period).select(*NIGHT_KEY),
            readings.filter(period.contains(F.col("date"))),
        ]
    )

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        return (
            batch_df.groupBy("listing_id", *keys)
            .agg(
                count("listing_id").alias("booked_rows"),
                F.sum("fahrenheit").alias("degrees"),
                count("fahrenheit").alias("readings"),
            )
            .join(current_listings(listings, markets=markets), "listing_id", "left")
            .groupBy("date", coalesce("city", "market").alias("city"))
            .agg(*[F.sum(name).alias(name) for name in schema if name not in keys])
            .filter(F.col("city").isNotNull())
        )

    def read_result() -> DataFrame:
        avg_celsius = fahrenheit_to_celsius(F.col("degrees") / F.col("readings"))
        matched_df = table.read().filter(
            (F.col("booked_rows") > 0) & (F.col("readings") > 0)
        )
        return matched_df.select(
            *keys, "booked_rows", avg_celsius.alias("avg_temp_in_celsius")
        )

    return StreamJob(
        accumulate_batch_totals(combined_stream, aggregate_batch, table),
        base_dir,
        read_result,
    )


def sentiment_windows(
    reviews: DataFrame,
    listings: DataFrame,
    base_dir: str,
    markets: Sequence[str] = CITIES,
    window_weeks: int = 4,
) -> StreamJob:
    """Track each market's share of negative reviews in sliding windows starting every Monday."""
    schema = {
        "market": "string",
        "window_start": "date",
        "reviews": "bigint",
        "negative": "bigint",
    }
    keys = ["market", "window_start"]
    table = MergeTable(
        reviews.sparkSession, f"{base_dir}/mart", schema, keys, year("window_start")
    )
    week_start = date_sub("date", weekday("date")).alias("monday")
    window_starts = array(
        *[date_sub("monday", 7 * offset) for offset in range(window_weeks)]
    )

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        return (
            count_labels(batch_df, week_start)
            .join(current_listings(listings, markets=markets), "listing_id")
            .withColumn("window_start", explode(window_starts))
            .groupBy(*keys)
            .agg(F.sum("reviews").alias("reviews"), F.sum("negative").alias("negative"))
        )

    dated_reviews = reviews.filter(F.col("date").isNotNull()).select(
        *NIGHT_KEY, "sentiments"
    )
    negative_share = (F.col("negative") / F.col("reviews")).alias("negative_share")
    writer = accumulate_batch_totals(dated_reviews, aggregate_batch, table)
    return StreamJob(writer, base_dir, lambda: table.read().select("*", negative_share))


def current_occupancy(
    calendar: DataFrame, base_dir: str, compact_after: int = 360
) -> StreamJob:
    """Track total and booked nights per day, using the latest scrape of each night.

    Each batch appends only new or updated nights to ``nights``, along with the version they
    replace, and adds the deltas to ``days``. Both writes are keyed by batch ID, so replays are
    idempotent. ``nights`` is compacted every ``compact_after`` batches.
    """
    spark = calendar.sparkSession
    version = F.col("stamp")
    prev_version = F.col("before")

    def get_latest_versions(df: DataFrame) -> DataFrame:
        max_exprs = [F.max(name).alias(name) for name in ("stamp", "before")]
        return df.groupBy(*NIGHT_KEY).agg(*max_exprs)

    night_schema = {
        "listing_id": "bigint",
        "date": "date",
        "stamp": "bigint",
        "before": "bigint",
    }
    day_schema = {"date": "date", "nights": "bigint", "booked_nights": "bigint"}
    nights_log = DeliveryLog(
        spark, f"{base_dir}/nights", night_schema, get_latest_versions
    )
    days_table = MergeTable(
        spark, f"{base_dir}/days", day_schema, ["date"], year("date")
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            min_date, max_date = batch_df.agg(F.min("date"), F.max("date")).first()
            existing_df = (
                nights_log.unresolved()
                .filter(F.col("date").between(min_date, max_date))
                .join(batch_df.select("listing_id").distinct(), "listing_id", "semi")
                .select(*NIGHT_KEY, version.alias("before"))
            )
            updates_df = get_latest_versions(
                union_sources([batch_df, existing_df])
            ).filter(prev_version.isNull() | (version > prev_version))
            changed_df = nights_log.append(updates_df, f"batch-{batch_id}")
        booked, was_booked = (
            is_booked(col).cast("int") for col in (version, prev_version)
        )
        daily_deltas = changed_df.groupBy("date").agg(
            count_if(prev_version.isNull()).alias("nights"),
            F.sum(booked - zeroifnull(was_booked)).alias("booked_nights"),
        )
        merge_batch_totals(days_table, daily_deltas, batch_id)
        if nights_log.deliveries_to_compact() >= compact_after:
            nights_log.compact()

    versioned_df = filter_valid_observations(calendar).select(
        *NIGHT_KEY, encode_scrape_version().alias("stamp")
    )
    writer = versioned_df.writeStream.foreachBatch(write_batch)
    return StreamJob(
        writer, base_dir, lambda: days_table.read().select("*", occupancy())
    )
