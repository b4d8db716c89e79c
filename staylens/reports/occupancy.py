"""Occupancy reports that count each night once, regardless of how often it was scraped.

All reports take raw tables. Scrapes are deduplicated by night first, which bounds each listing's
row count by the calendar length and prevents skew in joins and windows keyed by listing.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    floor,
    lag,
    last,
    lit,
    min_by,
    rank,
    regr_slope,
    shiftright,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from staylens.functions.measures import (
    fahrenheit_to_celsius,
    truncate_to_month,
    utc_day,
)
from staylens.functions.parsing import parse_money
from staylens.operators.changes import compute_daily_changes
from staylens.operators.conform import union_sources
from staylens.operators.grids import build_market_day_grid
from staylens.operators.moments import pearson, varies
from staylens.operators.snapshots import (
    NIGHT_KEY,
    current_listings,
    get_latest_weeks,
    aggregate_daily_temperatures,
    is_booked,
    unpack_nights,
    filter_valid_observations,
    encode_scrape_version,
)
from staylens.operators.weeks import pack_weeks, unpack_weeks, week_start
from staylens.schemas import BOOKED, NEIGHBOURHOOD_COLUMN
from staylens.session import estimate_num_partitions
from staylens.study import CITIES, COMPARISON_PERIOD, Period


def night_count_aggregates() -> list[Column]:
    """Return aggregate expressions for the total and booked night counts."""
    return [count("*").alias("nights"), count_if("booked").alias("booked_nights")]


def occupancy() -> Column:
    """Return the occupancy rate from the columns produced by ``night_count_aggregates``."""
    return (col("booked_nights") / col("nights")).alias("occupancy")


def daily_occupancy(
    calendar: DataFrame,
    listings: DataFrame,
    markets: Sequence[str] = CITIES,
    period: Period | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute night counts and occupancy per market, date and the listing columns in ``by``."""
    latest_listings = current_listings(listings, by, markets)
    return (
        unpack_nights(
            get_latest_weeks(calendar, period).join(latest_listings, "listing_id")
        )
        .groupBy("market", *by, "date")
        .agg(*night_count_aggregates())
        .select("*", occupancy())
    )


def occupancy_by_market_month(
    calendar: DataFrame, listings: DataFrame, markets: Sequence[str] = CITIES
) -> DataFrame:
    """Compute the listing count, night counts and occupancy rate per market and month."""
    return (
        unpack_nights(get_latest_weeks(calendar))
        .groupBy("listing_id", truncate_to_month("date").alias("month"))
        .agg(*night_count_aggregates())
        .join(current_listings(listings, markets=markets), "listing_id")
        .groupBy("market", "month")
        .agg(count("*").alias("listings"), *_sum_night_counts())
        .select("*", occupancy())
    )


def booked_moving_average(
    calendar: DataFrame,
    listings: DataFrame,
    markets: Sequence[str] = CITIES,
    period: Period = COMPARISON_PERIOD,
) -> DataFrame:
    """Count daily booked nights per market, with a 7-day mean and week-over-week change."""
    market_window = Window.partitionBy("market").orderBy("date")
    booked_nights = coalesce("booked_nights", lit(0))
    return (
        build_market_day_grid(calendar.sparkSession, markets, period)
        .join(
            daily_occupancy(calendar, listings, markets, period),
            ["market", "date"],
            "left",
        )
        .select(
            "market",
            "date",
            booked_nights.alias("booked_nights"),
            avg(booked_nights).over(market_window.rowsBetween(-6, 0)).alias("avg_7d"),
            (booked_nights - lag(booked_nights, 7).over(market_window)).alias(
                "change_7d"
            ),
        )
    )


def rising_neighbourhoods(
    calendar: DataFrame,
    listings: DataFrame,
    markets: Sequence[str] = CITIES,
    period: Period = COMPARISON_PERIOD,
) -> DataFrame:
    """Fit an unweighted least-squares trend to each neighbourhood's daily occupancy."""
    slope = regr_slope("occupancy", datediff("date", lit(period.first)))
    return (
        daily_occupancy(calendar, listings, markets, period, by=[NEIGHBOURHOOD_COLUMN])
        .filter(col(NEIGHBOURHOOD_COLUMN).isNotNull())
        .groupBy("market", NEIGHBOURHOOD_COLUMN)
        .agg(count("*").alias("days"), F.round(slope, 9).alias("slope_per_day"))
        .filter(col("days") >= 2)
    )


def neighbourhood_investment_ranking(
    calendar: DataFrame,
    listings: DataFrame,
    markets: Sequence[str] = CITIES,
    period: Period = COMPARISON_PERIOD,
) -> DataFrame:
    """Rank each market's neighbourhoods by revenue per listed night, at listed prices."""
    listing_prices = current_listings(
        listings, [NEIGHBOURHOOD_COLUMN, "price"], markets
    )
    revenue = F.sum(col("amount") * col("booked_nights"))
    rank_window = Window.partitionBy("market").orderBy(desc("revenue_per_night"))
    return (
        unpack_nights(get_latest_weeks(calendar, period))
        .groupBy("listing_id")
        .agg(*night_count_aggregates())
        .join(
            listing_prices.na.drop(subset=[NEIGHBOURHOOD_COLUMN, "amount"]),
            "listing_id",
        )
        .groupBy("market", NEIGHBOURHOOD_COLUMN)
        .agg(
            count("*").alias("listings"),
            (F.sum("booked_nights") / F.sum("nights")).alias("occupancy"),
            (revenue / F.sum("nights")).alias("revenue_per_night"),
        )
        .withColumn("market_rank", rank().over(rank_window))
    )


def temperature_booking_correlation(
    calendar: DataFrame,
    listings: DataFrame,
    weather_reports: DataFrame,
    markets: Sequence[str] = CITIES,
    period: Period = COMPARISON_PERIOD,
) -> DataFrame:
    """Compute the Pearson correlation and slope of daily occupancy on temperature per city."""
    celsius = fahrenheit_to_celsius(col("fahrenheit"))
    return (
        daily_occupancy(calendar, listings, markets, period)
        .join(aggregate_daily_temperatures(weather_reports), ["market", "date"])
        .groupBy(col("market").alias("city"))
        .agg(
            count("*").alias("days"),
            pearson("occupancy", celsius).alias("r"),
            when(varies(celsius), regr_slope("occupancy", celsius)).alias(
                "slope_per_degree"
            ),
        )
    )


def occupancy_by_temperature_band(
    calendar: DataFrame,
    listings: DataFrame,
    weather_reports: DataFrame,
    markets: Sequence[str] = CITIES,
) -> DataFrame:
    """Compute occupancy per city and five-degree Celsius band, labelled by its lower bound."""
    # A 5-degree Celsius band spans 9 Fahrenheit. Bin before converting to keep boundaries exact.
    band = (5 * floor((col("fahrenheit") - 32) / 9)).try_cast("int")
    return (
        daily_occupancy(calendar, listings, markets)
        .join(aggregate_daily_temperatures(weather_reports), ["market", "date"])
        .groupBy(col("market").alias("city"), band.alias("band_celsius"))
        .agg(count("*").alias("days"), *_sum_night_counts())
        .select("city", "band_celsius", "days", "nights", occupancy())
    )


def booked_streaks(calendar: DataFrame) -> DataFrame:
    """Return one row per streak of consecutive booked nights for each listing."""
    # Gaps and islands: the date minus the row number is constant within a streak.
    row_number = F.row_number().over(Window.partitionBy("listing_id").orderBy("date"))
    return (
        unpack_nights(get_latest_weeks(calendar).repartition("listing_id"))
        .filter("booked")
        .withColumn("streak", unix_date("date") - row_number)
        .groupBy("listing_id", "streak")
        .agg(
            F.min("date").alias("first_night"),
            F.max("date").alias("last_night"),
            count("*").alias("nights"),
        )
        .drop("streak")
    )


def listing_revenue_estimate(calendar: DataFrame) -> DataFrame:
    """Estimate each listing's revenue from its booked nights.

    Booked nights rarely have a price, so each uses its latest non-null scraped price. Missing
    prices are forward-filled from earlier nights, then back-filled from later nights.
    """
    amount = col("amount")
    scrape_time = shiftright("stamp", 1)
    last_price = F.max(when(amount.isNotNull(), struct(scrape_time, "amount")))[
        "amount"
    ]
    nights = (
        filter_valid_observations(calendar)
        .groupBy(*NIGHT_KEY, "price")
        .agg(F.max(encode_scrape_version()).alias("stamp"))
        # Only the pre-aggregated rows are sorted, and the window below needs the same ordering.
        .repartition("listing_id")
        .withColumn("amount", parse_money(col("price")))
        .groupBy(*NIGHT_KEY)
        .agg(is_booked(F.max("stamp")).alias("booked"), last_price.alias("amount"))
    )
    listing_window = Window.partitionBy("listing_id").orderBy("date")
    forward_filled_price = last(amount, ignorenulls=True).over(listing_window)
    # After the forward fill, null prices remain only before the listing's first priced night.
    unpriced_count = count_if(col("booked") & amount.isNull())
    first_price = min_by(amount, when(amount.isNotNull(), col("date")))
    priced_revenue = F.sum(when(col("booked"), amount))
    revenue = zeroifnull(priced_revenue) + zeroifnull(unpriced_count * first_price)
    return (
        nights.withColumn("amount", forward_filled_price)
        .groupBy("listing_id")
        .agg(
            *night_count_aggregates(),
            when(first_price.isNull(), unpriced_count)
            .otherwise(0)
            .alias("unpriced_nights"),
            revenue.alias("revenue"),
        )
    )


def booking_lead_times(
    calendar: DataFrame, listings: DataFrame, markets: Sequence[str] = CITIES
) -> DataFrame:
    """Count bookings and cancellations per market by whole weeks from scrape date to stay date."""
    state = {"state": (col("available") == BOOKED).cast("int")}
    num_partitions = estimate_num_partitions(calendar)
    observations = filter_valid_observations(calendar).withColumn(
        "scrape_day", utc_day("scraped_at")
    )
    # Repartition once so that packing the rows and comparing a day's scrapes share one shuffle.
    partitioned = observations.repartition(
        num_partitions, "listing_id", week_start("date"), "scrape_day"
    )
    scrapes = unpack_weeks(
        pack_weeks(partitioned, F.max, state, by=["scrape_day", "scraped_at"]), state
    )
    lead_weeks = floor(datediff("date", "scrape_day") / 7).cast("int")
    # Bookings and cancellations alternate, so a day's opening and closing states give the split.
    bookings = shiftright(col("changes") + col("closing") - col("opening"), 1)
    return (
        compute_daily_changes(scrapes, [*NIGHT_KEY, "week"], num_partitions)
        .filter(col("changes") > 0)
        .groupBy("listing_id", lead_weeks.alias("lead_weeks"))
        .agg(F.sum(bookings).alias("bookings"), F.sum("changes").alias("changes"))
        .join(current_listings(listings, markets=markets), "listing_id")
        .groupBy("market", "lead_weeks")
        .agg(
            F.sum("bookings").alias("bookings"),
            F.sum(col("changes") - col("bookings")).alias("cancellations"),
        )
    )


def occupancy_after_reviews(
    calendar: DataFrame, reviews: DataFrame, days: int = 30
) -> DataFrame:
    """Compute mean occupancy over the ``days`` nights after a review, by sentiment label.

    To avoid a range join, reviews are counted per listing and day and unioned with the calendar
    nights. The difference between two running totals then gives each review's night counts.
    """
    valid_reviews = reviews.na.drop(subset=list(NIGHT_KEY))
    review_counts = pack_weeks(
        valid_reviews, F.sum, {"reviews": lit(1)}, by=["sentiments"]
    )
    weeks = union_sources([get_latest_weeks(calendar), review_counts]).repartition(
        "listing_id"
    )
    timeline = unpack_weeks(weeks, ["stamp", "reviews"]).withColumns(
        {"day": unix_date("date"), "booked": is_booked(col("stamp"))}
    )
    listing_window = Window.partitionBy("listing_id").orderBy("day")

    def count_following_days(count_expr: Column) -> Column:
        total_at_end = count_expr.over(
            listing_window.rangeBetween(Window.unboundedPreceding, days)
        )
        return total_at_end - count_expr.over(
            listing_window.rangeBetween(Window.unboundedPreceding, 0)
        )

    weight = col("reviews")
    return (
        timeline.select(
            "sentiments",
            "reviews",
            count_following_days(count("booked")).alias("nights"),
            count_following_days(count_if("booked")).alias("booked_nights"),
        )
        .filter(weight.isNotNull() & (col("nights") > 0))
        .groupBy("sentiments")
        .agg(
            F.sum(weight).alias("reviews"),
            F.sum(weight * col("nights")).alias("night_pairs"),
            (F.sum(weight * occupancy()) / F.sum(weight)).alias("avg_occupancy"),
        )
    )


def _sum_night_counts() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("nights", "booked_nights")]
