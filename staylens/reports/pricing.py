"""Listing price reports: distributions, outliers, price history and a like-for-like index."""

import math
from collections.abc import Sequence
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    avg,
    bit_count,
    col,
    collect_list,
    count,
    grouping_id,
    inline,
    lit,
    log,
    size,
    sort_array,
    struct,
    substr,
    to_json,
    try_divide,
    weekday,
    when,
    zeroifnull,
)

from staylens.functions.evaluation import compute_once
from staylens.functions.measures import truncate_to_month
from staylens.functions.parsing import null_if_missing, parse_money
from staylens.operators.changes import build_state_versions
from staylens.operators.conform import missing_to_null
from staylens.operators.joins import lookup_join
from staylens.operators.quantiles import exact_quantiles
from staylens.operators.snapshots import (
    get_asking_prices,
    current_listings,
    filter_available_rows,
)
from staylens.schemas import NEIGHBOURHOOD_COLUMN
from staylens.session import cached, materialise, create_local_df
from staylens.study import CITIES

INDEX_BASE_MONTH = date(2016, 10, 1)

# Friday and Saturday, where Monday is 0.
_WEEKEND_NIGHTS = (4, 5)


def price_rollup(
    listings: DataFrame,
    levels: Sequence[str] = ("market", NEIGHBOURHOOD_COLUMN, "property_type"),
) -> DataFrame:
    """Roll up listed prices. ``depth`` distinguishes subtotals from groups with null keys."""
    totals = (
        missing_to_null(listings, levels)
        .withColumn("amount", parse_money(col("price")))
        .groupBy(*levels)
        .agg(
            count("*").alias("rows"),
            count("amount").alias("priced"),
            F.sum("amount").alias("dollars"),
            F.min("amount").alias("low"),
            F.max("amount").alias("high"),
        )
    )
    # A rollup of empty input has no grand total, so add a zero-count row to guarantee one.
    placeholder_df = create_local_df(listings.sparkSession, [(0,)], "rows bigint")
    return (
        totals.unionByName(placeholder_df, allowMissingColumns=True)
        .rollup(*levels)
        .agg(
            (len(levels) - bit_count(grouping_id())).alias("depth"),
            F.sum("rows").alias("row_count"),
            try_divide(F.sum("dollars"), F.sum("priced")).alias("avg_price"),
            F.min("low").alias("min_price"),
            F.max("high").alias("max_price"),
        )
        .filter((col("row_count") > 0) | (col("depth") == 0))
        .select("depth", *levels, "row_count", "avg_price", "min_price", "max_price")
    )


def compare_markets_by_segment(
    listings: DataFrame, markets: tuple[str, str] = CITIES
) -> DataFrame:
    """Compare two markets' listing counts and exact median prices per property and room type."""
    segment_cols = ["property_type", "room_type"]
    current_df = current_listings(listings, [*segment_cols, "price"], markets)
    medians = exact_quantiles(
        current_df, ["market", *segment_cols], "amount", {"median": 0.5}
    )

    def pivot_value(market: str, column: str) -> Column:
        return F.max(when(col("market") == market, col(column)))

    return medians.groupBy(*segment_cols).agg(
        *[
            zeroifnull(pivot_value(market, "n")).alias(f"{market.lower()}_listings")
            for market in markets
        ],
        *[
            pivot_value(market, "median").alias(f"{market.lower()}_median")
            for market in markets
        ],
        try_divide(*[pivot_value(market, "median") for market in markets]).alias(
            "price_ratio"
        ),
    )


def price_outliers(
    listings: DataFrame, markets: Sequence[str] = CITIES, iqr_multiplier: float = 1.5
) -> DataFrame:
    """Return listings priced more than ``iqr_multiplier`` times the IQR below Q1 or above Q3.

    Quartiles are computed per market and room type.
    """
    group_cols = ["market", "room_type"]
    current_df = current_listings(listings, ["room_type", "price"], markets)
    quartiles = exact_quantiles(
        current_df, group_cols, "amount", {"q1": 0.25, "q3": 0.75}
    )
    join_key = to_json(struct(*group_cols)).alias("peers")
    joined_df = lookup_join(
        current_df.select("*", join_key),
        materialise(quartiles.select(join_key, "q1", "q3")),
        "peers",
    )
    amount = col("amount")
    q1 = col("q1")
    q3 = col("q3")
    margin = iqr_multiplier * (q3 - q1)
    side = when(amount < q1 - margin, "low").when(amount > q3 + margin, "high")
    return joined_df.select(
        col("listing_id").alias("id"), *group_cols, amount, q1, q3, side.alias("side")
    ).filter(col("side").isNotNull())


def listing_price_history(listings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each listing's price and market."""
    state = struct(
        parse_money(col("price")).alias("amount"),
        null_if_missing(col("market")).alias("market"),
    )
    scrapes = listings.select("id", "scraped_at", "price", "market").distinct()
    versions = build_state_versions(
        scrapes.select("id", "scraped_at", state.alias("state")), ["id"]
    )
    return versions.select("id", "version", "state.*", "valid_from", "valid_to")


def asking_price_quantiles(
    calendar: DataFrame,
    listings: DataFrame,
    markets: Sequence[str] = CITIES,
    percents: Sequence[int] = (10, 25, 50, 75, 90, 99),
) -> DataFrame:
    """Compute asking price percentiles per market and month, without interpolation.

    Each listing has few distinct prices, so pre-aggregating by price string shrinks the calendar
    before it is joined or parsed. This is exact and cheaper than a quantile sketch.
    """
    histogram = (
        filter_available_rows(calendar)
        .groupBy("listing_id", truncate_to_month("date").alias("month"), "price")
        .agg(count("*").alias("offers"))
        .join(current_listings(listings, markets=markets), "listing_id")
        .withColumn("amount", compute_once(parse_money(col("price"))))
    )
    probabilities = {f"p{percent}": percent / 100 for percent in percents}
    quantiles = exact_quantiles(
        histogram,
        ["market", "month"],
        "amount",
        probabilities,
        weight="offers",
        interpolate=False,
    )
    unpivoted_df = quantiles.unpivot(
        ["market", "month", "n"], list(probabilities), "name", "price"
    )
    percent = substr("name", lit(2)).cast("int").alias("percent")
    return unpivoted_df.select("market", "month", percent, "n", "price")


def weekend_price_premium(
    calendar: DataFrame, listings: DataFrame, markets: Sequence[str] = CITIES
) -> DataFrame:
    """Average the listings' weekend-to-weekday asking price ratios per market and room type."""
    amount = col("amount")
    is_weekend = weekday("date").isin(*_WEEKEND_NIGHTS)
    return (
        get_asking_prices(calendar)
        .filter(amount > 0)
        .groupBy("listing_id")
        .agg(
            (avg(when(is_weekend, amount)) / avg(when(~is_weekend, amount))).alias(
                "ratio"
            )
        )
        .filter(col("ratio").isNotNull())
        .join(current_listings(listings, ["room_type"], markets), "listing_id")
        .groupBy("market", "room_type")
        .agg(count("*").alias("listings"), avg("ratio").alias("avg_ratio"))
    )


def like_for_like_price_index(
    calendar: DataFrame,
    listings: DataFrame,
    markets: Sequence[str] = CITIES,
    base_month: date = INDEX_BASE_MONTH,
) -> DataFrame:
    """Compute a monthly asking price index (base month = 100) that controls for listing mix.

    Fits the fixed-effects model ``log price = listing effect + month effect`` by least squares.
    Demeaning per listing removes the listing effects in Spark, leaving one equation per month to
    solve on the driver. Months not connected to the base month by shared listings get a null index.
    """
    listing_markets = current_listings(listings, markets=markets)
    months, equations = _build_normal_equations(
        _aggregate_availability_patterns(calendar, listing_markets)
    )
    rows = []
    for market in markets:
        market_equations = {
            months.index(row.month): row for row in equations if row.market == market
        }
        effects = _solve_month_effects(market_equations, base_month)
        rows += [
            (
                market,
                row.month,
                row.listings,
                100 * math.exp(effects[i]) if i in effects else None,
            )
            for i, row in market_equations.items()
        ]
    schema = "market string, month date, listings bigint, price_index double"
    return create_local_df(calendar.sparkSession, rows, schema)


def _aggregate_availability_patterns(
    calendar: DataFrame, listing_markets: DataFrame
) -> DataFrame:
    """Group listings available in the same ``months``, as their equation coefficients are equal.

    ``excess`` is the sum of the group's demeaned log prices for each ``month``.
    """
    monthly_log_prices = (
        get_asking_prices(calendar)
        .filter(col("amount") > 0)
        .groupBy("listing_id", truncate_to_month("date").alias("month"))
        .agg(log(avg("amount")).alias("value"))
    )
    # A listing has at most one row per calendar month, so the collected array stays small.
    by_listing = monthly_log_prices.groupBy("listing_id").agg(
        collect_list(struct("month", "value")).alias("cells"),
        avg("value").alias("mean"),
    )
    return (
        by_listing.join(listing_markets, "listing_id")
        .select(
            "market", "mean", sort_array("cells.month").alias("months"), inline("cells")
        )
        .groupBy("market", "months", "month")
        .agg(
            count("*").alias("listings"),
            F.sum(col("value") - col("mean")).alias("excess"),
        )
    )


def _build_normal_equations(patterns: DataFrame) -> tuple[list[date], list[Row]]:
    """Return the distinct months and one normal equation per market and month.

    Each equation's ``overlaps`` array holds its weighted listing overlap with every month.
    """
    with cached(patterns):
        months = [row.month for row in patterns.select("month").distinct().collect()]
        weight = col("listings") / size("months")
        overlaps = [
            F.sum(weight * array_contains("months", m).cast("int")) for m in months
        ]
        equations = patterns.groupBy("market", "month").agg(
            F.sum("listings").alias("listings"),
            F.sum("excess").alias("excess"),
            array(*overlaps).alias("overlaps"),
        )
        return months, equations.collect()


def _solve_month_effects(
    equations: dict[int, Row], base_month: date
) -> dict[int, float]:
    """Solve for the effects of months connected to the base month, keyed by ``overlaps`` index."""
    connected_months = [i for i, row in equations.items() if row.month == base_month]
    # Breadth-first search: the list acts as the queue and is extended during iteration.
    for i in connected_months:
        connected_months += [
            j
            for j in equations
            if equations[i].overlaps[j] > 0 and j not in connected_months
        ]
    free_months = connected_months[1:]
    overlaps = [[equations[i].overlaps[j] for j in free_months] for i in free_months]
    matrix = np.diag([equations[i].listings for i in free_months]) - overlaps
    effects = (
        np.linalg.solve(matrix, [equations[i].excess for i in free_months])
        if free_months
        else []
    )
    return dict(zip(connected_months, [0.0, *effects]))
