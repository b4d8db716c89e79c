"""Test occupancy, pricing and audit reports against hand-computed results on synthetic data."""

from datetime import date

import pytest

from staylens.operators.conform import weather_reports
from staylens.reports import occupancy, pricing, quality
from staylens.schemas import NEIGHBOURHOOD_COLUMN
from staylens.study import Period
from tests.support import assert_rows_equal, at, create_raw_table

THU, FRI, SAT = (date(2016, 10, day) for day in (6, 7, 8))
TEST_PERIOD = Period(THU, SAT)
EARLY, LATE = at("2016-09-01"), at("2016-09-29")


@pytest.fixture(scope="module")
def listings(spark):
    """Return listings where listing 1 has a price increase and listing 3 has no calendar rows."""
    rows = [
        (1, "$80", "Boston", "Hill", EARLY),
        (1, "$100", "Boston", "Hill", LATE),
        (2, "$60", "Boston", "Port", EARLY),
        (3, "$40", "Seattle", "Hill", EARLY),
    ]
    columns = "id", "price", "market", NEIGHBOURHOOD_COLUMN, "scraped_at"
    defaults = {"property_type": "Flat", "room_type": "Entire"}
    return create_raw_table(
        spark, "listings", [defaults | dict(zip(columns, row)) for row in rows]
    )


@pytest.fixture(scope="module")
def calendar(spark):
    """Return calendar rows from two scrapes.

    In the latest state, listing 1 is booked on Friday and Saturday, listing 2 on Saturday,
    and listing 9 (missing from the listings table) on Thursday.
    """
    rows = [
        (1, THU, "f", None, EARLY),
        (1, THU, "t", "$100", LATE),
        (1, FRI, "t", "$150", EARLY),
        (1, FRI, "f", None, LATE),
        (1, SAT, "f", None, EARLY),
        (2, THU, "t", "$50", EARLY),
        (2, FRI, "t", "$50", EARLY),
        (2, SAT, "f", None, EARLY),
        (9, THU, "f", None, EARLY),
    ]
    columns = "listing_id", "date", "available", "price", "scraped_at"
    records = [dict(zip(columns, row)) | {"date": row[1].isoformat()} for row in rows]
    return create_raw_table(spark, "calendar_nights", records)


@pytest.fixture(scope="module")
def weather(spark):
    """Return Boston weather averaging 0, 5 and 10 degrees Celsius, with two Saturday readings."""
    readings = [(6, 32.0), (7, 41.0), (8, 48.0), (8, 52.0)]
    rows = [
        {"year": 2016, "month": 10, "day": day, "avg_temp_f": temp_f}
        for day, temp_f in readings
    ]
    return weather_reports(
        create_raw_table(spark, "weather_boston", rows),
        create_raw_table(spark, "weather_seattle", []),
    )


def test_monthly_occupancy_counts_each_night_once(calendar, listings):
    result = occupancy.occupancy_by_market_month(calendar, listings)
    assert_rows_equal(result, [("Boston", date(2016, 10, 1), 2, 6, 3, 0.5)])


def test_moving_average(calendar, listings):
    result = occupancy.booked_moving_average(
        calendar, listings, ["Boston"], TEST_PERIOD
    ).drop("market")
    assert_rows_equal(
        result, [(THU, 0, 0.0, None), (FRI, 1, 0.5, None), (SAT, 2, 1.0, None)]
    )


def test_neighbourhood_trends_and_ranks(calendar, listings):
    trends = occupancy.rising_neighbourhoods(calendar, listings).drop("market")
    assert_rows_equal(trends, [("Hill", 3, 0.5), ("Port", 3, 0.5)])
    ranks = occupancy.neighbourhood_investment_ranking(calendar, listings).drop(
        "market"
    )
    assert_rows_equal(
        ranks, [("Hill", 1, 2 / 3, 200 / 3, 1), ("Port", 1, 1 / 3, 20.0, 2)]
    )


def test_occupancy_correlates_with_temperature(calendar, listings, weather):
    result = occupancy.temperature_booking_correlation(calendar, listings, weather)
    assert_rows_equal(result, [("Boston", 3, 1.0, 0.1)])
    bands = occupancy.occupancy_by_temperature_band(calendar, listings, weather).drop(
        "city"
    )
    assert_rows_equal(bands, [(0, 1, 2, 0.0), (5, 1, 2, 0.5), (10, 1, 2, 1.0)])


def test_booked_streaks(calendar):
    expected = [(1, FRI, SAT, 2), (2, SAT, SAT, 1), (9, THU, THU, 1)]
    assert_rows_equal(occupancy.booked_streaks(calendar), expected)


def test_revenue_estimate_uses_last_observed_price(calendar):
    expected = [(1, 3, 2, 0, 300.0), (2, 3, 1, 0, 50.0), (9, 1, 1, 1, 0.0)]
    assert_rows_equal(occupancy.listing_revenue_estimate(calendar), expected)


def test_lead_times_count_bookings_and_cancellations_by_week(calendar, listings):
    assert_rows_equal(
        occupancy.booking_lead_times(calendar, listings), [("Boston", 1, 1, 1)]
    )


def test_occupancy_after_reviews(spark, calendar):
    rows = [(1, "positive"), (2, "positive"), (2, "negative"), (3, "neutral")]
    reviews = [{"listing_id": i, "date": THU, "sentiments": label} for i, label in rows]
    labelled_df = create_raw_table(spark, "labelled_reviews", reviews)
    result = occupancy.occupancy_after_reviews(calendar, labelled_df)
    assert_rows_equal(result, [("positive", 2, 4, 0.75), ("negative", 1, 2, 0.5)])


def test_weekend_premium_is_mean_of_per_listing_ratios(calendar, listings):
    assert_rows_equal(
        pricing.weekend_price_premium(calendar, listings),
        [("Boston", "Entire", 2, 1.25)],
    )


def test_rollup_uses_all_scrapes_and_segment_medians_use_latest(listings):
    expected = [
        (0, None, 4, 70.0, 40.0, 100.0),
        (1, "Boston", 3, 80.0, 60.0, 100.0),
        (1, "Seattle", 1, 40.0, 40.0, 40.0),
    ]
    assert_rows_equal(pricing.price_rollup(listings, ["market"]), expected)
    segments = pricing.compare_markets_by_segment(listings)
    assert_rows_equal(segments, [("Flat", "Entire", 2, 1, 80.0, 40.0, 2.0)])


def test_outliers_are_strictly_outside_iqr_fences(spark):
    prices = enumerate([30, 60, 60, 70, 70, 80, 80, 110, 111])
    rows = [{"id": i, "market": "Boston", "price": f"${price}"} for i, price in prices]
    result = pricing.price_outliers(create_raw_table(spark, "listings", rows))
    assert_rows_equal(result, [(8, "Boston", None, 111.0, 60.0, 80.0, "high")])


def test_price_history(listings):
    result = (
        pricing.listing_price_history(listings).filter("id = 1").drop("id", "market")
    )
    assert_rows_equal(result, [(1, 80.0, EARLY, LATE), (2, 100.0, LATE, None)])


def test_key_audit(calendar, listings):
    audit = quality.audit_table_keys(calendar, ["listing_id", "date"], listings)
    assert_rows_equal(audit, [(9, 0, 7, 2, 2, 1)])


def test_weather_gaps(calendar, listings, weather):
    gaps = quality.weather_coverage_gaps(
        calendar, listings, weather, period=Period(FRI, SAT)
    )
    missing = [("Seattle", day, "missing", 0, 0) for day in (FRI, SAT)]
    assert_rows_equal(gaps, [("Boston", SAT, "repeated", 2, 2), *missing])


def test_reconciliation_reports_orphan_rows_and_join_fanout(calendar, listings):
    expected = [(THU, 2, 1, 1, 2), (FRI, 1, 0, 1, 2), (SAT, 2, 0, 1, 3)]
    assert_rows_equal(quality.reconcile_booking_marts(calendar, listings), expected)
