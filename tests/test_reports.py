"""Tests for reports without reference SQL: approximations, the price index and column profiling."""

import math
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from staylens.functions.parsing import MISSING_MARKERS
from staylens.plans import pricing, quality, sketches
from staylens.reports.pricing import like_for_like_price_index
from staylens.schemas import RAW_TABLE_SCHEMAS
from tests.support import run_duckdb_query, assert_rows_equal, create_raw_table

OCTOBER = date(2016, 10, 1)


@pytest.fixture(params=["medium", "messy", "empty"])
def source(request):
    """Return the medium, messy or empty dataset.

    The medium one is large enough for sketches to approximate. The messy one runs with
    broadcast joins disabled.
    """
    if request.param == "messy":
        request.getfixturevalue("no_broadcast")
    return request.getfixturevalue(request.param)


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def test_approx_distinct_reviewers(source):
    exact_counts = run_duckdb_query(
        source,
        """SELECT market, year(date), count(*), count(DISTINCT reviewer_id)
           FROM reviews JOIN city_listings USING (listing_id)
           WHERE date IS NOT NULL AND reviewer_id IS NOT NULL
           GROUP BY market, ROLLUP (year(date))""",
    )
    rows = sketches.approx_distinct_reviewers(source.spark, source.folder).collect()
    assert {row[:3]: row[3] for row in rows} == {
        row[:3]: approx_count(row[3]) for row in exact_counts
    }


def test_rolling_booked_listings(source):
    booked_ids = defaultdict(set)
    query = """SELECT DISTINCT market, date, listing_id
               FROM calendar_rows JOIN city_listings USING (listing_id) WHERE available = 'f'"""
    for market, day, listing_id in run_duckdb_query(source, query):
        booked_ids[market, day].add(listing_id)
    expected = {
        (market, day): approx_count(
            len(
                {
                    booked_id
                    for lag in range(28)
                    for booked_id in booked_ids[market, day - timedelta(lag)]
                }
            )
        )
        for market in ("Boston", "Seattle")
        for day in (date(2016, 9, 6) + timedelta(n) for n in range(119))
    }
    rows = sketches.approx_booked_listings_rolling(
        source.spark, source.folder
    ).collect()
    assert {(row.market, row.date): row.listings for row in rows} == expected


def test_price_quantiles_have_rank_error_within_one_percent(source):
    query = """SELECT market, date_trunc('month', date)::DATE, list(o.amount)
               FROM observations o JOIN city_listings USING (listing_id)
               WHERE available = 't' AND o.amount IS NOT NULL GROUP BY ALL"""
    groups = {row[:2]: np.array(row[2]) for row in run_duckdb_query(source, query)}
    rows = sketches.approx_price_quantiles(source.spark, source.folder).collect()
    percentiles = (10, 25, 50, 75, 90, 99)
    assert sorted(row[:3] for row in rows) == sorted(
        (*g, p) for g in groups for p in percentiles
    )
    for row in rows:
        amounts = groups[row.market, row.month]
        assert row.n == len(amounts)
        assert 100 * np.mean(amounts < row.price) <= row.percent + 1
        assert 100 * np.mean(amounts <= row.price) >= row.percent - 1


def test_frequent_words(source):
    exact_counts = run_duckdb_query(
        source,
        r"""SELECT source_city, word, count(*), sum(count(*)) OVER (PARTITION BY source_city),
                   word IN (SELECT token FROM sentiment_lexicon)
            FROM (SELECT source_city, lower(unnest(regexp_extract_all(comments, '\p{L}+'))) AS word
                  FROM reviews)
            GROUP BY source_city, word""",
    )
    rows = sketches.approx_frequent_words(source.spark, source.folder).collect()
    actual = {row[:2]: row[2:] for row in rows}
    for city, word, count, total, in_lexicon in exact_counts:
        if count >= 0.005 * total or (city, word) in actual:
            assert count >= 0.004 * total
            assert actual.pop((city, word)) == (
                pytest.approx(count, abs=0.001 * total),
                in_lexicon,
            )
    assert not actual


def test_price_index_matches_two_way_fixed_effects_fit(tables):
    panel = run_duckdb_query(
        tables,
        """SELECT market, listing_id, date_trunc('month', date)::DATE, ln(avg(o.amount))
           FROM observations o JOIN city_listings USING (listing_id)
           WHERE available = 't' AND o.amount > 0 GROUP BY ALL""",
    )
    expected = []
    for market in {row[0] for row in panel}:
        _, ids, months, log_prices = zip(*(row for row in panel if row[0] == market))
        levels = [*set(months), *set(ids)]
        dummies = [
            [float(level in key) for level in levels] for key in zip(ids, months)
        ]
        effects = dict(zip(levels, np.linalg.lstsq(dummies, log_prices)[0]))
        expected += [
            (
                market,
                month,
                months.count(month),
                100 * math.exp(effects[month] - effects[OCTOBER]),
            )
            for month in set(months)
        ]
    assert_rows_equal(
        pricing.like_for_like_price_index(tables.spark, tables.folder), expected
    )


def test_price_index_is_null_for_months_not_connected_to_base_month(spark):
    connected_prices = [(1, 10, 100), (1, 11, 110), (2, 11, 50), (2, 12, 100)]
    prices = [*connected_prices, (3, 8, 9), (3, 9, 7), (4, 11, 5)]
    calendar_rows = [
        {
            "listing_id": i,
            "date": f"2016-{month:02}-15",
            "available": "t",
            "price": f"${amount}",
        }
        for i, month, amount in prices
    ]
    listing_rows = [
        {"id": i, "market": "Seattle" if i == 4 else "Boston"} for i in (1, 2, 3, 4)
    ]
    index_df = like_for_like_price_index(
        create_raw_table(spark, "calendar_nights", calendar_rows),
        create_raw_table(spark, "listings", listing_rows),
    )
    boston_index = [
        (8, 1, None),
        (9, 1, None),
        (10, 1, 100.0),
        (11, 2, 110.0),
        (12, 1, 220.0),
    ]
    expected = [
        ("Boston", date(2016, month, 1), n, value) for month, n, value in boston_index
    ]
    assert_rows_equal(index_df, [*expected, ("Seattle", date(2016, 11, 1), 1, None)])


def test_column_profile(tables):
    expected = []
    for table in ("listings", "calendar_nights", "reviews"):
        for column, values in tables[table].toArrow().to_pydict().items():
            non_null = [value for value in values if value is not None]
            marker_count = sum(
                value != value or value in MISSING_MARKERS for value in non_null
            )
            data_type = RAW_TABLE_SCHEMAS[table][column]
            expected.append(
                (table, column, data_type, len(values), len(non_null), marker_count)
            )
    assert_rows_equal(quality.profile_columns(tables.spark, tables.folder), expected)
