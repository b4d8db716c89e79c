from datetime import date
from itertools import product

import pytest
from pyspark.sql.functions import col

from staylens.functions import measures, parsing
from staylens.functions.text import words
from staylens.session import create_local_df
from staylens.study import COMPARISON_PERIOD, WEATHER_PERIOD, Period
from tests.messy_tables import MALFORMED_DATES, MALFORMED_PRICES
from tests.support import at


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def evaluate(request, spark, settings):
    """Apply a column function to rows of arguments, with ANSI mode on and off."""
    settings("spark.sql.ansi.enabled", request.param)

    def apply(function, dtypes: str, rows: list) -> list:
        schema = ", ".join(f"c{i} {dtype}" for i, dtype in enumerate(dtypes.split()))
        tuples = [row if isinstance(row, tuple) else (row,) for row in rows]
        df = create_local_df(spark, tuples, schema)
        return [
            value for (value,) in df.select(function(*map(col, df.columns))).collect()
        ]

    return apply


def test_parse_money_strips_dollar_signs_and_commas(evaluate):
    prices = ["$1,250.00", "85", "-$3.50", "$0.00", "1$,2"]
    assert evaluate(parsing.parse_money, "string", prices) == [
        1250.0,
        85.0,
        -3.5,
        0.0,
        12.0,
    ]
    assert set(
        evaluate(parsing.parse_money, "string", [*MALFORMED_PRICES, "", None])
    ) == {None}


def test_missing_price_is_not_malformed(evaluate):
    prices = [None, "", "N/A", "$5", "free"]
    assert evaluate(parsing.is_malformed_price, "string", prices) == [False] * 4 + [
        True
    ]


def test_is_malformed_price_is_consistent_with_parse_money(evaluate):
    prices = [
        "".join(chars)
        for size in range(1, 6)
        for chars in product("$,-.1\n", repeat=size)
    ]
    amounts = evaluate(parsing.parse_money, "string", prices)
    assert evaluate(parsing.is_malformed_price, "string", prices) == [
        a is None for a in amounts
    ]


def test_parse_integer_rejects_overflow_and_extra_characters(evaluate):
    texts = [
        "007",
        "-9223372036854775808",
        "9223372036854775808",
        "2.0",
        " 1",
        "+1",
        "1\n",
    ]
    assert (
        evaluate(parsing.parse_integer, "string", texts) == [7, -(2**63)] + [None] * 5
    )


def test_parse_date_accepts_only_valid_iso_dates(evaluate):
    valid = ["2016-02-29", "0001-01-01", "1582-10-10"]
    assert evaluate(parsing.parse_date, "string", valid) == list(
        map(date.fromisoformat, valid)
    )
    invalid = [
        *MALFORMED_DATES,
        "2017-02-29",
        "+2016-01-01",
        "12016-01-01",
        "2016-01-1 ",
        "",
        None,
    ]
    assert set(evaluate(parsing.parse_date, "string", invalid)) == {None}
    assert set(evaluate(parsing.is_real_date, "string", invalid)) == {False}


def test_date_from_parts_returns_null_for_invalid_parts(evaluate):
    parts = [
        (2016, 2, 29),
        (2017, 2, 29),
        (2016, 13, 1),
        (2016, None, 1),
        (None, 1, 1),
        (-5, 1, 1),
    ]
    expected = [date(2016, 2, 29)] + [None] * 5
    assert evaluate(parsing.date_from_parts, "int int int", parts) == expected


def test_null_if_missing_matches_markers_exactly(evaluate):
    non_markers = ["na", " NA", "none", "0"]
    cleaned = evaluate(
        parsing.null_if_missing, "string", [*parsing.MISSING_MARKERS, *non_markers]
    )
    assert cleaned == [None] * len(parsing.MISSING_MARKERS) + non_markers


def test_converts_midpoint_temperature_to_celsius(evaluate):
    def midpoint_to_celsius(high, low):
        return measures.fahrenheit_to_celsius(measures.midpoint(high, low))

    readings = [(60.0, 40.0), (60.0, None), (71.0, 50.0)]
    assert evaluate(midpoint_to_celsius, "double double", readings) == [
        10.0,
        None,
        ((60.5 - 32) * 5) / 9,
    ]


def test_room_ratio_uses_float_division_and_handles_zero_divisor(evaluate):
    assert evaluate(measures.room_ratio, "int int", [(1, 2), (1, 0)]) == [0.5, None]


def test_ties_round_to_even(evaluate):
    rounded = evaluate(measures.round_half_even, "double", [0.125, 0.375, -0.126])
    assert rounded == [0.12, 0.38, -0.13]


def test_utc_day_truncates_timestamps_to_utc_dates(evaluate):
    timestamps = [
        at("2016-10-01"),
        at("2016-09-30T23:59:59.999999"),
        at("1969-12-31T23:00"),
    ]
    expected = [date(2016, 10, 1), date(2016, 9, 30), date(1969, 12, 31)]
    assert evaluate(measures.utc_day, "timestamp", timestamps) == expected


def test_period_bounds_are_inclusive(evaluate):
    days = [date(2016, 9, 5), date(2016, 9, 6), date(2017, 1, 2), date(2017, 1, 3)]
    assert evaluate(COMPARISON_PERIOD.contains, "date", days) == [
        False,
        True,
        True,
        False,
    ]
    days = [date(2015, 12, 31), date(2016, 1, 1), date(2018, 1, 1), date(2018, 1, 2)]
    assert evaluate(WEATHER_PERIOD.contains, "date", days) == [False, True, True, False]


def test_period_rejects_end_before_start():
    with pytest.raises(ValueError, match="before it starts"):
        Period(date(2016, 1, 2), date(2016, 1, 1))


def test_words_tokenizes_before_lowercasing(evaluate):
    texts = ["Isn't it 2nice, ÉMILE?", "İzmir", None]
    expected = [["isn", "t", "it", "nice", "émile"], ["İzmir".lower()], None]
    assert evaluate(words, "string", texts) == expected
