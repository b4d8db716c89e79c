"""Arithmetic on temperatures, listing attributes and time."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    bround,
    date_from_unix_date,
    floor,
    trunc,
    try_divide,
    unix_seconds,
)

_SECONDS_PER_DAY = 86_400


def midpoint(high: Column, low: Column) -> Column:
    return (high + low) / 2


def fahrenheit_to_celsius(fahrenheit: Column) -> Column:
    """Convert to Celsius, unrounded. Marts group by this value, so keep the order of operations."""
    return ((fahrenheit - 32) * 5) / 9


def room_ratio(bathrooms: Column, bedrooms: Column) -> Column:
    """Return bathrooms per bedroom as a double, or null for a listing without bedrooms."""
    return try_divide(bathrooms.cast("double"), bedrooms)


def review_score(rating: Column, review_count: Column) -> Column:
    """Return a listing's rating weighted by its review count."""
    return rating * review_count


def round_half_even(value: Column, digits: int = 2) -> Column:
    """Round half to even (banker's rounding) to match the output of statistics packages."""
    return bround(value, digits)


def truncate_to_month(date: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date, "month")


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )
