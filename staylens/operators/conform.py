"""Conform raw data to the schemas of the four warehouse tables."""

import functools
from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from staylens.functions.measures import fahrenheit_to_celsius, midpoint
from staylens.functions.parsing import (
    MISSING_MARKERS,
    date_from_parts,
    is_real_date,
    null_if_missing,
    parse_date,
)
from staylens.schemas import (
    LABELLED_REVIEW_SCHEMA,
    LISTING_SCHEMA,
    ROW_INDEX_COLUMN,
    quoted_col,
)
from staylens.study import WEATHER_PERIOD, Period


def union_sources(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return functools.reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )


def missing_to_null(
    df: DataFrame, columns: Collection[str], markers: Sequence[str] = MISSING_MARKERS
) -> DataFrame:
    """Replace NaN and missing-value markers in ``columns`` with null."""
    dtypes = {name: dtype for name, dtype in df.dtypes if name in columns}
    # Each literal costs several JVM calls, so build the list once and reuse it for all columns.
    literals = (
        [lit(marker) for marker in markers] if "string" in dtypes.values() else []
    )
    return df.withColumns(
        {
            name: null_if_missing(quoted_col(name), dtype, literals)
            for name, dtype in dtypes.items()
        }
    )


def drop_incomplete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null, NaN or missing-value marker in any of ``columns``."""
    return missing_to_null(df, columns).na.drop("any", subset=list(columns))


def filter_valid_dates(df: DataFrame, period: Period | None = None) -> DataFrame:
    """Keep rows with a valid ``date``, within ``period`` if given, and cast the column to date.

    ISO dates sort lexicographically, so the period filter is applied to the raw column and can be
    pushed down to the scan.
    """
    date_str = col("date").cast("string")
    if period:
        df = df.filter(
            date_str.between(period.first.isoformat(), period.last.isoformat())
        )
    return df.filter(is_real_date(date_str)).withColumn(
        "date", date_str.try_cast("date")
    )


def conform_listings(listings: DataFrame) -> DataFrame:
    """Select the 19 warehouse columns, cleaning only missing values. The price stays a string."""
    return missing_to_null(select_columns(listings, LISTING_SCHEMA), LISTING_SCHEMA)


def conform_calendar(calendar: DataFrame) -> DataFrame:
    """Clean missing values and parse ``date``, keeping all rows and columns.

    Malformed dates become null.
    """
    cleaned_df = missing_to_null(calendar, ["available", "price"])
    return cleaned_df.withColumn("date", parse_date(col("date")))


def conform_reviews(reviews: DataFrame) -> DataFrame:
    """Select the labelled review columns, except ``comments``, and clean missing values."""
    columns = [name for name in LABELLED_REVIEW_SCHEMA if name != "comments"]
    return missing_to_null(select_columns(reviews, columns), columns)


def weather_reports(boston: DataFrame, seattle: DataFrame) -> DataFrame:
    """Union both cities' reports, adding ``city``, ``report_date`` and ``fahrenheit`` columns.

    Boston provides date parts and a mean temperature; Seattle provides a date string, a high and a
    low. Reports with an invalid date or a missing reading are kept, with null in that column.
    """
    boston_columns = {
        "city": lit("Boston"),
        "report_date": date_from_parts(col("year"), col("month"), col("day")),
        "fahrenheit": col("avg_temp_f"),
    }
    seattle_columns = {
        "city": lit("Seattle"),
        "report_date": parse_date(col("date")),
        "fahrenheit": midpoint(col("tmax"), col("tmin")),
    }
    reports = union_sources(
        [boston.withColumns(boston_columns), seattle.withColumns(seattle_columns)]
    )
    return missing_to_null(reports, ["fahrenheit"])


def conform_weather(reports: DataFrame, period: Period = WEATHER_PERIOD) -> DataFrame:
    """Filter the output of ``weather_reports`` to ``period`` and convert it to Celsius.

    Duplicate dates are kept and missing dates are not filled.
    """
    celsius = fahrenheit_to_celsius(col("fahrenheit"))
    period_df = reports.filter(period.contains(col("report_date")))
    converted_df = period_df.withColumns(
        {"date": col("report_date"), "avg_temp_in_celsius": celsius}
    )
    return select_columns(converted_df, ["date", "avg_temp_in_celsius", "city"])


def select_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select ``columns`` in order, preceded by the row index column if present."""
    return df.select(
        *([ROW_INDEX_COLUMN] if ROW_INDEX_COLUMN in df.columns else []), *columns
    )
