"""Strict parsers for raw string values.

Each returns null for unparseable input, so one bad value never fails a load. None trims whitespace
or normalises case, so values that need cleaning show up in the data quality reports.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import format_string, isnan, lit, replace, when

# Placeholder strings that spreadsheet and DataFrame exports write for missing values.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_INTEGER = r"\A-?[0-9]+\z"
_DECIMAL = r"\A-?[0-9]+(?:\.[0-9]+)?\z"
# A plain decimal with dollar signs and commas anywhere in it.
_MONEY = r"\A[$,]*+-?[$,]*+[0-9][0-9$,]*+(?:\.[$,]*+[0-9][0-9$,]*+)?\z"
_SCIENTIFIC = r"\A-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?\z"
_NUMBER = (
    r"(?i)\A *[+-]?(?:(?:[0-9]++\.?[0-9]*|\.[0-9]+)(?:e[+-]?[0-9]+)?|inf|infinity) *\z"
)


def is_missing_marker(
    value: Column,
    kind: str = "string",
    markers: Sequence[str | Column] = MISSING_MARKERS,
) -> Column:
    """Check whether a value of the Spark type ``kind`` is NaN or a missing-value marker."""
    if kind == "string":
        return value.isin(*markers)
    return isnan(value) if kind in ("float", "double") else lit(False)


def null_if_missing(
    value: Column,
    kind: str = "string",
    markers: Sequence[str | Column] = MISSING_MARKERS,
) -> Column:
    """Replace NaN and missing-value markers with null."""
    if kind not in ("string", "float", "double"):
        return value
    return when(~is_missing_marker(value, kind, markers), value)


def parse_integer(text: Column) -> Column:
    """Parse ASCII digits with an optional minus sign as a 64-bit integer."""
    return when(text.rlike(_INTEGER), text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """Parse a plain decimal such as ``-12.5``: no exponent, plus sign, whitespace or bare point."""
    return when(text.rlike(_DECIMAL), text.try_cast("double"))


def parse_scientific(text: Column) -> Column:
    """Parse a plain decimal with an optional exponent."""
    return when(text.rlike(_SCIENTIFIC), text.try_cast("double"))


def parse_number(text: Column) -> Column:
    """Parse any common number format. A plain cast would also accept ``1D`` and ``0x1p3``."""
    return when(text.rlike(_NUMBER), text.try_cast("double"))


def strip_chars(text: Column, chars: str) -> Column:
    """Remove all occurrences of ``chars``. Faster than ``translate`` for a few characters."""
    for char in chars:
        text = replace(text, lit(char))
    return text


def parse_money(text: Column) -> Column:
    """Parse a price such as ``$1,250.00`` into its numeric amount."""
    return parse_decimal(strip_chars(text, "$,"))


def is_malformed_price(text: Column) -> Column:
    """Check whether a price is present but unparseable. A missing price is not malformed."""
    return text.isNotNull() & ~text.rlike(_MONEY) & ~is_missing_marker(text)


def is_real_date(text: Column) -> Column:
    """Check whether the text is a valid date in exactly ``yyyy-MM-dd`` format. Never returns null.

    Spark's cast also accepts ``2016``, ``2016-1-5`` and trailing text. Casting back to a string
    rejects those more cheaply than a regular expression. The lower bound rules out year zero
    and signed years.
    """
    is_valid = (text >= "0001") & (text.try_cast("date").cast("string") == text)
    return is_valid.eqNullSafe(True)


def parse_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` string as a date."""
    return when(is_real_date(text), text.try_cast("date"))


def date_from_parts(year: Column, month: Column, day: Column) -> Column:
    """Build a date from its parts, or return null if a part is missing or the date is invalid."""
    return parse_date(format_string("%04d-%02d-%02d", year, month, day))


def parse_as(text: Column, kind: str) -> Column:
    """Parse raw text as a ``string``, ``bigint``, ``double`` or ``date``."""
    parsers = {
        "string": null_if_missing,
        "bigint": parse_integer,
        "double": parse_decimal,
        "date": parse_date,
    }
    return parsers[kind](text)
