"""Split a column of CSV text into records and fields.

Spark's ``from_csv`` needs one schema for the whole column and does not expose a record's field
count. These functions support files that each have their own header.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_substr,
    replace,
    split,
    substring,
    transform,
    when,
)

# Possessive quantifiers keep matching linear and avoid JVM stack overflows on long fields.
_QUOTED = r'"(?:[^"]++|"")*+"'
_UNQUOTED = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD = f"(?:{_QUOTED})?+{_UNQUOTED}"
_RECORD = rf"(?!\r?\n|\z){_FIELD}(?:,{_FIELD})*+"
_UNCLOSED_QUOTE = rf'\A(?:(?:{_QUOTED}[^,]*+|[^",][^,]*+)?+,)*+"(?:[^"]++|"")*+\z'


def split_records(content: Column | str) -> Column:
    """Split file content into records on unquoted LF or CRLF, skipping blank lines."""
    return regexp_extract_all(content, lit(_RECORD), 0)


def first_record(content: Column | str) -> Column:
    """Return the first record of a file, or null if it has none."""
    return regexp_substr(content, lit(_RECORD))


def ends_inside_quotes(line: Column) -> Column:
    """Check whether the first line of a record ends inside an unclosed quoted field."""
    return line.contains('"') & line.rlike(_UNCLOSED_QUOTE)


def split_fields(record: Column) -> Column:
    """Split a record into fields, unquoting them but leaving them otherwise unchanged."""
    unquoted_fields = transform(_extract_raw_fields(record), unquote)
    return when(record.contains('"'), unquoted_fields).otherwise(split(record, ","))


def split_raw_fields(record: Column) -> Column:
    """Split a record into raw fields, which the caller must pass to ``unquote``.

    Both support codegen, whereas the lambda in ``split_fields`` forces interpreted evaluation of
    the whole step.
    """
    return when(record.contains('"'), _extract_raw_fields(record)).otherwise(
        split(record, ",")
    )


def unquote(field: Column) -> Column:
    """Strip a quoted field's enclosing quotes and unescape its doubled quotes."""
    content = substring(field, 2, length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"')
    return when(is_quoted, replace(content, lit('""'), lit('"'))).otherwise(field)


def _extract_raw_fields(record: Column) -> Column:
    return regexp_extract_all(
        concat(record, lit(",")), lit(f"((?:{_QUOTED})?+[^,]*+),"), 1
    )
