"""Read CSV files with a header by column name, and write them so that any text round-trips.

Spark's defaults silently corrupt such files: a backslash escapes quotes, whitespace is trimmed on
write, and both a declared schema and additional files are matched by position. Its reader also
supports only one line ending per file, drops extra fields, and cannot split a file with multiline
fields. A path may be a single file or a directory of part files with the same header.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    format_string,
    get,
    left,
    length,
    lit,
    raise_error,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from staylens.functions.csv_text import split_raw_fields, split_fields, unquote
from staylens.functions.evaluation import compute_once
from staylens.functions.parsing import (
    MISSING_MARKERS,
    parse_date,
    parse_integer,
    parse_number,
    parse_scientific,
)
from staylens.operators.conform import missing_to_null
from staylens.schemas import ROW_INDEX_COLUMN, Schema, quoted_col
from staylens.session import create_local_df
from staylens.sources import filesystem
from staylens.sources.csv_records import read_records
from staylens.sources.filesystem import MissingInput

# Struct of ``file``, ``index`` and ``fields`` if a record has more fields than the header, or null.
OVERLONG_RECORD_COLUMN = "_overlong_record"


def read_csv(
    spark: SparkSession,
    path: str,
    schema: Schema | None = None,
    *,
    numbered: bool = False,
    markers: Sequence[str] = MISSING_MARKERS,
) -> DataFrame:
    """Read a CSV file using ``schema``, or infer the column types if no schema is given.

    Every declared column must be present, in any order. Other columns are kept as strings.
    """
    raw_df = read_csv_text(spark, path, required=schema or (), numbered=numbered)
    return apply_schema(
        raw_df, infer_types(raw_df, markers) if schema is None else schema, markers
    )


def read_csv_text(
    spark: SparkSession,
    path: str,
    *,
    required: Sequence[str] | Schema = (),
    numbered: bool = False,
    keep_overlong: bool = False,
) -> DataFrame:
    """Read every column as a string. ``MissingInput`` is raised eagerly.

    ``numbered`` prepends a 0-based row index, which continues across the part files of a directory.
    Missing trailing fields are null. A record with more fields than the header fails the read,
    unless ``keep_overlong`` is set, in which case it is flagged in ``OVERLONG_RECORD_COLUMN``.
    """
    filesystem.require_complete(spark, path)
    records = read_records(spark, path, in_sequence=numbered)
    if (raw_header := records.any_header()) is None:
        raise MissingInput(f"{path} has no header")
    record, fields = col("record"), col("fields")
    (header,) = (
        create_local_df(spark, [(raw_header,)], "record string")
        .select(split_fields(record))
        .first()
    )
    if missing_columns := [name for name in required if name not in header]:
        raise MissingInput(f"{path} lacks the columns {missing_columns}")

    header_error = raise_error(format_string("%s has another header", "file"))
    # These must differ from the projected column expressions: each expression shared by a filter
    # and a projection doubles the number of constraints that Spark infers during planning.
    header_fields = [
        unquote(try_element_at(fields, lit(i + 1))) for i in range(len(header))
    ]
    header_differs = (size(fields) != len(header)) | (
        array(*header_fields) != lit(header)
    )
    is_data = when(col("index") < 0, when(header_differs, header_error))
    is_overlong = size(fields) > len(header)
    columns = [unquote(get(fields, i)).alias(name) for i, name in enumerate(header)]
    if keep_overlong:
        record_struct = struct(
            "file", "index", transform(fields, unquote).alias("fields")
        )
        columns.append(when(is_overlong, record_struct).alias(OVERLONG_RECORD_COLUMN))
    else:
        error_message = format_string(
            "record %d of %s has too many fields", "index", "file"
        )
        is_data = is_data.when(is_overlong, raise_error(error_message))
    return (
        records.all()
        .withColumn("fields", compute_once(split_raw_fields(record)))
        .filter(is_data.otherwise(True))
        .select(*([col("index").alias(ROW_INDEX_COLUMN)] if numbered else []), *columns)
    )


def apply_schema(
    df: DataFrame, schema: Schema, markers: Sequence[str] = MISSING_MARKERS
) -> DataFrame:
    """Cast string columns to ``schema``. Missing-value markers and invalid values become null."""
    return markers_to_null(df, markers).withColumns(build_cast_expressions(schema))


def markers_to_null(
    df: DataFrame, markers: Sequence[str] = MISSING_MARKERS
) -> DataFrame:
    """Replace missing-value markers with null in every string column."""
    return missing_to_null(
        df, [name for name, dtype in df.dtypes if dtype == "string"], markers
    )


def build_cast_expressions(schema: Schema) -> dict[str, Column]:
    """Return a cast expression for each non-string column in ``schema``."""
    return {
        name: _cast_text(quoted_col(name), dtype)
        for name, dtype in schema.items()
        if dtype != "string"
    }


def infer_types(df: DataFrame, markers: Sequence[str] = MISSING_MARKERS) -> Schema:
    """Infer the narrowest of bigint, double and string that fits each string column."""

    def infer_column_type(value: Column) -> Column:
        type_rank = (
            when(value.isNull(), 0)
            # Numbers start with a minus sign or a digit, and a range check is cheaper than a regex.
            .when(~value.between("-", ":"), 3)
            .when(parse_integer(value).isNotNull(), 1)
            .when(parse_scientific(value).isNotNull(), 2)
            .otherwise(3)
        )
        max_rank = F.max(type_rank)
        return (
            when(max_rank == 1, "bigint")
            .when(max_rank == 2, "double")
            .otherwise("string")
        )

    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    types_df = missing_to_null(df, string_columns, markers).agg(
        *[infer_column_type(quoted_col(name)) for name in string_columns]
    )
    return dict(zip(string_columns, types_df.first(), strict=True))


def write_csv(df: DataFrame, folder: str, name: str) -> str:
    """Overwrite ``<folder>/<name>`` with CSV part files that have a header, and return the path."""
    path = f"{folder}/{name}"
    df.write.csv(
        path,
        mode="overwrite",
        header=True,
        escape='"',
        lineSep="\n",
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    return path


def _cast_text(text: Column, dtype: str) -> Column:
    if dtype == "date":
        return parse_date(text)
    if dtype in ("float", "double"):
        return parse_number(text).cast(dtype)
    if dtype in ("int", "bigint"):
        # DataFrame exports write integer columns that contain nulls as 1.0, 2.0 and so on.
        text = when(text.endswith(".0"), left(text, length(text) - 2)).otherwise(text)
    return text.try_cast(dtype)
