"""Parse a DataFrame of small CSV files, one file's ``content`` per row, each with its own header.

Parsing is a projection, so it needs no shuffle regardless of the number of files. Each record
keeps its ``row_index``, its 0-based position among the data records of its file.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    coalesce,
    col,
    count,
    explode,
    expr,
    get,
    lit,
    map_from_arrays,
    posexplode,
    posexplode_outer,
    size,
    transform,
    when,
)

from staylens.functions.csv_text import first_record, split_fields, split_records
from staylens.functions.evaluation import compute_once, collection_literal
from staylens.functions.parsing import (
    null_if_missing,
    parse_as,
    parse_date,
    parse_decimal,
    parse_integer,
    parse_money,
)
from staylens.schemas import Schema

RECORD_LINEAGE_COLUMNS = ("file_id", "row_index", "source_city")

# Columns whose non-missing values must parse, mapped to their parser and rejection reason.
_COLUMN_VALIDATORS = {
    "id": (parse_integer, "bad_id"),
    "listing_id": (parse_integer, "bad_id"),
    "reviewer_id": (parse_integer, "bad_id"),
    "date": (parse_date, "bad_date"),
    "price": (parse_money, "bad_price"),
}


def header() -> Column:
    """Return a file's column names, or an empty array for an empty file."""
    return coalesce(split_fields(first_record("content")), array())


def parse_raw_records(files: DataFrame, columns: Collection[str] = ()) -> DataFrame:
    """Return one row per record with its file metadata, ``header``, ``row_index`` and ``fields``.

    ``picked`` holds the raw values of ``columns`` in order, with null where the header or the
    record lacks one. A file without records yields one row with a null ``row_index``.
    """
    metadata_columns = [name for name in files.columns if name != "content"]
    records = col("records")
    return (
        files.select(
            *metadata_columns,
            header().alias("header"),
            split_records("content").alias("records"),
        )
        .withColumn("places", header_indices(columns))
        .select(
            *metadata_columns,
            "header",
            "places",
            posexplode_outer(F.slice(records, 2, size(records))).alias(
                "row_index", "record"
            ),
        )
        .withColumn("fields", compute_once(split_fields(col("record"))))
        .select(
            *metadata_columns,
            "header",
            col("row_index").cast("bigint"),
            "fields",
            picked(columns),
        )
    )


def header_indices(columns: Collection[str]) -> Column:
    """Return the 0-based index of each column in ``header``, or -1 if it is missing."""
    names = collection_literal(list(columns), "array<string>")
    return transform(names, lambda name: array_position("header", name).cast("int") - 1)


def picked(columns: Collection[str]) -> Column:
    """Extract the values of ``columns`` from ``fields``, using the indices in ``places``."""
    fields_sql = ", ".join(f"get(fields, places[{i}])" for i, _ in enumerate(columns))
    return expr(f"array({fields_sql})").cast("array<string>").alias("picked")


def fits_header() -> Column:
    """Check that a ``parse_raw_records`` row is a record with no more fields than its header."""
    return col("row_index").isNotNull() & (size("fields") <= size("header"))


def cast_fields(schema: Schema) -> list[Column]:
    """Cast the ``picked`` values from ``parse_raw_records(files, schema)`` to typed columns."""
    return [
        parse_as(col("picked")[i], dtype).alias(name)
        for i, (name, dtype) in enumerate(schema.items())
    ]


def parse_typed_records(files: DataFrame, schema: Schema) -> DataFrame:
    """Parse records into the columns of ``schema``, dropping any with more fields than the header.

    Missing columns, missing-value markers and unparseable values become null.
    """
    records = parse_raw_records(files, schema).filter(fits_header())
    return records.select("file_id", "row_index", *cast_fields(schema))


def with_missing_columns(files: DataFrame, required: Collection[str]) -> DataFrame:
    """Add ``absent_columns``, the ``required`` columns missing from each file's header."""
    return files.withColumn(
        "absent_columns", array_except(lit(list(required)), header())
    )


def union_files_by_name(files: DataFrame, schema: Schema) -> DataFrame:
    """Parse like ``parse_typed_records``, adding a string column for each extra header name.

    Fields whose names are empty or collide with another column (case-insensitively) are kept in
    the ``other_fields`` map.
    """
    merged_schema = merge_header_schemas(files.select(header().alias("header")), schema)
    records = parse_raw_records(files, merged_schema).filter(fits_header())
    return records.select(
        *RECORD_LINEAGE_COLUMNS,
        *cast_fields(merged_schema),
        other_fields(merged_schema),
    )


def merge_header_schemas(headers: DataFrame, schema: Schema) -> Schema:
    """Extend ``schema`` with the extra columns found in any ``header``, sorted by name."""
    merged_schema = dict(schema)
    used_names = {
        name.lower() for name in ("", "other_fields", *RECORD_LINEAGE_COLUMNS, *schema)
    }
    for (name,) in sorted(headers.select(explode("header")).distinct().collect()):
        if name.lower() not in used_names:
            used_names.add(name.lower())
            merged_schema[name] = "string"
    return merged_schema


def other_fields(schema: Schema) -> Column:
    """Build a map of the record's fields whose names are not in ``schema``."""

    def get_field_value(name: Column) -> Column:
        return null_if_missing(
            get("fields", array_position("header", name).cast("int") - 1)
        )

    extra_names = array_except(
        "header", collection_literal(list(schema), "array<string>")
    )
    return map_from_arrays(extra_names, transform(extra_names, get_field_value)).alias(
        "other_fields"
    )


def infer_column_types(files: DataFrame) -> DataFrame:
    """Infer the narrowest type (bigint, double or string) for each column of each file."""
    value = col("value")
    type_rank = (
        when(parse_integer(value).isNotNull(), 1)
        .when(parse_decimal(value).isNotNull(), 2)
        .when(value.isNotNull(), 3)
    )
    max_rank = F.max(type_rank)
    inferred_type = (
        when(max_rank == 1, "bigint").when(max_rank == 2, "double").otherwise("string")
    )
    return (
        parse_raw_records(files)
        .withColumn("fields", when(fits_header(), col("fields")))
        .select("*", posexplode("header").alias("position", "column_name"))
        .withColumn("value", null_if_missing(get("fields", "position")))
        .groupBy("file_id", "entity", "position", "column_name")
        .agg(inferred_type.alias("inferred_type"), count(value).alias("non_null_count"))
    )


def find_invalid_records(files: DataFrame) -> DataFrame:
    """Return the records that would fail a load, with their fields and first failure ``reason``."""
    field_count_diff = size("fields") - size("header")
    reason = when(field_count_diff > 0, "too_many_fields").when(
        field_count_diff < 0, "too_few_fields"
    )
    for i, (parse, error_code) in enumerate(_COLUMN_VALIDATORS.values()):
        raw_value = col("picked")[i]
        reason = reason.when(
            null_if_missing(raw_value).isNotNull() & parse(raw_value).isNull(),
            error_code,
        )
    return (
        parse_raw_records(files, _COLUMN_VALIDATORS)
        .filter(col("row_index").isNotNull())
        .withColumn("reason", compute_once(reason))
        .filter(col("reason").isNotNull())
        .select("file_id", "entity", "row_index", "reason", "header", "fields")
    )
