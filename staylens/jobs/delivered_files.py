"""Load a folder of delivered CSV files, each with its own header, and audit every record.

::

    <root>/listings/<city>/<file id>.csv
    <root>/calendar/<city>/<file id>.csv
    <root>/reviews/<city>/<file id>.csv
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    format_string,
    inline,
    lit,
    raise_error,
    regexp_extract,
    replace,
    size,
    split_part,
    struct,
    url_decode,
    when,
)

from staylens.functions.csv_text import split_fields
from staylens.functions.parsing import null_if_missing, parse_as, parse_money
from staylens.jobs.intake import CALENDAR_DELIVERY
from staylens.operators import deliveries
from staylens.operators.conform import union_sources
from staylens.schemas import LISTING_SCHEMA, REVIEW_SCHEMA, Schema
from staylens.session import materialise, run_concurrently, create_local_df
from staylens.sources import filesystem
from staylens.sources.csv_records import read_records
from staylens.sources.warehouse import Warehouse

SCHEMAS = {
    "listings": LISTING_SCHEMA,
    "calendar": CALENDAR_DELIVERY,
    "reviews": REVIEW_SCHEMA,
}
FINDINGS_TABLE = "load_findings"

_LOADED = "loaded"


def load_delivered_files(
    spark: SparkSession, root: str, warehouse: Warehouse
) -> DataFrame:
    """Overwrite ``delivered_<entity>`` and ``quarantined_<entity>`` from the current files.

    Returns the ``load_findings`` table, with a ``row_count`` per ``file_id`` and ``finding``:

    - ``refused``: all records of a listings file that lacks a warehouse column;
    - ``too_many_fields``: records in other files with more fields than the header;
    - ``loaded``: all remaining records; those with too few fields also count as ``padded``;
    - ``missing`` and ``unreadable``: values in the loaded records, counted per ``column_name``.

    Records in the first two categories are quarantined with their file, row index, reason and
    fields. Zero counts are omitted, except that every file has a ``loaded`` row.
    """
    filesystem.require_complete(spark, root)
    load_tasks = [
        partial(_load_entity, spark, root, entity, warehouse) for entity in SCHEMAS
    ]
    return warehouse.replace(
        FINDINGS_TABLE, union_sources(run_concurrently(spark, load_tasks))
    )


def _load_entity(
    spark: SparkSession, root: str, entity: str, warehouse: Warehouse
) -> DataFrame:
    files_df, records_df = _read_folder(spark, f"{root}/{entity}")
    fields = split_fields(col("record")).alias("fields")
    records_df = materialise(records_df.select("file", "index", fields))
    headers_df = records_df.filter("index < 0").select(
        "file", *_source_columns(), col("fields").alias("header")
    )

    schema = target_schema = SCHEMAS[entity]
    extra_columns = []
    if entity == "calendar":
        target_schema = deliveries.merge_header_schemas(headers_df, schema)
        extra_columns = [deliveries.other_fields(target_schema)]
    headers_df = materialise(
        headers_df.withColumn("places", deliveries.header_indices(target_schema))
    )
    load_status = (
        when(lit(entity == "listings") & array_contains("places", -1), "refused")
        .when(~deliveries.fits_header(), "too_many_fields")
        .otherwise(_LOADED)
    )
    classified_df = (
        records_df.filter("index >= 0")
        .withColumnRenamed("index", "row_index")
        .join(headers_df, "file")
        .select("*", deliveries.picked(target_schema), load_status.alias("reason"))
    )
    is_loaded = col("reason") == _LOADED
    lineage_columns = deliveries.RECORD_LINEAGE_COLUMNS
    loaded_df = classified_df.filter(is_loaded).select(
        *lineage_columns, *deliveries.cast_fields(target_schema), *extra_columns
    )
    warehouse.replace(f"delivered_{entity}", loaded_df)
    rejected_df = classified_df.filter(~is_loaded).select(
        "file", *lineage_columns, "reason", "header", "fields"
    )
    warehouse.replace(f"quarantined_{entity}", rejected_df)
    return _summarise_findings(
        files_df.select(*_source_columns()), classified_df, entity, schema
    )


def _read_folder(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Return the folder's files (including empty ones) and records; both empty if it is missing."""
    if not filesystem.exists(spark, folder):
        empty_df = create_local_df(
            spark, [], "file string, index bigint, record string"
        )
        return empty_df, empty_df
    paths = spark.read.text(folder, recursiveFileLookup=True).inputFiles()
    return (
        create_local_df(spark, zip(paths), "file string"),
        read_records(spark, folder).all(),
    )


def _source_columns() -> list[Column]:
    """Extract ``file_id`` and ``source_city`` from the file URI."""
    file_name, city = (
        split_part("file", lit("/"), lit(position)) for position in (-1, -2)
    )
    file_id = regexp_extract(file_name, r"\A(-?[0-9]+)\.csv", 1).try_cast("bigint")
    invalid_name_error = raise_error(
        format_string("%s is not named <file id>.csv", "file")
    )
    decoded_city = url_decode(replace(city, lit("+"), lit("%2B")))
    return [
        coalesce(file_id, invalid_name_error).alias("file_id"),
        decoded_city.alias("source_city"),
    ]


def _summarise_findings(
    files_df: DataFrame, classified_df: DataFrame, entity: str, schema: Schema
) -> DataFrame:
    def build_finding(finding_type: Column, column_name: str | None = None) -> Column:
        return struct(
            finding_type.alias("finding"),
            lit(column_name).cast("string").alias("column_name"),
        )

    def check_column(position: int, name: str) -> Column:
        raw_value = col("picked")[position]
        parsed_value = (
            parse_money(raw_value)
            if name == "price"
            else parse_as(raw_value, schema[name])
        )
        issue = when(null_if_missing(raw_value).isNull(), "missing").when(
            parsed_value.isNull(), "unreadable"
        )
        return build_finding(when(is_loaded, issue), name)

    is_loaded = col("reason") == _LOADED
    padded = when(is_loaded & (size("fields") < size("header")), "padded")
    record_findings = [
        build_finding(col("reason")),
        build_finding(padded),
        *map(check_column, range(len(schema)), schema),
    ]
    findings_df = classified_df.select(
        "file_id", inline(array(*record_findings)), lit(1).alias("records")
    )
    zero_counts_df = files_df.select(
        "file_id", lit(_LOADED).alias("finding"), lit(0).alias("records")
    )
    return (
        union_sources([findings_df.filter(col("finding").isNotNull()), zero_counts_df])
        .groupBy("file_id", lit(entity).alias("entity"), "finding", "column_name")
        .agg(F.sum("records").alias("row_count"))
    )
