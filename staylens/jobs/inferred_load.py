"""Load the exports using schema inference, keeping each record's row index within its file."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from posixpath import dirname

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit

from staylens.functions.parsing import parse_date
from staylens.operators import conform
from staylens.schemas import (
    CALENDAR_SCHEMA,
    LISTING_SCHEMA,
    ROW_INDEX_COLUMN,
    RAW_TABLE_SCHEMAS,
    Schema,
    quoted_col,
)
from staylens.session import run_concurrently, create_local_df
from staylens.sources.city_files import ENTITY_SCHEMAS, WEATHER_FILES, CityFiles
from staylens.sources.csv_files import infer_types, read_csv_text, apply_schema
from staylens.sources.warehouse import Warehouse
from staylens.study import WEATHER_PERIOD, Period

TYPES_TABLE = "inferred_types"

_FILE_KEY = ["table_name", "source_city"]
_TYPES_SCHEMA = "table_name string, source_city string, inferred_types string"
_TYPE_WIDENING_ORDER = ("bigint", "double", "string")
_OVERVIEW_SCHEMA: Schema = {**CALENDAR_SCHEMA, "avg_temp_in_celsius": "double"}


@dataclass(frozen=True)
class _Export:
    table: str
    city: str
    types: Schema
    text: DataFrame


def load_with_inferred_types(
    reader: CityFiles, warehouse: Warehouse, weather_period: Period = WEATHER_PERIOD
) -> dict[str, DataFrame]:
    """Overwrite and return ``listings``, ``calendar``, ``weather`` and ``inferred_types``.

    Each file's schema is inferred from all its records, and each table column takes the widest
    type across the cities' files. A table's first column is ``index``, the record's 0-based
    position in its file before filtering, and its last is ``source_city``. A record with too many
    fields fails the load before anything is written.
    """
    spark = reader.spark
    read_tasks = [
        partial(
            _inspect_export,
            spark,
            table,
            city,
            reader.path(city, table),
            ENTITY_SCHEMAS[table],
        )
        for table in ("listings", "calendar")
        for city in reader.cities
    ]
    read_tasks += [
        partial(
            _inspect_export,
            spark,
            "weather",
            dirname(file),
            f"{reader.root}/{file}",
            headers.values(),
        )
        for file, headers in WEATHER_FILES.values()
    ]
    exports = run_concurrently(spark, read_tasks)

    def get_exports(table: str) -> list[_Export]:
        return [export for export in exports if export.table == table]

    type_rows = [
        (export.table, export.city, ",".join(export.types.values()))
        for export in exports
    ]
    parsed_date = parse_date(col("date").cast("string"))
    tables = {
        "listings": _union_exports(get_exports("listings")).select(
            ROW_INDEX_COLUMN, *LISTING_SCHEMA, "source_city"
        ),
        "calendar": _union_exports(get_exports("calendar")).withColumn(
            "date", parsed_date
        ),
        "weather": _build_weather_table(get_exports("weather"), weather_period),
        TYPES_TABLE: create_local_df(spark, type_rows, _TYPES_SCHEMA),
    }
    written_dfs = run_concurrently(
        spark, [partial(warehouse.replace, *table) for table in tables.items()]
    )
    return dict(zip(tables, written_dfs, strict=True))


def build_record_overview(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each loaded record's lineage and main values, with its file's inferred types."""
    columns_by_table = {
        "listings": [col("id").alias("listing_id"), "price"],
        "calendar": list(CALENDAR_SCHEMA),
        "weather": ["date", "avg_temp_in_celsius"],
    }
    table_dfs = []
    for name, columns in columns_by_table.items():
        df = (
            tables[name]
            .withColumn("table_name", lit(name))
            .select(*_FILE_KEY, ROW_INDEX_COLUMN, *columns)
        )
        present_columns = [
            column for column in _OVERVIEW_SCHEMA if column in df.columns
        ]
        table_dfs.append(
            df.withColumns(
                {c: col(c).try_cast(_OVERVIEW_SCHEMA[c]) for c in present_columns}
            )
        )
    # Safe to broadcast: the types table has only one row per file specified by the caller.
    joined_df = conform.union_sources(table_dfs).join(
        broadcast(tables[TYPES_TABLE]), _FILE_KEY
    )
    return joined_df.select(
        *_FILE_KEY, ROW_INDEX_COLUMN, *_OVERVIEW_SCHEMA, "inferred_types"
    )


def _inspect_export(
    spark: SparkSession, table: str, city: str, path: str, required: Iterable[str]
) -> _Export:
    raw_df = read_csv_text(spark, path, required=list(required), numbered=True)
    return _Export(table, city, infer_types(raw_df), raw_df)


def _union_exports(exports: Sequence[_Export]) -> DataFrame:
    merged_schema = {}
    for export in exports:
        for name, data_type in export.types.items():
            merged_schema[name] = max(
                merged_schema.get(name, data_type),
                data_type,
                key=_TYPE_WIDENING_ORDER.index,
            )
    raw_dfs = (
        export.text.withColumn("source_city", lit(export.city)) for export in exports
    )
    typed_df = apply_schema(conform.union_sources(raw_dfs), merged_schema)
    columns = [quoted_col(name) for name in merged_schema if name != "source_city"]
    return typed_df.select(ROW_INDEX_COLUMN, *columns, "source_city")


def _build_weather_table(exports: Sequence[_Export], period: Period) -> DataFrame:
    source_dfs = []
    for export, (table, (_, headers)) in zip(
        exports, WEATHER_FILES.items(), strict=True
    ):
        schema = RAW_TABLE_SCHEMAS[table]
        columns = [
            quoted_col(header).try_cast(schema[name]).alias(name)
            for name, header in headers.items()
        ]
        source_dfs.append(
            apply_schema(export.text, export.types).select(ROW_INDEX_COLUMN, *columns)
        )
    weather_df = conform.conform_weather(conform.weather_reports(*source_dfs), period)
    return weather_df.withColumn("source_city", col("city"))
