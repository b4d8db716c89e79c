"""Warehouse job: load the CSV exports into four base tables, then build nine marts from them."""

import logging
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from staylens.jobs.findings import ValidatedExport
from staylens.jobs.mart_tables import MARTS, Mart
from staylens.operators import conform
from staylens.schemas import (
    CALENDAR_SCHEMA,
    LABELLED_REVIEW_SCHEMA,
    LISTING_SCHEMA,
    RAW_TABLE_SCHEMAS,
)
from staylens.session import run_concurrently, create_local_df
from staylens.sources import filesystem
from staylens.sources.city_files import WEATHER_FILES, CityFiles
from staylens.sources.warehouse import Warehouse
from staylens.study import DEFAULT_STUDY, Study

logger = logging.getLogger(__name__)

BASE_TABLES = ("listings", "calendar", "reviews", "weather")

_COMPLETION_MARKER = ".complete"


@dataclass(frozen=True)
class RefreshResult:
    """The refreshed tables as read back, with counts of malformed records and values per table."""

    tables: Mapping[str, DataFrame]
    findings: Mapping[str, Mapping[str, int]]

    def row_counts(self) -> DataFrame:
        """Return the row count of each stored table, including empty tables."""
        spark = _get_session(self.tables)
        zero_counts_df = create_local_df(
            spark, [(name, 0) for name in self.tables], "table_name string, n int"
        )
        unit_count_dfs = (
            df.select(lit(name).alias("table_name"), lit(1).alias("n"))
            for name, df in self.tables.items()
        )
        counts_df = conform.union_sources([zero_counts_df, *unit_count_dfs])
        return counts_df.groupBy("table_name").agg(F.sum("n").alias("row_count"))


def refresh_warehouse(
    reader: CityFiles,
    warehouse: Warehouse,
    *,
    study: Study = DEFAULT_STUDY,
    base_tables: Sequence[str] = BASE_TABLES,
    marts: Sequence[Mart] = MARTS,
    quarantine: Warehouse | None = None,
    progress: str | None = None,
) -> RefreshResult:
    """Reload the base tables from the source files, then rebuild the marts from the stored tables.

    All files are opened and their headers validated before anything is written. Records with too
    many fields and weather rows without a valid date are counted and dropped. If ``quarantine`` is
    given, they are written to its ``overlong_<table>`` and ``rejected_weather`` tables.

    Every table is fully overwritten, so the job is safe to rerun after a failure at any point.
    If ``progress`` is set to a checkpoint directory, the rerun skips completed tables. A refresh
    that follows a successful one starts from scratch.
    """
    spark = reader.spark
    runner = _Steps.resumed(reader.spark, progress)

    loads = _map_concurrently(
        spark,
        runner.unfinished(base_tables),
        lambda name: _prepare_load(name, reader, study),
    )
    tables = runner.run(
        loads, lambda name: loads[name].store(name, warehouse, quarantine)
    )
    findings = {name: load.findings() for name, load in loads.items()}
    for name, counts in findings.items():
        level = logging.WARNING if any(counts.values()) else logging.INFO
        logger.log(level, "%s: %s", name, counts)

    def get_tables(names: Iterable[str]) -> dict[str, DataFrame]:
        return {
            name: tables[name] if name in tables else warehouse.read(name)
            for name in names
        }

    marts_by_table = {mart.table: mart for mart in marts}
    inputs = get_tables({name for mart in marts for name in mart.inputs})
    tables |= runner.run(
        marts_by_table,
        lambda name: marts_by_table[name].replace(warehouse, inputs, study),
    )
    runner.complete()
    return RefreshResult(get_tables([*base_tables, *marts_by_table]), findings)


def query_tables(tables: Mapping[str, DataFrame], sql: str) -> DataFrame:
    """Register ``tables`` as temporary views and run ``sql``. The views remain in the session."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return _get_session(tables).sql(sql)


def query_warehouse(
    warehouse: Warehouse, sql: str, tables: Sequence[str] = BASE_TABLES
) -> DataFrame:
    """Run Spark SQL over a warehouse's stored tables."""
    return query_tables({name: warehouse.read(name) for name in tables}, sql)


@dataclass(frozen=True)
class _PendingLoad:
    """A base table ready to be written. Data quality metrics are collected during the write."""

    rows: DataFrame
    sources: Sequence[ValidatedExport]
    rejected: DataFrame | None = None
    rejections: Observation | None = None

    def store(
        self, name: str, warehouse: Warehouse, quarantine: Warehouse | None
    ) -> DataFrame:
        stored_df = warehouse.replace(name, self.rows)
        if quarantine is not None:
            overlong_df = conform.union_sources(
                export.overlong_records() for export in self.sources
            )
            quarantine.replace(f"overlong_{name}", overlong_df)
            if self.rejected is not None:
                quarantine.replace(f"rejected_{name}", self.rejected)
        return stored_df

    def findings(self) -> dict[str, int]:
        counts = Counter(self.rejections.get if self.rejections else {})
        for export in self.sources:
            counts.update(export.findings())
        return dict(counts)


@dataclass(frozen=True)
class _Steps:
    """Runs named steps concurrently and writes a completion marker for each if ``folder`` is set."""

    spark: SparkSession
    folder: str | None

    @classmethod
    def resumed(cls, spark: SparkSession, progress: str | None) -> "_Steps":
        """Resume the incomplete run under ``progress``, or start a new run if there is none."""
        if not progress:
            return cls(spark, None)
        markers = filesystem.list_matching_names(
            spark, f"{progress}/[0-9]*{_COMPLETION_MARKER}"
        )
        last_run_id = max(
            (int(name.removesuffix(_COMPLETION_MARKER)) for name in markers), default=0
        )
        return cls(spark, f"{progress}/{last_run_id + 1}")

    def complete(self) -> None:
        if self.folder:
            filesystem.touch(self.spark, f"{self.folder}{_COMPLETION_MARKER}")

    def unfinished(self, names: Iterable[str]) -> list[str]:
        completed = (
            filesystem.list_matching_names(self.spark, f"{self.folder}/*")
            if self.folder
            else ()
        )
        return [name for name in names if name not in completed]

    def run(
        self, names: Iterable[str], step: Callable[[str], DataFrame]
    ) -> dict[str, DataFrame]:
        def run_and_mark_complete(name: str) -> DataFrame:
            result = step(name)
            if self.folder:
                filesystem.touch(self.spark, f"{self.folder}/{name}")
            return result

        return _map_concurrently(
            self.spark, self.unfinished(names), run_and_mark_complete
        )


def _prepare_load(table: str, reader: CityFiles, study: Study) -> _PendingLoad:
    match table:
        case "listings":
            export = ValidatedExport(reader.text(table), LISTING_SCHEMA)
            return _PendingLoad(
                conform.select_columns(export.rows, LISTING_SCHEMA), [export]
            )
        case "calendar":
            export = ValidatedExport(reader.text(table), CALENDAR_SCHEMA)
            return _PendingLoad(export.rows, [export])
        case "reviews":
            export = ValidatedExport(reader.lake_text(), LABELLED_REVIEW_SCHEMA)
            return _PendingLoad(conform.conform_reviews(export.rows), [export])
        case "weather":
            raw_dfs = _map_concurrently(
                reader.spark, list(WEATHER_FILES), reader.weather_text
            )
            exports = [
                ValidatedExport(raw_df, RAW_TABLE_SCHEMAS[name])
                for name, raw_df in raw_dfs.items()
            ]
            reports_df = conform.weather_reports(*[export.rows for export in exports])
            is_date_invalid = col("report_date").isNull()
            rejection_metrics = Observation()
            observed_df = reports_df.observe(
                rejection_metrics, count_if(is_date_invalid).alias("malformed_dates")
            )
            weather_df = conform.conform_weather(observed_df, study.weather_period)
            return _PendingLoad(
                weather_df,
                exports,
                reports_df.filter(is_date_invalid),
                rejection_metrics,
            )
    raise ValueError(f"{table!r} is none of the base tables {BASE_TABLES}")


def _get_session(tables: Mapping[str, DataFrame]) -> SparkSession:
    return next(iter(tables.values())).sparkSession


def _map_concurrently(
    spark: SparkSession, names: Sequence[str], func: Callable[[str], object]
) -> dict:
    results = run_concurrently(spark, [partial(func, name) for name in names])
    return dict(zip(names, results, strict=True))
