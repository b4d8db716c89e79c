"""The command line: the three daily jobs, ad hoc SQL, and any ready-made query by name."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from staylens import plans
from staylens.jobs.analysis import analyse_listings
from staylens.jobs.delivered_files import load_delivered_files
from staylens.jobs.inferred_load import TYPES_TABLE, load_with_inferred_types
from staylens.jobs.mart_tables import MARTS
from staylens.jobs.review_lake import build_review_lake
from staylens.jobs.warehouse import BASE_TABLES, query_warehouse, refresh_warehouse
from staylens.operators.sentiment import SentimentScorer
from staylens.schemas import LISTING_SCHEMA, MEASURES
from staylens.session import build_session
from staylens.sources.city_files import CityFiles
from staylens.sources.filesystem import MissingInput
from staylens.sources.lexicon_files import (
    get_english_modifiers,
    read_lexicon,
    read_modifiers,
)
from staylens.sources.warehouse import (
    CatalogWarehouse,
    DatabaseWarehouse,
    ParquetWarehouse,
    Warehouse,
)
from staylens.study import CITIES, DEFAULT_STUDY, Period, Study


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("staylens").setLevel(logging.INFO)
    try:
        options.command(options)
    except MissingInput as error:
        print(f"staylens: {error}", file=sys.stderr)
        return 1
    return 0


def available_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of ``staylens.plans``, keyed by name."""
    plans_by_name = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        if not module_info.ispkg:
            for name, plan in inspect.getmembers(
                importlib.import_module(module_info.name)
            ):
                if (
                    inspect.isfunction(plan)
                    and plan.__module__ == module_info.name
                    and name[0] != "_"
                ):
                    plans_by_name[name] = plan
    return plans_by_name


def _lake(options: argparse.Namespace) -> None:
    """Label every city's reviews and save the lake file."""
    spark = build_session()
    scorer = SentimentScorer(
        read_lexicon(spark, options.lexicon),
        (
            read_modifiers(spark, options.modifiers)
            if options.modifiers
            else get_english_modifiers(spark)
        ),
        special_cases=options.special_cases,
    )
    reader = CityFiles(spark, options.data, options.cities)
    build_review_lake(reader, scorer, _open_quarantine(spark, options))


def _refresh(options: argparse.Namespace) -> None:
    """Rebuild base tables from the CSV files, and the marts that need no other table."""
    spark = build_session()
    refresh_result = refresh_warehouse(
        CityFiles(spark, options.data, options.cities, numbered=options.number_rows),
        _open_warehouse(spark, options),
        study=Study(
            options.markets,
            options.price_markets,
            options.period,
            options.weather_period,
        ),
        base_tables=options.tables,
        marts=[mart for mart in MARTS if set(mart.inputs) <= set(options.tables)],
        quarantine=_open_quarantine(spark, options),
        progress=options.progress,
    )
    refresh_result.row_counts().orderBy("table_name").show(truncate=False)


def _infer(options: argparse.Namespace) -> None:
    """Load listings, calendar and weather with inferred types and each record's row index."""
    spark = build_session()
    reader = CityFiles(spark, options.data, options.cities)
    load_with_inferred_types(reader, _open_warehouse(spark, options))[TYPES_TABLE].show(
        truncate=False
    )


def _intake(options: argparse.Namespace) -> None:
    """Load a folder of delivered CSV files and report the load status of every record."""
    spark = build_session()
    target = ParquetWarehouse(spark, options.target)
    findings_df = load_delivered_files(spark, options.deliveries, target)
    totals_df = findings_df.groupBy("entity", "finding").sum("row_count")
    totals_df.orderBy("entity", "finding").show(truncate=False)


def _analyse(options: argparse.Namespace) -> None:
    """Fit the regressions and correlate the measures of the stored listings."""
    spark = build_session()
    required_columns = MEASURES if options.measures_only else tuple(LISTING_SCHEMA)
    results_warehouse = ParquetWarehouse(spark, options.results)
    analysis = analyse_listings(
        _open_warehouse(spark, options), results_warehouse, required_columns
    )
    for name, df in analysis.tables.items():
        print(name)
        df.show(options.rows, truncate=False)


def _sql(options: argparse.Namespace) -> None:
    """Run Spark SQL over the tables listings, calendar, reviews and weather."""
    _output_result(
        query_warehouse(_open_warehouse(build_session(), options), options.statement),
        options,
    )


def _run(options: argparse.Namespace) -> None:
    """Run a predefined query over a folder of raw Parquet tables."""
    plan = available_plans()[options.name]
    accepts_target = "target" in inspect.signature(plan).parameters
    kwargs = {"target": options.target} if accepts_target else {}
    _output_result(plan(build_session(), options.tables, **kwargs), options)


def _list(_: argparse.Namespace) -> None:
    """List the predefined queries."""
    summaries = {
        name: inspect.getdoc(plan).splitlines()[0]
        for name, plan in available_plans().items()
    }
    sys.stdout.write(
        "".join(f"{name:34}{summary}\n" for name, summary in summaries.items())
    )


def _open_warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    if options.warehouse.startswith("catalog:"):
        return CatalogWarehouse(spark, options.warehouse.removeprefix("catalog:"))
    if options.warehouse.startswith("jdbc:"):
        properties = (
            json.loads(options.connection.read_text()) if options.connection else {}
        )
        return DatabaseWarehouse(spark, options.warehouse, properties)
    return ParquetWarehouse(spark, options.warehouse)


def _open_quarantine(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    return ParquetWarehouse(spark, options.quarantine or f"{options.data}/quarantine")


def _output_result(result_df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(options.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    input_args, warehouse_args, display_args, output_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    input_args.add_argument(
        "data", help="folder with a subfolder of CSV files for each city"
    )
    input_args.add_argument(
        "--cities", nargs="+", default=CITIES, help="the subfolders to read"
    )
    warehouse_args.add_argument(
        "warehouse", help="a folder, catalog:DATABASE or a JDBC URL"
    )
    warehouse_args.add_argument(
        "--connection",
        type=Path,
        help="JSON file of JDBC options, such as user and password",
    )
    display_args.add_argument(
        "--rows", type=int, default=20, help="how many rows to print"
    )
    output_args.add_argument(
        "--output", help="write the result to this new Parquet folder instead"
    )

    parser = argparse.ArgumentParser(prog="staylens", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Callable, *parents) -> argparse.ArgumentParser:
        help_text = handler.__doc__
        subparser = subparsers.add_parser(
            name, parents=parents, help=help_text, description=help_text
        )
        subparser.set_defaults(command=handler)
        return subparser

    lake_parser = add_command("lake", _lake, input_args)
    lake_parser.add_argument(
        "--lexicon", required=True, help="lines of token, tab, valence; or Parquet"
    )
    lake_parser.add_argument(
        "--modifiers", help="lines of token, tab, kind; or Parquet; default English"
    )
    lake_parser.add_argument(
        "--special-cases", action="store_true", help="score idioms and hedges too"
    )

    refresh_parser = add_command("refresh", _refresh, input_args, warehouse_args)
    refresh_parser.add_argument(
        "--tables", nargs="+", choices=BASE_TABLES, default=BASE_TABLES
    )
    refresh_parser.add_argument(
        "--markets", nargs="+", help="the markets that the marts compare"
    )
    refresh_parser.add_argument(
        "--price-markets", nargs="+", help="those of the mean price per market"
    )
    refresh_parser.add_argument(
        "--period", type=Period.parse, help="FIRST/LAST day of the booking marts"
    )
    refresh_parser.add_argument(
        "--weather-period", type=Period.parse, help="FIRST/LAST day of weather"
    )
    refresh_parser.set_defaults(**vars(DEFAULT_STUDY))
    refresh_parser.add_argument(
        "--progress", help="folder in which this refresh notes finished tables"
    )
    for job_parser in (lake_parser, refresh_parser):
        job_parser.add_argument(
            "--quarantine", help="folder for rejected rows; default DATA/quarantine"
        )
    refresh_parser.add_argument(
        "--number-rows",
        action="store_true",
        help="keep each row's place in its file as 'index'",
    )

    add_command("infer", _infer, input_args, warehouse_args)

    intake_parser = add_command("intake", _intake)
    intake_parser.add_argument("deliveries", help="folder of ENTITY/CITY/FILE_ID.csv")
    intake_parser.add_argument(
        "target", help="folder for the tables, the quarantine and the findings"
    )

    analyse_parser = add_command("analyse", _analyse, warehouse_args, display_args)
    analyse_parser.add_argument("results", help="folder for the result tables")
    analyse_parser.add_argument(
        "--measures-only",
        action="store_true",
        help="keep rows with gaps in unused columns",
    )

    add_command("sql", _sql, warehouse_args, display_args, output_args).add_argument(
        "statement"
    )

    run_parser = add_command("run", _run, display_args, output_args)
    run_parser.add_argument(
        "name", choices=available_plans(), metavar="NAME", help="see 'staylens list'"
    )
    run_parser.add_argument("tables", help="folder of raw Parquet tables")
    run_parser.add_argument(
        "--target", help="folder for the tables or models that the query stores"
    )

    add_command("list", _list)
    return parser
