"""End-to-end tests of the lake, warehouse and analysis jobs, using synthetic CSV files."""

import json
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id

from staylens import cli
from staylens.jobs import mart_tables
from staylens.jobs import warehouse as job
from staylens.jobs.intake import split_calendar
from staylens.jobs.review_lake import build_review_lake, read_review_lake
from staylens.schemas import CALENDAR_SCHEMA, LISTING_SCHEMA
from staylens.session import create_local_df
from staylens.sources.city_files import CityFiles
from staylens.sources.filesystem import MissingInput
from staylens.sources.warehouse import (
    CatalogWarehouse,
    DatabaseWarehouse,
    ParquetWarehouse,
)
from tests.messy_tables import EDGE_CASE_STRINGS
from tests.support import assert_rows_equal, collect_sorted_rows

DAY = date(2016, 10, 1)
NEXT_DAY = date(2016, 10, 2)

FILES = {
    "Boston/listings.csv": (
        f"description,{','.join(LISTING_SCHEMA)}\n"
        '"Two\nlines",1,"$1,000.00",Harbor,,MA,Boston,US,House,Entire,4,1,2,2,Bed,900,1,9,10,90\n'
        ",2,free,NA,Boston,MA,Boston,US,,Private,2,2.0,4,1,Bed,,1,9,5,80\n"
    ),
    "Seattle/listings.csv": (
        f"{','.join(LISTING_SCHEMA)}\r\n"
        "3,$50.00,Harbor,Seattle,WA,Seattle,US,House,Entire,2,1,0,1,Bed,400,2,9,9,99\r\n"
        "4,$70.00,Hill,Seattle,WA,San Francisco,US,Flat,Entire,2,1,1,1,Bed,500,2,9,0,\r\n"
    ),
    "Boston/calendar.csv": (
        "listing_id,date,available,price\n"
        "1,2016-10-01,f,\n1,2016-10-01,f,$9.00\n2,2016-10-01,f,\n99,2016-10-01,f,\n"
        '1,2016-10-02,t,"$1,100.00"\n2,2016-10-02,t,ask\n1,2016-09-31,f,\n'
    ),
    "Seattle/calendar.csv": (
        "price,note,available,date,listing_id\n,late,f,2016-10-01,3\nN/A,,t,2016-10-02,3\n"
    ),
    "Boston/reviews.csv": (
        "listing_id,id,date,reviewer_id,reviewer_name,comments\n"
        '1,10,2016-10-01,7," Ana ","Very ""good"",\r\nthanks\\"\n2,11,,8,Bo,N/A\n'
    ),
    "Seattle/reviews.csv": (
        "comments,channel,reviewer_name,reviewer_id,date,id,listing_id\n"
        "dirty\rand noisy,web,,9,2016-10-01,12,3\n"
    ),
    "Boston/Boston weather_clean.csv": (
        "Year,Month,Day,High Temp (F),Avg Temp (F)\n"
        "2016,10,1,70,50\n2017,2,30,1,1\n2015,12,31,1,1\n"
    ),
    "Seattle/seattleWeather_1948-2017.csv": (
        '"DATE","PRCP","TMAX","TMIN"\n'
        '"2016-10-01",0,60,NA\n"2018-01-01",0,78,58\n"2018-01-02",0,1,1\n'
    ),
}

EXPECTED_MARTS = {
    mart_tables.PRICE_BY_NEIGHBOURHOOD: [
        (1000.0, "Harbor", "Boston"),
        (None, None, "Boston"),
        (50.0, "Harbor", "Seattle"),
    ],
    mart_tables.PRICE_BY_MARKET: [
        (1000.0, "Boston"),
        (50.0, "Seattle"),
        (70.0, "San Francisco"),
    ],
    mart_tables.SCORE_BY_ROOM_RATIO: [(0.5, 650.0)],
    mart_tables.BOOKED_BY_DAY: [(5, DAY)],
    mart_tables.BOOKED_BY_NEIGHBOURHOOD: [("Harbor", DAY, 3), ("Harbor", None, 1)],
    mart_tables.BOOKED_BY_PROPERTY_TYPE: [("House", DAY, 3), (None, DAY, 1)],
    mart_tables.BOOKED_BY_WEATHER: [
        (DAY, "Boston", 3, 10.0),
        (DAY, "Seattle", 1, None),
    ],
    mart_tables.ASKING_PRICE_BY_DAY: [
        (NEXT_DAY, 1100.0, "Boston"),
        (NEXT_DAY, None, "Seattle"),
    ],
    mart_tables.SENTIMENT_BY_DAY: [
        (DAY, "positive", 1, "Boston"),
        (None, "neutral", 1, "Boston"),
        (DAY, "negative", 1, "Seattle"),
    ],
}


def write_files(root: Path, files: dict[str, str]) -> None:
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content.encode())


@pytest.fixture
def exports(spark, tmp_path) -> CityFiles:
    write_files(tmp_path / "data", FILES)
    return CityFiles(spark, f"{tmp_path}/data")


@pytest.fixture
def files(exports, messy) -> CityFiles:
    """Return the reader for the CSV exports after building the review lake."""
    build_review_lake(exports, messy.scorer())
    return exports


@pytest.fixture
def folder(spark, tmp_path) -> ParquetWarehouse:
    return ParquetWarehouse(spark, f"{tmp_path}/warehouse")


@pytest.fixture
def database(spark, tmp_path) -> DatabaseWarehouse:
    spark._jvm.System.setProperty("derby.stream.error.file", f"{tmp_path}/derby.log")
    return DatabaseWarehouse(
        spark, f"jdbc:derby:memory:{tmp_path.name};create=true", connections=2
    )


@pytest.fixture
def catalog(spark, tmp_path) -> CatalogWarehouse:
    spark.sql(f"CREATE DATABASE {tmp_path.name}")
    return CatalogWarehouse(spark, tmp_path.name)


@pytest.fixture(params=["folder", "catalog", "database"])
def warehouse(request):
    return request.getfixturevalue(request.param)


def assert_marts(warehouse) -> None:
    assert set(EXPECTED_MARTS) == set(mart_tables.MARTS)
    for mart, rows in EXPECTED_MARTS.items():
        assert_rows_equal(warehouse.read(mart.table), rows)


def test_review_lake_preserves_all_columns_and_is_idempotent(exports, messy):
    build_review_lake(exports, messy.scorer())
    report = build_review_lake(exports, messy.scorer())
    expected = [
        (1, 10, DAY, 7, " Ana ", 'Very "good",\r\nthanks\\', None, "positive"),
        (2, 11, None, 8, "Bo", "", None, "neutral"),
        (3, 12, DAY, 9, None, "dirty\rand noisy", "web", "negative"),
    ]
    assert_rows_equal(read_review_lake(exports), expected)
    assert report.rows == 3
    assert (report.columns["date"], report.columns["comments"]) == (
        ("date", 2),
        ("string", 3),
    )


def test_refresh_builds_all_tables_and_reports_malformed_values(
    files, warehouse, tmp_path
):
    quarantine = ParquetWarehouse(files.spark, f"{tmp_path}/quarantine")
    result = job.refresh_warehouse(files, warehouse, quarantine=quarantine)
    assert_marts(warehouse)
    expected_counts = {"listings": 4, "calendar": 9, "reviews": 3, "weather": 3}
    expected_counts |= {mart.table: len(rows) for mart, rows in EXPECTED_MARTS.items()}
    assert_rows_equal(result.row_counts(), expected_counts.items())
    assert warehouse.read("listings").dtypes == list(LISTING_SCHEMA.items())
    assert warehouse.read("calendar").columns == [*CALENDAR_SCHEMA, "note"]
    no_parse_errors = {"too_many_fields": 0, "unreadable_numbers": 0}
    assert result.findings == {
        "listings": no_parse_errors | {"malformed_prices": 1},
        "calendar": no_parse_errors | {"malformed_dates": 1, "malformed_prices": 1},
        "reviews": no_parse_errors | {"malformed_dates": 0},
        "weather": no_parse_errors | {"malformed_dates": 1},
    }
    assert_rows_equal(
        quarantine.read("rejected_weather").select("year", "month", "day"),
        [(2017, 2, 30)],
    )


@pytest.mark.parametrize("fatal_table", ["weather", mart_tables.BOOKED_BY_DAY.table])
def test_refresh_resumes_from_checkpoint_after_failure(
    files, folder, monkeypatch, tmp_path, fatal_table
):
    folder.replace(fatal_table, files.spark.range(3))
    original_replace = ParquetWarehouse.replace
    checkpoint_path = f"{tmp_path}/progress"

    def fail_mid_write(self, name, df):
        if name == fatal_table:
            Path(self.path(name), "_SUCCESS").unlink()
            Path(self.path(name), "_temporary").mkdir()
            raise InterruptedError
        return original_replace(self, name, df)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ParquetWarehouse, "replace", fail_mid_write)
        job.refresh_warehouse(files, folder, progress=checkpoint_path)
    with pytest.raises(MissingInput, match="incomplete"):
        folder.read(fatal_table)

    committed_files = set(folder.read("calendar").inputFiles())
    assert (
        len(job.refresh_warehouse(files, folder, progress=checkpoint_path).tables) == 13
    )
    assert set(folder.read("calendar").inputFiles()) == committed_files
    assert_marts(folder)


def test_second_refresh_loads_new_rows_and_quarantines_malformed_rows(
    exports, folder, tmp_path
):
    quarantine = ParquetWarehouse(exports.spark, f"{tmp_path}/quarantine")
    options = {
        "base_tables": ["calendar"],
        "marts": [],
        "progress": f"{tmp_path}/progress",
    }
    assert (
        job.refresh_warehouse(exports, folder, **options).tables["calendar"].count()
        == 9
    )

    new_lines = "1,2016-10-03,t,$1,250.00\n1D,2016-10-03,f,\n2,2016-10-03,f,\n"
    write_files(
        Path(exports.root),
        {"Boston/calendar.csv": FILES["Boston/calendar.csv"] + new_lines},
    )
    result = job.refresh_warehouse(exports, folder, quarantine=quarantine, **options)
    assert result.tables["calendar"].count() == 11
    findings = result.findings["calendar"]
    assert (findings["too_many_fields"], findings["unreadable_numbers"]) == (1, 1)
    (quarantined_row,) = quarantine.read("overlong_calendar").collect()
    assert (
        quarantined_row.file.endswith("Boston/calendar.csv")
        and quarantined_row["index"] == 7
    )
    assert json.loads(quarantined_row.fields) == [
        "1",
        "2016-10-03",
        "t",
        "$1",
        "250.00",
    ]


def test_infer_command_infers_schema_per_file_and_widens_types(exports, folder):
    assert cli.main(["infer", exports.root, folder.root]) == 0
    types_df = (
        folder.read("inferred_types")
        .filter("table_name != 'listings'")
        .select("inferred_types")
    )
    expected = [
        "bigint,string,string,string",
        "string,string,string,string,bigint",
        "bigint,bigint,bigint,bigint,bigint",
        "string,bigint,bigint,bigint",
    ]
    assert_rows_equal(types_df, zip(expected))
    for name in ("listings", "calendar", "weather"):
        assert folder.read(name).columns[0] == "index"
    listings_df = folder.read("listings").select("index", "id", "bathrooms")
    assert_rows_equal(listings_df, [(0, 1, 1.0), (1, 2, 2.0), (0, 3, 1.0), (1, 4, 1.0)])
    weather_df = folder.read("weather").select(
        "index", "avg_temp_in_celsius", "source_city"
    )
    assert_rows_equal(
        weather_df, [(0, 10.0, "Boston"), (0, None, "Seattle"), (1, 20.0, "Seattle")]
    )


def test_intake_audits_every_file_and_rerun_drops_deleted_files(folder, tmp_path):
    input_files = {
        "listings/Boston/1.csv": "id,price\n1,$5\n2,$6\n",
        "calendar/San Juan+/2.csv": (
            'date,listing_id,price,tv\r\n2016-10-01,x,ask,5" one\n,7\r\n,,,,\n'
        ),
        "calendar/Boston/3.csv": "",
    }
    write_files(tmp_path / "in", input_files)
    assert cli.main(["intake", f"{tmp_path}/in", folder.root]) == 0
    expected = [
        (1, "refused", None, 2),
        (1, "loaded", None, 0),
        (2, "loaded", None, 2),
        (2, "padded", None, 1),
        (2, "too_many_fields", None, 1),
        *[(2, "unreadable", column, 1) for column in ("listing_id", "price")],
        *[(2, "missing", column, 1) for column in ("date", "price")],
        *[(2, "missing", column, 2) for column in ("available", "minimum_nights")],
        (3, "loaded", None, 0),
    ]
    assert_rows_equal(folder.read("load_findings").drop("entity"), expected)
    columns = "row_index", "source_city", "listing_id", "tv"
    loaded_df = folder.read("delivered_calendar").select(*columns)
    assert_rows_equal(
        loaded_df, [(0, "San Juan+", None, '5" one'), (1, "San Juan+", 7, None)]
    )
    columns = "file_id", "row_index", "reason", "fields"
    quarantined_df = folder.read("quarantined_calendar").select(*columns)
    assert_rows_equal(quarantined_df, [(2, 2, "too_many_fields", [""] * 5)])

    (tmp_path / "in/calendar/San Juan+/2.csv").unlink()
    assert cli.main(["intake", f"{tmp_path}/in", folder.root]) == 0
    remaining = [row for row in expected if row[0] != 2]
    assert_rows_equal(folder.read("load_findings").drop("entity"), remaining)
    assert folder.read("delivered_calendar").count() == 0


def test_refresh_writes_nothing_if_review_lake_is_missing(exports, folder):
    with pytest.raises(MissingInput, match="transformed_reviews"):
        job.refresh_warehouse(exports, folder)
    assert not Path(folder.root).exists()


def test_refresh_writes_nothing_if_required_column_is_missing(files, folder):
    modified_csv = FILES["Seattle/listings.csv"].replace("bed_type", "bed")
    write_files(Path(files.root), {"Seattle/listings.csv": modified_csv})
    with pytest.raises(
        MissingInput, match="Seattle/listings.csv lacks the columns .'bed_type'"
    ):
        job.refresh_warehouse(files, folder)
    assert not Path(folder.root).exists()


def test_row_index_is_assigned_per_file_before_filtering(files, folder):
    indexed_reader = CityFiles(files.spark, files.root, numbered=True)
    job.refresh_warehouse(
        indexed_reader, folder, base_tables=["listings", "weather"], marts=[]
    )
    assert folder.read("listings").columns == ["index", *LISTING_SCHEMA]
    assert_rows_equal(
        folder.read("listings").select("index", "id"), [(0, 1), (1, 2), (0, 3), (1, 4)]
    )
    expected_weather = [
        (0, DAY, 10.0, "Boston"),
        (0, DAY, None, "Seattle"),
        (1, date(2018, 1, 1), 20.0, "Seattle"),
    ]
    assert_rows_equal(folder.read("weather"), expected_weather)


def test_replace_overwrites_existing_rows_and_schema(spark, warehouse):
    warehouse.replace("things", spark.range(50))
    texts = [*EDGE_CASE_STRINGS, "N/A", "x" * 40_000]
    rows = [(2**62 + i, 0.1 + i, text) for i, text in enumerate(texts)]
    df = create_local_df(
        spark, [*rows, (None, None, "")], "n bigint, x double, s string"
    )
    warehouse.replace("things", df)
    assert_rows_equal(warehouse.read("things"), [*rows, (None, None, None)])


def test_jdbc_read_balances_partitions_with_skewed_ids(spark, database):
    ids = [*range(0, 8000, 8), 4_400_000_017, -(2**63), *[None] * 40]
    parallel_db = DatabaseWarehouse(spark, database.url, connections=8)
    stored_df = parallel_db.replace(
        "things", create_local_df(spark, zip(ids), "id bigint")
    )
    assert_rows_equal(stored_df, zip(ids))
    partition_sizes = (
        stored_df.select(spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    )
    assert max(size for _, size in partition_sizes) < 2 * len(ids) / 8


def test_jdbc_write_reloads_table_if_task_retry_inserts_duplicates(
    spark, database, monkeypatch
):
    original_jdbc, calls = DataFrameWriter.jdbc, []

    def duplicate_first_write(self, url, table, mode, properties):
        original_jdbc(self, url, table, mode, properties)
        if not calls:
            original_jdbc(self, url, table, "append", properties)
        calls.append(table)

    monkeypatch.setattr(DataFrameWriter, "jdbc", duplicate_first_write)
    assert database.replace("things", spark.range(5)).count() == 5
    assert len(calls) == 2


@pytest.mark.parametrize("name", ["", "..", "a/b", "x; DROP TABLE y"])
def test_replace_rejects_unsafe_table_names(spark, warehouse, name):
    with pytest.raises(ValueError, match="not a table name"):
        warehouse.replace(name, spark.range(1))


def test_valid_and_quarantined_calendar_rows_reconcile_with_input(messy, tmp_path):
    valid_df, quarantined_df = split_calendar(
        messy["calendar_nights"], messy["listings"], str(tmp_path)
    )
    assert valid_df.count() > 0 and quarantined_df.count() > 0
    assert_rows_equal(
        valid_df.unionByName(quarantined_df.drop("reason")),
        collect_sorted_rows(messy["calendar_nights"]),
    )


def test_cli_runs_pipeline_end_to_end(exports, folder, messy, tmp_path, capsys):
    assert cli.main(["refresh", exports.root, folder.root]) == 1
    assert "does not exist" in capsys.readouterr().err

    assert (
        cli.main(["lake", exports.root, "--lexicon", messy.path("sentiment_lexicon")])
        == 0
    )
    assert cli.main(["refresh", exports.root, folder.root]) == 0
    assert_marts(folder)
    assert cli.main(["analyse", folder.root, f"{tmp_path}/results"]) == 0
    assert "analysis_coefficients" in capsys.readouterr().out
    statement = """SELECT market, count(*) AS n
                   FROM reviews JOIN listings l ON l.id = listing_id GROUP BY market"""
    assert (
        cli.main(["sql", folder.root, statement, "--output", f"{tmp_path}/answer"]) == 0
    )
    assert_rows_equal(
        exports.spark.read.parquet(f"{tmp_path}/answer"),
        [("Boston", 2), ("Seattle", 1)],
    )


def test_cli_refreshes_selected_tables_with_custom_markets_and_period(
    exports, database, tmp_path
):
    (tmp_path / "connection.json").write_text(json.dumps({"batchsize": "2"}))
    options = [
        "--tables",
        "listings",
        "calendar",
        "--connection",
        f"{tmp_path}/connection.json",
    ]
    options += ["--price-markets", "Seattle", "--period", "2016-10-02/2016-10-31"]
    assert cli.main(["refresh", exports.root, database.url, *options]) == 0
    assert_rows_equal(
        database.read(mart_tables.PRICE_BY_MARKET.table), [(50.0, "Seattle")]
    )
    assert_rows_equal(database.read(mart_tables.BOOKED_BY_DAY.table), [])
