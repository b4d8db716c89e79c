"""Check that streams match batch results regardless of arrival order, batching and restarts."""

import os
from pathlib import Path

import pytest

from staylens.plans import sql, streams
from staylens.schemas import CALENDAR_SCHEMA
from staylens.sources.raw import RawTables
from staylens.streaming import marts
from tests.delivered_csv import load_deliveries
from tests.messy_tables import generate_messy_tables
from tests.support import assert_matches_sql, assert_rows_equal, at, append_raw_rows

ROWS = generate_messy_tables()
STATIC_TABLES = ("listings", "sentiment_lexicon", "sentiment_modifiers")


def create_static_tables(spark, folder: Path) -> RawTables:
    tables = RawTables(spark, f"{folder}/landing")
    for name in STATIC_TABLES:
        append_raw_rows(tables, name, ROWS[name])
    return tables


@pytest.fixture
def landing(spark, tmp_path) -> RawTables:
    return create_static_tables(spark, tmp_path)


def run_incremental_deliveries(plan, landing: RawTables, target: Path):
    """Append the rows in three increments, running the plan after each, and return the last result.

    A crash is simulated after the second increment, and the files of the third have backdated
    modification times.
    """
    for increment in range(3):
        for name in ROWS.keys() - STATIC_TABLES:
            append_raw_rows(landing, name, ROWS[name][increment::3])
        if increment == 2:
            for file in Path(landing.folder).rglob("part-2.parquet"):
                os.utime(file, (1, 1))
        result = plan(landing.spark, landing.folder, str(target))
        if increment == 1:
            delete_last_commit(target)
    return result


def delete_last_commit(target: Path) -> None:
    """Delete the last checkpoint commit to simulate a crash between batch write and commit."""
    (commits_dir,) = target.rglob("checkpoint/commits")
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for file in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / file).unlink()


def expected_loads(tables: RawTables):
    """Return the expected ledger rows and loaded records."""
    ledger, records = [], []
    for file in load_deliveries(tables, "calendar"):
        typed_rows = [
            (file.file_id, i, *file.typed(record, CALENDAR_SCHEMA))
            for i, record in file.fitting()
        ]
        valid_rows = [
            row for row in typed_rows if None not in row[2:4] and row[4] in ("t", "f")
        ]
        booked_count = sum(row[4] == "f" for row in valid_rows)
        ledger.append(
            (
                file.file_id,
                len(valid_rows),
                len(file.records) - len(valid_rows),
                booked_count,
            )
        )
        records += valid_rows
    return ledger, records


@pytest.mark.parametrize(
    "name", [name for name in sql.names() if name.startswith("stream_")]
)
def test_incremental_runs_with_replay_match_batch_result(
    name, spark, tmp_path, request, side_by_side
):
    def assert_matches_batch(plan_name: str) -> None:
        tables = create_static_tables(spark, tmp_path / plan_name)
        result = run_incremental_deliveries(
            getattr(streams, plan_name), tables, tmp_path / plan_name / "target"
        )
        assert_matches_sql(result, tables.folder, sql.statement(plan_name))

    side_by_side(request, assert_matches_batch)


def test_ledger_records_every_file(tables):
    ledger, _ = expected_loads(tables)
    assert_rows_equal(
        streams.stream_calendar_files(tables.spark, tables.folder), ledger
    )


def test_file_ingestion_is_idempotent_on_replay_and_redelivery(
    landing, messy, tmp_path
):
    spark, target = landing.spark, tmp_path / "target"
    run_incremental_deliveries(streams.stream_calendar_files, landing, target)
    append_raw_rows(landing, "csv_files", ROWS["csv_files"])
    ledger, records = expected_loads(messy)
    assert_rows_equal(
        streams.stream_calendar_files(spark, landing.folder, str(target)), ledger
    )
    assert_rows_equal(
        spark.read.parquet(f"{target}/calendar_files/calendar").drop("batch"), records
    )
    quarantined_df = spark.read.parquet(f"{target}/calendar_files/quarantine")
    assert quarantined_df.count() == sum(entry[2] for entry in ledger) > 0


def test_running_query_processes_new_files(landing, tmp_path):
    calendar_rows = ROWS["calendar_nights"]
    append_raw_rows(landing, "calendar_nights", calendar_rows[::2])
    job = marts.booked_by_day(landing.stream("calendar_nights"), f"{tmp_path}/target")
    query = job.start(every="100 milliseconds")
    try:
        query.processAllAvailable()
        append_raw_rows(landing, "calendar_nights", calendar_rows[1::2])
        query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(
        job.result(), landing.folder, sql.statement("stream_booked_by_day")
    )


def test_micro_batch_writes_only_changed_nights(landing, tmp_path):
    def build_scrape_rows(scrape_date: str, availability: dict[int, str]) -> list[dict]:
        base_row = {"date": "2016-10-01", "scraped_at": at(scrape_date)}
        return [
            base_row | {"listing_id": i, "available": flag}
            for i, flag in availability.items()
        ]

    def append_and_process(rows: list[dict]):
        append_raw_rows(landing, "calendar_nights", rows)
        stream = landing.stream("calendar_nights")
        job = marts.current_occupancy(stream, f"{tmp_path}/target", compact_after=1)
        return job.catch_up().select("nights", "booked_nights")

    assert_rows_equal(
        append_and_process(
            build_scrape_rows("2016-09-10", dict.fromkeys(range(500), "f"))
        ),
        [(500, 500)],
    )
    updates = build_scrape_rows("2016-09-11", {1: "t", 900: "t"}) + build_scrape_rows(
        "2016-09-01", {2: "t"}
    )
    assert_rows_equal(append_and_process(updates), [(501, 499)])
    (batch_path,) = (tmp_path / "target/nights/rows").glob("*.batch-1")
    assert_rows_equal(
        landing.spark.read.parquet(str(batch_path)).select("listing_id"), [(1,), (900,)]
    )
    assert_rows_equal(
        append_and_process(updates + build_scrape_rows("2016-09-12", {900: "f"})),
        [(501, 500)],
    )
