"""Check that stages buffering rows in memory use more tasks, not larger ones, as data grows."""

import re
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from staylens import session
from staylens.jobs.intake import split_calendar
from staylens.jobs.upserts import CurrentCalendar
from staylens.reports import occupancy, quality
from tests.support import assert_rows_equal, at, get_physical_plan, create_raw_table

LISTING_IDS = range(10)
NIGHTS = [date(2016, 10, 1) + timedelta(days) for days in range(14)]
SCRAPE_TIMES = {"t": at("2016-09-01"), "f": at("2016-10-01")}
NUM_TASKS = 28


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 10)


@pytest.fixture
def calendar(spark):
    """Return two scrapes of every listing and night: first available, then booked."""
    rows = [
        {
            "listing_id": listing_id,
            "date": str(night),
            "available": flag,
            "scraped_at": scraped_at,
        }
        for listing_id in LISTING_IDS
        for night in NIGHTS
        for flag, scraped_at in SCRAPE_TIMES.items()
    ]
    return create_raw_table(spark, "calendar_nights", rows)


@pytest.fixture
def listings(spark):
    """Return all listings except the first, leaving its calendar rows unmatched."""
    return create_raw_table(
        spark, "listings", [{"id": n, "market": "Boston"} for n in LISTING_IDS[1:]]
    )


def get_shuffle_partition_counts(column_pattern: str, df) -> list[int]:
    """Return the partition count of each shuffle with a key column matching ``column_pattern``."""
    shuffles = re.findall(
        r"Arguments: hashpartitioning\((.*), (\d+)\), [A-Z]", get_physical_plan(df)
    )
    return [
        int(count)
        for key, count in shuffles
        if re.search(rf"\b({column_pattern})#", key)
    ]


def test_key_audit_bounds_partition_size(calendar, listings):
    audit = quality.audit_table_keys(calendar, ["listing_id", "date"], listings)
    assert get_shuffle_partition_counts("date", audit) == [NUM_TASKS]
    assert_rows_equal(audit, [(280, 0, 140, 140, 2, 28)])


def test_booking_lead_times_bounds_partition_size(calendar, listings):
    lead_times = occupancy.booking_lead_times(calendar, listings)
    assert get_shuffle_partition_counts("date|week", lead_times) == [
        NUM_TASKS,
        NUM_TASKS,
    ]
    assert_rows_equal(lead_times, [("Boston", 0, 63, 0), ("Boston", 1, 63, 0)])


def test_split_calendar_avoids_sort_from_partitioned_write(
    calendar, listings, tmp_path, monkeypatch
):
    original_parquet = DataFrameWriter.parquet

    def write_unpartitioned(writer, path, **options):
        assert "partitionBy" not in options
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_unpartitioned)
    split_calendar(calendar, listings, str(tmp_path))
    output_dir = tmp_path / "checked_calendar"
    assert pq.read_table(output_dir / "status=good").num_rows == 252
    quarantined = pq.read_table(
        output_dir / "status=quarantined", columns=["listing_id", "reason"]
    )
    assert_rows_equal(quarantined, [(0, "unknown_listing")] * 28)


def test_unknown_id_join_bounds_partition_size_without_broadcast(
    calendar, listings, no_broadcast
):
    calendar = session.materialise(calendar)
    assert (
        get_shuffle_partition_counts(
            "listing_id", quality.validate_calendar(calendar, listings)
        )[0]
        == NUM_TASKS
    )


def test_upserts_are_deduplicated_in_one_shuffle_with_bounded_partition_size(
    spark, calendar, tmp_path
):
    table = CurrentCalendar(spark, str(tmp_path))
    for flag in SCRAPE_TIMES:
        table.merge(calendar.filter(calendar.available == flag))
    assert get_shuffle_partition_counts("listing_id", table.read()) == [NUM_TASKS]
    expected = [
        (listing_id, night, "f", None, SCRAPE_TIMES["f"])
        for listing_id in LISTING_IDS
        for night in NIGHTS
    ]
    assert_rows_equal(table.read(), expected)
