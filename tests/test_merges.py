"""Tests of incremental merges with out-of-order deliveries, replays and mid-write failures."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from staylens.jobs.review_updates import CurrentReviews
from staylens.jobs.upserts import (
    CurrentCalendar,
    CurrentListings,
    NeighbourhoodBookings,
)
from staylens.operators.conform import conform_calendar
from staylens.operators.sentiment import SentimentScorer
from staylens.plans import sql
from staylens.schemas import NEIGHBOURHOOD_COLUMN
from staylens.session import create_local_df
from staylens.sources import filesystem
from staylens.sources.delivery_log import DeliveryLog
from staylens.sources.merge_table import MergeTable
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    at,
    get_physical_plan,
    create_raw_table,
    collect_sorted_rows,
)


@pytest.fixture
def totals(spark, tmp_path) -> MergeTable:
    schema = {"key": "int", "n": "bigint"}
    return MergeTable(spark, str(tmp_path), schema, ["key"], col("key") % 3)


def add(table: MergeTable, delivery_id: str, rows: list[tuple]) -> None:
    table.merge(
        create_local_df(table.spark, rows, "key int, n bigint"),
        lambda existing_df, updates_df: existing_df.union(updates_df)
        .groupBy("key")
        .agg(F.sum("n").alias("n")),
        delivery_id,
    )


def list_data_files(directory: Path) -> set[Path]:
    return set(directory.rglob("*.parquet"))


def interrupt_before_marker(
    monkeypatch, table: MergeTable, marker: str, delivery_id: str, rows
) -> None:
    original_touch = filesystem.touch

    def fail_on_marker(spark, path: str) -> None:
        if path.startswith(f"{table.path}/{marker}"):
            raise InterruptedError
        original_touch(spark, path)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(filesystem, "touch", fail_on_marker)
        add(table, delivery_id, rows)


def test_merge_is_idempotent_per_delivery_id(totals):
    for delivery_id in ("a", "b", "a", "c", "b"):
        add(totals, delivery_id, [(1, 1), (None, 10)])
    add(totals, "nothing", [])
    assert_rows_equal(totals.read(), [(1, 3), (None, 30)])


def test_failure_during_staging_leaves_table_unchanged(totals, monkeypatch):
    add(totals, "a", [(1, 1), (2, 1)])
    interrupt_before_marker(monkeypatch, totals, "staged", "b", [(1, 10)])
    assert_rows_equal(totals.read(), [(1, 1), (2, 1)])
    add(totals, "b", [(1, 10)])
    assert_rows_equal(totals.read(), [(1, 11), (2, 1)])


def test_failure_during_partition_overwrite_loses_no_rows(
    totals, monkeypatch, tmp_path
):
    add(totals, "a", [(1, 1), (4, 1), (2, 1), (3, 1)])
    interrupt_before_marker(monkeypatch, totals, "applied", "b", [(1, 10), (2, 10)])
    # Worst case: one partition is already overwritten, the other is deleted but not yet replaced.
    for file in list_data_files(tmp_path / "rows" / "part=1"):
        file.unlink()
    assert_rows_equal(totals.read(), [(1, 11), (4, 1), (2, 11), (3, 1)])
    add(totals, "c", [(3, 100)])
    add(totals, "b", [(1, 10), (2, 10)])
    assert_rows_equal(totals.read(), [(1, 11), (4, 1), (2, 11), (3, 101)])


def test_failure_during_initial_load_does_not_double_count(totals, monkeypatch):
    interrupt_before_marker(monkeypatch, totals, "applied", "a", [(1, 1)])
    add(totals, "b", [(2, 10)])
    add(totals, "a", [(1, 1)])
    assert_rows_equal(totals.read(), [(1, 1), (2, 10)])


def test_merge_rejects_path_traversal_in_delivery_id(totals):
    with pytest.raises(ValueError, match="file name"):
        add(totals, "../rows", [])


@pytest.mark.parametrize(
    ("table_type", "source", "plan"),
    [
        (CurrentListings, "listings", "upsert_listings"),
        (CurrentCalendar, "calendar_nights", "upsert_calendar"),
    ],
)
def test_upsert_handles_out_of_order_and_replayed_deliveries(
    messy, tmp_path, table_type, source, plan
):
    table = table_type(messy.spark, str(tmp_path))
    is_recent = col("scraped_at") >= at("2016-12-01")
    for delivery_filter in (is_recent, ~is_recent, is_recent):
        table.merge(messy[source].filter(delivery_filter))
    assert_matches_sql(table.read(), messy.folder, sql.statement(plan))


@pytest.mark.parametrize(
    ("table_type", "source"),
    [(CurrentListings, "listings"), (CurrentCalendar, "calendar_nights")],
)
def test_upsert_appends_only_the_delta_and_compaction_preserves_rows(
    sample, tmp_path, table_type, source
):
    table = table_type(sample.spark, str(tmp_path))
    table.merge(sample[source])
    mtimes_before = {
        file: file.stat().st_mtime_ns for file in list_data_files(tmp_path)
    }
    table.merge(sample[source].limit(9).withColumn("scraped_at", lit(at("2018-01-01"))))
    assert mtimes_before == {file: file.stat().st_mtime_ns for file in mtimes_before}
    written_df = sample.spark.read.parquet(
        *map(str, list_data_files(tmp_path) - mtimes_before.keys())
    )
    assert 0 < written_df.count() <= 9
    assert_rows_equal(
        table.read().filter(col("scraped_at") == at("2018-01-01")),
        collect_sorted_rows(written_df),
    )

    rows_before = collect_sorted_rows(table.read())
    assert len(table.log.compact()) == 2 and table.log.compact() == []
    assert "Exchange" not in get_physical_plan(table.read())
    assert_rows_equal(table.read(), rows_before)


def test_failure_during_append_or_compaction_leaves_log_unchanged(
    spark, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    log = DeliveryLog(spark, str(tmp_path), {"id": "bigint"}, lambda df: df.distinct())
    log.append(spark.range(2), "a")
    log.append(spark.range(1, 3), "b")
    for operation in (lambda: log.append(spark.range(50), "c"), log.compact):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(filesystem, "touch", raise_interrupted)
            operation()
        assert_rows_equal(log.read(), zip(range(3)))
    log.append(spark.range(4), "c")
    log.compact()
    assert_rows_equal(log.append(spark.range(99), "a"), zip(range(2)))
    assert_rows_equal(log.read(), zip(range(4)))


def test_mart_update_rewrites_only_affected_date_partitions(spark, tmp_path):
    def create_calendar_df(*days):
        rows = [{"listing_id": 1, "date": day, "available": "f"} for day in days]
        return conform_calendar(create_raw_table(spark, "calendar_nights", rows))

    listings_df = create_raw_table(
        spark, "listings", [{"id": 1, NEIGHBOURHOOD_COLUMN: "Hill"}]
    )
    mart = NeighbourhoodBookings(spark, str(tmp_path))
    mart.add(
        "first", create_calendar_df("2016-10-01", "2016-10-02", "soon"), listings_df
    )
    files_before = list_data_files(tmp_path / "rows")
    for _ in range(2):
        mart.add(
            "second", create_calendar_df("2016-10-02", "2016-10-03", None), listings_df
        )

    written_df = spark.read.parquet(*map(str, list_data_files(tmp_path) - files_before))
    assert_rows_equal(
        written_df.select("date"), [(date(2016, 10, 2),), (date(2016, 10, 3),), (None,)]
    )
    counts = [
        (date(2016, 10, 1), 1, 0),
        (date(2016, 10, 2), 2, 1),
        (date(2016, 10, 3), 1, 1),
    ]
    assert_rows_equal(
        mart.read("second"), [("Hill", *row) for row in [*counts, (None, 2, 1)]]
    )


def test_review_merge_scores_only_new_and_edited_comments(messy, tmp_path):
    def create_reviews_df(scraped_at: str, comments: dict):
        rows = [
            {"id": i, "comments": c, "scraped_at": at(scraped_at)}
            for i, c in comments.items()
        ]
        return create_raw_table(messy.spark, "reviews", rows)

    # The comments are synthetic. The second scorer negates every valence to show which rows it scored.
    initial_df = create_reviews_df(
        "2016-09-01", {1: "good", 2: "good", 3: None, 4: "good"}
    )
    CurrentReviews(messy.spark, str(tmp_path), messy.scorer()).backfill(initial_df)
    inverted_lexicon_df = messy["sentiment_lexicon"].withColumn(
        "valence", -col("valence")
    )
    scorer = SentimentScorer(inverted_lexicon_df, messy["sentiment_modifiers"])
    lake = CurrentReviews(messy.spark, str(tmp_path), scorer)
    updates_df = create_reviews_df(
        "2016-11-05", {1: "good", 2: "good ", 3: "N/A", 5: "good"}
    )
    lake.merge(updates_df)
    expected = [
        (1, "positive", "unchanged"),
        (2, "negative", "edited"),
        (3, "neutral", "unchanged"),
        (4, "positive", "unchanged"),
        (5, "negative", "new"),
    ]
    assert_rows_equal(lake.read().select("id", "sentiments", "change"), expected)

    files_before = list_data_files(tmp_path)
    rows_before = collect_sorted_rows(lake.read())
    lake.merge(updates_df)
    lake.merge(create_reviews_df("2016-10-01", {2: "an older edit"}))
    assert (list_data_files(tmp_path), collect_sorted_rows(lake.read())) == (
        files_before,
        rows_before,
    )
