"""Tests for the physical plan properties that the library relies on to scale."""

import re
from types import SimpleNamespace

import pytest

from staylens import session
from staylens.jobs import mart_tables
from staylens.operators import conform
from staylens.plans import occupancy, pricing, quality, reviews
from staylens.reports.quality import validate_calendar
from staylens.sources.warehouse import ParquetWarehouse
from tests.support import get_physical_plan


def find_table_scan(plan: str, table: str) -> str:
    (scan,) = [node for node in plan.split("\n\n") if f"/{table}.parquet" in node]
    return scan


@pytest.mark.parametrize(
    "plan",
    [
        occupancy.booked_moving_average,
        occupancy.booked_streaks,
        occupancy.booking_lead_times,
        occupancy.listing_revenue_estimate,
        occupancy.neighbourhood_investment_ranking,
        occupancy.occupancy_after_reviews,
        occupancy.occupancy_by_market_month,
        occupancy.occupancy_by_temperature_band,
        occupancy.rising_neighbourhoods,
        occupancy.temperature_booking_correlation,
        pricing.weekend_price_premium,
        quality.audit_weather_coverage,
        quality.reconcile_booking_marts,
    ],
)
def test_calendar_reports_scan_once_without_forced_broadcast(
    plan, sample, no_broadcast
):
    physical_plan = get_physical_plan(plan(sample.spark, sample.folder))
    assert not re.search("Broadcast|Cartesian|Python", physical_plan)
    assert re.search(
        r"PushedFilters: .*available", find_table_scan(physical_plan, "calendar_nights")
    )


@pytest.fixture(scope="module")
def base_tables(sample, tmp_path_factory):
    warehouse = ParquetWarehouse(sample.spark, str(tmp_path_factory.mktemp("base")))
    tables = {
        "listings": conform.conform_listings(sample["listings"]),
        "calendar": conform.conform_calendar(sample["calendar_nights"]),
        "reviews": conform.conform_reviews(sample["labelled_reviews"]),
        "weather": conform.conform_weather(sample.weather_reports()),
    }
    return {name: warehouse.replace(name, df) for name, df in tables.items()}


NIGHTS = "listing_id date available"
PLACE = "neighbourhood_group_cleansed"
IN_MARKETS = r"In\(market"
IN_PERIOD = r"GreaterThanOrEqual\(date,2016-09-06"
BOOKED_IN_PERIOD_PATTERN = rf"EqualTo\(available,f.*{IN_PERIOD}"

# For each mart, map the columns read by each scan to the filter that must be pushed down to it.
EXPECTED_MART_SCANS = {
    mart_tables.PRICE_BY_NEIGHBOURHOOD: {f"price {PLACE} market": IN_MARKETS},
    mart_tables.PRICE_BY_MARKET: {"price market": IN_MARKETS},
    mart_tables.SCORE_BY_ROOM_RATIO: {
        "bathrooms bedrooms number_of_reviews review_scores_rating": ""
    },
    mart_tables.BOOKED_BY_DAY: {NIGHTS: BOOKED_IN_PERIOD_PATTERN},
    mart_tables.BOOKED_BY_NEIGHBOURHOOD: {NIGHTS: "available,f", f"id {PLACE}": PLACE},
    mart_tables.BOOKED_BY_PROPERTY_TYPE: {
        NIGHTS: BOOKED_IN_PERIOD_PATTERN,
        "id property_type": "",
    },
    mart_tables.BOOKED_BY_WEATHER: {
        NIGHTS: BOOKED_IN_PERIOD_PATTERN,
        "id market": "",
        "date avg_temp_in_celsius city": IN_PERIOD,
    },
    mart_tables.ASKING_PRICE_BY_DAY: {
        f"{NIGHTS} price": "available,t",
        "id market": IN_MARKETS,
    },
    mart_tables.SENTIMENT_BY_DAY: {
        "listing_id date sentiments": "",
        "id market": IN_MARKETS,
    },
}


@pytest.mark.parametrize(
    "mart", mart_tables.MARTS, ids=lambda mart: mart.query.__name__
)
def test_marts_prune_columns_and_push_down_filters(mart, base_tables, no_broadcast):
    physical_plan = get_physical_plan(
        mart.query(*[base_tables[name] for name in mart.inputs])
    )
    assert not re.search("Broadcast|Cartesian|Python|SortAggregate", physical_plan)
    scans = [node for node in physical_plan.split("\n\n") if "ReadSchema" in node]
    scans_by_columns = {
        " ".join(re.findall(r"(\w+):\w", scan.split("ReadSchema")[1])): scan
        for scan in scans
    }
    assert (
        len(scans) == len(scans_by_columns)
        and scans_by_columns.keys() == EXPECTED_MART_SCANS[mart].keys()
    )
    for columns, pushed_filter in EXPECTED_MART_SCANS[mart].items():
        assert not pushed_filter or re.search(
            f"PushedFilters: .*{pushed_filter}", scans_by_columns[columns]
        )


def test_validate_calendar_does_not_shuffle_calendar_rows(sample, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", "4k")
    physical_plan = get_physical_plan(
        validate_calendar(sample["calendar_nights"], sample["listings"])
    )
    assert "hashpartitioning" not in physical_plan and find_table_scan(
        physical_plan, "calendar_nights"
    )


def test_period_filter_is_pushed_down_and_unused_columns_are_pruned(sample):
    physical_plan = get_physical_plan(
        quality.reconcile_booking_marts(sample.spark, sample.folder)
    )
    calendar_scan = find_table_scan(physical_plan, "calendar_nights")
    assert "GreaterThanOrEqual(date,2016-09-06)" in calendar_scan
    assert (
        "ReadSchema: struct<listing_id:bigint,date:string,available:string>"
        in calendar_scan
    )
    assert "ReadSchema: struct<id:bigint>" in find_table_scan(physical_plan, "listings")


def test_nights_use_partial_hash_aggregation_before_shuffle(sample):
    physical_plan = get_physical_plan(
        occupancy.booked_streaks(sample.spark, sample.folder)
    )
    assert "partial_max" in physical_plan and "SortAggregate" not in physical_plan


def test_top_listings_apply_partial_limit_before_shuffle(sample):
    assert "10, Partial" in get_physical_plan(
        reviews.top_listings_by_score(sample.spark, sample.folder)
    )


def test_prices_are_parsed_once_when_filtered(sample):
    physical_plan = get_physical_plan(
        pricing.weekend_price_premium(sample.spark, sample.folder)
    )
    assert sum("replace(price" in node for node in physical_plan.split("\n\n")) == 1


def test_only_inputs_with_few_partitions_are_repartitioned(spark):
    assert "Exchange" in get_physical_plan(
        session.repartition_small_input(spark.range(9, numPartitions=1))
    )
    assert "Exchange" not in get_physical_plan(
        session.repartition_small_input(spark.range(9, numPartitions=9))
    )


def test_prepare_executors_ships_package_once_and_limits_arrow_batch_size(spark):
    for _ in range(2):
        session.prepare_executors(spark)
    assert sum(name.endswith(".zip") for name in spark.sparkContext.listFiles) == 1
    assert (
        session.get_conf_bytes(spark, "spark.sql.execution.arrow.maxBytesPerBatch")
        == 8 << 20
    )


def test_default_output_dir_is_unique_and_under_shared_dir(spark):
    assert session.resolve_output_dir(spark).startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    assert session.resolve_output_dir(spark) != session.resolve_output_dir(spark)


def test_cluster_without_shared_dir_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
