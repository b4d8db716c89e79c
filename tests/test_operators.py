"""Tests comparing the scalable operators with naive reference implementations."""

import itertools
import random
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    spark_partition_id,
    unix_seconds,
    when,
)

from staylens.operators.changes import compute_daily_changes, build_state_versions
from staylens.operators.conform import drop_incomplete_rows, union_sources
from staylens.operators.joins import aggregate_daily_totals, find_hot_keys, lookup_join
from staylens.operators.quantiles import exact_quantiles
from staylens.operators.weeks import pack_weeks, unpack_weeks
from staylens.session import create_local_df
from tests.support import assert_rows_equal, at, collect_sorted_rows

PROBABILITIES = {"low": 0.0, "tenth": 0.1, "median": 0.5, "q3": 0.75, "high": 1.0}


def test_exact_quantiles_match_numpy_on_edge_case_distributions(spark):
    rng = np.random.default_rng(1)
    groups = {
        None: rng.normal(size=1_001),
        "single": [4.0],
        "pair": [-1.0, 1.0],
        "zeros": [0.0, -0.0, 0.0, 5e-324, -5e-324],
        "a third alike": [*[99.0] * 500, *rng.integers(1, 300, 1_000)],
        "crowded": 1e9 + rng.random(500) * 1e-4,
        "all scales": rng.choice([-1, 1], 400) * 10.0 ** rng.uniform(-300, 300, 400),
    }
    rows = [(name, float(value)) for name, values in groups.items() for value in values]
    df = create_local_df(
        spark, [*rows, ("single", None), ("void", None)], "g string, x double"
    )
    quantiles_df = exact_quantiles(df, ["g"], "x", PROBABILITIES)
    result = {row[0]: row[1:] for row in quantiles_df.collect()}
    probabilities = list(PROBABILITIES.values())
    assert result == {
        name: pytest.approx((len(x), *np.quantile(x, probabilities)), rel=1e-15, abs=0)
        for name, x in groups.items()
    }


@pytest.fixture(scope="module")
def scrapes():
    """Return scrape rows for three keys, with many scrapes on some days and none on others."""
    rng = random.Random(2)
    return [
        (key, at("2016-10-01") + timedelta(hours=hour), int(rng.random() < 0.25))
        for key in range(3)
        for hour in sorted(rng.sample(range(24 * 12), 30 * key + 1))
    ]


def test_state_versions_span_day_boundaries(spark, scrapes):
    expected = []
    for key, history in itertools.groupby(scrapes, lambda row: row[0]):
        starts = [
            next(run) for _, run in itertools.groupby(history, lambda row: row[2])
        ]
        ends = [start[1] for start in starts[1:]] + [None]
        expected += [(key, i + 1, s[2], s[1], ends[i]) for i, s in enumerate(starts)]
    df = create_local_df(spark, scrapes, "key int, scraped_at timestamp, state int")
    assert_rows_equal(
        build_state_versions(df, ["key"]).select(
            "key",
            "version",
            "state",
            unix_seconds("valid_from"),
            unix_seconds("valid_to"),
        ),
        [(*row[:3], *(t and int(t.timestamp()) for t in row[3:])) for row in expected],
    )


def test_daily_changes_are_attributed_to_scrape_day(spark, scrapes):
    expected_counts = Counter(
        (current[0], current[1].date())
        for previous, current in itertools.pairwise(scrapes)
        if previous[0] == current[0] and previous[2] != current[2]
    )
    df = create_local_df(spark, scrapes, "key int, scraped_at timestamp, state int")
    changes_df = (
        compute_daily_changes(df, ["key"])
        .filter("changes > 0")
        .select("key", "scrape_day", "changes")
    )
    assert_rows_equal(
        changes_df,
        [(*key_and_day, changes) for key_and_day, changes in expected_counts.items()],
    )


def test_pack_and_unpack_weeks_match_daily_aggregation(spark):
    rng = random.Random(4)
    days = [None, *(date(1969, 12, 20) + timedelta(n) for n in range(25))]
    rows = [
        (rng.choice([1, 2, None]), rng.choice(days), rng.choice([None, 1, 5]))
        for _ in range(150)
    ]
    df = create_local_df(spark, rows, "listing_id int, date date, x int")
    measures = {"x": col("x"), "n": lit(1)}
    unpacked_df = unpack_weeks(pack_weeks(df, F.sum, measures), measures)
    expected_df = df.groupBy("listing_id", "date").agg(F.sum("x"), count("*"))
    assert_rows_equal(
        unpacked_df.select("listing_id", "date", *measures),
        collect_sorted_rows(expected_df),
    )


def test_daily_totals_avoid_many_to_many_join_explosion(spark):
    day = when(col("id") % 2 == 0, date(2016, 10, 1)).alias("date")
    facts_df = spark.range(1_000_000).select(lit(1).alias("listing_id"), day)
    listings_df = spark.range(1_000_000).select(
        lit(1).alias("id"), lit("Boston").alias("market")
    )
    totals_df = aggregate_daily_totals(facts_df, listings_df, {"pairs": lit(1)})
    assert_rows_equal(
        totals_df,
        [(date(2016, 10, 1), "Boston", 5 * 10**11), (None, "Boston", 5 * 10**11)],
    )


@pytest.fixture
def skewed(spark):
    """Return a skewed fact table: a third of the rows have key -1 and a third have a null key."""
    key = when(col("id") % 3 == 0, -1).when(col("id") % 3 == 1, col("id"))
    return spark.range(30_000, numPartitions=6).select(key.alias("key"))


def test_find_hot_keys_detects_skewed_keys(skewed):
    assert find_hot_keys(skewed, "key") == [-1]
    assert find_hot_keys(skewed.limit(0), "key") == []


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_spreads_hot_keys_across_partitions(
    spark, skewed, no_broadcast, settings, how
):
    settings("spark.sql.adaptive.enabled", "false")
    dimension_df = spark.range(-1, 15_000).selectExpr("id AS key", "2 * id AS x")
    joined_df = lookup_join(skewed, dimension_df, "key", how)
    assert_rows_equal(
        joined_df, collect_sorted_rows(skewed.join(dimension_df, "key", how))
    )
    partition_sizes_df = (
        joined_df.select(spark_partition_id().alias("task")).groupBy("task").count()
    )
    assert partition_sizes_df.agg(F.max("count")).first()[0] < 4_000


def test_union_sources_aligns_columns_by_name_and_keeps_duplicates(spark):
    first_df = create_local_df(spark, [(1, "x"), (1, "x")], "a int, b string")
    second_df = create_local_df(spark, [("y", True, 2)], "b string, c boolean, a int")
    assert_rows_equal(
        union_sources([first_df, second_df]),
        [(1, "x", None), (1, "x", None), (2, "y", True)],
    )


def test_drop_incomplete_rows_checks_only_specified_columns(spark):
    rows = [
        (1.0, "ok", None),
        (float("nan"), "ok", 1),
        (2.0, "N/A", 1),
        (None, "ok", 1),
    ]
    df = create_local_df(spark, rows, "x double, s string, other int")
    assert_rows_equal(drop_incomplete_rows(df, ["x", "s"]), [(1.0, "ok", None)])
