"""Tests for the trip, zone, quality and size reports on small edge-case datasets."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, at, data_dir, get_query_plan
from tripflow.feeds import GREEN, YELLOW
from tripflow.operators import quality, trips, zones
from tripflow.operators.joins import join_lookup
from tripflow.operators.keys import KeySet
from tripflow.operators.sizes import ScanSpec, profile_column_sizes, compare_scans
from tripflow.operators.stacking import union_by_name
from tripflow.queries import trips as trip_queries
from tripflow.queries import zones as zone_queries
from tripflow.session import setting, create_local_df

TRIP_SCHEMA = (
    "lpep_pickup_datetime timestamp_ntz, pulocationid bigint, dolocationid bigint,"
    " trip_distance double, tip_amount double, total_amount double"
)
TRIPS = [
    (at("2025-10-31 23:59:59"), 1, 2, 0.5, 90.0, 100.0),
    (at("2025-11-01"), 1, 2, 1.0, 5.0, 10.0),
    (at("2025-11-12 08:00"), 2, 1, 99.5, 1.0, 200.0),
    (at("2025-11-13 08:00"), 2, 3, 99.5, 1.0, None),
    (at("2025-11-15 08:00"), 2, 1, 100.0, math.inf, 300.0),
    (at("2025-11-18"), 1, 2, 2.0, 12.5, 20.1),
    (at("2025-11-18 23:59:59"), 4, 999, 0.0, 95.0, 20.2),
    (at("2025-11-18 12:00"), 2, 1, None, None, 40.0),
    (at("2025-11-18 12:00"), 1, 2, math.nan, math.nan, math.nan),
    (at("2025-11-18 12:00"), None, 1, 3.0, 0.0, 500.0),
    (at("2025-11-19"), 2, 1, 1.01, 0.0, 50.0),
    (at("2025-12-01"), 1, 2, 0.1, 99.0, 5.0),
    (None, 1, 2, 0.2, 98.0, 5.0),
]
ZONES = [
    (1, "North"),
    (4, "North"),
    (2, "West"),
    (3, None),
    (3, "west"),
    (None, "Nowhere"),
]


@pytest.fixture
def green(spark):
    return create_local_df(spark, TRIPS, TRIP_SCHEMA)


@pytest.fixture
def lookup(spark):
    return zones.ZoneLookup(
        create_local_df(spark, ZONES, "LocationID bigint, Zone string"),
        name_column="Zone",
    )


def test_zone_joins_drop_unknown_ids_and_fan_out_on_duplicate_ids(spark, lookup):
    routes_df = spark.createDataFrame(
        [(3, 3), (1, None), (999, 1)], ["pulocationid", "dolocationid"]
    )
    joined_df = zones.with_both_zones(routes_df, lookup).select(
        "pickup_zone", "dropoff_zone"
    )
    assert_same_rows(
        joined_df, [(None, None), (None, "west"), ("west", None), ("west", "west")]
    )


def test_zone_pair_flows_group_by_name_and_ignore_non_finite_amounts(green, lookup):
    expected = [
        ("North", "West", 6, 140.1, 99.0),
        ("West", "North", 4, 590.0, 1.0),
        ("West", None, 1, None, 1.0),
        ("West", "west", 1, None, 1.0),
    ]
    assert_same_rows(zones.zone_pair_flows(green, lookup), expected)


def test_daily_top_revenue_zone_omits_days_with_only_null_amounts(green, lookup):
    midmonth_df = trips.filter_by_pickup_time(green, GREEN, "2025-11-13", "2025-11-19")
    expected = [
        (date(2025, 11, 15), "West", 300.0),
        (date(2025, 11, 18), "North", 40.3),
    ]
    assert_same_rows(zones.daily_top_revenue_zone(midmonth_df, lookup, GREEN), expected)


def test_unmatched_keys_include_null_and_duplicate_ids(green, lookup):
    expected = [
        ("green", "pickup", None, 0, 1, 500.0),
        ("green", "dropoff", 999, 0, 1, 20.2),
        ("green", "dropoff", 3, 2, 1, None),
    ]
    assert_same_rows(zones.find_unmatched_zone_keys({"green": green}, lookup), expected)


def test_zero_fare_count_includes_negative_zero_with_parquet_pushdown(spark, tmp_path):
    for fares in ([-0.0] * 50 + [-3.0, 5.0], [0.0, 1e-300, None], [math.nan, 0.0]):
        df = create_local_df(spark, [(fare,) for fare in fares], "fare_amount double")
        df.coalesce(1).write.parquet(str(tmp_path), "append")
    assert (
        trips.count_zero_fares(spark.read.parquet(str(tmp_path))).first().trip_count
        == 52
    )


def test_lookup_over_broadcast_limit_uses_equivalent_salted_join(spark):
    facts_df = spark.range(8000, numPartitions=16).selectExpr(
        "IF(id % 4 = 0, nullif(id % 3, 0), 1) AS key"
    )
    lookup_df = create_local_df(
        spark, [(1, "a"), (1, "b"), (None, "c")], "key bigint, name string"
    )
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
        setting(spark, "spark.sql.adaptive.enabled", False),
    ):
        for how in ("inner", "left"):
            broadcast_df, salted_df = (
                join_lookup(facts_df, lookup_df, "key", how, limit)
                for limit in (10**6, 0)
            )
            assert "BroadcastHashJoin" in get_query_plan(broadcast_df)
            assert "Broadcast" not in get_query_plan(salted_df)
            assert_same_rows(salted_df, broadcast_df)
        rows_per_partition = [
            row["count"]
            for row in salted_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert max(rows_per_partition) < sum(rows_per_partition) / 2


@pytest.mark.parametrize("max_listed", [0, 10])
@pytest.mark.parametrize("keys", [["a", "a", None], ["a"], []])
def test_key_set_filter_and_join_return_same_rows(spark, keys, max_listed):
    rows = [("a", 1), ("a", 1), ("A", 2), (None, 3)]
    df = create_local_df(spark, rows, "key string, value int")
    key_set = KeySet(
        create_local_df(spark, [(key,) for key in keys], "key string"),
        "key",
        max_listed,
    )
    assert_same_rows(key_set.rows_in(df), [row for row in rows if row[0] in keys])
    assert_same_rows(
        key_set.rows_not_in(df), [row for row in rows if row[0] not in keys]
    )


def test_union_by_name_keeps_duplicates_and_reconciles_schemas(spark):
    first_df = spark.sql("SELECT 1L AS n, 1 AS code")
    second_df = spark.sql("SELECT 'x' AS CODE, 1.5D AS N, true AS extra")
    assert_same_rows(
        union_by_name([first_df, first_df, second_df]),
        [(1.0, "1", None)] * 2 + [(1.5, "x", True)],
    )


def test_quality_report_counts_nan_as_missing_not_as_outlier(spark):
    early = at("2024-03-10 02:30")
    late = at("2024-03-10 03:10")
    rows = [
        ("f", None, -0.0, 100.0, late, early),
        ("f", None, math.nan, math.nan, early, late),
        ("f", None, -1.0, math.inf, None, late),
        ("f", 1, None, None, late, late),
    ]
    schema = (
        "source_file string, vendorid bigint, fare_amount double, trip_distance double,"
        " tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz"
    )
    report_df = quality.quality_report(create_local_df(spark, rows, schema), YELLOW)
    assert_same_rows(
        report_df, [("f", None, 3, 1, 1, 1, 2, 1, 1), ("f", 1, 1, 0, 0, 1, 0, 0, 0)]
    )


def test_rows_are_classified_relative_to_source_file_month(spark):
    march_file = "yellow_tripdata_2024-03.parquet"
    timestamps = [
        at("2024-02-29 23:59"),
        at("2024-03-01"),
        at("2024-03-31 23:59"),
        at("2024-04-01"),
        None,
    ]
    rows = [(march_file, timestamp) for timestamp in timestamps] + [
        ("other", timestamps[1])
    ]
    df = create_local_df(
        spark, rows, "source_file string, tpep_pickup_datetime timestamp_ntz"
    )
    expected = [
        (march_file, date(2024, 2, 1), "before", 1),
        (march_file, date(2024, 3, 1), "inside", 2),
        (march_file, date(2024, 4, 1), "after", 1),
        (march_file, None, "unknown", 1),
        ("other", date(2024, 3, 1), "unknown", 1),
    ]
    assert_same_rows(quality.stray_dated_rows(df, YELLOW), expected)


def test_duplicate_detection_matches_null_and_nan_across_files(spark):
    rows = [
        ("b", None, math.nan),
        ("a", None, math.nan),
        ("a", "N", 5.0),
        ("a", "N", -5.0),
        ("a", "n", 5.0),
    ]
    df = create_local_df(spark, rows, "source_file string, flag string, fare double")
    assert_same_rows(quality.find_duplicate_trips(df), [(None, math.nan, "a", 2)])


def test_reissued_file_diff_counts_duplicate_rows_individually(spark):
    schema = "source_file string, fare double"
    stored_rows = [("mar", math.nan)] * 3 + [("mar", None), ("mar", 1.0), ("feb", 2.0)]
    reissued_rows = [
        ("mar", math.nan),
        ("mar", None),
        ("mar", None),
        ("mar", 2.0),
        ("jul", 1.0),
    ]
    diff_df = quality.diff_reissued_files(
        create_local_df(spark, stored_rows, schema),
        create_local_df(spark, reissued_rows, schema),
    )
    assert_same_rows(diff_df, [("mar", 5, 4, 2, 3, 2), ("jul", 0, 1, 0, 0, 1)])


def test_logical_sizes_count_values_and_text_bytes(spark):
    rows = [(at("2024-03-15 23:00"), math.nan, "é🚕", [1, 2]), (None, 1.0, None, None)]
    df = create_local_df(
        spark, rows, "time timestamp_ntz, fare double, note string, stops array<int>"
    )
    day = date(2024, 3, 15)
    expected = [
        (day, "time", 1, 8),
        (day, "fare", 1, 8),
        (day, "note", 1, 6),
        (day, "stops", 1, 5),
    ]
    expected += [
        (None, "time", 0, 0),
        (None, "fare", 1, 8),
        (None, "note", 0, 0),
        (None, "stops", 0, 0),
    ]
    assert_same_rows(profile_column_sizes(df, "time"), expected)
    scans = [
        ScanSpec("none"),
        ScanSpec("all", ["fare"]),
        ScanSpec("range", ["fare"], ("2024-03-01", "2024-03-15")),
    ]
    assert_same_rows(
        compare_scans(df, "time", scans).drop("mib"),
        [("none", 0), ("all", 16), ("range", 8)],
    )


def test_row_count_prunes_all_columns(spark):
    assert "ReadSchema: struct<>" in get_query_plan(
        trip_queries.total_row_count(spark, data_dir("sf0.001"))
    )


def test_top_revenue_zone_pushes_down_filters_prunes_columns_and_avoids_full_sort(
    spark,
):
    plan = get_query_plan(zone_queries.top_revenue_zone(spark, data_dir("sf0.001")))
    assert "GreaterThanOrEqual(lpep_pickup_datetime,2025-11-18T00:00)" in plan
    columns = (
        "lpep_pickup_datetime:timestamp_ntz,pulocationid:bigint,total_amount:double"
    )
    assert f"struct<{columns}>" in plan
    assert "BroadcastHashJoin" in plan
    assert "TakeOrderedAndProject" in plan
