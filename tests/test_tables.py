"""Tests for catalog tables, the Parquet lake and the warehouse built from it."""

import math
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import assert_same_rows, at, list_data_files
from tripflow.feeds import GREEN, YELLOW, FeedMonth
from tripflow.plans.outcomes import IncompleteLoadError
from tripflow.plans.reporting import load_unified_feed
from tripflow.plans.warehouse import (
    build_warehouse,
    land_parquet_months,
    merge_files,
    verify_parquet_months,
)
from tripflow.tables import catalog, changes
from tripflow.tables.day_table import DayTable


def write_file(path, **columns):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)
    return path


def write_trips(path, *vendor_ids):
    row_count = len(vendor_ids)
    return write_file(
        path,
        VendorID=pa.array(vendor_ids, pa.int64()),
        tpep_dropoff_datetime=[at("2024-03-15")] * row_count,
        PULocationID=[7] * row_count,
        fare_amount=[-0.0] * row_count,
    )


def test_external_table_picks_up_new_files_and_keeps_them_on_drop(
    spark, tmp_path, dataset
):
    table = f"{dataset}.trips"
    pattern = f"{tmp_path}/*.parquet"
    write_file(tmp_path / "a.parquet", id=[1])
    (tmp_path / "notes.txt").write_text("not Parquet")
    catalog.define_external(spark, table, pattern)
    assert_same_rows(catalog.read_current(spark, table), [(1,)])
    write_file(tmp_path / "b.parquet", id=[2], fee=[0.5])
    assert_same_rows(catalog.read_current(spark, table), [(1,), (2,)])
    catalog.define_external(spark, table, pattern)
    assert_same_rows(spark.table(table), [(1, None), (2, 0.5)])
    catalog.drop_table(spark, table)
    assert len(list_data_files(tmp_path)) == 2


def test_external_table_cannot_replace_managed_table(spark, tmp_path, dataset):
    table = f"{dataset}.trips"
    catalog.replace_table(spark.range(1), table)
    with pytest.raises(ValueError, match="managed"):
        catalog.define_external(
            spark, table, str(write_file(tmp_path / "a.parquet", id=[5]))
        )
    assert_same_rows(spark.table(table), [(0,)])


def test_replace_table_overwrites_data_and_schema_from_self_referencing_query(
    spark, dataset
):
    table = f"{dataset}.numbers"
    catalog.replace_table(spark.range(3), table)
    catalog.replace_table(
        spark.table(table).filter("id > 0").selectExpr("string(id) AS `a b`"), table
    )
    assert spark.table(table).dtypes == [("a b", "string")]
    assert_same_rows(spark.table(table), [("1",), ("2",)])


def test_failed_replace_leaves_only_original_table(spark, dataset):
    table = f"{dataset}.numbers"
    catalog.replace_table(spark.range(1), table)
    failing_df = spark.range(100, numPartitions=4).selectExpr("1 / (id - 99) AS other")
    with pytest.raises(PySparkException):
        catalog.replace_table(failing_df, table)
    assert_same_rows(spark.table(table), [(0,)])
    assert [entry.name for entry in spark.catalog.listTables(dataset)] == ["numbers"]


@pytest.mark.parametrize("partition_by", [[], ["part"]])
@pytest.mark.parametrize("killed", [False, True])
def test_table_swap_recovers_from_failure_at_any_step(
    spark, dataset, monkeypatch, partition_by, killed
):
    table = f"{dataset}.numbers"
    original_sql = spark.sql

    def make_version_df(version):
        return spark.range(2, numPartitions=1).selectExpr(
            f"{version} AS edition", "id AS part"
        )

    # Swap steps: create the new table, rename the old one to a backup, rename the new one,
    # and drop the backup.
    for step, expected_version in enumerate([1, 1, 1, 2]):
        catalog.replace_table(make_version_df(1), table, partition_by)
        seen_steps = []

        def failing_sql(statement, step=step, seen_steps=seen_steps):
            is_swap_step = re.match("CREATE|ALTER|DROP.*__replaced", statement)
            seen_steps.extend([statement] if is_swap_step else [])
            if (
                len(seen_steps) > step
                and killed
                or is_swap_step
                and len(seen_steps) == step + 1
            ):
                raise KeyboardInterrupt
            return original_sql(statement)

        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(spark, "sql", failing_sql)
            catalog.replace_table(make_version_df(2), table, partition_by)
        if killed:
            catalog.create_table(spark, table, make_version_df(0).schema, partition_by)
        assert_same_rows(spark.table(table), make_version_df(expected_version))
    catalog.replace_table(make_version_df(3), table, partition_by)
    assert_same_rows(spark.table(table), make_version_df(3))
    assert [entry.name for entry in spark.catalog.listTables(dataset)] == ["numbers"]


def test_append_rejects_lossy_casts(spark, dataset):
    table = f"{dataset}.amounts"
    catalog.replace_table(spark.sql("SELECT 1L AS whole, 0.5D AS fraction"), table)
    catalog.append_rows(spark.sql("SELECT 2.0D AS whole, 3 AS fraction"), table)
    for lossy_expr in (
        "1.75D AS whole",
        "double('NaN') AS whole",
        f"{2**53 + 1} AS fraction",
    ):
        with pytest.raises(PySparkException, match="cannot hold"):
            catalog.append_rows(spark.sql(f"SELECT {lossy_expr}"), table)
    assert_same_rows(spark.table(table), [(1, 0.5), (2, 3.0)])


def test_append_matches_columns_by_name_and_preserves_existing_files(spark, dataset):
    table = f"{dataset}.pairs"
    df = spark.sql("SELECT 1 AS a, 2 AS b")
    catalog.replace_table(spark.range(5), table)
    catalog.replace_with_empty(spark, table, df.schema)
    assert spark.table(table).isEmpty()
    catalog.append_rows(df, table)
    original_files = list_data_files(catalog.describe_table(spark, table).location)
    catalog.append_rows(df.selectExpr("b AS B", "a"), table)
    catalog.append_rows(df.select("b"), table)
    assert_same_rows(spark.table(table), [(1, 2), (1, 2), (None, 2)])
    assert original_files < list_data_files(
        catalog.describe_table(spark, table).location
    )
    with pytest.raises(ValueError, match="no columns"):
        catalog.append_rows(df.withColumn("c", F.lit(3)), table)


def test_sql_injection_in_table_name_is_rejected(spark):
    with pytest.raises(ValueError, match="Not a plain"):
        catalog.drop_table(spark, "trips PURGE")


def test_upsert_rewrites_only_changed_partitions_and_matches_null_keys(spark, dataset):
    table = f"{dataset}.totals"
    schema = "zone string, trips int, year int"
    stored_rows = [("a", 1, 2023), ("a", 1, 2024), (None, 1, 2024), ("a", 1, None)]
    catalog.replace_table(spark.createDataFrame(stored_rows, schema), table, ["year"])
    unchanged_partition = catalog.describe_table(spark, table).location / "year=2023"
    original_files = list_data_files(unchanged_partition)
    updates = [(None, 5, 2024), ("b", 6, 2024), ("a", 7, None)]
    for _ in range(2):
        changes.upsert(
            spark.createDataFrame(updates, schema), table, ["zone", "year"], "year"
        )
    assert_same_rows(spark.table(table), stored_rows[:2] + updates)
    assert list_data_files(unchanged_partition) == original_files


def test_unified_table_reloads_each_feed_independently(spark, dataset):
    table = f"{dataset}.trips"
    timestamp = at("2024-01-01")
    green_df = spark.createDataFrame(
        [(timestamp, 2)], "lpep_pickup_datetime timestamp_ntz, trip_type int"
    )
    yellow_df = spark.createDataFrame(
        [(1.5, timestamp), (math.nan, None)],
        "airport_fee double, tpep_pickup_datetime timestamp_ntz",
    )
    yellow_rows = [("yellow", timestamp, None, 1.5), ("yellow", None, None, None)]

    def read_table():
        return spark.table(table).select(
            "feed", "pickup_datetime", "trip_type", "airport_fee"
        )

    for trips_df, feed in [(green_df, GREEN), (yellow_df, YELLOW), (green_df, GREEN)]:
        load_unified_feed(trips_df, feed, table)
    assert_same_rows(read_table(), [("green", timestamp, 2, None), *yellow_rows])
    load_unified_feed(green_df.limit(0), GREEN, table)
    assert_same_rows(read_table(), yellow_rows)


def test_landing_fails_until_all_months_are_present(spark, tmp_path):
    source = tmp_path / "source"
    lake = tmp_path / "new" / "lake"
    january_file = write_trips(source / "yellow_tripdata_2024-01.parquet", 1, 1)
    with pytest.raises(IncompleteLoadError) as exc_info:
        land_parquet_months(spark, source, lake, "yellow", 2024, [1, 2])
    assert exc_info.value.reasons == {FeedMonth("yellow", "202402"): "missing"}
    assert (
        lake / "yellow/2024" / january_file.name
    ).read_bytes() == january_file.read_bytes()
    report_df = verify_parquet_months(spark, lake, "yellow", 2024, [1, 2])
    assert_same_rows(
        report_df.drop("lake_path"), [("202401", True, 2), ("202402", False, 0)]
    )

    write_trips(january_file, 1)
    write_trips(source / "yellow_tripdata_2024-02.parquet", 1, 2, 3)
    report_df = land_parquet_months(spark, source, lake, "yellow", 2024, [1, 2])
    assert_same_rows(
        report_df.drop("lake_path"), [("202401", True, 1), ("202402", True, 3)]
    )


@pytest.mark.parametrize("kept_bytes", [0, 4, -9])
def test_empty_or_truncated_file_does_not_overwrite_valid_file(
    spark, tmp_path, kept_bytes
):
    source = write_trips(tmp_path / "yellow_tripdata_2024-01.parquet", 1)
    lake = tmp_path / "lake"
    land_parquet_months(spark, tmp_path, lake, "yellow", 2024, [1])
    valid_bytes = source.read_bytes()
    source.write_bytes(valid_bytes[:kept_bytes])
    with pytest.raises(OSError, match="Cannot land"):
        land_parquet_months(spark, tmp_path, lake, "yellow", 2024, [1])
    assert (lake / "yellow/2024" / source.name).read_bytes() == valid_bytes


def test_empty_month_is_reported_as_missing(spark, tmp_path):
    write_file(
        tmp_path / "yellow_tripdata_2024-01.parquet", id=pa.array([], pa.int64())
    )
    with pytest.raises(IncompleteLoadError, match="202401: missing"):
        land_parquet_months(spark, tmp_path, tmp_path / "lake", "yellow", 2024, [1])


def test_warehouse_build_handles_schema_drift(spark, tmp_path, dataset):
    source = tmp_path / "source"
    timestamp = at("2024-03-15")

    def add_file_and_build(name, **columns):
        columns |= {"VendorID": [1], YELLOW.dropoff_time: [timestamp]}
        write_file(source / f"{name}.parquet", **columns)
        return build_warehouse(spark, source, tmp_path / "a, [lake]", dataset)

    add_file_and_build("yellow_tripdata_2023-12", passenger_count=[2])
    add_file_and_build("yellow_tripdata_2024-01", Passenger_count=[1.5], fee=[0.5])
    warehouse = add_file_and_build("late, fixed", passenger_count=[3])
    for table in (warehouse.external, warehouse.managed, warehouse.optimized.name):
        df = spark.table(table).select("passenger_count", "fee")
        assert_same_rows(df, [(2.0, None), (1.5, 0.5), (3.0, None)])


def test_interrupted_warehouse_build_completes_on_rerun(spark, tmp_path, monkeypatch):
    source = tmp_path / "source"
    dataset = "not_yet_created"
    write_trips(source / "yellow_tripdata_2023-12.parquet", 1, None)
    write_trips(source / "yellow_tripdata_2024-01.parquet", 1)
    write_trips(source / "corrections.parquet", 2)
    write_trips(source / "green_tripdata_2024-01.parquet", 9)

    def raise_interrupt(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(DayTable, "replace", raise_interrupt)
        build_warehouse(spark, source, tmp_path / "lake", dataset)
    warehouse = build_warehouse(spark, source, tmp_path / "lake", dataset)
    expected = [
        (name, 4, 4, 1, 4, 3) for name in ("yellow_ext", "yellow", "yellow_part_clust")
    ]
    assert_same_rows(warehouse.compare_contents("2024-03-01", "2024-03-15"), expected)

    write_trips(tmp_path / "lake/yellow/2024/later.parquet", 5)
    assert catalog.read_current(spark, warehouse.external).count() == 5
    assert catalog.read_current(spark, warehouse.managed).count() == 4


def test_merge_replaces_rows_from_reissued_files_and_adds_new_columns(
    spark, tmp_path, dataset
):
    table = DayTable(spark, f"{dataset}.trips", YELLOW.dropoff_time, "vendorid")
    january_file, february_file = (
        f"yellow_tripdata_2024-0{month}.parquet" for month in (1, 2)
    )
    write_trips(tmp_path / "first" / january_file, 1, 1)
    write_trips(tmp_path / "first" / february_file, 2)
    write_trips(tmp_path / "first/green_tripdata_2024-01.parquet", 9)
    merge_files(table, tmp_path / "first", YELLOW)
    write_file(
        tmp_path / "later" / january_file,
        vendorid=pa.array([3], pa.int32()),
        tpep_dropoff_datetime=[at("2024-01-31")],
        airport_fee=[1.5],
    )
    assert len(merge_files(table, tmp_path / "later", YELLOW)) == 2
    merged_df = table.read().select("source_file", "vendorid", "airport_fee")
    assert_same_rows(merged_df, [(january_file, 3, 1.5), (february_file, 2, None)])


def test_merge_rejects_lossy_casts_and_deletes_rows_on_empty_reissue(
    spark, tmp_path, dataset
):
    table = DayTable(spark, f"{dataset}.trips", YELLOW.dropoff_time)

    def write_and_merge(name, fees, fee_type):
        timestamps = pa.array([at("2024-01-31")] * len(fees), pa.timestamp("us"))
        path = tmp_path / f"{name} {len(fees)}" / f"{name}.parquet"
        write_file(
            path, tpep_dropoff_datetime=timestamps, airport_fee=pa.array(fees, fee_type)
        )
        merge_files(table, path.parent, YELLOW)

    write_and_merge("a", [1], pa.int64())
    write_and_merge("b+ 5%", [2], pa.int64())
    with pytest.raises(PySparkException, match="cannot hold 1.75"):
        write_and_merge("c", [1.75], pa.float64())
    write_and_merge("a", [], pa.int64())
    assert_same_rows(
        table.read().select("source_file", "airport_fee"), [("b+ 5%.parquet", 2)]
    )


def test_merge_rejects_table_without_source_file_column(spark, tmp_path, dataset):
    table = DayTable(spark, f"{dataset}.trips", YELLOW.dropoff_time)
    table.replace(spark.read.parquet(str(write_trips(tmp_path / "trips.parquet", 1))))
    with pytest.raises(ValueError, match="which file"):
        merge_files(table, tmp_path, YELLOW)
