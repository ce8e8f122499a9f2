import math
from datetime import date

import pytest

from tests.support import assert_same_rows, at
from tripflow.feeds import GREEN
from tripflow.operators.zones import ZoneLookup
from tripflow.streaming import daily
from tripflow.streaming.append import append_stream
from tripflow.streaming.runner import read_parquet_stream
from tripflow.tables.day_table import DayTable
from tripflow.tables.inspection import clustering_report

SCHEMA = (
    "lpep_pickup_datetime timestamp_ntz, pulocationid bigint, trip_distance double,"
    " fare_amount double, total_amount double"
)
FIRST_BATCH = [
    (at("2025-11-02 08:00"), 2, 1.0, 0.0, 0.1),
    (at("2025-11-02 09:00"), 1, 100.0, 5.0, 0.2),
    (at("2009-01-01"), 1, math.nan, math.nan, math.nan),
    (None, 1, 2.0, 0.0, 9.0),
]
LATE_BATCH = [
    (at("2025-11-02 08:00"), 2, 1.0, 0.0, 0.1),
    (at("2009-01-01"), 9, 3.0, None, 7.0),
    (None,) * 5,
]


@pytest.fixture
def arrive(spark, tmp_path):
    """Provide a helper that adds a Parquet file to the input directory and returns its stream."""

    def add_file(rows):
        batch_df = spark.createDataFrame(rows, SCHEMA).coalesce(1)
        batch_df.write.parquet(str(tmp_path / "in"), "append")
        return read_parquet_stream(spark, tmp_path / "in", SCHEMA)

    return add_file


@pytest.fixture
def stop_after(monkeypatch):
    """Provide a helper that fails a job between its batch write and the checkpoint commit."""

    def run_with_failure(target, step_name, job):
        original_step = getattr(target, step_name)

        def fail_after_step(*args):
            original_step(*args)
            raise ConnectionError

        with monkeypatch.context() as patch, pytest.raises(ConnectionError):
            patch.setattr(target, step_name, fail_after_step)
            job()

    return run_with_failure


def test_daily_stats_include_late_rows_and_count_replayed_batch_once(
    spark, tmp_path, dataset, arrive, stop_after
):
    table = f"{dataset}.stats"

    def update_stats(trip_stream):
        daily.update_daily_trip_stats(
            trip_stream, GREEN, table, tmp_path / "checkpoint"
        )
        return spark.table(table).drop(daily.PARTITION_COLUMN)

    november_day = date(2025, 11, 2)
    outlier_day = date(2009, 1, 1)
    expected = [
        (november_day, 2, 1, 1, 1.0),
        (outlier_day, 1, 0, 0, None),
        (None, 1, 0, 1, 2.0),
    ]
    assert_same_rows(update_stats(arrive(FIRST_BATCH)), expected)
    trip_stream = arrive(LATE_BATCH)
    stop_after(daily, "upsert", lambda: update_stats(trip_stream))
    expected = [
        (november_day, 3, 2, 2, 1.0),
        (outlier_day, 2, 0, 0, 3.0),
        (None, 2, 0, 1, 2.0),
    ]
    assert_same_rows(update_stats(trip_stream), expected)


def test_daily_revenue_upserts_only_changed_rows(spark, tmp_path, dataset, arrive):
    table = f"{dataset}.revenue"
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    zones = ZoneLookup(
        spark.createDataFrame(
            [(1, "Harbor"), (2, None), (2, None)], ["locationid", "zone_name"]
        )
    )
    for rows in (FIRST_BATCH, LATE_BATCH):
        daily.update_daily_zone_revenue(
            arrive(rows), zones, GREEN, table, tmp_path / "checkpoint"
        )
    expected = [
        (date(2025, 11, 2), None, 4, 0.4),
        (date(2025, 11, 2), "Harbor", 1, 0.2),
        (date(2009, 1, 1), "Harbor", 1, None),
    ]
    assert_same_rows(spark.table(table).drop(daily.PARTITION_COLUMN), expected)
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_partitions


def test_new_files_are_appended_exactly_once(
    spark, tmp_path, dataset, arrive, stop_after
):
    table = DayTable(
        spark, f"{dataset}.trips", GREEN.pickup_time, "pulocationid", "pickup_day"
    )
    append_stream(arrive(FIRST_BATCH), table, tmp_path / "checkpoint")
    assert clustering_report(table).filter("NOT is_clustered").isEmpty()
    trip_stream = arrive(LATE_BATCH)
    stop_after(
        DayTable,
        "append_once",
        lambda: append_stream(trip_stream, table, tmp_path / "checkpoint"),
    )
    append_stream(trip_stream, table, tmp_path / "checkpoint")
    assert_same_rows(table.read(), FIRST_BATCH + LATE_BATCH)


def test_second_stream_to_same_table_is_not_treated_as_replay(
    spark, tmp_path, dataset, arrive
):
    table = DayTable(spark, f"{dataset}.trips", GREEN.pickup_time)
    arrive(FIRST_BATCH)
    arrive(LATE_BATCH)
    one_file_per_batch = read_parquet_stream(
        spark, tmp_path / "in", SCHEMA, max_batch_bytes=1
    )
    for checkpoint in ("one", "other"):
        append_stream(one_file_per_batch, table, tmp_path / checkpoint)
    assert_same_rows(table.read(), (FIRST_BATCH + LATE_BATCH) * 2)
