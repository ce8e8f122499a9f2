import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import assert_same_rows, at, write_gzip
from tripflow.cli import main
from tripflow.commands import CHECKS
from tripflow.feeds import YELLOW
from tripflow.tables.catalog import read_current
from tripflow.tables.day_table import DayTable
from tripflow.tables.inspection import find_unclustered_days


@pytest.fixture
def run(spark, capsys):
    """Provide a CLI runner that returns the exit code and stdout with spaces removed."""

    def run_command(*args):
        exit_code = main(list(map(str, args)), spark)
        return exit_code, capsys.readouterr().out.replace(" ", "")

    return run_command


def test_ingest_and_answer_end_to_end(run, tmp_path, dataset):
    header = "lpep_pickup_datetime,PULocationID,DOLocationID,trip_distance,tip_amount,total_amount"
    trips_path = write_gzip(
        tmp_path / "trips.csv.gz", f"{header}\n18.11.2025,1,1,0.5,2,9.5\n"
    )
    (tmp_path / "zones.csv").write_text("LocationID,Zone\n1,Harbor\n")
    assert run(
        "ingest", trips_path, f"{dataset}.trips", "--time-format", "dd.MM.yyyy"
    ) == (0, "")
    assert run("ingest-zones", tmp_path / "zones.csv", f"{dataset}.zones") == (0, "")
    lookup_args = ("--zone-table", f"{dataset}.zones")
    query_args = ("--revenue-day", "2025-11-18", "--tip-zone", "Harbor")
    _, output = run("answer", "green", f"{dataset}.trips", *lookup_args, *query_args)
    assert "|1|2025-11-18|0.5|Harbor|9.5|Harbor|2|" in output
    assert "|110|0.0|" in run("gzip-size", trips_path)[1]


def test_results_are_printed_or_written_without_truncation(run, spark, tmp_path):
    statement = "SELECT id FROM range(2500)"
    assert run("sql", statement)[1].split() == [
        f"|{cell}|" for cell in ("id", *range(2500))
    ]
    assert run("sql", statement, "--output", tmp_path / "ids") == (0, "")
    assert spark.read.parquet(str(tmp_path / "ids")).count() == 2500
    pq.write_table(
        pa.table({"VendorID": [*range(1500)] * 2}), tmp_path / "trips.parquet"
    )
    run(
        "check",
        "yellow",
        "repeats",
        "--source",
        tmp_path,
        "--output",
        tmp_path / "repeats",
    )
    assert spark.read.parquet(str(tmp_path / "repeats")).count() == 1500


def test_follow_processes_backlog_in_bounded_batches(run, spark, tmp_path, dataset):
    (tmp_path / "files").mkdir()
    for vendor in range(3):
        pq.write_table(
            pa.table({"VendorID": [vendor]}), tmp_path / f"files/{vendor}.parquet"
        )
    path_args = ("--source", tmp_path / "files", "--checkpoint", tmp_path / "progress")
    run(
        "follow",
        "yellow",
        "trips",
        f"{dataset}.trips",
        *path_args,
        "--max-batch-bytes",
        1,
    )
    assert len(list(tmp_path.glob("progress/commits/[0-9]"))) == 3
    assert_same_rows(
        spark.table(f"{dataset}.trips").select("vendorid"), [(0,), (1,), (2,)]
    )


def test_monthly_commands_fail_while_a_month_is_missing(run, tmp_path, dataset):
    path_args = ("--inbox", tmp_path / "inbox", "--warehouse", tmp_path / "warehouse")
    load_args = (*path_args, "--lake", tmp_path / "lake", "--dataset", dataset)
    month_args = ("2021-01", "2021-02", "--feed", "green")
    write_gzip(tmp_path / "inbox/green_tripdata_2021-01.csv.gz", "VendorID\n1\n")
    assert run("load", *month_args, *load_args)[0] == 1
    assert run("verify", *month_args, *path_args)[0] == 1
    write_gzip(tmp_path / "inbox/green_tripdata_2021-02.csv.gz", "VendorID\n1\n2\n")
    assert (
        run("catch-up", "2021-01", *load_args, "--checkpoint", tmp_path / "progress")[0]
        == 0
    )
    assert run("verify", *month_args, *path_args)[0] == 0
    count_queries = (
        f"SELECT count(*) AS cnt FROM {dataset}.green_tripdata_20210{n}" for n in (1, 2)
    )
    assert (
        "|3|"
        in run("sql", f"SELECT sum(cnt) FROM ({' UNION ALL '.join(count_queries)})")[1]
    )


def test_drift_and_quarantine_operate_per_month(run, spark, tmp_path, dataset):
    # The malformed records are synthetic test data.
    inbox = tmp_path / "inbox"
    table = f"{dataset}.quarantine"
    write_gzip(inbox / "green_tripdata_2021-01.csv.gz", "VendorID\n1\none\n")
    write_gzip(inbox / "green_tripdata_2021-02.csv.gz", "VendorID,extra\n1,2\n1,2,3\n")
    month_args = ("2021-01", "2021-02", "--inbox", inbox)
    assert "|green|202102|extra|added|NULL|bigint|" in run("drift", *month_args)[1]
    assert run("quarantine", *month_args, "--table", table) == (0, "")
    february_row = ("too_many_fields", None, "1,2,3", 1, "green", "202102")
    january_row = ("bad_value", "vendorid", "one", 1, "green", "202101")
    assert_same_rows(spark.table(table), [january_row, february_row])
    write_gzip(inbox / "revision_2/green_tripdata_2021-01.csv.gz", "VendorID\n1\n1\n")
    run("quarantine", "2021-01", "--inbox", inbox, "--table", table)
    assert_same_rows(spark.table(table), [february_row])


def test_replay_moves_repaired_record_to_monthly_table(run, spark, tmp_path, dataset):
    # The malformed record is synthetic test data.
    write_gzip(tmp_path / "inbox/green_tripdata_2021-01.csv.gz", "VendorID\n1\ntwo\n")
    repair = {"repair_id": 1, "feed": "green", "period": "202101", "revision": 1}
    repair |= {"record_text": "two", "repaired_text": "2"}
    pq.write_table(pa.Table.from_pylist([repair]), tmp_path / "repairs.parquet")
    month_args = ("2021-01", "--inbox", tmp_path / "inbox")
    table_args = ("--table", f"{dataset}.quarantine")
    warehouse_args = ("--warehouse", tmp_path / "warehouse")
    run(
        "load",
        *month_args,
        *warehouse_args,
        "--lake",
        tmp_path / "lake",
        "--dataset",
        dataset,
    )
    run("quarantine", *month_args, *table_args)
    assert run(
        "replay", tmp_path / "repairs.parquet", *warehouse_args, *table_args
    ) == (0, "")
    assert_same_rows(
        read_current(spark, f"{dataset}.green_tripdata_202101"), [(1,), (2,)]
    )
    assert spark.table(f"{dataset}.quarantine").isEmpty()


def test_check_merge_and_follow_process_parquet_files(run, spark, tmp_path, dataset):
    columns = dict.fromkeys(
        (YELLOW.pickup_time, YELLOW.dropoff_time), [at("2024-03-02")] * 2
    )
    columns |= dict.fromkeys(("VendorID", "PULocationID", "DOLocationID"), [1, 1])
    columns |= dict.fromkeys(
        ("trip_distance", "fare_amount", "total_amount"), [6.0, -6.0]
    )
    (tmp_path / "files").mkdir()
    pq.write_table(
        pa.table(columns), tmp_path / "files/yellow_tripdata_2024-03.parquet"
    )
    source_args = ("--source", tmp_path / "files")
    reports = {check: run("check", "yellow", check, *source_args) for check in CHECKS}
    assert {exit_code for exit_code, _ in reports.values()} == {0}
    assert "|2024-03-01|1|1|1|6.0|" in reports["reversals"][1]
    assert run("merge", "yellow", f"{dataset}.merged", *source_args) == (0, "")
    assert spark.table(f"{dataset}.merged").count() == 2

    spark.sql("SELECT 1 AS locationid, 'Harbor' AS zone_name").write.saveAsTable(
        f"{dataset}.zones"
    )
    for output_type, expected_count in {
        "trips": 2,
        "daily-counts": 1,
        "daily-revenue": 1,
    }.items():
        table = f"{dataset}.{output_type.replace('-', '_')}"
        checkpoint_args = ("--checkpoint", tmp_path / output_type)
        run(
            "follow",
            "yellow",
            output_type,
            table,
            *source_args,
            *checkpoint_args,
            "--zone-table",
            f"{dataset}.zones",
        )
        assert spark.table(table).count() == expected_count


def test_recluster_detects_and_rewrites_unclustered_days(run, spark, dataset):
    table = DayTable(spark, f"{dataset}.trips", YELLOW.dropoff_time, "vendorid")
    rows = [(vendor, at("2024-03-02")) for vendor in (2, 1)]
    trips = spark.createDataFrame(
        rows, f"vendorid bigint, {YELLOW.dropoff_time} timestamp_ntz"
    )
    table.replace(trips)
    table.append(trips.coalesce(1))
    assert find_unclustered_days(table)
    assert run("recluster", "yellow", table.name) == (0, "")
    assert not find_unclustered_days(table)
    assert_same_rows(table.read(), rows * 2)


def test_land_and_build_create_warehouse_from_parquet_files(run, tmp_path, dataset):
    trips = pa.table({"VendorID": [6], "tpep_dropoff_datetime": [at("2024-03-02")]})
    pq.write_table(trips, tmp_path / "yellow_tripdata_2024-03.parquet")
    path_args = ("--source", tmp_path, "--lake", tmp_path / "lake")
    assert run("land", "yellow", 2024, 3, 4, *path_args)[0] == 1
    assert "|true|1|" in run("land", "yellow", 2024, 3, *path_args)[1]
    assert run("build", "yellow", dataset, *path_args)[0] == 0
    assert (
        "|6|"
        in run("sql", f"SELECT DISTINCT VendorID FROM {dataset}.yellow_part_clust")[1]
    )
