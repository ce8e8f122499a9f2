"""Tests for the monthly CSV jobs. All corrupt records and files are synthetic."""

import gzip
import os
from dataclasses import dataclass
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from tests.support import assert_same_rows, list_data_files, write_gzip
from tripflow.feeds import FeedMonth
from tripflow.operators.zones import ZoneLookup
from tripflow.plans import audits, monthly, repairs, reporting
from tripflow.plans.monthly import LoadRules
from tripflow.plans.outcomes import IncompleteLoadError, LoadOutcome, LoadStatus
from tripflow.sources import csv_conversion
from tripflow.sources.csv_records import open_csv_files
from tripflow.sources.deliveries import inbox_path, list_deliveries
from tripflow.storage import Location
from tripflow.streaming.catchup import catch_up
from tripflow.tables.monthly import MonthlyTables

JANUARY, FEBRUARY, MARCH, APRIL = (
    FeedMonth("yellow", f"20210{n}") for n in (1, 2, 3, 4)
)
GREEN_JANUARY = FeedMonth("green", "202101")
ONE_BAD_RECORD = LoadRules(max_bad_records=1)
RECORDS_OVER_ERROR_LIMIT = ["1,9", "bad", "bad"]


@dataclass
class PipelineHarness:
    """Temporary inbox, lake and warehouse, with helpers for running the load jobs."""

    root: Path
    tables: MonthlyTables

    @property
    def inbox(self):
        return self.root / "inbox"

    @property
    def lake(self):
        return self.root / "lake"

    def deliver(self, month, records, revision=1, header="PULocationID,total_amount"):
        path = self.inbox / inbox_path(month.file_name(), revision)
        return write_gzip(path, "\n".join([header, *records]))

    def backfill(
        self, first="2021-01", last="2021-04", feeds=("yellow",), rules=ONE_BAD_RECORD
    ):
        return monthly.backfill(
            self.tables, self.inbox, self.lake, feeds, first, last, rules
        )

    def catch_up(self):
        checkpoint = self.root / "checkpoint"
        return catch_up(
            self.tables, self.inbox, checkpoint, "2021-01", self.lake, ONE_BAD_RECORD
        )

    def amounts(self, month):
        return sorted(row.total_amount for row in self.tables.read([month]).collect())


@pytest.fixture
def site(spark, tmp_path):
    root = tmp_path / "a site"
    return PipelineHarness(root, MonthlyTables(spark, root / "warehouse"))


def statuses(outcomes):
    return [outcome.status for outcome in outcomes]


def test_run_month_lands_latest_revision_unchanged_and_loads_valid_records(site):
    site.deliver(MARCH, ["1,99"])
    latest_path = site.deliver(MARCH, ["1,5", "1,5", "bad", "", "2,7"], revision=10)
    site.deliver(MARCH, ["1,98"], revision=2)
    outcome = monthly.run_month(
        site.tables, site.inbox, site.lake, "yellow", "2021-03-01"
    )
    assert outcome == LoadOutcome(
        MARCH, LoadStatus.LOADED, revision=10, record_count=4, bad_records=1
    )
    assert site.amounts(MARCH) == [5, 5, 7]
    landed_path = site.lake / "raw/yellow/2021/yellow_tripdata_2021-03.csv.gz"
    assert landed_path.read_bytes() == latest_path.read_bytes()


@pytest.mark.parametrize(
    ("bad_records", "status"), [(1000, LoadStatus.LOADED), (1001, LoadStatus.REFUSED)]
)
def test_default_error_limit_is_1000_bad_records(site, bad_records, status):
    site.deliver(MARCH, ["bad"] * bad_records)
    assert statuses(site.backfill("2021-03", "2021-03", rules=LoadRules())) == [status]


def test_rejected_load_raises_and_preserves_existing_rows(site):
    site.deliver(MARCH, ["1,5"])
    site.backfill()
    site.deliver(MARCH, RECORDS_OVER_ERROR_LIMIT, revision=2)
    with pytest.raises(IncompleteLoadError, match="yellow_tripdata_202103: refused"):
        monthly.run_month(
            site.tables, site.inbox, site.lake, "yellow", "2021-03", ONE_BAD_RECORD
        )
    assert_same_rows(site.tables.totals([MARCH]), [("yellow", "202103", 1, 1, 5.0)])


def test_failed_months_do_not_block_other_months(site):
    site.deliver(JANUARY, RECORDS_OVER_ERROR_LIMIT)
    site.deliver(FEBRUARY, ["1,5", "bad"])
    truncated_path = site.deliver(MARCH, [f"{n},{n}" for n in range(50_000)])
    truncated_path.write_bytes(truncated_path.read_bytes()[:-2000])
    site.deliver(APRIL, []).write_text("not gzip")
    site.deliver(FeedMonth("yellow", "202106"), ["1,1"])
    outcomes = site.backfill(last="2021-05")
    assert statuses(outcomes) == ["refused", "loaded", "failed", "failed", "missing"]
    assert [loaded.month for loaded in site.tables.held()] == [FEBRUARY]
    assert not list((site.root / "warehouse/_staging").iterdir())


def test_rerun_overwrites_only_target_month_and_archives_previous_version(site):
    for month in (JANUARY, FEBRUARY, GREEN_JANUARY):
        site.deliver(month, ["1,5"])
    site.backfill(feeds=["green", "yellow"])
    files_before = {
        month: list_data_files(site.tables.location(month))
        for month in (JANUARY, FEBRUARY, GREEN_JANUARY)
    }
    site.deliver(JANUARY, ["1,6", "1,7"], revision=2)
    site.backfill(last="2021-01")
    assert site.amounts(JANUARY) == [6, 7]
    for other_month in (FEBRUARY, GREEN_JANUARY):
        assert (
            list_data_files(site.tables.location(other_month))
            == files_before[other_month]
        )
    (archived_path,) = site.root.glob("warehouse/_history/*/yellow_tripdata_202101")
    assert list_data_files(archived_path) == files_before[JANUARY]


def test_header_only_file_truncates_its_month(site):
    site.deliver(MARCH, ["1,5"])
    site.backfill()
    site.deliver(MARCH, [], revision=2)
    site.backfill()
    assert_same_rows(site.tables.totals([MARCH]), [("yellow", "202103", 2, 0, None)])
    assert set(site.tables.read([MARCH]).columns) == {
        "feed",
        "period",
        "pulocationid",
        "total_amount",
    }


def test_interrupted_publish_does_not_lose_or_duplicate_rows(site, monkeypatch):
    site.deliver(JANUARY, ["1,1"])
    site.deliver(FEBRUARY, ["1,2"])
    site.backfill()
    site.deliver(JANUARY, ["1,3"], revision=2)
    site.deliver(FEBRUARY, ["1,4"], revision=2)
    original_move_to = Location.move_to

    def interrupt_february_publish(source, target):
        if "_staging" in source.uri and target == site.tables.location(FEBRUARY):
            raise KeyboardInterrupt
        original_move_to(source, target)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Location, "move_to", interrupt_february_publish)
        site.backfill()
    assert (site.amounts(JANUARY), site.amounts(FEBRUARY)) == ([3], [2])
    site.backfill()
    assert (site.amounts(JANUARY), site.amounts(FEBRUARY)) == ([3], [4])


def test_months_keep_their_own_schemas_and_union_by_name(spark, site, dataset):
    site.deliver(JANUARY, ["1,5"])
    site.deliver(
        FEBRUARY, ["6,1.25,2.0"], header="Total_Amount,Airport_fee,pulocationid"
    )
    site.backfill()
    union_df = site.tables.read().select(
        "period", "pulocationid", "total_amount", "airport_fee"
    )
    assert_same_rows(union_df, [("202101", 1, 5.0, None), ("202102", 2, 6.0, 1.25)])
    site.tables.register(dataset)
    assert_same_rows(spark.table(f"{dataset}.yellow_tripdata_202101"), [(1, 5.0)])
    assert_same_rows(spark.table(f"{dataset}.yellow_tripdata_202102"), [(6.0, 1.25, 2)])


def test_detected_types_are_reconciled_across_months(site):
    site.deliver(JANUARY, ["1,1"] * 20 + ["?,1"], header="size,code")
    site.deliver(FEBRUARY, ["1.5,2021-02-01 00:00:00"], header="size,code")
    outcomes = site.backfill(last="2021-02", rules=LoadRules(detect_types=True))
    assert [outcome.bad_records for outcome in outcomes] == [1, 0]
    assert dict(site.tables.read([JANUARY]).dtypes)["size"] == "bigint"
    expected = [(1.0, "1")] * 20 + [(1.5, "2021-02-01 00:00:00")]
    assert_same_rows(site.tables.read().select("size", "code"), expected)


def test_detected_type_mismatches_are_bounded_only_by_error_limit(site):
    site.deliver(JANUARY, ["1.5"] * 8000 + ["oops"] * 2000, header="price")
    site.deliver(FEBRUARY, ["1.5"] * 7 + ["oops"], header="price")
    outcomes = site.backfill(last="2021-02", rules=LoadRules(detect_types=True))
    assert [(o.status, o.bad_records) for o in outcomes] == [
        ("refused", 2000),
        ("loaded", 1),
    ]


def test_mostly_invalid_column_does_not_widen_other_months_to_string(site):
    site.deliver(JANUARY, ["1.5,a"], header="price,note")
    site.backfill(last="2021-01", rules=LoadRules(detect_types=True))
    site.deliver(FEBRUARY, ["oops,b", "oops,c", "2,d"], header="price,note")
    outcomes = site.backfill("2021-02", "2021-02", rules=LoadRules(detect_types=True))
    assert statuses(outcomes) == ["refused"]
    assert_same_rows(site.tables.read().select("price"), [(1.5,)])


def test_load_fails_when_middle_part_file_has_reordered_columns(site):
    for part, header in {
        "a": "extra,mta_tax",
        "b": "mta_tax,extra",
        "c": "extra,mta_tax",
    }.items():
        write_gzip(
            site.inbox / JANUARY.file_name() / f"{part}.csv.gz", f"{header}\n1,2"
        )
    assert statuses(site.backfill(last="2021-01")) == ["failed"]


def test_write_error_is_raised_without_retry(spark, site, monkeypatch):
    attempts = []

    def fail_to_write(*args):
        attempts.append(args)
        spark.sql("SELECT raise_error('The disk is full') FROM range(1)").collect()

    for month in (JANUARY, FEBRUARY, MARCH):
        site.deliver(month, ["1,5"])
    monkeypatch.setattr(csv_conversion, "_write", fail_to_write)
    with pytest.raises(PySparkException, match="disk is full"):
        site.backfill()
    assert len(attempts) == 1


def test_empty_month_does_not_widen_other_months_to_string(site):
    site.deliver(JANUARY, ["1,1.5"])
    site.deliver(FEBRUARY, [])
    site.backfill(last="2021-02", rules=LoadRules(detect_types=True))
    assert_same_rows(
        site.tables.read().select("pulocationid", "total_amount"), [(1, 1.5)]
    )


def test_unclosed_quote_spanning_records_fails_only_its_file(site):
    site.deliver(JANUARY, ["1,5", '1,"5', "1,6", "1,7"])
    site.deliver(FEBRUARY, ["1,5", '1,"5"0'])
    assert statuses(site.backfill(last="2021-02")) == ["failed", "loaded"]
    assert [loaded.month for loaded in site.tables.held()] == [FEBRUARY]


def test_row_counts_use_file_period_and_prune_other_months(site):
    records_by_month = {
        JANUARY: ["1,5"],
        FEBRUARY: ["1,5"],
        MARCH: [],
        APRIL: RECORDS_OVER_ERROR_LIMIT,
    }
    for month, records in records_by_month.items():
        site.deliver(month, records)
    site.deliver(FeedMonth("yellow", "202012"), ["1,5"])
    site.backfill(first="2020-12")
    yearly_df = reporting.yearly_row_counts(site.tables, ["green", "yellow"], 2021)
    assert_same_rows(yearly_df, [("green", 0, 0), ("yellow", 2, 3)])
    january_df = reporting.month_row_count(site.tables, JANUARY)
    assert january_df.first().cnt == 1
    assert ["period=202101" in path for path in january_df.inputFiles()] == [True]
    assert reporting.month_row_count(site.tables, APRIL).first().cnt == 0


def test_verification_reports_source_and_target_counts_and_failed_months(site):
    for month, records in {
        JANUARY: ["1,5", "bad"],
        FEBRUARY: ["bad"],
        MARCH: RECORDS_OVER_ERROR_LIMIT,
    }.items():
        site.deliver(month, records)
    site.backfill()
    report = audits.verify_loads(
        site.tables, site.inbox, ["yellow"], "2021-01", "2021-04"
    )
    expected = [
        ("yellow", "202101", "ok", 2, 1, 1),
        ("yellow", "202102", "empty", 1, 0, 1),
        ("yellow", "202103", "refused", 3, 0, 3),
        ("yellow", "202104", "missing", 0, 0, 0),
    ]
    assert_same_rows(report, expected)
    with pytest.raises(IncompleteLoadError) as exc_info:
        audits.require_verified(report)
    assert exc_info.value.reasons == {MARCH: "refused", APRIL: "missing"}


def test_verification_fails_when_latest_revision_was_rejected(site):
    for revision, records in {1: ["1,5"], 2: RECORDS_OVER_ERROR_LIMIT}.items():
        site.deliver(JANUARY, records, revision)
        site.backfill()
    report = audits.verify_loads(
        site.tables, site.inbox, ["yellow"], "2021-01", "2021-01"
    )
    with pytest.raises(IncompleteLoadError, match="202101: stale"):
        audits.require_verified(report)


def test_landing_overwrites_entire_multipart_directory(spark, site):
    for part in "abc":
        write_gzip(
            site.inbox / MARCH.file_name() / f"{part}.csv.gz", 'remarks\n"1\n2"\n\n'
        )
    write_gzip(site.inbox / f"{APRIL.file_name()}.tmp", "remarks\n1")

    def land_and_report():
        deliveries = monthly.land_deliveries(
            spark, list_deliveries(spark, site.inbox), site.lake
        )
        return audits.landing_report(spark, deliveries)

    identifiers = (
        f"raw/yellow/2021/{MARCH.file_name()}",
        "yellow",
        "202103",
        "yellow_tripdata_202103",
    )
    assert_same_rows(land_and_report(), [(*identifiers, 1, 3)])
    write_gzip(site.inbox / "revision_2" / MARCH.file_name() / "z.csv.gz", "remarks\n1")
    assert_same_rows(land_and_report(), [(*identifiers, 2, 1)])


def test_nonexistent_inbox_raises_instead_of_reporting_missing_months(site):
    with pytest.raises(FileNotFoundError):
        site.backfill()


def test_schema_drift_compares_with_previous_available_month_of_same_feed(spark, site):
    site.deliver(GREEN_JANUARY, ["1"], header="other")
    site.deliver(JANUARY, ["1,1,,x", "bad,1.5,,"], header="VendorID,extra,mta_tax,gone")
    site.deliver(MARCH, ["2.5,1,1,"], header="extra,vendorid,mta_tax,New")
    expected = [
        ("yellow", "202103", "extra", "retyped", "bigint", "double"),
        ("yellow", "202103", "gone", "removed", "string", None),
        ("yellow", "202103", "new", "added", None, "empty"),
    ]
    assert_same_rows(
        audits.detect_schema_drift(spark, list_deliveries(spark, site.inbox)), expected
    )


def test_quarantine_overwrites_bad_records_per_file(spark, site, dataset):
    table = f"{dataset}.quarantine"

    def quarantine(**records_by_file):
        paths = {
            int(name[-1]): write_gzip(
                site.root / f"{name}.csv.gz", "\n".join(["vendorid", *records])
            )
            for name, records in records_by_file.items()
        }
        audits.quarantine_bad_records(spark, open_csv_files(spark, paths), table)
        return spark.table(table).select("file_id", "record_text")

    initial_df = quarantine(file1=["x", "x"], file2=["y"], file3=["z"])
    assert_same_rows(initial_df, [(1, "x"), (1, "x"), (2, "y"), (3, "z")])
    assert_same_rows(
        quarantine(file1=["x", "x"], file2=["7"]), [(1, "x"), (1, "x"), (3, "z")]
    )


def test_repair_replay_is_idempotent_across_interruptions_and_reruns(
    spark, site, dataset, monkeypatch
):
    table = f"{dataset}.quarantine"
    header = "total_amount,remarks"
    site.deliver(JANUARY, ["1", "two", "two", "three", "Two"], header=header)
    site.deliver(FEBRUARY, ["7,4", "7,five"], revision=2)
    site.deliver(MARCH, ["two"] * 5, header=header)
    site.backfill(rules=LoadRules(max_bad_records=4))
    files_before = list_data_files(site.tables.location(JANUARY))
    invalid_repairs = [None, "", "x", "3,a,b", '3,"open', '3,"a"b', "3,a\nb"]
    repair_rows = [
        *((*JANUARY, 1, "three", text) for text in invalid_repairs),
        *((*JANUARY, 1, "two", text) for text in ("still bad", '2,"a\nb"', "22")),
        (*JANUARY, 1, "1", "11"),
        (*FEBRUARY, 1, "7,five", "7,55"),
        (*FEBRUARY, 2, "7,five", "7,5"),
        (*MARCH, 1, "two", "2"),
    ]
    columns = [
        "repair_id",
        "feed",
        "period",
        "revision",
        "record_text",
        "repaired_text",
    ]
    repairs_df = spark.createDataFrame(
        [(n, *row) for n, row in enumerate(repair_rows)], columns
    )

    def interrupt(*args):
        raise KeyboardInterrupt

    for _ in range(2):
        audits.quarantine_months(spark, list_deliveries(spark, site.inbox), table)
        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(repairs, "replace_partitions", interrupt)
            repairs.replay_repairs(site.tables, table, repairs_df)
        repairs.replay_repairs(site.tables, table, repairs_df)
        assert [site.amounts(month) for month in (JANUARY, FEBRUARY)] == [
            [1, 2, 2],
            [4, 5],
        ]
        unrepaired = [("202101", "three"), ("202101", "Two"), *[("202103", "two")] * 5]
        assert_same_rows(spark.table(table).select("period", "record_text"), unrepaired)
    assert files_before < list_data_files(site.tables.location(JANUARY))


def test_zone_revenue_refresh_overwrites_only_given_months(spark, site, dataset):
    table = f"{dataset}.revenue"
    zones = ZoneLookup(
        spark.createDataFrame([(1, "Harbor")], ["locationid", "zone_name"])
    )
    for month in (JANUARY, FEBRUARY, MARCH):
        site.deliver(month, ["1,5", "9,100"])
    site.backfill()
    reporting.refresh_zone_revenue(
        site.tables, [JANUARY, FEBRUARY, MARCH], zones, table
    )
    for month, records in {
        JANUARY: ["1,0.1", "1,0.2"],
        FEBRUARY: [],
        MARCH: ["1,8"],
    }.items():
        site.deliver(month, records, revision=2)
    site.backfill()
    reporting.refresh_zone_revenue(site.tables, [JANUARY, FEBRUARY], zones, table)
    revenue = spark.table(table).select(
        "period", "pickup_zone", "trip_count", "total_revenue"
    )
    assert_same_rows(
        revenue, [("202101", "Harbor", 2, 0.3), ("202103", "Harbor", 1, 5.0)]
    )


def test_catch_up_keeps_latest_revision_within_error_limit(site):
    site.deliver(FeedMonth("yellow", "202012"), ["1,1"])
    latest_path = site.deliver(JANUARY, ["1,2"], revision=2)
    site.deliver(FEBRUARY, ["1,1"])
    site.deliver(FEBRUARY, RECORDS_OVER_ERROR_LIMIT, revision=3)
    assert statuses(site.catch_up()) == ["loaded", "loaded", "refused"]
    site.deliver(JANUARY, ["1,1"])
    site.deliver(FEBRUARY, ["1,2"], revision=2)
    assert [(outcome.month, outcome.revision) for outcome in site.catch_up()] == [
        (FEBRUARY, 2)
    ]
    revisions = [(loaded.month, loaded.revision) for loaded in site.tables.held()]
    assert revisions == [(JANUARY, 2), (FEBRUARY, 2)]
    assert (
        site.lake / "raw/yellow/2021" / JANUARY.file_name()
    ).read_bytes() == latest_path.read_bytes()


def test_catch_up_is_noop_without_new_files_and_detects_files_with_old_mtimes(site):
    def get_mtimes():
        folders = (site.lake, site.root / "warehouse")
        return {
            path: path.stat().st_mtime_ns
            for folder in folders
            for path in folder.rglob("*")
        }

    site.deliver(FEBRUARY, ["1,2"])
    site.catch_up()
    mtimes_before = get_mtimes()
    assert site.catch_up() == []
    assert get_mtimes() == mtimes_before
    os.utime(site.deliver(JANUARY, ["1,1"]), (1e9, 1e9))
    site.catch_up()
    assert site.amounts(JANUARY) == [1]


def test_catch_up_retries_unreadable_file(site):
    site.deliver(JANUARY, ["1,1"])
    corrupt_path = site.deliver(FEBRUARY, [])
    corrupt_path.write_text("not gzip")
    with pytest.raises(IncompleteLoadError, match="202102: failed"):
        site.catch_up()
    assert site.amounts(JANUARY) == [1]
    corrupt_path.write_bytes(gzip.compress(b"total_amount\n2"))
    assert [outcome.month for outcome in site.catch_up()] == [FEBRUARY]
    assert site.amounts(FEBRUARY) == [2]
