"""Audits for monthly loads: landing reports, reconciliation, schema drift and quarantine."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.feeds import FeedMonth, months_between
from tripflow.operators.joins import join_lookup
from tripflow.plans.outcomes import IncompleteLoadError
from tripflow.session import create_local_df
from tripflow.sources.csv_checks import bad_records, count_records
from tripflow.sources.csv_inference import infer_schemas
from tripflow.sources.csv_records import CsvFile, open_csv_files
from tripflow.sources.deliveries import (
    Delivery,
    get_latest_revisions,
    list_latest_deliveries,
)
from tripflow.storage import AnyPath
from tripflow.tables.catalog import create_table
from tripflow.tables.lake import csv_lake_path
from tripflow.tables.monthly import MONTH_KEY, MONTH_SCHEMA, MonthlyTables
from tripflow.tables.partitions import replace_partitions

FAILED_STATUSES = ("missing", "refused", "stale")


def landing_report(spark: SparkSession, deliveries: Sequence[Delivery]) -> DataFrame:
    """Report each landed file's metadata and its ``record_count`` as read back from the lake."""
    metadata_df = create_local_df(
        spark,
        [
            (file_id, csv_lake_path(d.month), *d.month, d.month.table_name, d.revision)
            for file_id, d in enumerate(deliveries)
        ],
        f"file_id bigint, lake_path string, {MONTH_SCHEMA}, table_name string, revision bigint",
    )
    return metadata_df.join(
        count_records(spark, _open_deliveries(spark, deliveries)), "file_id"
    ).drop("file_id")


def verify_loads(
    tables: MonthlyTables,
    inbox: AnyPath,
    feeds: Iterable[str],
    first: str | date,
    last: str | date,
) -> DataFrame:
    """Reconcile each month in a range against its latest delivery, recounting both sides.

    ``status`` is ``missing`` if there is no delivery, ``refused`` if the month is not loaded,
    ``stale`` if an older revision is loaded, ``empty`` if it has no rows, and ``ok`` otherwise.
    ``lost_records`` is ``source_records`` minus ``loaded_rows``.
    """
    months = months_between(feeds, first, last)
    source_counts = landing_report(
        tables.spark, list_latest_deliveries(tables.spark, inbox, months)
    )
    source_records = F.coalesce("record_count", F.lit(0))
    loaded_rows = F.col("row_count")
    status = (
        F.when(F.col("revision").isNull(), "missing")
        .when(F.col("held_revision").isNull(), "refused")
        .when(F.col("held_revision") < F.col("revision"), "stale")
        .when(loaded_rows == 0, "empty")
        .otherwise("ok")
    )
    return (
        tables.totals(months)
        .join(source_counts, MONTH_KEY, "left")
        .select(
            *MONTH_KEY,
            status.alias("status"),
            source_records.alias("source_records"),
            loaded_rows.alias("loaded_rows"),
            (source_records - loaded_rows).alias("lost_records"),
        )
    )


def require_verified(verification: DataFrame) -> None:
    """Raise ``IncompleteLoadError`` if ``verify_loads`` found a missing, refused or stale month."""
    failed = verification.filter(F.col("status").isin(*FAILED_STATUSES)).select(
        *MONTH_KEY, "status"
    )
    if rows := sorted(failed.collect()):
        raise IncompleteLoadError(
            {FeedMonth(feed, period): status for feed, period, status in rows}
        )


def detect_schema_drift(
    spark: SparkSession, deliveries: Iterable[Delivery]
) -> DataFrame:
    """Find columns ``added``, ``removed`` or ``retyped`` since a feed's previous delivered month.

    Types are inferred from valid records. Columns are matched by name, ignoring case and position.
    A column with no values has the type ``empty``, which never counts as a type change.
    """
    latest_deliveries = get_latest_revisions(deliveries)
    comparisons = create_local_df(
        spark,
        [
            (*current.month, index + is_new, is_new)
            for index, (previous, current) in enumerate(pairwise(latest_deliveries))
            if previous.month.feed == current.month.feed
            for is_new in (False, True)
        ],
        f"{MONTH_SCHEMA}, file_id bigint, is_new boolean",
    )
    column_type = F.when(F.col("filled_values") == 0, "empty").otherwise(
        F.col("inferred_type")
    )
    old_type = F.col("old_type")
    new_type = F.col("new_type")
    change_kind = (
        F.when(old_type.isNull(), "added")
        .when(new_type.isNull(), "removed")
        .when(
            (old_type != new_type) & (old_type != "empty") & (new_type != "empty"),
            "retyped",
        )
    )
    return (
        infer_schemas(
            spark, _open_deliveries(spark, latest_deliveries), good_records_only=True
        )
        .join(comparisons, "file_id")
        .groupBy(*MONTH_KEY, F.lower("column_name").alias("column_name"))
        .agg(
            F.max(F.when(~F.col("is_new"), column_type)).alias("old_type"),
            F.max(F.when(F.col("is_new"), column_type)).alias("new_type"),
        )
        .select(
            *MONTH_KEY,
            "column_name",
            change_kind.alias("change_kind"),
            old_type,
            new_type,
        )
        .filter(F.col("change_kind").isNotNull())
    )


def quarantine_bad_records(
    spark: SparkSession, files: Sequence[CsvFile], table: str
) -> None:
    """Write bad records, with their failure reason and raw text, to a quarantine table for repair.

    The table is partitioned by ``file_id``. Reprocessing a file overwrites its partition.
    """
    bad_records_df = bad_records(spark, files)
    create_table(spark, table, bad_records_df.schema, ["file_id"])
    replace_partitions(
        bad_records_df, table, [{"file_id": file.file_id} for file in files]
    )


def quarantine_months(
    spark: SparkSession, deliveries: Iterable[Delivery], table: str
) -> None:
    """Quarantine the bad records from each month's latest delivery.

    Like ``quarantine_bad_records``, but partitioned by feed and period.
    """
    latest = get_latest_revisions(deliveries)
    metadata_rows = [
        (file_id, d.revision, *d.month) for file_id, d in enumerate(latest)
    ]
    metadata_df = create_local_df(
        spark, metadata_rows, f"file_id bigint, revision bigint, {MONTH_SCHEMA}"
    )
    bad_records_df = join_lookup(
        bad_records(spark, _open_deliveries(spark, latest)), metadata_df, "file_id"
    ).drop("file_id")
    create_table(spark, table, bad_records_df.schema, MONTH_KEY)
    replace_partitions(
        bad_records_df, table, [delivery.month._asdict() for delivery in latest]
    )


def _open_deliveries(
    spark: SparkSession, deliveries: Sequence[Delivery]
) -> list[CsvFile]:
    return open_csv_files(
        spark, dict(enumerate(delivery.location for delivery in deliveries))
    )
