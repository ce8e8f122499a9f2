"""Inspect a table's file layout and collect scan metrics for queries against it."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.predicates import TimestampLike, in_closed_range
from tripflow.query_plans import find_file_scans, sum_metric
from tripflow.session import setting
from tripflow.tables.day_table import Day, DayTable
from tripflow.tables.partitions import get_partition_values


class ScanMetrics(NamedTuple):
    """File scan metrics for a single query execution."""

    files_read: int
    file_bytes: int
    columns_read: int
    bytes_read: int
    rows_scanned: int


def clustering_report(table: DayTable) -> DataFrame:
    """Return ``row_count``, ``file_count`` and ``is_clustered`` for each day partition.

    A partition is clustered if each file is sorted by the cluster column (ascending, nulls first)
    and file ranges overlap only at their boundaries. Rows are first aggregated to the min and max
    row index per file and value, so only that small result is sorted.
    """
    if table.cluster_column is None:
        raise ValueError(f"{table.name} has no cluster column")
    day_column = table.day_column
    # Wrap the column in a struct so null compares as less than any other value.
    cluster_value = F.struct(table.cluster_column).alias("value")
    value_stats_df = (
        table.read(with_day=True)
        .groupBy(day_column, F.col("_metadata.file_name").alias("file"), cluster_value)
        .agg(
            F.count("*").alias("rows"),
            F.min("_metadata.row_index").alias("first_row"),
            F.max("_metadata.row_index").alias("last_row"),
        )
    )
    file_window = Window.partitionBy(day_column, "file").orderBy("value")
    prev_last_row = F.lag("last_row", 1, -1).over(file_window)
    file_stats_df = (
        value_stats_df.withColumn("in_order", prev_last_row < F.col("first_row"))
        .groupBy(day_column, "file")
        .agg(
            F.sum("rows").alias("rows"),
            F.every("in_order").alias("is_sorted"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
    )
    overlaps = F.lag("high").over(
        Window.partitionBy(day_column).orderBy("low", "high")
    ) > F.col("low")
    return (
        file_stats_df.withColumn(
            "fits", F.col("is_sorted") & ~overlaps.eqNullSafe(True)
        )
        .groupBy(day_column)
        .agg(
            F.sum("rows").alias("row_count"),
            F.every("fits").alias("is_clustered"),
            F.count("*").alias("file_count"),
        )
    )


def find_unclustered_days(table: DayTable) -> set[Day]:
    """Return the days that need ``DayTable.recluster`` after appends."""
    return get_partition_values(
        clustering_report(table).filter(~F.col("is_clustered")), table.day_column
    )


def measure_range_query(
    df: DataFrame,
    time_column: str,
    start: TimestampLike,
    end: TimestampLike,
    query: Callable[[DataFrame], DataFrame],
) -> ScanMetrics:
    """Run ``query`` on an inclusive time range of a Parquet table and return its scan metrics.

    All values are measured from that execution. ``file_bytes`` is the total size of the files
    opened, and ``bytes_read`` is the number of bytes that tasks read from them, including footers.
    """
    result_df = query(df.filter(in_closed_range(time_column, start, end)))
    bytes_read = _run_and_count_bytes(result_df)
    scans = find_file_scans(result_df)
    files_read, file_bytes, rows_scanned = (
        sum_metric(scans, name) for name in ("numFiles", "filesSize", "numOutputRows")
    )
    columns = {
        name.lower() for scan in scans for name in scan.requiredSchema().fieldNames()
    }
    return ScanMetrics(files_read, file_bytes, len(columns), bytes_read, rows_scanned)


def _run_and_count_bytes(df: DataFrame) -> int:
    spark = df.sparkSession
    job_tag = f"measured_{uuid.uuid4().hex}"
    sc = spark._jsc.sc()
    sc.addJobTag(job_tag)
    try:
        # Disable vectored reads: they run in other threads, so task input metrics miss their bytes.
        with setting(spark, "parquet.hadoop.vectored.io.enabled", False):
            df._jdf.queryExecution().toRdd().count()
    finally:
        sc.removeJobTag(job_tag)
    sc.listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = (
        tracker.getJobInfo(job_id).get() for job_id in tracker.getJobIdsForTag(job_tag)
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds()}
    return sum(
        sc.statusStore().lastStageAttempt(stage_id).inputBytes()
        for stage_id in stage_ids
    )
