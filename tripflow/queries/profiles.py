"""Column size, cardinality and quantile profiles of the yellow trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripflow.feeds import YELLOW
from tripflow.operators import sketches
from tripflow.operators.sizes import ScanSpec, profile_column_sizes, compare_scans
from tripflow.queries.inputs import EARLY_MARCH, read_table
from tripflow.tables.catalog import replace_table
from tripflow.workspace import Workspace

TYPICAL_SCANS = (
    ScanSpec("count_only"),
    ScanSpec("one_column", ["pulocationid"]),
    ScanSpec("two_columns", ["pulocationid", "dolocationid"]),
    ScanSpec("range_plain", ["vendorid", YELLOW.dropoff_time]),
    ScanSpec("range_partitioned", ["vendorid", YELLOW.dropoff_time], days=EARLY_MARCH),
)
DISTINCT_COUNTS = {
    "pickup_ids": ["pulocationid"],
    "routes": ["pulocationid", "dolocationid"],
    "dropoff_times": [YELLOW.dropoff_time],
}

COLUMN_SIZE_PROFILE_SQL = """
SELECT dropoff_day, column_name, count(cell) AS filled_values,
       CASE WHEN column_name IN ('source_file', 'store_and_fwd_flag')
            THEN coalesce(sum(strlen(cell)), 0) ELSE 8 * count(cell) END::BIGINT AS logical_bytes
FROM (SELECT tpep_dropoff_datetime::DATE AS dropoff_day, COLUMNS(*)::VARCHAR FROM yellow_trips)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (dropoff_day))))
GROUP BY dropoff_day, column_name
"""


def column_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logical size of each column per dropoff day."""
    sizes_df = profile_column_sizes(
        read_table(spark, data_dir, "yellow_trips"), YELLOW.dropoff_time
    )
    return sizes_df.withColumnRenamed("day", "dropoff_day")


SCAN_SIZE_COMPARISON_SQL = """
WITH scans (scan_name, values_read) AS (
    SELECT 'count_only', 0
    UNION ALL SELECT 'one_column', count(pulocationid) FROM yellow_trips
    UNION ALL SELECT 'two_columns', count(pulocationid) + count(dolocationid) FROM yellow_trips
    UNION ALL SELECT 'range_plain', count(vendorid) + count(tpep_dropoff_datetime) FROM yellow_trips
    UNION ALL SELECT 'range_partitioned', count(vendorid) + count(tpep_dropoff_datetime)
    FROM yellow_trips WHERE tpep_dropoff_datetime::DATE BETWEEN '2024-03-01' AND '2024-03-15'
)
SELECT scan_name, 8 * values_read AS logical_bytes, round(8 * values_read / 1048576, 2) AS mib
FROM scans
"""


def scan_size_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare five typical scans to show the savings from column and partition pruning."""
    yellow_df = read_table(spark, data_dir, "yellow_trips")
    return compare_scans(yellow_df, YELLOW.dropoff_time, TYPICAL_SCANS)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct locations, routes and times per file and overall from stored sketches."""
    yellow_df = read_table(spark, data_dir, "yellow_trips")
    table = Workspace(spark).table("yellow_file_summaries")
    replace_table(
        sketches.build_distinct_sketches(yellow_df, "source_file", DISTINCT_COUNTS),
        table,
    )
    return sketches.estimate_distinct_counts(spark.table(table), "source_file")


def approx_trip_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distance, fare and tip quantiles per pickup location."""
    measures = ["trip_distance", "fare_amount", "tip_amount"]
    return sketches.compute_quantiles(
        read_table(spark, data_dir, "yellow_trips"), "pulocationid", measures
    )
