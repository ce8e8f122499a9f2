"""Data quality reports for the yellow trip files, including a diff against reissued files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripflow.feeds import YELLOW
from tripflow.operators import billing, quality
from tripflow.operators.trips import filter_by_pickup_time
from tripflow.queries.inputs import YELLOW_MONTHS, read_table

TRIP_QUALITY_REPORT_SQL = """
SELECT source_file, vendorid, count(*) AS row_count,
       count(*) FILTER (fare_amount = 0) AS zero_fares,
       count(*) FILTER (fare_amount < 0) AS negative_fares,
       count(*) FILTER (fare_amount IS NULL OR isnan(fare_amount)) AS missing_fares,
       count(*) FILTER (trip_distance >= 100 AND NOT isnan(trip_distance)) AS long_trips,
       count(*) FILTER (tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL)
           AS missing_times,
       count(*) FILTER (tpep_dropoff_datetime < tpep_pickup_datetime) AS reversed_times
FROM yellow_trips
GROUP BY ALL
"""


def trip_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count implausible fares, distances and timestamps per monthly file and vendor."""
    return quality.quality_report(read_table(spark, data_dir, "yellow_trips"), YELLOW)


OUT_OF_PERIOD_ROWS_SQL = r"""
WITH dated AS (
    SELECT source_file, date_trunc('month', tpep_pickup_datetime)::DATE AS pickup_month,
           try_cast(regexp_extract(source_file, '^yellow_tripdata_(\d{4}-\d\d)\.parquet$', 1)
                    || '-01' AS DATE) AS file_month
    FROM yellow_trips
)
SELECT source_file, pickup_month,
       CASE sign(pickup_month - file_month)
           WHEN -1 THEN 'before' WHEN 0 THEN 'inside' WHEN 1 THEN 'after' ELSE 'unknown'
       END AS placement,
       count(*) AS row_count
FROM dated
GROUP BY ALL
"""


def stray_dated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each monthly file's rows by pickup month and flag out-of-period months."""
    return quality.stray_dated_rows(read_table(spark, data_dir, "yellow_trips"), YELLOW)


DUPLICATE_TRIPS_SQL = """
SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid,
       total_amount, first_file, copies
FROM (
    SELECT * EXCLUDE (source_file), min(source_file) AS first_file, count(*) AS copies
    FROM yellow_trips
    GROUP BY ALL
)
WHERE copies > 1
"""


def repeated_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate trips with their first source file and number of copies."""
    duplicates_df = quality.find_duplicate_trips(
        read_table(spark, data_dir, "yellow_trips")
    )
    trip_columns = (
        "vendorid",
        YELLOW.pickup_time,
        YELLOW.dropoff_time,
        "pulocationid",
        "dolocationid",
    )
    return duplicates_df.select(*trip_columns, "total_amount", "first_file", "copies")


REISSUE_DIFF_SQL = """
WITH kept AS (SELECT * FROM yellow_trips INTERSECT ALL SELECT * FROM yellow_reissue),
counts AS (
    SELECT source_file,
           (SELECT count(*) FROM yellow_trips WHERE source_file = file.source_file) AS old_rows,
           count(*) AS new_rows,
           (SELECT count(*) FROM kept WHERE source_file = file.source_file) AS kept_rows
    FROM yellow_reissue AS file
    GROUP BY source_file
)
SELECT *, old_rows - kept_rows AS removed_rows, new_rows - kept_rows AS added_rows FROM counts
"""


def reissue_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that loading each reissued file would keep, remove and add."""
    existing_df = read_table(spark, data_dir, "yellow_trips")
    return quality.diff_reissued_files(
        existing_df, read_table(spark, data_dir, "yellow_reissue")
    )


VENDOR_GAPS_SQL = """
WITH active AS (
    SELECT vendorid, tpep_pickup_datetime::DATE AS day, count(*) AS trips
    FROM yellow_trips
    WHERE day BETWEEN '2024-01-01' AND '2024-06-30'
    GROUP BY ALL
)
SELECT vendorid, lag(day) OVER by_day + 1 AS first_silent_day, day - 1 AS last_silent_day,
       day - first_silent_day AS silent_days, lag(trips) OVER by_day AS trips_before
FROM active
WINDOW by_day AS (PARTITION BY vendorid ORDER BY day)
QUALIFY silent_days > 0
"""


def vendor_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges within the delivered months in which a vendor reported no trips."""
    in_period_df = filter_by_pickup_time(
        read_table(spark, data_dir, "yellow_trips"), YELLOW, *YELLOW_MONTHS
    )
    return quality.vendor_gaps(in_period_df, YELLOW)


REVERSALS_SQL = """
WITH bills AS (
    SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid,
           total_amount::DECIMAL(38, 2) AS total
    FROM yellow_trips
    WHERE isfinite(total_amount)
), reversals AS (
    SELECT * REPLACE (-total AS total) FROM bills WHERE total < 0
), matches AS (
    FROM reversals INTERSECT ALL FROM bills
)
SELECT date_trunc('month', tpep_pickup_datetime)::DATE AS pickup_month, vendorid,
       count(*) FILTER (NOT is_match) AS reversals, count(*) FILTER (is_match) AS matched,
       sum(if(is_match, total, 0))::DOUBLE AS refunded_amount
FROM (SELECT *, false AS is_match FROM reversals UNION ALL SELECT *, true FROM matches)
GROUP BY ALL
"""


def reversal_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile reversals against their original charges, per month and vendor."""
    return billing.match_reversals(read_table(spark, data_dir, "yellow_trips"), YELLOW)


UNBALANCED_TOTALS_SQL = """
WITH amounts AS (
    SELECT source_file, vendorid,
           try_cast(COLUMNS('amount|extra|tax|surcharge|fee') AS DECIMAL(38, 2))
    FROM yellow_trips
), gaps AS (
    SELECT source_file, vendorid,
           total_amount - list_sum([0, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
               improvement_surcharge, congestion_surcharge, airport_fee]) AS gap
    FROM amounts
)
SELECT source_file, vendorid, count(gap) AS checked_trips,
       count(*) FILTER (gap > 0) AS total_too_high, count(*) FILTER (gap < 0) AS total_too_low,
       sum(gap)::DOUBLE AS unexplained_amount
FROM gaps
GROUP BY ALL
"""


def unbalanced_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips whose total is not the sum of their charges, per monthly file and vendor."""
    yellow_df = read_table(spark, data_dir, "yellow_trips")
    return billing.find_unbalanced_totals(yellow_df, "source_file", "vendorid")
