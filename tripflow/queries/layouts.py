"""Queries that write the yellow trips in different table layouts and read them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.feeds import YELLOW
from tripflow.functions.predicates import isin_null_safe
from tripflow.operators.keys import KeySet
from tripflow.operators.stacking import union_by_name
from tripflow.operators.trips import count_distinct_values, distinct_vendors, totals_by
from tripflow.plans.statements import write_result
from tripflow.plans.warehouse import Warehouse
from tripflow.queries.inputs import (
    EARLY_MARCH,
    IN_EARLY_MARCH_SQL,
    TOTAL_AMOUNT_SQL,
    read_table,
    table_path,
)
from tripflow.session import create_local_df
from tripflow.tables.day_table import DayTable
from tripflow.tables.inspection import clustering_report
from tripflow.workspace import Workspace

PARTITIONED_TABLE_SQL = """
SELECT tpep_dropoff_datetime::DATE AS dropoff_day, count(*) AS row_count,
       min(tpep_dropoff_datetime) AS first_dropoff, max(tpep_dropoff_datetime) AS last_dropoff
FROM yellow_trips
GROUP BY ALL
"""


def partitioned_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the trips by dropoff date and return each partition's row count and time range."""
    table = _build_day_table(spark, data_dir, cluster_column=None)
    grouped_by_day = table.read(with_day=True).groupBy(table.day_column)
    return grouped_by_day.agg(
        F.count("*").alias("row_count"),
        F.min(table.time_column).alias("first_dropoff"),
        F.max(table.time_column).alias("last_dropoff"),
    )


CLUSTERED_TABLE_SQL = """
SELECT tpep_dropoff_datetime::DATE AS dropoff_day, vendorid, count(*) AS row_count,
       true AS is_clustered
FROM yellow_trips
GROUP BY ALL
"""


def clustered_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition by date, cluster by vendor, and return row counts with clustering status."""
    table = _build_day_table(spark, data_dir)
    status_df = clustering_report(table).select(
        F.col("dropoff_day").alias("day"), "is_clustered"
    )
    counts_df = totals_by(table.read(with_day=True), "dropoff_day", "vendorid")
    joined_df = counts_df.join(status_df, F.col("dropoff_day").eqNullSafe(F.col("day")))
    return joined_df.select("dropoff_day", "vendorid", "row_count", "is_clustered")


PRUNED_RANGE_SCAN_SQL = f"SELECT * FROM yellow_trips WHERE {IN_EARLY_MARCH_SQL}"


def pruned_range_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the early March trips from the partitioned table using partition pruning."""
    return _build_day_table(spark, data_dir).between(*EARLY_MARCH)


def distinct_vendors_pruned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct vendors in early March using partition and column pruning."""
    return distinct_vendors(pruned_range_scan(spark, data_dir))


STATEMENTS = {
    "vendors": f"SELECT DISTINCT VendorID FROM {{table}} WHERE {IN_EARLY_MARCH_SQL}",
    "from_june": "SELECT * FROM {table} WHERE tpep_dropoff_datetime >= '2024-06-01'",
    "range_or_zero": f"SELECT * FROM {{table}} WHERE {IN_EARLY_MARCH_SQL} OR fare_amount = 0",
}
STATEMENT_RESULTS_SQL = """
WITH days AS (SELECT DISTINCT tpep_dropoff_datetime::DATE AS day FROM yellow_trips),
names AS (SELECT string_agg(column_name, ',') FROM (DESCRIBE yellow_trips))
SELECT 'vendors' AS statement_name, (SELECT count(*) FROM ({vendors})) AS row_count,
       'vendorid' AS column_names, count(*) AS days_read
FROM days WHERE day BETWEEN '2024-03-01' AND '2024-03-15'
UNION ALL SELECT 'from_june', (SELECT count(*) FROM ({from_june})), (FROM names), count(*)
FROM days WHERE day >= '2024-06-01'
UNION ALL SELECT 'range_or_zero', (SELECT count(*) FROM ({range_or_zero})), (FROM names), count(*)
FROM days
""".format(**STATEMENTS).format(table="yellow_trips")


def warehouse_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run SQL without partition filters and report each statement's output and partitions read."""
    table = _build_day_table(spark, data_dir)
    out_dir = Workspace(spark).folder

    def run_statement(name: str) -> tuple:
        days_read = write_result(
            spark, STATEMENTS[name].format(table=table.name), out_dir / name
        )
        result_df = spark.read.parquet((out_dir / name).pattern)
        return name, result_df.count(), ",".join(result_df.columns).lower(), days_read

    schema = (
        "statement_name string, row_count bigint, column_names string, days_read bigint"
    )
    return create_local_df(spark, map(run_statement, STATEMENTS), schema)


OPTIMIZED_TABLE_REFRESH_SQL = f"""
SELECT tpep_dropoff_datetime::DATE AS dropoff_day, source_file, count(*) AS row_count,
       {TOTAL_AMOUNT_SQL} AS total_amount
FROM (
    SELECT * FROM yellow_trips ANTI JOIN yellow_reissue USING (source_file)
    UNION ALL SELECT * FROM yellow_reissue
)
GROUP BY ALL
"""


def optimized_table_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the reissued files into the partitioned table and return totals by day and file.

    The merge runs twice to simulate a job retry. It is idempotent, so the result is unchanged.
    """
    table = _build_day_table(spark, data_dir)
    reissued_df = read_table(spark, data_dir, "yellow_reissue")
    for _ in range(2):
        table.replace_by_key(reissued_df, "source_file")
    return totals_by(table.read(with_day=True), "dropoff_day", "source_file")


def recluster_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new files unsorted, recluster the affected days, and report per-partition status."""
    table = _build_day_table(spark, data_dir)
    loaded_files = KeySet(read_table(spark, data_dir, "yellow_trips"), "source_file")
    affected_days = table.append(
        loaded_files.rows_not_in(read_table(spark, data_dir, "yellow_reissue"))
    )
    table.recluster(affected_days)
    is_rewritten = (
        isin_null_safe("dropoff_day", affected_days).eqNullSafe(True).alias("rewritten")
    )
    status_columns = ("row_count", "is_clustered", "file_count")
    return clustering_report(table).select("dropoff_day", is_rewritten, *status_columns)


DISTINCT_COUNT_SQL = """
SELECT unnest(['yellow_ext', 'yellow']) AS table_name, column_name, distinct_values
FROM (
    SELECT count(DISTINCT COLUMNS('^(vendorid|pulocationid|dolocationid|tpep_dropoff_datetime)$'))
    FROM yellow_trips
) UNPIVOT (distinct_values FOR column_name IN (COLUMNS(*)))
"""


def distinct_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct counts on the external table and its managed copy."""
    warehouse = Warehouse(spark, Workspace(spark).dataset)
    warehouse.define_external(table_path(data_dir, "yellow_trips"))
    warehouse.materialize()
    columns = ["vendorid", "pulocationid", "dolocationid", YELLOW.dropoff_time]

    def profile_table(table: str) -> DataFrame:
        name_column = F.lit(table.rpartition(".")[2]).alias("table_name")
        return count_distinct_values(spark.table(table), columns).select(
            name_column, "*"
        )

    return union_by_name(
        [profile_table(warehouse.external), profile_table(warehouse.managed)]
    )


def measured_scan_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the files and bytes scanned by the early March vendor query in three layouts."""
    warehouse = Warehouse(spark, Workspace(spark).dataset)
    warehouse.build(table_path(data_dir, "yellow_trips"))
    return warehouse.compare_reads(*EARLY_MARCH)


def _build_day_table(
    spark: SparkSession, data_dir: str, cluster_column: str | None = "vendorid"
) -> DayTable:
    table = Warehouse(spark, Workspace(spark).dataset, YELLOW, cluster_column).optimized
    table.replace(read_table(spark, data_dir, "yellow_trips"))
    return table
