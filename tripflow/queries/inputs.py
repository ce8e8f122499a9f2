"""Input tables and shared parameters for the queries.

The data directory contains ``yellow_trips`` (January to June 2024, with a ``source_file`` column),
``yellow_reissue`` (late-arriving files), ``green_trips`` (November 2025), ``green_trips_text``
(an untyped export), ``taxi_zones`` and ``zone_lookup_text`` (another version of the lookup,
untyped), each stored as ``NAME.parquet``.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tripflow.feeds import GREEN, YELLOW
from tripflow.operators.questions import MonthQuestions
from tripflow.operators.zones import ZoneLookup

# Explicit schemas for the typed tables, to avoid a schema inference job on each read.
SCHEMAS = {
    "yellow_trips": f"source_file string, {YELLOW.schema}",
    "yellow_reissue": f"source_file string, {YELLOW.schema}",
    "green_trips": GREEN.schema,
    "taxi_zones": "locationid bigint, borough string, zone_name string, service_zone string",
}

GREEN_TABLE = "green_tripdata_2025_11"
GREEN_QUESTIONS = MonthQuestions(GREEN, date(2025, 11, 18), "Quillmere North")
# Half-open pickup time range that the yellow files are expected to cover.
YELLOW_MONTHS = ("2024-01-01", "2024-07-01")
# Inclusive dropoff time range. It ends at 00:00 on March 15, excluding the rest of that day.
EARLY_MARCH = ("2024-03-01", "2024-03-15")

IN_NOVEMBER_SQL = (
    "lpep_pickup_datetime >= '2025-11-01' AND lpep_pickup_datetime < '2025-12-01'"
)
IN_EARLY_MARCH_SQL = "tpep_dropoff_datetime BETWEEN '2024-03-01' AND '2024-03-15'"
TOTAL_AMOUNT_SQL = "sum(CAST(CASE WHEN isfinite(total_amount) THEN total_amount END AS DECIMAL(38, 2)))::DOUBLE"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.load(table_path(data_dir, name), "parquet", SCHEMAS.get(name))


def read_zones(spark: SparkSession, data_dir: str) -> ZoneLookup:
    return ZoneLookup(read_table(spark, data_dir, "taxi_zones"))
