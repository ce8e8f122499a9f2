"""Trip count, distance and vendor queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripflow.feeds import GREEN, YELLOW
from tripflow.operators import trips
from tripflow.queries.inputs import (
    EARLY_MARCH,
    GREEN_QUESTIONS,
    IN_EARLY_MARCH_SQL,
    IN_NOVEMBER_SQL,
    read_table,
)

TOTAL_ROW_COUNT_SQL = "SELECT count(*) AS row_count FROM yellow_trips"


def total_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all yellow trips."""
    return trips.count_rows(read_table(spark, data_dir, "yellow_trips"))


ZERO_FARE_COUNT_SQL = (
    "SELECT count(*) AS trip_count FROM yellow_trips WHERE fare_amount = 0"
)


def zero_fare_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the yellow trips with a fare of exactly zero."""
    return trips.count_zero_fares(read_table(spark, data_dir, "yellow_trips"))


SHORT_TRIP_COUNT_SQL = f"""
SELECT count(*) AS trip_count FROM green_trips WHERE trip_distance <= 1 AND {IN_NOVEMBER_SQL}
"""


def short_trip_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the green trips of at most one mile in November."""
    return GREEN_QUESTIONS.short_trip_count(read_table(spark, data_dir, "green_trips"))


LONGEST_TRIP_DAY_SQL = f"""
SELECT lpep_pickup_datetime::DATE AS pickup_day, trip_distance AS max_trip_distance
FROM green_trips
WHERE trip_distance < 100 AND {IN_NOVEMBER_SQL}
ORDER BY max_trip_distance DESC, pickup_day
LIMIT 1
"""


def longest_trip_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day in November with the longest green trip, excluding distance outliers."""
    return GREEN_QUESTIONS.longest_trip_day(read_table(spark, data_dir, "green_trips"))


DAILY_MAX_DISTANCE_SQL = """
SELECT lpep_pickup_datetime::DATE AS pickup_day, max(trip_distance) AS max_trip_distance
FROM green_trips
WHERE trip_distance < 100 AND lpep_pickup_datetime IS NOT NULL
GROUP BY ALL
"""


def daily_max_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum green trip distance per pickup day, excluding outliers."""
    return trips.daily_max_distance(read_table(spark, data_dir, "green_trips"), GREEN)


DISTINCT_VENDORS_SQL = (
    f"SELECT DISTINCT vendorid FROM yellow_trips WHERE {IN_EARLY_MARCH_SQL}"
)


def distinct_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vendors with a yellow dropoff in early March, using the unpartitioned table."""
    yellow_df = read_table(spark, data_dir, "yellow_trips")
    return trips.distinct_vendors(
        trips.filter_by_dropoff_time(yellow_df, YELLOW, *EARLY_MARCH)
    )
