"""Filters and aggregations for trip counts, distances and vendors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.feeds import Feed
from tripflow.functions.periods import truncate_to_day
from tripflow.functions.predicates import (
    TimestampLike,
    in_closed_range,
    in_half_open_range,
    is_zero,
)
from tripflow.functions.units import sum_money
from tripflow.operators.ranking import top_rows
from tripflow.operators.stacking import union_by_name

SHORT_TRIP_MILES = 1.0
# Distances at or above this threshold are treated as meter errors.
IMPLAUSIBLE_MILES = 100.0


def filter_by_pickup_time(
    trips: DataFrame, feed: Feed, start: TimestampLike, end: TimestampLike
) -> DataFrame:
    """Return trips picked up between ``start`` (inclusive) and ``end`` (exclusive)."""
    return trips.filter(in_half_open_range(feed.pickup_time, start, end))


def filter_by_dropoff_time(
    trips: DataFrame, feed: Feed, start: TimestampLike, end: TimestampLike
) -> DataFrame:
    """Return trips dropped off between ``start`` and ``end``, both inclusive."""
    return trips.filter(in_closed_range(feed.dropoff_time, start, end))


def count_rows(df: DataFrame, output_column: str = "row_count") -> DataFrame:
    """Return the row count as a single-row DataFrame. No columns are read for Parquet sources."""
    return df.agg(F.count("*").alias(output_column))


def totals_by(trips: DataFrame, *keys: str) -> DataFrame:
    """Compute ``row_count`` and sum ``total_amount`` by ``keys``, or overall if none are given."""
    return trips.groupBy(*keys).agg(
        F.count("*").alias("row_count"), sum_money("total_amount").alias("total_amount")
    )


def count_short_trips(
    trips: DataFrame, max_miles: float = SHORT_TRIP_MILES
) -> DataFrame:
    """Count trips of at most ``max_miles``, returning a single row with ``trip_count``."""
    return count_rows(trips.filter(F.col("trip_distance") <= max_miles), "trip_count")


def count_zero_fares(trips: DataFrame) -> DataFrame:
    """Count trips with a fare of exactly zero, returning a single row with ``trip_count``."""
    return count_rows(trips.filter(is_zero("fare_amount")), "trip_count")


def daily_max_distance(
    trips: DataFrame, feed: Feed, threshold_miles: float = IMPLAUSIBLE_MILES
) -> DataFrame:
    """Compute ``max_trip_distance`` per ``pickup_day`` for trips under ``threshold_miles``."""
    return (
        trips.filter(
            F.col(feed.pickup_time).isNotNull()
            & (F.col("trip_distance") < threshold_miles)
        )
        .groupBy(truncate_to_day(feed.pickup_time).alias("pickup_day"))
        .agg(F.max("trip_distance").alias("max_trip_distance"))
    )


def longest_trip_days(
    trips: DataFrame, feed: Feed, threshold_miles: float = IMPLAUSIBLE_MILES, k: int = 1
) -> DataFrame:
    """Return the ``k`` days with the longest plausible trips, breaking ties by earliest day."""
    daily_max = daily_max_distance(trips, feed, threshold_miles)
    return top_rows(daily_max, "max_trip_distance", "pickup_day", k)


def daily_trip_stats(trips: DataFrame, feed: Feed) -> DataFrame:
    """Compute daily total, short and zero-fare trip counts and the maximum plausible distance.

    Trips with a null ``pickup_day`` form their own group. Supports streaming DataFrames.
    """
    miles = F.col("trip_distance")
    return trips.groupBy(truncate_to_day(feed.pickup_time).alias("pickup_day")).agg(
        F.count("*").alias("trip_count"),
        F.count_if(miles <= SHORT_TRIP_MILES).alias("short_trips"),
        F.count_if(is_zero("fare_amount")).alias("zero_fares"),
        F.max(F.when(miles < IMPLAUSIBLE_MILES, miles)).alias("max_trip_distance"),
    )


def distinct_vendors(trips: DataFrame) -> DataFrame:
    """Return the distinct ``vendorid`` values, including null."""
    return trips.select("vendorid").distinct()


def count_distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact count of non-null ``distinct_values`` for each ``column_name``.

    Each column is scanned separately. Multiple distinct counts in a single aggregation would
    expand every row once per column and group on all of the columns.
    """

    def count_distinct_in_column(column: str) -> DataFrame:
        name_literal = F.lit(column).alias("column_name")
        return df.agg(name_literal, F.count_distinct(column).alias("distinct_values"))

    return union_by_name([count_distinct_in_column(column) for column in columns])
