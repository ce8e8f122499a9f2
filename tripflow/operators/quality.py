"""Data quality checks for trips. Each expects a ``source_file`` column naming the row's file."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.feeds import PARQUET_SUFFIX, Feed
from tripflow.functions.names import quote_name
from tripflow.functions.periods import (
    truncate_to_day,
    parse_month_from_file_name,
    truncate_to_month,
)
from tripflow.functions.predicates import is_zero
from tripflow.operators.keys import KeySet
from tripflow.operators.trips import IMPLAUSIBLE_MILES


def quality_report(trips: DataFrame, feed: Feed) -> DataFrame:
    """Count the rows that fail each fare, distance and time check, per file and vendor."""
    fare = F.col("fare_amount")
    miles = F.col("trip_distance")
    pickup = F.col(feed.pickup_time)
    dropoff = F.col(feed.dropoff_time)
    checks = {
        "zero_fares": is_zero(fare),
        "negative_fares": fare < 0,
        "missing_fares": fare.isNull() | F.isnan(fare),
        "long_trips": (miles >= IMPLAUSIBLE_MILES) & ~F.isnan(miles),
        "missing_times": pickup.isNull() | dropoff.isNull(),
        "reversed_times": dropoff < pickup,
    }
    return trips.groupBy("source_file", "vendorid").agg(
        F.count("*").alias("row_count"),
        *(F.count_if(condition).alias(name) for name, condition in checks.items()),
    )


def stray_dated_rows(
    trips: DataFrame, feed: Feed, suffix: str = PARQUET_SUFFIX
) -> DataFrame:
    """Count rows per file and ``pickup_month``, and compare that month with the file's month.

    This explains differences between load counts, which are by file, and report counts, which are
    by date. ``placement`` is before, inside or after, or unknown if the pickup time is null or
    the file name has no month.
    """
    month = F.col("pickup_month")
    file_month = parse_month_from_file_name("source_file", feed.name, suffix)
    placement = (
        F.when(month < file_month, "before")
        .when(month == file_month, "inside")
        .when(month > file_month, "after")
        .otherwise("unknown")
    )
    return (
        trips.groupBy(
            "source_file", truncate_to_month(feed.pickup_time).alias("pickup_month")
        )
        .agg(F.count("*").alias("row_count"))
        .select(
            "source_file", "pickup_month", placement.alias("placement"), "row_count"
        )
    )


def vendor_gaps(trips: DataFrame, feed: Feed) -> DataFrame:
    """Find the date ranges with no trips between each vendor's active days.

    A month can load successfully and still be missing a vendor's upload. Returns ``vendorid``,
    ``first_silent_day``, ``last_silent_day``, ``silent_days`` and ``trips_before``, the trip count
    on the last day before the gap. The window sorts only one row per vendor and day.
    """
    daily_counts = (
        trips.filter(F.col(feed.pickup_time).isNotNull())
        .groupBy("vendorid", truncate_to_day(feed.pickup_time).alias("day"))
        .agg(F.count("*").alias("trips_before"))
        .withColumn(
            "next_day",
            F.lead("day").over(Window.partitionBy("vendorid").orderBy("day")),
        )
    )
    return daily_counts.select(
        "vendorid",
        F.date_add("day", 1).alias("first_silent_day"),
        F.date_sub("next_day", 1).alias("last_silent_day"),
        (F.datediff("next_day", "day") - 1).cast("bigint").alias("silent_days"),
        "trips_before",
    ).filter(F.col("silent_days") > 0)


def find_duplicate_trips(trips: DataFrame) -> DataFrame:
    """Find duplicate trips within or across files, with their ``first_file`` and ``copies``.

    Trips have no primary key, so duplicates are rows that match on all columns but ``source_file``.
    """
    group_cols = [quote_name(name) for name in trips.columns if name != "source_file"]
    return (
        trips.groupBy(*group_cols)
        .agg(F.min("source_file").alias("first_file"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )


def diff_reissued_files(existing_df: DataFrame, reissued_df: DataFrame) -> DataFrame:
    """Count the rows that loading each reissued file would keep, remove and add.

    Rows are compared on all columns, and duplicates are matched one to one. Both versions are
    counted in a single aggregation instead of a join, so heavily duplicated rows do not
    cause skew.
    """
    replaced_df = KeySet(reissued_df, "source_file").rows_in(existing_df)
    combined_df = replaced_df.withColumn("_new", F.lit(False)).unionByName(
        reissued_df.withColumn("_new", F.lit(True)), allowMissingColumns=True
    )
    group_cols = [quote_name(name) for name in combined_df.columns if name != "_new"]
    row_counts = combined_df.groupBy(*group_cols).agg(
        F.count_if(~F.col("_new")).alias("_before"), F.count_if("_new").alias("_after")
    )
    totals = row_counts.groupBy("source_file").agg(
        F.sum("_before").alias("old_rows"),
        F.sum("_after").alias("new_rows"),
        F.sum(F.least("_before", "_after")).alias("kept_rows"),
    )
    return totals.withColumns(
        {
            "removed_rows": F.col("old_rows") - F.col("kept_rows"),
            "added_rows": F.col("new_rows") - F.col("kept_rows"),
        }
    )
