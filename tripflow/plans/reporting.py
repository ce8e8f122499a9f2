"""Row counts for loaded months and derived reporting tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.feeds import Feed, FeedMonth, months_between
from tripflow.operators.cleaning import null_nans
from tripflow.operators.stacking import with_common_names
from tripflow.operators.trips import count_rows
from tripflow.operators.zones import ZoneLookup, zone_revenue
from tripflow.tables import catalog, partitions
from tripflow.tables.monthly import MONTH_KEY, MonthlyTables


def month_row_count(tables: MonthlyTables, month: FeedMonth) -> DataFrame:
    """Return a single row with the month's row count as ``cnt``, without scanning other months."""
    return count_rows(tables.read([month]), "cnt")


def yearly_row_counts(
    tables: MonthlyTables, feeds: Iterable[str], year: int
) -> DataFrame:
    """Compute ``total_rows`` and ``months_loaded`` per ``feed`` for the given year.

    Rows are attributed to the year of their source file, regardless of their timestamps.
    """
    months = months_between(feeds, date(year, 1, 1), date(year, 12, 1))
    per_feed = tables.totals(months).groupBy("feed")
    return per_feed.agg(
        F.sum("row_count").alias("total_rows"),
        F.count("held_revision").alias("months_loaded"),
    )


def refresh_zone_revenue(
    tables: MonthlyTables, months: Sequence[FeedMonth], zones: ZoneLookup, table: str
) -> None:
    """Recompute trip counts and revenue by pickup zone and overwrite these months' partitions."""
    trips = tables.read(months, ["pulocationid", "total_amount"])
    revenue = zone_revenue(trips, zones, *MONTH_KEY)
    catalog.create_table(tables.spark, table, revenue.schema, MONTH_KEY)
    partitions.replace_partitions(revenue, table, [month._asdict() for month in months])


def load_unified_feed(trips: DataFrame, feed: Feed, table: str) -> None:
    """Overwrite one ``feed`` partition of the unified trips table.

    New columns are added to the table schema and are null for the other feeds.
    """
    spark = trips.sparkSession
    normalized_df = with_common_names(null_nans(trips), feed)
    catalog.create_table(spark, table, normalized_df.schema, ["feed"])
    catalog.add_new_columns(spark, table, normalized_df.schema)
    if normalized_df.isEmpty():
        partitions.drop_partitions(spark, table, [{"feed": feed.name}])
    else:
        partitions.overwrite_partitions(normalized_df, table)
