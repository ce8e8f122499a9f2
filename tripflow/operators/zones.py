"""Zone enrichment and zone-level trip aggregations.

Zone enrichment uses inner joins: trips with a null or unmatched location id are dropped, and
duplicate lookup keys duplicate the matching trips. Reports group by zone name, so locations that
share a name are combined. They pre-aggregate trips by location id, which leaves only a few rows
per join key regardless of skew.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.feeds import Feed
from tripflow.functions.periods import truncate_to_day
from tripflow.functions.predicates import is_finite
from tripflow.functions.units import cents, sum_money
from tripflow.operators.joins import join_lookup
from tripflow.operators.ranking import top_row_per_group, top_rows
from tripflow.operators.stacking import union_by_name

LOCATION_COLUMNS = {"pickup": "pulocationid", "dropoff": "dolocationid"}


@dataclass
class ZoneLookup:
    """A zone lookup table and its column names.

    ``name_column`` defaults to ``zone_name`` if that column exists, otherwise ``zone``.
    """

    lookup: DataFrame
    id_column: str = "locationid"
    name_column: str | None = None
    borough_column: str = "borough"

    def __post_init__(self) -> None:
        if self.name_column is None:
            has_zone_name = "zone_name" in map(str.lower, self.lookup.columns)
            self.name_column = "zone_name" if has_zone_name else "zone"

    def named(self, zone_name: str) -> ZoneLookup:
        """Return a lookup filtered to exact matches of ``zone_name``."""
        return replace(
            self, lookup=self.lookup.filter(F.col(self.name_column) == zone_name)
        )


def with_zone(
    trips: DataFrame, zones: ZoneLookup, trip_end: str, borough: bool = False
) -> DataFrame:
    """Add ``pickup_zone`` or ``dropoff_zone`` based on ``trip_end``, and optionally the borough."""
    join_key = LOCATION_COLUMNS[trip_end]
    renames = {zones.id_column: join_key, zones.name_column: f"{trip_end}_zone"}
    if borough:
        renames[zones.borough_column] = f"{trip_end}_borough"
    return join_lookup(
        trips, zones.lookup.select(*renames).toDF(*renames.values()), join_key
    )


def with_both_zones(trips: DataFrame, zones: ZoneLookup) -> DataFrame:
    """Add ``pickup_zone`` and ``dropoff_zone``, dropping trips if either location is unmatched."""
    return with_zone(with_zone(trips, zones, "pickup"), zones, "dropoff")


def zone_revenue(trips: DataFrame, zones: ZoneLookup, *keys: str) -> DataFrame:
    """Compute ``trip_count`` and ``total_revenue`` by ``pickup_zone`` and any extra ``keys``."""
    per_location = trips.groupBy(*keys, "pulocationid").agg(*_location_totals())
    enriched = with_zone(per_location, zones, "pickup")
    return enriched.groupBy(*keys, "pickup_zone").agg(*_zone_totals())


def top_revenue_zones(trips: DataFrame, zones: ZoneLookup, k: int = 1) -> DataFrame:
    """Return the top ``k`` pickup zones by revenue."""
    revenue = zone_revenue(trips, zones).drop("trip_count")
    return top_rows(revenue, "total_revenue", "pickup_zone", k)


def daily_top_revenue_zone(
    trips: DataFrame, zones: ZoneLookup, feed: Feed
) -> DataFrame:
    """Return the highest-revenue pickup zone for each ``pickup_day`` with non-null revenue."""
    revenue = zone_revenue(_with_pickup_day(trips, feed), zones, "pickup_day").drop(
        "trip_count"
    )
    non_null_revenue = revenue.filter(F.col("total_revenue").isNotNull())
    return top_row_per_group(
        non_null_revenue, "pickup_day", "total_revenue", "pickup_zone"
    )


def daily_zone_revenue(trips: DataFrame, zones: ZoneLookup, feed: Feed) -> DataFrame:
    """Compute ``trip_count`` and ``total_revenue`` by ``pickup_day`` and ``pickup_zone``.

    Joins before aggregating because ``trips`` may be a stream, which allows only one aggregation.
    """
    return (
        with_zone(_with_pickup_day(trips, feed), zones, "pickup")
        .groupBy("pickup_day", "pickup_zone")
        .agg(
            F.count("*").alias("trip_count"),
            sum_money("total_amount").alias("total_revenue"),
        )
    )


def top_tip_dropoff_zones(
    trips: DataFrame, zones: ZoneLookup, pickup_zone: str, k: int = 1
) -> DataFrame:
    """Return the top ``k`` dropoff zones by maximum tip for trips from ``pickup_zone``."""
    tip = F.col("tip_amount")
    per_location = (
        with_zone(trips, zones.named(pickup_zone), "pickup")
        .groupBy("dolocationid")
        .agg(F.max(F.when(~F.isnan(tip), tip)).alias("max_tip"))
    )
    enriched = with_zone(per_location, zones, "dropoff")
    per_zone = enriched.groupBy("dropoff_zone").agg(F.max("max_tip").alias("max_tip"))
    return top_rows(per_zone, "max_tip", "dropoff_zone", k)


def top_tip_dropoff_by_pickup_zone(trips: DataFrame, zones: ZoneLookup) -> DataFrame:
    """Return the maximum finite tip per ``pickup_zone``, with that trip's ``dropoff_zone``."""
    routes = (
        trips.filter(is_finite("tip_amount"))
        .groupBy("pulocationid", "dolocationid")
        .agg(F.max("tip_amount").alias("max_tip"))
    )
    enriched = with_both_zones(routes, zones).select(
        "pickup_zone", "dropoff_zone", "max_tip"
    )
    return top_row_per_group(enriched, "pickup_zone", "max_tip", "dropoff_zone")


def zone_pair_flows(trips: DataFrame, zones: ZoneLookup) -> DataFrame:
    """Compute trip count, revenue and maximum finite tip for each pickup and dropoff zone pair."""
    max_tip = F.max(F.when(is_finite("tip_amount"), F.col("tip_amount"))).alias(
        "max_tip"
    )
    routes = trips.groupBy("pulocationid", "dolocationid").agg(
        *_location_totals(), max_tip
    )
    return (
        with_both_zones(routes, zones)
        .groupBy("pickup_zone", "dropoff_zone")
        .agg(*_zone_totals(), F.max("max_tip").alias("max_tip"))
    )


def find_unmatched_zone_keys(
    trips_by_feed: Mapping[str, DataFrame], zones: ZoneLookup
) -> DataFrame:
    """Find location ids that would cause a zone join to drop or duplicate trips.

    Returns one row per ``feed``, ``trip_end`` and ``locationid`` in the trips where ``lookup_rows``
    is not 1, with the pre-join ``trip_count`` and ``total_amount`` of the affected trips.
    """
    location_map = F.map_from_arrays(
        F.lit(list(LOCATION_COLUMNS)), F.array(*LOCATION_COLUMNS.values())
    )
    trip_totals = union_by_name(
        [
            trips.select(
                F.explode(location_map).alias("trip_end", "locationid"), "total_amount"
            )
            .groupBy("trip_end", "locationid")
            .agg(
                F.lit(feed).alias("feed"),
                F.count("*").alias("trip_count"),
                sum_money("total_amount").alias("total_amount"),
            )
            for feed, trips in trips_by_feed.items()
        ]
    )
    lookup_counts = zones.lookup.groupBy(
        F.col(zones.id_column).alias("locationid")
    ).count()
    return (
        join_lookup(trip_totals, lookup_counts, "locationid", "left")
        .withColumn("lookup_rows", F.coalesce("count", F.lit(0)))
        .filter(F.col("lookup_rows") != 1)
        .select(
            "feed",
            "trip_end",
            "locationid",
            "lookup_rows",
            "trip_count",
            "total_amount",
        )
    )


def diff_zone_lookups(
    trips: DataFrame, current: ZoneLookup, proposed: ZoneLookup
) -> DataFrame:
    """Compare two lookup versions and measure the impact on pickup zone reports.

    Returns one row per ``locationid`` and ``zone_name`` whose row count differs between versions
    (``old_rows`` and ``new_rows``). ``trip_change`` is the net change in the number of trips from
    that location attributed to the zone name.
    """

    def tag_lookup_rows(zones: ZoneLookup, is_new: bool) -> DataFrame:
        tagged = zones.lookup.select(zones.id_column, zones.name_column, F.lit(is_new))
        return tagged.toDF("locationid", "zone_name", "is_new")

    is_new = F.col("is_new")
    row_delta = F.col("new_rows") - F.col("old_rows")
    changed = (
        union_by_name(
            [tag_lookup_rows(current, False), tag_lookup_rows(proposed, True)]
        )
        .groupBy("locationid", "zone_name")
        .agg(
            F.count_if(~is_new).alias("old_rows"), F.count_if(is_new).alias("new_rows")
        )
        .filter(row_delta != 0)
    )
    pickup_counts = trips.groupBy(F.col("pulocationid").alias("locationid")).count()
    affected = changed.join(pickup_counts, "locationid", "left")
    return affected.withColumn("trip_change", row_delta * F.zeroifnull("count")).drop(
        "count"
    )


def _with_pickup_day(trips: DataFrame, feed: Feed) -> DataFrame:
    valid_trips = trips.filter(F.col(feed.pickup_time).isNotNull())
    return valid_trips.withColumn("pickup_day", truncate_to_day(feed.pickup_time))


def _location_totals() -> list[Column]:
    return [
        F.count("*").alias("trips"),
        F.sum(cents("total_amount")).alias("revenue_cents"),
    ]


def _zone_totals() -> list[Column]:
    return [
        F.sum("trips").alias("trip_count"),
        (F.sum("revenue_cents") / 100).alias("total_revenue"),
    ]
