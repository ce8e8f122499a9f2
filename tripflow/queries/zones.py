"""Zone lookup joins and zone-level trip, revenue and tip reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripflow.feeds import FEEDS, GREEN, YELLOW
from tripflow.functions.coercion import NULL_TOKENS
from tripflow.operators import zones
from tripflow.operators.cleaning import coerce_integers, null_missing_tokens
from tripflow.queries.cleaning import INTEGER_SQL
from tripflow.queries.inputs import (
    GREEN_QUESTIONS,
    IN_NOVEMBER_SQL,
    TOTAL_AMOUNT_SQL,
    read_table,
    read_zones,
)

_BOTH_ZONES_SQL = """
JOIN taxi_zones AS pickup ON pulocationid = pickup.locationid
JOIN taxi_zones AS dropoff ON dolocationid = dropoff.locationid
"""

ZONE_JOIN_SQL = """
SELECT lpep_pickup_datetime, pulocationid, zone_name AS pickup_zone, borough AS pickup_borough,
       dolocationid, total_amount
FROM green_trips JOIN taxi_zones ON pulocationid = locationid
"""


def zone_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich green trips with their pickup zone and borough."""
    green_df = read_table(spark, data_dir, "green_trips")
    enriched_df = zones.with_zone(
        green_df, read_zones(spark, data_dir), "pickup", borough=True
    )
    pickup_columns = ("pulocationid", "pickup_zone", "pickup_borough")
    return enriched_df.select(
        GREEN.pickup_time, *pickup_columns, "dolocationid", "total_amount"
    )


ZONE_PAIR_JOIN_SQL = f"""
SELECT tpep_pickup_datetime, pulocationid, pickup.zone_name AS pickup_zone,
       dolocationid, dropoff.zone_name AS dropoff_zone, tip_amount
FROM yellow_trips {_BOTH_ZONES_SQL}
"""


def zone_pair_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich yellow trips with their pickup and dropoff zones."""
    yellow_df = read_table(spark, data_dir, "yellow_trips")
    enriched_df = zones.with_both_zones(yellow_df, read_zones(spark, data_dir))
    route_columns = ("pulocationid", "pickup_zone", "dolocationid", "dropoff_zone")
    return enriched_df.select(YELLOW.pickup_time, *route_columns, "tip_amount")


ZONE_REVENUE_SQL = f"""
SELECT zone_name AS pickup_zone, count(*) AS trip_count, {TOTAL_AMOUNT_SQL} AS total_revenue
FROM yellow_trips JOIN taxi_zones ON pulocationid = locationid
GROUP BY ALL
"""


def zone_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yellow trip count and revenue per pickup zone."""
    yellow_df = read_table(spark, data_dir, "yellow_trips")
    return zones.zone_revenue(yellow_df, read_zones(spark, data_dir))


TOP_REVENUE_ZONE_SQL = f"""
SELECT zone_name AS pickup_zone, {TOTAL_AMOUNT_SQL} AS total_revenue
FROM green_trips JOIN taxi_zones ON pulocationid = locationid
WHERE lpep_pickup_datetime::DATE = '2025-11-18'
GROUP BY ALL
ORDER BY total_revenue DESC NULLS FIRST, pickup_zone NULLS LAST
LIMIT 1
"""


def top_revenue_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pickup zone with the highest green trip revenue on November 18."""
    green_df = read_table(spark, data_dir, "green_trips")
    return GREEN_QUESTIONS.top_revenue_zone(green_df, read_zones(spark, data_dir))


DAILY_TOP_REVENUE_ZONE_SQL = f"""
SELECT tpep_pickup_datetime::DATE AS pickup_day, zone_name AS pickup_zone,
       {TOTAL_AMOUNT_SQL} AS total_revenue
FROM yellow_trips JOIN taxi_zones ON pulocationid = locationid
WHERE tpep_pickup_datetime IS NOT NULL AND isfinite(total_amount)
GROUP BY pickup_day, pickup_zone
QUALIFY row_number() OVER (
    PARTITION BY pickup_day ORDER BY total_revenue DESC, pickup_zone NULLS LAST) = 1
"""


def daily_top_revenue_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pickup zone with the highest yellow trip revenue for each day."""
    yellow_df = read_table(spark, data_dir, "yellow_trips")
    return zones.daily_top_revenue_zone(yellow_df, read_zones(spark, data_dir), YELLOW)


TOP_TIP_DROPOFF_ZONE_SQL = f"""
SELECT dropoff.zone_name AS dropoff_zone,
       max(tip_amount) FILTER (NOT isnan(tip_amount)) AS max_tip
FROM green_trips {_BOTH_ZONES_SQL}
WHERE pickup.zone_name = 'Quillmere North' AND {IN_NOVEMBER_SQL}
GROUP BY ALL
ORDER BY max_tip DESC NULLS FIRST, dropoff_zone NULLS LAST
LIMIT 1
"""


def top_tip_dropoff_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dropoff zone of November's highest-tipped green trip from Quillmere North."""
    green_df = read_table(spark, data_dir, "green_trips")
    return GREEN_QUESTIONS.top_tip_dropoff_zone(green_df, read_zones(spark, data_dir))


TOP_TIP_DROPOFF_BY_PICKUP_ZONE_SQL = f"""
SELECT pickup.zone_name AS pickup_zone, dropoff.zone_name AS dropoff_zone, tip_amount AS max_tip
FROM green_trips {_BOTH_ZONES_SQL}
WHERE isfinite(tip_amount) AND {IN_NOVEMBER_SQL}
QUALIFY row_number() OVER (
    PARTITION BY pickup_zone ORDER BY max_tip DESC, dropoff_zone NULLS LAST) = 1
"""


def top_tip_dropoff_by_pickup_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dropoff zone of November's highest-tipped green trip for each pickup zone."""
    november_df = GREEN_QUESTIONS.in_month(read_table(spark, data_dir, "green_trips"))
    return zones.top_tip_dropoff_by_pickup_zone(
        november_df, read_zones(spark, data_dir)
    )


ZONE_PAIR_FLOWS_SQL = f"""
SELECT pickup.zone_name AS pickup_zone, dropoff.zone_name AS dropoff_zone, count(*) AS trip_count,
       {TOTAL_AMOUNT_SQL} AS total_revenue, max(tip_amount) FILTER (isfinite(tip_amount)) AS max_tip
FROM yellow_trips {_BOTH_ZONES_SQL}
GROUP BY ALL
"""


def zone_pair_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yellow trip count, revenue and maximum tip per pickup and dropoff zone pair."""
    yellow_df = read_table(spark, data_dir, "yellow_trips")
    return zones.zone_pair_flows(yellow_df, read_zones(spark, data_dir))


UNMATCHED_ZONE_KEYS_SQL = f"""
WITH trip_ends (feed, trip_end, locationid, total_amount) AS (
    SELECT 'green', 'pickup', pulocationid, total_amount FROM green_trips
    UNION ALL SELECT 'green', 'dropoff', dolocationid, total_amount FROM green_trips
    UNION ALL SELECT 'yellow', 'pickup', pulocationid, total_amount FROM yellow_trips
    UNION ALL SELECT 'yellow', 'dropoff', dolocationid, total_amount FROM yellow_trips
), listed AS (
    SELECT locationid, count(*) AS entries FROM taxi_zones GROUP BY ALL
)
SELECT feed, trip_end, locationid, coalesce(entries, 0) AS lookup_rows, count(*) AS trip_count,
       {TOTAL_AMOUNT_SQL} AS total_amount
FROM trip_ends LEFT JOIN listed USING (locationid)
WHERE entries IS DISTINCT FROM 1
GROUP BY ALL
"""


def unmatched_zone_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find location IDs in either feed that are missing from or duplicated in the zone lookup."""
    trips_by_feed = {
        feed: read_table(spark, data_dir, f"{feed}_trips") for feed in FEEDS
    }
    return zones.find_unmatched_zone_keys(trips_by_feed, read_zones(spark, data_dir))


TYPED_LOOKUP_SQL = f"""
SELECT {INTEGER_SQL.format(cell="locationid")} AS locationid,
       CASE WHEN COLUMNS(* EXCLUDE (locationid)) NOT IN {NULL_TOKENS}
            THEN COLUMNS(* EXCLUDE (locationid)) END
FROM zone_lookup_text
"""
LOOKUP_CHANGES_SQL = f"""
WITH entries AS (
    SELECT locationid, zone_name, count(*) FILTER (NOT is_new) AS old_rows,
           count(*) FILTER (is_new) AS new_rows
    FROM (
        SELECT *, false AS is_new FROM taxi_zones
        UNION ALL BY NAME SELECT *, true AS is_new FROM ({TYPED_LOOKUP_SQL})
    )
    GROUP BY ALL
)
SELECT entries.*, (new_rows - old_rows) * count(pulocationid) AS trip_change
FROM entries LEFT JOIN yellow_trips ON pulocationid = locationid
WHERE old_rows <> new_rows
GROUP BY locationid, zone_name, old_rows, new_rows
"""


def zone_lookup_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change in yellow trip count per zone name under the proposed lookup version."""
    raw_lookup_df = null_missing_tokens(read_table(spark, data_dir, "zone_lookup_text"))
    proposed_lookup = zones.ZoneLookup(coerce_integers(raw_lookup_df, "locationid"))
    yellow_df = read_table(spark, data_dir, "yellow_trips")
    return zones.diff_zone_lookups(
        yellow_df, read_zones(spark, data_dir), proposed_lookup
    )
