"""Daily aggregates that are updated incrementally as trips arrive.

Event times can be off by months or decades, so there is no watermark: a late trip updates the
aggregate for its own day. State grows with the number of days and zones, not trips. Each
micro-batch emits the new totals for the keys that changed, so the upsert is idempotent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.feeds import Feed
from tripflow.operators.trips import daily_trip_stats
from tripflow.operators.zones import ZoneLookup, daily_zone_revenue
from tripflow.session import persisted
from tripflow.storage import AnyPath
from tripflow.streaming.runner import run_available_now
from tripflow.tables.catalog import create_table
from tripflow.tables.changes import upsert

PARTITION_COLUMN = "pickup_year"
# After partial aggregation, the state store sees only a few rows per key and task. Each state
# partition writes files in every micro-batch, so the usual shuffle partition count would be slow.
STATE_PARTITIONS = 4


def update_daily_trip_stats(
    trips: DataFrame,
    feed: Feed,
    table: str,
    checkpoint: AnyPath,
    state_partitions: int = STATE_PARTITIONS,
) -> None:
    """Update a ``daily_trip_stats`` table with all available trips in the stream, then stop."""
    _update_summary_table(
        daily_trip_stats(trips, feed),
        ["pickup_day"],
        table,
        checkpoint,
        state_partitions,
    )


def update_daily_zone_revenue(
    trips: DataFrame,
    zones: ZoneLookup,
    feed: Feed,
    table: str,
    checkpoint: AnyPath,
    state_partitions: int = STATE_PARTITIONS,
) -> None:
    """Update a ``daily_zone_revenue`` table with all available trips in the stream, then stop."""
    revenue_df = daily_zone_revenue(trips, zones, feed)
    _update_summary_table(
        revenue_df, ["pickup_day", "pickup_zone"], table, checkpoint, state_partitions
    )


def _update_summary_table(
    summary_df: DataFrame,
    keys: Sequence[str],
    table: str,
    checkpoint: AnyPath,
    state_partitions: int,
) -> None:
    spark = summary_df.sparkSession
    output_df = summary_df.withColumn(PARTITION_COLUMN, F.year("pickup_day"))
    create_table(spark, table, output_df.schema, [PARTITION_COLUMN])

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with persisted(batch_df):
            upsert(batch_df, table, keys, PARTITION_COLUMN)
        spark.catalog.refreshTable(table)

    run_available_now(output_df, checkpoint, upsert_batch, state_partitions)
