"""Stream trips into the date-partitioned table."""

from __future__ import annotations

import json
from dataclasses import replace

from pyspark.sql import DataFrame

from tripflow.sizing import small_reads
from tripflow.storage import AnyPath, Location
from tripflow.streaming.runner import run_available_now
from tripflow.tables.day_table import DayTable


def append_stream(trips: DataFrame, table: DayTable, checkpoint: AnyPath) -> None:
    """Append the stream's new rows to the table with exactly-once semantics, then stop.

    Each new file is sorted by the cluster column, but value ranges overlap across micro-batches;
    ``DayTable.recluster`` compacts those files.
    """
    checkpoint_dir = Location.of(table.spark, checkpoint)
    table.create(trips.schema)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A new checkpoint resets batch IDs but also gets a new query ID, so the pair is unique.
        query_id = json.loads((checkpoint_dir / "metadata").read_text())["id"]
        replace(table, spark=batch_df.sparkSession).append_once(
            batch_df, f"{query_id}_{batch_id}"
        )
        table.spark.catalog.refreshTable(table.name)

    # Reduce the input split size here: a micro-batch's scan is planned before the table gets it.
    with small_reads(trips.sparkSession):
        run_available_now(trips, checkpoint_dir, append_batch)
