"""Checkpoint intermediate DataFrames as Parquet tables in shared storage.

A checkpointed table survives executor loss, supports column pruning, and gives the planner
size statistics for choosing between a broadcast join and a shuffle join.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators.joins import join_lookup
from tripflow.session import setting
from tripflow.sizing import estimated_bytes
from tripflow.storage import Location, staging_under
from tripflow.workspace import Workspace, get_checkpoint_dir

CheckpointFn = Callable[[DataFrame], DataFrame]

MAX_BROADCAST_FILE_BYTES = 4 * 1024 * 1024
ARROW_BATCH_BYTES = 2 * 1024 * 1024


def saved(frame: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame to a table that is kept until the application ends."""
    return _written(frame, Workspace(frame.sparkSession).folder / "table")


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[CheckpointFn]:
    """Yield a checkpoint function like ``saved`` whose tables are deleted on context exit."""
    with staging_under(get_checkpoint_dir(spark)) as staging:
        yield lambda frame: _written(frame, staging.folder / uuid.uuid4().hex)


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a checkpointed table if its files are within the size threshold.

    Otherwise both sides are shuffled for that join alone, which is the plan shape that adaptive
    query execution needs to split a skewed key across tasks.
    """
    return (
        F.broadcast(table)
        if estimated_bytes(table) <= MAX_BROADCAST_FILE_BYTES
        else table
    )


def join_on_skewed_key(
    rows: DataFrame, table: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join wide rows to a checkpointed table, handling key skew by broadcasting or salting."""
    return join_lookup(rows, table, key, how, MAX_BROADCAST_FILE_BYTES)


def repartition_by_row_count(
    table: DataFrame, rows_per_task: int, *keys: str
) -> DataFrame:
    """Repartition a checkpointed table by row count, for few rows that are costly to process."""
    parallelism = table.sparkSession.sparkContext.defaultParallelism
    return table.repartition(
        max(parallelism, math.ceil(table.count() / rows_per_task)), *keys
    )


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager:
    """Limit the byte size of Arrow batches sent to Python workers, for wide rows such as text."""
    return setting(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", ARROW_BATCH_BYTES
    )


def _written(frame: DataFrame, folder: Location) -> DataFrame:
    spark = frame.sparkSession
    with (
        # Clean up shuffle files, which are never read again once the table is written.
        setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", True),
        # Split skewed keys even when the join is followed by an aggregation on the same key.
        setting(spark, "spark.sql.adaptive.forceOptimizeSkewedJoin", True),
        small_arrow_batches(spark),
    ):
        frame.write.parquet(folder.uri)
    return spark.read.schema(frame.schema).parquet(folder.pattern)
