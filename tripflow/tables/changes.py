"""Crash-safe writes to a partitioned table that neither lose nor duplicate rows.

Spark's built-in writes are not sufficient: a retried append duplicates rows, and an interrupted
overwrite may have deleted the only copy of the rows it was rewriting. Instead, new files are staged
once, with a manifest listing the partitions they replace. The commit then only needs renames, and
the next job completes it if it is interrupted. Concurrent writers to a table are not supported.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Sequence
from functools import partial
from itertools import chain
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.predicates import isin_null_safe
from tripflow.storage import (
    STAGING_FOLDER,
    Location,
    call_concurrently,
    move_all,
    staging_under,
)
from tripflow.tables import partitions
from tripflow.tables.catalog import (
    TableInfo,
    describe_table,
    align_to_table_schema,
    read_current,
    recover_table_swap,
)

BATCH_MARKERS_FOLDER = "_batches"
# The directory name that Spark uses for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# The manifest is renamed to record each commit phase: new files staged, replaced partitions
# dropped, and new files moved into the table.
_WRITTEN = "pending_written"
_CLEARED = "pending_cleared"
_DONE = "done"
_PENDING_MARKER_GLOB = "pending_*"
_ROWS_FOLDER = "rows"


def rewrite_partitions(df: DataFrame, table: str, partition_values: Collection) -> None:
    """Overwrite the given partitions with ``df``, dropping any that end up empty.

    ``df`` may derive from those same partitions if it is read after ``apply_pending_changes``.
    """
    _stage_and_apply(df, table, replaced=partition_values)


def append_once(df: DataFrame, table: str, batch_name: str) -> None:
    """Append ``df`` idempotently, skipping it if ``batch_name`` is already committed."""
    info = apply_pending_changes(df.sparkSession, table)
    if not _batch_marker_path(info, batch_name).exists():
        _stage_and_apply(df, table, batch_name=batch_name)


def upsert(
    updates_df: DataFrame, table: str, keys: Sequence[str], partition_column: str
) -> None:
    """Upsert ``updates_df``, which must have one row per key, using null-safe key matching.

    The keys must determine the partition. Only affected partitions are read and rewritten.
    """
    spark = updates_df.sparkSession
    apply_pending_changes(spark, table)
    if affected_partitions := partitions.get_partition_values(
        updates_df, partition_column
    ):
        existing_df = read_current(spark, table).filter(
            isin_null_safe(partition_column, affected_partitions)
        )
        join_condition = [
            F.col(f"stored.{key}").eqNullSafe(F.col(f"changes.{key}")) for key in keys
        ]
        unchanged_df = existing_df.alias("stored").join(
            updates_df.alias("changes"), join_condition, "left_anti"
        )
        merged_df = unchanged_df.unionByName(updates_df).hint(
            "rebalance", partition_column
        )
        rewrite_partitions(merged_df, table, affected_partitions)


def apply_pending_changes(spark: SparkSession, table: str) -> TableInfo:
    """Complete any commit left pending by an earlier job, and return the table's metadata."""
    recover_table_swap(spark, table)
    info = describe_table(spark, table)
    for manifest_path in (info.location / STAGING_FOLDER).glob(
        f"*/{_PENDING_MARKER_GLOB}"
    ):
        _apply_staged_change(spark, table, info, manifest_path.parent)
    return info


def _stage_and_apply(
    df: DataFrame, table: str, replaced: Collection = (), batch_name: str | None = None
) -> None:
    spark = df.sparkSession
    info = describe_table(spark, table)
    column = _partition_column(table, info)
    with staging_under(info.location, keep_if_noted=_PENDING_MARKER_GLOB) as staging:
        data_dir = staging.folder / _ROWS_FOLDER
        align_to_table_schema(df, table).write.parquet(
            str(data_dir), partitionBy=column
        )
        staged_partitions = [partition_dir.name for partition_dir in data_dir.glob("*")]
        manifest = {
            "replaced": list(replaced),
            "filled": staged_partitions,
            "batch_name": batch_name,
        }
        (staging.folder / _WRITTEN).write_text(json.dumps(manifest, default=str))
        _apply_staged_change(spark, table, info, staging.folder)


def _apply_staged_change(
    spark: SparkSession, table: str, info: TableInfo, staging_dir: Location
) -> None:
    """Commit a staged change, resuming after the last completed phase."""
    column = _partition_column(table, info)
    if (staging_dir / _WRITTEN).exists():
        replaced = json.loads((staging_dir / _WRITTEN).read_text())["replaced"]
        partitions.drop_partitions(
            spark, table, [{column: value} for value in replaced]
        )
        (staging_dir / _WRITTEN).move_to(staging_dir / _CLEARED)
    manifest = json.loads((staging_dir / _CLEARED).read_text())
    moves = call_concurrently(
        partial(_plan_file_moves, info.location), (staging_dir / _ROWS_FOLDER).glob("*")
    )
    move_all(chain.from_iterable(moves))
    partitions.add_partitions(
        spark,
        table,
        [{column: _parse_partition_value(name)} for name in manifest["filled"]],
    )
    if (
        manifest["batch_name"]
        and not _batch_marker_path(info, manifest["batch_name"]).exists()
    ):
        _batch_marker_path(info, manifest["batch_name"]).write_text("")
    (staging_dir / _CLEARED).move_to(staging_dir / _DONE)
    spark.catalog.refreshTable(table)


def _plan_file_moves(
    table_folder: Location, folder: Location
) -> list[tuple[Location, Location]]:
    """Plan one directory move for a new partition, or per-file moves for an existing one."""
    target = table_folder / folder.name
    if not target.exists():
        return [(folder, target)]
    return [(file, target / file.name) for file in folder.glob("*")]


def _batch_marker_path(info: TableInfo, batch_name: str) -> Location:
    return info.location / BATCH_MARKERS_FOLDER / batch_name


def _partition_column(table: str, info: TableInfo) -> str:
    if not info.is_managed or len(info.partition_columns) != 1:
        raise ValueError(f"{table} is not a managed table with one partition column")
    return info.partition_columns[0]


def _parse_partition_value(dir_name: str) -> str | None:
    value = unquote(dir_name.partition("=")[2])
    return None if value == NULL_PARTITION else value
