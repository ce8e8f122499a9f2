"""Store raw source files in the data lake, organized by feed and year."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tripflow.feeds import PARQUET_SUFFIX, FeedMonth
from tripflow.sources import tasks
from tripflow.sources.listing import list_files
from tripflow.storage import AnyPath, Location, staging_under


def csv_lake_path(month: FeedMonth) -> str:
    return f"raw/{month.feed}/{month.year}/{month.file_name()}"


def parquet_lake_path(month: FeedMonth) -> str:
    return f"{month.feed}/{month.year}/{month.file_name(PARQUET_SUFFIX)}"


def land_files(
    spark: SparkSession, sources: Mapping[str, Location], lake: AnyPath
) -> None:
    """Copy each source file, or directory of part files, to the lake path it is keyed by.

    Executors copy all parts in parallel without decoding them. All file sizes and Parquet footers
    are verified before anything is published, so a failed copy or an empty or truncated Parquet
    file raises ``OSError`` and leaves the lake unchanged.
    """
    root = Location.of(spark, lake)
    with staging_under(root) as staging:
        staged_paths = {
            source: staging.folder / lake_path for lake_path, source in sources.items()
        }
        errors = _copy_and_verify(spark, staged_paths)
        for source, staged_path in staged_paths.items():
            # Spark's file listing skips empty files, so no task has copied them.
            is_empty = source.uri not in errors
            if errors.get(source.uri) or (
                is_empty and source.name.endswith(PARQUET_SUFFIX)
            ):
                raise OSError(
                    f"Cannot land {source}: {errors.get(source.uri, 'it is empty')}"
                )
            if is_empty:
                staged_path.write_text("")
        for lake_path in sources:
            staging.publish(staging.folder / lake_path, root / lake_path, lake_path)


def _copy_and_verify(
    spark: SparkSession, targets: Mapping[Location, Location]
) -> dict[str, str | None]:
    """Copy and verify files, returning an error message or None for each non-empty source URI."""
    target_uris = {source.uri: target.uri for source, target in targets.items()}
    copy_files = partial(tasks.copy_files, targets=target_uris)
    results_df = list_files(spark, targets).mapInArrow(
        copy_files, "source string, fault string"
    )
    return dict(results_df.groupBy("source").agg(F.min("fault")).collect())
