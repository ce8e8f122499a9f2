"""Read a directory of monthly Parquet files, tagging each row with its source file name."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from itertools import starmap

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripflow.feeds import PARQUET_SUFFIX, Feed, FeedMonth
from tripflow.operators.stacking import union_by_name
from tripflow.session import run_concurrently
from tripflow.storage import AnyPath, Location


def list_feed_files(
    spark: SparkSession, folder: AnyPath, feed: Feed
) -> dict[Location, FeedMonth | None]:
    """Map each Parquet file to the month in its name, if any, excluding other feeds' files."""
    files = Location.of(spark, folder).glob(f"*{PARQUET_SUFFIX}")
    months = {
        file: FeedMonth.from_file_name(file.name, PARQUET_SUFFIX) for file in files
    }
    return {
        file: month
        for file, month in months.items()
        if not month or month.feed == feed.name
    }


def read_feed_files(spark: SparkSession, folder: AnyPath, feed: Feed) -> DataFrame:
    """Read the files from ``list_feed_files``, adding each row's file name as ``source_file``.

    Each file is read with its own schema to support schema evolution: columns may be added,
    dropped or widened between months.
    """
    files = list_feed_files(spark, folder, feed)
    if not files:
        raise FileNotFoundError(
            f"{folder} holds no Parquet files of the {feed.name} feed"
        )

    def read_group(schema: StructType, group: list[Location]) -> DataFrame:
        df = spark.read.schema(schema).parquet(*(file.pattern for file in group))
        return df.withColumn("source_file", file_name)

    # Plus signs in a URL path are literal, so escape them before decoding.
    encoded_name = F.split("_metadata.file_path", "/")[next(iter(files)).depth - 1]
    file_name = F.url_decode(F.replace(encoded_name, F.lit("+"), F.lit("%2B")))
    return union_by_name(
        list(starmap(read_group, group_by_schema(spark, files).items()))
    )


def merged_schema(spark: SparkSession, pattern: str) -> StructType | None:
    """Return the merged schema of the matching files, or None if column types conflict."""
    try:
        return spark.read.parquet(pattern, mergeSchema=True).schema
    except (PySparkException, Py4JJavaError) as error:
        if "CANNOT_MERGE_SCHEMAS" in str(error):
            return None
        raise


def group_by_schema(
    spark: SparkSession, files: Iterable[Location]
) -> dict[StructType, list[Location]]:
    """Group paths by schema to share a scan, expanding directories with conflicting schemas."""
    groups, pending = defaultdict(list), list(files)
    while pending:
        schemas = run_concurrently(
            spark, lambda file: merged_schema(spark, file.pattern), pending
        )
        for file, schema in zip(pending, schemas, strict=True):
            groups[schema].append(file)
        pending = [part for folder in groups.pop(None, ()) for part in folder.glob("*")]
    return dict(groups)
