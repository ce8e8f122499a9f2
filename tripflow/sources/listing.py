"""File listings as DataFrames, so Spark tasks can process files in parallel."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.units import mebibytes
from tripflow.session import create_local_df
from tripflow.sources import tasks
from tripflow.storage import AnyPath, Location


def list_files(spark: SparkSession, locations: Collection[Location]) -> DataFrame:
    """Recursively list each file's ``path`` and ``length``, balancing partitions by file size."""
    if not locations:
        return create_local_df(spark, [], "path string, length bigint")
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return reader.load([location.pattern for location in locations]).select(
        "path", "length"
    )


def uncompressed_sizes(spark: SparkSession, paths: Mapping[int, AnyPath]) -> DataFrame:
    """Return the exact ``uncompressed_bytes`` and ``mib`` of gzip files per ``file_id``.

    A directory of part files counts as one file. Files are fully decompressed because the size in
    a gzip trailer wraps at 4 GiB and covers only the last member. Memory use is constant.
    """
    locations = {file_id: Location.of(spark, path) for file_id, path in paths.items()}
    file_ids = {location.uri: file_id for file_id, location in locations.items()}
    schema = "file_id bigint, size bigint"
    part_sizes_df = list_files(spark, locations.values()).mapInArrow(
        partial(tasks.measure_gzip_files, file_ids=file_ids), schema
    )
    zero_sizes_df = create_local_df(spark, [(file_id, 0) for file_id in paths], schema)
    grouped_by_file = part_sizes_df.union(zero_sizes_df).groupBy("file_id")
    sizes_df = grouped_by_file.agg(F.sum("size").alias("uncompressed_bytes"))
    return sizes_df.withColumn("mib", mebibytes("uncompressed_bytes"))
