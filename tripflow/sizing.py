"""DataFrame size estimation and partition sizing."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from tripflow.functions.names import quote_name
from tripflow.query_plans import Node, items
from tripflow.session import setting

TARGET_FILE_BYTES = 128 * 1024 * 1024
# Using an idle core does not justify an extra output file smaller than this.
MIN_TASK_BYTES = 128 * 1024
# The planner's estimate for a DataFrame of unknown size is near 2**63.
_UNKNOWN_SIZE = 2**56

# Target in-memory size of the rows sorted by one task.
TARGET_SORT_BYTES = 128 * 1024 * 1024
# Sort overhead: a header and a pointer per row, plus one word per field.
_ROW_BYTES, _FIELD_BYTES = 32, 8
_VARIABLE_LENGTH_TYPES = (
    StringType,
    BinaryType,
    ArrayType,
    MapType,
    StructType,
    VariantType,
)

# Input partition size for tasks that may have to buffer all their rows in memory.
SMALL_READ_BYTES = 16 * 1024 * 1024
_READ_SETTING = "spark.sql.files.maxPartitionBytes"


def estimated_bytes(frame: DataFrame) -> int:
    """Return the planner's file-based size estimate, which is huge if the size is unknown."""
    return _size(frame._jdf.queryExecution().optimizedPlan())


def estimate_memory_bytes(frame: DataFrame) -> int:
    """Estimate the memory needed to sort the rows by scanning the variable-length columns."""
    lengths = (
        F.zeroifnull(F.octet_length(F.col(quote_name(field.name)).cast("string")))
        for field in frame.schema
        if isinstance(field.dataType, _VARIABLE_LENGTH_TYPES)
    )
    fixed_bytes = F.lit(_ROW_BYTES + _FIELD_BYTES * len(frame.schema)).cast("bigint")
    return frame.agg(F.sum(sum(lengths, fixed_bytes))).first()[0] or 0


@contextmanager
def small_reads(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap input partitions at ``SMALL_READ_BYTES``, keeping any lower session limit.

    Spark's default 128 MiB of Parquet expands to gigabytes in a task that sorts or buffers rows.
    A Parquet row group is always read in full, regardless of its size.
    """
    number, unit = re.match(
        r"\s*(\d+)([kmgtp]?)", spark.conf.get(_READ_SETTING).lower()
    ).groups()
    current_limit = int(number) * 1024 ** "bkmgtp".index(unit or "b")
    with setting(spark, _READ_SETTING, min(current_limit, SMALL_READ_BYTES)):
        yield


@contextmanager
def spread_for_sorting(
    frame: DataFrame, *keys: Column | str, tie_breakers: Sequence[str] = ()
) -> Iterator[DataFrame]:
    """Like ``repartition_by_range``, but with partitions small enough to sort in memory.

    Row sizes are measured because they can be ten or a thousand times larger than on disk. If the
    data is too large for one task, ``tie_breakers`` can split rows with equal keys across tasks.

    Write the result inside the context, where input partitions are capped too: a task that
    shuffles into many partitions buffers all of its input rows.
    """
    num_tasks = math.ceil(estimate_memory_bytes(frame) / TARGET_SORT_BYTES)
    if num_tasks <= 1:
        yield repartition_by_range(frame, *keys)
        return
    with small_reads(frame.sparkSession):
        yield repartition_by_range(frame, *keys, *tie_breakers, min_tasks=num_tasks)


def repartition_by_range(
    frame: DataFrame, *keys: Column | str, min_tasks: int = 1
) -> DataFrame:
    """Range-partition by ``keys`` into enough partitions to use all cores and limit file sizes.

    If the size is unknown and a single task is allowed, Spark chooses the partition count at
    runtime.
    """
    spark = frame.sparkSession
    plan = frame._jdf.queryExecution().optimizedPlan()
    # Spark estimates a join as the product of its input sizes, which does not reflect its output.
    size_bytes = min(_size(plan), sum(map(_size, items(plan.collectLeaves()))))
    if size_bytes < _UNKNOWN_SIZE:
        num_tasks = task_count(spark, size_bytes)
    elif min_tasks > 1:
        num_tasks = spark.sparkContext.defaultParallelism
    else:
        return frame.repartitionByRange(*keys)
    return frame.repartitionByRange(max(num_tasks, min_tasks), *keys)


def task_count(spark: SparkSession, size_bytes: int) -> int:
    """Return the number of tasks for data that occupies ``size_bytes`` on disk."""
    cores = min(spark.sparkContext.defaultParallelism, size_bytes // MIN_TASK_BYTES + 1)
    return max(cores, math.ceil(size_bytes / TARGET_FILE_BYTES))


def _size(plan: Node) -> int:
    return int(plan.stats().sizeInBytes())
