"""SparkSession creation and session-related utilities."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8

_SETTINGS = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site of each column expression costs more than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
    persistent_catalog: bool = False,
) -> SparkSession:
    """Get or create a SparkSession; ``master=None`` defers to ``spark-submit``.

    These settings do not affect results, so jobs also work with any other session. With
    ``persistent_catalog``, tables are registered in the Hive metastore and persist across runs.
    """
    builder = SparkSession.builder.appName("tripflow").config(map=_SETTINGS)
    if master:
        builder = builder.master(master)
    if persistent_catalog:
        builder = builder.enableHiveSupport()
    spark = builder.config(map=dict(settings or {})).getOrCreate()
    if is_single_machine(spark):
        _apply_local_defaults(spark)
    return spark


def is_single_machine(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small metadata DataFrame, such as one row per monthly file.

    Converting through Arrow produces a local relation, which has size statistics for the planner
    and can be read without a Python worker.
    """
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


@contextmanager
def persisted(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse across actions and unpersist it on exit."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


@contextmanager
def setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    """Temporarily override a session config value and restore it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark job per item concurrently to keep the cluster fully utilized."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def _apply_local_defaults(spark: SparkSession) -> None:
    """Tune Spark's cluster defaults for local mode without overriding user settings."""
    defaults = {
        "spark.sql.shuffle.partitions": spark.sparkContext.defaultParallelism,
        # Listing this many local directories is faster than launching a parallel listing job.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": 10_000,
    }
    for name, value in defaults.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
