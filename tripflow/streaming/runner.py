"""Read file streams and run streaming queries with the ``availableNow`` trigger."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripflow.session import setting
from tripflow.storage import AnyPath, Location

# By default, Spark ignores files more than a week older than the newest one it has seen, and
# late-arriving monthly files often keep their original modification time.
NEW_FILE_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}

MAX_BATCH_BYTES = 64 * 1024**3

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def read_parquet_stream(
    spark: SparkSession,
    folder: AnyPath,
    schema: StructType | str,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Recursively read the Parquet files under ``folder`` as a streaming DataFrame.

    Micro-batches are limited to ``max_batch_bytes``; a larger file gets its own micro-batch.
    """
    reader = spark.readStream.schema(schema).options(**NEW_FILE_OPTIONS)
    reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    return reader.parquet(Location.of(spark, folder).pattern)


def run_available_now(
    stream_df: DataFrame,
    checkpoint: AnyPath,
    write_batch: Callable[[DataFrame, int], None],
    state_partitions: int | None = None,
) -> None:
    """Resume from ``checkpoint``, process all available data with ``write_batch``, then stop.

    An interrupted micro-batch is replayed with the same batch ID. For aggregations, each
    micro-batch contains only the updated rows, and ``state_partitions`` is fixed by the first
    run. Exceptions from ``write_batch`` are re-raised unwrapped.
    """
    spark = stream_df.sparkSession
    errors: list[Exception] = []

    def write_and_capture_error(batch_df: DataFrame, batch_id: int) -> None:
        try:
            write_batch(batch_df, batch_id)
        except Exception as error:
            errors.append(error)
            raise

    writer = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", str(Location.of(spark, checkpoint)))
        .trigger(availableNow=True)
        .foreachBatch(write_and_capture_error)
    )
    # A query copies the session config on startup, so the override is only needed for start().
    num_partitions = state_partitions or spark.conf.get(_SHUFFLE_PARTITIONS)
    with setting(spark, _SHUFFLE_PARTITIONS, num_partitions):
        query = writer.start()
    try:
        query.awaitTermination()
    except StreamingQueryException:
        if errors:
            raise errors[0] from None
        raise
    finally:
        query.stop()
