"""CSV to Parquet conversion that parses each file once and counts its bad records."""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.csv_fields import has_valid_quoting, split_fields
from tripflow.session import run_concurrently, setting
from tripflow.sources.csv_records import (
    CsvFile,
    Layout,
    raise_file_error,
    group_by_layout,
    read_records,
    skipping_unreadable,
)
from tripflow.storage import Location

# A task can write up to this many (file, validity) partitions without sorting its rows.
OPEN_FILES_PER_TASK = 8

# A source file and the output directory of the job that wrote its records.
_WriteTarget = tuple[CsvFile, Location]


@dataclass(frozen=True)
class ConvertedFile:
    """A file's conversion result. Parquet directory ``rows`` exists only if it has valid records."""

    file: CsvFile
    rows: Location
    good_records: int
    bad_records: int


def convert_to_parquet(
    spark: SparkSession, files: Sequence[CsvFile], folder: Location
) -> list[ConvertedFile]:
    """Convert files to Parquet in new subdirectories of ``folder``, skipping unreadable files.

    Runs one job per layout concurrently. Errors not caused by a source file, such as a full disk,
    are propagated.
    """
    write = partial(skipping_unreadable, partial(_write, spark, folder))
    groups = group_by_layout(files).values()
    with setting(
        spark, "spark.sql.maxConcurrentOutputFileWriters", OPEN_FILES_PER_TASK
    ):
        outputs = list(chain.from_iterable(run_concurrently(spark, write, groups)))
    counts = _count_written_rows(spark, folder, {target for _, target in outputs})
    return [
        ConvertedFile(
            file,
            target / f"converted_file={file.file_id}/is_good=true",
            counts[file.file_id, True],
            counts[file.file_id, False],
        )
        for file, target in outputs
    ]


def _write(
    spark: SparkSession, folder: Location, files: list[CsvFile]
) -> list[_WriteTarget]:
    """Write files of one layout, partitioned by file and validity; bad records become null rows."""
    layout = files[0].layout
    target = folder / f"attempt={uuid.uuid4()}"
    (
        read_records(spark, files, overlong_text=False)
        .withColumn("verdict", _is_valid_record(layout))
        .withColumn("fields", F.when(F.col("verdict"), split_fields("record")))
        .selectExpr(*layout.values(), "file_id AS converted_file", "verdict AS is_good")
        .write.partitionBy("converted_file", "is_good")
        .parquet(str(target))
    )
    return [(file, target) for file in files]


def _count_written_rows(
    spark: SparkSession, folder: Location, targets: set[Location]
) -> Counter:
    """Count the written rows by file ID and validity, using the Parquet footers."""
    if not targets:
        return Counter()
    reader = spark.read.schema("attempt string, converted_file bigint, is_good boolean")
    df = reader.option("basePath", str(folder)).parquet(
        *(target.pattern for target in targets)
    )
    counts = df.groupBy("converted_file", "is_good").count().collect()
    return Counter({(file_id, is_good): count for file_id, is_good, count in counts})


def _is_valid_record(layout: Layout) -> Column:
    """Return a boolean column indicating whether a record is valid.

    An unbalanced quote that spans lines merges several records. Counting them as one bad record
    could drop any number of trips without exceeding the limit, so the whole file fails instead.
    """
    is_malformed_multiline = F.col("record").contains("\n") & ~has_valid_quoting(
        "record"
    )
    return (
        F.when(layout.is_good(), True)
        .when(
            is_malformed_multiline,
            raise_file_error("a stray quote runs on into the following records"),
        )
        .otherwise(False)
    )
