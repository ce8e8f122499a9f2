"""CSV schema inference over every value in every file, without sampling."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.csv_fields import VALUE_TYPES, infer_type_index, value_sql
from tripflow.session import create_local_df
from tripflow.sources.csv_records import (
    CsvFile,
    Layout,
    dispatch_by_layout,
    count_missing_fields,
    read_records,
    with_fields,
)


def infer_schemas(
    spark: SparkSession, files: Sequence[CsvFile], good_records_only: bool = False
) -> DataFrame:
    """Infer the column types of each file.

    Returns ``column_name``, ``inferred_type`` and ``filled_values`` per ``file_id`` and
    ``ordinal``. The type is the first of bigint, double, timestamp and string that fits all
    values, so a single mismatch widens the column; empty columns are strings. Records with too
    many fields are excluded, and ``good_records_only`` excludes all others that a load would skip.
    """
    if good_records_only:
        record_filter = dispatch_by_layout(files, Layout.is_good)
    else:
        record_filter = count_missing_fields(files) >= 0
    non_empty_count = F.col("filled_values")
    integer_count = F.col("wholes")
    inferred_type = (
        F.when(non_empty_count == 0, "string")
        .when(integer_count == non_empty_count, "bigint")
        .when(integer_count + F.col("fractions") == non_empty_count, "double")
        .when(F.col("times") == non_empty_count, "timestamp")
        .otherwise("string")
    )
    df = _count_value_types(spark, files, record_filter).withColumn(
        "inferred_type", inferred_type
    )
    return df.select(
        "file_id", "ordinal", "column_name", "inferred_type", "filled_values"
    )


class InferenceResult(NamedTuple):
    """A file with its inferred layout, and the names of its columns that hold mostly strings."""

    file: CsvFile
    mostly_text: frozenset[str]


def detect_layouts(
    spark: SparkSession, files: Sequence[CsvFile]
) -> list[InferenceResult]:
    """Infer each column's type from its most common value type: numeric, timestamp or string.

    A load then counts every type mismatch as a bad record, however many there are. A decimal among
    integers instead widens the column to double, unless the column is known to hold IDs or counts.
    Empty and mostly-string columns keep their declared type, which is string for unknown columns.
    Repeated header lines are ignored.
    """
    header_line = dispatch_by_layout(
        files, lambda layout: F.lit(",".join(layout.columns))
    )
    record_filter = (count_missing_fields(files) >= 0) & (
        F.lower("record") != header_line
    )
    counts = {
        row[:2]: row
        for row in _count_value_types(spark, files, record_filter).collect()
    }

    def infer_layout(file: CsvFile) -> InferenceResult:
        names = file.layout.columns
        stats = [counts[file.file_id, ordinal] for ordinal in range(1, len(names) + 1)]
        layout = Layout(names, tuple(map(_infer_column_type, stats, file.layout.types)))
        text_columns = frozenset(
            row.column_name.lower() for row in stats if _is_mostly_text(row)
        )
        return InferenceResult(replace(file, layout=layout), text_columns)

    return list(map(infer_layout, files))


def _is_mostly_text(column: Row) -> bool:
    numeric_count = column.wholes + column.fractions
    return column.filled_values - numeric_count - column.times > max(
        numeric_count, column.times
    )


def _infer_column_type(column: Row, declared: str) -> str:
    numeric_count = column.wholes + column.fractions
    if not column.filled_values or _is_mostly_text(column):
        return declared
    if column.times > numeric_count:
        return "timestamp_ntz"
    keep_bigint = (
        declared == "bigint"
        and 2 * (column.wholes + column.point_zeros) >= numeric_count
    )
    return "bigint" if keep_bigint or not column.fractions else "double"


def _count_value_types(
    spark: SparkSession, files: Sequence[CsvFile], record_filter: Column
) -> DataFrame:
    """Count values by their narrowest type, returning one row per file and column."""

    def count_type(sql_type: str) -> Column:
        return F.count_if(F.col("type") == VALUE_TYPES.index(sql_type))

    # Use a conditional: a filter would be pushed down below the split and evaluate it twice.
    fields = F.when(record_filter, F.col("fields"))
    counts_df = (
        with_fields(read_records(spark, files, overlong_text=False))
        .select("file_id", F.posexplode(fields).alias("position", "field"))
        .filter(~F.col("field").isin("", '""'))
        .withColumn("value", F.expr(value_sql("field")))
        .withColumn("type", infer_type_index(F.col("value")))
        .groupBy("file_id", (F.col("position") + 1).alias("ordinal"))
        .agg(
            F.count("*").alias("filled_values"),
            count_type("bigint").alias("wholes"),
            count_type("double").alias("fractions"),
            F.count_if(F.col("value").endswith(".0")).alias("point_zeros"),
            count_type("timestamp_ntz").alias("times"),
        )
    )
    headers_df = create_local_df(
        spark,
        [
            (file.file_id, *column)
            for file in files
            for column in enumerate(file.header, start=1)
        ],
        "file_id bigint, ordinal bigint, column_name string",
    )
    return headers_df.join(counts_df, ["file_id", "ordinal"], "left").fillna(0)
