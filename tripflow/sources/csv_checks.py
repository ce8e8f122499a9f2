"""CSV record validation.

A record is bad if it has more fields than its file's header, or a field that does not match its
column's format. Short records are valid. Files with different headers are read together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tripflow.feeds import declared_type
from tripflow.functions.csv_fields import has_form, has_valid_quoting, value_sql
from tripflow.functions.names import quote_name, quote_value
from tripflow.session import create_local_df
from tripflow.sources.csv_records import (
    CsvFile,
    Layout,
    dispatch_by_layout,
    count_missing_fields,
    read_records,
    skipping_unreadable,
    with_fields,
)

MAX_BAD_RECORDS = 1000


def count_records(spark: SparkSession, files: Sequence[CsvFile]) -> DataFrame:
    """Return ``record_count`` per ``file_id``, including bad records; 0 if a file has no records."""
    return _count_per_file(spark, files, record_count=F.lit(True))


def check_budget(
    spark: SparkSession,
    files: Sequence[CsvFile],
    max_bad_records: int = MAX_BAD_RECORDS,
) -> DataFrame:
    """Check each file's bad record count against ``max_bad_records``.

    Returns ``record_count``, ``bad_records`` and ``accepted`` per ``file_id``. A file that cannot
    be fully read has null counts and is rejected.
    """

    def collect_counts(readable: list[CsvFile]) -> list[Row]:
        conditions = {
            "records": F.lit(True),
            "bad": ~dispatch_by_layout(readable, Layout.is_good),
        }
        return _count_per_file(spark, readable, **conditions).collect()

    results = {file.file_id: (None, None, False) for file in files}
    for file_id, record_count, bad_count in skipping_unreadable(collect_counts, files):
        results[file_id] = (record_count, bad_count, bad_count <= max_bad_records)
    return create_local_df(
        spark,
        [(file_id, *result) for file_id, result in results.items()],
        "file_id bigint, record_count bigint, bad_records bigint, accepted boolean",
    )


def bad_records(spark: SparkSession, files: Sequence[CsvFile]) -> DataFrame:
    """Return each bad record's ``file_id``, ``reason``, ``column_name`` and raw ``record_text``.

    The reason is ``bad_quoting``, ``too_many_fields`` or ``bad_value``. ``column_name`` is set
    only for ``bad_value`` and identifies the leftmost column with an invalid format.
    """
    reason = (
        F.when(~has_valid_quoting("record"), "bad_quoting")
        .when(count_missing_fields(files) < 0, "too_many_fields")
        .otherwise("bad_value")
    )
    names = dispatch_by_layout(files, lambda layout: _text_array(layout.columns))
    types = dispatch_by_layout(files, lambda layout: _text_array(layout.types))
    values = F.expr(f"transform(fields, field -> {value_sql('field')})")
    first_invalid = F.array_position(F.zip_with(values, types, has_form), False)
    column_name = F.when(
        F.col("reason") == "bad_value", F.get(names, first_invalid - 1)
    )
    bad_records_df = read_records(spark, files).filter(
        ~dispatch_by_layout(files, Layout.is_good)
    )
    return (
        with_fields(bad_records_df)
        .withColumn("reason", reason)
        .withColumn("column_name", column_name)
        .selectExpr("file_id", "reason", "column_name", "record AS record_text")
    )


def find_short_records(
    spark: SparkSession, files: Sequence[CsvFile], columns: Sequence[str]
) -> DataFrame:
    """Find valid records with missing trailing fields.

    Returns ``file_id``, ``missing_fields`` and the given columns. The columns have their declared
    types and are null if missing from the record or its header.
    """
    missing_count = count_missing_fields(files).cast("bigint")
    fields = (_get_field(files, name).alias(name) for name in columns)
    values = {
        name: F.expr(value_sql(quote_name(name), declared_type(name)))
        for name in columns
    }
    return (
        with_fields(read_records(spark, files, overlong_text=False))
        .filter((missing_count > 0) & dispatch_by_layout(files, Layout.is_good))
        .select("file_id", missing_count.alias("missing_fields"), *fields)
        .withColumns(values)
    )


def find_quoted_values(
    spark: SparkSession, files: Sequence[CsvFile], column: str
) -> DataFrame:
    """Find values in a string column that a parser without quote handling would split or corrupt.

    Returns ``file_id``, the column and ``line_count`` for each value containing a comma, quote or
    line feed. Records with too many fields are excluded, as they cannot be mapped to columns.
    """
    value = F.expr(value_sql("field"))
    records_df = read_records(spark, files, overlong_text=False)
    line_count = (F.regexp_count(value, F.lit("\n")) + 1).cast("bigint")
    return (
        with_fields(records_df.filter(F.col("record").contains('"')))
        .withColumn("field", _get_field(files, column))
        .filter(value.rlike('[,"\n]') & (count_missing_fields(files) >= 0))
        .select("file_id", value.alias(column), line_count.alias("line_count"))
    )


def _get_field(files: Sequence[CsvFile], column: str) -> Column:
    """Return a column's raw field, using its position in each file's header."""
    return dispatch_by_layout(
        files, lambda layout: F.expr(layout.field(column.lower()))
    )


def _count_per_file(
    spark: SparkSession, files: Sequence[CsvFile], **filters: Column
) -> DataFrame:
    counts = [F.count_if(condition).alias(name) for name, condition in filters.items()]
    counts_df = (
        read_records(spark, files, overlong_text=False).groupBy("file_id").agg(*counts)
    )
    file_ids_df = create_local_df(
        spark, [(file.file_id,) for file in files], "file_id bigint"
    )
    return file_ids_df.join(counts_df, "file_id", "left").fillna(0, list(filters))


def _text_array(values: Sequence[str]) -> Column:
    return F.expr(f"array({', '.join(map(quote_value, values))})")
