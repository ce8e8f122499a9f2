"""Column expressions shared across operators."""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def nest_row(docs: DataFrame, **derived: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions with operator columns."""
    derived_cols = [column.alias(name) for name, column in derived.items()]
    return docs.select(F.struct("*").alias("row"), *derived_cols)


def unnest_row(df: DataFrame, **results: Column) -> DataFrame:
    """Flatten the ``row`` struct and add ``results``, replacing columns with the same name."""
    names = df.schema["row"].dataType.names
    result_cols = {name: column.alias(name) for name, column in results.items()}
    row_cols = [
        result_cols.pop(name.lower(), F.col("row")[name].alias(name)) for name in names
    ]
    return df.select(*row_cols, *result_cols.values())


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def document_key() -> Column:
    """Build a join key that works even when ``doc_id`` is null or shared by different texts."""
    return F.struct(
        F.col("doc_id").alias("doc_id"), F.xxhash64("text").alias("text_hash")
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if it is used inside a lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute an array's inclusive prefix scan in log2(n) passes, doubling the offset each pass."""

    def scan_step(acc: Column, level: Column) -> Column:
        offset = F.pow(2, level).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(i >= offset, combine(acc[i - offset], x)).otherwise(x),
        )

    def scan(array: Column) -> Column:
        last_level = F.log2(F.greatest(F.size(array), F.lit(1))).cast("int")
        return F.aggregate(F.sequence(F.lit(0), last_level), array, scan_step)

    return let(values, scan)
