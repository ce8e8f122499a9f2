"""Filter predicates. Range checks compare the raw column with literals for predicate pushdown."""

from __future__ import annotations

import math
from collections.abc import Collection
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripflow.functions.names import as_column

TimestampLike = str | date


def timestamp_ntz_literal(timestamp: TimestampLike) -> Column:
    """Build a ``timestamp_ntz`` literal; a date without a time is interpreted as midnight."""
    return F.lit(str(timestamp)).cast("timestamp_ntz")


def in_half_open_range(
    column: Column | str, start: TimestampLike, end: TimestampLike
) -> Column:
    """Check that ``start <= column < end``."""
    timestamp = as_column(column)
    return (timestamp >= timestamp_ntz_literal(start)) & (
        timestamp < timestamp_ntz_literal(end)
    )


def in_closed_range(
    column: Column | str, start: TimestampLike, end: TimestampLike
) -> Column:
    """Check that ``start <= column <= end``; a date-only ``end`` means 00:00:00 on that day."""
    return as_column(column).between(
        timestamp_ntz_literal(start), timestamp_ntz_literal(end)
    )


def isin_null_safe(column: Column | str, values: Collection) -> Column:
    """Like ``isin``, but a None among ``values`` matches null."""
    value = as_column(column)
    in_values = value.isin([_literal(item) for item in values if item is not None])
    return in_values | value.isNull() if None in values else in_values


def is_finite(column: Column | str) -> Column:
    """Check that a value is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(column) < math.inf


def is_zero(column: Column | str) -> Column:
    """Check whether a double is 0.0 or -0.0.

    Parquet row group pruning distinguishes -0.0 from 0.0, so ``= 0`` can miss negative zero.
    """
    return as_column(column).between(-0.0, 0.0)


def _literal(value: object) -> Column:
    # F.lit converts dates through Java's legacy hybrid calendar, which lacks some days before 1583.
    return F.expr(f"DATE '{value}'") if type(value) is date else F.lit(value)
