"""Logical sizes: the bytes a columnar store bills for, regardless of format and compression."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from tripflow.functions.names import quote_name, quote_value
from tripflow.functions.periods import truncate_to_day
from tripflow.functions.predicates import TimestampLike, timestamp_ntz_literal
from tripflow.functions.units import mebibytes

FIXED_VALUE_BYTES = 8


@dataclass(frozen=True)
class ScanSpec:
    """The columns a query scans, optionally limited to an inclusive range of whole days."""

    name: str
    columns: Sequence[str] = ()
    days: tuple[TimestampLike, TimestampLike] | None = None


def profile_column_sizes(
    df: DataFrame, time_column: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Compute ``filled_values`` and ``logical_bytes`` per ``day`` and ``column_name``.

    ``day`` is derived from ``time_column``. Numbers and timestamps count as 8 bytes, strings as
    their UTF-8 length, nested values as their JSON length, and nulls as zero. Columns are
    unpivoted only after the daily aggregation.
    """
    schema = (df if columns is None else df.select(*map(quote_name, columns))).schema
    size_sql = ", ".join(
        f"struct({quote_value(field.name)} AS column_name,"
        f" count({quote_name(field.name)}) AS filled_values, {_bytes_sql(field)} AS logical_bytes)"
        for field in schema
    )
    per_day = df.groupBy(truncate_to_day(time_column).alias("day"))
    return per_day.agg(F.expr(f"array({size_sql})").alias("sizes")).select(
        "day", F.inline("sizes")
    )


def compare_scans(
    df: DataFrame, time_column: str, scans: Sequence[ScanSpec]
) -> DataFrame:
    """Compute ``logical_bytes`` and ``mib`` per ``scan_name`` in a single pass over ``df``."""
    columns = sorted(
        {time_column, *(column for scan in scans for column in scan.columns)}
    )
    costs = [
        F.struct(
            F.lit(scan.name).alias("scan_name"),
            _scan_bytes(scan).alias("logical_bytes"),
        )
        for scan in scans
    ]
    totals = profile_column_sizes(df, time_column, columns).agg(
        F.array(*costs).alias("costs")
    )
    return totals.select(F.inline("costs")).withColumn(
        "mib", mebibytes("logical_bytes")
    )


def _bytes_sql(field: StructField) -> str:
    name = quote_name(field.name)
    if isinstance(field.dataType, StringType | BinaryType):
        return f"coalesce(sum(octet_length({name})), 0)"
    if isinstance(field.dataType, ArrayType | MapType | StructType):
        return f"coalesce(sum(octet_length(to_json({name}))), 0)"
    return f"count({name}) * {FIXED_VALUE_BYTES}"


def _scan_bytes(scan: ScanSpec) -> Column:
    is_scanned = F.col("column_name").isin(list(scan.columns))
    if scan.days:
        is_scanned &= F.col("day").between(
            *(truncate_to_day(timestamp_ntz_literal(bound)) for bound in scan.days)
        )
    return F.coalesce(F.sum(F.when(is_scanned, F.col("logical_bytes"))), F.lit(0))
