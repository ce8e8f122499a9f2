"""Align and union DataFrames with different schemas."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType

from tripflow.feeds import Feed, declared_type
from tripflow.functions.names import quote_name


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping all columns and any duplicate rows.

    Matching is case-insensitive, and missing columns are filled with nulls. Numeric types are
    widened. Columns with any other type conflict are cast to string to avoid data loss.
    """
    types_by_column: dict[str, set[DataType]] = defaultdict(set)
    for df in dfs:
        for field in df.schema:
            types_by_column[field.name.lower()].add(field.dataType)
    conflicting_columns = {
        name
        for name, dtypes in types_by_column.items()
        if len(dtypes) > 1
        and not all(isinstance(dtype, NumericType) for dtype in dtypes)
    }
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        (
            (_cast_to_string(df, conflicting_columns) for df in dfs)
            if conflicting_columns
            else dfs
        ),
    )


def select_or_null(trips: DataFrame, *columns: str) -> DataFrame:
    """Select the given columns, filling missing ones with nulls of their declared type."""
    existing_columns = {name.lower() for name in trips.columns}

    def build_select_expr(name: str) -> str:
        column = quote_name(name)
        null_expr = f"CAST(NULL AS {declared_type(name)})"
        return (
            f"{column if name.lower() in existing_columns else null_expr} AS {column}"
        )

    return trips.selectExpr(*map(build_select_expr, columns))


def with_common_names(trips: DataFrame, feed: Feed) -> DataFrame:
    """Standardize the feed's timestamp column names and add a ``feed`` column."""
    renames = {
        feed.pickup_time: "pickup_datetime",
        feed.dropoff_time: "dropoff_datetime",
    }
    return trips.withColumnsRenamed(renames).withColumn("feed", F.lit(feed.name))


def _cast_to_string(df: DataFrame, lowercase_names: set[str]) -> DataFrame:
    columns = [name for name in df.columns if name.lower() in lowercase_names]
    return df.withColumns(
        {name: F.col(quote_name(name)).cast("string") for name in columns}
    )
