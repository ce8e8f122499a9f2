"""Spark SQL quoting and escaping for identifiers and values supplied by files or callers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote_name(name: str) -> str:
    """Quote a column name with backticks so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def quote_value(value: object) -> str:
    """Format a value as an escaped SQL string literal, or NULL for None."""
    if value is None:
        return "NULL"
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def as_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column
