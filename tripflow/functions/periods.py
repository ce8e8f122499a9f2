"""Day, month and duration helpers for ``timestamp_ntz``, independent of the session time zone."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripflow.functions.names import as_column


def truncate_to_day(timestamp: Column | str) -> Column:
    """Return the date part of a ``timestamp_ntz``."""
    return as_column(timestamp).cast("date")


def truncate_to_month(timestamp: Column | str) -> Column:
    """Truncate a ``timestamp_ntz`` or date to the first day of its month."""
    return F.trunc(truncate_to_day(timestamp), "month")


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Return the wall-clock duration from ``start`` to ``end`` in fractional minutes."""
    return (as_column(end) - as_column(start)).cast("decimal(20, 6)").cast(
        "double"
    ) / 60


def parse_month_from_file_name(
    file_name: Column | str, feed: str, suffix: str
) -> Column:
    """Parse the month start date from a monthly file name; return null if it does not match."""
    pattern = rf"\A{re.escape(feed)}_tripdata_((?!0000)[0-9]{{4}}-[0-9]{{2}}){re.escape(suffix)}\z"
    return F.regexp_extract(file_name, pattern, 1).try_cast("date")
