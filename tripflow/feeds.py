"""Trip feed definitions: schemas and naming conventions for monthly files and tables."""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

CSV_SUFFIX = ".csv.gz"
PARQUET_SUFFIX = ".parquet"

# Lowercase names of the numeric trip columns.
INTEGER_COLUMNS = (
    "vendorid",
    "passenger_count",
    "ratecodeid",
    "pulocationid",
    "dolocationid",
    "payment_type",
    "trip_type",
)
CHARGE_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "ehail_fee",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
)
DECIMAL_COLUMNS = ("trip_distance", *CHARGE_COLUMNS, "total_amount")


@dataclass(frozen=True)
class Feed:
    """A fleet's trip feed: its file columns and its pickup and dropoff timestamp column names."""

    name: str
    pickup_time: str
    dropoff_time: str
    columns: str

    @property
    def schema(self) -> str:
        """The feed's declared schema as a DDL string."""
        return ", ".join(
            f"{name} {declared_type(name)}" for name in self.columns.split()
        )


_GREEN_COLUMNS = """
    vendorid lpep_pickup_datetime lpep_dropoff_datetime store_and_fwd_flag ratecodeid pulocationid
    dolocationid passenger_count trip_distance fare_amount extra mta_tax tip_amount tolls_amount
    ehail_fee improvement_surcharge total_amount payment_type trip_type congestion_surcharge
"""
_YELLOW_COLUMNS = """
    vendorid tpep_pickup_datetime tpep_dropoff_datetime passenger_count trip_distance ratecodeid
    store_and_fwd_flag pulocationid dolocationid payment_type fare_amount extra mta_tax tip_amount
    tolls_amount improvement_surcharge total_amount congestion_surcharge airport_fee
"""
GREEN = Feed("green", "lpep_pickup_datetime", "lpep_dropoff_datetime", _GREEN_COLUMNS)
YELLOW = Feed(
    "yellow", "tpep_pickup_datetime", "tpep_dropoff_datetime", _YELLOW_COLUMNS
)
FEEDS = {feed.name: feed for feed in (GREEN, YELLOW)}


def declared_type(column: str) -> str:
    """Return the SQL type of a trip column, defaulting to string for unknown columns."""
    name = column.lower()
    if name.endswith("_datetime"):
        return "timestamp_ntz"
    if name in INTEGER_COLUMNS:
        return "bigint"
    return "double" if name in DECIMAL_COLUMNS else "string"


def to_period(month: str | date) -> str:
    """Convert a date, or a ``YYYYMM``, ``YYYY-MM`` or ``YYYY-MM-DD`` string, to ``YYYYMM``."""
    if isinstance(month, date):
        return f"{month.year:04d}{month.month:02d}"
    match = re.fullmatch(r"([0-9]{4})-?(0[1-9]|1[0-2])(?:-[0-9]{2})?", month)
    if not match:
        raise ValueError(f"Not a month: {month!r}")
    return match[1] + match[2]


class FeedMonth(NamedTuple):
    """One month of one feed: the granularity at which trips are ingested and overwritten."""

    feed: str
    period: str

    @classmethod
    def from_file_name(
        cls, file_name: str, suffix: str = CSV_SUFFIX
    ) -> FeedMonth | None:
        """Parse the feed and month from a file name; return None if it is not a monthly file."""
        match = re.fullmatch(
            rf"({'|'.join(FEEDS)})_tripdata_([0-9]{{4}})-(0[1-9]|1[0-2]){re.escape(suffix)}",
            file_name,
        )
        return cls(match[1], match[2] + match[3]) if match else None

    @property
    def year(self) -> str:
        return self.period[:4]

    @property
    def table_name(self) -> str:
        return f"{self.feed}_tripdata_{self.period}"

    def file_name(self, suffix: str = CSV_SUFFIX) -> str:
        return f"{self.feed}_tripdata_{self.year}-{self.period[4:]}{suffix}"


def months_between(
    feeds: Iterable[str], first: str | date, last: str | date
) -> list[FeedMonth]:
    """Return a ``FeedMonth`` for each feed and month from ``first`` to ``last``, inclusive."""
    bounds = (to_period(first), to_period(last))
    start, end = (int(period[:4]) * 12 + int(period[4:]) for period in bounds)
    if start > end:
        raise ValueError(f"The first month, {first}, lies after the last, {last}")
    feed_names = list(dict.fromkeys(feeds))
    if unknown_feeds := set(feed_names) - set(FEEDS):
        raise ValueError(f"Unknown feeds: {sorted(unknown_feeds)}")
    periods = [
        f"{index // 12:04d}{index % 12 + 1:02d}" for index in range(start - 1, end)
    ]
    return [FeedMonth(feed, period) for feed in feed_names for period in periods]
