"""Discovery of monthly gzip CSV files in the inbox (landing directory).

A file at the inbox root is revision 1 of its month. Later revisions use the same file name under
``revision_2``, ``revision_3`` and so on. Other names, such as partial ``.tmp`` files, are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import SparkSession

from tripflow.feeds import FeedMonth
from tripflow.storage import AnyPath, Location

FIRST_REVISION = 1
# Matches the start of an inbox-relative path. Capture groups: revision, file name.
INBOX_ENTRY_PATTERN = r"\A(?:revision_(-?[0-9]+)/)?([^/]*)"


@dataclass(frozen=True, order=True)
class Delivery:
    """One revision of a month: a gzip CSV file, or a directory of them with the same header."""

    month: FeedMonth
    revision: int
    location: Location = field(compare=False)


def inbox_path(file_name: str, revision: int = FIRST_REVISION) -> str:
    """Return the inbox-relative path for a file revision."""
    return (
        file_name if revision == FIRST_REVISION else f"revision_{revision}/{file_name}"
    )


def parse_delivery_path(inbox: Location, relative_path: str) -> Delivery | None:
    """Return the delivery that an inbox path belongs to, or None if there is no match."""
    path_match = re.match(INBOX_ENTRY_PATTERN, relative_path)
    revision, file_name = path_match.groups()
    month = FeedMonth.from_file_name(file_name)
    return month and Delivery(
        month, int(revision or FIRST_REVISION), inbox / path_match[0]
    )


def list_deliveries(spark: SparkSession, inbox: AnyPath) -> list[Delivery]:
    """List all deliveries in the inbox, sorted by feed month and revision."""
    inbox_dir = Location.of(spark, inbox)
    if not inbox_dir.exists():
        raise FileNotFoundError(f"The inbox {inbox_dir} does not exist")
    entries = chain(inbox_dir.glob("*"), inbox_dir.glob("revision_*/*"))
    paths = (entry.uri.removeprefix(f"{inbox_dir}/") for entry in entries)
    return sorted({parse_delivery_path(inbox_dir, path) for path in paths} - {None})


def get_latest_revisions(deliveries: Iterable[Delivery]) -> list[Delivery]:
    """Return the highest revision of each month, in sorted order."""
    return list({delivery.month: delivery for delivery in sorted(deliveries)}.values())


def list_latest_deliveries(
    spark: SparkSession, inbox: AnyPath, months: Iterable[FeedMonth] | None = None
) -> list[Delivery]:
    """List the highest revision of each month in the inbox, optionally filtered to ``months``."""
    deliveries = get_latest_revisions(list_deliveries(spark, inbox))
    requested = None if months is None else set(months)
    return [
        delivery
        for delivery in deliveries
        if requested is None or delivery.month in requested
    ]
