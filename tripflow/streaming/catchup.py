"""Load the monthly CSV files that have arrived since the last run."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.feeds import to_period
from tripflow.plans.monthly import (
    DEFAULT_RULES,
    LoadRules,
    land_deliveries,
    load_deliveries,
)
from tripflow.plans.outcomes import LoadOutcome, require_readable
from tripflow.sources.deliveries import (
    INBOX_ENTRY_PATTERN,
    Delivery,
    parse_delivery_path,
)
from tripflow.storage import AnyPath, Location
from tripflow.streaming.runner import NEW_FILE_OPTIONS, run_available_now
from tripflow.tables.monthly import MonthlyTables

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def catch_up(
    tables: MonthlyTables,
    inbox: AnyPath,
    checkpoint: AnyPath,
    first_month: str | date,
    lake: AnyPath | None = None,
    rules: LoadRules = DEFAULT_RULES,
) -> list[LoadOutcome]:
    """Load all new deliveries from ``first_month`` onward, then stop and return their outcomes.

    A delivery is loaded only if its revision is higher than the month's current one, so neither a
    late older revision nor a replayed batch overwrites newer data. Rejected files are not retried.
    An unreadable file raises ``IncompleteLoadError`` after the others are loaded, and is retried
    on the next run. If ``lake`` is given, successfully loaded revisions are also landed there.

    Deliveries must appear in the inbox atomically, for example through a rename.
    """
    spark = tables.spark
    first_period = to_period(first_month)
    inbox_dir = Location.of(spark, inbox)
    outcomes: list[LoadOutcome] = []

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        deliveries = [
            d
            for d in _get_deliveries_for_files(batch_df, inbox_dir)
            if d.month.period >= first_period
        ]
        months = {delivery.month for delivery in deliveries}
        loaded_revisions = tables.revisions(months)
        if to_load := [
            d
            for d in deliveries
            if d.month not in loaded_revisions or d.revision > loaded_revisions[d.month]
        ]:
            outcomes.extend(load_deliveries(tables, to_load, rules))
        if lake is not None:
            loaded_revisions = tables.revisions(months)
            land_deliveries(
                spark,
                [d for d in deliveries if d.revision == loaded_revisions.get(d.month)],
                lake,
            )
        require_readable(outcomes)

    files_df = spark.readStream.load(
        inbox_dir.pattern, "binaryFile", _FILE_SCHEMA, **NEW_FILE_OPTIONS
    )
    run_available_now(files_df.select("path"), checkpoint, load_batch)
    return outcomes


def _get_deliveries_for_files(files_df: DataFrame, inbox: Location) -> list[Delivery]:
    """Map file paths to deliveries, deduplicating multi-part deliveries before collecting."""
    relative_path = F.substring("path", len(inbox.uri) + 2, F.length("path"))
    entries = (
        files_df.select(F.regexp_extract(relative_path, INBOX_ENTRY_PATTERN, 0))
        .distinct()
        .collect()
    )
    return sorted({parse_delivery_path(inbox, entry) for (entry,) in entries} - {None})
