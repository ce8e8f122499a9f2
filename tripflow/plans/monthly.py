"""Load monthly gzip CSV deliveries into monthly tables, as a scheduled run or a backfill.

Loads follow the write-audit-publish pattern. Each file is parsed once into a staging directory,
where its bad records are counted, and is published only if it is within the bad record limit.
A month is either fully replaced or left unchanged, so an interrupted load is safe to rerun.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tripflow.feeds import FeedMonth, months_between
from tripflow.plans.outcomes import LoadOutcome, LoadStatus, require_loaded
from tripflow.session import create_local_df
from tripflow.sources.csv_checks import MAX_BAD_RECORDS
from tripflow.sources.csv_conversion import convert_to_parquet
from tripflow.sources.csv_inference import InferenceResult, detect_layouts
from tripflow.sources.csv_records import (
    CsvFile,
    Layout,
    open_csv_files,
    skipping_unreadable,
)
from tripflow.sources.deliveries import (
    Delivery,
    get_latest_revisions,
    list_latest_deliveries,
)
from tripflow.storage import AnyPath, Location, staging_under
from tripflow.tables.lake import csv_lake_path, land_files
from tripflow.tables.monthly import MONTH_KEY, MONTH_SCHEMA, LoadedMonth, MonthlyTables

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadRules:
    """Load settings: the per-file bad record limit and whether types are inferred or declared."""

    max_bad_records: int = MAX_BAD_RECORDS
    detect_types: bool = False


DEFAULT_RULES = LoadRules()


def run_month(
    tables: MonthlyTables,
    inbox: AnyPath,
    lake: AnyPath,
    feed: str,
    logical_date: str | date,
    rules: LoadRules = DEFAULT_RULES,
) -> LoadOutcome:
    """Land and load the month of ``logical_date`` for a scheduled run.

    Raises ``IncompleteLoadError`` if the month could not be loaded.
    """
    outcomes = backfill(tables, inbox, lake, [feed], logical_date, logical_date, rules)
    require_loaded(outcomes)
    return outcomes[0]


def backfill(
    tables: MonthlyTables,
    inbox: AnyPath,
    lake: AnyPath,
    feeds: Iterable[str],
    first: str | date,
    last: str | date,
    rules: LoadRules = DEFAULT_RULES,
) -> list[LoadOutcome]:
    """Land and load the latest delivery for each feed and month from ``first`` to ``last``.

    Returns an outcome for every month in the range. A failed month does not block the others;
    pass the outcomes to ``require_loaded`` to fail the job if any month was not loaded.
    """
    months = months_between(feeds, first, last)
    landed = land_deliveries(
        tables.spark, list_latest_deliveries(tables.spark, inbox, months), lake
    )
    outcomes = {
        outcome.month: outcome for outcome in load_deliveries(tables, landed, rules)
    }
    return [
        outcomes.get(month) or _log_outcome(LoadOutcome(month, LoadStatus.MISSING))
        for month in months
    ]


def land_deliveries(
    spark: SparkSession, deliveries: Iterable[Delivery], lake: AnyPath
) -> list[Delivery]:
    """Copy each month's latest delivery to ``raw/{feed}/{year}/`` and return the landed copies."""
    by_lake_path = {
        csv_lake_path(delivery.month): delivery
        for delivery in get_latest_revisions(deliveries)
    }
    root = Location.of(spark, lake)
    land_files(
        spark,
        {path: delivery.location for path, delivery in by_lake_path.items()},
        root,
    )
    return [
        replace(delivery, location=root / path)
        for path, delivery in by_lake_path.items()
    ]


def load_deliveries(
    tables: MonthlyTables,
    deliveries: Sequence[Delivery],
    rules: LoadRules = DEFAULT_RULES,
) -> list[LoadOutcome]:
    """Overwrite each month with the valid records from its latest accepted revision.

    A file is refused if it exceeds the bad record limit. With type inference enabled, it is also
    refused if a column is mostly text but has a non-string type in most of the feed's other months.
    """
    files = list(_open_readable(tables.spark, deliveries))
    type_conflicts = set()
    if rules.detect_types:
        inferences = skipping_unreadable(partial(detect_layouts, tables.spark), files)
        files = [inference.file for inference in inferences]
        type_conflicts = _find_type_conflicts(
            tables, {deliveries[result.file.file_id]: result for result in inferences}
        )
    with staging_under(tables.root) as staging:
        converted = convert_to_parquet(tables.spark, files, staging.folder)
        staged = {deliveries[result.file.file_id]: result for result in converted}
        accepted = {
            d for d in staged if staged[d].bad_records <= rules.max_bad_records
        } - type_conflicts
        for delivery in get_latest_revisions(accepted):
            loaded_month = LoadedMonth(
                delivery.month, delivery.revision, staged[delivery].file.layout.schema
            )
            tables.publish(staging, staged[delivery].rows, loaded_month)

    def build_outcome(delivery: Delivery) -> LoadOutcome:
        if delivery not in staged:
            return LoadOutcome(delivery.month, LoadStatus.FAILED, delivery.revision)
        status = LoadStatus.LOADED if delivery in accepted else LoadStatus.REFUSED
        good_count = staged[delivery].good_records
        bad_count = staged[delivery].bad_records
        return LoadOutcome(
            delivery.month, status, delivery.revision, good_count + bad_count, bad_count
        )

    return [_log_outcome(build_outcome(delivery)) for delivery in deliveries]


def outcome_report(tables: MonthlyTables, outcomes: Sequence[LoadOutcome]) -> DataFrame:
    """Join each outcome's ``status`` and record counts with its month's current stored totals."""
    outcomes_df = create_local_df(
        tables.spark,
        [(*o.month, o.status.value, o.record_count, o.bad_records) for o in outcomes],
        f"{MONTH_SCHEMA}, status string, record_count bigint, bad_records bigint",
    )
    return outcomes_df.join(
        tables.totals(sorted({o.month for o in outcomes})), MONTH_KEY
    )


def _open_readable(
    spark: SparkSession, deliveries: Sequence[Delivery]
) -> Iterator[CsvFile]:
    """Yield the files that have a valid header. Each file id is an index into ``deliveries``."""
    paths = dict(enumerate(delivery.location for delivery in deliveries))
    for file in open_csv_files(
        spark, paths, partial(log.error, "Cannot open a delivery: %r")
    ):
        if reserved_columns := set(file.layout.columns).intersection(MONTH_KEY):
            log.error(
                "%s has columns that the warehouse adds: %s",
                file.location,
                reserved_columns,
            )
        else:
            yield file


def _find_type_conflicts(
    tables: MonthlyTables, inferences: Mapping[Delivery, InferenceResult]
) -> set[Delivery]:
    """Find deliveries with a mostly-text column that is non-string in most other months.

    Compares against both loaded and incoming months of the same feed.
    """
    layouts = {
        delivery.month: inferences[delivery].file.layout
        for delivery in sorted(inferences)
    }
    layouts |= {
        loaded.month: Layout.from_schema(loaded.schema) for loaded in tables.held()
    }

    def is_usually_non_string(column: str, current_month: FeedMonth) -> bool:
        types = [
            layout.types[layout.columns.index(column)]
            for month, layout in layouts.items()
            if month.feed == current_month.feed
            and month != current_month
            and column in layout.columns
        ]
        return 2 * types.count("string") < len(types)

    return {
        delivery
        for delivery, inference in inferences.items()
        if any(
            is_usually_non_string(column, delivery.month)
            for column in inference.mostly_text
        )
    }


def _log_outcome(outcome: LoadOutcome) -> LoadOutcome:
    log.log(
        logging.INFO if outcome.status == LoadStatus.LOADED else logging.WARNING,
        "%s",
        outcome,
    )
    return outcome
