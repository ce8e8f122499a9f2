"""CLI command handlers. Each handler's docstring is used as its help text."""

from __future__ import annotations

import logging
from argparse import Namespace
from collections.abc import Iterable, Sequence
from itertools import chain, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.feeds import FEEDS, months_between
from tripflow.operators import billing, quality
from tripflow.operators.questions import MonthQuestions
from tripflow.operators.zones import ZoneLookup
from tripflow.plans import audits, ingest, monthly, statements, warehouse
from tripflow.plans.outcomes import LoadOutcome, LoadStatus, require_loaded
from tripflow.plans.repairs import replay_repairs
from tripflow.session import persisted, create_local_df
from tripflow.sources.deliveries import Delivery, list_latest_deliveries
from tripflow.sources.listing import uncompressed_sizes
from tripflow.sources.parquet_files import read_feed_files
from tripflow.streaming import daily
from tripflow.streaming.append import append_stream
from tripflow.streaming.catchup import catch_up
from tripflow.streaming.runner import read_parquet_stream
from tripflow.tables.database import Database
from tripflow.tables.day_table import DayTable
from tripflow.tables.inspection import find_unclustered_days
from tripflow.tables.monthly import MonthlyTables

log = logging.getLogger(__name__)

PAGE_ROWS = 1000
CHECKS = {
    "values": quality.quality_report,
    "dates": quality.stray_dated_rows,
    "gaps": quality.vendor_gaps,
    "repeats": lambda trips, feed: quality.find_duplicate_trips(trips),
    "reversals": billing.match_reversals,
    "totals": lambda trips, feed: billing.find_unbalanced_totals(
        trips, "source_file", "vendorid"
    ),
}


def ingest_trips(spark: SparkSession, options: Namespace) -> None:
    """Overwrite a table with the contents of a .parquet or .csv.gz trip file."""
    database = _get_database(options)
    ingest.ingest_trips(
        spark, options.source, options.table, database, options.time_format
    )


def ingest_zones(spark: SparkSession, options: Namespace) -> None:
    """Overwrite a table with the contents of the zone lookup CSV."""
    ingest.ingest_zones(spark, options.source, options.table, _get_database(options))


def answer(spark: SparkSession, options: Namespace) -> None:
    """Answer the four standard questions about a month of trips."""
    questions = MonthQuestions(
        FEEDS[options.feed], options.revenue_day, options.tip_zone
    )
    if database := _get_database(options):
        table_args = (options.table, options.zone_table, options.zone_column)
        _output_result(
            ingest.answer_from_database(spark, database, questions, *table_args),
            options,
        )
    else:
        _output_result(
            questions.answer_all(
                spark.table(options.table), _load_zones(spark, options)
            ),
            options,
        )


def load(spark: SparkSession, options: Namespace) -> None:
    """Land and load one month of gzip CSV deliveries, or backfill a range of months."""
    tables = MonthlyTables(spark, options.warehouse)
    paths = (options.inbox, options.lake)
    outcomes = monthly.backfill(
        tables, *paths, *_get_month_range(options), _build_load_rules(options)
    )
    _finish_load(tables, outcomes, options.dataset)


def load_arrivals(spark: SparkSession, options: Namespace) -> None:
    """Incrementally land and load the files delivered since the last run."""
    tables = MonthlyTables(spark, options.warehouse)
    outcomes = catch_up(
        tables,
        options.inbox,
        options.checkpoint,
        options.first,
        options.lake,
        _build_load_rules(options),
    )
    _finish_load(tables, outcomes, options.dataset)


def verify(spark: SparkSession, options: Namespace) -> None:
    """Reconcile the loaded months against the expected month range and source deliveries."""
    tables = MonthlyTables(spark, options.warehouse)
    with persisted(
        audits.verify_loads(tables, options.inbox, *_get_month_range(options))
    ) as report_df:
        _output_result(report_df.orderBy("feed", "period"), options)
        audits.require_verified(report_df)


def drift(spark: SparkSession, options: Namespace) -> None:
    """Report month-to-month schema drift: added columns, removed columns and type changes."""
    drift_df = audits.detect_schema_drift(spark, _find_deliveries(spark, options))
    _output_result(drift_df.orderBy("feed", "period", "column_name"), options)


def quarantine(spark: SparkSession, options: Namespace) -> None:
    """Quarantine the selected months' bad records with their rejection reasons and raw text."""
    audits.quarantine_months(spark, _find_deliveries(spark, options), options.table)


def replay(spark: SparkSession, options: Namespace) -> None:
    """Move quarantined records that have a valid repair into their monthly tables."""
    repairs_df = spark.read.parquet(options.repairs)
    replay_repairs(MonthlyTables(spark, options.warehouse), options.table, repairs_df)


def land(spark: SparkSession, options: Namespace) -> None:
    """Land monthly Parquet files in the lake and verify them."""
    month_args = (options.feed, options.year, options.months)
    _output_result(
        warehouse.land_parquet_months(spark, options.source, options.lake, *month_args),
        options,
    )


def build(spark: SparkSession, options: Namespace) -> None:
    """Land a feed's Parquet files and build its external, managed and partitioned tables."""
    feed = FEEDS[options.feed]
    warehouse.build_warehouse(
        spark, options.source, options.lake, options.dataset, feed
    )


def check(spark: SparkSession, options: Namespace) -> None:
    """Run one data quality check on a feed's Parquet files."""
    feed = FEEDS[options.feed]
    _output_result(
        CHECKS[options.check](read_feed_files(spark, options.source, feed), feed),
        options,
    )


def merge(spark: SparkSession, options: Namespace) -> None:
    """Merge new and reissued Parquet files into a table, rewriting only affected day partitions."""
    days = warehouse.merge_files(
        _get_day_table(spark, options), options.source, FEEDS[options.feed]
    )
    log.info("Rewrote %d days of %s", len(days), options.table)


def follow(spark: SparkSession, options: Namespace) -> None:
    """Incrementally update a table from the Parquet files that have arrived since the last run."""
    feed = FEEDS[options.feed]
    table = options.table
    checkpoint = options.checkpoint
    trip_stream = read_parquet_stream(
        spark, options.source, feed.schema, options.max_batch_bytes
    )
    match options.keep:
        case "trips":
            append_stream(trip_stream, _get_day_table(spark, options), checkpoint)
        case "daily-counts":
            daily.update_daily_trip_stats(trip_stream, feed, table, checkpoint)
        case "daily-revenue":
            daily.update_daily_zone_revenue(
                trip_stream, _load_zones(spark, options), feed, table, checkpoint
            )


def recluster(spark: SparkSession, options: Namespace) -> None:
    """Sort and compact a table's day partitions that are no longer clustered."""
    table = _get_day_table(spark, options)
    days = find_unclustered_days(table)
    table.recluster(days)
    log.info("Rewrote %d days of %s", len(days), options.table)


def gzip_size(spark: SparkSession, options: Namespace) -> None:
    """Measure the uncompressed size of gzip files."""
    paths_by_id = dict(enumerate(dict.fromkeys(options.paths)))
    paths_df = create_local_df(
        spark, paths_by_id.items(), "file_id bigint, path string"
    )
    sizes_df = paths_df.join(uncompressed_sizes(spark, paths_by_id), "file_id")
    _output_result(sizes_df.orderBy("file_id").drop("file_id"), options)


def sql(spark: SparkSession, options: Namespace) -> None:
    """Run a SQL statement on catalog tables, pruning unneeded day partitions."""
    if options.output:
        partitions_read = statements.write_result(
            spark, options.statement, options.output
        )
        log.info("Wrote %s from %d partitions", options.output, partitions_read)
    else:
        _output_result(statements.run_statement(spark, options.statement), options)


def _get_database(options: Namespace) -> Database | None:
    return Database.from_environment() if options.database else None


def _load_zones(spark: SparkSession, options: Namespace) -> ZoneLookup:
    return ZoneLookup(spark.table(options.zone_table), name_column=options.zone_column)


def _get_day_table(spark: SparkSession, options: Namespace) -> DayTable:
    return DayTable(spark, options.table, FEEDS[options.feed].dropoff_time, "vendorid")


def _get_month_range(options: Namespace) -> tuple[Iterable[str], str, str]:
    return options.feed or FEEDS, options.first, options.last or options.first


def _find_deliveries(spark: SparkSession, options: Namespace) -> list[Delivery]:
    return list_latest_deliveries(
        spark, options.inbox, months_between(*_get_month_range(options))
    )


def _build_load_rules(options: Namespace) -> monthly.LoadRules:
    return monthly.LoadRules(options.max_bad_records, options.detect_types)


def _finish_load(
    tables: MonthlyTables, outcomes: Sequence[LoadOutcome], dataset: str | None
) -> None:
    if dataset:
        tables.register(
            dataset, {o.month for o in outcomes if o.status == LoadStatus.LOADED}
        )
    require_loaded(outcomes)


def _output_result(df: DataFrame, options: Namespace) -> None:
    """Write the result to ``--output`` as Parquet, or print all rows one page at a time."""
    if options.output:
        df.write.parquet(options.output)
        return
    positional_df = df.toDF(*map(str, range(len(df.columns))))
    string_df = positional_df.select(
        *(F.col(name).cast("string") for name in positional_df.columns)
    )
    rows = chain([df.columns], string_df.fillna("NULL").toLocalIterator())
    while df.columns and (page := list(islice(rows, PAGE_ROWS))):
        widths = [max(map(len, column)) for column in zip(*page, strict=True)]
        for row in page:
            print("", *map(str.ljust, row, widths), "", sep="|")
