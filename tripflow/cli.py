"""Run tripflow jobs from the command line. An incomplete load exits with status 1."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from tripflow import commands
from tripflow.feeds import FEEDS
from tripflow.plans import ingest
from tripflow.plans.outcomes import IncompleteLoadError
from tripflow.session import build_session
from tripflow.sources.csv_checks import MAX_BAD_RECORDS
from tripflow.streaming.runner import MAX_BATCH_BYTES

log = logging.getLogger(__name__)

Command = Callable[[SparkSession, Namespace], None]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tripflow").setLevel(logging.INFO)
    try:
        options.command(spark or _create_session(options.spark_log_level), options)
    except IncompleteLoadError as error:
        log.error("Incomplete: %s", error)
        return 1
    return 0


def _create_session(log_level: str) -> SparkSession:
    # Parse "QuotedNames" as identifiers for compatibility with SQL written for PostgreSQL.
    settings = {"spark.sql.ansi.doubleQuotedIdentifiers": "true"}
    spark = build_session(settings=settings, persistent_catalog=True)
    spark.sparkContext.setLogLevel(log_level)
    return spark


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("tripflow", description=__doc__)
    parser.add_argument(
        "--spark-log-level", default="ERROR", help="for Spark's own messages"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Command, *option_sets: Callable[[ArgumentParser], None]
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for add_options in option_sets:
            add_options(subparser)

    add_command("ingest", commands.ingest_trips, _file, _add_trip_file_args)
    add_command("ingest-zones", commands.ingest_zones, _file, _add_zone_file_args)
    add_command(
        "answer",
        commands.answer,
        _add_feed_args,
        _add_table_args,
        _add_database_args,
        _add_question_args,
        _add_zone_lookup_args,
        _add_output_args,
    )
    add_command(
        "load",
        commands.load,
        _add_inbox_args,
        _add_month_range_args,
        _add_warehouse_args,
        _add_load_args,
    )
    add_command(
        "catch-up",
        commands.load_arrivals,
        _add_inbox_args,
        _add_warehouse_args,
        _add_load_args,
        _add_stream_args,
    )
    add_command(
        "verify",
        commands.verify,
        _add_inbox_args,
        _add_month_range_args,
        _add_warehouse_args,
        _add_output_args,
    )
    add_command(
        "drift",
        commands.drift,
        _add_inbox_args,
        _add_month_range_args,
        _add_output_args,
    )
    add_command(
        "quarantine",
        commands.quarantine,
        _add_inbox_args,
        _add_month_range_args,
        _add_quarantine_args,
    )
    add_command(
        "replay",
        commands.replay,
        _add_warehouse_args,
        _add_quarantine_args,
        _add_repair_args,
    )
    add_command(
        "land",
        commands.land,
        _add_parquet_args,
        _add_lake_args,
        _add_landing_args,
        _add_output_args,
    )
    add_command(
        "build", commands.build, _add_parquet_args, _add_lake_args, _add_dataset_args
    )
    add_command(
        "check", commands.check, _add_parquet_args, _add_check_args, _add_output_args
    )
    add_command("merge", commands.merge, _add_parquet_args, _add_table_args)
    add_command(
        "follow",
        commands.follow,
        _add_parquet_args,
        _add_follow_args,
        _add_stream_args,
        _add_zone_lookup_args,
    )
    add_command("recluster", commands.recluster, _add_feed_args, _add_table_args)
    add_command("gzip-size", commands.gzip_size, _add_path_args, _add_output_args)
    add_command("sql", commands.sql, _add_statement_args, _add_output_args)
    return parser


def _add_feed_args(options: ArgumentParser) -> None:
    options.add_argument("feed", choices=FEEDS)


def _add_table_args(options: ArgumentParser) -> None:
    options.add_argument("table")


def _file(options: ArgumentParser) -> None:
    options.add_argument("source", help="a file, or a folder of parts")
    _add_database_args(options)


def _add_database_args(options: ArgumentParser) -> None:
    options.add_argument(
        "--database",
        action="store_true",
        help="use the database named by PGHOST, PGPORT, PGDATABASE, PGUSER and PGPASSWORD",
    )


def _add_trip_file_args(options: ArgumentParser) -> None:
    _add_table_args(options)
    options.add_argument(
        "--time-format",
        action="append",
        default=[],
        help="a pattern to accept besides ISO 8601",
    )


def _add_zone_file_args(options: ArgumentParser) -> None:
    options.add_argument("table", nargs="?", default=ingest.ZONE_TABLE)


def _add_question_args(options: ArgumentParser) -> None:
    options.add_argument("--revenue-day", required=True, type=date.fromisoformat)
    options.add_argument(
        "--tip-zone", required=True, help="the pickup zone whose tips to compare"
    )


def _add_zone_lookup_args(options: ArgumentParser) -> None:
    options.add_argument("--zone-table", default=ingest.ZONE_TABLE)
    options.add_argument(
        "--zone-column", help="the name column, if not zone_name or Zone"
    )


def _add_inbox_args(options: ArgumentParser) -> None:
    options.add_argument("first", help="the first month, as YYYY-MM or a date in it")
    options.add_argument("--inbox", required=True, help="where deliveries arrive")


def _add_warehouse_args(options: ArgumentParser) -> None:
    options.add_argument(
        "--warehouse", required=True, help="where the monthly tables are"
    )


def _add_quarantine_args(options: ArgumentParser) -> None:
    options.add_argument(
        "--table", required=True, help="the catalog table for the bad records"
    )


def _add_month_range_args(options: ArgumentParser) -> None:
    options.add_argument("last", nargs="?", help="the last month; by default the first")
    options.add_argument(
        "--feed", action="append", choices=FEEDS, help="by default all feeds"
    )


def _add_load_args(options: ArgumentParser) -> None:
    _add_lake_args(options)
    options.add_argument(
        "--dataset", help="also name the loaded months in this catalog dataset"
    )
    options.add_argument(
        "--max-bad-records", type=int, default=MAX_BAD_RECORDS, help="per file"
    )
    options.add_argument(
        "--detect-types", action="store_true", help="take types from the values"
    )


def _add_stream_args(options: ArgumentParser) -> None:
    options.add_argument(
        "--checkpoint", required=True, help="where progress is kept between runs"
    )


def _add_parquet_args(options: ArgumentParser) -> None:
    _add_feed_args(options)
    options.add_argument(
        "--source", required=True, help="the folder with the feed's Parquet files"
    )


def _add_lake_args(options: ArgumentParser) -> None:
    options.add_argument("--lake", required=True, help="where delivered files are kept")


def _add_dataset_args(options: ArgumentParser) -> None:
    options.add_argument("dataset", help="the catalog namespace for the tables")


def _add_check_args(options: ArgumentParser) -> None:
    options.add_argument("check", choices=commands.CHECKS)


def _add_follow_args(options: ArgumentParser) -> None:
    options.add_argument("keep", choices=("trips", "daily-counts", "daily-revenue"))
    _add_table_args(options)
    options.add_argument("--max-batch-bytes", type=int, default=MAX_BATCH_BYTES)


def _add_landing_args(options: ArgumentParser) -> None:
    options.add_argument("year", type=int)
    options.add_argument(
        "months", type=int, nargs="+", help="month numbers, such as 1 2 3"
    )


def _add_repair_args(options: ArgumentParser) -> None:
    columns = "repair_id, feed, period, revision, record_text and repaired_text"
    options.add_argument("repairs", help=f"a Parquet file or folder with {columns}")


def _add_path_args(options: ArgumentParser) -> None:
    options.add_argument("paths", nargs="+")


def _add_statement_args(options: ArgumentParser) -> None:
    options.add_argument("statement")


def _add_output_args(options: ArgumentParser) -> None:
    options.add_argument(
        "--output", help="write the result as Parquet into this new folder"
    )
