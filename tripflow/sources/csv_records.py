"""Read CSV files into DataFrames of raw records, parsing each file with its own header.

Spark's CSV reader detects record boundaries, but by default it applies one header to all files
and treats short records as corrupt. It is therefore used only to extract each record's raw text,
and each file's ``Layout`` maps the fields in that text to typed columns.
"""

from __future__ import annotations

import csv
import logging
import math
import re
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from urllib.parse import urlsplit

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripflow.feeds import declared_type
from tripflow.functions.csv_fields import (
    matches_schema,
    has_valid_quoting,
    split_fields,
    value_sql,
)
from tripflow.functions.names import quote_name
from tripflow.operators.joins import join_lookup
from tripflow.session import create_local_df
from tripflow.sources import tasks
from tripflow.sources.listing import list_files
from tripflow.storage import AnyPath, Location

log = logging.getLogger(__name__)

# Part files up to this size are not worth a shuffle, even on an idle cluster.
SMALL_PART_BYTES = 1024 * 1024
_BYTES_PER_TASK = 32 * 1024 * 1024
_RECORDS_PER_BLOCK = 4096

# Spark exposes raw text only for corrupt records. A schema with a single date column in this
# format marks every record as corrupt.
_UNMATCHABLE_DATE_OPTIONS = {
    "dateFormat": "'no record consists of just this text'",
    "enableDateTimeParsingFallback": False,
    "emptyValue": "empty",
}
_READER_OPTIONS = {
    "columnNameOfCorruptRecord": "original",
    "header": True,
    "multiLine": True,
    "lineSep": "\n",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "recursiveFileLookup": True,
    # The parser requires an upper bound and preallocates a slot for each field.
    "maxColumns": 2**18,
}
_FAILED_READ_PATTERN = re.compile(
    r"\[FAILED_READ_FILE\S* Encountered error while reading file (\S+)\.\s"
)
_FILE_ERROR_TEMPLATE = "CSV file %d is unreadable:"


class UnreadableFileError(ValueError):
    """Raised when a file cannot be decoded or lacks a header with unique column names."""


@dataclass(frozen=True)
class Layout:
    """A file's column names and SQL types, in field order."""

    columns: tuple[str, ...]
    types: tuple[str, ...]

    @classmethod
    def from_schema(cls, schema: str) -> Layout:
        fields = StructType.fromDDL(schema)
        return cls(
            tuple(fields.names),
            tuple(field.dataType.simpleString() for field in fields),
        )

    @property
    def schema(self) -> str:
        pairs = zip(self.columns, self.types, strict=True)
        return ", ".join(f"{quote_name(name)} {sql_type}" for name, sql_type in pairs)

    def is_good(self) -> Column:
        """Check whether ``record`` matches this layout, allowing missing trailing fields."""
        return F.col("record").isNotNull() & matches_schema("record", self.types)

    def field(self, column: str) -> str:
        """Return SQL to get a column from ``fields``; null if the record or layout lacks it."""
        position = self.columns.index(column) if column in self.columns else -1
        return f"get(fields, {position})"

    def values(self) -> list[str]:
        """Return SQL expressions that parse a valid record's ``fields`` into typed columns."""
        return [
            f"{value_sql(self.field(name), sql_type)} AS {quote_name(name)}"
            for name, sql_type in zip(self.columns, self.types, strict=True)
        ]


@dataclass(frozen=True)
class CsvFile:
    """A CSV file, or a directory of part files that each start with the same header."""

    file_id: int
    location: Location
    header: tuple[str, ...]
    layout: Layout
    part_bytes: int
    total_bytes: int


def open_csv_file(spark: SparkSession, file_id: int, path: AnyPath) -> CsvFile:
    return open_csv_files(spark, {file_id: path})[0]


def open_csv_files(
    spark: SparkSession,
    paths: Mapping[int, AnyPath],
    on_error: Callable[[Exception], None] | None = None,
) -> list[CsvFile]:
    """Read each file's header and build a layout with lowercase names and declared types.

    File IDs are assigned by the caller, and ``.gz`` files are read as gzip. Executors open every
    part file in a directory, and all must have the same header. A missing or unreadable file
    raises an error; if ``on_error`` is given, it receives the error and the file is skipped.
    """
    locations = {file_id: Location.of(spark, path) for file_id, path in paths.items()}
    existing = {
        location.uri: location for location in locations.values() if location.exists()
    }
    parts_df = list_files(spark, existing.values()).mapInArrow(
        partial(tasks.read_first_lines, entries=set(existing)),
        "entry string, line string, error string, length bigint",
    )
    summaries_df = parts_df.groupBy("entry").agg(
        F.when(F.min("line") == F.max("line"), F.min("line")).alias("line"),
        F.min("error").alias("error"),
        F.max("length").alias("part_bytes"),
        F.sum("length").alias("total_bytes"),
    )
    summary_by_uri = {summary.entry: summary for summary in summaries_df.collect()}
    files = []
    for file_id, location in locations.items():
        try:
            if location.uri not in existing:
                raise FileNotFoundError(location.uri)
            files.append(
                _build_csv_file(file_id, location, summary_by_uri.get(location.uri))
            )
        except (UnreadableFileError, FileNotFoundError) as error:
            if on_error is None:
                raise
            on_error(error)
    return files


def read_records(
    spark: SparkSession,
    files: Sequence[CsvFile],
    overlong_text: bool = True,
    small_part_bytes: int = SMALL_PART_BYTES,
) -> DataFrame:
    """Return ``file_id`` and the raw text of each ``record``, excluding headers and blank lines.

    Callers that only skip or count records with too many fields can pass ``overlong_text=False``.
    The text of those records may then be null, and the scan takes half as long.

    Gzip files and files with quoted line breaks are not splittable. A file large enough to cause
    a straggler task is repartitioned after the scan.
    """
    if not files:
        return create_local_df(spark, [], "file_id bigint, record string")
    parallelism = spark.sparkContext.defaultParallelism
    # Part files up to this size do not cause straggler tasks.
    skew_threshold = max(small_part_bytes, 2 * _total_bytes(files) / parallelism)
    groups = defaultdict(list)
    for file in files:
        groups[file.location.depth, file.part_bytes > skew_threshold].append(file)

    def scan_group(group: list[CsvFile]) -> DataFrame:
        records_df = _scan_files(spark, group, overlong_text)
        if group[0].part_bytes <= skew_threshold:
            return records_df
        num_tasks = math.ceil(_total_bytes(group) / _BYTES_PER_TASK)
        # Block IDs are deterministic across task retries and avoid skew from duplicate records.
        block_id = F.floor(F.monotonically_increasing_id() / _RECORDS_PER_BLOCK)
        return records_df.repartition(max(num_tasks, parallelism), block_id)

    return reduce(DataFrame.union, map(scan_group, groups.values()))


def skipping_unreadable(
    job: Callable[[list[CsvFile]], list], files: Sequence[CsvFile]
) -> list:
    """Run ``job`` on the files, logging each unreadable file and retrying without it.

    A file is skipped only if the error identifies it. Any other error is raised immediately.
    """
    remaining = list(files)
    while remaining:
        try:
            return job(remaining)
        except (PySparkException, Py4JJavaError) as error:
            bad_file = next(
                filter(partial(_is_named_in_error, report=str(error)), remaining), None
            )
            if bad_file is None:
                raise
            log.exception("Cannot read %s", bad_file.location)
            remaining.remove(bad_file)
    return []


def raise_file_error(reason: str) -> Column:
    """Build an error expression that ``skipping_unreadable`` attributes to the record's file."""
    return F.raise_error(F.format_string(f"{_FILE_ERROR_TEMPLATE} {reason}", "file_id"))


def with_fields(records_df: DataFrame) -> DataFrame:
    """Split each record once into a ``fields`` array for downstream expressions to reuse."""
    return records_df.withColumn("fields", split_fields("record"))


def read_cells(spark: SparkSession, file: CsvFile) -> DataFrame:
    """Read all fields as strings, preserving the header's original column names.

    A record with too many fields or invalid quoting fails the job, as its values are ambiguous.
    """
    string_layout = Layout(file.header, ("string",) * len(file.header))
    is_valid = (F.size("fields") <= len(file.header)) & has_valid_quoting("record")
    message = F.concat_ws(": ", F.lit(f"Malformed record in {file.location}"), "record")
    fields = (
        F.when(is_valid, F.col("fields"))
        .otherwise(F.raise_error(message))
        .alias("fields")
    )
    records_df = read_records(spark, [file], overlong_text=False)
    return with_fields(records_df).select(fields).selectExpr(*string_layout.values())


def group_by_layout(files: Sequence[CsvFile]) -> dict[Layout, list[CsvFile]]:
    """Group files by layout to share a query plan. Headers rarely change, so groups are few."""
    groups = defaultdict(list)
    for file in files:
        groups[file.layout].append(file)
    return dict(groups)


def dispatch_by_layout(
    files: Sequence[CsvFile], build_expr: Callable[[Layout], Column]
) -> Column:
    """Build a CASE expression that applies ``build_expr`` to the layout of each record's file."""
    # The always-false branch sets the result type even if there are no files.
    case_expr = F.when(F.lit(False), build_expr(Layout(("none",), ("string",))))
    for layout, group in group_by_layout(files).items():
        file_ids = ", ".join(str(file.file_id) for file in group)
        case_expr = case_expr.when(
            F.expr(f"file_id IN ({file_ids})"), build_expr(layout)
        )
    return case_expr


def count_missing_fields(files: Sequence[CsvFile]) -> Column:
    """Count a record's missing ``fields``; negative if it has more fields than its header."""
    return dispatch_by_layout(
        files, lambda layout: F.lit(len(layout.columns))
    ) - F.size("fields")


def _build_csv_file(file_id: int, location: Location, summary: Row | None) -> CsvFile:
    if summary and summary.error:
        raise UnreadableFileError(summary.error)
    if not summary or summary.line is None:
        raise UnreadableFileError(f"{location} does not hold parts with one header")
    names = next(csv.reader([summary.line]))
    header = tuple(name or f"_c{position}" for position, name in enumerate(names))
    columns = tuple(name.lower() for name in header)
    if not columns or len(set(columns)) < len(columns):
        raise UnreadableFileError(
            f"{location} does not start with distinct column names"
        )
    layout = Layout(columns, tuple(map(declared_type, columns)))
    return CsvFile(
        file_id, location, header, layout, summary.part_bytes, summary.total_bytes
    )


def _is_named_in_error(file: CsvFile, report: str) -> bool:
    prefix = f"{urlsplit(file.location.url).path}/"
    failed_paths = (
        f"{urlsplit(url).path}/" for url in _FAILED_READ_PATTERN.findall(report)
    )
    return _FILE_ERROR_TEMPLATE % file.file_id in report or any(
        path.startswith(prefix) for path in failed_paths
    )


def _total_bytes(files: Sequence[CsvFile]) -> int:
    return sum(file.total_bytes for file in files)


def _scan_files(
    spark: SparkSession, files: Sequence[CsvFile], overlong_text: bool
) -> DataFrame:
    """Read files with the same path depth in a single scan."""
    reader = spark.read.options(**_READER_OPTIONS)
    if overlong_text:
        reader = reader.schema("field_0 date, original string").options(
            **_UNMATCHABLE_DATE_OPTIONS
        )
    else:
        # Spark detects field count mismatches faster; only records with extra fields can match.
        num_fields = max(len(file.header) for file in files) + 1
        fields = ", ".join(f"field_{position} string" for position in range(num_fields))
        reader = reader.schema(f"{fields}, original string")
    raw_df = reader.csv(sorted({file.location.pattern for file in files})).selectExpr(
        f"substring_index(_metadata.file_path, '/', {files[0].location.depth}) AS url",
        # Spark disallows querying only the corrupt record column, so read and discard a field.
        "coalesce(original, string(nullif(field_0, field_0))) AS record",
    )
    records_df = raw_df.filter("record IS DISTINCT FROM ''")
    if len(files) == 1:
        return records_df.selectExpr(f"bigint({files[0].file_id}) AS file_id", "record")
    lookup_rows = [(file.location.url, file.file_id) for file in files]
    file_ids_df = create_local_df(spark, lookup_rows, "url string, file_id bigint")
    # Fail on an unmatched path, since its file would otherwise appear empty.
    file_id_sql = (
        "coalesce(file_id, raise_error('Unexpected path: ' || url)) AS file_id"
    )
    return join_lookup(records_df, file_ids_df, "url", "left").selectExpr(
        file_id_sql, "record"
    )
