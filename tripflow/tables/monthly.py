"""Monthly table storage: one Parquet table per feed and month, each with its own schema."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from tripflow.feeds import FeedMonth
from tripflow.functions.coercion import finite_number
from tripflow.operators.stacking import select_or_null, union_by_name
from tripflow.operators.trips import totals_by
from tripflow.session import create_local_df
from tripflow.storage import AnyPath, Location, StagingArea, move_all, staging_under
from tripflow.tables.catalog import create_dataset, define_external

MONTH_KEY = ["feed", "period"]
MONTH_SCHEMA = "feed string, period string"
LOAD_METADATA_FILE = "_load.json"
# Extra column in files of repaired rows; it is not part of any month's schema.
REPAIR_OF = "_repair_of"
_REPAIRED_PREFIX = "repaired-"


@dataclass(frozen=True)
class LoadedMonth:
    """Metadata for a loaded month: its source revision and its schema as a DDL string."""

    month: FeedMonth
    revision: int
    schema: str


class MonthlyTables:
    """Monthly tables stored as ``feed=.../period=.../`` partition directories under one root.

    Each directory contains the month's data and a metadata file with its revision and schema.
    The directory is replaced as a whole, so data and metadata stay consistent. No metastore is
    required. Concurrent loads of the same month are not supported.
    """

    def __init__(self, spark: SparkSession, root: AnyPath) -> None:
        self.spark = spark
        self.root = Location.of(spark, root)

    def location(self, month: FeedMonth) -> Location:
        return self.root / f"feed={month.feed}/period={month.period}"

    def held(self, months: Iterable[FeedMonth] | None = None) -> list[LoadedMonth]:
        """Return metadata for loaded months, even empty ones, optionally limited to ``months``."""
        if months is None:
            months = map(_parse_month_path, self.root.glob("feed=*/period=*"))
        return [
            LoadedMonth(month, **json.loads(metadata_file.read_text()))
            for month in months
            if (metadata_file := self.location(month) / LOAD_METADATA_FILE).exists()
        ]

    def revisions(self, months: Iterable[FeedMonth]) -> dict[FeedMonth, int]:
        """Return the loaded revision of each given month, omitting months that are not loaded."""
        return {loaded.month: loaded.revision for loaded in self.held(months)}

    def publish(
        self, staging: StagingArea, staged_dir: Location, loaded: LoadedMonth
    ) -> None:
        """Replace a month with a staged Parquet directory, or an empty month if it is missing."""
        metadata = {"revision": loaded.revision, "schema": loaded.schema}
        (staged_dir / LOAD_METADATA_FILE).write_text(json.dumps(metadata))
        staging.publish(
            staged_dir, self.location(loaded.month), loaded.month.table_name
        )

    def add_repaired(self, df: DataFrame) -> None:
        """Append repaired rows to loaded months as new files.

        ``df`` must include the ``feed``, ``period`` and ``REPAIR_OF`` columns.
        """
        with staging_under(self.root) as staging:
            staged_dir = staging.folder / "rows"
            df.hint("rebalance", *MONTH_KEY).write.parquet(
                str(staged_dir), partitionBy=MONTH_KEY
            )
            move_all(
                (
                    file,
                    self.location(_parse_month_path(file.parent))
                    / f"{_REPAIRED_PREFIX}{file.name}",
                )
                for file in staged_dir.glob("*/*/*.parquet")
            )

    def repaired_records(self, loaded_months: Sequence[LoadedMonth]) -> DataFrame:
        """Return ``feed``, ``period`` and ``REPAIR_OF`` for rows appended by ``add_repaired``."""
        schema = f"{REPAIR_OF} string, {MONTH_SCHEMA}"
        folders = (self.location(loaded.month) for loaded in loaded_months)
        files = [
            file.pattern
            for folder in folders
            for file in folder.glob(f"{_REPAIRED_PREFIX}*")
        ]
        if not files:
            return create_local_df(self.spark, [], schema)
        return self.spark.read.load(files, "parquet", schema, basePath=str(self.root))

    def read(
        self,
        months: Iterable[FeedMonth] | None = None,
        columns: Sequence[str] | None = None,
    ) -> DataFrame:
        """Read the loaded months and union them by column name.

        The result has ``feed``, ``period`` and ``columns`` (by default, every column in any month).
        Only the requested months' files are opened. Months with the same read schema share a scan.
        """
        return self._read(self.held(months), columns)

    def totals(self, months: Sequence[FeedMonth]) -> DataFrame:
        """Return ``held_revision``, ``row_count`` and ``total_amount`` per month, loaded or not."""
        loaded_months = self.held(months)
        revisions = {loaded.month: loaded.revision for loaded in loaded_months}
        months_df = create_local_df(
            self.spark,
            [(*month, revisions.get(month)) for month in months],
            f"{MONTH_SCHEMA}, held_revision bigint",
        )
        amounts_df = self._read(loaded_months, ["total_amount"])
        # Amounts may be strings if the schema was inferred.
        numeric_amounts_df = amounts_df.withColumn(
            "total_amount", finite_number("total_amount")
        )
        totals_df = totals_by(numeric_amounts_df, *MONTH_KEY)
        return months_df.join(totals_df, MONTH_KEY, "left").fillna(0, "row_count")

    def register(self, dataset: str, months: Iterable[FeedMonth] | None = None) -> None:
        """Register loaded months as external tables, such as ``dataset.yellow_tripdata_202103``."""
        create_dataset(self.spark, dataset)
        for loaded in self.held(months):
            table = f"{dataset}.{loaded.month.table_name}"
            schema = StructType.fromDDL(loaded.schema)
            define_external(
                self.spark, table, self.location(loaded.month).pattern, schema
            )

    def _read(
        self, loaded_months: Sequence[LoadedMonth], columns: Sequence[str] | None
    ) -> DataFrame:
        @cache
        def get_read_fields(schema: str) -> tuple[StructField, ...]:
            fields = StructType.fromDDL(f"{schema}, {MONTH_SCHEMA}")
            return tuple(
                f for f in fields if columns is None or f.name in (*columns, *MONTH_KEY)
            )

        paths_by_schema = defaultdict(list)
        for loaded in loaded_months:
            paths_by_schema[get_read_fields(loaded.schema)].append(
                self.location(loaded.month).pattern
            )
        scans = [
            self.spark.read.load(
                paths, "parquet", StructType([*fields]), basePath=str(self.root)
            )
            for fields, paths in paths_by_schema.items()
        ]
        df = union_by_name([create_local_df(self.spark, [], MONTH_SCHEMA), *scans])
        return df if columns is None else select_or_null(df, *MONTH_KEY, *columns)


def _parse_month_path(folder: Location) -> FeedMonth:
    return FeedMonth(*(path.name.partition("=")[2] for path in (folder.parent, folder)))
