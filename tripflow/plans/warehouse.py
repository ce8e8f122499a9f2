"""Load monthly Parquet files into external, managed, and partitioned and clustered tables."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripflow import sizing
from tripflow.feeds import PARQUET_SUFFIX, YELLOW, Feed, FeedMonth, to_period
from tripflow.functions.predicates import TimestampLike, in_closed_range, is_zero
from tripflow.operators.stacking import union_by_name
from tripflow.operators.trips import distinct_vendors
from tripflow.plans.outcomes import IncompleteLoadError, LoadStatus
from tripflow.session import setting, create_local_df
from tripflow.sources.parquet_files import list_feed_files, read_feed_files
from tripflow.storage import AnyPath, Location
from tripflow.tables import catalog
from tripflow.tables.day_table import Day, DayTable
from tripflow.tables.inspection import ScanMetrics, measure_range_query
from tripflow.tables.lake import land_files, parquet_lake_path


@dataclass(frozen=True)
class Warehouse:
    """A feed's three tables, such as ``yellow_ext``, ``yellow`` and ``yellow_part_clust``."""

    spark: SparkSession
    dataset: str
    feed: Feed = YELLOW
    cluster_column: str | None = "vendorid"

    @property
    def external(self) -> str:
        return f"{self.managed}_ext"

    @property
    def managed(self) -> str:
        return f"{self.dataset}.{self.feed.name}"

    @property
    def optimized(self) -> DayTable:
        name = f"{self.managed}_part_clust"
        return DayTable(self.spark, name, self.feed.dropoff_time, self.cluster_column)

    def define_external(self, pattern: str) -> None:
        """Define the external table over ``pattern``, creating the dataset if needed."""
        catalog.create_dataset(self.spark, self.dataset)
        catalog.define_external(self.spark, self.external, pattern)

    def materialize(self) -> None:
        """Overwrite the managed table with the current contents of the external table.

        Small row groups let a later sort split each file across multiple tasks.
        """
        with setting(self.spark, "parquet.block.size", sizing.SMALL_READ_BYTES):
            catalog.replace_table(
                catalog.read_current(self.spark, self.external), self.managed
            )

    def build(self, pattern: str) -> None:
        """Create or replace all three tables, building each from the previous one."""
        self.define_external(pattern)
        self.materialize()
        self.optimized.replace(self.spark.table(self.managed))

    def compare_contents(self, start: TimestampLike, end: TimestampLike) -> DataFrame:
        """Return five reconciliation counts per table, two over an inclusive dropoff range.

        After a complete build the rows differ only in ``table_name``.
        """
        tables = (self.external, self.managed, self.optimized.name)
        return union_by_name([self._contents(table, start, end) for table in tables])

    def compare_reads(self, start: TimestampLike, end: TimestampLike) -> DataFrame:
        """Return each table's ``ScanMetrics`` for listing vendors in an inclusive dropoff range."""
        dfs_by_table = {
            self.external: self.spark.table(self.external),
            self.managed: self.spark.table(self.managed),
            self.optimized.name: self.optimized.whole_days(start, end),
        }
        time_column = self.feed.dropoff_time
        metrics = [
            (
                _unqualified_name(table),
                *measure_range_query(df, time_column, start, end, distinct_vendors),
            )
            for table, df in dfs_by_table.items()
        ]
        metrics_ddl = ", ".join(f"{name} bigint" for name in ScanMetrics._fields)
        return create_local_df(self.spark, metrics, f"table_name string, {metrics_ddl}")

    def _contents(
        self, table: str, start: TimestampLike, end: TimestampLike
    ) -> DataFrame:
        # Wrap the vendor in a struct to distinguish a null vendor from an out-of-range row.
        in_range = in_closed_range(self.feed.dropoff_time, start, end)
        range_vendor = F.when(in_range, F.struct("vendorid")).alias("range_vendor")
        grouped = self.spark.table(table).groupBy("pulocationid", range_vendor)
        counts_df = grouped.agg(
            F.count("*").alias("rows"),
            F.count_if(is_zero("fare_amount")).alias("zero_fares"),
            F.count_if(in_range).alias("range_rows"),
        )
        return counts_df.agg(
            F.lit(_unqualified_name(table)).alias("table_name"),
            F.sum("rows").alias("row_count"),
            F.sum("zero_fares").alias("zero_fare_count"),
            F.count_distinct("pulocationid").alias("pickup_ids"),
            F.sum("range_rows").alias("range_rows"),
            F.count_distinct("range_vendor").alias("range_vendors"),
        ).fillna(0)


def build_warehouse(
    spark: SparkSession,
    source: AnyPath,
    lake: AnyPath,
    dataset: str,
    feed: Feed = YELLOW,
) -> Warehouse:
    """Land a feed's Parquet files from ``source`` in the lake and build its tables from them.

    Monthly files go to ``{feed}/{year}/`` and files without a month in their name go to
    ``{feed}/other/``. Other feeds' monthly files are skipped. Every step overwrites its
    output, so an interrupted build can be completed by rerunning the job.
    """
    source_files = {
        parquet_lake_path(month) if month else f"{feed.name}/other/{file.name}": file
        for file, month in list_feed_files(spark, source, feed).items()
    }
    land_files(spark, source_files, lake)
    warehouse = Warehouse(spark, dataset, feed)
    warehouse.build(
        f"{Location.of(spark, lake).pattern}/{feed.name}/*/*{PARQUET_SUFFIX}"
    )
    return warehouse


def merge_files(table: DayTable, source: AnyPath, feed: Feed) -> set[Day]:
    """Merge the new and reissued Parquet files in ``source`` into a partitioned table.

    Rows are replaced by ``source_file``, so even an empty reissued file removes the rows of its
    previous version. The table is created or new columns are added as needed. The merge fails if
    a value does not fit the existing column type. Returns the rewritten day partitions.
    """
    source_df = read_feed_files(table.spark, source, feed)
    table.create(source_df.schema)
    if "source_file" not in table.read().columns:
        raise ValueError(
            f"{table.name} does not say which file each of its rows came from"
        )
    catalog.add_new_columns(table.spark, table.name, source_df.schema)
    file_names = [(file.name,) for file in list_feed_files(table.spark, source, feed)]
    replaced_keys_df = create_local_df(table.spark, file_names, "source_file string")
    return table.replace_by_key(source_df, "source_file", replaced_keys_df)


def land_parquet_months(
    spark: SparkSession,
    source: AnyPath,
    lake: AnyPath,
    feed: str,
    year: int,
    months: Iterable[int],
) -> DataFrame:
    """Land monthly Parquet files under ``{feed}/{year}/`` and return a verification report.

    Months available in ``source`` are always landed. Raises ``IncompleteLoadError`` if any
    requested month is still missing from the lake afterwards.
    """
    month_numbers = list(months)
    source_dir = Location.of(spark, source)
    source_files = {
        parquet_lake_path(month): source_dir / month.file_name(PARQUET_SUFFIX)
        for month in _build_feed_months(feed, year, month_numbers)
    }
    land_files(
        spark,
        {path: file for path, file in source_files.items() if file.exists()},
        lake,
    )
    report_df = verify_parquet_months(spark, lake, feed, year, month_numbers)
    report_rows = report_df.collect()
    if missing_months := [
        FeedMonth(feed, row.period) for row in report_rows if not row.present
    ]:
        raise IncompleteLoadError(dict.fromkeys(missing_months, LoadStatus.MISSING))
    return create_local_df(spark, report_rows, report_df.schema.toDDL())


def verify_parquet_months(
    spark: SparkSession, lake: AnyPath, feed: str, year: int, months: Iterable[int]
) -> DataFrame:
    """Report ``lake_path``, ``row_count`` and whether rows are ``present`` for each ``period``."""
    root = Location.of(spark, lake)
    paths = {
        month.period: parquet_lake_path(month)
        for month in _build_feed_months(feed, year, months)
    }
    landed = {
        period: root / path for period, path in paths.items() if (root / path).exists()
    }
    expected_df = create_local_df(
        spark, paths.items(), "period string, lake_path string"
    )
    # Use an empty schema so that only the Parquet footers are read.
    period_dfs = [
        spark.read.schema(StructType())
        .parquet(file.pattern)
        .withColumn("period", F.lit(period))
        for period, file in landed.items()
    ]
    counts_df = (
        union_by_name([create_local_df(spark, [], "period string"), *period_dfs])
        .groupBy("period")
        .count()
    )
    joined_df = expected_df.join(counts_df, "period", "left")
    status_columns = {
        "present": F.col("count").isNotNull(),
        "row_count": F.zeroifnull("count"),
    }
    return joined_df.withColumns(status_columns).drop("count")


def _build_feed_months(feed: str, year: int, months: Iterable[int]) -> list[FeedMonth]:
    return [FeedMonth(feed, to_period(date(year, month, 1))) for month in months]


def _unqualified_name(table: str) -> str:
    return table.rpartition(".")[2]
