"""A table partitioned by the date of one column and, within each day, clustered by another."""

from __future__ import annotations

from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from tripflow.functions.periods import truncate_to_day
from tripflow.functions.predicates import (
    TimestampLike,
    in_closed_range,
    isin_null_safe,
    timestamp_ntz_literal,
)
from tripflow.operators.keys import KeySet
from tripflow.sizing import spread_for_sorting
from tripflow.tables import catalog, changes, partitions

Day = date | None

TIME_COLUMN_PROPERTY = "tripflow.time_column"


@dataclass(frozen=True)
class DayTable:
    """A catalog table partitioned by the date of ``time_column``, with a partition for nulls.

    If ``cluster_column`` is set, each file is sorted by it and a partition's files cover separate
    value ranges, so point lookups can skip files using Parquet statistics. The date is stored in
    the derived ``day_column``. Concurrent writers are not supported.
    """

    spark: SparkSession
    name: str
    time_column: str
    cluster_column: str | None = None
    day_column: str = "dropoff_day"

    @classmethod
    def find(cls, spark: SparkSession, name: str) -> DayTable | None:
        """Look up a table for reading; return None unless it was written as a ``DayTable``."""
        if catalog.get_table_type(spark, name) != "MANAGED":
            return None
        info = catalog.describe_table(spark, name)
        time_column = info.properties.get(TIME_COLUMN_PROPERTY)
        return time_column and cls(
            spark, name, time_column, None, *info.partition_columns
        )

    def read(self, with_day: bool = False) -> DataFrame:
        """Read all rows, omitting the derived partition column unless ``with_day`` is set."""
        df = self.spark.table(self.name)
        return df if with_day else df.drop(self.day_column)

    def whole_days(self, start: TimestampLike, end: TimestampLike) -> DataFrame:
        """Read all rows of the partitions that overlap the time range, pruning the rest."""
        partition_filter = F.col(self.day_column).between(
            truncate_to_day(timestamp_ntz_literal(start)),
            truncate_to_day(timestamp_ntz_literal(end)),
        )
        return self.read(with_day=True).filter(partition_filter).drop(self.day_column)

    def between(self, start: TimestampLike, end: TimestampLike) -> DataFrame:
        """Read the rows from ``start`` to ``end`` inclusive, with partition pruning."""
        return self.whole_days(start, end).filter(
            in_closed_range(self.time_column, start, end)
        )

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        table_schema = StructType([*schema, StructField(self.day_column, DateType())])
        catalog.create_table(
            self.spark, self.name, table_schema, [self.day_column], self._properties
        )

    def replace(self, df: DataFrame) -> None:
        """Create or replace the entire table; a failed write leaves the existing one intact."""
        with self._clustered(self._with_day(df)) as clustered_df:
            catalog.replace_table(
                clustered_df, self.name, [self.day_column], self._properties
            )

    def append(self, df: DataFrame) -> set[Day]:
        """Append rows without a shuffle, and return the days to ``recluster`` later."""
        changes.apply_pending_changes(self.spark, self.name)
        with_day_df = self._with_day(df)
        days = partitions.get_partition_values(with_day_df, self.day_column)
        catalog.append_rows(with_day_df, self.name)
        return days

    def append_once(self, df: DataFrame, batch_name: str) -> None:
        """Cluster and append a single batch, unless ``batch_name`` is already committed."""
        with self._clustered(self._with_day(df)) as clustered_df:
            changes.append_once(clustered_df, self.name, batch_name)

    def recluster(self, days: Collection[Day]) -> None:
        """Recluster and compact the given partitions without changing their data."""
        changes.apply_pending_changes(self.spark, self.name)
        if days:
            with self._clustered(self._rows_of(days)) as clustered_df:
                changes.rewrite_partitions(clustered_df, self.name, days)

    def replace_by_key(
        self, df: DataFrame, key_column: str, keys_df: DataFrame | None = None
    ) -> set[Day]:
        """Delete the existing rows that match on ``key_column``, and insert the rows of ``df``.

        Keys come from ``keys_df`` if given, which allows deleting a key entirely, or else from
        ``df``. Only partitions with old or new rows are rewritten, and empty ones are dropped.
        Returns the affected days. The operation is idempotent, even after an interrupted run.
        """
        changes.apply_pending_changes(self.spark, self.name)
        keys = KeySet(df if keys_df is None else keys_df, key_column)
        new_df = catalog.align_to_table_schema(self._with_day(df), self.name)
        old_df = keys.rows_in(self.read(with_day=True))
        if days := partitions.get_partition_values(
            old_df.union(new_df), self.day_column
        ):
            merged_df = keys.rows_not_in(self._rows_of(days)).union(new_df)
            with self._clustered(merged_df) as clustered_df:
                changes.rewrite_partitions(clustered_df, self.name, days)
        return days

    @property
    def _properties(self) -> dict[str, str]:
        return {TIME_COLUMN_PROPERTY: self.time_column}

    @property
    def _order(self) -> list[str]:
        return (
            [self.day_column, self.cluster_column]
            if self.cluster_column
            else [self.day_column]
        )

    def _with_day(self, df: DataFrame) -> DataFrame:
        if self.day_column.lower() in map(str.lower, df.columns):
            raise ValueError(
                f"The rows have a column {self.day_column}; choose another day_column"
            )
        return df.withColumn(self.day_column, truncate_to_day(self.time_column))

    def _rows_of(self, days: Collection[Day]) -> DataFrame:
        return self.read(with_day=True).filter(isin_null_safe(self.day_column, days))

    @contextmanager
    def _clustered(self, df: DataFrame) -> Iterator[DataFrame]:
        # Salt with the input partition ID so a skewed (day, value) key can span many tasks.
        # Unlike a row number, the ID is stable when a task that reads a shuffle is retried.
        keys = [*self._order, F.spark_partition_id()]
        with spread_for_sorting(
            df, *keys, tie_breakers=[self.time_column]
        ) as repartitioned_df:
            yield repartitioned_df.sortWithinPartitions(*self._order)
