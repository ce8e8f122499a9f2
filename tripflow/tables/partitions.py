"""Helpers to add, overwrite and drop individual partitions of a catalog table."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tripflow.functions.names import quote_name, quote_value
from tripflow.session import persisted
from tripflow.tables.catalog import validate_name, align_to_table_schema

Partition = Mapping[str, object]


def get_partition_values(df: DataFrame, partition_column: str) -> set:
    """Return the distinct values of ``partition_column``, one per output partition directory."""
    return {value for (value,) in df.select(partition_column).distinct().collect()}


def overwrite_partitions(df: DataFrame, table: str) -> None:
    """Overwrite only the partitions in ``df``, regardless of the session's overwrite mode."""
    df.sparkSession.sql(
        f"INSERT OVERWRITE {validate_name(table)} WITH (partitionOverwriteMode = 'dynamic')"
        " SELECT * FROM {rows}",
        rows=align_to_table_schema(df, table),
    )


def replace_partitions(
    df: DataFrame, table: str, partitions: Sequence[Partition]
) -> None:
    """Replace the contents of ``partitions`` with ``df``, dropping those with no rows in ``df``."""
    if not partitions:
        return
    partition_columns = list(partitions[0])
    with persisted(df):
        written_values = set(
            map(tuple, df.select(partition_columns).distinct().collect())
        )
        overwrite_partitions(df.hint("rebalance", *partition_columns), table)
    stale_partitions = [
        spec for spec in partitions if tuple(spec.values()) not in written_values
    ]
    drop_partitions(df.sparkSession, table, stale_partitions)


def add_partitions(
    spark: SparkSession, table: str, partitions: Iterable[Partition]
) -> None:
    if clauses := " ".join(map(_partition_clause, partitions)):
        spark.sql(f"ALTER TABLE {validate_name(table)} ADD IF NOT EXISTS {clauses}")


def drop_partitions(
    spark: SparkSession, table: str, partitions: Iterable[Partition]
) -> None:
    if clauses := ", ".join(map(_partition_clause, partitions)):
        spark.sql(f"ALTER TABLE {validate_name(table)} DROP IF EXISTS {clauses}")


def _partition_clause(partition: Partition) -> str:
    values = (
        f"{quote_name(name)} = {quote_value(value)}"
        for name, value in partition.items()
    )
    return f"PARTITION ({', '.join(values)})"
