"""Define, create, replace and append to Parquet tables in the Spark catalog."""

from __future__ import annotations

import json
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import starmap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripflow.functions.casts import cast_lossless
from tripflow.functions.names import quote_name, quote_value
from tripflow.operators.stacking import union_by_name
from tripflow.sources.parquet_files import group_by_schema, merged_schema
from tripflow.storage import AnyPath, Location, build_glob_pattern

_STAGED, _SET_ASIDE = "__staged", "__replaced"


@dataclass(frozen=True)
class TableInfo:
    location: Location
    is_managed: bool
    partition_columns: tuple[str, ...]
    properties: Mapping[str, str]


def validate_name(name: str) -> str:
    """Validate that a dataset or table name is safe to use unquoted in SQL, and return it."""
    if not re.fullmatch(r"\w+(\.\w+){0,2}", name, re.ASCII):
        raise ValueError(f"Not a plain table or dataset name: {name!r}")
    return name


def describe_table(spark: SparkSession, table: str) -> TableInfo:
    (row,) = spark.sql(
        f"DESCRIBE TABLE EXTENDED {validate_name(table)} AS JSON"
    ).collect()
    metadata = json.loads(row[0])
    return TableInfo(
        Location.of(spark, metadata["location"]),
        metadata["type"] == "MANAGED",
        tuple(metadata.get("partition_columns", ())),
        metadata.get("table_properties", {}),
    )


def get_table_type(spark: SparkSession, table: str) -> str | None:
    """Return ``MANAGED``, ``EXTERNAL``, ``VIEW`` or ``TEMPORARY``, or None if not found."""
    quoted_name = ".".join(map(quote_name, validate_name(table).split(".")))
    return (
        spark.catalog.getTable(quoted_name).tableType
        if spark.catalog.tableExists(quoted_name)
        else None
    )


def create_dataset(
    spark: SparkSession, dataset: str, location: AnyPath | None = None
) -> None:
    """Create a database if it does not exist, by default in the Spark warehouse directory."""
    location_clause = (
        ""
        if location is None
        else f"LOCATION {quote_value(Location.of(spark, location))}"
    )
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {validate_name(dataset)} {location_clause}"
    )


def define_external(
    spark: SparkSession, table: str, pattern: str, schema: StructType | None = None
) -> None:
    """Create or replace an external table over the Parquet files that match ``pattern``.

    If ``schema`` is omitted, the file schemas are merged. No data is copied, and dropping or
    replacing the table does not affect the files.

    A Parquet table cannot read a column that is integral in one file and fractional in another.
    If the types conflict, this creates a view that widens them as ``union_by_name`` does. The view
    must be redefined to pick up new files.
    """
    if get_table_type(spark, table) == "MANAGED":
        raise ValueError(
            f"{table} is a managed table, and replacing it would discard its rows"
        )
    if schema is None:
        schema = merged_schema(spark, pattern)
    if schema is None:
        query = _build_union_sql(
            spark, group_by_schema(spark, Location.of(spark, pattern).matches())
        )
        drop_table(spark, table)
        spark.sql(f"CREATE VIEW {table} AS {query}")
        return
    drop_table(spark, table)
    # Skip Hive metadata, or the metastore would create a directory named after the glob pattern.
    spark.catalog.createTable(
        table, pattern, "parquet", schema, skipHiveMetadata="true"
    )


def read_current(spark: SparkSession, table: str) -> DataFrame:
    """Refresh and read a table, since ``spark.table`` alone may use a stale file listing."""
    spark.catalog.refreshTable(table)
    return spark.table(table)


def create_table(
    spark: SparkSession,
    table: str,
    schema: StructType,
    partition_by: Sequence[str] = (),
    properties: Mapping[str, str] | None = None,
) -> None:
    """Create an empty managed table if it does not exist."""
    recover_table_swap(spark, table)
    partition_sql = ", ".join(map(quote_name, partition_by))
    properties_sql = ", ".join(
        " = ".join(map(quote_value, pair)) for pair in (properties or {}).items()
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {validate_name(table)} ({schema.toNullable().toDDL()})"
        f" USING parquet {f'PARTITIONED BY ({partition_sql})' if partition_sql else ''}"
        f" {f'TBLPROPERTIES ({properties_sql})' if properties_sql else ''}"
    )


def replace_with_empty(spark: SparkSession, table: str, schema: StructType) -> None:
    """Create an empty managed table, replacing any existing table of that name."""
    drop_table(spark, table)
    create_table(spark, table, schema)


def replace_table(
    df: DataFrame,
    table: str,
    partition_by: Sequence[str] = (),
    properties: Mapping[str, str] | None = None,
) -> None:
    """Create or replace a managed table with the schema and data of ``df``.

    Data is written to a staging table, so ``df`` may read from the target. The old table is then
    renamed to a backup and dropped only after the swap. If any step fails, the table holds either
    all old or all new rows. Readers may find the table missing between the two renames.
    """
    spark = df.sparkSession
    staging_table = f"{table}{_STAGED}"
    recover_table_swap(spark, table)
    drop_table(spark, staging_table)
    try:
        create_table(spark, staging_table, df.schema, partition_by, properties)
        append_rows(df, staging_table)
        if get_table_type(spark, table):
            _rename_table(spark, table, f"{table}{_SET_ASIDE}")
        _rename_table(spark, staging_table, table)
        _repair_partitions(spark, table)
    finally:
        recover_table_swap(spark, table)
        drop_table(spark, staging_table)


def recover_table_swap(spark: SparkSession, table: str) -> None:
    """Restore the backup left by a failed or killed swap, or drop it if the swap completed."""
    backup_table = f"{table}{_SET_ASIDE}"
    if not get_table_type(spark, backup_table):
        return
    if get_table_type(spark, table):
        # Dropping the backup with stale partition paths would delete the new table's directories.
        _repair_partitions(spark, backup_table)
    else:
        _rename_table(spark, backup_table, table)
    _repair_partitions(spark, table)
    drop_table(spark, backup_table)


def append_rows(df: DataFrame, table: str) -> None:
    """Append rows without deduplicating. Columns are matched by ``align_to_table_schema``."""
    align_to_table_schema(df, table).write.insertInto(table)


def add_new_columns(spark: SparkSession, table: str, schema: StructType) -> None:
    """Add the columns of ``schema`` that the table lacks; they are null for existing rows."""
    existing_columns = {name.lower() for name in spark.table(table).columns}
    if new_fields := [
        field
        for field in schema.toNullable()
        if field.name.lower() not in existing_columns
    ]:
        spark.sql(
            f"ALTER TABLE {validate_name(table)} ADD COLUMNS ({StructType(new_fields).toDDL()})"
        )


def align_to_table_schema(df: DataFrame, table: str) -> DataFrame:
    """Align ``df`` to the table schema by name. Missing columns become null; extra ones raise.

    A lossy cast, such as 1.75 to bigint, fails the write.
    """
    schema = df.sparkSession.table(table).schema
    target_types = {field.name.lower(): field.dataType for field in schema}
    if extra_columns := set(map(str.lower, df.columns)) - set(target_types):
        raise ValueError(f"{table} has no columns {sorted(extra_columns)}")
    casts = {
        field.name: cast_lossless(field, target_types[field.name.lower()])
        for field in df.schema
        if field.dataType.simpleString()
        not in ("void", target_types[field.name.lower()].simpleString())
    }
    return (df.withColumns(casts) if casts else df).to(schema)


def drop_table(spark: SparkSession, table: str) -> None:
    """Drop the table or view if it exists."""
    spark.sql(f"DROP {_ddl_keyword(spark, table)} IF EXISTS {table}")


def _ddl_keyword(spark: SparkSession, table: str) -> str:
    return "VIEW" if get_table_type(spark, table) == "VIEW" else "TABLE"


def _rename_table(spark: SparkSession, table: str, new_name: str) -> None:
    spark.sql(f"ALTER {_ddl_keyword(spark, table)} {table} RENAME TO {new_name}")


def _repair_partitions(spark: SparkSession, table: str) -> None:
    """Repair partition paths, which some catalogs leave stale after renaming a managed table."""
    if (
        get_table_type(spark, table) == "MANAGED"
        and describe_table(spark, table).partition_columns
    ):
        spark.catalog.recoverPartitions(table)


def _build_union_sql(
    spark: SparkSession, files_by_schema: Mapping[StructType, Sequence[Location]]
) -> str:
    """Build a ``UNION ALL`` query over the Parquet files, with one scan per schema."""
    widened_schema = union_by_name(
        [spark.createDataFrame([], schema) for schema in files_by_schema]
    ).schema

    def build_select(schema: StructType, files: Sequence[Location]) -> str:
        source_columns = {name.lower(): quote_name(name) for name in schema.names}
        select_exprs = (
            f"CAST({source_columns.get(field.name.lower(), 'NULL')} AS {field.dataType.simpleString()})"
            f" AS {quote_name(field.name)}"
            for field in widened_schema
        )
        return f"SELECT {', '.join(select_exprs)} FROM parquet.{quote_name(build_glob_pattern(files))}"

    return " UNION ALL ".join(starmap(build_select, files_by_schema.items()))
