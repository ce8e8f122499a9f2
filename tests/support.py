"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import gzip
import math
import os
from collections import Counter
from collections.abc import Iterable
from datetime import datetime
from functools import cache
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

TABLES = (
    "yellow_trips",
    "yellow_reissue",
    "green_trips",
    "green_trips_text",
    "csv_files",
    "csv_records",
    "csv_repairs",
    "taxi_zones",
    "zone_lookup_text",
)

at = datetime.fromisoformat


def data_dir(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Count each distinct row for order-independent comparison, treating NaNs as equal."""
    local_rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple("NaN" if _is_nan(value) else value for value in row) for row in local_rows
    )


def assert_same_rows(actual: DataFrame, expected: DataFrame | Iterable[tuple]) -> None:
    actual_counts = to_multiset(actual)
    expected_counts = to_multiset(expected)
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not unexpected and not missing
    ), f"surplus rows: {unexpected[:5]}; missing rows: {missing[:5]}"


def assert_matches_sql(df: DataFrame, sql: str, folder: str) -> None:
    expected = duck(folder).sql(sql)
    assert df.columns == expected.columns
    assert_same_rows(df, expected.fetchall())


@cache
def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with each test table loaded.

    Tables are copied rather than queried in place because Parquet statistics may omit NaN.
    """
    connection = duckdb.connect()
    for name in TABLES:
        connection.from_arrow(pq.read_table(f"{folder}/{name}.parquet")).to_table(name)
    return connection


def write_gzip(path: Path, text: str) -> Path:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(gzip.compress(text.encode()))
    return path


def list_data_files(folder: Path | str) -> set[Path]:
    """Return relative paths of Parquet files under ``folder``, skipping hidden and metadata paths."""
    root = Path(str(folder).removeprefix("file:"))
    files = (path.relative_to(root) for path in root.rglob("*.parquet"))
    return {
        path
        for path in files
        if not any(part.startswith(("_", ".")) for part in path.parts)
    }


def get_query_plan(df: DataFrame) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def _is_nan(value: object) -> bool:
    return isinstance(value, float) and math.isnan(value)
