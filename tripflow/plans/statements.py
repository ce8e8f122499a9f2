"""Run user SQL against the catalog, with hidden partitioning for day-partitioned tables."""

from __future__ import annotations

import re
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from tripflow.query_plans import find_file_scans, sum_metric
from tripflow.storage import AnyPath, Location
from tripflow.tables.day_table import DayTable
from tripflow.tables.pruning import needed_days

_IDENTIFIER_PART = r'(?:\w+|`\w+`|"\w+")'
_STRING_OR_COMMENT = r"'(?:[^'\\]|\\.)*'|--[^\n]*|/\*.*?\*/"
_IDENTIFIER_PATTERN = re.compile(
    rf"{_STRING_OR_COMMENT}|({_IDENTIFIER_PART}(?:\.{_IDENTIFIER_PART}){{0,2}})",
    re.ASCII | re.DOTALL,
)
_QUERY_STARTS = ("select", "with", "from", "table")


def run_statement(spark: SparkSession, statement: str) -> DataFrame:
    """Run a SQL statement and return its result.

    In queries, a day table's partition column is hidden unless the SQL names it, and partitions
    are pruned using the predicates on its timestamp column. Other statements run unchanged.
    """
    identifiers = [
        name
        for match in _IDENTIFIER_PATTERN.finditer(statement)
        if (name := _normalize_identifier(match))
    ]
    if not identifiers or identifiers[0] not in _QUERY_STARTS:
        return spark.sql(statement)
    identifier_parts = {part for name in identifiers for part in name.split(".")}
    tables = {
        name: table
        for name in set(identifiers)
        if (table := DayTable.find(spark, name))
    }
    views = {name: _view_name(spark, name, identifiers) for name in tables}
    rewritten_sql = _IDENTIFIER_PATTERN.sub(
        lambda match: views.get(_normalize_identifier(match), match[0]), statement
    )

    def plan_query(partition_filters: dict[str, str]) -> DataFrame:
        with ExitStack() as stack:
            for name, table in tables.items():
                df = table.read(with_day=True).filter(
                    partition_filters.get(name, "true")
                )
                view_df = (
                    df
                    if table.day_column.lower() in identifier_parts
                    else df.drop(table.day_column)
                )
                view_df.createTempView(views[name])
                stack.callback(spark.catalog.dropTempView, views[name])
            return spark.sql(rewritten_sql)

    unpruned = plan_query({})
    return plan_query(
        {name: needed_days(unpruned, table) for name, table in tables.items()}
    )


def write_result(spark: SparkSession, statement: str, output_path: AnyPath) -> int:
    """Write the result of ``run_statement`` as Parquet to the new directory ``output_path``.

    Returns the number of partitions scanned by this execution.
    """
    result = run_statement(spark, statement)
    # A normal write replans the query. Execute the existing plan so its metrics are populated.
    internal_rdd = result._jdf.queryExecution().toRdd()
    java_df = spark._jsparkSession.internalCreateDataFrame(
        internal_rdd, result._jdf.schema(), False
    )
    java_df.write().parquet(Location.of(spark, output_path).uri)
    return sum_metric(find_file_scans(result), "numPartitions")


def _normalize_identifier(match: re.Match) -> str:
    return re.sub('[`"]', "", match[1] or "").lower()


def _view_name(spark: SparkSession, table: str, identifiers: list[str]) -> str:
    """Choose a temp view name for ``table``.

    Uses the unqualified table name, which column references may rely on, unless it would collide
    with another identifier or an existing table.
    """
    unqualified_name = table.rpartition(".")[2]
    is_unique = all(
        name == table or name.rpartition(".")[2] != unqualified_name
        for name in identifiers
    )
    is_available = is_unique and not spark.catalog.tableExists(unqualified_name)
    return unqualified_name if is_available else table.replace(".", "__")
