"""Append manually repaired quarantine records to their months without a full reload."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.csv_fields import is_single_record
from tripflow.operators.joins import join_lookup
from tripflow.scratch import scratch_tables
from tripflow.session import run_concurrently, create_local_df
from tripflow.sources.csv_records import Layout, with_fields
from tripflow.tables.catalog import read_current
from tripflow.tables.monthly import (
    MONTH_KEY,
    MONTH_SCHEMA,
    REPAIR_OF,
    LoadedMonth,
    MonthlyTables,
)
from tripflow.tables.partitions import replace_partitions

_FILE_KEY = [*MONTH_KEY, "revision"]
_RECORD_KEY = [*_FILE_KEY, "record_text"]


def replay_repairs(
    tables: MonthlyTables, quarantine_table: str, repairs: DataFrame
) -> None:
    """Load repaired records and remove their originals from ``quarantine_table``.

    ``repairs`` contains ``repair_id``, the source file's ``feed``, ``period`` and ``revision``, the
    exact ``record_text`` to correct, and ``repaired_text``. A repair is valid if ``repaired_text``
    parses as a single valid record against the file's header. Every quarantined copy of a record
    uses its valid repair with the lowest id. Repairs for revisions that are not loaded are ignored.

    Repaired rows are stored with their original text to track which copies have been applied.
    Replay is therefore idempotent: rerunning after an interruption or a quarantine refresh
    appends only the missing rows.
    """
    spark, loaded_months = tables.spark, tables.held()
    months_by_layout = defaultdict(list)
    for month in loaded_months:
        months_by_layout[Layout.from_schema(month.schema)].append(month)

    def read_repaired_keys() -> DataFrame:
        original_records = tables.repaired_records(loaded_months).withColumnRenamed(
            REPAIR_OF, "record_text"
        )
        return join_lookup(
            original_records, _loaded_revisions_df(tables, loaded_months), MONTH_KEY
        ).select(*_RECORD_KEY)

    with scratch_tables(spark) as materialize:
        quarantined = read_current(spark, quarantine_table)
        pending = materialize(
            quarantined.select(*_RECORD_KEY).exceptAll(read_repaired_keys())
        )
        run_concurrently(
            spark,
            partial(_append_repaired_rows, tables, pending, repairs),
            months_by_layout.items(),
        )

        repaired_keys = read_repaired_keys().distinct()
        affected_months = (
            quarantined.join(repaired_keys, _RECORD_KEY, "left_semi")
            .select(*MONTH_KEY)
            .distinct()
        )
        if months := affected_months.collect():
            months_df = create_local_df(spark, months, MONTH_SCHEMA)
            unrepaired = join_lookup(quarantined, months_df, MONTH_KEY).join(
                repaired_keys, _RECORD_KEY, "left_anti"
            )
            replace_partitions(
                materialize(unrepaired),
                quarantine_table,
                [month.asDict() for month in months],
            )


def _append_repaired_rows(
    tables: MonthlyTables,
    waiting: DataFrame,
    repairs: DataFrame,
    group: tuple[Layout, Sequence[LoadedMonth]],
) -> None:
    layout, months = group
    valid_repairs = (
        join_lookup(
            repairs, _loaded_revisions_df(tables, months), _FILE_KEY, "left_semi"
        )
        .withColumn("record", F.col("repaired_text"))
        .filter(is_single_record("record") & layout.is_good())
    )
    first_repair = F.min(F.struct("repair_id", "record")).record.alias("record")
    records = waiting.join(
        valid_repairs.groupBy(*_RECORD_KEY).agg(first_repair), _RECORD_KEY
    )
    columns = (*layout.values(), f"record_text AS {REPAIR_OF}", *MONTH_KEY)
    tables.add_repaired(with_fields(records).selectExpr(*columns))


def _loaded_revisions_df(
    tables: MonthlyTables, loaded_months: Sequence[LoadedMonth]
) -> DataFrame:
    rows = [(*loaded.month, loaded.revision) for loaded in loaded_months]
    return create_local_df(tables.spark, rows, f"{MONTH_SCHEMA}, revision bigint")
