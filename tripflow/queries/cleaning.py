"""Null normalization and type coercion queries for the untyped green trips export."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tripflow.feeds import GREEN
from tripflow.functions.coercion import NULL_TOKENS, parse_integer, parse_timestamp
from tripflow.operators import cleaning
from tripflow.operators.zones import LOCATION_COLUMNS
from tripflow.queries.inputs import read_table

# Timestamp formats that some meters use in addition to ISO 8601.
METER_TIME_FORMATS = ("MM/dd/yyyy HH:mm",)

# SQL templates for parsing a string column.
ISO_TIME_SQL = r"""
CASE WHEN regexp_full_match(trim({cell}), '\d{{4}}-\d\d-\d\d'
              || '([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{{1,6}})?(Z|[+-]\d\d:\d\d)?)?')
          AND trim({cell}) NOT LIKE '0000%'
     THEN try_cast(regexp_replace(trim({cell}), '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP) END
"""
INTEGER_SQL = r"""
CASE WHEN regexp_full_match(trim({cell}), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
          AND try_cast({cell} AS DECIMAL(38, 18)) % 1 = 0
     THEN try_cast(try_cast({cell} AS DECIMAL(38, 18)) AS BIGINT) END
"""
_METER_TIME_SQL = (
    f"coalesce({ISO_TIME_SQL}, try_strptime(trim({{cell}}), '%m/%d/%Y %H:%M'))"
)

NULL_TOKENS_SQL = f"""
SELECT row_no,
       CASE WHEN COLUMNS(* EXCLUDE (row_no)) NOT IN {NULL_TOKENS}
            THEN COLUMNS(* EXCLUDE (row_no)) END
FROM green_trips_text
"""


def csv_null_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace missing-value tokens in the export with null."""
    return cleaning.null_missing_tokens(read_table(spark, data_dir, "green_trips_text"))


COERCE_DATETIMES_SQL = f"""
SELECT row_no,
       {_METER_TIME_SQL.format(cell="lpep_pickup_datetime")} AS lpep_pickup_datetime,
       {_METER_TIME_SQL.format(cell="lpep_dropoff_datetime")} AS lpep_dropoff_datetime,
       upload_date
FROM green_trips_text
"""


def coerce_datetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the export's pickup and dropoff times as timestamps; ``upload_date`` stays a string."""
    raw_df = read_table(spark, data_dir, "green_trips_text")
    parsed_df = cleaning.coerce_datetimes(raw_df, METER_TIME_FORMATS)
    return parsed_df.select(
        "row_no", GREEN.pickup_time, GREEN.dropoff_time, "upload_date"
    )


COERCE_INTEGER_KEY_SQL = f"""
SELECT row_no,
       {INTEGER_SQL.format(cell="pulocationid")} AS pulocationid,
       {INTEGER_SQL.format(cell="dolocationid")} AS dolocationid
FROM green_trips_text
"""


def coerce_integer_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coerce the export's location IDs to 64-bit integers for use as zone lookup join keys."""
    key_columns = LOCATION_COLUMNS.values()
    raw_df = read_table(spark, data_dir, "green_trips_text")
    return cleaning.coerce_integers(raw_df, *key_columns).select("row_no", *key_columns)


_LOSSES_SQL = f"""
SELECT '{{cell}}' AS column_name, count(*) AS filled_cells,
       count(*) FILTER (parsed IS NULL) AS unreadable_cells,
       min(cell) FILTER (parsed IS NULL) AS example
FROM (SELECT {{cell}} AS cell, {{value}} AS parsed FROM green_trips_text)
WHERE cell NOT IN {NULL_TOKENS}
"""
COERCION_LOSSES_SQL = " UNION ALL ".join(
    _LOSSES_SQL.format(cell=column, value=template.format(cell=column))
    for column, template in {
        "lpep_pickup_datetime": _METER_TIME_SQL,
        "lpep_dropoff_datetime": _METER_TIME_SQL,
        "pulocationid": INTEGER_SQL,
        "dolocationid": INTEGER_SQL,
    }.items()
)


def coercion_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the export's timestamps and location IDs that fail to parse, per column."""
    parse_time = partial(parse_timestamp, extra_formats=METER_TIME_FORMATS)
    parsers = {GREEN.pickup_time: parse_time, GREEN.dropoff_time: parse_time}
    parsers |= dict.fromkeys(LOCATION_COLUMNS.values(), parse_integer)
    return cleaning.coercion_losses(
        read_table(spark, data_dir, "green_trips_text"), parsers
    )
