"""Lenient type coercion for ingestion: unparseable values become null instead of raising."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripflow.functions.names import as_column, quote_name, quote_value
from tripflow.functions.predicates import is_finite, timestamp_ntz_literal

# Strings treated as null, matching the defaults of pandas' CSV reader.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

INTEGER_PATTERN = r"\A *[+-]?\d+ *\z"
DECIMAL_PATTERN = r"\A *[+-]?(?=\.?\d)\d*+\.?\d*+(?:[eE][+-]?\d+)? *\z"
INFINITY_PATTERN = r"\A *[+-]?(?i:inf|infinity) *\z"
# Group 1 captures the timestamp without its time zone offset.
ISO_TIMESTAMP_PATTERN = (
    r"\A *((?!0000)\d\d\d\d-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?|(?= *\z)))"
    r"(?:Z|[+-]\d\d:\d\d)? *\z"
)


def null_if_missing(column: str, null_tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """Replace exact matches of ``null_tokens`` with null (case- and whitespace-sensitive)."""
    identifier = quote_name(column)
    return F.expr(
        f"IF({identifier} IN ({', '.join(map(quote_value, null_tokens))}), NULL, {identifier})"
    )


def parse_timestamp(cell: Column | str, extra_formats: Sequence[str] = ()) -> Column:
    """Parse a string as ``timestamp_ntz``, trying ISO 8601, then each given Spark datetime pattern.

    Time zone offsets are dropped without shifting the time, and the session time zone is ignored.
    """
    text = as_column(cell)
    # Null out non-matching values first: a failed cast is far more expensive than a skipped one.
    iso = F.nullif(
        F.regexp_extract(text, ISO_TIMESTAMP_PATTERN, 1), F.lit("")
    ).try_cast("timestamp_ntz")
    return F.coalesce(iso, *(_parse_format(text, pattern) for pattern in extra_formats))


def timestamp_ntz_from_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a ``timestamp_ntz`` in UTC."""
    return F.timestamp_add("MICROSECOND", micros, timestamp_ntz_literal("1970-01-01"))


def parse_integer(cell: Column | str) -> Column:
    """Parse an integer-valued decimal, such as ``7.0`` or ``1e2``, as a bigint.

    A value is accepted only if rounding leaves its significant digits unchanged. This preserves
    the precision of long IDs and rejects any nonzero fractional part, however small.
    """
    text = as_column(cell).cast("string")
    digits = _significant_digits(text)
    rounded = text.try_cast("decimal(38, 0)").cast("string")
    return (
        F.when(text.rlike(INTEGER_PATTERN), text)
        .when(~text.rlike(DECIMAL_PATTERN), None)
        .when(digits == "", "0")
        # Check the range first: rounding a number with a huge exponent is prohibitively slow.
        .when(~F.abs(text.try_cast("double")).between(1, 1e19), None)
        .when(digits == _significant_digits(rounded), rounded)
        .try_cast("bigint")
    )


def finite_number(cell: Column | str) -> Column:
    """Cast a number or numeric string to double; invalid and non-finite values become null."""
    value = as_column(cell)
    has_valid_format = (F.typeof(value) != "string") | value.cast("string").rlike(
        DECIMAL_PATTERN
    )
    number = value.try_cast("double")
    return F.when(has_valid_format & is_finite(number), number)


def _significant_digits(number: Column) -> Column:
    return F.regexp_extract(
        F.replace(number, F.lit(".")), r"\A *[+-]?0*+(\d*[1-9]|)", 1
    )


def _parse_format(text: Column, pattern: str) -> Column:
    # Parse as UTC, because the session time zone would shift timestamps that fall in a DST gap.
    instant = F.try_to_timestamp(
        F.concat(F.trim(text), F.lit(" Z")), F.lit(f"{pattern} X")
    )
    timestamp = timestamp_ntz_from_micros(F.unix_micros(instant))
    return F.when(F.year(timestamp).between(1, 9999), timestamp)
