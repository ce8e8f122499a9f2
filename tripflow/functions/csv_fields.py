"""Parsing and validation for the strict CSV dialect of the monthly feeds.

Fields are comma-delimited. A field that starts with a double quote is quoted: it ends at its
closing quote, escapes inner quotes by doubling them, and may contain commas and line breaks.
Spaces and backslashes are literal. Empty fields and missing trailing fields are null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripflow.functions.names import as_column

_NON_LEAP_MONTH_DAY = r"(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31"
_LEAP_YEAR = r"\d\d(?:0[48]|[2468][048]|[13579][26])|(?:[02468][048]|[13579][26])00"
_DATE = rf"(?!0000)(?:\d\d\d\d-(?:{_NON_LEAP_MONTH_DAY})|(?:{_LEAP_YEAR})-02-29)"
_DIGITS = r"-?\d{1,18}+"

# Required value format for each SQL type. Strings are unconstrained.
TYPE_PATTERNS = {
    "bigint": rf"{_DIGITS}(?:|\.0)",
    "double": r"-?(?:\d+(?:\.\d+|)|\.\d+)",
    "timestamp_ntz": rf"{_DATE} (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d",
}
VALUE_TYPES = (*TYPE_PATTERNS, "string")

_QUOTED_FIELD = r'"(?:[^"]++|"")*+"'
_TEXT_FIELD = rf'(?:(?!")[^,]*|{_QUOTED_FIELD})'


def split_fields(record: Column | str) -> Column:
    """Split a record into an array of raw fields, preserving quotes and empty fields."""
    text = as_column(record)
    field_regex = F.lit(rf",({_QUOTED_FIELD}(?=,|\z)|[^,]*+)")
    quote_aware_split = F.regexp_extract_all(F.concat(F.lit(","), text), field_regex, 1)
    return F.when(text.contains('"'), quote_aware_split).otherwise(F.split(text, ","))


def value_sql(field: str, sql_type: str = "string") -> str:
    """Build SQL to unquote and cast ``field``, a ``split_fields`` element valid for ``sql_type``.

    Returns a string rather than a Column because loads build it for every column of every header.
    """
    if sql_type not in TYPE_PATTERNS:
        unquoted = f"""replace(substr({field}, 2, length({field}) - 2), '""', '"')"""
        return f"""nullif(IF(startswith({field}, '"'), {unquoted}, {field}), '')"""
    text = f"""nullif(replace({field}, '"'), '')"""
    if sql_type == "bigint":
        text = f"substring_index({text}, '.', 1)"
    return f"CAST({text} AS {sql_type})"


def has_valid_quoting(record: Column | str) -> Column:
    """Check that every quoted field in a record is closed, with nothing after its closing quote."""
    text = as_column(record)
    return ~text.contains('"') | text.rlike(rf"\A{_TEXT_FIELD}(?:,{_TEXT_FIELD})*+\z")


def is_single_record(record: Column | str) -> Column:
    """Check that a string is non-empty and has no line breaks outside properly quoted fields."""
    field_regex = rf'(?:(?!")[^,\r\n]*|{_QUOTED_FIELD})'
    return as_column(record).rlike(rf"\A(?!\z){field_regex}(?:,{field_regex})*+\z")


def matches_schema(record: Column | str, sql_types: Sequence[str]) -> Column:
    """Check that a record has no extra fields and that each field matches its type's format.

    A single regex validates the whole record, which keeps the query plan small for wide files.
    """
    *leading, last = map(_field_pattern, sql_types)
    # Atomic groups prevent backtracking into earlier fields when a field is invalid.
    prefix = "".join(rf"(?>{pattern}(?:,|\z))" for pattern in leading)
    return as_column(record).rlike(rf"\A{prefix}{last}\z")


def has_form(value: Column, sql_type: Column) -> Column:
    """Check that a field value is null or matches the format of ``sql_type``."""
    checks = (
        F.when(sql_type == name, _full_match(value, pattern))
        for name, pattern in TYPE_PATTERNS.items()
    )
    return F.coalesce(*checks, F.lit(True))


def infer_type_index(value: Column) -> Column:
    """Return the index in ``VALUE_TYPES`` of the first matching type; ``1.0`` is a double."""
    bigint_idx, double_idx, timestamp_idx, string_idx = range(len(VALUE_TYPES))
    # Run cheap checks first, so most values need only one regex match and single digits need none.
    return (
        F.when((F.octet_length(value) == 1) & value.between("0", "9"), bigint_idx)
        .when(
            value.contains(":") & _full_match(value, TYPE_PATTERNS["timestamp_ntz"]),
            timestamp_idx,
        )
        .when(~value.contains(".") & _full_match(value, _DIGITS), bigint_idx)
        .when(_full_match(value, TYPE_PATTERNS["double"]), double_idx)
        .otherwise(string_idx)
    )


def _field_pattern(sql_type: str) -> str:
    if sql_type not in TYPE_PATTERNS:
        return _TEXT_FIELD
    return f'(?:{TYPE_PATTERNS[sql_type]}||"(?:{TYPE_PATTERNS[sql_type]})?")'


def _full_match(value: Column, pattern: str) -> Column:
    return value.rlike(rf"\A{pattern}\z")
