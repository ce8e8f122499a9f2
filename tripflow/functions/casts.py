"""Lossless casts for stored data, which fail rather than alter a value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField

from tripflow.functions.names import quote_name


def cast_lossless(field: StructField, target_type: DataType) -> Column:
    """Cast a column to ``target_type``, failing the job if any value does not round-trip."""
    value = F.col(quote_name(field.name))
    is_lossless = value.try_cast(target_type).try_cast(field.dataType).eqNullSafe(value)
    error_prefix = F.lit(
        f"{field.name} is stored as {target_type.simpleString()}, which cannot hold "
    )
    error = F.raise_error(F.concat(error_prefix, value.cast("string")))
    return F.when(is_lossless, value.cast(target_type)).otherwise(error)
