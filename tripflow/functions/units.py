"""Column expressions for monetary amounts and byte sizes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripflow.functions.names import as_column
from tripflow.functions.predicates import is_finite

BYTES_PER_MIB = 1024 * 1024


def cents(amount: Column | str) -> Column:
    """Convert an amount to whole cents, rounding half away from zero; null if it is not finite.

    The result is a double. Integer-valued doubles sum exactly in any order up to 2**53 cents and,
    unlike integers or decimals, do not overflow on outlier fares. The slower decimal rounding
    runs only for amounts with fractional cents.
    """
    value = as_column(amount)
    nearest = F.rint(value * 100)
    rounded = F.when(nearest / 100 == value, nearest).otherwise(
        F.rint(F.round(value, 2) * 100)
    )
    return F.when(is_finite(value), rounded)


def sum_money(amount: Column | str) -> Column:
    """Sum amounts as whole cents and convert to currency units; null if no amount is finite."""
    return F.sum(cents(amount)) / 100


def mebibytes(size: Column | str) -> Column:
    """Convert bytes to MiB, rounded to two decimal places."""
    return F.round(as_column(size) / BYTES_PER_MIB, 2)
