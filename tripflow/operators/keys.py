"""Filter the rows of one table by the keys present in another."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.predicates import isin_null_safe
from tripflow.operators.joins import join_lookup

MAX_LISTED_KEYS = 1000


class KeySet:
    """The distinct values of a DataFrame column, including null.

    Up to ``max_listed`` keys, such as a few monthly file names, become a literal filter that can
    be pushed down to the file scan. Larger key sets use a join, with the same result.
    """

    def __init__(
        self, df: DataFrame, column: str, max_listed: int = MAX_LISTED_KEYS
    ) -> None:
        self._column = column
        self._keys = df.select(column).distinct()
        first_keys = [row[0] for row in self._keys.take(max_listed + 1)]
        self._listed = first_keys if len(first_keys) <= max_listed else None

    def rows_in(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key is in the set."""
        if self._listed is None:
            return self._join(df, "left_semi")
        return df.filter(isin_null_safe(self._column, self._listed))

    def rows_not_in(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key is not in the set."""
        if self._listed is None:
            return self._join(df, "left_anti")
        return df.filter(~isin_null_safe(self._column, self._listed).eqNullSafe(True))

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        # Wrap the key in a struct to make the join null-safe.
        join_key = F.struct(self._column).alias("_key")
        joined = join_lookup(
            df.select("*", join_key), self._keys.select(join_key), "_key", how
        )
        return joined.drop("_key")
