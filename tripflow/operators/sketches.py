"""Approximate statistics using fixed-size sketches that can be merged across tasks and files."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.predicates import is_finite

# 2**14 HyperLogLog buckets give a standard error of 0.8 percent using at most 16 KB.
SKETCH_BUCKET_BITS = 14
# The maximum rank error of a quantile is the group size divided by this value.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def build_distinct_sketches(
    df: DataFrame, group_column: str, sketch_columns: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Compute ``row_count`` and HyperLogLog sketches for each group.

    ``sketch_columns`` maps each sketch name to the columns whose distinct combinations it counts.
    A sketch skips rows with a null in any of its columns. Store the result to add new groups
    incrementally.
    """
    sketches = [
        F.hll_sketch_agg(_hash_columns(columns), SKETCH_BUCKET_BITS).alias(name)
        for name, columns in sketch_columns.items()
    ]
    return df.groupBy(group_column).agg(F.count("*").alias("row_count"), *sketches)


def estimate_distinct_counts(group_sketches: DataFrame, group_column: str) -> DataFrame:
    """Estimate distinct counts from the output of ``build_distinct_sketches``.

    Returns one row per group, plus a grand total row with a null group key.
    """
    sketch_names = [
        name
        for name in group_sketches.columns
        if name not in (group_column, "row_count")
    ]
    grand_total = group_sketches.agg(
        F.coalesce(F.sum("row_count"), F.lit(0)).alias("row_count"),
        *(F.hll_union_agg(name).alias(name) for name in sketch_names),
    )
    sketches = group_sketches.unionByName(grand_total, allowMissingColumns=True)
    return sketches.withColumns(
        {name: F.hll_sketch_estimate(name) for name in sketch_names}
    )


def compute_quantiles(
    df: DataFrame,
    group_column: str,
    measures: Sequence[str],
    quantiles: Mapping[str, float] = QUANTILES,
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Compute ``value_count`` and approximate quantiles of finite values per group and measure."""

    def summarize_measure(measure: str) -> Column:
        finite_value = F.when(is_finite(measure), F.col(measure))
        return F.struct(
            F.lit(measure).alias("measure"),
            F.count(finite_value).alias("value_count"),
            F.percentile_approx(finite_value, list(quantiles.values()), accuracy).alias(
                "estimates"
            ),
        )

    estimates = [
        F.col("estimates")[index].alias(name) for index, name in enumerate(quantiles)
    ]
    return (
        df.groupBy(group_column)
        .agg(F.array(*map(summarize_measure, measures)).alias("summaries"))
        .select(group_column, F.inline("summaries"))
        .filter(F.col("value_count") > 0)
        .select(group_column, "measure", "value_count", *estimates)
    )


def _hash_columns(columns: Sequence[str]) -> Column:
    all_non_null = F.lit(True)
    for column in columns:
        all_non_null &= F.col(column).isNotNull()
    return F.when(all_non_null, F.xxhash64(*columns))
