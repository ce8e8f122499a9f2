"""Resample sources to target weights using Poisson replication in pure Spark SQL."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.columns import nest_row, let, prefix_scan, text_or_empty, unnest_row
from tripflow.llm.weights import get_source_weight, source_key
from tripflow.scratch import join_on_skewed_key, saved, scratch_tables

# Counts more than this many standard deviations from the mean have probability below 2**-53.
TAIL_DEVIATIONS = 9
TAIL_MARGIN = 20


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Upsample or downsample documents so that each ``source`` has its target share of the text.

    ``weights`` sets the targets; unlisted sources get zero weight. By default, each weight is the
    source's size to the power ``1 / temperature``, which upweights small sources. Size is the
    character count plus one per document. The expected output size is ``epochs`` times that of
    ``docs``, which determines each source's ``repetition_rate``. A document's number of ``copies``
    is drawn from a Poisson distribution with that mean, by applying the inverse CDF to a hash of
    its id, its text and ``seed``.

    Each copy is a row with the columns of ``docs`` plus ``repetition_rate``, ``copies``,
    ``target_weight``, ``copy_no`` (zero-based) and ``shuffle_key``, the global sort key. Existing
    columns with those names are overwritten. The result is independent of partitioning, so
    retried tasks produce the same rows.

    A null source is its own source, keyed by ``None`` in ``weights``. Null text is treated as
    empty, and a null id is omitted from the hash. Duplicate rows draw the same count and are each
    replicated. The result is empty if the input is empty or none of its sources has a weight.
    """
    rates = repetition_rates(docs, weights, temperature, epochs)
    nested_df = nest_row(
        docs, source_key=source_key(), draw=F.xxhash64(F.lit(seed), "doc_id", "text")
    )
    uniform = F.shiftrightunsigned("draw", 11) / 2.0**53
    num_copies = F.col("least_count") + F.size(
        F.filter("cumulative", lambda p: p <= uniform)
    )
    replicated_df = (
        join_on_skewed_key(nested_df, rates, "source_key")
        .withColumn("copies", num_copies)
        .withColumn(
            "copy_no",
            F.explode(F.expr("if(copies > 0, sequence(0, copies - 1), NULL)")),
        )
        .withColumn("shuffle_key", F.xxhash64("draw", "copy_no"))
        # Salt the sort key so that heavily duplicated rows can be split across partitions.
        .withColumn("origin", F.spark_partition_id())
        .orderBy("shuffle_key", "origin")
    )
    added_cols = (
        "target_weight",
        "repetition_rate",
        "copies",
        "copy_no",
        "shuffle_key",
    )
    return unnest_row(replicated_df, **{name: F.col(name) for name in added_cols})


def repetition_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None,
    temperature: float,
    epochs: float,
) -> DataFrame:
    """Return the repetition rate and Poisson CDF (``cumulative``) of each weighted source."""
    if not (temperature > 0 and 0 < epochs < math.inf):
        raise ValueError("temperature and epochs must be positive")
    with scratch_tables(docs.sparkSession) as checkpoint:
        size = F.sum(F.length(text_or_empty()) + 1).alias("size")
        source_sizes = checkpoint(
            docs.groupBy(source_key().alias("source_key")).agg(size)
        )
        total_size, max_size = source_sizes.agg(F.sum("size"), F.max("size")).first()
        scaled_size = F.pow(F.col("size") / (max_size or 1), 1 / temperature)
        weight = (
            scaled_size
            if weights is None
            else get_source_weight(F.col("source_key.source"), weights)
        )
        weighted_sources = source_sizes.withColumn("weight", weight).filter(
            F.col("weight") > 0
        )
        target_weight = _normalise_weights(weighted_sources)
        rate = target_weight * epochs * (total_size or 0) / F.col("size")
        half_width = TAIL_DEVIATIONS * F.sqrt(rate) + TAIL_MARGIN
        min_count = F.greatest(F.floor(rate - half_width), F.lit(0))
        max_count = F.ceil(rate + half_width)
        return saved(
            weighted_sources.select(
                "source_key",
                target_weight.alias("target_weight"),
                rate.alias("repetition_rate"),
                min_count.alias("least_count"),
                _poisson_cdf(rate, F.sequence(min_count, max_count)).alias(
                    "cumulative"
                ),
            )
        )


def _normalise_weights(sources: DataFrame) -> Column:
    """Scale weights to sum to 1, using a decimal sum because a double sum depends on row order."""
    relative_weight = F.col("weight") / (sources.agg(F.max("weight")).first()[0] or 1)
    total = sources.agg(F.sum(relative_weight.cast("decimal(28, 18)"))).first()[0]
    return relative_weight / float(total or 1)


def _poisson_cdf(rate: Column, counts: Column) -> Column:
    """Compute the CDF from p(k) / p(k - 1) = rate / k, as exp(-rate) underflows for large rates."""
    log_ratios = F.transform(
        counts, lambda k, i: F.when(i == 0, 0.0).otherwise(F.log(rate / k))
    )
    unscaled_cdf = prefix_scan(
        F.transform(prefix_scan(log_ratios), lambda log_mass: F.exp(log_mass))
    )
    return let(
        unscaled_cdf,
        lambda sums: F.transform(sums, lambda p: p / F.element_at(sums, -1)),
    )
