"""Distributed deficit round-robin scheduling; no single task holds the whole queue table.

A queue with initial deficit ``d`` has emitted ``floor(r * quantum + d)`` tokens after ``r`` rounds,
so its token ``k`` has virtual finish time ``(k - d) / quantum``. Tokens are emitted in that order.
Rounds are partitioned into *epochs* with a bounded token count, each sorted independently.

Initial deficits are spread evenly between 0 and 1. If all were 0, thousands of queues with the same
low weight would be scheduled together and fill entire windows, starving the high-weight queues.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tripflow.scratch import CheckpointFn, broadcast_if_small

EPOCH_TOKENS = 2**18
TOKENS_PER_TASK = 2**25
# The fractional parts of its multiples form a low-discrepancy sequence.
GOLDEN_RATIO = (5**0.5 - 1) / 2

_PARTS_SCHEMA = "queue bigint, quantum double, deficit double, first bigint, end bigint, epoch bigint"


def with_queue_ids(sorted_df: DataFrame, checkpoint: CheckpointFn) -> DataFrame:
    """Add a zero-based row number to a sorted DataFrame as the ``queue`` column."""
    id_cols = {
        "part": F.spark_partition_id(),
        "row_id": F.monotonically_increasing_id(),
    }
    rows = checkpoint(sorted_df.withColumns(id_cols))
    partitions = rows.groupBy("part").agg(
        F.count("*").alias("rows"), F.min("row_id").alias("first_id")
    )
    offset = _exclusive_cumsum("rows", Window.orderBy("part")) - F.col("first_id")
    joined = rows.join(
        F.broadcast(partitions.select("part", offset.alias("shift"))), "part"
    )
    return checkpoint(
        joined.select(
            *sorted_df.columns, (F.col("row_id") + F.col("shift")).alias("queue")
        )
    )


def turns(queues: DataFrame, window_tokens: int, checkpoint: CheckpointFn) -> DataFrame:
    """Assign token ranges of each ``queue`` to windows, based on its ``size`` and ``weight``.

    Zero-weight queues are scheduled last, with equal quanta.
    """
    max_weight, total_tokens = queues.agg(F.max("weight"), F.sum("size")).first()
    num_partitions = max(
        queues.sparkSession.sparkContext.defaultParallelism,
        total_tokens // TOKENS_PER_TASK,
    )
    relative_weight = F.col("weight") / (max_weight or 1)
    queues = queues.select(
        "queue",
        "size",
        (relative_weight == 0).alias("waits"),
        F.when(relative_weight == 0, 1.0).otherwise(relative_weight).alias("quantum"),
        (F.col("queue") * GOLDEN_RATIO % 1).alias("deficit"),
    )
    segment_starts = F.sequence(F.lit(0), F.col("size") - 1, F.lit(EPOCH_TOKENS))
    segments = checkpoint(
        queues.withColumn("first", F.explode(segment_starts))
        .withColumn("end", F.least(F.col("first") + EPOCH_TOKENS, "size"))
        .repartition(num_partitions, "queue", "first")
        .mapInArrow(
            partial(_split_at_epochs, scale=_epoch_scale(queues)), _PARTS_SCHEMA
        )
    )
    epochs = segments.groupBy("epoch").agg(
        F.sum(F.col("end") - F.col("first")).alias("tokens")
    )
    epochs = checkpoint(
        epochs.select(
            "epoch",
            _exclusive_cumsum("tokens", Window.orderBy("epoch")).alias("filled"),
        )
    )
    scheduled = (
        segments.join(broadcast_if_small(epochs), "epoch")
        .repartition(num_partitions, "epoch")
        .groupBy("epoch")
        .applyInArrow(
            lambda epoch: _schedule_epoch(epoch, window_tokens),
            "sequence_id bigint, queue bigint, first bigint, tokens bigint",
        )
    )
    # A window can span multiple epochs, so merge its ranges per queue.
    merged = scheduled.groupBy("sequence_id", "queue").agg(
        F.min("first").alias("turn_start"), F.sum("tokens").alias("tokens")
    )
    offset = _exclusive_cumsum(
        "tokens", Window.partitionBy("sequence_id").orderBy("queue")
    )
    end = F.col("turn_start") + F.col("tokens")
    return merged.withColumns({"turn_offset": offset, "turn_end": end}).drop("tokens")


def _exclusive_cumsum(value_col: str, order: WindowSpec) -> Column:
    running_window = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum(value_col).over(running_window) - F.col(value_col)


def _epoch_scale(queues: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return breakpoints mapping rounds to epochs; epochs span more rounds as queues drain."""
    drain_round = F.pow(2, F.ceil(F.log2(F.col("size") / F.col("quantum")))).alias(
        "dry_by"
    )
    end_rounds, quanta = np.array(
        sorted(queues.groupBy(drain_round).sum("quantum").collect())
    ).T
    rounds = np.append(0, end_rounds)
    max_per_round = quanta[::-1].cumsum()[::-1]
    return rounds, np.append(
        0, np.ceil(np.diff(rounds) * max_per_round / EPOCH_TOKENS).cumsum()
    )


def _expand_tokens(
    segments: pa.RecordBatch | pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each token's segment row index, index within its queue and virtual finish time."""
    start, end, quantum, deficit = (
        segments[name].to_numpy() for name in ("first", "end", "quantum", "deficit")
    )
    row_idx = np.repeat(np.arange(len(start)), end - start)
    token_idx = np.arange(len(row_idx)) + (end - (end - start).cumsum())[row_idx]
    return row_idx, token_idx, (token_idx + 1 - deficit[row_idx]) / quantum[row_idx]


def _split_at_epochs(
    batches: Iterator[pa.RecordBatch], scale: tuple[np.ndarray, np.ndarray]
) -> Iterator[pa.RecordBatch]:
    rounds, epochs = scale
    for batch in batches:
        cumulative_tokens = (
            batch["end"].to_numpy() - batch["first"].to_numpy()
        ).cumsum()
        for offset, count in zip(
            *_find_runs(cumulative_tokens // EPOCH_TOKENS), strict=True
        ):
            segments = batch.slice(offset, count)
            row_idx, token_idx, finish_time = _expand_tokens(segments)
            epoch_offset = np.asarray(segments["waits"])[row_idx] * int(epochs[-1] + 1)
            epoch = (
                np.interp(finish_time, rounds, epochs).astype(np.int64) + epoch_offset
            )
            starts, lengths = _find_runs(row_idx, epoch)
            queues = segments.select(["queue", "quantum", "deficit"]).take(
                row_idx[starts]
            )
            yield pa.record_batch(
                [
                    *queues.columns,
                    token_idx[starts],
                    token_idx[starts] + lengths,
                    epoch[starts],
                ],
                names=[*queues.schema.names, "first", "end", "epoch"],
            )


def _schedule_epoch(epoch: pa.Table, window_tokens: int) -> pa.Table:
    segments = epoch.sort_by([("queue", "ascending"), ("first", "ascending")])
    row_idx, token_idx, finish_time = _expand_tokens(segments)
    position = np.empty_like(row_idx)
    position[np.argsort(finish_time, kind="stable")] = segments["filled"][
        0
    ].as_py() + np.arange(len(row_idx))
    sequence_id = position // window_tokens
    starts, lengths = _find_runs(row_idx, sequence_id)
    return pa.table(
        [
            sequence_id[starts],
            segments["queue"].take(row_idx[starts]),
            token_idx[starts],
            lengths,
        ],
        names=["sequence_id", "queue", "first", "tokens"],
    )


def _find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal keys. Keys must be non-negative."""
    starts = np.flatnonzero(np.diff(keys, prepend=-1).any(axis=0))
    return starts, np.diff(starts, append=len(keys[0]))
