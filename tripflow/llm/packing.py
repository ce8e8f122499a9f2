"""Pack documents into fixed-size token windows, each with the target mix of sources.

Each source is a queue of documents, scheduled by deficit round-robin: in each round a queue
receives a quantum proportional to its weight, emits as many whole tokens as its credit allows, and
carries over the remainder as its deficit. The emitted tokens fill consecutive windows.

Deficits are never reset, so after ``r`` rounds a queue has emitted ``floor(r * quantum)`` tokens,
capped at its size. Any task can therefore compute the deficits at the start of any window, and
the windows across all partitions exactly match those of a single sequential scheduler. When there
are too many queues for each task to hold in memory, ``queue_table`` schedules them from a table.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from os import PathLike

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm import queue_table
from tripflow.llm.text import broadcast_function, slice_batches
from tripflow.llm.tokens import Encoder
from tripflow.llm.weights import get_source_weight, source_key
from tripflow.scratch import CheckpointFn, broadcast_if_small, saved, scratch_tables
from tripflow.session import create_local_df

# Quanta are multiples of this fraction of a token, so floating-point sums are exact.
MIN_QUANTUM = 2.0**-24
WINDOWS_PER_TASK = 100_000
# The range join of documents to scheduler turns splits each queue into bins of 2**10 tokens.
STRETCH_BITS = 10
ID_BYTES = 4


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | PathLike,
    end_id: int,
    window_tokens: int = 4096,
    weights: Mapping[str | None, float] | None = None,
    max_queues: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Split all documents into pieces that fill token windows; only the last window can be short.

    Returns one row per piece: ``doc_id``, ``source``, ``copy_no``, ``doc_tokens`` (including
    ``end_id``), ``start`` and ``length`` in the document, ``sequence_id`` and ``offset`` in the
    window, and ``token_ids`` as little-endian uint32. The result is independent of partitioning.

    Until a source is exhausted, its token count in every window is within two of its share of
    ``weights``; its share is then redistributed to the others. Sources without a weight come last.
    Weights default to the source sizes, the only mix that exhausts no source early. ``seed``
    shuffles each queue.

    Each source has its own queue, quantum and deficit. Scheduling is in memory for up to
    ``max_queues`` sources and table-based beyond that. With many sources, each stays within one
    token of its accrued credit, but rounding errors accumulate, so a heavily weighted source can
    miss its share of a window by more than two tokens.

    Null or empty text is encoded as just ``end_id``, and long texts span multiple windows. Null
    ids are kept, and the null source is keyed by ``None`` in ``weights``. Duplicate rows are each
    packed at independent positions, with ``copy_no`` 0, 1, ... Other columns are ignored, and
    empty input gives empty output.
    """
    if window_tokens < 1 or max_queues < 1:
        raise ValueError("window_tokens and max_queues must be positive")
    encoder = Encoder(tokenizer_file, end_id)
    tokens_df = saved(_tokenize(docs, encoder))
    with scratch_tables(docs.sparkSession) as checkpoint:
        queued_docs, turns = _schedule_queues(
            tokens_df.drop("ids"), weights, max_queues, window_tokens, checkpoint
        )
        boundaries = saved(
            _compute_piece_boundaries(
                _with_queue_offsets(queued_docs, seed, checkpoint), turns
            )
        )
    doc_cols = ("doc_id", "source", "copy_no", "doc_tokens")
    joined_df = tokens_df.join(boundaries.hint("shuffle_hash"), "row_no").select(
        *doc_cols, "pieces", "ids"
    )
    schema_df = joined_df.select(
        *doc_cols, F.inline("pieces"), F.col("ids").alias("token_ids")
    )
    return joined_df.mapInArrow(
        partial(_split_token_ids, dtype=encoder.dtype), schema_df.schema
    )


def assemble_windows(
    pieces: DataFrame, window_tokens: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Return one row per window: padded ``token_ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    )
    windows = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    ids = F.aggregate("pieces.token_ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    padding = F.lit(pad_id.to_bytes(ID_BYTES, "little"))
    return windows.select(
        "sequence_id",
        "n_tokens",
        F.rpad(ids, window_tokens * ID_BYTES, padding).alias("token_ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


@dataclass(frozen=True)
class DeficitRoundRobin:
    """Scheduler for queues that hold ``sizes`` tokens and receive ``quanta`` per round."""

    sizes: np.ndarray
    quanta: np.ndarray
    window_tokens: int

    @classmethod
    def of(
        cls, sizes: list[int], weights: list[float], window_tokens: int
    ) -> DeficitRoundRobin:
        """Build a scheduler whose largest quantum is one token, for the finest interleaving."""
        relative_weights = np.array(weights, float) / (max(weights) or 1)
        quanta = np.maximum(np.round(relative_weights / MIN_QUANTUM), 1) * MIN_QUANTUM
        return cls(np.array(sizes, np.int64), quanta, window_tokens)

    @property
    def windows(self) -> int:
        return -(-int(self.sizes.sum()) // self.window_tokens)

    def sent_before(self, window_ids: np.ndarray) -> np.ndarray:
        """Count the tokens emitted by each queue (columns) before each window (rows) starts."""
        window_starts = (window_ids * self.window_tokens)[:, None]
        rounds = np.zeros(window_starts.shape)
        for power in reversed(
            range(int((self.sizes / self.quanta).max()).bit_length())
        ):
            candidate = rounds + 2.0**power
            rounds = np.where(
                self._sent(candidate).sum(1, keepdims=True) <= window_starts,
                candidate,
                rounds,
            )
        # The window starts partway through the next round, after the first queues' turns.
        sent = self._sent(rounds)
        pending = self._sent(rounds + np.maximum(np.spacing(rounds), 1)) - sent
        remaining = (
            window_starts - sent.sum(1, keepdims=True) - (pending.cumsum(1) - pending)
        )
        return sent + np.clip(remaining, 0, pending)

    def turns(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Map batches of window ids to the token range that each window takes from each queue."""
        for batch in batches:
            window_ids = batch["id"].to_numpy()
            boundaries, inverse = np.unique(
                np.append(window_ids, window_ids + 1), return_inverse=True
            )
            start, end = np.split(self.sent_before(boundaries)[inverse], 2)
            offsets = (end - start).cumsum(1) - (end - start)
            nonempty = row, queue = np.nonzero(end > start)
            yield pa.record_batch(
                [
                    window_ids[row],
                    queue,
                    offsets[nonempty],
                    start[nonempty],
                    end[nonempty],
                ],
                names=["sequence_id", "queue", "turn_offset", "turn_start", "turn_end"],
            )

    def _sent(self, rounds: np.ndarray) -> np.ndarray:
        return np.minimum(rounds * self.quanta, self.sizes).astype(np.int64)


def _tokenize(docs: DataFrame, encoder: Encoder) -> DataFrame:
    ids = F.arrow_udf(broadcast_function(docs.sparkSession, encoder.encode), "binary")(
        "text"
    )
    return docs.select("doc_id", "source", ids.alias("ids")).withColumns(
        {
            "row_no": F.monotonically_increasing_id(),
            "doc_tokens": (F.length("ids") / encoder.dtype.itemsize).cast("bigint"),
            "content": F.xxhash64("source", "ids"),
        }
    )


def _schedule_queues(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None,
    max_queues: int,
    window_tokens: int,
    checkpoint: CheckpointFn,
) -> tuple[DataFrame, DataFrame]:
    """Return the documents with their source's ``queue`` id, and the turns of all queues."""
    spark = docs.sparkSession
    keyed_docs = docs.withColumn("source_key", source_key())
    size = F.sum("doc_tokens")
    weight = (
        size
        if weights is None
        else get_source_weight(F.col("source_key.source"), weights)
    )
    sources = checkpoint(
        keyed_docs.groupBy("source_key").agg(size.alias("size"), weight.alias("weight"))
    )
    sorted_sources = sources.orderBy(F.desc("weight"), "source_key")
    if sources.count() > max_queues:
        queues = queue_table.with_queue_ids(sorted_sources, checkpoint)
        queued_docs = keyed_docs.join(broadcast_if_small(queues), "source_key")
        return queued_docs, queue_table.turns(queues, window_tokens, checkpoint)

    source_rows = sorted_sources.collect()
    sizes = [row.size for row in source_rows]
    queue_weights = [row.weight for row in source_rows]
    scheduler = DeficitRoundRobin.of(sizes or [0], queue_weights or [0], window_tokens)
    queue_rows = [
        (row.source_key.source, queue) for queue, row in enumerate(source_rows)
    ]
    queues = create_local_df(spark, queue_rows, "source string, queue bigint")
    queues = queues.select(source_key().alias("source_key"), "queue")
    num_partitions = max(
        spark.sparkContext.defaultParallelism, scheduler.windows // WINDOWS_PER_TASK
    )
    turns = spark.range(0, scheduler.windows, 1, num_partitions).mapInArrow(
        scheduler.turns,
        "sequence_id bigint, queue bigint, turn_offset bigint, turn_start bigint, turn_end bigint",
    )
    return keyed_docs.join(F.broadcast(queues), "source_key"), turns


def _with_queue_offsets(
    queued_docs: DataFrame, seed: int, checkpoint: CheckpointFn
) -> DataFrame:
    """Add ``doc_start``, each document's token offset in its queue.

    The prefix sum runs within about sqrt(n) blocks per queue and then over the block totals, so
    no single task processes a whole source.
    """
    distinct_df = queued_docs.groupBy("queue", "doc_id", "content", "doc_tokens").agg(
        F.min("row_no").alias("row_no"), F.count("*").alias("copies")
    )
    copies_df = distinct_df.withColumn(
        "copy_no", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    )
    shuffle_key = F.xxhash64(F.lit(seed), "doc_id", "content", "copy_no")
    ranked_df = checkpoint(copies_df.withColumn("rank", shuffle_key))
    block_bits = max(ranked_df.count().bit_length() // 2, 1)
    blocked_df = ranked_df.withColumn("block", F.shiftright("rank", 64 - block_bits))

    def sum_preceding_tokens(partition_cols: list[str], *order_cols: str) -> Column:
        window_spec = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        window_spec = window_spec.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.sum("doc_tokens").over(window_spec) - F.col("doc_tokens")

    block_keys = ["queue", "block"]
    block_totals = blocked_df.groupBy(*block_keys).agg(
        F.sum("doc_tokens").alias("doc_tokens")
    )
    block_starts = block_totals.select(
        *block_keys, sum_preceding_tokens(["queue"], "block").alias("block_start")
    )
    offset_in_block = sum_preceding_tokens(
        block_keys, "rank", "doc_id", "content", "copy_no"
    )
    return blocked_df.join(block_starts, block_keys).withColumn(
        "doc_start", F.col("block_start") + offset_in_block
    )


def _compute_piece_boundaries(docs: DataFrame, turns: DataFrame) -> DataFrame:
    """Compute each document's ``pieces`` by intersecting its token range with its queue's turns."""

    def explode_bins(df: DataFrame, start: Column, end: Column) -> DataFrame:
        first_bin = F.shiftright(start, STRETCH_BITS)
        last_bin = F.shiftright(end - 1, STRETCH_BITS)
        return df.withColumn("stretch", F.explode(F.sequence(first_bin, last_bin)))

    doc_start = F.col("doc_start")
    doc_end = F.col("doc_start") + F.col("doc_tokens")
    start = F.greatest(doc_start, "turn_start")
    end = F.least(doc_end, "turn_end")
    piece = F.struct(
        (start - doc_start).alias("start"),
        (end - start).alias("length"),
        "sequence_id",
        (F.col("turn_offset") + start - F.col("turn_start")).alias("offset"),
    )
    # Force a sort-merge join: the planner estimates one turn per window and would broadcast them.
    turns = explode_bins(turns, F.col("turn_start"), F.col("turn_end")).hint("merge")
    return (
        explode_bins(docs, doc_start, doc_end)
        .join(turns, ["queue", "stretch"])
        .filter((start < end) & (F.shiftright(start, STRETCH_BITS) == F.col("stretch")))
        .groupBy("row_no", "copy_no")
        .agg(F.sort_array(F.collect_list(piece)).alias("pieces"))
    )


def _split_token_ids(
    batches: Iterator[pa.RecordBatch], dtype: np.dtype
) -> Iterator[pa.RecordBatch]:
    """Split token ids into one row per piece; pieces are contiguous, so only the offsets change."""
    for batch in slice_batches(batches):
        pieces = pa.RecordBatch.from_struct_array(batch["pieces"].flatten())
        parent_rows = batch.drop_columns(["pieces", "ids"]).take(
            pc.list_parent_indices(batch["pieces"])
        )
        ids = np.frombuffer(b"".join(batch["ids"].to_pylist()), dtype).astype("<u4")
        byte_offsets = (np.append(0, np.cumsum(pieces["length"])) * ID_BYTES).astype(
            np.int32
        )
        token_ids = pa.Array.from_buffers(
            pa.binary(),
            pieces.num_rows,
            [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)],
        )
        yield pa.record_batch(
            [*parent_rows.columns, *pieces.columns, token_ids],
            names=[*parent_rows.schema.names, *pieces.schema.names, "token_ids"],
        )
