"""Sampling of labelled training data for the quality classifiers."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.columns import text_or_empty
from tripflow.llm.text import utf8_values
from tripflow.scratch import scratch_tables


@dataclass(frozen=True)
class Sample:
    """Untruncated UTF-8 texts and their binary quality labels (1 = good, 0 = bad)."""

    texts: list[bytes]
    labels: np.ndarray


def sample_labelled_documents(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 4000,
    max_bytes: int = 16 * 1024 * 1024,
) -> Sample:
    """Sample up to ``max_rows`` documents, at most ``max_bytes`` in total, with ``quality`` labels.

    Sampling is deterministic, by hash of ``doc_id``, and texts are never truncated. Labels other
    than 0 and 1, null ids and ids with conflicting labels are excluded. Documents are deduplicated
    by id, keeping the lexicographically smallest text. Null text is treated as empty.
    """
    sort_keys = F.xxhash64("doc_id"), "doc_id"
    sampled_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .filter(F.col("label").isin(0, 1))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(*sort_keys)
        .limit(max_rows)
    )
    candidates = (
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .withColumns({"size": F.octet_length("text"), "rank": sort_keys[0]})
        .filter(F.col("size") <= max_bytes)
    )
    with scratch_tables(docs.sparkSession) as checkpoint:
        candidates = checkpoint(candidates)
        # Shuffle only the sizes to a single partition; the texts could far exceed ``max_bytes``.
        cumulative_bytes = (
            F.sum("size").over(Window.orderBy(*sort_keys)).alias("so_far")
        )
        selected_ids = candidates.select("doc_id", cumulative_bytes).filter(
            F.col("so_far") <= max_bytes
        )
        rows = candidates.join(
            F.broadcast(selected_ids), "doc_id", "left_semi"
        ).toArrow()
    rows = rows.sort_by([("rank", "ascending"), ("doc_id", "ascending")])
    return Sample(list(utf8_values(rows["text"])), rows["label"].to_numpy())


def sigmoid(logits: np.ndarray | float) -> np.ndarray | float:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
