"""Distributed connected components for graphs with 64-bit node IDs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.scratch import broadcast_if_small, saved, scratch_tables

EDGE_SCHEMA = "node bigint, root bigint"
MAX_EDGES_IN_MEMORY = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the minimum node in its component.

    Each iteration contracts the edges within each partition into star graphs, then reassigns each
    star's members to the smallest known root of their current root. The algorithm converges when
    every node has a single root. Edges are also contracted before the shuffle, so a high-degree
    node emits only one edge per batch. Nodes that have only self-loops are omitted.
    """
    with scratch_tables(edges.sparkSession) as checkpoint:
        edges = checkpoint(edges)
        while True:
            star_edges = checkpoint(
                _contract_partitions(_contract_partitions(edges).repartition("node"))
            )
            candidate_roots = star_edges.select(
                F.explode(F.array("node", "root")).alias("node"), "root"
            )
            min_max_aggs = F.min("root").alias("least"), F.max("root").alias("most")
            roots = checkpoint(candidate_roots.groupBy("node").agg(*min_max_aggs))
            if roots.filter(F.col("least") != F.col("most")).isEmpty():
                return saved(roots.select("node", F.col("least").alias("root")))
            root_updates = roots.select(F.col("node").alias("root"), "least")
            edges = star_edges.join(broadcast_if_small(root_updates), "root").select(
                "node", "least"
            )


def with_class_ids(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Add ``class_id``, the minimum ``doc_id`` in the component of each row's ``node``."""
    members_with_roots = with_roots(members, roots)
    components = members_with_roots.groupBy("root").agg(
        F.min("doc_id").alias("class_id"), F.count("*").alias("n")
    )
    non_singletons = saved(components.filter(F.col("n") > 1).drop("n"))
    labelled = members_with_roots.join(
        broadcast_if_small(non_singletons), "root", "left"
    )
    return labelled.select(
        *members.columns, F.coalesce("class_id", "doc_id").alias("class_id")
    )


def with_roots(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Add the ``root`` of each row's ``node``; an isolated node is its own root."""
    joined = members.join(broadcast_if_small(roots), "node", "left")
    return joined.withColumn("root", F.coalesce("root", "node"))


def _contract_partitions(edges: DataFrame) -> DataFrame:
    """Contract each partition's edges, sorting first so task retries emit the same shuffle data."""
    return (
        edges.toDF("node", "root")
        .sortWithinPartitions("node", "root")
        .mapInArrow(_contract_batches, EDGE_SCHEMA)
    )


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, num_edges = [], 0
    for batch in batches:
        buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
        num_edges += batch.num_rows
        if num_edges >= MAX_EDGES_IN_MEMORY:
            yield _contract_edges(np.hstack(buffer))
            buffer, num_edges = [], 0
    if num_edges:
        yield _contract_edges(np.hstack(buffer))


def _contract_edges(edges: np.ndarray) -> pa.RecordBatch:
    """Connect each node directly to the minimum node of its component within ``edges``."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    root = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
    is_non_root = root != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[is_non_root], "root": nodes[root[is_non_root]]}
    )
