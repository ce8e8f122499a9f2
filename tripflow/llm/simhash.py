"""SimHash near-duplicate detection, using the codewords of a covering code as join keys.

The anchors are the 2**26 codewords of the length-31 Hamming code, applied to a fingerprint's low 31
bits. The code is perfect: every fingerprint is within one bit (the covering radius) of exactly one
anchor, its home anchor. Two fingerprints at Hamming distance ``d`` differ in at most ``d`` of those
bits, so each is within ``1 + d`` bits of the other's home anchor and the join misses no pairs.

For ``d = 2`` each fingerprint has 156 candidate anchors. A 63-bit code would have 652, and a
shorter code would have too few anchors for billions of documents.
"""

from __future__ import annotations

from functools import partial, reduce
from itertools import combinations, repeat
from operator import xor

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tripflow.llm.columns import nest_row, document_key, unnest_row
from tripflow.llm.components import connected_components, with_class_ids, with_roots
from tripflow.llm.text import map_texts
from tripflow.scratch import (
    broadcast_if_small,
    saved,
    scratch_tables,
    repartition_by_row_count,
)
from tripflow.session import create_local_df

HASH_SEED = 42
PARITY_BITS = 5
CODE_BITS = 2**PARITY_BITS - 1
COVERING_RADIUS = 1
# At this distance a fingerprint has 6,449 anchors and the broadcast mask table has 206,368 rows.
MAX_DISTANCE = 4
FINGERPRINTS_PER_TASK = 100_000


def simhash_components(
    docs: DataFrame, max_distance: int = 2, shingle_words: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row of ``docs``.

    Fingerprints within Hamming distance ``max_distance`` share an edge, and ``component_id`` is
    the minimum ``doc_id`` in the connected component. Fingerprints are deduplicated before
    comparison, so exact duplicates add no comparison cost.

    Null, empty or blank text has fingerprint 0 and is matched like any other. Duplicate rows are
    preserved. A null ``doc_id`` is ignored when choosing ``component_id``, which is null only if
    all ids in the component are null. Other columns are ignored. Empty input yields empty output.
    """
    fingerprints, roots = _cluster_fingerprints(docs, max_distance, shingle_words)
    members = fingerprints.select("key.doc_id", "node")
    return with_class_ids(members, roots).toDF("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, max_distance: int = 2, shingle_words: int = 3
) -> DataFrame:
    """Deduplicate ``docs`` to one row per ``simhash_components`` component, keeping all columns.

    Keeps the row with the minimum ``doc_id``, nulls last. Ties are broken by text hash and then by
    the remaining columns, so identical rows are also reduced to one.
    """
    fingerprints, roots = _cluster_fingerprints(docs, max_distance, shingle_words)
    with scratch_tables(docs.sparkSession) as checkpoint:
        members = checkpoint(
            with_roots(fingerprints, roots).groupBy("root", "key").count()
        )
        sort_key = F.struct(F.col("key.doc_id").isNull(), "key")
        components = members.groupBy("root").agg(
            F.min_by("key", sort_key).alias("leader"), F.sum("count").alias("size")
        )
        clustered = members.join(
            broadcast_if_small(checkpoint(components.filter("size > 1"))), "root"
        )
        flagged = clustered.select(
            "key", "count", (F.col("key") == F.col("leader")).alias("leads")
        )
        duplicate_keys = saved(flagged.filter("NOT leads OR count > 1"))
    rows = nest_row(docs, key=document_key())
    deduplicated = rows.join(broadcast_if_small(duplicate_keys), "key", "left_anti")
    tied_keys = duplicate_keys.filter("leads")
    if not tied_keys.isEmpty():
        tied_rows = rows.join(broadcast_if_small(tied_keys), "key", "left_semi")
        canonical_row = F.min_by("row", F.to_json("row")).alias("row")
        deduplicated = deduplicated.unionByName(
            tied_rows.groupBy("key").agg(canonical_row)
        )
    return unnest_row(deduplicated)


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a 64-bit SimHash, setting the bits set in more than half of the word shingle hashes.

    Lowercasing is ASCII-only. Text with fewer than ``shingle_words`` words forms a single shingle.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")
    return map_texts(
        partial(_compute_fingerprint, shingle_words=shingle_words), text, "bigint"
    )


def find_near_duplicate_pairs(
    fingerprints: DataFrame, max_distance: int, block_size: int = 1024
) -> DataFrame:
    """Return each pair of distinct ``fingerprint`` values within ``max_distance`` bits once.

    A pair would match at both home anchors, so only the lower one is probed. Skewed anchors are
    salted into blocks of about ``block_size`` fingerprints.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {MAX_DISTANCE}")
    anchored = _with_home_anchors(fingerprints)
    blocks = F.ceil(F.count("*") / block_size).alias("blocks")
    skewed_anchors = (
        anchored.groupBy(F.col("home").alias("anchor")).agg(blocks).filter("blocks > 1")
    )
    skewed_anchors = broadcast_if_small(saved(skewed_anchors))
    block_count = F.coalesce("blocks", F.lit(1))

    build_side = (
        anchored.select(
            F.col("home").alias("anchor"), F.col("fingerprint").alias("resident")
        )
        .join(skewed_anchors, "anchor", "left")
        .select(
            "anchor",
            F.pmod(F.xxhash64("resident"), block_count).alias("block"),
            "resident",
        )
    )
    flip_masks = _build_flip_masks(
        fingerprints.sparkSession, COVERING_RADIUS + max_distance
    )
    probe_side = (
        _with_home_anchors(
            repartition_by_row_count(fingerprints, FINGERPRINTS_PER_TASK, "fingerprint")
        )
        .join(F.broadcast(flip_masks), "syndrome")
        .withColumn("anchor", F.col("word").bitwiseXOR(F.col("flips")))
        .filter(F.col("anchor") <= F.col("home"))
        .join(skewed_anchors, "anchor", "left")
        .select(
            "anchor",
            F.explode(F.sequence(F.lit(0), block_count - 1)).alias("block"),
            F.col("fingerprint").alias("visitor"),
            (F.col("anchor") == F.col("home")).alias("at_home"),
        )
    )
    build_fingerprint = F.col("resident")
    probe_fingerprint = F.col("visitor")
    return (
        probe_side.join(build_side.hint("shuffle_hash"), ["anchor", "block"])
        .filter(
            F.bit_count(build_fingerprint.bitwiseXOR(probe_fingerprint)) <= max_distance
        )
        .filter(~F.col("at_home") | (build_fingerprint < probe_fingerprint))
        .select(build_fingerprint, probe_fingerprint)
    )


def _cluster_fingerprints(
    docs: DataFrame, max_distance: int, shingle_words: int
) -> tuple[DataFrame, DataFrame]:
    """Return each document's ``key`` and fingerprint (``node``), and the connected nodes' roots."""
    node = fingerprint("text", shingle_words).alias("node")
    fingerprints = saved(docs.select(document_key().alias("key"), node))
    with scratch_tables(docs.sparkSession) as checkpoint:
        distinct = checkpoint(
            fingerprints.select(F.col("node").alias("fingerprint")).distinct()
        )
        return fingerprints, connected_components(
            find_near_duplicate_pairs(distinct, max_distance)
        )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(words[i:] for i in range(min(shingle_words, len(words)))), strict=False
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view("<i8")[0])


def _with_home_anchors(fingerprints: DataFrame) -> DataFrame:
    """Decode each fingerprint's low bits to a codeword; syndrome ``s > 0`` flips bit ``s - 1``."""
    low_bits = F.col("fingerprint").bitwiseAND(2**CODE_BITS - 1)
    syndrome = F.lit(0)
    for parity in range(PARITY_BITS):
        parity_mask = sum(
            1 << bit for bit in range(CODE_BITS) if (bit + 1) >> parity & 1
        )
        syndrome += F.shiftleft(
            F.bit_count(low_bits.bitwiseAND(parity_mask)) % 2, parity
        )
    decoded = fingerprints.select(
        "fingerprint", low_bits.alias("word"), syndrome.alias("syndrome")
    )
    return decoded.withColumn(
        "home", F.expr("word ^ shiftright(shiftleft(1L, syndrome), 1)")
    )


def _build_flip_masks(spark: SparkSession, radius: int) -> DataFrame:
    """Build all XOR masks with at most ``radius`` set bits, keyed by the syndrome they correct."""
    rows = [
        (reduce(xor, (bit + 1 for bit in bits), 0), sum(1 << bit for bit in bits))
        for weight in range(radius + 1)
        for bits in combinations(range(CODE_BITS), weight)
    ]
    return create_local_df(spark, rows, "syndrome int, flips bigint")
