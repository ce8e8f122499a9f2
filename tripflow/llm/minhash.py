"""MinHash fingerprinting and near-duplicate clustering over word shingles."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.columns import nest_row, document_key, let, text_or_empty, unnest_row
from tripflow.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    with_class_ids,
    with_roots,
)
from tripflow.llm.text import (
    map_texts,
    ngram_hashes,
    map_distinct,
    utf8_values,
    word_hashes,
)
from tripflow.scratch import CheckpointFn, broadcast_if_small, saved, scratch_tables

VALUE_BYTES = 4
SHINGLE_BATCH_SIZE = 1024
# Per-row overhead added to each candidate's text size, so blocks of tiny texts stay bounded too.
ROW_BYTES = 8192


@dataclass(frozen=True)
class MinHasher:
    """Computes MinHash signatures of ``bands * band_values`` 32-bit values.

    With the defaults, a pair with similarity 0.8 shares an LSH band with probability 0.99995.
    """

    shingle_words: int = 5
    bands: int = 25
    band_values: int = 5
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.bands, self.band_values) < 1:
            raise ValueError("shingle_words, bands and band_values must be positive")

    def shingles(self, text: bytes) -> np.ndarray:
        """Hash each word n-gram after ASCII lowercasing; a short or empty text is one shingle."""
        words = word_hashes(text.lower().split())
        return ngram_hashes(words, min(self.shingle_words, len(words)))

    def signature(self, text: Column | str) -> Column:
        """Return the binary signature: the minimum shingle hash under each permutation."""
        return map_texts(self._signature, text, "binary")

    def signatures(self, texts: Column) -> Column:
        """Return signatures for an array of texts, hashing each distinct text once per batch."""

        def compute_signatures(distinct_texts: pa.Array) -> pa.Array:
            return pa.array(
                map(self._signature, utf8_values(distinct_texts)), pa.binary()
            )

        def process_batch(text_lists: pa.Array) -> pa.Array:
            flat_signatures = map_distinct(
                compute_signatures, text_lists.values.fill_null("")
            )
            return pa.ListArray.from_arrays(text_lists.offsets, flat_signatures)

        return F.arrow_udf(process_batch, "array<binary>")(texts)

    def band_keys(self, signature: Column) -> Column:
        width = self.band_values * VALUE_BYTES
        parts = (
            F.substring(signature, band * width + 1, width)
            for band in range(self.bands)
        )
        return F.array(
            *(F.xxhash64(F.lit(band), part) for band, part in enumerate(parts))
        )

    def _signature(self, text: bytes) -> bytes:
        """Compute a signature, permuting 32-bit keys by universal hashes ``a * x + b`` (odd ``a``)."""
        keys = (self.shingles(text) >> np.uint64(32)).astype(np.uint32)
        multipliers, offsets = self._permutations
        min_hashes = np.full(len(multipliers), np.iinfo(np.uint32).max, np.uint32)
        for start in range(0, len(keys), SHINGLE_BATCH_SIZE):
            permuted = multipliers * keys[start : start + SHINGLE_BATCH_SIZE]
            permuted += offsets
            np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
        return min_hashes.astype(">u4").tobytes()

    @cached_property
    def _permutations(self) -> tuple[np.ndarray, np.ndarray]:
        """Permutation coefficients, derived by hashing so stored signatures survive RNG changes."""
        seeds = [
            f"{self.seed}:{n}".encode()
            for n in range(2 * self.bands * self.band_values)
        ]
        multipliers, offsets = word_hashes(seeds).astype(np.uint32).reshape(2, -1, 1)
        return multipliers | 1, offsets


def estimated_similarity(first: Column, second: Column) -> Column:
    """Estimate Jaccard similarity as the fraction of matching values in two signatures."""

    def match_fraction(pair: Column) -> Column:
        def values_match(start: Column) -> Column:
            left, right = (
                F.substring(pair[side], start, VALUE_BYTES) for side in (0, 1)
            )
            return left == right

        starts = F.sequence(F.lit(1), F.length(pair[0]), F.lit(VALUE_BYTES))
        return F.size(F.filter(starts, values_match)) / F.size(starts)

    return let(F.array(first, second), match_fraction)


def fingerprint_texts(
    docs: DataFrame,
    compare: Mapping[str, str] | None = None,
    hasher: MinHasher = MinHasher(),
) -> DataFrame:
    """Add ``fingerprint``, the MinHash signature of the full ``text`` as lowercase hex.

    ``compare`` maps labels to other text columns. For example, ``{"draft": "draft_text"}`` adds
    ``draft_fingerprint`` and ``near_draft``, that column's estimated similarity to ``text``.

    Null text is treated as empty, and identical texts get identical fingerprints. All rows are
    kept, existing columns with the output names are overwritten, and empty input gives empty output.
    """
    compare_cols = dict(compare or {})
    nested_df = nest_row(
        docs, signatures=hasher.signatures(F.array("text", *compare_cols.values()))
    )
    signatures = F.col("signatures")
    output_cols = {"fingerprint": F.lower(F.hex(signatures[0]))}
    for position, name in enumerate(compare_cols, start=1):
        output_cols[f"{name}_fingerprint"] = F.lower(F.hex(signatures[position]))
        output_cols[f"near_{name}"] = estimated_similarity(
            signatures[0], signatures[position]
        )
    return unnest_row(nested_df, **output_cols)


def near_duplicate_classes(
    docs: DataFrame,
    threshold: float = 0.8,
    hasher: MinHasher = MinHasher(),
    block_bytes: int = 2 * 1024 * 1024,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``class_id``, the minimum id in its connected component.

    Two texts have an edge if their signatures share an LSH band and the exact Jaccard similarity
    of their shingles is at least ``threshold``. Candidate pairs are never materialised. Exact
    duplicates are merged first. Each text is then verified against the pivot (first text) of each
    of its buckets, which resolves a group of near-duplicates in linear time. Buckets that still
    contain several classes are compared in tiles of two blocks of about ``block_bytes``, so no
    edges are missed in large buckets.

    Null and blank texts form one class. Duplicate rows are preserved. A null ``doc_id`` is never
    used as a class id, so a class with only null ids has a null ``class_id``. Other columns are
    ignored, and empty input gives empty output.
    """

    def verify_tiles(tiles: DataFrame) -> DataFrame:
        groups = tiles.join(candidates, "node").groupBy("tile")
        return groups.applyInArrow(
            lambda tile: _verify_candidates(tile, hasher, threshold), EDGE_SCHEMA
        )

    keyed_docs = docs.select(document_key().alias("key"), text_or_empty().alias("text"))
    with scratch_tables(docs.sparkSession) as checkpoint:
        texts, doc_nodes = _deduplicate_texts(keyed_docs, hasher, checkpoint)
        entries = _find_shared_buckets(texts, checkpoint)
        candidates = _select_candidates(keyed_docs, texts, entries, checkpoint)
        roots = connected_components(
            verify_tiles(_build_pivot_tiles(entries, block_bytes, checkpoint))
        )
        non_pivots = with_roots(entries.filter(F.col("node") != F.col("pivot")), roots)
        extra_edges = checkpoint(
            verify_tiles(_build_unresolved_tiles(non_pivots, block_bytes, checkpoint))
        )
        if not extra_edges.isEmpty():
            roots = connected_components(roots.union(extra_edges))
    return with_class_ids(doc_nodes, roots).drop("node")


def _deduplicate_texts(
    docs: DataFrame, hasher: MinHasher, checkpoint: CheckpointFn
) -> tuple[DataFrame, DataFrame]:
    """Return a ``node`` and its ``bands`` per distinct text, and the ``doc_id`` to node mapping."""
    signatures_df = docs.select(
        "key",
        F.unhex(F.md5("text")).alias("digest"),
        (F.octet_length("text").cast("bigint") + ROW_BYTES).alias("bytes"),
        hasher.signature("text").alias("signature"),
    )
    bands = hasher.band_keys(F.col("signature"))
    bands_df = checkpoint(signatures_df.withColumn("bands", bands).drop("signature"))
    distinct_df = bands_df.groupBy("digest", "bytes").agg(
        F.min("key").alias("key"), F.first("bands").alias("bands")
    )
    texts = checkpoint(distinct_df.withColumn("node", F.monotonically_increasing_id()))
    doc_nodes = bands_df.select("key.doc_id", "digest").join(
        texts.select("digest", "node"), "digest"
    )
    return texts.drop("digest"), saved(doc_nodes.drop("digest"))


def _find_shared_buckets(texts: DataFrame, checkpoint: CheckpointFn) -> DataFrame:
    """Return one row per text and shared LSH ``bucket``, with its minimum node as ``pivot``."""
    entries = texts.select("node", "bytes", F.explode("bands").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.min("node").alias("pivot"), F.count("*").alias("n")
    )
    shared_buckets = checkpoint(buckets.filter(F.col("n") > 1).drop("n"))
    return checkpoint(entries.join(shared_buckets, "bucket"))


def _select_candidates(
    docs: DataFrame, texts: DataFrame, entries: DataFrame, checkpoint: CheckpointFn
) -> DataFrame:
    """Fetch ``text`` and ``bands`` for nodes sharing a bucket; no other text is shuffled again."""
    nodes = entries.select("node").distinct()
    candidate_keys = checkpoint(
        texts.select("key", "node").join(nodes, "node", "left_semi")
    )
    candidates = (
        docs.join(broadcast_if_small(candidate_keys), "key")
        .drop("key")
        .dropDuplicates(["node"])
    )
    return checkpoint(candidates.join(texts.select("node", "bands"), "node"))


def _build_pivot_tiles(
    entries: DataFrame, block_bytes: int, checkpoint: CheckpointFn
) -> DataFrame:
    """Build tiles that each pair a pivot with one block of the other texts in its buckets."""
    non_pivots = (
        entries.filter(F.col("node") != F.col("pivot")).drop("bucket").distinct()
    )
    num_blocks = F.ceil(F.sum("bytes") / block_bytes).alias("blocks")
    pivots = checkpoint(non_pivots.groupBy("pivot").agg(num_blocks))
    node_blocks = non_pivots.join(broadcast_if_small(pivots), "pivot").select(
        "node", "pivot", F.pmod(F.xxhash64("node"), F.col("blocks")).alias("block")
    )
    block_ids = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    tiles = node_blocks.union(
        pivots.select(F.col("pivot").alias("node"), "pivot", block_ids)
    )
    tile_key = F.array("pivot", "block")
    return tiles.select(tile_key.alias("tile"), "node", F.col("node").alias("root"))


def _build_unresolved_tiles(
    entries: DataFrame, block_bytes: int, checkpoint: CheckpointFn
) -> DataFrame:
    """Build tiles covering all pairs in a bucket, except pairs within its largest class.

    That class takes the last blocks, which are paired only with the preceding ``open`` blocks.
    """
    class_sizes = entries.groupBy("bucket", "root").agg(F.sum("bytes").alias("bytes"))
    buckets = class_sizes.groupBy("bucket").agg(
        F.max_by("root", "bytes").alias("largest"),
        F.ceil((F.sum("bytes") - F.max("bytes")) / block_bytes).alias("open"),
        F.ceil(F.max("bytes") / block_bytes).alias("settled"),
    )
    unresolved_buckets = checkpoint(buckets.filter(F.col("open") > 0))
    in_largest = F.col("root") == F.col("largest")
    node_hash = F.xxhash64("node")
    num_open = F.col("open")
    num_resolved = F.col("settled")
    block = F.when(in_largest, num_open + F.pmod(node_hash, num_resolved)).otherwise(
        F.pmod(node_hash, num_open)
    )
    num_partners = F.when(in_largest, num_open).otherwise(num_open + num_resolved)
    tile_key = F.array(
        "bucket", F.least("block", "partner"), F.greatest("block", "partner")
    )
    return (
        entries.join(broadcast_if_small(unresolved_buckets), "bucket")
        .withColumn("block", block)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), num_partners - 1)))
        .filter(F.col("block") != F.col("partner"))
        .select(tile_key.alias("tile"), "node", "root")
    )


def _verify_candidates(tile: pa.Table, hasher: MinHasher, threshold: float) -> pa.Table:
    """Return verified edges between the tile's classes, skipping already connected pairs."""
    shingle_sets = [
        np.unique(hasher.shingles(text)) for text in utf8_values(tile["text"])
    ]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    _, shingle_ids, doc_freq = np.unique(
        np.concatenate(shingle_sets), return_inverse=True, return_counts=True
    )
    shared_ids = [
        ids[doc_freq[ids] > 1] for ids in np.split(shingle_ids, np.cumsum(sizes)[:-1])
    ]
    max_overlap = np.array([len(shingles) for shingles in shared_ids])
    bands = (
        tile["bands"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(shingle_sets), -1)
    )
    roots = tile["root"].to_numpy().copy()
    shingle_mask = np.zeros(len(doc_freq), bool)
    edges = []

    def meets_threshold(overlap, i, j):
        return overlap / (sizes[i] + sizes[j] - overlap) >= threshold

    for i in range(1, len(shingle_sets)):
        candidates = np.flatnonzero(roots[:i] != roots[i])
        candidates = candidates[
            meets_threshold(
                np.minimum(max_overlap[i], max_overlap[candidates]), i, candidates
            )
        ]
        candidates = candidates[(bands[candidates] == bands[i]).any(axis=1)]
        shingle_mask[shared_ids[i]] = True
        while len(candidates):
            j, candidates = candidates[0], candidates[1:]
            if meets_threshold(np.count_nonzero(shingle_mask[shared_ids[j]]), i, j):
                edges.append((roots[i], roots[j]))
                roots[roots == roots[i]] = roots[j]
                candidates = candidates[roots[candidates] != roots[j]]
        shingle_mask[shared_ids[i]] = False
    return pa.table(
        list(np.array(edges, np.int64).reshape(-1, 2).T), names=["node", "root"]
    )
