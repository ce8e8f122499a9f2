"""Exact and fuzzy line deduplication in pure Spark SQL.

Two lines within edit distance ``k`` become equal after deleting at most ``k`` characters from each.
Candidate pairs are found by joining on hashes of this deletion neighbourhood, then verified.

Generating every deletion variant would produce one row per character in the corpus. For edit
distance 1, most variants can be pruned, because matching lines must be identical outside the block
that contains the edit. Each line is therefore narrowed to the blocks (*cores*) whose surrounding
text (*context*) is shared with another line. This pruning introduces no false negatives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.columns import nest_row, document_key, let, unnest_row
from tripflow.scratch import CheckpointFn, broadcast_if_small, saved, scratch_tables

CORE_CHARS = 24
MAX_BLOCKS = 32


def dedup_lines(docs: DataFrame, max_edits: int = 1, min_chars: int = 10) -> DataFrame:
    """Remove the lines that ``find_duplicate_lines`` identifies and add ``n_lines_removed``.

    Every row is preserved, even if all its lines are removed. Null text and text without duplicates
    are unchanged. Other columns pass through, but an existing ``n_lines_removed`` is replaced.
    Rows with the same ID and text are treated as one document and get the same result.
    """
    with scratch_tables(docs.sparkSession) as checkpoint:
        duplicates = _find_duplicates(docs, max_edits, min_chars, checkpoint)
        removed_line_nos = F.collect_set("place.line_no").alias("removed")
        removals = saved(
            duplicates.groupBy(F.col("place.key").alias("key")).agg(removed_line_nos)
        )
    joined = nest_row(docs, key=document_key()).join(
        broadcast_if_small(removals), "key", "left"
    )

    def rebuild_text(lines: Column) -> Column:
        retained_line_nos = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "removed"
        )
        return F.array_join(
            F.transform(retained_line_nos, lambda line_no: lines[line_no]), "\n"
        )

    text = F.col("row.text")
    is_unchanged = F.col("removed").isNull()
    return unnest_row(
        joined,
        text=F.when(is_unchanged, text).otherwise(
            let(F.split(text, "\n"), rebuild_text)
        ),
        n_lines_removed=F.when(is_unchanged, 0)
        .otherwise(F.size("removed"))
        .cast("bigint"),
    )


def find_duplicate_lines(
    docs: DataFrame, max_edits: int = 1, min_chars: int = 10
) -> DataFrame:
    """Find lines within edit distance ``max_edits`` of an earlier line, and their earliest match.

    Returns ``doc_id``, ``line_no`` (zero-based), ``earliest_doc_id`` and ``earliest_line_no``.
    Lines are split on ``\\n`` and ordered by ``doc_id`` (nulls first), document text hash and line
    number. The earlier line may itself be a duplicate. Lines shorter than ``min_chars`` characters
    match only exact duplicates, because fuzzy matching on short lines gives false positives. Blank
    lines and null texts are ignored.

    With ``max_edits=1``, lines can be any length. Larger values disable pruning and generate about
    ``n ** max_edits`` variants for a line of ``n`` characters, so they suit short lines only.
    """
    with scratch_tables(docs.sparkSession) as checkpoint:
        return saved(
            _find_duplicates(docs, max_edits, min_chars, checkpoint).select(
                "place.key.doc_id",
                "place.line_no",
                F.col("earliest.key.doc_id").alias("earliest_doc_id"),
                F.col("earliest.line_no").alias("earliest_line_no"),
            )
        )


def _find_duplicates(
    docs: DataFrame, max_edits: int, min_chars: int, checkpoint: CheckpointFn
) -> DataFrame:
    """Return the positions of each duplicate line (``place``) and its first match (``earliest``)."""
    if max_edits < 0:
        raise ValueError("max_edits must not be negative")
    lines = _explode_lines(docs).withColumn("digest", F.unhex(F.md5("line")))
    is_long = F.length("line") >= min_chars
    occurrences = checkpoint(
        lines.select(
            "place", "digest", F.when(is_long, _prefix_suffix_keys()).alias("ends")
        )
    )
    distinct_lines = checkpoint(
        occurrences.groupBy("digest").agg(
            F.min("place").alias("place"),
            F.count("*").alias("n"),
            F.first("ends").alias("ends"),
        )
    )
    matches = distinct_lines.filter(F.col("n") > 1).select(
        "digest", F.col("place").alias("earliest")
    )
    if max_edits:
        candidates = (
            _find_prefix_suffix_candidates(distinct_lines, checkpoint)
            if max_edits == 1
            else distinct_lines
        )
        long_lines = lines.filter(is_long)
        cores = long_lines.join(
            broadcast_if_small(candidates), "place", "left_semi"
        ).select(
            "digest",
            "place",
            F.lit(0).cast("bigint").alias("context"),
            F.col("line").alias("core"),
        )
        cores = (
            _narrow_cores(cores, checkpoint) if max_edits == 1 else checkpoint(cores)
        )
        matches = matches.union(_neighbourhood_join(cores, max_edits))
    earliest_matches = checkpoint(
        matches.groupBy("digest").agg(F.min("earliest").alias("earliest"))
    )
    duplicates = occurrences.join(broadcast_if_small(earliest_matches), "digest")
    return duplicates.filter(F.col("place") != F.col("earliest"))


def _explode_lines(docs: DataFrame) -> DataFrame:
    keyed_docs = docs.select(document_key().alias("key"), "text")
    lines = keyed_docs.select(
        "key", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    return lines.filter(F.col("line").rlike(r"\S")).select(
        F.struct("key", "line_no").alias("place"), "line"
    )


def _prefix_suffix_keys() -> Column:
    """Hash a line's prefix and suffix as blocking keys; a single edit leaves at least one intact.

    The affix length is half the length of the shorter line in a pair, rounded down to a multiple
    of four, so that it is usually the same whether this line is the shorter or the longer one.
    """
    line = F.col("line")
    affix_lengths = let(
        F.length(line), lambda n: F.array(F.floor(n / 8) * 4, F.floor((n - 1) / 8) * 4)
    )

    def hash_affixes(n: Column) -> Column:
        prefix = F.left(line, n.cast("int"))
        suffix = F.right(line, n.cast("int"))
        return F.array(
            F.xxhash64(F.lit("head"), prefix), F.xxhash64(F.lit("tail"), suffix)
        )

    return F.flatten(F.transform(F.array_distinct(affix_lengths), hash_affixes))


def _find_prefix_suffix_candidates(
    distinct_lines: DataFrame, checkpoint: CheckpointFn
) -> DataFrame:
    blocking_keys = distinct_lines.select("place", F.explode("ends").alias("context"))
    return checkpoint(
        _filter_shared_contexts(blocking_keys, checkpoint).select("place")
    )


def _filter_shared_contexts(df: DataFrame, checkpoint: CheckpointFn) -> DataFrame:
    shared_contexts = checkpoint(
        df.groupBy("context").count().filter(F.col("count") > 1).select("context")
    )
    return df.join(broadcast_if_small(shared_contexts), "context", "left_semi")


def _narrow_cores(cores: DataFrame, checkpoint: CheckpointFn) -> DataFrame:
    """Repeatedly split cores into blocks, keeping those with a shared context, until all are short.

    Block boundaries depend on ``span``, the length of the shorter core in a pair, so each line
    starts as two rows: one as the shorter line of a pair and one as the longer.
    """
    core = F.col("core")
    span = F.col("span")
    length = F.length("core").cast("bigint")
    cores = checkpoint(cores.withColumn("span", F.explode(F.array(length, length - 1))))
    max_span = cores.agg(F.max(span)).first()[0] or 0
    block_size = F.greatest(F.ceil(span / MAX_BLOCKS), F.lit(CORE_CHARS))
    start = F.col("start")
    suffix_length = F.greatest(span - start - block_size, F.lit(0))
    prefix = F.left(core, start.cast("int"))
    suffix = F.right(core, suffix_length.cast("int"))
    while max_span > CORE_CHARS:
        blocks = cores.withColumn(
            "start", F.explode(F.sequence(F.lit(0), span, block_size))
        ).select(
            "digest",
            "place",
            F.xxhash64("context", span, start, prefix, suffix).alias("context"),
            F.substring(core, start + 1, length - start - suffix_length).alias("core"),
            (span - start - suffix_length).alias("span"),
        )
        cores = checkpoint(_filter_shared_contexts(blocks, checkpoint))
        max_span = -(-max_span // MAX_BLOCKS)
    return cores


def _neighbourhood_join(cores: DataFrame, max_edits: int) -> DataFrame:
    """Pair each line's ``digest`` with the positions of earlier near-duplicates (``earliest``).

    Lines that produce the same variant by deleting at the same positions have the same matches
    through that variant. Only the earliest is used as a representative, so the join fan-out per
    line does not grow with the corpus.
    """
    variant = F.col("variant")
    delete_pos = F.col("cut")
    frontier = cores.withColumns({"variant": F.col("core"), "cuts": F.array(F.lit(1))})
    variants = frontier
    for _ in range(max_edits):
        first = F.element_at("cuts", -1)
        last = F.length(variant)
        frontier = frontier.filter(first <= last).withColumn(
            "cut", F.explode(F.sequence(first, last))
        )
        frontier = frontier.withColumns(
            {
                "variant": F.overlay(variant, F.lit(""), delete_pos, 1),
                "cuts": F.array_append("cuts", delete_pos),
            }
        ).drop("cut")
        variants = variants.unionByName(frontier)
    hashed_variants = variants.withColumn("variant", F.xxhash64("context", variant))
    representatives = hashed_variants.groupBy("variant", "cuts").agg(
        F.min(F.struct("place", "core")).alias("offer")
    )
    return (
        hashed_variants.join(representatives.drop("cuts").hint("merge"), "variant")
        .filter(F.col("offer.place") < F.col("place"))
        .filter(F.levenshtein("core", "offer.core", max_edits) >= 0)
        .select("digest", F.col("offer.place").alias("earliest"))
    )
