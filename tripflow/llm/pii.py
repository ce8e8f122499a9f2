"""Redact PII and the terms that disclose it, in pure Spark SQL.

Masking an address is not enough if a rare unmasked word co-occurs only with that address. With
probabilities estimated over distinct texts, a protected entity ``e`` carries ``-log2 p(e)`` bits
of information, and a term ``t`` reveals ``log2(p(e | t) / p(e))`` of them: their pointwise mutual
information. A term that reveals too much is replaced with a more general one, or removed if that
would also reveal too much. This is the C-sanitisation of Sánchez and Batet (2016).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.columns import nest_row, document_key, let, text_or_empty, unnest_row
from tripflow.llm.identifiers import STANDARD_DETECTORS, Detector, find_identifier_spans
from tripflow.llm.spans import matches, outermost_spans, replace_spans
from tripflow.scratch import broadcast_if_small, saved, scratch_tables

TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
GENERALISED, REMOVED = "generalised", "removed"


def stem(term: Column) -> Column:
    """Truncate to a prefix (``quillmere`` to ``qui*``); null for three characters or fewer."""
    return F.when(F.length(term) > 3, F.concat(F.substring(term, 1, 3), F.lit("*")))


@dataclass(frozen=True)
class RedactionPolicy:
    """Defines which entities are protected and when a term counts as disclosing one.

    A term and an entity co-occur if they appear in the same text, at any distance. They must
    co-occur in at least ``min_support`` distinct texts; duplicates add no support. The term then
    discloses the entity if it reveals at least the fraction ``min_disclosure`` of the entity's bits
    and leaves at most ``max_bits_left`` bits of uncertainty. ``generalise`` maps a lowercase term
    to a more general form or null, for example through a taxonomy lookup.
    """

    detectors: tuple[Detector, ...] = STANDARD_DETECTORS
    min_support: int = 2
    min_disclosure: float = 0.8
    max_bits_left: float = 0.5
    generalise: Callable[[Column], Column] = stem


def sanitise(docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()) -> DataFrame:
    """Redact ``text`` and add ``spans``, the ranges of the original text that changed.

    Identifiers are replaced with tags such as ``[EMAIL]``. A disclosing term is replaced with its
    generalisation or ``[REMOVED]`` in every document, even those that do not mention the entity.
    Each span has a ``kind`` and ``start`` and ``end`` offsets in code points. Spans are sorted by
    kind (detector kinds, then ``generalised``, then ``removed``) and position. Identifiers of
    different kinds may overlap and are all listed; terms inside an identifier are not.

    Null text stays null and has no spans. Long texts are scanned in full. Identical texts count
    once and get the same result, and ids may be null. Other columns pass through, but an existing
    ``spans`` column is overwritten. Empty input gives empty output.
    """
    term_spans = _find_term_spans(docs, find_disclosing_terms(docs, policy))
    text = F.col("row.text")

    def with_replacement_tag(span: Column) -> Column:
        tag = F.concat(F.lit("["), F.upper(span.kind), F.lit("]"))
        return span.dropFields("entity").withField("replacement", tag)

    edits_df = (
        nest_row(docs, key=document_key())
        .join(broadcast_if_small(term_spans), "key", "left")
        .withColumn(
            "identifiers",
            F.transform(
                find_identifier_spans(text, policy.detectors), with_replacement_tag
            ),
        )
        .withColumn(
            "edits",
            outermost_spans(F.concat("identifiers", F.coalesce("terms", F.array()))),
        )
    )
    term_edits = F.sort_array(
        F.filter("edits", lambda span: span.kind.isin(GENERALISED, REMOVED))
    )
    return unnest_row(
        edits_df,
        text=F.when(F.size("edits") > 0, replace_spans(text, F.col("edits"))).otherwise(
            text
        ),
        spans=F.transform(
            F.concat("identifiers", term_edits), lambda s: s.dropFields("replacement")
        ),
    )


def find_disclosing_terms(
    docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Return each disclosing ``term`` with its ``disclosure`` score and a safe ``generalisation``.

    A generalisation counts as present wherever one of its terms occurs, and is scored like a term.
    """

    def explode_terms(text: Column) -> Column:
        def with_generalisations(terms: Column) -> Column:
            return F.array_union(
                terms, F.array_compact(F.transform(terms, policy.generalise))
            )

        return F.explode(let(_extract_terms(text), with_generalisations)).alias("term")

    def may_disclose(entity_count_col: str) -> Column:
        """Prune terms too frequent to disclose: a pair's count never exceeds its entity's."""
        return (
            F.log2(F.col("with_term") / F.col(entity_count_col)) <= policy.max_bits_left
        )

    texts = docs.select(F.unhex(F.md5(text_or_empty())).alias("digest"), "text")

    def get_terms_for_digests(digests: DataFrame) -> DataFrame:
        distinct_texts = texts.join(broadcast_if_small(digests), "digest").distinct()
        return distinct_texts.select(*digests.columns, explode_terms(F.col("text")))

    has_min_support = F.col("count") >= policy.min_support
    with scratch_tables(docs.sparkSession) as checkpoint:
        text_counts = checkpoint(texts.groupBy("digest").count())
        # Subtract the counts from duplicates to avoid grouping the whole corpus by text.
        corrections = checkpoint(
            text_counts.filter(F.col("count") > 1).withColumn(
                "count", 1 - F.col("count")
            )
        )
        term_counts = checkpoint(
            texts.select(F.lit(1).alias("count"), explode_terms(F.col("text")))
            .unionByName(get_terms_for_digests(corrections).drop("digest"))
            .groupBy("term")
            .agg(F.sum("count").alias("count"))
            .filter(has_min_support)
            .withColumnRenamed("count", "with_term")
        )
        mentions = checkpoint(_find_entity_mentions(texts, policy))
        entity_counts = mentions.groupBy("entity").count().filter(has_min_support)
        entity_counts = checkpoint(
            entity_counts.withColumnRenamed("count", "with_entity")
        )
        mentions = checkpoint(
            mentions.join(broadcast_if_small(entity_counts), "entity")
        )
        max_entity_counts = checkpoint(
            mentions.groupBy("digest").agg(F.max("with_entity").alias("commonest"))
        )
        candidates = checkpoint(
            get_terms_for_digests(max_entity_counts)
            .join(broadcast_if_small(term_counts), "term")
            .filter(may_disclose("commonest"))
        )
        cooccurrences = (
            candidates.join(broadcast_if_small(mentions), "digest")
            .filter(may_disclose("with_entity"))
            .groupBy("entity", "with_entity", "term", "with_term")
            .count()
            .filter(has_min_support)
            .withColumnRenamed("count", "with_both")
        )

        entity_bits = F.log2(text_counts.count() / F.col("with_entity"))
        bits_left = F.log2(F.col("with_term") / F.col("with_both"))
        disclosure = F.try_divide(entity_bits - bits_left, entity_bits)
        is_disclosing = (disclosure >= policy.min_disclosure) & (
            bits_left <= policy.max_bits_left
        )
        disclosing_terms = checkpoint(
            cooccurrences.filter(is_disclosing)
            .groupBy("term")
            .agg(F.max(disclosure).alias("disclosure"))
        )
        unsafe_forms = disclosing_terms.select(
            F.col("term").alias("general"), F.lit(True).alias("unsafe")
        )
        generalised_df = disclosing_terms.withColumn(
            "general", policy.generalise(F.col("term"))
        )
        generalised_df = generalised_df.join(
            broadcast_if_small(unsafe_forms), "general", "left"
        )
        generalisation = F.when(F.col("unsafe").isNull(), F.col("general"))
        return saved(
            generalised_df.select(
                "term", "disclosure", generalisation.alias("generalisation")
            )
        )


def _extract_terms(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(TERM_PATTERN), 0))


def _find_entity_mentions(texts: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Return one row per text ``digest`` and hashed ``entity`` mentioned in that text."""

    def hash_entity(span: Column) -> Column:
        return F.unhex(F.md5(F.concat_ws(":", span.kind, span.entity)))

    entities = F.transform(
        find_identifier_spans(F.col("text"), policy.detectors), hash_entity
    )
    return texts.select("digest", F.explode(entities).alias("entity")).distinct()


def _find_term_spans(docs: DataFrame, disclosing_terms: DataFrame) -> DataFrame:
    """Return the ``terms`` to redact per ``key``, computing offsets only for affected documents."""
    keyed_docs = docs.select(document_key().alias("key"), "text")
    rules = broadcast_if_small(disclosing_terms)
    generalisation = F.col("generalisation")
    span = F.struct(
        F.when(generalisation.isNull(), REMOVED).otherwise(GENERALISED).alias("kind"),
        "start",
        "end",
        F.coalesce(generalisation, F.lit(f"[{REMOVED.upper()}]")).alias("replacement"),
    )
    with scratch_tables(docs.sparkSession) as checkpoint:
        terms = keyed_docs.select(
            "key", F.explode(_extract_terms(F.col("text"))).alias("term")
        )
        affected_keys = checkpoint(
            terms.join(rules, "term", "left_semi").select("key").distinct()
        )
        return saved(
            keyed_docs.join(broadcast_if_small(affected_keys), "key", "left_semi")
            .select("key", F.inline(matches(F.col("text"), TERM_PATTERN)))
            .withColumn("term", F.lower("value"))
            .join(rules, "term")
            .groupBy("key")
            .agg(F.collect_set(span).alias("terms"))
        )
