"""Queries that run the operators with production settings on a directory of tables.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality) for a subset of documents, and ``pages`` (page_id, url, html), each as ``NAME.parquet``.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm import language, line_dedup, mixing, packing, pii, simhash, warc, web
from tripflow.llm.identifiers import STANDARD_DETECTORS
from tripflow.llm.quality_network import score_quality, train_network
from tripflow.llm.quality_rules import apply_quality_rules, train_ngram_model
from tripflow.llm.training import Sample, sample_labelled_documents
from tripflow.queries.inputs import read_table
from tripflow.workspace import Workspace

TOKENIZER_NAME = "word_bpe_49k.json"
END_OF_DOCUMENT = 2


def tokenizer_file(folder: str | None = None) -> Path:
    """Return the path of the production tokenizer in ``folder`` (default: ``$TOKENIZER_DIR``)."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / TOKENIZER_NAME


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the 4,096-token sequences and its token id CRC32."""
    docs = read_table(spark, data_dir, "documents")
    return packing.pack_documents(docs, tokenizer_file(), END_OF_DOCUMENT).select(
        "doc_id",
        "start",
        "length",
        F.crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, deduplicating payloads, then read back the page index."""
    archive_dir = Workspace(spark).folder / "archives"
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    index = warc.build_page_index(warc.read_archives(spark, archive_dir))
    return index.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def network_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with the byte-level network, holding out a third of the labels."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_quality(docs, train_network(_training_sample(spark, data_dir)))
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, n-gram model probability and filter results."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = train_ngram_model(_training_sample(spark, data_dir))
    return (
        apply_quality_rules(docs, model)
        .drop("text")
        .withColumn("held_out", _is_held_out())
    )


def sanitised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sanitised text with its PII counts and spans formatted as ``kind:start:end``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    def count_spans(*kinds: str) -> list[Column]:
        return [
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ]

    identifier_kinds = [detector.kind for detector in STANDARD_DETECTORS]
    return pii.sanitise(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *count_spans(*identifier_kinds),
        F.sha2(format_spans(filter_spans(*identifier_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        *count_spans(pii.GENERALISED, pii.REMOVED),
        "text",
    )


def identified_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every page and document using a model trained on the documents.

    Pages are keyed by ``page_id``, and their HTML and URL provide additional signals. Documents
    are keyed by ``doc_id`` and provide only their source, which is used as the host.
    """
    docs = read_table(spark, data_dir, "documents")
    pages = read_table(spark, data_dir, "pages").select(
        "page_id",
        web.visible_text(F.col("html")).alias("text"),
        web.host_name(F.col("url")).alias("host"),
        web.declared_language(F.col("html")).alias("declared"),
    )
    texts = docs.select("doc_id", "text", F.col("source").alias("host"))
    texts = texts.unionByName(pages, allowMissingColumns=True)
    model = language.train_language_model(docs)
    predictions = language.identify_languages(
        texts, model, host="host", declared="declared"
    )
    signal_cols = ("host", "declared", "text_language")
    return predictions.select(
        "doc_id", "page_id", "language", "confidence", "accepted", *signal_cols
    )


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size."""
    return mixing.mix_sources(read_table(spark, data_dir, "documents"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document with lines within edit distance 1 of an earlier line removed."""
    deduplicated = line_dedup.dedup_lines(read_table(spark, data_dir, "documents"))
    return deduplicated.withColumn("n_chars", F.length("text").cast("bigint"))


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and its near-duplicate component."""
    components = simhash.simhash_components(read_table(spark, data_dir, "documents"))
    return components.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def _training_sample(spark: SparkSession, data_dir: str) -> Sample:
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return sample_labelled_documents(read_table(spark, data_dir, "documents"), labels)
