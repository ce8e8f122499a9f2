"""Five-stage pipeline that turns raw documents into packed training windows.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
Its output is materialized as Parquet and read back, so losing an executor never recomputes an
earlier stage. All stages except the last return the ``documents`` schema.

Every stage processes texts in full, accepts nulls in any column, ignores and drops columns
outside the ``documents`` schema, and returns an empty result for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm import language, line_dedup, mixing, packing, simhash
from tripflow.llm.queries import END_OF_DOCUMENT, tokenizer_file
from tripflow.queries.inputs import read_table
from tripflow.scratch import saved, scratch_tables

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents confidently classified as a corpus language, and set ``lang`` to it.

    Null texts and texts without letters are dropped. If no row has a ``lang`` label to train on,
    all rows are dropped. Duplicate rows are either all kept or all dropped.
    """
    model = language.train_language_model(docs)
    identified_df = language.identify_languages(
        docs.select(DOCUMENT_COLUMNS), model, host="source"
    )
    return (
        identified_df.filter("accepted")
        .withColumn("lang", F.col("language"))
        .select(DOCUMENT_COLUMNS)
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line, and drop documents left blank.

    Null and empty texts pass through unchanged. Duplicate rows are treated as one document.
    """
    deduped_df = line_dedup.dedup_lines(docs.select(DOCUMENT_COLUMNS))
    filtered_df = deduped_df.filter(
        (F.col("n_lines_removed") == 0) | F.col("text").rlike(r"\S")
    )
    return filtered_df.withColumn("n_chars", F.length("text").cast("bigint")).select(
        DOCUMENT_COLUMNS
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each cluster connected by SimHash Hamming distance <= 2.

    Null and blank texts form one cluster, null ids sort last, and duplicate rows collapse to one.
    """
    return simhash.drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample small sources and downsample large ones. Copies keep the original ``doc_id``.

    Null counts as its own source, null text counts as empty, and each duplicate row is resampled.
    """
    return mixing.mix_sources(docs.select(DOCUMENT_COLUMNS)).select(DOCUMENT_COLUMNS)


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row's token ids into pieces of windows that each match the corpus's source mix.

    Null or empty text yields only the end-of-document token. ``copy_no`` distinguishes duplicates.
    """
    return packing.pack_documents(docs, tokenizer_file(), END_OF_DOCUMENT)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", balance_sources),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` and return the pieces for ``packing.assemble_windows``."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with scratch_tables(spark) as materialize:
        for _, stage in upstream_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return saved(final_stage(spark, docs, sf_dir))
