"""Language identification by Bayesian fusion of four signals.

    P(language | page) ~ P(language | host) P(text | language)
                         P(declared | language) P(suffix | language)

For long documents the text likelihood dominates, overriding an incorrect ``lang`` attribute from a
template. For short or mixed-language text, the markup, domain suffix and host prior decide.
"""

from __future__ import annotations

import string
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.columns import nest_row, let, unnest_row
from tripflow.llm.text import (
    to_bucket_indices,
    broadcast_function,
    map_texts,
    ngram_hashes,
    utf8_values,
)
from tripflow.llm.web import primary_language, registered_domain, suffix_language
from tripflow.scratch import (
    broadcast_if_small,
    join_on_skewed_key,
    saved,
    scratch_tables,
    small_arrow_batches,
)

UNDETERMINED = "und"
TRIGRAM_BITS = 16
MAX_LANGUAGES = 256
# Assumed fraction of trigrams in any text that come from names, codes and other languages.
FOREIGN_SHARE = 0.01
# Each letter appears in three overlapping trigrams, so they are not independent observations.
TRIGRAM_WEIGHT = 1 / 3

_SPACE = ord(" ")
_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte) in string.ascii_letters else _SPACE
    for byte in range(256)
)


@dataclass(frozen=True)
class LanguageModel:
    """Log probabilities of hashed byte trigrams, with one row per language.

    The last language is ``und``. Its trigram distribution is uniform, so it scores highest for
    text that resembles none of the other languages.
    """

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    def log_likelihoods(self, text: bytes) -> np.ndarray | None:
        trigrams = _hash_trigrams(text)
        if not len(trigrams):
            return None
        return np.array(
            [row.take(trigrams).sum() for row in self.log_probabilities], float
        )


def train_language_model(labelled_docs: DataFrame) -> LanguageModel:
    """Train a model from ``text`` trigram counts per ``lang``, ignoring rows missing either."""
    training_df = labelled_docs.select("lang", "text").filter(
        F.col("lang") != UNDETERMINED
    )
    languages_df = (
        training_df.select("lang").distinct().orderBy("lang").limit(MAX_LANGUAGES + 1)
    )
    languages = [row.lang for row in languages_df.collect()]
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"A model holds at most {MAX_LANGUAGES} languages")
    partial_counts = training_df.mapInArrow(
        partial(_count_trigrams, languages=languages),
        "language long, trigram long, n long",
    )
    with small_arrow_batches(labelled_docs.sparkSession):
        totals = (
            partial_counts.groupBy("language", "trigram")
            .agg(F.sum("n").alias("n"))
            .toArrow()
        )
    counts = np.zeros((len(languages) + 1, 2**TRIGRAM_BITS))
    counts[totals["language"].to_numpy(), totals["trigram"].to_numpy()] = totals[
        "n"
    ].to_numpy()
    counts[-1] = 1
    probs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    smoothed = (1 - FOREIGN_SHARE) * probs + FOREIGN_SHARE / 2**TRIGRAM_BITS
    return LanguageModel(
        (*languages, UNDETERMINED), np.log(smoothed).astype(np.float32)
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    host: str | None = None,
    declared: str | None = None,
    wanted: Collection[str] | None = None,
    min_confidence: float = 0.8,
    declared_trust: float = 0.9,
    suffix_trust: float = 0.7,
    smoothing: float = 10.0,
) -> DataFrame:
    """Add ``language``, its posterior ``confidence``, ``text_language`` and ``accepted``.

    ``host`` and ``declared`` name the columns containing the host name (or any other origin) and
    the markup's language tag. ``declared_trust`` and ``suffix_trust`` are the probabilities that
    each hint is informative rather than random. A host's prior is the language distribution of its
    other documents, smoothed with ``smoothing`` pseudo-counts from its domain's prior. The domain
    prior is derived in the same way from the domain's other hosts and the corpus prior.

    A row is accepted if its language is in ``wanted`` (by default, any except ``und``) and its
    confidence is at least ``min_confidence``. ``text_language`` is the text-only prediction.

    Signals that are null or name a language unknown to the model are ignored. Null or letterless
    text is labelled ``und`` with confidence 0, as is all text if the model has no languages. Ties
    are broken by language name. Duplicate rows are counted separately and preserved. The four
    output columns replace input columns with the same names. Empty input gives empty output.
    """
    if not (0 <= declared_trust < 1 and 0 <= suffix_trust < 1 and smoothing > 0):
        raise ValueError(
            "Trusts must be at least 0 and below 1, and smoothing must be positive"
        )
    log_likelihoods = broadcast_function(docs.sparkSession, model.log_likelihoods)
    null_string = F.lit(None).cast("string")
    scored_df = nest_row(
        docs,
        host=F.lower(host) if host else null_string,
        declared=primary_language(F.col(declared)) if declared else null_string,
        likelihoods=map_texts(log_likelihoods, "text", "array<double>"),
    ).withColumn(
        "vote", _softmax(F.transform("likelihoods", lambda x: x * TRIGRAM_WEIGHT))
    )
    host_stats, corpus_prior = _host_statistics(
        scored_df, len(model.languages), smoothing
    )

    languages = F.lit(list(model.languages))
    host_prior = _smoothed_prior(
        F.col("votes"), F.col("vote"), F.col("domain_prior"), smoothing
    )
    factors = (
        F.coalesce(host_prior, corpus_prior),
        _hint_likelihood(F.col("declared"), languages, declared_trust),
        _hint_likelihood(suffix_language(F.col("host")), languages, suffix_trust),
    )
    joint = F.col("vote")
    for factor in factors:
        joint = F.zip_with(joint, factor, lambda a, b: a * b)
    posterior_df = join_on_skewed_key(scored_df, host_stats, "host", "left").withColumn(
        "posterior", _normalise(joint)
    )

    def argmax_language(probs_col: str) -> Column:
        max_position = F.array_position(probs_col, F.array_max(probs_col)).cast("int")
        return F.coalesce(F.element_at(languages, max_position), F.lit(UNDETERMINED))

    language = argmax_language("posterior")
    has_languages = F.lit(len(model.languages) > 1)
    confidence = F.coalesce(F.when(has_languages, F.array_max("posterior")), F.lit(0.0))
    allowed_languages = list(model.languages[:-1] if wanted is None else wanted)
    return unnest_row(
        posterior_df,
        language=language,
        confidence=confidence,
        text_language=argmax_language("vote"),
        accepted=language.isin(allowed_languages) & (confidence >= min_confidence),
    )


def _host_statistics(
    scored_df: DataFrame, num_classes: int, smoothing: float
) -> tuple[DataFrame, Column]:
    """Compute ``votes`` and ``domain_prior`` for each host, along with the corpus prior."""

    def sum_elementwise(column: str) -> Column:
        return F.array(*(F.sum(F.col(column)[i]) for i in range(num_classes)))

    with scratch_tables(scored_df.sparkSession) as checkpoint:
        hosts = checkpoint(
            scored_df.groupBy("host").agg(sum_elementwise("vote").alias("votes"))
        )
        counts = (
            np.array(
                [votes or 0 for votes in hosts.agg(sum_elementwise("votes")).first()[0]]
            )
            + 1.0
        )
        corpus_prior = F.lit((counts / counts.sum()).tolist())
        hosts = hosts.filter(F.col("host").isNotNull() & F.col("votes")[0].isNotNull())
        hosts = hosts.withColumn("domain", registered_domain(F.col("host")))
        domains = checkpoint(
            hosts.groupBy("domain").agg(sum_elementwise("votes").alias("domain_votes"))
        )
        prior = _smoothed_prior(
            F.col("domain_votes"), F.col("votes"), corpus_prior, smoothing
        )
        joined = hosts.join(broadcast_if_small(domains), "domain")
        return (
            saved(joined.select("host", "votes", prior.alias("domain_prior"))),
            corpus_prior,
        )


def _smoothed_prior(
    votes: Column, own_votes: Column, parent_prior: Column, smoothing: float
) -> Column:
    """Compute a leave-one-out Dirichlet mean; ``own_votes`` is already counted at the level below."""
    other_votes = F.zip_with(votes, own_votes, lambda total, own: F.abs(total - own))
    return _normalise(
        F.zip_with(other_votes, parent_prior, lambda n, prob: n + smoothing * prob)
    )


def _hint_likelihood(language_hint: Column, languages: Column, trust: float) -> Column:
    """Compute the likelihood of a hint under each language; uniform if it matches none of them."""
    noise_prob = (1 - trust) / F.size(languages)
    return let(
        language_hint,
        lambda hint: F.transform(
            languages,
            lambda language: F.when(language == hint, trust).otherwise(0.0)
            + noise_prob,
        ),
    )


def _softmax(logits: Column) -> Column:
    return _normalise(
        let(logits, lambda xs: F.transform(xs, lambda x: F.exp(x - F.array_max(xs))))
    )


def _normalise(weights: Column) -> Column:
    def divide_by_sum(values: Column) -> Column:
        total = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
        return let(
            total,
            lambda denominator: F.transform(values, lambda value: value / denominator),
        )

    return let(weights, divide_by_sum)


def _hash_trigrams(text: bytes) -> np.ndarray:
    """Hash the trigram centred on each byte of each lowercased word."""
    letters = f" {text.decode(errors='replace').lower()} ".encode().translate(
        _LETTERS_ONLY
    )
    content = np.frombuffer(letters, np.uint8)
    return to_bucket_indices(
        ngram_hashes(content, 3)[content[1:-1] != _SPACE], TRIGRAM_BITS
    )


def _count_trigrams(
    batches: Iterator[pa.RecordBatch], languages: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((len(languages), 2**TRIGRAM_BITS), np.int64)
    counts_by_language = dict(zip(languages, counts, strict=True))
    for batch in batches:
        for language, text in zip(
            batch[0].to_pylist(), utf8_values(batch[1]), strict=True
        ):
            np.add.at(counts_by_language[language], _hash_trigrams(text), 1)
    nonzero_indices = np.nonzero(counts)
    yield pa.record_batch(
        [*nonzero_indices, counts[nonzero_indices]], names=["language", "trigram", "n"]
    )
