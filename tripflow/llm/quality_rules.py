"""Quality filtering with heuristic text statistics and a calibrated linear n-gram classifier."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.columns import nest_row, unnest_row
from tripflow.llm.text import (
    to_bucket_indices,
    broadcast_function,
    map_texts,
    ngram_hashes,
    word_hashes,
)
from tripflow.llm.training import Sample, sigmoid

FEATURE_BITS = 18
WORD_NGRAMS = (1, 2)
CHARACTER_NGRAMS = (2, 4)
REPEAT_WINDOW = 5
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOLS = b"#*$%&|<>"
# ASCII whitespace and UTF-8 continuation bytes.
_UNCOUNTED_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
_BIAS_INDEX = 2**FEATURE_BITS

Features = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Thresholds:
    """Quality thresholds. Probabilities are calibrated, so the cutoffs are model-independent."""

    min_words: int = 10
    max_repeat_percent: int = 20
    keep_probability: float = 0.5
    high_probability: float = 0.9


@dataclass(frozen=True)
class NgramModel:
    """Logistic regression on hashed n-grams, with Platt scaling parameters for calibration."""

    weights: np.ndarray
    slope: float
    intercept: float

    def probability(self, text: bytes) -> float:
        return float(
            sigmoid(
                self.slope * _margin(self.weights, _extract_features(text))
                + self.intercept
            )
        )


def train_ngram_model(
    sample: Sample, folds: int = 4, epochs: int = 5, seed: int = 0
) -> NgramModel:
    """Train stratified k-fold models, average their weights and calibrate on out-of-fold margins.

    A single-class sample predicts roughly the class prior for every text; an empty one, 0.5.
    """
    rng = np.random.default_rng(seed)
    features = [_extract_features(text) for text in sample.texts]
    fold_ids = np.empty(len(features), int)
    fold_ids[np.argsort(sample.labels, kind="stable")] = (
        np.arange(len(features)) % folds
    )
    avg_weights = np.zeros(_BIAS_INDEX + 1, np.float32)
    margins = np.zeros(len(features))
    for fold in range(folds):
        train_indices = np.flatnonzero(fold_ids != fold)
        order = np.concatenate([rng.permutation(train_indices) for _ in range(epochs)])
        weights = _fit([features[i] for i in order], sample.labels[order])
        for i in np.flatnonzero(fold_ids == fold):
            margins[i] = _margin(weights, features[i])
        avg_weights += weights / folds
    return NgramModel(avg_weights, *platt_scaling(margins, sample.labels))


def apply_quality_rules(
    docs: DataFrame, model: NgramModel, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Add ``text`` statistics, a quality ``probability`` and the filter results to each row.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols``
    the characters ``#*$%&|<>``, ``n_dup_lines`` the non-blank lines that duplicate an earlier line,
    and ``n_repeat_words`` the words covered by any 5-gram that occurs more than once.
    ``base_failed`` flags too few ``n_words`` or too many repeated words. ``grade`` buckets the
    probability into low, medium or high. ``kept`` is true unless the text failed or is graded low.

    Null text is treated as empty: all counts are 0 and ``kept`` is false. Long texts are not
    truncated. No rows are dropped or deduplicated, and a value equal to a threshold passes. Output
    columns overwrite existing columns of the same name. Empty input yields empty output.
    """
    predict_probability = broadcast_function(docs.sparkSession, model.probability)
    scored = nest_row(
        docs,
        counts=map_texts(_compute_text_counts, "text", "array<bigint>"),
        probability=map_texts(predict_probability, "text", "double"),
    )
    counts = {
        name: F.col("counts")[position] for position, name in enumerate(COUNT_COLUMNS)
    }
    word_count = counts["n_words"]
    probability = F.col("probability")
    is_repetitive = (
        100 * counts["n_repeat_words"] > thresholds.max_repeat_percent * word_count
    )
    base_failed = (word_count < thresholds.min_words) | is_repetitive
    grade = (
        F.when(probability < thresholds.keep_probability, "low")
        .when(probability < thresholds.high_probability, "medium")
        .otherwise("high")
    )
    is_kept = ~base_failed & (probability >= thresholds.keep_probability)
    return unnest_row(
        scored,
        **counts,
        base_failed=base_failed,
        kept=is_kept,
        probability=probability,
        grade=grade,
    )


def platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept of a sigmoid that maps ``margins`` to probabilities.

    Targets are smoothed as in Platt's method to avoid overconfidence on small samples.
    """
    n_pos = labels.sum()
    n_neg = len(labels) - labels.sum()
    targets = np.where(labels == 1, (n_pos + 1) / (n_pos + 2), 1 / (n_neg + 2))
    inputs = np.column_stack([margins * bool(n_pos and n_neg), np.ones(len(labels))])
    # Use an upper bound on the Hessian so that the Newton-like steps cannot overshoot.
    inverse_hessian = np.linalg.pinv(inputs.T @ inputs / 4)
    coefficients = np.zeros(2)
    for _ in range(1000):
        coefficients -= inverse_hessian @ (
            inputs.T @ (sigmoid(inputs @ coefficients) - targets)
        )
    return float(coefficients[0]), float(coefficients[1])


def _compute_text_counts(text: bytes) -> list[int]:
    words = word_hashes(text.split())
    lines = [line for line in text.split(b"\n") if line.strip()]
    _, inverse_indices, ngram_counts = np.unique(
        ngram_hashes(words, REPEAT_WINDOW), return_inverse=True, return_counts=True
    )
    repeat_starts = np.flatnonzero(ngram_counts[inverse_indices] > 1)
    return [
        len(words),
        len(text.translate(None, _UNCOUNTED_BYTES)),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        int(np.minimum(np.diff(repeat_starts, append=len(words)), REPEAT_WINDOW).sum()),
    ]


def _extract_features(text: bytes) -> Features:
    """Return the indices and values of a sparse hashed n-gram vector, plus a bias term.

    Values are square roots of relative frequencies, giving unit L2 norm before the bias is added.
    Word 4-grams are encoded only by which adjacent words are equal, so the model learns
    consecutive repetition independently of the repeated word.
    """
    words = word_hashes(text.split())
    code_points = np.frombuffer(
        text.decode(errors="replace").encode("utf-32-le"), np.uint32
    )
    hashes = np.concatenate(
        [
            *(ngram_hashes(words, n) for n in WORD_NGRAMS),
            ngram_hashes(words[1:] == words[:-1], 3),
            *(ngram_hashes(code_points, n) for n in CHARACTER_NGRAMS),
        ]
    )
    indices, counts = np.unique(
        to_bucket_indices(hashes, FEATURE_BITS).astype(np.int32), return_counts=True
    )
    values = np.sqrt(counts / max(len(hashes), 1), dtype=np.float32)
    return np.append(indices, np.int32(_BIAS_INDEX)), np.append(values, np.float32(1))


def _margin(weights: np.ndarray, features: Features) -> float:
    indices, values = features
    return float(weights.take(indices) @ values)


def _fit(
    features: Sequence[Features], labels: np.ndarray, learning_rate: float = 4.0
) -> np.ndarray:
    """Minimise log loss with SGD, decaying the learning rate linearly to zero."""
    weights = np.zeros(_BIAS_INDEX + 1, np.float32)
    for step, ((indices, values), label) in enumerate(
        zip(features, labels, strict=True)
    ):
        error = sigmoid(_margin(weights, (indices, values))) - label
        weights[indices] -= (
            float(learning_rate * (1 - step / len(features)) * error) * values
        )
    return weights
