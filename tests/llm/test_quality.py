import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_TEXTS, generate_text, texts, with_extra_columns
from tests.support import assert_same_rows, data_dir
from tripflow.llm import queries
from tripflow.llm.quality_network import ByteNetwork, score_quality, train_network
from tripflow.llm.quality_rules import (
    COUNT_COLUMNS,
    apply_quality_rules,
    platt_scaling,
    train_ngram_model,
)
from tripflow.llm.training import Sample, sample_labelled_documents, sigmoid
from tripflow.queries.inputs import read_table

LABEL_SCHEMA = "doc_id bigint, quality int"
EMPTY_SAMPLE = Sample([], np.zeros(0))


def generate_spam(seed, num_words):
    return generate_text(seed, num_words).upper().replace(" ", "!!! ")


@pytest.fixture(scope="module")
def sample():
    clean_texts = [generate_text(seed, 30 + 4 * seed) for seed in range(40)]
    spam_texts = [
        f"{text} {generate_spam(seed, 30)}" for seed, text in enumerate(clean_texts)
    ]
    return Sample(
        [text.encode() for text in clean_texts + spam_texts], np.repeat([1.0, 0.0], 40)
    )


def reference_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    symbol_count = len(re.findall(r"[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def collect_held_out_rows(spark, result_df):
    labels = read_table(spark, data_dir("sf0.01"), "labels")
    return result_df.join(labels, "doc_id").filter("held_out").collect()


def test_sampling_respects_limits_keeps_whole_documents_and_ignores_partitioning(spark):
    docs = texts(spark, [(i, f"{i:010d}") for i in range(100)])
    labels = texts(spark, [(i, i % 2) for i in range(1000)], LABEL_SCHEMA)
    row_limited = sample_labelled_documents(docs, labels, max_rows=30)
    assert [int(text) % 2 for text in row_limited.texts] == row_limited.labels.tolist()
    assert len(row_limited.texts) == 30
    assert (
        sample_labelled_documents(docs.repartition(3), labels, max_bytes=125).texts
        == row_limited.texts[:12]
    )


def test_sampling_excludes_invalid_and_conflicting_labels(spark):
    docs = texts(
        spark,
        [(None, "x"), (1, None), (2, "b"), (2, "a"), (3, "c"), (4, "d"), (5, "e")],
    )
    labels = [(None, 1), (1, 0), (2, 1), (2, 1), (3, 0), (3, 1), (4, None), (5, 7)]
    actual = sample_labelled_documents(docs, texts(spark, labels, LABEL_SCHEMA))
    assert sorted(zip(actual.texts, actual.labels, strict=True)) == [
        (b"", 0),
        (b"a", 1),
    ]
    assert (
        sample_labelled_documents(
            texts(spark, []), texts(spark, [], LABEL_SCHEMA)
        ).texts
        == []
    )


def test_network_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    shapes = [weights.shape for weights in ByteNetwork.untrained(rng)]
    network = ByteNetwork(*(rng.normal(0, 0.2, shape) for shape in shapes))
    text = rng.bytes(700)
    for name, gradient in network.gradient(text, 1.0)._asdict().items():
        step = rng.normal(0, 1e-7, gradient.shape)
        perturbed = network._replace(**{name: getattr(network, name) + step})
        loss_delta = np.log(network.probability(text) / perturbed.probability(text))
        assert loss_delta == pytest.approx((gradient * step).sum(), rel=1e-3)


def test_network_detects_spam_anywhere_in_long_text(spark, sample):
    long_text = generate_text(100, 50_000)
    spam = generate_spam(101, 30)
    contents = [
        long_text,
        f"{spam} {long_text}",
        f"{long_text} {spam} {long_text}",
        f"{long_text} {spam}",
        *EDGE_CASE_TEXTS,
    ]
    docs = with_extra_columns(
        texts(spark, [(None, text) for text in contents * 2]), "score"
    )
    rows = score_quality(docs, train_network(sample, steps=100)).collect()
    assert all(row.score < rows[0].score - 0.2 for row in rows[1:4])
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    assert rows[: len(contents)] == rows[len(contents) :]
    assert rows[4].score == rows[5].score


def test_network_is_accurate_on_held_out_labels(spark):
    scores = queries.network_quality_scores(spark, data_dir("sf0.01"))
    rows = collect_held_out_rows(spark, scores)
    assert scores.count() == 1000
    assert all(zlib.crc32(str(row.doc_id).encode()) % 3 == 1 for row in rows)
    assert np.mean([row.predicted == row.quality for row in rows]) >= 0.93


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    folder = data_dir("sf0.001")
    labels = read_table(spark, folder, "labels")
    is_held_out = "crc32(string(doc_id)) % 3 = 1"
    flipped_labels = labels.withColumn(
        "quality", F.expr(f"if({is_held_out}, 1 - quality, quality)")
    )
    flipped_labels.write.parquet(f"{tmp_path}/labels.parquet")
    read_table(spark, folder, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    verdicts = queries.quality_verdicts(spark, folder)
    assert_same_rows(queries.quality_verdicts(spark, str(tmp_path)), verdicts)


def test_counts_and_verdicts_match_brute_force(spark, sample):
    ngram = "a b c d e"
    contents = [
        *EDGE_CASE_TEXTS,
        *(f"{ngram} {generate_text(1, num_words)} {ngram}" for num_words in (39, 40)),
        *(generate_text(2, num_words) for num_words in (9, 10, 40_000)),
        "x " * 6,
        f"{ngram} {ngram.upper()} <&> é\n\n\n \n \nline\nline\r\nline",
        generate_spam(3, 50),
    ]
    docs = with_extra_columns(
        texts(spark, [(None, text) for text in contents * 2]), "kept counts"
    )
    rows = apply_quality_rules(docs, train_ngram_model(sample)).collect()
    assert len(rows) == 2 * len(contents)
    for row in rows:
        num_words, *_, num_repeated = counts = reference_counts(row.text)
        assert tuple(row[name] for name in COUNT_COLUMNS) == counts
        assert row.base_failed == (
            num_words < 10 or 100 * num_repeated > 20 * num_words
        )
        assert row.kept == (not row.base_failed and row.text != contents[-1])
        assert row.counts == "mine"
    assert rows[-1].grade == "low"


def test_platt_scaling_recovers_slope_and_intercept():
    rng = np.random.default_rng(0)
    margins = rng.normal(0, 2, 20_000)
    labels = (rng.random(20_000) < sigmoid(1.5 * margins - 1)).astype(float)
    assert platt_scaling(margins, labels) == pytest.approx((1.5, -1), abs=0.06)


def test_rules_are_accurate_and_calibrated_on_held_out_labels(spark):
    rows = collect_held_out_rows(
        spark, queries.quality_verdicts(spark, data_dir("sf0.01"))
    )
    assert np.mean([row.kept == row.quality for row in rows]) >= 0.95
    assert np.mean([(row.probability - row.quality) ** 2 for row in rows]) < 0.02


def test_models_handle_single_class_and_empty_samples(spark, sample):
    positive_sample = Sample(sample.texts[:8], np.ones(8))
    assert train_ngram_model(positive_sample).probability(b"ANY!!!") == pytest.approx(
        0.9
    )
    network = train_network(EMPTY_SAMPLE)
    model = train_ngram_model(EMPTY_SAMPLE)
    assert network.probability(b"any") == model.probability(b"any") == 0.5
    assert score_quality(texts(spark, []), network).isEmpty()
    assert apply_quality_rules(texts(spark, []), model).isEmpty()
