from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.support import generate_text, texts, with_extra_columns
from tests.support import data_dir
from tripflow.scratch import saved

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def collect_stage_results(spark, docs):
    results = []
    for _, stage in corpus_pipeline.STAGES:
        docs = saved(stage(spark, docs, ""))
        results.append(docs)
    assert all(
        result_df.dtypes == texts(spark, [], DOCUMENT_SCHEMA).dtypes
        for result_df in results[:-1]
    )
    return [result_df.collect() for result_df in results]


def test_each_stage_processes_previous_stage_output(spark):
    clean_texts = {i: generate_text(i, 60) for i in range(100)}
    dirty_texts = {
        100: "чужой язык " * 20,
        101: None,
        102: clean_texts[1],
        103: f"{clean_texts[2]}x\n{generate_text(103, 60)}",
        104: clean_texts[3].upper(),
    }
    rows = [
        (i, text, None if i == 100 else "xx", "small" if i % 10 == 0 else "large", None)
        for i, text in (clean_texts | dirty_texts).items()
    ]
    language_filtered, line_deduped, near_deduped, mixed, pieces = (
        collect_stage_results(spark, texts(spark, rows, DOCUMENT_SCHEMA))
    )
    assert {row.doc_id for row in language_filtered} == {*clean_texts, 102, 103, 104}
    assert dict(row[:2] for row in line_deduped) == clean_texts | {
        103: generate_text(103, 60),
        104: dirty_texts[104],
    }
    assert all(row.n_chars == len(row.text) for row in line_deduped)
    assert sorted(row.doc_id for row in near_deduped) == [*clean_texts, 103]
    assert set(mixed) <= set(near_deduped)
    assert sum(row.source == "small" for row in mixed) / len(mixed) == pytest.approx(
        0.25, abs=0.1
    )
    packed_doc_counts = Counter(piece.doc_id for piece in pieces if piece.start == 0)
    assert packed_doc_counts == Counter(row.doc_id for row in mixed)


def test_empty_input_returns_no_rows_at_every_stage(spark):
    assert collect_stage_results(spark, texts(spark, [], DOCUMENT_SCHEMA)) == [[]] * 5


@pytest.mark.parametrize(
    ("name", "expected_ids"),
    [
        ("language_id", [2, 2, 3]),
        ("line_dedup", [None, 1, 2, 2, 3]),
        ("simhash_near_dedup", [1, 2, 3]),
        ("source_mixing", None),
        ("packing", [None, 1, 2, 2, 3]),
    ],
)
def test_stage_handles_edge_case_rows_and_column_name_collisions(
    spark, name, expected_ids
):
    rows = [
        (None,) * 5,
        (1, "", "xx", None, 0),
        *[(2, generate_text(2, 20), None, "a", None)] * 2,
    ]
    rows.append((3, generate_text(3, 20_000), "xx", "a", 1))
    docs = with_extra_columns(
        texts(spark, rows, DOCUMENT_SCHEMA), "accepted language key copies start"
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs, "")
    id_counts = Counter(
        row.doc_id for row in result_df.collect() if name != "packing" or row.start == 0
    )
    assert (
        id_counts == Counter(expected_ids)
        if expected_ids
        else set(id_counts) <= {None, 1, 2, 3}
    )


def test_pipeline_packs_sample_documents_into_full_windows(spark):
    window_lengths = Counter()
    for piece in corpus_pipeline.run(spark, data_dir("sf0.001")).collect():
        window_lengths[piece.sequence_id] += piece.length
    assert {
        window_lengths[sequence_id] for sequence_id in range(len(window_lengths) - 1)
    } == {4096}
