import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.support import TEXT_WITH_SOURCE_SCHEMA, texts, with_extra_columns
from tests.support import assert_same_rows, data_dir
from tripflow.llm import queries
from tripflow.llm.mixing import mix_sources


def poisson_quantile(probability, rate):
    count, cdf = 0, math.exp(-rate)
    while cdf <= probability:
        count += 1
        cdf += math.exp(count * math.log(rate) - rate - math.lgamma(count + 1))
    return count


@pytest.fixture
def docs(spark):
    sources = ["web"] * 4000 + ["books"] * 500 + [None] * 499 + ["rare"]
    return texts(
        spark,
        [(i, f"{i:09d}", source) for i, source in enumerate(sources)],
        TEXT_WITH_SOURCE_SCHEMA,
    )


def test_copy_counts_match_poisson_quantiles_of_row_hashes(
    docs, assert_native, nothing_is_small
):
    rates = {"web": 0.25, "books": 4, None: 1000 / 499, "rare": 1000}
    mixed_df = mix_sources(
        docs, {"web": 1, "books": 2, None: 1, "rare": 1, "absent": 9}, seed=3
    )
    hashed_rows = docs.select(
        "doc_id", "source", F.xxhash64(F.lit(3), "doc_id", "text")
    ).collect()
    expected = [
        (doc_id, copy_no)
        for doc_id, source, row_hash in hashed_rows
        for copy_no in range(
            poisson_quantile((row_hash % 2**64 >> 11) / 2**53, rates[source])
        )
    ]
    rows = mixed_df.collect()
    assert_same_rows([(row.doc_id, row.copy_no) for row in rows], expected)
    shares = {
        source: n / len(rows)
        for source, n in Counter(row.source for row in rows).items()
    }
    assert shares == pytest.approx(
        {"web": 0.2, "books": 0.4, None: 0.2, "rare": 0.2}, abs=0.02
    )
    assert_native(mixed_df)


def test_output_is_globally_shuffled_independent_of_partitioning(docs):
    rows = mix_sources(docs, epochs=2).collect()
    assert rows == mix_sources(docs.repartition(5), epochs=2).collect()
    assert len(rows) == pytest.approx(10_000, rel=0.04)
    assert [row.shuffle_key for row in rows] == sorted(row.shuffle_key for row in rows)
    expected_web_share = 4000**0.5 / (4000**0.5 + 500**0.5 + 499**0.5 + 1)
    for sample in (rows[:2000], rows[-2000:]):
        assert sum(row.source == "web" for row in sample) / 2000 == pytest.approx(
            expected_web_share, abs=0.04
        )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        (None, None, None),
        (1, "", "a"),
        (1, "", "a"),
        (2, "x" * 200_000, "b"),
        (3, "y", "c"),
    ]
    docs = with_extra_columns(
        texts(spark, rows, TEXT_WITH_SOURCE_SCHEMA), "draw row cumulative copies"
    )
    mixed_rows = mix_sources(docs, {None: 1, "a": 1, "b": 10**5}, epochs=20).collect()
    copy_counts = Counter(row.doc_id for row in mixed_rows)
    assert set(copy_counts) == {None, 1, 2}
    assert all(
        copy_counts[row.doc_id] == row.copies * (1 + (row.doc_id == 1))
        for row in mixed_rows
    )
    assert {
        (row.draw, row.row, row.cumulative, row["a.b c"]) for row in mixed_rows
    } == {("mine",) * 4}


def test_empty_input_or_unmatched_weights_return_no_rows(spark, docs):
    assert mix_sources(texts(spark, [], TEXT_WITH_SOURCE_SCHEMA)).isEmpty()
    assert mix_sources(docs, {"absent": 1}).isEmpty()


@pytest.mark.parametrize("weights", [{}, {"web": 0}, {"web": -1}, {"web": math.nan}])
def test_rejects_invalid_weights(docs, weights):
    with pytest.raises(ValueError, match="Weights"):
        mix_sources(docs, weights)


def test_query_returns_approximately_one_epoch(spark):
    mixed_rows = queries.mixed_sources(spark, data_dir("sf0.01")).collect()
    assert len(mixed_rows) == pytest.approx(1000, rel=0.15)
    assert sum(
        {row.source: row.target_weight for row in mixed_rows}.values()
    ) == pytest.approx(1)
