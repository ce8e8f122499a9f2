import random
import re
from itertools import combinations

import pytest
import xxhash

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    reference_connected_components,
    generate_text,
    texts,
    with_extra_columns,
)
from tests.support import assert_same_rows, data_dir
from tripflow.llm import queries, simhash
from tripflow.queries.inputs import read_table
from tripflow.session import create_local_df


def reference_fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(rows):
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in rows}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    return [
        (i, fingerprints[i], root)
        for i, root in reference_connected_components(fingerprints, edges).items()
    ]


def test_components_match_brute_force(spark, nothing_is_small):
    base_text = generate_text(1, 600)
    contents = [
        *EDGE_CASE_TEXTS,
        base_text,
        base_text.upper(),
        generate_text(2, 30_000),
    ]
    contents += [
        replace_random_words(base_text, 1 + seed % 3, seed) for seed in range(60)
    ]
    rows = list(enumerate(contents, start=-3))
    docs = with_extra_columns(
        texts(spark, rows), "node root key fingerprint component_id"
    )
    actual = simhash.simhash_components(docs).collect()
    expected = reference_components(rows)
    assert_same_rows(
        [(i, fingerprint % 2**64, root) for i, fingerprint, root in actual], expected
    )
    assert (
        5
        < len({root for *_, root in expected})
        < len({fingerprint for _, fingerprint, _ in expected})
    )


def test_simhash_query_matches_brute_force(spark):
    folder = data_dir("sf0.001")
    rows = read_table(spark, folder, "documents").select("doc_id", "text").collect()
    expected = [
        (i, f"{fingerprint:016x}", root)
        for i, fingerprint, root in reference_components(rows)
    ]
    assert_same_rows(queries.simhash_components(spark, folder), expected)


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3])
def test_finds_each_near_duplicate_pair_once_with_skewed_buckets(spark, max_distance):
    rng = random.Random(max_distance)
    centres = [0, -1, *(rng.randrange(-(2**63), 2**63) for _ in range(4))]
    fingerprints = {
        centre ^ sum(1 << bit for bit in rng.sample(range(63), rng.randrange(4)))
        for centre in centres * 60
    }
    df = create_local_df(
        spark, [(fingerprint,) for fingerprint in fingerprints], "fingerprint bigint"
    )
    actual = simhash.find_near_duplicate_pairs(df, max_distance, block_size=8).collect()
    pairs = combinations(sorted(fingerprints), 2)
    expected = [
        (a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]
    assert_same_rows([tuple(sorted(pair)) for pair in actual], expected)


def test_components_handle_null_and_duplicate_ids(spark):
    rows = [(None, "a b c"), (5, "a b c"), (5, "a b c"), (None, "d e f"), (5, "g h i")]
    actual = simhash.simhash_components(texts(spark, rows)).drop("fingerprint")
    assert_same_rows(actual, [(None, 5), (5, 5), (5, 5), (None, None), (5, 5)])


def test_deduplication_keeps_one_row_per_component(spark):
    rows = [
        (None, "a b"),
        (5, "a b"),
        (5, "a b"),
        (6, "A B"),
        (None, "d"),
        (8, None),
        (9, ""),
    ]
    deduplicated_df = simhash.drop_near_duplicates(
        with_extra_columns(texts(spark, rows), "key row count")
    )
    assert deduplicated_df.columns == ["doc_id", "text", "key", "row", "count", "a.b c"]
    assert_same_rows(
        deduplicated_df,
        [(*row, *["mine"] * 4) for row in [(5, "a b"), (None, "d"), (8, None)]],
    )


def test_empty_input_returns_no_rows(spark):
    assert simhash.simhash_components(texts(spark, [])).isEmpty()


def test_rejects_max_distance_above_limit(spark):
    with pytest.raises(ValueError, match="max_distance"):
        simhash.find_near_duplicate_pairs(
            create_local_df(spark, [], "fingerprint bigint"), 5
        )
