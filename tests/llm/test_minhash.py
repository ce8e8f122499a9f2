from itertools import combinations

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    reference_connected_components,
    generate_text,
    texts,
    with_extra_columns,
)
from tests.support import assert_same_rows
from tripflow.llm.minhash import MinHasher, fingerprint_texts, near_duplicate_classes


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}


def jaccard(left, right):
    return len(left & right) / len(left | right)


def reference_duplicate_classes(rows):
    shingles_by_id = {doc_id: shingles(text) for doc_id, text in rows}
    edges = [
        (a, b)
        for a, b in combinations(shingles_by_id, 2)
        if jaccard(shingles_by_id[a], shingles_by_id[b]) >= 0.8
    ]
    return reference_connected_components(shingles_by_id, edges).items()


@pytest.fixture(scope="module")
def rows():
    """Provide near-duplicates around the threshold, a transitive chain, and overlapping texts."""
    base_text = generate_text(1, 200)
    shared_passage = generate_text(2, 120)
    chain = [generate_text(3, 200)]
    for seed in range(12):
        chain.append(replace_random_words(chain[-1], 3, seed))
    overlapping_texts = [
        f"{shared_passage} {generate_text(seed, 30)}" for seed in range(10, 40)
    ]
    contents = [
        *EDGE_CASE_TEXTS,
        *(replace_random_words(base_text, 2 + seed % 5, seed) for seed in range(40)),
        *[base_text] * 3,
        *chain,
        *overlapping_texts,
        *(f"{text} tail" for text in overlapping_texts[::3]),
        "a b c d e f g h",
        "a b c d e f g h i",
        generate_text(4, 40_000),
        replace_random_words(generate_text(4, 40_000), 50, 0),
    ]
    return list(enumerate(contents))


def test_duplicate_classes_match_brute_force(spark, rows):
    docs = with_extra_columns(texts(spark, rows), "key node bands digest class_id")
    assert_same_rows(near_duplicate_classes(docs), reference_duplicate_classes(rows))


def test_splitting_buckets_into_blocks_preserves_matches(spark, rows, nothing_is_small):
    # With one value per band, most texts with any overlap collide in the same LSH buckets.
    high_collision_hasher = MinHasher(bands=8, band_values=1)
    result_df = near_duplicate_classes(
        texts(spark, rows[:-2]), hasher=high_collision_hasher, block_bytes=50_000
    )
    assert_same_rows(result_df, reference_duplicate_classes(rows[:-2]))


def test_handles_null_and_duplicate_ids(spark):
    rows = [(None, "a b"), (5, "a b"), (5, "a b"), (None, "c"), (5, "d"), (7, "D")]
    expected = [(None, 5), (5, 5), (5, 5), (None, None), (5, 5), (7, 5)]
    assert_same_rows(near_duplicate_classes(texts(spark, rows)), expected)


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_classes(texts(spark, [])).isEmpty()
    assert fingerprint_texts(texts(spark, [])).isEmpty()


def test_signature_is_minimum_hash_per_permutation(spark):
    hasher = MinHasher(bands=2, band_values=2)
    text = generate_text(5, 1500)
    keys = [int(shingle) >> 32 for shingle in hasher.shingles(text.encode())]
    permutations = zip(
        *(coefficients.ravel().tolist() for coefficients in hasher._permutations),
        strict=True,
    )
    min_hashes = [min((a * key + b) % 2**32 for key in keys) for a, b in permutations]
    (row,) = fingerprint_texts(texts(spark, [(1, text)]), hasher=hasher).collect()
    assert row.fingerprint == "".join(f"{value:08x}" for value in min_hashes)


def test_fingerprints_estimate_jaccard_similarity(spark):
    base_text = generate_text(6, 3000)
    pairs = [
        (base_text, replace_random_words(base_text, num_replacements, num_replacements))
        for num_replacements in (0, 30, 150, 400, 3000)
    ]
    pairs += [(None, ""), ("One  two", "one\nTWO"), ("one", None)]
    docs = with_extra_columns(
        texts(spark, pairs, "text string, draft string"), "fingerprint row"
    )
    for row in fingerprint_texts(
        docs, {"draft": "draft"}, MinHasher(bands=400)
    ).collect():
        exact_jaccard = jaccard(shingles(row.text), shingles(row.draft))
        assert row.near_draft == pytest.approx(
            exact_jaccard, abs=0.04 if 0 < exact_jaccard < 1 else 0
        )
        assert (row.fingerprint == row.draft_fingerprint) == (exact_jaccard == 1)
        assert row.row == "mine"
