"""Tests for PII redaction. All addresses, numbers and names are synthetic."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_TEXTS, generate_text, texts, with_extra_columns
from tests.support import data_dir
from tripflow.llm import queries
from tripflow.llm.identifiers import STANDARD_DETECTORS, Detector, find_identifier_spans
from tripflow.llm.pii import RedactionPolicy, find_disclosing_terms, sanitise
from tripflow.queries.inputs import read_table


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_sum = sum(
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(reversed(extract_digits(value)))
    )
    return 13 <= len(extract_digits(value)) <= 19 and luhn_sum % 10 == 0


def is_ip(value):
    return all(int(octet) <= 255 for octet in value.split("."))


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", is_ip),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def generate_filler_texts(count):
    return [f"the {generate_text(seed, 30, vocabulary=40)}" for seed in range(count)]


def collect_sanitised(spark, contents, policy=RedactionPolicy()):
    return sorted(sanitise(texts(spark, enumerate(contents)), policy).collect())


def test_identifier_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    fragments = [
        *"@.-+ (_a🙂0",
        "b@c.de",
        "1.2",
        "255.0",
        "256",
        "0007",
        "+49 30",
        "4111111111111111",
    ]
    contents = ["".join(rng.choices(fragments, k=25)) for _ in range(3000)]
    contents += [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.1.1.1",
        "+4222 2222 22222",
    ]
    spans = find_identifier_spans(F.col("text"), STANDARD_DETECTORS)
    actual = texts(spark, enumerate(contents)).select("text", spans).collect()
    assert all(
        [span[:3] for span in spans] == reference_spans(text) for text, spans in actual
    )
    assert {span.kind for _, spans in actual for span in spans} == set(
        REFERENCE_DETECTORS
    )


def test_disclosing_terms_are_generalised_or_removed_in_all_documents(
    spark, nothing_is_small
):
    pii_texts = [
        f"the Kelimstone zyxwv of ann@example.org {generate_text(n, 5, 40)}"
        for n in range(6)
    ]
    clean_texts = [*generate_filler_texts(200), "the list of all"] * 2
    common_term_texts = ["of" + "." * n for n in range(50)]
    rows = collect_sanitised(
        spark,
        ["🙂 ask Zyxwv at kelimstone.", *pii_texts, *clean_texts, *common_term_texts],
    )
    assert rows[0].text == "🙂 ask [REMOVED] at kel*."
    assert rows[0].spans == [("generalised", 15, 25), ("removed", 6, 11)]
    assert rows[1].text.startswith("the kel* [REMOVED] of [EMAIL] ")
    assert [(row.text, row.spans) for row in rows[7:-50]] == [
        (text, []) for text in clean_texts
    ]


def test_redacts_name_in_heading_that_discloses_email_in_signature(spark):
    messages = [
        f"Quillmere\n{generate_text(n, 400, 40)}\nann@example.org" for n in range(3)
    ]
    for row in collect_sanitised(spark, [*messages, *generate_filler_texts(100)])[:3]:
        assert row.text == f"[REMOVED]\n{generate_text(row.doc_id, 400, 40)}\n[EMAIL]"


def test_duplicate_texts_do_not_affect_disclosure(spark):
    messages = ["the zyxwv bob@b.example", "bob@b.example zyxwv", "zyxwv bob@b.example"]
    contents = [
        *["Quillmere ann@example.org"] * 5,
        *messages,
        *["zyxwv"] * 9,
        *generate_filler_texts(100),
    ]
    rows = collect_sanitised(spark, contents)
    assert (rows[0].text, rows[7].text) == ("Quillmere [EMAIL]", "[REMOVED] [EMAIL]")


@pytest.mark.parametrize("max_bits_left", [9, 1])
def test_disclosure_matches_brute_force(spark, max_bits_left):
    rng = random.Random(1)
    contents = [
        f"{generate_text(n, 9, 300)} {rng.choice(['', '', 'a@x.io', 'b@x.io'])} {generate_text(-n, 9, 300)}"
        for n in range(1, 150)
    ]
    contents += [
        f"{generate_text(n, 60, 300)} c{n % 4}@x.io d{n % 3}@x.io"
        for n in range(200, 212)
    ]
    entity_counts = Counter()
    term_counts = Counter()
    cooccurrence_counts = Counter()
    for text in contents:
        terms = set(re.findall(r"\w+", text))
        term_counts.update(terms)
        for _, start, end in reference_spans(text):
            entity_counts[text[start:end]] += 1
            cooccurrence_counts.update((text[start:end], term) for term in terms)
    expected = {}
    for (entity, term), pair_count in cooccurrence_counts.items():
        entity_prob = entity_counts[entity] / len(contents)
        disclosure = math.log(pair_count / term_counts[term] / entity_prob) / -math.log(
            entity_prob
        )
        if (
            pair_count >= 2
            and disclosure >= 0.1
            and term_counts[term] <= 2**max_bits_left * pair_count
        ):
            expected[term] = max(disclosure, expected.get(term, 0))
    policy = RedactionPolicy(
        min_disclosure=0.1,
        max_bits_left=max_bits_left,
        generalise=lambda term: F.lit(None).cast("string"),
    )
    actual = find_disclosing_terms(texts(spark, enumerate(contents)), policy).collect()
    assert len(expected) > 5
    assert {row.term: row.disclosure for row in actual} == pytest.approx(expected)


def test_supports_custom_entity_detector_and_taxonomy(spark):
    policy = RedactionPolicy(
        detectors=(Detector("illness", r"(?i)\bmoonpox\b"),),
        generalise=lambda term: F.when(term.isin("lunazol", "aspirin"), "medicine"),
    )
    contents = [
        *["Moonpox needs lunazol"] * 3,
        *["it needs aspirin"] * 40,
        *generate_filler_texts(40),
    ]
    contents = [text + "." * n for n, text in enumerate(contents)]
    assert (
        collect_sanitised(spark, contents, policy)[0].text == "[ILLNESS] needs medicine"
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark, assert_native):
    expected_by_input = {
        **{
            text: text
            for text in (*EDGE_CASE_TEXTS, "a" * 200_000 + " @", "1 " * 100_000)
        },
        "\ufeffcall +4222222222222\ufeff or 10.0.0.1": "\ufeffcall [PHONE]\ufeff or [IP]",
        "x@y" + ".z" * 50_000: "[EMAIL]",
        "; ".join(["é: 1.1.1.1"] * 2000): "; ".join(["é: [IP]"] * 2000),
    }
    rows = [(None, text) for text in expected_by_input] * 2 + [(1, "call or é")] * 30
    result_df = sanitise(
        with_extra_columns(texts(spark, rows), "spans terms key edits")
    )
    actual = result_df.collect()
    assert Counter(row.text for row in actual) == Counter(
        expected_by_input.get(t, t) for _, t in rows
    )
    assert all((row.terms, row.key, row.edits) == ("mine",) * 3 for row in actual)
    overlapping_spans = next(
        row.spans for row in actual if "[PHONE]" in (row.text or "")
    )
    assert overlapping_spans == [("ip", 25, 33), ("card", 7, 20), ("phone", 6, 20)]
    assert_native(result_df)


def test_empty_input_returns_no_rows(spark):
    assert collect_sanitised(spark, []) == []


def test_query_reports_all_identifiers_and_preserves_clean_documents(spark):
    sf_dir = data_dir("sf0.01")
    original_texts = dict(
        read_table(spark, sf_dir, "documents").select("doc_id", "text").collect()
    )
    rows = queries.sanitised_documents(spark, sf_dir).collect()
    assert len(rows) == len(original_texts)
    for row in rows:
        spans = reference_spans(original_texts[row.doc_id])
        formatted_spans = ",".join("%s:%d:%d" % span for span in spans)
        kinds = [span[0] for span in spans]
        assert row[1:5] == tuple(map(kinds.count, REFERENCE_DETECTORS))
        assert row.base_sha256 == hashlib.sha256(formatted_spans.encode()).hexdigest()
        assert row.spans.startswith(formatted_spans)
    clean_rows = [row for row in rows if not any(row[1:5])]
    assert sum(
        row.text == original_texts[row.doc_id] for row in clean_rows
    ) >= 0.99 * len(clean_rows)
