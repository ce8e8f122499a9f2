import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import texts, with_extra_columns
from tests.support import data_dir
from tripflow.llm import queries, web
from tripflow.llm.language import (
    TRIGRAM_WEIGHT,
    identify_languages,
    train_language_model,
)
from tripflow.queries.inputs import read_table

PAGE_SCHEMA = "doc_id bigint, text string, site string, tag string"
# "hotel" is equally likely in both languages, so only non-text signals can classify it.
ENGLISH = "the quick thing with hotel"
GERMAN = "der alte bursch ganz hotel"
EITHER = "hotel"


@pytest.fixture(scope="module")
def model(spark):
    rows = [(ENGLISH, "en"), (GERMAN, "de"), (None, "de"), ("zzz", None)]
    return train_language_model(texts(spark, rows, "text string, lang string"))


def collect_identified_languages(spark, model, rows, **options):
    docs = texts(spark, [(i, *row) for i, row in enumerate(rows)], PAGE_SCHEMA)
    return sorted(identify_languages(docs, model, "site", "tag", **options).collect())


def test_each_signal_resolves_ambiguous_text(spark, model):
    cases = {
        (EITHER, None, "EN-gb"): "en",
        (EITHER, "shop.example.uk", None): "en",
        (EITHER, "shop.example.at", None): "de",
        (EITHER, "news.english.com", None): "en",
        (EITHER, "unseen.english.com", None): "en",
        (EITHER, "german.english.com", None): "de",
        (GERMAN * 3, "news.english.com", "en"): "de",
    }
    background_rows = [(ENGLISH, "news.english.com", None)] * 90
    background_rows += [(GERMAN, "german.english.com", None)] * 30 + [
        (GERMAN, None, None)
    ] * 70
    predictions = collect_identified_languages(spark, model, [*cases, *background_rows])
    assert [row.language for row in predictions[: len(cases)]] == list(cases.values())


def test_posterior_matches_formula(spark, model, nothing_is_small):
    rows = [
        (EITHER, "a.site.de", "en"),
        (GERMAN, "a.site.de", None),
        (ENGLISH, "b.site.de", None),
    ]
    rows += [(ENGLISH, "other.com", None)] * 2
    likelihoods = np.exp(
        [model.log_likelihoods(row[0].encode()) * TRIGRAM_WEIGHT for row in rows]
    )
    text_probs = likelihoods / likelihoods.sum(axis=1, keepdims=True)
    corpus_prior = (text_probs.sum(axis=0) + 1) / (len(rows) + 3)
    host_prior = (text_probs[1] + 10 * (text_probs[2] + 10 * corpus_prior) / 11) / 11
    joint = (
        text_probs[0]
        * host_prior
        * (np.array([0, 0.9, 0]) + 0.1 / 3)
        * (np.array([0.7, 0, 0]) + 0.3 / 3)
    )
    prediction = collect_identified_languages(spark, model, rows)[0]
    assert model.languages == ("de", "en", "und")
    assert prediction.confidence == pytest.approx(joint.max() / joint.sum())


def test_rejects_undetermined_ambiguous_and_unwanted_languages(spark, model):
    contents = [
        None,
        "",
        "12 + 34",
        "чужой язык " * 9,
        EITHER,
        GERMAN,
        f"{ENGLISH} " * 20_000,
    ]
    predictions = collect_identified_languages(
        spark, model, [(text, None, "xx") for text in contents], wanted=["en"]
    )
    assert [row.language for row in predictions[:4]] == ["und"] * 4
    assert [row.confidence for row in predictions[:3]] == [0, 0, 0]
    assert [row.accepted for row in predictions] == [False] * 6 + [True]


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark, model):
    docs = with_extra_columns(
        texts(spark, [(None, ENGLISH)] * 2), "language vote host row"
    )
    result_df = identify_languages(docs, model).select(
        "doc_id", "language", "vote", "host", "row"
    )
    assert result_df.collect() == [(None, "en", "mine", "mine", "mine")] * 2


def test_handles_empty_training_data_and_empty_input(spark):
    empty_model = train_language_model(texts(spark, [], "text string, lang string"))
    (row,) = collect_identified_languages(
        spark, empty_model, [(ENGLISH, "a.com", "en")]
    )
    assert (row.language, row.confidence, row.accepted) == ("und", 0, False)
    assert collect_identified_languages(spark, empty_model, []) == []


def test_held_out_documents_are_identified(spark):
    docs = read_table(spark, data_dir("sf0.01"), "documents")
    model = train_language_model(docs.filter("doc_id % 2 = 0"))
    result_df = identify_languages(docs.filter("doc_id % 2 = 1"), model, host="source")
    assert result_df.filter("accepted AND language = lang").count() >= 0.99 * 500


def test_query_covers_pages_and_documents(spark):
    rows = queries.identified_languages(spark, data_dir("sf0.001")).collect()
    pages = [row for row in rows if row.page_id is not None]
    assert (len(pages), len(rows)) == (50, 250)
    assert sum(row.text_language == row.declared for row in pages) >= 48


def test_extracts_text_and_language_signals_from_html_and_url(spark):
    html = """<!DOCTYPE html><HTML class=x xml:lang='de-AT'><script>a="</p>"</script><!-- x -->
        <nav>Menu</nav><p>Guten&nbsp;Tag 1 < 2</p>"""
    meta_html = '<html><meta content="fr" http-equiv="Content-Language"><style>open'
    rows = [
        (html, "https://me@WWW.Shop.co.uk:80/a"),
        (meta_html, "http://a.b.c.de."),
        ("", "junk"),
    ]
    host_col = web.host_name(F.col("url"))
    html_col = F.col("html")
    result_df = texts(spark, [*rows, (None, None)], "html string, url string").select(
        F.trim(F.regexp_replace(web.visible_text(html_col), r"\s+", " ")),
        web.declared_language(html_col),
        web.registered_domain(host_col),
        web.suffix_language(host_col),
    )
    assert result_df.collect() == [
        ("Guten Tag 1 < 2", "de-AT", "shop.co.uk", "en"),
        ("", "fr", "c.de", "de"),
        ("", None, None, None),
        (None, None, None, None),
    ]
