"""Test each language identification signal and accuracy on held-out documents."""

from collections import Counter

import numpy as np
import pytest

from shopquay.llm import language
from shopquay.llm.language import (
    identify_languages,
    filter_by_language,
    train_language_model,
)
from shopquay.llm.queries import text_languages
from shopquay.sources.files import read_table
from shopquay.sources.literals import from_rows
from tests.helpers import evaluate_expression, values
from tests.llm.corpora import make_documents, prose

# This model assigns every text the same likelihood in English and French.
UNIFORM_MODEL = language.LanguageModel(
    ("en", "fr"), np.full((2, 1 << language.TRIGRAM_BITS), 60.0)
)


def collect_fused_predictions(spark, rows):
    schema = "doc_id int, url string, declared string"
    metadata_df = from_rows(
        spark, [(key, *row) for key, row in enumerate(rows)], schema
    )
    documents = metadata_df.selectExpr("*", "'ab' AS text")
    predictions = identify_languages(
        documents, UNIFORM_MODEL, address="url", declared="declared"
    )
    return [(row.lang, row.confidence) for row in sorted(predictions.collect())]


def test_identifies_held_out_documents_and_rejects_unknown_languages(spark, sample_dir):
    documents = read_table(spark, sample_dir, "documents").selectExpr(
        "*", "lang AS truth"
    )
    unknown_df = make_documents(
        spark, ["Это совсем другой язык", "这是另一种语言"]
    ).selectExpr("*", "'und' truth")
    held_out_df = documents.where("doc_id % 3 = 0").unionByName(
        unknown_df, allowMissingColumns=True
    )
    model = train_language_model(documents.where("doc_id % 3 > 0"))
    predictions = identify_languages(
        held_out_df, model, ["truth"], address="source"
    ).collect()
    assert np.mean([row.lang == row.truth and row.kept for row in predictions]) > 0.98
    assert [(row.lang, row.kept) for row in predictions if row.truth == "und"] == [
        ("und", False)
    ] * 2


def test_ties_resolve_to_first_language_and_signal_odds_multiply(spark):
    assert collect_fused_predictions(spark, [(None, None)]) == [("en", 0.5)]
    odds = language.DECLARATION_ODDS * language.SUFFIX_ODDS
    expected = [("fr", pytest.approx(odds / (odds + 1), abs=1e-6))]
    assert (
        collect_fused_predictions(spark, [("HTTPS://me@Site.FR:80/a.uk", "fr-CA")])
        == expected
    )


def test_prior_uses_most_specific_domain_level_with_other_documents(spark):
    query_hosts = [
        "fr.site.com",
        "en.site.com",
        "new.site.com",
        "other.com",
        "other.org",
    ]
    declared_rows = [("fr.site.com", "fr")] * 60 + [("en.site.com", "en")] * 10
    declared_rows += [("big.com", "en")] * 200 + [("asso.org", "fr")] * 30
    predictions = collect_fused_predictions(
        spark, [(host, None) for host in query_hosts] + declared_rows
    )
    assert [lang for lang, _confidence in predictions[: len(query_hosts)]] == [
        "fr",
        "en",
        "fr",
        "en",
        "fr",
    ]


def test_extracts_declared_language_from_html(spark):
    pages = [
        "<HTML class=a xml:lang='de-AT'>",
        '<meta content="es" http-equiv=Content-Language>',
    ]
    pages += ["<html><p lang=fr>", None]
    declared = evaluate_expression(
        spark, language.extract_declared_language("v"), pages, "string"
    )
    assert declared == ["de", "es", None, None]


def test_model_without_labels_drops_only_texts_without_letters(spark):
    documents = make_documents(spark, [prose(0), "42", None]).selectExpr(
        "*", "null lang", "null source"
    )
    assert values(
        filter_by_language(documents, train_language_model(documents)), "doc_id"
    ) == [0]


def test_predicts_language_for_every_edge_case_row(spark, corpus):
    rows = text_languages(spark, corpus.folder).collect()
    expected = Counter(
        (
            key,
            (
                ("fr" if key == 7 else "en")
                if any(map(str.isalpha, text or ""))
                else "und"
            ),
        )
        for key, text in corpus.texts * 2
    )
    assert Counter((row.doc_id or row.page_id, row.lang) for row in rows) == expected
    assert all(row.kept == (row.lang != "und") for row in rows)
