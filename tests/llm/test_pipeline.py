"""Test the five-stage corpus pipeline; the final token IDs must reflect every stage."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shopquay.llm import decontamination, latent
from shopquay.llm.tokenization import decode_token_ids, load_standard_vocabulary
from tests.helpers import collect_sorted, values
from tests.llm.corpora import LEAKED_TEXT, make_documents, prose, write_corpus


def test_encodes_only_clean_deduplicated_documents(spark, corpus):
    encoded_df = corpus_pipeline.run(spark, corpus.folder)
    decoded_df = encoded_df.select(
        "doc_id", decode_token_ids(F.col("ids"), load_standard_vocabulary())
    )
    expected = {
        (key, text.replace("last@example.com", "[EMAIL]"))
        for key, text in corpus.texts
        if text and key in (None, 4, 6, 7, 8)
    }
    assert encoded_df.columns == ["doc_id", "ids", "n_tokens"]
    assert Counter(collect_sorted(decoded_df)) == Counter(expected)


def test_language_stage_preserves_rows_containing_letters(spark, corpus):
    filtered_df = corpus_pipeline.identify_language(
        spark, corpus.documents, corpus.folder
    )
    assert filtered_df.dtypes == corpus.documents.dtypes
    assert collect_sorted(filtered_df) == collect_sorted(
        corpus.documents.where("text RLIKE '[a-z]'")
    )


@pytest.mark.parametrize(
    ("name", "survivors"),
    [
        ("deduplicate", [None, 1, 4, 6, 7, 7, 8, 9, 10]),
        ("decontaminate", [None, None, 1, 2, 3, 4, 5, 6, 6, 7, 7, 8, 10]),
        ("redact", [None, None, 1, 2, 3, 4, 5, 6, 6, 7, 7, 8, 9, 10]),
    ],
)
def test_intermediate_stage_handles_unfiltered_edge_case_rows(
    spark, corpus, name, survivors
):
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, corpus.documents, corpus.folder
    )
    assert result_df.dtypes == corpus.documents.dtypes
    assert values(result_df, "doc_id") == (survivors if corpus.texts else [])


def test_decontamination_fits_on_all_input_rows(spark, tmp_path, monkeypatch):
    def fit_spy(texts, *args):
        fit_row_counts.append(texts.count())
        return latent.fit_latent_space(texts, *args)

    fit_row_counts = []
    folder = write_corpus(tmp_path, [(1, LEAKED_TEXT)])
    monkeypatch.setattr(decontamination, "fit_latent_space", fit_spy)
    documents = make_documents(
        spark, [*(prose(n, 5) for n in range(4_500)), LEAKED_TEXT]
    )
    clean_df = corpus_pipeline.decontaminate(spark, documents, folder)
    assert fit_row_counts == [4_501]
    assert values(clean_df, "doc_id") == list(range(4_500))


def test_tokenize_stage_encodes_every_edge_case_row(spark, corpus):
    encoded_df = corpus_pipeline.tokenize(spark, corpus.documents, corpus.folder)
    decoded_col = decode_token_ids(F.col("ids"), load_standard_vocabulary())
    actual = collect_sorted(
        encoded_df.select("doc_id", decoded_col, F.col("n_tokens") > 0)
    )
    assert Counter(actual) == Counter(
        (key, text or "", bool(text)) for key, text in corpus.texts
    )
