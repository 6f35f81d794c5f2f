"""Test latent-space leak search against an exact SVD and brute-force document-item comparison."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shopquay.llm import decontamination, latent
from shopquay.llm.decontamination import (
    LeakSearchConfig,
    drop_contaminated,
    find_leaks,
    longest_common_subsequence,
)
from shopquay.llm.queries import benchmark_leaks
from shopquay.llm.texts import TextBatch
from shopquay.sources.files import read_table
from shopquay.sources.literals import from_rows
from tests.helpers import get_physical_plan, collect_sorted, values
from tests.llm.corpora import make_documents, prose, words


@settings(max_examples=200)
@given(st.text("abc", max_size=12), st.text("abcd", max_size=12))
def test_longest_common_subsequence_matches_reference(first, second):
    table = np.zeros((len(first) + 1, len(second) + 1), int)
    for i, j in np.ndindex(len(first), len(second)):
        diagonal = table[i, j] + (first[i] == second[j])
        table[i + 1, j + 1] = max(diagonal, table[i, j + 1], table[i + 1, j])
    assert longest_common_subsequence(first, second) == table[-1, -1]


def test_randomised_svd_approximates_exact_singular_values(spark):
    rng = random.Random(0)
    texts = [" ".join(rng.choices(words(n % 6, 12), k=32)) for n in range(90)]
    documents = make_documents(spark, texts).repartition(3)
    idf = latent.compute_idf(documents)
    rows = latent.Passages.of(TextBatch.of(texts).terms).rows()
    matrix = np.array(
        [(rows == bucket).sum(1) * idf[bucket] for bucket in np.unique(rows)]
    ).T
    exact = np.linalg.svd(matrix / np.linalg.norm(matrix, axis=1, keepdims=True)).S[:6]
    embeddings = latent.fit_latent_space(documents, idf, rows[:0], rank=6).embed_rows(
        rows
    )
    assert np.linalg.norm(embeddings, axis=0) == pytest.approx(exact, 0.01)


def test_gram_product_of_overlapping_passages_matches_dense_product(monkeypatch):
    monkeypatch.setattr(latent, "_MULTIPLIED_AT_ONCE", 7)
    passages = latent.Passages.of(
        TextBatch.of(["", "th th", prose(1, 500), prose(2, 33)]).terms
    )
    rows = passages.rows()
    rng = np.random.default_rng(0)
    idf = rng.random(latent.BUCKETS, np.float32)
    buckets = np.unique(rows)
    idf[0], columns = 0, np.zeros(latent.BUCKETS, np.int32)
    columns[buckets] = np.arange(len(buckets))
    basis = rng.standard_normal((len(buckets), 5), np.float32)
    matrix = np.array([(rows == bucket).sum(1) * idf[bucket] for bucket in buckets]).T
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True).clip(1e-6)
    total = np.zeros_like(basis)
    space = latent.LatentSpace(idf, columns, idf[buckets, None] * basis)
    latent._add_gram_product(total, passages, space)
    assert total[0, 0] == len(rows)
    assert idf[buckets, None] * total == pytest.approx(
        matrix.T @ matrix @ basis, abs=1e-4
    )


def test_latent_space_is_fitted_on_all_documents_by_default(spark, monkeypatch):
    def fit_spy(texts, *args):
        training_texts.extend(values(texts, "text"))
        return latent.fit_latent_space(texts, *args)

    training_texts = []
    texts = [prose(n, 12) for n in range(5_000)]
    monkeypatch.setattr(decontamination, "fit_latent_space", fit_spy)
    benchmark = make_documents(spark, [texts[7]]).toDF("item_id", "text")
    clean_df = drop_contaminated(make_documents(spark, texts), benchmark)
    assert len(training_texts) == len(texts) and training_texts == sorted(texts)
    assert set(range(len(texts))) - set(values(clean_df, "doc_id")) == {7}


def test_sample_leaks_match_verbatim_copies(spark, sample_dir):
    def read_normalised_texts(table):
        rows = read_table(spark, sample_dir, table).collect()
        return [
            (row[0], " ".join(re.findall(r"\w+", row.text.lower()))) for row in rows
        ]

    items = read_normalised_texts("benchmark")
    expected = [
        (key, n)
        for key, text in read_normalised_texts("documents")
        for n, item in items
        if item in text
    ]
    leaks = benchmark_leaks(spark, sample_dir)
    assert get_physical_plan(leaks).count(") ArrowEvalPython") == 1
    assert collect_sorted(leaks.select("doc_id", "item_id")) == sorted(expected) != []


def test_paraphrase_recall_against_exhaustive_search(spark):
    rng = random.Random(0)
    items = [words(f"item {n}", 15 + n % 50) for n in range(300)]
    texts = []
    for n, item in enumerate(items[:40]):
        paraphrase = [f"x{word}" if rng.random() < 0.25 else word for word in item]
        texts.append(" ".join([*words(n, n), *paraphrase, *words(-n, 20)]))
    benchmark = make_documents(spark, [*map(" ".join, items)]).toDF("item_id", "text")
    documents = make_documents(spark, [*texts, *map(prose, "abcdefghij")])
    approximate, exhaustive = (
        set(
            collect_sorted(
                find_leaks(documents, benchmark, config).select("doc_id", "item_id")
            )
        )
        for config in (LeakSearchConfig(), LeakSearchConfig(min_cosine=-np.inf, rank=2))
    )
    assert approximate <= exhaustive <= {(n, n) for n in range(40)}
    assert len(approximate) >= 0.9 * len(exhaustive) > 30


def test_paraphrase_recall_with_small_training_sample(spark, record_property):
    rng = random.Random(1)
    items = [words(f"item {n}", 15 + n % 50) for n in range(100)]
    texts = [prose(f"clean {n}", 30) for n in range(300)]
    for n, item in enumerate(items[:60]):
        paraphrase = [f"x{word}" if rng.random() < 0.25 else word for word in item]
        texts.append(" ".join([*words(n, n % 20), *paraphrase]))
    benchmark = make_documents(spark, [*map(" ".join, items)]).toDF("item_id", "text")
    documents = make_documents(spark, texts)
    approximate, exhaustive = (
        set(
            collect_sorted(
                find_leaks(documents, benchmark, config).select("doc_id", "item_id")
            )
        )
        for config in (
            LeakSearchConfig(fit_documents=4),
            LeakSearchConfig(min_cosine=-np.inf, rank=2),
        )
    )
    record_property("recall", f"{len(approximate)} of {len(exhaustive)}")
    assert approximate <= exhaustive
    assert len(approximate) >= 0.9 * len(exhaustive) > 45


def test_loose_paraphrase_requires_answer_match_in_any_block(spark):
    question = [f"term{n}" for n in range(20)]
    swapped = " ".join(question[10:] + question[:10])
    documents = make_documents(
        spark, [f"{swapped} It is Forty-Two.", swapped, *map(prose, range(20))]
    )
    items = [
        ("q", " ".join(question), "forty two"),
        ("other", prose("other", 10), None),
    ]
    benchmark = from_rows(spark, items, "item_id string, text string, answer string")
    leaks = find_leaks(
        documents, benchmark, LeakSearchConfig(block_bytes=200, fit_documents=None)
    )
    assert collect_sorted(leaks.drop("cosine")) == [(0, "q", 0.5, True)]


def test_detects_long_excerpts_of_long_items(spark):
    short = words("short item", 59)
    long = words("long item", 300)
    paraphrase = ["x" if i % 6 == 5 else word for i, word in enumerate(long[60:90])]
    excerpts = [short[:35], long[:170], long[104:136], paraphrase, long[40:50]]
    texts = [
        " ".join([prose(n), *excerpt, prose(-n - 1)])
        for n, excerpt in enumerate(excerpts)
    ]
    documents = make_documents(spark, [*texts, *map(prose, "abcdefghij")])
    benchmark = make_documents(spark, [" ".join(short), " ".join(long)]).toDF(
        "item_id", "text"
    )
    leaks = find_leaks(documents, benchmark).select("doc_id", "item_id")
    assert collect_sorted(leaks) == [(0, 0), (1, 1), (2, 1), (3, 1)]


def test_drops_only_contaminated_edge_case_row(spark, corpus):
    clean_df = drop_contaminated(
        corpus.documents, read_table(spark, corpus.folder, "benchmark")
    )
    assert collect_sorted(clean_df) == [
        row for row in collect_sorted(corpus.documents) if row[0] != 9
    ]
