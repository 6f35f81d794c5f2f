"""Test BagMinHash similarity estimates and compare near-duplicate clusters with brute force."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from shopquay.llm.bagminhash import compute_bag_signatures
from shopquay.llm.linking import build_similarity_edges
from shopquay.llm.near_duplicates import (
    NearDuplicateConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from shopquay.llm.queries import duplicate_classes
from shopquay.llm.texts import TextBatch
from shopquay.workspace import ScratchDir
from tests.helpers import collect_sorted, values
from tests.llm.corpora import make_documents, prose, words


def brute_force_classes(texts):
    def count_shingles(text):
        tokens = text.lower().split()
        return Counter(tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1)))

    labels = list(range(len(texts)))
    for (a, first), (b, second) in combinations(
        enumerate(map(count_shingles, texts)), 2
    ):
        if 5 * (first & second).total() >= 4 * (first | second).total():
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return [
        (key, label, labels.count(label), key == label)
        for key, label in enumerate(labels)
    ]


def apply_random_edits(tokens, num_edits, rng):
    positions = rng.sample(range(len(tokens)), num_edits)
    return [
        f"x{rng.random()}" if i in positions else word for i, word in enumerate(tokens)
    ]


@pytest.mark.parametrize(
    ("first", "second"),
    [
        ([1, 1, 0], [1, 1, 1]),
        ([5], [7]),
        ([3, 1_000, 2], [6, 700, 0]),
        ([10**9, 1], [3 * 10**8, 9]),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard(first, second):
    weights = np.array([first, second] * 100)
    bags, positions = np.nonzero(weights)
    elements = np.random.default_rng(0).integers(
        2**63, size=(100, len(first)), dtype=np.uint64
    )
    signatures = compute_bag_signatures(
        bags, elements[bags // 2, positions], weights[bags, positions], 160
    )
    jaccard = np.minimum(first, second).sum() / np.maximum(first, second).sum()
    assert np.mean(signatures[::2] == signatures[1::2]) == pytest.approx(
        jaccard, abs=0.012
    )


def test_signature_is_independent_of_other_texts_in_batch():
    texts = ["", "a", prose(0), "a " * 999, prose(1, 5_000)]
    compute_signatures = NearDuplicateConfig().signatures
    assert compute_signatures(TextBatch.of(texts)) == [
        compute_signatures(TextBatch.of([text]))[0] for text in texts
    ]


@pytest.mark.parametrize("block_rows", [4, NearDuplicateConfig.block_rows])
def test_clusters_match_brute_force(spark, block_rows):
    rng = random.Random(0)
    base = words("base", 120)
    chain = [words("chain", 100)]
    for _ in range(12):
        chain.append(apply_random_edits(chain[-1], 1, rng))
    variants = [
        apply_random_edits(base, num_edits, rng) for num_edits in (0, 1, 2, 3, 4) * 8
    ]
    near_threshold = [words("edge", count) for count in (104, 84, 67)]
    same_set_different_weights = [["a"] * count for count in (9, 50, 60)]
    texts = [
        *map(
            " ".join, (*chain, *variants, *near_threshold, *same_set_different_weights)
        )
    ]
    texts += ["one two", "One\ttwo", "two one", *map(prose, range(10))]
    rng.shuffle(texts)
    clusters = cluster_near_duplicates(
        make_documents(spark, texts), NearDuplicateConfig(block_rows=block_rows)
    )
    assert collect_sorted(clusters) == brute_force_classes(texts)


def test_large_cluster_produces_one_edge_per_duplicate(spark):
    rng, base = random.Random(0), words("base", 200)
    members = make_documents(
        spark, [" ".join(apply_random_edits(base, 1, rng)) for _ in range(600)]
    ).selectExpr(
        "0L AS group", "doc_id AS node", "length(text) AS size", "text AS payload"
    )
    with ScratchDir(spark, "links") as scratch:
        edges = build_similarity_edges(
            scratch.save(members), NearDuplicateConfig(block_rows=50).by_text(), scratch
        )
        assert collect_sorted(edges) == [(0, node) for node in range(1, 600)]


def test_assigns_edge_case_rows_to_expected_clusters(spark, corpus):
    def build_expected_row(key, text):
        known_clusters = {4: (4, 2), 5: (4, 2), 6: (6, 2)}
        label, size = (
            known_clusters.get(key, (key, 1)) if (text or "").strip() else (1, 4)
        )
        return key, label, size, key == label

    rows = collect_sorted(duplicate_classes(spark, corpus.folder))
    assert Counter(rows) == Counter(
        build_expected_row(*document) for document in corpus.texts
    )


def test_keeps_one_unchanged_row_per_cluster(corpus):
    deduplicated_df = drop_near_duplicates(corpus.documents)
    assert (
        values(deduplicated_df, "doc_id")
        == [None, 1, 4, 6, 7, 7, 8, 9, 10][: len(corpus.texts)]
    )
    assert set(collect_sorted(deduplicated_df)) <= set(collect_sorted(corpus.documents))
