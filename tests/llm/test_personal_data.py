"""Test PII patterns, the semi-Markov CRF and redaction. All personal data is synthetic."""

import hashlib
import re
import sys
from collections import Counter
from itertools import product
from string import ascii_lowercase

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shopquay.llm import personal_data, pii_features
from shopquay.llm.personal_data import (
    redact_personal_data,
    standard_tagger,
    predict_spans,
)
from shopquay.llm.pii_examples import generate_synthetic_examples
from shopquay.llm.pii_patterns import find_pattern_spans
from shopquay.llm.pii_tokens import TokenizedText
from shopquay.llm.queries import personal_data_spans
from shopquay.llm.semi_crf import Segments, SemiCrf, compute_marginals
from shopquay.llm.texts import TextBatch
from shopquay.sources.files import read_table
from shopquay.sources.literals import from_rows
from tests.helpers import collect_sorted
from tests.llm.corpora import LONG_TEXT, make_documents

FRAGMENTS = [
    *"a.@-+ (1é",
    "a@b.c",
    "b.c",
    "0255.",
    "1.2.3.4",
    "256",
    "+1 ",
    "4111 1111",
    "1" * 8,
]
# Synthetic fragments: unusual letters, digits and whitespace, obfuscated symbols, overlong words.
TOKEN_FRAGMENTS = [
    *"aA1 \n_@([.éİßẞΣǅ中²½ⓐ\0\x1c\xa0😀",
    "[at]",
    "(dot]",
    "\u212aey",
    "straße",
    "x" * 60,
]


def reference_spans(text):
    def is_luhn_valid(digits):
        weighted = (int(digit) << i % 2 for i, digit in enumerate(reversed(digits)))
        return sum(sum(divmod(value, 10)) for value in weighted) % 10 == 0

    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda m, n: True,
        ),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m, n: max(map(int, m.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda m, n: 16 <= len(n) <= 19 and is_luhn_valid(n),
        ),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m, n: 8 <= len(n) <= 15),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


def assert_matches_per_token_features(text):
    matches = list(re.finditer(r"[^\W_]+|[\[(](at|dot)[\])]|\S|\n", text))
    tokens = [{"at": "@", "dot": "."}.get(match[1], match[0][:64]) for match in matches]
    tokenized = TokenizedText(text)
    assert [*zip(tokenized.starts, tokenized.ends, strict=True)] == [
        match.span() for match in matches
    ]
    features = pii_features._build_feature_matrix(tokenized).T
    assert np.array_equal(
        features, [pii_features._extract_token_features(token) for token in tokens]
    )


def enumerate_segmentations(start, length):
    """Return all segmentations from ``start`` using two labels and one- or two-token entities."""
    if start >= length:
        return [[]] * (start == length)
    entities = [(start, start + size, label) for size in (1, 2) for label in (1, 2)]
    tagged = [
        [entity, *rest]
        for entity in entities
        for rest in enumerate_segmentations(entity[1], length)
    ]
    return enumerate_segmentations(start + 1, length) + tagged


@settings(max_examples=1_000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join))
def test_linear_time_patterns_match_reference(text):
    assert find_pattern_spans(text) == reference_spans(text)


def test_long_character_runs_avoid_quadratic_backtracking():
    assert find_pattern_spans("a" * 500_000 + " @b.c " + "1" * 500_000 + ".2.3.4") == []


@settings(max_examples=1_000)
@given(st.lists(st.sampled_from(TOKEN_FRAGMENTS), max_size=12).map("".join))
def test_edge_case_tokenization_and_features_match_per_token_reference(text):
    assert_matches_per_token_features(f"\n{text}")


def test_all_characters_and_lexicon_words_match_per_token_reference():
    characters = (
        c for c in map(chr, range(sys.maxunicode + 1)) if c.isprintable() or c.isspace()
    )
    assert_matches_per_token_features(" ".join(f"A{c} {c}{c}" for c in characters))
    words = " ".join([*pii_features.LEXICON.values(), "ringstraße", "ringstrasse"])
    assert_matches_per_token_features(f"{words} {words.title()} {words.upper()}")


def test_large_vocabulary_avoids_per_token_feature_extraction():
    words = ["".join(letters) for letters in product(ascii_lowercase, repeat=3)]
    pii_features._extract_token_features.cache_clear()
    tokens = pii_features.Tokens(" ".join([*words, *map(str.title, words)]))
    assert len(tokens.starts[1:-1]) == 2 * len(words)
    assert pii_features._extract_token_features.cache_info().misses < len(words) / 10


@pytest.mark.parametrize("seed", range(10))
def test_decoding_and_marginals_match_enumeration(seed):
    rng = np.random.default_rng(seed)
    spans = [
        (start, end) for start in range(5) for end in (start + 1, start + 2) if end <= 5
    ]
    scores = rng.normal(-0.5, 1, (len(spans), 3))
    transitions = np.pad(rng.normal(size=(2, 2)), (1, 0))

    def score_path(path):
        transition_scores = (
            transitions[a[2], b[2]] for a in path for b in path if a[1] == b[0]
        )
        return sum(scores[spans.index(e[:2]), e[2]] for e in path) + sum(
            transition_scores
        )

    paths, (starts, ends) = enumerate_segmentations(0, 5), np.array(spans).T
    model = SemiCrf(pd.Index(range(len(spans))), scores, transitions)
    candidates = Segments(starts, ends, np.arange(len(spans))[:, None])
    assert model.decode([candidates]) == max(paths, key=score_path)
    weights = np.exp([score_path(path) for path in paths])
    expected = [
        [weights @ [(*span, kind) in p for p in paths] for kind in (1, 2)]
        for span in spans
    ]
    marginals = compute_marginals(0 * starts, starts, ends, scores, transitions)[0]
    assert marginals[:, 1:] == pytest.approx(np.array(expected) / weights.sum())


def test_held_out_snippets_are_tagged_accurately():
    intersection = union = 0
    for text, spans in generate_synthetic_examples(600, seed=1):
        predicted = set(predict_spans(text, standard_tagger()))
        intersection = intersection + len(predicted & set(spans))
        union = union + len(predicted | set(spans))
    assert intersection / union > 0.9


def test_redaction_uses_context_and_separates_adjacent_entities(spark):
    redacted = {
        "Dr. Watson, born on 12/03/1971, lives at 221 Baker Street.": (
            "Dr. [NAME], born on [BIRTH_DATE], lives at [ADDRESS]."
        ),
        "so +1 (017) 555-7713 9807915762804490 and": "so [PHONE] [CARD] and",
        f'😀 a@b.example token = "{"3f" * 20}" x': '😀 [EMAIL] token = "[SECRET]" x',
        "write to a@10.0.0.1 now": "write to [EMAIL] now",
    }
    clean_text = "Version 3.2.1 of the Apache License came on 12/03/1971 in New York for $1,299.00."
    documents = make_documents(spark, [*redacted, clean_text])
    assert collect_sorted(redact_personal_data(documents)) == [
        *enumerate([*redacted.values(), clean_text])
    ]


def test_redacts_unicode_names_and_secrets_without_nearby_digits(spark):
    # The names and secrets are synthetic test data.
    redacted = {
        "see Dr. Şahin today": "see Dr. [NAME] today",
        "Dear Łukasz Żak": "Dear [NAME]",
        "my name is Иван Петров": "my name is [NAME]",
        "voir Mme. Dupont": "voir Mme. [NAME]",
        'token = "qHxTzLmWvBnRkPdYsGfJcAeU"': 'token = "[SECRET]"',
        'password = "swordfish" here': 'password = "[SECRET]" here',
        "the key is under the mat": "the key is under the mat",
    }
    documents = make_documents(spark, [*redacted])
    assert collect_sorted(redact_personal_data(documents)) == [
        *enumerate(redacted.values())
    ]


def test_batch_tagging_matches_exhaustive_per_text_tagging():
    def tag_exhaustively(text):
        tokens = pii_features.Tokens(text)
        pattern_spans = find_pattern_spans(text)
        tokens.block(pattern_spans)
        candidates = tokens._segments(
            np.flatnonzero(tokens._flags & pii_features._OPENS)
        )
        return {(*span, True) for span in pattern_spans} | {
            (
                personal_data.PII_KINDS[label - 1],
                tokens.starts[start],
                tokens.ends[end - 1],
                False,
            )
            for start, end, label in standard_tagger().decode([candidates])
        }

    texts = [
        "see Dr.",
        "Watson",
        "",
        'token = "',
        "abc",
        *dict(generate_synthetic_examples(300, seed=2)),
    ]
    batch_spans = personal_data._detect_batch_spans(
        TextBatch.of(texts), standard_tagger()
    )
    assert [*map(set, batch_spans)] == [*map(tag_exhaustively, texts)]


def test_tagger_learns_from_custom_labels(spark):
    badge_spans = [{"kind": "id_number", "start": 6, "end": 14}]
    rows = [(f"badge Z{n}/{n} room {n}", badge_spans) for n in range(100, 400)]
    schema = "text string, spans array<struct<kind string, start int, end int>>"
    tagger = personal_data.train_tagger(
        from_rows(spark, [*rows, (None, None), ("", None)], schema)
    )
    assert list(predict_spans("my badge Z777/123 room 555", tagger)) == [
        ("id_number", 9, 17)
    ]


def test_redacts_sample_pii_and_preserves_clean_texts(spark, sample_dir):
    documents = read_table(spark, sample_dir, "documents").selectExpr(
        "*", "text AS original"
    )
    for row in redact_personal_data(documents).collect():
        assert not re.search("[0-9]{3}|@", row.text)
        assert (row.text == row.original) != bool(re.search("[0-9]{2}|@", row.original))
        assert row.n_chars == len(row.text)


def test_returns_spans_for_every_edge_case_row(spark, corpus):
    def build_expected_row(key):
        spans = f"email:{LONG_TEXT.index('last@')}:{len(LONG_TEXT)}" * (key == 8)
        return (
            key,
            int(key == 8),
            0,
            0,
            0,
            hashlib.sha256(spans.encode()).hexdigest(),
            spans,
        )

    rows = collect_sorted(personal_data_spans(spark, corpus.folder))
    assert Counter(rows) == Counter(
        build_expected_row(key) for key, _text in corpus.texts
    )


def test_detects_spans_per_row_with_null_and_duplicate_ids(spark):
    name_text = "😀\0 see Dr. Watson"
    email_text = "to ann [at] shop [dot] example"
    spans = {
        name_text: [("name", 11, 17, False)],
        email_text: [("email", 3, 30, False)],
    }
    rows = [
        (None, name_text),
        (None, None),
        (1, name_text),
        (1, name_text),
        (1, email_text),
        (2, ""),
        (3, " \n"),
    ]
    spans_df = personal_data.find_personal_data(
        from_rows(spark, rows, "doc_id bigint, text string")
    )
    assert spans_df.collect() == [(key, spans.get(text, [])) for key, text in rows]


def test_redaction_preserves_edge_case_rows_without_pii(corpus):
    before = collect_sorted(corpus.documents)
    after = collect_sorted(redact_personal_data(corpus.documents))
    changed_ids = [row[0] for row, old in zip(after, before, strict=True) if row != old]
    assert changed_ids == [8][: len(corpus.texts)]
