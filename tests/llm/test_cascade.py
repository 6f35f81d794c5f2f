"""Test quality metrics against a Python reference, and cascade ordering and short-circuiting."""

import re
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shopquay.llm import cascade, measures
from shopquay.llm.cascade import (
    PROSE_RULES,
    TEXT_COUNTS,
    Rule,
    RuleProfile,
    find_first_failed_rule,
)
from shopquay.llm.queries import quality_verdicts
from shopquay.llm.texts import TextBatch
from shopquay.sources.files import read_table
from tests.comparison import assert_matches_sql
from tests.helpers import collect_sorted
from tests.llm.corpora import make_documents, prose, words

FRAGMENTS = ["a b c d ", "a a a a ", "é", "#", "\n", "\n", " ", "\r", " "]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join)


def reference_counts(text):
    tokens = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    repeat_starts = [
        start for start, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1
    ]
    covered = {start + offset for start in repeat_starts for offset in range(8)}
    symbol_count = len(re.findall("[#*$%&|<>]", text))
    return (
        len(tokens),
        len("".join(tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(covered),
    )


@settings(max_examples=300)
@given(st.lists(TEXTS, min_size=1, max_size=4))
def test_counts_match_python_reference(batch):
    actual = zip(
        *(measure(TextBatch.of(batch)) for measure in TEXT_COUNTS.values()), strict=True
    )
    assert list(actual) == [reference_counts(text) for text in batch]


# Each text is constructed to fail the rule named by its key.
LOW_QUALITY_TEXTS = {
    "too_short": prose(0, 19),
    "repeated_passages": f"{prose(0)} {prose(0, 30)}",
    "repeated_lines": "\nan advert for something\n".join(words(0, 30)),
    "one_word_dominates": " buy ".join(words(0, 30)),
    "odd_word_length": " ".join(word * 4 for word in words(0, 30)),
    "symbols": "## ".join(words(0, 30)),
    "capitals": prose(0).upper(),
    "few_letters": " ".join(map(str, range(100, 130))),
}


@pytest.mark.parametrize("rule", PROSE_RULES, ids=lambda rule: rule.name)
def test_each_rule_rejects_low_quality_text_and_accepts_prose(rule):
    assert rule.rejects(
        TextBatch.of([LOW_QUALITY_TEXTS[rule.name], prose(0)])
    ).tolist() == [True, False]


@given(st.permutations(PROSE_RULES))
def test_rule_order_does_not_change_accepted_texts(rules):
    failed_rules = find_first_failed_rule(
        TextBatch.of([prose(0), "", *LOW_QUALITY_TEXTS.values()]), rules
    )
    assert [name is None for name in failed_rules] == [True] + [False] * (
        1 + len(LOW_QUALITY_TEXTS)
    )


def test_rejected_text_skips_later_rules():
    seen = []
    spy_rule = Rule(
        "watcher", lambda texts: np.array([seen.append(text) or 0 for text in texts])
    )
    rules = [Rule("short", measures.word_count, least=2), spy_rule]
    assert find_first_failed_rule(TextBatch.of(["a", "a b"]), rules).tolist() == [
        "short",
        None,
    ]
    assert seen == ["a b"]


def test_rules_are_ordered_by_new_rejections_per_second():
    stats = {
        "dear": (9, "1111"),
        "twin": (1.1, "1100"),
        "best": (1, "1100"),
        "rare": (1, "0010"),
    }
    stats["tied"] = stats["twin"]
    profiles = [
        RuleProfile(Rule(name, measures.word_count), seconds, np.array([*flags]) == "1")
        for name, (seconds, flags) in stats.items()
    ]
    ordered_names = [rule.name for rule in cascade.order_rules(profiles)]
    assert ordered_names == ["best", "rare", "dear", "twin", "tied"]


def test_rule_that_rejects_sample_is_ordered_first(spark):
    documents_df = make_documents(spark, [prose(seed).upper() for seed in range(40)])
    profiles = cascade.profile_rules(documents_df, PROSE_RULES, sample_documents=10)
    assert {len(profile.rejected) for profile in profiles} == {10}
    assert cascade.order_rules(profiles)[0].name == "capitals"


def test_verdicts_match_reference_sql_and_labels(spark, sample_dir):
    verdicts_df = quality_verdicts(spark, sample_dir)
    sql = (
        Path(cascade.__file__)
        .with_name("quality_verdicts.sql")
        .read_text(encoding="utf-8")
    )
    assert_matches_sql(verdicts_df, sql, sample_dir)
    labels_df = read_table(spark, sample_dir, "labels")
    labelled_df = verdicts_df.where("n_words >= 20").join(labels_df, "doc_id")
    assert np.mean([row.kept == row.quality for row in labelled_df.collect()]) > 0.97


def test_edge_case_rows_match_reference_counts(spark, corpus):
    def make_expected_row(doc_id, counts):
        return doc_id, *counts, counts[0] < 20, counts[0] >= 20

    rows = collect_sorted(quality_verdicts(spark, corpus.folder))
    expected_counts = [
        (doc_id, reference_counts(text or "")) for doc_id, text in corpus.texts
    ]
    assert Counter(rows) == Counter(
        make_expected_row(*document) for document in expected_counts
    )
