"""Apply quality rules as a cascade: run cheap rules first and stop at a text's first failure.

Rule order affects the cost and which rule is reported, but never whether a text is kept.
"""

from __future__ import annotations

import math
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shopquay.llm import measures
from shopquay.llm.rows import bounded_sample
from shopquay.llm.tasks import Batches, map_batches, map_texts, sanitize_text
from shopquay.llm.texts import TextBatch, iter_slabs

Measure = Callable[[TextBatch], np.ndarray]

SAMPLE_DOCUMENTS = 1_000


@dataclass(frozen=True)
class Rule:
    """A quality rule that requires ``measure`` to be between ``least`` and ``most``, inclusive."""

    name: str
    measure: Measure
    least: float = -math.inf
    most: float = math.inf

    def rejects(self, texts: TextBatch) -> np.ndarray:
        """Return a boolean mask of the texts that fail the rule."""
        values = self.measure(texts)
        return (values < self.least) | (values > self.most)


PROSE_RULES = (
    Rule("too_short", measures.word_count, least=20),
    Rule("repeated_passages", measures.repeated_word_share, most=0.3),
    Rule("repeated_lines", measures.duplicate_line_share, most=0.3),
    Rule("one_word_dominates", measures.commonest_word_share, most=0.3),
    Rule("odd_word_length", measures.mean_word_length, least=2, most=12),
    Rule("symbols", measures.symbols_per_word, most=0.1),
    Rule("capitals", measures.capital_share, most=0.5),
    Rule("few_letters", measures.lettered_word_share, least=0.7),
)

TEXT_COUNTS: dict[str, Measure] = {
    "n_words": measures.word_count,
    "word_chars": measures.word_chars,
    "n_symbols": measures.symbol_count,
    "n_dup_lines": measures.duplicate_line_count,
    "n_repeat_words": measures.repeated_word_count,
}


@dataclass(frozen=True)
class RuleProfile:
    """A rule's CPU time in ``seconds`` on a sample, and a mask of the texts it ``rejected``."""

    rule: Rule
    seconds: float
    rejected: np.ndarray


def profile_rules(
    documents: DataFrame,
    rules: Sequence[Rule],
    sample_documents: int = SAMPLE_DOCUMENTS,
) -> list[RuleProfile]:
    """Profile each rule independently on an executor, using at most ``sample_documents`` texts."""

    def profile_partition(batches: Batches) -> Batches:
        for slab in (slab for batch in batches for slab in iter_slabs(batch["text"])):
            seconds, rejected = [], []
            for rule in rules:
                start_time = time.thread_time()
                rejected.append(rule.rejects(TextBatch(slab.strings)).tolist())
                seconds.append(time.thread_time() - start_time)
            yield pa.record_batch({"seconds": [seconds], "rejected": [rejected]})

    sample_df = bounded_sample(
        documents.select(sanitize_text("text").alias("text")), sample_documents
    )
    schema = "seconds array<double>, rejected array<array<boolean>>"
    profile_rows = (
        map_batches(sample_df, profile_partition, schema).collect() if rules else []
    )
    return [
        RuleProfile(
            rule,
            sum(row.seconds[index] for row in profile_rows),
            np.array(
                [flag for row in profile_rows for flag in row.rejected[index]], bool
            ),
        )
        for index, rule in enumerate(rules)
    ]


def order_rules(profiles: Sequence[RuleProfile]) -> list[Rule]:
    """Order rules greedily by rejections per second on the remaining sample.

    Only texts that pass the earlier rules are counted, so a rule gets no credit for redundant
    rejections. Ties are broken by lower cost, then by input order.
    """
    candidates, ordered_rules = list(profiles), []
    remaining = np.True_

    def priority(profile: RuleProfile) -> tuple[float, float]:
        rejections = np.count_nonzero(profile.rejected & remaining)
        return rejections / max(profile.seconds, 1e-9), -profile.seconds

    while candidates:
        best = candidates.pop(
            max(range(len(candidates)), key=lambda index: priority(candidates[index]))
        )
        remaining = remaining & ~best.rejected
        ordered_rules.append(best.rule)
    return ordered_rules


def find_first_failed_rule(texts: TextBatch, rules: Sequence[Rule]) -> np.ndarray:
    """Return the name of each text's first failed rule, or ``None``. Later rules are skipped."""
    failed_rules = np.full(len(texts), None, object)
    indices = np.arange(len(texts))
    for rule in rules:
        if not len(texts):
            break
        rejected = rule.rejects(texts)
        failed_rules[indices[rejected]] = rule.name
        texts = texts.where(~rejected)
        indices = indices[~rejected]
    return failed_rules


def evaluate_quality(
    documents: DataFrame,
    rules: Sequence[Rule] = PROSE_RULES,
    *,
    counts: dict[str, Measure] | None = None,
    sample_documents: int = SAMPLE_DOCUMENTS,
) -> DataFrame:
    """Return ``doc_id``, any ``counts``, ``kept`` and ``rejected_by`` for each input row.

    The rules are ordered using at most ``sample_documents`` texts, then applied to every text in
    full without a shuffle. ``counts`` are integer measures to report for every text, kept or not.

    Null text is treated as empty, with all ratios zero. Duplicate rows and rows with null ids are
    preserved, empty input gives an empty result, and other columns are ignored.
    """
    ordered_rules = order_rules(profile_rules(documents, rules, sample_documents))
    counts = counts or {}
    result_type = pa.struct(
        {
            **dict.fromkeys(counts, pa.int64()),
            "kept": pa.bool_(),
            "rejected_by": pa.string(),
        }
    )

    def evaluate_batch(texts: TextBatch) -> pa.Array:
        count_arrays = [
            pa.array(measure(texts), pa.int64()) for measure in counts.values()
        ]
        failed_rules = pa.array(
            find_first_failed_rule(texts, ordered_rules), pa.string()
        )
        return pa.StructArray.from_arrays(
            [*count_arrays, failed_rules.is_null(), failed_rules], type=result_type
        )

    evaluated_df = documents.select(
        "doc_id", map_texts(evaluate_batch, "text", result_type).alias("verdict")
    )
    return evaluated_df.select("doc_id", "verdict.*")
