"""Detect and redact PII with regex patterns and a semi-Markov conditional random field.

Pattern matches always take precedence. In the remaining text, the tagger jointly predicts the
boundaries and kinds of further spans: numbers in other formats, names, addresses, dates of birth
and secrets.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopquay.llm.pii_examples import generate_synthetic_examples
from shopquay.llm.pii_features import SEPARATOR, Tokens
from shopquay.llm.pii_patterns import PATTERN_KINDS, Span, find_pattern_spans
from shopquay.llm.rows import bounded_sample
from shopquay.llm.semi_crf import Example, Segments, SemiCrf, fit_semi_crf
from shopquay.llm.tasks import map_texts
from shopquay.llm.texts import TextBatch

PII_KINDS = (
    *PATTERN_KINDS,
    "name",
    "address",
    "birth_date",
    "id_number",
    "account",
    "secret",
)
MAX_TRAINING_EXAMPLES = 4_000
MAX_EXAMPLE_CHARS = 2_000
_PREFILTER_PATTERN = "[0-9@]"

_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "by_pattern": pa.bool_(),
    }
)


@cache
def standard_tagger() -> SemiCrf:
    """Return a tagger trained deterministically on ``MAX_TRAINING_EXAMPLES`` synthetic examples."""
    return _fit_tagger(generate_synthetic_examples(MAX_TRAINING_EXAMPLES))


def train_tagger(
    labelled_documents: DataFrame, max_examples: int = MAX_TRAINING_EXAMPLES
) -> SemiCrf:
    """Train on at most ``max_examples`` rows with ``text`` no longer than ``MAX_EXAMPLE_CHARS``.

    ``spans`` lists the ``kind``, ``start`` and ``end`` of all PII in a text; each kind must be in
    ``PII_KINDS``. Rows with null text are skipped, and null spans are treated as empty.
    """
    short_documents = labelled_documents.where(
        F.length("text") <= MAX_EXAMPLE_CHARS
    ).select("text", "spans")
    return _fit_tagger(
        (text, [Span(span.kind, span.start, span.end) for span in spans or ()])
        for text, spans in bounded_sample(short_documents, max_examples).collect()
    )


def predict_spans(
    text: str, tagger: SemiCrf, excluded_spans: Iterable[Span] = ()
) -> Iterator[Span]:
    """Yield the spans of the best segmentation of ``text`` that avoids ``excluded_spans``."""
    tokens = Tokens(text)
    tokens.block(list(excluded_spans))
    for start, end, label in tagger.decode(tokens.candidates()):
        yield Span(
            PII_KINDS[label - 1], int(tokens.starts[start]), int(tokens.ends[end - 1])
        )


def detect_pii_spans(text: Column | str, tagger: SemiCrf) -> Column:
    """Return PII spans (``kind``, ``start``, ``end``, ``by_pattern``) sorted by kind, then start."""
    broadcast_tagger = SparkSession.active().sparkContext.broadcast(tagger)
    return map_texts(
        lambda texts: _detect_batch_spans(texts, broadcast_tagger.value),
        text,
        pa.list_(_SPAN_TYPE),
    )


def find_personal_data(
    documents: DataFrame, tagger: SemiCrf | None = None
) -> DataFrame:
    """Return each row's ``doc_id`` and the :func:`detect_pii_spans` result for its full text.

    No shuffle is needed. Offsets are in code points. A null or empty text has no spans. Duplicate
    rows and null ids each get their own row, empty input gives empty output, and other columns are
    ignored.
    """
    spans = detect_pii_spans("text", tagger or standard_tagger())
    return documents.select("doc_id", spans.alias("spans"))


def redact_personal_data(
    documents: DataFrame, tagger: SemiCrf | None = None
) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans merge into one placeholder with the kind of the first. ``n_chars``, if
    present, is recomputed for redacted texts. All rows are returned; null texts, texts without PII
    and all other columns are unchanged.
    """
    broadcast_tagger = documents.sparkSession.sparkContext.broadcast(
        tagger or standard_tagger()
    )

    def redact(texts: TextBatch) -> list[str | None]:
        indexed_spans = enumerate(_detect_batch_spans(texts, broadcast_tagger.value))
        return [
            _redact_spans(texts.strings[i].as_py(), spans) if spans else None
            for i, spans in indexed_spans
        ]

    rows = documents.select(
        F.struct("*").alias("row"),
        map_texts(redact, "text", pa.string()).alias("redacted"),
    )
    column_updates = {"text": F.col("redacted"), "n_chars": F.length("redacted")}
    return rows.select(
        *(
            F.coalesce(
                column_updates.get(name, F.lit(None)).cast(data_type),
                F.col("row")[name],
            ).alias(name)
            for name, data_type in (
                (field.name, field.dataType) for field in documents.schema
            )
        )
    )


def _detect_batch_spans(texts: TextBatch, tagger: SemiCrf) -> list[list[tuple]]:
    """Detect the spans of each text. For speed, the full texts are concatenated before tagging."""
    strings, pattern_spans = list(texts), []
    offsets = [0, *accumulate(len(text) + len(SEPARATOR) for text in strings)]
    spans: list[list[tuple]] = [[] for _ in strings]
    may_match = pc.match_substring_regex(texts.strings, _PREFILTER_PATTERN)
    for index in pc.indices_nonzero(may_match).to_pylist():
        for kind, start, end in find_pattern_spans(strings[index]):
            spans[index].append((kind, start, end, True))
            pattern_spans.append(
                Span(kind, offsets[index] + start, offsets[index] + end)
            )
    for kind, start, end in predict_spans(
        SEPARATOR.join(strings), tagger, pattern_spans
    ):
        index = bisect_right(offsets, start) - 1
        spans[index].append((kind, start - offsets[index], end - offsets[index], False))
    return [
        sorted(text_spans, key=lambda span: (PII_KINDS.index(span[0]), span[1]))
        for text_spans in spans
    ]


def _redact_spans(text: str, spans: list[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _by_pattern in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            parts += (text[cursor:start], f"[{kind.upper()}]")
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def _fit_tagger(labelled_texts: Iterable[tuple[str, list[Span]]]) -> SemiCrf:
    examples = []
    for text, spans in labelled_texts:
        tokens = Tokens(text)
        for starts, ends, features in tokens.candidates():
            labels = np.zeros(len(starts), int)
            for kind, start, end in spans:
                is_exact_match = (tokens.starts[starts] == start) & (
                    tokens.ends[ends - 1] == end
                )
                labels[is_exact_match] = PII_KINDS.index(kind) + 1
            offset = starts.min(initial=len(tokens.starts))
            examples.append(
                Example(Segments(starts - offset, ends - offset, features), labels)
            )
    return fit_semi_crf(examples, len(PII_KINDS))
