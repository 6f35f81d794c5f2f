"""Small test corpora. All words, addresses and personal data are synthetic."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from shopquay.sources.literals import from_rows

SYLLABLES = {
    "en": "th er ing an st wh ly ble ou nd".split(),
    "fr": "eau é oi que ment ç elle aux ré ier".split(),
}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "at carried content copies count group host ids kept key node path payload redacted row "
    "score shard size slot spans target uri verdict _metadata _salt _hot odd.name"
).split()
DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        **dict.fromkeys(("text", "lang", "source"), pa.string()),
        "n_chars": pa.int64(),
        **dict.fromkeys(CONFLICTING_COLUMNS, pa.string()),
    }
)
PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), **dict.fromkeys(("url", "html", "text"), pa.string())}
)
BENCHMARK_ITEM_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})


def words(seed: object, count: int, language: str = "en") -> list[str]:
    """Generate ``count`` synthetic words, deterministically for a given ``seed``."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def prose(seed: object, count: int = 60, language: str = "en") -> str:
    """Return the output of :func:`words` joined with spaces."""
    return " ".join(words(seed, count, language))


def make_documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Build a documents DataFrame, using each text's index as its id."""
    return from_rows(spark, enumerate(texts), "doc_id bigint, text string")


LEAKED_TEXT = prose("benchmark", 30)
LONG_TEXT = f"{prose('long', 30_000)} write to last@example.com"
EDGE_CASE_TEXTS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n"),
    (4, prose("tied")),
    (5, prose("tied")),
    (6, prose("repeated")),
    (6, prose("repeated")),
    (7, prose("one id", language="fr")),
    (7, prose("two texts", language="fr")),
    (None, prose("nameless")),
    (None, None),
    (8, LONG_TEXT),
    (9, f"{prose('before')} {LEAKED_TEXT} {prose('after')}"),
    (10, "12345 ?!"),
]


def write_corpus(output_dir: Path, texts: list[tuple[int | None, str | None]]) -> str:
    """Write ``documents``, ``pages`` and ``benchmark``, with nulls and conflicting column names."""
    documents, pages = [], []
    for index, (doc_id, text) in enumerate(texts):
        metadata = {
            "lang": "fr" if doc_id == 7 else "en",
            "source": "s",
            "n_chars": len(text or ""),
        }
        extra = dict.fromkeys(CONFLICTING_COLUMNS, "extra")
        documents.append(
            {"doc_id": doc_id, "text": text, **(metadata | extra if doc_id else {})}
        )
        html = text and f"<nav><a>Home</a></nav><article><p>{text}</article>"
        pages.append(
            {
                "page_id": doc_id,
                "url": doc_id and f"http://a.example/{index}",
                "html": html,
            }
        )
    items = [
        {"item_id": None, "text": LEAKED_TEXT},
        {"item_id": 1},
        {"item_id": 2, "text": "th"},
    ]
    for name, rows, schema in (
        ("documents", documents, DOCUMENT_SCHEMA),
        ("pages", pages, PAGE_SCHEMA),
        ("benchmark", items[: len(texts)], BENCHMARK_ITEM_SCHEMA),
    ):
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
