"""Corpus fixtures on which every operator must return its documented result."""

from typing import NamedTuple

import pytest
from pyspark.sql import DataFrame

from shopquay.sources.files import read_table
from tests.llm.corpora import EDGE_CASE_TEXTS, write_corpus


class Corpus(NamedTuple):
    """A test corpus: its table directory, documents DataFrame and ``(id, text)`` pairs."""

    folder: str
    documents: DataFrame
    texts: list[tuple[int | None, str | None]]


@pytest.fixture(scope="session", params=[EDGE_CASE_TEXTS, []], ids=["odd", "empty"])
def corpus(request, spark, tmp_path_factory) -> Corpus:
    """Parametrize a test over an edge-case corpus and an empty corpus.

    The edge cases cover nulls, ties, duplicate rows, a very long text and column name collisions.
    """
    corpus_dir = write_corpus(tmp_path_factory.mktemp("corpus"), request.param)
    return Corpus(corpus_dir, read_table(spark, corpus_dir, "documents"), request.param)
