"""Test that byte counts preserve all context and mixer statistics of the input texts."""

from collections import Counter

import numpy as np
import pytest

from shopquay.llm import byte_counts
from shopquay.llm.bit_models import ByteCode, iter_text_chunks
from shopquay.llm.byte_counts import ByteCounts
from shopquay.llm.texts import TextBatch
from tests.llm.corpora import LONG_TEXT, prose


@pytest.mark.parametrize("held", [100, 1 << 21])
def test_counts_every_byte_regardless_of_buffer_size(monkeypatch, held):
    monkeypatch.setattr(byte_counts, "_BYTES_HELD", held)
    monkeypatch.setattr(byte_counts, "_BLOCK_ROWS", 50)
    texts = TextBatch.of(["", "\0\0 中文 Ü" * 9, LONG_TEXT, *map(prose, range(20))])
    code = ByteCode.fit(texts)
    expected = Counter()
    actual = Counter()
    for chunk in iter_text_chunks(texts):
        predicted, matched, match_gates = chunk.foreseen(code)
        gates = np.bincount(matched, match_gates, len(predicted)).tolist()
        expected.update(
            zip(*chunk.events(code).tolist(), predicted.tolist(), gates, strict=True)
        )
    totals = byte_counts._merge_partial_counts(
        byte_counts._HashedByteCounts.of(part, code) for part in iter_text_chunks(texts)
    )
    rows = ByteCounts.of(
        block for total in totals for block in total.unkeyed().blocks()
    )
    columns = (*rows.events(code), rows.foreseen, rows.gates, rows.counts)
    for *key, count in zip(*(column.tolist() for column in columns), strict=True):
        actual[tuple(key)] += count
    assert actual == expected and len(rows.counts) < expected.total()


def test_partially_matching_keys_are_counted_separately():
    counts = byte_counts._HashedByteCounts.different(
        np.uint64([8, 8, 8, 9]), np.uint32([1, 1, 2, 2])
    )
    assert [row.tolist() for row in counts] == [[8, 8, 9], [1, 2, 2], [2, 1, 1]]
