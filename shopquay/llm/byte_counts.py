"""Pre-aggregate the bytes of a corpus, grouped by all features that the predictors use.

Most bytes recur in the same context. Each task scans its texts once and stores each distinct
(byte, features) combination with its exact count, so the context table and the mixer can train on
the full corpus from far fewer rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shopquay.llm.arrays import GOLDEN_GAMMA, gather, run_starts, run_totals
from shopquay.llm.bit_models import (
    ByteCode,
    TextChunk,
    compute_events,
    compute_range_edges,
    iter_text_chunks,
)
from shopquay.llm.tasks import Batches, map_batches
from shopquay.llm.texts import iter_slabs
from shopquay.workspace import ScratchDir

BLOCK_COLUMN = "_byte_counts"

_BLOCK_ROWS = 1 << 12
_BLOCKS_PER_BATCH = 8
# A task flushes its partial counts once it holds this many distinct entries.
_BYTES_HELD = 1 << 21
# Counts are merged in cache-sized ranges, partitioned by this many leading key bits.
_RANGE_BITS = 6
_INVERSE_GOLDEN_GAMMA = np.uint64(pow(int(GOLDEN_GAMMA), -1, 1 << 64))
_STORAGE_DTYPES = [np.dtype(dtype) for dtype in ("<u8", "u1", "u1", "i1", "u1", "<i8")]
# Blocks are already compressed. Small pages and row groups keep them from filling the JVM heap.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": False,
    "parquet.block.size": 1 << 21,
    "parquet.page.size": 1 << 18,
    "parquet.page.size.row.check.min": 4,
}


class ByteCounts(NamedTuple):
    """Per-byte features from a :class:`TextChunk`, with their ``counts``.

    Bytes of ``last_eight`` that no context uses are zeroed.
    """

    last_eight: np.ndarray
    symbols: np.ndarray
    word_bytes: np.ndarray
    foreseen: np.ndarray
    gates: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, blocks: Iterable[bytes]) -> ByteCounts:
        """Deserialize and concatenate ``BLOCK_COLUMN`` values."""
        end_offsets = np.cumsum([dtype.itemsize for dtype in _STORAGE_DTYPES])
        buffers = (
            pa.input_stream(pa.py_buffer(block), "zstd").read() for block in blocks
        )
        planes = np.hstack(
            [
                np.frombuffer(buf, np.uint8).reshape(end_offsets[-1], -1)
                for buf in buffers
            ]
        )
        columns = zip(np.split(planes, end_offsets[:-1]), _STORAGE_DTYPES, strict=True)
        return cls(
            *(
                np.stack(col_planes, axis=1).view(dtype).ravel()
                for col_planes, dtype in columns
            )
        )

    def blocks(self) -> Iterator[bytes]:
        """Serialize to ``BLOCK_COLUMN`` values, split into byte planes for better compression."""
        columns = (
            np.ascontiguousarray(col, dtype)
            for col, dtype in zip(self, _STORAGE_DTYPES, strict=True)
        )
        planes = np.array(
            [plane for col in columns for plane in col[:, None].view(np.uint8).T]
        )
        for start in range(0, planes.shape[1], _BLOCK_ROWS):
            yield pa.compress(
                planes[:, start : start + _BLOCK_ROWS].tobytes(), "zstd", True
            )

    def surroundings(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """See :meth:`TextChunk.surroundings`."""
        pairs = self.last_eight >> 56 << 8 | self.symbols
        return pairs.view(np.int64), self.last_eight, self.word_bytes

    def events(self, code: ByteCode) -> np.ndarray:
        """See :meth:`TextChunk.events`."""
        return compute_events(code, *self.surroundings())


class _HashedByteCounts(NamedTuple):
    """Byte counts ordered by a hash key that is invertible given ``details``."""

    keys: np.ndarray
    details: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, chunk: TextChunk, code: ByteCode) -> _HashedByteCounts:
        match_predictions, matched, match_gates = chunk.foreseen(code)
        _pairs, last_eight, word_bytes = chunk.surroundings()
        details = np.zeros(len(match_predictions), "<u4")
        details[matched] = match_gates
        for feature in (match_predictions.view(np.uint8), word_bytes, chunk.symbols):
            details <<= 8
            details |= feature
        keys = last_eight >> _unused_context_bits(word_bytes)
        keys *= GOLDEN_GAMMA
        keys ^= details
        keys *= GOLDEN_GAMMA
        keys, details, counts = cls.different(keys, details)
        return cls(keys, details, counts.astype(np.int32))

    @classmethod
    def different(
        cls, keys: np.ndarray, details: np.ndarray, counts: np.ndarray | None = None
    ) -> _HashedByteCounts:
        index_mask = np.uint64((1 << len(keys).bit_length()) - 1)
        order = keys & ~index_mask
        order |= np.arange(len(keys), dtype=np.uint64)
        order.sort()
        order = np.bitwise_and(order, index_mask, out=order).view(np.int64)
        keys = gather(keys, order)
        details = gather(details, order)
        counts = None if counts is None else gather(counts, order)
        group_starts, counts = run_totals(
            run_starts(keys) | run_starts(details), counts
        )
        return cls(gather(keys, group_starts), gather(details, group_starts), counts)

    def unkeyed(self) -> ByteCounts:
        symbols, word_bytes, match_predictions, gates = (
            self.details.view(np.uint8).reshape(-1, 4).T
        )
        last_eight = (
            self.keys * _INVERSE_GOLDEN_GAMMA ^ self.details
        ) * _INVERSE_GOLDEN_GAMMA
        last_eight <<= _unused_context_bits(word_bytes)
        return ByteCounts(
            last_eight,
            symbols,
            word_bytes,
            match_predictions.view(np.int8),
            gates,
            self.counts,
        )


def count_bytes(texts: DataFrame, code: ByteCode, scratch: ScratchDir) -> DataFrame:
    """Count every byte of each ``text`` and save the counts to ``scratch`` as ``BLOCK_COLUMN``.

    Input that already has this column is returned unchanged.
    """
    if BLOCK_COLUMN in texts.columns:
        return texts

    def count_partition(batches: Batches) -> Batches:
        chunks = (
            chunk
            for b in batches
            for slab in iter_slabs(b["text"])
            for chunk in iter_text_chunks(slab)
        )
        for total in _merge_partial_counts(
            _HashedByteCounts.of(chunk, code) for chunk in chunks
        ):
            if len(total.keys):
                yield pa.record_batch({BLOCK_COLUMN: list(total.unkeyed().blocks())})

    return scratch.save(
        map_batches(texts, count_partition, f"{BLOCK_COLUMN} binary"), _PARQUET_OPTIONS
    )


def read_blocks(blocks: pa.Array) -> Iterator[ByteCounts]:
    """Deserialize a batch of ``BLOCK_COLUMN`` values in cache-sized slices."""
    for start in range(0, len(blocks), _BLOCKS_PER_BATCH):
        yield ByteCounts.of(blocks.slice(start, _BLOCKS_PER_BATCH).to_pylist())


def _unused_context_bits(word_bytes: np.ndarray) -> np.ndarray:
    """Return the number of bits in ``last_eight`` that no context uses.

    The current word or the last four bytes, whichever is longer, covers all other contexts.
    """
    return 56 - 8 * word_bytes.clip(3, 7)


def _merge_partial_counts(
    partials: Iterable[_HashedByteCounts],
) -> Iterator[_HashedByteCounts]:
    """Merge partial counts by key range, flushing whenever they reach ``_BYTES_HELD`` entries."""
    totals: dict[int, _HashedByteCounts] = {}
    pending, pending_size = [], 0

    def merge_pending() -> None:
        edges = [
            compute_range_edges(partial.keys, _RANGE_BITS).tolist()
            for partial in pending
        ]
        for i in range(1 << _RANGE_BITS):
            with_edges = zip(pending, edges, strict=True)
            slices = [
                [col[bounds[i] : bounds[i + 1]] for col in partial]
                for partial, bounds in with_edges
            ]
            slices += [totals[i]] if i in totals else []
            totals[i] = _HashedByteCounts.different(
                *map(np.concatenate, zip(*slices, strict=True))
            )

    for partial in partials:
        pending.append(partial)
        pending_size += len(partial.keys)
        if pending_size >= _BYTES_HELD:
            merge_pending()
            pending, pending_size = [], 0
            if sum(len(total.keys) for total in totals.values()) >= _BYTES_HELD:
                yield from totals.values()
                totals.clear()
    if pending:
        merge_pending()
    yield from totals.values()
