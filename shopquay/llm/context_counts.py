"""Count the bytes that follow each context in a corpus, in a table partitioned by context.

The table grows with the corpus, so each process loads only a bounded set of the most frequent
contexts. The rest stay partitioned, and Spark joins them to the texts in which they occur.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import replace
from functools import cached_property
from itertools import groupby, pairwise, starmap
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopquay.llm.arrays import gather, lengths_to_offsets, run_starts
from shopquay.llm.bit_models import (
    ByteCode,
    ContextTable,
    EventCounts,
    count_events,
    compute_range_edges,
    iter_text_chunks,
)
from shopquay.llm.byte_counts import BLOCK_COLUMN, ByteCounts, count_bytes, read_blocks
from shopquay.llm.tasks import (
    Batches,
    aggregate_array,
    map_arrays,
    map_batches,
    map_texts,
)
from shopquay.llm.texts import TextBatch, iter_slabs
from shopquay.workspace import ScratchDir

# Maximum number of events loaded per process. Each takes about 16 bytes.
MAX_COMMON_EVENTS = 1 << 23
RARE_CONTEXTS_COLUMN = "_rare_contexts"

_ROW_ID_COLUMN = "_text_row"
_RARE_CONTEXTS_TYPE = "array<struct<context bigint, events binary, logits binary>>"
_COUNT_DIGITS = 64
_SHARD_BITS = 10
_SHARDS_PER_BATCH = 32
_PAGE_BYTES = 1 << 16
_COUNT_BATCH_SIZE = 1 << 20
# A task flushes its partial counts once it holds this many distinct events.
_EVENTS_HELD = 1 << 21
_COUNTS_SCHEMA = "shard bigint, events binary, counts binary"
_LOGITS_SCHEMA = "events binary, logits binary, one_out binary"


class StoredContextTable:
    """Common contexts distributed via ``SparkFiles`` and loaded lazily by each process.

    If they are not the ``whole`` model, ``rare`` has one row for each remaining context.
    """

    def __init__(
        self,
        code: ByteCode,
        file_names: list[str],
        rare: DataFrame | None,
        column: str = "logits",
    ) -> None:
        self._code = code
        self._names = file_names
        self._column = column
        self._rare, self.whole = rare, rare is None

    def __reduce__(self) -> tuple:
        return (
            StoredContextTable,
            (self._code, self._names, None, self._column),
            {"whole": self.whole},
        )

    def leaving_one_out(self) -> StoredContextTable:
        """Return a leave-one-out table that scores each training byte without its own count."""
        return StoredContextTable(self._code, self._names, self._rare, "one_out")

    @cached_property
    def _table(self) -> ContextTable:
        dtypes = {"events": np.uint64, "sizes": np.uint8, self._column: np.int8}
        table = ContextTable.of(
            self._code,
            *(self._joined(col).view(dtype) for col, dtype in dtypes.items()),
        )
        # Otherwise the allocators retain memory freed by counting and loading, on top of the table.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()
        return table

    @property
    def logits(self) -> np.ndarray:
        """The logits of all events in common contexts."""
        return self._table.logits

    def packs(
        self, code: ByteCode, events: np.ndarray, skipped: np.ndarray
    ) -> np.ndarray:
        """See :meth:`ContextTable.packs`. The table must be complete (``whole``)."""
        _require_complete(self)
        return self._table.packs(code, events, skipped)

    def rare_contexts_by_row(self, indexed_df: DataFrame) -> DataFrame:
        """Return the row id and ``RARE_CONTEXTS_COLUMN`` of each text or block with a rare context."""
        table_bc = indexed_df.sparkSession.sparkContext.broadcast(self)
        list_type = pa.list_(pa.int64())
        if BLOCK_COLUMN in indexed_df.columns:
            missing = map_arrays(
                lambda blocks: table_bc.value._lacking_in(blocks),
                F.col(BLOCK_COLUMN),
                list_type,
            )
        else:
            missing = map_texts(
                lambda texts: table_bc.value._lacking(texts), "text", list_type
            )
        # A plain explode would make Spark infer a filter that evaluates the UDF a second time.
        missing_df = indexed_df.select(
            _ROW_ID_COLUMN, F.explode_outer(missing).alias("context")
        )
        rare_df = self._rare.select(
            "context", "events", F.col(self._column).alias("logits")
        )
        joined_df = missing_df.join(rare_df.hint("merge"), "context")
        return joined_df.groupBy(_ROW_ID_COLUMN).agg(
            F.collect_list(F.struct(*rare_df.columns)).alias(RARE_CONTEXTS_COLUMN)
        )

    def including(self, rare: pa.Array) -> ContextTable:
        """Combine the common contexts with a batch of ``RARE_CONTEXTS_COLUMN`` values."""
        contexts, events, logits = rare.flatten().flatten()
        if not len(contexts):
            return self._table
        unique_indices = np.unique(contexts.to_numpy(), return_index=True)[1]
        events, logits = (
            b"".join(col.take(unique_indices).to_pylist()) for col in (events, logits)
        )
        events, logits = np.frombuffer(events, np.uint64), np.frombuffer(
            logits, np.int8
        )
        rare_table = ContextTable.of(
            self._code, events, np.zeros(len(events), np.uint8), logits
        )
        return replace(self._table, further=rare_table)

    def _lacking(self, texts: TextBatch) -> pa.Array:
        """Return each text's distinct contexts that are missing from the common table."""
        missing, chunk_offset = [], 0
        for chunk in iter_text_chunks(texts):
            for events in chunk.events(self._code):
                positions = self._table.lacking(events)
                missing.append(
                    (chunk_offset + positions, (events[positions] >> 8).view(np.int64))
                )
            chunk_offset += len(chunk.symbols)
        positions, contexts = map(np.concatenate, zip(*missing, strict=True))
        text_ids = texts.offsets[1:].searchsorted(positions, "right")
        order = np.lexsort((contexts, text_ids))
        order = order[run_starts(text_ids[order]) | run_starts(contexts[order])]
        offsets = text_ids[order].searchsorted(np.arange(len(texts) + 1))
        return pa.ListArray.from_arrays(offsets, contexts[order])

    def _lacking_in(self, blocks: pa.Array) -> pa.Array:
        """Like :meth:`_lacking`, but for each block of byte counts."""
        block_events = (
            ByteCounts.of([block]).events(self._code).ravel()
            for block in blocks.to_pylist()
        )
        contexts = (
            np.sort(events[self._table.lacking(events)] >> 8).view(np.int64)
            for events in block_events
        )
        return pa.array(
            [keys[run_starts(keys)] for keys in contexts], pa.list_(pa.int64())
        )

    def _joined(self, column: str) -> np.ndarray:
        """Concatenate ``column`` in shard order. Two passes avoid a second copy in memory."""
        lengths = np.zeros(1 << _SHARD_BITS, np.int64)
        for shard, payload in self._pieces(column):
            lengths[shard] = len(payload)
        offsets = lengths_to_offsets(lengths)
        buffer = np.empty(offsets[-1], np.uint8)
        for shard, payload in self._pieces(column):
            buffer[offsets[shard] : offsets[shard + 1]] = np.frombuffer(
                payload, np.uint8
            )
        return buffer

    def _pieces(self, column: str) -> Iterator[tuple[int, bytes]]:
        for file_name in self._names:
            with pq.ParquetFile(
                SparkFiles.get(file_name), buffer_size=_PAGE_BYTES
            ) as file:
                for batch in file.iter_batches(
                    8, columns=["shard", column], use_threads=False
                ):
                    yield from zip(*batch.to_pydict().values(), strict=True)


def count_contexts(texts: DataFrame, code: ByteCode) -> DataFrame:
    """Return partial event counts over every ``text``, partitioned and sorted by context shard.

    :func:`build_context_table` does the final aggregation. Doing it here would chain two Python
    steps in a task and double the executor's workers, each of which later loads the common contexts.

    ``texts`` may also be the output of :func:`~shopquay.llm.byte_counts.count_bytes`.
    """

    def count_partition(batches: Batches) -> Batches:
        partials = (
            _to_event_counts(part, code)
            for batch in batches
            for part in read_blocks(batch[BLOCK_COLUMN])
        )
        for events, counts in _merge_partial_counts(partials, _EVENTS_HELD):
            edges = pairwise(compute_range_edges(events, _SHARD_BITS).tolist())
            rows = [
                {
                    "shard": shard,
                    "events": events[span].tobytes(),
                    "counts": _downcast_counts(counts[span]),
                }
                for shard, span in enumerate(starmap(slice, edges))
                if span.start < span.stop
            ]
            yield from pa.Table.from_pylist(rows).to_batches(_SHARDS_PER_BATCH)

    blocks_df = count_bytes(texts, code, ScratchDir(texts.sparkSession, "byte-counts"))
    return (
        map_batches(blocks_df, count_partition, _COUNTS_SCHEMA)
        .repartition("shard")
        .sortWithinPartitions("shard")
    )


def build_context_table(
    counted: DataFrame,
    code: ByteCode,
    left_out: TextBatch | None = None,
    common_events: int = MAX_COMMON_EVENTS,
) -> StoredContextTable:
    """Compute and write the logits for all contexts from :func:`count_contexts` in Spark tasks.

    The most frequent contexts, up to ``common_events`` events in total, are distributed to every
    executor. This limit only decides whether a context is loaded or joined; it changes no logits.

    If ``left_out`` is given, the table is only for scoring that held-out subset of the counted
    texts: it contains their contexts, with counts from the other texts.
    """
    holdout = (
        None
        if left_out is None
        else next(
            _merge_partial_counts(_count_events_in_batches(left_out.strings, code))
        )
    )
    sc = counted.sparkSession.sparkContext
    holdout_bc = sc.broadcast(holdout)

    def compute_logits(batches: Batches) -> Batches:
        for shard, partials in groupby(_deserialize_shards(batches), itemgetter(0)):
            (counts,) = _merge_partial_counts(map(itemgetter(1), partials))
            counts = (
                counts if holdout_bc.value is None else counts.besides(holdout_bc.value)
            )
            logits, leave_one_out = counts.logits_without(code, [0, 1])
            sizes = {"sizes": counts.sizes(), "context_sizes": counts.context_sizes()}
            yield _serialize_shard(
                shard,
                events=counts.events,
                logits=logits,
                one_out=leave_one_out,
                **sizes,
            )

    schema = f"shard bigint, {_LOGITS_SCHEMA}, sizes binary, context_sizes binary"
    common_df = _write_shards(
        map_batches(counted, compute_logits, schema), "context-logits"
    )
    rare_df = None
    holdout_bc.unpersist()
    if (common_df.agg(F.sum(F.octet_length("sizes"))).first()[0] or 0) > common_events:
        common_df, rare_df = _split(
            common_df, code, _min_common_context_size(common_df, common_events)
        )
    paths = common_df.inputFiles()
    for path in paths:
        sc.addFile(path)
    return StoredContextTable(
        code, [path.rpartition("/")[2] for path in paths], rare_df
    )


def with_rare_contexts(
    df: DataFrame, table: ContextTable | StoredContextTable, scratch: ScratchDir
) -> DataFrame:
    """Add ``RARE_CONTEXTS_COLUMN`` with the rare contexts that each row's ``text`` needs.

    If ``table`` has rare contexts, the rows are assigned ids, saved to ``scratch`` and shuffled
    once. Rows may have byte counts in ``BLOCK_COLUMN`` instead of a text.
    """
    if _is_complete(table):
        return df.withColumn(RARE_CONTEXTS_COLUMN, empty_rare_contexts(table))
    indexed_df = scratch.save(
        df.withColumn(_ROW_ID_COLUMN, F.monotonically_increasing_id())
    )
    rare_df = table.rare_contexts_by_row(indexed_df)
    return indexed_df.join(rare_df.hint("merge"), _ROW_ID_COLUMN, "left").drop(
        _ROW_ID_COLUMN
    )


def empty_rare_contexts(table: ContextTable | StoredContextTable) -> Column:
    """Return a null ``RARE_CONTEXTS_COLUMN`` for a ``table`` that every process loads in full."""
    _require_complete(table)
    return F.lit(None).cast(_RARE_CONTEXTS_TYPE)


def merge_rare_contexts(
    table: ContextTable | StoredContextTable, rare: pa.Array
) -> ContextTable:
    """Return ``table`` extended with a batch of ``RARE_CONTEXTS_COLUMN`` values."""
    return table.including(rare) if isinstance(table, StoredContextTable) else table


def _is_complete(table: ContextTable | StoredContextTable) -> bool:
    return isinstance(table, ContextTable) or table.whole


def _require_complete(table: ContextTable | StoredContextTable) -> None:
    if not _is_complete(table):
        raise ValueError(
            "This model's rare contexts must be joined: use with_mixing_score"
        )


def _min_common_context_size(shards_df: DataFrame, common_events: int) -> int:
    """Return the lowest context size threshold that selects at most ``common_events`` events."""

    def update_histogram(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        for sizes in batch["context_sizes"].to_pylist():
            acc += np.bincount(np.frombuffer(sizes, np.uint8), minlength=len(acc))

    histogram = aggregate_array(
        shards_df.select("context_sizes"), update_histogram, (_COUNT_DIGITS,)
    )
    return int((histogram[::-1].cumsum() > common_events).sum())


def _split(
    shards_df: DataFrame, code: ByteCode, min_size: int
) -> tuple[DataFrame, DataFrame]:
    """Split contexts into saved common shards (size >= ``min_size``) and one row per rare context."""

    def filter_shards(batches: Batches, common: bool) -> Iterator[tuple]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            event_mask = (
                np.frombuffer(row["context_sizes"], np.uint8) >= min_size
            ) == common
            events = np.frombuffer(row["events"], "u8")
            sizes = np.frombuffer(row["sizes"], "u1")
            logit_mask = event_mask.repeat(code.lengths[code.pairs_of(events)])
            logits = {
                col: np.frombuffer(row[col], np.int8)[logit_mask]
                for col in ("logits", "one_out")
            }
            yield row["shard"], events[event_mask], sizes[event_mask], logits

    def emit_common_shards(batches: Batches) -> Batches:
        for shard, events, sizes, logits in filter_shards(batches, common=True):
            yield _serialize_shard(shard, events=events, **logits, sizes=sizes)

    def emit_rare_contexts(batches: Batches) -> Batches:
        for _shard, events, _sizes, logits in filter_shards(batches, common=False):
            edges = np.append(np.flatnonzero(run_starts(events >> 8)), len(events))
            logit_offsets = lengths_to_offsets(code.lengths[code.pairs_of(events)])[
                edges
            ]
            contexts = (events[edges[:-1]] >> 8).view(np.int64)
            logit_arrays = {
                name: _to_binary_array(values, logit_offsets)
                for name, values in logits.items()
            }
            yield pa.record_batch(
                {
                    "context": contexts,
                    "events": _to_binary_array(events, edges),
                    **logit_arrays,
                }
            )

    common_df = map_batches(
        shards_df, emit_common_shards, f"shard bigint, {_LOGITS_SCHEMA}, sizes binary"
    )
    rare_df = map_batches(
        shards_df, emit_rare_contexts, f"context bigint, {_LOGITS_SCHEMA}"
    )
    return _write_shards(common_df, "common-contexts"), rare_df


def _write_shards(shards_df: DataFrame, label: str) -> DataFrame:
    """Save the shards with small Parquet pages to avoid large read and write buffers."""
    options = {"parquet.page.size": _PAGE_BYTES, "parquet.page.size.row.check.min": 1}
    return ScratchDir(shards_df.sparkSession, label).save(shards_df, options)


def _to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``values`` at ``offsets`` into an Arrow binary array."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def _count_events_in_batches(
    strings: pa.Array, code: ByteCode
) -> Iterator[EventCounts]:
    return (count_events(slab, code) for slab in iter_slabs(strings, _COUNT_BATCH_SIZE))


def _to_event_counts(counted: ByteCounts, code: ByteCode) -> EventCounts:
    events = counted.events(code)
    order = events.argsort(axis=None)
    counts = gather(np.tile(counted.counts, len(events)), order)
    return EventCounts.of_runs(gather(events, order), counts)


def _merge_partial_counts(
    partials: Iterable[EventCounts], flush_threshold: float = np.inf
) -> Iterator[EventCounts]:
    """Merge partial counts, flushing whenever the total reaches ``flush_threshold`` events."""
    total = EventCounts.sum([])
    pending = []
    pending_size = 0
    for partial in partials:
        pending.append(partial)
        pending_size += len(partial.events)
        if pending_size > len(total.events):
            total = EventCounts.sum([total, *pending])
            pending = []
            pending_size = 0
        if len(total.events) >= flush_threshold:
            yield total
            total = EventCounts.sum([])
    yield EventCounts.sum([total, *pending])


def _serialize_shard(shard: int, **arrays: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"shard": [shard]} | {name: [arr.tobytes()] for name, arr in arrays.items()}
    )


def _downcast_counts(counts: np.ndarray) -> bytes:
    """Serialize ``counts`` using the smallest signed integer type that fits."""
    return counts.astype(np.min_scalar_type(-counts.max() - 1)).tobytes()


def _deserialize_shards(batches: Batches) -> Iterator[tuple[int, EventCounts]]:
    for batch in batches:
        for shard, events, counts in zip(*batch.to_pydict().values(), strict=True):
            count_dtype = f"i{8 * len(counts) // len(events)}"
            yield shard, EventCounts(
                np.frombuffer(events, "u8"), np.frombuffer(counts, count_dtype)
            )
