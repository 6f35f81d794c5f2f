"""Bitwise text prediction with hashed contexts, a gated logistic mixer and adaptive calibration."""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from shopquay.llm.arrays import (
    GOLDEN_GAMMA,
    gather,
    lengths_to_offsets,
    lengths_to_run_ids,
    iter_chunk_ranges,
    ranges,
    run_lengths,
    run_starts,
    run_totals,
    distance_since_flag,
)
from shopquay.llm.texts import TextBatch

# End-of-text sentinel. This byte never occurs in valid UTF-8.
END_OF_TEXT = 0xFF
# Long texts are split into parts of this size. Contexts and matches can refer to earlier parts.
PART_BYTES = 1 << 16
_CHUNK_BYTES = 1 << 17
_LOOKUP_BATCH_SIZE = 1 << 15
_EVENT_BATCH_SIZE = 1 << 16
_HASH_INDEX_BATCH_SIZE = 1 << 13
# Maximum number of hash bits used to index frequent events. Other events use binary search.
_HASH_INDEX_BITS = 20
# Number of code bits looked up together. A pack is a uint64 holding one byte per code bit.
PACK_SIZE = 8
_PACK_PREFIX_MASKS = (
    (0xFF * np.tri(PACK_SIZE + 1, PACK_SIZE, -1, np.uint8)).view(np.uint64).ravel()
)

BIT_PSEUDO_COUNT = 0.3
# Logits are quantized to int8 with this step size so that the table fits in the CPU cache.
LOGIT_STEP = np.float32(1 / 12)
# The match model's quantized logit for its predicted bit. Bits after a mismatch get a logit of 0.
MATCH_LOGIT = 24
_NO_MATCH = -1
# Packed match logits for the actual bits, indexed by correct bit count starting from _NO_MATCH.
_MATCH_PACKS = MATCH_LOGIT * (
    np.tri(PACK_SIZE + 2, PACK_SIZE, -2) - np.eye(PACK_SIZE + 2, PACK_SIZE, -1)
)
_MATCH_PACKS = _MATCH_PACKS.astype(np.int8).view(np.uint64).ravel()

# Mixer gate by match length (consecutive correctly predicted bytes). Gate 0 means no match.
GATE_BY_MATCH_LENGTH = np.repeat(np.int8([1, 2, 3]), [3, 12, 1])
# Per-gate weights for the order-2, order-4, word and match models.
INITIAL_WEIGHTS = [
    (0.3, 0.3, 0.3, match_weight) for match_weight in (0.0, 0.3, 1.0, 2.0)
]
FIRST_STEP_BYTES = 128
MAX_STEP_BYTES = 2_048
LOGIT_LIMIT = 12
MIXER_RATE = 1.5
REFINER_RATE = 8.0
# Damps weight updates that are based on fewer bits than this.
DAMPING_BITS = 1_500
_WORD_BITS = 52


@dataclass(frozen=True)
class ByteCode:
    """Prefix codes conditioned on the previous byte, with shorter codewords for frequent pairs.

    The first four arrays are indexed by the pair ``prev_byte << 8 | byte``. ``ranked`` lists the
    pairs sorted by previous byte and codeword, and ``ranks`` holds their indices in that list.
    """

    lengths: np.ndarray
    words: np.ndarray
    starts: np.ndarray
    ranks: np.ndarray
    ranked: np.ndarray
    nodes: np.ndarray
    signs: np.ndarray

    @classmethod
    def fit(cls, texts: TextBatch) -> ByteCode:
        """Fit one Huffman code per previous byte from the byte pairs in ``texts``."""
        return cls.of(count_byte_pairs(texts))

    @classmethod
    def of(cls, counts: np.ndarray) -> ByteCode:
        """Build Huffman codes from the ``counts`` returned by :func:`count_byte_pairs`."""
        # Only ratios matter, so scale down large rows to keep codewords within ``_WORD_BITS``.
        counts = counts // (1 + (counts.sum(1, keepdims=True) >> 30))
        unique_rows, code_ids = np.unique(counts, axis=0, return_inverse=True)
        paths = [
            path for row in unique_rows.tolist() for path in _build_huffman_paths(row)
        ]
        lengths = np.array([len(path) for path in paths])
        nodes, bits = np.array([branch for path in paths for branch in path]).T
        starts = lengths_to_offsets(lengths)[:-1]
        codewords = np.add.reduceat(bits << _WORD_BITS - ranges(1, lengths), starts)
        rows = (256 * code_ids[:, None] + np.arange(256)).ravel()
        signs = np.float32(2 * bits - 1)
        ranked = np.lexsort((codewords[rows], np.arange(1 << 16) >> 8))
        ranks = ranked.argsort().astype(np.uint16)
        return cls(
            lengths[rows],
            codewords[rows],
            starts[rows],
            ranks,
            ranked,
            nodes.copy(),
            signs,
        )

    def decisions(self, pairs: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return codeword offsets, then each code bit's byte index, node and sign (-1 or 1)."""
        lengths = gather(self.lengths, pairs)
        offsets = lengths_to_offsets(lengths)
        byte_idx = lengths_to_run_ids(lengths)
        bit_idx = gather(gather(self.starts, pairs) - offsets[:-1], byte_idx)
        bit_idx += np.arange(len(byte_idx))
        return (
            offsets,
            byte_idx,
            gather(self.nodes, bit_idx),
            gather(self.signs, bit_idx),
        )

    def later_packs(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte index and pack index of every pack after a codeword's first."""
        overflow_idx = np.flatnonzero(gather(self.lengths, pairs) > PACK_SIZE)
        extra_packs = (self.lengths[pairs[overflow_idx]] - 1) // PACK_SIZE
        return overflow_idx.repeat(extra_packs), ranges(1, extra_packs).astype(np.int8)

    @cached_property
    def sign_packs(self) -> np.ndarray:
        """Packed bit signs by pack index and pair, zero-padded past the end of the codeword."""
        bit_offsets = np.arange(0, self.lengths.max(), PACK_SIZE)[:, None]
        packs = _gather_packs(self.signs.astype(np.int8), self.starts + bit_offsets)
        return packs & _PACK_PREFIX_MASKS.take(self.lengths - bit_offsets, mode="clip")

    def pairs_of(self, events: np.ndarray) -> np.ndarray:
        """Return the byte pair (previous and current byte) of each event."""
        return self.ranked[events.astype(np.uint16)]

    def shared_decisions(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the common prefix length of two pairs' codewords, or ``_WORD_BITS`` if equal."""
        return (
            _WORD_BITS
            - np.frexp(gather(self.words, left) ^ gather(self.words, right))[1]
        )


class EventCounts(NamedTuple):
    """Distinct ``events`` in ascending order, with their ``counts``.

    An event encodes a byte in a context as a 48-bit context hash followed by the byte pair's rank.
    Events that share a context differ only in their low 8 bits and are sorted by codeword.
    """

    events: np.ndarray
    counts: np.ndarray

    @classmethod
    def of_runs(
        cls, events: np.ndarray, counts: np.ndarray | None = None
    ) -> EventCounts:
        """Aggregate runs of equal ``events``, summing ``counts`` or defaulting to run lengths."""
        first_idx, totals = run_totals(run_starts(events), counts)
        return cls(gather(events, first_idx), totals)

    @classmethod
    def sum(cls, partials: Sequence[EventCounts]) -> EventCounts:
        """Merge partial counts, aggregating one small range partition at a time."""
        partials = [cls(np.zeros(0, np.uint64), np.zeros(0, np.int64)), *partials]
        prefix_bits = (
            sum(len(p.events) for p in partials) // _EVENT_BATCH_SIZE
        ).bit_length()
        merged = []
        for partitions in zip(
            *(p._by_range(prefix_bits) for p in partials), strict=True
        ):
            events, counts = map(np.concatenate, zip(*partitions, strict=True))
            order = events.argsort(kind="stable")
            merged.append(cls.of_runs(gather(events, order), gather(counts, order)))
        return cls(*map(np.concatenate, zip(*merged, strict=True)))

    def _by_range(self, prefix_bits: int) -> Iterator[EventCounts]:
        for low, high in pairwise(
            compute_range_edges(self.events, prefix_bits).tolist()
        ):
            yield EventCounts(self.events[low:high], self.counts[low:high])

    def besides(self, held_out: EventCounts) -> EventCounts:
        """Filter to the contexts present in ``held_out`` and subtract its counts."""
        low = self.events >> 8 << 8
        high = self.events | 0xFF
        in_context = held_out.events.searchsorted(low) < held_out.events.searchsorted(
            high, "right"
        )
        events = self.events[in_context]
        counts = self.counts[in_context]
        indices = held_out.events.searchsorted(events)
        is_shared = indices < held_out.events.searchsorted(events, "right")
        counts[is_shared] -= held_out.counts[indices[is_shared]]
        return EventCounts(events, counts)

    def sizes(self) -> np.ndarray:
        """Return the bit length of each count."""
        return np.frexp(self.counts)[1].astype(np.uint8)

    def context_sizes(self) -> np.ndarray:
        """Return the bit length of the total count of each event's context."""
        context_ids = run_starts(self.events >> 8).cumsum()
        return np.frexp(np.bincount(context_ids, self.counts))[1].astype(np.uint8)[
            context_ids
        ]

    def logits(self, code: ByteCode) -> np.ndarray:
        """Return the log odds of a 1 at each code bit of each event, in units of ``LOGIT_STEP``."""
        return self.logits_without(code, [0])[0]

    def logits_without(
        self, code: ByteCode, held_out_counts: Sequence[int]
    ) -> list[np.ndarray]:
        """Return logits per held-out count, with each event's own count reduced by that amount."""
        _offsets, event_idx, nodes, signs = code.decisions(code.pairs_of(self.events))
        group_ids = np.unique(
            (self.events >> 8 << 8)[event_idx] | nodes.view("u8"), return_inverse=True
        )[1]
        branch_ids = 2 * group_ids + (signs > 0)
        counts = np.bincount(branch_ids, self.counts[event_idx], 2 * len(group_ids))
        taken = counts[branch_ids]
        sibling = counts[branch_ids ^ 1] + BIT_PSEUDO_COUNT
        odds = (
            (np.maximum(taken - n, 0) + BIT_PSEUDO_COUNT) / sibling
            for n in held_out_counts
        )
        quantized = (np.rint(signs * np.log(ratios) / LOGIT_STEP) for ratios in odds)
        return [logits.clip(-127, 127).astype(np.int8) for logits in quantized]


@dataclass(frozen=True)
class ContextTable:
    """Lookup table from ``events`` to ``logits``, holding every counted event of its contexts.

    Counts are never shared between contexts. ``starts`` holds each event's offset into ``logits``,
    and ``edges`` partitions the events by their leading bits. ``further`` is an optional fallback
    table for missing contexts. ``shortcuts`` is a hash index of ``(packed logits, event)`` rows
    for frequent events whose logits fit in a single pack.
    """

    events: np.ndarray
    starts: np.ndarray
    logits: np.ndarray
    edges: np.ndarray
    shortcuts: np.ndarray
    further: ContextTable | None = None

    @classmethod
    def of(
        cls, code: ByteCode, events: np.ndarray, sizes: np.ndarray, logits: np.ndarray
    ) -> ContextTable:
        """Build a table from the ``events``, ``sizes`` and ``logits`` of :class:`EventCounts`."""
        index_bits = min((len(events) | 0xFF).bit_length(), _HASH_INDEX_BITS)
        edges = compute_range_edges(events, index_bits)
        if not len(events):
            events = np.uint64([0])
            sizes = np.uint8([0])
            logits = np.zeros(_WORD_BITS, np.int8)
        lengths = code.lengths.astype(np.uint8)[code.ranked][events.astype(np.uint16)]
        starts = lengths.astype(np.min_scalar_type(-len(logits) - 1))
        starts.cumsum(dtype=starts.dtype, out=starts)
        starts -= lengths
        hash_index = np.zeros((1 << index_bits, 2), np.uint64)
        # To avoid false hits, an empty slot must hold an event that hashes to a different slot.
        hash_index[0, 1] = 1
        sizes = sizes * (lengths <= PACK_SIZE)
        min_size = 1
        while np.count_nonzero(sizes >= min_size) > 2 * len(hash_index):
            min_size += 1
        for size in range(min_size, int(sizes.max()) + 1):
            frequent_idx = np.flatnonzero(sizes == size)
            for batch in np.array_split(
                frequent_idx, 1 + len(frequent_idx) // _EVENT_BATCH_SIZE
            ):
                packs = _gather_packs(logits, starts[batch].astype(np.intp))
                hash_index[_hash_index_slots(events[batch], index_bits)] = (
                    np.column_stack([packs, events[batch]])
                )
        return cls(events, starts, logits, edges, hash_index)

    @property
    def _bits(self) -> int:
        return len(self.shortcuts).bit_length() - 1

    def lacking(self, events: np.ndarray) -> np.ndarray:
        """Return the indices of ``events`` whose context is missing, ignoring any fallback."""
        miss_idx = np.flatnonzero(self._shortcuts_of(events)[:, 1] != events)
        neighbors = self._beside(events[miss_idx])
        found = (gather(self.events, neighbors) >> 8 == events[miss_idx] >> 8) & (
            neighbors < self.edges[-1]
        )
        return miss_idx[~found.any(0)]

    def packs(
        self, code: ByteCode, events: np.ndarray, bit_offsets: np.ndarray
    ) -> np.ndarray:
        """Look up the packed logits starting at ``bit_offsets`` for each row of ``events``."""
        packs = np.empty(events.size, np.uint64)
        is_miss = np.empty(events.size, bool)
        for start in range(0, events.size, _HASH_INDEX_BATCH_SIZE):
            batch = slice(start, start + _HASH_INDEX_BATCH_SIZE)
            lookup_keys = events.ravel()[batch]
            packs[batch], stored_keys = self._shortcuts_of(lookup_keys).T
            np.not_equal(stored_keys, lookup_keys, out=is_miss[batch])
        miss_idx = np.flatnonzero(is_miss)
        packs[miss_idx] = self._searched(
            code, gather(events, miss_idx), bit_offsets.take(miss_idx, mode="wrap")
        )
        return packs.reshape(events.shape)

    def _shortcuts_of(self, events: np.ndarray) -> np.ndarray:
        return self.shortcuts.take(
            _hash_index_slots(events, self._bits), axis=0, mode="clip"
        )

    def _searched(
        self, code: ByteCode, events: np.ndarray, bit_offsets: np.ndarray
    ) -> np.ndarray:
        """Look up :meth:`packs` by binary search, returning 0 for tree nodes with no counts.

        An unseen event uses the logits of its nearest neighbor in the same context, up to and
        including the first bit where their codewords differ.
        """
        neighbors = self._beside(events)
        indices = neighbors[1]
        valid_bits = np.full(len(events), PACK_SIZE)
        unseen = np.flatnonzero(gather(self.events, indices) != events)
        nearest = gather(self.events, neighbors[:, unseen])
        shared_bits = code.shared_decisions(
            code.pairs_of(events[unseen]), code.pairs_of(nearest)
        )
        shared_bits = (shared_bits + 1) * (nearest >> 8 == events[unseen] >> 8)
        indices[unseen] = neighbors[shared_bits.argmax(0), unseen]
        valid_bits[unseen] = shared_bits.max(0) - bit_offsets[unseen]
        packs = _gather_packs(
            self.logits, gather(self.starts, indices).astype(np.intp) + bit_offsets
        )
        packs &= _PACK_PREFIX_MASKS.take(valid_bits, mode="clip")
        if self.further is not None:
            packs |= self.further._searched(code, events, bit_offsets)
        return packs

    def _beside(self, events: np.ndarray) -> np.ndarray:
        """Return two rows of table indices: each event's predecessor and the entry after it."""
        prefixes = (events >> 64 - self._bits).view(np.int64)
        low = gather(self.edges, prefixes)
        high = gather(self.edges[1:], prefixes)
        for power in reversed(range(int((high - low).max(initial=0)).bit_length())):
            probes = np.minimum(low + ((1 << power) - 1), high)
            low += (gather(self.events, probes) < events) * (1 << power)
        return np.maximum(np.minimum(low, len(self.events) - 1) - [[1], [0]], 0)


class Predictions(NamedTuple):
    """Mixer input for one step over several texts: each model's ``logits`` and the actual bits.

    Logits are in units of ``LOGIT_STEP``. Bits are grouped into runs of the given ``sizes``,
    one run per text and gate.
    """

    logits: np.ndarray
    signs: np.ndarray
    sizes: np.ndarray
    texts: np.ndarray
    gates: np.ndarray


class TextChunk:
    """The ``symbols`` of texts delimited by ``offsets``. Contexts never cross text boundaries."""

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray) -> None:
        self.symbols = symbols
        self.lengths = np.diff(offsets)
        history = np.ndarray(
            len(symbols), "<u8", bytes(8) + symbols.tobytes(), strides=(1,)
        )
        self._last_eight, prefix_lengths = history.copy(), np.minimum(self.lengths, 8)
        valid_bits = 8 * ranges(0, prefix_lengths).view(np.uint64)
        self._last_eight[ranges(offsets[:-1], prefix_lengths)] &= ~(
            ~np.uint64(0) >> valid_bits
        )
        prev_bytes = self._last_eight.view(np.uint8)[7::8].astype(np.uint16)
        self.pairs = (prev_bytes << 8 | symbols).astype(np.int64)
        self._word_bytes = run_lengths(prev_bytes > ord(" "), 7)

    def events(self, code: ByteCode) -> np.ndarray:
        """Return each byte's events, with one row per context: order-2, order-4 and word."""
        return compute_events(code, *self.surroundings())

    def surroundings(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each byte's pair, preceding eight bytes and current word prefix length."""
        return self.pairs, self._last_eight, self._word_bytes

    def predictions(self, code: ByteCode, table: ContextTable) -> Iterator[Predictions]:
        """Yield predictions for every code bit from the context ``table`` and the match model.

        Results are ordered by step and batched across as many texts as fit in the CPU cache.
        """
        correct_bits, match_idx, match_gates = self.foreseen(code)
        byte_idx, pack_idx, edges, steps, text_ids, gates = self._runs(
            code, match_idx, match_gates
        )
        # Never split a text's step across batches: the mixer updates only after a complete step.
        splits = np.append(
            np.flatnonzero(run_starts(steps) | run_starts(text_ids)), len(steps)
        )
        step_starts = np.flatnonzero(run_starts(steps)).tolist()
        for batch_range in iter_chunk_ranges(edges[splits], _LOOKUP_BATCH_SIZE):
            first, last = splits[list(batch_range)].tolist()
            batch = slice(edges[first], edges[last])
            features = (
                gather(row, byte_idx[batch])
                for row in (*self.surroundings(), correct_bits)
            )
            slot_idx, logits, signs = lookup_logits(
                code, table, *features, pack_idx[batch]
            )
            for low, high in pairwise(
                [first, *(n for n in step_starts if first < n < last), last]
            ):
                bounds = slot_idx.searchsorted(
                    PACK_SIZE * (edges[low : high + 1] - batch.start)
                )
                bits = slice(bounds[0], bounds[-1])
                runs = slice(low, high)
                sizes = bounds[1:] - bounds[:-1]
                yield Predictions(
                    logits[:, bits], signs[bits], sizes, text_ids[runs], gates[runs]
                )

    def foreseen(self, code: ByteCode) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the match model's correct bit count per byte, match positions and their gates."""
        match_idx, predicted, gates = self._matches()
        correct_bits = np.full(len(self.symbols), _NO_MATCH, np.int8)
        correct_bits[match_idx] = code.shared_decisions(
            gather(self.pairs, match_idx), predicted
        )
        return correct_bits, match_idx, gates

    def _runs(
        self, code: ByteCode, match_idx: np.ndarray, gates: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Sort packs into runs keyed by step, text and gate.

        Returns each pack's byte index and pack index, the run boundaries, and the three run keys.
        """
        step_lengths = np.diff(
            np.minimum(_compute_step_edges(self.lengths.max()), self.lengths[:, None])
        )
        shape = (step_lengths.shape[1], len(self.lengths), len(INITIAL_WEIGHTS))
        index_bits = len(self.symbols).bit_length()
        run_ids = np.arange(
            math.prod(shape), dtype=np.min_scalar_type(math.prod(shape) << index_bits)
        )
        byte_keys = run_ids.reshape(shape)[..., 0].T.repeat(step_lengths.ravel())
        byte_keys[match_idx] += gates.astype(byte_keys.dtype)
        byte_keys <<= index_bits
        byte_keys |= np.arange(len(byte_keys), dtype=byte_keys.dtype)
        overflow_idx, extra_pack_idx = code.later_packs(self.pairs)
        keys = np.concatenate([byte_keys, byte_keys[overflow_idx]])
        keys.sort()
        byte_idx = (keys & (1 << index_bits) - 1).astype(np.intp)
        pack_idx = np.zeros(len(keys), np.int8)
        pack_idx[keys.searchsorted(byte_keys[overflow_idx]) + extra_pack_idx] = (
            extra_pack_idx
        )
        keys >>= index_bits
        starts = np.flatnonzero(run_starts(keys))
        run_keys = np.unravel_index(keys[starts].astype(np.intp), shape)
        return byte_idx, pack_idx, np.append(starts, len(byte_idx)), *run_keys

    def _matches(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return positions with a repeated eight-byte context, their predicted pairs and gates."""
        keys = self._last_eight * GOLDEN_GAMMA
        keys &= ~np.uint64(0xFFFFF)
        keys |= np.arange(len(keys), dtype=np.uint64)
        keys.sort()
        dup_idx = np.flatnonzero(keys[1:] ^ keys[:-1] < 1 << 20)
        links = np.sort(
            (keys[dup_idx + 1] & 0xFFFFF) << 20 | keys[dup_idx] & 0xFFFFF
        ).view(np.int64)
        curr_idx, prev_idx = links >> 20, links & 0xFFFFF
        offsets = lengths_to_offsets(self.lengths)
        text_starts = offsets[:-1].repeat(np.diff(curr_idx.searchsorted(offsets)))
        same_text = np.flatnonzero(prev_idx >= text_starts)
        match_idx = curr_idx[same_text]
        predicted = self.pairs[prev_idx[same_text]]
        extends_match = np.zeros(len(match_idx), bool)
        extends_match[1:] = (predicted == self.pairs[match_idx])[:-1] & (
            np.diff(match_idx) == 1
        )
        return (
            match_idx,
            predicted,
            GATE_BY_MATCH_LENGTH.take(distance_since_flag(~extends_match), mode="clip"),
        )


class _MatchHistory:
    """Maps each eight-byte context in a long text to the latest byte pair seen in that context.

    Entries are stored in sorted levels of decreasing size, as in an LSM tree.
    """

    def __init__(self) -> None:
        self._levels: list[tuple[np.ndarray, np.ndarray]] = []
        self._streak = 0

    def matches(
        self, contexts: np.ndarray, pairs: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Find matches for the next part of the text and add that part to the history."""
        order = contexts.argsort(kind="stable")
        keys = contexts[order]
        values = pairs[order].astype(np.uint16)
        is_first = run_starts(keys)
        predicted = np.empty_like(pairs)
        predicted[order] = np.roll(values, 1)
        first_idx = order[is_first]
        keys = keys[is_first]
        values = values[np.roll(is_first, -1)]
        predicted[first_idx] = _NO_MATCH
        for old_keys, old_values in self._levels:
            indices = old_keys[:-1].searchsorted(keys)
            found = old_keys[indices] == keys
            predicted[first_idx[found]] = old_values[indices[found]]
        self._remember(keys, values)
        mismatches = np.concatenate(
            [[True], np.zeros(self._streak, bool), predicted != pairs]
        )
        match_lengths = np.minimum(
            distance_since_flag(mismatches)[self._streak :],
            len(GATE_BY_MATCH_LENGTH) - 1,
        )
        self._streak, match_idx = match_lengths[-1], np.flatnonzero(
            predicted != _NO_MATCH
        )
        return (
            match_idx,
            predicted[match_idx],
            GATE_BY_MATCH_LENGTH[match_lengths[match_idx]],
        )

    def _remember(self, keys: np.ndarray, values: np.ndarray) -> None:
        while self._levels and len(self._levels[-1][0]) <= 2 * len(keys):
            old_keys, old_values = self._levels.pop()
            keys, latest_idx = np.unique(
                np.concatenate([keys, old_keys]), return_index=True
            )
            values = np.concatenate([values, old_values])[latest_idx]
        self._levels.append((keys, values))


class _TextPart(TextChunk):
    """The part of a long ``text`` that begins at ``start``."""

    def __init__(self, text: np.ndarray, start: int, history: _MatchHistory) -> None:
        overlap = min(start, 8)
        window = text[start - overlap : start + PART_BYTES]
        super().__init__(window, np.array([0, len(window)]))
        self.symbols, self.pairs, self.lengths = (
            window[overlap:],
            self.pairs[overlap:],
            self.lengths - overlap,
        )
        self._last_eight, self._word_bytes = (
            self._last_eight[overlap:],
            self._word_bytes[overlap:],
        )
        self._history = history

    def _matches(self) -> tuple[np.ndarray, ...]:
        return self._history.matches(self._last_eight, self.pairs)


def iter_text_chunks(texts: TextBatch) -> Iterator[TextChunk]:
    """Yield bounded-size chunks, with ASCII lowercased and ``END_OF_TEXT`` after each text.

    Each part of a long text is a separate chunk. These parts share match history, so their
    predictions must be consumed exactly once and in order.
    """
    symbols = _texts_to_symbols(texts)
    long_text_idx = np.flatnonzero(np.diff(texts.offsets) > PART_BYTES)
    for low, high in pairwise(
        sorted({0, *long_text_idx, *(long_text_idx + 1), len(texts)})
    ):
        for first, last in iter_chunk_ranges(
            texts.offsets[low : high + 1], _CHUNK_BYTES
        ):
            offsets = texts.offsets[low + first : low + last + 1]
            chunk = symbols[offsets[0] : offsets[-1]]
            if low in long_text_idx:
                history = _MatchHistory()
                yield from (
                    _TextPart(chunk, start, history)
                    for start in range(0, len(chunk), PART_BYTES)
                )
            else:
                yield TextChunk(chunk, offsets - offsets[0])


def compute_events(
    code: ByteCode,
    pairs: np.ndarray,
    contexts: np.ndarray,
    word_lengths: np.ndarray,
    out: np.ndarray | None = None,
) -> np.ndarray:
    """Compute :meth:`TextChunk.events` from the output of :meth:`TextChunk.surroundings`."""
    ranks = gather(code.ranks, pairs).astype(np.uint64)
    hashes = np.empty((3, len(pairs)), np.uint64) if out is None else out
    for model_idx, shift in enumerate((48, 32, 56 - 8 * word_lengths)):
        row = np.right_shift(contexts, shift, out=hashes[model_idx])
        row ^= np.uint64(model_idx << 61 | model_idx << 40)
        row *= GOLDEN_GAMMA
        row &= ~np.uint64(0xFFFF)
        row |= ranks
    return hashes


def lookup_logits(
    code: ByteCode,
    table: ContextTable,
    pairs: np.ndarray,
    contexts: np.ndarray,
    word_lengths: np.ndarray,
    correct_bits: np.ndarray,
    pack_idx: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Look up logits for the code bits in the pack that ``pack_idx`` selects for each byte.

    Returns the bits' indices in the flattened packs, one row of logits per model, and bit signs.
    """
    bit_offsets = PACK_SIZE * pack_idx
    context_packs = table.packs(
        code, compute_events(code, pairs, contexts, word_lengths), bit_offsets
    )
    match_packs = _MATCH_PACKS.take(correct_bits - bit_offsets - _NO_MATCH, mode="clip")
    slots = gather(code.sign_packs, pack_idx.astype(np.intp) << 16 | pairs).view(
        np.int8
    )
    slot_idx = np.flatnonzero(slots != 0)
    signs = gather(slots, slot_idx)
    logits = np.empty((len(context_packs) + 1, len(slot_idx)), np.int8)
    for packs, row in zip((*context_packs, match_packs), logits, strict=True):
        packs.view(np.int8).take(slot_idx, out=row, mode="clip")
    logits[-1] *= signs
    return slot_idx, logits, signs


def count_byte_pairs(texts: TextBatch) -> np.ndarray:
    """Return a 256x256 matrix of byte pair counts, indexed by previous and current byte."""
    symbols = _texts_to_symbols(texts)
    prev_bytes = np.roll(symbols, 1).astype(np.uint16)
    prev_bytes[texts.offsets[:-1]] = 0
    return np.bincount(prev_bytes << 8 | symbols, minlength=1 << 16).reshape(256, 256)


def count_events(texts: TextBatch, code: ByteCode) -> EventCounts:
    """Count every byte of ``texts`` in each of its contexts."""
    events = np.empty(3 * texts.offsets[-1], np.uint64)
    offset = 0
    for chunk in iter_text_chunks(texts):
        chunk_events = events[offset : offset + 3 * len(chunk.symbols)]
        compute_events(code, *chunk.surroundings(), out=chunk_events.reshape(3, -1))
        offset += len(chunk_events)
    events.sort()
    return EventCounts.of_runs(events)


def compute_range_edges(events: np.ndarray, prefix_bits: int) -> np.ndarray:
    """Return offsets that partition sorted ``events`` by their leading bits, including the end."""
    lower_bounds = np.arange(1 << prefix_bits, dtype=np.uint64) << 64 - prefix_bits
    return np.append(events.searchsorted(lower_bounds), len(events))


@dataclass
class Mixer:
    """Combines model logits with gated weights, then calibrates them with per-bin corrections.

    ``weights`` and ``corrections`` have one row per text, so they adapt to each independently.
    """

    weights: np.ndarray = field(default_factory=lambda: np.float32([INITIAL_WEIGHTS]))
    corrections: np.ndarray = field(
        default_factory=lambda: np.zeros((1, 2 * LOGIT_LIMIT + 1), np.float32)
    )

    @classmethod
    def side_by_side(cls, mixers: Sequence[Mixer]) -> Mixer:
        """Concatenate ``mixers`` row-wise. Updating the result does not modify the originals."""
        arrays = zip(
            *((mixer.weights, mixer.corrections) for mixer in mixers), strict=True
        )
        return cls(*map(np.concatenate, arrays))

    def last_row(self) -> Mixer:
        """Return a mixer for the last text only."""
        return Mixer(self.weights[-1:], self.corrections[-1:])

    def read(self, steps: Iterable[Predictions]) -> np.ndarray:
        """Return each text's log loss in bits, updating the mixer after scoring each step."""
        return sum(map(self._step, steps))

    def _step(self, step: Predictions) -> np.ndarray:
        (logits, signs), (sizes, text_ids, gates) = map(np.float32, step[:2]), step[2:]
        (text_count, bin_count), starts = self.corrections.shape, sizes.cumsum() - sizes
        weights = self.weights[text_ids, gates].T
        weighted_logits = (LOGIT_STEP * weights).repeat(sizes, axis=1)
        weighted_logits *= logits
        # Reuse the rows as scratch buffers after summing them, to keep the step in the CPU cache.
        mixed, likelihoods, error_probs, errors = weighted_logits
        for row in weighted_logits[1:]:
            mixed += row
        mixed.clip(-LOGIT_LIMIT, LOGIT_LIMIT, out=mixed)
        bins = np.add(mixed, LOGIT_LIMIT, out=errors).astype(np.intp)
        bins += (bin_count * text_ids).repeat(sizes)
        mixed += self.corrections.take(bins, out=errors, mode="clip")
        mixed *= signs
        np.exp(mixed, out=likelihoods)
        np.divide(1, np.add(1, likelihoods, out=error_probs), out=error_probs)
        likelihoods *= error_probs
        run_log_likelihoods = np.add.reduceat(np.log(likelihoods, out=mixed), starts)

        np.multiply(signs, error_probs, out=errors)
        logits *= errors
        gradients = LOGIT_STEP * np.add.reduceat(logits, starts, axis=1)
        self.weights[text_ids, gates] = (
            weights + MIXER_RATE / (sizes + DAMPING_BITS) * gradients
        ).T
        bin_errors = np.bincount(bins, errors, self.corrections.size).reshape(
            text_count, -1
        )
        learning_rates = REFINER_RATE / (
            np.bincount(text_ids, sizes, text_count) + DAMPING_BITS
        )
        self.corrections += learning_rates[:, None] * bin_errors
        return np.bincount(text_ids, run_log_likelihoods, text_count) / -math.log(2)


def _texts_to_symbols(texts: TextBatch) -> np.ndarray:
    symbols = np.frombuffer(texts.raw.lower(), np.uint8).copy()
    symbols[texts.offsets[1:] - 1] = END_OF_TEXT
    return symbols


def _hash_index_slots(events: np.ndarray, index_bits: int) -> np.ndarray:
    """Map ``events`` to hash index slots. ``index_bits`` must be at least 8.

    Events that share a context map to nearby slots for cache locality.
    """
    slots = events >> 64 - index_bits
    slots ^= events & 0xFF
    return slots.view(np.int64)


def _gather_packs(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Pack ``PACK_SIZE`` consecutive one-byte ``values`` into a uint64 for each start offset."""
    slots = [values.take(starts + slot, mode="clip") for slot in range(PACK_SIZE)]
    return np.stack(slots, axis=-1).view(np.uint64)[..., 0]


def _compute_step_edges(length: int) -> list[int]:
    """Return step boundaries covering ``length`` bytes. Steps grow 4x up to ``MAX_STEP_BYTES``."""
    edges, step = [0], FIRST_STEP_BYTES
    while edges[-1] < length:
        edges.append(edges[-1] + step)
        step = min(4 * step, MAX_STEP_BYTES)
    return edges


def _build_huffman_paths(counts: list[int]) -> list[list[tuple[int, int]]]:
    """Return each byte's root-to-leaf Huffman path as ``(node, bit)`` pairs. The root is node 0."""
    paths: list[list[tuple[int, int]]] = [[] for _ in counts]
    heap = sorted((16 * count + 1, [byte]) for byte, count in enumerate(counts))
    while len(heap) > 1:
        (left_count, left), (right_count, right) = heapq.heappop(heap), heapq.heappop(
            heap
        )
        for bit, leaves in enumerate((left, right)):
            for byte in leaves:
                paths[byte].insert(0, (len(heap), bit))
        heapq.heappush(heap, (left_count + right_count, left + right))
    return paths
