"""Divide-and-conquer byte-level BPE: encode halves separately, then re-encode their boundary.

A token sequence is the encoding of its text if and only if every adjacent token pair is, and the
pre-tokenizer needs only a few characters of lookbehind and lookahead. Once a re-encoded window
around the boundary starts and ends with its original tokens, no token outside it can change.
"""

from __future__ import annotations

import heapq
import json
from array import array
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import chain, filterfalse, pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex

from shopquay.llm.arrays import lengths_to_offsets, ranges

LEAF_CHARS = 4_096
# Tokens that must match at each end of a window. Covers five characters even at four tokens each.
MIN_MATCHING_TOKENS = 20
PIECE_CACHE_SIZE = 150_000
_SHORT_PIECE_CHARS = 24
_NO_MERGE = np.iinfo(np.int32).max

# Byte-level pre-tokenization splits text into pieces. Merges never cross piece boundaries.
_PRETOKENIZE_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


@dataclass(frozen=True)
class Vocabulary:
    """A compact byte-level BPE vocabulary that is cheap to send to executors.

    ``tokens`` maps token ids to bytes. ``merges`` holds ``(left, right, merged)`` ids by rank.
    """

    tokens: pa.BinaryArray
    byte_ids: tuple[int, ...]
    merges: np.ndarray
    added: dict[str, int]

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Load a ``tokenizers`` JSON file. Raise ``ValueError`` if not plain byte-level BPE."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_level(config):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        vocab = config["model"]["vocab"]
        alphabet = _byte_alphabet()
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        id_to_bytes = {
            token_id: (
                token.encode()
                if token in added_tokens
                else bytes(map(alphabet.get, token))
            )
            for token, token_id in (vocab | added_tokens).items()
        }
        pairs = (
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        )
        return cls(
            pa.array(
                [
                    id_to_bytes.get(token_id, b"")
                    for token_id in range(max(id_to_bytes) + 1)
                ]
            ),
            tuple(vocab[char] for char in sorted(alphabet, key=alphabet.get)),
            np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], np.int32),
            added_tokens,
        )

    def decode(self, sequences: pa.ListArray) -> list[str | None]:
        """Decode id sequences, skipping unknown ids and replacing invalid UTF-8 with U+FFFD."""
        ids = sequences.flatten()
        in_vocab = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self.tokens)))
        tokens = self.tokens.take(pc.if_else(in_vocab, ids, None)).fill_null(b"")
        ends = np.cumsum(sequences.value_lengths().fill_null(0))
        token_lists = pa.ListArray.from_arrays(
            np.r_[0, ends], tokens, mask=sequences.is_null()
        )
        raw_texts = pc.binary_join(token_lists, b"").to_pylist()
        return [
            None if text is None else text.decode(errors="replace")
            for text in raw_texts
        ]


class Encoder:
    """Encodes texts with a fixed vocabulary, caching recently seen pieces."""

    def __init__(self, vocabulary: Vocabulary, leaf_chars: int = LEAF_CHARS) -> None:
        self._leaf_chars = leaf_chars
        self._tokens = vocabulary.tokens.to_pylist()
        self._pieces = _PieceCache(vocabulary)
        added_pattern = "|".join(
            map(regex.escape, sorted(vocabulary.added, key=len, reverse=True))
        )
        self._added = regex.compile(f"({added_pattern or '(?!)'})")
        # Splitting inside an added token produces at most one incorrect token per byte.
        max_added_bytes = max(
            (len(text.encode()) for text in vocabulary.added), default=0
        )
        self._first_reach = 2 * MIN_MATCHING_TOKENS + max_added_bytes

    def encode(self, texts: Iterable[str]) -> list[np.ndarray]:
        """Encode each text to token ids, using fixed-size chunks that ignore word boundaries."""
        size = self._leaf_chars
        chunked_texts = [
            [
                self._split(text[start : start + size])
                for start in range(0, max(len(text), 1), size)
            ]
            for text in texts
        ]
        self._pieces.prepare(chain.from_iterable(chain.from_iterable(chunked_texts)))
        return [
            self.concatenate([self._leaf(pieces) for pieces in chunks])
            for chunks in chunked_texts
        ]

    def concatenate(self, chunks: Sequence[np.ndarray]) -> np.ndarray:
        """Combine the token ids of consecutive ``chunks`` into the encoding of the full text."""
        if len(chunks) == 1:
            return chunks[0]
        middle = len(chunks) // 2
        return self._join(
            self.concatenate(chunks[:middle]), self.concatenate(chunks[middle:])
        )

    def _join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        lookbehind = lookahead = self._first_reach
        while True:
            start = self._character_edge(left, max(len(left) - lookbehind, 0), -1)
            end = self._character_edge(right, min(lookahead, len(right)), 1)
            old_ids = left[start:].tolist() + right[:end].tolist()
            window = self._leaf(
                self._split(b"".join(map(self._tokens.__getitem__, old_ids)).decode())
            )
            new_ids = window.tolist()
            left_matches = (
                start == 0
                or new_ids[:MIN_MATCHING_TOKENS] == old_ids[:MIN_MATCHING_TOKENS]
            )
            right_matches = (
                end == len(right)
                or new_ids[-MIN_MATCHING_TOKENS:] == old_ids[-MIN_MATCHING_TOKENS:]
            )
            if left_matches and right_matches:
                return np.concatenate([left[:start], window, right[end:]])
            lookbehind *= 1 if left_matches else 2
            lookahead *= 1 if right_matches else 2

    def _character_edge(self, ids: np.ndarray, pos: int, step: int) -> int:
        """Return the nearest token position on a UTF-8 character boundary, moving by ``step``."""
        while 0 < pos < len(ids) and self._tokens[ids[pos]][0] & 0xC0 == 0x80:
            pos += step
        return pos

    def _split(self, text: str) -> list[str]:
        pieces = []
        for i, segment in enumerate(self._added.split(text)):
            pieces += [segment] if i % 2 else _PRETOKENIZE_PATTERN.findall(segment)
        return pieces

    def _leaf(self, pieces: list[str]) -> np.ndarray:
        return np.frombuffer(b"".join(map(self._pieces.__getitem__, pieces)), np.int32)


class _PieceCache(dict):
    """Maps text pieces to packed token ids. Cache misses are encoded on demand but not stored."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        super().__init__()
        left, right, self._merged = vocabulary.merges.astype(np.int64).T
        self._byte_ids = vocabulary.byte_ids
        self._added = vocabulary.added
        self._ranks = {
            pair: rank for rank, pair in enumerate((left << 32 | right).tolist())
        }
        self._pairs = pd.Index(list(self._ranks), np.int64)
        self._pair_ranks = np.array([*self._ranks.values(), _NO_MERGE], np.int32)

    def prepare(self, pieces: Iterable[str]) -> None:
        """Encode and cache new short ``pieces`` in one batch, much faster than one at a time."""
        if len(self) >= PIECE_CACHE_SIZE:
            self.clear()
        uncached = set(filterfalse(self.__contains__, pieces)).difference(self._added)
        batch = [piece for piece in uncached if len(piece) <= _SHORT_PIECE_CHARS]
        if batch:
            ids = self._merge_rows([piece.encode() for piece in batch])
            packed = ids[ids >= 0].tobytes()
            offsets = ids.itemsize * lengths_to_offsets((ids >= 0).sum(1))
            self.update(
                zip(
                    batch,
                    (packed[a:b] for a, b in pairwise(offsets.tolist())),
                    strict=True,
                )
            )

    def __missing__(self, piece: str) -> bytes:
        if piece in self._added:
            return array("i", [self._added[piece]]).tobytes()
        return array(
            "i", self._merge([self._byte_ids[byte] for byte in piece.encode()])
        ).tobytes()

    def _merge_rows(self, pieces: list[bytes]) -> np.ndarray:
        """Vectorized :meth:`_merge` with one row per piece and one merge per row per iteration."""
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        rows = np.arange(len(pieces))
        width = lengths.max() + 1
        ids = np.full(len(rows) * width, -1)
        ranks = np.full(len(rows) * width, _NO_MERGE, np.int32)
        prev_pos = np.arange(-1, len(ids) - 1)
        next_pos = np.arange(1, len(ids) + 1)
        changed = ranges(rows * width, lengths)
        ids[changed] = np.take(
            self._byte_ids, np.frombuffer(b"".join(pieces), np.uint8)
        )
        while len(rows):
            next_ids = ids.take(next_pos[changed], mode="wrap")
            pair_idx = self._pairs.get_indexer(ids[changed] << 32 | next_ids)
            ranks[changed] = self._pair_ranks[pair_idx]
            pos = rows * width + ranks.reshape(-1, width).take(rows, axis=0).argmin(1)
            can_merge = ranks[pos] != _NO_MERGE
            rows, pos = rows[can_merge], pos[can_merge]
            right_pos = next_pos[pos]
            ids[pos], ids[right_pos], ranks[right_pos] = (
                self._merged[ranks[pos]],
                -1,
                _NO_MERGE,
            )
            next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
            changed = np.concatenate([prev_pos[pos], pos])
        return ids.astype(np.int32).reshape(-1, width)

    def _merge(self, ids: list[int]) -> list[int]:
        """Apply merges by rank, leftmost first, using a linked list where -1 marks empty slots."""
        get_rank, push = self._ranks.get, heapq.heappush
        heap = [
            (rank, pos)
            for pos, (left, right) in enumerate(pairwise(ids))
            if (rank := get_rank(left << 32 | right)) is not None
        ]
        heapq.heapify(heap)
        ids.append(-1)
        prev_pos = list(range(-1, len(ids)))
        next_pos = list(range(1, len(ids) + 1))
        while heap:
            rank, pos = heapq.heappop(heap)
            right_pos = next_pos[pos]
            if get_rank(ids[pos] << 32 | ids[right_pos]) != rank:
                continue
            merged_id = ids[pos] = self._merged.item(rank)
            ids[right_pos] = -1
            predecessor = prev_pos[pos]
            successor = next_pos[right_pos]
            next_pos[pos], prev_pos[successor] = successor, pos
            if (rank := get_rank(ids[predecessor] << 32 | merged_id)) is not None:
                push(heap, (rank, predecessor))
            if (rank := get_rank(merged_id << 32 | ids[successor])) is not None:
                push(heap, (rank, pos))
        return [token_id for token_id in ids if token_id >= 0]


def _byte_alphabet() -> dict[str, int]:
    """Map vocabulary characters to byte values. Printable bytes keep their own code point."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(0x100)).difference(printable))
    return {chr(b): b for b in printable} | {
        chr(0x100 + n): b for n, b in enumerate(non_printable)
    }


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")),
        model.get("ignore_merges"),
        *(
            t.get(k)
            for t in config["added_tokens"]
            for k in ("single_word", "lstrip", "rstrip")
        ),
    ]
    return (model.get("type"), pre_tokenizer.get("type")) == (
        "BPE",
        "ByteLevel",
    ) and not any(unsupported)
