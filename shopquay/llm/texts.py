"""Vectorised splitting and hashing of text batches stored as a single byte array.

Words, lines and shingles are compared by 64-bit hashes of their full content.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from string import ascii_letters, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shopquay.llm.arrays import (
    GOLDEN_GAMMA,
    combine_hashes,
    mix64,
    lengths_to_offsets,
    iter_chunk_ranges,
    ranges,
    run_sums,
)

SLAB_BYTES = 1 << 19
# Per-row overhead added to each text's size, to bound the row count in batches of tiny texts.
_ROW_BYTES = 512

WHITE_SPACE = b" \t\n\v\f\r"
_NON_ASCII = bytes(range(0x80, 0x100))
_LETTERS = ascii_letters.encode() + _NON_ASCII
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class ByteRanges:
    """Byte ranges in a batch. Ranges ``offsets[i]:offsets[i + 1]`` belong to text ``i``."""

    raw: bytes
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of ranges in each text."""
        return np.diff(self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each range's content, computed in eight-byte blocks."""
        blocks = np.ndarray(len(self.raw) + 1, "<u8", self.raw + bytes(8), strides=(1,))

        def hash_blocks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            return combine_hashes(
                mix64(blocks[starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]),
                remaining,
            )

        hashes = hash_blocks(self.starts, self.lengths)
        long_ids = np.flatnonzero(self.lengths > 8)
        n_tail_blocks = (self.lengths[long_ids] - 1) // 8
        range_ids = np.repeat(long_ids, n_tail_blocks)
        byte_offsets = 8 * ranges(1, n_tail_blocks)
        tail_hashes = hash_blocks(
            self.starts[range_ids] + byte_offsets,
            self.lengths[range_ids] - byte_offsets,
        )
        hashes[long_ids] += run_sums(
            tail_hashes, lengths_to_offsets(n_tail_blocks), np.uint64
        )
        return hashes

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of each shingle of ``width`` consecutive ranges and the count per text.

        A text with fewer than ``width`` ranges, including none, yields one zero-padded shingle.
        """
        counts = self.counts
        padded_counts = np.maximum(counts, width)
        offsets = lengths_to_offsets(padded_counts)
        padded = np.zeros(offsets[-1] + width, np.uint64)
        padded[ranges(offsets[:-1], counts)] = self.hashes
        rolling_hashes = np.zeros(offsets[-1], np.uint64)
        for shift in range(width):
            rolling_hashes *= GOLDEN_GAMMA
            rolling_hashes += padded[shift : shift + len(rolling_hashes)]
        shingle_counts = padded_counts - width + 1
        return (
            mix64(rolling_hashes[ranges(offsets[:-1], shingle_counts)]),
            shingle_counts,
        )


class TextBatch:
    """A batch of non-null texts. Each text is newline-terminated in ``raw`` and ``data``."""

    def __init__(self, strings: pa.Array) -> None:
        self.strings = strings

    @classmethod
    def of(cls, texts: Iterable[str]) -> TextBatch:
        """Create a batch from Python strings."""
        return cls(pa.array(list(texts), pa.string()))

    def __len__(self) -> int:
        return len(self.strings)

    def __iter__(self) -> Iterator[str]:
        return iter(self.strings.to_pylist())

    @cached_property
    def offsets(self) -> np.ndarray:
        """The start offset of each text in :attr:`data`, followed by the total length."""
        return lengths_to_offsets(pc.binary_length(self.strings).to_numpy() + 1)

    @cached_property
    def raw(self) -> bytes:
        """All texts concatenated as UTF-8 bytes."""
        return b"\n".join([*self.strings.cast(pa.large_binary()).to_pylist(), b""])

    @property
    def data(self) -> np.ndarray:
        """A ``uint8`` array view of :attr:`raw`."""
        return np.frombuffer(self.raw, np.uint8)

    def where(self, mask: np.ndarray) -> TextBatch:
        """Filter the texts by a boolean mask."""
        return self if mask.all() else TextBatch(self.strings.filter(mask))

    def lower(self) -> TextBatch:
        """Return the texts lowercased using Unicode case mapping."""
        return TextBatch(pc.utf8_lower(self.strings))

    def among(self, byte_values: bytes) -> np.ndarray:
        """Return a mask of the bytes that are in ``byte_values``."""
        table = np.zeros(256, bool)
        table[np.frombuffer(byte_values, np.uint8)] = True
        return np.frombuffer(self.raw.translate(table.tobytes()), bool)

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))

    def letters(self, also: bytes = b"") -> np.ndarray:
        """Return a mask of the bytes that are part of a letter or listed in ``also``.

        All non-ASCII characters count as letters, except the punctuation blocks U+0080 to
        U+00BF, U+2000 to U+2FFF and U+3000 to U+303F.
        """
        data = self.data
        mask = self.among(_LETTERS + also).copy()
        latin1, symbols, cjk = (
            np.flatnonzero(data == lead_byte) for lead_byte in (0xC2, 0xE2, 0xE3)
        )
        for starts, n_bytes in (
            (latin1, 2),
            (symbols, 3),
            (cjk[data[cjk + 1] == 0x80], 3),
        ):
            mask[starts[:, None] + np.arange(n_bytes)] = False
        return mask

    @cached_property
    def words(self) -> ByteRanges:
        """Byte ranges of words, delimited by ASCII whitespace."""
        return self._runs(~self.among(WHITE_SPACE))

    @cached_property
    def terms(self) -> ByteRanges:
        """Byte ranges of consecutive letters and digits."""
        return self._runs(self.letters(also=digits.encode()))

    @cached_property
    def lines(self) -> ByteRanges:
        """Byte ranges of non-empty lines."""
        return self._runs(self.data != ord("\n"))

    def _runs(self, mask: np.ndarray) -> ByteRanges:
        boundaries = np.flatnonzero(np.diff(mask, prepend=False))
        starts = np.ascontiguousarray(boundaries[::2])
        return ByteRanges(
            self.raw,
            starts,
            boundaries[1::2] - starts,
            np.searchsorted(starts, self.offsets),
        )


def iter_slabs(
    strings: pa.Array, target_bytes: int = SLAB_BYTES
) -> Iterator[TextBatch]:
    """Yield batches of whole texts, about ``target_bytes`` per batch, to fit in the CPU cache."""
    offsets = lengths_to_offsets(pc.binary_length(strings).to_numpy() + _ROW_BYTES)
    for start, end in iter_chunk_ranges(offsets, target_bytes):
        yield TextBatch(strings.slice(start, end - start))
