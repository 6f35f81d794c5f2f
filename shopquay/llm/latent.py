"""Latent semantic analysis of TF-IDF passage vectors using a distributed randomised SVD.

The SVD follows Halko, Martinsson and Tropp (2011). The passage matrix is never materialised: each
task multiplies its own passages by a thin matrix, and only the summed product is collected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shopquay.llm.arrays import (
    lengths_to_offsets,
    lengths_to_run_ids,
    ranges,
    run_starts,
    distance_since_flag,
)
from shopquay.llm.tasks import aggregate_array
from shopquay.llm.texts import ByteRanges, iter_slabs

PASSAGE_TERMS = 32
STRIDE = PASSAGE_TERMS // 2
# Terms are hashed into buckets. Bucket 0 pads short passages and has zero weight.
BUCKETS = 1 << 18
COMMON_BUCKETS = 4_096
OVERSAMPLING = 8
POWER_ITERATIONS = 1
_MULTIPLIED_AT_ONCE = 8_192
_ROUNDING_TOLERANCE = 1e-5


def hashes_to_buckets(hashes: np.ndarray) -> np.ndarray:
    """Map each term hash to a bucket."""
    return (1 + ((hashes >> 32) * (BUCKETS - 1) >> 32)).astype(np.int32)


@dataclass(frozen=True)
class Passages:
    """Sliding windows of term buckets, stored as half-passages in ``halves``.

    Each passage consists of the half indexed by ``firsts`` and the following half. Passages overlap
    by 50% and cover every term. A text without terms still produces one passage.
    """

    halves: np.ndarray
    firsts: np.ndarray
    text: np.ndarray
    start: np.ndarray

    @classmethod
    def of(cls, terms: ByteRanges) -> Passages:
        """Build a batch's passages, each with its ``text`` index and ``start`` term offset."""
        half_counts = np.maximum(-(-terms.counts // STRIDE), 2)
        offsets = lengths_to_offsets(half_counts)
        padded = np.zeros(offsets[-1] * STRIDE, np.int32)
        padded[ranges(offsets[:-1] * STRIDE, terms.counts)] = hashes_to_buckets(
            terms.hashes
        )
        passage_counts = half_counts - 1
        first_half_indices = ranges(offsets[:-1], passage_counts)
        term_offsets = STRIDE * ranges(0, passage_counts)
        return cls(
            padded.reshape(-1, STRIDE),
            first_half_indices,
            lengths_to_run_ids(passage_counts),
            term_offsets,
        )

    @classmethod
    def of_rows(cls, rows: np.ndarray) -> Passages:
        """Build one passage per row of buckets, treating each row as a separate text."""
        row_indices = np.arange(len(rows))
        return cls(
            rows.reshape(-1, STRIDE),
            2 * row_indices,
            row_indices,
            np.zeros_like(row_indices),
        )

    def split(self, size: int) -> Iterator[Passages]:
        """Yield the passages in order, in chunks of at most ``size``."""
        for offset in range(0, len(self.firsts), size):
            chunk = slice(offset, offset + size)
            first_half_indices = self.firsts[chunk]
            halves = self.halves[first_half_indices[0] : first_half_indices[-1] + 2]
            yield Passages(
                halves,
                first_half_indices - first_half_indices[0],
                self.text[chunk],
                self.start[chunk],
            )

    def rows(self) -> np.ndarray:
        """Return one row of sorted buckets per passage."""
        return np.sort(
            np.hstack([self.halves[self.firsts], self.halves[self.firsts + 1]])
        )


@dataclass(frozen=True)
class LatentSpace:
    """A latent projection. ``directions[columns[bucket]]`` is the vector of one term occurrence."""

    idf: np.ndarray
    columns: np.ndarray
    directions: np.ndarray

    def embed_rows(self, rows: np.ndarray) -> np.ndarray:
        """Project sorted bucket rows, as L2-normalised TF-IDF vectors, into the latent space."""
        return self._summed(rows) / _tfidf_norms(rows, self.idf)

    def embed(self, passages: Passages) -> np.ndarray:
        """Embed passages like :meth:`embed_rows`, summing each shared half only once."""
        half_vectors = self._summed(passages.halves)
        passage_vectors = (
            half_vectors[passages.firsts] + half_vectors[passages.firsts + 1]
        )
        return passage_vectors / _tfidf_norms(passages.rows(), self.idf)

    def _summed(self, rows: np.ndarray) -> np.ndarray:
        sums = np.empty((len(rows), self.directions.shape[1]), np.float32)
        columns = self.columns.take(rows)
        ones = np.ones(rows.shape[1], np.float32)
        for start in range(0, len(rows), 64):
            chunk = slice(start, start + 64)
            np.matmul(
                ones, self.directions.take(columns[chunk], axis=0), out=sums[chunk]
            )
        return sums


def compute_idf(texts_df: DataFrame) -> np.ndarray:
    """Compute the smoothed IDF of each bucket over all passages in the ``text`` column."""

    def count_frequencies(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        for slab in iter_slabs(batch["text"]):
            rows = Passages.of(slab.lower().terms).rows()
            acc[1:] += np.bincount(
                rows[_first_occurrence_mask(rows)], minlength=BUCKETS
            )[1:]
            acc[0] += len(rows)

    frequencies = aggregate_array(texts_df, count_frequencies, (BUCKETS,))
    idf = np.log((frequencies[0] + 2) / (frequencies + 1)).astype(np.float32)
    idf[0] = 0
    return idf


def fit_latent_space(
    texts_df: DataFrame, idf: np.ndarray, queries: np.ndarray, rank: int
) -> LatentSpace:
    """Fit the top ``rank`` right singular vectors of the corpus passages and ``queries``.

    ``queries`` holds sorted bucket rows, which get the same total weight as all corpus passages.
    Otherwise, truncation would drop the rare terms that identify a query first. The vocabulary is
    the query terms plus the ``COMMON_BUCKETS`` most frequent buckets in the corpus.
    """
    vocabulary = np.union1d(queries, np.argsort(idf, kind="stable")[:COMMON_BUCKETS])
    columns = np.zeros(BUCKETS, np.int32)
    columns[vocabulary] = np.arange(len(vocabulary))

    def compute_gram_product(basis: np.ndarray) -> np.ndarray:
        space = LatentSpace(idf, columns, idf[vocabulary, None] * basis)
        broadcast_space = texts_df.sparkSession.sparkContext.broadcast(space)

        def accumulate(acc: np.ndarray, batch: pa.RecordBatch) -> None:
            for slab in iter_slabs(batch["text"]):
                _add_gram_product(
                    acc, Passages.of(slab.lower().terms), broadcast_space.value
                )

        corpus_product = aggregate_array(texts_df, accumulate, basis.shape, np.float32)
        query_product = np.zeros_like(basis)
        broadcast_space.unpersist()
        _add_gram_product(query_product, Passages.of_rows(queries), space)
        return idf[vocabulary, None] * sum(
            part / max(part[0, 0], 1) for part in (corpus_product, query_product)
        )

    sketch = np.random.default_rng(0).standard_normal(
        (len(vocabulary), rank + OVERSAMPLING), np.float32
    )
    product = compute_gram_product(sketch)
    for _ in range(POWER_ITERATIONS):
        sketch = np.linalg.qr(product).Q
        product = compute_gram_product(sketch)
    basis, r_factor = np.linalg.qr(product)
    # The Nystrom method reuses the last product to rank the components, saving a corpus pass.
    inverse = np.linalg.pinv(
        sketch.T @ product.astype(float), _ROUNDING_TOLERANCE, hermitian=True
    )
    rotation = np.linalg.eigh(r_factor @ inverse @ r_factor.T).eigenvectors[:, ::-1][
        :, :rank
    ]
    return LatentSpace(
        idf, columns, idf[vocabulary, None] * (basis @ rotation.astype(np.float32))
    )


def _add_gram_product(acc: np.ndarray, passages: Passages, space: LatentSpace) -> None:
    """Add ``A.T @ A @ basis`` to ``acc`` in place, using the basis of ``space``.

    The caller must still scale each term's row by its IDF. Row 0 (padding) holds the passage count.
    """
    acc[0] += len(passages.firsts)
    for chunk in passages.split(_MULTIPLIED_AT_ONCE):
        scales = np.zeros((len(chunk.halves) - 1, 1), np.float32)
        scales[chunk.firsts] = _tfidf_norms(chunk.rows(), space.idf) ** -2
        half_vectors = space._summed(chunk.halves)
        passage_vectors = half_vectors[:-1] + half_vectors[1:]
        passage_vectors *= scales
        # Sum the vectors of the passages containing each half, then scatter them to its terms.
        half_vectors[0], half_vectors[-1] = passage_vectors[0], passage_vectors[-1]
        np.add(passage_vectors[:-1], passage_vectors[1:], out=half_vectors[1:-1])
        _scatter_add_to_terms(
            acc, space.columns.take(chunk.halves).ravel(), half_vectors
        )


def _scatter_add_to_terms(
    acc: np.ndarray, columns: np.ndarray, half_vectors: np.ndarray
) -> None:
    """Add each half's vector to ``acc`` at its terms' ``columns``, batching terms by frequency."""
    positions = np.flatnonzero(columns)
    keys = np.sort(columns[positions].astype(np.int64) << 32 | positions // STRIDE)
    term_indices = keys >> 32
    half_indices = keys & 0xFFFFFFFF
    starts = np.flatnonzero(run_starts(term_indices))
    counts = np.diff(starts, append=len(keys))
    for count in np.unique(counts):
        batch_starts = starts[counts == count]
        vectors = half_vectors.take(
            half_indices[batch_starts[:, None] + np.arange(count)], axis=0
        )
        acc[term_indices[batch_starts]] += (
            np.ones(count, np.float32) @ vectors if count > 1 else vectors[:, 0]
        )


def _tfidf_norms(rows: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Return the TF-IDF L2 norms of sorted bucket rows as a column vector.

    A term's n-th repeat adds 2n + 1 to its squared term frequency.
    """
    repeats = (
        distance_since_flag(_first_occurrence_mask(rows).ravel())
        .reshape(rows.shape)
        .astype(np.float32)
    )
    squared_norms = np.einsum("ij,ij->i", idf.take(rows) ** 2, 2 * repeats + 1)
    return np.sqrt(np.maximum(squared_norms, 1e-12))[:, None]


def _first_occurrence_mask(rows: np.ndarray) -> np.ndarray:
    is_first = run_starts(rows.ravel()).reshape(rows.shape)
    is_first[:, 0] = True
    return is_first
