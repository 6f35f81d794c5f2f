"""Benchmark decontamination: detect verbatim or paraphrased benchmark items in documents.

Candidates are retrieved by cosine similarity between each document passage and the benchmark in a
latent semantic space, then verified by longest common subsequence (LCS) and answer matching.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from shopquay.llm.latent import (
    PASSAGE_TERMS,
    LatentSpace,
    Passages,
    hashes_to_buckets,
    fit_latent_space,
    compute_idf,
)
from shopquay.llm.rows import bounded_sample, fingerprint, row_key, anti_join_keys
from shopquay.llm.tasks import map_texts, sanitize_text
from shopquay.llm.texts import TextBatch
from shopquay.workspace import ScratchDir

# An item with no answer is treated as a cloze question, with this many trailing terms as its answer.
CLOZE_TERMS = 3
_SCORE_CELLS = 1 << 21
_ITEM_BYTES = 64
_SAMPLE_ROWS_PER_TASK = 500
# Each fit task emits a matrix product of several megabytes, regardless of its input size.
_FIT_ROWS_PER_TASK = 50_000

_LEAK_TYPE = pa.struct(
    {
        "item_id": pa.string(),
        "cosine": pa.float64(),
        "lcs_share": pa.float64(),
        "answer_found": pa.bool_(),
    }
)


@dataclass(frozen=True)
class LeakSearchConfig:
    """Search settings and thresholds for benchmark leak detection.

    A passage is a candidate for an item chunk if their cosine similarity is at least
    ``min_cosine``, scaled down for chunks shorter than a passage. A candidate is a leak if the
    surrounding text covers ``min_weight`` of the item's IDF weight and their LCS has at least
    ``min_terms`` terms and covers ``min_lcs`` of the item (``min_lcs_with_answer`` if the answer is
    also present). An excerpt of a multi-chunk item is also a leak if the chunk alone meets
    ``min_weight``, ``min_terms`` and ``min_lcs``, or if ``min_run`` consecutive item terms match.

    IDF and the search always cover all documents. The ``rank``-dimensional latent space is also
    fitted on all documents, unless ``fit_documents`` sets a maximum sample size. The benchmark is
    broadcast in blocks of about ``block_bytes``, with a separate fit and search for each block.
    """

    rank: int = 192
    fit_documents: int | None = None
    min_cosine: float = 0.35
    min_weight: float = 0.45
    min_terms: int = 6
    min_lcs: float = 0.6
    min_lcs_with_answer: float = 0.35
    block_bytes: int = 1 << 22
    min_run: int = 20


@dataclass(frozen=True)
class _BenchmarkItem:
    name: str | None
    terms: np.ndarray
    answer: np.ndarray


@dataclass(frozen=True)
class _BenchmarkIndex:
    """Index of one benchmark block, with each chunk's item, term range, embedding and threshold."""

    search: LeakSearchConfig
    space: LatentSpace
    items: list[_BenchmarkItem]
    parts: list[tuple[int, int, int]]
    vectors: np.ndarray
    bars: np.ndarray

    def leaks(self, texts: TextBatch) -> list[list[tuple]]:
        """Return the best match per leaked benchmark item for each text."""
        terms = texts.lower().terms
        matches: list[dict[int, tuple]] = [{} for _ in range(len(texts))]
        for text_idx, start, chunk_idx, cosine in self._candidates(Passages.of(terms)):
            item_idx, lo, hi = self.parts[chunk_idx]
            hashes = terms.hashes[terms.offsets[text_idx] : terms.offsets[text_idx + 1]]
            evidence = self._evidence(
                self.items[item_idx], slice(lo, hi), hashes, start
            )
            if evidence:
                matches[text_idx][item_idx] = max(
                    matches[text_idx].get(item_idx, ()), (*evidence, cosine)
                )
        return [
            [
                (self.items[i].name, cos, lcs, has_answer)
                for i, (lcs, has_answer, cos) in best.items()
            ]
            for best in matches
        ]

    def _candidates(self, passages: Passages) -> Iterator[tuple[int, int, int, float]]:
        batch_size = max(_SCORE_CELLS // max(self.vectors.shape), 1)
        for batch in passages.split(batch_size):
            cosines = self.space.embed(batch) @ self.vectors.T
            rows, chunks = np.divmod(
                np.flatnonzero(cosines >= self.bars), len(self.bars)
            )
            columns = (batch.text[rows], batch.start[rows], chunks)
            scores = cosines[rows, chunks].clip(max=1).tolist()
            yield from zip(
                *(column.tolist() for column in columns), scores, strict=True
            )

    def _evidence(
        self, item: _BenchmarkItem, chunk: slice, text: np.ndarray, start: int
    ) -> tuple[float, bool] | None:
        """Return ``(lcs_share, answer_found)`` if the candidate is a leak, otherwise ``None``."""
        region = _get_candidate_region(text, start, len(item.terms), chunk.start)
        answer_found = item.answer.tobytes() in region.tobytes()
        min_lcs = (
            self.search.min_lcs_with_answer if answer_found else self.search.min_lcs
        )
        if not (
            self._holds(region, item.terms, min_lcs)
            or self._quotes(item, chunk, text, start)
        ):
            return None
        lcs_length = longest_common_subsequence(item.terms.tolist(), region.tolist())
        return lcs_length / len(item.terms), answer_found

    def _quotes(
        self, item: _BenchmarkItem, chunk: slice, text: np.ndarray, start: int
    ) -> bool:
        """Check for an excerpt of a multi-chunk item near the passage at ``start``."""
        terms, config = item.terms[chunk], self.search
        if len(terms) == len(item.terms):
            return False
        region = _get_candidate_region(text, start, len(terms), 0)
        contains_chunk = self._holds(region, terms, config.min_lcs)
        return contains_chunk or _has_common_ngram(region, item.terms, config.min_run)

    def _holds(self, region: np.ndarray, terms: np.ndarray, min_lcs: float) -> bool:
        """Check whether ``region`` meets the IDF weight and LCS thresholds for ``terms``."""
        region_terms = region.tolist()
        config = self.search
        vocab = set(region_terms)
        item_terms = terms.tolist()
        weights = self.space.idf[hashes_to_buckets(terms)]
        if (
            weights[[term in vocab for term in item_terms]].sum()
            < config.min_weight * weights.sum()
        ):
            return False
        lcs_length = longest_common_subsequence(item_terms, region_terms)
        return (
            lcs_length >= config.min_terms and lcs_length / len(item_terms) >= min_lcs
        )


def _get_candidate_region(
    text: np.ndarray, start: int, length: int, offset: int
) -> np.ndarray:
    """Return a padded window for ``length`` terms, ``offset`` of which come before ``start``."""
    margin = length // 2 + PASSAGE_TERMS // 4
    return text[
        max(start - offset - margin, 0) : start
        + PASSAGE_TERMS
        + length
        - offset
        + margin
    ]


def _has_common_ngram(first: np.ndarray, second: np.ndarray, n: int) -> bool:
    left = first.tobytes()
    right = second.tobytes()
    size = n * first.itemsize
    return any(
        left[i : i + size] in right
        for i in range(0, len(left) - size + 1, first.itemsize)
    )


def longest_common_subsequence(first: Sequence, second: Sequence) -> int:
    """Return the LCS length, using the bit-parallel algorithm of Crochemore et al. (2001)."""
    term_masks: dict[object, int] = {}
    for pos, term in enumerate(first):
        term_masks[term] = term_masks.get(term, 0) | 1 << pos
    unmatched = full_mask = (1 << len(first)) - 1
    for mask in filter(None, map(term_masks.get, second)):
        matches = unmatched & mask
        unmatched = (unmatched + matches | unmatched - matches) & full_mask
    return len(first) - unmatched.bit_count()


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
    carry: Sequence[Column | str] = ("doc_id",),
) -> DataFrame:
    """Return one row per document and leaked benchmark item. Clean documents produce no rows.

    The output has the ``carry`` columns, ``item_id``, ``cosine`` (estimated in the latent space),
    ``lcs_share`` (the fraction of item terms matched in order) and ``answer_found``. ``benchmark``
    has ``item_id``, ``text`` and optionally ``answer``. Terms are case-insensitive alphanumeric
    tokens.

    Null or empty texts and items with fewer than ``min_terms`` terms never match. Documents and
    items are not deduplicated. If either input is empty, the result is empty. Other columns are
    ignored. Document text is not shuffled, except when sampling for the fit.
    """
    docs = documents.select(
        F.struct(*carry).alias("carried"), sanitize_text("text").alias("text")
    )

    def search_index(index: _BenchmarkIndex) -> DataFrame:
        index_bc = docs.sparkSession.sparkContext.broadcast(index)
        leaks = map_texts(
            lambda texts: index_bc.value.leaks(texts), "text", pa.list_(_LEAK_TYPE)
        )
        # With a non-outer generator, Spark would infer a filter that runs the search twice.
        exploded = docs.select("carried", F.inline_outer(leaks))
        return exploded.where(F.col("lcs_share").isNotNull())

    leaks = reduce(
        DataFrame.union,
        map(search_index, _build_indexes(docs.select("text"), benchmark, config)),
    )
    return leaks.select(
        "carried.*",
        F.col("item_id").cast(benchmark.schema["item_id"].dataType),
        F.round("cosine", 2).alias("cosine"),
        "lcs_share",
        "answer_found",
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Drop the documents flagged by :func:`find_leaks`, leaving other rows unchanged."""
    key = row_key(fingerprint("doc_id"), fingerprint("text"))
    leaks = find_leaks(documents, benchmark, config, [key.alias("key")]).select("key")
    contaminated_keys = ScratchDir(documents.sparkSession, "leaks").save_counted(leaks)
    return anti_join_keys(documents, key, contaminated_keys)


def _build_indexes(
    texts: DataFrame, benchmark: DataFrame, config: LeakSearchConfig
) -> Iterator[_BenchmarkIndex]:
    idf = compute_idf(texts)
    with ScratchDir(texts.sparkSession, "latent-fit") as scratch:
        if config.fit_documents is None:
            texts = _coalesce_small_partitions(texts)
        else:
            num_tasks = 1 + config.fit_documents // _SAMPLE_ROWS_PER_TASK
            texts = scratch.save(
                bounded_sample(texts, config.fit_documents).repartition(num_tasks)
            )
        for block in _iter_benchmark_blocks(benchmark, config.block_bytes):
            items = [
                item
                for item in _tokenize_items(block)
                if len(item.terms) >= config.min_terms
            ]
            chunks, buckets = _split_items(items)
            space = fit_latent_space(texts, idf, buckets, config.rank)
            vectors = space.embed_rows(buckets)
            # Divide by the squared norm of each chunk's projection so that an exact copy scores 1.
            vectors /= np.maximum((vectors**2).sum(1, keepdims=True), 1e-12)
            thresholds = config.min_cosine * np.sqrt(
                (buckets > 0).mean(1, dtype=np.float32)
            )
            yield _BenchmarkIndex(config, space, items, chunks, vectors, thresholds)


def _coalesce_small_partitions(texts: DataFrame) -> DataFrame:
    """Coalesce small partitions while keeping enough of them to use every core."""
    num_cores = texts.sparkSession.sparkContext.defaultParallelism
    return texts.coalesce(
        num_cores * (1 + texts.count() // (num_cores * _FIT_ROWS_PER_TASK))
    )


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[list[Row]]:
    """Hash-partition the benchmark into one or more blocks and collect them one at a time."""
    answer = sanitize_text(
        "answer" if "answer" in benchmark.columns else F.lit(None)
    ).alias("answer")
    items = benchmark.select(
        F.col("item_id").cast("string"), sanitize_text("text").alias("text"), answer
    )
    item_bytes = F.octet_length("text") + F.octet_length("answer") + _ITEM_BYTES
    num_blocks = 1 + (items.agg(F.sum(item_bytes)).first()[0] or 0) // block_bytes
    for block_idx in range(num_blocks):
        block = items.where(
            F.pmod(F.xxhash64(*items.columns), F.lit(num_blocks)) == block_idx
        )
        yield sorted(block.collect(), key=lambda item: (item.text, item.answer))


def _tokenize_items(block: list[Row]) -> Iterator[_BenchmarkItem]:
    def tokenize(column: str) -> list[np.ndarray]:
        terms = TextBatch.of(item[column] for item in block).lower().terms
        return [terms.hashes[start:end] for start, end in pairwise(terms.offsets)]

    for item, terms, answer in zip(
        block, tokenize("text"), tokenize("answer"), strict=True
    ):
        yield _BenchmarkItem(
            item.item_id, terms, answer if len(answer) else terms[-CLOZE_TERMS:]
        )


def _split_items(
    items: list[_BenchmarkItem],
) -> tuple[list[tuple[int, int, int]], np.ndarray]:
    """Split items evenly into chunks no longer than a passage.

    Return each chunk's ``(item index, start, end)`` and a matrix of its sorted hash buckets.
    """
    chunks, rows = [], []
    for item_idx, item in enumerate(items):
        num_chunks = -(-len(item.terms) // PASSAGE_TERMS)
        for positions in np.array_split(np.arange(len(item.terms)), num_chunks):
            chunks.append((item_idx, int(positions[0]), int(positions[-1]) + 1))
            rows.append(
                np.pad(
                    hashes_to_buckets(item.terms[positions]),
                    (0, PASSAGE_TERMS - len(positions)),
                )
            )
    return chunks, np.sort(np.array(rows, np.int32).reshape(-1, PASSAGE_TERMS))
