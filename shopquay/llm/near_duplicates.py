"""Cluster near-duplicate documents by the weighted Jaccard similarity of word shingles.

Shingles are weighted by frequency. Exact duplicates are collapsed first. BagMinHash signatures are
then split into LSH bands, texts with shared bands and similar signatures are connected into
candidate groups, and pairs within each group are verified by the multiset overlap of their texts.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopquay.llm.arrays import (
    combine_hashes,
    lengths_to_run_ids,
    sort_and_flag_duplicates,
    distance_since_flag,
)
from shopquay.llm.bagminhash import compute_bag_signatures
from shopquay.llm.linking import Similarity, build_similarity_edges
from shopquay.llm.rows import fingerprint, row_key, anti_join_keys
from shopquay.llm.tasks import map_texts, sanitize_text
from shopquay.llm.texts import TextBatch
from shopquay.operators.components import connected_components
from shopquay.operators.joins import salted_join
from shopquay.workspace import ScratchDir, materialize

# Pairs are still verified if their signatures are this many standard deviations below the threshold.
_SIGNATURE_MARGIN = 5


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    Every pair with at least ``shared_bands`` bands in common is compared. With the defaults, the
    false negative rate (too few shared bands, or rejection by the signature filter) is about four
    in a million at the threshold, and less than one in a hundred million at a similarity of 0.85.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 40
    band_components: int = 4
    shared_bands: int = 4
    block_rows: int = Similarity.block_rows

    @property
    def components(self) -> int:
        """The length of a signature."""
        return self.bands * self.band_components

    def signatures(self, texts: TextBatch) -> list[bytes]:
        """Compute the BagMinHash signature of each text's shingles."""
        shingles, counts = texts.lower().words.shingles(self.shingle_words)
        order, is_duplicate = sort_and_flag_duplicates(shingles, counts)
        run_starts = np.flatnonzero(~is_duplicate)
        unique_indices = order[run_starts]
        weights = np.diff(run_starts, append=len(order))
        bag_ids = lengths_to_run_ids(counts)[unique_indices]
        rows = compute_bag_signatures(
            bag_ids, shingles[unique_indices], weights, self.components
        )
        return [row.tobytes() for row in rows]

    def by_signature(self) -> Similarity:
        """Return the measure that links signatures with enough matching components to verify."""
        stddev = math.sqrt(self.threshold * (1 - self.threshold) / self.components)
        min_agreement = self.threshold - _SIGNATURE_MARGIN * stddev
        return Similarity(
            self._component_sets, min_agreement / (2 - min_agreement), self.block_rows
        )

    def by_text(self) -> Similarity:
        """Return the measure that links texts meeting the weighted Jaccard threshold."""
        return Similarity(self._occurrence_sets, self.threshold, self.block_rows)

    def _component_sets(self, signatures: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        values = np.frombuffer(b"".join(signatures.to_pylist()), "<u2").reshape(
            len(signatures), -1
        )
        indexed_values = np.arange(self.components) << 16 | values
        return indexed_values.ravel(), np.full(len(signatures), self.components)

    def _occurrence_sets(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Hash each shingle with its occurrence index to reduce multiset overlap to set overlap."""
        shingles, counts = TextBatch(strings).lower().words.shingles(self.shingle_words)
        order, is_duplicate = sort_and_flag_duplicates(shingles, counts)
        shingles[order] = combine_hashes(
            shingles[order], distance_since_flag(~is_duplicate)
        )
        return shingles, counts


def cluster_near_duplicates(
    documents: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size`` and a ``kept`` flag for each row.

    A cluster is a connected component of near-duplicate pairs. Its ``class_id`` is its smallest
    ``doc_id``, and that document is kept; null ids sort last, and the text's fingerprint breaks
    ties. Words are split on whitespace and lowercased. A text shorter than a shingle counts as one
    shingle, so null, empty and blank texts form a single cluster.

    Rows with the same id and text get the same result, empty input gives empty output, and other
    columns are ignored.
    """
    return _assign_clusters(documents, config).drop("key")


def drop_near_duplicates(
    documents: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return the kept row, unchanged, of each cluster from :func:`cluster_near_duplicates`.

    If several rows share that id and text, an arbitrary one of them is retained.
    """
    scratch = ScratchDir(documents.sparkSession, "near-copies")
    cluster_members = _assign_clusters(documents, config).where(F.col("class_size") > 1)
    key_counts = cluster_members.groupBy("key", "kept").count()
    keys_to_drop = scratch.save_counted(
        key_counts.where(~F.col("kept") | (F.col("count") > 1))
    )
    join_key = row_key(fingerprint("doc_id"), fingerprint("text"))
    remaining = anti_join_keys(documents, join_key, keys_to_drop)
    duplicate_keys = scratch.save_counted(keys_to_drop.rows.where("kept").select("key"))
    if not duplicate_keys.size:
        return remaining
    key_lookup = duplicate_keys.lookup()
    exact_duplicates = documents.join(
        key_lookup, join_key == key_lookup["key"], "left_semi"
    )
    return remaining.union(exact_duplicates.dropDuplicates(["doc_id", "text"]))


def _assign_clusters(documents: DataFrame, config: NearDuplicateConfig) -> DataFrame:
    signature = map_texts(config.signatures, "text", pa.binary()).alias("signature")
    doc_signatures = documents.select(
        "doc_id", fingerprint("text").alias("content"), signature
    )
    doc_signatures = materialize(doc_signatures, "signatures")
    with ScratchDir(documents.sparkSession, "near-duplicates") as scratch:
        distinct_texts = doc_signatures.groupBy("content").agg(
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("copies"),
            F.first("signature").alias("signature"),
        )
        distinct_texts = scratch.save(
            distinct_texts.withColumn("node", F.monotonically_increasing_id())
        )
        buckets = scratch.save(_get_bucket_members(distinct_texts, config, scratch))
        candidates = connected_components(
            build_similarity_edges(buckets, config.by_signature(), scratch)
        )
        candidate_texts = scratch.save(
            _fetch_candidate_texts(documents, distinct_texts, candidates, scratch)
        )
        verified = connected_components(
            build_similarity_edges(candidate_texts, config.by_text(), scratch)
        )
        clusters = materialize(
            _resolve_duplicate_clusters(distinct_texts, verified), "duplicate-classes"
        )
    assignments = salted_join(
        doc_signatures.drop("signature"), clusters, "content", "left", size="copies"
    )
    is_singleton = F.col("class_size").isNull()
    canonical = F.col("keeper")
    is_canonical = canonical.doc_id.eqNullSafe(F.col("doc_id")) & (
        canonical.content == F.col("content")
    )
    return assignments.select(
        "doc_id",
        F.coalesce(canonical.doc_id, "doc_id").alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
        (is_singleton | is_canonical).alias("kept"),
        row_key(fingerprint("doc_id"), F.col("content")).alias("key"),
    )


def _get_bucket_members(
    distinct_texts: DataFrame, config: NearDuplicateConfig, scratch: ScratchDir
) -> DataFrame:
    """Return the signatures in each non-singleton LSH bucket, deduplicating buckets by membership.

    Each text is excluded from its ``shared_bands - 1`` largest buckets, since a pair with enough
    shared bands still collides in its smallest shared bucket. This prunes the skewed buckets that
    boilerplate creates.
    """
    band_bytes = 2 * config.band_components
    band_hashes = (
        F.xxhash64(
            F.lit(band), F.substring("signature", 1 + band * band_bytes, band_bytes)
        )
        for band in range(config.bands)
    )
    entries = distinct_texts.select(
        "node", F.explode(F.array(*band_hashes)).alias("group")
    )
    buckets = (
        entries.groupBy("group")
        .agg(
            F.count("*").alias("rows"),
            F.bit_xor(F.xxhash64("node")).alias("membership"),
        )
        .where(F.col("rows") > 1)
        .groupBy("membership", "rows")
        .agg(F.min("group").alias("group"), F.count("*").alias("bands"))
    )
    members = salted_join(
        entries, scratch.save(buckets.drop("membership")), "group", size="rows"
    )
    largest_first = Window.partitionBy("node").orderBy(F.desc("rows"), "group")
    ranked = members.withColumn("rank", F.sum("bands").over(largest_first))
    retained = ranked.where(F.col("rank") >= config.shared_bands)
    return retained.join(distinct_texts.hint("merge"), "node").select(
        "group",
        "node",
        F.length("signature").alias("size"),
        F.col("signature").alias("payload"),
    )


def _fetch_candidate_texts(
    documents: DataFrame,
    distinct_texts: DataFrame,
    candidates: DataFrame,
    scratch: ScratchDir,
) -> DataFrame:
    """Fetch the text of each candidate from a single one of its exact duplicates."""
    candidate_keys = distinct_texts.join(candidates, "node").select(
        row_key(fingerprint("doc_id"), F.col("content")).alias("key"),
        "component",
        "node",
    )
    keyed_texts = documents.select(
        row_key(fingerprint("doc_id"), fingerprint("text")).alias("key"),
        sanitize_text("text").alias("payload"),
    )
    matched = keyed_texts.join(
        scratch.save_counted(candidate_keys).lookup(), "key"
    ).dropDuplicates(["node"])
    size = F.octet_length("payload").alias("size")
    return matched.select(F.col("component").alias("group"), "node", size, "payload")


def _resolve_duplicate_clusters(
    distinct_texts: DataFrame, verified: DataFrame
) -> DataFrame:
    """Return the canonical document (``keeper``) and ``class_size`` of each non-singleton text."""
    members = (
        distinct_texts.drop("signature")
        .join(verified, "node", "left")
        .where(F.col("component").isNotNull() | (F.col("copies") > 1))
        .withColumn("component", F.coalesce("component", "node"))
    )
    sort_key = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "content")
    clusters = members.groupBy("component").agg(
        F.min(sort_key).alias("keeper"), F.sum("copies").alias("class_size")
    )
    assignments = salted_join(members, clusters, "component", counted=verified)
    return assignments.select("content", "copies", "keeper", "class_size")
