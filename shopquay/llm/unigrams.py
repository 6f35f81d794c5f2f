"""A smoothed unigram model, used as a baseline for evaluating other language models."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopquay.llm.arrays import lengths_to_offsets, run_sums
from shopquay.llm.tasks import Batches, map_batches, map_texts, sanitize_text
from shopquay.llm.texts import TextBatch, iter_slabs
from shopquay.workspace import materialize

PSEUDO_COUNT = 0.1
COMMON_TOKENS = 4_000_000
_EOS_TOKEN = 0


@dataclass(frozen=True)
class TokenCounts:
    """A materialized table of count ``n`` per ``token`` hash, with total and distinct counts."""

    table: DataFrame
    tokens: int
    different: int


def count_tokens(documents: DataFrame) -> TokenCounts:
    """Count the tokens in ``text``: ASCII-lowercased words plus one EOS token per document."""

    def count_batches(batches: Batches) -> Batches:
        for batch in batches:
            tokens = np.concatenate(
                [_tokens(chunk)[0] for chunk in iter_slabs(batch["text"])]
            )
            yield pa.record_batch(
                list(np.unique(tokens, return_counts=True)), ["token", "n"]
            )

    texts_df = documents.select(sanitize_text("text").alias("text"))
    partial_df = map_batches(texts_df, count_batches, "token bigint, n bigint")
    counts_df = materialize(
        partial_df.groupBy("token").agg(F.sum("n").alias("n")), "token-counts"
    )
    n_tokens, n_distinct = counts_df.agg(F.sum("n"), F.count("*")).first()
    return TokenCounts(counts_df, n_tokens or 0, n_distinct)


def score_unigrams(
    documents: DataFrame,
    counts: TokenCounts,
    passthrough_cols: Sequence[Column | str] = ("doc_id",),
    common_tokens: int = COMMON_TOKENS,
) -> DataFrame:
    """Return ``passthrough_cols``, ``n_tokens``, ``n_known`` and the log10 ``base_score`` per row.

    Tokens with a relative frequency of at least ``1 / common_tokens`` are broadcast, so the
    broadcast has at most ``common_tokens`` entries. The rest are joined with the counts table and
    are too rare to cause skew.

    Null or empty text consists of only the EOS token. Duplicate rows are preserved, empty input
    gives an empty result, and other columns are ignored.
    """
    is_common = F.col("n") >= counts.tokens / common_tokens
    common_counts = counts.table.where(is_common).toArrow()
    gains = np.append(np.log10(1 + common_counts["n"].to_numpy() / PSEUDO_COUNT), 0.0)
    lookup_bc = documents.sparkSession.sparkContext.broadcast(
        (pd.Index(common_counts["token"]), gains)
    )
    return_type = pa.struct(
        {"n_tokens": pa.int64(), "gain": pa.float64(), "rare": pa.list_(pa.int64())}
    )

    def score_common_tokens(texts: TextBatch) -> pa.Array:
        token_index, token_gains = lookup_bc.value
        tokens, offsets = _tokens(texts)
        indices = token_index.get_indexer(tokens)
        is_rare = indices < 0
        rare_tokens = pa.ListArray.from_arrays(
            lengths_to_offsets(run_sums(is_rare, offsets)), tokens[is_rare]
        )
        gain = run_sums(token_gains[indices], offsets, float)
        return pa.StructArray.from_arrays(
            [np.diff(offsets), gain, rare_tokens], type=return_type
        )

    scored_df = documents.select(
        F.struct(*passthrough_cols).alias("carried"),
        map_texts(score_common_tokens, "text", return_type).alias("found"),
    )
    indexed_df = scored_df.select(
        F.monotonically_increasing_id().alias("row"), "carried", "found.*"
    )
    common_scores_df = materialize(indexed_df, "token-scores")
    rare_scores_df = (
        common_scores_df.select("row", F.explode("rare").alias("token"))
        .join(counts.table.where(~is_common).hint("merge"), "token")
        .groupBy("row")
        .agg(F.count("*"), F.sum(F.log10(1 + F.col("n") / PSEUDO_COUNT)))
        .toDF("row", "rare_known", "rare_gain")
    )
    oov_log_prob = np.log10(
        PSEUDO_COUNT / (counts.tokens + PSEUDO_COUNT * (counts.different + 1))
    )
    score = (
        F.col("n_tokens") * float(oov_log_prob)
        + F.col("gain")
        + F.zeroifnull("rare_gain")
    )
    return common_scores_df.join(rare_scores_df.hint("merge"), "row", "left").select(
        "carried.*",
        "n_tokens",
        (F.col("n_tokens") - F.size("rare") + F.zeroifnull("rare_known")).alias(
            "n_known"
        ),
        score.alias("base_score"),
    )


def _tokens(texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    words = TextBatch(pc.ascii_lower(texts.strings)).words
    tokens = np.insert(words.hashes.view(np.int64), words.offsets[1:], _EOS_TOKEN)
    return tokens, lengths_to_offsets(words.counts + 1)
