"""Corpus queries over the ``documents`` and ``pages`` Parquet tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopquay.llm.cascade import TEXT_COUNTS, evaluate_quality
from shopquay.llm.context_mixing import train_mixing_model, with_mixing_score
from shopquay.llm.decontamination import find_leaks
from shopquay.llm.extraction import (
    body_text,
    extract_main_text,
    label_by_markup,
    train_extractor,
)
from shopquay.llm.language import (
    extract_declared_language,
    identify_languages,
    train_language_model,
)
from shopquay.llm.near_duplicates import cluster_near_duplicates
from shopquay.llm.personal_data import find_personal_data
from shopquay.llm.pii_patterns import PATTERN_KINDS
from shopquay.llm.resharding import ShardLayout, reshard, stored_size
from shopquay.llm.tokenization import (
    encode_documents,
    load_standard_vocabulary,
    token_digests,
)
from shopquay.llm.unigrams import count_tokens, score_unigrams
from shopquay.sources.files import read_table, table_path
from shopquay.workspace import new_scratch_path

SHARD_COUNT = 40
FOLDS = 10


def text_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each page and document, keyed by ``page_id`` or ``doc_id``.

    Pages provide all four signals. Documents provide their text, with ``source`` used as the host.
    """
    documents = _read_documents(spark, data_dir)
    pages = read_table(spark, data_dir, "pages", spread=True).select(
        "page_id",
        body_text("html").alias("text"),
        F.col("url").alias("address"),
        extract_declared_language("html").alias("declared"),
    )
    texts = documents.select("doc_id", "text", F.col("source").alias("address"))
    return identify_languages(
        texts.unionByName(pages, allowMissingColumns=True),
        train_language_model(documents),
        ["doc_id", "page_id"],
        address="address",
        declared="declared",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under the unigram and context-mixing models.

    A 10% holdout, selected by the CRC32 of ``doc_id``, is excluded from training for both models.
    """
    documents = _read_documents(spark, data_dir)
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % FOLDS).eqNullSafe(0)
    train_df = documents.where(~is_held_out)
    counts = count_tokens(train_df)
    model = train_mixing_model(train_df)
    scored_df = with_mixing_score(documents.select("doc_id", "text"), model, "mixed")
    return score_unigrams(
        scored_df, counts, ["doc_id", is_held_out.alias("held_out"), "mixed"]
    ).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(counts.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        F.col("mixed.log10_probability").alias("score"),
        "mixed.bits_per_byte",
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reshard the documents into ``SHARD_COUNT`` equal-sized shards and return the assignments."""
    old_layout = ShardLayout.of_dataset(spark, table_path(data_dir, "documents"))
    new_layout = reshard(
        old_layout, [1] * SHARD_COUNT, new_scratch_path(spark, "resharded")
    ).layout
    return new_layout.read().select(
        "doc_id",
        stored_size(F.col("text")).alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text using a model trained on pages with article markup."""
    pages = read_table(spark, data_dir, "pages", spread=True)
    return extract_main_text(pages, train_extractor(label_by_markup(pages)))


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents and flag the one to keep in each cluster."""
    return cluster_near_duplicates(_read_documents(spark, data_dir))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per document and benchmark item it contains, with the match evidence."""
    return find_leaks(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the pattern-matched spans."""

    def serialize_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(span_strings, ",")

    def count_matches(kind: str) -> Column:
        return F.size(F.filter(pattern_spans, lambda span: span.kind == kind)).cast(
            "bigint"
        )

    pattern_spans = F.filter("spans", lambda span: span.by_pattern)
    return find_personal_data(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(count_matches(kind).alias(f"n_{kind}") for kind in PATTERN_KINDS),
        F.sha2(serialize_spans(pattern_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts and its prose filter result."""
    quality_df = evaluate_quality(_read_documents(spark, data_dir), counts=TEXT_COUNTS)
    word_count = F.col("n_words")
    repeat_count = F.col("n_repeat_words")
    short_or_repetitive = (word_count < 20) | (100 * repeat_count > 30 * word_count)
    return quality_df.select(
        "doc_id", *TEXT_COUNTS, short_or_repetitive.alias("base_failed"), "kept"
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    vocabulary = load_standard_vocabulary()
    encoded_df = encode_documents(_read_documents(spark, data_dir), vocabulary)
    digests_df = encoded_df.select(
        "doc_id", token_digests(F.col("ids"), vocabulary).alias("digests")
    )
    return digests_df.select("doc_id", "digests.*")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents", spread=True)
