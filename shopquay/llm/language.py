"""Bayesian language identification from text, markup, top-level domain (TLD) and host.

The text, declared language and TLD each contribute a likelihood. The prior is estimated from other
texts on the same host, with hierarchical smoothing by domain, then TLD, then the whole corpus.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopquay.llm.arrays import GOLDEN_GAMMA, run_sums
from shopquay.llm.rows import hash_to_uniform, fingerprint, row_key, anti_join_keys
from shopquay.llm.tasks import aggregate_array, map_texts, sanitize_text
from shopquay.llm.texts import TextBatch, iter_slabs
from shopquay.operators.joins import salted_join
from shopquay.workspace import ScratchDir, materialize

UNDETERMINED = "und"
MIN_CONFIDENCE = 0.65
TRAINING_TEXTS_PER_LANGUAGE = 10_000
MAX_LANGUAGES = 256

TRIGRAM_BITS = 16
# Each letter appears in three trigrams, so scale by 1/3 to avoid overcounting evidence.
TRIGRAM_WEIGHT = 1 / 3
MIN_UNSEEN_FRACTION = 0.1
# Likelihood ratios for a language that matches the declared tag or the country-code TLD.
DECLARATION_ODDS = 20.0
SUFFIX_ODDS = 8.0
# Weight of the parent level's prior, as a pseudocount of texts.
SMOOTHING = 5.0

# Country-code TLDs where each language is one of the main languages.
LANGUAGE_SUFFIXES = {
    "de": "at ch de li",
    "en": "au ca ie nz uk us",
    "es": "ar cl es mx pe uy ve",
    "fr": "be ca ch fr lu mc",
    "it": "ch it sm",
    "ja": "jp",
    "ko": "kr",
    "nl": "be nl",
    "pl": "pl",
    "pt": "br pt",
    "ru": "by ru",
    "sv": "se",
    "tr": "tr",
    "zh": "cn hk tw",
}

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*+://|//)?(?:[^/?#@]*+@)?([^/?#:\s]{0,253})"
_DOMAIN_PATTERN = r"[^.]+(\.(ac|co|com|gov|net|org)(?=\.[^.]{2}$))?(\.[^.]+)?$"
_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z]+)""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?([a-z]+)""",
)


@dataclass(frozen=True)
class LanguageModel:
    """Per-language trigram log-likelihood ratios, relative to an unknown-language baseline."""

    languages: tuple[str, ...]
    log_ratios: np.ndarray

    def log_likelihoods(self, texts: TextBatch) -> pa.ListArray:
        """Score each text per language, plus 0 for unknown. Texts without letters get null."""
        buckets, offsets = _hash_trigrams(texts)
        scores = np.zeros((len(texts), len(self.languages) + 1))
        for lang_idx, ratios in enumerate(self.log_ratios):
            scores[:, lang_idx] = TRIGRAM_WEIGHT * run_sums(
                ratios.take(buckets), offsets, float
            )
        row_offsets = np.arange(len(texts) + 1) * scores.shape[1]
        return pa.ListArray.from_arrays(
            row_offsets, scores.ravel(), mask=pa.array(np.diff(offsets) == 0)
        )


def train_language_model(
    labelled_df: DataFrame, texts_per_language: int = TRAINING_TEXTS_PER_LANGUAGE
) -> LanguageModel:
    """Train a trigram model on ``text``, sampling about ``texts_per_language`` rows per ``lang``.

    Unlabelled rows are skipped. If no rows are labelled, the model has no languages.
    """
    training_df = labelled_df.select(
        _extract_language_code("lang").alias("lang"),
        sanitize_text("text").alias("text"),
    )
    training_df = training_df.where(~F.col("lang").isin("", UNDETERMINED))
    row_counts = dict(
        sorted(training_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect())
    )
    if len(row_counts) > MAX_LANGUAGES:
        raise ValueError(f"The column lang holds more than {MAX_LANGUAGES} languages")
    languages = tuple(row_counts)
    num_buckets = 1 << TRIGRAM_BITS
    if not languages:
        return LanguageModel((), np.zeros((0, num_buckets), np.float32))

    def count_trigrams(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        for lang_idx, language in enumerate(languages):
            for slab in iter_slabs(
                batch["text"].filter(pc.equal(batch["lang"], language))
            ):
                acc[lang_idx] += np.bincount(
                    _hash_trigrams(slab)[0], minlength=num_buckets
                )

    lang_row_count = F.map_from_arrays(
        F.lit(list(row_counts)), F.lit(list(row_counts.values()))
    )[F.col("lang")]
    sample_df = training_df.where(
        hash_to_uniform("text") * lang_row_count < texts_per_language
    )
    counts = aggregate_array(sample_df, count_trigrams, (len(languages), num_buckets))
    num_trigrams = counts.sum(1, keepdims=True)
    num_distinct = (counts > 0).sum(1, keepdims=True)
    unseen_fraction = np.maximum(
        (num_distinct + 1) / (num_trigrams + num_distinct + 1), MIN_UNSEEN_FRACTION
    )
    ratios = (1 - unseen_fraction) * num_buckets * counts / np.maximum(
        num_trigrams, 1
    ) + unseen_fraction
    return LanguageModel(languages, np.log(ratios).astype(np.float32))


def extract_declared_language(html: Column | str) -> Column:
    """Extract the language from the ``html`` tag or content-language meta tag; null if absent."""
    candidates = (
        F.regexp_extract(html, pattern, 1) for pattern in _DECLARATION_PATTERNS
    )
    return F.coalesce(*(F.nullif(code, F.lit("")) for code in candidates))


def identify_languages(
    df: DataFrame,
    model: LanguageModel,
    carry: Sequence[Column | str] = ("doc_id",),
    *,
    address: Column | str | None = None,
    declared: Column | str | None = None,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Return each row's ``carry`` columns, ``lang``, ``confidence``, ``text_lang`` and ``kept``.

    ``address`` is a URL, host or source name, and ``declared`` is a language tag such as ``en-GB``.
    ``text_lang`` is the prediction from ``text`` alone. ``kept`` is true if a known language is
    predicted with at least ``min_confidence``. Each text is excluded from its own prior.

    Texts that match no known language are labelled ``und``. Null texts and texts without letters
    are ``und`` with confidence 0. Null declarations are ignored, and rows without an address are
    treated as a single host. Ties go to the alphabetically first language. Duplicate rows are
    preserved, empty input returns an empty result, and other columns are ignored.
    """
    classes = [*model.languages, UNDETERMINED]
    broadcast_model = df.sparkSession.sparkContext.broadcast(model)
    scores = map_texts(
        lambda texts: broadcast_model.value.log_likelihoods(texts),
        "text",
        pa.list_(pa.float64()),
    )
    address, declared = (
        F.lit("") if column is None else column for column in (address, declared)
    )
    evidence_df = df.select(
        F.struct(*carry).alias("carried"),
        scores.alias("scores"),
        F.regexp_extract(F.lower(sanitize_text(address)), _HOST_PATTERN, 1).alias(
            "host"
        ),
        _extract_language_code(declared).alias("declared"),
    )
    evidence_df = materialize(
        evidence_df.withColumn("vote", _text_probabilities(classes)),
        "language-evidence",
    )
    scored_df = salted_join(
        evidence_df,
        _compute_host_priors(evidence_df, len(classes)),
        "host",
        size="texts",
    )
    prior = _dirichlet_smooth(
        _subtract_clamped("host_votes", "vote"), F.col("domain_prior")
    )
    posterior = _normalize_weights(
        F.zip_with(
            prior, "vote", lambda prior_prob, likelihood: prior_prob * likelihood
        )
    )
    scored_df = scored_df.withColumn("posterior", posterior)
    has_letters = F.col("scores").isNotNull()
    lang = F.when(has_letters, _argmax_class(classes, "posterior")).otherwise(
        UNDETERMINED
    )
    confidence = F.when(has_letters, F.round(F.array_max("posterior"), 6)).otherwise(
        0.0
    )
    return scored_df.select(
        "carried.*",
        lang.alias("lang"),
        confidence.alias("confidence"),
        F.when(has_letters, _argmax_class(classes, "scores"))
        .otherwise(UNDETERMINED)
        .alias("text_lang"),
        ((lang != UNDETERMINED) & (confidence >= min_confidence)).alias("kept"),
    )


def filter_by_language(
    documents_df: DataFrame,
    model: LanguageModel,
    *,
    address: str = "source",
    allowed_languages: Sequence[str] | None = None,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Return the original rows that :func:`identify_languages` keeps in ``allowed_languages``.

    If the model has no languages, only texts without letters are dropped.
    """
    key = row_key(*map(fingerprint, ("doc_id", "text", address)))
    predictions_df = identify_languages(
        documents_df,
        model,
        [key.alias("key")],
        address=address,
        min_confidence=min_confidence,
    )
    languages = list(
        model.languages if allowed_languages is None else allowed_languages
    )
    is_accepted = F.col("kept") & F.col("lang").isin(languages)
    rejected_df = predictions_df.where(
        ~is_accepted if model.languages else F.col("confidence") == 0
    )
    rejected_keys = ScratchDir(documents_df.sparkSession, "unidentified").save_counted(
        rejected_df.select("key")
    )
    return anti_join_keys(documents_df, key, rejected_keys)


def _hash_trigrams(texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the trigram centred on each letter byte, and per-text offsets."""
    texts = texts.lower()
    is_letter = texts.letters()
    letter_bytes = np.pad(texts.data * is_letter, 1).astype(np.uint32)
    positions = np.flatnonzero(is_letter)
    trigrams = (
        letter_bytes[:-2] << 16 | letter_bytes[1:-1] << 8 | letter_bytes[2:]
    ).take(positions)
    buckets = trigrams * GOLDEN_GAMMA >> 64 - TRIGRAM_BITS
    return buckets.view(np.int64), np.searchsorted(positions, texts.offsets)


def _text_probabilities(classes: list[str]) -> Column:
    """Return class probabilities from a row's own evidence, or null if its text has no letters."""

    def metadata_log_odds(language: str) -> Column:
        matches_declared = F.col("declared") == language
        if language == UNDETERMINED:
            matches_declared = ~F.col("declared").isin("", *classes)
        matches_tld = _extract_tld("host").isin(
            LANGUAGE_SUFFIXES.get(language, "").split()
        )
        odds = ((matches_declared, DECLARATION_ODDS), (matches_tld, SUFFIX_ODDS))
        return sum(
            condition.cast("int") * math.log(factor) for condition, factor in odds
        )

    logits = F.zip_with(
        "scores", F.array(*map(metadata_log_odds, classes)), lambda a, b: a + b
    )
    max_logits = F.array_repeat(F.array_max(logits), len(classes))
    return _normalize_weights(
        F.zip_with(
            logits, max_logits, lambda logit, max_logit: F.exp(logit - max_logit)
        )
    )


def _compute_host_priors(evidence_df: DataFrame, num_classes: int) -> DataFrame:
    """Compute each host's text count, summed votes and a prior estimated from all other hosts."""

    def sum_votes(votes_col: str) -> Column:
        return F.array(
            *(
                F.coalesce(F.sum(F.col(votes_col)[i]), F.lit(0.0))
                for i in range(num_classes)
            )
        )

    hosts_df = evidence_df.groupBy("host").agg(
        F.count("*").alias("texts"), sum_votes("vote").alias("host_votes")
    )
    levels = {
        "domain": F.regexp_extract("host", _DOMAIN_PATTERN, 0),
        "suffix": _extract_tld("host"),
    }
    enriched_df = hosts_df = materialize(hosts_df.withColumns(levels), "host-votes")
    for level in levels:
        totals_df = hosts_df.groupBy(level).agg(
            sum_votes("host_votes").alias(f"{level}_votes")
        )
        enriched_df = salted_join(enriched_df, totals_df, level, counted=hosts_df)
    corpus_votes = F.lit(hosts_df.agg(sum_votes("host_votes")).first()[0])
    prior = _dirichlet_smooth(
        _subtract_clamped(corpus_votes, "suffix_votes"),
        F.lit([1 / num_classes] * num_classes),
    )
    prior = _dirichlet_smooth(_subtract_clamped("suffix_votes", "domain_votes"), prior)
    prior = _dirichlet_smooth(_subtract_clamped("domain_votes", "host_votes"), prior)
    priors_df = enriched_df.select(
        "host", "texts", "host_votes", prior.alias("domain_prior")
    )
    return materialize(priors_df, "host-priors")


def _dirichlet_smooth(votes: Column, parent_prior: Column) -> Column:
    """Return the mean of a Dirichlet posterior whose prior is centred on ``parent_prior``."""
    return _normalize_weights(
        F.zip_with(
            votes, parent_prior, lambda vote, prior_prob: vote + SMOOTHING * prior_prob
        )
    )


def _subtract_clamped(totals: Column | str, excluded: str) -> Column:
    return F.zip_with(totals, excluded, lambda a, b: F.greatest(a - b, F.lit(0.0)))


def _normalize_weights(weights: Column) -> Column:
    def normalize(values: Column) -> Column:
        total = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
        return F.zip_with(
            values, F.array_repeat(total, F.size(values)), lambda a, b: a / b
        )

    # Bind the weights to a lambda variable so Spark does not re-evaluate them for each reference.
    return F.transform(F.array(weights), normalize)[0]


def _argmax_class(classes: list[str], scores_col: str) -> Column:
    return F.element_at(
        F.lit(classes),
        F.array_position(scores_col, F.array_max(scores_col)).cast("int"),
    )


def _extract_tld(host_col: str) -> Column:
    return F.regexp_extract(host_col, r"\.([^.]+)$", 1)


def _extract_language_code(tag: Column | str) -> Column:
    return F.regexp_extract(F.lower(sanitize_text(tag)), "[a-z]+", 0)
