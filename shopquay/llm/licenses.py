"""Detect each file's licence from its own notice or the nearest ancestor folder's licence file.

Notices are detected by TF-IDF cosine similarity between sentence windows and licence templates.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopquay.functions.structs import record
from shopquay.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from shopquay.llm.tasks import map_texts
from shopquay.llm.texts import TextBatch
from shopquay.operators.joins import salted_join
from shopquay.workspace import materialize

UNRECOGNISED = "NOASSERTION"
MIN_COSINE = 0.75
# Among matches within this tolerance of the best cosine similarity, prefer the longest.
COSINE_TOLERANCE = 0.05
NOTICE_SENTENCES = 24
_RUN_CACHE_SIZE = 1_000

# Every notice contains one of these anchor keywords, so sentence runs without one can be skipped.
_ANCHOR_PATTERN = (
    r"(?i)licen[cs]|copyright|rights|permission|redistribut|public domain|gpl|\bcc[ 0-]"
)
_LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)((un)?licen[cs]e|copying|copyright)([-_][^/.]*(\.[0-9]+)?)?"
    r"(\.(lesser|lib|md|rst|txt))?$"
)
_SENTENCE_BREAK_PATTERN = re.compile(r"\n|(?<=[.!?])\s")
_TERM_PATTERN = re.compile(r"[0-9]+(?:\.[0-9]+)*|[^\W\d_]+")
_NOTICE_TYPE = pa.struct({"license": pa.string(), "cosine": pa.float64()})

# Consecutive sentences, each represented as a tuple of terms.
_SentenceRun = tuple[tuple[str, ...], ...]


class _Match(NamedTuple):
    length: float
    cosine: float
    license: str


class LicenseMatcher:
    """An inverted index of licence templates, with terms weighted by IDF across licences."""

    def __init__(
        self,
        templates: Sequence[tuple[str, str]] = TEMPLATES,
        min_cosine: float = MIN_COSINE,
    ) -> None:
        self._min_cosine = min_cosine
        self._seen: dict[_SentenceRun, list[_Match]] = {}
        self._licenses = [identifier for identifier, _text in templates]
        term_counts = [Counter(_tokenize(text)) for _identifier, text in templates]
        license_terms = {
            (identifier, term)
            for identifier, text in templates
            for term in _tokenize(text)
        }
        num_licenses = len(set(self._licenses))
        doc_freqs = Counter(term for _identifier, term in license_terms)
        self._idf = {
            term: math.log(1 + num_licenses / count)
            for term, count in doc_freqs.items()
        }
        self._unknown_idf = math.log(1 + num_licenses)
        postings = defaultdict(dict)
        for template_idx, terms in enumerate(term_counts):
            weights = self._weights(terms)
            for term, weight in weights.items():
                postings[term][template_idx] = weight / math.hypot(*weights.values())
        self._postings = {
            term: (np.array(list(entries)), np.array(list(entries.values())))
            for term, entries in postings.items()
        }

    def notices(self, texts: TextBatch) -> list[tuple[str, float] | None]:
        """Apply :meth:`notice` to a batch, converting only texts with an anchor to ``str``."""
        anchor_mask = pc.match_substring_regex(
            texts.strings, _ANCHOR_PATTERN
        ).to_pylist()
        pairs = zip(texts.strings, anchor_mask, strict=True)
        return [
            self.notice(text.as_py()) if has_anchor else None
            for text, has_anchor in pairs
        ]

    def notice(self, text: str) -> tuple[str, float] | None:
        """Return the licence detected anywhere in ``text`` and its cosine similarity, or ``None``.

        Licences that grant rights take precedence over "All rights reserved". Near ties go to the
        longest match, then the highest similarity, then the alphabetically last identifier.
        """
        matches = [
            match for run in set(self._runs(text)) for match in self._remembered(run)
        ]
        matches = [
            match for match in matches if match.license != ALL_RIGHTS_RESERVED
        ] or matches
        if not matches:
            return None
        threshold = max(match.cosine for match in matches) - COSINE_TOLERANCE
        best_license = max(
            match for match in matches if match.cosine >= threshold
        ).license
        return best_license, max(
            match.cosine for match in matches if match.license == best_license
        )

    def _runs(self, text: str) -> Iterator[_SentenceRun]:
        """Yield sentence runs that mostly use template terms and contain an anchor keyword."""

        def is_candidate(terms: tuple[str, ...]) -> bool:
            return 2 * sum(term in self._idf for term in terms) >= len(terms)

        sentences = filter(None, map(_tokenize, _SENTENCE_BREAK_PATTERN.split(text)))
        runs = (
            tuple(run)
            for is_candidate_run, run in groupby(sentences, is_candidate)
            if is_candidate_run
        )
        return (
            run
            for run in runs
            if re.search(_ANCHOR_PATTERN, " ".join(map(" ".join, run)))
        )

    def _remembered(self, run: _SentenceRun) -> list[_Match]:
        """Return the matches for ``run``, cached because many files share the same header."""
        if run not in self._seen:
            if len(self._seen) >= _RUN_CACHE_SIZE:
                self._seen.clear()
            self._seen[run] = list(set(self._matches(run)))
        return self._seen[run]

    def _matches(self, run: _SentenceRun) -> Iterator[_Match]:
        """Yield each sentence window's best template match if it meets the similarity threshold."""
        sentence_weights = {terms: self._weights(Counter(terms)) for terms in set(run)}
        for max_window in {
            run[start : start + NOTICE_SENTENCES] for start in range(len(run))
        }:
            window_weights: defaultdict[str, float] = defaultdict(float)
            dot_products = np.zeros(len(self._licenses))
            squared_norm = 0.0
            for sentence in map(sentence_weights.get, max_window):
                for term, weight in sentence.items():
                    squared_norm += weight * (weight + 2 * window_weights[term])
                    window_weights[term] += weight
                    if term in self._postings:
                        template_indices, template_weights = self._postings[term]
                        dot_products[template_indices] += weight * template_weights
                best_idx = dot_products.argmax()
                cosine = round(
                    float(dot_products[best_idx]) / math.sqrt(squared_norm), 4
                )
                if cosine >= self._min_cosine:
                    yield _Match(
                        round(squared_norm, 4), cosine, self._licenses[best_idx]
                    )

    def _weights(self, counts: Counter[str]) -> dict[str, float]:
        return {
            term: n * self._idf.get(term, self._unknown_idf)
            for term, n in counts.items()
        }


def scan_licenses(
    files_df: DataFrame,
    matcher: LicenseMatcher | None = None,
    carry: Sequence[Column | str] = ("doc_id",),
) -> DataFrame:
    """Detect the licence of each file.

    Returns ``carry``, ``path``, ``license``, ``cosine``, ``origin`` and ``license_path``.
    ``origin`` is ``own`` if ``text`` contains a notice anywhere, or else ``inherited`` if a folder
    on its ``path`` contains a licence file such as LICENSE or COPYING. The nearest such folder
    takes precedence, even if its licence is ``NOASSERTION`` (unrecognised). If it has several
    licence files, the best match is used, with ties going to the last by name. If no licence is
    found, the last four columns are null.

    Null or empty texts have no notice, and null paths have no folder. Duplicate rows are preserved,
    empty input returns an empty result, and other columns are ignored. Text is never shuffled.
    """
    broadcast_matcher = files_df.sparkSession.sparkContext.broadcast(
        matcher or LicenseMatcher()
    )
    path_parts = F.filter(F.split("path", r"[/\\]"), lambda part: ~part.isin("", "."))
    scanned_df = files_df.select(
        F.struct(*carry).alias("carried"),
        "path",
        F.slice(path_parts, 1, F.greatest(F.size(path_parts) - 1, F.lit(0))).alias(
            "folder"
        ),
        map_texts(
            lambda texts: broadcast_matcher.value.notices(texts), "text", _NOTICE_TYPE
        ).alias("notice"),
    )
    is_license_file = F.col("path").rlike(_LICENSE_FILE_PATTERN)
    own_license = record(
        cosine=F.col("notice.cosine"),
        license_path=F.col("path"),
        license=F.coalesce("notice.license", F.lit(UNRECOGNISED)),
    )
    scanned_df = scanned_df.withColumn(
        "own", F.when(F.col("notice").isNotNull() | is_license_file, own_license)
    )
    scanned_df = materialize(scanned_df.drop("notice"), "license-notices")
    resolved_df = salted_join(
        scanned_df,
        _resolve_folder_licenses(scanned_df, is_license_file),
        "folder",
        "left",
        size="files",
    )
    effective_license = F.coalesce("own", "inherited")
    origin = F.when(F.col("own").isNotNull(), "own").when(
        effective_license.isNotNull(), "inherited"
    )
    return resolved_df.select(
        "carried.*",
        "path",
        effective_license.license.alias("license"),
        effective_license.cosine.alias("cosine"),
        origin.alias("origin"),
        effective_license.license_path.alias("license_path"),
    )


def _resolve_folder_licenses(
    scanned_df: DataFrame, is_license_file: Column
) -> DataFrame:
    """Join each distinct folder's ancestors to the licence files and keep the deepest match."""
    licenses_by_folder = scanned_df.where(is_license_file).groupBy(
        F.col("folder").alias("ancestor")
    )
    licenses_by_folder = licenses_by_folder.agg(F.max("own").alias("stated"))
    depths = F.sequence(F.lit(0), F.size("folder"))
    ancestors_df = (
        scanned_df.where(F.col("folder").isNotNull())
        .groupBy("folder")
        .agg(F.count("*").alias("files"))
        .withColumn(
            "ancestor",
            F.explode(F.transform(depths, lambda n: F.slice("folder", 1, n))),
        )
    )
    nearest_license = F.max_by("stated", F.size("ancestor")).alias("inherited")
    folders_df = (
        salted_join(ancestors_df, licenses_by_folder, "ancestor")
        .groupBy("folder", "files")
        .agg(nearest_license)
    )
    return materialize(folders_df, "folder-licenses")


def _tokenize(text: str) -> tuple[str, ...]:
    return tuple(_TERM_PATTERN.findall(text.lower().replace("licence", "license")))
