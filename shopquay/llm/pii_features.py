"""Generate candidate PII segments and their segment-level features.

A candidate contains a digit or an at sign, is a short phrase that begins and ends with a
capitalised word in any script, or follows a cue word for a secret.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Sequence
from functools import cache, lru_cache

import numpy as np
import pandas as pd

from shopquay.llm.arrays import (
    GOLDEN_GAMMA,
    combine_hashes,
    gather,
    distance_since_flag,
)
from shopquay.llm.pii_patterns import Span
from shopquay.llm.pii_tokens import TokenizedText
from shopquay.llm.semi_crf import Segments

MAX_ENTITY_TOKENS = 16
MAX_NAME_TOKENS = 5
CUE_WINDOW = 6
# No candidate or feature crosses this separator, so texts joined by it are tagged independently.
SEPARATOR = " \n" * CUE_WINDOW + " "
_STARTS_PER_BATCH = 4_096

# Cue words that precede PII or non-PII numbers, and words that occur in names and dates.
LEXICON = {
    "account": "account bank compte cuenta iban konto",
    "birth": "birth birthdate birthday born dob geboren nacido nacimiento naissance",
    "card": "amex card carte karte kreditkarte mastercard tarjeta visa",
    "harmless": (
        "build checksum commit invoice isbn model order page price serial sha total version"
    ),
    "identity": "ausweis dni insurance passport security ssn taxpayer",
    "month": (
        "january february march april may june july august september october november december"
    ),
    "naming": "attn contact dear name named patient regards signed sincerely",
    "phone": "call cell fax mobile phone tel telefon telephone teléfono téléphone",
    "secret": "apikey bearer key passwd password pwd secret token",
    "street": "ave avenida avenue blvd boulevard calle drive lane rd road rue street weg",
    "title": "dr frau herr madame miss mme monsieur mr mrs ms prof señor señora sra",
    "given": (
        "ahmed alice anna anne barbara bob carlos carmen charles claire daniel david elena "
        "elizabeth emily emma fatima george hans isabel jack james jane javier jean jennifer "
        "jessica john jorge josé joseph juan julia karen karl klaus laura linda lisa lucas luis "
        "maria marie mark martin mary matthew michael miguel mohammed nancy olivia pablo patricia "
        "paul pedro peter pierre priya richard robert sarah sofia sophie stefan susan thomas "
        "ursula wei william yuki"
    ),
}
_CLASS_IDS = {name: class_id for class_id, name in enumerate(LEXICON, 1)}
_WORD_TO_CLASS_ID = {
    word: _CLASS_IDS[name] for name, words in LEXICON.items() for word in words.split()
}
_NON_CUE_CLASS_IDS = [_CLASS_IDS[name] for name in ("month", "street", "given")]
_STREET_SUFFIXES = ("straße", "strasse")

_WORD = 1
_OPENS = 2
_MARKED = 4
_CAPITAL = 8
_BARRIER = 16


class Tokens:
    """The tokens of a text, padded with a barrier token at each end."""

    def __init__(self, text: str) -> None:
        self._split = TokenizedText(f"\n {text} \n")
        self.starts, self.ends = self._split.starts - 2, self._split.ends - 2
        feature_matrix = _build_feature_matrix(self._split)
        self._flags, self._classes, self._digits = feature_matrix[:3]
        no_space_before = np.append(False, self.starts[1:] == self.ends[:-1])
        self._shapes = feature_matrix[3:] * 2 + no_space_before
        self._cues, self._cue_distances = _find_preceding_cues(self._classes)

    def block(self, spans: Sequence[Span]) -> None:
        """Mark the tokens in ``spans`` as barriers so that no candidate overlaps them."""
        for _kind, start, end in spans:
            first = self.ends.searchsorted(start, "right")
            last = self.starts.searchsorted(end)
            self._flags[first:last] = _BARRIER

    def candidates(self) -> Iterator[Segments]:
        """Yield all candidate segments in batches of bounded size."""
        start_indices = np.flatnonzero(self._flags & _OPENS)
        has_marker_ahead = (
            distance_since_flag(self._flags[::-1] & _MARKED > 0)[::-1][start_indices]
            < MAX_ENTITY_TOKENS
        )
        is_capitalised = self._flags[start_indices] & _CAPITAL > 0
        start_indices = start_indices[
            has_marker_ahead | is_capitalised | self._after_secret_cue(start_indices)
        ]
        for offset in range(0, len(start_indices), _STARTS_PER_BATCH):
            yield self._segments(start_indices[offset : offset + _STARTS_PER_BATCH])

    def _after_secret_cue(self, start_indices: np.ndarray) -> np.ndarray:
        return self._cues[start_indices - 1] == _CLASS_IDS["secret"]

    def _stutters(self, token_indices: np.ndarray) -> np.ndarray:
        """Return whether each given token equals the next token, ignoring case."""
        codes, unique_indices = pd.factorize(
            np.append(token_indices, token_indices + 1)
        )
        lowercased = map(str.lower, self._split.spellings(unique_indices))
        checksums = np.fromiter(map(zlib.crc32, map(str.encode, lowercased)), np.uint32)
        current_checksums, next_checksums = checksums[codes].reshape(2, -1)
        return current_checksums == next_checksums

    def _segments(self, start_indices: np.ndarray) -> Segments:
        """Build segments by accumulating token features over a window from each start index."""
        offsets = np.arange(MAX_ENTITY_TOKENS)
        windows = np.minimum(start_indices[:, None] + offsets, len(self._flags) - 1)
        flags = self._flags[windows]
        cumulative_flags = np.bitwise_or.accumulate(flags, axis=1)
        is_name_like = (flags & flags[:, :1] & _CAPITAL > 0) & (
            offsets < MAX_NAME_TOKENS
        )
        may_be_pii = (
            (cumulative_flags & _MARKED > 0)
            | is_name_like
            | self._after_secret_cue(start_indices)[:, None]
        )
        is_candidate = (
            (flags & _WORD > 0) & (cumulative_flags & _BARRIER == 0) & may_be_pii
        )
        row, last_offset = np.nonzero(is_candidate)
        first = start_indices[row]
        last = start_indices[row] + last_offset
        size = last_offset.astype(np.uint64)

        def sum_per_segment(values: np.ndarray) -> np.ndarray:
            return values.cumsum(1, dtype=np.uint64)[is_candidate]

        position_hashes = combine_hashes(
            np.full(MAX_ENTITY_TOKENS, GOLDEN_GAMMA), offsets
        )
        window_shapes = self._shapes[:, windows]
        window_shapes[:, :, 0] >>= 1
        fine_hash, medium_hash, coarse_hash = (
            sum_per_segment(shapes * position_hashes) for shapes in window_shapes
        )
        digit_counts = np.minimum(sum_per_segment(self._digits[windows]), 24)
        class_bitmask = (
            np.bitwise_or.accumulate(1 << self._classes[windows], axis=1)[is_candidate]
            >> 1
        )
        length_bucket = np.frexp(self.ends[last] - self.starts[first])[1].astype(
            np.uint64
        )
        cue = self._cues[first - 1]
        cue_distance = self._cue_distances[first - 1]
        lookahead = np.minimum(last + 2, len(self._flags) - 1)
        medium_shapes, coarse_shapes = self._shapes[1:]
        first_token_repeats = self._stutters(start_indices)[row]
        feature_templates = (
            (size,),
            (fine_hash,),
            (medium_hash,),
            (coarse_hash,),
            (coarse_hash, digit_counts),
            (digit_counts,),
            (self._shapes[0, first] >> 1,),
            (self._shapes[0, last],),
            (class_bitmask,),
            (self._classes[first], medium_hash),
            (first_token_repeats,),
            (cue, cue_distance),
            (cue, medium_hash),
            (cue, digit_counts),
            (cue, length_bucket, size),
            (medium_shapes[first - 1] >> 1, coarse_shapes[first] & 1),
            (
                coarse_shapes[first - 1],
                coarse_shapes[first] & 1,
                coarse_shapes[first - 2] >> 1,
            ),
            (medium_shapes[last + 1],),
            (coarse_shapes[last + 1], coarse_shapes[lookahead]),
        )
        features = np.tile(
            np.arange(1, len(feature_templates) + 1, dtype=np.uint64)[:, None],
            len(first),
        )
        for feature, parts in zip(features, feature_templates, strict=True):
            for part in parts:
                feature *= GOLDEN_GAMMA
                feature += part
        return Segments(first, last + 1, features.T)


def _build_feature_matrix(tokenized: TokenizedText) -> np.ndarray:
    """Build a matrix of :func:`_extract_token_features` results with one column per token.

    Plain tokens with the same first character and no lexical class share one placeholder token.
    """
    columns, first_code_points = pd.factorize(
        gather(tokenized.code_points, tokenized.starts)
    )
    placeholders = [
        char + "xx" if char.isalnum() else char
        for char in map(chr, first_code_points.tolist())
    ]
    initials = np.array([ord(token.lower()[0]) for token in placeholders], np.uint64)
    special_indices = np.flatnonzero(
        ~tokenized.plain | _lexicon_candidate_mask(tokenized, gather(initials, columns))
    )
    codes, unique_tokens = pd.factorize(
        np.array(tokenized.spellings(special_indices), object)
    )
    columns[special_indices] = len(placeholders) + codes
    feature_lookup = np.array(
        [_extract_token_features(token) for token in (*placeholders, *unique_tokens)],
        np.uint64,
    )
    return feature_lookup.T.take(columns, axis=1)


def _lexicon_candidate_mask(
    tokenized: TokenizedText, initials: np.ndarray
) -> np.ndarray:
    """Flag every plain token in the lexicon or with a street suffix, with some false positives."""
    mask = pd.Index(_token_fingerprints(tokenized, initials)).isin(
        _lexicon_fingerprints()
    )
    second_last, last = (
        gather(tokenized.code_points, tokenized.ends - offset) for offset in (2, 1)
    )
    for suffix in _STREET_SUFFIXES:
        mask |= (second_last == ord(suffix[-2])) & (last == ord(suffix[-1]))
    return mask


def _token_fingerprints(tokenized: TokenizedText, initials: np.ndarray) -> np.ndarray:
    """Hash each token's lowercased initial, middle letter, last letter and length."""
    middle = gather(tokenized.code_points, tokenized.starts + tokenized.lengths // 2)
    last = gather(tokenized.code_points, tokenized.ends - 1)
    return (
        (initials * GOLDEN_GAMMA + middle) * GOLDEN_GAMMA + last
    ) * GOLDEN_GAMMA + tokenized.lengths.astype(np.uint64)


@cache
def _lexicon_fingerprints() -> np.ndarray:
    words = TokenizedText(" ".join(_WORD_TO_CLASS_ID))
    return _token_fingerprints(words, words.code_points[words.starts])


def _find_preceding_cues(class_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the class of, and distance to, the nearest cue at or before each token.

    Tokens with no cue in the window get class 0 and distance ``CUE_WINDOW``.
    """
    lexicon_indices = np.flatnonzero(class_ids > 0)
    cue_indices = lexicon_indices[
        ~np.isin(class_ids[lexicon_indices], _NON_CUE_CLASS_IDS)
    ]
    cues = np.zeros(len(class_ids) + CUE_WINDOW, np.uint8)
    distances = np.full_like(cues, CUE_WINDOW)
    for distance in reversed(range(CUE_WINDOW)):
        cues[cue_indices + distance], distances[cue_indices + distance] = (
            class_ids[cue_indices],
            distance,
        )
    return cues[: len(class_ids)], distances[: len(class_ids)]


@lru_cache(maxsize=1 << 16)
def _extract_token_features(token: str) -> tuple[int, ...]:
    """Return a token's flags, lexical class, digit count, and fine, medium and coarse shapes."""
    digit_count = sum(map(str.isdigit, token))
    lowercased = token.lower()
    if not token.isalnum():
        flags = {"\n": _BARRIER, "@": _MARKED, "+": _OPENS, "(": _OPENS}.get(token, 0)
        shapes = (token, token, token)
    elif digit_count == len(token):
        flags = _WORD | _OPENS | _MARKED
        shapes = (f"{min(digit_count, 20)} digits", "digits", "word")
    elif digit_count:
        style = "coded" if re.match(r"[A-Z]{1,2}[0-9]+$", token) else "mixed"
        shapes = (f"{style} {len(token).bit_length()}", style, "word")
        flags = _WORD | _OPENS | _MARKED
    else:
        case = (
            "lower" if token[0].islower() else "upper" if token.isupper() else "capital"
        )
        case = "initial" if case == "upper" and len(token) == 1 else case
        is_mixed_case = case != "upper" and sum(map(str.isupper, token[1:])) > 2
        style = "jumbled" if is_mixed_case else case
        fine_shape = f"{style} {len(token).bit_length()}" if is_mixed_case else style
        flags = _WORD | _OPENS | _CAPITAL * (case == "capital")
        shapes = (fine_shape, style, "word")
    word_class = _WORD_TO_CLASS_ID.get(
        "street" if lowercased.endswith(_STREET_SUFFIXES) else lowercased, 0
    )
    return flags, word_class, digit_count, *map(zlib.crc32, map(str.encode, shapes))
