"""Text metrics used by quality rules. Each metric returns one value per text in a batch."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow.compute as pc

from shopquay.llm.arrays import (
    lengths_to_run_ids,
    ranges,
    run_sums,
    sort_and_flag_duplicates,
)
from shopquay.llm.texts import TextBatch

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8


def word_count(texts: TextBatch) -> np.ndarray:
    """Count words delimited by ASCII whitespace."""
    return texts.words.counts


def word_chars(texts: TextBatch) -> np.ndarray:
    """Count the code points within words."""
    whitespace_counts = (
        np.diff(texts.offsets) - 1 - run_sums(texts.words.lengths, texts.words.offsets)
    )
    return pc.utf8_length(texts.strings).to_numpy() - whitespace_counts


def symbol_count(texts: TextBatch) -> np.ndarray:
    """Count occurrences of the characters in ``SYMBOLS``."""
    return texts.count(texts.among(SYMBOLS))


def duplicate_line_count(texts: TextBatch) -> np.ndarray:
    """Count non-blank lines that duplicate an earlier line."""
    return run_sums(_flag_duplicate_lines(texts), texts.lines.offsets)


def repeated_word_count(texts: TextBatch) -> np.ndarray:
    """Count words covered by any eight-word shingle that occurs more than once in the text."""
    words = texts.words
    shingles, counts = words.shingles(REPEAT_WINDOW)
    order, is_duplicate = sort_and_flag_duplicates(shingles, counts)
    repeated_indices = order[is_duplicate | np.roll(is_duplicate, -1)]
    shingle_starts = ranges(words.offsets[:-1], counts)[repeated_indices]
    is_covered = np.zeros(len(words.starts), bool)
    for shift in range(REPEAT_WINDOW):
        is_covered[shingle_starts + shift] = True
    return run_sums(is_covered, words.offsets)


def mean_word_length(texts: TextBatch) -> np.ndarray:
    """Return the mean word length in code points."""
    return _safe_ratio(word_chars(texts), word_count(texts))


def symbols_per_word(texts: TextBatch) -> np.ndarray:
    """Return the symbol-to-word ratio."""
    return _safe_ratio(symbol_count(texts), word_count(texts))


def repeated_word_share(texts: TextBatch) -> np.ndarray:
    """Return the fraction of words counted by :func:`repeated_word_count`."""
    return _safe_ratio(repeated_word_count(texts), word_count(texts))


def duplicate_line_share(texts: TextBatch) -> np.ndarray:
    """Return the fraction of bytes in lines that duplicate an earlier line."""
    lines = texts.lines
    duplicate_bytes = run_sums(
        lines.lengths * _flag_duplicate_lines(texts), lines.offsets
    )
    return _safe_ratio(duplicate_bytes, run_sums(lines.lengths, lines.offsets))


def capital_share(texts: TextBatch) -> np.ndarray:
    """Return the fraction of ASCII letters that are uppercase."""
    uppercase_counts = texts.count(texts.among(ascii_uppercase.encode()))
    lowercase_counts = run_sums(texts.among(ascii_lowercase.encode()), texts.offsets)
    return _safe_ratio(uppercase_counts, uppercase_counts + lowercase_counts)


def lettered_word_share(texts: TextBatch) -> np.ndarray:
    """Return the fraction of words that contain at least one letter."""
    words = texts.words
    has_letters = np.logical_or.reduceat(texts.letters(), words.starts)
    return _safe_ratio(run_sums(has_letters, words.offsets), words.counts)


def commonest_word_share(texts: TextBatch) -> np.ndarray:
    """Return the relative frequency of each text's most frequent word."""
    words = texts.words
    order, is_duplicate = sort_and_flag_duplicates(words.hashes, words.counts)
    first_indices = np.flatnonzero(~is_duplicate)
    max_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(
        max_counts,
        lengths_to_run_ids(words.counts)[order[first_indices]],
        np.diff(first_indices, append=len(order)),
    )
    return _safe_ratio(max_counts, words.counts)


def _flag_duplicate_lines(texts: TextBatch) -> np.ndarray:
    """Flag all but one occurrence of each non-blank line within a text."""
    lines = texts.lines
    order, is_duplicate = sort_and_flag_duplicates(lines.hashes, lines.counts)
    duplicate_indices = order[is_duplicate]
    line_starts = lines.starts[duplicate_indices]
    words_before = np.searchsorted(
        texts.words.starts,
        [line_starts, line_starts + lines.lengths[duplicate_indices]],
    )
    flags = np.zeros(len(order), bool)
    flags[duplicate_indices] = words_before[1] > words_before[0]
    return flags


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
