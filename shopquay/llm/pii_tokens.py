"""Tokenize text for the PII tagger without allocating a Python string per token.

A token is an alphanumeric run, an obfuscated symbol such as ``[at]`` or ``(dot)``, a newline, or
any other single non-whitespace character.
"""

from __future__ import annotations

import re
import sys
from functools import cache
from itertools import product

import numpy as np

from shopquay.llm.arrays import gather

SPELLING_CHARS = 64

_OBFUSCATED_SYMBOLS = {
    f"{left}{name}{right}": symbol
    for name, symbol in (("at", "@"), ("dot", "."))
    for left, right in product("[(", "])")
}
_OBFUSCATED_SYMBOL_PATTERN = re.compile("|".join(map(re.escape, _OBFUSCATED_SYMBOLS)))
# Character classes. Order matters: _DIGIT and above are word characters.
_SPACE, _SIGN, _DIGIT, _SMALL, _CAPITAL, _CASELESS = np.arange(6, dtype=np.uint8)


class TokenizedText:
    """Token offsets (``starts`` and ``ends``) into the ``code_points`` of a text.

    A token is ``plain`` if it is a single symbol, or a word that is lowercase, capitalised or in a
    caseless script. Plain tokens with the same first character have the same shape.
    """

    def __init__(self, text: str) -> None:
        self._text = text
        self.code_points = np.array([text]).view(np.uint32)[: len(text)]
        char_classes = gather(_classify_code_points(), self.code_points)
        prev_classes = np.append(_SPACE, char_classes)[:-1]
        is_continuation = (char_classes >= _DIGIT) & (prev_classes >= _DIGIT)
        is_open_bracket = (self.code_points == ord("[")) | (
            self.code_points == ord("(")
        )
        for bracket_index in np.flatnonzero(is_open_bracket).tolist():
            if match := _OBFUSCATED_SYMBOL_PATTERN.match(text, bracket_index):
                is_continuation[bracket_index + 1 : match.end()] = True
        self.starts = np.flatnonzero((char_classes != _SPACE) & ~is_continuation)
        self.ends = (
            np.flatnonzero((char_classes != _SPACE) & ~np.roll(is_continuation, -1)) + 1
        )
        self.lengths = self.ends - self.starts

        first_classes = gather(char_classes, self.starts)
        is_single_capital = (first_classes == _CAPITAL) & (self.lengths == 1)
        self.plain = (
            (first_classes != _DIGIT)
            & ~is_single_capital
            & (self.lengths <= SPELLING_CHARS)
        )
        is_plain_char = (char_classes == _SMALL) | (char_classes == _CASELESS) & (
            prev_classes == _CASELESS
        )
        self.plain[
            self.ends.searchsorted(
                np.flatnonzero(is_continuation & ~is_plain_char), "right"
            )
        ] = False

    def spellings(self, token_indices: np.ndarray) -> list[str]:
        """Return token strings truncated to ``SPELLING_CHARS``, with obfuscated symbols decoded."""
        starts = self.starts[token_indices]
        ends = np.minimum(self.ends[token_indices], starts + SPELLING_CHARS)
        bounds = zip(starts.tolist(), ends.tolist(), strict=True)
        raw_tokens = [self._text[start:end] for start, end in bounds]
        return list(map(_OBFUSCATED_SYMBOLS.get, raw_tokens, raw_tokens))


@cache
def _classify_code_points() -> np.ndarray:
    """Return the character class of every code point. NumPy's predicates match those of ``str``."""
    all_chars = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    class_masks = {
        _SPACE: np.strings.isspace(all_chars) & (all_chars != "\n"),
        _SIGN: ~np.strings.isalnum(all_chars),
        _DIGIT: np.strings.isdigit(all_chars),
        _SMALL: np.strings.islower(all_chars),
        _CAPITAL: np.strings.isupper(all_chars),
    }
    return np.select(list(class_masks.values()), list(class_masks), _CASELESS)
