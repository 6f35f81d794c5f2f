"""String predicates and tokenization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted lowercase string representations of boolean values.
TRUTHY_VALUES = ("yes", "y", "true", "1")
FALSY_VALUES = ("no", "n", "false", "0")

WHITESPACE_PATTERN = "[ \t\r\n]+"


def equals_ci(text: Column | str, value: str) -> Column:
    """Return whether ``text`` equals ``value``, ignoring case and without trimming."""
    return F.lower(text) == F.lower(F.lit(value))


def is_truthy(text: Column | str) -> Column:
    """Return whether ``text`` is in ``TRUTHY_VALUES``, ignoring case and without trimming."""
    return F.lower(text).isin(*TRUTHY_VALUES)


def parse_boolean(text: Column | str) -> Column:
    """Parse ``text`` as a boolean, returning null for unrecognized values."""
    return F.when(is_truthy(text), True).when(F.lower(text).isin(*FALSY_VALUES), False)


def is_not_blank(text: Column | str) -> Column:
    """Return whether ``text`` is non-empty after trimming spaces; tabs are not trimmed."""
    return F.trim(text) != ""


def words(text: Column | str) -> Column:
    """Split ``text`` on spaces, tabs and line breaks into an array of non-empty tokens."""
    return F.array_remove(F.split(text, WHITESPACE_PATTERN), "")
