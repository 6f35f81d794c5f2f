"""Column functions for parsing the site's relative URLs."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_INVALID_ESCAPE_PATTERN = "%(?![0-9A-Fa-f]{2})"
_REPLACEMENT_CHARACTER = "\ufffd"


def url_path(url: Column | str) -> Column:
    """Return ``url`` in lowercase, without its query string and fragment."""
    return F.lower(F.substring_index(F.substring_index(url, "?", 1), "#", 1))


def query_parameter(url: Column | str, name: str) -> Column:
    """Return the first value of query parameter ``name``, still URL-encoded; empty if absent."""
    query = F.regexp_extract(url, r"\A[^?#]*\?([^#]*)", 1)
    return F.regexp_extract(query, rf"(?:\A|&){re.escape(name)}=([^&]*)", 1)


def strict_url_decode(text: Column) -> Column:
    """Decode ``+`` and percent escapes, returning null for malformed escapes or invalid UTF-8."""
    # The decoder maps invalid bytes to U+FFFD, so validate a copy with any existing U+FFFD masked.
    decoded_probe = F.try_url_decode(
        F.regexp_replace(text, f"(?i)%EF%BF%BD|{_REPLACEMENT_CHARACTER}", "_")
    )
    is_valid = ~text.rlike(_INVALID_ESCAPE_PATTERN) & ~decoded_probe.contains(
        _REPLACEMENT_CHARACTER
    )
    return F.when(is_valid, F.try_url_decode(text))
