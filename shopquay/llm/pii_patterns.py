"""Detect PII by regex and checksum: emails, IPv4 addresses, card numbers and phone numbers.

Matches of each kind are leftmost and non-overlapping, and are found in linear time. A match that
fails validation is dropped without retrying a shorter one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from string import ascii_letters, digits
from typing import NamedTuple

PATTERN_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARS = ascii_letters + digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_PATTERN = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """A PII span of a given ``kind``, from code point ``start`` to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def find_pattern_spans(text: str) -> list[Span]:
    """Return all matches in ``PATTERN_KINDS`` order. Spans of different kinds may overlap."""
    rules = (
        ("ip", _IP_PATTERN, _is_ip),
        ("card", _CARD_PATTERN, _is_card),
        ("phone", _PHONE_PATTERN, _is_phone),
    )
    spans = list(_find_emails(text))
    for kind, pattern, is_valid in rules:
        spans += (
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )
    return spans


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by matching the domain before the local part, to avoid rescanning long words."""
    min_start = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        min_start = domain.start()
        if start < domain.start():
            min_start = domain.end()
            yield Span("email", start, domain.end())


def _is_ip(match: str) -> bool:
    octets = (octet.lstrip("0") for octet in match.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    card_digits = _extract_digits(match)
    doubled = (sum(divmod(2 * digit, 10)) for digit in card_digits[-2::-2])
    return (
        16 <= len(card_digits) <= 19
        and (sum(card_digits[::-2]) + sum(doubled)) % 10 == 0
    )


def _is_phone(match: str) -> bool:
    return 8 <= len(_extract_digits(match)) <= 15


def _extract_digits(match: str) -> list[int]:
    return [int(character) for character in match if character in digits]
