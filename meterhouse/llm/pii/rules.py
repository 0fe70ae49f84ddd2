"""Rules for formats that count as PII regardless of context. The model cannot override these."""

from __future__ import annotations

import re
from typing import NamedTuple

import regex

KINDS = ("email", "ip", "card", "phone", "national_id", "iban", "secret")
RULE_KINDS = KINDS[:4]

_NOT_DIGIT = re.compile(r"[^0-9]")


class Span(NamedTuple):
    """A text span from ``start`` (inclusive) to ``end`` (exclusive), in code points."""

    kind: str
    start: int
    end: int


def digits_of(text: str) -> str:
    """Return the ASCII digits in ``text``."""
    return _NOT_DIGIT.sub("", text)


def has_digit(text: str) -> bool:
    """Return whether ``text`` contains an ASCII digit. Ten substring searches are much faster than one regex."""
    return any(digit in text for digit in "0123456789")


def is_card_number(text: str) -> bool:
    """Return whether ``text`` has 12 to 19 digits that pass the Luhn check."""
    digits = digits_of(text)
    if not 12 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_ip_address(text: str) -> bool:
    octets = (octet.lstrip("0") for octet in text.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


# The lookbehinds do not change what matches. They stop the search from retrying at every character of a long run.
_EMAIL = regex.compile(
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
)
_NUMERIC_RULES = (
    (
        "ip",
        re.compile(r"[0-9](?<![0-9]{2})[0-9]*\.[0-9]+\.[0-9]+\.[0-9]+"),
        _is_ip_address,
    ),
    ("card", re.compile(r"[0-9](?:[ -]?[0-9]+)+"), is_card_number),
    (
        "phone",
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda text: 9 <= len(digits_of(text)) <= 15,
    ),
)


def rule_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches per kind. Matches that fail validation are dropped, not retried."""
    spans = (
        [Span("email", *match.span()) for match in _EMAIL.finditer(text)]
        if "@" in text
        else []
    )
    if has_digit(text):
        for kind, pattern, is_valid in _NUMERIC_RULES:
            spans += (
                Span(kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            )
    return spans
