"""High-recall patterns that generate candidate PII spans, and the features used to classify them."""

from __future__ import annotations

import ipaddress
import math
import re
from collections import Counter

from meterhouse.llm.pii.rules import KINDS, Span, digits_of, has_digit, is_card_number

# Context keywords that indicate each kind of PII, in English, German, French and Spanish.
CONTEXT_KEYWORDS = {
    "email": "email mail contact write courriel correo",
    "ip": "ip host client server login address adresse dirección",
    "card": "card visa mastercard amex credit debit karte kreditkarte carte tarjeta",
    "phone": "phone tel call mobile cell fax telefon handy téléphone teléfono móvil",
    "national_id": "ssn social security taxpayer tin",
    "iban": "iban account bank konto compte cuenta",
    "secret": "token secret key apikey password passwd pwd bearer auth passwort contraseña",
}
# Context keywords that indicate a number or code is not PII.
NON_PII_KEYWORDS = """
    order invoice isbn ean sku part serial tracking ticket version build release section chapter commit
    checksum sha md digest hash uuid timestamp date total price population score
"""

_AT = r"(?: ?[\[({](?:at|AT)[\])}] ?| at | AT | ?@ ?)"
_DOT = r"(?: ?[\[({](?:dot|DOT|\.)[\])}] ?| dot | DOT |\.)"
_EMAIL_HINTS = ("@", "at]", "at)", "at}", "AT]", "AT)", "AT}", "dot", "DOT")
_EMAIL = re.compile(
    rf"(?<![\w.%+-])([\w.%+-]{{1,64}}{_AT}[\w-]{{1,63}}(?:{_DOT}[\w-]{{1,63}}){{1,6}})"
)
# Candidates may overlap, even within a kind. Every quantifier is bounded or anchored, so searches take linear time.
_NUMERIC_PATTERNS = [
    (kind, re.compile(pattern, re.ASCII))
    for kind, pattern in (
        ("ip", r"(?<![\w.])(\d{1,3}(?:(?:\.|\[\.\]| dot )\d{1,3}){3})(?!\w)"),
        ("ip", r"(?<![\w:])([0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7})(?![\w:])"),
        ("card", r"(?<!\w)(\d{13,19})(?!\w)"),
        (
            "card",
            r"(?<!\w)(?=(\d{4}([ .-])(?:\d{4}\2\d{4}\2\d{4}|\d{6}\2\d{5}))(?!\w))",
        ),
        (
            "phone",
            r"(?<![\w+])((?:\+?\d{1,2}[ .-])?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4})(?!\w)",
        ),
        ("phone", r"(?<![\w+])(\(?\d{2,5}\)?(?:[ ./-]\d{2,8}){1,4})(?!\w)"),
        ("phone", r"(?<![\w+])(\d{7,12})(?!\w)"),
        ("national_id", r"(?<![\w-])(\d{3}([ -]?)\d{2}\2\d{4})(?![\w-])"),
        ("iban", r"(?<!\w)([A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?\d{1,3})?)(?!\w)"),
        ("secret", r"(?<![\w+-])(?=[A-Za-z_+-]{0,64}\d)([\w+-]{20,})"),
        ("secret", r"[:=] {0,2}[\"']?(?=[^\s\"'\d]{0,64}\d)([^\s\"',;]{6,200})"),
    )
]

_CONTEXT_CHARS = 48
_MAX_KEYWORD_DISTANCE = 9
_WORDS = re.compile(r"[^\W\d_]+")
_ALPHANUMERIC_GROUPS = re.compile(r"[^\W_]+")
_DATE = re.compile(
    r"(?:19|20)\d\d([./-])\d\d\1\d\d\b|\d\d([./-])\d\d\2(?:19|20)\d\d\b|(?:19|20)\d\d[ -](?:19|20)\d\d$"
)
_TLD_SUFFIX = re.compile(
    rf"{_DOT}(?:com|org|net|edu|gov|info|io|de|fr|es|uk)$", re.IGNORECASE
)
_KEY_PREFIX = re.compile(r"AKIA|AIza|gh[pousr]_|[sp]k[_-]|xox[abp]-|eyJ")
_CONTEXT_KEYWORD_SETS = {
    kind: frozenset(words.split()) for kind, words in CONTEXT_KEYWORDS.items()
}
_NON_PII_KEYWORD_SET = frozenset(NON_PII_KEYWORDS.split())


def find_candidate_spans(text: str) -> list[Span]:
    """Return all candidate PII spans in ``text``."""
    patterns = [("email", _EMAIL)] if any(hint in text for hint in _EMAIL_HINTS) else []
    if has_digit(text):
        patterns += _NUMERIC_PATTERNS
    return sorted(
        {
            Span(kind, *match.span(1))
            for kind, pattern in patterns
            for match in pattern.finditer(text)
        }
    )


def features(text: str, span: Span) -> list[float]:
    """Return a feature vector describing a candidate's format and context."""
    value = text[span.start : span.end]
    before = text[max(span.start - _CONTEXT_CHARS, 0) : span.start]
    after = text[span.end : span.end + _CONTEXT_CHARS]
    digits = digits_of(value)
    group_lengths = list(map(len, _ALPHANUMERIC_GROUPS.findall(value))) or [0]
    preceding_words = _WORDS.findall(before.lower())[::-1]
    following_words = _WORDS.findall(after.lower())
    return [
        *(span.kind == kind for kind in KINDS),
        len(value),
        len(digits),
        len(digits) / len(value),
        sum(map(str.isupper, value)) / len(value),
        sum(char in "0123456789abcdefABCDEF" for char in value) / len(value),
        sum(left.isdigit() != right.isdigit() for left, right in zip(value, value[1:]))
        / len(value),
        -sum(count * math.log2(count / len(value)) for count in Counter(value).values())
        / len(value),
        len(group_lengths),
        group_lengths[0],
        group_lengths[-1],
        min(group_lengths),
        max(group_lengths),
        *(value.count(separator) for separator in " .-/:([@"),
        int(digits[0]) if digits else -1,
        _is_well_formed(span.kind, value, digits),
        bool(_DATE.match(value)),
        _classify_boundary_char(before.rstrip(" ")[-1:]),
        _classify_boundary_char(after.lstrip(" ")[:1]),
        _distance_to_keyword(preceding_words, _CONTEXT_KEYWORD_SETS[span.kind]),
        _distance_to_keyword(following_words, _CONTEXT_KEYWORD_SETS[span.kind]),
        _distance_to_keyword(preceding_words, _NON_PII_KEYWORD_SET),
    ]


def iban_remainder(iban: str) -> int:
    """Return the IBAN's mod-97 checksum, which is 1 if its check digits are valid."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _is_well_formed(kind: str, value: str, digits: str) -> bool:
    """Return whether ``value`` passes the checksum, range or format check for its kind."""
    if kind == "email":
        return bool(_TLD_SUFFIX.search(value))
    if kind == "ip":
        try:
            return bool(
                ipaddress.ip_address(value.replace("[.]", ".").replace(" dot ", "."))
            )
        except ValueError:
            return False
    if kind == "card":
        return is_card_number(value)
    if kind == "phone":
        return 10 <= len(digits) <= 12
    if kind == "national_id":
        return (
            "000" < digits[:3] < "900" and digits[3:5] != "00" and digits[5:] != "0000"
        )
    if kind == "iban":
        return iban_remainder(value.replace(" ", "")) == 1
    return bool(_KEY_PREFIX.match(value))


def _classify_boundary_char(char: str) -> int:
    """Classify a character next to a candidate as prose (0), quote or assignment (1), separator (2) or digit (3)."""
    if char.isdigit():
        return 3
    return 2 if char in ("-", "/", "_") else int(char in ('"', "'", "="))


def _distance_to_keyword(words: list[str], keywords: frozenset[str]) -> int:
    return next(
        (
            distance
            for distance, word in enumerate(words[:_MAX_KEYWORD_DISTANCE])
            if word in keywords
        ),
        _MAX_KEYWORD_DISTANCE,
    )
