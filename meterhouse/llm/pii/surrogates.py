"""Synthetic labelled examples for teams that have no training data, or are not allowed to retain real PII.

Each example is a generated sentence containing one or two random values: either PII in a common format, or a
hard negative such as an order number, a date or a checksum.
"""

from __future__ import annotations

import random
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from meterhouse.llm.pii.candidates import (
    CONTEXT_KEYWORDS,
    NON_PII_KEYWORDS,
    iban_remainder,
)
from meterhouse.llm.pii.rules import KINDS, Span, is_card_number
from meterhouse.llm.tasks import map_batches

# In a template, each placeholder expands to one random character from its alphabet, and "~" to a random word.
_PLACEHOLDER_ALPHABETS = {
    "#": string.digits,
    "%": "23456789",
    "&": "0123456789abcdef",
    "^": string.ascii_uppercase + string.digits,
    "*": string.ascii_letters + string.digits,
}
# Templates that are PII unless the context indicates otherwise.
_UNAMBIGUOUS_TEMPLATES = {
    "email": [
        "~ [at] ~ [dot] com",
        "~.~(at)~.de",
        "~ at ~ dot org",
        "~ AT ~ DOT net",
        "~é.##@~#.~.com",
        "~ @ ~.fr",
    ],
    "ip": [
        "1##[.]%#[.]#[.]1##",
        "%#.1##.%#.1##",
        "2&&&:&&&::&&&&:&&",
        "2&&&:&&&&:&&&:&:&&&&:&&:&&&&:&&&&",
    ],
    "card": [
        *(first + "#" * 15 for first in "45#"),
        *("4### #### #### ####", "5###-####-####-####", "37## ###### #####"),
    ],
    "phone": [
        "(%##) ###-####",
        "%##-###-####",
        "%##.###.####",
        "+1 (###) ###-####",
        "0# ## ## ## ##",
        "0### #######",
    ],
    "national_id": ["1##-%#-####", "4##-%#-####", "0%#-%#-####", "5##-1#-####"],
    "iban": [
        "DE00" + "#" * 18,
        "FR00 #### #### #### #### #### ###",
        "ES00 #### #### #### #### ####",
    ],
    "secret": [
        "AKIA#" + "^" * 15,
        "ghp_#" + "*" * 35,
        "sk-#" + "*" * 31,
        "xoxb-##########-" + "*" * 24,
    ],
}
# Templates that are PII only when preceded by a context keyword.
_AMBIGUOUS_TEMPLATES = {
    "phone": ["%#########", "0##########", "%##-####"],
    "national_id": ["1##%#####", "4## %# ####"],
    "secret": [
        "&" * 32,
        "&" * 40,
        "&" * 64,
        "#" + "*" * 23,
        "#" + "*" * 39,
        "~##!~",
        "***#******",
    ],
}
# Templates that are never PII.
_NON_PII_TEMPLATES = [
    "20##-0%-1#",
    "1#.0%.19##",
    "0%/1#/20##",
    "19##-20##",
    "20##-0%-1# 1#:##:##",
    "978##########",
    "1#########",
    "1############",
    "%# ### ###",
    "%##.###.###",
    "%#.######",
    "## ## ##",
    "### ###",
    "%#.%##.9##.###",
    "#.#.9##.#",
    "&&&&&&&&-&&&&-4&&&-&&&&-&&&&&&&&&&&&",
    "~-~-~-~-20##",
    "~_~_~_~_v#",
    "~ at ~.~",
    "look at ~.com",
    "~ at the dot ~",
    "AB## #### #### ####",
    "~=####px",
    "https://~.org/~/####",
    "####-####",
    "19## 19## 20## 20##",
]
_FILLER_WORDS = """
    the of and to in is was for on with as by it that from please see our new more about here after
    der die und mit für ist le la les et pour avec el los y con para por
""".split()
_KEYWORD_SEPARATORS = [" ", ": ", " is ", " = ", "=", ' = "', " no. ", " number "]
_SUFFIXES = [" ", " ", " ", ". ", ", ", "\n", "! ", ") ", '" ', " | ", "# ", "* "]


def surrogate_examples(
    spark: SparkSession, count: int = 9000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` synthetic rows of ``text`` and its PII ``spans``, deterministically for a given seed."""

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            texts, spans = zip(
                *(
                    _generate_example(random.Random(f"{seed}/{row}"))
                    for row in batch["id"].to_pylist()
                )
            )
            yield {"text": texts, "spans": spans}

    return map_batches(
        spark.range(count),
        generate_batches,
        "text string, spans array<struct<kind: string, start: int, end: int>>",
    )


def _generate_example(rng: random.Random) -> tuple[str, list[Span]]:
    kind = rng.choice(KINDS)
    unambiguous = _UNAMBIGUOUS_TEMPLATES[kind]
    ambiguous = _AMBIGUOUS_TEMPLATES.get(kind, [])
    pii_keyword = rng.choice(CONTEXT_KEYWORDS[kind].split())
    non_pii_keyword = rng.choice(NON_PII_KEYWORDS.split())
    # A failed checksum does not rule out a card number, as it may be mistyped. A keyword for an order number does.
    confusable = unambiguous if kind in ("card", "phone", "national_id") else []
    is_pii, templates, keyword = rng.choice(
        [
            (True, unambiguous, ""),
            (True, unambiguous, ""),
            (True, unambiguous + ambiguous, pii_keyword),
            (True, ambiguous or unambiguous, pii_keyword),
            (False, ambiguous or _NON_PII_TEMPLATES, ""),
            (False, confusable + ambiguous or _NON_PII_TEMPLATES, non_pii_keyword),
            (False, _NON_PII_TEMPLATES, ""),
            (
                False,
                _NON_PII_TEMPLATES,
                rng.choice([non_pii_keyword, rng.choice(_FILLER_WORDS)]),
            ),
        ]
    )
    text = " ".join(rng.choices(_FILLER_WORDS, k=rng.randrange(12))) + rng.choice(
        _SUFFIXES
    )
    text += keyword and keyword + rng.choice(_KEYWORD_SEPARATORS)
    suffix = '"' * text.endswith('"') + rng.choice(_SUFFIXES)
    spans = []
    for separator in [""] if rng.random() < 0.9 else [rng.choice([" ", ", "]), ""]:
        value = "".join(_fill_placeholder(char, rng) for char in rng.choice(templates))
        if is_pii and (kind == "iban" or kind == "card" and rng.random() < 0.6):
            value = _with_check_digits(kind, value)
        spans.append(Span(kind, len(text), len(text) + len(value)))
        text += value + separator
    text += suffix + " ".join(rng.choices(_FILLER_WORDS, k=rng.randrange(12)))
    return (text.upper() if rng.random() < 0.1 else text), (spans if is_pii else [])


def _fill_placeholder(char: str, rng: random.Random) -> str:
    if char == "~":
        return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 8)))
    return rng.choice(_PLACEHOLDER_ALPHABETS.get(char, char))


def _with_check_digits(kind: str, value: str) -> str:
    if kind == "iban":
        return (
            f"{value[:2]}{98 - iban_remainder(value.replace(' ', '')):02d}{value[4:]}"
        )
    return next(filter(is_card_number, (value[:-1] + digit for digit in string.digits)))
