"""Tokenize texts into sequences of word hashes, both literally and as templates with typed slots.

As templates, "Mary Ann walks 2.5 km" and "Bo walks twelve miles" both become NAME walks NUMBER UNIT.
Both representations ignore case, punctuation and whitespace.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np

from meterhouse.llm.arrays import SpanHasher, run_start_mask

WORD, NUMBER, NAME, UNIT = range(4)

# English number words.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand
    million billion trillion dozen half twice thrice
"""
# Units of length, area, volume, mass, time, currency and more. Each also matches with a plural "s" suffix.
UNIT_WORDS = """
    mm cm km millimeter millimetre centimeter centimetre meter metre kilometer kilometre inch inches ft foot
    feet yd yard mile acre hectare ml liter litre cup pint quart gallon mg kg gram kilogram oz ounce lb pound
    ton tonne sec second min minute hr hour day week month year cent dollar euro yen rupee usd eur mph kph
    degree celsius fahrenheit percent watt volt joule calorie byte kb mb gb
"""
# Single letters that are treated as units only directly after a number.
UNIT_LETTERS = "m g l s h"
# English words that are not names, although they are often capitalised at the start of a sentence.
COMMON_WORDS = """
    a after all an and are as at before but by calculate can compute determine did do does each every explain
    find for from give given he her his how i if in is it its last let many next no now of on or she since so
    solve some suppose that the their then there these they this to today we what when where which while who
    why with write yesterday you
"""

_BLANK, _LETTER, _DIGIT, _IDEOGRAPH, _UNIT_SIGN = range(5)
# Nearly all characters beyond the first two Unicode planes are ideographs, so they share the last entry.
_CHAR_TABLE_SIZE = 0x20001


@dataclass(frozen=True)
class TokenizedBatch:
    """The concatenated tokens of a batch of texts.

    ``symbols`` holds the match keys: a word's hash or a slot's type. ``values`` holds the hash of each
    slot's value, and 0 for words. ``bounds`` holds each text's start offset, followed by the total token count.
    """

    symbols: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def text_at(self, token_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each of the given tokens."""
        return np.searchsorted(self.bounds, token_indices, "right") - 1


def read(texts: Sequence[str]) -> tuple[TokenizedBatch, TokenizedBatch]:
    """Tokenize ``texts`` and return their literal and template representations."""
    code_points, kinds, starts, ends, hashes = _tokens("\n".join(texts))
    bounds = np.searchsorted(starts, np.cumsum([0, *(len(text) + 1 for text in texts)]))
    literal = TokenizedBatch(hashes, np.zeros(len(hashes), np.uint64), bounds)

    first_chars = code_points[starts]
    first_kinds = kinds[starts]
    types = np.where(
        _build_char_tables()[1].take(first_chars, mode="clip") != 0, NAME, WORD
    )
    types[first_kinds == _DIGIT] = NUMBER
    types[first_kinds == _UNIT_SIGN] = UNIT
    lexicon_hashes, lexicon_types, needs_number = _build_lexicon()
    buckets = (hashes % np.uint64(len(lexicon_hashes))).view(np.int64)
    matches = np.flatnonzero(lexicon_hashes[buckets] == hashes)
    follows_number = np.append(False, types == NUMBER)
    follows_number[bounds] = False
    matches = matches[~needs_number[buckets[matches]] | follows_number[matches]]
    types[matches] = lexicon_types[buckets[matches]]

    # Merge adjacent slots of the same type separated by a single space or hyphen, as in "twenty-five".
    is_continuation = np.zeros(len(types) + 1, bool)
    is_continuation[1:-1] = (
        (types[1:] == types[:-1]) & (types[1:] != WORD) & (starts[1:] - ends[:-1] == 1)
    )
    is_continuation[bounds] = False
    group_starts = np.flatnonzero(~is_continuation[:-1])
    types = types[group_starts]
    merged = np.add.reduceat(hashes, group_starts)
    is_word = types == WORD
    symbols = np.where(is_word, merged, types.astype(np.uint64))
    values = np.where(is_word, np.uint64(0), merged)
    return literal, TokenizedBatch(
        symbols, values, np.searchsorted(group_starts, bounds)
    )


def _tokens(text: str) -> tuple[np.ndarray, ...]:
    """Return a text's code points and their kinds, plus each token's start, end and case-insensitive hash."""
    kind_table, lowercase_masks = _build_char_tables()
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    kinds = kind_table.take(code_points, mode="clip")
    between_digits = np.flatnonzero((kinds[:-2] == _DIGIT) & (kinds[2:] == _DIGIT)) + 1
    kinds[
        between_digits[
            (code_points[between_digits] == ord("."))
            | (code_points[between_digits] == ord(","))
        ]
    ] = _DIGIT
    run_starts = np.flatnonzero(run_start_mask(kinds) | (kinds >= _IDEOGRAPH))
    token_runs = np.flatnonzero(kinds[run_starts] != _BLANK)
    starts = run_starts[token_runs]
    ends = np.append(run_starts, len(code_points))[token_runs + 1]
    return (
        code_points,
        kinds,
        starts,
        ends,
        SpanHasher(code_points ^ lowercase_masks.take(code_points, mode="clip")).spans(
            starts, ends
        ),
    )


@cache
def _build_char_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables of each code point's kind and the XOR mask that lower-cases it."""

    def classify_char(char: str) -> int:
        category = unicodedata.category(char)
        if category[0] in "LM":
            return _IDEOGRAPH if unicodedata.east_asian_width(char) == "W" else _LETTER
        if category[0] == "N":
            return _DIGIT
        return _UNIT_SIGN if category == "Sc" or char in "%°" else _BLANK

    chars = list(map(chr, range(_CHAR_TABLE_SIZE)))
    lowercase_masks = [ord(char) ^ ord(char.lower()[0]) for char in chars]
    return np.array(list(map(classify_char, chars)), np.uint8), np.array(
        lowercase_masks, np.uint32
    )


@cache
def _build_lexicon() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build a perfect hash table of each lexicon word's hash, its type and whether it must follow a number."""
    types = dict.fromkeys(COMMON_WORDS.split(), WORD) | dict.fromkeys(
        NUMBER_WORDS.split(), NUMBER
    )
    types |= {
        word + suffix: UNIT for word in UNIT_WORDS.split() for suffix in ("", "s")
    }
    types |= dict.fromkeys(UNIT_LETTERS.split(), UNIT)
    hashes = _tokens(" ".join(types))[-1]
    size = 1 << 15
    while len(np.unique(hashes % np.uint64(size))) < len(hashes):
        size += 1
    buckets = hashes % np.uint64(size)
    lexicon_hashes = np.zeros(size, np.uint64)
    lexicon_types = np.zeros(size, np.uint8)
    needs_number = np.zeros(size, bool)
    lexicon_hashes[buckets], lexicon_types[buckets] = hashes, list(types.values())
    needs_number[buckets] = [word in UNIT_LETTERS.split() for word in types]
    return lexicon_hashes, lexicon_types, needs_number
