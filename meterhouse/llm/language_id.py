"""Compression-based language identification: predict the language whose dictionary compresses a text best."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from functools import cached_property

import regex
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.errors import ConfigurationError
from meterhouse.llm.frames import column, store, sanitize_text
from meterhouse.llm.tasks import add_computed_columns

UNDETERMINED = "und"

_LETTER = regex.compile(r"\p{L}")
_ASCII_NON_LETTERS_TO_SPACES = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)
_SNIPPET_CHARS = 256
# The lowest level at which zstandard compares several candidate matches before choosing one (lazy matching).
_COMPRESSION_LEVEL = 6
# Compress in blocks; otherwise a long text would mostly match against itself instead of the dictionary.
_BLOCK_BYTES = 4096
# zstandard leaves a block uncompressed if the savings are too small, so short texts would tie without padding.
_COMPRESSIBLE_PADDING = bytes(64)


@dataclass(frozen=True)
class LanguageDictionaries:
    """One raw-content zstandard dictionary per language, each a sample of words in that language."""

    samples: dict[str, bytes]

    def classify(self, text: str) -> tuple[str, float]:
        """Return the language that compresses ``text`` best and its relative size reduction over the runner-up."""
        if not self.samples or not _LETTER.search(text):
            return UNDETERMINED, 0.0
        if len(self.samples) == 1:
            return next(iter(self.samples)), 1.0
        words = _words(text)
        blocks = [
            words[offset : offset + _BLOCK_BYTES] + _COMPRESSIBLE_PADDING
            for offset in range(0, len(words), _BLOCK_BYTES)
        ]
        sizes = (
            (sum(map(len, map(compressor.compress, blocks))), name)
            for name, compressor in self._compressors.items()
        )
        (best_size, language), (runner_up_size, _) = sorted(sizes)[:2]
        return language, 1 - best_size / runner_up_size

    def __getstate__(self) -> dict:
        return {"samples": self.samples}

    @cached_property
    def _compressors(self) -> dict[str, zstandard.ZstdCompressor]:
        return {
            language: _build_compressor(sample)
            for language, sample in self.samples.items()
        }


def fit_language_dictionaries(
    labelled_df: DataFrame,
    *,
    text_col: str = "text",
    language_col: str = "lang",
    sample_texts: int = 512,
    excerpt_chars: int = 2048,
    dictionary_bytes: int = 1 << 17,
    max_languages: int = 256,
) -> LanguageDictionaries:
    """Build each language's dictionary from up to ``sample_texts`` distinct texts, using one excerpt per text.

    Texts and excerpts are sampled by text hash, so the result is independent of duplicates, ids and row
    order. Rows with a null language or no letters are skipped. To bound the model size, more than
    ``max_languages`` distinct labels raises ``ConfigurationError``.
    """
    text_hash = F.xxhash64("text")
    offset = F.pmod(
        F.shiftright(text_hash, 32),
        F.greatest(F.length("text") - excerpt_chars + 1, F.lit(1)),
    )
    excerpt = F.substring("text", (offset + 1).cast("int"), excerpt_chars)
    sample_df = store(
        labelled_df.select(
            column(language_col).cast("string").alias("language"),
            sanitize_text(text_col).alias("text"),
        )
        .filter(F.col("language").isNotNull() & F.col("text").rlike(_LETTER.pattern))
        .select("language", text_hash.alias("digest"), excerpt.alias("excerpt"))
        .groupBy("language", F.pmod("digest", F.lit(sample_texts)).alias("slot"))
        .agg(F.min_by("excerpt", "digest").alias("excerpt"))
    )
    if sample_df.select("language").distinct().count() > max_languages:
        raise ConfigurationError(
            f"{language_col} holds more than max_languages={max_languages} values"
        )
    excerpts = defaultdict(list)
    for language, _, text in sorted(sample_df.collect()):
        excerpts[language].append(text)
    return LanguageDictionaries(
        {
            name: _interleave_snippets(texts)[:dictionary_bytes]
            for name, texts in excerpts.items()
        }
    )


def identify_languages(
    docs_df: DataFrame,
    dictionaries: LanguageDictionaries,
    *,
    text_col: str = "text",
    min_margin: float = 0.01,
) -> DataFrame:
    """Classify each text and add ``lang_pred``, ``score`` and ``rejected``, in a single pass with no shuffle.

    ``score`` (0 to 1) is the margin of the best dictionary over the second best. Texts scoring below
    ``min_margin`` are marked as rejected but keep their predicted language. Ties resolve to the first
    language alphabetically, with score 0. Texts that are null, empty or have no letters are labelled ``und``
    and rejected, as are all texts if the model has no languages. A single-language model predicts that
    language with score 1.

    Long texts are scored across all their blocks. All input rows are returned, including duplicates; empty
    input returns no rows. Output columns overwrite input columns with the same name.
    """
    broadcast_dictionaries = docs_df.sparkSession.sparkContext.broadcast(dictionaries)

    def classify_batch(texts: list[str]) -> list[tuple]:
        predictions = map(broadcast_dictionaries.value.classify, texts)
        return [
            (language, margin, language == UNDETERMINED or margin < min_margin)
            for language, margin in predictions
        ]

    return add_computed_columns(
        docs_df,
        sanitize_text(text_col),
        classify_batch,
        "lang_pred string, score double, rejected boolean",
    )


def _words(text: str) -> bytes:
    """Return lowercase, space-separated words without ASCII digits or punctuation, which carry no language signal."""
    return b" %s " % b" ".join(
        text.lower().encode().translate(_ASCII_NON_LETTERS_TO_SPACES).split()
    )


def _interleave_snippets(texts: list[str]) -> bytes:
    """Interleave snippets round-robin so that a truncated dictionary still samples every text."""
    starts = range(0, max(map(len, texts)), _SNIPPET_CHARS)
    snippets = (
        text[start : start + _SNIPPET_CHARS] for start in starts for text in texts
    )
    return _words(" ".join(snippets))


def _build_compressor(sample: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL,
        source_size=_BLOCK_BYTES,
        dict_size=len(sample),
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(sample, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)
