"""Detect benchmark contamination in a corpus, including items whose numbers, names or units were changed.

Documents and items are split into sliding token windows, in both literal and template form, and joined on
the window hash. A bounded-size Bloom filter removes nearly all corpus windows before the join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.errors import ConfigurationError
from meterhouse.llm import templates
from meterhouse.llm.arrays import SpanHasher
from meterhouse.llm.frames import (
    DOCUMENT_KEY,
    column,
    document_key,
    pack_rows,
    store,
    sanitize_text,
    unpack_rows,
)
from meterhouse.llm.tasks import map_batches
from meterhouse.operators.joins import broadcast_if_small

_WINDOW_SCHEMA = (
    "template boolean, hash long, position int, tokens int, slots array<long>"
)
_MAX_BLOOM_FILTER_WORDS = 1 << 22
_TEXT_BYTES_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for deciding whether a benchmark item has leaked into a document.

    A leak is either a single passage of ``verbatim_tokens`` literal tokens, or matching windows that cover
    ``min_coverage`` of the item. A template-only match counts if its consistency is at least
    ``min_consistency``. Consistency is the number of distinct slot values in the item's passage divided by
    the number of distinct replacement pairs; it is 1 when each value always has the same replacement.
    """

    window_tokens: int = 8
    verbatim_tokens: int = 13
    min_coverage: float = 0.5
    min_consistency: float = 0.8
    min_item_tokens: int = 5

    def __post_init__(self) -> None:
        if not 1 <= self.min_item_tokens <= self.window_tokens:
            raise ConfigurationError("min_item_tokens must be from 1 to window_tokens")


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Add a ``contaminated`` flag and a ``leaks`` array of (``item_id``, ``reparameterised``, ``coverage``).

    The full text of each document is searched. Items shorter than a window must match in full. Items with
    fewer than ``rule.min_item_tokens`` tokens, including null and empty ones, are ignored as too generic.
    Items are deduplicated by text, keeping the smallest id. Null and empty documents are never flagged, and
    an empty benchmark flags nothing.

    All input rows are returned, including duplicates and null ids; empty input returns no rows. Input
    columns are preserved unless an output column has the same name.
    """
    items_df = store(
        benchmark_df.groupBy(sanitize_text(item_text_col).alias("text"))
        .agg(F.min(column(item_id_col)).alias("item_id"))
        .withColumn("item", F.xxhash64("text"))
    )
    index_df = store(_item_windows(items_df, rule))
    candidates_df = _document_windows(
        docs_df.select(
            *document_key(id_col, text_col), sanitize_text(text_col).alias("text")
        ),
        index_df,
    )
    leak = F.struct("item_id", "reparameterised", "coverage")
    leaks_df = store(
        _aggregate_leaks(candidates_df, index_df, rule)
        .join(items_df.select("item", "item_id"), "item")
        .groupBy(*DOCUMENT_KEY)
        .agg(F.sort_array(F.collect_list(leak)).alias("leaks"))
    )
    joined_df = pack_rows(docs_df, *document_key(id_col, text_col)).join(
        broadcast_if_small(leaks_df), DOCUMENT_KEY, "left"
    )
    empty_leaks = F.array().cast(leaks_df.schema["leaks"].dataType)
    return unpack_rows(
        joined_df,
        {
            "contaminated": F.col("leaks").isNotNull(),
            "leaks": F.coalesce("leaks", empty_leaks),
        },
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    **column_options: str,
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination` and return the rest unchanged."""
    default_columns = {"id_col": "doc_id", "text_col": "text"}
    packed_df = pack_rows(
        docs_df,
        *(
            column(column_options.pop(option, name)).alias(name)
            for option, name in default_columns.items()
        ),
    )
    return unpack_rows(
        find_contamination(packed_df, benchmark_df, rule, **column_options).filter(
            ~F.col("contaminated")
        )
    )


def _item_windows(items_df: DataFrame, rule: ContaminationRule) -> DataFrame:
    """Return each item's token windows, excluding templates that are mostly slots and would match any tabular text."""

    def is_indexable(
        tokenized: templates.TokenizedBatch, hashes: np.ndarray, width: int
    ) -> np.ndarray:
        starts = np.arange(len(hashes))
        slot_prefix_sums = np.concatenate([[0], np.cumsum(tokenized.values != 0)])
        matches_width = (
            np.minimum(np.diff(tokenized.bounds), rule.window_tokens)[
                tokenized.text_at(starts)
            ]
            == width
        )
        return matches_width & (
            2 * (slot_prefix_sums[starts + width] - slot_prefix_sums[starts]) <= width
        )

    widths = range(rule.min_item_tokens, rule.window_tokens + 1)
    return map_batches(
        items_df.select("item", "text"),
        lambda batches: _generate_windows(batches, widths, is_indexable),
        f"item long, {_WINDOW_SCHEMA}",
    )


def _document_windows(texts_df: DataFrame, index_df: DataFrame) -> DataFrame:
    """Return the windows of ``texts_df`` that pass a Bloom filter built from ``index_df``.

    The result contains every true match and a few false positives. The high bits of a hash select one
    64-bit word of the filter, and the low bits select two bits within that word.
    """
    num_windows, widths = index_df.agg(
        F.count("*"), F.collect_set(F.size("slots"))
    ).first()
    num_words = min(1 << (2 * num_windows).bit_length(), _MAX_BLOOM_FILTER_WORDS)
    bit_mask = F.expr(
        "shiftleft(1L, int(hash & 63)) | shiftleft(1L, int(shiftright(hash, 6) & 63))"
    )
    nonzero_words = (
        index_df.groupBy(F.shiftright("hash", 32).bitwiseAND(num_words - 1))
        .agg(F.bit_or(bit_mask))
        .toArrow()
    )
    bloom_filter = np.zeros(num_words, np.int64)
    bloom_filter[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
    broadcast_filter = texts_df.sparkSession.sparkContext.broadcast(bloom_filter)

    def passes_bloom_filter(
        tokenized: templates.TokenizedBatch, hashes: np.ndarray, width: int
    ) -> np.ndarray:
        filter_words = broadcast_filter.value[hashes >> 32 & num_words - 1]
        return (
            filter_words >> (hashes & 63) & filter_words >> (hashes >> 6 & 63) & 1
        ).astype(bool)

    schema = f"id_hash long, text_hash long, {_WINDOW_SCHEMA}"
    return map_batches(
        texts_df,
        lambda batches: _generate_windows(batches, widths, passes_bloom_filter),
        schema,
        _TEXT_BYTES_PER_BATCH,
    )


def _generate_windows(
    batches: Iterator[pa.RecordBatch], widths: Sequence[int], predicate: Callable
) -> Iterator[dict]:
    """Yield the literal and template windows that satisfy ``predicate``, with their source row's other columns."""
    for batch in batches:
        for is_template, tokenized in enumerate(
            templates.read(batch["text"].to_pylist())
        ):
            hasher = SpanHasher(tokenized.symbols)
            for width in widths:
                hashes = hasher.windows(width).view(np.int64)
                starts = np.flatnonzero(predicate(tokenized, hashes, width))
                starts = starts[
                    tokenized.text_at(starts) == tokenized.text_at(starts + width - 1)
                ]
                row_indices = tokenized.text_at(starts)
                slots = (
                    tokenized.values[starts[:, None] + np.arange(width)]
                    .view(np.int64)
                    .ravel()
                )
                yield {
                    **{
                        name: batch[name].take(row_indices)
                        for name in batch.schema.names
                        if name != "text"
                    },
                    "template": np.full(len(starts), bool(is_template)),
                    "hash": hashes[starts],
                    "position": starts - tokenized.bounds[row_indices],
                    "tokens": np.diff(tokenized.bounds)[row_indices],
                    "slots": pa.ListArray.from_arrays(
                        np.arange(len(starts) + 1) * width, slots
                    ),
                }


def _aggregate_leaks(
    candidates_df: DataFrame, index_df: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Return one row per document and leaked ``item``.

    Matching windows with the same offset between their document and item positions form a passage. Each
    passage only collects sets of the item's positions or slots, so its size is bounded by the item's length.
    """

    def collect_distinct_elements(arrays: Column) -> Column:
        return F.array_distinct(F.flatten(F.collect_set(arrays)))

    item_position = F.col("known.position")
    slot_pairs = F.zip_with(
        "known.slots",
        "hit.slots",
        lambda old, new: F.struct(old.alias("old"), new.alias("new")),
    )
    passages_df = (
        candidates_df.alias("hit")
        .join(broadcast_if_small(index_df).alias("known"), ["template", "hash"])
        .groupBy(
            *DOCUMENT_KEY,
            "item",
            "template",
            "known.tokens",
            (F.col("hit.position") - item_position).alias("shift"),
        )
        .agg(
            collect_distinct_elements(
                F.sequence(item_position, item_position + F.size("known.slots") - 1)
            ).alias("covered"),
            collect_distinct_elements(
                F.filter(slot_pairs, lambda pair: pair.old != 0)
            ).alias("replacements"),
        )
    )
    is_consistent = F.size(
        F.array_distinct("replacements.old")
    ) >= rule.min_consistency * F.size("replacements")
    return (
        passages_df.filter(is_consistent)
        .groupBy(*DOCUMENT_KEY, "item", "template", "tokens")
        .agg(
            (
                F.size(collect_distinct_elements(F.col("covered"))) / F.col("tokens")
            ).alias("coverage"),
            (
                ~F.col("template") & (F.max(F.size("covered")) >= rule.verbatim_tokens)
            ).alias("quoted"),
            F.bool_or(
                F.exists("replacements", lambda pair: pair.old != pair.new)
            ).alias("changed"),
        )
        .filter(F.col("quoted") | (F.col("coverage") >= rule.min_coverage))
        .groupBy(*DOCUMENT_KEY, "item")
        .agg(
            F.bool_or("changed").alias("reparameterised"),
            F.max("coverage").alias("coverage"),
        )
    )
