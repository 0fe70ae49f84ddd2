"""Exact substring deduplication across a corpus, using suffix sorting with bucket pointer refinement.

A *window* is the first ``min_bytes`` of a suffix. Sorting all windows across a cluster would shuffle many
times the corpus size, so they are first grouped into q-gram buckets that Spark can count cheaply. The bucket
key is the window's *anchor* (its minimizer): the q-gram with the smallest hash. Equal windows have equal
anchors, and adjacent windows usually share one, so a whole *segment* of windows is shuffled as one row. A
singleton bucket has no duplicates. The other buckets are refined in parallel to a depth of ``min_bytes``.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.errors import ConfigurationError
from meterhouse.llm.arrays import (
    SpanHasher,
    run_start_mask,
    find_true_runs,
    sliding_minimum,
)
from meterhouse.llm.frames import (
    DOCUMENT_KEY,
    document_key,
    let,
    pack_rows,
    store,
    unpack_rows,
)
from meterhouse.llm.tasks import make_batch_udf, map_batches

# A sort key packs two bucket pointers and a position, which limits one refinement to 2**21 bytes. That must
# fit a shard, a batch that overshoots it, and the largest bucket that is not refined by a Spark shuffle.
_POSITION_BITS = 21
_POSITION_MASK = (1 << _POSITION_BITS) - 1
_SHARD_BYTES = 1 << 17
_BUCKET_BYTES = 1 << 20
_FIRST_GRAM_BYTES = 5
_WINDOWS_PER_BATCH = 1 << 16

_RANGE_SCHEMA = "id_hash long, text_hash long, start int, windows int"


def remove_repeated_substrings(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_bytes: int = 200,
) -> DataFrame:
    """Add ``removed_spans``, the duplicated ranges of each text's UTF-8 bytes, and ``kept``, the remaining bytes.

    A byte is removed if it lies in a substring of ``min_bytes`` that also occurs elsewhere, in the same text
    or another. All occurrences are removed, even overlapping ones, and substrings never cross texts. Spans are
    maximal byte ranges with exclusive ends. ``kept`` is binary, since a span may end inside a character.

    Null texts are treated as empty, short texts are unchanged, and long texts are searched in full. Duplicate
    rows count as repeats, and ids may be null or non-unique. Every row is returned with its other columns,
    except those overwritten by an output column of the same name. Empty input returns no rows.
    """
    if not 1 <= min_bytes <= _SHARD_BYTES // 2:
        raise ConfigurationError(f"min_bytes must be from 1 to {_SHARD_BYTES // 2}")
    packed = pack_rows(docs, *document_key(id_col, text_col))
    content = (
        F.coalesce(F.col("row")[text_col].cast("string"), F.lit(""))
        .cast("binary")
        .alias("content")
    )
    texts = packed.select(*DOCUMENT_KEY, content)

    candidates = _segments_in_shared_buckets(texts, min_bytes)
    unique_windows = _find_unique_windows(
        texts.join(candidates, DOCUMENT_KEY), min_bytes
    )

    remove_spans_udf = make_batch_udf(
        docs.sparkSession,
        lambda rows: [
            _remove_repeated_spans(**row, min_bytes=min_bytes) if row else None
            for row in rows
        ],
        "removed_spans array<struct<start: int, end: int>>, kept binary",
    )
    candidate_ranges = F.transform(
        "segments", lambda segment: segment.dropFields("anchor", "crowded")
    )
    udf_input = F.when(
        F.col("segments").isNotNull(),
        F.struct(content, candidate_ranges.alias("suspected"), "cleared"),
    )
    joined = packed.join(candidates, DOCUMENT_KEY, "left").join(
        unique_windows, DOCUMENT_KEY, "left"
    )
    empty_spans = F.array().cast("array<struct<start: int, end: int>>")
    output_columns = {
        "removed_spans": F.coalesce("cut.removed_spans", empty_spans),
        "kept": F.coalesce("cut.kept", content),
    }
    return unpack_rows(
        joined.withColumn("cut", remove_spans_udf(udf_input)), output_columns
    )


def refine_buckets(
    content: np.ndarray, suffix_lengths: np.ndarray, depth: int
) -> np.ndarray:
    """Sort the suffixes of ``content`` by their first ``depth`` bytes and return each suffix's bucket pointer.

    ``suffix_lengths`` is the number of bytes from each position to the end of its text. For suffixes of at
    least ``depth`` bytes, the pointer is the start of the suffix's bucket in the suffix array: equal prefixes
    have equal pointers, and other pointers follow the prefixes' sort order.

    Suffixes are first bucketed by a short q-gram. If all suffixes in a bucket share ``prefix_len`` bytes, sorting
    them by the pointers ``prefix_len`` bytes later doubles the sorted prefix length. Pointers are updated in
    place, each pass reads those of the previous pass, and singleton buckets need no further refinement.
    """
    prefix_len = min(_FIRST_GRAM_BYTES, depth)
    suffixes = np.flatnonzero(suffix_lengths >= prefix_len)
    grams = np.zeros(len(suffixes), np.int64)
    for offset in range(prefix_len):
        grams = grams << 8 | content[suffixes + offset]
    grams, suffixes = _sort_by(grams, suffixes)
    pointers = np.zeros(len(content), np.int64)
    is_bucket_start = run_start_mask(grams)
    pointers[suffixes] = _run_starts(is_bucket_start)

    while prefix_len < depth:
        offset = min(prefix_len, depth - prefix_len)
        prefix_len += offset
        is_singleton = is_bucket_start & np.roll(is_bucket_start, -1)
        suffixes = suffixes[~is_singleton & (suffix_lengths[suffixes] >= prefix_len)]
        keys, suffixes = _sort_by(
            pointers[suffixes] << _POSITION_BITS | pointers[suffixes + offset], suffixes
        )
        buckets = keys >> _POSITION_BITS
        is_bucket_start = run_start_mask(keys)
        pointers[suffixes] = (
            buckets
            + _run_starts(is_bucket_start)
            - _run_starts(run_start_mask(buckets))
        )
    return pointers


def _segments_in_shared_buckets(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Return each document's ``segments`` whose anchor occurs more than once, without shuffling any text."""
    segments = store(
        map_batches(
            texts,
            partial(_generate_segments, min_bytes=min_bytes),
            f"{_RANGE_SCHEMA}, anchor long, seen int",
        )
    )
    shared_anchors = (
        segments.groupBy("anchor")
        .agg(F.sum("seen").alias("seen"))
        .filter(F.col("seen") > 1)
        .select(
            "anchor", (F.col("seen") * 2 * min_bytes > _BUCKET_BYTES).alias("crowded")
        )
    )
    return store(
        segments.join(store(shared_anchors), "anchor")
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.collect_set(F.struct("start", "windows", "anchor", "crowded")).alias(
                "segments"
            )
        )
    )


def _find_unique_windows(candidates: DataFrame, min_bytes: int) -> DataFrame:
    """Return each document's ranges of candidate windows that occur only once, in the ``cleared`` column."""

    def add_segment_bytes(content: Column) -> Column:
        return F.transform(
            "segments",
            lambda segment: segment.withField(
                "bytes",
                F.substring(
                    content, segment.start + 1, segment.windows + min_bytes - 1
                ),
            ),
        )

    # Deduplicate segments before sorting. A segment's location is only used if it has a single copy.
    location_aggs = [F.min(name).alias(name) for name in (*DOCUMENT_KEY, "start")]
    distinct_segments = store(
        candidates.select(
            *DOCUMENT_KEY, F.inline(let(F.col("content"), add_segment_bytes))
        )
        .groupBy("anchor", "crowded", "bytes")
        .agg(F.count("*").alias("copies"), *location_aggs)
    )
    partitioned = (
        distinct_segments.filter(~F.col("crowded"))
        .repartition("anchor")
        .sortWithinPartitions("anchor")
    )
    refined_in_task = map_batches(
        partitioned,
        partial(_refine_shards, min_bytes=min_bytes),
        _RANGE_SCHEMA,
        _SHARD_BYTES,
    )

    # Buckets too large for one task are refined by a shuffle, keyed on the hashes of each window's two halves.
    gram_bytes = _anchor_bytes(min_bytes)
    half_hashes = [
        F.xxhash64(F.substring("bytes", F.col("offset") + start + 1, gram_bytes))
        for start in (0, min_bytes - gram_bytes)
    ]
    refined_by_shuffle = (
        distinct_segments.filter("crowded")
        .withColumn(
            "offset", F.explode(F.sequence(F.lit(0), F.length("bytes") - min_bytes))
        )
        .withColumn("start", F.col("start") + F.col("offset"))
        .groupBy("anchor", half_hashes[0].alias("head"), half_hashes[1].alias("tail"))
        .agg(F.sum("copies").alias("copies"), *location_aggs)
        .filter(F.col("copies") == 1)
        .select(*DOCUMENT_KEY, "start", F.lit(1).alias("windows"))
    )
    ranges = F.collect_list(F.struct("start", "windows")).alias("cleared")
    return store(
        refined_in_task.unionByName(refined_by_shuffle)
        .groupBy(*DOCUMENT_KEY)
        .agg(ranges)
    )


def _anchor_bytes(min_bytes: int) -> int:
    return (min_bytes + 1) // 2


def _generate_segments(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[dict]:
    """Split each text into segments of consecutive windows that share an anchor."""
    gram_bytes = _anchor_bytes(min_bytes)
    grams_per_window = min_bytes - gram_bytes + 1
    for batch in batches:
        content, bounds = _flatten_binary_column(batch["content"])
        for chunk_start in range(0, len(content) - min_bytes + 1, _WINDOWS_PER_BATCH):
            hashes = (
                SpanHasher(
                    content[
                        chunk_start : chunk_start + _WINDOWS_PER_BATCH + min_bytes - 1
                    ]
                )
                .windows(gram_bytes)
                .view(np.int64)
            )
            anchors = sliding_minimum(hashes, grams_per_window)
            is_segment_start = run_start_mask(anchors)
            split_points = (
                np.concatenate([bounds, bounds - min_bytes + 1]) - chunk_start
            )
            is_segment_start[
                split_points[(split_points >= 0) & (split_points < len(anchors))]
            ] = True
            # Cap segments at grams_per_window windows. Only periodic text keeps the same anchor for longer.
            starts = np.flatnonzero(is_segment_start)
            lengths = np.diff(starts, append=len(anchors))
            for start, length in zip(
                starts[lengths > grams_per_window], lengths[lengths > grams_per_window]
            ):
                is_segment_start[start : start + length : grams_per_window] = True

            starts = np.flatnonzero(is_segment_start)
            lengths = np.diff(starts, append=len(anchors))
            # Two windows in the same segment can be equal only if they start with the same q-gram.
            sorted_keys = np.sort(
                hashes[: len(anchors)] << _POSITION_BITS
                | np.repeat(np.arange(len(starts)), lengths)
            )
            occurrences = np.ones(len(starts), np.int32)
            occurrences[sorted_keys[~run_start_mask(sorted_keys)] & _POSITION_MASK] = 2

            rows = np.searchsorted(bounds, chunk_start + starts, "right") - 1
            in_bounds = chunk_start + starts + min_bytes <= bounds[rows + 1]
            yield {
                **{name: batch[name].take(rows[in_bounds]) for name in DOCUMENT_KEY},
                "start": (chunk_start + starts - bounds[rows])[in_bounds],
                "windows": lengths[in_bounds],
                "anchor": anchors[starts[in_bounds]],
                "seen": occurrences[in_bounds],
            }


def _refine_shards(batches: Iterator[pa.RecordBatch], min_bytes: int) -> Iterator[dict]:
    """Yield the ranges of windows that are unique after refinement. Input segments must be sorted by anchor."""
    for shard in _rebatch_by_anchor(batches):
        copies = shard["copies"].to_numpy()
        buckets = np.cumsum(run_start_mask(shard["anchor"].to_numpy()))
        shard = shard.filter(np.bincount(buckets, copies == 1)[buckets] > 0)
        content, bounds = _flatten_binary_column(shard["bytes"])
        byte_to_row = np.repeat(np.arange(len(shard)), np.diff(bounds))
        suffix_lengths = bounds[byte_to_row + 1] - np.arange(len(content))
        windows = np.flatnonzero(suffix_lengths >= min_bytes)
        pointers = refine_buckets(content, suffix_lengths, min_bytes)[windows]
        unique = windows[
            np.bincount(pointers, shard["copies"].to_numpy()[byte_to_row[windows]])[
                pointers
            ]
            == 1
        ]

        range_starts = np.flatnonzero(
            run_start_mask(unique - np.arange(len(unique)))
            | run_start_mask(byte_to_row[unique])
        )
        rows = byte_to_row[unique[range_starts]]
        yield {
            **{name: shard[name].take(rows) for name in DOCUMENT_KEY},
            "start": shard["start"].to_numpy()[rows]
            + unique[range_starts]
            - bounds[rows],
            "windows": np.diff(range_starts, append=len(unique)),
        }


def _rebatch_by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Realign batch boundaries so that rows with the same anchor stay in one batch."""
    pending = None
    for batch in batches:
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        anchors = pending["anchor"].to_numpy()
        if split_index := int(np.searchsorted(anchors, anchors[-1])):
            yield pending.slice(0, split_index)
            pending = pending.slice(split_index)
    if pending is not None:
        yield pending


def _remove_repeated_spans(
    content: bytes, suspected: list[dict], cleared: list[dict] | None, min_bytes: int
) -> tuple[list, bytes]:
    """Return the spans covered by a text's repeated windows, and the bytes outside those spans."""
    repeated = np.zeros(len(content), bool)
    for ranges, is_repeated in ((suspected, True), (cleared or [], False)):
        for window_range in ranges:
            repeated[
                window_range["start"] : window_range["start"] + window_range["windows"]
            ] = is_repeated
    removed = np.zeros(len(content), bool)
    for start, end in zip(*find_true_runs(repeated)):
        removed[start : end + min_bytes - 1] = True
    starts, ends = find_true_runs(removed)
    return (
        list(zip(starts.tolist(), ends.tolist())),
        np.frombuffer(content, np.uint8)[~removed].tobytes(),
    )


def _flatten_binary_column(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a binary column's concatenated bytes and its value offsets, which end with the total length."""
    items = values.to_pylist()
    return np.frombuffer(b"".join(items), np.uint8), np.cumsum([0, *map(len, items)])


def _sort_by(keys: np.ndarray, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    sorted_keys = np.sort(keys << _POSITION_BITS | positions)
    return sorted_keys >> _POSITION_BITS, sorted_keys & _POSITION_MASK


def _run_starts(is_run_start: np.ndarray) -> np.ndarray:
    starts = np.flatnonzero(is_run_start)
    return np.repeat(starts, np.diff(starts, append=len(is_run_start)))
