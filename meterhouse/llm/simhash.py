"""Near-duplicate detection with SimHash, using blocking to find fingerprints within a small Hamming distance."""

from __future__ import annotations

import math
from itertools import combinations, islice, repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.errors import ConfigurationError
from meterhouse.llm import components
from meterhouse.llm.frames import (
    DOCUMENT_KEY,
    column,
    document_key,
    pack_rows,
    store,
    sanitize_text,
    unpack_rows,
)
from meterhouse.llm.tasks import make_batch_udf
from meterhouse.operators.joins import broadcast_if_small

HASH_SEED = 42
MAX_DISTANCE = 8

_VOTES_PER_BATCH = 65_535


def group_near_duplicates(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
) -> DataFrame:
    """Return the ``doc_id``, 64-bit ``fingerprint`` and ``component_id`` for each row of ``docs``.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits, and each connected
    component is labelled with its smallest id. The search is exact, and identical fingerprints are never paired.

    Texts are not truncated. A text with fewer than ``shingle_words`` words is a single shingle; a null or
    blank text gets fingerprint 0, which is matched like any other. A bit with tied votes is 0. ``component_id``
    is null only if every id in the component is null. Rows with duplicate ids are fingerprinted independently.
    Other columns are ignored, and empty input returns no rows.
    """
    fingerprinted, assignments = _build_components(
        docs, id_col, text_col, shingle_words, max_distance
    )
    labelled = fingerprinted.join(assignments, "fingerprint")
    return labelled.select(
        "doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
) -> DataFrame:
    """Keep exactly one row per connected component, choosing the smallest id and preserving all columns."""
    _, assignments = _build_components(
        docs, id_col, text_col, shingle_words, max_distance
    )
    representatives = (
        assignments.filter(F.col("fingerprint") == F.col("root"))
        .select("leader.*")
        .select(*DOCUMENT_KEY)
    )
    distinct_docs = pack_rows(docs, *document_key(id_col, text_col)).dropDuplicates(
        DOCUMENT_KEY
    )
    return unpack_rows(distinct_docs.join(representatives, DOCUMENT_KEY, "left_semi"))


def fingerprint(text: str, shingle_words: int) -> int:
    """Return a text's SimHash as a signed integer: the bits set in more than half of its shingle hashes.

    Only A to Z are lower-cased, and words are split on ASCII whitespace only.
    """
    words = text.encode().lower().split()
    shingles = zip(
        *(islice(words, start, None) for start in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
    )
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VOTES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _VOTES_PER_BATCH].view(np.uint8))
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * votes > len(hashes)).view("<i8")[0])


def find_hamming_pairs(
    fingerprints: DataFrame, max_distance: int, max_bucket_rows: int = 256
) -> DataFrame:
    """Return every pair ``a < b`` of the distinct ``fingerprint`` values within ``max_distance`` bits, at least once.

    When split into ``max_distance + m`` blocks, two such fingerprints match on at least ``m`` blocks, so they
    share a bucket for some combination of ``m`` blocks. Buckets larger than ``max_bucket_rows`` are not self-joined.
    They are split the same way on the bits that still vary within the bucket, until all are within the limit.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ConfigurationError(f"max_distance must be from 0 to {MAX_DISTANCE}")
    # Any bucket above this size has enough varying bits to be split again.
    max_bucket_rows = max(max_bucket_rows, 2**max_distance)
    value = F.col("fingerprint")
    masks = F.array(
        *(
            F.lit(mask).cast("long")
            for mask in _block_masks(fingerprints.count(), max_distance)
        )
    )
    pending = fingerprints.select(
        value, F.lit(0).cast("long").alias("bucket"), masks.alias("masks")
    )
    pairs = None
    while True:
        bucketed = pending.select(
            value, "bucket", F.explode("masks").alias("mask")
        ).select(
            value,
            F.xxhash64("bucket", "mask", value.bitwiseAND(F.col("mask"))).alias(
                "bucket"
            ),
        )
        shared_buckets = store(
            bucketed.groupBy("bucket")
            .agg(
                F.count("*").alias("rows"),
                F.bit_or(value).bitwiseXOR(F.bit_and(value)).alias("varying"),
            )
            .filter(F.col("rows") > 1)
        )
        small_buckets = broadcast_if_small(
            shared_buckets.filter(F.col("rows") <= max_bucket_rows).select("bucket")
        )
        new_pairs = _find_pairs_in_buckets(
            bucketed.join(small_buckets, "bucket", "left_semi"), max_distance
        )
        pairs = new_pairs if pairs is None else pairs.unionByName(new_pairs)
        oversized_buckets = shared_buckets.filter(F.col("rows") > max_bucket_rows)
        if oversized_buckets.isEmpty():
            return pairs
        split_masks = oversized_buckets.select(
            "bucket",
            _split_mask_round_robin(F.col("varying"), max_distance + 1).alias("masks"),
        )
        pending = store(bucketed.join(broadcast_if_small(split_masks), "bucket"))


def _build_components(
    docs: DataFrame, id_col: str, text_col: str, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return the fingerprinted documents, and each distinct fingerprint's ``root`` and representative (``leader``)."""
    if shingle_words < 1:
        raise ConfigurationError("shingle_words must be at least 1")
    fingerprint_udf = make_batch_udf(
        docs.sparkSession,
        lambda texts: [(fingerprint(text, shingle_words),) for text in texts],
        "fingerprint long",
    )
    fingerprinted = store(
        docs.select(
            column(id_col).alias("doc_id"),
            *document_key(id_col, text_col),
            fingerprint_udf(sanitize_text(text_col))["fingerprint"].alias(
                "fingerprint"
            ),
        )
    )
    sort_key = F.struct(
        F.col("doc_id").isNull().alias("unnamed"), "doc_id", *DOCUMENT_KEY
    )
    distinct_fingerprints = store(
        fingerprinted.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    forest = components.union(
        find_hamming_pairs(
            distinct_fingerprints.select("fingerprint"), max_distance
        ).distinct()
    )
    with_roots = components.find_roots(
        distinct_fingerprints, "fingerprint", forest, "root"
    )
    representatives = store(
        with_roots.groupBy("root").agg(F.min("first").alias("leader"))
    )
    return fingerprinted, with_roots.join(representatives, "root").select(
        "fingerprint", "root", "leader"
    )


def _block_masks(num_fingerprints: int, max_distance: int) -> list[int]:
    """Return bit masks covering just enough blocks that unrelated fingerprints rarely collide."""
    target_bits = min(math.log2(max(num_fingerprints, 1)) + 4, 36)
    blocks_per_mask = 1
    while (
        64 * blocks_per_mask / (blocks_per_mask + max_distance) < target_bits
        and math.comb(blocks_per_mask + 1 + max_distance, max_distance) <= 64
    ):
        blocks_per_mask += 1
    blocks = [
        sum(1 << bit for bit in range(first, 64, blocks_per_mask + max_distance))
        for first in range(blocks_per_mask + max_distance)
    ]
    unsigned_masks = (
        sum(combination) for combination in combinations(blocks, blocks_per_mask)
    )
    return [mask - (mask >> 63 << 64) for mask in unsigned_masks]


def _split_mask_round_robin(mask: Column, num_blocks: int) -> Column:
    """Distribute the set bits of ``mask`` round-robin across ``num_blocks`` masks."""
    all_bits = F.array(*(F.shiftleft(F.lit(1).cast("long"), bit) for bit in range(64)))
    set_bits = F.filter(all_bits, lambda bit: bit.bitwiseAND(mask) != 0)
    return F.transform(
        F.sequence(F.lit(0), F.lit(num_blocks - 1)),
        lambda block: F.aggregate(
            F.filter(set_bits, lambda _, index: index % num_blocks == block),
            F.lit(0).cast("long"),
            lambda acc, bit: acc.bitwiseOR(bit),
        ),
    )


def _find_pairs_in_buckets(bucketed: DataFrame, max_distance: int) -> DataFrame:
    left = bucketed.withColumnRenamed("fingerprint", "a")
    right = bucketed.withColumnRenamed("fingerprint", "b")
    is_match = (F.col("a") < F.col("b")) & (
        F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance
    )
    return left.join(right, "bucket").filter(is_match).select("a", "b")
