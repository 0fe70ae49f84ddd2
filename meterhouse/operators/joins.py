"""Join optimisations: size-based broadcast hints and Bloom filter pre-filtering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES = 16 * 1024 * 1024
MAX_BROADCAST_ROWS = 500_000

# A Bloom filter of this many 64-bit words stays selective up to about 50 million keys.
_BLOOM_FILTER_WORDS = 1 << 22


def broadcast_if_small(lookup: DataFrame, rows: int | None = None) -> DataFrame:
    """Add a broadcast hint to ``lookup`` if it is known to be small, to avoid shuffling the other side of the join.

    A file-backed lookup is estimated from its file size. Spark cannot size a computed lookup in advance, so
    pass its row count as ``rows``. Larger lookups are returned without a hint and use a shuffle join, where
    adaptive query execution splits skewed keys across several tasks.
    """
    is_small = (
        _estimate_size_in_bytes(lookup) <= MAX_BROADCAST_BYTES
        if rows is None
        else rows <= MAX_BROADCAST_ROWS
    )
    return F.broadcast(lookup) if is_small else lookup


def apply_bloom_filter(
    rows: DataFrame, build_side: DataFrame, key_hash: Column
) -> DataFrame:
    """Keep the ``rows`` whose 64-bit ``key_hash`` occurs in ``build_side``, plus possible false positives.

    The Bloom filter is a table of bounded size that is broadcast, so ``rows`` is not shuffled.
    """

    def build_bit_mask(shift: int) -> Column:
        position = F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("long"), position)

    bloom_columns = {
        "_word": F.shiftright(key_hash, 32).bitwiseAND(_BLOOM_FILTER_WORDS - 1),
        "_bits": build_bit_mask(0).bitwiseOR(build_bit_mask(6)),
    }
    bloom_filter = (
        build_side.withColumns(bloom_columns)
        .groupBy("_word")
        .agg(F.bit_or("_bits").alias("_set"))
    )
    joined = rows.withColumns(bloom_columns).join(F.broadcast(bloom_filter), "_word")
    return joined.filter(
        F.col("_bits").bitwiseAND(F.col("_set")) == F.col("_bits")
    ).select(*rows.columns)


def _estimate_size_in_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
