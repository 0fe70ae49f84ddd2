"""Deterministic stratified sampling with exact sample sizes."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.operators.joins import broadcast_if_small
from meterhouse.operators.ordering import repeat_rows, running_totals
from meterhouse.scratch import checkpoint, materialize

_ROWS_PER_SLICE = 1_000_000


def stratified_sample(
    df: DataFrame,
    strata: Sequence[str],
    fraction: float,
    seed: int,
    margin: float = 6.0,
) -> DataFrame:
    """Sample exactly ceil(``fraction`` * n) of each stratum's n rows and add ``weight`` (n / sample size).

    Each row gets a pseudorandom sampling key, and the rows with the smallest keys in each stratum are
    selected. Only candidates below a key threshold are sorted, following Meng, "Scalable Simple Random
    Sampling and Stratified Sampling" (2013). The threshold oversamples by ``margin`` standard deviations,
    and selection is retried with a larger margin if any stratum has too few candidates. The sample
    therefore depends only on ``seed`` and the data, not on the margin, row order, partitioning or storage.
    """
    if not 0 < fraction <= 1:
        raise ValueError(f"the share must lie in (0, 1], got {fraction}")
    stratum = F.struct(*strata).alias("_stratum")
    stratum_size = F.col("_size")
    sample_size = F.col("_quota")
    sample_sizes_df = checkpoint(
        df.groupBy(*strata)
        .agg(F.count("*").alias("_size"))
        .select(
            stratum,
            stratum_size,
            F.ceil(stratum_size * F.lit(Decimal(str(fraction))))
            .cast("bigint")
            .alias("_quota"),
        )
    )
    keyed_df = _with_sampling_key(df, seed).select("*", stratum)
    population_df = keyed_df.join(
        broadcast_if_small(sample_sizes_df, sample_sizes_df.count()), "_stratum"
    )

    while True:
        expected_candidates = sample_size + margin * (F.sqrt(sample_size) + margin)
        candidates_df = materialize(
            population_df.filter(F.col("_ticket") < expected_candidates / stratum_size)
        )
        candidate_counts_df = sample_sizes_df.join(
            candidates_df.groupBy("_stratum").count(), "_stratum", "left"
        )
        if candidate_counts_df.filter(F.zeroifnull("count") < sample_size).isEmpty():
            break
        margin = max(2 * margin, 1.0)

    ranked_df = running_totals(
        candidates_df,
        {"_rank": F.lit(1)},
        order_by=["_ticket", *df.columns],
        slice_by=F.floor(F.col("_ticket") * stratum_size / _ROWS_PER_SLICE),
        keys=["_stratum"],
    )
    return ranked_df.filter(F.col("_rank") <= sample_size).select(
        *df.columns, (stratum_size / sample_size).alias("weight")
    )


def _with_sampling_key(df: DataFrame, seed: int) -> DataFrame:
    """Add a hash-based sampling key, ``_ticket``, in [0, 1). Duplicate rows are numbered so each gets its own key."""
    numbered_df = repeat_rows(
        df.groupBy(df.columns).agg(F.count("*").alias("_copies")), "_copies"
    )
    hash_bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *numbered_df.columns), 11)
    return numbered_df.select(*df.columns, (hash_bits / float(2**53)).alias("_ticket"))
