"""Train a hashed maximum-entropy language model on a full corpus and use it to score texts.

Token counts for the entire corpus are kept in a DataFrame. Tasks hold only fixed-size state: the weights
and the most frequent words. All other words share one rare-word class, and their within-class probabilities
come from a join with the counts. Frequent words are excluded from that join, so it has no hot keys.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.errors import ConfigurationError
from meterhouse.llm.frames import column, store, sanitize_text
from meterhouse.llm.maxent import BRANCHES, HashedMaxent, WordClasses
from meterhouse.llm.tasks import map_batches

# End-of-text token. Input is lowercased, so it cannot collide with a real word.
END = "END"

_TEXT_BYTES_PER_BATCH = 4 << 20
_WEIGHT_BLOCKS = 256
_AGGREGATION_FAN_IN = 1024
_WEIGHT_DELTA_SCHEMA = "senders int, block int, sums binary"


@dataclass(frozen=True)
class LanguageModel:
    """Training token ``counts``, their totals, and a maximum-entropy model over the ``frequent`` tokens."""

    counts: DataFrame
    tokens: int
    distinct_tokens: int
    frequent: pa.Array
    masses: np.ndarray
    maxent: HashedMaxent


def fit_language_model(
    docs_df: DataFrame,
    *,
    text_col: str = "text",
    frequent_words: int = 1 << 18,
    table_bits: int = 17,
    mixings: int = 3,
) -> LanguageModel:
    """Count the tokens in ``docs_df``, then train for one epoch using iterative parameter mixing.

    The corpus is split by hash into ``mixings`` shards. For each shard, all tasks take gradient steps from the
    same weights, and their deltas are averaged before the next shard. At most ``frequent_words`` words are
    predicted individually from context, and the weight table has ``2 ** table_bits`` rows.

    Tokenization lowercases ASCII letters, splits on ASCII whitespace and appends an end token. Null texts are
    treated as empty, and duplicate rows are all counted. A model fit on no rows gives every text probability 1.
    """
    if 1 << table_bits < _WEIGHT_BLOCKS or mixings < 1:
        raise ConfigurationError(
            "table_bits must be at least 8, and mixings at least 1"
        )
    texts_df = docs_df.select(sanitize_text(text_col).alias("text"))
    counts_df = store(
        map_batches(
            texts_df, _count_tokens, "token string, count long", _TEXT_BYTES_PER_BATCH
        )
        .groupBy("token")
        .agg(F.sum("count").alias("count"))
    )
    num_tokens, num_distinct_tokens, frequent_counts = _summarize_vocabulary(
        counts_df, frequent_words
    )
    # Add-one smoothing. The last entry is the combined mass of all rare words, plus one for unseen words.
    masses = frequent_counts["count"].to_numpy() + 1
    masses = np.append(masses, num_tokens + num_distinct_tokens + 1 - masses.sum())
    vocab = frequent_counts["token"].combine_chunks()

    maxent = HashedMaxent.untrained(WordClasses.from_masses(masses), table_bits)
    for shard in range(mixings):
        maxent = _train_and_average(
            texts_df.filter(F.pmod(F.xxhash64("text"), F.lit(mixings)) == shard),
            vocab,
            maxent,
        )
    return LanguageModel(
        counts_df, num_tokens, num_distinct_tokens, vocab, masses, maxent
    )


def score_texts(
    docs_df: DataFrame,
    model: LanguageModel,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row of ``docs_df``.

    ``score`` is the log10 probability of the full text under the model. ``base_score`` is the same under the
    add-one smoothed unigram model that training starts from. ``n_known`` counts the tokens seen in training.

    A null or empty text is scored as a single end token. Rows with null or duplicate ids are scored
    independently. Other columns are ignored, and empty input returns no rows.
    """
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast(
        (model.frequent, model.masses, model.maxent)
    )
    score_schema = "n_tokens long, base_score double, score double, rare array<string>"
    texts_df = docs_df.select(
        column(id_col).alias("doc_id"), sanitize_text(text_col).alias("text")
    )
    scored_df = store(
        map_batches(
            texts_df,
            lambda batches: _score_batches(batches, broadcast_model),
            f"doc_id {texts_df.schema['doc_id'].dataType.simpleString()}, {score_schema}",
            _TEXT_BYTES_PER_BATCH,
        )
        # These ids depend on partitioning, which is safe because they are only read after materialization.
        .withColumn("row", F.monotonically_increasing_id())
    )
    token_log_prob = F.log10(
        (F.coalesce("count", F.lit(0)) + 1) / float(model.masses[-1])
    )
    rare_scores_df = (
        scored_df.select("row", F.explode("rare").alias("token"))
        .join(model.counts, "token", "left")
        .groupBy("row")
        .agg(
            F.count_if(F.col("count").isNull()).alias("unseen"),
            F.sum(token_log_prob).alias("within_class"),
        )
    )
    within_class_log_prob = F.coalesce("within_class", F.lit(0.0))
    return scored_df.join(rare_scores_df, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_tokens") - F.coalesce("unseen", F.lit(0))).alias("n_known"),
        (F.col("base_score") + within_class_log_prob).alias("base_score"),
        (F.col("score") + within_class_log_prob).alias("score"),
    )


def _summarize_vocabulary(
    counts_df: DataFrame, frequent_words: int
) -> tuple[int, int, pa.Table]:
    """Return the total token count, the distinct token count and up to ``frequent_words`` most frequent tokens."""
    # The histogram is safe to collect: a corpus of N tokens has fewer than sqrt(2N) distinct frequencies.
    histogram = (
        counts_df.groupBy("count")
        .agg(F.count("*").alias("words"))
        .toArrow()
        .sort_by([("count", "descending")])
    )
    frequencies = histogram["count"].to_numpy()
    num_words = histogram["words"].to_numpy()
    # Words seen once are always treated as rare, so the model learns where out-of-vocabulary words occur.
    max_rare_count = int(
        frequencies[np.cumsum(num_words) > frequent_words].max(initial=1)
    )
    frequent_counts = counts_df.filter(F.col("count") > max_rare_count).toArrow()
    return (
        int(frequencies @ num_words),
        int(num_words.sum()),
        frequent_counts.sort_by([("count", "descending"), ("token", "ascending")]),
    )


def _train_and_average(
    texts_df: DataFrame, vocab: pa.Array, initial_model: HashedMaxent
) -> HashedMaxent:
    """Train a copy of ``initial_model`` in each task and average the deltas, weighted by per-row update counts."""
    broadcast_model = texts_df.sparkSession.sparkContext.broadcast(
        (vocab, initial_model)
    )
    deltas_df = map_batches(
        texts_df,
        lambda batches: _train_partition(batches, broadcast_model),
        _WEIGHT_DELTA_SCHEMA,
        _TEXT_BYTES_PER_BATCH,
    )
    for partition_keys in (["senders", "block"], ["block"]):
        deltas_df = map_batches(
            deltas_df.repartition(*partition_keys), _sum_blocks, _WEIGHT_DELTA_SCHEMA
        )
    blocks = store(deltas_df).collect()
    broadcast_model.destroy()

    sums = np.zeros((len(initial_model.weights), BRANCHES + 1), np.float32)
    for row in blocks:
        sums.reshape(_WEIGHT_BLOCKS, -1)[row.block] = np.frombuffer(
            row.sums, np.float32
        )
    update_counts = sums[:, -1]
    weights = (
        initial_model.weights + sums[:, :-1] / np.maximum(update_counts, 1)[:, None]
    )
    return replace(
        initial_model, weights=weights, updates=initial_model.updates + update_counts
    )


def _train_partition(
    batches: Iterator[pa.RecordBatch], broadcast_model: Broadcast
) -> Iterator[dict]:
    vocab, initial_model = broadcast_model.value
    local_model = initial_model.working_copy()
    for batch in batches:
        tokens, lengths = _tokenize(batch["text"])
        local_model.learn(_word_ids(tokens, vocab), lengths)
    update_counts = (local_model.updates - initial_model.updates).astype(np.float32)[
        :, None
    ]
    if update_counts.any():
        blocks = np.hstack(
            [
                (local_model.weights - initial_model.weights) * update_counts,
                update_counts,
            ]
        ).reshape(_WEIGHT_BLOCKS, -1)
        partition_group = TaskContext.get().partitionId() // _AGGREGATION_FAN_IN
        yield {
            "senders": [partition_group] * len(blocks),
            "block": range(len(blocks)),
            "sums": list(map(bytes, blocks)),
        }


def _sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, sums in zip(batch["block"].to_pylist(), batch["sums"].to_pylist()):
            totals[block] = totals.get(block, 0) + np.frombuffer(sums, np.float32)
    yield {
        "senders": [0] * len(totals),
        "block": list(totals),
        "sums": list(map(bytes, totals.values())),
    }


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        token_counts = pc.value_counts(_tokenize(batch["text"])[0])
        yield {
            "token": token_counts.field("values"),
            "count": token_counts.field("counts"),
        }


def _score_batches(
    batches: Iterator[pa.RecordBatch], broadcast_model: Broadcast
) -> Iterator[dict]:
    """Yield each text's scores and rare tokens, scoring every rare token with the rare-word class probability."""
    vocab, masses, trained_model = broadcast_model.value
    maxent = trained_model.working_copy()
    unigram_log_probs = np.log10(masses / masses.sum())
    for batch in batches:
        tokens, lengths = _tokenize(batch["text"])
        word_ids = _word_ids(tokens, vocab)
        starts = np.cumsum(lengths) - lengths
        rare_indices = np.flatnonzero(word_ids == len(vocab))
        yield {
            "doc_id": batch["doc_id"],
            "n_tokens": lengths,
            "base_score": np.add.reduceat(unigram_log_probs[word_ids], starts),
            "score": np.add.reduceat(
                maxent.log10_probabilities(word_ids, lengths), starts
            ),
            "rare": pa.ListArray.from_arrays(
                np.append(np.searchsorted(rare_indices, starts), len(rare_indices)),
                tokens.take(rare_indices),
            ),
        }


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all tokens and the token count of each text."""
    terminated_texts = pc.binary_join_element_wise(
        pc.ascii_lower(texts), pa.scalar(END, texts.type), pa.scalar(" ", texts.type)
    )
    tokens = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(terminated_texts))
    return tokens.flatten(), tokens.value_lengths().to_numpy().astype(np.int64)


def _word_ids(tokens: pa.Array, vocab: pa.Array) -> np.ndarray:
    """Map each token to its index in ``vocab``, or to the rare-word class id ``len(vocab)`` if it is missing."""
    return pc.index_in(tokens, vocab).fill_null(len(vocab)).to_numpy().astype(np.int64)
