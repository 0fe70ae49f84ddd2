import math
import pickle
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from meterhouse.llm.language_model import fit_language_model, score_texts
from meterhouse.llm.maxent import HashedMaxent, WordClasses
from meterhouse.llm.queries import language_model_scores
from tests.llm.support import documents, make_random_text, with_conflicting_columns


def reference_tokenize(text):
    return [
        *re.findall(
            r"[^\x20\x09-\x0D]+",
            re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
        ),
        None,
    ]


def build_unigram_scorer(training_texts):
    counts = Counter(
        token for text in training_texts for token in reference_tokenize(text)
    )
    smoothed_total = counts.total() + len(counts) + 1

    def score_text(text):
        token_counts = [counts[token] for token in reference_tokenize(text)]
        return (
            len(token_counts),
            sum(map(bool, token_counts)),
            pytest.approx(
                sum(math.log10((count + 1) / smoothed_total) for count in token_counts)
            ),
        )

    return score_text, counts.total()


def test_working_copy_is_aligned_and_trains_identically_without_mutating_original():
    original = HashedMaxent.untrained(WordClasses.from_masses(np.arange(1, 301)), 14)
    ids = np.tile(np.arange(300), 20)
    lengths = np.full(20, 300)
    untrained_log_prob = original.log10_probabilities(ids, lengths).sum()

    copy = original.working_copy()
    copy.learn(ids, lengths)

    assert copy.weights.ctypes.data % 64 == 0
    assert not original.weights.any() and not original.updates.any()
    assert copy.log10_probabilities(ids, lengths).sum() > untrained_log_prob
    original.learn(ids, lengths)
    assert np.array_equal(copy.weights, original.weights)


def test_working_copy_of_unpickled_model_uses_canonical_numpy_dtypes():
    original = HashedMaxent.untrained(WordClasses.from_masses(np.arange(1, 301)), 10)
    original.learn(np.arange(300), np.array([300]))

    restored = pickle.loads(pickle.dumps(original)).working_copy()

    # The np.add.at fast path checks dtype identity. Equal but distinct dtype objects are many times slower.
    assert restored.updates.dtype is np.dtype(np.float64)
    assert restored.weights.dtype is np.dtype(np.float32)
    assert np.array_equal(restored.updates, original.updates) and np.array_equal(
        restored.weights, original.weights
    )


def test_score_is_independent_of_position_in_large_batch():
    model = HashedMaxent.untrained(WordClasses.from_masses(np.arange(1, 301) ** 3), 12)
    sequence = np.random.default_rng(0).integers(300, size=101)
    num_copies = 400
    ids = np.tile(sequence, num_copies)
    lengths = np.full(num_copies, len(sequence))
    model.learn(ids, lengths)

    standalone_log_probs = model.log10_probabilities(sequence, lengths[:1])

    assert np.allclose(
        model.log10_probabilities(ids, lengths),
        np.tile(standalone_log_probs, num_copies),
        rtol=0,
        atol=1e-6,
    )


@pytest.mark.parametrize("words", [1, 2, 16, 17, 300])
def test_probabilities_sum_to_one_in_any_context(words):
    rng = np.random.default_rng(words)
    word_counts = rng.integers(1, 100, words)
    model = HashedMaxent.untrained(WordClasses.from_masses(word_counts), 10)
    continuations = np.column_stack(
        [np.tile(rng.integers(words, size=3), (words, 1)), np.arange(words)]
    )

    def predict_next_word_probs():
        return (
            10
            ** model.log10_probabilities(continuations.ravel(), np.full(words, 4))[3::4]
        )

    assert predict_next_word_probs() == pytest.approx(
        word_counts / word_counts.sum(), rel=1e-4
    )
    model.learn(np.sort(rng.integers(words, size=20_000)), np.array([20_000]))
    assert predict_next_word_probs().sum() == pytest.approx(1, abs=1e-4)


def test_learns_word_order_and_skip_gram_context(spark):
    rng = random.Random(0)
    vocabulary = make_random_text(0, 40).split()

    def generate_text(map_index):
        triples = [
            (index, rng.randrange(20, 40), 10 + map_index(index))
            for index in rng.choices(range(10), k=20)
        ]
        return " ".join(vocabulary[word_id] for triple in triples for word_id in triple)

    model = fit_language_model(
        documents(spark, [(doc_id, generate_text(int)) for doc_id in range(1500)]),
        table_bits=14,
    )
    fluent_text = generate_text(int)
    corrupted_text = generate_text(lambda index: 9 - index)
    shuffled_text = " ".join(rng.sample(fluent_text.split(), 60))
    scores = sorted(
        score_texts(
            documents(
                spark, list(enumerate([fluent_text, corrupted_text, shuffled_text]))
            ),
            model,
        ).collect()
    )

    assert scores[0].base_score == pytest.approx(scores[2].base_score)
    assert scores[0].score > scores[0].base_score + 15 > scores[2].score + 15
    assert scores[0].score > scores[1].score + 5


def test_handles_edge_case_rows_with_mostly_rare_words(spark):
    training_texts = ["a b a END", make_random_text(1, 50)] * 2 + [
        None,
        "",
        " \tÉ\xa0x b\x1cc\x0bD ",
        "d " * 300_000,
    ]
    model = fit_language_model(
        documents(spark, [(1, text) for text in training_texts]),
        frequent_words=3,
        table_bits=8,
    )
    rows = [
        *enumerate([*training_texts, "never seen"]),
        (0, training_texts[0]),
        (None, "b"),
    ]

    scored_rows = score_texts(
        with_conflicting_columns(documents(spark, rows)), model
    ).collect()

    unigram_scorer, total_tokens = build_unigram_scorer(training_texts)
    assert (
        len(scored_rows) == len(rows)
        and model.tokens == total_tokens
        and len(model.frequent) <= 3
    )
    for row in scored_rows:
        assert (row.n_tokens, row.n_known, row.base_score) == unigram_scorer(
            dict(rows)[row.doc_id]
        )
        assert -math.inf < row.score < 0


def test_handles_empty_inputs(spark):
    model = fit_language_model(documents(spark, []), table_bits=8, mixings=1)
    assert score_texts(documents(spark, []), model).collect() == []
    assert list(
        map(tuple, score_texts(documents(spark, [(1, "a b")]), model).collect())
    ) == [(1, 3, 0, 0.0, 0.0)]


def test_query_reproduces_unigram_baseline_and_outperforms_it_on_held_out_texts(
    spark, training_dir
):
    texts = dict(
        spark.read.parquet(f"{training_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    unigram_scorer, total_tokens = build_unigram_scorer(
        text for doc_id, text in texts.items() if doc_id not in held_out_ids
    )

    rows = language_model_scores(spark, training_dir).collect()

    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        assert (row.held_out, row.train_tokens) == (
            row.doc_id in held_out_ids,
            total_tokens,
        )
        assert (row.n_tokens, row.n_known, row.base_score) == unigram_scorer(
            texts[row.doc_id]
        )
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0
