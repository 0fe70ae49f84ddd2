"""Training and scoring for a hashed maximum-entropy language model, on batches of word ids.

The model uses a hierarchical softmax: it predicts a word's class, then its subclass, and so on down to
the word. Each level is a log-linear model of the context, whose features are hashed together with the
class to index the rows of a single fixed-size weight table.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from meterhouse.llm.arrays import HASH_BASE, mix_hashes

BRANCHES = 16
# Look-back distances of the context words in each feature: the bigram, the trigram and two skip-grams.
FEATURES = ((1,), (1, 2), (2,), (3,))

_TOKENS_PER_STEP = 2048
_TOKENS_PER_HASH_BATCH = 8 * _TOKENS_PER_STEP
# A row's learning rate is _RATE / (_PRIOR_UPDATES + its update count), as under a Gaussian prior.
_RATE, _PRIOR_UPDATES = 4.0, 200.0
_MAX_LOGIT = 20.0
_CACHE_LINE_BYTES = 64


@dataclass(frozen=True)
class WordClasses:
    """A hierarchy of word classes, built as a Huffman tree so that frequent words have the shortest paths.

    Words and classes share one range of node ids, with words first and the root class last. ``parents``
    gives each node's parent, indexed from the first class, and ``branches`` its position within that parent.
    ``biases`` holds the unigram weights: the log probability of each branch within its class.
    """

    words: int
    parents: np.ndarray
    branches: np.ndarray
    biases: np.ndarray

    @classmethod
    def from_masses(cls, masses: np.ndarray) -> WordClasses:
        """Build the class tree from positive smoothed word counts."""
        num_words = len(masses)
        num_classes = max(-((1 - num_words) // (BRANCHES - 1)), 1)
        parents = np.zeros(num_words + num_classes, np.int64)
        branches = np.zeros(num_words + num_classes, np.int64)
        biases = np.full((num_classes, BRANCHES), -np.inf, np.float32)
        heap = sorted((mass, word_id) for word_id, mass in enumerate(masses.tolist()))
        for class_index in range(num_classes):
            num_children = (
                BRANCHES
                if class_index
                else num_words - (num_classes - 1) * (BRANCHES - 1)
            )
            weights, children = map(
                list, zip(*(heapq.heappop(heap) for _ in range(num_children)))
            )
            parents[children], branches[children] = class_index, range(num_children)
            biases[class_index, :num_children] = np.log(
                np.divide(weights, sum(weights))
            )
            heapq.heappush(heap, (sum(weights), num_words + class_index))
        return cls(num_words, parents, branches, biases)

    def choices(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the word's index in ``ids``, the class and the branch taken for every step of each word's path."""
        levels = self._paths.take(ids, axis=0).T.ravel()
        valid_indices = np.flatnonzero(levels >= 0)
        choices = levels.take(valid_indices).astype(np.int64)
        classes = choices // BRANCHES
        return (
            valid_indices - valid_indices // len(ids) * len(ids),
            classes,
            choices - classes * BRANCHES,
        )

    @cached_property
    def _paths(self) -> np.ndarray:
        """Each word's leaf-to-root path, encoded as ``class * BRANCHES + branch`` and padded with -1."""
        choices = (self.parents * BRANCHES + self.branches).astype(np.int32)
        parent_nodes = self.parents + self.words
        choices[-1], parent_nodes[-1] = -1, len(choices) - 1
        nodes, levels = np.arange(self.words), []
        while (level := choices.take(nodes)).max() >= 0:
            levels.append(level)
            nodes = parent_nodes.take(nodes)
        return np.column_stack(levels)


@dataclass(frozen=True)
class HashedMaxent:
    """Context ``weights`` on top of the unigram model in ``classes``, with per-row update counts in ``updates``."""

    classes: WordClasses
    weights: np.ndarray
    updates: np.ndarray

    @classmethod
    def untrained(cls, classes: WordClasses, table_bits: int) -> HashedMaxent:
        """Create a model with zero context weights, equivalent to the unigram model."""
        return cls(
            classes,
            np.zeros((1 << table_bits, BRANCHES), np.float32),
            np.zeros(1 << table_bits),
        )

    def working_copy(self) -> HashedMaxent:
        """Return a copy with cache-aligned weights, so that reading a row fetches one cache line instead of two."""
        buffer = np.empty(self.weights.nbytes + _CACHE_LINE_BYTES, np.uint8)
        weights = np.ndarray(
            self.weights.shape,
            np.float32,
            buffer,
            -buffer.ctypes.data % _CACHE_LINE_BYTES,
        )
        weights[:] = self.weights
        # A plain copy would keep an unpickled array's own dtype object, which makes np.add.at skip its fast path.
        return HashedMaxent(self.classes, weights, self.updates.astype(np.float64))

    def log10_probabilities(self, ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each token's log10 probability. ``ids`` holds concatenated texts of the given ``lengths``."""
        log_probs = []
        for token_indices, _, branches, exp_logits, normalisers in self._steps(
            ids, lengths
        ):
            target_indices = np.arange(len(token_indices)) * BRANCHES + branches
            log_probs.append(
                np.bincount(
                    token_indices,
                    np.log10(exp_logits.take(target_indices) / normalisers),
                )
            )
        return np.concatenate(log_probs)

    def learn(self, ids: np.ndarray, lengths: np.ndarray) -> None:
        """Take gradient steps on the log-likelihood of the texts, updating only the rows of active features."""
        # Viewing the weights as complex numbers updates two at a time, which halves the scattered writes.
        columns = list(self.weights.view(np.complex64).T)
        for _, feature_rows, branches, exp_logits, normalisers in self._steps(
            ids, lengths
        ):
            # Update one column at a time, so that only row indices are needed.
            gradients = exp_logits.view(np.complex64).T.copy().view(np.float32)
            gradients /= _repeat_twice(normalisers)
            target_pairs = (branches >> 1) * len(exp_logits) + np.arange(
                len(exp_logits)
            )
            gradients.ravel()[2 * target_pairs + (branches & 1)] -= 1
            for rows in feature_rows:
                np.add.at(self.updates, rows, 1.0)
                rates = _repeat_twice(
                    -_RATE / (_PRIOR_UPDATES + self.updates.take(rows))
                )
                for column, gradient in zip(columns, gradients):
                    np.add.at(column, rows, (gradient * rates).view(np.complex64))

    def _steps(self, ids: np.ndarray, lengths: np.ndarray) -> Iterator[tuple]:
        """Per minibatch, yield each path step's token index, feature rows, branch, exp(logits) and their sum."""
        shift = np.uint64(65 - len(self.weights).bit_length())
        for word_ids, contexts in _iter_minibatches(ids, lengths):
            token_indices, classes, branches = self.classes.choices(word_ids)
            hashes = contexts.take(token_indices, axis=1)
            hashes += classes.view(np.uint64)
            hashes *= np.uint64(HASH_BASE)
            hashes >>= shift
            feature_rows = hashes.view(np.int64)
            logits = self.weights.take(feature_rows[0], axis=0)
            for rows in feature_rows[1:]:
                logits += self.weights.take(rows, axis=0)
            logits.clip(-_MAX_LOGIT, _MAX_LOGIT, out=logits)
            logits += self.classes.biases.take(classes, axis=0)
            exp_logits = np.exp(logits, out=logits)
            yield token_indices, feature_rows, branches, exp_logits, exp_logits @ np.ones(
                BRANCHES, np.float32
            )


def _repeat_twice(values: np.ndarray) -> np.ndarray:
    """Repeat each value twice, as float32. This is faster than ``np.repeat``."""
    return (values.astype(np.float32) * np.complex64(1 + 1j)).view(np.float32)


def _iter_minibatches(
    ids: np.ndarray, lengths: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the word ids and context hashes of each minibatch."""
    offsets_in_text = np.arange(len(ids)) - np.repeat(
        np.cumsum(lengths) - lengths, lengths
    )
    for start in range(0, len(ids), _TOKENS_PER_HASH_BATCH):
        end = min(start + _TOKENS_PER_HASH_BATCH, len(ids))
        word_ids = ids[start:end]
        contexts = _context_hashes(
            ids, np.arange(start, end), offsets_in_text[start:end]
        )
        for offset in range(0, len(word_ids), _TOKENS_PER_STEP):
            yield word_ids[offset : offset + _TOKENS_PER_STEP], contexts[
                :, offset : offset + _TOKENS_PER_STEP
            ]


def _context_hashes(
    ids: np.ndarray, positions: np.ndarray, offsets_in_text: np.ndarray
) -> np.ndarray:
    """Hash each feature's context words at each position, padding with word id -1 before the start of a text."""
    context_words = {
        distance: np.where(
            offsets_in_text >= distance, ids.take(positions - distance, mode="clip"), -1
        ).astype(np.uint64)
        for distance in set().union(*FEATURES)
    }
    contexts = np.empty((len(FEATURES), len(positions)), np.uint64)
    for feature, distances in enumerate(FEATURES, 1):
        hashes = np.uint64(feature << 32)
        for distance in distances:
            hashes = mix_hashes(hashes + context_words[distance])
        contexts[feature - 1] = hashes
    return contexts
