"""Gradient-boosted decision trees with calibrated probabilities.

The model is a few small arrays, so candidates are scored in the task that generates them. An MLlib model
would need one row per candidate, and a shuffle of the whole corpus to join the predictions back to their texts.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

_BINS = 32
_L2 = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees in level order: node ``n`` routes to ``2n + 1``, or ``2n + 2`` above its threshold."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray
    slope: float = 1.0
    intercept: float = 0.0

    @classmethod
    def fit(
        cls,
        rows: np.ndarray,
        labels: np.ndarray,
        num_trees: int = 60,
        depth: int = 5,
        learning_rate: float = 0.3,
    ) -> BoostedTrees:
        """Minimise the logistic loss with Newton steps, choosing each split from feature histograms."""
        bin_edges = np.quantile(
            rows, np.arange(_BINS - 1) / (_BINS - 1), axis=0, method="lower"
        ).T
        for feature_edges, values in zip(bin_edges, map(np.unique, rows.T)):
            if len(values) < _BINS:
                feature_edges[:] = np.pad(values, (0, _BINS - 1 - len(values)), "edge")
        num_features = rows.shape[1]
        bin_indices = np.stack(
            [np.searchsorted(*pair) for pair in zip(bin_edges, rows.T)], axis=1
        ) + _BINS * np.arange(num_features)
        num_splits = 2**depth - 1
        model = cls(
            np.zeros((num_trees, num_splits), int),
            np.zeros((num_trees, num_splits)),
            np.zeros((num_trees, num_splits + 1)),
        )
        margins = np.zeros(len(rows))
        for tree in range(num_trees):
            probabilities = _sigmoid(margins)
            derivatives = (probabilities - labels, probabilities * (1 - probabilities))
            repeated_derivatives = [
                np.repeat(values, num_features) for values in derivatives
            ]
            nodes = np.zeros(len(rows), int)
            for level in range(depth):
                num_nodes = 2**level
                flat_indices = (
                    bin_indices + (nodes * num_features * _BINS)[:, None]
                ).ravel()
                histograms = (
                    np.bincount(flat_indices, values, num_nodes * num_features * _BINS)
                    for values in repeated_derivatives
                )
                feature, feature_edges = _find_best_splits(
                    *(
                        sums.reshape(num_nodes, num_features, _BINS)
                        for sums in histograms
                    )
                )
                model.features[tree, num_nodes - 1 : 2 * num_nodes - 1] = feature
                model.cuts[tree, num_nodes - 1 : 2 * num_nodes - 1] = thresholds = (
                    bin_edges[feature, feature_edges]
                )
                nodes = 2 * nodes + (
                    rows[np.arange(len(rows)), feature[nodes]] > thresholds[nodes]
                )
            gradients, hessians = (
                np.bincount(nodes, values, num_splits + 1) for values in derivatives
            )
            model.leaves[tree] = -learning_rate * gradients / (hessians + _L2)
            margins += model.leaves[tree, nodes]
        return model

    def calibrated(self, rows: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        """Return a copy whose probabilities are calibrated on held-out rows with Platt scaling."""
        num_positives = labels.sum()
        targets = np.where(
            labels,
            (num_positives + 1) / (num_positives + 2),
            1 / (len(labels) - num_positives + 2),
        )
        design_matrix = np.column_stack([self._margins(rows), np.ones(len(rows))])
        coefficients = np.zeros(2)
        for _ in range(50):
            fitted = _sigmoid(design_matrix @ coefficients)
            hessian = design_matrix.T @ (
                design_matrix * (fitted * (1 - fitted))[:, None]
            ) + 1e-6 * np.eye(2)
            coefficients -= np.linalg.solve(
                hessian, design_matrix.T @ (fitted - targets)
            )
        return replace(
            self, slope=float(coefficients[0]), intercept=float(coefficients[1])
        )

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row."""
        return _sigmoid(self.slope * self._margins(rows) + self.intercept)

    def _margins(self, rows: np.ndarray) -> np.ndarray:
        tree_indices = np.arange(len(self.features))
        num_splits = self.features.shape[1]
        nodes = np.zeros((len(rows), len(tree_indices)), int)
        for _ in range(num_splits.bit_length()):
            go_right = (
                np.take_along_axis(rows, self.features[tree_indices, nodes], axis=1)
                > self.cuts[tree_indices, nodes]
            )
            nodes = 2 * nodes + 1 + go_right
        return self.leaves[tree_indices, nodes - num_splits].sum(axis=1)


def _find_best_splits(
    gradients: np.ndarray, hessians: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's highest-gain split, as the feature and the last bin of the left child."""
    left_grad = gradients.cumsum(axis=2)
    left_hess = hessians.cumsum(axis=2)
    gains = left_grad**2 / (left_hess + _L2) + (
        left_grad[..., -1:] - left_grad
    ) ** 2 / (left_hess[..., -1:] - left_hess + _L2)
    return np.divmod(gains[..., :-1].reshape(len(gains), -1).argmax(axis=1), _BINS - 1)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
