"""Gradient-boosted trees for binary classification, with probability calibration of their margins."""

from dataclasses import dataclass

import numpy as np

from barloom.llm.recurrent import sigmoid

_N_BINS = 32
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees stored in heap order. A row goes right at a node if its feature exceeds the threshold."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        x: np.ndarray,
        labels: np.ndarray,
        n_trees: int = 60,
        depth: int = 5,
        learning_rate: float = 0.3,
    ) -> "BoostedTrees":
        """Fit by Newton boosting on the logistic loss, using histogram-based split finding at each level."""
        bin_edges = np.quantile(x, np.linspace(0, 1, _N_BINS), axis=0, method="lower").T
        bins = np.stack(
            [np.searchsorted(edges, column) for edges, column in zip(bin_edges, x.T)]
        )
        width, row_ids = 1 << depth, np.arange(len(x))
        trees = cls(
            np.zeros((n_trees, width), int),
            np.zeros((n_trees, width)),
            np.zeros((n_trees, width)),
        )
        margins = np.zeros(len(x))
        for features, thresholds, leaves in zip(
            trees.features, trees.thresholds, trees.leaves
        ):
            probs = sigmoid(margins)
            neg_grad = labels - probs
            hess = probs * (1 - probs)
            nodes = np.zeros(len(x), int)
            for level in 1 << np.arange(depth):
                feature, split_bin = _find_best_splits(
                    bins, nodes, level, neg_grad, hess
                )
                features[level : 2 * level], thresholds[level : 2 * level] = (
                    feature,
                    bin_edges[feature, split_bin],
                )
                nodes = 2 * nodes + (bins[feature[nodes], row_ids] > split_bin[nodes])
            leaves[:] = (
                learning_rate
                * np.bincount(nodes, neg_grad, width)
                / (np.bincount(nodes, hess, width) + _L2_PENALTY)
            )
            margins += leaves[nodes]
        return trees

    def margins(self, x: np.ndarray) -> np.ndarray:
        """Return the sum of each row's leaf values, traversing all trees together level by level."""
        n_trees, width = self.leaves.shape
        tree_ids = np.arange(n_trees)
        nodes = np.ones((len(x), n_trees), int)
        for _ in range(width.bit_length() - 1):
            values = np.take_along_axis(x, self.features[tree_ids, nodes], axis=1)
            nodes = 2 * nodes + (values > self.thresholds[tree_ids, nodes])
        return self.leaves[tree_ids, nodes - width].sum(axis=1)


def _find_best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    neg_grad: np.ndarray,
    hess: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    hist_indices = nodes * _N_BINS + bins

    def build_cumulative_histogram(values: np.ndarray) -> np.ndarray:
        histograms = [
            np.bincount(idx, values, n_nodes * _N_BINS).reshape(n_nodes, _N_BINS)
            for idx in hist_indices
        ]
        return np.stack(histograms, axis=1).cumsum(axis=2)

    left_grad = build_cumulative_histogram(neg_grad)
    left_hess = build_cumulative_histogram(hess)
    right_grad = left_grad[..., -1:] - left_grad
    right_hess = left_hess[..., -1:] - left_hess
    gains = left_grad**2 / (left_hess + _L2_PENALTY) + right_grad**2 / (
        right_hess + _L2_PENALTY
    )
    return np.divmod(gains.reshape(n_nodes, -1).argmax(axis=1), _N_BINS)


def fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the ``sigmoid`` slope and intercept that calibrate held-out margins as probabilities (Platt, 1999)."""
    n_pos = labels.sum()
    n_neg = len(labels) - labels.sum()
    targets = np.where(labels, (n_pos + 1) / (n_pos + 2), 1 / (n_neg + 2))
    design = np.column_stack([margins, np.ones(len(margins))])
    coef = np.zeros(2)
    for _ in range(30):
        probs = sigmoid(design @ coef)
        hessian = design.T * (probs * (1 - probs)) @ design + 1e-6 * np.eye(2)
        coef += np.linalg.solve(hessian, design.T @ (targets - probs))
    return float(coef[0]), float(coef[1])


def find_threshold_at_precision(
    probabilities: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    """Return the lowest threshold >= 0.5 that achieves ``precision`` on held-out rows, or infinity if none does."""
    for threshold in np.arange(0.5, 1, 0.01):
        selected_labels = labels[probabilities >= threshold]
        if len(selected_labels) and selected_labels.mean() >= precision:
            return float(threshold)
    return np.inf
