"""Shared types and numerical utilities for the learners."""

from typing import NamedTuple

import numpy as np

State = dict[str, np.ndarray]

# Prevents division by zero for empty nodes, including in single precision.
_NEAR_ZERO = 1e-37

# Added to Adam's squared gradients to prevent division by zero.
_MIN_SQUARE = 1e-16


class TrainingSet(NamedTuple):
    """A feature matrix and its class labels. Labels must be consecutive and cover at least two classes."""

    x: np.ndarray
    y: np.ndarray


def gini(class_weights: np.ndarray) -> np.ndarray:
    """Compute half the weighted Gini impurity of each node, given class weights along the first axis."""
    pair_products = class_weights[0] * class_weights[1]
    total_weight = class_weights[0] + class_weights[1]
    for weights in class_weights[2:]:
        pair_products += total_weight * weights
        total_weight += weights
    total_weight += _NEAR_ZERO
    return np.divide(pair_products, total_weight, out=pair_products)


def softmax(scores: np.ndarray, axis: int = -1) -> np.ndarray:
    """Convert scores to probabilities, subtracting the maximum to avoid overflow."""
    exp_scores = np.exp(scores - scores.max(axis=axis, keepdims=True))
    return exp_scores / exp_scores.sum(axis=axis, keepdims=True)


def glorot_init(rng: np.random.Generator, *shape: int) -> np.ndarray:
    """Sample Glorot uniform initial weights, which keep variance roughly constant across layers."""
    bound = np.sqrt(6 / sum(shape))
    return rng.uniform(-bound, bound, shape).astype(np.float32)


class Adam:
    """The Adam optimizer (Kingma and Ba) with default decay rates. Updates ``weights`` in place.

    The weights are replaced with views of one flat array, so the number of NumPy operations per step does not
    depend on the number of layers.
    """

    def __init__(self, weights: State, rate: float) -> None:
        self._names = list(weights)
        self._rate = rate
        self._steps = 0
        self._weights = np.concatenate(list(weights.values()), axis=None)
        views = np.split(
            self._weights, np.cumsum([value.size for value in weights.values()])[:-1]
        )
        weights.update(
            {
                name: view.reshape(weights[name].shape)
                for name, view in zip(self._names, views)
            }
        )
        self._mean, self._square = np.zeros(
            (2, len(self._weights)), self._weights.dtype
        )

    def step(self, gradients: State) -> None:
        self._steps += 1
        rate = self._rate * (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        gradient = np.concatenate([gradients[name] for name in self._names], axis=None)
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.001 * (gradient * gradient + _MIN_SQUARE - self._square)
        self._weights -= rate * self._mean / np.sqrt(self._square)
