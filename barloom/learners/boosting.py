"""Boosted decision stumps: SAMME.R (Zhu, Zou, Rosset and Hastie) with the Gini criterion."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched, compress
from typing import ClassVar

import numpy as np

from barloom.learners.base import TrainingSet, State, gini, softmax
from barloom.learners.cuts import BatchSplitter, ExactSplitter

# Class probabilities are clipped to this minimum before taking the logarithm.
MIN_PROBABILITY = 2.0**-52

# Keeps products of sample weights out of the subnormal range, where arithmetic is slow.
_MIN_WEIGHT = 1e-150

# Approximate limit on the total feature values in a batch of same-shaped training sets.
_VALUES_PER_BATCH = 400_000

# The split index for one boosting round and the class probabilities of its two leaves.
_Stump = tuple[int, np.ndarray]


def split_impurity(left: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Compute the impurity after each split from its left and total class weights (classes on the first axis)."""
    right = total - left
    impurity = gini(np.abs(right, out=right))
    return np.add(impurity, gini(left), out=impurity)


def leaf_probabilities(leaf_weights: np.ndarray) -> np.ndarray:
    """Normalize class weights along the last axis into probabilities that sum to exactly 1."""
    probs = leaf_weights / np.maximum(leaf_weights.sum(axis=-1, keepdims=True), 1e-300)
    probs[..., 0] = np.abs(1 - probs[..., 1:].sum(axis=-1))
    return probs


def leaf_log_scores(probs: np.ndarray) -> np.ndarray:
    """Return the clipped log probabilities that a leaf contributes to the class scores."""
    return np.log(np.maximum(probs, MIN_PROBABILITY))


def weight_update_factors(
    leaf_weights: np.ndarray, probs: np.ndarray, class_mask: np.ndarray, rate: float
) -> np.ndarray:
    """Compute sample weight multipliers per leaf and class, normalized to preserve the total weight."""
    log_probs = leaf_log_scores(probs) * class_mask
    factors = np.exp(
        rate
        * (
            log_probs.sum(axis=-1, keepdims=True)
            / class_mask.sum(axis=-1, keepdims=True)
            - log_probs
        )
    )
    sum_kwargs = {"axis": (-2, -1), "keepdims": True}
    return factors * (
        leaf_weights.sum(**sum_kwargs) / (factors * leaf_weights).sum(**sum_kwargs)
    )


@dataclass(frozen=True)
class BoostedStumps:
    """An AdaBoost classifier with ``rounds`` stumps, learning rate ``rate`` and exact split search."""

    name: ClassVar[str] = "AdaBoost"
    rounds: int = 50
    rate: float = 1.0

    def fit(self, training_sets: Sequence[TrainingSet]) -> list[State]:
        """Fit one model per training set, stopping early only if no split exists or a single stump fits perfectly."""
        indices_by_shape, states = defaultdict(list), {}
        for i, (x, y) in enumerate(training_sets):
            indices_by_shape[x.shape, y.max()].append(i)
        for indices in indices_by_shape.values():
            for batch in batched(
                indices, 1 + _VALUES_PER_BATCH // (1 + training_sets[indices[0]].x.size)
            ):
                splitters = [ExactSplitter(*training_sets[i]) for i in batch]
                states.update(
                    zip(
                        batch,
                        map(
                            _stumps_to_state,
                            splitters,
                            _fit_stumps(splitters, self.rounds, self.rate),
                        ),
                    )
                )
        return [states[i] for i in range(len(training_sets))]

    def staged_scores(self, state: State, x: np.ndarray) -> np.ndarray:
        """Return cumulative class scores with shape ``(n_stumps, n_rows, n_classes)``."""
        goes_right = x.T[state["feature"].astype(int)] > state["threshold"][:, None]
        left, right = np.moveaxis(leaf_log_scores(state["shares"]), 1, 0)
        return np.where(goes_right[:, :, None], right[:, None], left[:, None]).cumsum(
            axis=0
        )

    def probabilities(self, state: State, x: np.ndarray) -> np.ndarray:
        """Predict class probabilities from the first ``rounds`` stumps, so ``state`` may come from a longer fit."""
        if not len(state["feature"]):
            return np.tile(state["prior"], (len(x), 1))
        stump_slice = slice(self.rounds)
        goes_right = (
            x[:, state["feature"][stump_slice].astype(int)]
            > state["threshold"][stump_slice]
        )
        left, right = np.moveaxis(leaf_log_scores(state["shares"][stump_slice]), 1, 0)
        return softmax(self.rate * (left.sum(axis=0) + goes_right @ (right - left)))


def _stumps_to_state(cuts: ExactSplitter, stumps: list[_Stump]) -> State:
    split_indices = [split for split, _ in stumps]
    return {
        "feature": cuts.feature[split_indices],
        "threshold": cuts.threshold[split_indices],
        "shares": np.reshape([probs for _, probs in stumps], (-1, 2, cuts.y.max() + 1)),
        "prior": np.bincount(cuts.y) / len(cuts.y),
    }


def _fit_stumps(
    splitters: Sequence[ExactSplitter], rounds: int, rate: float
) -> list[list[_Stump]]:
    """Fit stumps for training sets with equal row and class counts, vectorizing each round across the batch."""
    n_rows = len(splitters[0].y)
    n_classes = splitters[0].y.max() + 1
    ensembles = [[] for _ in splitters]
    class_mask = np.ones(n_classes)
    batch_splitter = None
    active = [
        (splitter, ensemble)
        for splitter, ensemble in zip(splitters, ensembles)
        if len(splitter.feature)
    ]
    weights = np.full((len(active), n_rows), 1 / n_rows)
    for _ in range(rounds):
        if not active:
            break
        if batch_splitter is None:
            batch_splitter = BatchSplitter([splitter for splitter, _ in active])
            class_offsets = np.array(
                [
                    splitter.y + 2 * n_classes * i
                    for i, (splitter, _) in enumerate(active)
                ]
            )
        splits = batch_splitter.best(weights)
        bins = class_offsets + n_classes * np.array(
            [splitter.goes_right(split) for (splitter, _), split in zip(active, splits)]
        )
        leaf_weights = np.bincount(
            bins.ravel(), weights.ravel(), len(active) * 2 * n_classes
        ).reshape(-1, 2, n_classes)
        probs = leaf_probabilities(leaf_weights)
        for (_, ensemble), stump in zip(active, zip(splits, probs)):
            ensemble.append(stump)
        weights *= weight_update_factors(leaf_weights, probs, class_mask, rate).take(
            bins
        )
        np.maximum(
            weights / weights.sum(axis=1, keepdims=True), _MIN_WEIGHT, out=weights
        )
        if not all(
            active_mask := [
                np.count_nonzero(stump_weights) > 2 for stump_weights in leaf_weights
            ]
        ):
            active, weights, batch_splitter = (
                list(compress(active, active_mask)),
                weights[active_mask],
                None,
            )
    return ensembles
