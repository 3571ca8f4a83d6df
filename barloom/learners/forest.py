"""Breiman's random forest, with trees grown level by level in batches."""

import itertools
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import ClassVar

import numpy as np

from barloom.learners.base import TrainingSet, State

# Trees are grown in batches of about this many sampled rows, so that the working set fits in the CPU cache.
_ROWS_PER_BATCH = 16_000


@dataclass(frozen=True)
class RandomForest:
    """Gini trees fitted on bootstrap samples, considering ``sqrt(n_features)`` random features per node.

    A node's right child is stored directly after its ``left`` child. A leaf is its own left child, so rows that
    reach it stay there for the rest of the traversal.
    """

    name: ClassVar[str] = "RandomForest"
    trees: int = 100
    max_depth: int | None = 16
    min_leaf: int = 1
    seed: int = 7

    def __post_init__(self) -> None:
        if self.trees < 1 or self.min_leaf < 1:
            raise ValueError(
                f"a forest needs a tree, and a leaf needs a row, got {self}"
            )

    def fit(self, training_sets: Sequence[TrainingSet]) -> list[State]:
        return [self._grow(data) for data in training_sets]

    def probabilities(self, state: State, x: np.ndarray) -> np.ndarray:
        feature, left, roots = (
            state[name].astype(int) for name in ("feature", "left", "roots")
        )
        row_offsets = x.shape[1] * np.arange(len(x))
        total = 0.0
        for batch in np.array_split(roots, _n_groups(self.trees, len(x))):
            node_ids = batch[:, None].repeat(len(x), axis=1)
            for _ in range(int(state["depth"])):
                goes_right = x.take(row_offsets + feature.take(node_ids)) > state[
                    "threshold"
                ].take(node_ids)
                node_ids = left.take(node_ids) + goes_right
            total += state["shares"].take(node_ids, axis=0).sum(axis=0)
        return total / self.trees

    def _grow(self, data: TrainingSet) -> State:
        rng = np.random.default_rng(self.seed)
        splitter = _Splitter(data, self.min_leaf, rng)
        levels, roots = [], []
        n_nodes = forest_depth = 0
        for batch in np.array_split(
            range(self.trees), _n_groups(self.trees, len(data.y))
        ):
            roots += range(n_nodes, n_nodes + len(batch))
            bootstrap = rng.integers(len(data.y), size=(len(batch), len(data.y)))
            for depth, level in enumerate(self._levels(data, bootstrap, splitter)):
                levels.append(level | {"left": n_nodes + level["left"]})
                n_nodes += len(level["left"])
                forest_depth = max(forest_depth, depth)
        nodes = {
            name: np.concatenate([level[name] for level in levels])
            for name in levels[0]
        }
        return nodes | {"roots": np.array(roots), "depth": np.array(forest_depth)}

    def _levels(
        self, data: TrainingSet, bootstrap: np.ndarray, splitter: "_Splitter"
    ) -> Iterator[State]:
        """Yield the nodes of a batch of trees level by level, with ``left`` relative to the level's first node."""
        x, y = data
        n_classes = y.max() + 1
        n_nodes = len(bootstrap)
        # For each bootstrap draw, track its training row and its node in the current level.
        row_ids = bootstrap.ravel()
        node_ids = np.arange(n_nodes).repeat(len(y))
        for depth in itertools.count():
            counts = np.bincount(
                node_ids * n_classes + y[row_ids], minlength=n_nodes * n_classes
            ).reshape(n_nodes, -1)
            feature = np.zeros(n_nodes, dtype=int)
            threshold = np.full(n_nodes, np.inf)
            impure = (np.count_nonzero(counts, axis=1) > 1) & (depth != self.max_depth)
            if impure.any():
                sample_mask = impure[node_ids]
                compact_ids = (impure.cumsum() - 1)[node_ids[sample_mask]]
                feature[impure], threshold[impure] = splitter.best(
                    compact_ids, row_ids[sample_mask], counts[impure]
                )
            is_split = np.isfinite(threshold)
            left_child = 2 * (is_split.cumsum() - 1)
            yield {
                "feature": feature,
                "threshold": threshold,
                "left": np.where(is_split, n_nodes + left_child, np.arange(n_nodes)),
                "shares": counts / counts.sum(axis=1, keepdims=True),
            }
            if not (n_nodes := 2 * is_split.sum()):
                return
            is_active = is_split[node_ids]
            node_ids = node_ids[is_active]
            row_ids = row_ids[is_active]
            node_ids = left_child[node_ids] + (
                x[row_ids, feature[node_ids]] > threshold[node_ids]
            )


def _n_groups(n_trees: int, n_rows: int) -> int:
    return min(n_trees, 1 + n_trees * n_rows // _ROWS_PER_BATCH)


class _Splitter:
    """Finds the best splits of many nodes at once.

    Each sample's node, rank and class are packed into one integer key, so a single sort covers all nodes.
    """

    def __init__(
        self, data: TrainingSet, min_leaf: int, random: np.random.Generator
    ) -> None:
        self._y = data.y
        self._min_leaf = min_leaf
        self._random = random
        self._ordered = np.sort(data.x.T, axis=1)
        self._ranks = np.array(
            list(map(np.searchsorted, self._ordered, data.x.T)), dtype=np.uint32
        )

    def best(
        self, nodes: np.ndarray, rows: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's best feature from a random subset, and its threshold (infinite if no split is valid)."""
        n_features, n_rows = self._ranks.shape
        n_nodes, n_classes = counts.shape
        subsets = (
            self._random.random((n_nodes, n_features))
            .argsort()[:, : math.isqrt(n_features)]
            .T
        )
        class_bits = (n_classes - 1).bit_length()
        dtype = np.promote_types(
            np.uint32, np.min_scalar_type(n_nodes * n_rows << class_bits)
        )
        keys = (
            self._ranks.take((subsets * n_rows).take(nodes, axis=1) + rows).astype(
                dtype, copy=False
            )
            << class_bits
        )
        keys += ((nodes * n_rows << class_bits) + self._y[rows]).astype(dtype)
        keys.sort(axis=1)
        gain = self._gains(keys & (2**class_bits - 1), counts)
        keys >>= class_bits
        gain[:, :-1] *= keys[:, 1:] != keys[:, :-1]

        sizes = counts.sum(axis=1)
        starts = sizes.cumsum() - sizes
        gain_by_pos = gain.max(axis=0)
        best_gain = np.maximum.reduceat(gain_by_pos, starts)
        ties = np.flatnonzero(gain_by_pos == best_gain.repeat(sizes))
        split_pos = ties[np.searchsorted(ties, starts)]
        best_idx = gain[:, split_pos].argmax(axis=0)
        feature = subsets[best_idx, np.arange(n_nodes)]
        low, high = (
            self._ordered[feature, keys[best_idx, pos] % n_rows]
            for pos in (split_pos, split_pos + 1)
        )
        return feature, np.where(
            best_gain > 0, np.minimum((low + high) / 2, np.nextafter(high, low)), np.inf
        )

    def _gains(self, classes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Compute the Gini gain of a split after each sample: squared left residuals over ``n_left * n_right``."""
        sizes = counts.sum(axis=1)
        n_right = sizes.cumsum().repeat(sizes) - np.arange(1, classes.shape[1] + 1)
        n_left = sizes.repeat(sizes) - n_right
        residuals = [
            (classes == k).cumsum(axis=1, dtype=np.int32).astype(np.float32)
            - (counts[:, k] / sizes).repeat(sizes).cumsum().astype(np.float32)
            for k in range(1, counts.shape[1])
        ]
        scale = (np.minimum(n_left, n_right) >= self._min_leaf) / np.maximum(
            n_left * n_right, 1
        )
        # The epsilon distinguishes a valid split with zero gain from an invalid split.
        return (sum(r * r for r in (*residuals, sum(residuals))) + 1e-6) * scale.astype(
            np.float32
        )
