"""Candidate splits for decision stumps and an exact search for the best split."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np

# Values within this relative tolerance differ only by rounding error and are treated as ties.
_ROUNDING_TOLERANCE = 1e-11

# Prevents division by zero when the weight on one side of a split rounds to zero.
_MIN_SPREAD = 1e-15

# Features are processed in batches of about this many cumulative sums, so that they fit in the CPU cache.
_SUMS_PER_BATCH = 16_000

# Number of consecutive rows, in a feature's sort order, that are aggregated into one block for pruning.
_BLOCK_SIZE = 12

# Up to this many values, scoring every split is faster than pruning blocks first.
_FEW_VALUES = 20_000

# Block sums use integer weights. The total weight is scaled to this value, which fits in 32 bits.
_QUANTIZATION_SCALE = 2e9


class ExactSplitter:
    """Enumerates candidate splits by ``feature`` and ``threshold`` and scores them with cumulative sums.

    For any sample weights, the best split never lies inside a run of one class (Fayyad and Irani). A feature
    that ranks the rows the same way as an earlier one is redundant and is skipped.
    """

    def __init__(self, x: np.ndarray, y: np.ndarray) -> None:
        self._columns = np.ascontiguousarray(x.T)
        self.y = y
        order = np.argsort(self._columns, axis=1, kind="stable")
        sorted_values = np.take_along_axis(self._columns, order, axis=1)
        low = sorted_values[:, :-1]
        high = sorted_values[:, 1:]
        has_gap = high - low > _ROUNDING_TOLERANCE * np.maximum(np.abs(high), 1)
        rankings = {
            order[i].tobytes() + has_gap[i].tobytes(): i
            for i in np.flatnonzero(has_gap.any(axis=1))[::-1]
        }
        features = np.array(sorted(rankings.values()), int)
        order, is_tied = order[features], np.pad(~has_gap[features], ((0, 0), (1, 1)))
        is_boundary = (np.diff(y[order]) != 0) | is_tied[:, :-2] | is_tied[:, 2:]
        is_cut = np.pad(is_boundary & has_gap[features], ((0, 0), (0, 1)))
        ranking, position = np.nonzero(is_cut)
        self.feature = features[ranking]
        self.threshold = (
            low[self.feature, position] + high[self.feature, position]
        ) / 2
        batch_size = _SUMS_PER_BATCH // len(x) + 1
        batches = (
            slice(start, start + batch_size)
            for start in range(0, len(features), batch_size)
        )
        self._groups = [
            (order[batch], np.flatnonzero(is_cut[batch])) for batch in batches
        ]
        self.order = order
        self.is_cut = is_cut
        self.is_apart = ~is_tied[:, 1:]
        self._ranking = ranking

    def best(self, weights: np.ndarray, candidates: np.ndarray | None = None) -> int:
        """Return the index of the first split with the highest Gini gain. ``weights`` must sum to 1.

        If the best split is known to be among ``candidates``, only their features are scored.
        """
        priors, batches, split_ids = np.bincount(self.y, weights), self._groups, None
        if candidates is not None:
            feature_mask = (
                np.bincount(self._ranking[candidates], minlength=len(self.order)) > 0
            )
            batches = [
                (self.order[feature_mask], np.flatnonzero(self.is_cut[feature_mask]))
            ]
            split_ids = np.flatnonzero(feature_mask.take(self._ranking))
        lanes = [
            weights,
            *(weights * ((self.y == k) - priors[k]) for k in range(1, len(priors))),
        ]
        # Packed as complex numbers, two cumulative sums cost little more than one.
        lanes[:2] = [lanes[0] + 1j * lanes[1]]
        best_idx = np.concatenate([_falls(lanes, *batch) for batch in batches]).argmax()
        return int(best_idx if split_ids is None else split_ids[best_idx])

    def goes_right(self, split_id: int) -> np.ndarray:
        return self._columns[self.feature[split_id]] > self.threshold[split_id]


class BatchSplitter:
    """Batched :meth:`ExactSplitter.best`. All problems need candidate splits and equal numbers of rows and classes."""

    def __init__(self, splitters: Sequence[ExactSplitter]) -> None:
        self._problems = splitters
        self._blocks = (
            _BlockBounds(splitters)
            if sum(s.order.size for s in splitters) > _FEW_VALUES
            else None
        )

    def best(self, weights: np.ndarray) -> list[int]:
        """Return the best split for each problem, given one row of ``weights`` per problem."""
        if self._blocks is None:
            return [splitter.best(w) for splitter, w in zip(self._problems, weights)]
        # Resolve near-ties with unquantised cumulative sums, so tie-breaking does not depend on the input size.
        shortlists = zip(self._problems, weights, self._blocks.contenders(weights))
        return [
            int(ids[0]) if len(ids) == 1 else splitter.best(w, ids)
            for splitter, w, ids in shortlists
        ]


class _BlockBounds:
    """Prunes splits in blocks of sorted rows. The sums at a block's endpoints bound the gain of every split in it.

    A row's weight and class residual are quantised and packed into one 64-bit word, so a single addition updates
    both. Every comparison allows for the worst-case quantisation error, so the best split is never pruned.
    """

    def __init__(self, splitters: Sequence[ExactSplitter]) -> None:
        y = np.array([s.y for s in splitters])
        n_rows, n_classes = y.shape[1], y.max() + 1

        def to_blocks(parts: list[np.ndarray], fill: int) -> np.ndarray:
            padded = np.pad(
                np.vstack(parts),
                ((0, 0), (_BLOCK_SIZE, -n_rows % _BLOCK_SIZE)),
                constant_values=fill,
            )
            return padded.reshape(-1, _BLOCK_SIZE)

        # Indexed by (problem, ranking, block), then position. Padding is a zero-weight row and starts each ranking.
        self._members = to_blocks(
            [s.order + i * n_rows for i, s in enumerate(splitters)], y.size
        )
        self._by_place = list(self._members.T.copy())
        self._is_cut = to_blocks([s.is_cut for s in splitters], False)
        self._has_cut = self._is_cut[1:].any(axis=1)
        self._cut_no = to_blocks(
            [s.is_cut.cumsum().reshape(-1, n_rows) - 1 for s in splitters], 0
        )
        self._ends_apart = to_blocks([s.is_apart for s in splitters], False)[
            :, -1
        ].astype(np.float32)
        self._per_ranking = len(self._members) // sum(len(s.order) for s in splitters)
        self._sizes = np.array([len(s.order) * self._per_ranking for s in splitters])
        self._bounds = np.append(0, self._sizes.cumsum())
        self._classes = (y + n_classes * np.arange(len(y))[:, None]).ravel()
        # With classes encoded as the vertices of a regular simplex, the gain needs only the norm of the residual.
        self._corners = (
            np.linalg.eigh(np.eye(n_classes) - 1 / n_classes)[1].T[1:] / 2**0.5
        )
        self._halves = np.zeros((y.size + 1, 2 * n_classes - 2), "<i4")
        # Worst-case quantisation and float32 error of a cumulative sum, as a fraction of the total weight.
        self._error = float(
            n_rows * (n_classes - 1) ** 0.5 / 2 / _QUANTIZATION_SCALE + 2**-22
        )

    def contenders(self, weights: np.ndarray) -> list[np.ndarray]:
        """Return, for each problem, the splits whose gain is within rounding error of the maximum."""
        priors = np.bincount(self._classes, weights.ravel()).reshape(len(weights), -1)
        steps = (
            self._corners[:, None] - (self._corners @ priors.T)[:, :, None]
        ).reshape(len(self._corners), -1)
        max_step = float((steps * steps).sum(axis=0).max()) ** 0.5
        error = self._error
        scaled_weights = weights.ravel() * _QUANTIZATION_SCALE
        self._halves.T[0::2, :-1] = np.rint(scaled_weights)
        self._halves.T[1::2, :-1] = np.rint(
            steps.take(self._classes, axis=1) * scaled_weights
        )
        packed = self._halves.view("<i8")
        block_sums = packed.take(self._by_place[0], axis=0, mode="wrap")
        for row_ids in self._by_place[1:]:
            block_sums += packed.take(row_ids, axis=0, mode="wrap")
        by_ranking = block_sums.reshape(-1, self._per_ranking, packed.shape[1])
        by_ranking.cumsum(axis=1, out=by_ranking)
        weight, sq_norm, denom = self._unpacked(block_sums)
        best_gain = np.maximum(
            np.maximum.reduceat(sq_norm * self._ends_apart / denom, self._bounds[:-1])
            - error,
            0,
        )

        # Within a block, the residual norm exceeds its mean at the endpoints by at most half the total step length.
        norm = np.sqrt(sq_norm, out=sq_norm)
        norm_bound = (
            (weight[1:] - weight[:-1]) * max_step
            + norm[1:]
            + norm[:-1]
            + 4 * error * _QUANTIZATION_SCALE
        )
        min_denom = (
            np.minimum(denom[1:], denom[:-1]) - 3 * error * _QUANTIZATION_SCALE**2
        )
        is_pruned = (
            norm_bound * norm_bound
            < (4 * best_gain).repeat(self._sizes)[1:] * min_denom
        )
        active_blocks = (self._has_cut & ~is_pruned).nonzero()[0] + 1

        sums = packed.take(
            self._members.take(active_blocks, axis=0), axis=0, mode="wrap"
        )
        sums[:, 0] += block_sums.take(active_blocks - 1, axis=0)
        _, sq_norm, denom = self._unpacked(
            sums.cumsum(axis=1, out=sums).reshape(-1, packed.shape[1])
        )
        is_cut, split_ids = (
            values.take(active_blocks, axis=0).ravel()
            for values in (self._is_cut, self._cut_no)
        )
        gains = sq_norm * is_cut / denom
        # A residual is at most twice the largest step times the denominator, which bounds the error of a gain.
        tolerance = (1 + 4 * max_step + 12 * max_step**2) * error
        spans = (
            slice(*pair)
            for pair in pairwise(
                (active_blocks.searchsorted(self._bounds) * _BLOCK_SIZE).tolist()
            )
        )
        return [
            split_ids[span][
                is_cut[span] & ~(gains[span] < gains[span].max() - tolerance)
            ]
            for span in spans
        ]

    def _unpacked(self, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the left weight, squared residual norm and product of both sides' weights, offset to avoid 0."""
        halves = sums.view("<i4").T
        weight = halves[0].astype(np.float32)
        sq_norm = np.square(halves[1], dtype=np.float32)
        for residual in halves[3::2]:
            sq_norm += np.square(residual, dtype=np.float32)
        return (
            weight,
            sq_norm,
            weight * (_QUANTIZATION_SCALE - weight)
            + 2 * self._error * _QUANTIZATION_SCALE**2,
        )


def _falls(
    lanes: list[np.ndarray], order: np.ndarray, last_left: np.ndarray
) -> np.ndarray:
    """Compute the Gini gain of each split in a batch of features, up to a constant factor.

    The gain is the sum of the squared class residuals on the left, divided by the product of the left and right
    weights. The residuals sum to 0, so the first class needs no cumulative sum of its own.
    """
    packed, *residuals = (
        lane.take(order, mode="wrap").cumsum(axis=1).take(last_left, mode="wrap")
        for lane in lanes
    )
    weight = packed.real.copy()
    residual_sum = packed.imag.copy()
    gain = residual_sum * residual_sum
    for residual in residuals:
        residual_sum += residual
        gain += residual_sum * residual
    weight *= 1 - weight
    return np.divide(gain, np.maximum(weight, _MIN_SPREAD, out=weight), out=gain)
