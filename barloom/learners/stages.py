"""Preprocessing stages for classifiers, refitted on each training set to prevent data leakage."""

from dataclasses import dataclass
from typing import ClassVar

import numpy as np

from barloom.functions.numbers import TOLERANCE
from barloom.learners.base import State


class InfeasibleFitError(ValueError):
    """Raised when a stage is asked for more output columns than its input supports."""


def principal_axes(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sample covariance's eigenvalues in descending order, and its unit eigenvectors as rows.

    Eigenvalues below the tolerance are set to 0. Each vector's sign makes its largest-magnitude entry positive.
    """
    variances, eigenvectors = np.linalg.eigh(np.atleast_2d(np.cov(x, rowvar=False)))
    variances = variances[::-1]
    axes = eigenvectors.T[::-1]
    dominant_loadings = np.take_along_axis(
        axes, np.abs(axes).argmax(axis=1, keepdims=True), axis=1
    )
    return np.where(variances < TOLERANCE, 0.0, variances), axes * np.sign(
        dominant_loadings
    )


@dataclass(frozen=True)
class ScalerStage:
    """Subtract the mean and divide by the population standard deviation, or by 1 for a constant column."""

    name: ClassVar[str] = "scale"

    def fit(self, x: np.ndarray, y: np.ndarray | None = None) -> State:
        std = x.std(axis=0)
        return {
            "mean": x.mean(axis=0),
            "deviation": np.where(std < TOLERANCE, 1.0, std),
        }

    def apply(self, state: State, x: np.ndarray) -> np.ndarray:
        return (x - state["mean"]) / state["deviation"]


@dataclass(frozen=True)
class PCAStage:
    """Project onto the top ``components`` principal components, or onto all of them if ``None``."""

    name: ClassVar[str] = "pca"
    components: int | None = None

    def fit(self, x: np.ndarray, y: np.ndarray) -> State:
        if len(x) < 2 or (self.components or 0) > min(x.shape):
            raise InfeasibleFitError(
                f"{x.shape} values have no {self.components} components"
            )
        variances, axes = principal_axes(x)
        return {
            "mean": x.mean(axis=0),
            "axes": (axes * (variances[:, None] > 0))[: self.components],
        }

    def apply(self, state: State, x: np.ndarray) -> np.ndarray:
        return (x - state["mean"]) @ state["axes"].T


@dataclass(frozen=True)
class SelectKBestStage:
    """Select the top ``k`` columns by ANOVA F-score, ranked as in ``operators.selection``, or all if ``None``."""

    name: ClassVar[str] = "select"
    k: int | None = 10

    def fit(self, x: np.ndarray, y: np.ndarray) -> State:
        if (self.k or 0) > x.shape[1]:
            raise InfeasibleFitError(f"cannot keep {self.k} of {x.shape[1]} columns")
        class_counts = np.bincount(y)
        class_means = np.array(
            [x[y == label].mean(axis=0) for label in range(len(class_counts))]
        )
        ss_within = ((x - class_means[y]) ** 2).sum(axis=0)
        ss_between = class_counts @ (class_means - x.mean(axis=0)) ** 2
        is_defined = (ss_within >= TOLERANCE**2 * len(y)) & (len(class_counts) > 1)
        scores = np.divide(
            ss_between, ss_within, out=np.full(x.shape[1], -1.0), where=is_defined
        )
        order = np.argsort(-scores)
        dense_ranks = np.append(
            0,
            np.cumsum(-np.diff(scores[order]) > TOLERANCE * np.abs(scores[order][:-1])),
        )
        return {"columns": np.sort(order[np.lexsort((-order, dense_ranks))][: self.k])}

    def apply(self, state: State, x: np.ndarray) -> np.ndarray:
        return x.take(state["columns"].astype(int), axis=1)
