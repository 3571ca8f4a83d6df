"""Model pipelines (preprocessing stages and a classifier) and their hyperparameter grid searches."""

import itertools
import json
import time
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any, NamedTuple

import numpy as np

from barloom.learners.base import TrainingSet, State
from barloom.learners.boosting import BoostedStumps
from barloom.learners.forest import RandomForest
from barloom.learners.perceptron import Perceptron
from barloom.learners.stages import (
    InfeasibleFitError,
    PCAStage,
    ScalerStage,
    SelectKBestStage,
)
from barloom.spec import FoldScheme

Stage = ScalerStage | PCAStage | SelectKBestStage
Classifier = BoostedStumps | RandomForest | Perceptron

# Registry of steps by serialized name. Add a class here to reload models that use it.
STEPS = {
    step.name: step
    for step in (
        ScalerStage,
        PCAStage,
        SelectKBestStage,
        BoostedStumps,
        RandomForest,
        Perceptron,
    )
}

_MODEL_STEP = "model"


def _extract_step_entries(entries: Mapping[str, Any], step: str) -> dict[str, Any]:
    """Return the entries whose keys start with ``<step>__``, with that prefix removed."""
    prefix = f"{step}__"
    return {
        name.removeprefix(prefix): value
        for name, value in entries.items()
        if name.startswith(prefix)
    }


def _add_step_prefix(entries: Mapping[str, Any], step: str) -> dict[str, Any]:
    return {f"{step}__{name}": value for name, value in entries.items()}


@dataclass(frozen=True)
class Chain:
    """A pipeline of preprocessing stages followed by a classifier.

    Hyperparameters are prefixed with their step name, as in ``select__k`` or ``model__rounds``.
    """

    stages: tuple[Stage, ...]
    classifier: Classifier

    def __post_init__(self) -> None:
        object.__setattr__(self, "stages", tuple(self.stages))
        if len(self._steps) <= len(self.stages):
            raise ValueError("a chain takes each kind of stage once")

    @classmethod
    def from_saved(
        cls, model_name: str, stages: Sequence[str], params: Mapping[str, str]
    ) -> "Chain":
        """Rebuild a chain from its saved model name, ``stage_names`` and ``params``."""
        chain = cls(tuple(STEPS[name]() for name in stages), STEPS[model_name]())
        return chain.with_settings(
            {name: json.loads(setting) for name, setting in params.items()}
        )

    @property
    def _steps(self) -> dict[str, Stage | Classifier]:
        return {stage.name: stage for stage in self.stages} | {
            _MODEL_STEP: self.classifier
        }

    @property
    def stage_names(self) -> list[str]:
        return [stage.name for stage in self.stages]

    @property
    def params(self) -> dict[str, str]:
        """All hyperparameters, with JSON-encoded values."""
        step_params = (
            _add_step_prefix(asdict(step), name) for name, step in self._steps.items()
        )
        return {
            name: json.dumps(value)
            for entries in step_params
            for name, value in entries.items()
        }

    def with_settings(self, settings: Mapping[str, Any]) -> "Chain":
        if unknown := sorted(set(settings) - set(self.params)):
            raise ValueError(
                f"unknown settings {unknown}; this chain has {', '.join(self.params)}"
            )
        *stages, classifier = (
            replace(step, **_extract_step_entries(settings, name))
            for name, step in self._steps.items()
        )
        return Chain(tuple(stages), classifier)

    def within(self, width: int) -> "Chain":
        """Adapt the chain to ``width`` features. Stages configured for more keep all their input dimensions."""
        sizes = {
            name: json.loads(self.params.get(name, "null"))
            for name in ("pca__components", "select__k")
        }
        return self.with_settings(
            {name: None for name, size in sizes.items() if (size or 0) > width}
        )

    def probabilities(self, state: State, x: np.ndarray, n_classes: int) -> np.ndarray:
        """Predict probabilities for all target classes. Classes not seen in training get 0."""
        for stage in self.stages:
            x = stage.apply(_extract_step_entries(state, stage.name), x)
        classes = state["classes"].astype(int)
        probs = np.zeros((len(x), n_classes))
        probs[:, classes] = (
            self.classifier.probabilities(_extract_step_entries(state, _MODEL_STEP), x)
            if len(classes) > 1
            else 1.0
        )
        return probs


@dataclass(frozen=True)
class Search:
    """A grid search specification: a chain, its hyperparameter grid and a cross-validation scheme."""

    chain: Chain
    grid: Mapping[str, Sequence[Any]] = field(default_factory=dict)
    folds: FoldScheme = FoldScheme()

    @property
    def candidates(self) -> list[Chain]:
        """One chain per grid combination, with the last parameter varying fastest. Ties go to the earliest."""
        combinations = itertools.product(*self.grid.values())
        return [
            self.chain.with_settings(dict(zip(self.grid, values)))
            for values in combinations
        ]

    def within(self, width: int) -> "Search":
        """Adapt the search to ``width`` features. If every candidate needs more, tune only the classifier."""
        if any(chain.within(width) == chain for chain in self.candidates):
            return self
        grid = {
            name: values
            for name, values in self.grid.items()
            if name.startswith(_MODEL_STEP)
        }
        return Search(self.candidates[0].within(width), grid, self.folds)


def build_searches(
    fold_schemes: Iterable[FoldScheme],
    stage_lists: Iterable[Sequence[Stage]],
    grids: Mapping[Classifier, Mapping[str, Sequence[Any]]],
) -> list[Search]:
    """Build one search per fold scheme, stage list and classifier, skipping grid entries for unused stages."""
    searches = []
    for folds, stages, (classifier, grid) in itertools.product(
        fold_schemes, stage_lists, grids.items()
    ):
        unused_steps = set(STEPS) - {stage.name for stage in stages}
        filtered_grid = {
            name: values
            for name, values in grid.items()
            if name.split("__")[0] not in unused_steps
        }
        searches.append(Search(Chain(tuple(stages), classifier), filtered_grid, folds))
    return searches


FitTask = tuple[Chain, str]


class FitResult(NamedTuple):
    """A chain's fitted state (``None`` if infeasible) and its amortized training time."""

    state: State | None
    seconds: float


def fit_chains(
    x: np.ndarray, labels: Mapping[str, np.ndarray], tasks: Sequence[FitTask]
) -> list[FitResult]:
    """Fit each ``(chain, target name)`` task on the same rows.

    Tasks with the same classifier are batched. Boosted chains that differ only in their number of rounds
    share the longest fit, and each uses only its first ``rounds`` stumps for prediction.
    """
    resolved_tasks = [_find_max_rounds_task(task, tasks) for task in tasks]
    fits: dict[FitTask, FitResult] = {}
    batches: dict[Classifier, dict[FitTask, TrainingSet]] = defaultdict(dict)
    for chain, target in dict.fromkeys(resolved_tasks):
        start_time = time.perf_counter()
        state, training_set = _fit_stages(chain, x, labels[target])
        fits[chain, target] = FitResult(state, time.perf_counter() - start_time)
        if training_set is not None:
            batches[chain.classifier][chain, target] = training_set
    for classifier, batch in batches.items():
        start_time = time.perf_counter()
        states = classifier.fit(list(batch.values()))
        seconds = (time.perf_counter() - start_time) / len(batch)
        for task, state in zip(batch, states):
            fits[task] = FitResult(
                fits[task].state | _add_step_prefix(state, _MODEL_STEP),
                fits[task].seconds + seconds,
            )
    return [
        FitResult(fits[task].state, fits[task].seconds / resolved_tasks.count(task))
        for task in resolved_tasks
    ]


def _fit_stages(
    chain: Chain, x: np.ndarray, labels: np.ndarray
) -> tuple[State | None, TrainingSet | None]:
    """Fit the preprocessing stages and return their state and the transformed training set.

    The training set is ``None`` if there is only one class. Both are ``None`` if a stage is infeasible.
    """
    classes, y = np.unique(labels, return_inverse=True)
    state = {"classes": classes}
    for stage in chain.stages:
        try:
            stage_state = stage.fit(x, y)
        except InfeasibleFitError:
            return None, None
        x = stage.apply(stage_state, x)
        state |= _add_step_prefix(stage_state, stage.name)
    return state, TrainingSet(x, y) if len(classes) > 1 else None


def _find_max_rounds_task(task: FitTask, tasks: Sequence[FitTask]) -> FitTask:
    """Return the task with the most boosting rounds among those otherwise identical to ``task``."""
    chain, target = task
    if not isinstance(chain.classifier, BoostedStumps):
        return task
    round_counts = {
        other.classifier.rounds
        for other, _ in tasks
        if isinstance(other.classifier, BoostedStumps)
    }
    boosters = (
        replace(chain.classifier, rounds=rounds)
        for rounds in sorted(round_counts, reverse=True)
    )
    return next(
        other
        for booster in boosters
        if (other := (Chain(chain.stages, booster), target)) in tasks
    )
