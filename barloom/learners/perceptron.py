"""A multilayer perceptron with one hidden layer and a softmax output, trained with Adam on cross-entropy loss."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

import numpy as np

from barloom.learners.base import Adam, TrainingSet, State, glorot_init, softmax

# Each activation function (which may run in place) and its derivative in terms of the activation's output.
_ACTIVATIONS = {
    "relu": (
        lambda z: np.maximum(z, 0, out=z),
        lambda out: (out > 0).astype(out.dtype),
    ),
    "tanh": (np.tanh, lambda out: 1 - out * out),
    "logistic": (lambda z: 0.5 + 0.5 * np.tanh(0.5 * z), lambda out: out * (1 - out)),
}

# Stop early after _PATIENCE consecutive epochs that improve the loss by less than _LEAST_GAIN.
_PATIENCE, _LEAST_GAIN = 10, 1e-4


@dataclass(frozen=True)
class Perceptron:
    """An MLP with ``hidden`` units, trained for up to ``passes`` shuffled epochs with L2 strength ``penalty``."""

    name: ClassVar[str] = "MLP"
    hidden: int = 100
    activation: str = "relu"
    passes: int = 200
    batch_size: int = 200
    rate: float = 1e-3
    penalty: float = 1e-4
    seed: int = 7

    def __post_init__(self) -> None:
        if self.activation not in _ACTIVATIONS:
            raise ValueError(
                f"unknown activation {self.activation!r}; choose from {', '.join(_ACTIVATIONS)}"
            )

    def fit(self, training_sets: Sequence[TrainingSet]) -> list[State]:
        return [
            self._train(data.x.astype(np.float32), data.y) for data in training_sets
        ]

    def probabilities(self, state: State, x: np.ndarray) -> np.ndarray:
        return self._forward(state, x)[1].T

    def _forward(self, state: State, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the hidden activations and class probabilities, each with one column per row of ``x``."""
        activate, _ = _ACTIVATIONS[self.activation]
        pre_activation = state["hidden"] @ x.T
        hidden = activate(
            np.add(pre_activation, state["hidden_bias"], out=pre_activation)
        )
        return hidden, softmax(state["output"] @ hidden + state["output_bias"], axis=0)

    def _gradients(
        self, state: State, x: np.ndarray, targets: np.ndarray
    ) -> tuple[State, float]:
        """Return the gradients of the batch's mean regularised loss, and its total cross-entropy."""
        _, derivative = _ACTIVATIONS[self.activation]
        hidden, probs = self._forward(state, x)
        output_error = (probs - targets) / len(x)
        weight_decay = self.penalty / len(x)
        hidden_error = state["output"].T @ output_error
        hidden_error *= derivative(hidden)
        gradients = {
            "hidden": hidden_error @ x + weight_decay * state["hidden"],
            "hidden_bias": hidden_error.sum(axis=1, keepdims=True),
            "output": output_error @ hidden.T + weight_decay * state["output"],
            "output_bias": output_error.sum(axis=1, keepdims=True),
        }
        return gradients, -np.vdot(targets, np.log(probs + 1e-12))

    def _train(self, x: np.ndarray, y: np.ndarray) -> State:
        rng = np.random.default_rng(self.seed)
        n_classes = y.max() + 1
        targets = np.eye(n_classes, dtype=np.float32).take(y, axis=1)
        state = {
            "hidden": glorot_init(rng, self.hidden, x.shape[1]),
            "hidden_bias": np.zeros((self.hidden, 1), np.float32),
            "output": glorot_init(rng, n_classes, self.hidden),
            "output_bias": np.zeros((n_classes, 1), np.float32),
        }
        optimiser = Adam(state, self.rate)
        best_loss, epochs_without_improvement = np.inf, 0
        for _ in range(self.passes):
            loss = 0.0
            for batch in np.array_split(
                rng.permutation(len(y)), math.ceil(len(y) / self.batch_size)
            ):
                gradients, batch_loss = self._gradients(
                    state, x.take(batch, axis=0), targets.take(batch, axis=1)
                )
                optimiser.step(gradients)
                loss += batch_loss / len(y)
            epochs_without_improvement = (
                0 if loss < best_loss - _LEAST_GAIN else epochs_without_improvement + 1
            )
            best_loss = min(best_loss, loss)
            if epochs_without_improvement >= _PATIENCE:
                break
        return state
