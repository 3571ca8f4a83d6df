"""A bidirectional GRU with attention pooling that outputs one logit per window of words.

Each window is a row of embedding indices, with 0 for padding. Both directions and all three gates are stacked, so
each time step takes only a few operations on contiguous arrays for a whole batch of windows.
"""

import numpy as np

Weights = dict[str, np.ndarray]

_WINDOW_BATCH_SIZE = 256


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialize random weights. The leading axes of the GRU weights are gate (update, reset, new) and direction."""

    def sample_normal(*shape: int) -> np.ndarray:
        return rng.standard_normal(shape, np.float32) / np.float32(np.sqrt(shape[-2]))

    return {
        "input": sample_normal(3, 2, input_size, hidden_size),
        "recurrent": sample_normal(3, 2, hidden_size, hidden_size) / 2,
        "gate_bias": np.zeros((3, 2, 1, hidden_size), np.float32),
        "attention": sample_normal(2, hidden_size, hidden_size // 2),
        "query": sample_normal(hidden_size // 2, 1),
        "output": sample_normal(2, hidden_size, 1),
        "bias": np.zeros(1, np.float32),
    }


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    result = np.tanh(values * 0.5)
    result *= 0.5
    result += 0.5
    return result


def compute_window_logits(
    weights: Weights, embeddings: np.ndarray, windows: np.ndarray
) -> np.ndarray:
    """Return one logit per window. Each embedding is projected only once, regardless of how often it is used."""
    projected = _project_inputs(weights, embeddings)
    logits = np.empty(len(windows), embeddings.dtype)
    for start in range(0, len(windows), _WINDOW_BATCH_SIZE):
        batch = windows[start : start + _WINDOW_BATCH_SIZE]
        states = _gru_forward(weights, projected, _steps(batch, len(embeddings)))
        logits[start : start + len(batch)] = _attention_forward(weights, states, batch)[
            0
        ]
    return logits


def _project_inputs(weights: Weights, embeddings: np.ndarray) -> np.ndarray:
    projected = embeddings @ weights["input"]
    projected += weights["gate_bias"]
    return projected.reshape(3, 2 * len(embeddings), -1)


def _steps(windows: np.ndarray, n_embeddings: int) -> np.ndarray:
    """Return row indices into the projected embeddings, with shape (time step, direction, window)."""
    return np.stack([windows.T, n_embeddings + windows.T[::-1]], axis=1)


def _gru_forward(
    weights: Weights,
    projected: np.ndarray,
    steps: np.ndarray,
    cache: list | None = None,
) -> np.ndarray:
    """Return hidden states by direction, position and window. If given, ``cache`` stores activations for backprop."""
    state = np.zeros((*steps.shape[1:], projected.shape[-1]), projected.dtype)
    states = np.empty((2, len(steps), *state.shape[1:]), state.dtype)
    for step, indices in enumerate(steps):
        input_proj = projected.take(indices, axis=1)
        hidden_proj = state @ weights["recurrent"]
        update, reset = sigmoid(input_proj[:2] + hidden_proj[:2])
        candidate = np.tanh(input_proj[2] + reset * hidden_proj[2])
        if cache is not None:
            cache.append((state, update, reset, candidate, hidden_proj[2]))
        state = candidate + update * (state - candidate)
        states[0, step], states[1, -1 - step] = state
    return states


def _attention_forward(
    weights: Weights, states: np.ndarray, windows: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return logits, keys, attention weights and values. The output layer is linear, so it can run before pooling."""
    flat_states = states.reshape(2, windows.size, -1)
    keys = np.tanh(np.add(*(flat_states @ weights["attention"])))
    scores = np.where(
        windows.T > 0, (keys @ weights["query"]).reshape(windows.T.shape), -1e4
    )
    attn_weights = np.exp(scores - scores.max(axis=0))
    attn_weights /= attn_weights.sum(axis=0)
    values = np.add(*(flat_states @ weights["output"])).reshape(attn_weights.shape)
    return (
        (attn_weights * values).sum(axis=0) + weights["bias"],
        keys,
        attn_weights,
        values,
    )


def compute_gradients(
    weights: Weights, embeddings: np.ndarray, windows: np.ndarray, labels: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Return the gradients of the mean cross-entropy loss with respect to the weights and the embeddings."""
    steps = _steps(windows, len(embeddings))
    cache = []
    states = _gru_forward(weights, _project_inputs(weights, embeddings), steps, cache)
    logits, keys, attn_weights, values = _attention_forward(weights, states, windows)

    d_logits = (sigmoid(logits) - labels.astype(logits.dtype)) / len(labels)
    d_values = (attn_weights * d_logits).reshape(-1, 1)
    d_scores = d_values * (values - (logits - weights["bias"])).reshape(-1, 1)
    d_keys = d_scores * weights["query"].T * (1 - keys * keys)
    flat_states = states.reshape(2, windows.size, -1)
    gradients = {
        "bias": d_logits.sum(keepdims=True),
        "output": flat_states.mT @ d_values,
        "query": keys.T @ d_scores,
        "attention": flat_states.mT @ d_keys,
        "recurrent": np.zeros_like(weights["recurrent"]),
    }
    d_states = (
        d_values * weights["output"].mT + d_keys @ weights["attention"].mT
    ).reshape(states.shape)

    d_input_proj = np.empty((3, *states.shape), states.dtype)
    d_state = 0
    for step in reversed(range(len(steps))):
        prev_state, update, reset, candidate, hidden_proj = cache[step]
        d_state = d_state + np.stack([d_states[0, step], d_states[1, -1 - step]])
        d_candidate = d_state * (1 - update) * (1 - candidate * candidate)
        d_update = d_state * (prev_state - candidate) * update * (1 - update)
        d_gates = np.stack(
            [d_update, d_candidate * hidden_proj * reset * (1 - reset), d_candidate]
        )
        d_input_proj[:, 0, step], d_input_proj[:, 1, -1 - step] = (
            d_gates[:, 0],
            d_gates[:, 1],
        )
        d_gates[2] *= reset
        gradients["recurrent"] += prev_state.mT @ d_gates
        d_state = d_state * update + (d_gates @ weights["recurrent"].mT).sum(axis=0)

    word_ids = windows.T.ravel()
    d_input_proj = d_input_proj.reshape(3, 2, windows.size, -1)
    gradients |= {
        "input": embeddings[word_ids].T @ d_input_proj,
        "gate_bias": d_input_proj.sum(axis=2, keepdims=True),
    }
    return gradients, sum_rows_by_group(
        (d_input_proj @ weights["input"].mT).sum(axis=(0, 1)), word_ids, len(embeddings)
    )


def sum_rows_by_group(
    rows: np.ndarray, group_ids: np.ndarray, n_groups: int
) -> np.ndarray:
    """Return the sum of the rows in each group."""
    sums = [np.bincount(group_ids, column, n_groups) for column in rows.T]
    return np.stack(sums, axis=1).astype(rows.dtype)


class Adam:
    """Adam optimizer with decoupled weight decay (Loshchilov and Hutter, 2019). Updates ``weights`` in place."""

    def __init__(self, weights: Weights, decay: float) -> None:
        self.weights = weights
        self.decay = decay
        self.steps = 0
        self.moments = {
            name: (np.zeros_like(value), np.zeros_like(value))
            for name, value in weights.items()
        }

    def step(self, gradients: Weights, learning_rate: float) -> None:
        """Perform a single optimization step."""
        self.steps += 1
        step_size = (
            learning_rate * (1 - 0.99**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        )
        for name, gradient in gradients.items():
            first_moment, second_moment = self.moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            self.weights[name] *= 1 - learning_rate * self.decay
            self.weights[name] -= (
                step_size * first_moment / (np.sqrt(second_moment) + 1e-5)
            )
