"""State for checkpointing recursive indicators and resuming them from a given bar."""

from collections.abc import Callable, Sequence
from itertools import islice

import numpy as np


class RecurrenceState:
    """Track the recurrences over one series so that their state can be saved after any bar.

    Given a ``saved_state``, the recurrences resume from it over the last ``n_new`` bars, and their output for
    earlier bars is not valid. The state is a flat list in the order in which the recurrences run.
    """

    def __init__(
        self, saved_state: Sequence[float] | None = None, n_new: int = 0
    ) -> None:
        self.resumes = saved_state is not None
        self.n_new = n_new
        self._saved = iter(saved_state or ())
        self._traces: list[tuple[Sequence, int]] = []

    def run(
        self, recurrence: Callable[[np.ndarray], np.ndarray], terms: np.ndarray
    ) -> np.ndarray:
        """Apply and track a recurrence, which must return a term unchanged if only zeros precede it."""
        if self.resumes:
            n_processed = len(terms) - self.n_new
            terms = np.concatenate(
                [np.zeros(n_processed - 1), self.recall(1), terms[n_processed:]]
            )
        values = recurrence(terms)
        self.follow(values)
        return values

    def recall(self, count: int) -> list[float]:
        """Consume and return the next ``count`` values of the saved state."""
        return list(islice(self._saved, count))

    def follow(self, values: Sequence, depth: int = 1) -> None:
        """Track per-bar values aligned to the end of the series. Each snapshot includes its trailing ``depth``."""
        self._traces.append((values, depth))

    def state(self, offset: int) -> list[float]:
        """Return a snapshot of the state as of ``offset`` bars before the last bar."""
        windows = (
            values[len(values) - offset - depth : len(values) - offset]
            for values, depth in self._traces
        )
        return [float(value) for window in windows for value in np.ravel(window)]


class _NoOpState(RecurrenceState):
    def follow(self, values: Sequence, depth: int = 1) -> None:
        pass


# Default for full-series computations that do not need to save state.
STATELESS = _NoOpState()
