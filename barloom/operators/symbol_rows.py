"""A symbol's modelling rows on their way into a task, and the predictions on their way out."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barloom.functions.arrow import to_matrix
from barloom.learners.base import State
from barloom.learners.chain import Chain
from barloom.operators.features import IS_TRAIN
from barloom.spec import Target

# The rows that a model scored, as parallel arrays. `prob_up` is the chance of the highest class.
SCORED_TYPE = """struct<epoch_day: array<int>, is_train: array<boolean>, true_class: array<int>,
    prob_up: array<double>, predicted: array<int>>"""

Scored = dict[str, np.ndarray]


class SymbolRows:
    """One symbol's train rows by date, then its validation rows by date, with classes counted from 0."""

    def __init__(self, table: pa.Table, targets: Sequence[Target]) -> None:
        table = table.sort_by([("is_train", "descending"), ("epoch_day", "ascending")])
        self.symbol = table["symbol"][0].as_py()
        self.x = to_matrix(table["features"])
        self.epoch_day = table["epoch_day"].to_numpy()
        self.is_train = table["is_train"].to_numpy()
        self.labels = {
            target.name: table[target.name].to_numpy() - 1 for target in targets
        }
        self.n_classes = {target.name: target.n_classes for target in targets}

    @staticmethod
    def columns(targets: Sequence[Target]) -> list[str]:
        """SQL for what a task needs of the modelling rows."""
        own = [
            "symbol",
            "unix_date(trade_date) AS epoch_day",
            f"{IS_TRAIN} AS is_train",
            "features",
        ]
        return own + [target.name for target in targets]

    def score(
        self, chain: Chain, state: State, target_name: str, rows: slice = slice(None)
    ) -> Scored:
        chances = chain.probabilities(state, self.x[rows], self.n_classes[target_name])
        return to_scored(
            self.epoch_day[rows],
            self.is_train[rows],
            self.labels[target_name][rows],
            chances,
        )


def predict_class(chances: np.ndarray) -> np.ndarray:
    """The class, from 1, of each row of probabilities. Of two classes, the second needs more than a half."""
    best = chances[:, 1] > 0.5 if chances.shape[1] == 2 else chances.argmax(axis=1)
    return best.astype(np.int32) + 1


def to_scored(
    epoch_day: np.ndarray, is_train: np.ndarray, y: np.ndarray, chances: np.ndarray
) -> Scored:
    """A value of ``SCORED_TYPE`` from the rows' class probabilities."""
    return {
        "epoch_day": epoch_day,
        "is_train": is_train,
        "true_class": y + 1,
        "prob_up": chances[:, -1].copy(),
        "predicted": predict_class(chances),
    }


def explode_predictions(fitted: DataFrame, *keys: str) -> DataFrame:
    """One row per model, told apart by ``symbol`` and any ``keys``, and row in its ``scored`` column."""
    arrays = fitted.select(*keys, "symbol", "scored.*")
    rows = arrays.selectExpr(
        *keys,
        "symbol",
        "inline(arrays_zip(epoch_day, is_train, true_class, prob_up, predicted))",
    )
    return rows.selectExpr(
        *keys,
        "symbol",
        "date_from_unix_date(epoch_day) AS trade_date",
        "if(is_train, 'train', 'validation') AS split_name",
        "true_class",
        "prob_up",
        "predicted",
    )
