"""Baseline classifiers that a model must outperform: the majority training class and a random class."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from barloom.functions import confusion
from barloom.functions.classes import explode_targets
from barloom.functions.numbers import argmax, draw, total
from barloom.functions.series import SYMBOL_KEYS, partition_window
from barloom.operators.features import IS_TRAIN, IS_VALIDATION
from barloom.operators.labels import count_classes, class_counts_expr
from barloom.operators.metrics import (
    compute_confusion_matrices,
    confusion_matrix_expr,
    with_metrics,
)
from barloom.operators.predictions import RUN_KEY
from barloom.operators.relational import aggregate, salted_join
from barloom.spec import BAR_KEY, TARGETS, Target

BASELINE_METRICS = ("accuracy", *confusion.PRECISION_METRICS)
_BASELINES = {"dummy": "majority_class", "random": "random_class"}


def predict_baselines(
    labelled: DataFrame, targets: Sequence[Target] = TARGETS, seed: int = 7
) -> DataFrame:
    """Return both baseline predictions for each validation row and target, skipping symbols without training rows.

    ``random_class`` is sampled uniformly from the classes seen in training, regardless of their frequency.
    """
    count_exprs = [
        f"{class_counts_expr(target, IS_TRAIN, partition_window())} AS {target.name}_counts"
        for target in targets
    ]
    with_counts = labelled.selectExpr(
        "*", f"count_if({IS_TRAIN}) {partition_window()} AS n_train", *count_exprs
    )
    explode_expr = explode_targets(
        targets, true_class=lambda t: t.name, counts=lambda t: f"{t.name}_counts"
    )
    validation_df = with_counts.filter(f"{IS_VALIDATION} AND n_train > 0").selectExpr(
        *BAR_KEY, "n_train", explode_expr
    )
    with_train_classes = validation_df.selectExpr(
        "*", "filter(sequence(1, size(counts)), no -> counts[no - 1] > 0) AS seen"
    )
    return with_train_classes.selectExpr(
        "* EXCEPT (counts, seen)",
        "size(seen) AS n_classes",
        f"{argmax('counts')} AS majority_class",
        f"seen[{draw('size(seen)', seed, [*BAR_KEY, 'target_name'])}] AS random_class",
    )


def score_baselines(
    labelled: DataFrame, targets: Sequence[Target] = TARGETS, seed: int = 7
) -> DataFrame:
    """Compute validation accuracy and precision for the ``dummy`` and ``random`` baselines per symbol and target."""
    scores = aggregate(
        predict_baselines(labelled, targets, seed),
        ["symbol", "target_name", "n_train", "majority_class"],
        "count(*) AS n_validation",
        *(
            f"{confusion_matrix_expr(targets, column)} AS {name}_matrix"
            for name, column in _BASELINES.items()
        ),
    )
    for name in _BASELINES:
        scores = with_metrics(scores, BASELINE_METRICS, f"{name}_matrix", f"{name}_")
        scores = scores.drop(f"{name}_matrix", f"{name}_n_rows")
    return scores


def gate_runs(
    evaluated: DataFrame,
    labelled: DataFrame,
    margin: float,
    cap: float,
    targets: Sequence[Target] = TARGETS,
) -> DataFrame:
    """Check each run's validation accuracy against a threshold set by the majority-class baseline on the same days."""
    runs = compute_confusion_matrices(evaluated.filter(IS_VALIDATION), RUN_KEY, targets)
    class_counts = count_classes(labelled.filter(IS_TRAIN), SYMBOL_KEYS, targets)
    majority_classes = class_counts.select("symbol", "target_name", "majority_class")
    row_count_expr = confusion.matrix_total("matrix")
    comparison = salted_join(
        runs, majority_classes, ["symbol", "target_name"], ["model_id"]
    ).selectExpr(
        *RUN_KEY,
        "matrix",
        f"{row_count_expr} AS n_rows",
        f"{confusion.accuracy('matrix')} AS accuracy",
        "majority_class",
        f"{total('matrix[majority_class - 1]', '0L')} / {row_count_expr} AS majority_accuracy",
    )
    with_threshold = comparison.selectExpr(
        "*", f"{confusion.accuracy_threshold('majority_accuracy', margin, cap)} AS gate"
    )
    return with_threshold.selectExpr("*", "accuracy >= gate AS passed")
