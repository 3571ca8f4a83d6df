"""End-of-day snapshots of each run's validation metrics, for every day on which it was scored."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from barloom.functions.numbers import array_expr
from barloom.functions.series import to_utc_date
from barloom.operators.features import IS_VALIDATION
from barloom.operators.metrics import with_metrics
from barloom.operators.predictions import (
    PREDICTION_KEY,
    RUN_KEY,
    filter_by_targets,
    compute_outcomes,
    with_outcomes,
)
from barloom.operators.relational import aggregate
from barloom.spec import TARGETS, Target


def compute_metrics_history(
    prediction_log: DataFrame, bars: DataFrame, targets: Sequence[Target] = TARGETS
) -> DataFrame:
    """Compute ``n_rows`` and all metrics for each run and UTC ``scored_day`` that has a validation prediction.

    A prediction is added to its run's confusion matrix on the day it is scored and subtracted on the day it is rescored.
    The matrices are running sums of these deltas, so the log is read once regardless of how many versions a run has.
    """
    daily_predictions = aggregate(
        filter_by_targets(prediction_log, targets).selectExpr(
            "*", f"{to_utc_date('scored_at')} AS scored_day"
        ),
        [*PREDICTION_KEY, "scored_day"],
        f"max_by(if({IS_VALIDATION}, predicted, NULL), scored_at) AS predicted",
        f"any({IS_VALIDATION}) AS is_version",
    )
    next_day_expr = f"lead(scored_day) OVER (PARTITION BY {', '.join(PREDICTION_KEY)} ORDER BY scored_day) AS next_day"
    evaluated = with_outcomes(
        daily_predictions.selectExpr("*", next_day_expr),
        compute_outcomes(bars, targets),
        targets,
        "left",
    )
    delta_expr = "stack(2, scored_day, 1L, is_version, next_day, -1L, false) AS (scored_day, step, is_version)"
    deltas = evaluated.selectExpr(
        *RUN_KEY, "hit", "true_class", "predicted", delta_expr
    ).dropna(subset="scored_day")

    classes = range(1, max(target.n_classes for target in targets) + 1)
    cell_exprs = (
        f"sum(if(hit IS NOT NULL AND true_class = {row} AND predicted = {column}, step, 0)) AS cell_{row}_{column}"
        for row in classes
        for column in classes
    )
    daily_deltas = aggregate(
        deltas, [*RUN_KEY, "scored_day"], "any(is_version) AS counts", *cell_exprs
    )
    cumulative_window = f"OVER (PARTITION BY {', '.join(RUN_KEY)} ORDER BY scored_day)"
    matrix_expr = array_expr(
        array_expr(
            f"sum(cell_{row}_{column}) {cumulative_window}" for column in classes
        )
        for row in classes
    )
    snapshots = daily_deltas.selectExpr(
        *RUN_KEY, "scored_day", "counts", f"{matrix_expr} AS matrix"
    ).filter("counts")
    return with_metrics(snapshots).drop("counts", "matrix")
