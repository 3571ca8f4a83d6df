"""Deduplicate logged model predictions and join them to their actual outcomes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from barloom.functions.classes import case_by_target, target_class_count
from barloom.functions.numbers import all_finite, argmax
from barloom.functions.text import quoted
from barloom.operators.labels import forward_return_exprs, label_expr
from barloom.operators.relational import first_per_key, hint_shuffle_join
from barloom.spec import BAR_KEY, TARGETS, Target

RUN_KEY = ("model_id", "symbol", "target_name")
PREDICTION_KEY = (*RUN_KEY, "trade_date")


def filter_by_targets(df: DataFrame, targets: Sequence[Target]) -> DataFrame:
    """Return the rows whose ``target_name`` matches one of ``targets``."""
    return df.filter(
        f"target_name IN ({', '.join(quoted(target.name) for target in targets)})"
    )


def get_latest_predictions(prediction_log: DataFrame) -> DataFrame:
    """Return the latest prediction for each model, symbol, target and date, whether or not it is valid."""
    return first_per_key(prediction_log, PREDICTION_KEY, "scored_at DESC")


def compute_outcomes(
    bars: DataFrame,
    targets: Sequence[Target] = TARGETS,
    extra_exprs: Sequence[str] = (),
) -> DataFrame:
    """Return each bar's ``price``, its label for every target, and the window expressions in ``extra_exprs``."""
    return_exprs = forward_return_exprs(target.horizon for target in targets)
    returns = bars.selectExpr(
        *BAR_KEY, "adj_close AS price", *extra_exprs, *return_exprs
    )
    base_columns = returns.columns[: -len(return_exprs)]
    return returns.selectExpr(
        *base_columns, *(f"{label_expr(target)} AS {target.name}" for target in targets)
    )


def with_outcomes(
    predictions: DataFrame,
    outcomes: DataFrame,
    targets: Sequence[Target] = TARGETS,
    how: str = "inner",
) -> DataFrame:
    """Join predictions to the output of :func:`compute_outcomes`, adding ``true_class`` and ``hit``.

    ``hit`` is null if the prediction cannot be evaluated. The join key includes the date, which avoids skew from
    symbols with many models.
    """
    joined = predictions.join(
        hint_shuffle_join(outcomes), list(BAR_KEY), how
    ).selectExpr(
        f"* EXCEPT ({', '.join(target.name for target in targets)})",
        f"{case_by_target(targets, lambda target: target.name)} AS true_class",
    )
    is_valid_class = f"predicted BETWEEN 1 AND {target_class_count(targets)}"
    return joined.selectExpr(
        "*", f"if({is_valid_class}, predicted = true_class, NULL) AS hit"
    )


def get_evaluable_predictions(
    prediction_log: DataFrame,
    bars: DataFrame,
    targets: Sequence[Target] = TARGETS,
    extra_exprs: Sequence[str] = (),
) -> DataFrame:
    """Return the latest predictions, dropping any that cannot be evaluated without falling back to older ones."""
    latest = get_latest_predictions(filter_by_targets(prediction_log, targets))
    return with_outcomes(
        latest, compute_outcomes(bars, targets, extra_exprs), targets
    ).filter("hit IS NOT NULL")


def most_probable_class(outputs: DataFrame) -> DataFrame:
    """Return the predicted class and ``confidence`` of each logged probability vector, or nulls if it is invalid."""
    keys = [*RUN_KEY, "split_name", "trade_date"]
    n_classes = "CASE WHEN endswith(target_name, '_dir') THEN 2 WHEN endswith(target_name, '_move') THEN 3 END"
    validated = outputs.selectExpr(
        *keys, f"if({all_finite('probs', n_classes)}, probs, NULL) AS probs"
    )
    predictions = validated.selectExpr(
        *keys, f"{argmax('probs')} AS predicted", "array_max(probs) AS confidence"
    )
    return predictions.dropDuplicates(keys)
