"""Classification metrics. Predictions must have ``target_name``, ``true_class`` and ``predicted`` columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from barloom.functions import confusion
from barloom.functions.classes import (
    format_interval,
    target_class_edges,
    target_class_count,
)
from barloom.operators.features import IS_TRAIN, IS_VALIDATION
from barloom.operators.relational import aggregate, salted_join
from barloom.spec import TARGETS, Target


def confusion_matrix_expr(
    targets: Sequence[Target], prediction_column: str = "predicted", among: str = "true"
) -> str:
    """Return a SQL aggregate for a group's confusion matrix, sized to the class count of its ``target_name``."""
    padded_matrix = confusion.confusion_matrix_agg(
        max(target.n_classes for target in targets), prediction_column, among
    )
    size_expr = target_class_count(targets)
    return f"transform(slice({padded_matrix}, 1, {size_expr}), row -> slice(row, 1, {size_expr}))"


def compute_confusion_matrices(
    predictions: DataFrame, keys: Sequence[str], targets: Sequence[Target] = TARGETS
) -> DataFrame:
    """Compute one confusion ``matrix`` per group. ``keys`` must include ``target_name``."""
    return aggregate(predictions, keys, f"{confusion_matrix_expr(targets)} AS matrix")


def with_metrics(
    matrices: DataFrame,
    metric_names: Sequence[str] = confusion.METRICS,
    matrix_column: str = "matrix",
    prefix: str = "",
) -> DataFrame:
    """Add ``n_rows`` and the requested metrics, computed from each row's confusion matrix."""
    return matrices.selectExpr(
        "*", f"{confusion.class_scores(matrix_column)} AS _scores"
    ).selectExpr(
        "* EXCEPT (_scores)",
        f"{confusion.matrix_total(matrix_column)} AS {prefix}n_rows",
        *(
            f"{confusion.metric(name, '_scores')} AS {prefix}{name}"
            for name in metric_names
        ),
    )


def compute_per_class_metrics(matrices: DataFrame) -> DataFrame:
    """Return one row per matrix and class, with per-class counts and scores and the overall accuracy."""
    return matrices.selectExpr(
        "* EXCEPT (matrix)",
        f"{confusion.matrix_total('matrix')} AS n_rows",
        f"{confusion.accuracy('matrix')} AS accuracy",
        f"inline({confusion.class_scores('matrix')})",
    )


def explode_matrix_cells(
    matrices: DataFrame, keys: Sequence[str], targets: Sequence[Target] = TARGETS
) -> DataFrame:
    """Return one row per matrix cell, including zeros, with formatted intervals and its share of the true class."""
    matrix_rows = matrices.selectExpr(
        *keys,
        f"{target_class_edges(targets)} AS edges",
        "posexplode(matrix) AS (row_no, line)",
    )
    return matrix_rows.selectExpr(
        "*", "posexplode(line) AS (column_no, n_rows)"
    ).selectExpr(
        *keys,
        "row_no + 1 AS true_class",
        "column_no + 1 AS predicted",
        f"{format_interval('edges', 'row_no + 1')} AS true_caption",
        f"{format_interval('edges', 'column_no + 1')} AS predicted_caption",
        "n_rows",
        f"try_divide(n_rows, {confusion.matrix_total('array(line)')}) AS row_share",
    )


def compute_split_matrices(
    predictions: DataFrame, keys: Sequence[str], targets: Sequence[Target] = TARGETS
) -> DataFrame:
    """Compute a ``train_matrix`` and a ``validation_matrix`` for each group with rows in either split."""
    return aggregate(
        predictions.filter(f"{IS_TRAIN} OR {IS_VALIDATION}"),
        keys,
        f"{confusion_matrix_expr(targets, among=IS_TRAIN)} AS train_matrix",
        f"{confusion_matrix_expr(targets, among=IS_VALIDATION)} AS validation_matrix",
    )


def compare_split_accuracy(matrices: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compare train and validation accuracy from :func:`compute_split_matrices` to detect overfitting."""
    precision_metrics = ["precision_macro", "precision_weighted"]
    return with_metrics(
        matrices, ["accuracy", *precision_metrics], "validation_matrix"
    ).selectExpr(
        *keys,
        f"{confusion.matrix_total('train_matrix')} AS n_train",
        "n_rows AS n_validation",
        f"{confusion.accuracy('train_matrix')} AS train_accuracy",
        "accuracy AS validation_accuracy",
        *precision_metrics,
    )


def select_then_test(predictions: DataFrame, models: DataFrame) -> DataFrame:
    """Select the model with the best validation accuracy per symbol and target, and report its ``test`` accuracy."""
    is_test = "split_name = 'test'"
    runs = aggregate(
        predictions,
        ["symbol", "target_name", "model_id"],
        f"try_divide(count_if(hit AND {IS_VALIDATION}), count_if({IS_VALIDATION})) AS validation_accuracy",
        f"count_if({is_test}) AS n_test",
        f"try_divide(count_if(hit AND {is_test}), count_if({is_test})) AS test_accuracy",
    )
    run_struct = "struct(model_id, validation_accuracy, n_test, test_accuracy)"
    best_runs = aggregate(
        runs.filter("validation_accuracy IS NOT NULL"),
        ["symbol", "target_name"],
        "count(*) AS n_models",
        f"min_by({run_struct}, struct(-validation_accuracy, model_id)) AS winner",
    ).select("symbol", "target_name", "n_models", "winner.*")
    return salted_join(
        best_runs,
        models.select("model_id", "model_name"),
        ["model_id"],
        ["symbol"],
        "left",
    ).select(
        "symbol",
        "target_name",
        "n_models",
        "model_id",
        "model_name",
        "validation_accuracy",
        "n_test",
        "test_accuracy",
    )
