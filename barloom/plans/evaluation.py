"""Jobs that evaluate logged predictions and compare them with the majority-class and random baselines."""

from pyspark.sql import DataFrame, SparkSession

from barloom.operators import baselines, metrics
from barloom.operators.features import build_label_table
from barloom.operators.predictions import (
    PREDICTION_KEY,
    RUN_KEY,
    get_evaluable_predictions,
)
from barloom.session import resolve_output_dir
from barloom.sources.inputs import read_bars, read_table
from barloom.sources.reports import read_matrix_files, write_matrix_files
from barloom.spec import BAR_KEY, GATE_CAP, GATE_MARGIN

_RUN_SPLIT_KEY = (*RUN_KEY, "split_name")


def majority_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute validation metrics for a baseline that always predicts the most frequent training class."""
    return baselines.score_baselines(
        build_label_table(read_bars(spark, data_dir))
    ).selectExpr(
        "symbol",
        "target_name",
        "n_train",
        "n_validation",
        "majority_class",
        *(
            f"dummy_{metric} AS {metric}"
            for metric in ("accuracy", "precision_macro", "precision_weighted")
        ),
    )


def random_baseline_predictions(
    spark: SparkSession, data_dir: str, *, seed: int = 7
) -> DataFrame:
    """Predict a random class seen in training for each validation row, deterministically for a given ``seed``."""
    predictions = baselines.predict_baselines(
        build_label_table(read_bars(spark, data_dir)), seed=seed
    )
    return predictions.selectExpr(
        *BAR_KEY, "target_name", "true_class", "n_classes", "random_class AS predicted"
    )


def attach_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the latest version of each prediction to its actual outcome.

    Predictions with no valid bar, no outcome yet, or an out-of-range class are excluded.
    """
    evaluated = get_evaluable_predictions(
        read_table(spark, data_dir, "predictions"), read_bars(spark, data_dir)
    )
    return evaluated.select(
        *PREDICTION_KEY, "split_name", "price", "true_class", "predicted", "hit"
    )


def _compute_run_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.compute_confusion_matrices(
        attach_predictions(spark, data_dir), _RUN_SPLIT_KEY
    )


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and micro, macro and weighted recall, precision and F1 for each run and split."""
    return metrics.with_metrics(_compute_run_matrices(spark, data_dir)).drop("matrix")


def per_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's metrics per class, since precision on upward moves matters most for buy signals."""
    class_metrics = metrics.compute_per_class_metrics(
        _compute_run_matrices(spark, data_dir)
    ).filter("n_true + n_predicted > 0")
    return class_metrics.selectExpr(
        "* EXCEPT (n_rows, accuracy)", "n_predicted / n_rows AS predicted_share"
    )


def confusion_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confusion matrix cells for each run and split, with each cell's count and share of its row."""
    return metrics.explode_matrix_cells(
        _compute_run_matrices(spark, data_dir), _RUN_SPLIT_KEY
    )


def train_validation_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare every logged model's train and validation accuracy to detect overfitting."""
    return metrics.compare_split_accuracy(
        metrics.compute_split_matrices(attach_predictions(spark, data_dir), RUN_KEY),
        RUN_KEY,
    )


def _apply_baseline_gate(
    spark: SparkSession, data_dir: str, margin: float, cap: float
) -> DataFrame:
    bars = read_bars(spark, data_dir)
    evaluated = get_evaluable_predictions(
        read_table(spark, data_dir, "predictions"), bars
    )
    return baselines.gate_runs(evaluated, build_label_table(bars), margin, cap)


def baseline_gate(
    spark: SparkSession,
    data_dir: str,
    *,
    margin: float = GATE_MARGIN,
    cap: float = GATE_CAP,
) -> DataFrame:
    """Flag runs whose validation accuracy is at least ``margin`` above the majority baseline, or reaches ``cap``."""
    return _apply_baseline_gate(spark, data_dir, margin, cap).drop("matrix")


def export_gated_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    margin: float = GATE_MARGIN,
    cap: float = GATE_CAP,
    output: str | None = None,
) -> DataFrame:
    """Write one confusion matrix file for each run that passes the baseline gate.

    Files are written under ``matrices``, in one directory per symbol. Returns the cells read back from them.
    """
    passing_runs = _apply_baseline_gate(spark, data_dir, margin, cap).filter("passed")
    folder = write_matrix_files(
        passing_runs,
        f"{resolve_output_dir(spark, output, 'export_gated_reports')}/matrices",
    )
    return read_matrix_files(spark, folder).drop("cell_no")


def select_then_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best model per symbol and target by validation accuracy alone, and report its test accuracy."""
    models = read_table(spark, data_dir, "saved_models")
    return metrics.select_then_test(attach_predictions(spark, data_dir), models)
