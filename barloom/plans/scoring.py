"""Jobs that store, fingerprint and run inference with saved models. No model is refitted.

By default, the jobs use the catalogue's boosted models. Pass ``models`` to load from the store of a training or
deployment job: stumps, forests and perceptrons with any stages and features, or Spark ML pipelines for all symbols.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barloom.functions.text import run_key
from barloom.operators import metrics, stumps
from barloom.operators.predictions import PREDICTION_KEY, RUN_KEY
from barloom.operators.relational import aggregate, salted_join
from barloom.operators.scorers import RowsOf
from barloom.session import resolve_output_dir
from barloom.sources.inputs import read_bars, read_table
from barloom.sources.models import (
    ModelStore,
    load_deployed_models,
    load_models,
    read_catalogue,
)
from barloom.sources.tables import Table, overwrite_table
from barloom.spec import SCORING_HISTORY_START, TARGETS, TEST_START, Target


def _make_scoring_rows_builder(
    bars: DataFrame,
    start: date | str,
    end: date | str | None,
    targets: Sequence[Target] = (),
) -> RowsOf:
    return lambda spec: stumps.scoring_rows(
        bars, SCORING_HISTORY_START, start, end, targets, spec
    )


def batch_predict(
    spark: SparkSession,
    data_dir: str,
    *,
    models: str | None = None,
    model_ids: Sequence[int] | None = None,
    start: date | str = TEST_START,
    end: date | str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Run each saved model on its own symbol from ``start`` to ``end``, which defaults to the latest bar.

    Writes the ``problems`` table, which lists ignored stumps and unusable models.
    """
    scorer = load_models(spark, data_dir, models, model_ids)
    Table(
        spark, f"{resolve_output_dir(spark, output, 'batch_predict')}/problems"
    ).replace(scorer.problems())
    bars = scorer.own_bars(read_bars(spark, data_dir))
    return scorer.on_own_symbol(_make_scoring_rows_builder(bars, start, end)).select(
        *PREDICTION_KEY, "predicted"
    )


def evaluate_saved_models(
    spark: SparkSession,
    data_dir: str,
    *,
    models: str | None = None,
    model_ids: Sequence[int] | None = None,
    start: date | str = TEST_START,
    end: date | str = date(2021, 12, 14),
    output: str | None = None,
) -> DataFrame:
    """Evaluate the saved models on the test year, which is held out from training and model selection.

    Writes the ``scores`` table, and the ``unscored`` table with each skipped model and the reason.
    """
    output = resolve_output_dir(spark, output, "evaluate_saved_models")
    scorer = load_models(spark, data_dir, models, model_ids)
    bars = scorer.own_bars(read_bars(spark, data_dir))
    predictions = scorer.on_own_symbol(
        _make_scoring_rows_builder(bars, start, end, TARGETS)
    )
    matrices = metrics.compute_confusion_matrices(
        stumps.with_true_class(predictions), RUN_KEY
    )
    run_metrics = metrics.with_metrics(matrices, ["accuracy", "precision_macro"])
    scores = overwrite_table(
        run_metrics.selectExpr("* EXCEPT (matrix)", "flatten(matrix) AS confusion"),
        f"{output}/scores",
    )
    unscored = scorer.verdicts().join(scores, "model_id", "anti")
    Table(spark, f"{output}/unscored").replace(
        unscored.selectExpr("model_id", "nvl(reason, 'no_bars') AS reason")
    )
    return scores


def evaluate_deployed_model(
    spark: SparkSession,
    data_dir: str,
    *,
    models: str | None = None,
    model_ids: Sequence[int] | None = None,
    symbols: Sequence[str] | None = None,
    start: date | str = TEST_START,
    end: date | str = date(2021, 12, 15),
) -> DataFrame:
    """Evaluate how well a model generalises to other symbols, using per-class precision and recall.

    If ``model_ids`` is omitted, the deployed models are evaluated.
    """
    scorer = load_deployed_models(spark, data_dir, models, model_ids)
    predictions = scorer.on_every_symbol(
        _make_scoring_rows_builder(
            read_bars(spark, data_dir, symbols), start, end, TARGETS
        )
    )
    matrices = metrics.compute_confusion_matrices(
        stumps.with_true_class(predictions), RUN_KEY
    )
    return metrics.compute_per_class_metrics(matrices).select(
        "model_id",
        "symbol",
        "class_no",
        "n_true",
        "n_predicted",
        "n_hits",
        "class_precision",
        "class_recall",
        "accuracy",
    )


def model_store_reload(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Save the catalogue to the ``models`` store and return the reloaded models."""
    store = ModelStore(
        spark,
        f"{resolve_output_dir(spark, output, 'model_store_reload')}/models",
        "model_id",
    )
    store.save(read_catalogue(spark, data_dir))
    return store.load().select(
        *RUN_KEY,
        "model_name",
        "stages",
        "stump_no",
        "feature",
        "threshold",
        "left_shares",
        "right_shares",
    )


def run_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint each saved model's configuration, and add that configuration's run count and latest model ID."""
    keyed_models = read_table(spark, data_dir, "saved_models").selectExpr(
        "model_id", "saved_at", f"{run_key()} AS run_key"
    )
    latest_model_expr = (
        "max_by(model_id, struct(saved_at, model_id)) AS latest_model_id"
    )
    configurations = aggregate(
        keyed_models, ["run_key"], "count(*) AS n_runs", latest_model_expr
    )
    return salted_join(keyed_models, configurations, ["run_key"], ["model_id"]).select(
        "model_id", "run_key", "n_runs", "latest_model_id"
    )
