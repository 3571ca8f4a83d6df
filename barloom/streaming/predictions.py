"""Streaming job that computes each model's monthly accuracy from logged predictions."""

import hashlib

from pyspark.sql import DataFrame, SparkSession

from barloom.operators.bars import filter_to_batch_date_range
from barloom.operators.predictions import (
    PREDICTION_KEY,
    get_latest_predictions,
    filter_by_targets,
    compute_outcomes,
    with_outcomes,
)
from barloom.operators.relational import aggregate, filter_by_keys, hint_shuffle_join
from barloom.session import cached, resolve_output_dir
from barloom.sources.inputs import read_bars, get_table_version
from barloom.sources.tables import KeyedTable
from barloom.spec import BAR_KEY, TARGETS
from barloom.streaming.runner import process_stream, stored_matches

_MONTH_KEY = ["model_id", "target_name", "month_start"]
_OUTCOMES_SCHEMA = """model_id bigint, symbol string, target_name string, trade_date date, scored_at timestamp, predicted int,
    hit boolean"""
_MONTHLY_METRICS_SCHEMA = "model_id bigint, target_name string, month_start date, n_rows bigint, n_hits bigint"


def stream_prediction_accuracy(
    spark: SparkSession, data_dir: str, *, output: str | None = None, **trigger
) -> DataFrame:
    """Maintain running monthly accuracy for each model and target to detect model drift.

    The ``verdicts`` table records whether each current prediction was correct. Each micro-batch updates the monthly
    metrics in ``figures`` incrementally, subtracting superseded results and adding its own. Ground-truth labels are
    materialized in ``outcomes`` and recomputed only when the bar files change. All stored predictions are then
    re-evaluated, so a prediction logged before its outcome is counted as soon as the outcome is available.
    """
    output = resolve_output_dir(spark, output, "stream_prediction_accuracy")
    results_table = KeyedTable(
        spark,
        f"{output}/verdicts",
        PREDICTION_KEY,
        _OUTCOMES_SCHEMA,
        bucket_by="model_id",
    )
    metrics_table = KeyedTable(
        spark,
        f"{output}/figures",
        _MONTH_KEY,
        _MONTHLY_METRICS_SCHEMA,
        bucket_by="model_id",
    )
    outcomes_table = KeyedTable(
        spark, f"{output}/outcomes", BAR_KEY, bucket_by="symbol"
    )
    if outcomes_table.edition != (
        bars_version := get_table_version(spark, data_dir, "daily_bars")
    ):
        outcomes_table.replace(
            compute_outcomes(read_bars(spark, data_dir)), bars_version
        )
    if results_table.edition != bars_version:
        reevaluated_df = with_outcomes(
            results_table.read().drop("hit"), outcomes_table.read(), how="left"
        )
        results_table.replace(
            reevaluated_df.select(*results_table.schema.names), bars_version
        )
    if metrics_table.edition != bars_version:
        sum_exprs = "sum(n_rows) AS n_rows", "sum(n_hits) AS n_hits"
        metrics_table.replace(
            aggregate(
                _compute_metric_deltas(results_table.read(), +1), _MONTH_KEY, *sum_exprs
            ),
            bars_version,
        )
    # Batch names include this hash so that a batch interrupted before a full recompute is reapplied after it.
    version_hash = hashlib.sha256(bars_version.encode()).hexdigest()[:16]

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        with cached(
            get_latest_predictions(filter_by_targets(batch_df, TARGETS))
        ) as predictions:
            update_metrics(predictions, f"{batch_name}-{version_hash}")

    def update_metrics(predictions: DataFrame, batch_name: str) -> None:
        labels_df = filter_by_keys(
            filter_to_batch_date_range(
                outcomes_table.read(near=predictions), predictions
            ),
            predictions.select("symbol").distinct(),
        )
        evaluated_df = with_outcomes(predictions, labels_df, how="left").select(
            *results_table.schema.names
        )
        existing_df = stored_matches(results_table, predictions)
        latest_df = (
            evaluated_df
            if existing_df is None
            else get_latest_predictions(evaluated_df.unionByName(existing_df))
        )
        with cached(latest_df):
            deltas = _compute_metric_deltas(latest_df, +1)
            if existing_df is not None:
                deltas = deltas.union(_compute_metric_deltas(existing_df, -1))
            # Write metrics first: the deltas depend on the results as they were before this batch.
            metrics_table.upsert(
                _apply_metric_deltas(metrics_table, deltas), batch_name
            )
            results_table.upsert(latest_df, batch_name)

    process_stream(spark, data_dir, "predictions", output, process_batch, **trigger)
    return (
        metrics_table.read()
        .filter("n_rows > 0")
        .selectExpr("*", "n_hits / n_rows AS accuracy")
    )


def _compute_metric_deltas(results_df: DataFrame, sign: int) -> DataFrame:
    """Return each evaluated prediction's signed contribution to its month's row and hit counts."""
    return results_df.filter("hit IS NOT NULL").selectExpr(
        "model_id",
        "target_name",
        "trunc(trade_date, 'month') AS month_start",
        f"{sign}L AS n_rows",
        f"if(hit, {sign}L, 0L) AS n_hits",
    )


def _apply_metric_deltas(metrics_table: KeyedTable, deltas: DataFrame) -> DataFrame:
    """Return the updated metrics for the months affected by the deltas."""
    net_deltas = aggregate(
        deltas, _MONTH_KEY, "sum(n_rows) AS more_rows", "sum(n_hits) AS more_hits"
    )
    return net_deltas.join(
        hint_shuffle_join(metrics_table.read(near=deltas)), _MONTH_KEY, "left"
    ).selectExpr(
        *_MONTH_KEY,
        "more_rows + nvl(n_rows, 0) AS n_rows",
        "more_hits + nvl(n_hits, 0) AS n_hits",
    )
