"""Adapt saved Spark ML pipelines to the scorer interface used by every job that tests, trades or deploys a model."""

from collections.abc import Callable, Sequence
from functools import cached_property, reduce
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from barloom.operators.relational import hint_shuffle_join
from barloom.operators.scorers import DAMAGE, RowsOf
from barloom.session import get_task_count
from barloom.spec import BAR_KEY, MODEL_FEATURES, Dataset, FeatureSpec, Target


class SavedPipeline(NamedTuple):
    """A fitted Spark ML pipeline with its prediction target and training dataset."""

    model: PipelineModel
    target: Target
    dataset: Dataset


class PipelineScorer:
    """A scorer backed by model store rows, each describing a pipeline that is loaded with ``load``.

    There is one row per trained configuration, regardless of the number of symbols. Each pipeline is trained on all
    symbols and so applies to all of them, but returns no rows for keys that one of its keyed stages has never seen.
    A pipeline with missing files or classes is reported as ``unreadable`` without affecting the others.
    """

    def __init__(
        self, metadata: DataFrame, load: Callable[[Row], SavedPipeline]
    ) -> None:
        self._saved = metadata.select("model_id", "target_name", "dataset", "pipeline")
        self._load = load

    @cached_property
    def _pipelines(self) -> dict[int, SavedPipeline]:
        pipelines = {}
        for row in self._saved.collect():
            try:
                pipelines[row.model_id] = self._load(row)
            except (AnalysisException, ImportError, *DAMAGE):
                continue
        return pipelines

    def verdicts(self) -> DataFrame:
        reason = F.when(~F.col("model_id").isin(list(self._pipelines)), "unreadable")
        return self._saved.select("model_id", "target_name", reason.alias("reason"))

    def problems(self) -> DataFrame:
        return (
            self.verdicts()
            .filter("reason IS NOT NULL")
            .selectExpr("model_id", "int(NULL) AS stump_no", "reason")
        )

    def own_bars(self, bars: DataFrame) -> DataFrame:
        return bars

    def fingerprint(self) -> int | None:
        return self._saved.selectExpr("bit_xor(xxhash64(model_id, pipeline))").first()[
            0
        ]

    def on_own_symbol(self, get_features: RowsOf) -> DataFrame:
        return self.on_every_symbol(get_features)

    def on_every_symbol(self, get_features: RowsOf) -> DataFrame:
        return _predict(self._pipelines, get_features, BAR_KEY, lambda rows, _: rows)

    def on_series(
        self,
        get_features: RowsOf,
        requests: DataFrame,
        key: str,
        target: Target,
        part_cols: Sequence[str] = (),
    ) -> DataFrame:
        def select_requested_rows(rows: DataFrame, model_id: int) -> DataFrame:
            model_requests = requests.filter(F.col("model_id") == model_id).select(
                key, *part_cols, "symbol"
            )
            return rows.join(
                hint_shuffle_join(model_requests.drop(*part_cols).distinct()), key
            )

        target_pipelines = {
            model_id: saved
            for model_id, saved in self._pipelines.items()
            if saved.target == target
        }
        return _predict(target_pipelines, get_features, [key], select_requested_rows)


def _predict(
    pipelines: dict[int, SavedPipeline],
    get_features: RowsOf,
    keys: Sequence[str],
    select_rows: Callable[[DataFrame, int], DataFrame],
) -> DataFrame:
    """Predict classes for each pipeline's selected rows. Pipelines with equal features share a shuffle on ``keys``."""
    model_ids_by_spec: dict[FeatureSpec, list[int]] = {}
    for model_id, saved in pipelines.items():
        model_ids_by_spec.setdefault(saved.dataset.features, []).append(model_id)
    if not model_ids_by_spec:
        null_columns = (
            "bigint(NULL) AS model_id",
            "string(NULL) AS target_name",
            "int(NULL) AS predicted",
        )
        return (
            get_features(MODEL_FEATURES)
            .limit(0)
            .selectExpr("* EXCEPT (features)", *null_columns)
        )

    predictions = []
    for spec, model_ids in model_ids_by_spec.items():
        rows = get_features(spec)
        if len(model_ids) > 1:
            rows = rows.repartition(get_task_count(rows.sparkSession), *keys)
        for model_id in model_ids:
            model, target, _ = pipelines[model_id]
            predictions.append(
                model.transform(select_rows(rows, model_id)).select(
                    *rows.drop("features").columns,
                    F.lit(model_id).cast("bigint").alias("model_id"),
                    F.lit(target.name).alias("target_name"),
                    F.expr("int(prediction) + 1 AS predicted"),
                )
            )
    return reduce(DataFrame.union, predictions)
