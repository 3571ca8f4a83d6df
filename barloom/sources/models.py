"""Access to saved models in the model store and in the input tables' catalogue of boosted models."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from barloom.ml.scorer import PipelineScorer, SavedPipeline
from barloom.operators.relational import hint_shuffle_join
from barloom.operators.scorers import ID_OF_RUN, ChainScorer, Scorer, StumpScorer
from barloom.sources.inputs import read_table
from barloom.sources.tables import KeyedTable
from barloom.spec import Dataset, as_target


class UnknownModelError(LookupError):
    """Raised when no saved model matches the requested ID."""


def filter_models(
    models: DataFrame, key: str, ids: Sequence[int | str] | None
) -> DataFrame:
    """Filter models to the given IDs, all of which must exist. Return all rows if ``ids`` is ``None``."""
    if ids is None:
        return models
    filtered_df = models.filter(F.col(key).isin(list(ids)))
    found_ids = {row[key] for row in filtered_df.select(key).distinct().collect()}
    if missing_ids := [model_id for model_id in ids if model_id not in found_ids]:
        raise UnknownModelError(
            f"no saved model has the {key} {', '.join(map(str, missing_ids))}"
        )
    return filtered_df


def read_catalogue(
    spark: SparkSession, data_dir: str, model_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read catalogue models as one row per stump. A model without stumps gets one row with null stump columns."""
    models = filter_models(
        read_table(spark, data_dir, "saved_models"), "model_id", model_ids
    )
    return models.join(
        hint_shuffle_join(read_table(spark, data_dir, "model_stumps")),
        "model_id",
        "left",
    )


def load_models(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    model_ids: Sequence[int] | None = None,
) -> Scorer:
    """Return a scorer for the given models, or for all models by default.

    ``store`` is the model store of any training or deployment job. If it is omitted, the catalogue is used.
    """
    if store is None:
        return StumpScorer(read_catalogue(spark, data_dir, model_ids))
    model_store = ModelStore(spark, store)
    saved_df = model_store.load()
    with_ids_df = (
        saved_df
        if "model_id" in saved_df.columns
        else saved_df.selectExpr("*", f"{ID_OF_RUN} AS model_id")
    )
    filtered_df = filter_models(with_ids_df, "model_id", model_ids)
    if "pipeline" in saved_df.columns:
        return PipelineScorer(filtered_df, model_store.open_pipeline)
    return (ChainScorer if "dataset" in saved_df.columns else StumpScorer)(filtered_df)


def load_deployed_models(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    model_ids: Sequence[int] | None = None,
) -> Scorer:
    """Like :func:`load_models`, but default to the catalogue models that are also deployed to other symbols."""
    if store is not None or model_ids is not None:
        return load_models(spark, data_dir, store, model_ids)
    models = read_table(spark, data_dir, "saved_models").filter("deployed")
    return StumpScorer(
        models.join(read_table(spark, data_dir, "model_stumps"), "model_id")
    )


class ModelStore:
    """Stores each model as one or more Parquet rows holding its target, stages, params and weights.

    Models trained here are keyed by ``run_key``, and catalogue models by ``model_id``. A Spark ML pipeline is saved
    in MLlib format in a separate directory, which its row references.
    """

    def __init__(self, spark: SparkSession, path: str, key: str = "run_key") -> None:
        self.spark, self._key = spark, key
        self._table = KeyedTable(spark, path, [key])

    def is_new(self) -> bool:
        return self._table.is_new()

    def save(self, models: DataFrame, batch_name: str | None = None) -> None:
        """Upsert the models atomically. Saving an existing model replaces all of its rows."""
        required_columns = (self._key, "target_name", "model_name", "stages", "params")
        if missing_columns := [
            column for column in required_columns if column not in models.columns
        ]:
            raise ValueError(
                f"a model cannot be saved without {', '.join(missing_columns)}"
            )
        self._table.upsert(models, batch_name)

    def load(self, ids: Sequence[int | str] | None = None) -> DataFrame:
        """Load the models with the given IDs, or all models by default."""
        return filter_models(self._table.read(), self._key, ids)

    def save_and_reload(self, models: DataFrame) -> DataFrame:
        """Save the models and read only those back, so that later actions do not rerun training."""
        batch_name = uuid.uuid4().hex
        self.save(models, batch_name)
        return self._table.read_batches([self._table.find(batch_name)])

    def complete(
        self, planned_df: DataFrame, fit: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Load the models in ``planned_df``, first training any missing ones with ``fit`` and saving them."""
        if self.is_new():
            return self.save_and_reload(fit(planned_df))
        missing_df = planned_df.join(
            hint_shuffle_join(self.load().select(self._key)), self._key, "anti"
        )
        if not missing_df.isEmpty():
            self.save(fit(missing_df))
        return self.load().join(
            hint_shuffle_join(planned_df.select(self._key)), self._key, "semi"
        )

    def save_pipeline(self, model: PipelineModel, metadata_df: DataFrame) -> str:
        """Save a pipeline and its single metadata row, and return its key. Writing the row commits the save."""
        pipeline_dir = f"_pipelines/{uuid.uuid4().hex}"
        model.save(f"{self._table.path}/{pipeline_dir}")
        self.save(
            metadata_df.withColumns(
                {"pipeline": F.lit(pipeline_dir), "saved_at": F.current_timestamp()}
            )
        )
        return metadata_df.first()[self._key]

    def load_pipeline(self, key: str | None = None) -> SavedPipeline:
        """Load the pipeline with this key, or the latest by default. Its stage classes must be importable."""
        saved_df = self.load(None if key is None else [key])
        if "pipeline" not in saved_df.columns:
            raise UnknownModelError(f"{self._table.path} holds no Spark ML pipeline")
        return self.open_pipeline(saved_df.orderBy(F.desc("saved_at")).first())

    def open_pipeline(self, row: Row) -> SavedPipeline:
        """Load the pipeline referenced by a metadata row from this store."""
        model = PipelineModel.load(f"{self._table.path}/{row.pipeline}")
        return SavedPipeline(
            model, as_target(row.target_name), Dataset.from_json(row.dataset)
        )
