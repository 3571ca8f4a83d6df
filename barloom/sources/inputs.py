"""Schemas and readers for the input tables, each a Parquet file or directory at ``<data_dir>/<name>.parquet``."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from barloom.operators.bars import IS_VALID, filter_by_symbols, get_valid_bars
from barloom.sources.tables import KeyedTable
from barloom.spec import BAR_KEY, BAR_NUMBERS

BAR_SCHEMA = "symbol string, trade_date date, " + ", ".join(
    f"{column} double" for column in BAR_NUMBERS
)
PARAMS_TYPE = "array<struct<param_name: string, setting: string>>"

SCHEMAS = {
    "daily_bars": f"{BAR_SCHEMA}, fetched_at timestamp",
    "bar_files": "file_id bigint, file_name string, fetched_at timestamp, file_text string",
    "saved_models": f"""model_id bigint, symbol string, target_name string, model_name string,
        stages array<string>, fold_scheme string, params {PARAMS_TYPE}, exp_round int, deployed boolean,
        saved_at timestamp""",
    "model_stumps": """model_id bigint, stump_no int, feature string, threshold double,
        left_shares array<double>, right_shares array<double>""",
    "predictions": """model_id bigint, symbol string, target_name string, split_name string, trade_date date,
        predicted int, scored_at timestamp""",
    "sequence_outputs": """model_id bigint, symbol string, target_name string, split_name string,
        trade_date date, probs array<double>""",
    "fold_scores": f"""search_id bigint, symbol string, target_name string, model_name string,
        candidate_no int, params {PARAMS_TYPE}, fold_no int, score double, fit_seconds double,
        score_seconds double""",
    "results_ledger": """entry_id bigint, stock string, model_name string, preprocessing string,
        cross_validation string, param_grid string, metric_cells array<struct<heading: string, cell: string>>,
        training_time string, prediction_time string, exp_round string""",
    "backtest_requests": """request_id bigint, symbol string, model_id bigint, start_date date,
        period_days int, capital double, requested_at timestamp""",
    "bin_sets": "bin_set string, edges array<double>",
    "sequence_weights": "feature string, class_no int, weights array<double>",
}


@dataclass(frozen=True)
class Inputs:
    """A substitute for ``data_dir`` that makes any job read its bars from an earlier job's ``bars`` table."""

    folder: str
    bars: str

    def __str__(self) -> str:
        return str(self.folder)


class SchemaError(ValueError):
    """Raised when an input table is missing a column or has a column of an incompatible type."""


def conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Select the columns of input table ``name`` and cast them to the expected types. Extra columns are dropped."""
    schema = StructType.fromDDL(SCHEMAS[name])
    if missing := [column for column in schema.names if column not in df.columns]:
        raise SchemaError(f"{name} lacks the columns {', '.join(missing)}")
    try:
        return df.to(schema)
    except AnalysisException as error:
        raise SchemaError(f"{name} has a column of the wrong type: {error}") from None


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table and validate it against its schema."""
    return conform_to_schema(spark.read.parquet(f"{data_dir}/{name}.parquet"), name)


def read_bars(
    spark: SparkSession, data_dir: str, symbols: Sequence[str] | None = None
) -> DataFrame:
    """Read the valid bars, optionally filtered to ``symbols``.

    Bars are derived from ``daily_bars``, unless ``data_dir`` is an :class:`Inputs` pointing to a stored table.
    """
    if isinstance(data_dir, Inputs):
        stored_bars = (
            KeyedTable(spark, data_dir.bars, BAR_KEY)
            .read()
            .select(*BAR_KEY, *BAR_NUMBERS)
        )
        return filter_by_symbols(stored_bars, symbols).filter(IS_VALID)
    return get_valid_bars(
        filter_by_symbols(read_table(spark, data_dir, "daily_bars"), symbols)
    )


def get_table_version(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return a version string that changes with an input table's files, for use as a cache key for derived data."""
    use_stored_bars = name == "daily_bars" and isinstance(data_dir, Inputs)
    path = spark._jvm.org.apache.hadoop.fs.Path(
        str(data_dir.bars) if use_stored_bars else f"{data_dir}/{name}.parquet"
    )
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    summary = fs.getContentSummary(path)
    return f"{name}-{summary.getFileCount()}-{summary.getLength()}-{fs.getFileStatus(path).getModificationTime()}"


def read_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream that picks up files as they arrive."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source requires a directory or a glob pattern; a glob also matches a single file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
