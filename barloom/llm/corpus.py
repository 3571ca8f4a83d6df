"""Shared helpers for corpus operators: reading input, mapping over texts and checkpointing to shared storage.

Every operator takes a DataFrame with a ``text`` column and treats each row as a document, even if its id is null or
duplicated. It returns the passthrough columns named in ``keep`` followed by its result columns. Other columns are
ignored regardless of name, and a result column replaces a passthrough column of the same name.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barloom.functions.arrow import ddl_to_arrow_schema
from barloom.llm.words import SLICE_BYTES, slice_text_batches
from barloom.session import resolve_output_dir

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
ID_COLUMNS = ("doc_id",)

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ROW_GROUP_BYTES = 128 << 20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning across cores if it is a few files too small for Spark to split."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    n_cores = spark.sparkContext.defaultParallelism
    if len(docs.inputFiles()) >= n_cores:
        return docs
    first_file = docs.select("_metadata.file_size").first()
    return (
        docs.repartition(n_cores)
        if first_file and first_file.file_size < _ROW_GROUP_BYTES
        else docs
    )


def select_exact_columns(df: DataFrame, *names: str) -> DataFrame:
    """Select the first exact match for each name, even if column names are duplicated or differ only by case."""
    if missing := [name for name in names if name not in df.columns]:
        raise ValueError(f"the input lacks the columns {', '.join(missing)}")
    indexed = df.toDF(*(f"_{i}" for i in range(len(df.columns))))
    cols = {name: F.col(f"_{df.columns.index(name)}") for name in names}
    return indexed.select(
        *(
            (col.cast("string") if name == "text" else col).alias(name)
            for name, col in cols.items()
        )
    )


def pack_passthrough(
    docs: DataFrame, keep: Sequence[str], *input_cols: str
) -> DataFrame:
    """Select ``input_cols`` and pack ``keep`` into a ``kept`` struct to avoid collisions with intermediate columns."""
    return select_exact_columns(docs, *keep, *input_cols).select(
        F.struct(*keep).alias("kept"), *input_cols
    )


def unpack_passthrough(df: DataFrame, *result_cols: str) -> DataFrame:
    """Select the columns packed by :func:`pack_passthrough`, followed by ``result_cols``."""
    passthrough = [
        name
        for name in df.schema["kept"].dataType.names
        if name.lower() not in result_cols
    ]
    return df.select(
        *(df["kept"][name].alias(name) for name in passthrough), *result_cols
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. The optimiser would inline it in lambdas and filters."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def map_texts(
    docs: DataFrame,
    compute: Callable[[pa.Array], Sequence[pa.Array | np.ndarray | list]],
    result_ddl: str,
    keep: Sequence[str] = ID_COLUMNS,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``compute`` to each slice of texts, without a shuffle. Returns the ``keep`` and ``result_ddl`` columns."""
    result_schema = ddl_to_arrow_schema(result_ddl)
    passthrough = [
        name for name in dict.fromkeys(keep) if name.lower() not in result_schema.names
    ]
    df = select_exact_columns(docs, *passthrough, "text")

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, slice_bytes):
            computed = [
                (
                    values.cast(dtype)
                    if isinstance(values, pa.Array)
                    else pa.array(values, dtype)
                )
                for values, dtype in zip(
                    compute(batch["text"]), result_schema.types, strict=True
                )
            ]
            yield pa.record_batch(
                [*batch.select(passthrough).columns, *computed],
                [*passthrough, *result_schema.names],
            )

    return df.mapInArrow(
        map_batches,
        StructType(
            [
                *(df.schema[name] for name in passthrough),
                *StructType.fromDDL(result_ddl),
            ]
        ),
    )


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total text size in bytes, which operators use to choose partition counts."""
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files after each action instead of waiting for garbage collection."""
    previous = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous)


def checkpoint_rows(df: DataFrame, name: str) -> DataFrame:
    """The rows, written to a new folder under ``spark.checkpoint.dir``, where they outlive any executor."""
    spark = df.sparkSession
    output_dir = resolve_output_dir(spark, None, name)
    with releasing_shuffles(spark):
        df.write.parquet(output_dir, compression="zstd")
    return spark.read.schema(df.schema).parquet(output_dir)
