"""Small test corpora. All text, credentials and personal data in these tests are synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Doc = tuple[int | None, str | None]

_SYLLABLES = "an ber ci do el fa gor hi il jo ka lu mé ni or pa que ro sü ta".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate synthetic text with a skewed vocabulary and some punctuation."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.choice((1, 1, 2, 3))))
        for _ in range(n_words)
    ]
    return " ".join(
        word.capitalize() + "." if rng.random() < 0.1 else word for word in words
    )


EDGE_CASE_DOCS: list[Doc] = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c "),
    (9004, ""),
    (None, generate_text(1, 40)),
    (None, None),
    (9005, generate_text(2, 40)),
    (9005, generate_text(2, 40)),
    (9005, generate_text(3, 40)),
    (-7, "One"),
    (9006, "😀 İstanbul ΟΔΟΣ é 中文 x y\x85z \x00 a\x1cb"),
    (9007, generate_text(4, 60_000)),
    (9008, "ab" * 20_000),
    (2**63 - 1, "last  id"),
]


def table(docs: Sequence[Doc]) -> pa.Table:
    """Build an Arrow table with the full documents schema, including some null values."""
    return pa.table(
        {
            "doc_id": pa.array([doc_id for doc_id, _ in docs], pa.int64()),
            "text": pa.array([text for _, text in docs], pa.string()),
            "lang": pa.array(
                [None if len(text or "") % 3 == 0 else "en" for _, text in docs],
                pa.string(),
            ),
            "source": pa.array(
                [None if len(text or "") % 4 == 0 else "web" for _, text in docs],
                pa.string(),
            ),
            "n_chars": pa.array(
                [None if text is None else len(text) for _, text in docs], pa.int64()
            ),
        }
    )


def create_docs_df(spark: SparkSession, docs: Sequence[Doc]) -> DataFrame:
    return spark.createDataFrame(table(docs)).repartition(3)


def folder(
    path: Path,
    docs: Sequence[Doc],
    benchmark_items: Sequence[Doc] = (),
    labels: Sequence[tuple] = (),
) -> str:
    """Write the ``documents``, ``benchmark`` and ``labels`` (id, quality, toxic) tables and return their directory."""
    pq.write_table(table(docs), path / "documents.parquet")
    pq.write_table(
        table(benchmark_items).select([0, 1]).rename_columns(["item_id", "text"]),
        path / "benchmark.parquet",
    )
    schema = pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    )
    labels_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in labels], schema
    )
    pq.write_table(labels_table, path / "labels.parquet")
    return str(path)


def with_conflicting_columns(docs_df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with intermediate and output names, including a duplicate and a case variant."""
    return docs_df.select(
        "*",
        *(
            F.lit("clash").alias(name)
            for name in ("kept", "kept", "TEXT", "_0", "_salt", *names)
        ),
    )


def sort_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    """Return the rows as tuples in a deterministic, null-safe order."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def plan_uses_python(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(
        marker in plan for marker in ("Python", "Pandas", "Arrow", "ExistingRDD")
    )
