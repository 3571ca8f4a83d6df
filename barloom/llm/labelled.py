"""Size-limited sampling of labelled texts for classifier training, and the train/holdout split."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.llm.corpus import select_exact_columns, checkpoint_rows
from barloom.operators.relational import aggregate, first_per_key, hint_shuffle_join


def is_held_out(n_folds: int, fold: int = 2) -> Column:
    """Return whether the CRC-32 of the ``doc_id`` string modulo ``n_folds`` is ``fold``. Null ids are not held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % n_folds == fold, F.lit(False)
    )


@dataclass(frozen=True)
class LabelledSample:
    """Distinct, untruncated texts with binary (0/1) labels, in an order that depends only on the texts."""

    texts: pa.Array
    labels: np.ndarray


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int, max_bytes: int
) -> LabelledSample:
    """Sample by hash up to ``max_rows`` documents and ``max_bytes`` of text, with half of each limit per class.

    Only documents with a non-null id and text and a label of 0 or 1 are eligible. Conflicting labels for an id or a
    text resolve to 1. Texts are never truncated; any text larger than an eighth of ``max_bytes`` is excluded.
    """
    docs = select_exact_columns(docs, "doc_id", "text")
    doc_labels = (
        select_exact_columns(labels, "doc_id", label_col)
        .toDF("doc_id", "label")
        .where("label IN (0, 1)")
    )
    doc_labels = aggregate(doc_labels, ["doc_id"], "CAST(max(label) AS int) AS label")
    doc_labels = checkpoint_rows(
        doc_labels.join(hint_shuffle_join(docs.select("doc_id").distinct()), "doc_id"),
        "labels",
    )
    sampled_labels = _bottom_k_per_label(
        doc_labels.withColumn("key", F.xxhash64("doc_id")), max_rows // 2
    )
    sampled_docs = docs.join(F.broadcast(sampled_labels), "doc_id")
    sampled_docs = sampled_docs.selectExpr(
        "xxhash64(text) AS key", "label", "octet_length(text) AS bytes", "text"
    )
    texts = checkpoint_rows(
        first_per_key(
            sampled_docs.where(f"bytes <= {max_bytes // 8}"), ["key"], "label DESC"
        ),
        "sample",
    )
    sizes = (
        _bottom_k_per_label(texts.drop("text"), max_rows // 2)
        .toArrow()
        .sort_by("key")
        .to_pandas()
    )
    cutoff_keys = (
        sizes[sizes.groupby("label")["bytes"].cumsum() <= max_bytes // 2]
        .groupby("label")["key"]
        .max()
    )
    within_budget = " OR ".join(
        f"label = {value} AND key <= {key}" for value, key in cutoff_keys.items()
    )
    rows = texts.where(within_budget or "false").toArrow().sort_by("key")
    return LabelledSample(rows["text"].combine_chunks(), rows["label"].to_numpy())


def _bottom_k_per_label(df: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` rows with the smallest hash ``key`` for each ``label``.

    A sorted limit sends every partition's bottom k rows to a single task, so a hash threshold first reduces the
    input to a small multiple of ``k``.
    """
    label_counts = dict(df.groupBy("label").count().collect())

    def take_bottom_k(label: int) -> DataFrame:
        fraction = min(1, (2 * k + 100) / label_counts.get(label, 1))
        return (
            df.where(f"label = {label} AND key <= {(2 * fraction - 1) * 2.0**63}D")
            .orderBy("key")
            .limit(k)
        )

    return take_bottom_k(0).union(take_bottom_k(1))
