"""A k-nearest-neighbours quality classifier over labelled latent semantic analysis (LSA) vectors.

Each text is a TF-IDF vector over hashed terms: its words and its word shapes, which reveal most low-quality text.
A truncated SVD of the labelled sample defines the latent space. The labelled vectors are broadcast, and each task
multiplies blocks of its documents by all of them, so the neighbour search is exact and needs no shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.llm import arrays
from barloom.llm.corpus import ID_COLUMNS, select_exact_columns, map_texts
from barloom.llm.labelled import LabelledSample, sample_labelled_docs
from barloom.llm.words import Words, slice_text_batches

_WORD_TERMS, _FORM_TERMS = 1536, 512
_N_TERMS = _WORD_TERMS + _FORM_TERMS
_BLOCK_BYTES = 1 << 19
# Maps each byte to its shape class: lowercase, uppercase, digit, or the punctuation character itself.
_CHAR_SHAPES = np.array(
    [
        ord(
            "a"
            if code > 127 or char.islower()
            else "A" if char.isupper() else "0" if char.isdigit() else char
        )
        for code, char in enumerate(map(chr, range(256)))
    ],
    np.uint64,
)


def term_counts(texts: pa.Array) -> np.ndarray:
    """Count the hashed word and word-shape terms in each text.

    A shape combines a word's first and last byte classes, its length bucket, and whether it repeats the previous word.
    """
    words = Words.of(texts)
    hashes = words.hashes()
    rows = arrays.lengths_to_segment_ids(words.counts)
    is_repeat = np.zeros(len(hashes), bool)
    is_repeat[1:] = (hashes[1:] == hashes[:-1]) & (rows[1:] == rows[:-1])
    edge_shapes = (
        _CHAR_SHAPES[words.data[words.starts]] * np.uint64(256)
        + _CHAR_SHAPES[words.data[words.starts + words.lengths - 1]]
    )
    shape_hashes = arrays.chain(
        edge_shapes, (np.minimum(words.lengths // 4, 4) * 2 + is_repeat).view(np.uint64)
    )
    terms = [
        arrays.hash_to_partition(hashes, _WORD_TERMS),
        _WORD_TERMS + arrays.hash_to_partition(shape_hashes, _FORM_TERMS),
    ]
    flat_indices = np.concatenate([rows * _N_TERMS + term for term in terms])
    return (
        np.bincount(flat_indices, minlength=len(texts) * _N_TERMS)
        .astype(np.float32)
        .reshape(len(texts), _N_TERMS)
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return (
        vectors
        / np.maximum(np.sqrt(np.einsum("ij,ij->i", vectors, vectors)), 1e-12)[:, None]
    )


def _tf_idf(texts: pa.Array, idf: np.ndarray) -> np.ndarray:
    """Compute TF-IDF vectors that weight words and shapes equally, although a text has far more distinct words."""
    weighted = np.sqrt(term_counts(texts)) * idf
    return np.hstack(
        [
            _l2_normalize(weighted[:, :_WORD_TERMS]),
            _l2_normalize(weighted[:, _WORD_TERMS:]),
        ]
    )


def inverse_document_frequencies(docs: DataFrame) -> np.ndarray:
    """Compute the smoothed IDF of every term over all documents."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(_N_TERMS + 1, np.int64)
        for batch in slice_text_batches(batches, _BLOCK_BYTES):
            totals += np.append(
                np.count_nonzero(term_counts(batch["text"]), axis=0), len(batch)
            )
        yield pa.record_batch({"term": np.arange(_N_TERMS + 1), "n": totals})

    partial_counts = select_exact_columns(docs, "text").mapInArrow(
        count_doc_frequencies, "term long, n long"
    )
    counts = partial_counts.groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    totals = np.bincount(
        counts["term"].to_numpy(), counts["n"].to_numpy(), _N_TERMS + 1
    )
    return (1 + np.log((1 + totals[-1]) / (1 + totals[:-1]))).astype(np.float32)


def _randomized_svd(matrix: np.ndarray, dimensions: int) -> np.ndarray:
    """Compute the leading right singular vectors by seeded subspace iteration (Halko, Martinsson and Tropp, 2011)."""
    basis = np.random.default_rng(0).standard_normal(
        (_N_TERMS, dimensions + 16), np.float32
    )
    for _ in range(4):
        basis, _ = np.linalg.qr(matrix.T @ (matrix @ basis))
    _, singular_values, vt = np.linalg.svd(matrix @ basis, full_matrices=False)
    return (basis @ vt[singular_values > 1e-4][:dimensions].T).astype(float)


@dataclass(frozen=True)
class Voters:
    """A k-NN model: labelled documents as unit ``vectors``, with the ``idf`` and ``axes`` used to embed new texts."""

    idf: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @classmethod
    def of(cls, sample: LabelledSample, idf: np.ndarray, dimensions: int) -> "Voters":
        """Fit the latent space to a sample and embed the sample's texts."""
        matrix = np.empty((len(sample.labels), _N_TERMS), np.float32)
        offset = 0
        for block in slice_text_batches(
            [pa.record_batch({"text": sample.texts})], _BLOCK_BYTES
        ):
            matrix[offset : offset + len(block)] = _tf_idf(block["text"], idf)
            offset += len(block)
        axes = _randomized_svd(matrix, dimensions)
        return cls(
            idf,
            axes,
            _l2_normalize((matrix @ axes.astype(np.float32)).astype(float)),
            sample.labels,
        )

    def embed(self, texts: pa.Array) -> np.ndarray:
        """Embed texts as unit vectors in the latent space. A text without words maps to the zero vector."""
        return _l2_normalize(_tf_idf(texts, self.idf) @ self.axes)

    def vote(self, texts: pa.Array, n_neighbours: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's score and the cosine similarity to its nearest neighbour."""
        if not len(self.labels):
            return np.full(len(texts), 0.5), np.zeros(len(texts))
        similarities = self.embed(texts) @ self.vectors.T
        kth = max(len(self.labels) - n_neighbours, 0)
        # The tolerance treats rounding differences as ties, so the vote does not depend on how rows are batched.
        thresholds = np.maximum(
            np.partition(similarities, kth, axis=1)[:, kth] - 1e-9, 1e-9
        )
        rows, neighbours = np.nonzero(similarities >= thresholds[:, None])
        weights = similarities[rows, neighbours]
        positive, total = (
            np.bincount(rows, votes, len(texts))
            for votes in (weights * self.labels[neighbours], weights)
        )
        return np.divide(
            positive, total, out=np.full(len(texts), 0.5), where=total > 0
        ), similarities.max(axis=1)


def fit_voters(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    dimensions: int = 64,
    max_rows: int = 4000,
    max_bytes: int = 16 << 20,
) -> Voters:
    """Fit the model on at most ``max_rows`` labelled documents and ``max_bytes`` of text. The IDF uses all documents.

    ``labels`` must contain ``doc_id`` and the column named by ``label_col``. Rows where either is null are ignored.
    """
    sample = sample_labelled_docs(docs, labels, label_col, max_rows, max_bytes)
    return Voters.of(sample, inverse_document_frequencies(docs), dimensions)


def score_by_neighbours(
    docs: DataFrame,
    model: Voters,
    n_neighbours: int = 7,
    keep: Sequence[str] = ID_COLUMNS,
) -> DataFrame:
    """Return one row per document with the ``keep`` columns, ``score`` and ``nearest_cosine``.

    The score is the fraction of the ``n_neighbours`` nearest neighbours with label 1, weighted by cosine similarity.
    Neighbours tied at the cutoff are included, and those with non-positive similarity are excluded. The score is 0.5
    when there are no votes, such as for a null or empty text or a model without labelled rows. Texts are never
    truncated, duplicate rows are preserved, and empty input produces empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))
    schema = "score double, nearest_cosine double"
    return map_texts(
        docs,
        lambda texts: Voters(**broadcast_model.value).vote(texts, n_neighbours),
        schema,
        keep,
        _BLOCK_BYTES,
    )
