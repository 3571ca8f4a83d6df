"""Toxicity scoring over sliding windows of text, using a bidirectional gated recurrent network with attention.

Each word is represented by its word embedding concatenated with the sum of its character n-gram embeddings. Both use
feature hashing, so no vocabulary is needed and every spelling has its own representation. All parameters are randomly
initialised and trained by backpropagation alone. A text's score is the maximum over its windows. Labels are
document-level, so training first samples random windows, then switches to each document's highest-scoring window.
The model is fitted on a bounded sample, and inference runs on the executors.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from barloom.llm import arrays, recurrent
from barloom.llm.corpus import ID_COLUMNS, map_texts
from barloom.llm.labelled import LabelledSample, sample_labelled_docs
from barloom.llm.words import Words, hash_spans

_NGRAM_BYTES = (4, 5, 6, 7, 8)
_SLICE_BYTES = 2 << 20
_INIT_SCALE = 0.01
_STEPS_PER_PULL = 10


@dataclass(frozen=True)
class ToxicityConfig:
    """Model and training hyperparameters. ``max_rows`` and ``max_bytes`` limit the size of the labelled sample."""

    window: int = 48
    stride: int = 40
    embedding: int = 8
    hidden: int = 16
    table_bits: int = 18
    steps: int = 400
    warmup_steps: int = 200
    steps_per_search: int = 50
    batch: int = 96
    rate: float = 0.01
    decay: float = 0.1
    embedding_rate: float = 2.0
    embedding_pull: float = 0.0005
    max_rows: int = 6000
    max_bytes: int = 10 << 20


@dataclass(frozen=True)
class _Reading:
    """Texts as 1-based indices into ``spellings``: distinct words, lowercased, punctuation-trimmed and space-padded."""

    spellings: pa.Array
    tokens: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Reading":
        words = Words.of(texts)
        raw_words = words.strings().dictionary_encode()
        normalized = pc.ascii_trim(
            pc.utf8_lower(raw_words.dictionary), string.punctuation
        ).dictionary_encode()
        tokens = normalized.indices.to_numpy()[raw_words.indices.to_numpy()] + 1
        return cls(
            pc.binary_join_element_wise(" ", normalized.dictionary, " ", ""),
            tokens,
            words.counts,
        )

    def windows(self, width: int, stride: int) -> tuple[np.ndarray, np.ndarray]:
        """Return sliding windows covering every word, and the count per text. A text's last window is end-aligned."""
        max_starts = np.maximum(self.counts - width, 0)
        window_counts = (-(-max_starts // stride) + 1) * (self.counts > 0)
        text_ids = arrays.lengths_to_segment_ids(window_counts)
        starts = arrays.lengths_to_offsets(self.counts)[text_ids] + np.minimum(
            arrays.concat_ranges(0, window_counts) * stride, max_starts[text_ids]
        )
        mask = np.arange(width) < self.counts[text_ids, None]
        return (
            self.tokens.take(starts[:, None] + np.arange(width), mode="clip") * mask,
            window_counts,
        )


@dataclass(frozen=True)
class _Inputs:
    """Embedding table indices for each distinct word: one for the word itself and one per character n-gram.

    Words are hashed into the first half of the table and n-grams into the second.
    """

    words: np.ndarray
    grams: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, spellings: pa.Array, bits: int) -> "_Inputs":
        def to_buckets(hashes: np.ndarray) -> np.ndarray:
            return (hashes >> np.uint64(64 - bits)).astype(np.int32)

        data, offsets = arrays.from_binary_array(spellings)
        lengths = np.diff(offsets)
        data_u64 = arrays.sliding_uint64(data)[:-1]
        remaining_bytes = np.repeat(offsets[1:], lengths) - np.arange(len(data))
        masked = arrays.keep_leading_bytes(data_u64, remaining_bytes)
        ngrams = np.stack(
            [
                to_buckets(
                    arrays.keep_leading_bytes(masked, size) * arrays.GOLDEN_GAMMA
                )
                for size in _NGRAM_BYTES
            ],
            axis=1,
        )
        is_valid = remaining_bytes[:, None] >= _NGRAM_BYTES
        # A word shorter than the smallest n-gram size counts as a single n-gram.
        is_valid[offsets[:-1], 0] = True
        ngram_offsets = arrays.lengths_to_offsets(
            np.maximum(
                np.maximum(lengths[:, None] - _NGRAM_BYTES + 1, 0).sum(axis=1), 1
            )
        )
        return cls(
            to_buckets(hash_spans(data, offsets[:-1], lengths)),
            ngrams[is_valid] + np.intp(1 << bits),
            ngram_offsets,
        )

    def some(self, indices: np.ndarray) -> "_Inputs":
        counts = self.bounds[indices + 1] - self.bounds[indices]
        ngrams = self.grams[arrays.concat_ranges(self.bounds[indices], counts)]
        return _Inputs(self.words[indices], ngrams, arrays.lengths_to_offsets(counts))

    def vectors(self, table: np.ndarray) -> np.ndarray:
        """Concatenate each word's embedding with the sum of its n-gram embeddings. Row 0 is a zero padding vector."""
        vectors = np.zeros((len(self.words) + 1, 2, len(table)), table.dtype)
        for dimension, values in enumerate(table):
            vectors[1:, 0, dimension] = values.take(self.words)
            vectors[1:, 1, dimension] = np.add.reduceat(
                values.take(self.grams), self.bounds[:-1]
            )
        return vectors.reshape(len(vectors), -1)

    def move(self, table: np.ndarray, updates: np.ndarray) -> None:
        """Scatter-add the update for each row of :meth:`vectors` to its word and n-gram embeddings, in place."""
        for values, (word_updates, ngram_updates) in zip(
            table, updates[1:].reshape(-1, 2, len(table)).T
        ):
            np.add.at(values, self.words, word_updates)
            np.add.at(
                values, self.grams, np.repeat(ngram_updates, np.diff(self.bounds))
            )


@dataclass(frozen=True)
class ToxicityModel:
    """A trained model: the ``embeddings`` table, indexed by dimension and hash bucket, and the network ``weights``."""

    settings: ToxicityConfig
    embeddings: np.ndarray
    weights: recurrent.Weights

    def score(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the maximum window probability and the number of windows for each text."""
        tokenized = _Reading.of(texts)
        windows, window_counts = tokenized.windows(
            self.settings.window, self.settings.stride
        )
        vectors = _Inputs.of(tokenized.spellings, self.settings.table_bits).vectors(
            self.embeddings
        )
        logits = recurrent.compute_window_logits(self.weights, vectors, windows)
        scores = np.zeros(len(texts))
        np.maximum.at(
            scores,
            arrays.lengths_to_segment_ids(window_counts),
            recurrent.sigmoid(logits.astype(float)),
        )
        return scores, window_counts


def _near_duplicate_weights(tokenized: _Reading) -> np.ndarray:
    """Weight texts so that each group of near-duplicates, estimated by MinHash over word trigrams, sums to 1."""
    tokens = tokenized.tokens.astype(np.uint64)
    text_ids = arrays.lengths_to_segment_ids(tokenized.counts)
    trigram_hashes = arrays.chain(
        arrays.chain(arrays.mix64(tokens[:-2]), tokens[1:-1]), tokens[2:]
    )
    duplicate_counts = np.ones(len(tokenized.counts))
    for _ in range(3):
        trigram_hashes = arrays.mix64(trigram_hashes)
        min_hashes = np.full(len(duplicate_counts), np.iinfo(np.uint64).max)
        np.minimum.at(min_hashes, text_ids[2:], trigram_hashes)
        _, groups, sizes = np.unique(
            min_hashes, return_inverse=True, return_counts=True
        )
        duplicate_counts = np.maximum(duplicate_counts, sizes[groups])
    return 1 / duplicate_counts


def train(
    sample: LabelledSample, settings: ToxicityConfig = ToxicityConfig()
) -> ToxicityModel:
    """Fit the network by backpropagation with a fixed seed. If the sample has no words, the model always scores 0."""
    rng = np.random.default_rng(0)
    tokenized = _Reading.of(sample.texts)
    sample_weights = _near_duplicate_weights(tokenized) * (tokenized.counts > 0)
    table = _INIT_SCALE * rng.standard_normal(
        (settings.embedding, 2 << settings.table_bits), np.float32
    )
    weights = recurrent.init_weights(2 * settings.embedding, settings.hidden, rng)
    if not sample_weights.any():
        return ToxicityModel(settings, table, weights | {"bias": np.float32([-np.inf])})

    inputs = _Inputs.of(tokenized.spellings, settings.table_bits)
    windows, window_counts = tokenized.windows(settings.window, settings.stride)
    initial_table = table.copy()
    window_ends = np.cumsum(window_counts)
    window_order = np.arange(len(windows))
    batches = rng.choice(
        len(sample_weights),
        (settings.steps, settings.batch),
        p=sample_weights / sample_weights.sum(),
    )
    optimiser = recurrent.Adam(weights, settings.decay)
    for step, text_ids in enumerate(batches):
        labels = sample.labels[text_ids]
        lr_scale = min(1, 2 * (1 - step / settings.steps))
        if step in range(
            settings.warmup_steps, settings.steps, settings.steps_per_search
        ):
            logits = recurrent.compute_window_logits(
                weights, inputs.vectors(table), windows
            )
            window_order = np.lexsort(
                [logits, arrays.lengths_to_segment_ids(window_counts)]
            )
        # Every window of a non-toxic text is a negative, so half the time use a random one instead of the top scorer.
        ranks = rng.integers(window_counts[text_ids]) * (
            step < settings.warmup_steps or rng.integers(2 - labels)
        )
        batch = windows[window_order[window_ends[text_ids] - 1 - ranks]]
        unique_tokens, local_ids = np.unique(np.append(0, batch), return_inverse=True)
        batch_inputs = inputs.some(unique_tokens[1:] - 1)
        batch = local_ids[1:].reshape(batch.shape)
        weight_grads, vector_grads = recurrent.compute_gradients(
            weights, batch_inputs.vectors(table), batch, labels
        )
        optimiser.step(weight_grads, settings.rate * lr_scale)
        # Plain SGD updates embeddings in proportion to their frequency. Adam would let rare ones memorise their texts.
        batch_inputs.move(table, -settings.embedding_rate * lr_scale * vector_grads)
        if step % _STEPS_PER_PULL == 0:
            # L1 penalty on the distance from the initial values, so only updates supported by many texts persist.
            shrinkage = _STEPS_PER_PULL * settings.embedding_pull * lr_scale
            table -= np.clip(table - initial_table, -shrinkage, shrinkage)
    return ToxicityModel(settings, table, weights)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    settings: ToxicityConfig = ToxicityConfig(),
) -> ToxicityModel:
    """Train on at most ``settings.max_rows`` labelled documents and ``settings.max_bytes`` of text.

    ``labels`` must contain ``doc_id`` and the column named by ``label_col``; rows where either is null are ignored.
    """
    return train(
        sample_labelled_docs(
            docs, labels, label_col, settings.max_rows, settings.max_bytes
        ),
        settings,
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, keep: Sequence[str] = ID_COLUMNS
) -> DataFrame:
    """Return one row per document: the ``keep`` columns, the maximum window ``score`` (0 to 1) and ``n_windows``.

    Texts are never truncated: every word is covered by a window. A null or empty text has no windows and scores 0.
    Duplicate rows are kept, and empty input produces empty output. No shuffle is required.
    """
    return map_texts(
        docs, model.score, "score double, n_windows long", keep, _SLICE_BYTES
    )
