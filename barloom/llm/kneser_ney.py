"""Interpolated modified Kneser-Ney language model (Chen and Goodman, 1998), trained with Spark.

There is no pruning: every n-gram in the training data is counted and stored. Each task pre-aggregates its n-grams,
Spark shuffles them by hash range, and each range is written as sorted hash arrays that the scoring workers
memory-map. Lower-order counts are derived from the next higher order, so the texts are read only for the vocabulary
and the highest order. N-grams are partitioned by their full hash, so frequent words and contexts do not cause skew.

Text is split on ASCII whitespace, and only A-Z is lowercased. Each text gets one end token, and start tokens pad the
context of its first words.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.llm import arrays
from barloom.llm.corpus import (
    ID_COLUMNS,
    select_exact_columns,
    map_texts,
    total_text_bytes,
)
from barloom.llm.hash_arrays import HashArrays, Tally, hash_rows, partial_counts_schema
from barloom.llm.words import Words, slice_text_batches
from barloom.session import resolve_output_dir, get_task_count

_START, _FIRST_WORD = 1, 2
_END_HASH = np.uint64(0)
_SLICE_BYTES = 3 << 20
_KEY_TYPES = {32: np.uint32, 64: np.uint64}
# A lookup reads every file, so at this file count grow the files instead of adding more, up to this many shards each.
_FAN_OUT = 256
# Used for an order whose counts of counts are too sparse to estimate discounts from.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
# Aggregates per lower-order n-gram: its raw count, its continuation count (distinct left neighbours) and, over its
# repeated right extensions, the raw total, the adjusted total, and how many have an adjusted count of 1, 2 and 3+.
_N_LOWER_ORDER_SUMS = 7


@dataclass(frozen=True)
class NgramTable:
    """N-grams of one order. ``profile`` holds the frequencies of adjusted counts 1-4 and 5+, then the adjusted total."""

    table: HashArrays
    profile: tuple[int, ...]

    @property
    def discounts(self) -> np.ndarray:
        """The discounts for adjusted counts of 0, 1, 2 and 3+."""
        n = self.profile
        if all(n[:4]):
            ratio = n[0] / (n[0] + 2 * n[1])
            estimates = [
                count - (count + 1) * ratio * n[count] / n[count - 1]
                for count in (1, 2, 3)
            ]
            if min(estimates) > 0:
                return np.array([0, *estimates])
        return np.array([0, *_FALLBACK_DISCOUNTS])


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: a ``vocabulary`` of ``n_types`` from ``n_tokens`` tokens, and ``orders`` from unigrams up."""

    vocabulary: HashArrays
    n_tokens: int
    n_types: int
    orders: tuple[NgramTable, ...]

    def score(self, texts: pa.Array) -> list[np.ndarray]:
        """Compute the result columns of :func:`score_texts` for a batch of texts."""
        ids, counts, lengths = _look_up_tokens(texts, self.vocabulary)
        padded, positions = _pad_with_start_tokens(ids, lengths, len(self.orders))
        unigram_log_probs = np.log10((counts + 1) / (self.n_tokens + self.n_types + 1))
        per_token = (
            (counts > 0).astype(np.int64),
            unigram_log_probs,
            np.log10(self._probabilities(padded)[positions]),
        )
        n_known, unigram_score, score = (
            np.add.reduceat(values, arrays.lengths_to_offsets(lengths)[:-1])
            for values in per_token
        )
        return [lengths, n_known, unigram_score, score, 10 ** (-score / lengths)]

    def _probabilities(self, ids: np.ndarray) -> np.ndarray:
        """Return P(token | context) for each token. The base distribution is uniform over all types plus unknown."""
        n1, n2, *n3_plus, total = self.orders[0].profile
        context = np.array([[total], [n1], [n2], [sum(n3_plus)]], float)
        probabilities = np.full(len(ids), 1 / (self.n_types + 1))
        ngram_hashes = hash_rows([ids])
        for order in self.orders:
            stats = order.table.get(ngram_hashes)
            discounts = order.discounts
            discounted = stats[0] - discounts[np.minimum(stats[0], 3).astype(np.intp)]
            backoff_mass = (
                discounts[1] * context[1]
                + discounts[2] * context[2]
                + discounts[3] * context[3]
            )
            np.divide(
                discounted + backoff_mass * probabilities,
                context[0],
                out=probabilities,
                where=context[0] > 0,
            )
            context = np.roll(stats[1:], 1, axis=1)
            ngram_hashes = arrays.chain(np.roll(ngram_hashes, 1), ids)
        return probabilities


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = Words.of(texts)
    return (
        np.insert(words.hashes(), np.cumsum(words.counts), _END_HASH),
        words.counts + 1,
    )


def _look_up_tokens(
    texts: pa.Array, vocabulary: HashArrays
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each token's id and training count (both 0 if out of vocabulary), and each text's token count."""
    hashes, lengths = _hash_tokens(texts)
    encoded = pa.array(hashes).dictionary_encode()
    ids, counts = vocabulary.get(hash_rows([encoded.dictionary.to_numpy()])).take(
        encoded.indices, axis=1
    )
    return ids, counts, lengths


def _pad_with_start_tokens(
    ids: np.ndarray, lengths: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids with start tokens prepended to each text, and the positions of the original tokens."""
    offsets = arrays.lengths_to_offsets(lengths + order - 1)
    padded = np.full(offsets[-1], _START, np.uint64)
    positions = arrays.concat_ranges(offsets[:-1] + order - 1, lengths)
    padded[positions] = ids
    return padded, positions


def fit_language_model(
    docs: DataFrame,
    order: int = 3,
    output: str | None = None,
    shard_bytes: int = 4 << 20,
    key_bits: int = 32,
) -> LanguageModel:
    """Fit a model of the given ``order`` on all texts and write it to ``output`` or a new shared directory.

    One shard is created per ``shard_bytes`` of text, which bounds task memory. A null text is treated as empty and
    contributes an end token; duplicate rows are counted each time. With empty input, every token is unknown and has
    probability 1. With 32 ``key_bits`` stored per n-gram, about one lookup in 200 million returns another n-gram's
    counts; 64 bits make such collisions negligible but nearly double the model size.
    """
    if order < 1 or key_bits not in _KEY_TYPES:
        raise ValueError("the order must be 1 or more, and a key has 32 or 64 bits")
    key_type = _KEY_TYPES[key_bits]
    spark = docs.sparkSession
    texts = select_exact_columns(docs, "text")
    model_dir = resolve_output_dir(spark, output, "language-model")
    n_shards = total_text_bytes(texts) // shard_bytes + 1
    n_files = max(min(get_task_count(spark), _FAN_OUT), math.ceil(n_shards / _FAN_OUT))
    vocabulary = HashArrays(
        f"{model_dir}/words", n_files, math.ceil(n_shards / n_files), 2, np.uint64
    )
    n_tokens, n_types = _build_vocabulary(texts, vocabulary)

    def extract_ngrams(batch: pa.Array) -> list[np.ndarray]:
        ids, _, lengths = _look_up_tokens(batch, vocabulary)
        padded, positions = _pad_with_start_tokens(ids, lengths, order)
        return [padded[positions - lag] for lag in reversed(range(order))]

    partial_counts = _compute_partial_counts(
        texts, extract_ngrams, order, vocabulary.n_shards
    )
    orders = []
    for length in range(order, 0, -1):
        table = replace(
            vocabulary,
            folder=f"{model_dir}/{length}-grams",
            width=5 if orders else 1,
            key_type=key_type,
        )
        partial_counts, profile = _write_ngram_order(partial_counts, table, length)
        orders.insert(0, NgramTable(table, profile))
    return LanguageModel(vocabulary, n_tokens, n_types, tuple(orders))


def _compute_partial_counts(
    texts: DataFrame,
    extract_keys: Callable[[pa.Array], list[np.ndarray]],
    n_keys: int,
    n_shards: int,
) -> DataFrame:
    def count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            keys = extract_keys(batch["text"])
            yield Tally.of(keys, [np.ones(len(keys[0]), np.uint64)]).parcels(n_shards)

    return texts.mapInArrow(count_keys, partial_counts_schema(n_keys, 1))


def _build_vocabulary(texts: DataFrame, vocabulary: HashArrays) -> tuple[int, int]:
    """Write each word's id and count, and return the token and type counts. Frequent words get smaller ids."""

    def assign_ids(shard: int, words: Tally) -> tuple[list[np.ndarray], pa.Table]:
        (counts,) = words.sums
        ranks = np.argsort(np.argsort(~counts, kind="stable"))
        ids = (_FIRST_WORD + ranks * vocabulary.n_shards + shard).astype(np.uint64)
        return [ids, counts], pa.table(
            {"tokens": [int(counts.sum())], "types": [len(counts)]}
        )

    partial_counts = _compute_partial_counts(
        texts, lambda batch: [_hash_tokens(batch)[0]], 1, vocabulary.n_shards
    )
    totals = vocabulary.fill(partial_counts, assign_ids, "tokens long, types long")
    return tuple(totals.agg(F.sum("tokens"), F.sum("types")).first())


def _write_ngram_order(
    partial_counts: DataFrame, table: HashArrays, order: int
) -> tuple[DataFrame, tuple[int, ...]]:
    """Write the n-grams of one order, and return the next lower order's partial counts and this order's profile."""

    def finalize_shard(shard: int, ngrams: Tally) -> tuple[list[np.ndarray], pa.Table]:
        adjusted, *context_stats = _compute_ngram_stats(ngrams)
        frequencies = np.bincount(np.minimum(adjusted, 5).view(np.int64), minlength=6)
        rows = [
            pa.table({"profile": [[*frequencies[1:].tolist(), int(adjusted.sum())]]})
        ]
        if order > 1:
            rows += [
                pa.table(counts.parcels(table.n_shards))
                for counts in _lower_order_counts(ngrams, adjusted)
            ]
        return [adjusted, *context_stats], pa.concat_tables(
            rows, promote_options="default"
        )

    schema = "profile array<long>" + (
        f", {partial_counts_schema(order - 1, _N_LOWER_ORDER_SUMS)}"
        if order > 1
        else ""
    )
    rows = table.fill(partial_counts, finalize_shard, schema)
    profile = rows.agg(*(F.sum(F.col("profile")[i]) for i in range(6))).first()
    return rows.filter("profile IS NULL").drop("profile"), tuple(profile)


def _compute_ngram_stats(ngrams: Tally) -> list[np.ndarray]:
    """Return each n-gram's adjusted count and, for lower orders, its right extensions' total and counts of counts.

    The adjusted count is the number of distinct left neighbours, or the raw count for highest-order n-grams and
    those that begin with a start token.
    """
    if len(ngrams.sums) == 1:
        return ngrams.sums
    count, continuation_count, repeated_total, total, n1, n2, n3_plus = ngrams.sums
    singletons = count - np.minimum(repeated_total, count)
    return [
        np.where(ngrams.keys[0] == _START, count, continuation_count),
        total + singletons,
        n1 + singletons,
        n2,
        n3_plus,
    ]


def _lower_order_counts(ngrams: Tally, adjusted: np.ndarray) -> Iterator[Tally]:
    """Yield lower-order partial counts for the suffix of every n-gram and the context of each repeated n-gram.

    Most n-grams are singletons. Inferring them from their context's own count halves the shuffle size. A context of
    start tokens has no count of its own, so all of its right extensions are emitted.
    """
    count = ngrams.sums[0]
    zeros = np.zeros(len(count), np.uint64)
    yield Tally.of(
        ngrams.keys[1:],
        [count, np.ones_like(count), *[zeros] * (_N_LOWER_ORDER_SUMS - 2)],
    )
    emit_indices = np.flatnonzero((count > 1) | (ngrams.keys[-2] == _START))
    bucket_flags = [
        (np.minimum(adjusted[emit_indices], 3) == bucket).astype(np.uint64)
        for bucket in (1, 2, 3)
    ]
    sums = [
        zeros[emit_indices],
        zeros[emit_indices],
        count[emit_indices],
        adjusted[emit_indices],
        *bucket_flags,
    ]
    yield Tally.of([column[emit_indices] for column in ngrams.keys[:-1]], sums)


def score_texts(
    docs: DataFrame, model: LanguageModel, keep: Sequence[str] = ID_COLUMNS
) -> DataFrame:
    """Return each document's ``keep`` columns, ``n_tokens``, ``n_known``, ``unigram_score``, ``score`` and ``perplexity``.

    ``score`` is the model's log10 probability of the full text, and ``unigram_score`` is the same under a unigram
    model with add-one smoothing. A null or empty text is scored as a single end token. Duplicate rows are preserved,
    and empty input returns no rows. No shuffle is required.
    """
    schema = "n_tokens long, n_known long, unigram_score double, score double, perplexity double"
    return map_texts(docs, model.score, schema, keep, _SLICE_BYTES // 2)
