"""Shingle sets for a corpus, sorted in a global order from rare to frequent and split into fragments.

Distinct texts are hash-partitioned into blocks. Each block requests the frequency classes of its distinct shingles
from counters, which each own a hash range, and sorts its sets using the responses. A shingle is therefore shuffled
once per block however many texts contain it, and no task processes more than one block or hash range at a time.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.functions.arrow import ddl_to_arrow_schema
from barloom.llm import arrays
from barloom.llm.words import Words
from barloom.session import get_task_count

SKETCH_WORDS = 4

_DIGEST_BYTES = 16
_BLOCKS_PER_COUNTER = 4
# A shingle's global sort key: a 5-bit frequency class in the high bits, followed by 58 bits of its hash.
_HASH_BITS = 58
# A fragment is a range of sort keys covering one frequency class and half of the hash space.
_FRAGMENT_SHIFT = _HASH_BITS - 1
_SHINGLE_SET_SCHEMA = """digest binary, size long, private long, sketch array<long>, prefix array<long>,
    segments array<struct<fragment: long, shingles: array<long>>>"""


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate criteria: texts match if their ``words``-word shingles have Jaccard similarity >= ``percent``."""

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the similarity must lie above 0 and up to 100 percent"
            )


def text_digest() -> Column:
    """Return the digest of ``text``, used as the join key to the ordered sets. Null is treated as an empty string."""
    return F.unhex(
        F.sha2(F.coalesce("text", F.lit("")), 256).substr(1, 2 * _DIGEST_BYTES)
    )


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated 64-bit hashes of each text's distinct shingles, and the size of each set.

    A text with at least one word but fewer than ``width`` produces a single shingle.
    """
    words = Words.of(texts)
    padded_offsets = arrays.lengths_to_offsets(words.counts + width - 1)
    padded = np.zeros(padded_offsets[-1] + width, np.uint64)
    padded[arrays.concat_ranges(padded_offsets[:-1], words.counts)] = words.hashes()
    window_hashes = padded[:-width]
    for step in range(1, width):
        window_hashes = arrays.chain(window_hashes, padded[step : step - width])

    counts = np.where(words.counts >= width, words.counts - width + 1, words.counts > 0)
    offsets = arrays.lengths_to_offsets(counts)
    shingles = _sort_within_sets(
        window_hashes[arrays.concat_ranges(padded_offsets[:-1], counts)], offsets
    )
    unique_indices = _find_run_starts(shingles, offsets)
    return shingles[unique_indices], np.diff(np.searchsorted(unique_indices, offsets))


def _sort_within_sets(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    return values


def _find_run_starts(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the indices where the value changes or a new set starts."""
    is_start = np.ones(len(values) + 1, bool)
    is_start[1:-1] = values[1:] != values[:-1]
    is_start[offsets] = True
    return np.flatnonzero(is_start[:-1])


def _counter_keys(shingles: np.ndarray, n_counters: int) -> np.ndarray:
    """Pack each shingle's counter ID and low 32 hash bits into a key. Collisions only overestimate frequencies."""
    return arrays.hash_to_partition(shingles, n_counters) << 32 | shingles.astype(
        np.uint32
    )


def build_ordered_sets(
    docs: DataFrame, similarity: SimilarityConfig, total_bytes: int, block_bytes: int
) -> DataFrame:
    """Return one row per distinct text with its ``digest``, shingle set ``size`` and ``private`` shingle count.

    Private shingles occur in no other text; they sort first and are omitted from the output. A text with too many
    of them cannot match anything, so all of its shingles are omitted. Other texts have ``segments``, their shingles
    grouped by fragment; a ``prefix``, which overlaps the prefix of every matching text; and a parity-bit ``sketch``.
    The Hamming distance between two sketches is a lower bound on the size of the sets' symmetric difference.
    """
    n_tasks = get_task_count(docs.sparkSession)
    n_blocks = max(2 * n_tasks, math.ceil(total_bytes / block_bytes))
    n_counters = max(n_tasks, n_blocks // _BLOCKS_PER_COUNTER)
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"))
    by_block = texts.groupBy(F.pmod(F.xxhash64("text"), n_blocks).alias("block"))
    blocks = by_block.agg(F.collect_set("text").alias("texts"))
    schema = ddl_to_arrow_schema(_SHINGLE_SET_SCHEMA)

    def request_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, block_texts in zip(
                batch["block"].to_pylist(), batch["texts"]
            ):
                shingles, _ = compute_shingle_sets(block_texts.values, similarity.words)
                yield _build_frequency_requests(
                    block_id, _counter_keys(shingles, n_counters)
                )

    def sort_block_sets(block: pa.Table, responses: pa.Table) -> pa.Table:
        block_texts = block["texts"][0].values
        shingles, sizes = compute_shingle_sets(block_texts, similarity.words)
        _, key_indices = np.unique(
            _counter_keys(shingles, n_counters), return_inverse=True
        )
        classes, _ = arrays.from_binary_array(responses.sort_by("counter")["classes"])
        digests = [
            hashlib.sha256(text.as_buffer()).digest()[:_DIGEST_BYTES]
            for text in block_texts
        ]
        columns = [
            digests,
            sizes,
            *_build_set_columns(
                shingles, sizes, classes[key_indices], similarity.percent
            ),
        ]
        return pa.table(columns, schema.names).cast(schema)

    requests = blocks.mapInArrow(
        request_frequencies, "asker long, counter int, keys binary, counts binary"
    )
    by_counter = requests.repartitionById(n_tasks, "counter").groupBy("counter")
    responses = by_counter.applyInArrow(
        _compute_frequency_classes, "asker long, counter int, classes binary"
    )
    return (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("asker"))
        .applyInArrow(sort_block_sets, _SHINGLE_SET_SCHEMA)
    )


def _build_frequency_requests(block_id: int, keys: np.ndarray) -> pa.RecordBatch:
    keys, counts = np.unique(keys, return_counts=True)
    starts = arrays.run_starts(keys >> 32)
    offsets = np.append(starts, len(keys))
    return pa.record_batch(
        {
            "asker": np.full(len(starts), block_id),
            "counter": (keys[starts] >> 32).astype(np.int32),
            "keys": arrays.to_binary_array(keys.astype(np.uint32), offsets),
            "counts": arrays.to_varints(counts.astype(np.uint64), offsets),
        }
    )


def _compute_frequency_classes(questions: pa.Table) -> pa.Table:
    """Return each requested shingle's frequency class: the bit length of its document frequency."""
    keys, offsets = arrays.from_binary_array(questions["keys"], np.uint32)
    _, group_ids = np.unique(keys, return_inverse=True)
    _, bit_lengths = np.frexp(
        np.bincount(group_ids, arrays.from_varints(questions["counts"]))
    )
    classes = np.minimum(bit_lengths, 31).astype(np.uint8)[group_ids]
    return questions.select(["asker", "counter"]).append_column(
        "classes", arrays.to_binary_array(classes, offsets)
    )


def _build_set_columns(
    shingles: np.ndarray, sizes: np.ndarray, classes: np.ndarray, threshold_pct: int
) -> list:
    """Build the ``private``, ``sketch``, ``prefix`` and ``segments`` columns."""
    set_ids = arrays.lengths_to_segment_ids(sizes)
    private_counts = np.bincount(set_ids[classes == 1], minlength=len(sizes))
    prefix_lengths = np.maximum(
        sizes * (100 - threshold_pct) // 100 + 1 - private_counts, 0
    ) * (sizes > 0)
    output_mask = (classes > 1) & (prefix_lengths > 0)[set_ids]
    set_ids = set_ids[output_mask]
    offsets = arrays.lengths_to_offsets((sizes - private_counts) * (prefix_lengths > 0))
    hashes = (shingles[output_mask] >> np.uint64(64 - _HASH_BITS)).view(np.int64)
    sort_keys = _sort_within_sets(
        classes[output_mask].astype(np.int64) << _HASH_BITS | hashes, offsets
    )

    sketches = np.zeros(len(sizes) * SKETCH_WORDS, np.int64)
    np.bitwise_xor.at(
        sketches,
        set_ids * SKETCH_WORDS + (sort_keys >> 6) % SKETCH_WORDS,
        1 << (sort_keys & 63),
    )
    starts = _find_run_starts(sort_keys >> _FRAGMENT_SHIFT, offsets)
    segments = [
        sort_keys[starts] >> _FRAGMENT_SHIFT,
        arrays.to_list_array(sort_keys, np.append(starts, len(sort_keys))),
    ]
    return [
        private_counts,
        arrays.to_list_array(sketches, np.arange(len(sizes) + 1) * SKETCH_WORDS),
        arrays.to_list_array(
            sort_keys[arrays.concat_ranges(offsets[:-1], prefix_lengths)],
            arrays.lengths_to_offsets(prefix_lengths),
        ),
        arrays.to_list_array(
            pa.StructArray.from_arrays(segments, ["fragment", "shingles"]),
            np.searchsorted(starts, offsets),
        ),
    ]
