"""Split batches of texts into words and hash them, without allocating a Python object per word."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barloom.llm import arrays

SLICE_BYTES = 1 << 20
_ROW_BYTES = 512


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``slice_bytes`` of ``text`` to bound a task's memory use.

    Texts are never split, so a slice may exceed the target size, but by less than the size of its last text.
    """
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        starts = arrays.run_starts(
            arrays.lengths_to_offsets(np.maximum(sizes, _ROW_BYTES))[:-1] // slice_bytes
        )
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Lowercase the ASCII letters in an array of UTF-8 bytes."""
    return data + (data - np.uint8(ord("A")) < 26).view(np.uint8) * np.uint8(32)


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span. Spans must be non-empty."""
    data_u64 = arrays.sliding_uint64(data)
    hashes = arrays.mix64(arrays.keep_leading_bytes(data_u64[starts], lengths))
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        n_extra_chunks = (lengths[long_spans] - 1) >> 3
        span_ids = np.repeat(long_spans, n_extra_chunks)
        chunk_offsets = arrays.concat_ranges(1, n_extra_chunks) << 3
        chunks = arrays.keep_leading_bytes(
            data_u64[starts[span_ids] + chunk_offsets],
            lengths[span_ids] - chunk_offsets,
        )
        chunk_hashes = arrays.chain(arrays.mix64(chunks), chunk_offsets.view(np.uint64))
        hashes[long_spans] += np.add.reduceat(
            chunk_hashes, arrays.lengths_to_offsets(n_extra_chunks)[:-1]
        )
    return arrays.chain(hashes, lengths.astype(np.uint64))


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, stored as byte spans. ``counts`` holds the number of words per text."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> "Words":
        """Split texts on ASCII whitespace. A null text has no words."""
        data, offsets = arrays.from_binary_array(texts)
        in_word = np.zeros(len(data) + 2, bool)
        in_word[1:-1] = (data != ord(" ")) & (data - np.uint8(ord("\t")) > 4)
        is_boundary = in_word[1:] != in_word[:-1]
        is_boundary[offsets] = True
        starts = np.flatnonzero(is_boundary & in_word[1:])
        ends = np.flatnonzero(is_boundary & in_word[:-1])
        return cls(
            data, starts, ends - starts, np.diff(np.searchsorted(starts, offsets))
        )

    def hashes(self, lower: bool = True) -> np.ndarray:
        """Return a 64-bit hash of each word, lowercasing ASCII letters by default."""
        return hash_spans(
            lower_ascii(self.data) if lower else self.data, self.starts, self.lengths
        )

    def strings(self) -> pa.StringArray:
        """Return the words as strings, without normalization."""
        word_bytes = self.data[
            (self.data != ord(" ")) & (self.data - np.uint8(ord("\t")) > 4)
        ]
        return arrays.to_binary_array(
            word_bytes, arrays.lengths_to_offsets(self.lengths)
        ).view(pa.string())
