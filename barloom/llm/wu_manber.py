"""Exact multi-pattern search for byte strings (Wu and Manber, 1994), vectorized across many cursors."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from barloom.llm import arrays

_LANE_BYTES = 512
_COMPARISON_BATCH_SIZE = 1 << 18
# The shortest pattern limits the maximum shift, so shorter patterns get separate tables.
_LENGTH_CLASSES = (6, 12, 24)


@dataclass(frozen=True)
class _ShiftTable:
    """Shift and hash tables for the first ``width`` bytes of a group of patterns, in blocks of ``block`` bytes."""

    width: int
    block: int
    shifts: np.ndarray
    bucket_keys: np.ndarray
    bucket_patterns: np.ndarray

    @classmethod
    def of(
        cls,
        patterns_u64: np.ndarray,
        starts: np.ndarray,
        pattern_ids: np.ndarray,
        width: int,
    ) -> "_ShiftTable":
        block_size = min(8, width // 2 + 1)
        last_offset = width - block_size
        shifts = np.full(
            1 << min(24, (8 * len(starts) * (last_offset + 1)).bit_length()),
            last_offset + 1,
            np.uint8,
        )
        for offset in range(last_offset + 1):
            shifts[
                _hash_to_slots(patterns_u64[starts + offset], block_size, len(shifts))
            ] = (last_offset - offset)
        keys = _bucket_keys(patterns_u64, starts, width, block_size)
        order = np.argsort(keys)
        return cls(width, block_size, shifts, keys[order], pattern_ids[order])

    def stops(self, text_u64: np.ndarray) -> np.ndarray:
        """Return candidate start positions, where the shift is zero. Each lane of the text has its own cursor."""
        n_starts = len(text_u64) - self.width
        cursors = np.arange(0, n_starts, _LANE_BYTES)
        limits = np.minimum(cursors + _LANE_BYTES, n_starts)
        suffix_blocks = text_u64[self.width - self.block :]
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[
                _hash_to_slots(suffix_blocks[cursors], self.block, len(self.shifts))
            ]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            active = cursors < limits
            cursors, limits = cursors[active], limits[active]
        return np.concatenate(candidates)

    def suspects(self, text_u64: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches that pair each candidate position with every pattern in its hash bucket."""
        candidates = self.stops(text_u64)
        keys = _bucket_keys(text_u64, candidates, self.width, self.block)
        bucket_starts = np.searchsorted(self.bucket_keys, keys)
        sizes = np.searchsorted(self.bucket_keys, keys, "right") - bucket_starts
        batch_starts = arrays.run_starts(
            arrays.lengths_to_offsets(sizes)[:-1] // _COMPARISON_BATCH_SIZE
        )
        for start, end in pairwise([*batch_starts, len(candidates)]):
            batch = slice(start, end)
            yield np.repeat(candidates[batch], sizes[batch]), self.bucket_patterns[
                arrays.concat_ranges(bucket_starts[batch], sizes[batch])
            ]


def _hash_to_slots(
    data_u64: np.ndarray, block_size: int, table_size: int
) -> np.ndarray:
    hashes = arrays.keep_leading_bytes(data_u64, block_size) * arrays.GOLDEN_GAMMA
    return (hashes >> np.uint64(65 - table_size.bit_length())).view(np.int64)


def _bucket_keys(
    data_u64: np.ndarray, starts: np.ndarray, width: int, block_size: int
) -> np.ndarray:
    """Build composite keys: the suffix block hash selects the bucket, and the prefix block hash subdivides it."""
    return _hash_to_slots(
        data_u64[starts + width - block_size], block_size, 1 << 31
    ) << 31 | _hash_to_slots(data_u64[starts], block_size, 1 << 31)


class PatternSet:
    """A searchable set of non-empty byte patterns, passed concatenated in ``data``."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray) -> None:
        self.padded = np.pad(data, (0, 8))
        self.starts = offsets[:-1]
        self.lengths = np.diff(offsets)
        patterns_u64 = arrays.sliding_uint64(data)
        length_classes = np.digitize(self.lengths, _LENGTH_CLASSES)
        self.tables = []
        for length_class in np.unique(length_classes):
            pattern_ids = np.flatnonzero(length_classes == length_class)
            width = min(int(self.lengths[pattern_ids].min()), 64)
            self.tables.append(
                _ShiftTable.of(
                    patterns_u64, self.starts[pattern_ids], pattern_ids, width
                )
            )

    def search(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and pattern index of every match, including overlapping ones, in arbitrary order."""
        text_u64 = arrays.sliding_uint64(text)
        patterns_u64 = np.ndarray(
            len(self.padded) - 7, "<u8", self.padded, strides=(1,)
        )
        matches = [np.zeros((2, 0), np.int64)]
        for table in self.tables:
            for starts, pattern_ids in table.suspects(text_u64):
                pending = np.stack([starts, pattern_ids])[
                    :, starts + self.lengths[pattern_ids] <= len(text)
                ]
                offset = 0
                while pending.size:
                    starts, pattern_ids = pending
                    remaining = self.lengths[pattern_ids] - offset
                    difference = (
                        text_u64[starts + offset]
                        ^ patterns_u64[self.starts[pattern_ids] + offset]
                    )
                    is_equal = arrays.keep_leading_bytes(difference, remaining) == 0
                    matches.append(pending[:, is_equal & (remaining <= 8)])
                    pending = pending[:, is_equal & (remaining > 8)]
                    offset = offset + 8
        starts, pattern_ids = np.concatenate(matches, axis=1)
        return starts, pattern_ids
