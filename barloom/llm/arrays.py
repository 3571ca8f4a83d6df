"""NumPy utilities for ragged arrays, hashing and grouping, used on record batches within Spark tasks."""

import numpy as np
import pyarrow as pa

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def chain(hashes: np.ndarray, next_values: np.ndarray) -> np.ndarray:
    """Update each sequence hash with one more element. The result is order-sensitive."""
    return mix64(hashes * GOLDEN_GAMMA + next_values)


def hash_to_partition(hashes: np.ndarray, n_partitions: int) -> np.ndarray:
    """Assign each hash to one of ``n_partitions`` equal ranges. Sorted hashes give sorted partition ids."""
    return ((hashes >> np.uint64(1)) // np.uint64(2**63 // n_partitions + 1)).view(
        np.int64
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each pair of start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return np.flatnonzero(is_start)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Sorting is several times faster here than ``np.unique``'s hash table."""
    values = np.sort(values)
    return values[run_starts(values)]


def find(keys: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the index of each query in the sorted ``keys``, or -1 if it is missing."""
    if not len(keys):
        return np.full(len(queries), -1)
    indices = np.minimum(np.searchsorted(keys, queries), len(keys) - 1)
    return np.where(keys[indices] == queries, indices, -1)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the eight-byte window at each byte offset as a little-endian uint64, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def keep_leading_bytes(values: np.ndarray, n_bytes: np.ndarray | int) -> np.ndarray:
    """Truncate values from :func:`sliding_uint64` to their first ``n_bytes`` bytes (must be at least 1)."""
    unused_bits = np.asarray(64 - 8 * np.minimum(n_bytes, 8)).astype(np.uint64)
    return values << unused_bits >> unused_bits


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list column from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack flat values and row offsets into a binary column, which Spark transfers without per-element overhead."""
    offset_buf = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, offset_buf, pa.py_buffer(values.tobytes())],
    )


def from_binary_array(
    column: pa.Array | pa.ChunkedArray, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and row offsets of a binary or string column. Nulls are treated as empty."""
    binary = column.cast(pa.large_binary())
    binary = binary.fill_null(b"") if binary.null_count else binary
    binary = binary.combine_chunks() if isinstance(binary, pa.ChunkedArray) else binary
    if not len(binary):
        return np.zeros(0, dtype), np.zeros(1, np.int64)
    _, offset_buf, data_buf = binary.buffers()
    offsets = np.frombuffer(offset_buf, np.int64, len(binary) + 1, 8 * binary.offset)
    values = np.frombuffer(data_buf or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def to_varints(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Like :func:`to_binary_array`, but encode unsigned integers as LEB128 varints to keep small values compact."""
    if not len(values) or values.max() < 128:
        return to_binary_array(values.astype(np.uint8), offsets)
    widths = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max()).bit_length(), 7):
        widths += values >= np.uint64(1 << bits)
    byte_offsets = lengths_to_offsets(widths)
    packed = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(positions):
        has_more = values > 127
        packed[positions] = values.astype(np.uint8) | has_more.view(
            np.uint8
        ) * np.uint8(128)
        pending = np.flatnonzero(has_more)
        positions = positions[pending] + 1
        values = values[pending] >> np.uint64(7)
    return to_binary_array(packed, byte_offsets[offsets])


def from_varints(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode a column produced by :func:`to_varints` into a flat array."""
    packed, _ = from_binary_array(column)
    if not len(packed) or packed.max() < 128:
        return packed.astype(np.uint64)
    positions = np.flatnonzero(packed < 128)
    values = packed[positions].astype(np.uint64)
    active_idx = np.arange(len(positions))
    while len(pending := np.flatnonzero(packed[positions - 1] > 127)):
        positions = positions[pending] - 1
        active_idx = active_idx[pending]
        values[active_idx] = values[active_idx] << np.uint64(7) | packed[
            positions
        ] & np.uint8(127)
    return values
