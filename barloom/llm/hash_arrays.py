"""Count aggregation in Spark, sharded by hash range, with each shard stored as a sorted hash array."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import cached_property
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.arrow import ddl_to_arrow_schema
from barloom.llm import arrays
from barloom.llm.corpus import checkpoint_rows
from barloom.llm.mapped import map_file, writing

_ENTRIES_PER_BUCKET = 4


def hash_rows(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Compute one hash per row from unsigned integer columns."""
    hashes = arrays.mix64(columns[0] + arrays.GOLDEN_GAMMA)
    for column in columns[1:]:
        hashes = arrays.chain(hashes, column)
    return hashes


@dataclass(frozen=True)
class Tally:
    """Distinct rows of ``keys`` with their ``sums``, sorted by ``hashes``. All columns are unsigned."""

    hashes: np.ndarray
    keys: list[np.ndarray]
    sums: list[np.ndarray]

    @classmethod
    def of(cls, keys: Sequence[np.ndarray], values: Iterable[np.ndarray]) -> "Tally":
        """Group by key and sum the values."""
        hashes = hash_rows(keys)
        order = np.argsort(hashes)
        starts = arrays.run_starts(hashes[order])
        key_rows = order[starts]
        ends = np.append(starts, len(order))[1:] - 1
        zero = np.uint64(0)
        sums = [
            (
                np.diff(np.cumsum(column[order])[ends], prepend=zero)
                if column.any()
                else np.zeros(len(key_rows), np.uint64)
            )
            for column in values
        ]
        return cls(hashes[key_rows], [column[key_rows] for column in keys], sums)

    @classmethod
    def merged(cls, partials: pa.Table) -> "Tally":
        """Merge the partial counts for one shard."""
        keys, sums = (
            partials[name].combine_chunks().flatten() for name in ("keys", "sums")
        )
        return cls.of([*map(arrays.from_varints, keys)], map(arrays.from_varints, sums))

    def parcels(self, n_shards: int) -> pa.RecordBatch:
        """Return one row of varint-encoded partial counts per shard, keeping the shuffle to a few bytes per entry."""
        shards = arrays.hash_to_partition(self.hashes, n_shards)
        starts = arrays.run_starts(shards)
        bounds = np.append(starts, len(shards))

        def encode_columns(columns: list[np.ndarray]) -> pa.StructArray:
            blobs = [arrays.to_varints(column, bounds) for column in columns]
            return pa.StructArray.from_arrays(
                blobs, [f"c{i}" for i in range(len(columns))]
            )

        columns = [
            shards[starts].astype(np.int32),
            encode_columns(self.keys),
            encode_columns(self.sums),
        ]
        return pa.record_batch(columns, ["shard", "keys", "sums"])


def partial_counts_schema(n_keys: int, n_sums: int) -> str:
    """Return the DDL schema of the batches produced by :meth:`Tally.parcels`."""
    keys, sums = (
        ", ".join(f"c{i}: binary" for i in range(count)) for count in (n_keys, n_sums)
    )
    return f"shard int, keys struct<{keys}>, sums struct<{sums}>"


class _Section(NamedTuple):
    """The file offsets of one shard's arrays, and the parameters that map a hash to its ``index`` bucket."""

    size: int
    lowest: int
    shift: int
    last_bucket: int
    fullest: int
    code_bytes: int
    index: int
    hashes: int
    codes: int
    rows: int


def _write_section(
    sink: pa.NativeFile,
    hashes: np.ndarray,
    columns: Sequence[np.ndarray],
    key_type: type,
) -> _Section:
    encoded = pa.array(hash_rows(columns)).dictionary_encode()
    codes = encoded.indices.to_numpy().astype(
        np.min_scalar_type(len(encoded.dictionary))
    )
    row_by_code = np.zeros(len(encoded.dictionary), np.int64)
    row_by_code[codes] = np.arange(len(hashes))
    rows = np.stack([column[row_by_code] for column in columns], axis=1).astype(float)

    high_bits = (hashes >> np.uint64(1)).view(np.int64)
    lowest, highest = high_bits[[0, -1]].tolist() if len(hashes) else (0, 0)
    shift = (
        (highest - lowest) // (len(hashes) // _ENTRIES_PER_BUCKET + 1)
    ).bit_length()
    sizes = np.bincount(high_bits - lowest >> shift, minlength=1)
    offsets = []
    for values in (
        arrays.lengths_to_offsets(sizes).astype(np.uint32),
        hashes.astype(key_type),
        codes,
        rows,
    ):
        offsets.append(sink.tell())
        sink.write(values.tobytes() + bytes(-values.nbytes % 8))
    return _Section(
        len(hashes),
        lowest,
        shift,
        len(sizes) - 1,
        max(sizes.max(), 1),
        codes.itemsize,
        *offsets,
    )


class _MappedFile:
    """Vectorised lookup across all sections of a memory-mapped file, using views of the whole buffer."""

    def __init__(
        self, data: pa.Buffer, n_sections: int, width: int, key_type: type
    ) -> None:
        directory = np.frombuffer(data, np.int64)[-n_sections * len(_Section._fields) :]
        self.directory = directory.reshape(n_sections, -1).T.copy()
        self.index = np.frombuffer(data, np.uint32)
        self.hashes = np.frombuffer(data, key_type)
        self.neighbours = sliding_window_view(
            self.hashes, _Section(*self.directory).fullest.max()
        )
        self.codes = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
        self.rows = sliding_window_view(np.frombuffer(data, float), width)

    def find(
        self, section_ids: np.ndarray, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up ``hashes`` and return the input positions of those found, along with their stored rows."""
        meta = _Section(*self.directory.take(section_ids, axis=1))
        keys = hashes.astype(self.hashes.dtype)
        buckets = (
            (hashes >> np.uint64(1)).view(np.int64) - meta.lowest >> meta.shift
        ).clip(0, meta.last_bucket)
        base = meta.hashes // keys.itemsize
        entries = self.index[meta.index // 4 + buckets]
        entries = entries + (self.neighbours[base + entries] == keys[:, None]).argmax(
            axis=1
        )
        hits = np.flatnonzero(
            (self.hashes[base + entries] == keys) & (entries < meta.size)
        )
        codes = arrays.keep_leading_bytes(
            self.codes[(meta.codes + entries * meta.code_bytes)[hits]],
            meta.code_bytes[hits],
        )
        return (
            hits,
            self.rows[meta.rows[hits] // 8 + codes.view(np.int64) * self.rows.shape[1]],
        )


@dataclass(frozen=True)
class HashArrays:
    """A lookup table from hash to ``width`` counts, in memory-mapped files of several shards (hash ranges) each.

    Each shard stores its hashes sorted. An index on the high bits narrows a lookup to a few adjacent entries, so
    ``key_type`` only needs to hold the low bits: with 32 bits, about one lookup in 200 million is a false match.
    Rows of counts are dictionary-encoded per shard.
    """

    folder: str
    n_files: int
    shards_per_file: int
    width: int
    key_type: type

    @property
    def n_shards(self) -> int:
        return self.n_files * self.shards_per_file

    def fill(
        self,
        partials: DataFrame,
        finalize: Callable[[int, Tally], tuple[list[np.ndarray], pa.Table]],
        result_ddl: str,
    ) -> DataFrame:
        """Shuffle the partial counts and write each file from one task, holding one shard in memory at a time.

        ``finalize`` takes a shard id and its merged tally, and returns the counts to store and the output rows,
        whose schema is ``result_ddl``.
        """
        schema = ddl_to_arrow_schema(result_ddl)

        def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for file_id, shards in groupby(
                _aggregate_shards(batches),
                lambda entry: entry[0] // self.shards_per_file,
            ):
                with writing(f"{self.folder}/{file_id}.bin") as sink:
                    sections = []
                    for shard, tally in shards:
                        counts, rows = finalize(shard, tally)
                        sections.append(
                            _write_section(sink, tally.hashes, counts, self.key_type)
                        )
                        yield from rows.select(schema.names).cast(schema).to_batches()
                    sink.write(bytes(8 * max(section.fullest for section in sections)))
                    sink.write(np.array(sections, np.int64).tobytes())

        all_shards = partials.sparkSession.range(self.n_shards).selectExpr(
            "CAST(id AS int) AS shard"
        )
        file_id = F.expr(f"CAST(shard DIV {self.shards_per_file} AS int)")
        by_file = partials.unionByName(
            all_shards, allowMissingColumns=True
        ).repartitionById(self.n_files, file_id)
        return checkpoint_rows(
            by_file.sortWithinPartitions("shard").mapInArrow(write_files, result_ddl),
            "counts",
        )

    def get(self, hashes: np.ndarray) -> np.ndarray:
        """Return the counts as a ``(width, len(hashes))`` array of doubles, with zeros for missing hashes."""
        shards = arrays.hash_to_partition(hashes, self.n_shards)
        file_ids = (shards // self.shards_per_file).astype(
            np.min_scalar_type(self.n_files)
        )
        order = np.argsort(file_ids, kind="stable")
        counts = np.zeros((len(hashes), self.width))
        for positions in np.split(order, arrays.run_starts(file_ids[order]))[1:]:
            file_id = int(file_ids[positions[0]])
            if file_id not in self._mapped:
                data = map_file(f"{self.folder}/{file_id}.bin")
                self._mapped[file_id] = _MappedFile(
                    data, self.shards_per_file, self.width, self.key_type
                )
            hits, rows = self._mapped[file_id].find(
                shards[positions] - file_id * self.shards_per_file, hashes[positions]
            )
            counts[positions[hits]] = rows
        return counts.T

    @cached_property
    def _mapped(self) -> dict[int, _MappedFile]:
        return {}

    def __getstate__(self) -> dict:
        """Exclude the cached memory maps when pickling for a task."""
        return asdict(self)


def _aggregate_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Tally]]:
    runs = (
        batch.slice(start, end - start)
        for batch in batches
        for start, end in pairwise(
            [*arrays.run_starts(batch["shard"].to_numpy()), len(batch)]
        )
    )
    for shard, partials in groupby(runs, lambda run: run["shard"][0].as_py()):
        yield shard, Tally.merged(pa.Table.from_batches(partials))
