"""Store a corpus as a single stream of token ids, in grammar-compressed shard files that support random access.

Spark range-partitions and sorts the documents by id. Each task tokenizes its partition, splits it into shards and
compresses each shard with its own Re-Pair grammar. A shard is a single-row Arrow IPC file with one list column for
each field of :class:`~barloom.llm.pair_grammar.Grammar`, plus the ``doc_ids`` and their token ``offsets``.

The ``index`` table maps each file to its position in the stream. It is committed last and only references files from
successful tasks, so output from interrupted writes or duplicate task attempts is never visible to readers.
"""

import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.llm import arrays
from barloom.llm.bpe import default_tokenizer_path
from barloom.llm.corpus import select_exact_columns, checkpoint_rows
from barloom.llm.mapped import read_file, writing
from barloom.llm.ordering import range_partition_and_sort
from barloom.llm.pair_grammar import Grammar, compress
from barloom.llm.word_encoder import worker_encoder
from barloom.llm.words import slice_text_batches
from barloom.operators.relational import (
    aggregate,
    fan_out_join,
    hint_shuffle_join,
    with_aggregates,
)
from barloom.session import resolve_output_dir, get_task_count
from barloom.sources.tables import Table

EOS_TOKEN_ID = 2
SHARD_BYTES = 2 << 20
WINDOWS_PER_READ = 4096
_SHARDS_PER_TASK = 32
# Bucket width, in tokens, used to turn the range join between windows and shards into an equi-join.
_BUCKET_IDS = 1 << 18


class TokenStore:
    """A token stream stored in ``folder``, which must be on shared storage that PyArrow can open.

    Token ids are returned as ``packed_ids``: little-endian unsigned 32-bit integers.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, str(folder)

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        folder: str | None = None,
        tokenizer: str | None = None,
        eos_token_id: int = EOS_TOKEN_ID,
        shard_bytes: int = SHARD_BYTES,
    ) -> "TokenStore":
        """Tokenize each text in full, append ``eos_token_id``, and write in ascending order of integer ``doc_id``.

        ``tokenizer`` is the path to any ``tokenizers`` JSON file. Documents are never split across shards: a shard
        holds about ``shard_bytes`` of text, or one longer document. A null or empty text produces only the EOS token.
        Null ids sort first, ties are broken by text hash, and duplicate rows are kept. Other columns are ignored, and
        empty input produces an empty store. Writing to an existing store overwrites it.
        """
        spark = docs.sparkSession
        folder = resolve_output_dir(spark, folder, "token-store")
        tokenizer_json = Path(tokenizer or default_tokenizer_path()).read_text(
            encoding="utf-8"
        )
        rows = select_exact_columns(docs, "doc_id", "text").selectExpr(
            "bigint(doc_id)", "text", "xxhash64(text) AS tie"
        )

        def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            partition_id = TaskContext.get().partitionId()
            attempt_id = uuid.uuid4().hex
            token_offset = 0
            for shard_idx, batch in enumerate(slice_text_batches(batches, shard_bytes)):
                ids, offsets = worker_encoder(tokenizer_json).encode(batch["text"])
                ids = np.insert(ids, offsets[1:], eos_token_id)
                offsets = offsets + np.arange(len(offsets))
                file = f"shards/{partition_id:06d}-{attempt_id}/{shard_idx:04d}.arrow"
                size = _write_shard(
                    f"{folder}/{file}", compress(ids), batch["doc_id"], offsets
                )
                metadata = dict(
                    file=file,
                    part=partition_id,
                    before=token_offset,
                    n_docs=len(batch),
                    n_tokens=len(ids),
                    n_bytes=size,
                )
                yield pa.RecordBatch.from_pylist([metadata])
                token_offset += len(ids)

        n_partitions = max(
            spark.sparkContext.defaultParallelism, rows.rdd.getNumPartitions()
        )
        schema = "file string, part long, before long, n_docs long, n_tokens long, n_bytes long"
        shards = checkpoint_rows(
            range_partition_and_sort(rows, ["doc_id", "tie"], n_partitions).mapInArrow(
                write_shards, schema
            ),
            "shards",
        )
        # The unpartitioned window only processes one row per task.
        partition_offsets = aggregate(
            shards, ["part"], "sum(n_tokens) AS n"
        ).selectExpr("part", "sum(n) OVER (ORDER BY part) - n AS earlier")
        index = shards.join(hint_shuffle_join(partition_offsets), "part").selectExpr(
            "file", "earlier + before AS start", "n_tokens", "n_docs", "n_bytes"
        )
        Table(spark, f"{folder}/index").replace(index)
        return cls(spark, folder)

    def index(self) -> DataFrame:
        """Return one row per shard: ``file``, ``start`` (stream offset), ``n_tokens``, ``n_docs`` and ``n_bytes``."""
        return Table(self.spark, f"{self.folder}/index").read()

    def documents(self) -> DataFrame:
        """Decode the shards into one row per document: ``doc_id``, ``start``, ``n_tokens`` and ``packed_ids``."""
        folder, index = self.folder, self.index()

        def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard in (shard for batch in batches for shard in batch.to_pylist()):
                grammar, doc_ids, offsets = _read_shard(f"{folder}/{shard['file']}")
                packed_ids = arrays.to_binary_array(
                    grammar.decode(0, offsets[-1]), offsets
                )
                columns = [
                    doc_ids,
                    shard["start"] + offsets[:-1],
                    np.diff(offsets),
                    packed_ids,
                ]
                yield pa.record_batch(
                    columns, ["doc_id", "start", "n_tokens", "packed_ids"]
                )

        repartitioned = index.repartition(
            max(get_task_count(self.spark), index.count() // _SHARDS_PER_TASK)
        )
        return repartitioned.mapInArrow(
            decode, "doc_id long, start long, n_tokens long, packed_ids binary"
        )

    def windows(
        self, requests: DataFrame, windows_per_read: int = WINDOWS_PER_READ
    ) -> DataFrame:
        """Return ``start``, ``length`` and ``packed_ids`` for each distinct ``(start, length)`` in ``requests``.

        A window may span documents and shards, and only its own tokens are decoded. Windows are clipped to the bounds
        of the stream; those with no tokens or with a null field are dropped. Each shard is read once for all its
        windows, with an additional task for roughly every ``windows_per_read`` of them.
        """
        folder = self.folder

        def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            read_shard_cached = lru_cache(1)(_read_shard)
            for batch in batches:
                files = batch["file"].to_numpy(zero_copy_only=False)
                for run_start, run_end in pairwise(
                    [*arrays.run_starts(files), len(batch)]
                ):
                    grammar, *_ = read_shard_cached(f"{folder}/{files[run_start]}")
                    for i in range(run_start, run_end):
                        ids = grammar.decode(
                            batch["since"][i].as_py(), batch["until"][i].as_py()
                        )
                        segment = batch.slice(i, 1).select(["start", "length", "base"])
                        yield segment.append_column("ids", pa.array([ids.tobytes()]))

        segments = self.pieces(requests, windows_per_read)
        decoded = segments.mapInArrow(
            decode, "start long, length long, base long, ids binary"
        )
        concat_expr = "aggregate(sort_array(collect_list(struct(base, ids))), binary(''), (all, one) -> all || one.ids)"
        return aggregate(decoded, ["start", "length"], f"{concat_expr} AS packed_ids")

    def pieces(
        self, requests: DataFrame, windows_per_read: int = WINDOWS_PER_READ
    ) -> DataFrame:
        """Plan the shard reads for :meth:`windows`, colocating the segments of each read in one partition.

        A window has one segment per ``file`` that it overlaps: the range ``[since, until)``, relative to the
        shard's ``base`` offset in the stream.
        """

        def explode_buckets(start: str, stop: str) -> str:
            return f"explode(sequence({start} DIV {_BUCKET_IDS}, ({stop} - 1) DIV {_BUCKET_IDS})) AS bucket"

        total_tokens = self.index().selectExpr("nvl(sum(n_tokens), 0)").first()[0]
        window_keys = ["start", "length"]
        distinct_windows = (
            select_exact_columns(requests, *window_keys)
            .selectExpr("bigint(start)", "bigint(length)")
            .dropna()
            .distinct()
        )
        clipped = distinct_windows.selectExpr(
            "*",
            "greatest(start, 0) AS low",
            f"least(try_add(start, length), {total_tokens}) AS high",
        )
        shard_buckets = self.index().selectExpr(
            "file",
            "start AS base",
            "n_tokens",
            explode_buckets("start", "start + n_tokens"),
        )
        window_buckets = clipped.filter("length > 0 AND low < high").selectExpr(
            "*", explode_buckets("low", "high")
        )
        candidates = fan_out_join(
            window_buckets, shard_buckets, ["bucket"], window_keys
        ).selectExpr(
            "*",
            "greatest(low - base, 0) AS since",
            "least(high - base, n_tokens) AS until",
        )
        segments = candidates.filter(
            f"since < until AND bucket = (base + since) DIV {_BUCKET_IDS}"
        )
        with_read_counts = with_aggregates(
            segments,
            ["file"],
            window_keys,
            f"ceil(count(*) / {windows_per_read}) AS n_reads",
        )
        repartitioned = with_read_counts.repartition(
            get_task_count(self.spark),
            "file",
            F.expr("pmod(xxhash64(start, length), n_reads)"),
        )
        return repartitioned.sortWithinPartitions("file").select(
            *window_keys, "file", "base", "since", "until"
        )


def _write_shard(
    uri: str, grammar: Grammar, doc_ids: pa.Array, offsets: np.ndarray
) -> int:
    fields = grammar._asdict() | {"doc_ids": doc_ids, "offsets": offsets}
    row = pa.record_batch(
        {
            name: pa.LargeListArray.from_arrays([0, len(values)], values)
            for name, values in fields.items()
        }
    )
    with writing(uri) as sink:
        with pa.ipc.new_file(sink, row.schema) as writer:
            writer.write_batch(row)
        return sink.tell()


def _read_shard(uri: str) -> tuple[Grammar, pa.Array, np.ndarray]:
    row = pa.ipc.open_file(read_file(uri)).get_batch(0)
    grammar = Grammar(*(row[name].values.to_numpy() for name in Grammar._fields))
    return grammar, row["doc_ids"].values, row["offsets"].values.to_numpy()
