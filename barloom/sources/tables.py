"""Crash-safe output tables for any file system that Spark can write to.

Each write goes to a new directory and is committed by a numbered entry in the table's transaction log. The
latest entry holds all the state a writer needs, so write cost does not grow with the table's history. Files are
never overwritten or deleted, so writes appear atomic to readers. A table supports one writer at a time.
"""

import json
import re
import uuid
from collections.abc import Collection, Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from barloom.operators.relational import filter_by_keys

_NAME_PATTERN = "[A-Za-z0-9][A-Za-z0-9_.-]*"
_BATCH_NUMBER_EXPR = "int(regexp_extract(_metadata.file_path, '/([0-9]+)-[0-9a-f]+/(_bucket=[0-9]+/)?[^/]+$', 1))"


class Batch(NamedTuple):
    """A single committed write. A ``full`` batch is a snapshot that supersedes all earlier batches."""

    number: int
    full: bool
    name: str
    path: str


class BatchFolder:
    """A directory of batches in any format, each stored under ``<name>/<number>-<attempt>``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._known: dict[str, Any] = {"number": 0}

    def is_new(self) -> bool:
        """Return ``True`` if no batch has been committed yet."""
        return not self._head()["number"]

    def find(self, name: str) -> Batch | None:
        """Return the committed batch with this name, if any, even if it has since been superseded."""
        batch_numbers = (int(attempt.partition("-")[0]) for attempt in self._list(name))
        entries = (
            self._entry(number)
            for number in batch_numbers
            if number <= self._head()["number"]
        )
        return next(
            (self._batch(entry) for entry in entries if entry["name"] == name), None
        )

    def current(self) -> list[Batch]:
        """Return the committed batches, starting from the latest full snapshot."""
        head = self._head()
        return [
            self._batch(self._entry(number))
            for number in range(head.get("since", 1), head["number"] + 1)
        ]

    def commit(
        self, writer: DataFrameWriter, name: str | None = None, full: bool = False
    ) -> str:
        """Write and commit the next batch, unless ``name`` is already committed, and return the batch's path."""
        return (
            (name and self.find(name)) or self._log(self._save(writer, name, full))
        ).path

    def _save(
        self, writer: DataFrameWriter, name: str | None, full: bool
    ) -> dict[str, Any]:
        """Write the next batch's data files and return its uncommitted log entry."""
        name = name or uuid.uuid4().hex
        if not re.fullmatch(_NAME_PATTERN, name):
            raise ValueError(
                f"a batch name has letters and digits, and '_.-' after the first, got {name!r}"
            )
        head = self._head()
        number = head["number"] + 1
        batch_dir = f"{name}/{number:06d}-{uuid.uuid4().hex[:8]}"
        writer.save(f"{self.path}/{batch_dir}")
        base_number = number if full else head.get("since", 1)
        return head | {
            "number": number,
            "name": name,
            "folder": batch_dir,
            "full": full,
            "since": base_number,
        }

    def _log(self, entry: dict[str, Any]) -> Batch:
        temp_path = self._at(f"_log/draft-{uuid.uuid4().hex}")
        final_path = self._at(f"_log/{entry['number']}.json")
        stream = self._files.create(temp_path)
        stream.write(bytearray(json.dumps(entry).encode()))
        stream.close()
        if self._files.exists(final_path) or not self._files.rename(
            temp_path, final_path
        ):
            raise RuntimeError(f"another writer has changed {self.path}")
        self._known = entry
        return self._batch(entry)

    def _head(self) -> dict[str, Any]:
        """Find the latest log entry by exponential search from the cached one, avoiding a directory listing."""
        number, step = self._known["number"], 1
        while step:
            if self._files.exists(self._at(f"_log/{number + step}.json")):
                number, step = number + step, 2 * step
            else:
                step //= 2
        self._known = self._entry(number)
        return self._known

    def _entry(self, number: int) -> dict[str, Any]:
        if number == self._known["number"]:
            return self._known
        stream = self._files.open(self._at(f"_log/{number}.json"))
        entry = json.loads(stream.readAllBytes())
        stream.close()
        return entry

    def _batch(self, entry: dict[str, Any]) -> Batch:
        return Batch(
            entry["number"],
            entry["full"],
            entry["name"],
            f"{self.path}/{entry['folder']}",
        )

    def _list(self, directory: str) -> list[str]:
        path = self._at(directory)
        return (
            [entry.getPath().getName() for entry in self._files.listStatus(path)]
            if self._files.exists(path)
            else []
        )

    def _at(self, relative_path: str) -> Any:
        return self._hadoop_path(f"{self.path}/{relative_path}")


class Table(BatchFolder):
    """A Parquet table. If ``schema`` is given, reads return an empty DataFrame until the first write.

    Once it exceeds ``max_batches`` batches, the table is compacted into a full snapshot to keep reads cheap.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        max_batches: int | None = None,
    ) -> None:
        super().__init__(spark, path)
        self._declared = StructType.fromDDL(schema) if schema else None
        self.max_batches = max_batches

    @property
    def schema(self) -> StructType | None:
        return (
            self._declared
            if self.is_new()
            else StructType.fromJson(self._known["schema"])
        )

    def append(self, df: DataFrame, name: str | None = None) -> None:
        """Append rows. This is a no-op if a batch with this ``name`` is already committed."""
        if name is not None and self.find(name) is not None:
            return
        schema = self.schema or df.schema
        if mismatched_columns := sorted(set(df.columns) ^ set(schema.names)):
            raise ValueError(
                f"the rows and the table {self.path} differ in the columns {', '.join(mismatched_columns)}"
            )
        self._write(df, {"schema": schema.jsonValue()}, name)
        self._compact()

    @property
    def edition(self) -> str | None:
        """The source version recorded by the last :meth:`replace`, if any. Used to detect stale derived tables."""
        return self._head().get("edition")

    def replace(self, df: DataFrame, edition: str | None = None) -> None:
        self._write(
            df, {"schema": df.schema.jsonValue(), "edition": edition}, full=True
        )

    def read(self) -> DataFrame:
        return self.read_batches(self.current())

    def read_batches(self, batches: Sequence[Batch]) -> DataFrame:
        return self._scan([batch.path for batch in batches])

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        if (schema := self.schema) is None:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def _write(
        self, df: DataFrame, metadata: dict, name: str | None = None, full: bool = False
    ) -> None:
        self._log(
            self._save(df.write.format("parquet"), name, full)
            | metadata
            | {"bucket": None, "layers": None}
        )

    def _compact(self) -> None:
        if (
            self.max_batches is not None
            and self._known["number"] - self._known["since"] >= self.max_batches
        ):
            self._write(self.read(), {}, full=True)


class KeyedTable(Table):
    """A merge-on-read table in which each batch replaces all earlier rows with matching keys.

    An upsert writes only the changed keys, and reads merge these deltas with the base data. If ``bucket_by`` names
    one of the keys, the table is hash-partitioned on it into ``n_buckets`` (by default one per core, at least 8)
    and sorted by date within each bucket. An update then reads, and eventually compacts, only the affected buckets.
    Bucketing is fixed by the first write. With ``replace_in_place``, a full write skips the shuffle and each task
    writes one file per bucket instead, which suits wide rows in moderately sized tasks.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: str | None = None,
        max_batches: int = 16,
        bucket_by: str | None = None,
        n_buckets: int | None = None,
        replace_in_place: bool = False,
    ) -> None:
        super().__init__(spark, path, schema, max_batches)
        self.keys = list(keys)
        self._replace_in_place = replace_in_place
        n_buckets = n_buckets or max(8, spark.sparkContext.defaultParallelism)
        self._new_bucket = (
            bucket_by and f"pmod(xxhash64({bucket_by}), {n_buckets}) AS _bucket"
        )

    @property
    def _bucket(self) -> str | None:
        return self._new_bucket if self.is_new() else self._known.get("bucket")

    def upsert(self, df: DataFrame, name: str | None = None) -> None:
        """Insert or replace rows by key. This is a no-op if a batch with this ``name`` is already committed."""
        self.append(df, name)

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the current rows. If ``near`` is given, prune the scan to the buckets that its rows hash to."""
        layers = self._layers()
        if near is None or not (layers and self._bucket):
            return self._overlay(layers.values())
        buckets = (
            f"_bucket={row[0]}"
            for row in near.selectExpr(self._bucket).distinct().collect()
        )
        return self._overlay([layers[bucket] for bucket in buckets if bucket in layers])

    def _layers(self) -> dict[str, list[str]]:
        """Map each bucket to its data directories, oldest first. An unbucketed table is treated as one bucket."""
        if self._head().get("layers") is not None:
            return self._known["layers"]
        batch_dirs = [
            batch.path.removeprefix(f"{self.path}/") for batch in self.current()
        ]
        return {"": batch_dirs} if batch_dirs else {}

    def _overlay(self, bucket_paths: Collection[list[str]]) -> DataFrame:
        base_df = self._scan([f"{self.path}/{paths[0]}" for paths in bucket_paths])
        if (max_layers := max(map(len, bucket_paths), default=0)) < 2:
            return base_df
        delta_df = self._scan(
            [f"{self.path}/{path}" for paths in bucket_paths for path in paths[1:]]
        )
        unchanged_df = filter_by_keys(base_df, delta_df.select(*self.keys), "anti")
        if max_layers > 2:
            rank = f"rank() OVER (PARTITION BY {', '.join(self.keys)} ORDER BY _batch DESC)"
            delta_df = delta_df.selectExpr(
                "*", f"{_BATCH_NUMBER_EXPR} AS _batch"
            ).selectExpr("*", f"{rank} AS _age")
            delta_df = delta_df.filter("_age = 1")
        return unchanged_df.union(delta_df.select(*base_df.columns))

    def _write(
        self,
        df: DataFrame,
        metadata: dict,
        name: str | None = None,
        full: bool = False,
        merged: Collection[str] = (),
    ) -> None:
        bucket_expr, writer = self._bucket, df.write
        layers = (
            {}
            if full
            else {
                bucket: paths
                for bucket, paths in self._layers().items()
                if bucket not in merged
            }
        )
        if bucket_expr:
            sort_keys = sorted(self.keys, key=lambda key: key != "trade_date")
            bucketed_df = df.selectExpr("*", bucket_expr)
            output_df = (
                bucketed_df
                if full and self._replace_in_place
                else bucketed_df.hint("rebalance", "_bucket")
            )
            writer = output_df.sortWithinPartitions(
                "_bucket", *sort_keys
            ).write.partitionBy("_bucket")
        entry = self._save(writer.format("parquet"), name, full)
        written_buckets = (
            [
                child
                for child in self._list(entry["folder"])
                if child.startswith("_bucket=")
            ]
            if bucket_expr
            else [""]
        )
        layers |= {
            bucket: [*layers.get(bucket, []), f"{entry['folder']}/{bucket}"]
            for bucket in written_buckets
        }
        self._log(entry | metadata | {"bucket": bucket_expr, "layers": layers})

    def _compact(self) -> None:
        layers = self._layers()
        if to_compact := {
            bucket: paths
            for bucket, paths in layers.items()
            if len(paths) > self.max_batches
        }:
            self._write(
                self._overlay(to_compact.values()),
                {},
                full=to_compact == layers,
                merged=to_compact,
            )


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and read the result back."""
    table = Table(df.sparkSession, path)
    table.replace(df)
    return table.read()
