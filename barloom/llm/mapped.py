"""Read and write files on shared storage that workers memory-map instead of loading."""

import hashlib
import os
import pickle
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import Any
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles, cloudpickle


def _locate(uri: str) -> tuple[fs.FileSystem, str]:
    parts = urlsplit(uri)
    if parts.scheme in ("", "file"):
        return fs.LocalFileSystem(), parts.path
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


@contextmanager
def writing(uri: str) -> Iterator[pa.NativeFile]:
    """Open a file for an atomic write, so failed or duplicate task attempts never expose partial output."""
    filesystem, path = _locate(uri)
    filesystem.create_dir(path.rpartition("/")[0])
    temp_path = f"{path}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path, compression=None) as sink:
        yield sink
    filesystem.move(temp_path, path)


def read_file(uri: str) -> pa.Buffer:
    """Read a file for one-time use: memory-map it if local or mounted, else read it without caching on the executor."""
    filesystem, path = _locate(uri)
    with (
        pa.memory_map(path)
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file(path)
    ) as source:
        return source.read_buffer()


def map_file(uri: str) -> pa.Buffer:
    """Memory-map a file read-only. Pages are loaded lazily and shared by all workers on a machine.

    Local or mounted files are mapped in place. Remote files are first downloaded to the SparkFiles root directory,
    once per executor; a new executor simply downloads them again.
    """
    filesystem, path = _locate(uri)
    if not isinstance(filesystem, fs.LocalFileSystem):
        cache_path = os.path.join(
            SparkFiles.getRootDirectory(), hashlib.sha256(uri.encode()).hexdigest()
        )
        if not os.path.exists(cache_path):
            temp_path = os.path.abspath(f"{cache_path}.{uuid.uuid4().hex}")
            fs.copy_files(
                path,
                temp_path,
                source_filesystem=filesystem,
                destination_filesystem=fs.LocalFileSystem(),
            )
            os.replace(temp_path, cache_path)
        path = cache_path
    with pa.memory_map(path) as source:
        return source.read_buffer()


def save_arrays(uri: str, arrays: Mapping[str, np.ndarray]) -> None:
    """Write named 1-D arrays to a single Arrow IPC file."""
    batch = pa.record_batch(
        {
            name: pa.LargeListArray.from_arrays([0, len(array)], array)
            for name, array in arrays.items()
        }
    )
    with writing(uri) as sink, pa.ipc.new_file(sink, batch.schema) as writer:
        writer.write_batch(batch)


def map_arrays(uri: str) -> dict[str, np.ndarray]:
    """Memory-map a file written by ``save_arrays`` and return zero-copy views of its arrays."""
    batch = pa.ipc.open_file(map_file(uri)).get_batch(0)
    return {name: batch[name].values.to_numpy() for name in batch.schema.names}


def save_object(uri: str, value: object) -> None:
    """Pickle an object with its NumPy and Arrow arrays as out-of-band buffers, so they can be memory-mapped."""
    buffers: list[pickle.PickleBuffer] = []
    pickled = cloudpickle.dumps(value, protocol=5, buffer_callback=buffers.append)
    parts = [pickled, *(buffer.raw() for buffer in buffers)]
    save_arrays(
        uri,
        {str(index): np.frombuffer(part, np.uint8) for index, part in enumerate(parts)},
    )


def map_object(uri: str) -> Any:
    """Load a ``save_object`` file with read-only mapped arrays. Pickle is unsafe, so only load files the job wrote."""
    pickled, *buffers = map_arrays(uri).values()
    return pickle.loads(pickled, buffers=buffers)
