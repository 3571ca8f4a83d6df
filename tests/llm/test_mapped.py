import numpy as np
import pyarrow as pa
import pytest
from pyarrow import fs
from pyspark import SparkFiles

from barloom.llm import mapped


def test_write_is_atomic(tmp_path):
    with pytest.raises(RuntimeError), mapped.writing(
        f"file:{tmp_path}/half.bin"
    ) as sink:
        sink.write(b"half")
        raise RuntimeError
    assert not (tmp_path / "half.bin").exists()


def test_remote_file_is_downloaded_once_and_memory_mapped(tmp_path, monkeypatch):
    remote_fs = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    executor_dir = tmp_path / "executor"
    executor_dir.mkdir()
    monkeypatch.setattr(
        mapped, "_locate", lambda uri: (remote_fs, uri.removeprefix("store://"))
    )
    monkeypatch.setattr(SparkFiles, "getRootDirectory", lambda: str(executor_dir))
    mapped.save_arrays("store://shared/numbers.arrow", {"numbers": np.arange(5)})
    for _ in range(2):
        numbers = mapped.map_arrays("store://shared/numbers.arrow")["numbers"]
        assert numbers.tolist() == [0, 1, 2, 3, 4] and not numbers.flags.writeable
    assert len(list(executor_dir.iterdir())) == 1


def test_object_round_trips_with_memory_mapped_arrays(tmp_path):
    mapped.save_object(
        f"{tmp_path}/object.arrow",
        (7, np.zeros(0), np.arange(5), pa.array(["a", None])),
    )
    scalar, empty_array, numbers, names = mapped.map_object(f"{tmp_path}/object.arrow")
    assert (scalar, empty_array.tolist(), numbers.tolist(), names.to_pylist()) == (
        7,
        [],
        [0, 1, 2, 3, 4],
        ["a", None],
    )
    assert numbers.flags.aligned and not numbers.flags.writeable
