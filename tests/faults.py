"""Fault injection for simulating a job failure during a write."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest
from pyspark.sql import DataFrameWriter


@contextmanager
def stop_at_write(table: str, after: int = 0) -> Iterator[None]:
    """Let ``after`` writes to ``table`` succeed, then fail the next and assert that the block raises.

    The failed write's data files are left on disk.
    """
    original_save = DataFrameWriter.save
    write_counter = count()

    def save_with_fault(writer: DataFrameWriter, path: str) -> None:
        original_save(writer, path)
        if path.split("/")[-3] == table and next(write_counter) >= after:
            raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(DataFrameWriter, "save", save_with_fault)
        yield
