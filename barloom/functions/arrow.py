"""Conversions between Arrow and NumPy for use inside Spark tasks."""

from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barloom.learners.base import State

# Fitted state is stored as numeric arrays so that loading a model never executes stored code.
WEIGHTS_TYPE = "array<struct<name: string, shape: array<int>, numbers: array<double>>>"


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    """Convert a DDL string to the Arrow schema that Spark expects for task output."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix."""
    column = (
        list_array.combine_chunks()
        if isinstance(list_array, pa.ChunkedArray)
        else list_array
    )
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a column with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, np.asarray(matrix, dtype=float).ravel())


def serialize_weights(state: State) -> list[dict[str, Any]]:
    """Serialize a fitted state to a ``WEIGHTS_TYPE`` value."""
    return [
        {
            "name": name,
            "shape": list(value.shape),
            "numbers": value.astype(float).ravel(),
        }
        for name, value in state.items()
    ]


def deserialize_weights(weights: pa.ListScalar) -> State:
    """Restore a state written by :func:`serialize_weights`. All arrays are returned as doubles."""
    return {
        entry["name"]
        .as_py(): entry["numbers"]
        .values.to_numpy()
        .reshape(entry["shape"].as_py())
        for entry in weights
    }
