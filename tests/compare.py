"""Helpers for comparing results regardless of row order, with a floating-point tolerance."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from barloom.sources.inputs import SCHEMAS

Rows = DataFrame | pa.Table | list[dict]


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query with the input tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
    return pa.table(connection.sql(sql))


def assert_same_rows(actual: Rows, expected: Rows, tolerance: float = 1e-9) -> None:
    """Assert that column names, order and types match, and that the rows match in any order."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    if isinstance(expected, list):
        assert all(list(row) == actual.column_names for row in expected)
        expected = pa.Table.from_pylist(expected, actual.schema)
    expected = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert [(f.name, _normalize_type_name(f.type)) for f in actual.schema] == [
        (f.name, _normalize_type_name(f.type)) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        _assert_same_column(
            name,
            actual[name].combine_chunks(),
            expected[name].combine_chunks(),
            tolerance,
        )


def _normalize_type_name(data_type: pa.DataType) -> str:
    if pa.types.is_nested(data_type):
        return f"nested<{', '.join(_normalize_type_name(data_type.field(i).type) for i in range(data_type.num_fields))}>"
    return str(data_type).removeprefix("large_")


def _sort_table(table: pa.Table) -> pa.Table:
    scalar_cols = [
        column for column in table.columns if not pa.types.is_nested(column.type)
    ]
    non_float_cols = [
        column for column in scalar_cols if not pa.types.is_floating(column.type)
    ]
    sort_keys = non_float_cols + [
        column for column in scalar_cols if pa.types.is_floating(column.type)
    ]
    key_table = pa.table(sort_keys, names=[str(i) for i in range(len(sort_keys))])
    return table.take(
        pc.sort_indices(
            key_table, [(name, "ascending") for name in key_table.column_names]
        )
    )


def _assert_same_column(
    name: str, actual: pa.Array, expected: pa.Array, tolerance: float
) -> None:
    assert actual.is_null().equals(expected.is_null()), f"{name} is null in other rows"
    if hasattr(actual, "value_lengths"):
        assert (
            actual.value_lengths().to_pylist() == expected.value_lengths().to_pylist()
        ), name
        _assert_same_column(name, actual.flatten(), expected.flatten(), tolerance)
    elif pa.types.is_floating(actual.type):
        values = (
            column.to_numpy(zero_copy_only=False) for column in (actual, expected)
        )
        np.testing.assert_allclose(
            *values, rtol=tolerance, atol=tolerance, err_msg=name
        )
    else:
        mismatches = [
            pair
            for pair in zip(actual.to_pylist(), expected.to_pylist())
            if pair[0] != pair[1]
        ]
        assert (
            not mismatches
        ), f"{name} differs in {len(mismatches)} rows, first {mismatches[0]}"
