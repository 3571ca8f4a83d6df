"""Round-trip, rerun and failure recovery tests for input validation, files, reports, the ledger and the model store."""

import math
import os
import struct
from pathlib import Path
from random import Random
from unittest.mock import Mock

import pytest

from barloom.functions.numbers import parse_decimal_comma, format_decimal_comma
from barloom.plans import bars, labels, results
from barloom.session import resolve_output_dir
from barloom.sources.inputs import read_table
from barloom.sources.tables import BatchFolder, KeyedTable, Table
from tests.faults import stop_at_write


def read_current_batch_files(spark, output_dir: Path) -> dict[str, str]:
    """Map each subdirectory of the current batch to the contents of its single CSV file."""
    root = Path(BatchFolder(spark, output_dir).current()[-1].path)
    files = list(root.rglob("part-*.csv"))
    assert len({file.parent for file in files}) == len(files)
    return {str(file.parent.relative_to(root)): file.read_text() for file in files}


def test_default_output_dirs_are_unique_and_under_checkpoint_dir(spark):
    first, second = (resolve_output_dir(spark, None, "job") for _ in range(2))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert first != second and first.startswith(checkpoint_dir)


def test_upserts_replace_keys_ignore_replays_and_survive_compaction(spark, tmp_path):
    table = KeyedTable(
        spark, tmp_path / "table", ["id"], "id bigint, version int", max_batches=3
    )
    expected = {}
    assert table.read().count() == 0
    for version, (low, high) in enumerate([(0, 6), (2, 4), (3, 8), (0, 1), (5, 9)]):
        updates_df = spark.range(low, high).selectExpr("id", f"{version} AS version")
        with stop_at_write("table"):
            table.upsert(updates_df, f"v{version}")
        assert sorted(table.read().collect()) == sorted(expected.items())
        table.upsert(updates_df, f"v{version}")
        table.upsert(updates_df.selectExpr("id", "-1 AS version"), "v0")
        expected |= dict.fromkeys(range(low, high), version)
    assert sorted(table.read().collect()) == sorted(expected.items())
    assert [batch.full for batch in table.current()] == [True, False]
    with pytest.raises(ValueError, match="differ in the columns version"):
        KeyedTable(spark, tmp_path / "table", ["id"]).upsert(spark.range(1))


def test_upsert_reads_and_rewrites_only_affected_bucket(spark, tmp_path):
    def open_table():
        return KeyedTable(
            spark,
            tmp_path / "table",
            ["id"],
            max_batches=3,
            bucket_by="id",
            n_buckets=5,
        )

    open_table().replace(spark.range(100).selectExpr("id", "0 AS version"))
    initial_files = set(tmp_path.rglob("*.parquet"))
    for version in range(1, 6):
        updates_df = spark.range(7, 8).selectExpr("id", f"{version} AS version")
        open_table().upsert(updates_df)
    [bucket] = {
        file.parent.name for file in set(tmp_path.rglob("*.parquet")) - initial_files
    }
    assert len({file.parent.name for file in initial_files}) == 5
    assert [
        Path(file).parent.name
        for file in open_table().read(near=updates_df).inputFiles()
    ] == [bucket] * 3
    rows = KeyedTable(spark, tmp_path / "table", ["id"]).read().collect()
    assert sorted(rows) == [(n, 5 * (n == 7)) for n in range(100)]


def test_append_filesystem_calls_do_not_grow_with_table_history(spark, tmp_path):
    table = Table(spark, tmp_path / "table")
    calls = []
    table._files = Mock(wraps=table._files)
    for batch_id in range(8):
        table._files.reset_mock()
        table.append(spark.range(0, 1, 1, 1), f"batch-{batch_id}")
        calls.append([name for name, *_ in table._files.method_calls])
    assert calls[7] == calls[1] and "listStatus" not in calls[7]
    assert Table(spark, tmp_path / "table").read().count() == 8


def test_doubles_round_trip_through_decimal_comma_format(spark):
    numbers = [
        *struct.unpack("3000d", Random(0).randbytes(24000)),
        0.0,
        1e-3,
        1e7,
        2e-3,
        1e23,
        -math.inf,
    ]
    df = spark.createDataFrame([(number,) for number in numbers], "x double")
    formatted_df = df.selectExpr("x", f"{format_decimal_comma('x')} AS text")
    assert (
        formatted_df.filter(
            f"text RLIKE '[E.]' OR NOT (x <=> {parse_decimal_comma('text')})"
        ).collect()
        == []
    )


def test_results_report_accepts_csv_input(spark, tmp_path):
    lines = [
        "Stock;Model;Preprocessing;CrossValidation;Parameters;Accuracy_5Days_[-inf, -1.5, 1.5, inf];"
        "training_time;prediction_time;round",
        'A.csv;MLP;"scale;select";;{};0,625;0 days 00:01:07.25;;3',
        "a note;;;;;;;;",
        "A.csv;Dummy;;;;0,5;;;0,0",
    ]
    (tmp_path / "sheet.csv").write_bytes("\r\n".join(lines).encode())
    report_df = results.clean_results_report(
        spark, tmp_path, csv=tmp_path / "sheet.csv"
    ).orderBy("entry_id")
    actual_df = report_df.select(
        "model_name",
        "preprocessing",
        "accuracy_y_5d_move",
        "training_seconds",
        "exp_round",
    )
    assert actual_df.collect() == [
        ("MLP", "scale;select", 0.625, 67.25, 3),
        ("Dummy", None, 0.5, None, 0),
    ]
