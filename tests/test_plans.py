"""Tests for physical plan structure, skew-resistant joins and the CLI."""

from collections import Counter

import pytest
from pyspark.sql import DataFrame

from barloom import cli
from barloom.operators.relational import (
    fan_out_join,
    filter_by_keys,
    salted_join,
    cross_join_choices,
)
from barloom.plans import evaluation, indicators, labels, scoring, trading
from barloom.sources.tables import Table
from tests import made_up
from tests.compare import assert_same_rows


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("job", "python_steps"),
    [
        (indicators.triangular_moving_averages, 0),
        (labels.expanding_folds, 0),
        (evaluation.majority_baseline, 0),
    ],
)
def test_series_jobs_shuffle_once_by_day_and_once_by_symbol(
    spark, small_tables, plan_of, job, python_steps
):
    plan = plan_of(job(spark, small_tables))
    assert plan.count("Exchange") == 2 and "partial_max_by" in plan
    assert plan.count("EvalPython") == python_steps


@pytest.mark.parametrize(
    "job",
    [
        scoring.evaluate_deployed_model,
        evaluation.baseline_gate,
        labels.custom_bin_labels,
        trading.trade_price_paths,
    ],
)
def test_plans_avoid_cross_joins_single_partitions_and_row_wise_udfs(
    spark, small_tables, plan_of, job
):
    plan = plan_of(job(spark, small_tables))
    for operator in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan
    assert plan.count("SinglePartition") == plan.count(
        "+- Subquery"
    ), "only measured choices may meet in one task"


@pytest.fixture
def set_conf(spark):
    """Override Spark config values for one test and restore them afterwards."""
    original_values = {}

    def override(name: str, value: str) -> None:
        original_values.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield override
    for name, value in original_values.items():
        spark.conf.set(name, value)


@pytest.mark.parametrize("join", [salted_join, fan_out_join])
def test_joins_distribute_hot_key_and_preserve_all_rows(spark, set_conf, join):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    set_conf("spark.sql.shuffle.partitions", "32")
    skewed_df = spark.range(600).selectExpr(
        "id", "if(id < 500, 0, nullif(id % 5, 4)) AS key"
    )
    lookup_df = spark.range(6).selectExpr("id % 3 AS key", "id * 10 AS value")
    joined_df = join(skewed_df, lookup_df, ["key"], ["id"])
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key"))
    rows_per_partition = Counter(joined_df.selectExpr("spark_partition_id()").collect())
    assert max(rows_per_partition.values()) < rows_per_partition.total() / 4


@pytest.mark.parametrize(("how", "kept"), [("semi", range(3)), ("anti", range(3, 9))])
def test_keys_are_broadcast_only_within_threshold(spark, plan_of, how, kept):
    for threshold, strategy in ((3, "BroadcastHashJoin"), (2, "SortMergeJoin")):
        result_df = filter_by_keys(
            spark.range(9), spark.range(3), how, max_broadcast=threshold
        )
        assert strategy in plan_of(result_df)
        assert_same_rows(result_df, [{"id": row} for row in kept])


def test_choices_over_size_limit_fall_back_to_sort_merge_join(spark, plan_of):
    df = spark.range(50)
    choices_df = spark.range(3).selectExpr("string(id) AS choice")
    shared_df = cross_join_choices(df, choices_df, ["id"])
    shuffled_df = cross_join_choices(df, choices_df, ["id"], max_shared_bytes=10)
    assert "Join" not in plan_of(shared_df) and "SortMergeJoin" in plan_of(shuffled_df)
    for result_df in (shared_df, shuffled_df):
        assert_same_rows(
            result_df,
            [
                {"id": row, "choice": str(choice)}
                for row in range(50)
                for choice in range(3)
            ],
        )


@pytest.mark.parametrize(
    "name",
    [
        "export_bar_files",
        "export_gated_reports",
        "cv_summary",
        "ledger_run_history",
        "stream_paper_accounts",
    ],
)
def test_jobs_that_read_their_own_output_handle_empty_tables(spark, tmp_path, name):
    assert cli.JOBS[name](spark, made_up.write_tables(tmp_path)).collect() == []
