"""Tests for the modelling table and for feature scaling, ranking and dimensionality reduction."""

from dataclasses import replace

import numpy as np
import pytest
from barloom.plans import labels
from barloom.sources.tables import Table
from barloom.spec import MODEL_FEATURES
from tests.by_hand import FEATURES, TARGET_NAMES, select_columns

ROW_KEY = ("symbol", "trade_date", "split_name")


def test_default_spec_has_99_features_and_294_warmup_bars():
    assert MODEL_FEATURES.names == FEATURES
    assert (len(FEATURES), MODEL_FEATURES.warmup) == (99, 294)


def assert_is_quantile(
    estimate: float, probability: float, values: np.ndarray, tolerance: float = 0.0
) -> None:
    assert (values < estimate - tolerance).sum() <= (probability + 0.001) * len(
        values
    ) + 1
    assert (values <= estimate + tolerance).sum() >= (probability - 0.001) * len(
        values
    ) - 1


def test_return_quantiles_are_observed_values_within_rank_tolerance(
    spark, medium_tables
):
    returns_df = labels.forward_returns(spark, medium_tables).selectExpr(
        "*", "year(trade_date) AS year"
    )
    returns = returns_df.toArrow().to_pandas()
    estimates = labels.approx_return_quantiles(spark, medium_tables).collect()
    assert len(estimates) == 3 * returns.year.nunique() * 9
    for row in estimates:
        values = (
            returns[f"return_{row.horizon}d"][returns.year == row.trade_year]
            .dropna()
            .to_numpy()
        )
        assert row.n_returns == len(values) and row.return_value in values
        assert_is_quantile(row.return_value, row.pct / 100, values)
