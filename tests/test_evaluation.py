"""Tests for metrics and trades against worked examples, and for the random baselines."""

import math

import pytest

from barloom.operators import metrics, trades
from barloom.operators.trades import TradingRules
from barloom.plans import trading
from tests import made_up


@pytest.mark.parametrize(
    ("matrix", "expected"),
    [
        (
            [[8, 25, 13], [4, 108, 14], [9, 49, 13]],
            {
                "accuracy": 0.530864,
                "precision_macro": 0.433120,
                "precision_weighted": 0.474766,
            }
            | {"recall_macro": 0.404718, "f1_macro": 0.391446, "f1_weighted": 0.477281},
        ),
        (
            [[0, 46, 0], [0, 126, 0], [0, 71, 0]],
            {
                "accuracy": 0.518519,
                "precision_macro": 0.172840,
                "precision_weighted": 0.268861,
            },
        ),
    ],
)
def test_metrics_for_known_confusion_matrix(spark, matrix, expected):
    actual = metrics.with_metrics(
        spark.createDataFrame([(matrix,)], "matrix array<array<bigint>>")
    ).first()
    assert {name: actual[name] for name in expected} == pytest.approx(
        expected, abs=1e-6
    )


def test_trades_match_worked_example(spark, tmp_path):
    bars = made_up.make_flat_bars("A", [10, 12, 11, 15, 14, 18, 16, 20])
    signals = [
        (1, "A", "y_1d_dir", "test", bar[1], s, made_up.FETCHED_AT)
        for bar, s in zip(bars, [2, 2, 1, 2, 2, 1, 1])
    ]
    data_dir = made_up.write_tables(tmp_path, daily_bars=bars, predictions=signals)
    options = {"lanes": 2, "horizon": 1}
    trade_log = (
        trading.trade_log(spark, data_dir, capital=1000, **options)
        .orderBy("trade_no")
        .collect()
    )
    assert [trade.lane for trade in trade_log] == [0, 1, 0, 1]
    assert [trade.invested for trade in trade_log] == pytest.approx(
        [500, 500, 600, 458.333333]
    )
    assert [trade.proceeds for trade in trade_log] == pytest.approx(
        [600, 458.333333, 560, 589.285714]
    )
    comparison = trading.compare_returns(
        spark, data_dir, capital=1000, **options
    ).first()
    assert (comparison.strategy_return, comparison.market_return) == pytest.approx(
        (0.1492857, 0.6)
    )
    assert not comparison.beats_market and not comparison.success


def test_rejects_fewer_lanes_than_horizon():
    with pytest.raises(ValueError, match="9 lanes"):
        TradingRules(lanes=9)
