"""Tests that paper accounts and monthly accuracy do not depend on the arrival order of signals and bars."""

import pytest

from barloom.operators import accounts
from barloom.plans.trading_sql import TRADE_LOG
from barloom.sources.tables import KeyedTable
from barloom.streaming.accounts import stream_paper_accounts
from barloom.streaming.final_states_sql import MONTHLY_ACCURACY, PAPER_ACCOUNTS
from barloom.streaming.predictions import stream_prediction_accuracy
from tests import made_up
from tests.compare import assert_same_rows, run_sql


def write_input_batch(data_dir, batch_id, bars=(), predictions=()):
    for table, rows in (("daily_bars", bars), ("predictions", predictions)):
        if rows or not batch_id:
            made_up.write_rows(
                data_dir / f"{table}.parquet/{batch_id}.parquet", table, list(rows)
            )


def read_trades(spark, output_dir):
    return KeyedTable(
        spark, output_dir / "trades", ["model_id", "symbol", "trade_date"]
    ).read()


def test_new_bars_reprocess_only_open_signals_and_capital_change_recomputes_all(
    spark, tmp_path, monkeypatch
):
    bars = made_up.generate_random_walk("A", made_up.weekdays("2020-01-06", 200))
    input_counts = []
    original_trade_onwards = accounts.trade_onwards
    predictions = [
        (1, "A", "y_10d_dir", "test", bar[1], 1 + (index % 4 > 0), made_up.FETCHED_AT)
        for index, bar in enumerate(bars)
    ]

    def trade_onwards_spy(starts, signals, prices, rules):
        input_counts.append((signals.count(), prices.count()))
        return original_trade_onwards(starts, signals, prices, rules)

    monkeypatch.setattr(accounts, "trade_onwards", trade_onwards_spy)
    write_input_batch(tmp_path, 0, bars[:195], predictions[:197])
    stream_paper_accounts(spark, tmp_path, output=tmp_path / "out")
    write_input_batch(
        tmp_path, 1, bars, [(*predictions[190][:5], 1, made_up.hours_after_fetch(1))]
    )
    assert_same_rows(
        stream_paper_accounts(spark, tmp_path, output=tmp_path / "out"),
        run_sql(PAPER_ACCOUNTS, tmp_path),
    )
    assert input_counts == [(197, 195), (12, 16)]
    status_counts = dict(
        read_trades(spark, tmp_path / "out").groupBy("status").count().collect()
    )
    assert status_counts == {"closed": 142, "open": 4, "void": 1}
    [half_capital_account] = stream_paper_accounts(
        spark, tmp_path, output=tmp_path / "out", capital=5000
    ).collect()
    assert 2 * half_capital_account.equity == pytest.approx(
        run_sql(PAPER_ACCOUNTS, tmp_path)["equity"][0].as_py()
    )
