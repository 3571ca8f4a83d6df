"""Tests that the feature store matches a full recompute and that daily updates need only a short lookback."""

from datetime import date

import numpy as np
import pytest

from barloom.functions import smoothing
from barloom.functions.carry import RecurrenceState
from barloom.plans.bars_sql import REFRESH_BAR_STORE
from barloom.sources.tables import Table
from tests import by_hand


def recompute_features(bar_versions: list[tuple]) -> list[dict]:
    expected = []
    for history in by_hand.get_bars_by_symbol(bar_versions, date(2007, 10, 7)).values():
        rows = by_hand.compute_feature_rows(history)
        for index, row in enumerate(rows):
            labels = dict.fromkeys(by_hand.TARGET_NAMES)
            for h in (h for h in (1, 5, 10) if index + h < len(rows)):
                return_pct = (
                    (rows[index + h]["adj_close"] - row["adj_close"])
                    / row["adj_close"]
                    * 100
                )
                labels |= {
                    f"y_{h}d_move": 1 + (return_pct > -1.5) + (return_pct > 1.5),
                    f"y_{h}d_dir": 1 + (return_pct > 0),
                }
            expected.append(
                by_hand.select_columns(row, "symbol", "trade_date")
                | {"features": by_hand.to_matrix([row])[0]}
                | labels
            )
    return expected


@pytest.mark.parametrize("n_new", [0, 1, 40])
@pytest.mark.parametrize("is_flat", [False, True])
def test_resumed_recurrences_match_full_recompute_regardless_of_older_history(
    n_new, is_flat
):
    def compute_indicators(x, state):
        ema = smoothing.exponential_average(x, 20, state)
        dx = smoothing.directional_index(
            x * (1 if is_flat else 1.01), x * (1 if is_flat else 0.98), x, 14, state
        )
        kama = smoothing.adaptive_average(x, 30, state)
        trend = smoothing.trendline(x, state)
        ema_of_ema = smoothing.exponential_average(ema, 20, state)
        return [
            values[len(values) - n_new :] for values in (ema_of_ema, dx, kama, trend)
        ]

    prices = 50 * np.exp(
        np.random.default_rng(0).normal(0, 0 if is_flat else 0.02, 500).cumsum()
    )
    expected = compute_indicators(prices, full_state := RecurrenceState())
    padded_tail = np.append(np.ones(100), prices[-n_new - 64 :])
    np.testing.assert_allclose(
        compute_indicators(
            padded_tail,
            resumed_state := RecurrenceState(full_state.state(n_new), n_new),
        ),
        expected,
        1e-12,
    )
    np.testing.assert_allclose(resumed_state.state(0), full_state.state(0), 1e-9, 1e-12)
