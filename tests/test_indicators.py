"""Tests for indicators and labels using worked examples and invariants."""

import math
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barloom.functions import smoothing
from barloom.functions.classes import bucketize
from barloom.operators.features import with_features
from barloom.plans import indicators
from barloom.sources.inputs import read_bars
from barloom.spec import BIN_SETS, INDICATORS, FeatureSpec, Target
from tests import by_hand, made_up
from tests.compare import assert_same_rows

ALL_INDICATORS_SPEC = FeatureSpec(indicators=INDICATORS)
prices = st.lists(st.integers(1, 60).map(lambda ticks: ticks / 4), max_size=120)


def test_worked_example_with_period_three(spark, tmp_path):
    data_dir = made_up.write_tables(
        tmp_path,
        daily_bars=made_up.make_flat_bars("A", [10, 12, 11, 15, 14, 18, 16, 20]),
    )
    spec = FeatureSpec.only(
        "sma", "wma", "trima", "bb", "ema", "dema", "tema", "kama", average_periods=(3,)
    )
    rows = (
        with_features(read_bars(spark, data_dir), spec).orderBy("trade_date").collect()
    )
    expected = {
        "sma_3": [11, 12.666667, 13.333333, 15.666667, 16, 18],
        "wma_3": [11.166667, 13.166667, 13.833333, 16.166667, 16.333333, 18.333333],
        "trima_3": [11.25, 12.25, 13.75, 15.25, 16.5, 17.5],
        "bb_upper_3": [
            12.632993,
            16.066013,
            16.732680,
            19.066013,
            19.265986,
            21.265986,
        ],
        "ema_3": [11, 13, 13.5, 15.75, 15.875, 17.9375],
        "dema_3": [14.5, 17.375, 16.75, 19.40625],
        "tema_3": [16.5, 19.578125],
        "kama_3": [11.978610, 12.120812, 13.790119, 13.840198, 14.957039],
    }
    for name, values in expected.items():
        assert [row[name] for row in rows] == pytest.approx(
            [None] * (8 - len(values)) + values
        ), name


def test_series_longer_than_window_buffer_matches_reference(spark, tmp_path):
    rows = made_up.generate_random_walk(
        "LONG", made_up.weekdays("1999-11-01", 4400), price=400
    )
    result_df = with_features(
        read_bars(spark, made_up.write_tables(tmp_path, daily_bars=rows))
    ).filter("row_no >= 294")
    columns = ["trade_date", *by_hand.FEATURES]
    expected = [
        by_hand.select_columns(row, *columns)
        for row in by_hand.compute_feature_rows(
            by_hand.get_bars_by_symbol(rows)["LONG"]
        )
    ]
    assert_same_rows(result_df.select(*columns), expected)


@settings(deadline=None, database=None)
@given(prices, st.integers(2, 30))
def test_vectorized_recurrences_match_reference_loops(x, n):
    def approx_non_null(values: list) -> object:
        return pytest.approx([value for value in values if value is not None], abs=1e-9)

    close = np.array(x)
    high = np.maximum(x, x[::-1])
    low = np.minimum(x, np.roll(x, 1))
    bars = [
        {"high_price": h, "low_price": lo, "adj_close": c}
        for h, lo, c in zip(high, low, close)
    ]
    assert list(smoothing.exponential_average(close, n)) == approx_non_null(
        by_hand.ema(x, n)
    )
    assert list(smoothing.adaptive_average(close, n)) == approx_non_null(
        by_hand.kama(x, n)
    )
    assert list(smoothing.directional_index(high, low, close, n)) == approx_non_null(
        by_hand.dx(bars, n)
    )


def test_return_on_bin_edge_is_assigned_to_lower_class(spark):
    class_exprs = [bucketize("r", BIN_SETS[name]) for name in ("move", "dir")]
    rows = spark.sql(
        f"SELECT {', '.join(class_exprs)} FROM VALUES -1.5D, 0D, 1.5D, 1.6D, NULL AS returns(r)"
    ).collect()
    assert [tuple(row) for row in rows] == [
        (1, 1),
        (2, 1),
        (2, 2),
        (3, 2),
        (None, None),
    ]


@pytest.mark.parametrize(
    "build",
    [
        lambda: FeatureSpec(indicators=("aroosc",)),
        lambda: FeatureSpec(ma_kind="median"),
        lambda: FeatureSpec(lags=(-1,)),
        lambda: FeatureSpec(average_periods=(1,)),
        lambda: Target(0, "dir", BIN_SETS["dir"]),
        lambda: Target(1, "odd", (0.0, math.nan)),
    ],
)
def test_rejects_invalid_specs(build):
    with pytest.raises(ValueError):
        build()
