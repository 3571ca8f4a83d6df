"""Lag features and rolling indicators, built from window functions and arithmetic.

Spark re-aggregates a sliding frame for every row, which is slow for 21 moving averages of up to 50 bars, whereas
``lag`` costs the same at any offset. Each bar therefore forms a block with the four preceding bars, summarised by
its mean and unnormalised slope (``tilt``), and a long average sums a few lagged blocks. Terms are differences from
the current price, which avoids catastrophic cancellation and gives an exact result for constant prices.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from barloom.functions.numbers import double_literal
from barloom.functions.series import ordered_window, trailing_window, row_index
from barloom.spec import Feature, FeatureSpec

_BLOCK_SIZE = 5

# Weight of the bar at offset `lag` in an `n`-period moving average.
_WEIGHTS = {
    "sma": lambda lag, n: 1,
    "wma": lambda lag, n: n - lag,
    "trima": lambda lag, n: min(lag + 1, n - lag),
}
_BANDS = ("bb_upper", "bb_middle", "bb_lower")


def with_recent_bars(
    bars: DataFrame, spec: FeatureSpec, keys: Sequence[str], extra_exprs: Sequence[str]
) -> DataFrame:
    """Add ``row_no``, the ``extra_exprs`` window columns, and ``_``-prefixed helpers for :func:`rolling_feature_expr`."""
    price_features = [
        feature
        for feature in spec.features
        if feature.kind in ("lag", *_BANDS, *_WEIGHTS)
    ]
    lag_exprs = [
        f"lag({spec.price}, {lag}) {ordered_window(keys)}" if lag else spec.price
        for lag in range(_BLOCK_SIZE)
    ]
    # Coalesce nulls to zero to avoid null checks in the generated code; warm-up rows are handled later.
    price_exprs = [
        f"coalesce({price}, 0D) AS _price_{lag}"
        for lag, price in enumerate(lag_exprs)
        if price_features
    ]
    df = bars.selectExpr(
        "*",
        *extra_exprs,
        f"{row_index(keys)} AS row_no",
        *price_exprs,
        *_rolling_extrema_exprs(spec, keys),
    )
    if not price_features:
        return df

    deltas = {lag: f"(_price_{lag} - _price_0)" for lag in range(1, _BLOCK_SIZE)}
    fields = {f"price_{lag}": f"_price_{lag}" for lag in range(_BLOCK_SIZE)} | {
        "mean": f"_price_0 + ({' + '.join(deltas.values())}) * {double_literal(1 / _BLOCK_SIZE)}",
        "tilt": " + ".join(
            f"{double_literal(lag - (_BLOCK_SIZE - 1) / 2)} * {delta}"
            for lag, delta in deltas.items()
        ),
    }
    block = (
        f"struct({', '.join(f'{value} AS {name}' for name, value in fields.items())})"
    )
    default_block = f"struct({', '.join(f'0D AS {name}' for name in fields)})"
    block_offsets = range(
        _BLOCK_SIZE, max(feature.period for feature in price_features) + 1, _BLOCK_SIZE
    )
    df = df.selectExpr("*", f"{block} AS _block_0").selectExpr(
        "*",
        *(
            f"lag(_block_0, {offset}, {default_block}) {ordered_window(keys)} AS _block_{offset}"
            for offset in block_offsets
        ),
    )
    if "bb" not in spec.indicators:
        return df
    with_means = df.selectExpr(
        "*",
        *(
            f"{_moving_average_expr('sma', n)} AS _centre_{n}"
            for n in spec.band_periods
        ),
    )
    return with_means.selectExpr(
        "*", *(f"{_stddev_expr(n)} AS _deviation_{n}" for n in spec.band_periods)
    )


def rolling_feature_expr(feature: Feature, spec: FeatureSpec) -> str:
    """Return the SQL for a feature over the output of :func:`with_recent_bars`, valid after its warm-up period."""
    n = feature.period
    match feature.kind:
        case "raw":
            return feature.name
        case "lag":
            return _lagged_price_expr(n)
        case "bb_upper":
            return (
                f"_centre_{n} + {double_literal(spec.deviations_up)} * _deviation_{n}"
            )
        case "bb_middle":
            return f"_centre_{n}"
        case "bb_lower":
            return (
                f"_centre_{n} - {double_literal(spec.deviations_down)} * _deviation_{n}"
            )
        case "bop":
            return balance_of_power_expr(spec.price)
        case "aroon":
            return f"100D * (array_position(_lows, _lowest_{n}) - array_position(_highs, _highest_{n})) / {n}"
        case _:
            return _moving_average_expr(feature.kind, n)


def balance_of_power_expr(close: str) -> str:
    """Return the SQL for Balance of Power, ``(close - open) / (high - low)``, or 0 if the range is not positive."""
    return f"if(high_price > low_price, ({close} - open_price) / (high_price - low_price), 0D)"


def _rolling_extrema_exprs(spec: FeatureSpec, keys: Sequence[str]) -> list[str]:
    """Return the SQL for each period's extrema and the recent highs and lows, newest first to break ties by recency."""
    if "aroon" not in spec.indicators or not spec.trend_periods:
        return []
    frames = {n: trailing_window(n + 1, keys) for n in spec.trend_periods}
    return [
        *(
            f"reverse(collect_list({side}_price) {frames[max(frames)]}) AS _{side}s"
            for side in ("high", "low")
        ),
        *(f"max(high_price) {frame} AS _highest_{n}" for n, frame in frames.items()),
        *(f"min(low_price) {frame} AS _lowest_{n}" for n, frame in frames.items()),
    ]


def _lagged_price_expr(lag: int) -> str:
    return f"_block_{lag - lag % _BLOCK_SIZE}.price_{lag % _BLOCK_SIZE}"


def _moving_average_expr(kind: str, n: int) -> str:
    """Return the SQL for a weighted moving average.

    Full blocks with linear weights use their precomputed ``mean`` and ``tilt``; other blocks use individual prices.
    """
    weights = [_WEIGHTS[kind](lag, n) for lag in range(n)]
    terms = []
    for offset in range(0, n, _BLOCK_SIZE):
        block_weights = weights[offset : offset + _BLOCK_SIZE]
        slopes = {
            current - previous
            for previous, current in zip(block_weights, block_weights[1:])
        }
        if len(block_weights) == _BLOCK_SIZE and len(slopes) == 1:
            terms += [
                (sum(block_weights), f"(_block_{offset}.mean - _price_0)"),
                (slopes.pop(), f"_block_{offset}.tilt"),
            ]
        else:
            terms += [
                (weight, f"({_lagged_price_expr(lag)} - _price_0)")
                for lag, weight in enumerate(block_weights, offset)
                if lag
            ]
    weighted_sum = " + ".join(
        f"{double_literal(weight / sum(weights))} * {term}"
        for weight, term in terms
        if weight
    )
    return f"_price_0 + ({weighted_sum})"


def _stddev_expr(n: int) -> str:
    sum_of_squares = " + ".join(
        f"({_lagged_price_expr(lag)} - _centre_{n}) * ({_lagged_price_expr(lag)} - _centre_{n})"
        for lag in range(n)
    )
    return f"sqrt(({sum_of_squares}) * {double_literal(1 / n)})"
