"""Recursive indicators, which depend on their own previous value and cannot be expressed as window functions.

Each takes one series in chronological order and returns the values after its warm-up period. All recurrence
state is tracked by a :class:`~barloom.functions.carry.RecurrenceState`, so it can be saved and resumed.
"""

import math
from functools import partial

import numpy as np

from barloom.functions.carry import STATELESS, RecurrenceState

# Kaufman's smoothing constants for a perfect trend and for pure noise.
_KAMA_FAST, _KAMA_SLOW = 2 / 3, 2 / 31

# Ehlers' Hilbert transform taps, the bounds on the cycle period, and the first bar of cycle estimation.
_OUTER_TAP, _INNER_TAP = 0.0962, 0.5769
_SHORTEST_CYCLE, _LONGEST_CYCLE = 6, 50
_FIRST_CYCLE_BAR = 37
_FILTER_DEPTH = 6

Values = float | np.ndarray


def decayed_sum(keep: Values, terms: np.ndarray) -> np.ndarray:
    """Solve ``y[t] = keep[t] * y[t - 1] + terms[t]`` with a prefix scan in log2(n) vectorized steps."""
    sums = terms.copy()
    stride = 1
    is_time_varying = np.ndim(keep) > 0
    decay = keep[1:] if is_time_varying else keep
    while stride < len(sums):
        sums[stride:] += decay * sums[:-stride]
        decay = decay[stride:] * decay[:-stride] if is_time_varying else decay * decay
        stride *= 2
    return sums


def exponential_average(
    values: np.ndarray, period: int, state: RecurrenceState = STATELESS
) -> np.ndarray:
    """Compute the exponential moving average (EMA), seeded with the mean of the first ``period`` values.

    The recurrence operates on the difference between the average and the value, so a constant series stays exact.
    """
    if len(values) < period:
        return values[:0]
    decay = 1 - 2 / (period + 1)
    terms = decay * (values[period - 2 : -1] - values[period - 1 :])
    terms[0] = (values[:period] - values[period - 1]).sum() / period
    return values[period - 1 :] + state.run(partial(decayed_sum, decay), terms)


def adaptive_average(
    prices: np.ndarray, period: int, state: RecurrenceState = STATELESS
) -> np.ndarray:
    """Compute Kaufman's adaptive moving average (KAMA), which responds faster as the efficiency ratio rises."""
    if len(prices) <= period:
        return prices[:0]
    changes = np.diff(prices)
    volatility = np.convolve(np.abs(changes), np.ones(period), "valid")
    net_change = np.abs(prices[period:] - prices[:-period])
    efficiency = np.divide(
        net_change, volatility, out=np.ones_like(volatility), where=volatility > 0
    )
    decay = 1 - (efficiency * (_KAMA_FAST - _KAMA_SLOW) + _KAMA_SLOW) ** 2
    return prices[period:] + state.run(
        partial(decayed_sum, decay), -decay * changes[period - 1 :]
    )


def directional_index(
    high: np.ndarray,
    low: np.ndarray,
    close: np.ndarray,
    period: int,
    state: RecurrenceState = STATELESS,
) -> np.ndarray:
    """Compute Wilder's directional movement index (DX). Undefined values are forward-filled, starting from 0."""
    if len(close) <= period:
        return close[:0]

    def wilder_smooth(movement: np.ndarray) -> np.ndarray:
        terms = np.append(movement[: period - 1].sum(), movement[period - 1 :])
        return state.run(partial(decayed_sum, 1 - 1 / period), terms)[1:]

    def forward_fill(values: np.ndarray) -> np.ndarray:
        return np.append(0.0, values[values != -1])[np.cumsum(values != -1)]

    up = high[1:] - high[:-1]
    down = low[:-1] - low[1:]
    plus_dm = wilder_smooth(np.where((up > 0) & (up > down), up, 0.0))
    minus_dm = wilder_smooth(np.where((down > 0) & (down > up), down, 0.0))
    # The true range cancels out of the ratio, so only track whether it has ever been nonzero.
    has_range = state.run(
        np.logical_or.accumulate, (high[1:] != close[:-1]) | (low[1:] != close[:-1])
    )
    is_defined = has_range[period - 1 :] & (plus_dm + minus_dm > 0)
    values = np.full(len(plus_dm), -1.0)
    values[is_defined] = 100 * (
        np.abs(plus_dm - minus_dm)[is_defined] / (plus_dm + minus_dm)[is_defined]
    )
    return state.run(forward_fill, values)


def trendline(prices: np.ndarray, state: RecurrenceState = STATELESS) -> np.ndarray:
    """Compute Ehlers' instantaneous trendline: the smoothed mean price over the dominant cycle."""
    if len(prices) <= _FIRST_CYCLE_BAR:
        return prices[:0]
    smoothed = np.append(
        np.zeros(_FIRST_CYCLE_BAR), _four_bar_average(prices[_FIRST_CYCLE_BAR - 3 :])
    )
    periods = np.floor(_dominant_cycle(smoothed, state) + 0.5)
    deviation_sums = np.zeros(len(prices))
    for lag in range(1, int(periods.max())):
        deviation_sums[lag:] += (prices[:-lag] - prices[lag:]) * (periods[lag:] > lag)
    means = np.where(periods > 0, prices + deviation_sums / np.maximum(periods, 1), 0.0)
    return means[3:] + _four_bar_average(means, origin=means[3:])


def _four_bar_average(values: np.ndarray, origin: Values = 0.0) -> np.ndarray:
    current, lag1, lag2, lag3 = (
        values[3 - lag : len(values) - lag] - origin for lag in range(4)
    )
    return (4 * current + 3 * lag1 + 2 * lag2 + lag3) / 10


def _hilbert_transform(
    current: Values, lag2: Values, lag4: Values, lag6: Values
) -> Values:
    return (
        _OUTER_TAP * current + _INNER_TAP * lag2 - _INNER_TAP * lag4 - _OUTER_TAP * lag6
    )


def _dominant_cycle(smoothed: np.ndarray, state: RecurrenceState) -> np.ndarray:
    """Estimate the dominant cycle period with a homodyne discriminator.

    Each bar's filter gain depends on the previous period, so the loop cannot be vectorized.
    """
    filtered_prices = _hilbert_transform(
        *(np.roll(smoothed, lag) for lag in (0, 2, 4, 6))
    ).tolist()
    detrended, filtered, quadrature, cycle = delay_lines = [
        [0.0] * len(smoothed) for _ in range(4)
    ]
    start, history = _FIRST_CYCLE_BAR, [(0.0,) * 5]
    if state.resumes:
        start = len(smoothed) - state.n_new
        history = [state.recall(5)]
        for line in delay_lines:
            line[start - _FILTER_DEPTH : start] = state.recall(_FILTER_DEPTH)
    period, real, imaginary, prev_i, prev_q = history[0]
    for t in range(start, len(smoothed)):
        gain = 0.075 * period + 0.54
        detrended[t] = filtered_prices[t] * gain
        filtered[t] = _hilbert_transform(
            detrended[t], detrended[t - 2], detrended[t - 4], detrended[t - 6]
        )
        quadrature[t] = filtered[t] * gain
        phase_advanced = _hilbert_transform(
            quadrature[t], quadrature[t - 2], quadrature[t - 4], quadrature[t - 6]
        )
        # The in-phase component is the detrended price lagged by three bars, so its transform can be reused.
        i = 0.2 * (detrended[t - 3] - phase_advanced * gain) + 0.8 * prev_i
        q = 0.2 * (quadrature[t] + filtered[t - 3] * gain) + 0.8 * prev_q
        real = 0.2 * (i * prev_i + q * prev_q) + 0.8 * real
        imaginary = 0.2 * (i * prev_q - q * prev_i) + 0.8 * imaginary
        prev_i, prev_q = i, q
        phase_delta = math.atan(imaginary / real) if real else 0.0
        measured_period = _clamp(
            math.tau / phase_delta if phase_delta else period,
            0.67 * period,
            1.5 * period,
        )
        period = (
            0.2 * _clamp(measured_period, _SHORTEST_CYCLE, _LONGEST_CYCLE)
            + 0.8 * period
        )
        cycle[t] = 0.33 * period + 0.67 * cycle[t - 1]
        history.append((period, real, imaginary, i, q))
    state.follow(history)
    for line in delay_lines:
        state.follow(line, _FILTER_DEPTH)
    return np.array(cycle)


def _clamp(value: float, low: float, high: float) -> float:
    return low if value < low else high if value > high else value
