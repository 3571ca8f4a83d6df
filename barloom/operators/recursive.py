"""Recursive indicators, computed in a single Arrow UDF pass over rows already sorted by a window.

Only the bars' numeric columns are sent to Python, and each task holds one series at a time. If the rows are later
grouped or joined by series, a grouped aggregate UDF is used instead, since it preserves Spark's output partitioning.
"""

from collections.abc import Iterator, Sequence
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.functions.carry import STATELESS, RecurrenceState
from barloom.functions.smoothing import (
    adaptive_average,
    directional_index,
    exponential_average,
    trendline,
)
from barloom.spec import BAR_NUMBERS, Feature, FeatureSpec

RECURSIVE_KINDS = frozenset({"ema", "dema", "tema", "t3", "kama", "ht_trendline", "dx"})


def recursive_values(features: Sequence[Feature], spec: FeatureSpec) -> Column:
    """Return a struct column with one field per feature. Values in a feature's warm-up period are placeholders.

    The column must be selected directly after a window over the series, using that window's ``row_no``.
    """
    names = [feature.name for feature in features]
    blend_weights = _ema_blend_weights(spec.t3_volume_factor)

    @F.arrow_udf(f"struct<{', '.join(f'{name}: double' for name in names)}>")
    def recursive_indicators(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for series in _rebatch_by_series(batches):
            yield pa.StructArray.from_arrays(
                list(
                    _compute_indicators(
                        features, blend_weights, *_to_float_matrix(series), STATELESS
                    )
                ),
                names,
            )

    # Each value depends on the preceding rows, so mark the UDF nondeterministic to prevent predicate pushdown.
    return recursive_indicators.asNondeterministic()(
        "row_no", spec.price, "high_price", "low_price"
    )


def with_recursive_values(
    bars: DataFrame, features: Sequence[Feature], spec: FeatureSpec, keys: Sequence[str]
) -> DataFrame:
    """Return the keys, dates and numeric columns of valid bars, plus a ``_recursive`` array.

    The array starts with the feature values. This uses an aggregate UDF because Spark loses the output partitioning
    after a scalar Python UDF but preserves it after an aggregate.
    """
    numeric_columns = [name for name in BAR_NUMBERS if name in bars.columns]
    input_indices = [
        1 + numeric_columns.index(name)
        for name in (spec.price, "high_price", "low_price")
    ]
    blend_weights = _ema_blend_weights(spec.t3_volume_factor)

    @F.arrow_udf("array<array<double>>")
    def recursive_series(*columns: pa.Array) -> list[np.ndarray]:
        series = _to_float_matrix(columns)
        series = series.take(series[0].argsort(), axis=1)
        values = _compute_indicators(
            features, blend_weights, *series[input_indices], STATELESS
        )
        return list(np.hstack([values.T, series.T]).copy(order="C"))

    packed = bars.groupBy(*keys).agg(
        recursive_series(F.unix_date("trade_date"), *numeric_columns).alias("_series")
    )
    return packed.selectExpr(*keys, "explode(_series) AS _bar").selectExpr(
        *keys,
        f"date_from_unix_date(int(get(_bar, {len(features)}))) AS trade_date",
        *(
            f"get(_bar, {index}) AS {name}"
            for index, name in enumerate(numeric_columns, len(features) + 1)
        ),
        "_bar AS _recursive",
    )


def resumed_values(features: Sequence[Feature], spec: FeatureSpec) -> Column:
    """Like :func:`recursive_values`, but resume after the row with a ``saved_state``, if the series has one.

    The struct also includes ``state`` for rows flagged with ``keeps_state``, which must be past the warm-up period.
    """
    names = [feature.name for feature in features]
    blend_weights = _ema_blend_weights(spec.t3_volume_factor)

    @F.arrow_udf(
        f"struct<{''.join(f'{name}: double, ' for name in names)}state: array<double>>"
    )
    def resumed_indicators(
        batches: Iterator[
            tuple[pa.Array, pa.Array, pa.Array, pa.Array, pa.Array, pa.Array]
        ],
    ) -> Iterator[pa.Array]:
        for *series, saved_states, keeps_state in _rebatch_by_series(batches):
            recurrence_state, padding = RecurrenceState(), 0
            if (saved_index := saved_states.is_valid().index(True).as_py()) >= 0:
                # Pad in place of the unread bars so that every recurrence starts before the saved state.
                recurrence_state = RecurrenceState(
                    saved_states[saved_index].as_py(),
                    len(saved_states) - 1 - saved_index,
                )
                padding = spec.warmup
            padded = np.pad(_to_float_matrix(series), ((0, 0), (padding, 0)), "edge")
            values = _compute_indicators(
                features, blend_weights, *padded, recurrence_state
            )[:, padding:]
            states = [None] * len(saved_states)
            for index in np.flatnonzero(keeps_state):
                states[index] = recurrence_state.state(len(saved_states) - 1 - index)
            yield pa.StructArray.from_arrays(
                [*values, pa.array(states, pa.list_(pa.float64()))], [*names, "state"]
            )

    input_columns = (
        "row_no",
        spec.price,
        "high_price",
        "low_price",
        "saved_state",
        "keeps_state",
    )
    return resumed_indicators.asNondeterministic()(*input_columns)


def _ema_blend_weights(v: float) -> dict[str, dict[int, float]]:
    """Return each EMA-based indicator's weights by number of smoothing passes. ``v`` is the T3 volume factor."""
    t3 = {3: (1 + v) ** 3, 4: -3 * v * (1 + v) ** 2, 5: 3 * v**2 * (1 + v), 6: -(v**3)}
    return {
        "ema": {1: 1},
        "dema": {1: 2, 2: -1},
        "tema": {1: 3, 2: -3, 3: 1},
        "t3": {n_passes: weight for n_passes, weight in t3.items() if weight},
    }


def _rebatch_by_series(
    batches: Iterator[tuple[pa.Array, ...]],
) -> Iterator[list[pa.Array]]:
    """Yield one Arrow batch per series, splitting where the first column (the row index) is 0 and dropping it."""

    def concat_chunks(chunks: list[list[pa.Array]]) -> list[pa.Array]:
        row_indices, *value_columns = map(pa.concat_arrays, zip(*chunks))
        if not np.array_equal(row_indices, np.arange(len(row_indices))):
            raise ValueError(
                "recursive indicators need each series whole and in date order"
            )
        return value_columns

    pending: list[list[pa.Array]] = []
    for columns in batches:
        is_series_start = columns[0].to_numpy() == 0
        for start, end in pairwise(
            sorted({0, *np.flatnonzero(is_series_start).tolist(), len(is_series_start)})
        ):
            if pending and is_series_start[start]:
                yield concat_chunks(pending)
                pending = []
            pending.append([column[start:end] for column in columns])
    if pending:
        yield concat_chunks(pending)


def _to_float_matrix(columns: Sequence[pa.Array]) -> np.ndarray:
    return np.array(
        [column.to_numpy(zero_copy_only=False) for column in columns], dtype=float
    )


def _compute_indicators(
    features: Sequence[Feature],
    blend_weights: dict[str, dict[int, float]],
    price: np.ndarray,
    high: np.ndarray,
    low: np.ndarray,
    recurrence_state: RecurrenceState,
) -> np.ndarray:
    @cache
    def apply_ema(period: int, n_passes: int) -> np.ndarray:
        return (
            exponential_average(
                apply_ema(period, n_passes - 1), period, recurrence_state
            )
            if n_passes
            else price
        )

    columns = np.zeros((len(features), len(price)))
    for column, feature in zip(columns, features):
        n_valid = len(price) - feature.lookback
        if n_valid <= 0:
            continue
        if feature.kind in blend_weights:
            terms = blend_weights[feature.kind].items()
            values = sum(
                weight * apply_ema(feature.period, n_passes)[-n_valid:]
                for n_passes, weight in terms
            )
        elif feature.kind == "kama":
            values = adaptive_average(price, feature.period, recurrence_state)
        elif feature.kind == "dx":
            values = directional_index(
                high, low, price, feature.period, recurrence_state
            )
        else:
            values = trendline(price, recurrence_state)
        column[-n_valid:] = values[-n_valid:]
    return columns
