"""Row-by-row Python reference implementations for checking logic that cannot be expressed in SQL."""

import math
from collections import defaultdict
from datetime import date
from statistics import fmean

import numpy as np

from barloom.spec import BAR_NUMBERS

PERIODS = (3, 5, 10, 15, 20, 30, 50)
FEATURES = [
    *BAR_NUMBERS,
    *(f"lag_{k}" for k in (*range(1, 11), 20, 50)),
    *(f"bb_{band}_{n}" for n in (3, 5, 10) for band in ("upper", "middle", "lower")),
    "ht_trendline",
    *(
        f"{indicator}_{n}"
        for indicator in "ma ema dema kama sma t3 tema trima wma".split()
        for n in PERIODS
    ),
    "bop",
    *(f"dx_{n}" for n in (5, 10, 14, 20, 25)),
]
TARGET_NAMES = [
    f"y_{horizon}d_{bins}" for horizon in (1, 5, 10) for bins in ("move", "dir")
]


def n_classes(target_name: str) -> int:
    return 2 if target_name.endswith("dir") else 3


def get_bars_by_symbol(
    versions: list[tuple], start: date = date.min, end: date = date.max
) -> dict[str, list[dict]]:
    """Return each symbol's valid bars in the range, sorted by date. Fetch-time ties go to the last version listed."""
    latest = {row[:2]: row[2:10] for row in sorted(versions, key=lambda row: row[10])}
    bars = defaultdict(list)
    for (symbol, day), values in sorted(latest.items()):
        if (
            all(v is not None and math.isfinite(v) for v in values)
            and values[4] > 0
            and start <= day <= end
        ):
            bars[symbol].append(
                {"symbol": symbol, "trade_date": day, **dict(zip(BAR_NUMBERS, values))}
            )
    return bars


def ema(values: list, n: int) -> list:
    result, seen = [], []
    for value in values:
        seen += [] if value is None else [value]
        if len(seen) <= n:
            result.append(fmean(seen) if len(seen) == n else None)
        else:
            result.append(result[-1] + (value - result[-1]) * 2 / (n + 1))
    return result


def kama(x: list[float], n: int) -> list:
    result = [None] * min(n, len(x))
    for t in range(n, len(x)):
        volatility = sum(abs(x[t - j] - x[t - j - 1]) for j in range(n))
        efficiency_ratio = abs(x[t] - x[t - n]) / volatility if volatility else 1
        prev = x[n - 1] if t == n else result[-1]
        result.append(
            prev + (x[t] - prev) * (efficiency_ratio * (2 / 3 - 2 / 31) + 2 / 31) ** 2
        )
    return result


def dx(bars: list[dict], n: int) -> list:
    result, totals, value = [None], [0.0, 0.0, 0.0], 0.0
    for t, (prev_bar, bar) in enumerate(zip(bars, bars[1:]), 1):
        high, low = bar["high_price"], bar["low_price"]
        up = high - prev_bar["high_price"]
        down = prev_bar["low_price"] - low
        true_range = max(
            high - low,
            abs(high - prev_bar["adj_close"]),
            abs(low - prev_bar["adj_close"]),
        )
        moves = (
            up if up > max(down, 0) else 0,
            down if down > max(up, 0) else 0,
            true_range,
        )
        plus_dm, minus_dm, tr_sum = totals = [
            s - (s / n if t >= n else 0) + move for s, move in zip(totals, moves)
        ]
        if t >= n and tr_sum and plus_dm + minus_dm:
            value = 100 * abs(plus_dm - minus_dm) / (plus_dm + minus_dm)
        result.append(value if t >= n else None)
    return result


def trendline(x: list[float]) -> list:
    s, d, q, i, a, b, re, im, p, g, m = (defaultdict(float) for _ in range(11))

    def hilbert(z: dict, t: int) -> float:
        return (
            0.0962 * z[t] + 0.5769 * z[t - 2] - 0.5769 * z[t - 4] - 0.0962 * z[t - 6]
        ) * (0.075 * p[t - 1] + 0.54)

    for t in range(37, len(x)):
        s[t] = (4 * x[t] + 3 * x[t - 1] + 2 * x[t - 2] + x[t - 3]) / 10
        d[t] = hilbert(s, t)
        q[t], i[t] = hilbert(d, t), d[t - 3]
        a[t] = 0.2 * (i[t] - hilbert(q, t)) + 0.8 * a[t - 1]
        b[t] = 0.2 * (q[t] + hilbert(i, t)) + 0.8 * b[t - 1]
        re[t] = 0.2 * (a[t] * a[t - 1] + b[t] * b[t - 1]) + 0.8 * re[t - 1]
        im[t] = 0.2 * (a[t] * b[t - 1] - b[t] * a[t - 1]) + 0.8 * im[t - 1]
        raw_period = (
            2 * math.pi / math.atan(im[t] / re[t]) if im[t] and re[t] else p[t - 1]
        )
        p[t] = (
            0.2
            * sorted([6, sorted([0.67 * p[t - 1], raw_period, 1.5 * p[t - 1]])[1], 50])[
                1
            ]
            + 0.8 * p[t - 1]
        )
        g[t] = 0.33 * p[t] + 0.67 * g[t - 1]
        m[t] = fmean(x[t + 1 - int(g[t] + 0.5) : t + 1] or [0])
    return [
        (4 * m[t] + 3 * m[t - 1] + 2 * m[t - 2] + m[t - 3]) / 10 if t >= 63 else None
        for t in range(len(x))
    ]


def compute_feature_rows(bars: list[dict]) -> list[dict]:
    """Compute all features from the 295th bar onward, adding labels and exit columns where ten more bars follow."""
    x, rows = [bar["adj_close"] for bar in bars], []
    indicator_series = {"ht_trendline": trendline(x)} | {
        f"dx_{n}": dx(bars, n) for n in (5, 10, 14, 20, 25)
    }
    indicator_series |= {f"kama_{n}": kama(x, n) for n in PERIODS}
    emas = {
        n: (ema(x, n), ema(ema(x, n), n), ema(ema(ema(x, n), n), n)) for n in PERIODS
    }
    for t in range(294, len(x)):
        row = bars[t] | {name: values[t] for name, values in indicator_series.items()}
        row |= {f"lag_{k}": x[t - k] for k in range(1, 51)}
        price_range = row["high_price"] - row["low_price"]
        row["bop"] = (
            (x[t] - row["open_price"]) / price_range if price_range > 0 else 0.0
        )
        for n in PERIODS:
            window, (e1, e2, e3) = x[t - n + 1 : t + 1], (
                values[t] for values in emas[n]
            )
            mean = fmean(window)
            stddev = math.sqrt(fmean((price - mean) ** 2 for price in window))
            values = {
                **dict.fromkeys(("ma", "sma", "bb_middle"), mean),
                **{"bb_upper": mean + 2 * stddev, "bb_lower": mean - 2 * stddev},
                **{
                    "ema": e1,
                    "dema": 2 * e1 - e2,
                    "tema": 3 * e1 - 3 * e2 + e3,
                    "t3": e3,
                },
                "wma": fmean(window, range(1, n + 1)),
                "trima": fmean(window, [min(j + 1, n - j) for j in range(n)]),
            }
            row |= {f"{indicator}_{n}": value for indicator, value in values.items()}
        if t + 10 < len(x):
            row |= {"exit_date": bars[t + 10]["trade_date"], "exit_price": x[t + 10]}
            for h in (1, 5, 10):
                r = ((x[t + h] - x[t]) / x[t]) * 100
                row |= {
                    f"y_{h}d_move": 1 if r <= -1.5 else 2 if r <= 1.5 else 3,
                    f"y_{h}d_dir": 1 if r <= 0 else 2,
                }
        rows.append(row)
    return rows


def compute_labelled_rows(bars: list[dict], start: date) -> list[dict]:
    return [
        row
        for row in compute_feature_rows(bars)
        if "exit_price" in row and row["trade_date"] >= start
    ]


def filter_train_rows(rows: list[dict]) -> list[dict]:
    return [row for row in rows if row["split_name"] == "train"]


def select_columns(row: dict, *columns: str) -> dict:
    return {name: row[name] for name in columns}


def to_matrix(rows: list[dict], columns: list[str] = FEATURES) -> np.ndarray:
    return np.array([[row[name] for name in columns] for row in rows]).reshape(
        len(rows), len(columns)
    )


def standardize(
    rows: list[dict], train_rows: list[dict], columns: list[str] = FEATURES
) -> np.ndarray:
    train = to_matrix(train_rows, columns)
    return (to_matrix(rows, columns) - train.mean(axis=0)) / np.where(
        train.std(axis=0) < 1e-9, 1, train.std(axis=0)
    )


def rank_features(rows: list[dict], target_name: str) -> list[tuple[str, float | None]]:
    """Return (feature, ANOVA F-score) pairs in descending score order."""
    x = to_matrix(rows)
    y = np.array([row[target_name] for row in rows])
    groups = [x[y == label] for label in set(y)]
    ss_within = sum(((group - group.mean(axis=0)) ** 2).sum(axis=0) for group in groups)
    ss_between = sum(
        len(group) * (group.mean(axis=0) - x.mean(axis=0)) ** 2 for group in groups
    )
    n, k = len(rows), len(groups)
    scores = [
        None if k < 2 or w / n < 1e-18 else (b / (k - 1)) / (w / (n - k))
        for b, w in zip(ss_between, ss_within)
    ]

    def count_higher_scores(score: float | None) -> int:
        return sum(
            other is not None and (score is None or other - score > 1e-9 * other)
            for other in scores
        )

    order = sorted(
        range(len(FEATURES)), key=lambda i: (count_higher_scores(scores[i]), -i)
    )
    return [(FEATURES[i], scores[i]) for i in order]


def predict(stumps: list[tuple], row: dict) -> int:
    leaf_probs = [
        left if row[feature] <= threshold else right
        for feature, threshold, left, right in stumps
    ]
    scores = [
        sum(math.log(max(prob, 2**-52)) for prob in class_probs)
        for class_probs in zip(*leaf_probs)
    ]
    return next(
        label for label, score in enumerate(scores, 1) if max(scores) - score <= 1e-9
    )


def compute_final_capital(buys: list[dict], initial_capital: float) -> float:
    tranches = [initial_capital / 10] * 10
    for i, row in enumerate(buys):
        tranches[i % 10] = tranches[i % 10] / row["adj_close"] * row["exit_price"]
    return sum(tranches)


def compute_metrics(pairs: list[tuple[int, int]]) -> dict[str, float]:
    """Compute accuracy and micro, macro and weighted precision from (label, prediction) pairs."""
    y_true, y_pred = ([pair[i] for pair in pairs] for i in (0, 1))
    precisions = {
        c: pairs.count((c, c)) / max(y_pred.count(c), 1) for c in {*y_true, *y_pred}
    }
    accuracy = fmean(label == prediction for label, prediction in pairs)
    return {
        "accuracy": accuracy,
        "precision_micro": accuracy,
        "precision_macro": fmean(precisions.values()),
        "precision_weighted": fmean(precisions[label] for label in y_true),
    }
