"""Small input tables covering edge cases. All symbols, prices, files and notes are synthetic test data."""

import math
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from barloom.spec import BAR_NUMBERS, MODEL_FEATURES, TARGETS

NAN, INF = math.nan, math.inf
FETCHED_AT = datetime(2021, 12, 18, 23, 30, tzinfo=UTC)
SPECIAL_CHARS_SYMBOL = "É/%=*'\"; _x~"

_TEXT = pa.string()
_DAY = pa.date32()
_INT = pa.int32()
_LONG = pa.int64()
_REAL = pa.float64()
_TIME = pa.timestamp("us", "UTC")
_REALS = pa.list_(pa.float64())
_PARAMS_TYPE = pa.list_(pa.struct({"param_name": _TEXT, "setting": _TEXT}))
_RUN_COLUMNS = {"model_id": _LONG, "symbol": _TEXT, "target_name": _TEXT}
_TABLE_COLUMNS = {
    "daily_bars": {
        "symbol": _TEXT,
        "trade_date": _DAY,
        **dict.fromkeys(BAR_NUMBERS, _REAL),
        "fetched_at": _TIME,
    },
    "bar_files": {
        "file_id": _LONG,
        "file_name": _TEXT,
        "fetched_at": _TIME,
        "file_text": _TEXT,
    },
    "saved_models": _RUN_COLUMNS
    | {
        "model_name": _TEXT,
        "stages": pa.list_(_TEXT),
        "fold_scheme": _TEXT,
        "params": _PARAMS_TYPE,
    }
    | {"exp_round": _INT, "deployed": pa.bool_(), "saved_at": _TIME},
    "model_stumps": {
        "model_id": _LONG,
        "stump_no": _INT,
        "feature": _TEXT,
        "threshold": _REAL,
    }
    | {"left_shares": _REALS, "right_shares": _REALS},
    "predictions": _RUN_COLUMNS
    | {"split_name": _TEXT, "trade_date": _DAY, "predicted": _INT, "scored_at": _TIME},
    "sequence_outputs": _RUN_COLUMNS
    | {"split_name": _TEXT, "trade_date": _DAY, "probs": _REALS},
    "fold_scores": {
        "search_id": _LONG,
        "symbol": _TEXT,
        "target_name": _TEXT,
        "model_name": _TEXT,
    }
    | {"candidate_no": _INT, "params": _PARAMS_TYPE, "fold_no": _INT}
    | {"score": _REAL, "fit_seconds": _REAL, "score_seconds": _REAL},
    "results_ledger": {"entry_id": _LONG}
    | dict.fromkeys(
        ("stock", "model_name", "preprocessing", "cross_validation", "param_grid"),
        _TEXT,
    )
    | {"metric_cells": pa.list_(pa.struct({"heading": _TEXT, "cell": _TEXT}))}
    | dict.fromkeys(("training_time", "prediction_time", "exp_round"), _TEXT),
    "backtest_requests": {
        "request_id": _LONG,
        "symbol": _TEXT,
        "model_id": _LONG,
        "start_date": _DAY,
    }
    | {"period_days": _INT, "capital": _REAL, "requested_at": _TIME},
    "bin_sets": {"bin_set": _TEXT, "edges": _REALS},
    "sequence_weights": {"feature": _TEXT, "class_no": _INT, "weights": _REALS},
}


def write_rows(path: Path, table: str, rows: list[tuple]) -> None:
    columns = _TABLE_COLUMNS[table]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(columns, row)) for row in rows], pa.schema(columns)
        ),
        path,
    )


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write the given input tables, plus an empty table for each one not provided."""
    for name in _TABLE_COLUMNS:
        write_rows(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def hours_after_fetch(hours: float) -> datetime:
    return FETCHED_AT + timedelta(hours=hours)


def weekdays(start_date: str, count: int, step: int = 1) -> list[date]:
    days = (
        date.fromisoformat(start_date) + timedelta(days=offset)
        for offset in range(count * step * 2 + 7)
    )
    return [day for day in days if day.weekday() < 5][::step][:count]


def make_flat_bars(
    symbol: str, prices: list[float], start_date: str = "2015-01-05"
) -> list[tuple]:
    """Build one bar per price, with equal open, high, low and close."""
    days = weekdays(start_date, len(prices))
    return [
        (symbol, day, *[float(price)] * 5, 100.0, 0.0, 1.0, FETCHED_AT)
        for day, price in zip(days, prices)
    ]


def generate_random_walk(
    symbol: str,
    days: list[date],
    price: float = 40.0,
    tick: float = 0.01,
    drift: float = 0.0,
) -> list[tuple]:
    """Generate tick-rounded random-walk bars with occasional dividends, swapped high/low and zero volume."""
    rng, rows = random.Random(symbol), []
    for day in days:
        price *= math.exp(rng.gauss(drift, 0.015))
        open_price, close = (
            round(value / tick) * tick
            for value in (price * rng.uniform(0.99, 1.01), price)
        )
        high = max(open_price, close) + tick * rng.randint(0, 3)
        low = min(open_price, close) - tick * rng.randint(0, 3)
        if rng.random() < 0.01:
            high, low = low, high
        volume = float(rng.randrange(0, 90_000_000, 100))
        dividend = 0.25 * (rng.random() < 0.02)
        rows.append(
            (
                symbol,
                day,
                open_price,
                high,
                low,
                close,
                close / 2,
                volume,
                dividend,
                1.0,
                FETCHED_AT,
            )
        )
    return rows


def _add_dirty_versions(rows: list[tuple]) -> list[tuple]:
    """Return the rows plus duplicates and older, newer and invalid versions of a sample of them."""
    rng, extra_rows = random.Random(1), []
    for row in rng.sample(rows, len(rows) // 12):
        version = list(row)
        version[rng.choice([2, 6, 6, 7, 9])] = rng.choice(
            [None, NAN, INF, -INF, 0.0, -1.5, row[6] * 1.02]
        )
        extra_rows += [
            row,
            (*version[:-1], hours_after_fetch(rng.choice([-30, 2]))),
        ] * rng.randint(1, 2)
    return rows + extra_rows


def _generate_daily_bars() -> list[tuple]:
    rows = _add_dirty_versions(
        generate_random_walk("SPARSE", weekdays("2007-06-01", 940, step=4))
        + generate_random_walk("QUARTER.B", weekdays("2018-03-01", 990), tick=0.25)
        + generate_random_walk(
            SPECIAL_CHARS_SYMBOL, weekdays("2018-07-02", 700), price=0.8
        )
    )
    rows += make_flat_bars("FLAT", [0.1] * 720, "2018-06-01")
    rows += generate_random_walk("RISER", weekdays("2018-08-01", 420), drift=0.025)
    rows += generate_random_walk(
        "SEVEN", weekdays("2018-11-06", 330)
    ) + generate_random_walk("YOUNG", weekdays("2019-06-03", 450))
    rows += generate_random_walk(
        "N304", weekdays("2012-01-02", 304)
    ) + generate_random_walk("N305", weekdays("2012-01-02", 305))
    for symbol in (
        "quarter.b",
        "QUARTER.B ",
        "E\u0301",
        "\u00c9",
        "",
        "007",
        "__HIVE_DEFAULT_PARTITION__",
    ):
        rows += generate_random_walk(symbol, weekdays("2021-11-01", 12))
    rows += [("BROKEN", date(2021, 1, 4), *[None] * 8, FETCHED_AT)]
    rows += [
        (
            "EXTREME",
            date(2021, 1, 4),
            1e-7,
            1.5e21,
            -2.5e-300,
            0.1 + 0.2,
            5e-324,
            1e7,
            -0.0,
            1e300,
            FETCHED_AT,
        )
    ]
    random.Random(2).shuffle(rows)
    return rows


def _generate_models() -> tuple[list[tuple], list[tuple]]:
    rng = random.Random(3)
    depth_param = ("max_depth", None)
    model_specs = [
        ("QUARTER.B", "y_10d_dir", ["scale"], "5", [("k", "80"), depth_param]),
        (
            "QUARTER.B",
            "y_10d_dir",
            ["scale"],
            "5",
            [depth_param, ("k", "80"), depth_param],
        ),
        (
            "QUARTER.B",
            "y_10d_dir",
            ["scale"],
            "5",
            [("k", "80"), ("max_depth", "None")],
        ),
        ("SPARSE", "y_5d_move", ["scale", "select"], None, None),
        ("SPARSE", "y_5d_move", ["scale", "select"], None, []),
        ("SPARSE", "y_5d_move", ["select", "scale"], None, []),
        ("SPARSE", "y_5d_move", ['scale","select'], None, []),
        ("SPARSE", "y_5d_move", ["scale", "select"], "", []),
        (SPECIAL_CHARS_SYMBOL, "y_1d_move", None, None, [None]),
        (SPECIAL_CHARS_SYMBOL, "y_1d_move", [], None, [(None, None)]),
        (SPECIAL_CHARS_SYMBOL, "y_1d_move", [None], None, [(None, None)]),
        ("FLAT", "y_1d_dir", [], None, []),
        ("QUARTER.B", "y_15d_dir", [], None, []),
        ("UNLISTED", "y_10d_dir", [], None, []),
    ]
    models = [
        (
            model_id,
            symbol,
            target,
            "AdaBoost",
            *rest,
            model_id or None,
            model_id in (0, 2, 3),
            hours_after_fetch(model_id // 5),
        )
        for model_id, (symbol, target, *rest) in enumerate(model_specs)
    ]
    stumps = [
        (99, 1, "bop", 0.0, [0.5, 0.5], [0.5, 0.5]),
        (11, 1, "adj_close", 0.1, [0.5, 0.5], [0.0, 1.0]),
    ]
    for model_id in (0, 3, 5, 8, 12, 13):
        n_classes = 2 if model_specs[model_id][1].endswith("dir") else 3
        for stump_no, feature in enumerate(MODEL_FEATURES.names, 1):
            typical_value = {"vol": 4e7, "dx_": 30, "bop": -25}.get(
                feature[:3], 0.4 if model_id == 8 else 20
            )
            leaf_probs = (
                [rng.uniform(0.3, 0.7) for _ in range(n_classes)] for _ in range(2)
            )
            stumps.append(
                (
                    model_id,
                    stump_no,
                    feature,
                    typical_value * rng.uniform(0.7, 1.3),
                    *leaf_probs,
                )
            )
    one_hot = [0.0, 1.0]
    invalid_stumps = [
        *((feature, 1.0, one_hot, one_hot) for feature in ("aroon_5", "SMA_3", "")),
        *(("bop", threshold, one_hot, one_hot) for threshold in (NAN, INF)),
        *(
            ("bop", 1.0, one_hot, leaf_probs)
            for leaf_probs in ([], [0.0, NAN], [None, 1.0], [0.0, 0.0, 0.0, 1.0])
        ),
    ]
    stumps += [
        (model_id, 200 + index, *stump)
        for model_id in (0, 1, 3)
        for index, stump in enumerate(invalid_stumps)
    ]
    return models, [*stumps, (0, 300, "dx_5", 3.0, [-1.0, 0.2], [0.5, 0.5])]


def _get_split_name(day: date) -> str:
    return "train" if day.year < 2020 else "validation" if day.year == 2020 else "test"


def _generate_predictions() -> list[tuple]:
    rng, rows = random.Random(4), []
    runs = [
        (index % 4, symbol, target.name)
        for index, target in enumerate(TARGETS)
        for symbol in ("QUARTER.B", SPECIAL_CHARS_SYMBOL)
    ]
    runs += [
        (-77, symbol, "y_10d_dir")
        for symbol in ("QUARTER.B", "FLAT", "YOUNG", "UNLISTED", "SPARSE")
    ]
    for run in [*runs, (12, "QUARTER.B", "y_15d_dir"), (12, "QUARTER.B", "Y_1D_DIR")]:
        for day in rng.sample(weekdays("2019-10-01", 580), 200):
            predicted = rng.choice([1, 2, 2, 1, 2, 3, None, 0])
            rows += [
                (*run, _get_split_name(day), day, predicted, FETCHED_AT)
            ] * rng.randint(1, 2)
            if rng.random() < 0.1:
                rows.append(
                    (
                        *run,
                        "Validation",
                        day,
                        rng.choice([1, 2, None]),
                        hours_after_fetch(rng.choice([-1, 1])),
                    )
                )
    for model_id, predicted in ((20, 1), (21, 1), (22, 2)):
        for symbol in ("FLAT", "RISER"):
            rows += [
                (model_id, symbol, "y_10d_dir", "validation", d, predicted, FETCHED_AT)
                for d in weekdays("2020-01-06", 25)
            ]
    split_and_date = ("validation", date(2020, 3, 2))
    return rows + [
        (
            -30 - prediction,
            SPECIAL_CHARS_SYMBOL,
            "y_5d_move",
            *split_and_date,
            prediction,
            FETCHED_AT,
        )
        for prediction in (1, 2, 3)
    ]


def _generate_sequence_outputs() -> list[tuple]:
    rng, rows = random.Random(5), []
    edge_cases = [
        None,
        [],
        [0.5],
        [NAN, 0.1],
        [0.1, None, 0.2],
        [INF, 0.0],
        [0.4, 0.4],
        [-2.0, -1.0, -1.0],
        [0.0, -0.0],
    ]
    runs = [
        ("y_10d_dir", 2),
        ("y_1d_move", 3),
        ("y_15d_dir", 2),
        ("y_5d_DIR", 2),
        ("y_5d_dir", 2),
    ]
    for model_id, (target, n_classes) in enumerate(runs):
        for split in ("train", "validation", "test")[: 1 if model_id == 4 else 3]:
            for day in weekdays("2021-10-01", 60):
                probs = (
                    rng.choice(edge_cases)
                    if rng.random() < 0.3
                    else [rng.random() for _ in range(n_classes)]
                )
                rows += [
                    (model_id, "QUARTER.B", target, split, day, probs)
                ] * rng.randint(1, 2)
    return rows


def _generate_fold_scores() -> list[tuple]:
    rng, rows = random.Random(6), []
    near_ties = [
        0.5,
        0.5,
        0.5 + 6e-10,
        0.5 - 6e-10,
        0.5 + 3e-9,
        0.25,
        -0.5,
        7.0,
        8.0,
        None,
        NAN,
    ]
    params = [
        None,
        [],
        [("k", None), ("k", "None")],
        [None, (None, "1"), ("k", "50")],
        [("k", "50"), ("K", "")],
    ]
    for search_id, base_scores in enumerate(
        [near_ties, [rng.random() for _ in range(40)], [None, INF]]
    ):
        for candidate, base_score in enumerate(base_scores):
            for fold in (-1, 0, 1, 2, 3, 4, 5):
                if search_id == 1 and rng.random() < 0.05:
                    continue
                score = base_score + rng.random() / 50 if search_id == 1 else base_score
                durations = (
                    rng.choice([None, NAN, rng.random(), rng.random()])
                    for _ in range(2)
                )
                run = (
                    search_id,
                    "SPARSE",
                    "y_1d_dir",
                    rng.choice(["MLP", "mlp"]),
                    candidate,
                    rng.choice(params),
                )
                rows += [(*run, fold, score, *durations)] * rng.randint(1, 2)
    return [*rows, (3, "SPARSE", "y_1d_dir", "MLP", 0, None, 9, 0.5, 1.0, 1.0)]


def _generate_results_ledger() -> list[tuple]:
    rng = random.Random(7)
    metric_names = ["Accuracy"] * 4 + [
        "PreicisionMicro",
        "PrecisionMarco",
        "PrecisionWeighted",
        "RecallMacro",
        "F1Micro",
    ]
    edges = ["[-inf, 0, inf]", "[-inf, -1.5, 1.5, inf]"] * 4 + [
        "[-inf, 0.0, inf]",
        "[-2, 0.75]",
        "[inf]",
    ]
    invalid_headings = [
        None,
        "Notes",
        "accuracy_1Days_[0]",
        "Accuracy_12345Days_[0]",
        "Accuracy_1Days_[0,1]",
    ]
    invalid_headings += [
        "Accuracy_1Days_[]",
        "Accuracy_1Days_[-inf, 0, inf]\n",
        "AccuracyMicro_1Days_[0]",
        "F1_1Days_[0]",
    ]
    values = ["0,5", "0,75", "1", "0,512396694"] * 3 + [
        None,
        "",
        "0.5",
        "-0,5",
        " 0,5",
        "0,5\n",
        "#DIV/0!",
    ]
    durations = ["0 days 00:01:07.250000", "12 days 23:59:59", None]
    durations += ["1 day 00:00:00", "0 days 0:00:01", "0 days 00:00:01\n"]
    notes = [
        None,
        "",
        "a;b",
        'say "x"',
        "two\nlines",
        "crlf\r\nand\rcr",
        " padded ",
        "back\\slash\\",
        "#1",
    ]
    stocks = ["SPARSE.csv", "QUARTER.B.csv", f"{SPECIAL_CHARS_SYMBOL}.csv"] * 3 + [
        ".csv",
        "SPARSE.CSV",
        "a note",
        None,
    ]

    def generate_metric_cell() -> tuple | None:
        heading = f"{rng.choice(metric_names)}_{rng.choice(['1', '5', '10', '05', '15'])}Days_{rng.choice(edges)}"
        return rng.choice(
            [(heading, rng.choice(values))] * 8
            + [(rng.choice(invalid_headings), "0,5"), None]
        )

    return [
        (
            entry_id,
            rng.choice(stocks),
            rng.choice(["AdaBoost", "MLP", "Dummy", "Dummy", "Random", "dummy", None]),
            *rng.choices(notes, k=3),
            rng.choice([[generate_metric_cell() for _ in range(30)]] * 8 + [[], None]),
            *rng.choices(durations, k=2),
            rng.choice(["3", "3,0", "007", "3,5", "1234567890", "3\n", "", None]),
        )
        for entry_id in range(120)
    ]


def _generate_backtest_requests() -> list[tuple]:
    start = date(2020, 6, 6)
    requests = [
        *[("QUARTER.B", 0, start, 200, 5000.0)] * 2,
        ("QUARTER.B", 13, date(2021, 3, 1), 7300, 0.01),
        ("QUARTER.B", 0, None, None, None),
        ("SPARSE", 0, date(2012, 2, 29), 2000, 100.0),
        ("SPARSE", 0, date(2012, 2, 29), 1, 100.0),
        (SPECIAL_CHARS_SYMBOL, 0, date(2020, 9, 1), 60, None),
        ("FLAT", 0, date(2020, 9, 1), 30, None),
        *(
            ("QUARTER.B", model_id, start, 30, 1.0)
            for model_id in (None, 1, 2, 3, 12, 99)
        ),
        *(
            (symbol, 0, None, 30, 1.0)
            for symbol in (None, "quarter.b", " QUARTER.B", "BROKEN")
        ),
        *(
            ("QUARTER.B", 0, day, 30, 1.0)
            for day in (date(1, 1, 1), date(2021, 12, 10), date(9999, 12, 31))
        ),
        *(("QUARTER.B", 0, start, days, -1.0) for days in (0, 7301, 2**31 - 1)),
        *(("QUARTER.B", 0, start, 30, capital) for capital in (0.0, NAN, INF)),
    ]
    return [
        (request_id, *request, FETCHED_AT)
        for request_id, request in enumerate(requests)
    ]


def _generate_sequence_weights() -> list[tuple]:
    rng = random.Random(8)

    def generate_weights(count: int = 60) -> list[float]:
        return [rng.gauss(0, 0.01) for _ in range(count)]

    rows = [
        (name, class_no, generate_weights())
        for name in MODEL_FEATURES.names[::7]
        for class_no in (0, 1, 3, 4)
    ]
    return rows + [
        ("bop", 2, generate_weights(59)),
        ("dx_5", 2, [NAN, *generate_weights(59)]),
        ("dx_10", 2, [None, *generate_weights(59)]),
    ]


_SAVED_MODELS, _MODEL_STUMPS = _generate_models()
