"""Parse the manually maintained spreadsheet of past experiments and build reports from it."""

from pyspark.sql import DataFrame

from barloom.functions.confusion import PRECISION_METRICS
from barloom.functions.numbers import (
    array_expr,
    double_array_literal,
    parse_decimal_comma,
)
from barloom.functions.series import partition_window
from barloom.functions.text import lookup, full_match, quoted, strip_csv_extension
from barloom.operators.baselines import BASELINE_METRICS
from barloom.operators.relational import aggregate, hint_shuffle_join
from barloom.spec import BIN_SETS, HORIZONS, TARGETS

# Example heading: `Accuracy_5Days_[-inf, 0, inf]`. `Preicision` and `Marco` are misspellings in the source data.
_MEASURES = {
    "Recall": "recall",
    "Precision": "precision",
    "Preicision": "precision",
    "F1": "f1",
}
_AVERAGING_METHODS = {
    "Micro": "micro",
    "Macro": "macro",
    "Marco": "macro",
    "Weighted": "weighted",
}
_METRICS = {"Accuracy": "accuracy"} | {
    a + b: f"{_MEASURES[a]}_{_AVERAGING_METHODS[b]}"
    for a in _MEASURES
    for b in _AVERAGING_METHODS
}
_EDGE_PATTERN = r"-?(?:inf|[0-9]+(?:\.[0-9]+)?)"
_HEADING_PATTERN = rf"(?:{'|'.join(_METRICS)})_[0-9]{{1,4}}Days_\[{_EDGE_PATTERN}(?:, {_EDGE_PATTERN})*+\]"
_CELL_PATTERN = "[0-9]+(?:,[0-9]+)?"
_ROUND_PATTERN = "[0-9]{1,9}(?:,0)?"
_DURATION_PATTERN = r"[0-9]+ days [0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?"

_IS_RECORD = "coalesce(endswith(stock, '.csv') AND model_name IS NOT NULL, false)"
_IS_PARSEABLE = f"coalesce({full_match('cell', _CELL_PATTERN)} AND {full_match('heading', _HEADING_PATTERN)}, false)"
_DESCRIPTOR_COLUMNS = (
    "symbol",
    "model_name",
    "preprocessing",
    "cross_validation",
    "param_grid",
)

# The report includes accuracy for every target, plus precision metrics for multiclass targets.
_REPORTED_METRICS = [
    (metric, target.name)
    for target in TARGETS
    for metric in ("accuracy", *(PRECISION_METRICS if target.n_classes > 2 else ()))
]


def parse_records(entries: DataFrame) -> DataFrame:
    """Filter to experiment records, adding ``symbol`` and parsing ``exp_round`` as an integer."""
    return entries.filter(_IS_RECORD).selectExpr(
        "* EXCEPT (exp_round)",
        f"{strip_csv_extension('stock')} AS symbol",
        f"if({full_match('exp_round', _ROUND_PATTERN)}, int(substring_index(exp_round, ',', 1)), NULL) AS exp_round",
    )


def _explode_cells(entries: DataFrame) -> DataFrame:
    exploded = parse_records(entries).selectExpr(
        "* EXCEPT (metric_cells)", "posexplode(metric_cells) AS (place, entry)"
    )
    return exploded.selectExpr(
        "* EXCEPT (place, entry)", "place + 1 AS cell_no", "entry.heading", "entry.cell"
    )


def parse_metric_cells(entries: DataFrame) -> DataFrame:
    """Return one typed row per parseable cell of each record, with the metric and target parsed from its heading."""
    valid_cells = _explode_cells(entries).filter(_IS_PARSEABLE)
    parsed = valid_cells.selectExpr(
        "entry_id",
        "cell_no",
        "symbol",
        "model_name",
        "exp_round",
        "cell",
        "substring_index(heading, '_', 1) AS spelling",
        "try_cast(substring_index(substring_index(heading, 'Days_', 1), '_', -1) AS int) AS horizon",
        "substring_index(heading, '_', -1) AS edges",
    )
    formatted_edges = {
        name: f"[{', '.join(f'{edge:g}' for edge in edges)}]"
        for name, edges in BIN_SETS.items()
    }
    bin_set = lookup(
        "edges", {text: quoted(name) for name, text in formatted_edges.items()}
    )
    predefined_edges = lookup(
        "edges",
        {
            text: double_array_literal(BIN_SETS[name][1:-1])
            for name, text in formatted_edges.items()
        },
    )
    return parsed.selectExpr(
        "entry_id",
        "cell_no",
        "symbol",
        "model_name",
        "exp_round",
        f"{lookup('spelling', {spelling: quoted(name) for spelling, name in _METRICS.items()})} AS metric",
        "horizon",
        f"coalesce({predefined_edges}, cast(regexp_extract_all(edges, '-?[0-9.]+', 0) AS array<double>)) AS inner_edges",
        f"if(horizon IN {HORIZONS}, concat('y_', horizon, 'd_', {bin_set}), NULL) AS target_name",
        f"{parse_decimal_comma('cell')} AS metric_value",
    )


def get_non_record_lines(entries: DataFrame) -> DataFrame:
    """Return the rows that are not experiment records, such as blank lines and notes."""
    return entries.filter(f"NOT {_IS_RECORD}")


def get_rejected_entries(entries: DataFrame) -> DataFrame:
    """Return the non-record lines and non-empty, unparseable cells that :func:`parse_metric_cells` drops."""
    rejected_lines = get_non_record_lines(entries).selectExpr(
        "entry_id", "stock", "'not_a_record' AS reason"
    )
    reason = f"if({full_match('heading', _HEADING_PATTERN)}, 'unreadable_cell', 'unreadable_heading') AS reason"
    invalid_cells = _explode_cells(entries).filter(
        f"cell != '' AND NOT {_IS_PARSEABLE}"
    )
    rejected_cells = invalid_cells.selectExpr(
        "entry_id", "stock", "cell_no", "heading", "cell", reason
    )
    return rejected_cells.unionByName(rejected_lines, allowMissingColumns=True)


def _duration_seconds_expr(duration: str) -> str:
    days, hours, minutes, seconds = (
        f"double(split({duration}, ' days |:')[{i}])" for i in range(4)
    )
    return f"if({full_match(duration, _DURATION_PATTERN)}, {days} * 86400 + {hours} * 3600 + {minutes} * 60 + {seconds}, NULL)"


def build_report(entries: DataFrame) -> DataFrame:
    """Build one wide row per record with its descriptors, accuracies, multiclass precisions, durations and round."""
    metric_exprs = [
        f"min_by(metric_value, if(metric = '{metric}' AND target_name = '{name}', cell_no, NULL)) AS {metric}_{name}"
        for metric, name in _REPORTED_METRICS
    ]
    metrics = aggregate(parse_metric_cells(entries), ["entry_id"], *metric_exprs)
    return (
        parse_records(entries)
        .join(hint_shuffle_join(metrics), "entry_id", "left")
        .selectExpr(
            "entry_id",
            *_DESCRIPTOR_COLUMNS,
            *metrics.columns[1:],
            f"{_duration_seconds_expr('training_time')} AS training_seconds",
            f"{_duration_seconds_expr('prediction_time')} AS prediction_seconds",
            "exp_round",
        )
    )


def build_baseline_rows(baseline_scores: DataFrame) -> DataFrame:
    """Build a ``Dummy`` and a ``Random`` row per symbol, using the column names of :func:`build_report`."""

    def build_struct_expr(model_name: str) -> str:
        fields = ", ".join(
            f"{model_name.lower()}_{metric} AS {metric}" for metric in BASELINE_METRICS
        )
        return f"struct('{model_name}' AS model_name, {fields})"

    unpivoted = baseline_scores.selectExpr(
        "symbol",
        "target_name",
        f"inline({array_expr(map(build_struct_expr, ('Dummy', 'Random')))})",
    )
    metric_exprs = [
        f"max(if(target_name = '{name}', {metric}, NULL)) AS {metric}_{name}"
        for metric, name in _REPORTED_METRICS
    ]
    return aggregate(unpivoted, ["symbol", "model_name"], *metric_exprs).selectExpr(
        "*", "0 AS exp_round"
    )


def pivot_ledger(ledger: DataFrame) -> DataFrame:
    """Pivot the ledger to the wide format of :func:`build_report`: one row per entry, saved model or training run."""
    run_keys = [
        "origin",
        "entry_id",
        "model_id",
        "run_key",
        "symbol",
        "model_name",
        "exp_round",
    ]
    metric_exprs = [
        f"max(metric_value) FILTER (WHERE metric = '{metric}' AND target_name = '{name}') AS {metric}_{name}"
        for metric, name in _REPORTED_METRICS
    ]
    duration_exprs = [
        "max(fit_seconds) AS training_seconds",
        "max(predict_seconds) AS prediction_seconds",
    ]
    return aggregate(ledger, run_keys, *metric_exprs, *duration_exprs)


def _extract_accuracies(entries: DataFrame) -> DataFrame:
    """Return each record's accuracy per target, keeping the first cell if there are duplicates."""
    return aggregate(
        parse_metric_cells(entries).filter(
            "metric = 'accuracy' AND target_name IS NOT NULL"
        ),
        ["entry_id", "symbol", "model_name", "target_name"],
        "min_by(metric_value, cell_no) AS accuracy",
    )


def best_vs_baseline(entries: DataFrame) -> DataFrame:
    """Compare the most accurate model entry with the latest majority-class baseline for each symbol and target."""
    is_model = "model_name NOT IN ('Dummy', 'Random')"
    aggregated = aggregate(
        _extract_accuracies(entries),
        ["symbol", "target_name"],
        f"count_if({is_model}) AS n_entries",
        f"min(if({is_model}, struct(-accuracy AS standing, entry_id, model_name, accuracy), NULL)) AS best",
        "max_by(accuracy, if(model_name = 'Dummy', entry_id, NULL)) AS dummy_accuracy",
    )
    return aggregated.filter("n_entries > 0").selectExpr(
        "symbol",
        "target_name",
        "n_entries",
        "best.entry_id",
        "best.model_name",
        "best.accuracy AS best_accuracy",
        "dummy_accuracy",
        "best.accuracy > dummy_accuracy AS beats_dummy",
    )


def family_leaderboard(entries: DataFrame) -> DataFrame:
    """Return the mean best accuracy across symbols and the win count (including ties) per model family and target."""
    partition_keys = ["symbol", "target_name"]
    best_accuracies = aggregate(
        _extract_accuracies(entries),
        [*partition_keys, "model_name"],
        "count(*) AS n_entries",
        "max(accuracy) AS result",
    )
    return aggregate(
        best_accuracies.selectExpr(
            "*", f"max(result) {partition_window(partition_keys)} AS winning"
        ),
        ["model_name", "target_name"],
        "sum(n_entries) AS n_entries",
        "count(*) AS n_symbols",
        "avg(result) AS mean_accuracy",
        "count_if(result = winning) AS n_wins",
    )
