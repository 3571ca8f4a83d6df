"""Compute forward returns, exit prices, class labels and class distributions."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from barloom.functions.classes import (
    format_interval,
    bucketize_dynamic,
    bucketize,
    explode_targets,
)
from barloom.functions.numbers import argmax, array_expr, double_array_literal, total
from barloom.functions.series import SYMBOL_KEYS, ordered_window
from barloom.operators.relational import aggregate, cross_join_choices
from barloom.spec import BAR_KEY, HORIZONS, TARGETS, Target


def return_column(horizon: int) -> str:
    """Return the name of the forward return column for a horizon."""
    return f"return_{horizon}d"


def forward_return_exprs(
    horizons: Iterable[int] = HORIZONS,
    price_column: str = "adj_close",
    keys: Sequence[str] = SYMBOL_KEYS,
) -> list[str]:
    """Return SQL expressions for the percent return over each horizon (in bars), null if too few bars remain.

    The order of floating-point operations determines which side of a bin edge a return falls on.
    """
    return [
        f"try_divide(lead({price_column}, {h}) {ordered_window(keys)} - {price_column}, {price_column}) * 100 AS {return_column(h)}"
        for h in sorted(set(horizons))
    ]


def exit_exprs(
    horizon: int, price_column: str = "adj_close", keys: Sequence[str] = SYMBOL_KEYS
) -> list[str]:
    """Return SQL expressions for the exit date and price of a position held for ``horizon`` bars."""
    return [
        f"lead(trade_date, {horizon}) {ordered_window(keys)} AS exit_date",
        f"lead({price_column}, {horizon}) {ordered_window(keys)} AS exit_price",
    ]


def label_expr(target: Target) -> str:
    """Return a SQL expression for a target's class label. Requires the columns from :func:`forward_return_exprs`."""
    return bucketize(return_column(target.horizon), target.edges)


def unpivot_labels(
    labelled: DataFrame, targets: Sequence[Target] = TARGETS
) -> DataFrame:
    """Unpivot the labels into ``class_no``, with one row per input row and target, dropping the features."""
    return labelled.selectExpr(
        *BAR_KEY, "split_name", explode_targets(targets, class_no=lambda t: t.name)
    )


def class_counts_expr(target: Target, condition: str = "true", window: str = "") -> str:
    """Return a SQL expression for the array of row counts per class, as an aggregate or over a window."""
    return array_expr(
        f"count_if({condition} AND {target.name} = {class_no}) {window}"
        for class_no in range(1, target.n_classes + 1)
    )


def count_classes(
    labelled: DataFrame, keys: Sequence[str], targets: Sequence[Target] = TARGETS
) -> DataFrame:
    """Compute class ``counts`` and the majority class per key and target, breaking ties by lowest class number."""
    wide_counts = aggregate(
        labelled,
        keys,
        *(f"{class_counts_expr(target)} AS {target.name}" for target in targets),
    )
    explode_expr = explode_targets(
        targets, counts=lambda t: t.name, edges=lambda t: double_array_literal(t.edges)
    )
    return wide_counts.selectExpr(*keys, explode_expr).selectExpr(
        "*",
        f"{total('counts', '0L')} AS n_total",
        f"{argmax('counts')} AS majority_class",
    )


def compute_class_distribution(
    labelled: DataFrame, keys: Sequence[str], targets: Sequence[Target] = TARGETS
) -> DataFrame:
    """Compute the count and share of each class, including classes with no rows."""
    classes = count_classes(labelled, keys, targets).selectExpr(
        "*", "posexplode(counts) AS (place, n_rows)"
    )
    return classes.selectExpr(
        *keys,
        "target_name",
        "place + 1 AS class_no",
        f"{format_interval('edges', 'place + 1')} AS caption",
        "n_rows",
        "n_rows / n_total AS class_share",
    )


def compute_class_weights(
    train_df: DataFrame, targets: Sequence[Target] = TARGETS
) -> DataFrame:
    """Compute the weight of each class seen in training as one minus its share of the rows."""
    classes = count_classes(train_df, SYMBOL_KEYS, targets).selectExpr(
        "*", "posexplode(counts) AS (place, n_rows)"
    )
    return classes.filter("n_rows > 0").selectExpr(
        "symbol",
        "target_name",
        "place + 1 AS class_no",
        "n_rows",
        "1 - n_rows / n_total AS class_weight",
        "size(array_remove(counts, 0L)) AS n_classes",
        "place + 1 = majority_class AS is_majority",
    )


def validate_bin_sets(bin_sets: DataFrame) -> DataFrame:
    """Return each bin set with a rejection ``reason``, which is null for valid sets."""
    reason_expr = """CASE WHEN edges IS NULL OR size(edges) < 2 THEN 'too_few_edges'
                     WHEN exists(edges, edge -> edge IS NULL OR isnan(edge)) THEN 'missing_edge'
                     WHEN size(filter(edges, (edge, i) -> edge >= get(edges, i + 1))) > 0 THEN 'not_rising' END"""
    return bin_sets.selectExpr("bin_set", "edges", f"{reason_expr} AS reason")


def build_class_intervals(bin_sets: DataFrame) -> DataFrame:
    """Return one row per class of each valid bin set, with its edges and formatted interval."""
    valid_bin_sets = validate_bin_sets(bin_sets).filter("reason IS NULL")
    return valid_bin_sets.selectExpr(
        "*", "explode(sequence(1, size(edges) - 1)) AS class_no"
    ).selectExpr(
        "bin_set",
        "class_no",
        "edges[class_no - 1] AS lower_edge",
        "edges[class_no] AS upper_edge",
        f"{format_interval('edges', 'class_no')} AS caption",
    )


def bin_returns(
    returns: DataFrame, bin_sets: DataFrame, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Bucketize every bar's forward returns using each valid bin set."""
    valid_bin_sets = validate_bin_sets(bin_sets).filter("reason IS NULL").drop("reason")
    class_exprs = [
        f"{bucketize_dynamic(return_column(h), 'edges')} AS class_{h}d"
        for h in horizons
    ]
    return cross_join_choices(returns, valid_bin_sets, BAR_KEY).selectExpr(
        *BAR_KEY, "bin_set", *class_exprs
    )
