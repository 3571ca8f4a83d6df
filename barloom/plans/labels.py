"""Jobs for the prediction targets: forward returns, class labels, class balance and cross-validation folds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from barloom.operators import folds, labels, quantiles
from barloom.operators.features import IS_TRAIN, build_label_table
from barloom.session import resolve_output_dir
from barloom.sources.inputs import read_bars, read_table
from barloom.sources.tables import Table
from barloom.spec import (
    BAR_KEY,
    HORIZONS,
    MODEL_TIMELINE,
    TARGETS,
    FoldScheme,
    Target,
    Timeline,
    as_targets,
)


def forward_returns(
    spark: SparkSession, data_dir: str, *, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Compute each bar's forward return in percent for each horizon. This is the quantity to predict."""
    return read_bars(spark, data_dir).selectExpr(
        *BAR_KEY, "adj_close", *labels.forward_return_exprs(horizons)
    )


def exit_prices(spark: SparkSession, data_dir: str, *, horizon: int = 10) -> DataFrame:
    """Return the exit date and price of a position opened at each bar and closed ``horizon`` bars later."""
    positions = read_bars(spark, data_dir).selectExpr(
        *BAR_KEY, "adj_close AS entry_price", *labels.exit_exprs(horizon)
    )
    return positions.selectExpr("*", "datediff(exit_date, trade_date) AS holding_days")


def direction_labels(
    spark: SparkSession,
    data_dir: str,
    *,
    timeline: Timeline = MODEL_TIMELINE,
    targets: Sequence[Target | str] = TARGETS,
) -> DataFrame:
    """Return the split and class labels for each row of the modelling table, without computing features."""
    return build_label_table(
        read_bars(spark, data_dir), timeline, targets=as_targets(targets)
    )


def long_direction_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the labels to long format, with one row per modelling row and target."""
    return labels.unpivot_labels(direction_labels(spark, data_dir))


def custom_bin_labels(
    spark: SparkSession,
    data_dir: str,
    *,
    horizons: Sequence[int] = HORIZONS,
    output: str | None = None,
) -> DataFrame:
    """Bin the forward returns using each of the user-defined ``bin_sets``, to explore alternative targets.

    Writes the ``bin_sets`` table: each class with its edges and caption, and each invalid set with a reason.
    """
    bin_sets = read_table(spark, data_dir, "bin_sets")
    invalid_sets = (
        labels.validate_bin_sets(bin_sets).filter("reason IS NOT NULL").drop("edges")
    )
    bin_summary = labels.build_class_intervals(bin_sets).unionByName(
        invalid_sets, allowMissingColumns=True
    )
    Table(
        spark, f"{resolve_output_dir(spark, output, 'custom_bin_labels')}/bin_sets"
    ).replace(bin_summary)
    return labels.bin_returns(
        forward_returns(spark, data_dir, horizons=horizons), bin_sets, horizons
    )


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per class in each split, so accuracy can be interpreted in light of class imbalance."""
    return labels.compute_class_distribution(
        direction_labels(spark, data_dir), ["symbol", "split_name"]
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each class present in the training split by one minus its share, and flag the majority class."""
    return labels.compute_class_weights(
        direction_labels(spark, data_dir).filter(IS_TRAIN)
    )


def expanding_folds(
    spark: SparkSession, data_dir: str, *, n_folds: int = 5, gap: int = 0
) -> DataFrame:
    """Return the fit and test sizes and date ranges of each symbol's expanding-window cross-validation folds."""
    return folds.expanding_folds(
        direction_labels(spark, data_dir).filter(IS_TRAIN), FoldScheme(n_folds, gap)
    )


def purged_fold_rows(
    spark: SparkSession,
    data_dir: str,
    *,
    n_folds: int = 5,
    gap: int = 10,
    target: str = "y_10d_dir",
) -> DataFrame:
    """Return the rows of each fold, purging fit rows whose label horizon overlaps the test block."""
    fold_rows = folds.fold_rows(
        direction_labels(spark, data_dir).filter(IS_TRAIN), FoldScheme(n_folds, gap)
    )
    return fold_rows.select("symbol", "fold_no", "trade_date", "fold_role", target)


def approx_return_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    percents: Sequence[int] = (1, 5, 25, 33, 50, 67, 75, 95, 99),
) -> DataFrame:
    """Compute approximate yearly return percentiles across all symbols, to help choose bin edges."""
    return quantiles.return_quantiles(
        forward_returns(spark, data_dir), HORIZONS, percents
    )
