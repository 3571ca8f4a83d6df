"""Build the feature table: indicators, lags, labels, warm-up trimming and chronological splits."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.numbers import array_expr
from barloom.functions.series import (
    SYMBOL_KEYS,
    date_literal,
    row_index,
    subtract_years,
)
from barloom.operators.labels import forward_return_exprs, label_expr, return_column
from barloom.operators.recursive import (
    RECURSIVE_KINDS,
    recursive_values,
    resumed_values,
    with_recursive_values,
)
from barloom.operators.relational import (
    aggregate,
    repartition_by_series,
    with_partition_count_hint,
)
from barloom.operators.rolling import rolling_feature_expr, with_recent_bars
from barloom.session import configure_huge_method_limit
from barloom.spec import (
    BAR_KEY,
    BAR_NUMBERS,
    MODEL_FEATURES,
    MODEL_TIMELINE,
    TARGETS,
    Feature,
    FeatureSpec,
    Target,
    Timeline,
)

SPLITS = ("train", "validation")
IS_TRAIN = "split_name = 'train'"
IS_VALIDATION = "split_name = 'validation'"


def with_features(
    bars: DataFrame,
    spec: FeatureSpec = MODEL_FEATURES,
    keys: Sequence[str] = SYMBOL_KEYS,
    alongside: Sequence[str] = (),
) -> DataFrame:
    """Add ``row_no`` and the spec's lags and indicators, each null during its warm-up.

    ``bars`` must contain one valid bar per series and day. All features share a single shuffle and sort with
    the SQL window expressions in ``alongside``, such as forward returns.
    """
    df, passthrough_columns = _with_helper_columns(bars, spec, keys, alongside)
    derived_features = [feature for feature in spec.features if feature.kind != "raw"]
    masked_exprs = [
        f"if(row_no >= {f.lookback}, {_feature_expr(f, spec)}, NULL) AS {f.name}"
        for f in derived_features
    ]
    return df.selectExpr(*passthrough_columns, *masked_exprs)


def with_packed_features(
    bars: DataFrame,
    spec: FeatureSpec = MODEL_FEATURES,
    keys: Sequence[str] = SYMBOL_KEYS,
    alongside: Sequence[str] = (),
    grouped: bool = True,
) -> DataFrame:
    """Like :func:`with_features`, but drop warm-up rows and pack the features into one ``features`` array for models.

    Output rows are ten times as wide as the bars, so the bars are repartitioned by the first key up front. Downstream
    aggregations, windows and joins on that key then need no shuffle. They still need one if ``grouped`` is false
    (suitable when the output is only written) or the bars have columns beyond the keys, date and ``BAR_NUMBERS``.
    """
    feature_exprs = {feature: _feature_expr(feature, spec) for feature in spec.features}
    if grouped and set(bars.columns) <= {*keys, "trade_date", *BAR_NUMBERS}:
        configure_huge_method_limit(bars.sparkSession)
        df = repartition_by_series(with_partition_count_hint(bars, keys[0]), keys[0])
        if recursive_features := [
            feature for feature in spec.features if feature.kind in RECURSIVE_KINDS
        ]:
            df = with_recursive_values(df, recursive_features, spec, keys)
            feature_exprs |= {
                feature: f"get(_recursive, {index})"
                for index, feature in enumerate(recursive_features)
            }
        df = with_recent_bars(df, spec, keys, alongside)
        passthrough_columns = _non_helper_columns(df, bars)
    else:
        df, passthrough_columns = _with_helper_columns(bars, spec, keys, alongside)
    packed_expr = array_expr(feature_exprs[feature] for feature in spec.features)
    return df.filter(f"row_no >= {spec.warmup}").selectExpr(
        *passthrough_columns, f"{packed_expr} AS features"
    )


def with_resumed_features(
    bars: DataFrame, spec: FeatureSpec, alongside: Sequence[str]
) -> DataFrame:
    """Like :func:`with_features`, but for series tails, adding the ``state`` from ``recursive.resumed_values``.

    Values within the warm-up period or up to a saved state are invalid and must be dropped by the caller.
    """
    df, passthrough_columns = _with_helper_columns(
        bars, spec, SYMBOL_KEYS, alongside, resumed=True
    )
    derived_exprs = (
        f"{_feature_expr(feature, spec)} AS {feature.name}"
        for feature in spec.features
        if feature.kind != "raw"
    )
    return df.selectExpr(*passthrough_columns, *derived_exprs, "_recursive.state")


def _with_helper_columns(
    bars: DataFrame,
    spec: FeatureSpec,
    keys: Sequence[str],
    alongside: Sequence[str],
    resumed: bool = False,
) -> tuple[DataFrame, list[str]]:
    """Return the bars with the columns required by :func:`_feature_expr`, and the non-helper column names."""
    configure_huge_method_limit(bars.sparkSession)
    df = with_recent_bars(bars.drop("row_no"), spec, keys, alongside)
    passthrough_columns = _non_helper_columns(df, bars)
    recursive_features = [
        feature for feature in spec.features if feature.kind in RECURSIVE_KINDS
    ]
    if recursive_features or resumed:
        df = df.select(
            "*",
            (resumed_values if resumed else recursive_values)(
                recursive_features, spec
            ).alias("_recursive"),
        )
    return df, passthrough_columns


def _non_helper_columns(df: DataFrame, bars: DataFrame) -> list[str]:
    return [
        f"`{name}`"
        for name in df.columns
        if name in bars.columns or not name.startswith("_")
    ]


def _feature_expr(feature: Feature, spec: FeatureSpec) -> str:
    return (
        f"_recursive.{feature.name}"
        if feature.kind in RECURSIVE_KINDS
        else rolling_feature_expr(feature, spec)
    )


def within(bars: DataFrame, timeline: Timeline) -> DataFrame:
    """Filter bars to a timeline and its warm-up years. Filtering first prevents later data from leaking into labels."""
    warmup_start = subtract_years(date_literal(timeline.start), timeline.warmup_years)
    return bars.filter(
        f"trade_date BETWEEN {warmup_start} AND {date_literal(timeline.end)}"
    )


def target_return_exprs(
    targets: Sequence[Target], spec: FeatureSpec, keys: Sequence[str] = SYMBOL_KEYS
) -> list[str]:
    """Return SQL expressions for the forward returns used to label the targets."""
    return forward_return_exprs(
        (target.horizon for target in targets), spec.price, keys
    )


def has_full_horizon_expr(targets: Sequence[Target]) -> str:
    """Return a SQL predicate that is true when the longest target horizon ends within the series."""
    return f"{return_column(max(target.horizon for target in targets))} IS NOT NULL"


def build_feature_table(
    bars: DataFrame,
    timeline: Timeline = MODEL_TIMELINE,
    spec: FeatureSpec = MODEL_FEATURES,
    targets: Sequence[Target] = TARGETS,
) -> DataFrame:
    """Return one row per complete bar and matching split, with the features and one label column per target."""
    df = with_features(
        within(bars, timeline), spec, alongside=target_return_exprs(targets, spec)
    )
    return _split_and_label(
        df.filter(f"row_no >= {spec.warmup}"), timeline, targets, spec.names
    )


def build_packed_feature_table(
    bars: DataFrame,
    timeline: Timeline = MODEL_TIMELINE,
    spec: FeatureSpec = MODEL_FEATURES,
    targets: Sequence[Target] = TARGETS,
    *,
    warmup: int = 0,
    grouped: bool = True,
) -> DataFrame:
    """Like :func:`build_feature_table`, but pack the features into one array, as the modelling operators expect.

    A ``warmup`` longer than the spec's drops more leading bars. For ``grouped``, see :func:`with_packed_features`.
    """
    df = with_packed_features(
        within(bars, timeline),
        spec,
        SYMBOL_KEYS,
        target_return_exprs(targets, spec),
        grouped,
    )
    return _split_and_label(
        df.filter(f"row_no >= {warmup}"), timeline, targets, ["features"]
    )


def build_label_table(
    bars: DataFrame,
    timeline: Timeline = MODEL_TIMELINE,
    spec: FeatureSpec = MODEL_FEATURES,
    targets: Sequence[Target] = TARGETS,
) -> DataFrame:
    """Return the same rows and labels as :func:`build_feature_table` without computing the features."""
    df = within(bars, timeline).selectExpr(
        *BAR_KEY, f"{row_index()} AS row_no", *target_return_exprs(targets, spec)
    )
    return _split_and_label(
        df.filter(f"row_no >= {spec.warmup}"), timeline, targets, []
    )


def _split_and_label(
    df: DataFrame,
    timeline: Timeline,
    targets: Sequence[Target],
    feature_columns: Sequence[str],
) -> DataFrame:
    complete_df = df.filter(
        f"{has_full_horizon_expr(targets)} AND trade_date >= {date_literal(timeline.start)}"
    )
    label_exprs = [f"{label_expr(target)} AS {target.name}" for target in targets]
    return time_split(complete_df, timeline).selectExpr(
        *BAR_KEY, "split_name", *feature_columns, *label_exprs
    )


def time_split(df: DataFrame, timeline: Timeline) -> DataFrame:
    """Add ``split_name``. Rows in both splits appear twice, and rows in neither are dropped."""
    is_train = f"trade_date <= {date_literal(timeline.train_end)}"
    is_validation = f"trade_date >= {date_literal(timeline.validation_start)}"
    split_expr = f"if({is_train}, 'train', 'validation')"
    if timeline.validation_start <= timeline.train_end:
        split_expr = f"explode(if({is_train} AND {is_validation}, array('train', 'validation'), array({split_expr})))"
    return df.filter(f"{is_train} OR {is_validation}").selectExpr(
        "*", f"{split_expr} AS split_name"
    )


def unpack_features(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Replace the ``features`` array with one column per feature."""
    return df.selectExpr(
        "* EXCEPT (features)",
        *(f"features[{i}] AS {name}" for i, name in enumerate(names)),
    )


def feature_name_expr(index_expr: str, names: Sequence[str]) -> str:
    """Return a SQL expression for the feature name at a zero-based index of the packed array."""
    return f"{array_expr(map(repr, names))}[{index_expr}]"


def get_column_roles(
    table: DataFrame, spec: FeatureSpec, targets: Sequence[Target]
) -> list[tuple[str, str, str]]:
    """Return each column's name, type and role (``feature``, ``target`` or ``key``)."""
    roles = dict.fromkeys(spec.names, "feature") | {
        target.name: "target" for target in targets
    }
    return [
        (name, data_type, roles.get(name, "key")) for name, data_type in table.dtypes
    ]


def describe_splits(table: DataFrame, symbols: DataFrame) -> DataFrame:
    """Return the row count and date range per symbol and split, including empty splits."""
    split_stats = aggregate(
        table,
        ["symbol", "split_name"],
        "count(*) AS n_rows",
        "min(trade_date) AS first_date",
        "max(trade_date) AS last_date",
    )
    splits = (
        symbols.select("symbol")
        .distinct()
        .withColumn("split_name", F.explode(F.lit(list(SPLITS))))
    )
    return splits.join(split_stats, ["symbol", "split_name"], "left").fillna(
        0, ["n_rows"]
    )


def count_nulls(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the row count and null count per key and column."""
    non_null_counts = aggregate(
        df,
        keys,
        "count(*) AS n_rows",
        f"{array_expr(f'count({column})' for column in columns)} AS filled",
    )
    return non_null_counts.selectExpr(
        *keys, "n_rows", "posexplode(filled) AS (place, n_filled)"
    ).selectExpr(
        *keys,
        f"{feature_name_expr('place', columns)} AS column_name",
        "n_rows",
        "n_rows - n_filled AS n_missing",
    )
