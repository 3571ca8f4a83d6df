"""Validate backtest requests, select their bars, and generate signals from model predictions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.numbers import double_literal, is_finite
from barloom.functions.series import subtract_years
from barloom.operators.bars import compute_coverage
from barloom.operators.features import (
    has_full_horizon_expr,
    target_return_exprs,
    with_packed_features,
)
from barloom.operators.labels import exit_exprs, label_expr
from barloom.operators.relational import (
    aggregate,
    repartition_by_series,
    fan_out_join,
    hint_shuffle_join,
    with_partition_count_hint,
    with_aggregates,
)
from barloom.operators.scorers import Scorer
from barloom.operators.trades import TradingRules
from barloom.spec import BAR_NUMBERS, FeatureSpec

REQUEST_KEY = ("request_id",)
DEFAULT_DAYS = 365
LONGEST_DAYS = 7300
DEFAULT_CAPITAL = 10_000.0

# Calendar days added to a period so that its last positions can be closed ten bars later.
_EXIT_DAYS = 14

# Width of the date buckets used to convert the date range join into an equi-join.
_BUCKET_DAYS = 32

_IS_VALID = "status = 'ok'"

# Requests that share this key get the same prediction on any given day.
_REPLAY_KEY = ("symbol", "start_date", "model_id")
# Maximum number of overlapping replays that share a task and a single copy of their bars and model.
_REPLAYS_PER_BATCH = 32
_OUTCOME_COLUMNS = ("price", "exit_date", "exit_price", "true_class")


def resolve_evaluation_periods(requests: DataFrame, bars: DataFrame) -> DataFrame:
    """Apply defaults to each request, add its validation ``status``, and set ``end_date`` if the status is ``ok``."""
    coverage = compute_coverage(bars).select("symbol", "earliest_start", "latest_start")
    with_defaults = fan_out_join(
        requests, coverage, ["symbol"], REQUEST_KEY, "left"
    ).selectExpr(
        "* EXCEPT (start_date, period_days, capital)",
        "coalesce(start_date, earliest_start) AS start_date",
        f"coalesce(period_days, {DEFAULT_DAYS}) AS period_days",
        f"coalesce(capital, {double_literal(DEFAULT_CAPITAL)}) AS capital",
    )
    status_expr = f"""CASE WHEN earliest_start IS NULL THEN 'unknown_symbol'
                      WHEN start_date NOT BETWEEN earliest_start AND latest_start THEN 'bad_start'
                      WHEN period_days NOT BETWEEN 1 AND {LONGEST_DAYS} THEN 'bad_days'
                      WHEN NOT ({is_finite("capital")} AND capital > 0) THEN 'bad_capital'
                      ELSE 'ok' END"""
    return with_defaults.selectExpr("*", f"{status_expr} AS status").selectExpr(
        "request_id",
        "model_id",
        "symbol",
        "start_date",
        "period_days",
        "capital",
        f"if({_IS_VALID}, date_add(start_date, period_days + {_EXIT_DAYS}), NULL) AS end_date",
        "status",
    )


def join_request_bars(
    periods: DataFrame, bars: DataFrame, warmup_years: int, how: str = "inner"
) -> DataFrame:
    """Join each valid request to its symbol's bars from ``warmup_years`` before its start through its end.

    Joining on symbol and date bucket spreads a hot symbol over many join keys, each with few bars. Adaptive
    query execution can handle the remaining skew because it is visible in the join input.
    """

    def bucket_expr(date_column: str) -> str:
        return f"unix_date({date_column}) div {_BUCKET_DAYS}"

    valid_periods = periods.filter(_IS_VALID).selectExpr(
        "*", f"{subtract_years('start_date', warmup_years)} AS first_date"
    )
    bucketed_periods = valid_periods.selectExpr(
        "*",
        f"explode(sequence({bucket_expr('first_date')}, {bucket_expr('end_date')})) AS _bucket",
    )
    bucketed_bars = bars.selectExpr(
        "symbol AS _symbol",
        f"{bucket_expr('trade_date')} AS _offered",
        "trade_date",
        *BAR_NUMBERS,
    )
    join_condition = "symbol = _symbol AND _bucket = _offered AND trade_date BETWEEN first_date AND end_date"
    return bucketed_periods.join(
        hint_shuffle_join(bucketed_bars), F.expr(join_condition), how
    ).drop("_symbol", "_bucket", "_offered", "first_date")


def get_request_series(
    periods: DataFrame, bars: DataFrame, columns: Sequence[str], warmup_years: int
) -> DataFrame:
    """Select ``columns`` from :func:`join_request_bars`, flagging bars before the start date as ``warmup``."""
    if unknown_columns := [column for column in columns if column not in BAR_NUMBERS]:
        raise ValueError(f"bars have no columns {unknown_columns}")
    return join_request_bars(periods, bars, warmup_years).selectExpr(
        "request_id",
        "symbol",
        "trade_date",
        *columns,
        "trade_date < start_date AS warmup",
    )


def summarize_prices(periods: DataFrame, bars: DataFrame) -> DataFrame:
    """Compute price and volume statistics over each valid request's period."""
    return aggregate(
        join_request_bars(periods, bars, warmup_years=0, how="left"),
        REQUEST_KEY,
        "count(trade_date) AS n_bars",
        "avg(adj_close) AS mean_price",
        "min(adj_close) AS min_price",
        "max(adj_close) AS max_price",
        "stddev_samp(adj_close) AS price_deviation",
        "avg(volume) AS mean_volume",
    )


def with_model_status(
    periods: DataFrame, scorer: Scorer, rules: TradingRules
) -> DataFrame:
    """Set an error ``status`` on valid requests whose model is unknown, has the wrong target, or cannot predict."""
    status_expr = f"if(target_name = '{rules.target.name}', coalesce(reason, 'ok'), 'wrong_target')"
    models = scorer.verdicts().selectExpr("model_id", f"{status_expr} AS model_status")
    return fan_out_join(periods, models, ["model_id"], REQUEST_KEY, "left").selectExpr(
        "* EXCEPT (status, model_status)",
        f"if({_IS_VALID}, coalesce(model_status, 'unknown_model'), status) AS status",
    )


def generate_request_signals(
    periods: DataFrame,
    bars: DataFrame,
    scorer: Scorer,
    rules: TradingRules,
    warmup_years: int = 2,
) -> DataFrame:
    """Generate signals for each valid request by scoring every bar in its period with its model.

    Indicators are seeded relative to the start date, while the end date does not affect features. Requests that differ
    only in length or capital therefore share one replay covering the longest period, and each keeps the signals that
    exit by its own end date. Only these narrow rows are replicated, across all tasks if the replay is a hot key.
    """
    valid_periods = periods.filter(_IS_VALID)
    replays = aggregate(
        valid_periods,
        [*_REPLAY_KEY, "status"],
        "min(request_id) AS request_id",
        "max(end_date) AS end_date",
    )
    signals = _score_replays(
        replays, bars, scorer, rules, warmup_years
    ).withColumnRenamed("request_id", "_replay")
    requests = with_aggregates(
        valid_periods, _REPLAY_KEY, REQUEST_KEY, "min(request_id) AS _replay"
    )
    request_signals = fan_out_join(
        requests.select(*REQUEST_KEY, "_replay", "end_date", "capital"),
        signals,
        ["_replay"],
        REQUEST_KEY,
    )
    return request_signals.filter("exit_date <= end_date").selectExpr(
        *REQUEST_KEY,
        "trade_date",
        "capital",
        *_OUTCOME_COLUMNS,
        "predicted",
        "predicted = true_class AS hit",
    )


def _assign_replay_batches(replays: DataFrame, warmup_years: int) -> DataFrame:
    """Add ``first_date`` and ``_batch``, batching consecutive overlapping replays of the same symbol and model.

    Each symbol and model has at most one replay per start date, so the number of dates bounds the window partition.
    """
    window_spec = "PARTITION BY symbol, model_id ORDER BY start_date"
    is_batch_boundary = (
        f"(row_number() OVER ({window_spec}) - 1) % {_REPLAYS_PER_BATCH} = 0"
    )
    return (
        replays.filter("request_id IS NOT NULL")
        .selectExpr("*", f"{subtract_years('start_date', warmup_years)} AS first_date")
        .selectExpr(
            "*",
            f"if({is_batch_boundary} OR first_date > lag(end_date) OVER ({window_spec}), request_id, NULL) AS _opener",
        )
        .selectExpr(
            "* EXCEPT (_opener)", f"last(_opener, true) OVER ({window_spec}) AS _batch"
        )
    )


def _score_replays(
    periods: DataFrame,
    bars: DataFrame,
    scorer: Scorer,
    rules: TradingRules,
    warmup_years: int,
) -> DataFrame:
    """Score each period as a separate series, extracted from its batch's bars only after their final shuffle.

    Small batches prevent a frequently requested symbol or model from becoming a hot key.
    """
    target = rules.target
    keys = ("_batch", *REQUEST_KEY, "start_date")
    replays = _assign_replay_batches(periods, warmup_years)
    date_range_exprs = ("min(start_date) AS start_date", "max(end_date) AS end_date")
    batches = aggregate(replays, ["_batch", "symbol", "status"], *date_range_exprs)
    batch_bars = join_request_bars(batches, bars, warmup_years).select(
        "_batch", "trade_date", *BAR_NUMBERS
    )
    replay_bars = repartition_by_series(
        with_partition_count_hint(batch_bars, "_batch"), "_batch"
    ).join(hint_shuffle_join(replays), "_batch")
    series = replay_bars.filter("trade_date BETWEEN first_date AND end_date").select(
        *keys, "trade_date", *BAR_NUMBERS
    )
    output_columns = [*REQUEST_KEY, "trade_date", *_OUTCOME_COLUMNS]

    def build_scoring_input(spec: FeatureSpec) -> DataFrame:
        forward_exprs = [
            *target_return_exprs([target], spec, keys),
            *exit_exprs(target.horizon, spec.price, keys),
        ]
        features_df = with_packed_features(series, spec, keys, forward_exprs)
        signals = features_df.filter(
            f"{has_full_horizon_expr([target])} AND trade_date >= start_date"
        )
        labelled = signals.selectExpr(
            "*", f"{spec.price} AS price", f"{label_expr(target)} AS true_class"
        )
        return labelled.select("_batch", *output_columns, "features")

    scoring_requests = replays.select("_batch", *REQUEST_KEY, "model_id", "symbol")
    return scorer.on_series(
        build_scoring_input, scoring_requests, "_batch", target, REQUEST_KEY
    ).select(*output_columns, "predicted")


def find_unanswered_requests(periods: DataFrame, results: DataFrame) -> DataFrame:
    """Return the requests that have no result, each with a ``reason``."""
    unmatched = periods.join(results.select(*REQUEST_KEY), list(REQUEST_KEY), "anti")
    return unmatched.selectExpr(
        *REQUEST_KEY, f"if({_IS_VALID}, 'no_signals', status) AS reason"
    )
