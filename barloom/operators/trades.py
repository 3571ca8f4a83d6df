"""Backtest direction signals using window functions and aggregations over all strategies at once.

A strategy is a series of signals, at most one per day, with ``price``, ``exit_date``, ``exit_price``,
``predicted`` and its starting ``capital``. Shares are fractional; there are no fees and no short sales.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barloom.functions.numbers import TOLERANCE, array_expr, double_literal, draw
from barloom.functions.series import ordered_window, row_index
from barloom.operators.labels import exit_exprs
from barloom.operators.predictions import (
    filter_by_targets,
    compute_outcomes,
    with_outcomes,
)
from barloom.operators.relational import aggregate, first_per_key, hint_shuffle_join
from barloom.spec import Target, direction_target

STRATEGY_KEY = ("model_id", "symbol")
TRADE_COLUMNS = (
    "trade_date",
    "exit_date",
    "entry_price",
    "exit_price",
    "invested",
    "quantity",
    "proceeds",
    "profit",
    "trade_return",
)
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


@dataclass(frozen=True)
class TradingRules:
    """Buy on a signal and sell ``horizon`` bars later, with capital split across ``lanes`` used round-robin.

    ``seed`` makes the random benchmark reproducible.
    """

    lanes: int = 10
    horizon: int = 10
    seed: int = 7

    def __post_init__(self) -> None:
        if self.lanes < self.horizon:
            raise ValueError(
                f"{self.lanes} lanes would reinvest money still held for {self.horizon} bars"
            )

    @property
    def target(self) -> Target:
        return direction_target(self.horizon)


def validate_capital(capital: float) -> None:
    if not 0 < capital < float("inf"):
        raise ValueError(f"capital must be a positive amount, got {capital}")


def to_signals(
    predictions: DataFrame, bars: DataFrame, rules: TradingRules, capital: float
) -> DataFrame:
    """Convert direction predictions with a known outcome to trading signals, at most one per strategy and day."""
    validate_capital(capital)
    targets = [rules.target]
    outcomes = compute_outcomes(
        bars, targets, [f"{row_index()} AS row_no", *exit_exprs(rules.horizon)]
    )
    evaluated = with_outcomes(
        filter_by_targets(predictions, targets), outcomes, targets
    ).filter("hit IS NOT NULL")
    return evaluated.selectExpr("*", f"{double_literal(capital)} AS capital")


def with_trades(
    signals: DataFrame,
    keys: Sequence[str],
    rules: TradingRules,
    buy_condition: str = "predicted = 2",
    earlier_trades: str = "0",
    opening: str | None = None,
) -> DataFrame:
    """Add trade columns for each buy signal; the new columns are null on other signals.

    A lane reinvests its full balance, so the amount invested is its opening balance times the cumulative product
    of its earlier price ratios, which avoids processing trades sequentially. A strategy with ``earlier_trades``
    resumes from the ``opening`` balance of each ``lane`` instead of an equal share of its capital.
    """
    buy_count = (
        f"count_if({buy_condition}) {ordered_window(keys, 'ROWS UNBOUNDED PRECEDING')}"
    )
    numbered = signals.selectExpr(
        "*",
        f"if({buy_condition}, {earlier_trades} + int({buy_count}) - 1, NULL) AS trade_no",
    )
    with_lanes = numbered.selectExpr(
        "*", f"trade_no % {rules.lanes} AS lane", "price AS entry_price"
    )
    lane_window = (
        Window.partitionBy(*keys, "lane")
        .orderBy("trade_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_growth = with_lanes.withColumn(
        "_growth", F.product(F.expr("exit_price / price")).over(lane_window)
    )
    opening = opening or f"capital / {rules.lanes}"
    invested_expr = f"if(lane IS NULL, NULL, {opening} * coalesce(_growth, 1D))"
    return with_growth.selectExpr(
        "* EXCEPT (_growth)", f"{invested_expr} AS invested"
    ).selectExpr(
        "*",
        "invested / price AS quantity",
        "invested * (exit_price / price) AS proceeds",
        "invested * ((exit_price - price) / price) AS profit",
        "if(lane IS NULL, NULL, (exit_price - price) / price) AS trade_return",
    )


def with_random_trades(
    signals: DataFrame, keys: Sequence[str], rules: TradingRules
) -> DataFrame:
    """Like :func:`with_trades`, with every signal replaced by a seeded random buy decision."""
    return with_trades(
        signals, keys, rules, f"{draw(2, rules.seed, [*keys, 'trade_date'])} = 1"
    )


def with_model_and_random_trades(
    signals: DataFrame, keys: Sequence[str], rules: TradingRules
) -> DataFrame:
    """Add the model's trades and the random benchmark's ``random_profit`` for the same days."""
    with_random_profit = with_random_trades(signals, keys, rules).selectExpr(
        *signals.columns, "profit AS random_profit"
    )
    return with_trades(with_random_profit, keys, rules)


def build_trade_log(trades: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Filter the output of :func:`with_trades` to executed trades."""
    return trades.filter("lane IS NOT NULL").select(
        *keys, "trade_no", "lane", *TRADE_COLUMNS
    )


def total_profit_expr(profit_col: str = "profit") -> str:
    """Return SQL for a strategy's total profit; exactly 0 if it never buys."""
    return f"coalesce(sum({profit_col}), 0D)"


def return_on_capital_expr(profit_col: str = "profit") -> str:
    """Return SQL for a strategy's total profit as a fraction of its starting capital."""
    return f"{total_profit_expr(profit_col)} / first(capital)"


_MARKET_RETURN = (
    "max_by(price, trade_date) / min_by(price, trade_date) - 1 AS market_return"
)
BUY_DATES = "sort_array(collect_list(if(lane IS NULL, NULL, trade_date))) AS buy_dates"
_COUNT_EXPRS = ("count(*) AS n_signals", "count(trade_no) AS n_trades")


def compute_strategy_returns(
    trades: DataFrame, keys: Sequence[str], rules: TradingRules
) -> DataFrame:
    """Compute each strategy's final lane balances, capital and return. An unused lane keeps its initial balance."""
    balances = array_expr(
        f"coalesce(max_by(proceeds, if(lane = {lane}, trade_no, NULL)), first(capital) / {rules.lanes})"
        for lane in range(rules.lanes)
    )
    return aggregate(
        trades,
        keys,
        *_COUNT_EXPRS,
        f"{balances} AS lane_balances",
        f"first(capital) + {total_profit_expr()} AS final_capital",
        f"{total_profit_expr()} AS gain",
        f"{return_on_capital_expr()} AS strategy_return",
    )


def compute_buy_and_hold_returns(signals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the buy-and-hold return from the first signal date to the last, ignoring predictions."""
    return aggregate(
        signals,
        keys,
        "min(trade_date) AS first_date",
        "max(trade_date) AS last_date",
        "min_by(price, trade_date) AS first_price",
        "max_by(price, trade_date) AS last_price",
        _MARKET_RETURN,
    )


def compute_random_returns(
    signals: DataFrame, keys: Sequence[str], rules: TradingRules
) -> DataFrame:
    """Compute the random benchmark's buy dates and return."""
    return aggregate(
        with_random_trades(signals, keys, rules),
        keys,
        *_COUNT_EXPRS,
        BUY_DATES,
        f"{return_on_capital_expr()} AS random_return",
    )


def compare_to_benchmarks(
    trades: DataFrame,
    keys: Sequence[str],
    tolerance: float = TOLERANCE,
    extra_aggs: Sequence[str] = (),
) -> DataFrame:
    """Aggregate the output of :func:`with_model_and_random_trades` and compare each strategy to its benchmarks.

    A strategy succeeds if it is profitable, beats the random benchmark and at least matches the market.
    """
    totals = aggregate(
        trades,
        keys,
        *_COUNT_EXPRS,
        "count_if(hit) / count(*) AS accuracy",
        "count_if(lane IS NOT NULL AND exit_price > price) AS n_wins",
        f"first(capital) + {total_profit_expr()} AS final_capital",
        f"{return_on_capital_expr()} AS strategy_return",
        _MARKET_RETURN,
        f"{return_on_capital_expr('random_profit')} AS random_return",
        *extra_aggs,
    )
    beats_market = f"market_return - strategy_return <= {double_literal(tolerance)}"
    beats_random_and_cash = (
        f"strategy_return - greatest(random_return, 0) > {double_literal(tolerance)}"
    )
    return totals.selectExpr(
        "*",
        f"{beats_market} AS beats_market",
        f"{beats_market} AND {beats_random_and_cash} AS success",
    )


def compute_win_loss_stats(trades: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return two summary rows per strategy, one for wins and one for losses. Break-even trades count as losses."""

    def stats_expr(outcome: str, condition: str, extreme_func: str) -> str:
        filter_clause = f"FILTER (WHERE {condition})"
        return f"""struct('{outcome}' AS outcome, count(trade_no) {filter_clause} AS n_trades,
            coalesce(sum(profit) {filter_clause}, 0D) AS total_profit, avg(trade_return) {filter_clause} AS mean_return,
            {extreme_func}(trade_return) {filter_clause} AS extreme_return)"""

    outcomes = array_expr(
        [
            stats_expr("win", "exit_price > price", "max"),
            stats_expr("loss", "exit_price <= price", "min"),
        ]
    )
    return aggregate(trades, keys, f"{outcomes} AS outcomes").selectExpr(
        *keys, "inline(outcomes)"
    )


def get_best_and_worst_trades(trades: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each strategy's ``best`` win and ``worst`` loss, labelled in ``side``. Ties go to the earliest trade."""
    ratio = "exit_price / price"
    nonzero_trades = trades.filter(f"lane IS NOT NULL AND {ratio} != 1")
    with_side = nonzero_trades.selectExpr(
        "*", f"if({ratio} > 1, 'best', 'worst') AS side"
    )
    return first_per_key(
        with_side, [*keys, "side"], f"if(side = 'best', -{ratio}, {ratio}), trade_no"
    )


def get_price_paths(
    trades: DataFrame, bars: DataFrame, keys: Sequence[str], horizon: int
) -> DataFrame:
    """Return each trade's bars from entry to exit, using an equi-join on ``row_no``, which ``trades`` must include."""
    steps = trades.selectExpr(
        *keys, "row_no", f"explode(sequence(0, {horizon})) AS step_no"
    )
    path_rows = steps.selectExpr(*keys, "step_no", "row_no + step_no AS row_no")
    prices = bars.selectExpr(
        "symbol", f"{row_index()} AS row_no", "trade_date", "adj_close AS price"
    )
    paths = path_rows.join(hint_shuffle_join(prices), ["symbol", "row_no"])
    mark_expr = f"CASE step_no WHEN 0 THEN 'buy' WHEN {horizon} THEN 'sell' END AS mark"
    return paths.selectExpr(*keys, "step_no", "trade_date", "price", mark_expr)


def compute_monthly_results(
    trades: DataFrame, bars: DataFrame, keys: Sequence[str], target_return: float
) -> DataFrame:
    """Compute profit by exit month and flag the months that reach ``target_return`` and beat buy-and-hold."""
    exits_by_month = trades.filter("lane IS NOT NULL").selectExpr(
        "*", "trunc(exit_date, 'month') AS month_start"
    )
    monthly_totals = aggregate(
        exits_by_month,
        [*keys, "capital", "month_start"],
        "count(*) AS n_trades",
        "sum(profit) AS profit",
    )
    prior_profit = f"sum(profit) OVER (PARTITION BY {', '.join(keys)} ORDER BY month_start {_PRECEDING_ROWS_FRAME})"
    with_opening_capital = monthly_totals.selectExpr(
        "*", f"capital + coalesce({prior_profit}, 0D) AS opening_capital"
    )
    monthly_closes = aggregate(
        bars.selectExpr("*", "trunc(trade_date, 'month') AS month_start"),
        ["symbol", "month_start"],
        "max_by(adj_close, trade_date) AS close",
    )
    previous_close = "lag(close) OVER (PARTITION BY symbol ORDER BY month_start)"
    market_returns = monthly_closes.selectExpr(
        "symbol", "month_start", f"close / {previous_close} - 1 AS market_return"
    )
    results = with_opening_capital.join(
        hint_shuffle_join(market_returns), ["symbol", "month_start"], "left"
    ).selectExpr(
        *keys,
        "month_start",
        "n_trades",
        "profit",
        "opening_capital",
        "try_divide(profit, opening_capital) AS month_return",
        "market_return",
    )
    tolerance = double_literal(TOLERANCE)
    met_goal = f"{double_literal(target_return)} - month_return <= {tolerance} AND month_return - market_return > {tolerance}"
    return results.selectExpr("*", f"coalesce({met_goal}, false) AS met_goal")


def compute_daily_equity(
    trades: DataFrame, bars: DataFrame, keys: Sequence[str], horizon: int
) -> DataFrame:
    """Compute each strategy's ``equity`` on every bar from its first signal to ``horizon`` bars after its last.

    Equity is the starting capital plus realised profit plus the unrealised profit of open trades at the day's price.
    """
    row_ranges = aggregate(
        trades,
        keys,
        "first(capital) AS capital",
        "min(row_no) AS first_row",
        "max(row_no) AS last_row",
    )
    days = row_ranges.selectExpr(
        *keys,
        "capital",
        f"explode(sequence(first_row, last_row + {horizon})) AS row_no",
    )
    prices = bars.selectExpr(
        "symbol", f"{row_index()} AS row_no", "trade_date", "adj_close AS price"
    )
    entries = trades.filter("lane IS NOT NULL").select(
        *keys, "row_no", "entry_price", "quantity", "profit"
    )
    daily_rows = days.join(hint_shuffle_join(prices), ["symbol", "row_no"]).join(
        hint_shuffle_join(entries), [*keys, "row_no"], "left"
    )
    realised_profit = f"sum(profit) {ordered_window(keys, f'ROWS BETWEEN UNBOUNDED PRECEDING AND {horizon} PRECEDING')}"
    window = ordered_window(keys)
    unrealised_profits = (
        f"lag(quantity, {offset}) {window} * (price - lag(entry_price, {offset}) {window})"
        for offset in range(1, horizon)
    )
    total_profit = " + ".join(
        f"nvl({term}, 0D)" for term in (realised_profit, *unrealised_profits)
    )
    return daily_rows.selectExpr(
        *keys, "trade_date", "price", f"capital + ({total_profit}) AS equity"
    )


def compute_risk_metrics(equity: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute drawdown and volatility for the strategy and the stock from :func:`compute_daily_equity` output.

    Alpha and beta come from regressing the strategy's daily returns on the stock's.
    """
    running_window = ordered_window(keys, "ROWS UNBOUNDED PRECEDING")
    daily_metrics = equity.selectExpr(
        "*",
        *(
            f"try_divide({column}, lag({column}) {ordered_window(keys)}) - 1 AS {column}_change"
            for column in ("equity", "price")
        ),
        *(
            f"1 - {column} / max({column}) {running_window} AS {column}_fall"
            for column in ("equity", "price")
        ),
    )
    has_variance = "stddev_samp(price_change) >= 1e-12"
    return aggregate(
        daily_metrics,
        keys,
        "count(*) AS n_days",
        "max_by(equity, trade_date) AS final_equity",
        "max(equity_fall) AS max_drawdown",
        "max(price_fall) AS market_drawdown",
        "stddev_samp(equity_change) AS volatility",
        "stddev_samp(price_change) AS market_volatility",
        f"if({has_variance}, regr_intercept(equity_change, price_change), NULL) AS alpha",
        f"if({has_variance}, regr_slope(equity_change, price_change), NULL) AS beta",
    )
