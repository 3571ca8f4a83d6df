"""Jobs that turn logged ten-day direction predictions into trades and returns.

A strategy is one model on one symbol. Every job accepts the options ``capital``, ``lanes``, ``horizon`` and
``seed``; see :class:`barloom.operators.trades.TradingRules`. The ``signals`` option replaces the prediction log
with a DataFrame containing one ``predicted`` direction per ``model_id``, ``symbol`` and ``trade_date``.
"""

from pyspark.sql import DataFrame, SparkSession

from barloom.operators import trades
from barloom.operators.backtests import DEFAULT_CAPITAL
from barloom.operators.predictions import get_latest_predictions
from barloom.operators.trades import STRATEGY_KEY, TradingRules
from barloom.session import resolve_output_dir
from barloom.sources.inputs import read_bars, read_table
from barloom.sources.tables import overwrite_table


class _StrategyBacktest:
    """Backtest of all strategies' signals under a single set of trading rules."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        capital: float = DEFAULT_CAPITAL,
        signals: DataFrame | None = None,
        **rules,
    ) -> None:
        self.rules = TradingRules(**rules)
        self.bars = read_bars(spark, data_dir)
        if signals is None:
            predictions = get_latest_predictions(
                read_table(spark, data_dir, "predictions")
            )
        else:
            target_expr = f"'{self.rules.target.name}' AS target_name"
            predictions = signals.selectExpr(
                *STRATEGY_KEY, "trade_date", "predicted", target_expr
            ).distinct()
        self.signals = trades.to_signals(predictions, self.bars, self.rules, capital)

    @property
    def traded(self) -> DataFrame:
        return trades.with_trades(self.signals, STRATEGY_KEY, self.rules)


def trade_log(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """List the trades triggered by each strategy's buy signals, with the amount invested, proceeds and profit."""
    return trades.build_trade_log(
        _StrategyBacktest(spark, data_dir, **options).traded, STRATEGY_KEY
    )


def strategy_returns(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Aggregate each strategy's trades into lane balances, final capital and total return."""
    backtest = _StrategyBacktest(spark, data_dir, **options)
    return trades.compute_strategy_returns(
        backtest.traded, STRATEGY_KEY, backtest.rules
    )


def buy_and_hold_returns(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute the buy-and-hold return over each strategy's signal period."""
    return trades.compute_buy_and_hold_returns(
        _StrategyBacktest(spark, data_dir, **options).signals, STRATEGY_KEY
    )


def random_strategy_returns(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute each strategy's baseline return from buying at random on its signal days."""
    backtest = _StrategyBacktest(spark, data_dir, **options)
    return trades.compute_random_returns(backtest.signals, STRATEGY_KEY, backtest.rules)


def compare_returns(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Flag a strategy as successful if it is profitable, at least matches buy-and-hold and beats random trading."""
    backtest = _StrategyBacktest(spark, data_dir, **options)
    comparison = trades.compare_to_benchmarks(
        trades.with_model_and_random_trades(
            backtest.signals, STRATEGY_KEY, backtest.rules
        ),
        STRATEGY_KEY,
    )
    return comparison.select(
        *STRATEGY_KEY,
        "strategy_return",
        "market_return",
        "random_return",
        "beats_market",
        "success",
    )


def win_loss_stats(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute the count, profit and returns of each strategy's wins and losses. Break-even trades are losses."""
    return trades.compute_win_loss_stats(
        _StrategyBacktest(spark, data_dir, **options).traded, STRATEGY_KEY
    )


def extreme_trades(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return each strategy's best winning trade and worst losing trade, if any."""
    extremes = trades.get_best_and_worst_trades(
        _StrategyBacktest(spark, data_dir, **options).traded, STRATEGY_KEY
    )
    return extremes.select(*STRATEGY_KEY, "side", "trade_no", *trades.TRADE_COLUMNS)


def trade_price_paths(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the bar-by-bar price path of each strategy's best and worst trades, for charting."""
    backtest = _StrategyBacktest(spark, data_dir, **options)
    extremes = trades.get_best_and_worst_trades(backtest.traded, STRATEGY_KEY)
    return trades.get_price_paths(
        extremes, backtest.bars, [*STRATEGY_KEY, "side"], backtest.rules.horizon
    )


def monthly_return_goal(
    spark: SparkSession, data_dir: str, *, goal: float = 0.02, **options
) -> DataFrame:
    """Aggregate profit by exit month, and flag months whose return meets ``goal`` and exceeds the stock's."""
    backtest = _StrategyBacktest(spark, data_dir, **options)
    return trades.compute_monthly_results(
        backtest.traded, backtest.bars, STRATEGY_KEY, goal
    )


def strategy_risk_report(
    spark: SparkSession, data_dir: str, *, output: str | None = None, **options
) -> DataFrame:
    """Compute each strategy's risk metrics: drawdown, daily volatility, and alpha and beta against its stock.

    Writes the ``equity`` table with the daily value of each strategy's cash and open trades. Nothing is annualised.
    """
    backtest = _StrategyBacktest(spark, data_dir, **options)
    equity = trades.compute_daily_equity(
        backtest.traded, backtest.bars, STRATEGY_KEY, backtest.rules.horizon
    )
    output = resolve_output_dir(spark, output, "strategy_risk_report")
    return trades.compute_risk_metrics(
        overwrite_table(equity, f"{output}/equity"), STRATEGY_KEY
    )
