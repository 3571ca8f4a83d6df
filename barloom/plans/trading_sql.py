"""DuckDB SQL equivalents of the trading jobs, except those that use random signals."""

from barloom.plans.bars_sql import CLEAN_BARS
from barloom.plans.evaluation_sql import ATTACH_PREDICTIONS
from barloom.plans.labels_sql import EXIT_PRICES

SIGNALS = f"""
FROM ({ATTACH_PREDICTIONS}) JOIN ({EXIT_PRICES}) USING (symbol, trade_date) WHERE target_name = 'y_10d_dir'"""

_STRATEGIES = (
    f"SELECT model_id, symbol, count(*) AS n_signals FROM ({SIGNALS}) GROUP BY ALL"
)

TRADE_LOG = f"""
WITH RECURSIVE buys AS MATERIALIZED (
    SELECT *, (row_number() OVER (PARTITION BY model_id, symbol ORDER BY trade_date) - 1)::INT AS trade_no
    FROM ({SIGNALS}) WHERE predicted = 2),
stakes AS (
    SELECT model_id, symbol, trade_no, 1000::DOUBLE AS invested FROM buys WHERE trade_no < 10
    UNION ALL
    SELECT model_id, symbol, trade_no + 10, invested / entry_price * exit_price
    FROM stakes JOIN buys USING (model_id, symbol, trade_no))
SELECT model_id, symbol, trade_no, trade_no % 10 AS lane, trade_date, exit_date, entry_price, exit_price, invested,
       invested / entry_price AS quantity, quantity * exit_price AS proceeds,
       if(exit_price = entry_price, 0, proceeds - invested) AS profit, profit / invested AS trade_return
FROM buys JOIN stakes USING (model_id, symbol, trade_no)"""

STRATEGY_RETURNS = f"""
SELECT model_id, symbol, n_signals, count(trade_no) AS n_trades,
       [{", ".join(f"coalesce(arg_max(proceeds, trade_no) FILTER (lane = {lane}), 1000)" for lane in range(10))}]
           AS lane_balances,
       list_sum(lane_balances) AS final_capital, coalesce(sum(profit), 0) AS gain, gain / 10000 AS strategy_return
FROM ({_STRATEGIES}) LEFT JOIN ({TRADE_LOG}) USING (model_id, symbol) GROUP BY model_id, symbol, n_signals"""

BUY_AND_HOLD_RETURNS = f"""
SELECT model_id, symbol, min(trade_date) AS first_date, max(trade_date) AS last_date,
       arg_min(price, trade_date) AS first_price, arg_max(price, trade_date) AS last_price,
       last_price / first_price - 1 AS market_return
FROM ({SIGNALS}) GROUP BY model_id, symbol"""

WIN_LOSS_STATS = f"""
SELECT model_id, symbol, outcome, count(trade_no) AS n_trades, coalesce(sum(profit), 0) AS total_profit,
       avg(trade_return) AS mean_return, if(outcome = 'win', max(trade_return), min(trade_return)) AS extreme_return
FROM (SELECT *, unnest(['win', 'loss']) AS outcome FROM ({_STRATEGIES}))
LEFT JOIN (SELECT *, if(exit_price > entry_price, 'win', 'loss') AS outcome FROM ({TRADE_LOG}))
USING (model_id, symbol, outcome)
GROUP BY model_id, symbol, outcome"""

EXTREME_TRADES = f"""
SELECT model_id, symbol, if(ratio > 1, 'best', 'worst') AS side, * EXCLUDE (model_id, symbol, lane, ratio)
FROM (SELECT *, exit_price / entry_price AS ratio FROM ({TRADE_LOG}))
WINDOW strategy AS (PARTITION BY model_id, symbol)
QUALIFY ratio > 1 AND row_number() OVER (strategy ORDER BY ratio DESC, trade_no) = 1
     OR ratio < 1 AND row_number() OVER (strategy ORDER BY ratio, trade_no) = 1"""

TRADE_PRICE_PATHS = f"""
SELECT model_id, bars.symbol, side,
       (row_number() OVER (PARTITION BY model_id, bars.symbol, side ORDER BY bars.trade_date) - 1)::INT AS step_no,
       bars.trade_date, adj_close AS price, CASE step_no WHEN 0 THEN 'buy' WHEN 10 THEN 'sell' END AS mark
FROM ({EXTREME_TRADES}) trades JOIN ({CLEAN_BARS}) bars
ON bars.symbol = trades.symbol AND bars.trade_date BETWEEN trades.trade_date AND exit_date"""

MONTHLY_RETURN_GOAL = f"""
WITH months AS (
    SELECT model_id, symbol, date_trunc('month', exit_date)::DATE AS month_start, count(*) AS n_trades,
           sum(profit) AS profit
    FROM ({TRADE_LOG}) GROUP BY ALL),
market AS (
    SELECT symbol, month_start, close / lag(close) OVER (PARTITION BY symbol ORDER BY month_start) - 1 AS market_return
    FROM (SELECT symbol, date_trunc('month', trade_date)::DATE AS month_start, arg_max(adj_close, trade_date) AS close
          FROM ({CLEAN_BARS}) GROUP BY ALL))
SELECT months.*,
       10000 + sum(profit) OVER (PARTITION BY model_id, symbol ORDER BY month_start) - profit AS opening_capital,
       profit / opening_capital AS month_return, market_return,
       coalesce(month_return >= 0.02 - 1e-9 AND month_return > market_return + 1e-9, false) AS met_goal
FROM months LEFT JOIN market USING (symbol, month_start)"""
