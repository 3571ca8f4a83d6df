"""DuckDB SQL for the expected final state of each streaming job after all input has been processed."""

from barloom.plans import indicators_sql
from barloom.plans.bars_sql import (
    BY_DATE,
    CLEAN_BARS,
    IS_COMPLETE,
    VALIDATED_FILES,
    VALIDATED_LINES,
    NUMBERS_WITHOUT_NAN,
)
from barloom.plans.evaluation_sql import ATTACH_PREDICTIONS, RUN_KEY

CURRENT_BARS = f"""
SELECT symbol, trade_date, {NUMBERS_WITHOUT_NAN}, {IS_COMPLETE} AND adj_close > 0 AS usable,
       count(DISTINCT fetched_at) OVER same_day AS n_versions
FROM daily_bars WINDOW same_day AS (PARTITION BY symbol, trade_date)
QUALIFY row_number() OVER (same_day ORDER BY fetched_at DESC) = 1"""

LATEST_INDICATORS = f"""
SELECT symbol, row_no::BIGINT + 1 AS n_bars, trade_date, adj_close, sma_50, bb_upper_10, bb_lower_10, ema_50, tema_50,
       kama_50, dx_14
FROM (FROM ({CLEAN_BARS}) QUALIFY row_number() OVER ({BY_DATE} DESC) = 1)
JOIN ({indicators_sql.SIMPLE_MOVING_AVERAGES}) USING (symbol, trade_date)
JOIN ({indicators_sql.BOLLINGER_BANDS}) USING (symbol, trade_date)
JOIN ({indicators_sql.EXPONENTIAL_MOVING_AVERAGES}) USING (symbol, trade_date)
JOIN ({indicators_sql.TRIPLE_EXPONENTIAL_AVERAGES}) USING (symbol, trade_date)
JOIN ({indicators_sql.ADAPTIVE_MOVING_AVERAGES}) USING (symbol, trade_date)
JOIN ({indicators_sql.DIRECTIONAL_INDEX}) USING (symbol, trade_date)"""

DAILY_INGEST_ACCOUNT = f"""
SELECT make_timestamp(epoch_us(files.fetched_at))::DATE AS fetch_day, count(DISTINCT file_id) AS n_files,
       count(*) FILTER (NOT accepted) AS n_rejected, count(*) FILTER (good) AS n_good_lines,
       count(*) FILTER (NOT good) AS n_bad_lines, count(DISTINCT files.symbol) FILTER (good) AS n_symbols,
       max(trade_date) FILTER (good) AS newest_trade_date
FROM ({VALIDATED_FILES}) files LEFT JOIN ({VALIDATED_LINES}) USING (file_id) GROUP BY ALL"""

MONTHLY_ACCURACY = f"""
SELECT model_id, target_name, date_trunc('month', trade_date)::DATE AS month_start, count(*) AS n_rows,
       count(*) FILTER (hit) AS n_hits, n_hits / n_rows AS accuracy
FROM ({ATTACH_PREDICTIONS}) GROUP BY model_id, target_name, month_start"""

PAPER_ACCOUNTS = f"""
WITH prices AS MATERIALIZED (
    SELECT symbol, trade_date, adj_close AS price, lead(adj_close, 10) OVER ({BY_DATE}) AS exit_price
    FROM ({CLEAN_BARS})),
signals AS MATERIALIZED (
    FROM (FROM predictions WHERE target_name = 'y_10d_dir'
          QUALIFY row_number() OVER (PARTITION BY {RUN_KEY}, trade_date ORDER BY scored_at DESC) = 1)
    JOIN prices USING (symbol, trade_date) WHERE predicted IN (1, 2)),
lanes AS (
    SELECT model_id, symbol, 1000 * coalesce(product(exit_price / price), 1) AS balance,
           max(price) FILTER (exit_price IS NULL) AS open_at
    FROM (SELECT *, row_number() OVER (PARTITION BY model_id, symbol ORDER BY trade_date) % 10 AS lane
          FROM signals WHERE predicted = 2) GROUP BY model_id, symbol, lane)
SELECT model_id, symbol, n_judged, n_pending, n_hits, n_closed, n_open, valued_on,
       coalesce(held * quote, 0) AS open_value, 10000 + coalesce(change, 0) AS cash, cash + open_value AS equity
FROM (SELECT model_id, symbol, count(exit_price) AS n_judged, count(*) - n_judged AS n_pending,
             count(*) FILTER ((exit_price > price) = (predicted = 2)) AS n_hits,
             count(exit_price) FILTER (predicted = 2) AS n_closed, count(*) FILTER (predicted = 2) - n_closed AS n_open
      FROM signals GROUP BY model_id, symbol)
JOIN (SELECT symbol, max(trade_date) AS valued_on, arg_max(price, trade_date) AS quote FROM prices GROUP BY ALL)
    USING (symbol)
LEFT JOIN (SELECT model_id, symbol, sum(balance / open_at) AS held,
                  sum(if(open_at IS NULL, balance, 0) - 1000) AS change FROM lanes GROUP BY ALL)
    USING (model_id, symbol)"""
