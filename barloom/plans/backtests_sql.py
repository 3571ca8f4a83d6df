"""DuckDB reference queries for backtest request validation and price reports."""

from barloom.plans.bars_sql import CLEAN_BARS, SERIES_COVERAGE

EVALUATION_PERIODS = f"""
WITH filled AS (
    SELECT * REPLACE (coalesce(start_date, earliest_start) AS start_date, coalesce(period_days, 365) AS period_days,
                      coalesce(capital, 10000) AS capital)
    FROM backtest_requests LEFT JOIN ({SERIES_COVERAGE}) USING (symbol)),
checked AS (
    SELECT *, CASE WHEN n_bars IS NULL THEN 'unknown_symbol'
                   WHEN start_date < earliest_start OR start_date > latest_start THEN 'bad_start'
                   WHEN period_days < 1 OR period_days > 7300 THEN 'bad_days'
                   WHEN NOT isfinite(capital) OR capital <= 0 THEN 'bad_capital' ELSE 'ok' END AS status
    FROM filled)
SELECT request_id, symbol, start_date, period_days, capital,
       start_date + if(status = 'ok', period_days, NULL) + 14 AS end_date, status
FROM checked"""

SELECT_REQUEST_SERIES = f"""
SELECT request_id, symbol, trade_date, adj_close, volume, trade_date < start_date AS warmup
FROM ({EVALUATION_PERIODS}) JOIN ({CLEAN_BARS}) USING (symbol)
WHERE status = 'ok' AND trade_date BETWEEN start_date - INTERVAL 2 YEAR AND end_date"""

PRICE_SUMMARY = f"""
SELECT request_id, count(adj_close) AS n_bars, avg(adj_close) AS mean_price, min(adj_close) AS min_price,
       max(adj_close) AS max_price, stddev_samp(adj_close) AS price_deviation, avg(volume) AS mean_volume
FROM ({EVALUATION_PERIODS}) periods LEFT JOIN ({CLEAN_BARS}) bars
ON bars.symbol = periods.symbol AND trade_date BETWEEN start_date AND end_date
WHERE status = 'ok' GROUP BY request_id"""
