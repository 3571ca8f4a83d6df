"""DuckDB SQL equivalents of the label and fold jobs."""

from barloom.plans.bars_sql import BY_DATE, CLEAN_BARS

RETURNS = ", ".join(
    f"((lead(adj_close, {h}) OVER ({BY_DATE}) - adj_close) / adj_close) * 100 AS return_{h}d"
    for h in (1, 5, 10)
)
CLASSES = ", ".join(
    f"1 + (return_{h}d > -1.5)::INT + (return_{h}d > 1.5)::INT AS y_{h}d_move, 1 + (return_{h}d > 0)::INT AS y_{h}d_dir"
    for h in (1, 5, 10)
)

CAPTIONS = """
SELECT 'y_' || unnest([1, 5, 10]) || 'd_' || bin_set AS target_name, class_no, caption
FROM (VALUES ('dir', 1, '[-inf%, 0%]'), ('dir', 2, '[0%, inf%]'), ('move', 1, '[-inf%, -1.5%]'),
             ('move', 2, '[-1.5%, 1.5%]'), ('move', 3, '[1.5%, inf%]')) AS captions(bin_set, class_no, caption)"""

FORWARD_RETURNS = f"SELECT symbol, trade_date, adj_close, {RETURNS} FROM ({CLEAN_BARS})"

EXIT_PRICES = f"""
SELECT symbol, trade_date, adj_close AS entry_price, lead(trade_date, 10) OVER series AS exit_date,
       lead(adj_close, 10) OVER series AS exit_price, (exit_date - trade_date)::INT AS holding_days
FROM ({CLEAN_BARS}) WINDOW series AS ({BY_DATE})"""

DIRECTION_LABELS = f"""
SELECT symbol, trade_date, if(year(trade_date) < 2020, 'train', 'validation') AS split_name, {CLASSES}
FROM (SELECT symbol, trade_date, row_number() OVER ({BY_DATE}) AS place, {RETURNS}
      FROM ({CLEAN_BARS}) WHERE year(trade_date) BETWEEN 2008 AND 2020)
WHERE place > 294 AND return_10d IS NOT NULL AND year(trade_date) >= 2010"""

LONG_DIRECTION_LABELS = f"""
SELECT * FROM ({DIRECTION_LABELS}) UNPIVOT (class_no FOR target_name IN (COLUMNS('^y_')))"""

_BINNED = ", ".join(
    f"[c FOR c IN range(1, len(edges)) IF edges[c] < return_{h}d AND return_{h}d <= edges[c + 1]][1]::INT AS class_{h}d"
    for h in (1, 5, 10)
)

CUSTOM_BIN_LABELS = f"""
WITH valid AS (
    SELECT list({{'bin_set': bin_set, 'edges': edges}}) AS sets FROM bin_sets
    WHERE len(edges) > 1
      AND len(edges) - 1 = len([c FOR c IN range(1, len(edges)) IF edges[c] < edges[c + 1]])
      AND NOT isnan(edges[-1]))
SELECT symbol, trade_date, bin_set, {_BINNED}
FROM (SELECT *, unnest((FROM valid), max_depth := 2) FROM ({FORWARD_RETURNS}))"""

CLASS_DISTRIBUTION = f"""
SELECT symbol, split_name, target_name, captions.class_no, caption,
       count(*) FILTER (labels.class_no = captions.class_no) AS n_rows, n_rows / count(*) AS class_share
FROM ({LONG_DIRECTION_LABELS}) labels JOIN ({CAPTIONS}) captions USING (target_name)
GROUP BY symbol, split_name, target_name, captions.class_no, caption"""

CLASS_WEIGHTS = f"""
SELECT *, 1 - n_rows / sum(n_rows) OVER target AS class_weight, (count(*) OVER target)::INT AS n_classes,
       row_number() OVER (target ORDER BY n_rows DESC, class_no) = 1 AS is_majority
FROM (SELECT symbol, target_name, class_no, count(*) AS n_rows
      FROM ({LONG_DIRECTION_LABELS}) WHERE split_name = 'train' GROUP BY ALL)
WINDOW target AS (PARTITION BY symbol, target_name)"""

_FOLDS = f"""
SELECT *, n - (5 - fold_no) * (n // 6) AS test_from, test_from + n // 6 AS test_to
FROM (SELECT *, unnest([0, 1, 2, 3, 4]) AS fold_no
      FROM (SELECT *, row_number() OVER ({BY_DATE}) - 1 AS t, count(*) OVER (PARTITION BY symbol) AS n
            FROM ({DIRECTION_LABELS}) WHERE split_name = 'train'))
WHERE n >= 6"""

EXPANDING_FOLDS = f"""
SELECT symbol, fold_no, max(test_from) AS n_fit, max(n // 6) AS n_test, min(trade_date) AS fit_start,
       max(trade_date) FILTER (t < test_from) AS fit_end, min(trade_date) FILTER (t >= test_from) AS test_start,
       max(trade_date) FILTER (t < test_to) AS test_end
FROM ({_FOLDS}) GROUP BY ALL"""

PURGED_CV_FOLD_ROWS = f"""
SELECT symbol, fold_no, trade_date, if(t >= test_from, 'test', 'fit') AS fold_role, y_10d_dir
FROM ({_FOLDS}) WHERE n - 5 * (n // 6) > 10 AND (t < test_from - 10 OR t >= test_from AND t < test_to)"""
