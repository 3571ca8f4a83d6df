"""DuckDB reference queries for the modelling table's split summaries and null counts."""

from barloom.plans.bars_sql import BY_DATE, CLEAN_BARS
from barloom.plans.labels_sql import DIRECTION_LABELS
from barloom.spec import MODEL_FEATURES

DESCRIBE_SPLITS = f"""
SELECT symbol, split_name, count(trade_date) AS n_rows, min(trade_date) AS first_date,
       max(trade_date) AS last_date, 99 AS n_features, 6 AS n_targets
FROM (SELECT DISTINCT symbol, unnest(['train', 'validation']) AS split_name FROM ({CLEAN_BARS}))
LEFT JOIN ({DIRECTION_LABELS}) USING (symbol, split_name)
GROUP BY symbol, split_name"""

_NULL_PADDING = [
    *(
        {"column_name": feature.name, "head": feature.lookback, "tail": 0}
        for feature in MODEL_FEATURES.features
    ),
    *(
        {"column_name": f"return_{horizon}d", "head": 0, "tail": horizon}
        for horizon in (1, 5, 10)
    ),
]

FEATURE_NULL_COUNTS = f"""
SELECT symbol, column_name, count(*) AS n_rows, count(*) FILTER (from_start <= head OR from_end <= tail) AS n_missing
FROM (SELECT *, unnest({_NULL_PADDING}, recursive := true)
      FROM (SELECT symbol, trade_date, row_number() OVER ({BY_DATE}) AS from_start,
                   row_number() OVER ({BY_DATE} DESC) AS from_end
            FROM ({CLEAN_BARS}) WHERE year(trade_date) BETWEEN 2008 AND 2020))
WHERE year(trade_date) >= 2010 GROUP BY ALL"""
