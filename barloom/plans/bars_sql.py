"""DuckDB reference queries for the bar jobs."""

from barloom.sources.downloads import HEADER
from barloom.spec import BAR_NUMBERS

NUMBERS = ", ".join(BAR_NUMBERS)
NUMBERS_WITHOUT_NAN = ", ".join(
    f"if(isnan({name}), NULL, {name}) AS {name}" for name in BAR_NUMBERS
)
IS_COMPLETE = (
    f"coalesce({' AND '.join(f'isfinite({name})' for name in BAR_NUMBERS)}, false)"
)
BY_DATE = "PARTITION BY symbol ORDER BY trade_date"

LATEST_VERSIONS = """
SELECT * FROM daily_bars
QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY fetched_at DESC) = 1"""

CLEAN_BARS = f"""
SELECT symbol, trade_date, (row_number() OVER ({BY_DATE}) - 1)::INT AS row_no, {NUMBERS}
FROM ({LATEST_VERSIONS}) WHERE {IS_COMPLETE} AND adj_close > 0"""

VALIDATED_FILES = rf"""
SELECT *, coalesce(ends_with(file_name, '.csv') AND symbol != '' AND lines[1] = '{HEADER}', false) AS accepted
FROM (
    SELECT file_id, file_name, fetched_at, left(file_name, -4) AS symbol,
           string_split_regex(regexp_replace(file_text, '^\x{{FEFF}}', ''), '\r?\n') AS lines
    FROM bar_files)"""

_FIELDS = ", ".join(
    f"try_cast(replace(split_part(line, ';', {position}), ',', '.') AS DOUBLE) AS {name}"
    for position, name in enumerate(BAR_NUMBERS, 2)
)

VALIDATED_LINES = rf"""
SELECT file_id, fetched_at, symbol, line_no, try_cast(left(line, 10) AS DATE) AS trade_date, {_FIELDS},
       regexp_full_match(line, '\d{{4}}-\d\d-\d\d(;(-?\d+(,\d+)?)?){{8}}')
           AND coalesce(year(trade_date) > 0, false) AS good
FROM (SELECT *, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM ({VALIDATED_FILES}))
WHERE accepted AND line_no > 1 AND line != ''"""

_DEDUPLICATED_LINES = f"""
SELECT * FROM ({VALIDATED_LINES}) WHERE good
QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY fetched_at DESC, file_id DESC, line_no) = 1"""

LOAD_BAR_FILES = (
    f"SELECT symbol, trade_date, {NUMBERS}, file_id FROM ({_DEDUPLICATED_LINES})"
)

REFRESH_BAR_STORE = f"""
SELECT symbol, trade_date, {NUMBERS_WITHOUT_NAN},
       CASE WHEN NOT incoming THEN 'kept' WHEN count(*) OVER same_day = 1 THEN 'inserted' ELSE 'replaced' END AS outcome
FROM (SELECT *, false AS incoming FROM ({LATEST_VERSIONS})
      UNION ALL BY NAME SELECT *, true AS incoming FROM ({_DEDUPLICATED_LINES}))
WINDOW same_day AS (PARTITION BY symbol, trade_date)
QUALIFY row_number() OVER (same_day ORDER BY fetched_at DESC, incoming DESC) = 1"""

EXPORT_BAR_FILES = f"""
SELECT symbol, trade_date, (row_number() OVER ({BY_DATE} DESC) + 1)::INT AS line_no, {NUMBERS}
FROM ({CLEAN_BARS})"""

BAR_QUALITY_REPORT = f"""
WITH raw AS (
    SELECT symbol, count(*) AS n_rows, count(DISTINCT (trade_date, fetched_at)) AS n_versions,
           count(DISTINCT trade_date) AS n_days
    FROM daily_bars GROUP BY symbol),
broken AS (
    SELECT symbol, count(*) FILTER (NOT {IS_COMPLETE}) AS n_missing,
           count(*) FILTER ({IS_COMPLETE} AND adj_close <= 0) AS n_bad_price
    FROM ({LATEST_VERSIONS}) GROUP BY symbol),
clean AS (
    SELECT symbol, count(*) AS n_clean, count(*) FILTER (high_price < low_price) AS n_inverted, max(gap) AS gap
    FROM (SELECT *, trade_date - lag(trade_date) OVER ({BY_DATE}) AS gap FROM ({CLEAN_BARS})) GROUP BY symbol)
SELECT symbol, n_rows, n_rows - n_versions AS n_repeats, n_versions - n_days AS n_superseded, n_missing,
       n_bad_price, coalesce(n_clean, 0) AS n_clean, coalesce(n_inverted, 0) AS n_inverted,
       gap::INT AS longest_gap_days
FROM raw JOIN broken USING (symbol) LEFT JOIN clean USING (symbol)"""

SERIES_COVERAGE = f"""
SELECT symbol, count(*) AS n_bars, min(trade_date) AS first_date, max(trade_date) AS last_date,
       first_date + 732 AS earliest_start, last_date - 20 AS latest_start, earliest_start <= latest_start AS usable
FROM ({CLEAN_BARS}) GROUP BY symbol"""

SERIES_HEAD = f"SELECT * FROM ({CLEAN_BARS}) WHERE row_no < 10"
