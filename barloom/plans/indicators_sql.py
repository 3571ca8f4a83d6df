"""DuckDB reference queries for the indicator jobs, written directly from the indicator definitions."""

from barloom.plans.bars_sql import BY_DATE, CLEAN_BARS

_AVERAGE_PERIODS = (3, 5, 10, 15, 20, 30, 50)
_TREND_PERIODS = (5, 10, 14, 20, 25)


def _per_bar_sql(template: str, periods: tuple[int, ...]) -> str:
    """Return SQL that expands ``template`` for each period ``{n}``, with ``{frame}`` as the window of the last n bars."""
    columns = (
        template.format(n=n, frame=f"OVER ({BY_DATE} ROWS {n - 1} PRECEDING)")
        for n in periods
    )
    return f"SELECT symbol, trade_date, {', '.join(columns)} FROM ({CLEAN_BARS})"


def _weighted_average_sql(prefix: str, weight_expr: str) -> str:
    weights = f"[({weight_expr})::DOUBLE FOR j IN range(1, {{n}} + 1)]"
    mean = f"list_inner_product(list_resize(list(adj_close) {{frame}}, {{n}}, 0), {weights}) / list_sum({weights})"
    return _per_bar_sql(
        f"if(row_no >= {{n}} - 1, {mean}, NULL) AS {prefix}_{{n}}", _AVERAGE_PERIODS
    )


def _recursive_cte_sql(
    source_sql: str, first_row: str, seed_expr: str, step_expr: str
) -> str:
    """Return SQL that evaluates a recurrence for each symbol and period ``n`` of ``source_sql``.

    The state starts as ``seed_expr`` at ``first_row``; ``step_expr`` reads the previous state as ``last.state``.
    """
    return f"""
    WITH RECURSIVE source AS MATERIALIZED ({source_sql}), walk AS (
        SELECT symbol, n, row_no, {seed_expr} AS state FROM source WHERE row_no = {first_row}
        UNION ALL
        SELECT source.symbol, source.n, source.row_no, {step_expr}
        FROM walk last JOIN source
        ON source.symbol = last.symbol AND source.n = last.n AND source.row_no = last.row_no + 1)
    SELECT source.*, state FROM source LEFT JOIN walk USING (symbol, n, row_no)"""


def _pivot_by_period_sql(
    source_sql: str, prefix: str, value_expr: str, periods: tuple[int, ...]
) -> str:
    columns = ", ".join(
        f"max({value_expr}) FILTER (n = {n}) AS {prefix}_{n}" for n in periods
    )
    return f"SELECT symbol, trade_date, {columns} FROM ({source_sql}) GROUP BY ALL"


_SERIES_WINDOW = "PARTITION BY symbol, n ORDER BY row_no"
_PRICES = f"""
SELECT symbol, trade_date, row_no, adj_close AS e0, unnest({list(_AVERAGE_PERIODS)}) AS n FROM ({CLEAN_BARS})"""


def _nested_ema_sql(depth: int) -> str:
    """Return SQL for the prices with ``depth`` nested EMAs: ``e1`` of the price, ``e2`` of ``e1``, and so on."""
    if not depth:
        return _PRICES
    source_sql = f"SELECT *, avg(e{depth - 1}) OVER ({_SERIES_WINDOW}) AS seed FROM ({_nested_ema_sql(depth - 1)})"
    step_expr = f"last.state + (e{depth - 1} - last.state) * 2 / (source.n + 1)"
    ema_sql = _recursive_cte_sql(source_sql, f"{depth} * (n - 1)", "seed", step_expr)
    return f"SELECT * EXCLUDE (seed, state), state AS e{depth} FROM ({ema_sql})"


LAG_FEATURES = _per_bar_sql(
    f"lag(adj_close, {{n}}) OVER ({BY_DATE}) AS lag_{{n}}", (*range(1, 11), 20, 50)
)
MOVING_AVERAGES = _weighted_average_sql("ma", "1")
SIMPLE_MOVING_AVERAGES = _weighted_average_sql("sma", "1")
WEIGHTED_MOVING_AVERAGES = _weighted_average_sql("wma", "j")
TRIANGULAR_MOVING_AVERAGES = _weighted_average_sql("trima", "least(j, {n} + 1 - j)")

BOLLINGER_BANDS = _per_bar_sql(
    ", ".join(
        f"if(row_no >= {{n}} - 1, avg(adj_close) {{frame}} + {multiplier} * stddev_pop(adj_close) {{frame}}, NULL)"
        f" AS bb_{band}_{{n}}"
        for band, multiplier in (("upper", 2), ("middle", 0), ("lower", -2))
    ),
    (3, 5, 10),
)

AROON_OSCILLATOR = _per_bar_sql(
    f"""if(row_no >= {{n}},
           100 * (arg_max(row_no, (high_price, row_no)) OVER ({BY_DATE} ROWS {{n}} PRECEDING)
                  - arg_max(row_no, (-low_price, row_no)) OVER ({BY_DATE} ROWS {{n}} PRECEDING)) / {{n}},
           NULL) AS aroon_{{n}}""",
    _TREND_PERIODS,
)

BALANCE_OF_POWER = f"""
SELECT symbol, trade_date,
       if(high_price > low_price, (adj_close - open_price) / (high_price - low_price), 0) AS bop,
       if(high_price > low_price, (close_price - open_price) / (high_price - low_price), 0) AS bop_raw
FROM ({CLEAN_BARS})"""

EXPONENTIAL_MOVING_AVERAGES = _pivot_by_period_sql(
    _nested_ema_sql(1), "ema", "e1", _AVERAGE_PERIODS
)
DOUBLE_EXPONENTIAL_AVERAGES = _pivot_by_period_sql(
    _nested_ema_sql(2), "dema", "2 * e1 - e2", _AVERAGE_PERIODS
)
TRIPLE_EXPONENTIAL_AVERAGES = _pivot_by_period_sql(
    _nested_ema_sql(3), "tema", "3 * e1 - 3 * e2 + e3", _AVERAGE_PERIODS
)
T3_AVERAGES = _pivot_by_period_sql(
    _nested_ema_sql(3), "t3", "if(row_no >= 6 * (n - 1), e3, NULL)", _AVERAGE_PERIODS
)

_EFFICIENCY_RATIO = f"""
SELECT *, coalesce(abs(e0 - lag(e0, n) OVER ({_SERIES_WINDOW}))
                   / nullif(sum(abs(e0 - before)) OVER ({_SERIES_WINDOW} ROWS n - 1 PRECEDING), 0), 1) AS efficiency
FROM (SELECT *, lag(e0) OVER ({_SERIES_WINDOW}) AS before FROM ({_PRICES}))"""
_SMOOTHING_CONSTANT = "pow(efficiency * (2 / 3 - 2 / 31) + 2 / 31, 2)"

ADAPTIVE_MOVING_AVERAGES = _pivot_by_period_sql(
    _recursive_cte_sql(
        _EFFICIENCY_RATIO,
        "n",
        f"before + (e0 - before) * {_SMOOTHING_CONSTANT}",
        f"last.state + (e0 - last.state) * {_SMOOTHING_CONSTANT}",
    ),
    "kama",
    "state",
    _AVERAGE_PERIODS,
)

_DIRECTIONAL_MOVEMENT = f"""
SELECT symbol, trade_date, row_no, unnest({list(_TREND_PERIODS)}) AS n,
       if(up > 0 AND up > down, up, 0) AS plus, if(down > 0 AND down > up, down, 0) AS minus,
       if(row_no > 0, greatest(high_price - low_price, abs(high_price - close), abs(low_price - close)), 0) AS span
FROM (SELECT *, high_price - lag(high_price) OVER series AS up, lag(low_price) OVER series - low_price AS down,
             lag(adj_close) OVER series AS close
      FROM ({CLEAN_BARS}) WINDOW series AS ({BY_DATE}))"""
_DX_COMPONENTS = ("plus", "minus", "span")
_OVER_PRECEDING_ROWS = (
    f"OVER ({_SERIES_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
)
_WILDER_SUMS = _recursive_cte_sql(
    f"SELECT *, {', '.join(f'sum({column}) {_OVER_PRECEDING_ROWS} AS {column}_sum' for column in _DX_COMPONENTS)} FROM ({_DIRECTIONAL_MOVEMENT})",
    "n",
    f"[{', '.join(f'{column}_sum - {column}_sum / n + {column}' for column in _DX_COMPONENTS)}]",
    f"[{', '.join(f'state[{i}] - state[{i}] / source.n + {column}' for i, column in enumerate(_DX_COMPONENTS, 1))}]",
)
_DX_EXPR = "if(state[3] != 0 AND state[1] + state[2] != 0, 100 * abs(state[1] - state[2]) / (state[1] + state[2]), NULL)"

DIRECTIONAL_INDEX = _pivot_by_period_sql(
    f"SELECT *, last_value({_DX_EXPR} IGNORE NULLS) OVER ({_SERIES_WINDOW}) AS dx FROM ({_WILDER_SUMS})",
    "dx",
    "if(row_no >= n, coalesce(dx, 0), NULL)",
    _TREND_PERIODS,
)
