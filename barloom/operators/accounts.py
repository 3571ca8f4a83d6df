"""Paper trading accounts that execute signals as they arrive, before their outcomes are known.

Each account checkpoints its state after the last evaluated signal (``settled_on``), whose outcome became known on
``known_on``. Later changes cannot affect that checkpoint, so only subsequent signals are replayed.
"""

from pyspark.sql import DataFrame

from barloom.functions.numbers import array_expr, double_literal
from barloom.operators.labels import exit_exprs
from barloom.operators.predictions import compute_outcomes, with_outcomes
from barloom.operators.relational import aggregate, salted_join, hint_shuffle_join
from barloom.operators.trades import STRATEGY_KEY, TradingRules, with_trades

ACCOUNTS_SCHEMA = """model_id bigint, symbol string, n_judged bigint, n_pending bigint, n_hits bigint, n_closed bigint,
    n_open bigint, valued_on date, open_value double, cash double, equity double, settled_on date, known_on date,
    balances array<double>"""


def get_resume_points(
    changed_accounts: DataFrame, rules: TradingRules, capital: float
) -> DataFrame:
    """Return each account's checkpoint if it is still valid, or its initial state otherwise.

    The input must include the dates of each account's earliest ``signal_change`` and ``bar_change``, if any.
    """
    is_checkpoint_valid = "settled_on IS NOT NULL AND nvl(signal_change > settled_on, true) AND nvl(bar_change > known_on, true)"
    defaults = dict.fromkeys(("n_judged", "n_hits", "n_closed"), "0L") | dict.fromkeys(
        ("settled_on", "known_on"), "NULL"
    )
    defaults["balances"] = (
        f"array_repeat({double_literal(capital / rules.lanes)}, {rules.lanes})"
    )
    return changed_accounts.selectExpr(
        *STRATEGY_KEY,
        *(
            f"if({is_checkpoint_valid}, {name}, {value}) AS {name}"
            for name, value in defaults.items()
        ),
    )


def trade_onwards(
    starts: DataFrame, signals: DataFrame, bars: DataFrame, rules: TradingRules
) -> DataFrame:
    """Simulate trades from each resume point for ``signals`` with a matching bar. ``hit`` is null while pending."""
    outcomes = compute_outcomes(bars, [rules.target], exit_exprs(rules.horizon))
    target_signals = signals.filter("predicted IN (1, 2)").selectExpr(
        "*", f"'{rules.target.name}' AS target_name"
    )
    signals_with_state = with_outcomes(target_signals, outcomes, [rules.target]).join(
        hint_shuffle_join(starts), list(STRATEGY_KEY)
    )
    return with_trades(
        signals_with_state,
        STRATEGY_KEY,
        rules,
        earlier_trades="int(n_closed)",
        opening="balances[lane]",
    )


def mark_to_market(
    starts: DataFrame, trades: DataFrame, bars: DataFrame, rules: TradingRules
) -> DataFrame:
    """Build ``ACCOUNTS_SCHEMA`` rows from :func:`trade_onwards`, valuing open trades at the symbol's latest bar."""
    is_evaluated = "hit IS NOT NULL"
    is_open = "hit IS NULL AND lane IS NOT NULL"
    last_proceeds_exprs = (
        f"max_by(proceeds, if({is_evaluated} AND lane = {lane}, trade_no, NULL))"
        for lane in range(rules.lanes)
    )
    updates = aggregate(
        trades,
        STRATEGY_KEY,
        f"count_if({is_evaluated}) AS more_judged",
        "count_if(hit IS NULL) AS n_pending",
        "count_if(hit) AS more_hits",
        f"count_if({is_evaluated} AND lane IS NOT NULL) AS more_closed",
        f"collect_list(lane) FILTER (WHERE {is_open}) AS busy_lanes",
        f"sum(quantity) FILTER (WHERE {is_open}) AS held",
        f"max(trade_date) FILTER (WHERE {is_evaluated}) AS last_judged",
        "max(exit_date) AS last_exit",
        f"{array_expr(last_proceeds_exprs)} AS last_proceeds",
    )
    quotes = aggregate(
        bars,
        ["symbol"],
        "max(trade_date) AS valued_on",
        "max_by(adj_close, trade_date) AS quote",
    )
    joined = salted_join(
        starts.join(hint_shuffle_join(updates), list(STRATEGY_KEY), "left"),
        quotes,
        ["symbol"],
        ["model_id"],
        "left",
    )
    accounts = joined.selectExpr(
        *STRATEGY_KEY,
        "n_judged + nvl(more_judged, 0) AS n_judged",
        "nvl(n_pending, 0) AS n_pending",
        "n_hits + nvl(more_hits, 0) AS n_hits",
        "n_closed + nvl(more_closed, 0) AS n_closed",
        "bigint(nvl(array_size(busy_lanes), 0)) AS n_open",
        "valued_on",
        "nvl(held * quote, 0D) AS open_value",
        "nvl(last_judged, settled_on) AS settled_on",
        "nvl(last_exit, known_on) AS known_on",
        "transform(balances, (before, lane) -> nvl(last_proceeds[lane], before)) AS balances",
        "busy_lanes",
    )
    cash_expr = " + ".join(
        f"if(array_contains(busy_lanes, {lane}), 0D, balances[{lane}])"
        for lane in range(rules.lanes)
    )
    return accounts.selectExpr(
        "* EXCEPT (busy_lanes)",
        f"{cash_expr} AS cash",
        f"{cash_expr} + open_value AS equity",
    )
