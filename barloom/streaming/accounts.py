"""Maintain a paper trading account for each strategy from the combined signal and bar streams."""

from pyspark.sql import DataFrame, SparkSession

from barloom.functions.series import SYMBOL_KEYS
from barloom.operators import accounts
from barloom.operators.backtests import DEFAULT_CAPITAL
from barloom.operators.bars import IS_VALID
from barloom.operators.predictions import filter_by_targets
from barloom.operators.relational import (
    aggregate,
    first_per_key,
    salted_join,
    hint_shuffle_join,
)
from barloom.operators.trades import (
    STRATEGY_KEY,
    TRADE_COLUMNS,
    TradingRules,
    validate_capital,
    build_trade_log,
)
from barloom.session import cached, resolve_output_dir
from barloom.sources.inputs import read_stream
from barloom.sources.tables import KeyedTable
from barloom.spec import BAR_KEY
from barloom.streaming.runner import process_batches, revise, rows_since

_SIGNAL_KEY = (*STRATEGY_KEY, "trade_date")
_SIGNALS_SCHEMA = "model_id bigint, symbol string, trade_date date, predicted int, scored_at timestamp, revised boolean"
_PRICES_SCHEMA = "symbol string, trade_date date, adj_close double, fetched_at timestamp, revised boolean"
_TRADES_SCHEMA = (
    "model_id bigint, symbol string, trade_no int, lane int, status string, "
    + ", ".join(
        f"{name} {'date' if name.endswith('date') else 'double'}"
        for name in TRADE_COLUMNS
    )
)


def stream_paper_accounts(
    spark: SparkSession,
    data_dir: str,
    *,
    signal_feed: DataFrame | str | None = None,
    bar_feed: DataFrame | str | None = None,
    capital: float = DEFAULT_CAPITAL,
    rules: TradingRules = TradingRules(),
    output: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain each strategy's paper account in ``accounts``. Trades open immediately and settle once their outcome is known.

    Each feed is either a streaming DataFrame or a data directory (default ``data_dir``) from which ``predictions``
    or ``daily_bars`` is read. A single query reads both, so either feed may run ahead of the other. The ``trades``
    table marks each trade ``open``, ``closed``, or ``void`` if a revision retracted it. A micro-batch processes only
    the unsettled signals of the affected accounts, unless it revises their history. Changing the capital or the
    number of lanes recomputes all accounts.
    """
    validate_capital(capital)
    output = resolve_output_dir(spark, output, "stream_paper_accounts")
    signals = KeyedTable(
        spark, f"{output}/signals", _SIGNAL_KEY, _SIGNALS_SCHEMA, bucket_by="symbol"
    )
    prices = KeyedTable(
        spark, f"{output}/prices", BAR_KEY, _PRICES_SCHEMA, bucket_by="symbol"
    )
    trades = KeyedTable(
        spark, f"{output}/trades", _SIGNAL_KEY, _TRADES_SCHEMA, bucket_by="symbol"
    )
    accounts_table = KeyedTable(
        spark,
        f"{output}/accounts",
        STRATEGY_KEY,
        accounts.ACCOUNTS_SCHEMA,
        bucket_by="symbol",
    )

    def update_accounts(changed_accounts: DataFrame, batch_name: str | None) -> None:
        """Recompute the changed accounts and upsert them as ``batch_name``, or overwrite the table if it is None."""
        with cached(
            accounts.get_resume_points(changed_accounts, rules, capital)
        ) as resume_points:
            signal_cutoffs = resume_points.selectExpr(
                *STRATEGY_KEY, "settled_on + 1 AS since"
            )
            price_cutoffs = aggregate(
                resume_points,
                SYMBOL_KEYS,
                "if(any(settled_on IS NULL), NULL, min(settled_on)) AS since",
            )
            bars = rows_since(prices, price_cutoffs).filter("adj_close IS NOT NULL")
            unsettled_signals = rows_since(signals, signal_cutoffs).select(
                *_SIGNAL_KEY, "predicted"
            )
            with cached(
                accounts.trade_onwards(resume_points, unsettled_signals, bars, rules)
            ) as simulated_trades:
                trade_log = build_trade_log(simulated_trades, STRATEGY_KEY).selectExpr(
                    "*", "if(exit_date IS NULL, 'open', 'closed') AS status"
                )
                existing_keys = (
                    rows_since(trades, signal_cutoffs)
                    .filter("status != 'void'")
                    .select(*_SIGNAL_KEY)
                )
                trades.upsert(
                    trade_log.join(
                        hint_shuffle_join(existing_keys), list(_SIGNAL_KEY), "full"
                    ).fillna({"status": "void"}),
                    batch_name,
                )
                # Write accounts last so a replayed batch starts from the same state as the first attempt.
                updated_accounts = accounts.mark_to_market(
                    resume_points, simulated_trades, bars, rules
                ).select(*accounts_table.schema.names)
                if batch_name is None or accounts_table.is_new():
                    accounts_table.replace(updated_accounts, config_signature)
                else:
                    accounts_table.upsert(updated_accounts, batch_name)

    def process_batch(batch: DataFrame, batch_name: str) -> None:
        batch_signals = batch.filter("is_signal").select(
            *_SIGNAL_KEY, "predicted", "scored_at"
        )
        batch_prices = batch.filter("NOT is_signal").select(
            *BAR_KEY, "adj_close", "fetched_at"
        )
        new_signals = revise(
            signals, batch_signals, _get_latest_signals, "predicted", batch_name
        )
        new_prices = revise(
            prices, batch_prices, _get_latest_prices, "adj_close", batch_name
        )
        signal_changes = aggregate(
            new_signals, STRATEGY_KEY, "min(trade_date) AS signal_change"
        )
        bar_changes = aggregate(
            new_prices, SYMBOL_KEYS, "min(trade_date) AS bar_change"
        )
        stored_accounts = accounts_table.read(
            near=signal_changes.select("symbol").union(bar_changes.select("symbol"))
        )
        candidate_accounts = stored_accounts.join(
            hint_shuffle_join(signal_changes), list(STRATEGY_KEY), "full"
        )
        account_changes = salted_join(
            candidate_accounts, bar_changes, SYMBOL_KEYS, ["model_id"], "left"
        )
        update_accounts(
            account_changes.filter(
                "signal_change IS NOT NULL OR bar_change IS NOT NULL"
            ),
            batch_name,
        )

    def resolve_feed(feed: DataFrame | str | None, table: str) -> DataFrame:
        return (
            feed
            if isinstance(feed, DataFrame)
            else read_stream(spark, feed or data_dir, table, files_per_batch)
        )

    config_signature = f"{rules.target.name} {float(capital)} {rules.lanes}"
    if accounts_table.edition not in (None, config_signature):
        if accounts_table.edition.split()[0] != rules.target.name:
            raise ValueError(
                f"the accounts in {output} follow other signals than {rules.target.name}"
            )
        update_accounts(
            accounts_table.read().selectExpr(
                "*", "settled_on AS signal_change", "known_on AS bar_change"
            ),
            None,
        )

    combined_stream = _union_signals_and_prices(
        filter_by_targets(resolve_feed(signal_feed, "predictions"), [rules.target]),
        resolve_feed(bar_feed, "daily_bars"),
    )
    process_batches(combined_stream, output, process_batch, interval)
    return (
        accounts_table.read()
        .filter("n_judged + n_pending > 0")
        .drop("settled_on", "known_on", "balances")
    )


def _union_signals_and_prices(predictions: DataFrame, bars: DataFrame) -> DataFrame:
    """Union the required columns of both feeds into one stream. Invalid bars get a null price."""
    signals = predictions.selectExpr(
        "true AS is_signal", *_SIGNAL_KEY, "predicted", "scored_at"
    )
    price_expr = f"if({IS_VALID}, adj_close, NULL) AS adj_close"
    prices = bars.selectExpr("false AS is_signal", *BAR_KEY, price_expr, "fetched_at")
    return signals.unionByName(prices, allowMissingColumns=True)


def _get_latest_signals(logged: DataFrame) -> DataFrame:
    return first_per_key(logged, _SIGNAL_KEY, "scored_at DESC")


def _get_latest_prices(fetched: DataFrame) -> DataFrame:
    return first_per_key(fetched, BAR_KEY, "fetched_at DESC")
