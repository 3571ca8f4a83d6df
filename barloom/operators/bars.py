"""Deduplicate and validate the raw feed, reducing all fetched versions to one valid bar per symbol and day."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.numbers import is_finite, nan_to_null
from barloom.functions.series import date_literal, ordered_window, row_index
from barloom.operators.relational import aggregate, filter_by_keys, hint_shuffle_join
from barloom.spec import BAR_KEY, BAR_NUMBERS

IS_COMPLETE = " AND ".join(is_finite(column) for column in BAR_NUMBERS)
IS_VALID = f"({IS_COMPLETE} AND adj_close > 0)"
NUMBERS_WITHOUT_NAN = [f"{nan_to_null(column)} AS {column}" for column in BAR_NUMBERS]


def latest_versions(versions: DataFrame, *more: str) -> DataFrame:
    """Return the latest version of each bar, valid or not, plus any aggregates over its versions given in ``more``.

    Grouping by symbol and day, with map-side partial aggregation, avoids skew from frequently refetched
    symbols. After this step, each series has at most one row per date.
    """
    latest_exprs = [
        f"max_by({column}, fetched_at) AS {column}" for column in BAR_NUMBERS
    ]
    return aggregate(
        versions, BAR_KEY, *latest_exprs, "max(fetched_at) AS fetched_at", *more
    )


def validate_bars(versions: DataFrame, *more: str) -> DataFrame:
    """Return the latest version of each bar with a rejection ``reason``, which is null for valid bars."""
    flag_exprs = (f"max_by({IS_COMPLETE}, fetched_at) AS _complete",)
    reason_expr = "CASE WHEN NOT _complete THEN 'missing_number' WHEN adj_close <= 0 THEN 'bad_price' END"
    return latest_versions(versions, *flag_exprs, *more).selectExpr(
        "* EXCEPT (_complete)", f"{reason_expr} AS reason"
    )


def get_valid_bars(versions: DataFrame) -> DataFrame:
    """Return the bars whose latest version is valid, without falling back to older versions."""
    return (
        validate_bars(versions)
        .filter("reason IS NULL")
        .selectExpr(*BAR_KEY, *BAR_NUMBERS)
    )


def with_row_number(bars: DataFrame) -> DataFrame:
    """Add ``row_no``, each bar's index within its symbol's series."""
    return bars.selectExpr(*BAR_KEY, f"{row_index()} AS row_no", *BAR_NUMBERS)


def get_earliest_bars(bars: DataFrame, n_bars: int) -> DataFrame:
    """Return each symbol's first bars. Filtering directly on the rank lets Spark drop the rest before the shuffle."""
    ranked = bars.selectExpr("*", f"row_number() {ordered_window()} AS place").filter(
        f"place <= {int(n_bars)}"
    )
    return ranked.selectExpr(*BAR_KEY, "place - 1 AS row_no", *BAR_NUMBERS)


def filter_by_symbols(df: DataFrame, symbols: Sequence[str] | None) -> DataFrame:
    """Filter to the given symbols, or return all rows if ``symbols`` is ``None``."""
    if isinstance(symbols, str):
        raise TypeError(f"symbols must be a list, such as [{symbols!r}]")
    return df if symbols is None else df.filter(F.col("symbol").isin(list(symbols)))


def filter_by_date_range(
    df: DataFrame, start: date | str | None, end: date | str | None
) -> DataFrame:
    """Filter to trade dates from ``start`` through ``end``, inclusive. Either bound may be ``None``."""
    predicates = [
        f"trade_date {op} {date_literal(bound)}"
        for op, bound in ((">=", start), ("<=", end))
        if bound
    ]
    return df.filter(" AND ".join(predicates)) if predicates else df


def filter_to_batch_date_range(df: DataFrame, batch: DataFrame) -> DataFrame:
    """Filter to the date range of ``batch``. Predicate pushdown lets the scan skip older row groups."""
    return filter_by_date_range(
        df, *batch.selectExpr("min(trade_date)", "max(trade_date)").first()
    )


def get_upserts(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the incoming bars that are new or at least as recent as the stored version.

    Both inputs must have one row per symbol and day. ``outcome`` is ``inserted`` or ``replaced``. Only keys and
    timestamps are read from ``stored``. ``incoming`` is read more than once and should be cached.
    """
    stored_timestamps = stored.selectExpr(*BAR_KEY, "fetched_at AS stored_at")
    joined = incoming.join(
        hint_shuffle_join(filter_by_keys(stored_timestamps, incoming.select(*BAR_KEY))),
        list(BAR_KEY),
        "left",
    )
    return joined.filter("stored_at IS NULL OR fetched_at >= stored_at").selectExpr(
        *BAR_KEY,
        *BAR_NUMBERS,
        "fetched_at",
        "if(stored_at IS NULL, 'inserted', 'replaced') AS outcome",
    )


def compute_coverage(
    bars: DataFrame, warmup_days: int = 732, trade_days: int = 20
) -> DataFrame:
    """Compute each symbol's date range and the start dates that leave enough data for warm-up and one trade."""
    date_ranges = aggregate(
        bars,
        ["symbol"],
        "count(*) AS n_bars",
        "min(trade_date) AS first_date",
        "max(trade_date) AS last_date",
    )
    return date_ranges.selectExpr(
        "*",
        f"date_add(first_date, {warmup_days}) AS earliest_start",
        f"date_sub(last_date, {trade_days}) AS latest_start",
    ).selectExpr("*", "earliest_start <= latest_start AS usable")


def build_quality_report(versions: DataFrame) -> DataFrame:
    """Report data quality per symbol, counting raw rows as duplicate, superseded, incomplete, bad-price or clean."""
    deduplicated = aggregate(
        versions,
        [*BAR_KEY, "fetched_at"],
        "count(*) AS n_copies",
        *(f"first({column}) AS {column}" for column in BAR_NUMBERS),
    )
    daily_bars = validate_bars(
        deduplicated, "sum(n_copies) AS n_rows", "count(*) AS n_versions"
    )
    gaps = daily_bars.selectExpr(
        "*",
        f"datediff(trade_date, lag(trade_date) {ordered_window(['symbol', 'reason'])}) AS gap",
    )
    return aggregate(
        gaps,
        ["symbol"],
        "sum(n_rows) AS n_rows",
        "sum(n_rows - n_versions) AS n_repeats",
        "sum(n_versions - 1) AS n_superseded",
        "count_if(reason = 'missing_number') AS n_missing",
        "count_if(reason = 'bad_price') AS n_bad_price",
        "count_if(reason IS NULL) AS n_clean",
        "count_if(reason IS NULL AND high_price < low_price) AS n_inverted",
        "max(if(reason IS NULL, gap, NULL)) AS longest_gap_days",
    )
