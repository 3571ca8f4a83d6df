"""SQL expressions for time series windows and dates.

A series has one row per day, so the size of a window partition is bounded by its date range, regardless of
table size or how often a symbol was fetched.
"""

from collections.abc import Sequence
from datetime import date

SYMBOL_KEYS = ("symbol",)


def ordered_window(keys: Sequence[str] = SYMBOL_KEYS, frame: str = "") -> str:
    """Build a window partitioned by ``keys`` and ordered by ``trade_date``."""
    return f"OVER (PARTITION BY {', '.join(keys)} ORDER BY trade_date {frame})"


def trailing_window(n_rows: int, keys: Sequence[str] = SYMBOL_KEYS) -> str:
    """Build a window over the current row and the ``n_rows - 1`` preceding rows."""
    return ordered_window(keys, f"ROWS {n_rows - 1} PRECEDING")


def partition_window(keys: Sequence[str] = SYMBOL_KEYS) -> str:
    """Build an unordered window partitioned by ``keys``."""
    return f"OVER (PARTITION BY {', '.join(keys)})"


def row_index(keys: Sequence[str] = SYMBOL_KEYS) -> str:
    """Compute a row's 0-based index within its series."""
    return f"(row_number() {ordered_window(keys)} - 1)"


def is_newest(keys: Sequence[str] = SYMBOL_KEYS) -> str:
    """Check whether a row is the latest in its series."""
    return f"(lead(trade_date) {ordered_window(keys)} IS NULL)"


def date_literal(value: date | str) -> str:
    """Build a date literal from a date or an ISO date string."""
    return f"DATE'{date.fromisoformat(str(value))}'"


def subtract_years(start: str, years: int) -> str:
    """Subtract calendar years from a date. 29 February becomes the 28th in non-leap years."""
    return f"add_months({start}, {-12 * years})"


def to_utc_date(timestamp: str) -> str:
    """Convert a timestamp to its UTC date, regardless of the session time zone."""
    seconds = f"unix_seconds({timestamp})"
    return f"date_from_unix_date(int(({seconds} - pmod({seconds}, 86400)) div 86400))"
