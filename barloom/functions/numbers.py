"""SQL expressions for doubles: literals, missing values, safe division, decimal commas and deterministic sampling."""

import math
from collections.abc import Iterable

# Tolerance for equality comparisons of computed scores and returns.
TOLERANCE = 1e-9

# Enough optional decimal places to represent the smallest double.
_PLAIN_DECIMAL_FORMAT = "0.0" + "#" * 339


def double_literal(value: float) -> str:
    """Build a double literal. Spark SQL would parse a bare ``1.5`` as a decimal."""
    return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"


def double_array_literal(values: Iterable[float]) -> str:
    """Build an array literal of doubles."""
    return array_expr(double_literal(value) for value in values)


def array_expr(exprs: Iterable[str]) -> str:
    """Build an array from the given SQL expressions."""
    return f"array({', '.join(exprs)})"


def is_finite(value: str) -> str:
    """Check whether a value is finite. Null, NaN and infinities evaluate to false, never null."""
    return f"({value} IS NOT NULL AND abs({value}) < double('inf'))"


def all_finite(values: str, length: str | int) -> str:
    """Check whether an array has exactly ``length`` elements, all finite."""
    return f"(array_size({values}) <=> {length} AND forall({values}, v -> {is_finite('v')}))"


def nan_to_null(value: str) -> str:
    """Replace NaN with null, since Spark sorts NaN above every number."""
    return f"nanvl({value}, NULL)"


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide two values, returning 0 if the denominator is zero or either value is null."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def total(values: str, zero: str = "0D") -> str:
    """Sum an array. ``zero`` determines the result type."""
    return f"aggregate({values}, {zero}, (subtotal, term) -> subtotal + term)"


def argmax(values: str) -> str:
    """Find the 1-based index of an array's maximum, taking the first on ties."""
    return f"int(array_position({values}, array_max({values})))"


def parse_decimal_comma(text: str) -> str:
    """Parse a string with a decimal comma as a double; null if it is not numeric."""
    return f"try_cast(replace({text}, ',', '.') AS double)"


def format_decimal_comma(value: str) -> str:
    """Format a double with a decimal comma and no exponent. The result round-trips to the same double."""
    has_exponent = f"{is_finite(value)} AND {value} != 0 AND (abs({value}) < 1e-3 OR abs({value}) >= 1e7)"
    formatted = f"if({has_exponent}, format_number({value}, '{_PLAIN_DECIMAL_FORMAT}'), string({value}))"
    return f"replace({formatted}, '.', ',')"


def draw(n_choices: str | int, seed: int, row_key: Iterable[str]) -> str:
    """Sample a uniform integer from 0 to ``n_choices - 1`` by hashing the seed and row key.

    Unlike ``rand()``, the result is deterministic across task retries, row ordering and partitioning.
    """
    return f"int(pmod(xxhash64({int(seed)}, {', '.join(row_key)}), {n_choices}))"
