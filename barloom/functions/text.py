"""SQL expressions for strings: literals, regex matching, path-safe encoding and model run keys."""

from collections.abc import Mapping, Sequence

from barloom.functions.numbers import array_expr


def quoted(text: str) -> str:
    """Build an escaped SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def lookup(text: str, mapping: Mapping[str, str | int]) -> str:
    """Build a CASE expression that maps ``text`` to its SQL value in ``mapping``; null for unknown keys."""
    return f"CASE {text} {' '.join(f'WHEN {quoted(key)} THEN {value}' for key, value in mapping.items())} END"


def full_match(text: str, pattern: str) -> str:
    """Check whether the entire string matches. Avoids ``$``, which would accept a trailing newline."""
    anchored = rf"\A(?:{pattern})\z"
    return f"({text} RLIKE {quoted(anchored)})"


def strip_csv_extension(name: str) -> str:
    """Strip the ``.csv`` extension from a name; null if it does not have that extension."""
    return f"if(endswith({name}, '.csv'), left({name}, length({name}) - 4), NULL)"


def encode_path_name(text: str) -> str:
    """Encode a string as a directory name that is safe for file systems, globs and partition discovery.

    Uses URL encoding with ``~`` in place of ``%``. Ordinary tickers such as ``BRK.B`` are unchanged.
    """
    encoded = f"replace(replace(replace(url_encode({text}), '%', '~'), '*', '~2A'), '_', '~5F')"
    return f"if({text} = '', '~', {encoded})"


def decode_path_name(name: str) -> str:
    """Decode a directory name produced by :func:`encode_path_name`."""
    return f"if({name} = '~', '', try_url_decode(replace({name}, '~', '%')))"


def params_literal(params: Mapping[str, str]) -> str:
    """Build a literal that matches the schema of the ``params`` columns."""
    return array_expr(
        f"struct({quoted(n)} AS param_name, {quoted(v)} AS setting)"
        for n, v in params.items()
    )


def model_columns(
    model_name: str,
    stages: Sequence[str],
    params: Mapping[str, str],
    fold_scheme: str | None = None,
) -> list[str]:
    """Build the columns that, along with symbol and target, define a model's configuration."""
    return [
        f"{quoted(model_name)} AS model_name",
        f"cast({array_expr(map(quoted, stages))} AS array<string>) AS stages",
        f"{params_literal(params)} AS params",
        f"string({'NULL' if fold_scheme is None else quoted(fold_scheme)}) AS fold_scheme",
    ]


def run_key(*extra_columns: str) -> str:
    """Hash a row's model configuration and any ``extra_columns`` into a SHA-256 hex key.

    ``params`` is deduplicated and sorted, and null arrays are treated as empty. Serializing to JSON
    distinguishes nulls from strings and preserves the boundaries between adjacent values.
    """
    params = "sort_array(array_distinct(transform(params, param -> to_json(param))))"
    fields = [
        "symbol",
        "target_name",
        "model_name",
        "fold_scheme",
        "coalesce(stages, array()) AS stages",
        f"coalesce({params}, array()) AS params",
        *extra_columns,
    ]
    return f"sha2(to_json(struct({', '.join(fields)}), map('ignoreNullFields', 'false')), 256)"
