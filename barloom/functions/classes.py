"""SQL expressions for return classes: bucketing, interval labels, one-hot encoding and lookups by target name."""

from collections.abc import Callable, Sequence

from barloom.functions.numbers import array_expr, double_literal, double_array_literal
from barloom.functions.text import lookup
from barloom.spec import Target


def bucketize(value: str, edges: Sequence[float]) -> str:
    """Assign a value to a 1-based, right-closed bucket using fixed edges; null if out of range."""
    branches = " ".join(
        f"WHEN {value} <= {double_literal(edge)} THEN {i}"
        for i, edge in enumerate(edges[1:], 1)
    )
    return f"CASE WHEN {value} <= {double_literal(edges[0])} THEN NULL {branches} END"


def bucketize_dynamic(value: str, edges: str) -> str:
    """Assign a value to a bucket as in :func:`bucketize`, using per-row edges."""
    in_range = f"{value} > get({edges}, 0) AND {value} <= try_element_at({edges}, -1)"
    return f"if({in_range}, size(filter({edges}, edge -> edge < {value})), NULL)"


def format_interval(edges: str, class_no: str) -> str:
    """Format a class's interval as a label, such as ``[-1.5%, 1.5%]``."""
    low, high = (
        _format_edge(f"get({edges}, {position})")
        for position in (f"{class_no} - 1", class_no)
    )
    return f"concat('[', {low}, '%, ', {high}, '%]')"


def _format_edge(edge: str) -> str:
    return f"regexp_replace(replace(string({edge}), 'Infinity', 'inf'), '[.]0$', '')"


def one_hot(class_no: str, n_classes: int) -> str:
    """One-hot encode a 1-based class number as an array."""
    return array_expr(f"int({class_no} = {i})" for i in range(1, n_classes + 1))


def case_by_target(
    targets: Sequence[Target], value_fn: Callable[[Target], str | int]
) -> str:
    """Build a CASE expression that maps ``target_name`` to ``value_fn(target)``; null for unknown targets."""
    return lookup("target_name", {target.name: value_fn(target) for target in targets})


def target_class_count(targets: Sequence[Target]) -> str:
    """Look up the number of classes for the row's ``target_name``."""
    return case_by_target(targets, lambda target: target.n_classes)


def target_class_edges(targets: Sequence[Target]) -> str:
    """Look up the class edges for the row's ``target_name``."""
    return case_by_target(targets, lambda target: double_array_literal(target.edges))


def explode_targets(
    targets: Sequence[Target], **fields: Callable[[Target], str]
) -> str:
    """Build a SQL generator that emits one row per target, with ``target_name`` and the given fields."""

    def build_struct(target: Target) -> str:
        values = [
            f"'{target.name}' AS target_name",
            *(f"{fn(target)} AS {name}" for name, fn in fields.items()),
        ]
        return f"struct({', '.join(values)})"

    return f"inline({array_expr(build_struct(target) for target in targets)})"
