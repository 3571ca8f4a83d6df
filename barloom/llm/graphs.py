"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame

from barloom.llm.corpus import checkpoint_rows
from barloom.operators.relational import aggregate, with_aggregates


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest id in its component, given numeric edges (``a``, ``b``).

    Roots have no row of their own. The iteration count is logarithmic in the longest path, and each iteration is
    checkpointed to shared storage. The edges of a high-degree node are never collected in a single task.
    """
    edges = input_edges.filter("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
    while not _is_star_forest(edges := checkpoint_rows(edges.distinct(), "components")):
        edges = _small_star_step(_large_star_step(edges))
    return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, root, root, node) AS (node, other)")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    degrees = aggregate(
        _symmetrize_edges(edges), ["node"], "count(*) AS degree", "min(other) AS lowest"
    )
    return degrees.filter("lowest < node AND degree > 1").count() == 0


def _large_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    with_min = with_aggregates(
        _symmetrize_edges(edges), ["node"], ["other"], "min(other) AS lowest"
    )
    return with_min.filter("other > node").selectExpr(
        "other AS node", "least(lowest, node) AS root"
    )


def _small_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    with_min = with_aggregates(edges, ["node"], ["root"], "min(root) AS lowest")
    return with_min.selectExpr(
        "IF(root = lowest, node, root) AS node", "lowest AS root"
    )
