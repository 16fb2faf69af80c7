"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from innpick.operators.grouping import GROUP_ROWS, join_group_stats, compute_group_stats
from innpick.session import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` has non-null columns ``a`` and ``b`` of any sortable type. Each iteration redirects
    edges to smaller nodes without adding any, and the iteration count is logarithmic in the longest
    path. A node's edges are only aggregated or spread across tasks, never collected in one task.
    """
    directed = edges.filter("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
    current_edges = checkpointed(directed.distinct())
    while not _is_star_forest(current_edges):
        current_edges = checkpointed(_small_star(_large_star(current_edges)))
    return current_edges


def _aggregate_neighbours(edges: DataFrame) -> DataFrame:
    """Compute each node's degree and ``lowest`` smaller neighbour, if any, keyed by ``root``."""
    endpoints = edges.selectExpr("stack(2, node, root, root, NULL) AS (root, lower)")
    return compute_group_stats(endpoints, ["root"], {"lowest": "min(lower)"})


def _is_star_forest(edges: DataFrame) -> bool:
    return (
        _aggregate_neighbours(edges)
        .filter(f"lowest IS NOT NULL AND {GROUP_ROWS} > 1")
        .count()
        == 0
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined = join_group_stats(edges, _aggregate_neighbours(edges), ["root"], "node")
    return joined.selectExpr("node", "coalesce(lowest, root) AS root").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = compute_group_stats(edges, ["node"], {"lowest": "min(root)"})
    joined = join_group_stats(edges, min_neighbours, ["node"], "root")
    return joined.selectExpr(
        "IF(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()
