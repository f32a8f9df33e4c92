"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame

from cardsieve.functions.sql_text import aliased_columns
from cardsieve.llm.corpus import store
from cardsieve.operators.joins import lookup_join


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each ``doc_id`` to the smallest id in its component, given edges ``(a, b)``.

    That ``component_id`` has no row of its own. The number of iterations is logarithmic in the
    size of the largest component, and each iteration is materialized.
    """
    directed = pairs.filter("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS parent"
    )
    edges = store(directed.distinct())
    # No step adds edges, so the initial count is an upper bound.
    max_edges = edges.count()
    while not _is_star_forest(edges):
        large_star = _with_min_parent(edges, "parent", max_edges)
        edges = store(
            large_star.selectExpr("node", "coalesce(lowest, parent) AS parent")
        )
        small_star = _with_min_parent(edges, "node", max_edges)
        relinked = small_star.selectExpr(
            "if(parent = lowest, node, parent) AS node", "lowest AS parent"
        )
        edges = store(relinked.distinct())
    return edges.selectExpr("node AS doc_id", "parent AS component_id")


def _with_min_parent(edges: DataFrame, endpoint: str, max_edges: int) -> DataFrame:
    """Add the minimum parent of each edge's ``endpoint`` as ``lowest``, or null if it has none."""
    min_parents = (
        edges.groupBy("node")
        .agg(*aliased_columns(lowest="min(parent)"))
        .toDF(endpoint, "lowest")
    )
    other_endpoint = "node" if endpoint == "parent" else "parent"
    return lookup_join(edges, min_parents, endpoint, other_endpoint, max_edges, "left")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has degree 1."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (id, has_parent)"
    )
    degrees = endpoints.groupBy("id").agg(
        *aliased_columns(degree="count(*)", has_parent="any(has_parent)")
    )
    return degrees.filter("has_parent AND degree > 1").count() == 0
