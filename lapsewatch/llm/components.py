"""Compute connected components of a document id graph by iterative hooking and pointer jumping."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.llm.staging import stored
from lapsewatch.operators.joins import split_join


def _deduplicate_edges(pairs: DataFrame) -> DataFrame:
    edges = pairs.toDF("one", "other").filter("one != other")
    return stored(
        edges.selectExpr(
            "greatest(one, other) AS high", "least(one, other) AS low"
        ).distinct()
    )


def _find_internal_node_parents(edges: DataFrame) -> DataFrame:
    """Return each non-root, non-leaf node with its smallest neighbour. If there are none, all components are stars."""
    directed_edges = edges.selectExpr("stack(2, high, low, low, high) AS (node, other)")
    nodes = directed_edges.groupBy("node").agg(
        F.min("other").alias("parent"), F.count("*").alias("n_links")
    )
    return stored(nodes.filter("parent < node AND n_links > 1").drop("n_links"))


def _contract_edges(edges: DataFrame, parents: DataFrame) -> DataFrame:
    """Run one iteration: redirect each node's parent edge to its grandparent, and every other edge to the parents
    of its endpoints. The edge count never grows, and components are preserved.
    """
    with_high_parent = split_join(
        edges, parents.toDF("high", "parent"), ["high"], "left"
    )
    with_both_parents = split_join(
        with_high_parent, parents.toDF("low", "above"), ["low"], "left"
    )
    return _deduplicate_edges(
        with_both_parents.selectExpr(
            "if(parent < low, parent, high)", "nvl(above, low)"
        )
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``component_id`` (the smallest reachable id) for every node except component roots.

    ``edges`` has two id columns, in either order, and may contain duplicates. Every iteration is materialized, and
    the edges of high-degree nodes are always pre-aggregated or salted, so a component of any size is distributed
    across tasks. Leaves, such as exact duplicates, never enter the parent lookup table.
    """
    edges = _deduplicate_edges(edges)
    while not (parents := _find_internal_node_parents(edges)).isEmpty():
        edges = _contract_edges(edges, parents)
    return edges.selectExpr("high AS doc_id", "low AS component_id")
