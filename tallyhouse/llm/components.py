"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is an aggregation and a join, so adjacency lists are never collected. The edge count never
grows, and a path graph converges in roughly logarithmically many iterations. Every iteration is
materialized, so losing an executor recomputes at most one iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import skew_safe_join
from tallyhouse.storage import materialize, materialize_with_count


def _min_neighbours(edges: DataFrame, key: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(key)).agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = skew_safe_join(edges, _min_neighbours(edges, "low"), ["low"])
    return joined.selectExpr("high", "coalesce(least, low) AS low").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined = skew_safe_join(edges, _min_neighbours(edges, "high"), ["high"])
    return joined.selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_leaf)")
    degrees = endpoints.groupBy("node").agg(
        F.expr("count(*) > 1 AND any(is_leaf) AS unsettled")
    )
    return degrees.where("unsettled").count() == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for undirected edges given as two columns of one orderable type.

    Each component is labelled with its minimum node, which is omitted from the output. Self-loops,
    duplicate edges and edges with a null endpoint are ignored.
    """
    valid_edges = edges.toDF("a", "b").where("a != b")
    current_edges, n_edges = materialize_with_count(
        valid_edges.selectExpr(
            "greatest(a, b) AS high", "least(a, b) AS low"
        ).distinct()
    )
    while n_edges and not _has_converged(current_edges):
        current_edges = materialize(_small_star(_large_star(current_edges)))
    return current_edges.selectExpr("high AS node", "low AS component")
