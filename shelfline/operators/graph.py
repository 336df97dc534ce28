"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.operators.relational import lookup
from shelfline.sources.folders import ScratchWorkspace


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its component's ``root`` (minimum), given edges ``(high, low)``, ``high > low``.

    Long paths converge in a logarithmic number of iterations, and the edge count never grows. A node's
    neighbours are only aggregated to their minimum, never collected, so high-degree nodes are safe.
    Each iteration is checkpointed, replacing the previous checkpoint, to truncate the lineage.
    """
    workspace = ScratchWorkspace(edges.sparkSession, "components")
    edges = workspace.store(edges.distinct(), "edges")
    while not _is_star_forest(edges):
        previous_workspace = workspace
        workspace = ScratchWorkspace(edges.sparkSession, "components")
        edges = workspace.store(_small_star(_large_star(edges)), "edges")
        previous_workspace.close()
    return edges.selectExpr("high AS node", "low AS root")


def _min_neighbours(edges: DataFrame, key: str) -> DataFrame:
    return (
        edges.groupBy(F.col("high").alias("node"))
        .agg(F.min("low").alias("lowest"))
        .withColumnRenamed("node", key)
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood."""
    return lookup(edges, _min_neighbours(edges, "low"), ["low"]).selectExpr(
        "high", "coalesce(lowest, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    return (
        lookup(edges, _min_neighbours(edges, "high"), ["high"])
        .selectExpr("IF(low = lowest, high, low) AS high", "lowest AS low")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr(
        "stack(2, high, true, low, false) AS (node, has_lower)"
    )
    nodes = endpoints.groupBy("node").agg(
        F.count("*").alias("degree"), F.bool_or("has_lower").alias("has_lower")
    )
    return nodes.filter("has_lower AND degree > 1").isEmpty()
