"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators.sizing import materialize


def _downward(edges: DataFrame) -> DataFrame:
    return edges.filter("a <> b").selectExpr("greatest(a, b) AS a", "least(a, b) AS b").distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Links every larger neighbour of a node to the node's least neighbour."""
    both = edges.unionByName(edges.selectExpr("b AS a", "a AS b"))
    least = both.groupBy("a").agg(F.min("b").alias("least")).selectExpr("a", "least(a, least) AS least")
    return _downward(both.join(least, "a").filter("b > a").selectExpr("b AS a", "least AS b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Links a node and its smaller neighbours to the least of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    joined = edges.join(least, "a").selectExpr("explode(array(a, b)) AS a", "least AS b")
    return _downward(joined)


def _only_stars(edges: DataFrame) -> bool:
    """Whether every node is either a centre or linked to one centre and nothing else."""
    ends = edges.selectExpr("a AS node", "1 AS outer", "0 AS centre").unionByName(edges.selectExpr("b AS node", "0 AS outer", "1 AS centre"))
    roles = ends.groupBy("node").agg(F.sum("outer").alias("outer"), F.max("centre").alias("centre"))
    return roles.filter("outer > 1 OR outer + centre > 1").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``a``, ``b``, both long); the least node names a component.

    Alternates two star-forming steps until only stars are left. The number of rounds grows
    with the logarithm of the graph's size. Each round is written to the shared folder; no
    edge reaches the driver, and no task needs all neighbours of a node at once.
    """
    stars = materialize(_downward(edges), "edges")
    while not _only_stars(stars):
        stars = materialize(_small_star(_large_star(stars)), "edges")
    nodes = stars.selectExpr("a AS node", "b AS component")
    return nodes.unionByName(stars.selectExpr("b AS node", "b AS component").distinct())
