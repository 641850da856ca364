"""A Merkle tree over a table's rows, with a proof for every row.

The rows of each part of the table (say, of each language) form a tree, and the tops of these
trees form one more. A proof lists the digests beside the way from a row up to the root.
Proofs are found by pointer jumping: every node starts with its own siblings and a pointer to
the node above. A self-join replaces the pointer by that of the node it points to and appends
that node's siblings, so each join doubles the distance, and few joins reach the root.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators.ordering import position_within
from tarmac.operators.sizing import join_small, materialize

# Nodes that become one node of the next level.
FAN = 8

# The node above a run. The top of a part's tree is a leaf of the tree over all parts, tree -1.
_ABOVE = "IF(n = 1 AND tree >= 0, struct(-1L AS tree, 0 AS level, tree AS pos), struct(tree, level, pos))"
_BESIDE = f"struct(array_join(slice(children, 1, {{0}}), '') AS left, array_join(slice(children, {{0}} + 2, {FAN}), '') AS right)"


def record_digest(columns: Sequence[str]) -> str:
    """SQL for the SHA-256 of a record in lower-case hex.

    Each value counts as its length in bytes of UTF-8, a colon and the value, so that moving
    text from one column to the next changes the digest. A null counts as ``-``.
    """
    value = "coalesce(concat(CAST(octet_length(CAST(`{0}` AS STRING)) AS STRING), ':', CAST(`{0}` AS STRING)), '-')"
    return f"sha2(concat({', '.join(value.format(c) for c in columns)}), 256)"


def folded(digest: str, path: str = "path") -> str:
    """SQL for the root that a row's digest leads to along its path."""
    return f"aggregate({path}, {digest}, (below, beside) -> sha2(concat(beside.left, below, beside.right), 256))"


def proof_digest(path: str = "path") -> str:
    """SQL for one SHA-256 over all digests of a path, from the row up and from left to right."""
    return f"sha2(array_join(transform({path}, beside -> concat(beside.left, beside.right)), ''), 256)"


def _levels(nodes: DataFrame, largest: int) -> list[DataFrame]:
    """The levels above ``nodes`` (``tree, n, pos, digest``; n: nodes of the tree on this level).

    A row is a node with the digests of its ``children``. A level has an eighth of the nodes of
    the one below, and a tree ends once one node is left.
    """
    levels: list[DataFrame] = []
    while largest > 1:
        runs = (
            nodes.filter("n > 1")
            .selectExpr("tree", f"(n + {FAN - 1}) div {FAN} AS n", f"pos div {FAN} AS pos", "struct(pos AS at, digest) AS child")
            .groupBy("tree", "n", "pos")
            .agg(F.expr("transform(array_sort(collect_list(child)), c -> c.digest)").alias("children"))
        )
        digest = "sha2(array_join(children, ''), 256) AS digest"
        nodes = materialize(runs.selectExpr("tree", f"{len(levels) + 1} AS level", "n", "pos", "children", digest), "tree-level")
        levels.append(nodes)
        largest = -(-largest // FAN)
    return levels


def _ways_up(levels: list[DataFrame], depth: int) -> DataFrame:
    """``node, path`` for every node below the root among the children of ``levels``."""
    beside = _BESIDE.format("i")
    hops = reduce(DataFrame.unionByName, levels).selectExpr(
        "tree", "level", "pos", "children", f"{_ABOVE} AS above", "posexplode(children) AS (i, child)"
    ).selectExpr(f"struct(tree, level - 1 AS level, pos * {FAN} + i AS pos) AS node", "above", f"array({beside}) AS path")
    hops, reach = materialize(hops, "tree-hops"), 1
    while reach < depth:
        joined = hops.alias("a").join(hops.alias("b"), F.col("a.above") == F.col("b.node"), "left")
        hops = joined.selectExpr("a.node", "b.above", "IF(b.path IS NULL, a.path, concat(a.path, b.path)) AS path")
        hops, reach = materialize(hops, "tree-hops"), 2 * reach
    return hops.select("node", "path")


def merkle_proofs(rows: DataFrame, part: str, order: str, digest: str = "leaf") -> DataFrame:
    """Adds ``subroot``, ``root`` and ``path`` to every row; its ``digest`` column is its leaf.

    The leaves of a part ascend by ``order``. While a tree has several nodes, every eight
    neighbours become the SHA-256 of their digests; the last run may be shorter. What is left is
    the part's ``subroot``; the subroots, ordered by ``part``, become the ``root`` in the same way.
    ``path`` holds per level the digests to the ``left`` and to the ``right`` (see ``folded``).

    Nulls come first in either order, and a null part is a part of its own. Rows that tie are
    ordered by their digests. Columns of ``rows`` with the three new names are replaced. An empty
    table gives an empty one. Every row needs a digest.
    """
    kept = [f"row.`{c}`" for c in rows.columns if c not in ("subroot", "root", "path")]
    named = rows.select(F.struct("*").alias("row"), F.col(part).alias("part"), F.col(order).alias("place"), F.col(digest).alias("digest"))
    placed = position_within(named, ["part"], ["place", "digest"], "pos")
    sizes = materialize(placed.groupBy("part").agg(F.max("pos").alias("n")), "tree-sizes")
    n_parts, largest = sizes.agg(F.count("n"), F.coalesce(F.max("n"), F.lit(0))).first()
    trees = materialize(position_within(sizes, [], ["part"], "tree"), "trees")
    leaves = join_small(placed, trees, ["part"], null_safe_keys=["part"]).selectExpr("row", "digest", "tree - 1 AS tree", "n", "pos - 1 AS pos")

    lower = _levels(leaves, largest)
    tops = reduce(DataFrame.unionByName, [d.filter("n = 1").select("tree", "digest") for d in (leaves, *lower)])
    tops = materialize(tops, "subroots")
    upper = _levels(tops.selectExpr("-1L AS tree", f"{n_parts}L AS n", "tree AS pos", "digest"), n_parts)
    root = (upper[-1] if upper else tops).select("digest").first()

    # Seven of eight nodes are leaves. They wait until the nodes above them have reached the root.
    lone = leaves.filter("n = 1").selectExpr("tree", "0L AS pos", "CAST(NULL AS ARRAY<STRING>) AS children", "struct(-1L AS tree, 0 AS level, tree AS pos) AS above")
    runs = reduce(DataFrame.unionByName, [lone, *(d.selectExpr("tree", "pos", "children", f"{_ABOVE} AS above") for d in lower[:1])])
    if higher := [*lower[1:], *upper]:
        runs = runs.join(_ways_up(higher, len(higher)), F.col("above") == F.col("node"), "left")
    else:
        runs = runs.withColumn("path", F.expr("CAST(NULL AS ARRAY<STRUCT<left: STRING, right: STRING>>)"))
    runs = join_small(runs.selectExpr("tree", "pos AS run", "children", "path AS rest"), tops.withColumnRenamed("digest", "subroot"), ["tree"])
    own = f"IF(children IS NULL, array(), array({_BESIDE.format(f'CAST(pos % {FAN} AS INT)')}))"
    return leaves.withColumn("run", F.expr(f"pos div {FAN}")).join(runs, ["tree", "run"]).select(
        *kept, "subroot", F.lit(root and root[0]).cast("string").alias("root"), F.expr(f"concat({own}, coalesce(rest, array()))").alias("path")
    )
