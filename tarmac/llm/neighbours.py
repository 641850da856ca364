"""Near-equal vectors by NN-descent: neighbours of neighbours are likely neighbours.

Every vector keeps a short list of its nearest neighbours. Random projections give the first
lists; then all vectors that meet in the list of a third are compared, and lists keep the best.
A list full of links is saturated: there may be more, so its room doubles with every round.

The lists only have to connect what belongs together. Links join vectors into groups, and an
audit compares some vectors with all others to see whether their links stay inside the groups.
If not, new projections and rounds follow. Inside the groups, all links are then counted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.components import connected_components
from tarmac.operators.sizing import materialize

NEIGHBOURS = 10
ROUNDS = 2
PROJECTIONS = 8
# Vectors that are compared with each other at once.
TILE = 256
# Numbers in the vectors that one call gets.
GROUP_NUMBERS = 1 << 21
AUDITED = 2_000
LEAST_RECALL = 0.98

_DOT = "aggregate(zip_with({0}, {1}, (x, y) -> CAST(x AS DOUBLE) * y), 0D, (total, part) -> total + part)"


def _units(column: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Vectors as rows of length 1, shorter ones padded with zeros, and how many numbers each has."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = np.zeros((len(sizes), sizes.max(initial=1)))
    rows[np.arange(rows.shape[1]) < sizes[:, None]] = values
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True), sizes


def _cosines(rows: np.ndarray, sizes: np.ndarray, a: slice | np.ndarray, b: slice | np.ndarray) -> np.ndarray:
    """Cosines of two sets of rows; vectors of different length have none (-2)."""
    found = rows[a] @ rows[b].T
    if sizes.min() != sizes.max():
        found[sizes[a][:, None] != sizes[b]] = -2
    return found


def _tiles(table: pa.Table) -> tuple[pa.Table, list[tuple[int, int]]]:
    table = table.sort_by("tile")
    tile = table.column("tile").to_numpy()
    edges = [0, *(np.flatnonzero(np.diff(tile)) + 1), len(tile)]
    return table, list(zip(edges, edges[1:]))


def _candidates(tiled: DataFrame, groups: int, room: int, threshold: float) -> DataFrame:
    """Compares all vectors of a tile (``tile, node, least, embedding``) and returns for each the best that beat ``least``."""

    def compare(table: pa.Table) -> pa.Table:
        table, spans = _tiles(table)
        rows, sizes = _units(table.column("embedding"))
        node, least = table.column("node").to_numpy(), table.column("least").to_numpy()
        out = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        for at, to in spans:
            found = _cosines(rows, sizes, slice(at, to), slice(at, to))
            found[(node[at:to, None] == node[at:to]) | (found <= least[at:to, None])] = -2
            if to - at > room:
                np.put_along_axis(found, np.argpartition(-found, room - 1, axis=1)[:, room:], -2, axis=1)
            a, b = np.nonzero(found > -2)
            out.append((node[at + a], node[at + b], found[a, b]))
        return pa.table(dict(zip(("node", "near", "cosine"), map(np.concatenate, zip(*out)))))

    return tiled.groupBy(F.expr(f"pmod(tile, {groups})")).applyInArrow(compare, "node long, near long, cosine double")


def _cut(members: DataFrame, key: str, size: int) -> DataFrame:
    """Adds ``tile`` to the members (``node``) of each key, dealing the members of a large one over many tiles."""
    large = members.groupBy(key).agg(F.count("*").alias("size")).filter(F.col("size") > size)
    salt = f"coalesce(pmod(xxhash64(node, {key}), CAST(ceil(size / {size}) AS BIGINT)), 0)"
    return members.join(large, key, "left").select("node", F.expr(f"xxhash64({key}, {salt})").alias("tile"))


def _projected(nodes: DataFrame, count: int, seed: int) -> DataFrame:
    """``node, tile``: vectors on the same sides of random planes share a tile, in several draws of planes."""
    bits = max(1, min(62, round(math.log2(max(count, 1) / (TILE / 4)))) if count > TILE / 4 else 1)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, _ = _units(batch.column("embedding"))
            planes = np.random.default_rng(seed).standard_normal((rows.shape[1], PROJECTIONS * bits))
            sides = (rows @ planes > 0).reshape(len(rows), PROJECTIONS, bits)
            codes = (sides * (1 << np.arange(bits, dtype=np.int64))).sum(axis=2)
            node = batch.column("node").to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(node, PROJECTIONS)), pa.array(np.tile(np.arange(PROJECTIONS), len(rows))), pa.array(codes.ravel())],
                ["node", "draw", "code"],
            )

    codes = nodes.select("node", "embedding").mapInArrow(project, "node long, draw long, code long")
    return _cut(materialize(codes.selectExpr("node", "xxhash64(draw, code) AS side"), "projections"), "side", TILE)


def _around(lists: DataFrame) -> DataFrame:
    """``node, tile``: all vectors that have the same neighbour, or are neighbours of the same one, share a tile."""
    both = lists.selectExpr("node AS centre", "near AS node").unionByName(lists.selectExpr("near AS centre", "node"))
    return _cut(both.distinct(), "centre", TILE // 4)


def _merged(lists: DataFrame, room: int, threshold: float) -> DataFrame:
    """The best of each list; beyond the usual length, only links stay."""
    best = Window.partitionBy("node").orderBy(F.desc("cosine"), "near")
    ranked = lists.groupBy("node", "near").agg(F.max("cosine").alias("cosine")).withColumn("rank", F.row_number().over(best))
    kept = ranked.filter(F.col("rank") <= room).filter((F.col("rank") <= NEIGHBOURS) | (F.col("cosine") >= threshold))
    return materialize(kept, "neighbours")


def _recall(nodes: DataFrame, groups: DataFrame, threshold: float) -> float:
    """Share of the links of some vectors, found by comparing them with all, that stay in their group."""
    placed = nodes.join(groups, "node", "left").select("node", "embedding", F.coalesce("component", "node").alias("component"))
    asked = placed.orderBy(F.xxhash64("node")).limit(AUDITED).toArrow()
    if not asked.num_rows:
        return 1.0

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, sizes = _units(pa.chunked_array([*asked.column("embedding").chunks, batch.column("embedding").cast(asked.schema.field("embedding").type)]))
            node, component = (np.concatenate([asked.column(c).to_numpy(), batch.column(c).to_numpy(zero_copy_only=False)]) for c in ("node", "component"))
            n = asked.num_rows
            linked = (_cosines(rows, sizes, slice(0, n), slice(n, None)) >= threshold) & (node[:n, None] != node[n:])
            kept = linked & (component[:n, None] == component[n:])
            some = np.flatnonzero(linked.any(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(linked[some].sum(axis=1)), pa.array(kept[some].sum(axis=1))], ["asked", "links", "kept"])

    found = placed.mapInArrow(compare, "asked long, links long, kept long").groupBy("asked").agg((F.sum("kept") / F.sum("links")).alias("share"))
    return found.agg(F.coalesce(F.avg("share"), F.lit(1.0))).first()[0]


def _links_inside(members: DataFrame, groups: int, threshold: float) -> DataFrame:
    """``node, links``: rows linked to each vector of a group, copies of its own left out.

    Vectors within half the allowed angle of a group's first one are all linked to each other, so
    they are counted, not compared. Only the others are compared with the whole group, tile by tile.
    """
    first = members.filter("node = component").select("component", F.col("embedding").alias("first"))
    cosine = f"{_DOT.format('embedding', 'first')} / sqrt({_DOT.format('embedding', 'embedding')} * {_DOT.format('first', 'first')})"
    half = math.cos(math.acos(threshold) / 2) + 1e-12
    judged = members.join(first, "component").select("component", "node", "copies", "embedding", F.expr(f"{cosine} > {half}").alias("inner"))
    judged = materialize(judged, "group-members")
    sizes = judged.groupBy("component").agg(
        F.expr("coalesce(sum(copies) FILTER (WHERE inner), 0L)").alias("inner_copies"),
        F.expr(f"CAST(ceil(count_if(NOT inner) / {TILE}) AS INT)").alias("outer_blocks"),
        F.expr(f"CAST(ceil(count(*) / {TILE}) AS INT)").alias("blocks"),
    )
    judged = judged.join(materialize(sizes, "group-sizes"), "component")
    place = "CAST(pmod(xxhash64(node), {0}) AS INT)"
    columns = ["node", "copies", "embedding", "inner"]
    outer = judged.filter("NOT inner").selectExpr(*columns, "true AS asks", "component", f"{place.format('outer_blocks')} AS i", "explode(sequence(0, blocks - 1)) AS j")
    every = judged.filter("outer_blocks > 0").selectExpr(*columns, "false AS asks", "component", "explode(sequence(0, outer_blocks - 1)) AS i", f"{place.format('blocks')} AS j")
    tiled = outer.unionByName(every).selectExpr(*columns, "asks", "xxhash64(component, i, j) AS tile")

    def count(table: pa.Table) -> pa.Table:
        table, spans = _tiles(table)
        rows, sizes = _units(table.column("embedding"))
        node, copies, inner, asks = (table.column(c).to_numpy() for c in ("node", "copies", "inner", "asks"))
        out = [(np.empty(0, np.int64), np.empty(0, np.int64))]
        for at, to in spans:
            a, b = at + np.flatnonzero(asks[at:to]), at + np.flatnonzero(~asks[at:to])
            linked = (_cosines(rows, sizes, a, b) >= threshold) & (node[a, None] != node[b])
            out += [(node[a], linked @ copies[b]), (node[b[inner[b]]], copies[a] @ linked[:, inner[b]])]
        return pa.table(dict(zip(("node", "links"), map(np.concatenate, zip(*out)))))

    compared = tiled.groupBy(F.expr(f"pmod(tile, {groups})")).applyInArrow(count, "node long, links long")
    counted = judged.filter("inner").selectExpr("node", "inner_copies - copies AS links")
    return counted.unionByName(compared).groupBy("node").agg(F.sum("links").alias("links"))


def similar_vectors(vectors: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Groups the rows of ``vectors`` (``vec_id``, ``embedding``) whose cosine reaches ``threshold`` (above 0).

    Returns ``vec_id, n_links`` (other rows linked to it), ``component_id`` (the least id reachable
    by links, its own included) and ``kept``, true for the row of that id. Equal vectors are
    compared once and count as often as they occur. Vectors that are null, empty or zero, or hold
    nulls or numbers that aren't finite, link with nothing, and so do vectors of different length.
    A row without id counts as a link of others; it is kept if no row of its group has an id.
    Rows that repeat an id share its fate.
    """
    usable = "embedding IS NOT NULL AND exists(embedding, x -> x <> 0) AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('inf'))"
    rows = vectors.select("vec_id", "embedding")
    distinct = rows.filter(usable).groupBy("embedding").agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id"))
    nodes = materialize(distinct.withColumn("node", F.monotonically_increasing_id()), "vectors")
    count, width = nodes.agg(F.count("*"), F.coalesce(F.max(F.size("embedding")), F.lit(1))).first()

    def parts(each: int) -> int:
        return count * each * width // GROUP_NUMBERS + 1

    lists, groups, tries = None, None, 0
    while groups is None or _recall(nodes, groups, threshold) < LEAST_RECALL:
        tries += 1
        room = NEIGHBOURS * 2 ** (ROUNDS * (tries - 1))
        tiles = _projected(nodes, count, tries).join(nodes, "node").selectExpr("tile", "node", "-1.5D AS least", "embedding")
        found = _candidates(tiles, parts(PROJECTIONS), room, threshold)
        lists = _merged(found if lists is None else found.unionByName(lists.select(found.columns)), room, threshold)
        for _ in range(ROUNDS):
            room *= 2
            worst = lists.filter(F.col("rank") == NEIGHBOURS).select("node", F.least("cosine", F.lit(threshold - 1e-9)).alias("worst"))
            known = nodes.join(worst, "node", "left").select("node", F.coalesce("worst", F.lit(-1.5)).alias("least"), "embedding")
            tiles = _around(lists).join(known, "node").select("tile", "node", "least", "embedding")
            found = _candidates(tiles, parts(2 * NEIGHBOURS), room, threshold)
            lists = _merged(found.unionByName(lists.select(found.columns)), room, threshold)
        links = lists.filter(F.col("cosine") >= threshold).select(F.col("node").alias("a"), F.col("near").alias("b"))
        groups = materialize(connected_components(links), "groups")

    members = materialize(groups.join(nodes, "node"), "linked-vectors")
    least = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    linked = members.select("node", "component").join(least, "component").join(_links_inside(members, parts(2), threshold), "node")
    decided = nodes.join(linked, "node", "left").select(
        F.col("embedding").alias("same"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component_id", "first_id").alias("component_id"), F.lit(True).alias("known"),
    )
    component = F.when(F.col("known"), F.col("component_id")).otherwise(F.col("vec_id"))
    return rows.join(decided, F.col("embedding") == F.col("same"), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept")
    )
