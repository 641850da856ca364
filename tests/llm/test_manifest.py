"""Manifest proofs against a tree built in plain Python."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from tarmac.llm.manifest import folded, merkle_proofs, proof_digest, record_digest


def sha(parts) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The top of a tree, and for each leaf the digests beside its way up."""
    beside, held = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for i in run:
                for leaf in held[i]:
                    beside[leaf] += [nodes[j] for j in run if j != i]
        held = [[leaf for i in run for leaf in held[i]] for run in runs]
        nodes = [sha(nodes[i] for i in run) for run in runs]
    return nodes[0], beside


def expected(rows: list[tuple]) -> list[tuple]:
    def leaf(row):
        return sha("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row)

    parts = {}
    for row in rows:
        parts.setdefault(row[1], []).append(row)
    order = sorted(parts, key=lambda p: (p is not None, (p or "").encode()))
    leaves = {p: sorted(parts[p], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))) for p in order}
    trees = {p: tree([leaf(r) for r in leaves[p]]) for p in order}
    root, above = tree([trees[p][0] for p in order])
    return sorted(
        (str(r[0]), leaf(r), trees[p][0], root, sha(own + rest), root)
        for p, rest in zip(order, above) for r, own in zip(leaves[p], trees[p][1])
    )


@pytest.mark.parametrize("sizes", [[1], [2], [8], [9], [1, 1, 1], [70, 1, 8, 9, 65], [3] * 10])
def test_proofs_lead_to_the_root(spark, sizes):
    # Made up for the test: parts of many sizes, one without a name, with repeated rows and ids.
    names = [None, "é", "z", "A", "a", "aa", "b", "", "ß", "c"]
    rows = [(i // 2 if i != 5 else None, names[p], f"text {i // 3} ü" if i % 7 else None) for p, n in enumerate(sizes) for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").withColumn("path", F.lit("replaced"))
    leaves = docs.withColumn("leaf", F.expr(record_digest(["doc_id", "lang", "text"])))
    got = merkle_proofs(leaves.drop("text"), "lang", "doc_id")
    assert got.columns == ["doc_id", "lang", "leaf", "subroot", "root", "path"]
    found = got.selectExpr("coalesce(CAST(doc_id AS STRING), 'None')", "leaf", "subroot", "root", proof_digest(), folded("leaf"))
    assert sorted(map(tuple, found.collect())) == expected(rows)
    assert got.filter(f"{folded('sha2(leaf, 256)')} = root").isEmpty()


def test_text_moved_between_columns_changes_the_digest(spark):
    rows = spark.createDataFrame([("ab", "c"), ("a", "bc"), (None, "-"), ("-", None)], "a string, b string")
    assert rows.selectExpr(record_digest(["a", "b"])).distinct().count() == 4


def test_empty_table(spark):
    assert merkle_proofs(spark.createDataFrame([], "doc_id long, lang string, leaf string"), "lang", "doc_id").collect() == []
