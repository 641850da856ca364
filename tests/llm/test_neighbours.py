"""Near-equal vectors against a comparison of all pairs."""

from __future__ import annotations

import math

import numpy as np

from tarmac.llm.neighbours import similar_vectors


def usable(v) -> bool:
    return bool(v) and all(x is not None and math.isfinite(x) for x in v) and any(v)


def expected(rows: list[tuple], threshold: float) -> list[tuple]:
    group, links = list(range(len(rows))), [0] * len(rows)
    for a, (_, v) in enumerate(rows):
        for b, (_, w) in enumerate(rows[:a]):
            if usable(v) and usable(w) and len(v) == len(w) and np.dot(v, w) / math.sqrt(np.dot(v, v) * np.dot(w, w)) >= threshold:
                links[a], links[b] = links[a] + 1, links[b] + 1
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    ids = [[i for (i, _), g in zip(rows, group) if g == own and i is not None] for own in group]
    least = [min(i, default=None) for i in ids]
    return sorted(((i, n, c, i == c) for (i, _), n, c in zip(rows, links, least)), key=str)


def test_groups_of_made_up_vectors(spark):
    # Made up for the test: loose and tight groups, equal and scaled vectors, and ones that can't be compared.
    random = np.random.default_rng(1)
    centres = random.standard_normal((40, 16))
    rows = [(int(i), (centres[i % 40] + random.standard_normal(16) * (0.02, 0.2, 0.6)[i % 3]).tolist()) for i in random.permutation(500)]
    # A chain: each vector is near to the next, the ends are far apart.
    rows += [(1000 - k, [math.cos(k / 5), math.sin(k / 5), *[0.0] * 14]) for k in range(12)]
    rows += [(i, rows[0][1]) for i in (2000, 2001, 2001, None)] + [(3000, [3 * x for x in rows[1][1]]), (3001, rows[1][1][:15])]
    rows += [(i, v) for i, v in enumerate([None, [], [0.0] * 16, [None, *[1.0] * 15], [math.nan, *[1.0] * 15], [math.inf, *[1.0] * 15], [1.0] * 3, [2.0] * 3], 4000)]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, n_links string")
    got = similar_vectors(table, 0.95)
    assert got.columns == ["vec_id", "n_links", "component_id", "kept"]
    assert sorted(map(tuple, got.collect()), key=str) == expected(rows, 0.95)


def test_tables_without_usable_vectors(spark):
    table = spark.createDataFrame([(1, None), (2, [0.0, 0.0])], "vec_id long, embedding array<float>")
    assert sorted(map(tuple, similar_vectors(table).collect())) == [(1, 0, 1, True), (2, 0, 2, True)]
    assert similar_vectors(table.limit(0)).collect() == []
