"""All cancellation reports from one pass, and drift of request features."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tarmac.operators import rates
from tarmac.operators.drift import feature_drift
from tarmac.operators.ordering import sum_before
from tarmac.plans import flights as FL
from tarmac.schemas import CATEGORICAL_FEATURES, FEATURES


def test_reports_come_from_one_scan_and_sum_up(spark, sf0001):
    table = FL.ingest_flight_feeds(spark, sf0001)
    reports = rates.report_set(table)
    plan = reports._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Scan parquet") == 1 and plan.count("Exchange") == 1
    cancelled = table.where("CANCELLED = 1").count()
    sums = {r.report: r.n for r in reports.groupBy("report").agg(F.sum("count_cancelled").alias("n")).collect()}
    assert sums["direction"] == sums["route"] == cancelled


def test_earlier_reports_stay_readable(spark, sf0001):
    first = FL.cancellation_report_set(spark, sf0001)
    assert Counter(map(tuple, FL.cancellation_report_set(spark, sf0001).collect())) == Counter(map(tuple, first.collect()))


def test_sums_before_each_row_of_a_large_group(spark):
    df = spark.range(3000).selectExpr("IF(id % 10 = 0, 'b', 'a') AS g", "id * 7 % 3001 AS k", "id % 5 AS v")
    total, expected = Counter(), {}
    for g, k, v in sorted(map(tuple, df.collect())):
        expected[g, k] = total[g]
        total[g] += v
    assert {(r.g, r.k): r.before for r in sum_before(df, ["g"], "k", "v").collect()} == expected


def drift(requests: list[dict], training: list[dict]) -> dict:
    """The index by its definition, over every bin of either side."""
    total = sum(t["weight"] for t in training)

    def place(feature, value):
        if feature in CATEGORICAL_FEATURES:
            return value
        return min(9, 10 * sum(t["weight"] for t in training if t[feature] < value) // total)

    out = {}
    for feature in FEATURES:
        q = Counter()
        for t in training:
            q[place(feature, t[feature])] += t["weight"] / total
        groups = {}
        for r in requests:
            groups.setdefault(r["deployment_crn"], Counter())[place(feature, r[feature])] += 1
        for name, p in groups.items():
            pairs = [(max(p[b] / p.total(), 1e-4), max(q[b], 1e-4)) for b in {*p, *q}]
            out[name, feature] = sum((a - b) * math.log(a / b) for a, b in pairs)
    return out


def test_drift_equals_its_definition(spark):
    types = {"OP_CARRIER": "string", "ORIGIN": "string", "DEST": "string"}

    def rows(n, seed, shift):
        values = [f"CAST(hash(id, {seed}, {i}) & 15 + IF(hash(id, {i}) & 3 = 0, {shift}, 0) AS {types.get(f, 'int')}) AS {f}" for i, f in enumerate(FEATURES)]
        return spark.range(n).selectExpr(*values, "concat('d', id % 3) AS deployment_crn", "IF(id % 4 = 0, 100L, 3L) AS weight", "TIMESTAMP'2026-03-01 23:59:59Z' AS sent_ts")

    requests, training = rows(200, 1, 9), rows(400, 2, 0)
    got = feature_drift(requests, training).collect()
    expected = drift([r.asDict() for r in requests.collect()], [t.asDict() for t in training.collect()])
    assert {(r.deployment_crn, r.feature): r.psi for r in got} == pytest.approx(expected)
    assert {str(r.week_start) for r in got} == {"2026-02-23"} and sum(r.n_requests for r in got) == 200 * len(FEATURES)
    assert {r.psi for r in feature_drift(requests, training.limit(0)).collect()} == {None}
    assert feature_drift(requests.limit(0), training).collect() == []
