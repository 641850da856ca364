"""Rate reports and profiles on small hand-made tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from tarmac.operators import profiling, rates
from tarmac.schemas import FLIGHT_SCHEMA


def flights(spark, rows):
    """Flight rows with only carrier, origin, destination and label set."""
    names = [f.name for f in FLIGHT_SCHEMA.fields]
    full = []
    for carrier, origin, dest, cancelled in rows:
        values = dict.fromkeys(names)
        values.update(OP_CARRIER=carrier, ORIGIN=origin, DEST=dest, CANCELLED=cancelled)
        full.append(tuple(values[n] for n in names))
    return spark.createDataFrame(full, FLIGHT_SCHEMA)


HAND_ROWS = [
    ("AA", "BOS", "DCA", 1.0),
    ("AA", "DCA", "BOS", 0.0),
    ("AA", "DCA", "BOS", 1.0),
    ("AA", "BOS", "DCA", None),
    ("HA", "HNL", "LAX", 0.0),
    (None, "ORD", "ATL", 1.0),
]


def test_rate_by_carrier_drops_zero_and_null_groups(spark):
    got = [tuple(r) for r in rates.rate_by_carrier(flights(spark, HAND_ROWS)).collect()]
    assert got == [("AA", 4, 2, 50.0)]


def test_rate_by_carrier_all_groups_keeps_them(spark):
    got = {tuple(r) for r in rates.rate_by_carrier(flights(spark, HAND_ROWS), True, True).collect()}
    assert got == {("AA", 4, 2, 50.0), ("HA", 1, 0, 0.0), (None, 1, 1, 100.0)}


def test_rate_by_route_pools_directions(spark):
    got = [tuple(r) for r in rates.rate_by_route(flights(spark, HAND_ROWS)).collect()]
    assert got == [("ATL<>ORD", 1, 1, 100.0), ("BOS<>DCA", 4, 2, 50.0)]


def test_cancelled_by_directed_route(spark):
    got = {tuple(r) for r in rates.cancelled_by_directed_route(flights(spark, HAND_ROWS)).collect()}
    assert got == {("BOSDCA", 1), ("DCABOS", 1), ("ORDATL", 1)}


def test_route_with_null_end_is_one_group(spark):
    rows = [("AA", None, "BOS", 1.0), ("AA", "BOS", None, 1.0), ("AA", "BOS", "DCA", 0.0)]
    got = {tuple(r) for r in rates.rate_by_route(flights(spark, rows)).collect()}
    assert got == {(None, 2, 2, 100.0)}


def test_route_key_is_symmetric(spark, sf0001):
    from tarmac.plans.flights import load_flights

    df = load_flights(spark, sf0001)
    swapped = df.withColumnRenamed("ORIGIN", "_o").withColumnRenamed("DEST", "ORIGIN").withColumnRenamed("_o", "DEST")
    assert sorted(rates.rate_by_route(df).collect()) == sorted(rates.rate_by_route(swapped).collect())


def test_single_pass_rate_equals_join_of_two_counts(spark, sf001):
    from tarmac.plans.flights import load_flights

    df = load_flights(spark, sf001)
    totals = df.groupBy("OP_CARRIER").count().withColumnRenamed("count", "count_total")
    positives = df.where("CANCELLED = 1").groupBy("OP_CARRIER").count().withColumnRenamed("count", "count_cancelled")
    joined = totals.join(positives, "OP_CARRIER").where(F.col("OP_CARRIER").isNotNull())
    expected = {(r.OP_CARRIER, r.count_total, r.count_cancelled) for r in joined.collect()}
    got = {(r.OP_CARRIER, r.count_total, r.count_cancelled) for r in rates.rate_by_carrier(df).collect()}
    assert got == expected


def test_rate_report_plan_has_one_scan_per_feed_and_no_join(spark, sf001):
    from tarmac.plans.flights import rate_by_carrier

    plan = rate_by_carrier(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("Scan parquet") == 2
    assert "ReadSchema: struct<uniquecarrier:string,cancelled:double>" in plan


def test_null_profile_counts_and_empty_input(spark):
    rows = [("AA", None, "BOS", 1.0), ("AA", "BOS", None, 1.0), (None, "BOS", "DCA", 0.0)]
    df = flights(spark, rows)
    one = profiling.null_profile_cancelled(df).first().asDict()
    assert one["ORIGIN"] == 1 and one["DEST"] == 1 and one["OP_CARRIER"] == 0 and one["FL_DATE"] == 2
    empty = profiling.null_profile_cancelled(df.where("false")).first().asDict()
    assert set(empty.values()) == {0}
    listed = {tuple(r) for r in profiling.columns_with_nulls(profiling.null_profile_cancelled(df), 1).collect()}
    assert ("FL_DATE", 2) in listed and ("ORIGIN", 1) not in listed


def test_approx_distinct_routes_within_tolerance(spark, sf001):
    from tarmac.plans.flights import approx_distinct_routes_by_carrier, load_flights

    exact = (
        load_flights(spark, sf001)
        .where("OP_CARRIER IS NOT NULL")
        .groupBy("OP_CARRIER")
        .agg(F.countDistinct("ORIGIN", "DEST").alias("n"))
    )
    truth = {r.OP_CARRIER: r.n for r in exact.collect()}
    approx = {r.OP_CARRIER: r.approx_routes for r in approx_distinct_routes_by_carrier(spark, sf001).collect()}
    assert set(approx) == set(truth)
    for k, n in truth.items():
        assert abs(approx[k] - n) <= 0.05 * n


def test_a_carrier_without_complete_routes_has_zero(spark):
    df = flights(spark, [("AA", None, "BOS", 0.0), ("BB", "BOS", "DCA", 0.0)])
    got = {r.OP_CARRIER: r.approx_routes for r in profiling.approx_distinct_routes_by_carrier(df).collect()}
    assert got == {"AA": 0, "BB": 1}


def test_delay_quantiles_within_rank_tolerance(spark, sf001):
    from tarmac.plans.flights import arrival_delay_quantiles_by_carrier, load_flights

    values = {}
    for r in load_flights(spark, sf001).where("OP_CARRIER IS NOT NULL AND ARR_DELAY IS NOT NULL").select(
        "OP_CARRIER", "ARR_DELAY"
    ).collect():
        values.setdefault(r.OP_CARRIER, []).append(r.ARR_DELAY)
    for row in arrival_delay_quantiles_by_carrier(spark, sf001).collect():
        vals = sorted(values[row.OP_CARRIER])
        n = len(vals)
        assert row.n_rows == n
        for q, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_hub_share_by_year(spark):
    rows = [
        (2017, "BOS", "DCA", 1.0),
        (2017, "DCA", "ORD", 0.0),
        (2017, "DCA", "DCA", None),
        (2017, "BOS", None, 1.0),
        (2017, None, None, 0.0),
        (2018, "ORD", "BOS", 1.0),
        (2019, None, None, 1.0),
        (None, "LAX", "BOS", 1.0),
    ]
    dated = spark.createDataFrame(rows, "y int, ORIGIN string, DEST string, CANCELLED double").withColumn(
        "FL_DATE", F.expr("make_date(y, 5, 17)")
    )
    got = [tuple(r) for r in rates.hub_share_by_year(dated).collect()]
    # Both airports of the only flight of 2018 are equally busy.
    assert got == [(2017, "DCA", 5, 3, 60.0, 1 / 3 * 100, 50.0), (2018, "BOS", 1, 1, 100.0, 100.0, None)]


def test_hub_share_of_no_flights(spark):
    assert rates.hub_share_by_year(flights(spark, [])).collect() == []
