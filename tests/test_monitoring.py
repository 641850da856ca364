"""Late labels, batch accuracy, metric records and the retraining decision."""

from __future__ import annotations

from collections import Counter

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from tarmac.operators import metrics as M
from tarmac.operators import monitoring as O
from tarmac.operators.ordering import position_within
from tarmac.operators.requests import request_rejects_by_day
from tarmac.plans.upsert import LabelledPredictionTable
from tarmac.schemas import LATE_LABELS_SCHEMA, METRIC_STORE_SCHEMA, PREDICTION_LOG_SCHEMA

T0 = dt.datetime(2026, 2, 1, 12, 0, 0)


def ts(minutes: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def log_rows(spark, rows):
    return spark.createDataFrame(rows, PREDICTION_LOG_SCHEMA)


def label_rows(spark, rows):
    return spark.createDataFrame(rows, LATE_LABELS_SCHEMA)


def test_attach_takes_earliest_log_and_latest_label(spark):
    log = log_rows(
        spark,
        [
            ("a", "d1", "m1", ts(5), "x2", 1),
            ("a", "d1", "m1", ts(0), "x1", 0),
            ("b", "d1", "m1", ts(1), "y", 1),
            ("c", "d2", "m2", ts(2), "z", 0),
            ("e", "d2", "m2", ts(3), "w", 1),
        ],
    )
    labels = label_rows(
        spark,
        [
            ("a", ts(10), 1),
            ("a", ts(20), 0),  # a later label corrects the earlier one
            ("b", ts(30), 1),
            ("b", ts(30), 0),  # disagreeing labels at the same latest time
            ("c", ts(-5), 0),  # slightly before the prediction: still attached
            ("e", ts(40), None),  # a null label is ignored
            ("zz", ts(1), 1),  # never logged
        ],
    )
    got = {r.request_id: r for r in O.attach_late_labels(log, labels).collect()}
    assert set(got) == {"a", "b", "c", "e"}
    assert (got["a"].input_data, got["a"].prediction, got["a"].actual_result, got["a"].correct) == ("x1", 0, 0, True)
    assert got["a"].label_ts == ts(20)
    assert got["b"].actual_result is None and got["b"].label_ts == ts(30) and got["b"].correct is None
    assert got["c"].actual_result == 0 and got["c"].correct is True
    assert got["e"].actual_result is None and got["e"].label_ts is None


def test_upsert_is_idempotent_and_order_free(spark, sf0001, scratch_dir):
    from tarmac.sources.feeds import read_table

    log = read_table(spark, sf0001, "prediction_log")
    labels = read_table(spark, sf0001, "late_labels")
    expected = Counter(map(tuple, O.attach_late_labels(log, labels).collect()))
    table = LabelledPredictionTable(spark, scratch_dir + "/t")
    half = F.pmod(F.xxhash64("request_id"), F.lit(2))
    table.merge(labels=labels.where(half == 0))
    table.merge(log=log.where(half == 1), labels=labels.where(half == 1))
    table.merge(log=log.where(half == 0))
    table.merge(log=log.where(half == 1))  # merged twice
    table.merge(labels=labels)  # everything again
    assert Counter(map(tuple, table.read().collect())) == expected


def test_position_within_matches_row_number_on_a_skewed_group(spark):
    rows = [("hot", i, f"r{i:05d}") for i in range(3000)] + [("cold", i, f"c{i}") for i in range(7)]
    df = spark.createDataFrame(rows, "g string, t long, id string").repartition(5)
    got = position_within(df, ["g"], ["t", "id"], "pos", num_partitions=6)
    w = Window.partitionBy("g").orderBy("t", "id")
    expected = df.withColumn("pos", F.row_number().over(w).cast("long"))
    assert Counter(map(tuple, got.select("g", "id", "pos").collect())) == Counter(
        map(tuple, expected.select("g", "id", "pos").collect())
    )


def test_batches_of_one_hundred_and_rolling_accuracy(spark):
    rows = [(f"r{i:04d}", "d", "m", ts(i), "x", i % 2) for i in range(250)]
    labels = [(f"r{i:04d}", ts(i + 60), 0) for i in range(250) if i % 5]
    att = O.attach_late_labels(log_rows(spark, rows), label_rows(spark, labels))
    batches = {r.batch: r for r in O.batch_accuracy(att).collect()}
    assert sorted(batches) == [0, 1, 2]
    assert [batches[b].n_scored for b in (0, 1, 2)] == [100, 100, 50]
    assert batches[0].n_labelled == 80 and batches[0].n_correct == 40
    assert batches[0].start_ms == int(ts(0).replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    rolling = {r.batch: r.rolling_accuracy for r in O.rolling_batch_accuracy(O.batch_accuracy(att)).collect()}
    assert rolling == {0: 0.5, 1: 0.5, 2: 0.5}


def metric_store(spark, rows):
    return spark.createDataFrame(rows, METRIC_STORE_SCHEMA)


def decide(spark, records):
    rows = [("m", "d", start, start + 1, metrics) for start, metrics in records]
    latest = M.latest_metric(M.flatten_metrics(metric_store(spark, rows)))
    return [tuple(r) for r in M.retrain_decision(latest).select("start_ts_ms", "retrain").collect()]


def test_retrain_decisions_from_hand_computed_records(spark):
    assert decide(spark, [(1, '{"accuracy": 0.9}'), (2, '{"accuracy": 0.59}')]) == [(2, True)]
    assert decide(spark, [(1, '{"accuracy": 0.4}'), (2, '{"accuracy": 0.6}')]) == [(2, False)]
    assert decide(spark, [(2, '{"accuracy": 0.5}'), (1, '{"accuracy": 0.9}'), (3, '{"accuracy": null}')]) == [(2, True)]
    assert decide(spark, [(1, '{"accuracy": null}')]) == []


def test_metric_parsing_and_problems(spark):
    rows = [
        ("m", "d", 1, 2, '{"accuracy": 0.83}'),
        ("m", "d", 1, 2, '{"accuracy": "0.81"}'),
        ("m", "d", 1, 2, "{}"),
        ("m", "d", 1, 2, '{"accuracy": null}'),
        ("m", "d", 1, 2, "not json"),
        ("m", "d", 1, 2, '{"accuracy": 1.5}'),
        ("m", "d", 3, 2, '{"accuracy": 0.5, "extra": "é"}'),
        ("m", "d", 1, 2, '{"accuracy": true}'),
    ]
    store = metric_store(spark, rows)
    assert [r.accuracy for r in M.flatten_metrics(store).collect()] == [0.83, None, None, None, None, 1.5, 0.5, None]
    problems = {r.reason: r.n for r in M.metric_record_problems(store).collect()}
    assert problems == {"not_number": 2, "missing": 1, "null": 1, "not_json": 1, "out_of_range": 1, "bad_interval": 1}


def test_label_corrections_lists_only_labels_that_differ(spark):
    labels = spark.createDataFrame(
        [("a", 0, ts(0)), ("a", 1, ts(5)), ("b", 1, ts(0)), ("b", 1, ts(1)), ("c", None, ts(0)), ("c", 0, ts(1))],
        "request_id string, actual_result int, label_ts timestamp",
    )
    assert [tuple(r) for r in O.label_corrections(labels).collect()] == [("a", 2, 0, 1)]


def test_rejects_count_every_request_once_when_ids_repeat(spark):
    requests = spark.createDataFrame(
        [("a", "d1", ts(0), "no json"), ("a", "d1", ts(1), "no json"), ("b", "d1", ts(2), '{"feature": "x"}'), (None, "d1", ts(3), "[")],
        "request_id string, deployment_crn string, sent_ts timestamp, body string",
    )
    found = {r.error: (r.n_rejected, r.share) for r in request_rejects_by_day(requests).collect()}
    assert found == {"bad_json": (3, 0.75), "field_count": (1, 0.25)}


def test_batch_numbering_stores_no_request_text(spark, monkeypatch):
    numbered = []

    def number(df, *args):
        numbered.extend(df.columns)
        return position_within(df, *args)

    monkeypatch.setattr(O, "position_within", number)
    log = log_rows(spark, [("r1", "d", "m", ts(0), "text", 1)])
    O.batch_accuracy(O.attach_late_labels(log, label_rows(spark, [])))
    assert "request_id" in numbered and "input_data" not in numbered


def test_label_latency_counts_from_the_first_logged_copy(spark):
    log = [(f"r{i}", "d", "m", ts(0), "", 1) for i in range(3)] + [("r0", "d", "m", ts(5), "", 1), ("r9", "e", "m", ts(0), "", 1)]
    labels = [("r0", ts(1), 1), ("r1", ts(2), 0), ("r2", ts(-0.5), 1)]
    got = O.label_latency_quantiles(O.attach_late_labels(log_rows(spark, log), label_rows(spark, labels)))
    assert [tuple(r) for r in got.collect()] == [("d", 3, 60.0, 120.0, 120.0)]


def test_scoring_latency_pairs_requests_with_their_first_logged_copy(spark):
    log = log_rows(spark, [("r1", "d", "m", ts(1), "b", 0), ("r1", "d", "m", ts(3), "a", 1), ("r2", "d", "m", ts(2), "", 1), ("r3", "d", "m", ts(2), "", 1)])
    requests = spark.createDataFrame([("r1", ts(0)), ("r2", ts(0)), ("r4", ts(0))], "request_id string, sent_ts timestamp")
    report = O.scoring_latency_quantiles(log, requests)
    assert [tuple(r) for r in report.collect()] == [("d", 2, 60_000.0, 120_000.0, 120_000.0)]
    # Only the source at the end of the plan lists the column.
    assert "input_data" not in report._jdf.queryExecution().optimizedPlan().toString().split("LogicalRDD")[0]
