"""Input that grows, and text that only begins as JSON."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

import oracle
from tarmac.operators import monitoring as O
from tarmac.operators.metrics import flatten_metrics, metric_record_problems
from tarmac.operators.requests import parse_requests
from tarmac.plans import streams as ST
from tarmac.plans import training as TR
from tarmac.plans.upsert import LabelledPredictionTable
from tarmac.sources.feeds import read_table
from tarmac.streaming import jobs as J
from tarmac.streaming.store import BatchTable

GOOD = '{"feature": "AA,1,BOS,DCA,900,60,200,5,9"}'


@pytest.mark.parametrize("rest", [" trailing", GOOD, ", 1", "]", "}", ', "c": 1'])
def test_text_after_the_json_is_refused(spark, rest):
    requests = spark.createDataFrame([("a", "d", GOOD), ("b", "d", GOOD + rest)], "request_id string, deployment_crn string, body string")
    assert {r.request_id: r.error for r in parse_requests(requests).collect()} == {"a": None, "b": "bad_json"}
    text = '{"accuracy": 0.5}'
    store = spark.createDataFrame(
        [("m", "a", 1, 2, text), ("m", "b", 1, 2, text + rest)],
        "model_crn string, deployment_crn string, start_ts_ms long, end_ts_ms long, metrics string",
    )
    assert {r.deployment_crn: r.accuracy for r in flatten_metrics(store).collect()} == {"a": 0.5, "b": None}
    assert [(r.deployment_crn, r.reason) for r in metric_record_problems(store).collect()] == [("b", "not_json")]


def append(df, folder: str, table: str) -> None:
    df.coalesce(1).write.mode("append").parquet(f"{folder}/{table}.parquet")


@pytest.mark.parametrize("order", [(0, 1, 2, 3), (3, 1, 0, 2)])
def test_order_and_split_of_files_dont_matter(spark, sf0001, scratch_dir, order):
    """Both tables delivered in four files, cut by time: the newest ones may come before the oldest."""
    for step in order:
        for table, time in (("prediction_log", "logged_ts"), ("late_labels", "label_ts")):
            rows = read_table(spark, sf0001, table)
            at = F.unix_seconds(time)
            cuts = [float("-inf"), *rows.select(F.percentile(at, F.array(*map(F.lit, (0.25, 0.5, 0.75))))).first()[0], float("inf")]
            # Labels come in the opposite order.
            part = step if table == "prediction_log" else 3 - step
            append(rows.where((at >= cuts[part]) & (at < cuts[part + 1])), scratch_dir, table)
        results = [job(spark, scratch_dir) for job in (ST.stream_attach_labels, ST.stream_window_accuracy, ST.stream_retrain_decision)]
    for got, sql in zip(results, (ST.STREAM_ATTACH_LABELS_SQL, ST.STREAM_WINDOW_ACCURACY_SQL, ST.STREAM_RETRAIN_DECISION_SQL)):
        oracle.assert_same(got, sql, sf0001)


def test_a_file_that_comes_a_year_late_counts(spark, scratch_dir):
    def deliver(day: str, ids: range):
        append(spark.createDataFrame([(f"{day}-{i}", "d", "m", "x", 1) for i in ids], "request_id string, deployment_crn string, model_crn string, input_data string, prediction int")
               .withColumn("logged_ts", F.to_timestamp(F.lit(day))), scratch_dir, "prediction_log")
        append(spark.createDataFrame([(f"{day}-{i}", i % 2) for i in ids], "request_id string, actual_result int")
               .withColumn("label_ts", F.to_timestamp(F.lit(day))), scratch_dir, "late_labels")

    deliver("2026-03-01", range(150))
    assert [tuple(r)[1:] for r in ST.stream_retrain_decision(spark, scratch_dir).select("batch", "n_labelled", "accuracy", "retrain", "batch").collect()] == [(100, 0.5, True, 0)]
    kept = ST.stream_attach_labels(spark, scratch_dir)
    deliver("2025-03-01", range(50))
    assert ST.stream_attach_labels(spark, scratch_dir).count() == 200 and kept.count() == 150
    assert {str(r.window_start.date()): r.n for r in ST.stream_window_accuracy(spark, scratch_dir).collect()} == {"2026-03-01": 150, "2025-03-01": 50}
    assert ST.stream_retrain_decision(spark, scratch_dir).select("batch").first().batch == 1


def test_a_batch_cut_short_counts_once(spark, sf0001, scratch_dir):
    pairs = J.LabelPairs(spark, scratch_dir)
    rows = J.arrivals(*(read_table(spark, sf0001, t) for t in ("prediction_log", "late_labels")))
    pairs.arrived.add(0, rows.drop("model_crn", "input_data"))  # stopped before its pairs were stored
    for _ in range(2):
        pairs.add(rows, 0)
    oracle.assert_same(pairs.pairs.read(), ST.STREAM_ATTACH_LABELS_SQL, sf0001)


def test_folding_keeps_rows_and_earlier_results(spark, scratch_dir):
    table = BatchTable(spark, scratch_dir, "n long, part int", ["part"])
    for batch in range(17):
        table.add(batch, spark.range(3).selectExpr(f"id + {10 * batch} AS n", "CAST(id AS INT) AS part"))
        table.add(batch, spark.range(99).selectExpr("id AS n", "1 AS part"))  # the same batch again
        if batch == 6:
            early = table.read()
        table.fold()
    assert [(s.first, s.last) for s in table.spans()] == [(0, 7), (8, 15), (16, 16)]
    assert Counter(r.n for r in table.read().collect()) == Counter(i + 10 * b for b in range(17) for i in range(3))
    assert early.count() == 21 and table.read(before=8).count() == 24 and table.holds(3) and table.next_batch() == 17


def test_latest_full_batch_equals_numbering_everything(spark):
    """Labels so rare that the newest full batch with one may lie far back."""
    rows = spark.range(20_000).selectExpr(
        "concat('d', id % 7 * (id % 3)) AS deployment_crn", "timestamp_seconds(1.7e9 + hash(id) % 2000000) AS logged_ts", "CAST(id AS STRING) AS request_id",
        "'m' AS model_crn", "CAST(IF(hash(id, 1) % 400 = 0 AND id % 7 <> 5, 1, NULL) AS INT) AS actual_result",
    ).withColumn("correct", F.expr("actual_result = hash(request_id) % 2"))
    every = O.batch_accuracy(rows).where("n_scored = 100 AND accuracy IS NOT NULL").groupBy("deployment_crn")
    expected = every.agg(F.max(F.struct("batch", "end_ms", "n_labelled", "accuracy")).alias("b")).select("deployment_crn", "b.*")
    assert expected.count() > 5
    assert oracle.bag(map(tuple, O.latest_full_batch(rows).collect())) == oracle.bag(map(tuple, expected.collect()))


def test_training_rows_follow_the_feeds(spark, sf0001, scratch_dir):
    for feed in ("yearly_feed", "legacy_feed"):
        read_table(spark, sf0001, feed).write.parquet(f"{scratch_dir}/{feed}.parquet")
    before = TR.split_train_test(spark, scratch_dir).count()
    read_table(spark, sf0001, "yearly_feed").write.mode("append").parquet(f"{scratch_dir}/yearly_feed.parquet")
    assert TR.split_train_test(spark, scratch_dir).count() > before
    assert Counter(os.listdir(scratch_dir)) == Counter(["yearly_feed.parquet", "legacy_feed.parquet"])


def test_a_table_without_merges_is_empty(spark, scratch_dir):
    assert LabelledPredictionTable(spark, scratch_dir).read().count() == 0
