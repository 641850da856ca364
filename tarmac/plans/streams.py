"""Streaming jobs over a folder of input tables.

Each job treats its input table's files as a stream, processes what has arrived,
commits through the file sink and returns the committed output. Running a job
again resumes from its checkpoint: files already processed are skipped, so the
output holds each input row once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.monitoring import JUDGED_COLUMNS, latest_full_batch
from tarmac.operators.sizing import materialize
from tarmac.plans.flights import YEARLY_FLIGHTS_SQL
from tarmac.plans.monitoring import BATCH_ACCURACY_SQL, STREAM_REQUEST_REJECTS_SQL
from tarmac.plans.training import load_or_train
from tarmac.plans.upsert import LabelledPredictionTable
from tarmac.session import input_tag, is_folder, shared_dir
from tarmac.streaming import jobs as J
from tarmac.streaming.store import BatchTable


STREAM_INGEST_YEARLY_FEED_SQL = YEARLY_FLIGHTS_SQL
STREAM_REQUEST_REJECTS_SQL = STREAM_REQUEST_REJECTS_SQL
STREAM_ATTACH_LABELS_SQL = """
SELECT p.request_id, p.deployment_crn, p.logged_ts, p.prediction, l.label_ts, l.actual_result,
       p.prediction = l.actual_result AS correct
FROM prediction_log p JOIN late_labels l ON p.request_id = l.request_id
WHERE l.actual_result IS NOT NULL
  AND l.label_ts >= p.logged_ts - INTERVAL 1 HOUR AND l.label_ts <= p.logged_ts + INTERVAL 6 HOUR"""
STREAM_WINDOW_ACCURACY_SQL = f"""
SELECT deployment_crn, date_trunc('hour', logged_ts) AS window_start,
       date_trunc('hour', logged_ts) + INTERVAL 1 HOUR AS window_end,
       count(*)::BIGINT AS n, count_if(correct IS TRUE)::BIGINT AS n_correct, count_if(correct IS TRUE)::DOUBLE / count(*) AS accuracy
FROM ({STREAM_ATTACH_LABELS_SQL}) j GROUP BY 1, 2, 3"""
STREAM_RETRAIN_DECISION_SQL = f"""
SELECT deployment_crn, batch, end_ms, n_labelled, accuracy, accuracy < 0.6 AS retrain
FROM ({BATCH_ACCURACY_SQL}) b WHERE n_scored = 100 AND accuracy IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY deployment_crn ORDER BY batch DESC) = 1"""


def _paths(spark: SparkSession, job: str, tables_dir: str) -> J.StreamPaths:
    return J.StreamPaths.under(shared_dir(spark, "streams", f"{job}_{input_tag(tables_dir)}"))


def _source(spark: SparkSession, tables_dir: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New files of a table, which is one file or a folder that files are added to."""
    path = f"{tables_dir}/{table}.parquet"
    if is_folder(spark, path):
        return J.file_stream(spark, path, J.SCHEMAS[table], None, max_files_per_trigger)
    return J.file_stream(spark, tables_dir, J.SCHEMAS[table], f"{table}.parquet", max_files_per_trigger)


def stream_ingest_yearly_feed(spark: SparkSession, tables_dir: str, paths: J.StreamPaths | None = None) -> DataFrame:
    """Appends yearly-feed files to the flight table as they arrive."""
    paths = paths or _paths(spark, "yearly_ingest", tables_dir)
    return J.run_once(J.yearly_ingest(_source(spark, tables_dir, "yearly_feed")), paths, None)


def stream_request_rejects(spark: SparkSession, tables_dir: str, paths: J.StreamPaths | None = None) -> DataFrame:
    """Writes malformed requests, with their reason, to a quarantine table as they arrive."""
    paths = paths or _paths(spark, "request_rejects", tables_dir)
    return J.run_once(J.request_rejects(_source(spark, tables_dir, "scoring_requests")), paths)


def stream_score_requests(spark: SparkSession, tables_dir: str, paths: J.StreamPaths | None = None) -> DataFrame:
    """Scores requests as they arrive and appends each to the prediction log once.

    Two chained streams: the first writes parsed requests (typed fields and reason)
    to their own table, the second scores that table's new files. Each commits
    exactly once through its file sink, and scoring starts from typed columns.
    """
    paths = paths or _paths(spark, "score_requests", tables_dir)
    parsed_paths = _paths(spark, "parsed_requests", tables_dir)
    model = load_or_train(spark, tables_dir)
    parsed = J.run_once(J.parsed_request_stream(_source(spark, tables_dir, "scoring_requests")), parsed_paths)
    new_parsed = J.file_stream(spark, parsed_paths.output, parsed.schema)
    logged = J.run_once(J.score_parsed_stream(model, new_parsed), paths)
    return logged.select("request_id", "deployment_crn", "prediction", "error")


def _arrivals(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    log, labels = (_source(spark, tables_dir, t, max_files_per_trigger) for t in ("prediction_log", "late_labels"))
    return J.arrivals(log, labels)


def _label_pairs(spark: SparkSession, tables_dir: str, max_delay: dt.timedelta, max_files_per_trigger: int | None) -> tuple[J.LabelPairs, str]:
    """Takes up new files; returns all pairs so far and their folder."""
    path = shared_dir(spark, "streams", f"label_pairs_{input_tag(tables_dir)}_{max_delay.total_seconds():.0f}")
    pairs = J.LabelPairs(spark, path, max_delay)
    J.run_batches(_arrivals(spark, tables_dir, max_files_per_trigger), f"{path}/checkpoint", pairs.add)
    return pairs, path


def stream_attach_labels(
    spark: SparkSession, tables_dir: str, max_delay: dt.timedelta = J.MAX_DELAY, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Joins the prediction and late-label streams, keeping labels that come within ``max_delay``.

    Files may come in any order and at any time; a pair is stored once, when its second row arrives.
    """
    return _label_pairs(spark, tables_dir, max_delay, max_files_per_trigger)[0].pairs.read()


def stream_window_accuracy(
    spark: SparkSession, tables_dir: str, width_seconds: int = 3600, max_delay: dt.timedelta = J.MAX_DELAY, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Accuracy per deployment over tumbling windows of the joined stream.

    Each batch of pairs adds its counts to the stored ones, and a window is the sum of its
    counts. So a late pair changes its window and nothing is counted twice.
    """
    pairs, path = _label_pairs(spark, tables_dir, max_delay, max_files_per_trigger)
    counts = BatchTable(spark, f"{path}/windows-{width_seconds}", J.WINDOW_SCHEMA)
    for span in pairs.pairs.spans():
        counts.add(span.last, J.window_counts(pairs.pairs.read(only=span.last), f"{width_seconds} seconds"))
    counts.fold(lambda rows: J.window_accuracy(rows).drop("accuracy"))
    return J.window_accuracy(counts.read())


def stream_retrain_decision(
    spark: SparkSession, tables_dir: str, threshold: float = 0.6, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Each deployment's latest full batch of predictions with a label, and whether its accuracy calls for retraining.

    New files are merged into a stored table of labelled predictions, whatever their order or
    age. Only the newest predictions of a deployment are then put in order and counted.
    """
    path = shared_dir(spark, "streams", f"retrain_decision_{input_tag(tables_dir)}")
    table = LabelledPredictionTable(spark, f"{path}/predictions")

    def merge(rows: DataFrame, batch: int) -> None:
        log = rows.where("source = 'log'").select(*J.SCHEMAS["prediction_log"].names)
        table.merge(log, rows.where("source = 'labels'").select(*J.SCHEMAS["late_labels"].names), batch)

    J.run_batches(_arrivals(spark, tables_dir, max_files_per_trigger), f"{path}/checkpoint", merge)
    latest = latest_full_batch(materialize(table.read().select(*JUDGED_COLUMNS), "judged"))
    return latest.withColumn("retrain", F.col("accuracy") < F.lit(threshold))
