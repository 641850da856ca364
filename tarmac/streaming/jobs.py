"""Structured Streaming versions of ingest, request scoring and label monitoring.

Every job reads files as they arrive under a declared schema, keeps its progress in
a checkpoint folder, and writes through Spark's file sink, whose commit log makes
each micro-batch land exactly once: stopping and restarting a job from its
checkpoint neither loses nor repeats a row. ``run_once`` processes what is
available and stops (``availableNow``), which is how a scheduled job or a backfill
drives the same query; a long-running deployment passes a processing-time trigger
instead.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarmac.functions.columns import utc_date
from tarmac.operators import requests as R
from tarmac.operators.harmonize import harmonize_yearly
from tarmac.schemas import (
    LATE_LABELS_SCHEMA,
    PREDICTION_LOG_SCHEMA,
    SCORING_REQUESTS_SCHEMA,
    YEARLY_SCHEMA,
)
from tarmac.session import path_exists
from tarmac.streaming.store import BatchTable


# A label may carry a time slightly before its prediction's, because clocks differ.
EARLY = dt.timedelta(hours=1)
MAX_DELAY = dt.timedelta(hours=6)


@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming job keeps its output table and its checkpoint."""

    output: str
    checkpoint: str

    @staticmethod
    def under(base: str) -> StreamPaths:
        base = base.rstrip("/")
        return StreamPaths(base + "/table", base + "/checkpoint")


def file_stream(
    spark: SparkSession,
    source_dir: str,
    schema,
    pattern: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """New Parquet files under ``source_dir`` (optionally matching ``pattern``) as a stream."""
    reader = spark.readStream.schema(schema)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def start_parquet_sink(
    df: DataFrame, paths: StreamPaths, name: str | None = None, trigger: dict | None = None
) -> StreamingQuery:
    writer = (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", paths.checkpoint)
        .option("path", paths.output)
    )
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def run_once(df: DataFrame, paths: StreamPaths, name: str | None = None) -> DataFrame:
    """Processes every file available now, commits, stops, and returns the output table."""
    query = start_parquet_sink(df, paths, name)
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(f"streaming query failed: {exc}")
    return read_output(df.sparkSession, paths, df.schema)


def read_output(spark: SparkSession, paths: StreamPaths, schema=None) -> DataFrame:
    """The committed rows of a file-sink folder (files of unfinished batches are ignored)."""
    if not path_exists(spark, paths.output + "/_spark_metadata") and schema is not None:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(paths.output)


# ---------------------------------------------------------------------------
# Transformations (work on batch and streaming DataFrames alike).
# ---------------------------------------------------------------------------


def yearly_ingest(raw: DataFrame) -> DataFrame:
    """Yearly-feed rows converted to flight-table rows, as in the batch ingest."""
    return harmonize_yearly(raw)


def request_rejects(requests: DataFrame) -> DataFrame:
    """Malformed requests, unchanged, with the reason they were rejected."""
    parsed = R.parse_requests(requests, keep=("sent_ts", "body"))
    return parsed.where(F.col("error").isNotNull()).select("request_id", "deployment_crn", "sent_ts", "body", "error")


def parsed_request_stream(requests: DataFrame) -> DataFrame:
    """Requests with their typed fields and reason, plus the sending time and raw body."""
    return R.parse_requests(requests, keep=("sent_ts", "body"))


def score_parsed_stream(model: PipelineModel, parsed: DataFrame) -> DataFrame:
    """Each parsed request with its prediction (or null) and error, the logged input and times."""
    from tarmac.plans.training import score_parsed

    return (
        score_parsed(model, parsed)
        .withColumnRenamed("body", "input_data")
        .withColumn("logged_ts", F.current_timestamp())
    )


def arrivals(log: DataFrame, labels: DataFrame) -> DataFrame:
    """Rows of the prediction log and late labels as one stream; ``day`` is the UTC day of a row's own time."""
    logs = log.withColumns({"source": F.lit("log"), "day": utc_date("logged_ts")})
    return logs.unionByName(labels.withColumns({"source": F.lit("labels"), "day": utc_date("label_ts")}), allowMissingColumns=True)


def run_batches(rows: DataFrame, checkpoint: str, handle: Callable[[DataFrame, int], None]) -> None:
    """Hands everything that has arrived to ``handle(rows, number)``, in batches, and stops.

    A batch that is cut short is handed over again with the same rows and number.
    """
    query = rows.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def attach_labels(log: DataFrame, labels: DataFrame, max_delay: dt.timedelta = MAX_DELAY) -> DataFrame:
    """Pairs each prediction with the labels for its id that come at most ``EARLY`` before and ``max_delay`` after it."""
    cond = (
        (F.col("p.request_id") == F.col("l.request_id"))
        & (F.col("l.label_ts") >= F.col("p.logged_ts") - F.lit(EARLY))
        & (F.col("l.label_ts") <= F.col("p.logged_ts") + F.lit(max_delay))
    )
    known = labels.where(F.col("actual_result").isNotNull())
    return log.alias("p").join(known.alias("l"), cond).select(
        "p.request_id", "p.deployment_crn", "p.logged_ts", "p.prediction", "l.label_ts", "l.actual_result",
        (F.col("p.prediction") == F.col("l.actual_result")).alias("correct"),
    )


class LabelPairs:
    """Pairs of predictions and labels, found as either side arrives, however late.

    Arrived rows are kept by UTC day. A new row is joined with what has come before, but only
    with days on which a partner can lie, so old days are read only when something arrives for
    them. No row is ever given up.
    """

    def __init__(self, spark: SparkSession, path: str, max_delay: dt.timedelta = MAX_DELAY):
        self.max_delay = max_delay
        self.arrived = BatchTable(spark, f"{path}/arrived", ARRIVAL_SCHEMA, ["source", "day"])
        self.pairs = BatchTable(spark, f"{path}/pairs", PAIR_SCHEMA)

    def add(self, rows: DataFrame, batch: int) -> None:
        if self.pairs.holds(batch):
            return
        self.arrived.add(batch, rows.drop("model_crn", "input_data"))
        new, old = self.arrived.read(only=batch), self.arrived.read(before=batch)
        days = [r.day for r in new.where("day IS NOT NULL").select("day").distinct().collect()]
        reach = max(EARLY, self.max_delay).days + 1
        near = {day + dt.timedelta(days=k) for day in days for k in range(-reach, reach + 1)}
        old = old.where(F.col("day").isin(sorted(near)))
        log, labels = "source = 'log'", "source = 'labels'"
        found = attach_labels(new.where(log), new.unionByName(old).where(labels), self.max_delay)
        self.pairs.add(batch, found.unionByName(attach_labels(old.where(log), new.where(labels), self.max_delay)))
        self.arrived.fold()


def window_counts(pairs: DataFrame, width: str = "1 hour") -> DataFrame:
    """Pairs and correct ones per deployment and tumbling window of ``logged_ts`` (aligned to the epoch)."""
    return pairs.groupBy("deployment_crn", F.window("logged_ts", width).alias("w")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("correct")).alias("n_correct")
    ).select("deployment_crn", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n", "n_correct")


def window_accuracy(counts: DataFrame) -> DataFrame:
    """Accuracy of each window from the counts that any number of batches have added to it."""
    total = counts.groupBy("deployment_crn", "window_start", "window_end").agg(F.sum("n").alias("n"), F.sum("n_correct").alias("n_correct"))
    return total.withColumn("accuracy", F.col("n_correct") / F.col("n"))


PAIR_SCHEMA = (
    "request_id string, deployment_crn string, logged_ts timestamp, prediction int, "
    "label_ts timestamp, actual_result int, correct boolean"
)
WINDOW_SCHEMA = "deployment_crn string, window_start timestamp, window_end timestamp, n long, n_correct long"
# The request text isn't needed to judge a prediction.
ARRIVAL_SCHEMA = (
    "request_id string, deployment_crn string, logged_ts timestamp, prediction int, "
    "label_ts timestamp, actual_result int, source string, day date"
)


SCHEMAS = {
    "yearly_feed": YEARLY_SCHEMA,
    "scoring_requests": SCORING_REQUESTS_SCHEMA,
    "prediction_log": PREDICTION_LOG_SCHEMA,
    "late_labels": LATE_LABELS_SCHEMA,
}
