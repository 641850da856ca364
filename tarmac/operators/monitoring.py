"""Monitoring a deployed model: attaching late labels, accuracy over batches and time.

The prediction log and the late labels are both reduced to one row per
``request_id`` by order-insensitive aggregates (least log row; latest label,
with disagreeing ties giving null). Because these aggregates are idempotent and
commutative, the same functions also merge new batches into a stored state
(``merge_state``): merging a batch twice, or in another order, changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.columns import epoch_millis, utc_date, utc_hour_start
from tarmac.operators.ordering import position_within
from tarmac.operators.profiling import quantiles_by
from tarmac.operators.sizing import join_small, materialize

LOG_FIELDS = ("logged_ts", "deployment_crn", "model_crn", "input_data", "prediction")
ATTACHED_COLUMNS = (
    "request_id", "deployment_crn", "model_crn", "logged_ts", "input_data", "prediction",
    "actual_result", "label_ts", "correct",
)


# ---------------------------------------------------------------------------
# Per-request state: the earliest log row and the latest label.
# ---------------------------------------------------------------------------


def log_state(log: DataFrame, fields: Sequence[str] = LOG_FIELDS) -> DataFrame:
    """One row per request id: its earliest log row (ties to the least other fields).

    The first few of ``LOG_FIELDS`` have the same values with or without the others, so a
    report that needs no more than those can leave the request text unread.
    """
    first = F.min(F.struct(*[F.col(c) for c in fields])).alias("log")
    return log.groupBy("request_id").agg(first)


def label_state(labels: DataFrame) -> DataFrame:
    """One row per request id with a non-null label: the latest label time, and the
    greatest and least value given at that time."""
    known = labels.where(F.col("actual_result").isNotNull())
    return known.groupBy("request_id").agg(
        F.max(F.struct("label_ts", "actual_result")).alias("hi"),
        F.max(F.struct(F.col("label_ts"), (-F.col("actual_result")).alias("neg"))).alias("lo"),
    ).select(
        "request_id",
        F.col("hi.label_ts").alias("label_ts"),
        F.col("hi.actual_result").alias("label_max"),
        (-F.col("lo.neg")).alias("label_min"),
    )


def _final_label(max_col: str = "label_max", min_col: str = "label_min") -> Column:
    return F.when(F.col(max_col) == F.col(min_col), F.col(max_col))


def attach_late_labels(log: DataFrame, labels: DataFrame) -> DataFrame:
    """Each logged prediction with its true outcome; unlabelled predictions stay.

    Both sides are aggregated on ``request_id`` and therefore already partitioned
    on it, so the join adds no further shuffle. Labels for ids that were never
    logged are dropped by the left join.
    """
    logs = log_state(log)
    labs = label_state(labels)
    joined = logs.join(labs, "request_id", "left")
    actual = _final_label()
    return joined.select(
        "request_id",
        "log.deployment_crn",
        "log.model_crn",
        "log.logged_ts",
        "log.input_data",
        "log.prediction",
        actual.cast("int").alias("actual_result"),
        "label_ts",
        (F.col("log.prediction") == actual).alias("correct"),
    )


def first_predictions(log: DataFrame) -> DataFrame:
    """``log_state`` without the request text.

    The text only decides between first copies of a request that agree in everything else but
    the prediction. It is read only if there are such copies, and only theirs is compared.
    """
    fields = [c for c in LOG_FIELDS if c not in ("input_data", "prediction")]
    least, greatest = F.struct(*fields, "prediction"), F.struct(*fields, F.col("prediction").isNull().alias("none"), (-F.col("prediction")).alias("less"))
    rows = log.groupBy("request_id").agg(F.min(least).alias("log"), F.min(greatest).alias("other"))
    rows = materialize(rows.selectExpr("request_id", "log", "NOT log.prediction <=> -other.less AS open"), "first-predictions")
    ties, rows_known = rows.where("open"), rows.where("NOT open").select("request_id", "log")
    if ties.isEmpty():
        return rows_known
    texts = log_state(log.join(ties.select("request_id"), "request_id", "left_semi"))
    return rows_known.unionByName(texts.withColumn("log", F.struct(*[f"log.{c}" for c in (*fields, "prediction")])))


def judge_predictions(log: DataFrame, labels: DataFrame) -> DataFrame:
    """``attach_late_labels`` for reports: the same rows without the request text."""
    actual = _final_label()
    return first_predictions(log).join(label_state(labels), "request_id", "left").select(
        "request_id", "log.deployment_crn", "log.model_crn", "log.logged_ts", "log.prediction",
        actual.cast("int").alias("actual_result"), "label_ts", (F.col("log.prediction") == actual).alias("correct"),
    )


# ---------------------------------------------------------------------------
# Idempotent merge of new log rows and labels into a stored state.
# ---------------------------------------------------------------------------

STATE_COLUMNS = ("request_id", "log", "label_ts", "label_max", "label_min")


def batch_state(log_rows: DataFrame | None, label_rows: DataFrame | None) -> DataFrame:
    """A batch of log rows and/or labels in state form (one row per id and source)."""
    parts = []
    log_type = "struct<logged_ts:timestamp,deployment_crn:string,model_crn:string,input_data:string,prediction:int>"
    if log_rows is not None:
        parts.append(
            log_state(log_rows).select(
                "request_id",
                "log",
                F.lit(None).cast("timestamp").alias("label_ts"),
                F.lit(None).cast("int").alias("label_max"),
                F.lit(None).cast("int").alias("label_min"),
            )
        )
    if label_rows is not None:
        parts.append(
            label_state(label_rows).select(
                "request_id", F.lit(None).cast(log_type).alias("log"), "label_ts", "label_max", "label_min"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def merge_state(*states: DataFrame) -> DataFrame:
    """Combines states by request id. Idempotent and order-insensitive: the earliest
    log row wins, and among labels the latest time wins, keeping the greatest and
    least value seen at that time."""
    union = states[0]
    for s in states[1:]:
        union = union.unionByName(s)
    return union.groupBy("request_id").agg(
        F.min("log").alias("log"),
        F.max(F.struct("label_ts", "label_max")).alias("hi"),
        F.max(F.struct(F.col("label_ts"), (-F.col("label_min")).alias("neg"))).alias("lo"),
    ).select(
        "request_id",
        "log",
        F.col("hi.label_ts").alias("label_ts"),
        F.col("hi.label_max").alias("label_max"),
        (-F.col("lo.neg")).alias("label_min"),
    )


def state_view(state: DataFrame) -> DataFrame:
    """The labelled-prediction table of a state: ids that have a log row, as attached."""
    actual = _final_label()
    return state.where(F.col("log").isNotNull()).select(
        "request_id",
        "log.deployment_crn",
        "log.model_crn",
        "log.logged_ts",
        "log.input_data",
        "log.prediction",
        actual.cast("int").alias("actual_result"),
        "label_ts",
        (F.col("log.prediction") == actual).alias("correct"),
    )


# ---------------------------------------------------------------------------
# Accuracy over batches, time and classes.
# ---------------------------------------------------------------------------


def _labelled() -> Column:
    return F.col("actual_result").isNotNull()


def batch_accuracy(attached: DataFrame, batch_size: int = 100) -> DataFrame:
    """Accuracy per deployment over consecutive batches of ``batch_size`` predictions.

    Rows are numbered within each deployment by ``logged_ts`` then ``request_id``
    (see ``position_within``: a busy deployment is spread over many tasks); batch
    ``b`` holds positions ``b*batch_size + 1`` to ``(b+1)*batch_size``.
    """
    # Numbering sorts and stores its rows, so the request text stays out of it.
    needed = attached.select(*JUDGED_COLUMNS)
    ranked = position_within(needed, ["deployment_crn"], ["logged_ts", "request_id"], "position")
    batched = ranked.withColumn("batch", F.floor((F.col("position") - 1) / F.lit(batch_size)).cast("long"))
    out = batched.groupBy("deployment_crn", "batch").agg(
        epoch_millis(F.min("logged_ts")).alias("start_ms"),
        epoch_millis(F.max("logged_ts")).alias("end_ms"),
        F.count(F.lit(1)).alias("n_scored"),
        F.count_if(_labelled()).alias("n_labelled"),
        F.count_if(F.col("correct")).alias("n_correct"),
        F.min("model_crn").alias("model_crn"),
    )
    return out.select(
        "deployment_crn", "batch", "start_ms", "end_ms", "n_scored", "n_labelled", "n_correct",
        F.try_divide(F.col("n_correct").cast("double"), F.col("n_labelled")).alias("accuracy"),
        "model_crn",
    )


# What it takes to put predictions in order and judge them; the request text isn't needed.
JUDGED_COLUMNS = ("deployment_crn", "logged_ts", "request_id", "model_crn", "actual_result", "correct")


def latest_full_batch(judged: DataFrame, batch_size: int = 100) -> DataFrame:
    """Per deployment, the last full batch of ``batch_accuracy`` that has a label; none without such a batch.

    Predictions are counted per hour first. Only hours from the one where the last labelled full
    batch may begin are put in order; the count of all earlier ones gives their first position.
    Should the newest hours hold no such batch after all, the deployment's next ones are tried.
    Predictions without a deployment are left out.
    """
    judged = judged.where(F.col("deployment_crn").isNotNull())
    hour = utc_hour_start("logged_ts")
    in_order = Window.partitionBy("deployment_crn").orderBy("hour")
    hours = judged.groupBy("deployment_crn", hour.alias("hour")).agg(F.count(F.lit(1)).alias("n"), F.count_if(_labelled()).alias("labelled"))
    hours = hours.withColumn("before", F.sum("n").over(in_order) - F.col("n"))
    everyone = Window.partitionBy("deployment_crn")
    hours = materialize(hours.withColumn("full", F.floor(F.sum("n").over(everyone) / batch_size) * batch_size), "hours")
    open_hours, found = hours.where((F.col("labelled") > 0) & (F.col("before") < F.col("full"))), None
    while not open_hours.isEmpty():
        # The batch of the last labelled row begins with or before that row's hour and ends a batch later at most.
        last = open_hours.groupBy("deployment_crn").agg(F.max(F.struct("hour", "before", "n")).alias("h")).select(
            "deployment_crn", F.col("h.hour").alias("last_hour"),
            (F.floor(F.col("h.before") / batch_size) * batch_size).alias("start"), (F.col("h.before") + F.col("h.n") + batch_size).alias("stop"),
        )
        span = hours.join(last, "deployment_crn").where("before + n > start AND before < stop").groupBy("deployment_crn").agg(
            F.min("hour").alias("from_hour"), F.max("hour").alias("to_hour"), F.min("before").alias("skipped"), F.first("start").alias("start")
        )
        rows = join_small(judged, materialize(span, "newest-hours"), ["deployment_crn"]).where(hour.between(F.col("from_hour"), F.col("to_hour")))
        placed = position_within(rows, ["deployment_crn"], ["logged_ts", "request_id"], "at")
        batches = placed.groupBy("deployment_crn", F.floor((F.col("skipped") + F.col("at") - 1) / batch_size).alias("batch")).agg(
            epoch_millis(F.max("logged_ts")).alias("end_ms"), F.count_if(_labelled()).alias("n_labelled"), F.count_if("correct").alias("n_correct"),
            F.count(F.lit(1)).alias("n"), F.first("start").alias("start"),
        ).where((F.col("n") == batch_size) & (F.col("n_labelled") > 0) & (F.col("batch") * batch_size >= F.col("start")))
        best = batches.groupBy("deployment_crn").agg(F.max(F.struct("batch", "end_ms", "n_labelled", "n_correct")).alias("b"))
        best = materialize(best.select("deployment_crn", "b.*"), "latest-batches")
        found = best if found is None else found.unionByName(best)
        rest = open_hours.join(last, "deployment_crn").where("hour < last_hour").select(open_hours.columns)
        open_hours = materialize(rest.join(best, "deployment_crn", "left_anti"), "earlier-hours")
    if found is None:
        found = judged.sparkSession.createDataFrame([], "deployment_crn string, batch long, end_ms long, n_labelled long, n_correct long")
    return found.select("deployment_crn", "batch", "end_ms", "n_labelled", (F.col("n_correct") / F.col("n_labelled")).alias("accuracy"))


def metric_records(batches: DataFrame) -> DataFrame:
    """Batch accuracies as stored metric records (model, deployment, interval, JSON metrics)."""
    return batches.select(
        "model_crn",
        "deployment_crn",
        F.col("start_ms").alias("start_ts_ms"),
        F.col("end_ms").alias("end_ts_ms"),
        F.to_json(F.struct("accuracy", "n_labelled", "n_correct")).alias("metrics"),
    )


def rolling_batch_accuracy(batches: DataFrame, span: int = 5) -> DataFrame:
    """Accuracy pooled over each batch and the ``span - 1`` batches before it.

    Each batch row is copied to the ``span`` batches it contributes to and summed
    there: a plain aggregation, so a deployment with many batches is still spread
    over many tasks (a window by deployment would put it in one).
    """
    shifted = batches.select(
        "deployment_crn",
        "n_correct",
        "n_labelled",
        F.explode(F.sequence(F.lit(0), F.lit(span - 1))).alias("lag"),
        "batch",
    ).withColumn("target", F.col("batch") + F.col("lag"))
    pooled = shifted.groupBy("deployment_crn", "target").agg(
        F.sum("n_correct").alias("c"),
        F.sum("n_labelled").alias("l"),
        F.max((F.col("lag") == 0).cast("int")).alias("present"),
    )
    return pooled.where(F.col("present") == 1).select(
        "deployment_crn",
        F.col("target").alias("batch"),
        F.try_divide(F.col("c").cast("double"), F.col("l")).alias("rolling_accuracy"),
    )


def first_batch_below(rolling: DataFrame, batches: DataFrame, threshold: float = 0.6) -> DataFrame:
    """Per deployment, the first batch whose smoothed accuracy is below ``threshold``."""
    below = rolling.where(F.col("rolling_accuracy") < threshold).join(
        batches.select("deployment_crn", "batch", "start_ms"), ["deployment_crn", "batch"]
    )
    first = below.groupBy("deployment_crn").agg(F.min(F.struct("batch", "start_ms", "rolling_accuracy")).alias("f"))
    return first.select("deployment_crn", "f.batch", "f.start_ms", "f.rolling_accuracy")


def accuracy_by(attached: DataFrame, keys: list[Column | str]) -> DataFrame:
    return attached.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_predictions"),
        F.count_if(_labelled()).alias("n_labelled"),
        F.count_if(F.col("correct")).alias("n_correct"),
    )


def accuracy_by_deployment(attached: DataFrame) -> DataFrame:
    agg = accuracy_by(attached, ["deployment_crn", "model_crn"])
    return agg.select(
        "deployment_crn", "model_crn", "n_predictions", "n_labelled",
        F.try_divide(F.col("n_correct").cast("double"), F.col("n_labelled")).alias("accuracy"),
    )


def hourly_accuracy_by_deployment(attached: DataFrame) -> DataFrame:
    agg = attached.where(_labelled()).groupBy("deployment_crn", utc_hour_start("logged_ts").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n_labelled"), F.count_if(F.col("correct")).alias("n_correct")
    )
    return agg.withColumn("accuracy", F.col("n_correct") / F.col("n_labelled"))


def confusion_counts_by_deployment(attached: DataFrame) -> DataFrame:
    return attached.where(_labelled()).groupBy("deployment_crn", "actual_result", "prediction").agg(
        F.count(F.lit(1)).alias("n")
    )


def precision_recall_by_class(attached: DataFrame, classes: tuple[int, ...] = (0, 1)) -> DataFrame:
    """Per deployment and class: support, precision, recall and F1 (null on a zero denominator)."""
    lab = attached.where(_labelled())
    aggs = []
    for c in classes:
        aggs += [
            F.count_if(F.col("actual_result") == c).alias(f"support_{c}"),
            F.count_if(F.col("prediction") == c).alias(f"predicted_{c}"),
            F.count_if((F.col("actual_result") == c) & (F.col("prediction") == c)).alias(f"hit_{c}"),
        ]
    per = lab.groupBy("deployment_crn").agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("class"),
                    F.col(f"support_{c}").alias("support"),
                    F.try_divide(F.col(f"hit_{c}").cast("double"), F.col(f"predicted_{c}")).alias("precision"),
                    F.try_divide(F.col(f"hit_{c}").cast("double"), F.col(f"support_{c}")).alias("recall"),
                )
                for c in classes
            ]
        )
    ).alias("r")
    out = per.select("deployment_crn", rows).select("deployment_crn", "r.*")
    f1 = F.try_divide(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    return out.withColumn("f1", f1)


def label_coverage_by_day(attached: DataFrame) -> DataFrame:
    agg = attached.groupBy("deployment_crn", utc_date("logged_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_predictions"), F.count_if(_labelled()).alias("n_labelled")
    )
    return agg.withColumn("coverage", F.col("n_labelled") / F.col("n_predictions"))


def positive_prediction_rate_by_day(log: DataFrame) -> DataFrame:
    """Share of predictions saying "cancelled", per deployment and UTC day, each request once."""
    firsts = first_predictions(log).select("log.*")
    return firsts.groupBy("deployment_crn", utc_date("logged_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_predictions"),
        F.avg(F.coalesce(F.col("prediction") == 1, F.lit(False)).cast("double")).alias("positive_rate"),
    )


def orphan_labels(labels: DataFrame, log: DataFrame) -> DataFrame:
    """Labels whose request id has no logged prediction (anti join on the id)."""
    ids = log.select("request_id").distinct()
    orphans = labels.join(ids, "request_id", "left_anti")
    return orphans.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("label_ts").alias("first_label_ts"),
        F.max("label_ts").alias("last_label_ts"),
    )


def label_corrections(labels: DataFrame) -> DataFrame:
    """Requests whose non-null labels disagree: how many, the first value and the final one."""
    known = labels.where(F.col("actual_result").isNotNull())
    per = known.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("n_labels"),
        (F.min("actual_result") != F.max("actual_result")).alias("differ"),
        F.min(F.struct("label_ts", "actual_result")).alias("first"),
        F.max(F.struct("label_ts", "actual_result")).alias("hi"),
        F.max(F.struct(F.col("label_ts"), (-F.col("actual_result")).alias("neg"))).alias("lo"),
    )
    final = F.when(F.col("hi.actual_result") == -F.col("lo.neg"), F.col("hi.actual_result"))
    return per.where("differ").select(
        "request_id", "n_labels", F.col("first.actual_result").alias("first_value"), final.alias("final_value")
    )


def duplicate_log_rows(log: DataFrame) -> DataFrame:
    """Re-delivered log rows per deployment and UTC day, and ids whose copies differ."""
    per_id = log.groupBy("deployment_crn", utc_date("logged_ts").alias("day"), "request_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct(*[F.col(c) for c in log.columns])).alias("variants"),
    )
    return per_id.groupBy("deployment_crn", "day").agg(
        F.sum("rows").cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("n_requests"),
        (F.sum("rows") - F.count(F.lit(1))).cast("long").alias("extra_rows"),
        F.count_if(F.col("variants") > 1).alias("conflicting"),
    )


def label_latency_quantiles(attached: DataFrame) -> DataFrame:
    """Seconds from prediction to label per deployment: exact count, approximate quantiles."""
    lat = attached.where(F.col("label_ts").isNotNull()).withColumn(
        "latency_s", (F.unix_micros("label_ts") - F.unix_micros("logged_ts")) / F.lit(1e6)
    )
    return quantiles_by(lat, ["deployment_crn"], "latency_s", "n_labelled")


def scoring_latency_quantiles(log: DataFrame, requests: DataFrame) -> DataFrame:
    """Milliseconds from sending a request to its first logged prediction, per deployment."""
    firsts = log_state(log, LOG_FIELDS[:2]).select("request_id", "log.deployment_crn", "log.logged_ts")
    paired = firsts.join(requests.select("request_id", "sent_ts"), "request_id")
    lat = paired.withColumn("latency_ms", (F.unix_micros("logged_ts") - F.unix_micros("sent_ts")) / F.lit(1e3))
    return quantiles_by(lat, ["deployment_crn"], "latency_ms", "n_requests")
