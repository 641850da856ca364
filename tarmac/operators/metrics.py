"""Stored metric records: parsing, validation, trends and the retraining decision."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.columns import allow_repeated_members, millis_to_utc_date, whole_json_sql

_NUMERIC_VARIANT = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"
RECORD_COLUMNS = ("model_crn", "deployment_crn", "start_ts_ms", "end_ts_ms")


def _member_type(metrics: Column, member: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(metrics, f"$.{member}", "variant"))


def numeric_member(metrics: Column, member: str = "accuracy") -> Column:
    """The member as a double when the parsed text is a JSON object and the member a JSON
    number; null when the member is missing, null, a string (even ``"0.81"``) or
    another type, and when the text was not valid JSON."""
    is_object = F.coalesce(F.schema_of_variant(metrics).startswith("OBJECT"), F.lit(False))
    is_number = F.coalesce(_member_type(metrics, member).rlike(_NUMERIC_VARIANT), F.lit(False))
    return F.when(is_object & is_number, F.try_variant_get(metrics, f"$.{member}", "double"))


def record_problem(metrics: Column, start: Column, end: Column, member: str = "accuracy") -> Column:
    """Why a parsed record has no usable value, first matching reason; null when it is fine."""
    is_object = F.coalesce(F.schema_of_variant(metrics).startswith("OBJECT"), F.lit(False))
    typ = _member_type(metrics, member)
    value = F.try_variant_get(metrics, f"$.{member}", "double")
    return (
        F.when(~is_object, F.lit("not_json"))
        .when(typ.isNull(), F.lit("missing"))
        .when(typ == "VOID", F.lit("null"))
        .when(~typ.rlike(_NUMERIC_VARIANT), F.lit("not_number"))
        .when((value < 0) | (value > 1) | F.isnan(value), F.lit("out_of_range"))
        .when(end < start, F.lit("bad_interval"))
    )


def _parsed(store: DataFrame) -> DataFrame:
    """Records with ``metrics`` parsed once; of a repeated member the last one counts."""
    allow_repeated_members(store.sparkSession)
    return store.withColumn("metrics", F.expr(whole_json_sql("metrics")))


def flatten_metrics(store: DataFrame, model_crn: str | None = None, deployment_crn: str | None = None) -> DataFrame:
    """One typed row per stored record, optionally for one model and/or deployment."""
    df = store
    if model_crn is not None:
        df = df.where(F.col("model_crn") == model_crn)
    if deployment_crn is not None:
        df = df.where(F.col("deployment_crn") == deployment_crn)
    return _parsed(df).select(*RECORD_COLUMNS, numeric_member(F.col("metrics")).alias("accuracy"))


def metric_record_problems(store: DataFrame) -> DataFrame:
    reason = record_problem(F.col("metrics"), F.col("start_ts_ms"), F.col("end_ts_ms"))
    return (
        _parsed(store).select("deployment_crn", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
        .groupBy("deployment_crn", "reason")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def latest_metric(flat: DataFrame) -> DataFrame:
    """Per deployment, the non-null accuracy with the greatest start, then end, then value."""
    known = flat.where(F.col("accuracy").isNotNull())
    latest = known.groupBy("deployment_crn").agg(
        F.max(F.struct("start_ts_ms", "end_ts_ms", "accuracy", "model_crn")).alias("m")
    )
    return latest.select("deployment_crn", "m.model_crn", "m.start_ts_ms", "m.end_ts_ms", "m.accuracy")


def retrain_decision(latest: DataFrame, threshold: float = 0.6) -> DataFrame:
    """Retrain exactly when the latest accuracy is strictly below ``threshold``."""
    return latest.select(
        "deployment_crn", "start_ts_ms", "accuracy", (F.col("accuracy") < F.lit(threshold)).alias("retrain")
    )


def daily_metric_accuracy(flat: DataFrame) -> DataFrame:
    known = flat.where(F.col("accuracy").isNotNull())
    return known.groupBy("deployment_crn", millis_to_utc_date("start_ts_ms").alias("day")).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.avg("accuracy").alias("mean_accuracy"),
        F.min("accuracy").alias("min_accuracy"),
    )
