"""Scoring requests: the body format, parsing with reasons, and request reports.

A request body is the JSON object ``{"feature": "<nine comma-separated fields>"}``
with the fields in model order: carrier, flight number, origin, destination,
scheduled departure (HHMM), scheduled elapsed minutes, distance, ISO week, hour.
Parsing uses Spark's JSON variant functions and regular expressions only, so a
malformed body yields a reason instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.columns import INTEGER_PATTERN, allow_repeated_members, strip_whitespace_sql, utc_date, whole_json_sql
from tarmac.operators.sizing import materialize
from tarmac.schemas import FEATURES

# Request field order, shared by encoding and parsing (model order).
REQUEST_FIELDS = FEATURES
TEXT_FIELDS = ("OP_CARRIER", "ORIGIN", "DEST")
INT_FIELDS = tuple(f for f in REQUEST_FIELDS if f not in TEXT_FIELDS)

BAD_JSON = "bad_json"
FIELD_COUNT = "field_count"
NOT_INTEGER = "not_integer"

def feature_text_sql(v: str) -> str:
    """SQL for the string member ``feature`` of a parsed JSON object (a variant); null otherwise."""
    is_object = f"coalesce(startswith(schema_of_variant({v}), 'OBJECT'), false)"
    is_string = f"coalesce(schema_of_variant(try_variant_get({v}, '$.feature', 'variant')) = 'STRING', false)"
    return f"CASE WHEN {is_object} AND {is_string} THEN try_variant_get({v}, '$.feature', 'string') END"


def parse_requests(requests: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per request: id, deployment, any ``keep`` columns, the nine typed fields
    and ``error`` (null when the body is valid).

    Errors, first failing check wins: ``bad_json`` (not a JSON object with a string
    member ``feature``), ``field_count`` (not exactly nine comma-separated fields;
    an empty feature is one field), ``not_integer`` (a numeric field is not an
    optional sign and digits fitting a 32-bit int; ``190.0`` fails). Other members
    are ignored; of a repeated member the last one counts. Each stage is its own
    projection, so that the generated code stays small.
    """
    allow_repeated_members(requests.sparkSession)
    base = ["request_id", "deployment_crn", *keep]
    ints_ok = " AND ".join(
        f"coalesce(_f{i} RLIKE '{INTEGER_PATTERN}' AND try_cast(_f{i} AS INT) IS NOT NULL, false)"
        for i, name in enumerate(REQUEST_FIELDS)
        if name in INT_FIELDS
    )
    typed = [
        f"CASE WHEN error IS NULL THEN {f'_f{i}' if n in TEXT_FIELDS else f'try_cast(_f{i} AS INT)'} END AS {n}"
        for i, n in enumerate(REQUEST_FIELDS)
    ]
    return (
        # Generated columns are computed once a row. Plain ones would be copied into every check of every field.
        requests.selectExpr(*base, f"explode(array({whole_json_sql('body')})) AS _v")
        .selectExpr(*base, f"explode(array({feature_text_sql('_v')})) AS _feature")
        .selectExpr(*base, "_feature", f"explode(array(transform(split(_feature, ',', -1), t -> {strip_whitespace_sql('t')}))) AS _parts")
        .selectExpr(
            *base,
            "_feature",
            "size(_parts) AS _n",
            *[f"get(_parts, {i}) AS _f{i}" for i in range(len(REQUEST_FIELDS))],
        )
        .selectExpr(
            "*",
            f"CASE WHEN _feature IS NULL THEN '{BAD_JSON}' "
            f"WHEN _n <> {len(REQUEST_FIELDS)} THEN '{FIELD_COUNT}' "
            f"WHEN NOT ({ints_ok}) THEN '{NOT_INTEGER}' END AS error",
        )
        .selectExpr(*base, *typed, "error")
    )


def encode_feature(df: DataFrame) -> Column:
    """The nine model fields joined by commas, numbers as plain integers.

    Elapsed time and distance are truncated toward zero. ``concat`` (not
    ``concat_ws``) keeps a null field from silently shortening the request.
    """
    parts = []
    for i, name in enumerate(REQUEST_FIELDS):
        c = F.col(name)
        text = c if name in TEXT_FIELDS else c.try_cast("long").cast("string")
        if i:
            parts.append(F.lit(","))
        parts.append(text)
    return F.concat(*parts)


def request_body(feature: Column) -> Column:
    """``{"feature": "<feature>"}`` with JSON escaping and one space after the colon."""
    return F.regexp_replace(F.to_json(F.struct(feature.alias("feature"))), r'^\{"feature":', '{"feature": ')


def encode_requests(training: DataFrame, label: str = "CANCELLED") -> DataFrame:
    """Training rows as request bodies, with the true outcome kept aside."""
    return training.select(
        request_body(encode_feature(training)).alias("body"), F.col(label).try_cast("int").alias("actual_result")
    )


def request_rejects_by_day(requests: DataFrame) -> DataFrame:
    """Rejected requests per deployment, UTC day of sending and reason, with their share.

    Every row counts once, also where ids repeat or are null.
    """
    rows = parse_requests(requests, keep=("sent_ts",)).select("deployment_crn", utc_date("sent_ts").alias("day"), "error")
    per_day = Window.partitionBy("deployment_crn", "day")
    counts = rows.groupBy("deployment_crn", "day", "error").agg(F.count(F.lit(1)).alias("n"))
    with_total = counts.withColumn("total", F.sum("n").over(per_day))
    return with_total.where(F.col("error").isNotNull()).select(
        "deployment_crn", "day", "error", F.col("n").alias("n_rejected"), (F.col("n") / F.col("total")).alias("share")
    )


def request_log_reconciliation(parsed: DataFrame, log: DataFrame) -> DataFrame:
    """Sent against logged requests per deployment.

    Request-side counts group by the request's deployment, log-side counts by the
    deployment in the log. Both joins are on the request id, with each side reduced
    to one row per id (and deployment) first, so no count needs a distinct.
    """
    req = parsed.select(
        "request_id", F.col("deployment_crn").alias("req_dep"), F.col("error").isNull().alias("valid")
    )
    logged_ids = log.select("request_id").distinct().withColumn("in_log", F.lit(True))
    req_side = (
        req.join(logged_ids, "request_id", "left")
        .groupBy(F.col("req_dep").alias("deployment_crn"))
        .agg(
            F.count(F.lit(1)).alias("n_requests"),
            F.count_if(F.col("valid")).alias("n_valid"),
            F.count_if(F.col("valid") & F.col("in_log").isNull()).alias("valid_not_logged"),
        )
    )
    log_pairs = log.select("request_id", F.col("deployment_crn").alias("log_dep")).distinct()
    req_ids = req.groupBy("request_id").agg(F.min(F.col("valid").cast("int")).alias("valid"))
    log_side = (
        log_pairs.join(req_ids, "request_id", "left")
        .groupBy(F.col("log_dep").alias("deployment_crn"))
        .agg(
            F.count(F.lit(1)).alias("n_logged"),
            F.count_if(F.col("valid").isNull()).alias("logged_without_request"),
            F.count_if(F.col("valid") == 0).alias("invalid_logged"),
        )
    )
    out = req_side.join(log_side, "deployment_crn", "full_outer")
    zero = F.lit(0).cast("long")
    return out.select(
        "deployment_crn",
        *[
            F.coalesce(F.col(c), zero).alias(c)
            for c in ["n_requests", "n_valid", "n_logged", "valid_not_logged", "logged_without_request", "invalid_logged"]
        ],
    )


def carrier_mix_drift(parsed: DataFrame, flights: DataFrame) -> DataFrame:
    """Each carrier's share of valid requests against its share of historical flights."""
    req = parsed.where(F.col("error").isNull()).groupBy("OP_CARRIER").agg(F.count(F.lit(1)).alias("r"))
    fl = flights.where(F.col("OP_CARRIER").isNotNull()).groupBy("OP_CARRIER").agg(F.count(F.lit(1)).alias("f"))
    both = req.join(fl, "OP_CARRIER", "full_outer").select(
        "OP_CARRIER",
        F.coalesce(F.col("r"), F.lit(0)).alias("r"),
        F.coalesce(F.col("f"), F.lit(0)).alias("f"),
    )
    both = materialize(both, "carrier-counts")
    all_r, all_f = (float(n or 0) for n in both.agg(F.sum("r"), F.sum("f")).first())
    shares = both.select(
        "OP_CARRIER",
        F.coalesce(F.try_divide(F.col("r").cast("double"), F.lit(all_r)), F.lit(0.0)).alias(
            "request_share"
        ),
        F.coalesce(F.try_divide(F.col("f").cast("double"), F.lit(all_f)), F.lit(0.0)).alias(
            "flight_share"
        ),
    )
    return shares.withColumn("shift", F.col("request_share") - F.col("flight_share"))
