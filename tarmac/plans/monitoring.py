"""Monitoring jobs over the prediction log, late labels, requests and stored metrics.

Each job takes the folder holding the input tables and returns a DataFrame; the
``*_SQL`` constants state the same results in plain SQL over views named after
the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import metrics as M
from tarmac.operators import monitoring as O
from tarmac.operators import requests as R
from tarmac.operators.drift import accuracy_change_causes as monthly_causes
from tarmac.operators.drift import feature_drift
from tarmac.operators.sampling import add_hour_and_week, drop_incomplete
from tarmac.operators.sizing import materialize
from tarmac.plans.flights import FLIGHTS_SQL, load_flights
from tarmac.schemas import CATEGORICAL_FEATURES, FEATURES, LABEL, NEGATIVE, NUMERIC_FEATURES, POSITIVE, TRAINING_COLUMNS
from tarmac.session import input_tag, path_exists, shared_dir
from tarmac.sources.feeds import read_table

# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).
# ---------------------------------------------------------------------------

_ATTACHED_CTE = """
lg AS (
  SELECT request_id, deployment_crn, model_crn, logged_ts, input_data, prediction FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY logged_ts, deployment_crn, model_crn,
                                 input_data NULLS FIRST, prediction NULLS FIRST) AS rn
    FROM prediction_log) WHERE rn = 1),
lmax AS (
  SELECT request_id, max(label_ts) AS label_ts FROM late_labels
  WHERE actual_result IS NOT NULL GROUP BY 1),
lv AS (
  SELECT l.request_id, m.label_ts,
         CASE WHEN min(l.actual_result) = max(l.actual_result) THEN min(l.actual_result) END AS actual_result
  FROM late_labels l JOIN lmax m ON l.request_id = m.request_id AND l.label_ts = m.label_ts
  WHERE l.actual_result IS NOT NULL GROUP BY 1, 2),
attached AS (
  SELECT lg.request_id, deployment_crn, model_crn, logged_ts, input_data, prediction,
         lv.actual_result::INTEGER AS actual_result, lv.label_ts, prediction = lv.actual_result AS correct
  FROM lg LEFT JOIN lv ON lg.request_id = lv.request_id)
"""
_WITH_ATTACHED = "WITH " + _ATTACHED_CTE

ATTACH_LATE_LABELS_SQL = _WITH_ATTACHED + "SELECT * FROM attached"
UPSERT_LABELLED_PREDICTIONS_SQL = ATTACH_LATE_LABELS_SQL

_BATCHES_CTE = """,
ranked AS (
  SELECT *, (row_number() OVER (PARTITION BY deployment_crn ORDER BY logged_ts, request_id) - 1) // 100 AS batch
  FROM attached),
batches AS (
  SELECT deployment_crn, batch::BIGINT AS batch, (epoch_us(min(logged_ts)) // 1000)::BIGINT AS start_ms,
         (epoch_us(max(logged_ts)) // 1000)::BIGINT AS end_ms, count(*)::BIGINT AS n_scored,
         count(actual_result)::BIGINT AS n_labelled, count_if(correct IS TRUE)::BIGINT AS n_correct,
         CASE WHEN count(actual_result) > 0 THEN count_if(correct IS TRUE)::DOUBLE / count(actual_result) END AS accuracy
  FROM ranked GROUP BY 1, 2)
"""
BATCH_ACCURACY_SQL = _WITH_ATTACHED + _BATCHES_CTE + "SELECT * FROM batches"
_ROLLING_CTE = """,
rolling AS (
  SELECT a.deployment_crn, a.batch,
         CASE WHEN sum(b.n_labelled) > 0 THEN sum(b.n_correct)::DOUBLE / sum(b.n_labelled) END AS rolling_accuracy
  FROM batches a JOIN batches b ON a.deployment_crn = b.deployment_crn AND b.batch BETWEEN a.batch - 4 AND a.batch
  GROUP BY 1, 2)
"""
ROLLING_BATCH_ACCURACY_SQL = _WITH_ATTACHED + _BATCHES_CTE + _ROLLING_CTE + "SELECT * FROM rolling"
FIRST_BATCH_BELOW_THRESHOLD_SQL = (
    _WITH_ATTACHED
    + _BATCHES_CTE
    + _ROLLING_CTE
    + """SELECT deployment_crn, batch, start_ms, rolling_accuracy FROM (
  SELECT r.deployment_crn, r.batch, b.start_ms, r.rolling_accuracy,
         row_number() OVER (PARTITION BY r.deployment_crn ORDER BY r.batch) AS rn
  FROM rolling r JOIN batches b USING (deployment_crn, batch) WHERE r.rolling_accuracy < 0.6) WHERE rn = 1"""
)
HOURLY_ACCURACY_BY_DEPLOYMENT_SQL = (
    _WITH_ATTACHED
    + """SELECT deployment_crn, date_trunc('hour', logged_ts) AS hour_start, count(*)::BIGINT AS n_labelled,
       count_if(correct IS TRUE)::BIGINT AS n_correct, count_if(correct IS TRUE)::DOUBLE / count(*) AS accuracy
FROM attached WHERE actual_result IS NOT NULL GROUP BY 1, 2"""
)
ACCURACY_BY_DEPLOYMENT_SQL = (
    _WITH_ATTACHED
    + """SELECT deployment_crn, model_crn, count(*)::BIGINT AS n_predictions, count(actual_result)::BIGINT AS n_labelled,
       CASE WHEN count(actual_result) > 0 THEN count_if(correct IS TRUE)::DOUBLE / count(actual_result) END AS accuracy
FROM attached GROUP BY 1, 2"""
)
CONFUSION_COUNTS_BY_DEPLOYMENT_SQL = (
    _WITH_ATTACHED
    + """SELECT deployment_crn, actual_result, prediction, count(*)::BIGINT AS n
FROM attached WHERE actual_result IS NOT NULL GROUP BY 1, 2, 3"""
)
PRECISION_RECALL_BY_CLASS_SQL = (
    _WITH_ATTACHED
    + """, c AS (SELECT deployment_crn, k.class,
       count_if(actual_result = k.class)::BIGINT AS support,
       count_if(prediction = k.class) AS predicted,
       count_if(actual_result = k.class AND prediction = k.class) AS hit
  FROM attached, (VALUES (0), (1)) k(class) WHERE actual_result IS NOT NULL GROUP BY 1, 2),
p AS (SELECT deployment_crn, class::INTEGER AS class, support,
       CASE WHEN predicted > 0 THEN hit::DOUBLE / predicted END AS precision,
       CASE WHEN support > 0 THEN hit::DOUBLE / support END AS recall FROM c)
SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) END AS f1 FROM p"""
)
LABEL_COVERAGE_BY_DAY_SQL = (
    _WITH_ATTACHED
    + """SELECT deployment_crn, CAST(logged_ts AS DATE) AS day, count(*)::BIGINT AS n_predictions,
       count(actual_result)::BIGINT AS n_labelled, count(actual_result)::DOUBLE / count(*) AS coverage
FROM attached GROUP BY 1, 2"""
)
POSITIVE_PREDICTION_RATE_BY_DAY_SQL = (
    _WITH_ATTACHED
    + """SELECT deployment_crn, CAST(logged_ts AS DATE) AS day, count(*)::BIGINT AS n_predictions,
       avg(CASE WHEN prediction = 1 THEN 1.0 ELSE 0.0 END)::DOUBLE AS positive_rate
FROM lg GROUP BY 1, 2"""
)
ORPHAN_LABELS_SQL = """
SELECT request_id, count(*)::BIGINT AS n_rows, min(label_ts) AS first_label_ts, max(label_ts) AS last_label_ts
FROM late_labels WHERE request_id NOT IN (SELECT request_id FROM prediction_log) GROUP BY 1"""
LABEL_CORRECTIONS_SQL = (
    _WITH_ATTACHED
    + """, k AS (SELECT request_id, count(*)::BIGINT AS n_labels,
               arg_min(actual_result, (label_ts, actual_result)) AS first_value
        FROM late_labels WHERE actual_result IS NOT NULL GROUP BY 1
        HAVING count(DISTINCT actual_result) >= 2)
SELECT k.request_id, n_labels, first_value::INTEGER AS first_value, lv.actual_result::INTEGER AS final_value
FROM k LEFT JOIN lv USING (request_id)"""
)
DUPLICATE_LOG_ROWS_SQL = """
SELECT deployment_crn, day, sum(n)::BIGINT AS n_rows, count(*)::BIGINT AS n_requests,
       (sum(n) - count(*))::BIGINT AS extra_rows, count_if(v > 1)::BIGINT AS conflicting
FROM (SELECT deployment_crn, CAST(logged_ts AS DATE) AS day, request_id, count(*) AS n,
             count(DISTINCT (request_id, deployment_crn, model_crn, logged_ts, input_data, prediction)) AS v
      FROM prediction_log GROUP BY 1, 2, 3) GROUP BY 1, 2"""

_PARSED_CTE = """
rq AS (
  SELECT request_id, deployment_crn, sent_ts, body,
         CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.feature') = 'VARCHAR'
              THEN json_extract_string(body, '$.feature') END AS feature
  FROM scoring_requests),
rs AS (SELECT *, string_split(feature, ',') AS parts FROM rq),
rf AS (SELECT *, list_transform(parts, lambda x: regexp_replace(x, '^\\s+|\\s+$', '', 'g')) AS f FROM rs),
rc AS (SELECT *,
         CASE WHEN feature IS NULL THEN 'bad_json'
              WHEN len(parts) <> 9 THEN 'field_count'
              WHEN NOT list_bool_and(list_transform([f[2], f[5], f[6], f[7], f[8], f[9]],
                     lambda x: regexp_matches(x, '^[+-]?[0-9]+$') AND TRY_CAST(x AS INTEGER) IS NOT NULL))
                THEN 'not_integer' END AS error
       FROM rf),
parsed AS (
  SELECT request_id, deployment_crn,
         CASE WHEN error IS NULL THEN f[1] END AS OP_CARRIER,
         CASE WHEN error IS NULL THEN TRY_CAST(f[2] AS INTEGER) END AS OP_CARRIER_FL_NUM,
         CASE WHEN error IS NULL THEN f[3] END AS ORIGIN,
         CASE WHEN error IS NULL THEN f[4] END AS DEST,
         CASE WHEN error IS NULL THEN TRY_CAST(f[5] AS INTEGER) END AS CRS_DEP_TIME,
         CASE WHEN error IS NULL THEN TRY_CAST(f[6] AS INTEGER) END AS CRS_ELAPSED_TIME,
         CASE WHEN error IS NULL THEN TRY_CAST(f[7] AS INTEGER) END AS DISTANCE,
         CASE WHEN error IS NULL THEN TRY_CAST(f[8] AS INTEGER) END AS WEEK,
         CASE WHEN error IS NULL THEN TRY_CAST(f[9] AS INTEGER) END AS HOUR,
         error, sent_ts, body
  FROM rc)
"""
PARSE_REQUESTS_SQL = (
    "WITH "
    + _PARSED_CTE
    + """SELECT request_id, deployment_crn, OP_CARRIER, OP_CARRIER_FL_NUM, ORIGIN, DEST, CRS_DEP_TIME,
       CRS_ELAPSED_TIME, DISTANCE, WEEK, HOUR, error FROM parsed"""
)
REQUEST_REJECTS_BY_DAY_SQL = (
    "WITH "
    + _PARSED_CTE
    + """, g AS (SELECT deployment_crn, CAST(sent_ts AS DATE) AS day, error, count(*) AS n FROM parsed GROUP BY ALL)
SELECT deployment_crn, day, error, n::BIGINT AS n_rejected, n::DOUBLE / sum(n) OVER (PARTITION BY deployment_crn, day) AS share
FROM g QUALIFY error IS NOT NULL"""
)
REQUEST_LOG_RECONCILIATION_SQL = (
    "WITH "
    + _PARSED_CTE
    + """, lp AS (SELECT DISTINCT request_id, deployment_crn FROM prediction_log),
a AS (SELECT deployment_crn, count(*)::BIGINT AS n_requests, count_if(error IS NULL)::BIGINT AS n_valid,
             count_if(error IS NULL AND request_id NOT IN (SELECT request_id FROM prediction_log))::BIGINT AS valid_not_logged
      FROM parsed GROUP BY 1),
b AS (SELECT lp.deployment_crn, count(*)::BIGINT AS n_logged,
             count_if(p.request_id IS NULL)::BIGINT AS logged_without_request,
             count_if(p.error IS NOT NULL)::BIGINT AS invalid_logged
      FROM lp LEFT JOIN parsed p ON lp.request_id = p.request_id GROUP BY 1)
SELECT coalesce(a.deployment_crn, b.deployment_crn) AS deployment_crn,
       coalesce(n_requests, 0)::BIGINT AS n_requests, coalesce(n_valid, 0)::BIGINT AS n_valid,
       coalesce(n_logged, 0)::BIGINT AS n_logged, coalesce(valid_not_logged, 0)::BIGINT AS valid_not_logged,
       coalesce(logged_without_request, 0)::BIGINT AS logged_without_request,
       coalesce(invalid_logged, 0)::BIGINT AS invalid_logged
FROM a FULL OUTER JOIN b ON a.deployment_crn = b.deployment_crn"""
)
CARRIER_MIX_DRIFT_SQL = (
    "WITH "
    + _PARSED_CTE
    + """, fl AS ("""
    + f"SELECT OP_CARRIER FROM ({FLIGHTS_SQL}) f WHERE OP_CARRIER IS NOT NULL"
    + """),
r AS (SELECT OP_CARRIER, count(*) AS r FROM parsed WHERE error IS NULL GROUP BY 1),
f AS (SELECT OP_CARRIER, count(*) AS f FROM fl GROUP BY 1),
j AS (SELECT coalesce(r.OP_CARRIER, f.OP_CARRIER) AS OP_CARRIER, coalesce(r, 0) AS r, coalesce(f, 0) AS f
      FROM r FULL OUTER JOIN f ON r.OP_CARRIER = f.OP_CARRIER),
s AS (SELECT OP_CARRIER, coalesce(r::DOUBLE / nullif(sum(r) OVER (), 0), 0) AS request_share,
             coalesce(f::DOUBLE / nullif(sum(f) OVER (), 0), 0) AS flight_share FROM j)
SELECT OP_CARRIER, request_share, flight_share, request_share - flight_share AS shift FROM s"""
)
STREAM_REQUEST_REJECTS_SQL = (
    "WITH " + _PARSED_CTE + "SELECT request_id, deployment_crn, sent_ts, body, error FROM parsed WHERE error IS NOT NULL"
)


def _cells_sql(source: str, keep: str) -> str:
    """One row per feature: a category as text, a number as a double."""
    return " UNION ALL ".join(
        f"SELECT {keep}, '{c}' AS feature, {f'CAST({c} AS VARCHAR)' if c in CATEGORICAL_FEATURES else 'NULL'} AS txt, "
        f"{f'CAST({c} AS DOUBLE)' if c in NUMERIC_FEATURES else 'NULL'} AS num FROM {source}"
        for c in FEATURES
    )


FEATURE_DRIFT_BY_DEPLOYMENT_SQL = (
    "WITH "
    + _PARSED_CTE
    + f""", fl AS (SELECT *, CAST(trunc(CRS_DEP_TIME / 100) AS INTEGER) AS HOUR, CAST(weekofyear(FL_DATE) AS INTEGER) AS WEEK,
              CASE WHEN CANCELLED = 1 THEN 100 WHEN CANCELLED = 0 THEN 3 END AS weight FROM ({FLIGHTS_SQL}) f),
tr AS (SELECT * FROM fl WHERE weight IS NOT NULL AND {' AND '.join(f'{c} IS NOT NULL' for c in TRAINING_COLUMNS)}
       AND NOT isnan(CRS_ELAPSED_TIME) AND NOT isnan(DISTANCE)),
total AS (SELECT sum(weight) AS T FROM tr),
rq2 AS (SELECT *, CAST(date_trunc('week', sent_ts) AS DATE) AS week_start FROM parsed WHERE error IS NULL),
tc AS (SELECT feature, txt, num, sum(weight) AS w FROM ({_cells_sql('tr', 'weight')}) GROUP BY ALL),
rc2 AS (SELECT deployment_crn, week_start, feature, txt, num, count(*) AS n FROM ({_cells_sql('rq2', 'deployment_crn, week_start')}) GROUP BY ALL),
vals AS (SELECT DISTINCT feature, num FROM (SELECT feature, num FROM tc UNION ALL SELECT feature, num FROM rc2) WHERE num IS NOT NULL),
bins AS (SELECT v.feature, v.num, CAST(least(9, 10 * coalesce(sum(t.w), 0) // (SELECT T FROM total)) AS VARCHAR) AS bin
         FROM vals v LEFT JOIN tc t ON t.feature = v.feature AND t.num < v.num GROUP BY 1, 2),
q AS (SELECT tc.feature, coalesce(txt, bin) AS bin, sum(w) / (SELECT T FROM total) AS q
      FROM tc LEFT JOIN bins b ON b.feature = tc.feature AND b.num = tc.num GROUP BY 1, 2),
g AS (SELECT deployment_crn, week_start, feature, sum(n)::BIGINT AS n_requests FROM rc2 GROUP BY 1, 2, 3),
p AS (SELECT deployment_crn, week_start, r.feature, coalesce(txt, bin) AS bin, sum(n) AS n
      FROM rc2 r LEFT JOIN bins b ON b.feature = r.feature AND b.num = r.num GROUP BY ALL),
every AS (SELECT feature, bin FROM q UNION SELECT feature, bin FROM p),
s AS (SELECT g.*, greatest(coalesce(p.n, 0) / n_requests, 0.0001) AS p, greatest(coalesce(q.q, 0), 0.0001) AS q
      FROM g JOIN every e ON e.feature = g.feature LEFT JOIN q ON q.feature = e.feature AND q.bin = e.bin
      LEFT JOIN p ON p.deployment_crn = g.deployment_crn AND p.week_start = g.week_start AND p.feature = g.feature AND p.bin = e.bin)
SELECT deployment_crn, week_start, feature, n_requests, CASE WHEN (SELECT T FROM total) > 0 THEN sum((p - q) * ln(p / q)) END AS psi
FROM s GROUP BY ALL"""
)

ACCURACY_CHANGE_CAUSES_SQL = (
    "WITH "
    + _ATTACHED_CTE
    + ", "
    + _PARSED_CTE.replace("FROM scoring_requests", "FROM (SELECT *, logged_ts AS sent_ts, input_data AS body FROM attached WHERE actual_result IS NOT NULL)")
    + f""", j AS (SELECT p.*, date_trunc('month', sent_ts)::DATE AS month, coalesce(a.correct, false)::INTEGER AS hit
  FROM parsed p JOIN attached a USING (request_id) WHERE error IS NULL),
c AS (SELECT deployment_crn, month, feature, coalesce(txt, num::VARCHAR) AS v, count(*) AS n, sum(hit) AS h
      FROM ({_cells_sql('j', 'deployment_crn, month, hit')}) GROUP BY ALL),
m AS (SELECT deployment_crn, month, count(*) AS n, avg(hit) AS accuracy FROM j GROUP BY 1, 2),
pairs AS (SELECT *, lag(month) OVER w AS earlier, lag(n) OVER w AS n0, lag(accuracy) OVER w AS accuracy0
          FROM m WINDOW w AS (PARTITION BY deployment_crn ORDER BY month) QUALIFY earlier IS NOT NULL),
vals AS (SELECT DISTINCT p.deployment_crn, p.month, p.earlier, p.n0, p.n AS n1, accuracy0, accuracy, feature, v
         FROM pairs p JOIN c ON c.deployment_crn = p.deployment_crn AND c.month IN (p.month, p.earlier)),
r AS (SELECT x.*, coalesce(b.n, 0) / n0 AS p0, coalesce(a.n, 0) / n1 AS p1, coalesce(b.h / b.n, a.h / a.n) AS a0, coalesce(a.h / a.n, b.h / b.n) AS a1
      FROM vals x LEFT JOIN c a ON a.deployment_crn = x.deployment_crn AND a.month = x.month AND a.feature = x.feature AND a.v = x.v
      LEFT JOIN c b ON b.deployment_crn = x.deployment_crn AND b.month = x.earlier AND b.feature = x.feature AND b.v = x.v)
SELECT deployment_crn, month, feature, accuracy0 AS accuracy_before, accuracy AS accuracy_now,
       sum((p1 - p0) * (a0 + a1) / 2) AS traffic_effect, sum((a1 - a0) * (p0 + p1) / 2) AS model_effect FROM r GROUP BY ALL"""
)

_FLAT_CTE = """
flat AS (
  SELECT model_crn, deployment_crn, start_ts_ms, end_ts_ms,
         CASE WHEN json_valid(metrics) AND json_type(metrics) = 'OBJECT'
                   AND json_type(metrics, '$.accuracy') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'INTEGER')
              THEN json_extract(metrics, '$.accuracy')::DOUBLE END AS accuracy
  FROM metric_store)
"""
FLATTEN_METRICS_SQL = "WITH " + _FLAT_CTE + "SELECT * FROM flat"
LATEST_METRIC_PER_DEPLOYMENT_SQL = (
    "WITH "
    + _FLAT_CTE
    + """SELECT deployment_crn, model_crn, start_ts_ms, end_ts_ms, accuracy FROM (
  SELECT *, row_number() OVER (PARTITION BY deployment_crn
                               ORDER BY start_ts_ms DESC, end_ts_ms DESC, accuracy DESC, model_crn DESC) AS rn
  FROM flat WHERE accuracy IS NOT NULL) WHERE rn = 1"""
)
RETRAIN_DECISION_SQL = (
    f"SELECT deployment_crn, start_ts_ms, accuracy, accuracy < 0.6 AS retrain FROM ({LATEST_METRIC_PER_DEPLOYMENT_SQL})"
)
DAILY_METRIC_ACCURACY_SQL = (
    "WITH "
    + _FLAT_CTE
    + """SELECT deployment_crn, CAST(to_timestamp(start_ts_ms / 1000) AS DATE) AS day, count(*)::BIGINT AS n_records,
       avg(accuracy) AS mean_accuracy, min(accuracy) AS min_accuracy
FROM flat WHERE accuracy IS NOT NULL GROUP BY 1, 2"""
)
METRIC_RECORD_PROBLEMS_SQL = """
SELECT deployment_crn, reason, count(*)::BIGINT AS n FROM (
  SELECT deployment_crn,
    CASE WHEN NOT coalesce(json_valid(metrics), false) OR json_type(metrics) <> 'OBJECT' THEN 'not_json'
         WHEN json_type(metrics, '$.accuracy') IS NULL THEN 'missing'
         WHEN json_type(metrics, '$.accuracy') = 'NULL' THEN 'null'
         WHEN json_type(metrics, '$.accuracy') NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'INTEGER') THEN 'not_number'
         WHEN json_extract(metrics, '$.accuracy')::DOUBLE NOT BETWEEN 0 AND 1 THEN 'out_of_range'
         WHEN end_ts_ms < start_ts_ms THEN 'bad_interval' END AS reason
  FROM metric_store) WHERE reason IS NOT NULL GROUP BY 1, 2"""

# ---------------------------------------------------------------------------
# Jobs.
# ---------------------------------------------------------------------------


def _log(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "prediction_log")


def _labels(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "late_labels")


def _attached(spark: SparkSession, d: str) -> DataFrame:
    return O.judge_predictions(_log(spark, d), _labels(spark, d))


def attach_late_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.attach_late_labels(_log(spark, tables_dir), _labels(spark, tables_dir))


def upsert_labelled_predictions(
    spark: SparkSession, tables_dir: str, table_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Merges the late labels, then the prediction log, into a stored labelled-prediction
    table, in ``batches`` slices each, and returns the table.

    Labels are merged before their log rows on purpose: a label that arrives first
    still applies. The merge is idempotent, so running the job again on the same
    table and input changes nothing.
    """
    from tarmac.plans.upsert import LabelledPredictionTable

    table_dir = table_dir or shared_dir(spark, "tables", f"labelled_predictions_{input_tag(tables_dir)}")
    table = LabelledPredictionTable(spark, table_dir)
    slice_of = F.pmod(F.xxhash64("request_id"), F.lit(batches))
    labels, log = _labels(spark, tables_dir), _log(spark, tables_dir)
    for i in range(batches):
        table.merge(labels=labels.where(slice_of == i))
    for i in range(batches):
        table.merge(log=log.where(slice_of == i))
    return table.read()


def compute_batch_accuracy(
    spark: SparkSession, tables_dir: str, metrics_dir: str | None = None, batch_size: int = 100
) -> DataFrame:
    """Computes batch accuracies, stores them in a folder of this run, and returns the stored table.

    One metric record per batch is appended to ``metrics_dir``, unless an equal one is there
    already: a second run adds records only for batches that late rows or labels have changed.
    """
    stored = materialize(O.batch_accuracy(_attached(spark, tables_dir), batch_size), "batch_accuracy")
    metrics_dir = metrics_dir or shared_dir(spark, "metrics", f"batch_accuracy_{input_tag(tables_dir)}")
    records = O.metric_records(stored)
    if path_exists(spark, metrics_dir):
        records = materialize(records.subtract(spark.read.schema(records.schema).json(metrics_dir)), "new_metrics")
    records.write.mode("append").json(metrics_dir)
    return stored


def batch_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    stored = compute_batch_accuracy(spark, tables_dir)
    return stored.drop("model_crn")


def rolling_batch_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.rolling_batch_accuracy(O.batch_accuracy(_attached(spark, tables_dir)))


def first_batch_below_threshold(spark: SparkSession, tables_dir: str, threshold: float = 0.6) -> DataFrame:
    batches = O.batch_accuracy(_attached(spark, tables_dir))
    return O.first_batch_below(O.rolling_batch_accuracy(batches), batches, threshold)


def hourly_accuracy_by_deployment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.hourly_accuracy_by_deployment(_attached(spark, tables_dir))


def accuracy_by_deployment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.accuracy_by_deployment(_attached(spark, tables_dir))


def confusion_counts_by_deployment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.confusion_counts_by_deployment(_attached(spark, tables_dir))


def precision_recall_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.precision_recall_by_class(_attached(spark, tables_dir))


def label_coverage_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.label_coverage_by_day(_attached(spark, tables_dir))


def positive_prediction_rate_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.positive_prediction_rate_by_day(_log(spark, tables_dir))


def orphan_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.orphan_labels(_labels(spark, tables_dir), _log(spark, tables_dir))


def label_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.label_corrections(_labels(spark, tables_dir))


def duplicate_log_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.duplicate_log_rows(_log(spark, tables_dir))


def label_latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.label_latency_quantiles(_attached(spark, tables_dir))


def scoring_latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.scoring_latency_quantiles(_log(spark, tables_dir), read_table(spark, tables_dir, "scoring_requests"))


def _parsed(spark: SparkSession, d: str) -> DataFrame:
    return R.parse_requests(read_table(spark, d, "scoring_requests"))


def parse_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _parsed(spark, tables_dir)


def request_rejects_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.request_rejects_by_day(read_table(spark, tables_dir, "scoring_requests"))


def request_log_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.request_log_reconciliation(_parsed(spark, tables_dir), _log(spark, tables_dir))


def carrier_mix_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.carrier_mix_drift(_parsed(spark, tables_dir), load_flights(spark, tables_dir))


def feature_drift_by_deployment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each week's requests of a deployment are from the rows its model learned from.

    The training table keeps every cancelled flight and three in a hundred others, so a flight
    weighs 100 or 3, whatever the sample.
    """
    flights = drop_incomplete(add_hour_and_week(load_flights(spark, tables_dir)).select(*TRAINING_COLUMNS))
    weight = F.when(F.col(LABEL) == POSITIVE, 100).when(F.col(LABEL) == NEGATIVE, 3).cast("long")
    training = flights.withColumn("weight", weight).where("weight IS NOT NULL")
    requests = R.parse_requests(read_table(spark, tables_dir, "scoring_requests"), keep=("sent_ts",)).where("error IS NULL")
    return feature_drift(requests, training)


def replayable_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged requests with a label and a valid body: their features, the ``deployed`` model's prediction and the label."""
    labelled = attach_late_labels(spark, tables_dir).where("actual_result IS NOT NULL").withColumnsRenamed({"input_data": "body", "prediction": "deployed"})
    return materialize(R.parse_requests(labelled, keep=("logged_ts", "deployed", "actual_result")).where("error IS NULL"), "replayable")


def accuracy_change_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether a deployment's accuracy changed with its traffic or with how well the model does on it."""
    right = F.coalesce(F.col("deployed") == F.col("actual_result"), F.lit(False))
    return monthly_causes(replayable_requests(spark, tables_dir).withColumn("right", right))


def _store(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "metric_store")


def flatten_metrics(
    spark: SparkSession, tables_dir: str, model_crn: str | None = None, deployment_crn: str | None = None
) -> DataFrame:
    return M.flatten_metrics(_store(spark, tables_dir), model_crn, deployment_crn)


def latest_metric_per_deployment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.latest_metric(M.flatten_metrics(_store(spark, tables_dir)))


def retrain_decision_table(spark: SparkSession, tables_dir: str, threshold: float = 0.6) -> DataFrame:
    """The decision alone: per deployment, whether its latest accuracy is below ``threshold``."""
    return M.retrain_decision(M.latest_metric(M.flatten_metrics(_store(spark, tables_dir))), threshold)


def daily_metric_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.daily_metric_accuracy(M.flatten_metrics(_store(spark, tables_dir)))


def metric_record_problems(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.metric_record_problems(_store(spark, tables_dir))


