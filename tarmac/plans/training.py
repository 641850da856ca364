"""Training-set, model and scoring jobs.

The training table is derived from the flight table by keyed sampling (see
``tarmac.operators.sampling``), stored once per input folder, and read by every
job that needs "the training set". The model is fitted on its training split,
saved as one Pipeline model, and loaded by the scoring jobs.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import model as MD
from tarmac.operators import requests as R
from tarmac.operators import sampling as S
from tarmac.operators.sizing import materialize
from tarmac.plans.flights import feeds_tag, load_flights
from tarmac.schemas import CATEGORICAL_FEATURES, FEATURES, LABEL, TRAINING_COLUMNS
from tarmac.session import input_tag, run_id, shared_dir
from tarmac.sources.catalog import csv_sink
from tarmac.sources.feeds import ROW_KEY, read_table
from tarmac.streaming.store import BatchTable

NEGATIVE_FRACTION = 0.03
SAMPLE_SEED = 3
SPLIT_SEED = 42
TEST_FRACTION = 0.25


# ---------------------------------------------------------------------------
# Training table.
# ---------------------------------------------------------------------------


def training_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored training table of the present feeds (with its row key), built first when absent."""
    name = f"training_{input_tag(tables_dir)}_{feeds_tag(spark, tables_dir)}"
    flights = load_flights(spark, tables_dir, with_row_key=True)
    training = S.build_training_set(flights, NEGATIVE_FRACTION, SAMPLE_SEED, key=ROW_KEY)
    table = BatchTable(spark, shared_dir(spark, "tables", name), training.schema)
    table.add(0, training)
    return table.read()


def export_training_table(spark: SparkSession, tables_dir: str) -> str:
    """Exports the training table as CSV with a header to a new folder and returns its path."""
    path = shared_dir(spark, "exports", f"training_{input_tag(tables_dir)}", run_id())
    csv_sink(training_table(spark, tables_dir).drop(ROW_KEY), path)
    return path


def training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows with a value in each of the 12 columns (the model's input set)."""
    return S.drop_incomplete(training_table(spark, tables_dir), TRAINING_COLUMNS)


def build_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rebalanced training table, stored and exported as CSV."""
    export_training_table(spark, tables_dir)
    return training_table(spark, tables_dir).drop(ROW_KEY)


def split_train_test(spark: SparkSession, tables_dir: str, seed: int = SPLIT_SEED) -> DataFrame:
    rows = training_rows(spark, tables_dir)
    return S.train_test_split(rows, TEST_FRACTION, seed, key=ROW_KEY).drop(ROW_KEY)


def category_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MD.category_levels(training_rows(spark, tables_dir))


def feature_scale_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = training_rows(spark, tables_dir)
    return MD.feature_scale_factors(rows, MD.category_levels(rows))


def draw_eval_batches(
    spark: SparkSession, tables_dir: str, batches: int = 10, size: int = 100, seed: int = 11
) -> DataFrame:
    return S.draw_eval_batches(training_rows(spark, tables_dir), batches, size, seed)


def encode_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.encode_requests(training_rows(spark, tables_dir))


# ---------------------------------------------------------------------------
# Model.
# ---------------------------------------------------------------------------


def model_path(spark: SparkSession, tables_dir: str, params: MD.ModelParams = MD.ModelParams()) -> str:
    return shared_dir(spark, "models", f"cancellation_{input_tag(tables_dir)}_{feeds_tag(spark, tables_dir)}_{params.tag()}")


def _saved_models(spark: SparkSession, path: str) -> BatchTable:
    """Folders of the models fitted for ``path``; the last one counts."""
    return BatchTable(spark, path, "model_dir string")


def training_fingerprint(rows: DataFrame) -> DataFrame:
    """Row count and an order-independent hash sum of the training rows: equal
    fingerprints mean the same bag of rows, so a model fitted on one fits the other."""
    h = F.xxhash64(*TRAINING_COLUMNS).cast("decimal(38,0)")
    return rows.agg(F.count(F.lit(1)).alias("n_rows"), F.sum(h).cast("string").alias("hash_sum"))


def stored_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The complete training rows with their ``split``, written once for all who read them."""
    rows = training_rows(spark, tables_dir)
    return materialize(S.train_test_split(rows, TEST_FRACTION, SPLIT_SEED, key=ROW_KEY), "split")


def train_model(spark: SparkSession, tables_dir: str, params: MD.ModelParams = MD.ModelParams()) -> tuple[PipelineModel, DataFrame]:
    """Fits every stage on the training split and saves the model with its accuracy report, both to a new folder.

    The split rows are written once first, so the fit (many passes) and the
    evaluation read the same rows.
    """
    table = _saved_models(spark, model_path(spark, tables_dir, params))
    split = stored_split(spark, tables_dir)
    fitted = MD.fit(split.where(F.col("split") == "train"), params, levels_from=split)
    folder = shared_dir(spark, "models", f"fits_{input_tag(tables_dir)}", run_id())
    fitted.save(folder + "/model")
    MD.accuracy_report(MD.predict(fitted, split, keep=["split", LABEL])).write.parquet(folder + "/report")
    table.add(table.next_batch(), spark.createDataFrame([(folder,)], table.schema))
    return fitted, spark.read.parquet(folder + "/report")


def model_is_current(spark: SparkSession, path: str) -> bool:
    """Whether a model for ``path``, which names the feeds' files, has been fitted and saved."""
    return bool(_saved_models(spark, path).spans())


def load_or_train(spark: SparkSession, tables_dir: str, params: MD.ModelParams = MD.ModelParams()) -> PipelineModel:
    """The saved model for this input and these settings, fitted first if there is none
    or if the feeds changed since it was fitted. No training row is read otherwise."""
    table = _saved_models(spark, model_path(spark, tables_dir, params))
    if not table.spans():
        return train_model(spark, tables_dir, params)[0]
    folder = table.read(only=table.next_batch() - 1).first().model_dir
    if folder not in _LOADED:
        _LOADED[folder] = PipelineModel.load(folder + "/model")
    return _LOADED[folder]


# Models already loaded in this process, by folder.
_LOADED: dict[str, PipelineModel] = {}


def train_cancellation_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fits, evaluates and saves the model; returns rows, accuracy and baseline per split."""
    return train_model(spark, tables_dir)[1].select("split", "n_rows", "accuracy", "baseline_accuracy")


def _flights_for_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.add_hour_and_week(load_flights(spark, tables_dir))


def score_flights_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    model = load_or_train(spark, tables_dir)
    scored = MD.predict(model, _flights_for_scoring(spark, tables_dir))
    return scored.select(
        *[F.col(c).cast("int").alias(c) if c == "OP_CARRIER_FL_NUM" else F.col(c) for c in FEATURES], "prediction"
    )


def cancel_probability(spark: SparkSession, tables_dir: str) -> DataFrame:
    model = load_or_train(spark, tables_dir)
    scored = MD.predict(model, _flights_for_scoring(spark, tables_dir))
    return scored.select(
        *[F.col(c).cast("int").alias(c) if c == "OP_CARRIER_FL_NUM" else F.col(c) for c in FEATURES],
        "prediction",
        "probability",
    )


# ---------------------------------------------------------------------------
# Request scoring.
# ---------------------------------------------------------------------------

UNSEEN = "unseen_category"
SCORED_COLUMNS = ("request_id", "deployment_crn", "prediction", "error")


def score_parsed(model: PipelineModel, parsed: DataFrame) -> DataFrame:
    """Scores valid parsed requests and passes rejects through with their reason.

    Valid rows with a category the model never saw are still scored (the unseen
    indicator is all zeros) and carry ``unseen_category``. Works on batch and
    streaming DataFrames alike.
    """
    valid = parsed.where(F.col("error").isNull())
    keep = ["request_id", "deployment_crn", *[c for c in parsed.columns if c not in FEATURES and c not in ("request_id", "deployment_crn", "error")]]
    scored = MD.predict(model, valid, keep=[*keep, *FEATURES])
    scored = scored.select(
        *keep,
        F.col("prediction"),
        F.when(MD.unseen_flag(model), F.lit(UNSEEN)).alias("error"),
    )
    rejects = parsed.where(F.col("error").isNotNull()).select(
        *keep, F.lit(None).cast("int").alias("prediction"), "error"
    )
    return scored.unionByName(rejects)


def score_requests_table(
    spark: SparkSession, tables_dir: str, log_dir: str | None = None, model: PipelineModel | None = None
) -> DataFrame:
    """Scores every request, appends input, prediction and time of each to the prediction
    log (one folder per run), and returns this run's rows from the log."""
    model = model or load_or_train(spark, tables_dir)
    requests = read_table(spark, tables_dir, "scoring_requests")
    # Parsed once and written: scoring then starts from typed columns, and the
    # parsing expressions are not re-inlined into the model's projections.
    parsed = materialize(R.parse_requests(requests, keep=("sent_ts", "body")), "parsed_requests")
    scored = score_parsed(model, parsed).withColumnRenamed("body", "input_data")
    log_dir = log_dir or shared_dir(spark, "logs", f"predictions_{input_tag(tables_dir)}")
    run = run_id()
    (
        scored.withColumn("logged_ts", F.current_timestamp())
        .withColumn("run", F.lit(run))
        .write.mode("append")
        .partitionBy("run")
        .parquet(log_dir)
    )
    stored = scored.withColumns({"logged_ts": F.current_timestamp(), "run": F.lit(run)}).schema
    return spark.read.schema(stored).parquet(log_dir).where(F.col("run") == run)


def score_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return score_requests_table(spark, tables_dir).select(*SCORED_COLUMNS)


def unseen_category_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values of valid requests that are not a level of the training set, per feature."""
    parsed = R.parse_requests(read_table(spark, tables_dir, "scoring_requests")).where(F.col("error").isNull())
    cells = MD.category_text(parsed).select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in CATEGORICAL_FEATURES])
        ).alias("c")
    )
    asked = cells.groupBy("c.feature", "c.value").agg(F.count(F.lit(1)).alias("n_requests"))
    levels = category_levels(spark, tables_dir).select("feature", F.col("level").alias("value"))
    return asked.join(levels, ["feature", "value"], "left_anti").select("feature", "value", "n_requests")
