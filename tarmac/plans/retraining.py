"""Choosing, retraining and redeploying models.

Models chosen or retrained here are listed in stored tables that only grow: the newest row of a
deployment names the folder of its model, and earlier runs stay on record.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import model as MD
from tarmac.operators import sampling as S
from tarmac.operators.ordering import position_within
from tarmac.operators.sizing import join_small, materialize
from tarmac.plans import training as TR
from tarmac.plans.monitoring import replayable_requests, retrain_decision_table
from tarmac.schemas import FEATURES, LABEL, NEGATIVE, POSITIVE, TRAINING_COLUMNS
from tarmac.session import input_tag, run_id, shared_dir
from tarmac.sources.feeds import ROW_KEY
from tarmac.streaming.store import BatchTable

HISTORY_SCHEMA = (
    "run_no long, deployment_crn string, start_ts_ms long, accuracy double, fingerprint string, n_train long, n_test long, "
    "test_before double, test_after double, model_dir string"
)
LIVE_SCHEMA = (
    "deployment_crn string, n_train long, n_test long, train_accuracy double, baseline_accuracy double, "
    "deployed_accuracy double, new_accuracy double, model_dir string"
)
CHOICE_SCHEMA = "model string, n_test long, accuracy double, precision double, recall double, chosen boolean, model_dir string"


def _new_model_dir(spark: SparkSession, tables_dir: str) -> str:
    return shared_dir(spark, "models", f"runs_{input_tag(tables_dir)}", run_id())


def _choices(spark: SparkSession, tables_dir: str) -> BatchTable:
    return BatchTable(spark, shared_dir(spark, "models", f"choices_{input_tag(tables_dir)}"), CHOICE_SCHEMA)


def select_cancellation_model(spark: SparkSession, tables_dir: str, params: MD.ModelParams = MD.ModelParams()) -> DataFrame:
    """Fits all candidates on the same rows, compares them on the same held-out rows and saves the best.

    The boosted trees are those of the training job; the others share its encoding and scaling.
    Ties go to the least name.
    """
    split = TR.stored_split(spark, tables_dir)
    train, test = (split.where(F.col("split") == part) for part in ("train", "test"))
    models = {"boosted_trees": TR.load_or_train(spark, tables_dir, params)}
    encoding = PipelineModel(stages=models["boosted_trees"].stages[:-1])
    for name, classifier in MD.other_classifiers(params).items():
        models[name] = MD.fit_classifier(encoding, train, classifier, params.max_rows)
    found = {name: MD.class_quality(MD.predict(model, test, keep=[LABEL])).first() for name, model in models.items()}
    best = min(found, key=lambda name: (-(found[name].accuracy or 0), name))
    path = _new_model_dir(spark, tables_dir)
    models[best].save(path)
    table = _choices(spark, tables_dir)
    rows = [(name, *quality, name == best, path if name == best else None) for name, quality in found.items()]
    table.add(batch := table.next_batch(), spark.createDataFrame(rows, CHOICE_SCHEMA))
    return table.read(only=batch).drop("model_dir")


def selected_model(spark: SparkSession, tables_dir: str) -> PipelineModel:
    """The model that was chosen last."""
    table = _choices(spark, tables_dir)
    return PipelineModel.load(table.read(only=table.next_batch() - 1).where("chosen").first().model_dir)


def stored_history(spark: SparkSession, tables_dir: str) -> BatchTable:
    """All retraining runs; one batch per check."""
    return BatchTable(spark, shared_dir(spark, "models", f"history_{input_tag(tables_dir)}"), HISTORY_SCHEMA)


def _accuracy(model: PipelineModel, rows: DataFrame) -> float | None:
    return MD.class_quality(MD.predict(model, rows, keep=[LABEL])).first().accuracy


def retrain_deployments(spark: SparkSession, tables_dir: str, decisions: DataFrame, params: MD.ModelParams = MD.ModelParams()) -> DataFrame:
    """Retrains the model of every deployment in ``decisions`` and returns the new part of the history.

    All runs of a check learn from the same rows with the same settings, which gives the same
    model; so it is fitted once, and only if the saved one is of earlier feeds. Each deployment
    gets its own copy, judged against the deployment's previous model.
    """
    history = stored_history(spark, tables_dir)
    run_no = history.next_batch()
    flagged = decisions.select("deployment_crn", "start_ts_ms", "accuracy").collect()
    saved_before = TR.model_is_current(spark, TR.model_path(spark, tables_dir, params))
    rows = []
    if flagged:
        last = history.read().groupBy("deployment_crn").agg(F.max_by("model_dir", "run_no").alias("model_dir"))
        earlier = {r.deployment_crn: r.model_dir for r in last.collect()}
        new = TR.load_or_train(spark, tables_dir, params)
        split = TR.stored_split(spark, tables_dir)
        train, test = (split.where(F.col("split") == part) for part in ("train", "test"))
        n_train, hash_sum = TR.training_fingerprint(train).first()
        n_test, after = test.count(), _accuracy(new, test)
        for deployment, start, accuracy in flagged:
            before = _accuracy(PipelineModel.load(earlier[deployment]), test) if deployment in earlier else after if saved_before else None
            new.save(path := _new_model_dir(spark, tables_dir))
            rows.append((run_no, deployment, start, accuracy, f"{n_train}:{hash_sum}", n_train, n_test, before, after, path))
    history.add(run_no, spark.createDataFrame(rows, HISTORY_SCHEMA))
    return history.read(only=run_no)


def retrain_history(spark: SparkSession, tables_dir: str, threshold: float = 0.6, params: MD.ModelParams = MD.ModelParams()) -> DataFrame:
    """Retrains every deployment whose latest accuracy is below ``threshold``; returns the runs started now."""
    decisions = retrain_decision_table(spark, tables_dir, threshold).where("retrain")
    return retrain_deployments(spark, tables_dir, decisions, params).drop("run_no", "model_dir")


def check_and_retrain(spark: SparkSession, tables_dir: str, threshold: float = 0.6, params: MD.ModelParams = MD.ModelParams()) -> DataFrame:
    """Decides for each deployment with a metric whether to retrain, and starts the runs that are due.

    A deployment is retrained once for the metric that flagged it. Returns the decisions with the
    test accuracy before and after, and the model's folder, of the latest run for that metric.
    """
    decisions = materialize(retrain_decision_table(spark, tables_dir, threshold), "decisions")
    key, history = ["deployment_crn", "start_ts_ms"], stored_history(spark, tables_dir)
    due = materialize(decisions.where("retrain").join(history.read(), key, "left_anti"), "due")
    if not due.isEmpty():
        retrain_deployments(spark, tables_dir, due, params)
    runs = history.read().groupBy(*key).agg(F.max_by(F.struct("test_before", "test_after", "model_dir"), "run_no").alias("run"))
    return decisions.join(runs, key, "left").select(*decisions.columns, "run.*")


def retrain_decision(spark: SparkSession, tables_dir: str, threshold: float = 0.6) -> DataFrame:
    """Per deployment, whether its latest accuracy is below ``threshold``; starts the
    training job for each flagged deployment (see ``check_and_retrain``)."""
    return check_and_retrain(spark, tables_dir, threshold).select("deployment_crn", "start_ts_ms", "accuracy", "retrain")


def redeploy_decision(spark: SparkSession, tables_dir: str, model: PipelineModel | None = None) -> DataFrame:
    """Replays labelled live requests through the new model and compares it with the deployed one.

    Both are judged on the same requests: those with a label and a valid body, whether or not the
    new model knows their categories. A missing logged prediction is wrong. A tie keeps the
    deployed model.
    """
    model = model or TR.load_or_train(spark, tables_dir)
    scored = MD.predict(model, replayable_requests(spark, tables_dir), keep=["deployment_crn", "deployed", "actual_result"])
    share = lambda said: F.count_if(F.col(said) == F.col("actual_result")) / F.count(F.lit(1))
    judged = scored.groupBy("deployment_crn").agg(
        F.count(F.lit(1)).alias("n_labelled"), share("deployed").alias("deployed_accuracy"), share("prediction").alias("new_accuracy")
    )
    return judged.withColumn("redeploy", F.col("new_accuracy") > F.col("deployed_accuracy"))


def _pooled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pools neighbouring scores, in ascending order, until the chance rises from each pool to the next."""
    pools: list[list] = []
    for batch in batches:
        for low, high, gone, flown in batch.itertuples(index=False):
            pools.append([low, high, int(gone), int(flown)])
            # Chances compare by their odds, in whole numbers.
            while len(pools) > 1 and pools[-2][2] * pools[-1][3] >= pools[-1][2] * pools[-2][3]:
                _, high, gone, flown = pools.pop()
                pools[-1][1:] = [high, pools[-1][2] + gone, pools[-1][3] + flown]
    yield pd.DataFrame(pools, columns=["score_from", "score_to", "n_cancelled", "n_normal"])


def calibration(scored: DataFrame, label: str = LABEL) -> DataFrame:
    """Real chance of cancellation for ranges of scores (``probability``), never falling as the score rises.

    This is the weighted least-squares fit that rises with the score. Training keeps every cancelled
    flight and three in a hundred others, so a cancelled one weighs 3 and another 100. Tasks pool
    their own range of scores first; the few pools left are then pooled in one task.
    """
    counts = scored.groupBy("probability").agg(F.count_if(F.col(label) == 1).alias("gone"), F.count_if(F.col(label) == 0).alias("flown"))
    ranges = counts.selectExpr("probability AS score_from", "probability AS score_to", "gone AS n_cancelled", "flown AS n_normal")
    schema = "score_from double, score_to double, n_cancelled long, n_normal long"
    pools = materialize(ranges.repartitionByRange("score_from").sortWithinPartitions("score_from").mapInPandas(_pooled, schema), "score-pools")
    pools = pools.coalesce(1).sortWithinPartitions("score_from").mapInPandas(_pooled, schema)
    return pools.selectExpr("score_from", "score_to", "3 * n_cancelled / (3 * n_cancelled + 100 * n_normal) AS chance", "n_cancelled", "n_normal")


def calibrate_cancel_probability(spark: SparkSession, tables_dir: str, params: MD.ModelParams = MD.ModelParams()) -> DataFrame:
    """Calibrates the saved model's score on the test rows and saves the result beside the model."""
    model = TR.load_or_train(spark, tables_dir, params)
    test = TR.stored_split(spark, tables_dir).where("split = 'test'")
    found = calibration(MD.predict(model, test, keep=[LABEL]))
    table = BatchTable(spark, TR.model_path(spark, tables_dir, params) + "/calibration", found.schema)
    table.add(0, found)
    return table.read()


def backtest_latest_year(spark: SparkSession, tables_dir: str, params: MD.ModelParams = MD.ModelParams()) -> DataFrame:
    """Fits a model on all earlier years and predicts every flight of the latest one; one row per month.

    ``recall`` is the share of cancelled flights predicted so, ``false_alarm_rate`` that of the others.
    Both are null if the earlier years lack either class.
    """
    flights = TR.load_flights(spark, tables_dir, with_row_key=True).where(F.col(LABEL).isin(POSITIVE, NEGATIVE))
    complete = S.drop_incomplete(S.add_hour_and_week(flights), TRAINING_COLUMNS).withColumn("year", F.year("FL_DATE"))
    latest = complete.agg(F.max("year")).first()[0]
    earlier = S.rebalance_classes(complete.where(F.col("year") < F.lit(latest)), {POSITIVE: 1.0, NEGATIVE: TR.NEGATIVE_FRACTION}, TR.SAMPLE_SEED, key=ROW_KEY)
    earlier = materialize(earlier.select(*TRAINING_COLUMNS), "earlier-years")
    tested = complete.where(F.col("year") == F.lit(latest)).select("FL_DATE", *FEATURES, LABEL)
    if earlier.select(LABEL).distinct().count() == 2:
        scored = MD.predict(MD.fit(earlier, params), tested, keep=["FL_DATE", LABEL])
    else:
        scored = tested.withColumn("prediction", F.lit(None).cast("int"))
    share = lambda outcome: F.avg(F.when(F.col(LABEL) == outcome, F.col("prediction")))
    return scored.groupBy(F.trunc("FL_DATE", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_flights"), F.count_if(F.col(LABEL) == POSITIVE).alias("n_cancelled"),
        share(POSITIVE).alias("recall"), share(NEGATIVE).alias("false_alarm_rate"),
    )


def retrain_on_live_outcomes(spark: SparkSession, tables_dir: str, params: MD.ModelParams = MD.ModelParams()) -> DataFrame:
    """Fits a model per deployment on the training rows and its own labelled requests, and tests it on later requests.

    The last quarter of a deployment's requests is kept for the test, on which the logged
    predictions are judged too. Each model is saved and listed in a stored table. Models are
    fitted a few at a time, because one alone leaves much of a cluster idle.
    """
    live = replayable_requests(spark, tables_dir).where(F.col("actual_result").isin(0, 1)).withColumn(LABEL, F.col("actual_result").cast("double"))
    placed = position_within(live, ["deployment_crn"], ["logged_ts", "request_id"], "place")
    sizes = materialize(live.groupBy("deployment_crn").agg(F.count(F.lit(1)).alias("n")), "live-sizes")
    placed = materialize(join_small(placed, sizes, ["deployment_crn"]).withColumn("test", F.expr("place > n - n div 4")), "live-rows")
    past = TR.training_rows(spark, tables_dir).select(*FEATURES, LABEL)

    def run(deployment: str) -> tuple:
        own = placed.where(F.col("deployment_crn") == deployment)
        train = materialize(own.where("NOT test").select(*FEATURES, LABEL).unionByName(past), "live-training")
        model = MD.fit(train, params)
        model.save(path := _new_model_dir(spark, tables_dir))
        fitted = MD.predict(model, train, keep=[LABEL]).agg(F.avg((F.col("prediction") == F.col(LABEL)).cast("double")), F.avg(LABEL)).first()
        right = lambda said: F.avg(F.coalesce(F.col(said) == F.col(LABEL), F.lit(False)).cast("double"))
        tested = MD.predict(model, own.where("test"), keep=["deployed", LABEL]).agg(F.count(F.lit(1)), right("deployed"), right("prediction")).first()
        return (deployment, own.count() - tested[0], tested[0], fitted[0], max(fitted[1], 1 - fitted[1]), tested[1], tested[2], path)

    with ThreadPoolExecutor(4) as pool:
        rows = list(pool.map(run, [r.deployment_crn for r in sizes.select("deployment_crn").collect()]))
    table = BatchTable(spark, shared_dir(spark, "models", f"live_{input_tag(tables_dir)}"), LIVE_SCHEMA)
    table.add(batch := table.next_batch(), spark.createDataFrame(rows, LIVE_SCHEMA))
    return table.read(only=batch).drop("model_dir")
