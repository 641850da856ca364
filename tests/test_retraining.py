"""Choosing, retraining and redeploying models, with small models on the smallest tables."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tarmac.operators import model as MD
from tarmac.plans import monitoring as MO
from tarmac.plans import retraining as RE
from tarmac.plans import training as TR
from tarmac.schemas import FEATURES, METRIC_STORE_SCHEMA, TRAINING_COLUMNS
from tarmac.sources.feeds import read_table

SMALL = MD.ModelParams(max_iter=4, max_depth=3)


@pytest.fixture(scope="module")
def tables(spark, sf0001, tmp_path_factory):
    """The feeds, with two deployments whose latest accuracy is too low and one that is fine."""
    folder = str(tmp_path_factory.mktemp("tables"))
    for name in ("yearly_feed", "legacy_feed", "prediction_log", "late_labels", "scoring_requests"):
        read_table(spark, sf0001, name).write.parquet(f"{folder}/{name}.parquet")
    rows = [("m", d, t, t + 1, f'{{"accuracy": {a}}}') for d, t, a in [("a", 1, 0.9), ("a", 2, 0.5), ("b", 1, 0.59), ("c", 1, 0.1), ("c", 2, 0.6)]]
    spark.createDataFrame(rows, METRIC_STORE_SCHEMA).write.parquet(f"{folder}/metric_store.parquet")
    return folder


def test_each_flagged_deployment_gets_a_run_and_a_model(spark, tables):
    first = RE.retrain_history(spark, tables, params=SMALL).collect()
    assert {(r.deployment_crn, r.start_ts_ms, r.accuracy) for r in first} == {("a", 2, 0.5), ("b", 1, 0.59)}
    assert all(r.test_before is None and 0 <= r.test_after <= 1 for r in first)
    second = RE.retrain_history(spark, tables, params=SMALL).collect()
    assert [r.test_before for r in second] == [r.test_after for r in first] and {r.fingerprint for r in second} == {r.fingerprint for r in first}
    stored = RE.stored_history(spark, tables).read().collect()
    assert Counter(r.deployment_crn for r in stored) == {"a": 2, "b": 2} and len({r.model_dir for r in stored}) == 4
    PipelineModel.load(stored[0].model_dir)
    # The metrics that flagged them have had their runs, so a check starts none.
    checked = {r.deployment_crn: r for r in RE.check_and_retrain(spark, tables, params=SMALL).collect()}
    assert {d: r.retrain for d, r in checked.items()} == {"a": True, "b": True, "c": False}
    assert checked["a"].model_dir in {r.model_dir for r in stored if r.run_no == 1} and checked["c"].model_dir is None
    assert RE.stored_history(spark, tables).read().count() == 4


def test_best_model_is_chosen_and_reloads(spark, tables):
    rows = RE.select_cancellation_model(spark, tables, SMALL).collect()
    assert sorted(r.model for r in rows) == ["boosted_trees", "logistic_regression", "random_forest"]
    best = [r for r in rows if r.chosen]
    assert len(best) == 1 and best[0].model == min(rows, key=lambda r: (-r.accuracy, r.model)).model
    test = TR.stored_split(spark, tables).where("split = 'test'")
    scored = MD.predict(RE.selected_model(spark, tables), test, keep=["CANCELLED"]).select("prediction", "CANCELLED").collect()
    hits, said, true = (sum(map(f, scored)) for f in (lambda r: r[0] == r[1], lambda r: r[0] == 1, lambda r: r[1] == 1))
    found = sum(r[0] == r[1] == 1 for r in scored)
    assert (best[0].n_test, best[0].accuracy) == (len(scored), hits / len(scored))
    assert (best[0].precision, best[0].recall) == (found / said if said else None, found / true if true else None)


def test_redeploy_only_for_a_better_model(spark, sf0001, tables, scratch_dir):
    model = TR.load_or_train(spark, tables, SMALL)
    rows = TR.training_rows(spark, tables).limit(20).withColumn("ORIGIN", F.when(F.col("WEEK") % 2 == 0, F.lit("??")).otherwise(F.col("ORIGIN")))
    scored = MD.predict(model, rows, keep=list(FEATURES)).collect()
    said = [r.prediction for r in scored]
    body = [",".join(str(int(v) if isinstance(v, float) else v) for v in r[: len(FEATURES)]) for r in scored]
    log, labels = [], []
    for i, (b, p) in enumerate(zip(body, said)):
        # Outcomes as the new model says. Deployment 'same' said so too, 'worse' was wrong once and silent once.
        for deployment, prediction in (("same", p), ("worse", 1 - p if i == 0 else None if i == 1 else p)):
            log.append((f"{deployment}{i}", deployment, "m", f'{{"feature": "{b}"}}', prediction))
            labels.append((f"{deployment}{i}", p))
    log += [("bad", "same", "m", "no json", 1), ("unlabelled", "other", "m", log[0][3], 1)]
    now = F.current_timestamp()
    spark.createDataFrame(log, "request_id string, deployment_crn string, model_crn string, input_data string, prediction int").withColumn("logged_ts", now).write.parquet(f"{scratch_dir}/prediction_log.parquet")
    spark.createDataFrame([*labels, ("bad", 1)], "request_id string, actual_result int").withColumn("label_ts", now).write.parquet(f"{scratch_dir}/late_labels.parquet")
    got = {r.deployment_crn: tuple(r)[1:] for r in RE.redeploy_decision(spark, scratch_dir, model).collect()}
    assert got == {"same": (20, 1.0, 1.0, False), "worse": (20, 0.9, 1.0, True)}


def test_a_second_run_leaves_earlier_results_readable_and_adds_no_metrics(spark, tables, scratch_dir):
    training, split = TR.build_training_set(spark, tables), TR.split_train_test(spark, tables)
    batches = MO.compute_batch_accuracy(spark, tables, scratch_dir)
    n = batches.count()
    TR.build_training_set(spark, tables)
    again = MO.compute_batch_accuracy(spark, tables, scratch_dir)
    assert training.count() > split.count() > 0
    assert Counter(map(tuple, batches.collect())) == Counter(map(tuple, again.collect()))
    records = spark.read.json(scratch_dir)
    assert records.count() == n and set(records.columns) == {"model_crn", "deployment_crn", "start_ts_ms", "end_ts_ms", "metrics"}
    exported = spark.read.csv(TR.export_training_table(spark, tables), header=True)
    assert exported.columns == training.columns and exported.count() == training.count()


def test_only_ties_that_disagree_need_the_request_text(spark):
    rows = [("a", "d", "m", "z", 1), ("a", "d", "m", "b", 1), ("b", "d", "m", "z", 0), ("b", "d", "m", "b", 1), ("c", "d", "m", "x", None), ("c", "d", "m", "y", 0), ("e", "d", "m", "x", None)]
    log = spark.createDataFrame(rows, "request_id string, deployment_crn string, model_crn string, input_data string, prediction int").withColumn("logged_ts", F.lit("2026-01-01").cast("timestamp"))
    labels = spark.createDataFrame([("a", 1)], "request_id string, actual_result int").withColumn("label_ts", F.lit("2026-01-02").cast("timestamp"))
    for some in (log, log.where("request_id IN ('a', 'e')")):
        full, narrow = MO.O.attach_late_labels(some, labels), MO.O.judge_predictions(some, labels)
        assert Counter(map(tuple, narrow.collect())) == Counter(map(tuple, full.select(narrow.columns).collect()))


def test_accuracy_reports_leave_the_request_text_unread(spark, sf0001):
    for job in (MO.accuracy_by_deployment, MO.precision_recall_by_class, MO.label_coverage_by_day, MO.batch_accuracy, MO.label_latency_quantiles):
        assert "input_data" not in job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()


def test_flights_are_scored_with_class_and_probability(spark, tables, monkeypatch):
    model = TR.load_or_train(spark, tables, SMALL)
    monkeypatch.setattr(TR, "load_or_train", lambda *_: model)
    scored = TR.cancel_probability(spark, tables).collect()
    assert Counter(tuple(r)[:-1] for r in scored) == Counter(map(tuple, TR.score_flights_batch(spark, tables).collect()))
    flights = TR.load_flights(spark, tables)
    complete = TR._flights_for_scoring(spark, tables).na.drop(subset=list(FEATURES)).count()
    assert 0 < complete == len(scored) <= flights.count() and all(r.prediction == (r.probability > 0.5) for r in scored)


def test_unseen_categories_are_counted(spark, tables):
    levels = {(r.feature, r.level) for r in TR.category_levels(spark, tables).collect()}
    expected = Counter()
    for r in MO.parse_requests(spark, tables).where("error IS NULL").collect():
        expected.update(cell for f in FEATURES[:4] if (cell := (f, str(r[f]))) not in levels)
    assert {(r.feature, r.value): r.n_requests for r in TR.unseen_category_requests(spark, tables).collect()} == expected


def test_a_fit_sees_a_bounded_number_of_rows(spark, tables, monkeypatch):
    fitted = []
    monkeypatch.setattr(MD.GBTClassifier, "fit", lambda self, df: fitted.append(df.count()) or type("", (), {"stages": []}))
    monkeypatch.setattr(MD, "PipelineModel", lambda stages: stages)
    rows = TR.training_rows(spark, tables)
    MD.fit(rows, MD.ModelParams(max_rows=50))
    assert 20 < fitted[0] < 90 < rows.count()


def test_calibration_is_the_best_rising_fit(spark):
    # Made-up scores; few enough to try every way of cutting them into ranges.
    rows = [(s / 20, float(hash((s * 7919) % 13) % 5 < 1 + s // 5)) for s in range(11) for _ in range(1 + s % 3)]
    got = [tuple(r) for r in RE.calibration(spark.createDataFrame(rows, "probability double, CANCELLED double").repartition(4)).orderBy("score_from").collect()]
    scores = sorted({s for s, _ in rows})

    def fit(cuts):
        pools, loss = [], 0.0
        for low, high in zip([0, *cuts], [*cuts, len(scores)]):
            inside = [(c, 3 if c else 100) for s, c in rows if s in scores[low:high]]
            chance = sum(c * w for c, w in inside) / sum(w for _, w in inside)
            loss += sum(w * (chance - c) ** 2 for c, w in inside)
            pools.append((scores[low], scores[high - 1], chance, sum(c == 1 for c, _ in inside), sum(c == 0 for c, _ in inside)))
        return (loss if all(a[2] < b[2] for a, b in zip(pools, pools[1:])) else float("inf")), pools

    cuts = [[i for i in range(1, len(scores)) if bits >> i & 1] for bits in range(0, 2 ** len(scores), 2)]
    best = min(map(fit, cuts), key=lambda f: f[0])[1]
    assert [r[:2] + r[3:] for r in got] == [b[:2] + b[3:] for b in best] and [r[2] for r in got] == pytest.approx([b[2] for b in best])


def test_calibration_covers_the_test_rows(spark, tables):
    rows = RE.calibrate_cancel_probability(spark, tables, SMALL).orderBy("score_from").collect()
    assert sum(r.n_cancelled + r.n_normal for r in rows) == TR.stored_split(spark, tables).where("split = 'test'").count()
    assert all(a.score_to < b.score_from and a.chance < b.chance for a, b in zip(rows, rows[1:]))


def test_backtest_sees_every_flight_of_the_latest_year(spark, tables):
    rows = RE.backtest_latest_year(spark, tables, SMALL).collect()
    flights = TR._flights_for_scoring(spark, tables).where("CANCELLED IN (0, 1)").na.drop(subset=[*TRAINING_COLUMNS])
    expected = flights.where("year(FL_DATE) = 2018").groupBy(F.trunc("FL_DATE", "month").alias("m")).agg(F.count("*"), F.expr("count_if(CANCELLED = 1)"))
    assert {tuple(r)[:3] for r in rows} == set(map(tuple, expected.collect()))
    assert all((r.recall is None) == (r.n_cancelled == 0) and 0 <= r.false_alarm_rate <= 1 for r in rows)


def test_live_outcomes_are_split_by_time(spark, tables):
    rows = {r.deployment_crn: r for r in RE.retrain_on_live_outcomes(spark, tables, SMALL).collect()}
    live = {}
    for r in MO.replayable_requests(spark, tables).collect():
        live.setdefault(r.deployment_crn, []).append((r.logged_ts, r.request_id, r.deployed == r.actual_result))
    assert rows.keys() == live.keys()
    for deployment, requests in live.items():
        n, row = len(requests), rows[deployment]
        last = sorted(requests)[n - n // 4 :]
        assert (row.n_train, row.n_test) == (n - n // 4, n // 4)
        assert row.deployed_accuracy == (pytest.approx(sum(r[2] for r in last) / len(last)) if last else None)
        assert row.train_accuracy >= row.baseline_accuracy - 0.02
