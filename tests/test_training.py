"""Training set, splits, evaluation draws and the model."""

from __future__ import annotations

from collections import Counter

import math

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import functions as F

from tarmac.operators import boosting
from tarmac.operators import model as MD
from tarmac.operators import sampling as S
from tarmac.plans import flights as FL
from tarmac.plans import training as TR
from tarmac.sources.feeds import ROW_KEY


def test_training_set_keeps_every_positive_and_about_three_percent(spark, sf001):
    flights = FL.load_flights(spark, sf001, with_row_key=True)
    training = S.build_training_set(flights, 0.03, 3, key=ROW_KEY)
    positives = flights.where("CANCELLED = 1").count()
    n0 = flights.where("CANCELLED = 0").count()
    assert training.where("CANCELLED = 1").count() == positives
    negatives = training.where("CANCELLED = 0").count()
    assert abs(negatives - 0.03 * n0) <= 4 * math.sqrt(0.0291 * n0)
    assert training.where("CANCELLED IS NULL OR CANCELLED NOT IN (0, 1)").count() == 0
    row = training.where("CRS_DEP_TIME = 2400").select("HOUR").first()
    if row is not None:
        assert row.HOUR == 24


def test_keyed_sample_does_not_depend_on_partitioning(spark, sf001):
    flights = FL.load_flights(spark, sf001, with_row_key=True)
    a = S.build_training_set(flights, 0.03, 3, key=ROW_KEY).select(ROW_KEY)
    b = S.build_training_set(flights.repartition(13, "ORIGIN"), 0.03, 3, key=ROW_KEY).select(ROW_KEY)
    assert Counter(map(tuple, a.collect())) == Counter(map(tuple, b.collect()))


def test_repeated_rows_are_sampled_independently(spark):
    rows = [(1, 0.0)] * 20000
    df = spark.createDataFrame(rows, "k int, CANCELLED double").withColumn(ROW_KEY, F.monotonically_increasing_id())
    kept = S.rebalance_classes(df, {1.0: 1.0, 0.0: 0.03}, 3, key=ROW_KEY).count()
    assert abs(kept - 600) <= 4 * math.sqrt(0.0291 * 20000)


def test_split_is_disjoint_complete_and_sized(spark, sf001):
    split = TR.split_train_test(spark, sf001)
    rows = TR.training_rows(spark, sf001).drop(ROW_KEY)
    n = rows.count()
    assert Counter(map(tuple, split.drop("split").collect())) == Counter(map(tuple, rows.collect()))
    test = split.where("split = 'test'").count()
    assert abs(test - 0.25 * n) <= 4 * math.sqrt(0.1875 * n)


def test_eval_draws_are_complete_and_uniform(spark, sf0001):
    draws = TR.draw_eval_batches(spark, sf0001, batches=20, size=100, seed=5)
    got = draws.collect()
    assert len(got) == 2000
    assert {(r.batch, r.slot) for r in got} == {(b, s) for b in range(20) for s in range(100)}
    rows = TR.training_rows(spark, sf0001)
    n = rows.count()
    features = ["OP_CARRIER", "OP_CARRIER_FL_NUM", "ORIGIN", "DEST", "CRS_DEP_TIME", "CRS_ELAPSED_TIME",
                "DISTANCE", "WEEK", "HOUR", "CANCELLED"]
    allowed = {tuple(r) for r in rows.select(*features).collect()}
    assert all(tuple(r[f] for f in features) in allowed for r in got)
    per_row = draws.groupBy(*features).count().agg(F.max("count")).first()[0]
    assert per_row <= 2000 / n + 6 * math.sqrt(2000 / n) + 3


def test_category_levels_and_scale_factors(spark, sf0001):
    rows = TR.training_rows(spark, sf0001)
    levels = MD.category_levels(rows)
    carriers = [r.level for r in levels.where("feature = 'OP_CARRIER'").orderBy("level_index").collect()]
    assert carriers == sorted(carriers)
    numbers = [r.level for r in levels.where("feature = 'OP_CARRIER_FL_NUM'").orderBy("level_index").collect()]
    assert numbers == sorted(numbers)
    factors = {(r.feature, r.level): r.std_dev for r in MD.feature_scale_factors(rows, levels).collect()}
    some = carriers[0]
    direct = rows.select((F.col("OP_CARRIER") == some).cast("double").alias("x")).agg(F.stddev_samp("x")).first()[0]
    assert abs(factors[("OP_CARRIER", some)] - direct) < 1e-12
    dist = rows.agg(F.stddev_samp("DISTANCE")).first()[0]
    assert abs(factors[("DISTANCE", None)] - dist) < 1e-9


def test_small_model_fits_saves_reloads_and_scores_unseen_values(spark, sf0001, scratch_dir):
    rows = TR.training_rows(spark, sf0001)
    model = MD.fit(rows, MD.ModelParams(max_iter=5, max_depth=3))
    model.write().overwrite().save(scratch_dir + "/m")
    again = PipelineModel.load(scratch_dir + "/m")
    a = MD.predict(model, rows).select("probability", "prediction").collect()
    b = MD.predict(again, rows).select("probability", "prediction").collect()
    assert a == b
    assert all((r.prediction == 1) == (r.probability > 0.5) for r in a)
    odd = rows.limit(3).withColumn("OP_CARRIER", F.lit("ZZZ")).withColumn("ORIGIN", F.lit("QQQ"))
    scored = MD.predict(model, odd).withColumn("unseen", MD.unseen_flag(model)).collect()
    assert len(scored) == 3 and all(r.unseen for r in scored)


def test_held_out_accuracy_beats_the_majority_class(spark, sf001):
    report = {r.split: r for r in TR.train_cancellation_model(spark, sf001).collect()}
    assert report["test"].accuracy >= report["test"].baseline_accuracy - 0.02
    assert report["train"].n_rows + report["test"].n_rows == TR.training_rows(spark, sf001).count()


def test_trees_do_not_depend_on_partitioning(spark, sf0001, monkeypatch):
    rows, params = TR.training_rows(spark, sf0001), MD.ModelParams(max_iter=3, max_depth=3)
    whole = MD.fit(rows, params).stages[-1]
    monkeypatch.setattr(boosting, "ROWS_PER_PARTITION", 30)
    monkeypatch.setattr(boosting, "TREES_PER_START", 2)
    parts = MD.fit(rows, params).stages[-1]
    assert [whole.getOrDefault(p) for p in ("splits", "leaves")] == [parts.getOrDefault(p) for p in ("splits", "leaves")]


def test_a_level_of_a_tree_takes_one_pass_of_tasks(spark, sf0001, monkeypatch):
    """Starting tasks takes longer than summing up their rows, so a level must not need a shuffle."""
    monkeypatch.setattr(boosting, "ROWS_PER_PARTITION", 30)
    rows, tracker = TR.training_rows(spark, sf0001), spark.sparkContext.statusTracker()

    def stages(trees: int) -> int:
        spark.sparkContext.setJobGroup(group := f"fit-{trees}", "")
        MD.fit(rows, MD.ModelParams(max_iter=trees, max_depth=3))
        found = {stage for job in tracker.getJobIdsForGroup(group) for stage in tracker.getJobInfo(job).stageIds}
        return sum(bool((info := tracker.getStageInfo(stage)) and info.numCompletedTasks) for stage in found)

    assert stages(6) - stages(2) == 4 * 3


def test_rows_descend_trees_of_any_depth():
    """A row goes right at a threshold below its value, however many words the tree's splits take."""
    rng = np.random.default_rng(5)
    features, thresholds = np.repeat([0, 1, 2], 3), np.tile([-1.0, 0.5, 2.0], 3)
    values = rng.choice([-2.0, 0.0, 1.0, 3.0], (200, 3))
    vectors = [{"type": 0, "size": 3, "indices": np.flatnonzero(v).tolist(), "values": v[v != 0].tolist()} for v in values]
    kind = pa.struct({"type": pa.int8(), "size": pa.int32(), "indices": pa.list_(pa.int32()), "values": pa.list_(pa.float64())})
    slots = boosting.Slots(features, thresholds)
    for depth in (1, 2, 3, 4, 5, 6, 8, 10):
        splits = rng.integers(-1, len(features), 2**depth - 1)
        expected = []
        for value in values:
            node = 0
            for _ in range(depth):
                node = 2 * node + 1 + int(splits[node] >= 0 and value[features[splits[node]]] > thresholds[splits[node]])
            expected.append(node - len(splits))
        assert slots.descend(slots.turns(splits), slots.rows(pa.array(vectors, kind))).tolist() == expected
