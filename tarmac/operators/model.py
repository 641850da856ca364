"""The cancellation model: one-hot encoding, scaling without centring, boosted trees.

Everything is one ``pyspark.ml`` Pipeline, fitted on the training rows only and
saved as one model, so encoding, scaling and classifier always travel together.
Categorical levels are indexed in ascending text order; a value unseen in training
encodes as all zeros (the indexer's extra "unknown" slot is the one dropped by the
encoder), so one odd request never fails a scoring job.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, CrossValidatorModel, ParamGridBuilder
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.operators.boosting import SparseGBTClassifier
from tarmac.schemas import CATEGORICAL_FEATURES, FEATURES, LABEL, NUMERIC_FEATURES


@dataclass(frozen=True)
class ModelParams:
    """Boosted-tree settings: 100 trees of depth at most 6, step size 0.3.

    ``max_rows`` bounds the rows that a classifier is fitted on; of more rows, a sample of about
    that size is taken. Encoding, scaling and evaluation always see all rows.
    """

    max_iter: int = 100
    max_depth: int = 6
    step_size: float = 0.3
    seed: int = 17
    max_rows: int = 5_000_000

    def tag(self) -> str:
        return f"gbt{self.max_iter}-d{self.max_depth}-s{self.step_size}-r{self.seed}-n{self.max_rows}"


def _idx(c: str) -> str:
    return f"{c}_idx"


def _vec(c: str) -> str:
    return f"{c}_vec"


def category_text(df: DataFrame) -> DataFrame:
    """The categorical features as text (flight numbers as decimal text)."""
    return df.select(*[F.col(c).cast("string").alias(c) for c in CATEGORICAL_FEATURES])


def category_levels(training: DataFrame) -> DataFrame:
    """Levels of each categorical feature in encoding order, with their row counts.

    Counts are aggregated first; the ordering window runs over the distinct levels
    of one feature, never over the training rows.
    """
    cells = category_text(training).select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("level")) for c in CATEGORICAL_FEATURES])
        ).alias("cell")
    )
    counts = cells.groupBy("cell.feature", "cell.level").agg(F.count(F.lit(1)).alias("n_rows"))
    order = Window.partitionBy("feature").orderBy("level")
    return counts.select(
        "feature", "level", (F.row_number().over(order) - 1).cast("int").alias("level_index"), "n_rows"
    )


def feature_scale_factors(training: DataFrame, levels: DataFrame) -> DataFrame:
    """Sample standard deviation of every feature column (the divisor used for scaling).

    For a 0/1 indicator of a level held by ``k`` of ``N`` rows this is
    ``sqrt(k (N - k) / (N (N - 1)))``, so the wide indicator matrix is never built;
    numeric columns use ``stddev_samp``. Null with fewer than two rows.
    """
    stats = training.agg(
        F.count(F.lit(1)).alias("N"), *[F.stddev_samp(F.col(c).cast("double")).alias(c) for c in NUMERIC_FEATURES]
    )
    # One row of six numbers: the row count is read on the driver as a constant.
    n_rows = stats.select("N").first()[0]
    n = F.lit(float(n_rows))
    indicator = levels.select(
        "feature",
        "level",
        F.when(n >= 2, F.sqrt(F.col("n_rows") * (n - F.col("n_rows")) / (n * (n - 1)))).alias("std_dev"),
    )
    numeric = stats.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("feature"), F.lit(None).cast("string").alias("level"), F.col(c).alias("std_dev"))
                    for c in NUMERIC_FEATURES
                ]
            )
        ).alias("s")
    ).select("s.*")
    return indicator.unionByName(numeric)


# Tree fitting holds each row as one 4-byte number per feature column. Partitions are sized by
# that, so a task needs the same memory however many levels the categories have.
PARTITION_BYTES = 128 << 20


def build_pipeline(params: ModelParams = ModelParams(), label: str = LABEL) -> Pipeline:
    cats = list(CATEGORICAL_FEATURES)
    indexer = StringIndexer(
        inputCols=cats, outputCols=[_idx(c) for c in cats], stringOrderType="alphabetAsc", handleInvalid="keep"
    )
    encoder = OneHotEncoder(inputCols=[_idx(c) for c in cats], outputCols=[_vec(c) for c in cats], dropLast=True)
    assembler = VectorAssembler(
        inputCols=[_vec(c) for c in cats] + list(NUMERIC_FEATURES), outputCol="features_raw", handleInvalid="keep"
    )
    scaler = StandardScaler(inputCol="features_raw", outputCol="features", withMean=False, withStd=True)
    return Pipeline(stages=[indexer, encoder, assembler, scaler, boosted_trees(params, label)])


def boosted_trees(params: ModelParams = ModelParams(), label: str = LABEL) -> GBTClassifier:
    return SparseGBTClassifier(
        labelCol=label,
        featuresCol="features",
        maxIter=params.max_iter,
        maxDepth=params.max_depth,
        stepSize=params.step_size,
        seed=params.seed,
    )


def model_input(df: DataFrame) -> DataFrame:
    """Rows with all nine features present, categorical ones as text."""
    typed = df.withColumn("OP_CARRIER_FL_NUM", F.col("OP_CARRIER_FL_NUM").cast("string"))
    return typed.na.drop(how="any", subset=list(FEATURES))


def fit_classifier(encoding: PipelineModel, rows: DataFrame, classifier: Estimator, max_rows: int, label: str = LABEL) -> PipelineModel:
    """Fits a classifier on encoded rows; the result holds the encoding too.

    The encoded rows are cached for the duration of the fit, because fitting reads them many
    times. Of more than ``max_rows`` a sample is taken: a row's own hash decides.
    """
    data = model_input(rows)
    n = data.count()
    if n > max_rows:
        data = data.where(F.pmod(F.xxhash64(*data.columns), F.lit(n)) < max_rows)
    encoded = encoding.transform(data).select("features", label)
    width = sum(map(len, encoding.stages[0].labelsArray)) + len(NUMERIC_FEATURES)
    encoded = encoded.repartition(min(n, max_rows) * width * 4 // PARTITION_BYTES + 1).persist()
    try:
        fitted = classifier.fit(encoded)
    finally:
        encoded.unpersist()
    if isinstance(fitted, CrossValidatorModel):
        fitted = fitted.bestModel
    return PipelineModel(stages=[*encoding.stages, fitted])


def fit(
    training_rows: DataFrame, params: ModelParams = ModelParams(), label: str = LABEL, levels_from: DataFrame | None = None
) -> PipelineModel:
    """Fits encoding and scaling, then the trees on the encoded rows, as one PipelineModel.

    The known categories are those of ``levels_from``, by default of the fitted rows.
    """
    stages = build_pipeline(params, label).getStages()
    data = model_input(training_rows)
    indexer = stages[0].fit(data if levels_from is None else model_input(levels_from))
    encoding = Pipeline(stages=[indexer, *stages[1:-1]]).fit(data)
    return fit_classifier(encoding, training_rows, stages[-1], params.max_rows, label)


def other_classifiers(params: ModelParams = ModelParams(), label: str = LABEL) -> dict[str, Estimator]:
    """Candidates besides the boosted trees. The regression's strength is chosen by cross-validation."""
    forest = RandomForestClassifier(labelCol=label, featuresCol="features", numTrees=50, maxDepth=params.max_depth, seed=params.seed)
    regression = LogisticRegression(labelCol=label, featuresCol="features", maxIter=50)
    strengths = ParamGridBuilder().addGrid(regression.regParam, [0.001, 0.01, 0.1]).build()
    share = MulticlassClassificationEvaluator(labelCol=label, metricName="accuracy")
    chosen = CrossValidator(estimator=regression, estimatorParamMaps=strengths, evaluator=share, numFolds=3, seed=params.seed, parallelism=3)
    return {"random_forest": forest, "logistic_regression": chosen}


def class_quality(scored: DataFrame, label: str = LABEL) -> DataFrame:
    """One row: ``n_test``, accuracy, and precision and recall of class 1 (null where nothing is to be divided by)."""
    hit, said, true = (F.col("prediction") == F.col(label)), F.col("prediction") == 1, F.col(label) == 1
    counts = scored.agg(F.count(F.lit(1)).alias("n_test"), F.count_if(hit).alias("hits"), F.count_if(said & true).alias("found"),
                        F.count_if(said).alias("said"), F.count_if(true).alias("true"))
    share = lambda part, of: F.try_divide(F.col(part).cast("double"), F.col(of))
    return counts.select("n_test", share("hits", "n_test").alias("accuracy"), share("found", "said").alias("precision"), share("found", "true").alias("recall"))


def predict(model: PipelineModel, df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The model's class (0/1) and probability of class 1 for each row with all features.

    ``prediction`` is 1 exactly when the probability is above 0.5.
    """
    keep = keep or list(FEATURES)
    data = model_input(df)
    if not data.isStreaming:
        # Scoring is CPU-bound per row: a batch input split into fewer partitions
        # than there are cores is spread over all of them first.
        cores = data.sparkSession.sparkContext.defaultParallelism
        if data.rdd.getNumPartitions() < cores:
            data = data.repartition(cores)
    scored = model.transform(data)
    prob = vector_to_array("probability")[1]
    out = scored.select(
        *[F.col(c) for c in keep],
        prob.alias("probability"),
        *[F.col(_idx(c)) for c in CATEGORICAL_FEATURES],
    )
    return out.withColumn("prediction", (F.col("probability") > 0.5).cast("int"))


def unseen_flag(model: PipelineModel) -> Column:
    """True when any categorical value of a predicted row was not seen in training."""
    indexer = model.stages[0]
    sizes = [len(labels) for labels in indexer.labelsArray]
    cond = F.lit(False)
    for c, n in zip(CATEGORICAL_FEATURES, sizes):
        cond = cond | (F.col(_idx(c)) >= F.lit(float(n)))
    return cond


def accuracy_report(scored: DataFrame, label: str = LABEL, by: str = "split") -> DataFrame:
    """Rows, accuracy and majority-class accuracy per value of ``by``."""
    per = scored.groupBy(by).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg((F.col("prediction") == F.col(label).cast("int")).cast("double")).alias("accuracy"),
        F.avg(F.col(label).cast("double")).alias("_pos"),
    )
    return per.select(
        by, "n_rows", "accuracy", F.greatest(F.col("_pos"), 1 - F.col("_pos")).alias("baseline_accuracy")
    )
