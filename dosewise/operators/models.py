"""Risk models trained with Spark MLlib on the distributed feature table.

Every estimator fits on the training rows only and scores rows as
``(model, pat_id, oud_label, score, predicted)`` with ``score`` the positive-class
probability and ``predicted`` 1 exactly when ``score > 0.5``. Fitted values differ
from single-machine libraries; the task, the inputs and the metrics are the same.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    GBTClassifier, LinearSVC, LogisticRegression, MultilayerPerceptronClassificationModel,
    MultilayerPerceptronClassifier, RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dosewise.functions.sampling import seeded_hash
from dosewise.operators.deep_forest import DeepForest
from dosewise.operators.ranking import seeded_ranks
from dosewise.operators.features import FEATURES

LABEL = "oud_label"
KEY = "pat_id"
SEED = 42
VECTOR = "_x"
WEIGHT = "_w"

# A pass of a fitter over fewer rows than this takes less time than starting another task.
FIT_ROWS_PER_TASK = 10_000


def stored_for_fit(df: DataFrame, rows_per_task: int = FIT_ROWS_PER_TASK) -> DataFrame:
    """The rows, written to the checkpoint folder and dealt to as many tasks as their number is worth.

    Fitters run a job per step. Over stored rows such a job carries no plan of the steps
    that prepared them, which otherwise costs far more than the step itself, and every
    pass sees the same rows in the same partitions. Rows are few bytes but much work to a
    fitter, so partitions go by rows: small tables stay in one, large ones use every core.
    """
    stored = df.hint("rebalance").checkpoint()
    tasks = min(math.ceil(stored.count() / rows_per_task), df.sparkSession.sparkContext.defaultParallelism)
    return stored.repartition(tasks).checkpoint() if tasks > stored.rdd.getNumPartitions() else stored


def bounded_sample(train: DataFrame, max_rows: int) -> DataFrame:
    """All rows, or about ``max_rows`` of them, drawn by a seeded hash of the patient."""
    share = max_rows / max(train.count(), 1)
    if share >= 1:
        return train
    steps = 1_000_000_000
    return train.where(F.pmod(seeded_hash(SEED, KEY), F.lit(steps)) < int(share * steps))


def fit(pipeline: Pipeline, train: DataFrame) -> PipelineModel:
    """Fits a pipeline of transformers and one estimator, over stored input of the latter."""
    *transformers, estimator = pipeline.getStages()
    for step in transformers:
        train = step.transform(train)
    used = [c for c in (VECTOR, LABEL, WEIGHT) if c in train.columns]
    return PipelineModel([*transformers, estimator.fit(stored_for_fit(train.select(*used)))])


def assembler(columns: Sequence[str] = FEATURES, out: str = VECTOR) -> VectorAssembler:
    return VectorAssembler(inputCols=list(columns), outputCol=out, handleInvalid="keep")


def positive_probability(col: str = "probability") -> Column:
    return vector_to_array(F.col(col))[1]


def scored_rows(predictions: DataFrame, model: str, score: Column | None = None,
                label: str = LABEL, key: str = KEY) -> DataFrame:
    """Predictions in the common scored layout."""
    s = positive_probability() if score is None else score
    return predictions.select(
        F.lit(model).alias("model"), key, F.col(label).cast("int").alias(label),
        s.cast("double").alias("score")).withColumn(
        "predicted", (F.col("score") > 0.5).cast("int"))


def logistic(preset: str, columns: Sequence[str] = FEATURES, sum_weights: float = 1.0,
             weighted: bool = False, C: float = 1.0, max_iter: int = 1000) -> Pipeline:
    """L2 logistic regression with inverse regularization ``C``.

    Spark averages the loss over the (weighted) rows, so ``C`` maps to
    ``regParam = 1 / (C * sum of weights)``; features arrive already scaled.
    """
    lr = LogisticRegression(featuresCol=VECTOR, labelCol=LABEL, maxIter=max_iter,
                            regParam=1.0 / (C * max(sum_weights, 1.0)), elasticNetParam=0.0,
                            standardization=False, tol=1e-6)
    if weighted:
        lr.setWeightCol(WEIGHT)
    return Pipeline(stages=[assembler(columns), lr])


def forest(columns: Sequence[str] = FEATURES, weighted: bool = False) -> Pipeline:
    """200 trees of depth 10 and at least 10 rows per leaf."""
    rf = RandomForestClassifier(numTrees=200, maxDepth=10, minInstancesPerNode=10, featureSubsetStrategy="sqrt", seed=SEED)
    rf.setFeaturesCol(VECTOR).setLabelCol(LABEL)
    if weighted:
        rf.setWeightCol(WEIGHT)
    return Pipeline(stages=[assembler(columns), rf])


def boosting(preset: str, columns: Sequence[str] = FEATURES, weighted: bool = False) -> Pipeline:
    """Weighted: 200 trees of depth 6 at rate 0.01 on 80% of rows and features.
    Default: 100 trees of depth 3 at rate 0.1. Both minimize log loss."""
    if preset == "weighted":
        gbt = GBTClassifier(maxIter=200, maxDepth=6, stepSize=0.01, subsamplingRate=0.8,
                            featureSubsetStrategy="0.8", lossType="logistic", seed=SEED)
    else:
        gbt = GBTClassifier(maxIter=100, maxDepth=3, stepSize=0.1, lossType="logistic", seed=SEED)
    gbt.setFeaturesCol(VECTOR).setLabelCol(LABEL)
    if weighted:
        gbt.setWeightCol(WEIGHT)
    return Pipeline(stages=[assembler(columns), gbt])


@dataclass
class KernelSVM:
    """Radial-kernel SVM through random Fourier features (Rahimi and Recht, 2007).

    ``z(x) = sqrt(2/D) cos(Wx + b)`` with ``W ~ N(0, 2 gamma)`` approximates the
    kernel ``exp(-gamma |x - y|^2)``; they are one matrix
    product per Arrow batch. A linear SVM fits on part of the training
    rows and a logistic model on the other part turns its margins into
    probabilities (Platt, 1999).
    """

    columns: Sequence[str] = FEATURES
    components: int = 100
    gamma: float | None = None
    reg: float = 0.01
    seed: int = SEED
    calibration_share: float = 0.2
    # The hinge loss is not smooth, so quasi-Newton steps need many line-search
    # passes; a relative tolerance of 1e-4 stops once the margin has settled.
    max_iter: int = 100
    tol: float = 1e-4

    def _features(self, df: DataFrame, gamma: float) -> DataFrame:
        """Adds the Fourier features of each row as a vector; a missing value counts as 0."""
        rng = np.random.default_rng(self.seed)
        size = len(self.columns)
        w = rng.normal(0.0, math.sqrt(2.0 * gamma), size=(self.components, size))
        b = rng.uniform(0.0, 2.0 * math.pi, size=self.components)
        scale = math.sqrt(2.0 / self.components)

        @F.pandas_udf("array<double>")
        def fourier(x: pd.Series) -> pd.Series:
            return pd.Series(list(scale * np.cos(np.array(x.tolist()).reshape(-1, size) @ w.T + b)))

        values = F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in self.columns])
        return df.withColumn(VECTOR, array_to_vector(fourier(values)))

    def fit_score(self, train: DataFrame, test: DataFrame, name: str = "svm") -> DataFrame:
        gamma = self.gamma
        if gamma is None:
            var = train.select(F.explode(F.array(*[F.col(c).cast("double") for c in self.columns]))
                               .alias("v")).agg(F.var_pop("v")).collect()[0][0] or 1.0
            gamma = 1.0 / (len(self.columns) * (var or 1.0))
        # Calibration rows: ceil(share * c) seeded rows of each class of size c. They never
        # take part in the margin fit.
        held = F.col("_rank") <= F.ceil(F.lit(self.calibration_share) * F.col("_group_rows"))
        ranked = seeded_ranks(train, KEY, [LABEL], self.seed + 1).withColumn("_held", held)
        rows = stored_for_fit(self._features(ranked, gamma).select(VECTOR, LABEL, "_held"))
        calib_rows = rows.where("_held")
        if calib_rows.select(LABEL).distinct().limit(2).count() < 2:
            raise ValueError("calibration needs at least one held-out row of each class")
        svm = LinearSVC(featuresCol=VECTOR, labelCol=LABEL, regParam=self.reg, maxIter=self.max_iter,
                        tol=self.tol).fit(rows.where("NOT _held"))
        margin = vector_to_array(F.col("rawPrediction"))[1]
        calib = svm.transform(calib_rows).select(margin.alias("m"), LABEL)
        platt = fit(Pipeline(stages=[assembler(["m"]), LogisticRegression(
            featuresCol=VECTOR, labelCol=LABEL, regParam=0.0)]), calib)
        te = svm.transform(self._features(test, gamma)).select(KEY, LABEL, margin.alias("m"))
        return scored_rows(platt.transform(te), name)


def balanced_resample(train: DataFrame, rows: DataFrame, label: str = LABEL) -> DataFrame:
    """Repeat minority-class rows of ``train`` so that both classes of ``rows`` weigh the same.

    A factor of 2.3 gives every minority row two copies, and a third one to the 30% of
    lowest seeded rank.
    """
    counts = {r[label]: r["n"] for r in rows.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    pos, neg = counts.get(1, 0), counts.get(0, 0)
    if not pos or not neg:
        return train
    minority, factor = (1, neg / pos) if pos < neg else (0, pos / neg)
    ranked = seeded_ranks(train, KEY, [label], SEED)
    extra = (F.col("_rank") <= F.round(F.lit(factor % 1) * F.col("_group_rows"))).cast("int")
    copies = F.when(F.col(label) == minority, F.lit(int(factor)) + extra).otherwise(F.lit(1))
    return (ranked.withColumn("_copy", F.explode(F.array_repeat(F.lit(True), copies)))
            .drop("_copy", "_rank", "_group_rows"))


def network(layers: Sequence[int], max_iter: int = 100, seed: int = SEED,
            initial_weights=None) -> MultilayerPerceptronClassifier:
    """A perceptron over rows that ``assembler`` has given a vector."""
    mlp = MultilayerPerceptronClassifier(featuresCol=VECTOR, labelCol=LABEL, layers=list(layers),
                                         maxIter=max_iter, seed=seed, blockSize=128)
    if initial_weights is not None:
        mlp.setInitialWeights(initial_weights)
    return mlp


def network_chances(layers: Sequence[int], weights: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Positive-class probability of each row of ``x`` under a perceptron's flat weights:
    sigmoid hidden layers and a softmax over two classes."""
    at = 0
    for number, (n, m) in enumerate(zip(layers, layers[1:])):
        x = x @ weights[at:at + n * m].reshape(n, m) + weights[at + n * m:at + n * m + m]
        at += n * m + m
        if number < len(layers) - 2:
            x = 1 / (1 + np.exp(-x))
    return 1 / (1 + np.exp(x[:, 0] - x[:, 1]))


def score_rounds(rows: DataFrame, columns: Sequence[str], layers: Sequence[int],
                 weights: Sequence[np.ndarray], label: str = LABEL) -> DataFrame:
    """``(round, split, label, score)`` of every row under the weights of every round, in one
    pass over the rows."""
    def score(frames):
        for frame in frames:
            x = frame[list(columns)].to_numpy(float)
            for number, chosen in enumerate(weights, start=1):
                yield pd.DataFrame({"round": number, "split": frame["split"], label: frame[label],
                                    "score": network_chances(layers, chosen, x)})

    return rows.select("split", label, *columns).mapInPandas(
        score, f"round int, split string, {label} int, score double")


FEEDFORWARD_LAYERS = (len(FEATURES), 64, 32, 16, 2)
DEEPER_LAYERS = (len(FEATURES), 32, 64, 32, 2)


def network_logit(model: MultilayerPerceptronClassificationModel, df: DataFrame, out: str = "_logit") -> DataFrame:
    """The network's positive-class log odds as a column."""
    p = F.greatest(F.least(positive_probability(), F.lit(1 - 1e-12)), F.lit(1e-12))
    return model.transform(df).withColumn(out, F.log(p / (1 - p))).drop(
        VECTOR, "rawPrediction", "probability", "prediction")


def feature_importances(model: PipelineModel | DeepForest, name: str, columns: Sequence[str] = FEATURES) -> list[tuple]:
    imp = model.importances() if isinstance(model, DeepForest) else model.stages[-1].featureImportances.toArray().tolist()
    return [(name, c, float(v)) for c, v in zip(columns, imp)]


def coefficients(model: PipelineModel, name: str, columns: Sequence[str] = FEATURES) -> list[tuple]:
    coef = model.stages[-1].coefficients.toArray().tolist()
    return [(name, c, float(v)) for c, v in zip(columns, coef)]
