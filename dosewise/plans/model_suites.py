"""Model suites: risk classifiers trained and compared on the labeled dataset.

Three suites, each fitted once per input folder and stored:

* ``weighted``: balanced logistic regression, balanced random forest and
  weighted gradient boosting on one stratified 80/20 split, with five-fold
  cross-validated ROC AUC on the training rows;
* ``baseline``: plain logistic regression, random forest, default boosting and
  a radial-kernel SVM, also cross-validated;
* ``neural``: feed-forward, wide-and-deep and deeper dense networks on a
  stratified 70/15/15 split, trained in rounds with early stopping.

Every fit runs on the distributed patient table, with MLlib except for the forest of deep trees; preparation steps
(imputation, clipping, scaling, class weights) are fitted on the rows the model
trains on, and cross-validation refits them on the four training folds. Scored
test rows, cross-validation AUCs, training histories and model summaries are
written as tables, so reports read stored rows instead of refitting.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import MultilayerPerceptronClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dosewise.operators import deep_forest, metrics, models, prepare
from dosewise.operators.deep_forest import DeepForest
from dosewise.operators.features import FEATURES
from dosewise.plans.label_job import label_job
from dosewise.session import in_parallel, input_state, job_folder
from dosewise.sources.tables import load_or_build, read_if_exists, write_table

LABEL = prepare.LABEL
KEY = prepare.KEY
FOLDS = 5
SEED = 42

# A fitter takes rows without missing features and with a ``split`` column ('train' rows
# are fitted, 'test' rows scored) and returns the scored test rows and the fitted model.
Fitter = Callable[[DataFrame], tuple[DataFrame, PipelineModel | DeepForest | None]]


def _train(df: DataFrame) -> DataFrame:
    return df.where(F.col("split") == "train")


def _test(df: DataFrame) -> DataFrame:
    return df.where(F.col("split") == "test")


def _with_weight(df: DataFrame, weight) -> DataFrame:
    return df.withColumn(models.WEIGHT, weight)


def _sum_weights(df: DataFrame) -> float:
    return float(_train(df).agg(F.sum(models.WEIGHT)).collect()[0][0] or 1.0)


class SingleClassError(ValueError):
    """The labels hold fewer than two classes, so no model can be trained."""


def open_dataset(spark: SparkSession, path: str, build: Callable[[], DataFrame]) -> tuple[DataFrame, bool]:
    """The dataset stored at ``path`` and whether it was built now.

    A stored dataset is never replaced. Where none is stored, the one that ``build`` makes
    is stored first, such as patient features with placeholder labels.
    """
    missing = read_if_exists(spark, path) is None
    return load_or_build(spark, path, build), missing


def run_suite_from(spark: SparkSession, path: str, build: Callable[[], DataFrame], fitters: dict[str, Fitter],
                   out_dir: str) -> SuiteResult:
    """A split suite on the dataset stored at ``path``, or on the one ``build`` makes; it
    stops before any fit if the labels have a single class."""
    return run_split_suite(spark, open_dataset(spark, path, build)[0], fitters, out_dir)


def require_two_classes(df: DataFrame, label: str = LABEL) -> None:
    """Fail clearly when the rows hold fewer than two label classes."""
    classes = [r[0] for r in df.select(label).distinct().limit(3).collect()]
    if len([c for c in classes if c is not None]) < 2:
        raise SingleClassError(
            f"model training needs both classes of {label!r}; found {sorted(c for c in classes if c is not None)}"
            " (placeholder labels have a single class)")


# Fitters of the individual models.

def fit_balanced_logistic(raw: DataFrame) -> tuple[DataFrame, PipelineModel, DataFrame]:
    """Standard-scaled imputed features, balanced class weights, C = 1.

    Returns the prepared rows of every split, the model fitted on the training rows, and
    the fitted preparation as ``(feature, median, mean, std)``.
    """
    imputed, medians = prepare.impute_median(raw)
    weighted, model, scales = _balanced_logistic(imputed)
    preparation = medians.select("feature", "median").join(scales.select("feature", "mean", "std"), "feature")
    return weighted, model, preparation


def _balanced_logistic(imputed: DataFrame) -> tuple[DataFrame, PipelineModel, DataFrame]:
    scaled, scales = prepare.standard_scale(imputed)
    weighted = _with_weight(scaled, prepare.weight_column(prepare.class_weights(scaled)))
    model = models.fit(models.logistic("balanced", sum_weights=_sum_weights(weighted), weighted=True), _train(weighted))
    return weighted, model, scales


def logistic_balanced(imputed: DataFrame) -> tuple[DataFrame, PipelineModel]:
    rows, model, _ = _balanced_logistic(imputed)
    return models.scored_rows(model.transform(_test(rows)), "logistic_balanced"), model


def logistic_plain(imputed: DataFrame) -> tuple[DataFrame, PipelineModel]:
    """Robust-scaled and clipped features, no weights, C = 1."""
    capped = prepare.cap_outliers(imputed)[0]
    scaled = prepare.robust_scale(capped)[0]
    n = float(_train(scaled).count())
    model = models.fit(models.logistic("plain", sum_weights=n), _train(scaled))
    return models.scored_rows(model.transform(_test(scaled)), "logistic_plain"), model


def forest_balanced(imputed: DataFrame) -> tuple[DataFrame, PipelineModel]:
    weighted = _with_weight(imputed, prepare.weight_column(prepare.class_weights(imputed)))
    model = models.fit(models.forest(weighted=True), _train(weighted))
    return models.scored_rows(model.transform(_test(weighted)), "forest_balanced"), model


def forest_plain(imputed: DataFrame, rows_per_tree: int = deep_forest.ROWS_PER_TREE) -> tuple[DataFrame, DeepForest]:
    """100 unweighted deep trees, each fitted on a bootstrap sample of at most about ``rows_per_tree`` rows."""
    cols = prepare.present_features(imputed)
    model = deep_forest.fit_deep_forest(_train(imputed), cols, LABEL, KEY, seed=SEED, rows_per_tree=rows_per_tree)
    return models.scored_rows(model.with_score(_test(imputed), "_score"), "forest_plain", F.col("_score")), model


def weighted_boosting(imputed: DataFrame, boost: float | None = None) -> tuple[DataFrame, PipelineModel]:
    """Positive rows weighted by negatives / positives of the training rows unless
    ``boost`` overrides it."""
    if boost is None:
        row = (prepare.class_weights(imputed).where(F.col(LABEL) == 1)
               .select("boost_weight").collect())
        boost = float(row[0][0]) if row and row[0][0] is not None else 1.0
    weight = F.when(F.col(LABEL) == 1, F.lit(boost)).otherwise(F.lit(1.0))
    weighted = _with_weight(imputed, weight)
    model = models.fit(models.boosting("weighted", weighted=True), _train(weighted))
    return models.scored_rows(model.transform(_test(weighted)), "weighted_boosting"), model


def default_boosting(imputed: DataFrame) -> tuple[DataFrame, PipelineModel]:
    capped = prepare.cap_outliers(imputed)[0]
    model = models.fit(models.boosting("default"), _train(capped))
    return models.scored_rows(model.transform(_test(capped)), "boosting"), model


def kernel_svm(imputed: DataFrame) -> tuple[DataFrame, None]:
    capped = prepare.cap_outliers(imputed)[0]
    scaled = prepare.robust_scale(capped)[0]
    return models.KernelSVM().fit_score(_train(scaled), _test(scaled), "svm"), None


WEIGHTED_SUITE: dict[str, Fitter] = {
    "logistic_balanced": logistic_balanced,
    "forest_balanced": forest_balanced,
    "weighted_boosting": weighted_boosting,
}
BASELINE_SUITE: dict[str, Fitter] = {
    "logistic_plain": logistic_plain,
    "forest_plain": forest_plain,
    "boosting": default_boosting,
    "svm": kernel_svm,
}
NEURAL_MODELS = ("feedforward", "wide_deep", "embedded")


def split_rows(labeled: DataFrame, seed: int = SEED) -> DataFrame:
    """``pat_id, oud_label, split`` and the present features of a stratified 80/20 split."""
    cols = prepare.present_features(labeled)
    split = prepare.stratified_split(labeled, seed=seed)
    return split.select(KEY, F.col(LABEL).cast("int").alias(LABEL), "split", *cols)


def cross_validated_auc(train_rows: DataFrame, fitters: dict[str, Fitter], k: int = FOLDS,
                        seed: int = SEED) -> DataFrame:
    """Per model and fold, the ROC AUC of a fit on the other folds; then fold-null
    rows with the mean and population std of the fold AUCs."""
    folded = prepare.stratified_folds(train_rows.drop("split"), k=k, seed=seed).cache()

    def fold_rows(fold: int) -> DataFrame:
        raw = folded.withColumn("split", F.when(F.col("fold") == fold, "test").otherwise("train")).drop("fold")
        return models.stored_for_fit(prepare.impute_median(raw)[0])

    prepared = in_parallel([lambda i=fold: fold_rows(i) for fold in range(k)])

    def fold_scores(name: str, fit: Fitter, fold: int) -> DataFrame:
        scored = fit(prepared[fold])[0]
        # Stored at once, so that the fitted model can go.
        return scored.select(F.concat_ws("/", F.lit(name), F.lit(fold)).alias("model"), LABEL, "score").checkpoint()

    calls = [lambda n=name, f=fit, i=fold: fold_scores(n, f, i)
             for name, fit in fitters.items() for fold in range(k)]
    scored = _union(in_parallel(calls))
    aucs = {r["model"]: r["roc_auc"] for r in metrics.roc_auc(scored).collect()}
    per_fold = train_rows.sparkSession.createDataFrame(
        [(name, fold, aucs.get(f"{name}/{fold}")) for name in fitters for fold in range(k)],
        "model string, fold int, auc double")
    folded.unpersist()
    summary = per_fold.groupBy("model").agg(F.avg("auc").alias("mean"),
                                            F.stddev_pop("auc").alias("std"))
    return (per_fold.select("model", F.col("fold").cast("int"), "auc",
                            F.lit(None).cast("double").alias("mean"),
                            F.lit(None).cast("double").alias("std"))
            .unionByName(summary.select("model", F.lit(None).cast("int").alias("fold"),
                                        F.lit(None).cast("double").alias("auc"), "mean", "std")))


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


SUMMARY_COLUMNS = ("model",) + metrics.SUMMARY_METRICS + ("cv_auc_mean", "cv_auc_std")


@dataclass(frozen=True)
class SuiteResult:
    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))


def run_split_suite(spark: SparkSession, labeled: DataFrame, fitters: dict[str, Fitter],
                    out_dir: str, cross_validate: bool = True) -> SuiteResult:
    """Fit each model on one stratified split, score the test rows and compare;
    with ``cross_validate`` also add five-fold cross-validated AUCs."""
    result = fit_split_suite(spark, labeled, fitters, out_dir)
    if cross_validate:
        rows = result.read("split")
        write_table(cross_validated_auc(_train(rows), fitters), result.path("cv_auc"))
        _write_summary(result, list(fitters), result.read("cv_auc").where(F.col("fold").isNull()))
    return result


def fit_split_suite(spark: SparkSession, labeled: DataFrame, fitters: dict[str, Fitter],
                    out_dir: str) -> SuiteResult:
    """Fit each model on one stratified split, store the scored test rows, the
    importances and coefficients, and a summary without cross-validation."""
    result = SuiteResult(spark, out_dir.rstrip("/"))
    rows = store_split(labeled, result)
    fits = in_parallel([lambda n=name, f=fit: fit_model(rows, n, f, result.path(f"models/{n}"))
                        for name, fit in fitters.items()])
    return compare_models(result, dict(zip(fitters, fits)))


def store_split(labeled: DataFrame, result: SuiteResult) -> DataFrame:
    """Store a stratified split of the labeled rows; returns it imputed and ready for fitters."""
    require_two_classes(labeled)
    write_table(split_rows(labeled), result.path("split"))
    return models.stored_for_fit(prepare.impute_median(result.read("split"))[0])


def fit_model(rows: DataFrame, name: str, fit: Fitter, out_dir: str) -> SuiteResult:
    """Fit one model; store its scored test rows, importances and coefficients, as far as it has them."""
    result = SuiteResult(rows.sparkSession, out_dir)
    scored, model = fit(rows)
    write_table(scored, result.path("scored"))
    last = model.stages[-1] if isinstance(model, PipelineModel) else model
    cols = prepare.present_features(rows)
    has_importances = isinstance(model, DeepForest) or hasattr(last, "featureImportances")
    importances = models.feature_importances(model, name, cols) if has_importances else []
    coefs = models.coefficients(model, name, cols) if hasattr(last, "coefficients") else []
    write_table(_ranked(result.spark, importances, "importance", absolute=False), result.path("feature_importances"))
    write_table(_ranked(result.spark, coefs, "coefficient", absolute=True), result.path("coefficients"))
    return result


def compare_models(result: SuiteResult, fits: dict[str, SuiteResult]) -> SuiteResult:
    """Store the tables of several fitted models together, with their summary and reports."""
    for table in ("scored", "feature_importances", "coefficients"):
        write_table(_union([fit.read(table) for fit in fits.values()]), result.path(table))
    scored = result.read("scored")
    _write_summary(result, list(fits), None)
    write_table(metrics.screening_impact(scored), result.path("screening_impact"))
    write_table(metrics.classification_report(scored), result.path("classification_report"))
    return result


def _write_summary(result: SuiteResult, order: list[str], cv: DataFrame | None) -> None:
    summary = metrics.model_summary(result.read("scored"), cv)
    write_table(summary, result.path("summary"))
    write_table(metrics.best_models(result.read("summary"), order), result.path("best_models"))


def _ranked(spark: SparkSession, rows: list[tuple], value: str, absolute: bool) -> DataFrame:
    """Rank features per model by descending value (or magnitude), ties by feature order."""
    data = []
    by_model: dict[str, list[tuple]] = {}
    for name, feature, v in rows:
        by_model.setdefault(name, []).append((feature, v))
    for name, items in by_model.items():
        order = sorted(range(len(items)),
                       key=lambda i: (-(abs(items[i][1]) if absolute else items[i][1]), i))
        for rank, i in enumerate(order, start=1):
            data.append((name, items[i][0], float(items[i][1]), rank))
    return spark.createDataFrame(data, f"model string, feature string, {value} double, rank int")


# Networks trained in rounds with early stopping.

@dataclass(frozen=True)
class RoundRule:
    max_rounds: int = 100
    patience: int = 20
    iterations_per_round: int = 5


def three_way_rows(labeled: DataFrame, seed: int = SEED) -> DataFrame:
    """Three-way split with standard-scaled imputed features fitted on train rows."""
    cols = prepare.present_features(labeled)
    split = prepare.three_way_split(labeled, seed=seed).select(
        KEY, F.col(LABEL).cast("int").alias(LABEL), "split", *cols)
    imputed = prepare.impute_median(split)[0]
    return prepare.standard_scale(imputed)[0]


def train_in_rounds(spark: SparkSession, name: str, layers: Sequence[int], rows: DataFrame,
                    out_dir: str, rule: RoundRule = RoundRule()) -> SuiteResult:
    """Train a network round by round, stopping after ``patience`` rounds without a lower
    validation loss, and store it with what is known of its rounds.

    Each round continues from the previous round's weights, and only its validation loss
    is computed at once. All other figures of all rounds come from one pass over the rows
    at the end. Stored are the models of the lowest loss (``best_loss_model``) and of the
    highest validation AUC (``best_auc_model``), the scored test rows, ``rounds`` and ``history``.
    """
    result = SuiteResult(spark, out_dir.rstrip("/"))
    cols = prepare.present_features(rows)
    layers = [len(cols), *layers[1:]]
    vectors = models.assembler(cols).transform(rows).cache()
    train = models.stored_for_fit(models.balanced_resample(_train(vectors), vectors).select(models.VECTOR, LABEL)).cache()
    validation = models.stored_for_fit(vectors.where(F.col("split") == "validation").select(KEY, models.VECTOR, LABEL)).cache()
    fitted, losses = [], []
    while len(losses) < rule.max_rounds:
        start = fitted[-1].weights if fitted else None
        fitted.append(models.network(layers, rule.iterations_per_round, initial_weights=start).fit(train))
        scored = models.scored_rows(fitted[-1].transform(validation), name)
        losses.append(float(metrics.log_loss(scored).first()["loss"]))
        if len(losses) - 1 - losses.index(min(losses)) >= rule.patience:
            break
    best = losses.index(min(losses))
    every_round = models.score_rounds(vectors.where(F.col("split").isin("train", "validation")), cols, layers,
                                      [m.weights.toArray() for m in fitted])
    history = metrics.grouped_metrics(every_round, ["round", "split"])
    write_table(history.select(F.lit(name).alias("model"), "round", "split", "metric", "value"), result.path("history"))
    auc = {r["round"]: r["value"] for r in result.read("history").where("split = 'validation' AND metric = 'auc'").collect()}
    rounds = [(name, i + 1, loss, auc.get(i + 1), i == best) for i, loss in enumerate(losses)]
    write_table(spark.createDataFrame(rounds, "model string, round int, val_loss double, val_auc double, best boolean"),
                result.path("rounds"))
    by_auc = max(range(len(losses)), key=lambda i: (auc.get(i + 1) or 0.0, -i))
    fitted[by_auc].write().overwrite().save(result.path("best_auc_model"))
    fitted[best].write().overwrite().save(result.path("best_loss_model"))
    write_table(models.scored_rows(fitted[best].transform(_test(vectors)), name), result.path("scored"))
    for cached in (vectors, train, validation):
        cached.unpersist()
    return result


def fit_wide_part(spark: SparkSession, name: str, network: SuiteResult, rows: DataFrame, out_dir: str) -> SuiteResult:
    """A logistic model over the scaled features and the logit of a stored network."""
    result = SuiteResult(spark, out_dir.rstrip("/"))
    cols = prepare.present_features(rows)
    model = MultilayerPerceptronClassificationModel.load(network.path("best_loss_model"))
    with_logit = models.network_logit(model, models.assembler(cols).transform(rows)).cache()
    train = _train(with_logit)
    wide = models.fit(models.logistic("plain", [*cols, "_logit"], sum_weights=float(train.count())), train)
    write_table(models.scored_rows(wide.transform(_test(with_logit)), name), result.path("scored"))
    with_logit.unpersist()
    return result


NETWORK_LAYERS = {"feedforward": models.FEEDFORWARD_LAYERS, "embedded": models.DEEPER_LAYERS}


def network(spark: SparkSession, data_dir: str, name: str) -> SuiteResult:
    """One network's stored tables; only this network, and what it builds on, is trained."""
    key = _run_key(spark, data_dir, f"network_{name}")
    if key not in _RUNS:
        rows = _neural_rows(spark, data_dir)
        out = job_folder(spark, f"networks-{key[2]}/{name}", data_dir)
        if name in NETWORK_LAYERS:
            _RUNS[key] = train_in_rounds(spark, name, NETWORK_LAYERS[name], rows, out)
        else:
            _RUNS[key] = fit_wide_part(spark, name, network(spark, data_dir, "feedforward"), rows, out)
    return _RUNS[key]


def _neural_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prepared three-way split that all networks share, stored once."""
    key = _run_key(spark, data_dir, "neural_rows")
    if key not in _RUNS:
        labeled = label_job(spark, data_dir).read("labeled")
        require_two_classes(labeled)
        result = SuiteResult(spark, job_folder(spark, f"networks-{key[2]}", data_dir))
        write_table(three_way_rows(labeled), result.path("split"))
        _RUNS[key] = result
    return _RUNS[key].read("split")


def neural_suite(spark: SparkSession, data_dir: str) -> SuiteResult:
    """All networks compared on the same test rows."""
    key = _run_key(spark, data_dir, "neural")
    if key not in _RUNS:
        _neural_rows(spark, data_dir)
        in_parallel([lambda n=name: network(spark, data_dir, n) for name in NETWORK_LAYERS])
        runs = [network(spark, data_dir, name) for name in NEURAL_MODELS]
        result = SuiteResult(spark, job_folder(spark, f"suite_neural-{key[2]}", data_dir))
        write_table(_union([r.read("scored") for r in runs]), result.path("scored"))
        write_table(_union([r.read("history") for r in runs if r.root.rsplit("/", 1)[-1] in NETWORK_LAYERS]), result.path("history"))
        _write_summary(result, list(NEURAL_MODELS), None)
        _RUNS[key] = result
    return _RUNS[key]


def _run_key(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str, str, str]:
    return spark.sparkContext.applicationId, data_dir, input_state(spark, data_dir), name


_RUNS: dict[tuple, SuiteResult] = {}


SPLIT_SUITES = {"weighted": WEIGHTED_SUITE, "baseline": BASELINE_SUITE}
_SPLITS: dict[tuple, DataFrame] = {}


def fitted_models(spark: SparkSession, data_dir: str, names: Sequence[str]) -> dict[str, SuiteResult]:
    """The stored tables of the named models of the split suites; only these models are fitted,
    each once per session, all on the same split."""
    split_key = _run_key(spark, data_dir, "split")
    root = SuiteResult(spark, job_folder(spark, f"models-{split_key[2]}", data_dir))
    if split_key not in _SPLITS:
        _SPLITS[split_key] = store_split(label_job(spark, data_dir).read("labeled"), root)
    rows, fitters = _SPLITS[split_key], {**WEIGHTED_SUITE, **BASELINE_SUITE}
    missing = [n for n in names if (*split_key[:3], f"model_{n}") not in _RUNS]
    fits = in_parallel([lambda n=name: fit_model(rows, n, fitters[n], root.path(n)) for name in missing])
    _RUNS.update({(*split_key[:3], f"model_{n}"): fit for n, fit in zip(missing, fits)})
    return {n: _RUNS[(*split_key[:3], f"model_{n}")] for n in names}


def suite(spark: SparkSession, data_dir: str, name: str,
          cross_validate: bool = True) -> SuiteResult:
    """The stored tables of one suite for ``data_dir``, fitted once per session.

    Models are fitted once; asking for cross-validation later adds it to the
    stored fits instead of fitting the models again.
    """
    if name == "neural":
        return neural_suite(spark, data_dir)
    key = _run_key(spark, data_dir, name)
    if key not in _RUNS:
        out = job_folder(spark, f"suite_{name}-{key[2]}", data_dir)
        _RUNS[key] = compare_models(SuiteResult(spark, out), fitted_models(spark, data_dir, list(SPLIT_SUITES[name])))
    if cross_validate and key not in _VALIDATED:
        folds = cross_validation(spark, data_dir, name)
        _write_summary(_RUNS[key], list(SPLIT_SUITES[name]), folds.where(F.col("fold").isNull()))
        _VALIDATED.add(key)
    return _RUNS[key]


_VALIDATED: set[tuple] = set()


def cross_validation(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Fold AUCs of a suite's models on the training rows; the suite itself need not be fitted."""
    key = _run_key(spark, data_dir, f"folds_{name}")
    if key not in _RUNS:
        labeled = label_job(spark, data_dir).read("labeled")
        require_two_classes(labeled)
        result = SuiteResult(spark, job_folder(spark, f"folds_{name}-{key[2]}", data_dir))
        write_table(_train(split_rows(labeled)), result.path("train"))
        write_table(cross_validated_auc(result.read("train"), SPLIT_SUITES[name]), result.path("cv_auc"))
        _RUNS[key] = result
    return _RUNS[key].read("cv_auc")


# Query entry points: each takes a session and the folder of input tables.

def _summary(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return suite(spark, data_dir, name).read("summary").select(*SUMMARY_COLUMNS)


def weighted_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return _summary(spark, data_dir, "weighted")


def baseline_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return _summary(spark, data_dir, "baseline")


def neural_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return _summary(spark, data_dir, "neural")


def _of_models(spark: SparkSession, data_dir: str, table: str, *names: str) -> DataFrame:
    return _union([fit.read(table) for fit in fitted_models(spark, data_dir, names).values()])


def _scored(spark: SparkSession, data_dir: str, *names: str) -> DataFrame:
    return _of_models(spark, data_dir, "scored", *names).select("model", KEY, LABEL, "score", "predicted")


def logistic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scored(spark, data_dir, "logistic_balanced", "logistic_plain")


def forest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scored(spark, data_dir, "forest_balanced", "forest_plain")


def weighted_boosting_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scored(spark, data_dir, "weighted_boosting")


def boosting_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scored(spark, data_dir, "boosting")


def kernel_svm_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scored(spark, data_dir, "svm")


def feedforward_network(spark: SparkSession, data_dir: str) -> DataFrame:
    return network(spark, data_dir, "feedforward").read("scored")


def wide_deep_network(spark: SparkSession, data_dir: str) -> DataFrame:
    return network(spark, data_dir, "wide_deep").read("scored")


def embedded_network(spark: SparkSession, data_dir: str) -> DataFrame:
    return network(spark, data_dir, "embedded").read("scored")


def early_stopped_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounds of the feed-forward network: validation loss and AUC, best round flagged."""
    return network(spark, data_dir, "feedforward").read("rounds").select("round", "val_loss", "val_auc", "best")


def training_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Figures of every round of the feed-forward network."""
    return network(spark, data_dir, "feedforward").read("history").select(
        "model", "round", "split", "metric", "value")


def cross_validated_auc_table(spark: SparkSession, data_dir: str) -> DataFrame:
    label_job(spark, data_dir)  # both suites start from its tables
    return _union(in_parallel([lambda n=name: cross_validation(spark, data_dir, n) for name in SPLIT_SUITES]))


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    return _of_models(spark, data_dir, "feature_importances", "forest_balanced", "weighted_boosting", "forest_plain", "boosting")


def coefficient_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return _of_models(spark, data_dir, "coefficients", "logistic_balanced", "logistic_plain")
