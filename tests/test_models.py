"""Risk models recover a planted signal from hand-built rows."""

from __future__ import annotations

import random
from types import SimpleNamespace

from dosewise.operators import metrics, models
from dosewise.operators.features import FEATURES
from dosewise.plans import model_suites
from dosewise.session import in_parallel


def _planted(spark, n=400, seed=3):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        y = int(rng.random() < 0.3)
        feats = [rng.random() for _ in FEATURES]
        feats[0] = feats[0] + (2.0 if y else 0.0)   # the first feature decides the label
        rows.append((f"p{i}", y, *feats))
    schema = "pat_id string, oud_label int, " + ", ".join(f"{c} double" for c in FEATURES)
    return model_suites.split_rows(spark.createDataFrame(rows, schema))


def test_logistic_recovers_planted_signal(spark):
    rows = _planted(spark)
    scored, model = model_suites.logistic_balanced(rows)
    (auc,) = metrics.roc_auc(scored).collect()
    assert auc["roc_auc"] > 0.9
    ranked = models.coefficients(model, "lr", FEATURES)
    assert max(ranked, key=lambda r: abs(r[2]))[1] == FEATURES[0]


def test_one_class_input_is_rejected(spark):
    df = spark.createDataFrame([("a", 0), ("b", 0)], "pat_id string, oud_label int")
    try:
        model_suites.require_two_classes(df)
    except ValueError as err:
        assert "both classes" in str(err)
    else:
        raise AssertionError("one-class input was accepted")


def test_kernel_svm_recovers_planted_signal(spark):
    rows = _planted(spark, n=300, seed=7)
    scored, _ = model_suites.kernel_svm(rows)
    (auc,) = metrics.roc_auc(scored).collect()
    assert auc["roc_auc"] > 0.9
    got = scored.collect()
    assert all(0.0 <= r["score"] <= 1.0 and r["predicted"] == int(r["score"] > 0.5) for r in got)


def test_tree_models_recover_planted_signal(spark):
    rows = models.stored_for_fit(_planted(spark, seed=11))
    fitters = [model_suites.forest_balanced, model_suites.forest_plain,
               model_suites.weighted_boosting, model_suites.default_boosting]
    for scored, model in in_parallel([lambda f=fit: f(rows) for fit in fitters]):
        (auc,) = metrics.roc_auc(scored).collect()
        assert auc["roc_auc"] > 0.9, auc["model"]
        ranked = models.feature_importances(model, auc["model"], FEATURES)
        assert max(ranked, key=lambda r: r[2])[1] == FEATURES[0]


def test_networks_recover_planted_signal(spark, tmp_path):
    rows = model_suites.three_way_rows(_planted(spark, seed=13).drop("split"))
    rule = model_suites.RoundRule(max_rounds=12)
    run = model_suites.train_in_rounds(spark, "feedforward", models.FEEDFORWARD_LAYERS, rows, str(tmp_path / "deep"), rule)
    wide = model_suites.fit_wide_part(spark, "wide_deep", run, rows, str(tmp_path / "wide"))
    for result in (run, wide):
        (auc,) = metrics.roc_auc(result.read("scored")).collect()
        assert auc["roc_auc"] > 0.9, auc["model"]
    rounds = run.read("rounds").collect()
    # The earliest round of the lowest loss is the best one.
    assert min(rounds, key=lambda r: (r["val_loss"], r["round"]))["best"]
    assert sum(r["best"] for r in rounds) == 1


def test_fitters_use_several_tasks_for_many_rows(spark):
    rows = spark.range(100).selectExpr("cast(id as string) pat_id")
    assert models.stored_for_fit(rows, rows_per_task=1000).rdd.getNumPartitions() == 1
    spread = models.stored_for_fit(rows, rows_per_task=50)
    assert spread.rdd.getNumPartitions() == min(2, spark.sparkContext.defaultParallelism)
    assert sorted(r[0] for r in spread.collect()) == sorted(r[0] for r in rows.collect())


def test_logistic_query_fits_no_other_model(spark, small_dir, monkeypatch):
    labeled = _planted(spark, seed=17).drop("split")
    monkeypatch.setattr(model_suites, "label_job", lambda *_: SimpleNamespace(read=lambda name: labeled))
    monkeypatch.setattr(model_suites, "_RUNS", {})
    monkeypatch.setattr(model_suites, "_SPLITS", {}, raising=False)

    def other(rows):
        raise AssertionError("a model that the query does not return was fitted")

    for suite in (model_suites.WEIGHTED_SUITE, model_suites.BASELINE_SUITE):
        for name in suite:
            if not name.startswith("logistic"):
                monkeypatch.setitem(suite, name, other)
    scored = model_suites.logistic_model(spark, small_dir)
    assert {r["model"] for r in scored.select("model").distinct().collect()} == {"logistic_balanced", "logistic_plain"}
    assert all(r["roc_auc"] > 0.9 for r in metrics.roc_auc(scored).collect())


def test_cross_validation_gives_the_area_of_every_fold(spark):
    rows = _planted(spark, seed=19)
    fitters = {"first": model_suites.logistic_balanced, "second": model_suites.logistic_balanced}
    got = model_suites.cross_validated_auc(rows.where("split = 'train'"), fitters, k=3).collect()
    for name in fitters:
        folds = {r["fold"]: r["auc"] for r in got if r["model"] == name and r["fold"] is not None}
        (total,) = [r for r in got if r["model"] == name and r["fold"] is None]
        assert sorted(folds) == [0, 1, 2] and min(folds.values()) > 0.9
        assert abs(total["mean"] - sum(folds.values()) / 3) < 1e-12


def test_suite_stores_its_models_together(spark, tmp_path):
    fitters = {"logistic_balanced": model_suites.logistic_balanced, "logistic_plain": model_suites.logistic_plain}
    result = model_suites.fit_split_suite(spark, _planted(spark, seed=23).drop("split"), fitters, str(tmp_path / "suite"))
    for table in ("summary", "scored", "coefficients", "screening_impact", "classification_report"):
        assert {r["model"] for r in result.read(table).select("model").distinct().collect()} == set(fitters), table
    assert result.read("feature_importances").count() == 0
