"""Evaluation metrics against brute-force versions, and the seeded splits."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from dosewise.operators import metrics, prepare

SCORED = "model string, pat_id string, oud_label int, score double"


def _rows(seed: int, n: int, model: str = "m"):
    rng = random.Random(seed)
    # Scores on a coarse grid so that many rows tie.
    return [(model, f"p{i}", int(rng.random() < 0.3), round(rng.random(), 1)) for i in range(n)]


def _brute_auc(rows):
    pos = [s for _, _, y, s in rows if y == 1]
    neg = [s for _, _, y, s in rows if y == 0]
    wins = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg)
    return wins / (len(pos) * len(neg))


def _brute_ap(rows):
    total_pos = sum(y for _, _, y, _ in rows)
    ap, prev_recall = 0.0, 0.0
    for t in sorted({s for *_, s in rows}, reverse=True):
        chosen = [y for _, _, y, s in rows if s >= t]
        tp = sum(chosen)
        recall = tp / total_pos
        ap += (recall - prev_recall) * (tp / len(chosen))
        prev_recall = recall
    return ap


def test_auc_and_average_precision_match_brute_force(spark):
    rows = _rows(1, 300, "a") + _rows(2, 200, "b")
    df = spark.createDataFrame(rows, SCORED)
    auc = {r["model"]: r["roc_auc"] for r in metrics.roc_auc(df).collect()}
    ap = {r["model"]: r["average_precision"] for r in metrics.average_precision(df).collect()}
    for m in ("a", "b"):
        sub = [r for r in rows if r[0] == m]
        assert auc[m] == pytest.approx(_brute_auc(sub))
        assert ap[m] == pytest.approx(_brute_ap(sub))


def test_confusion_counts_threshold_is_strict(spark):
    df = spark.createDataFrame([
        ("m", "a", 1, 0.5), ("m", "b", 1, 0.51), ("m", "c", 0, 0.5), ("m", "d", 0, 0.9),
    ], SCORED)
    (r,) = metrics.confusion_counts(df).collect()
    assert (r["tn"], r["fp"], r["fn"], r["tp"]) == (1, 1, 1, 1)
    (t,) = metrics.threshold_metrics(df).collect()
    assert t["accuracy"] == 0.5 and t["precision"] == 0.5


def test_screening_impact_without_cases_found(spark):
    df = spark.createDataFrame([("m", "a", 1, 0.1), ("m", "b", 0, 0.2)], SCORED)
    (r,) = metrics.screening_impact(df).collect()
    assert r["nns"] is None and r["missed"] == 1


def test_stratified_split_is_exact_and_stable(spark):
    rows = [(f"p{i}", int(i % 10 == 0), float(i)) for i in range(1000)]
    df = spark.createDataFrame(rows, "pat_id string, oud_label int, x double")
    a = prepare.stratified_split(df)
    b = prepare.stratified_split(df.repartition(7))
    assert sorted(a.select("pat_id", "split").collect()) == sorted(b.select("pat_id", "split").collect())
    counts = {(r["oud_label"], r["split"]): r["count"]
              for r in a.groupBy("oud_label", "split").count().collect()}
    assert counts == {(1, "test"): 20, (1, "train"): 80, (0, "test"): 180, (0, "train"): 720}


def test_three_way_split_and_folds(spark):
    rows = [(f"p{i}", int(i % 4 == 0), float(i)) for i in range(400)]
    df = spark.createDataFrame(rows, "pat_id string, oud_label int, x double")
    split = prepare.three_way_split(df)
    assert split.count() == 400
    shares = {r["split"]: r["count"] for r in split.groupBy("split").count().collect()}
    assert shares["test"] == 15 + 45 and set(shares) == {"train", "validation", "test"}
    folds = prepare.stratified_folds(df).groupBy("oud_label", "fold").count().collect()
    per_class = {}
    for r in folds:
        per_class.setdefault(r["oud_label"], []).append(r["count"])
    for sizes in per_class.values():
        assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1


def test_fitted_steps_use_train_rows(spark):
    df = spark.createDataFrame([
        ("a", 0, "train", 1.0), ("b", 0, "train", None), ("c", 1, "train", 3.0),
        ("d", 0, "test", 100.0), ("e", 1, "test", None),
    ], "pat_id string, oud_label int, split string, x double")
    out, report = prepare.impute_median(df, ["x"])
    assert {r["pat_id"]: r["x"] for r in out.collect()}["e"] == 2.0
    scaled, _ = prepare.standard_scale(out, ["x"])
    train = [r["x"] for r in scaled.where(F.col("split") == "train").collect()]
    assert sum(train) == pytest.approx(0.0)


def test_running_counts_across_score_ranges(spark):
    rows = _rows(5, 500, "a") + [("a", "z", 1, None)]
    df = spark.createDataFrame(rows, SCORED)
    for ranges in (1, 3, 64):
        steps = metrics.score_steps(df, ranges=ranges).where("score IS NOT NULL").collect()
        for r in steps:
            at_or_above = [y for _, _, y, s in rows if s is not None and s >= r["score"]]
            assert r["cum_pos"] == sum(at_or_above)
            assert r["cum_neg"] == len(at_or_above) - sum(at_or_above)


def test_fitted_statistics_match_numpy_on_the_small_tables(spark, small_dir):
    import numpy as np

    from dosewise.operators.features import FEATURES
    from dosewise.plans import label_job

    labeled = label_job.labeled_dataset_table(spark, small_dir)
    split = prepare.stratified_split(labeled).select("pat_id", "oud_label", "split", *FEATURES)
    pdf = split.toPandas()
    train = pdf[pdf["split"] == "train"]
    medians = {r["feature"]: r["median"] for r in prepare.impute_median(split)[1].collect()}
    caps = {r["feature"]: r["cap"] for r in prepare.cap_outliers(split)[1].collect()}
    scale = {r["feature"]: r for r in prepare.standard_scale(split)[1].collect()}
    robust = {r["feature"]: r for r in prepare.robust_scale(split)[1].collect()}
    for c in FEATURES:
        values = train[c].dropna().astype(float).to_numpy()
        assert medians[c] == pytest.approx(np.median(values))
        assert caps[c] == pytest.approx(np.percentile(values, 99.5))
        assert scale[c]["mean"] == pytest.approx(values.mean())
        assert scale[c]["std"] == pytest.approx(values.std())
        q1, q2, q3 = np.percentile(values, [25, 50, 75])
        assert robust[c]["median"] == pytest.approx(q2)
        assert robust[c]["iqr"] == pytest.approx(q3 - q1)
    weights = {r["oud_label"]: r for r in prepare.class_weights(split).collect()}
    n = len(train)
    for label, r in weights.items():
        c = int((train["oud_label"] == label).sum())
        assert r["rows"] == c and r["weight"] == pytest.approx(n / (2 * c))
