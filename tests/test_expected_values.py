"""Claim scans, profiles and metrics against values worked out by hand."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from dosewise.operators import cohorts, features, metrics, prepare, profile
from dosewise.plans import feature_job
from dosewise.sources.layouts import FALLBACK_LAYOUT, Layouts
from dosewise.sources.tables import ClaimSources


def near(*values):
    return tuple(pytest.approx(v) if isinstance(v, float) else v for v in values)


@pytest.fixture
def claims(spark, tmp_path):
    """Writes claim tables made up for a test and returns their folder."""
    def write(lines: list[tuple[str, str]]) -> str:
        tables = {
            "claim_lines": (lines, "part_file string, line string"),
            "claim_headers": ([("header/header_claims_2012.csv", "ndc|pat_id |from_dt|to_dt\r\ntext|text|date|date")],
                              "header_file string, header_text string"),
            "ndc_code_file": ([(1, "'007', '009'")], "line_no int, text string"),
        }
        for name, (rows, schema) in tables.items():
            spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)
    return write


def test_layouts_come_from_the_first_header_line_or_the_fallback(spark, claims):
    folder = claims([("claims_2012/csv_in_parts/a.csv", "007|p|x|y"), ("claims_2009/csv_in_parts/a.csv", "p")])
    got = {(r["claim_year"], r["position"]): (r["name"], r["from_header"]) for r in feature_job.year_layout_table(spark, folder).collect()}
    want = {(2012, i + 1): (name, True) for i, name in enumerate(["ndc", "pat_id", "from_dt", "to_dt"])}
    assert got == want | {(2009, i + 1): (name, False) for i, name in enumerate(FALLBACK_LAYOUT)}


def test_scan_keeps_listed_codes_and_lines_of_the_wrong_width(spark, claims):
    old = ["p9", *[""] * 8, "009", *[""] * 20]
    part = "claims_2012/csv_in_parts/a.csv"
    folder = claims([(part, "007|p1|2012-01-01|"), (part, "008|p2|2012-01-01|2012-01-01"), (part, "007|p1|2012-01-01||extra"),
                     (part + ".bak", "007|p3|2012-01-01|"), ("claims_2009/csv_in_parts/b.csv", "|".join(old))])
    sources = ClaimSources(spark, folder)
    stage = feature_job.stage_claims(sources, Layouts.from_headers(sources.claim_headers))
    got = {(r["kind"], r["claim_year"], r["ndc"], r["pat_id"], r["to_dt"], r["field_count"]) for r in stage.collect()}
    assert got == {("opioid_fill", 2012, "007", "p1", None, 4), ("opioid_fill", 2009, "009", "p9", None, 30),
                   ("rejected", 2012, None, None, None, 5)}
    assert feature_job.parsed_claims_table(spark, folder).count() == 3


def test_a_scan_that_rejects_every_line_fails(spark, claims):
    folder = claims([("claims_2012/csv_in_parts/a.csv", "007|p1"), ("claims_2012/csv_in_parts/b.csv", "1|2|3|4|5")])
    with pytest.raises(RuntimeError, match="every claim line was rejected"):
        feature_job.parsed_claims_table(spark, folder)


@pytest.fixture(scope="module")
def labeled(spark):
    return spark.createDataFrame(
        [("a", 2006, 1.0, 2.0, 1), ("b", 2006, 3.0, 6.0, 0), ("c", 2007, None, 1.0, 0), ("c", 2007, 5.0, 10.0, 0)],
        "pat_id string, claim_year int, x double, y double, oud_label int")


def test_profiles(labeled):
    years = {r[0]: tuple(r)[1:] for r in profile.describe_columns_by_year(labeled, ["x"]).collect()}
    assert years == {2006: near("x", 2, 2.0, math.sqrt(2), 1.0, 1.5, 2.0, 2.5, 3.0), 2007: ("x", 1, 5.0, None, 5.0, 5.0, 5.0, 5.0, 5.0)}
    assert tuple(profile.feature_summary(labeled, ["x"]).first()) == near("x", 3.0, 3.0, 2.0, 1.0, 5.0, 1)
    assert tuple(profile.means_by_label(labeled, ["x"]).first()) == near("x", 1.0, 4.0, 0.25)
    missing = {r[0]: (r[1], r[2]) for r in profile.missing_report(labeled).collect()}
    assert missing == {c: (1, 25.0) if c == "x" else (0, 0.0) for c in labeled.columns}
    assert profile.duplicate_key_count(labeled, ["pat_id"]).first()[0] == 1
    assert {(r[0], r[1]): r[2] for r in profile.correlation_matrix(labeled, ["x", "y"]).collect()} == {
        pair: pytest.approx(1.0) for pair in [("x", "x"), ("x", "y"), ("y", "x"), ("y", "y")]}
    density = {(r["oud_label"], r["bin"]): (r["lower"], r["count"], r["density"]) for r in profile.density_by_label(labeled, ["x"], bins=2).collect()}
    assert density == {(1, 1): (0.5, 0, 0.0), (1, 2): (1.0, 1, 2.0), (0, 1): (3.0, 1, 0.5), (0, 2): (4.0, 1, 0.5)}


def test_dataset_checks(labeled):
    checks = profile.validate_dataset(labeled, required=["pat_id", "z"], features=["x"])
    assert {(r["check"], r["column"], r["observed"], r["passed"]) for r in checks.collect()} == {
        ("required_column", "pat_id", "present", True), ("required_column", "z", "missing", False),
        ("label_integer", None, "int", True), ("label_values", None, "0,1", True),
        ("non_negative", "x", "0", True), ("unique_key", None, "1", False)}


def test_model_input_and_placeholders(labeled):
    rows = prepare.select_features(labeled, ["y", "absent", "x"]).collect()
    assert sorted((r["pat_id"], str(r["features"])) for r in rows) == [
        ("a", "[2.0, 1.0]"), ("b", "[6.0, 3.0]"), ("c", "[1.0, None]"), ("c", "[10.0, 5.0]")]
    with pytest.raises(ValueError):
        prepare.select_features(labeled, ["absent"])
    with pytest.raises(ValueError):
        prepare.select_features(labeled.drop("oud_label"), ["x"])
    row = features.with_placeholder_labels(labeled.select("pat_id")).first()
    assert tuple(row)[1:] == (0, 0, None, None)


def test_shuffled_order_depends_on_the_seed_alone(spark):
    rows = spark.range(500).selectExpr("string(id) AS pat_id")
    one, same, other = ([r[0] for r in cohorts.shuffle_rows(df, seed=s).collect()] for df, s in ((rows, 1), (rows.repartition(7), 1), (rows, 2)))
    assert one == same != other and sorted(one) == sorted(other) and one != sorted(one, key=int)


@pytest.fixture(scope="module")
def scored(spark):
    rows = [("m", 1, 0.9), ("m", 0, 0.8), ("m", 1, 0.8), ("m", 0, 0.3), ("m", 1, 0.2)]
    return spark.createDataFrame(rows, "model string, oud_label int, score double")


def test_curves(scored):
    roc = {r["threshold"]: (r["fpr"], r["tpr"]) for r in metrics.roc_curve(scored).collect()}
    assert roc == {None: (0.0, 0.0), 0.9: near(0.0, 1 / 3), 0.8: near(0.5, 2 / 3), 0.3: near(1.0, 2 / 3), 0.2: (1.0, 1.0)}
    pr = {r["threshold"]: (r["precision"], r["recall"], r["baseline"]) for r in metrics.pr_curve(scored).collect()}
    assert pr == {0.9: near(1.0, 1 / 3, 0.6), 0.8: near(2 / 3, 2 / 3, 0.6), 0.3: near(0.5, 2 / 3, 0.6), 0.2: near(0.6, 1.0, 0.6)}


def test_reports_of_a_model(spark, scored):
    report = {r["row_name"]: tuple(r)[2:] for r in metrics.classification_report(scored).collect()}
    assert report == {"0": near(0.5, 0.5, 0.5, 2), "1": near(2 / 3, 2 / 3, 2 / 3, 3), "macro avg": near(7 / 12, 7 / 12, 7 / 12, 5),
                      "weighted avg": near(0.6, 0.6, 0.6, 5)}
    cv = spark.createDataFrame([("m", 0.7, 0.1)], "model string, mean double, std double")
    row = metrics.model_summary(scored, cv).first()
    assert (row["accuracy"], row["specificity"], row["roc_auc"], row["average_precision"]) == near(0.6, 0.5, 3.5 / 6, (1 + 2 / 3 + 0.6) / 3)
    assert (row["auc_text"], row["cv_text"]) == ("0.5833", "0.7000 (±0.1000)")
    assert metrics.model_summary(scored).first()["cv_text"] is None


def test_best_models_by_criterion(spark):
    summary = spark.createDataFrame([("b", 0.5, 0.8, 0.6, None), ("a", 0.5, 0.9, 0.5, None)],
                                    "model string, sensitivity double, precision double, f1 double, roc_auc double")
    got = {r["criterion"]: (r["model"], r["value"]) for r in metrics.best_models(summary, ["a", "b"]).collect()}
    assert got == {"sensitivity": ("a", 0.5), "precision": ("a", 0.9), "f1": ("b", 0.6), "roc_auc": (None, None)}


def test_metrics_of_a_training_round(scored):
    rounds = scored.where("score = 0.8").select(F.lit(3).alias("round"), "oud_label", F.lit(0.5).alias("score"))
    got = {(r["round"], r["metric"]): r["value"] for r in metrics.grouped_metrics(rounds, ["round"]).collect()}
    assert got == {(3, "loss"): pytest.approx(math.log(2)), (3, "auc"): 0.5, (3, "precision"): 0.0, (3, "recall"): 0.0}
