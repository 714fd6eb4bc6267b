"""Code list parsing, diagnosis code matching and labels on hand-built rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from dosewise.functions.text import code_pattern_text
from dosewise.operators.diagnoses import CodeMatcher, attach_labels, diagnosed_patients, diagnosis_events
from dosewise.plans.label_job import event_claims
from dosewise.sources.codes import ledger_codes, opioid_code_list
from dosewise.sources.tables import ClaimSources


def test_code_list_file_parsing(spark):
    lines = spark.createDataFrame([
        (1, "'00000000001', \"00000000002\", 00000000003,"),
        (2, ""),
        (3, "  00000000001 , '01234567890'"),
    ], "line_no int, text string")
    codes = sorted(r["ndc"] for r in opioid_code_list(lines).collect())
    assert codes == ["00000000001", "00000000002", "00000000003", "01234567890"]


def test_ledger_restores_leading_zeros(spark):
    lines = spark.createDataFrame([("123",), ("00000000123",), ("",), (" 5 ",)], "line string")
    assert sorted(r["ndc"] for r in ledger_codes(lines).collect()) == ["00000000005", "00000000123"]


def test_code_pattern_digit_wildcard():
    assert code_pattern_text("T400X1A") == "^T400[0-9]1A$"


def _match(spark, mode, values, codes=("T400X1A", "F1120", "E800")):
    matcher = CodeMatcher(tuple(codes), mode)
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r["m"] for r in df.select(matcher.matches(F.col("v")).alias("m")).collect()]


def test_match_modes(spark):
    values = ["T40011A", "T400X1A", " f1120\t", "E8001", None, "", "F11.20"]
    assert _match(spark, "digit", values) == [True, False, True, False, False, False, False]
    assert _match(spark, "literal", values) == [False, True, True, False, False, False, False]
    assert _match(spark, "either", values) == [True, True, True, False, False, False, False]


def test_earliest_event_and_labels(spark):
    events = spark.createDataFrame([
        (2006, "p1", "c1", None, ["F1120"]),
        (2006, "p1", "c2", "2006-05-01", ["T40011A", "F1120"]),
        (2006, "p1", "c3", "2006-03-01", ["F1120"]),
        (2007, "p2", "c4", "2007-01-01", ["F1120"]),
    ], "claim_year int, pat_id string, claimno string, service_date string, matched array<string>"
    ).withColumn("service_date", F.to_date("service_date"))
    diagnosed = diagnosed_patients(events, [2006])
    rows = diagnosed.collect()
    assert [(r["pat_id"], r["matched_icd_codes"], str(r["service_date"])) for r in rows] == [
        ("p1", "F1120", "2006-03-01")]
    features = spark.createDataFrame([("p1", 1.0), ("p2", 2.0), ("p3", 3.0)], "pat_id string, x double")
    labeled = {r["pat_id"]: r for r in attach_labels(features, diagnosed).collect()}
    assert {k: v["oud_label"] for k, v in labeled.items()} == {"p1": 1, "p2": 0, "p3": 0}
    assert labeled["p2"]["first_oud_date"] is None


def test_event_scan_splits_each_claim_line_once(spark, small_dir):
    sources = ClaimSources(spark, small_dir)
    events = diagnosis_events(event_claims(sources), CodeMatcher.from_table(sources.diagnosis_codes))
    plan = events._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 1
