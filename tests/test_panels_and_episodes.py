"""Episodes, yearly risk rows, refreshed features and ranks, against results worked out by hand
or by plain Python."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from dosewise.operators import cohorts, features
from dosewise.operators.episodes import opioid_episodes
from dosewise.operators.features import FEATURES
from dosewise.operators.ranking import stored_ranks
from dosewise.operators.risk_panel import risk_panel
from dosewise.plans import model_suites, risk_job
from dosewise.plans.feature_job import refresh_patient_features, resume_features
from dosewise.sources.tables import VersionedTable

DOSES = "claim_year int, pat_id string, to_dt string, dayssup double, prscbr_id string, MME double, daily_MME double"
day = dt.date


def _random_doses(spark, n=400, seed=5):
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        d = day(2018, 1, 1) + dt.timedelta(days=rng.randrange(1400))
        mme = rng.choice([0.1, 10.7, 130.0, 250.0])
        rows.append((d.year, f"p{rng.randrange(12)}", d.isoformat(), float(rng.choice([1, 7, 30])),
                     rng.choice(["a", "b", "c", None]), mme, mme))
    return rows, spark.createDataFrame(rows, DOSES)


def test_episodes_join_adjoining_days_only(spark):
    rows = [("p", "2020-01-01", 10.0, "a", 0.1), ("p", "2020-01-03", 2.0, "b", 0.2), ("p", "2020-01-11", 1.0, "a", 0.3),
            ("p", "2020-01-13", 1.0, None, 1.0), ("p", "2020-02-30", 5.0, "a", 1.0), (None, "2020-01-01", 5.0, "a", 1.0)]
    df = spark.createDataFrame([(2020, p, d, s, r, m, m) for p, d, s, r, m in rows], DOSES)
    got = {tuple(r) for r in opioid_episodes(df).collect()}
    assert got == {("p", day(2020, 1, 1), day(2020, 1, 11), 11, 3, 2, 0.6), ("p", day(2020, 1, 13), day(2020, 1, 13), 1, 1, 0, 1.0)}


def test_episodes_match_covered_days(spark):
    rows, df = _random_doses(spark)
    covered = {(r[1], day.fromisoformat(r[2]) + dt.timedelta(days=i)) for r in rows for i in range(int(r[3]))}
    starts = {(p, d) for p, d in covered if (p, d - dt.timedelta(days=1)) not in covered}
    got = opioid_episodes(df.repartition(7)).collect()
    assert {(r["pat_id"], r["episode_start"]) for r in got} == starts
    assert sum(r["days"] for r in got) == len(covered) and sum(r["fills"] for r in got) == len(rows)


def test_panel_rows_equal_features_of_the_fills_known_by_then(spark):
    _, doses = _random_doses(spark)
    events = spark.createDataFrame(
        [("p1", day(2020, 12, 31)), ("p2", day(2021, 1, 1)), ("p3", day(2021, 12, 31)), ("p4", day(2022, 1, 1)), ("p5", None)],
        "pat_id string, service_date date")
    panel = risk_panel(doses, events, range(2018, 2021))
    for year in (2018, 2019, 2020):
        known = doses.where(F.col("to_dt") <= f"{year}-12-31")
        want = features.merge_patient_features(features.dose_features(known), features.prescriber_features(known))
        want = want.where((F.year("most_recent_date") == year) & (F.lit(year < 2020) | (F.col("pat_id") != "p1")))
        got = panel.where(F.col("index_date") == day(year, 12, 31)).select(*want.columns)
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    labels = {r["pat_id"]: (r["oud_label"], r["first_oud_date"]) for r in panel.where("year(index_date) = 2020").collect()}
    expected = {"p2": (1, day(2021, 1, 1)), "p3": (1, day(2021, 12, 31)), "p4": (0, None), "p5": (0, None)}
    assert {p: labels[p] for p in expected if p in labels} == {p: v for p, v in expected.items() if p in labels}
    assert "p1" not in labels and set(expected) & set(labels)


def test_refresh_equals_a_full_run_and_a_second_one_changes_nothing(spark, scratch):
    _, doses = _random_doses(spark)
    build = lambda d: features.merge_patient_features(features.dose_features(d), features.prescriber_features(d))
    table = VersionedTable(spark, os.path.join(scratch, "refresh"))
    table.write(build(doses.where("claim_year < 2021 AND pat_id != 'p3'")))
    doses = doses.where("pat_id != 'p3' OR claim_year = 2021")
    changes = {r["pat_id"]: r["change"] for r in refresh_patient_features(table, doses, [2021]).collect()}
    assert sorted(map(str, table.read().collect())) == sorted(map(str, build(doses).collect()))
    assert set(changes.values()) <= {"new", "removed", "updated", "unchanged"} and "updated" in changes.values()
    assert {r["change"] for r in refresh_patient_features(table, doses, [2021]).collect()} == {"unchanged"}


def test_resumed_features_keep_stored_patients(spark, scratch):
    _, doses = _random_doses(spark)
    path = os.path.join(scratch, "resumed")
    first = resume_features(spark, doses.where("pat_id < 'p3' AND claim_year = 2018"), path, features.prescriber_features)
    kept = {tuple(r) for r in first.collect()}
    after = resume_features(spark, doses, path, features.prescriber_features).collect()
    assert kept <= {tuple(r) for r in after} and len(after) == len({r["pat_id"] for r in after}) == 12
    assert resume_features(spark, doses, path, features.prescriber_features).count() == 12


def test_ranks_of_many_ties_are_exact(spark, scratch):
    rows = [(g, float(i % 3), f"k{i:03d}") for g in ("x", "y") for i in range(200)]
    df = spark.createDataFrame(rows, "g string, score double, k string").repartition(9)
    ranked = stored_ranks(df, ["g"], [F.col("score").desc(), F.col("k")], os.path.join(scratch, "ranks"))
    for g in ("x", "y"):
        want = [k for _, k in sorted((-s, k) for h, s, k in rows if h == g)]
        got = sorted((r["_rank"], r["k"]) for r in ranked.where(F.col("g") == g).collect())
        assert got == list(enumerate(want, start=1))


def test_demographic_groups_keep_every_patient(spark):
    labeled = spark.createDataFrame(
        [("a", day(2020, 5, 1), 1, 2.0, 1), ("b", day(2020, 1, 1), 0, None, 3), ("c", None, 0, 1.0, 1), ("d", day(2020, 1, 1), 0, 1.0, 1)],
        "pat_id string, most_recent_date date, oud_label int, MME_last_365_days double, prscbr_last_2_years long")
    people = spark.createDataFrame([("a", " f\t", 1980), ("b", "F", 1971), ("c", " ", 1980)], "pat_id string, sex string, birth_year int")
    got = {tuple(r) for r in cohorts.demographic_report(labeled, people).collect()}
    assert got == {("F", 40, 2, 1, 0.5, 2.0, 2.0), (None, None, 2, 0, 0.0, 1.0, 1.0)}


def test_scores_find_a_planted_signal_and_one_class_is_refused(spark, scratch):
    rng = random.Random(1)
    rows = []
    for i in range(600):
        y = int(rng.random() < 0.2)
        rows.append((day(2019 + i % 4, 12, 31), f"p{i}", day(2019 + i % 4, 6, 1), *[rng.random() + (2 * y if j == 0 else 0) for j in range(6)], y))
    schema = "index_date date, pat_id string, most_recent_date date, " + ", ".join(f"{c} double" for c in FEATURES) + ", oud_label int"
    df = spark.createDataFrame(rows, schema)
    folder = os.path.join(scratch, "scoring")
    scores = risk_job.score_patients(spark, df.where("year(index_date) < 2022"), df.where("year(index_date) = 2022"), folder)
    assert spark.read.parquet(f"{folder}/check_metrics").first()["roc_auc"] > 0.9
    sizes = {r["risk_tenth"]: r["count"] for r in scores.groupBy("risk_tenth").count().collect()}
    assert sizes == {t: 15 for t in range(1, 11)}
    with pytest.raises(model_suites.SingleClassError):
        risk_job.score_patients(spark, df.where("oud_label = 0"), df, os.path.join(scratch, "one_class"))


def test_suite_opens_a_stored_dataset_unchanged(spark, scratch):
    path = os.path.join(scratch, "suite_data")
    build = lambda value: lambda: spark.createDataFrame([("a", value)], "pat_id string, oud_label int")
    assert [model_suites.open_dataset(spark, path, build(v))[1] for v in (0, 1)] == [True, False]
    with pytest.raises(model_suites.SingleClassError, match="0"):
        model_suites.run_suite_from(spark, path, build(1), {}, os.path.join(scratch, "suite_out"))
