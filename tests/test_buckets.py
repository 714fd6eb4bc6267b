"""Tables in buckets by patient: same rows, no shuffle by patient, readable in later sessions."""

from __future__ import annotations

import os

from dosewise.operators import features
from dosewise.operators.episodes import opioid_episodes
from dosewise.plans.feature_job import run_feature_job
from dosewise.sources.stages import StageStore
from dosewise.sources.tables import Buckets, ClaimSources
from tests.conftest import as_bag


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_shuffle_by_patient_after_the_stored_days(spark, small_dir, scratch):
    job = run_feature_job(spark, ClaimSources(spark, small_dir), os.path.join(scratch, "bucket_job"), last="patient_features")
    days, visits = job.read("patient_days"), job.read("prescriber_years")
    dose = features.dose_windows(features.counted_days(days)).select(*features.DOSE_FEATURE_COLUMNS)
    prescriber = features.prescriber_windows(visits)
    merged = features.merge_patient_features(job.read("dose_features"), job.read("prescriber_features"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for large tables
    try:
        for df in (dose, prescriber, merged, features.merge_patient_features(dose, prescriber)):
            assert "Exchange" not in plan_of(df)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert as_bag(dose.collect()) == as_bag(features.dose_features(job.doses).collect())
    assert as_bag(prescriber.collect()) == as_bag(features.prescriber_features(job.doses).collect())
    assert as_bag(merged.collect()) == as_bag(job.read("patient_features").collect())
    assert as_bag(opioid_episodes(job.doses, days).collect()) == as_bag(opioid_episodes(job.doses).collect())


def test_buckets_survive_a_lost_catalog(spark, scratch):
    root, buckets = os.path.join(scratch, "it's here"), Buckets("pat_id", 3)
    rows = spark.createDataFrame([(f"p{i % 7}", i) for i in range(50)] + [(None, 1)], "pat_id string, n int")
    stage = StageStore(spark, root).run("rows", [], lambda: rows, buckets=buckets)
    spark.sql(f"DROP TABLE {buckets.table_name(stage.path)}")  # external: the files stay
    later = StageStore(spark, root)
    assert later.run("rows", [], lambda: rows, buckets=buckets).reused
    found = later.read("rows")
    assert "Exchange" not in plan_of(found.groupBy("pat_id").count())
    assert as_bag(found.collect()) == as_bag(rows.collect())
    assert not later.run("rows", [], lambda: rows, buckets=Buckets("pat_id", 4)).reused
