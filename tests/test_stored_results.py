"""Stored tables, exact sums and edges, with expected values worked out by hand."""

from __future__ import annotations

import os
import shutil

import numpy as np
from pyspark.sql import functions as F

from dosewise.operators import features, models, profile
from dosewise.operators.prepare import stratified_split
from dosewise.plans import label_job
from dosewise.plans.feature_job import updated_ledger
from dosewise.session import input_state
from dosewise.sources.tables import VersionedTable, write_years


def test_fractional_doses_add_up_alike_on_any_partitions(spark):
    rows = [("p", "2020-01-01", 10.0 / (1 + i % 7), 1.0) for i in range(200)]
    doses = spark.createDataFrame(rows, "pat_id string, to_dt string, MME double, daily_MME double")
    sums = {features.dose_features(doses.repartition(n)).first()["MME_last_365_days"] for n in (1, 2, 5, 13)}
    assert len(sums) == 1


def test_histogram_puts_values_on_an_edge_into_the_upper_bin(spark):
    df = spark.createDataFrame([(0.0,), (17.0,), (34.0,)], "x double")
    got = {r["bin"]: r["count"] for r in profile.feature_histogram(df, ["x"]).collect() if r["count"]}
    assert got == {1: 1, 26: 1, 50: 1}


def test_rows_with_a_null_label_are_split_too(spark):
    df = spark.createDataFrame([(f"p{i}", None if i < 20 else i % 2) for i in range(100)], "pat_id string, oud_label int")
    got = {(r["oud_label"], r["split"]): r["count"] for r in stratified_split(df).groupBy("oud_label", "split").count().collect()}
    assert got == {(None, "test"): 4, (None, "train"): 16, (0, "test"): 8, (0, "train"): 32, (1, "test"): 8, (1, "train"): 32}


def test_ledger_keeps_codes_of_earlier_runs(spark, scratch):
    table = VersionedTable(spark, os.path.join(scratch, "ledger_runs"))
    old = spark.createDataFrame([("123",)], "line string")
    for new in (["00000000777"], [], []):
        table.write(updated_ledger(old, spark.createDataFrame([(c,) for c in new], "ndc string"), table.read()))
    assert sorted(map(tuple, table.read().collect())) == [("00000000123", True), ("00000000777", False)]


def test_year_without_rows_disappears(spark, scratch):
    path = os.path.join(scratch, "years")
    write_years(spark.createDataFrame([(1, 2006), (2, 2007)], "x int, claim_year int"), path)
    write_years(spark.createDataFrame([(3, 2007)], "x int, claim_year int"), path)
    assert [tuple(r) for r in spark.read.parquet(path).collect()] == [(3, 2007)]


def test_input_state_follows_the_files(spark, small_dir, scratch):
    folder = os.path.join(scratch, "inputs")
    os.makedirs(folder)
    shutil.copy(f"{small_dir}/diagnosis_codes.parquet", folder)
    before = input_state(spark, folder)
    assert input_state(spark, folder) == before
    shutil.copy(f"{small_dir}/claim_headers.parquet", folder)
    assert input_state(spark, folder) != before


def test_other_label_years_leave_the_default_labels_alone(spark, small_dir):
    cases = label_job.labeled_dataset_table(spark, small_dir).filter("oud_label = 1").count()
    assert label_job.label_job(spark, small_dir, (2006,)).read("labeled").filter("oud_label = 1").count() < cases
    assert label_job.labeled_dataset_table(spark, small_dir).filter("oud_label = 1").count() == cases


def test_network_finds_a_planted_signal_and_scores_alike_in_numpy(spark):
    rng = np.random.default_rng(1)
    rows = [(f"p{i}", int(x > 0), "train", float(x), float(rng.normal())) for i, x in enumerate(rng.normal(size=300))]
    df = models.assembler(["a", "b"]).transform(
        spark.createDataFrame(rows, "pat_id string, oud_label int, split string, a double, b double"))
    model = models.network([2, 8, 4, 2], 60).fit(models.balanced_resample(df, df))
    scored = models.scored_rows(model.transform(df), "net")
    assert scored.filter("predicted = oud_label").count() > 270
    chances = models.network_chances([2, 8, 4, 2], model.weights.toArray(), np.array([r[3:] for r in rows]))
    assert np.allclose(sorted(chances), sorted(r["score"] for r in scored.collect()))


def test_resampling_gives_both_classes_the_same_weight(spark):
    df = spark.createDataFrame([(f"p{i}", int(i < 10)) for i in range(33)], "pat_id string, oud_label int")
    got = {r["oud_label"]: r["count"] for r in models.balanced_resample(df, df).groupBy("oud_label").count().collect()}
    assert got == {0: 23, 1: 23}
    assert models.balanced_resample(df, df).select(F.countDistinct("pat_id")).first()[0] == 33
