"""Seeded samples and cohorts: exact sizes, eligibility and stable choices."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from dosewise.operators import cohorts
from dosewise.operators.profile import approx_quantiles_by_year
from dosewise.operators.ranking import top_per_group

FEATURE_SCHEMA = ("pat_id string, MME_last_365_days double, MME_prior_1_year double, "
                  "MME_120_2_years bigint, prscbr_last_2_years bigint, oud_label int")


def _features(spark, n=600, seed=11):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        dose = None if i % 97 == 0 else rng.choice([0.0, 5.0, 40.0, 50.0, 70.0, 90.0, 110.0, 120.0, 300.0])
        rows.append((f"p{i:04d}", dose, rng.choice([0.0, 50.0, 150.0]), rng.randint(0, 3),
                     rng.randint(0, 6), int(rng.random() < 0.1)))
    # One repeated row, as exports sometimes hold.
    rows.append(rows[0])
    return spark.createDataFrame(rows, FEATURE_SCHEMA)


def test_bands_close_on_the_upper_edge(spark):
    df = spark.createDataFrame([(v,) for v in (50.0, 50.5, 90.0, 120.0, 120.01, None)],
                               "MME_last_365_days double")
    got = [r["MME_category"] for r in cohorts.dose_category(df).collect()]
    assert got == ["Low", "Medium", "Medium", "High", "Very High", None]


def test_random_sample_size_and_stability(spark):
    df = _features(spark)
    a = sorted(r["pat_id"] for r in cohorts.random_sample(df, 100, 42).collect())
    b = sorted(r["pat_id"] for r in cohorts.random_sample(df.repartition(9), 100, 42).collect())
    assert len(a) == 100 and a == b
    assert cohorts.random_sample(df, 10_000, 42).count() == df.count()


def test_stratified_sample_takes_equal_numbers_per_band(spark):
    banded = cohorts.dose_category(_features(spark))
    sizes = {r["MME_category"]: r["count"] for r in banded.groupBy("MME_category").count().collect()}
    got = {r["MME_category"]: r["count"] for r in
           cohorts.stratified_dose_sample(banded, 25, 42).groupBy("MME_category").count().collect()}
    assert got == {b: min(25, c) for b, c in sizes.items() if b is not None}


def test_high_risk_and_pattern_cohorts_are_eligible(spark):
    banded = cohorts.dose_category(_features(spark))
    eligible = banded.where(cohorts.high_risk())
    sample = cohorts.high_risk_cohort(banded, 5, 42)
    assert sample.count() == min(5, eligible.count())
    assert sample.join(eligible, "pat_id", "left_anti").count() == 0
    tagged = cohorts.tagged_patients(banded)
    per_tag = {r["pattern"]: r["count"] for r in tagged.groupBy("pattern").count().collect()}
    got = {r["pattern"]: r["count"] for r in
           cohorts.pattern_cohorts(banded, 3, 42).groupBy("pattern").count().collect()}
    assert got == {t: min(3, c) for t, c in per_tag.items()}
    for r in cohorts.pattern_cohorts(banded, 3, 42).collect():
        if r["pattern"] == "high_dose_single_prescriber":
            assert r["MME_last_365_days"] > 120 and r["prscbr_last_2_years"] == 1


def test_large_groups_are_cut_within_each_task(spark):
    df = spark.range(5000).selectExpr("id", "if(id % 50 = 0, null, id % 2) AS grp")
    sample = top_per_group(df.repartition(7), "id", 20, ["grp"])
    plan = sample._jdf.queryExecution().executedPlan().toString()
    assert plan.index("WindowGroupLimit") < plan.index("Exchange") < plan.rindex("WindowGroupLimit")
    rows = sorted(sample.collect(), key=str)
    assert rows == sorted(top_per_group(df.repartition(3), "id", 20, ["grp"]).collect(), key=str)
    for n, want in ((20, [20, 20, 20]), (1500, [100, 1500, 1500])):
        sizes = top_per_group(df, "id", n, ["grp"]).groupBy("grp").count().collect()
        assert sorted(r["count"] for r in sizes) == want


def test_shuffled_rows_are_the_same_rows_in_a_seeded_order(spark):
    df = spark.range(300).selectExpr("cast(id AS string) AS pat_id")
    one, again = ([r[0] for r in cohorts.shuffle_rows(df.repartition(n), seed=3).collect()] for n in (2, 9))
    other = [r[0] for r in cohorts.shuffle_rows(df, seed=4).collect()]
    assert one == again and one != other != sorted(one) and sorted(one) == sorted(other) == sorted(map(str, range(300)))


def test_prevalence_sample_keeps_the_share(spark):
    df = _features(spark).dropDuplicates(["pat_id"])
    rows = df.count()
    pos = df.where("oud_label = 1").count()
    sample = cohorts.prevalence_sample(df, 200, 42)
    k = int(200 * pos / rows)
    assert sample.count() == 200
    assert sample.where("oud_label = 1").count() == k


def test_approximate_quantiles_are_data_values_in_order(spark):
    df = spark.createDataFrame([(2010 + i % 2, float(i)) for i in range(1000)],
                               "claim_year int, daily_MME double")
    rows = approx_quantiles_by_year(df).orderBy("claim_year", "q").collect()
    for year in (2010, 2011):
        values = [r["value"] for r in rows if r["claim_year"] == year]
        assert values == sorted(values)
        mine = {float(i) for i in range(1000) if 2010 + i % 2 == year}
        assert all(v in mine for v in values)
    median_2010 = [r["value"] for r in rows if r["claim_year"] == 2010 and r["q"] == 0.5][0]
    assert abs(median_2010 - 499.0) <= 2.0
