"""Exact quantiles equal NumPy's on small, tied and larger columns."""

from __future__ import annotations

import numpy as np
import pytest

from dosewise.operators.quantiles import exact_quantiles, group_quantiles

SHARES = [0.0, 0.25, 0.5, 0.75, 0.995, 1.0]


@pytest.mark.parametrize("rows", [1, 2, 6, 11, 60_000])
def test_quantiles_match_numpy(spark, rows):
    rng = np.random.default_rng(rows)
    plain, tied = rng.normal(size=rows), np.floor(rng.exponential(2.0, size=rows))
    df = spark.createDataFrame(list(zip(plain.tolist(), tied.tolist())), "plain double, tied double")
    df = df.unionByName(spark.createDataFrame([(None, None)], df.schema)).selectExpr("*", "double(null) AS empty")
    got = exact_quantiles(df, ["plain", "tied", "empty"], SHARES)
    assert got["plain"] == pytest.approx(np.quantile(plain, SHARES).tolist())
    assert got["tied"] == pytest.approx(np.quantile(tied, SHARES).tolist())
    assert got["empty"] == [None] * len(SHARES)


def test_quantiles_per_group_match_numpy(spark):
    rng = np.random.default_rng(3)
    groups = {2006: rng.normal(size=50_000), 2007: np.floor(rng.exponential(3.0, size=5_001)), 2008: np.array([4.0]), None: rng.normal(size=7)}
    rows = [(g, float(v), None) for g, values in groups.items() for v in values] + [(2009, None, None), (2006, None, None)]
    df = spark.createDataFrame(rows, "year int, x double, empty double").repartition(6)
    got = {(r["year"], r["column"]): r["quantiles"] for r in group_quantiles(df, ["year"], ["x", "empty"], SHARES).collect()}
    assert set(got) == {(g, "x") for g in groups}
    for g, values in groups.items():
        assert got[g, "x"] == pytest.approx(np.quantile(values, SHARES).tolist())


def test_quantiles_of_whole_columns_take_few_jobs(spark):
    df = spark.range(5_000).selectExpr("double(id) AS x", "double(id % 7) AS y")
    spark.sparkContext.setJobGroup("whole-columns", "quantiles of whole columns")
    try:
        got = exact_quantiles(df, ["x", "y"], [0.25, 0.5])
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert got == {"x": [1249.75, 2499.5], "y": [1.0, 3.0]}
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("whole-columns")) <= 8


def test_whole_columns_and_one_group_have_the_same_quantiles(spark):
    nan, inf = float("nan"), float("inf")
    df = spark.createDataFrame([(v, float(i % 3)) for i, v in enumerate([-0.0, 0.0, 1.5, None, nan, inf, -inf, 2.5, nan])],
                               "x double, y double")
    whole = exact_quantiles(df, ["x", "y"], SHARES)
    group = {r["column"]: r["quantiles"] for r in group_quantiles(df, [], ["x", "y"], SHARES).collect()}
    assert str(whole) == str({c: group[c] for c in whole})
