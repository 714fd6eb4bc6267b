"""Pharmacy counts, outcome windows and yearly means, with expected values worked out by hand."""

from __future__ import annotations

import datetime as dt

from dosewise.operators import features


def test_pharmacies_count_once_in_each_window(spark):
    doses = spark.createDataFrame(
        [("p", "c1", "2020-12-31"), ("p", "c1", "2020-12-31"), ("p", "c2", "2020-07-05"), ("p", "c3", "2020-07-04"),
         ("p", "c4", "2019-01-01"), ("p", "c9", "2020-12-30"), ("q", "c1", "bad"), (None, "c1", "2020-01-01")],
        "pat_id string, claimno string, to_dt string")
    pharmacies = spark.createDataFrame([("c1", 1), ("c2", 2), ("c3", 3), ("c4", 4)], "claimno string, pharmacy_id long")
    got = {r["pat_id"]: tuple(r)[1:] for r in features.pharmacy_features(doses, pharmacies).collect()}
    assert got == {"p": (dt.date(2020, 12, 31), dt.date(2020, 7, 4), dt.date(2019, 1, 1), 3, 2), "q": (None, None, None, 0, 0)}


def test_first_outcomes_against_the_window(spark):
    day = dt.date
    rows = [("a", day(2020, 12, 31), None, 0), ("b", day(2020, 12, 31), None, 1), ("c", day(2020, 12, 31), day(2019, 1, 1), 1),
            ("d", day(2020, 12, 31), day(2019, 1, 2), 1), ("e", day(2020, 12, 31), day(2020, 12, 31), 1), ("f", day(2020, 12, 31), day(2021, 1, 2), 1)]
    df = spark.createDataFrame(rows, "pat_id string, most_recent_date date, first_oud_date date, oud_label int")
    got = {r["pat_id"]: (r["position"], r["days_after_anchor"]) for r in features.label_windows(df).collect()}
    assert got == {"a": ("no_outcome", None), "b": ("undated", None), "c": ("before", -730), "d": ("inside", -729),
                   "e": ("inside", 0), "f": ("after", 2)}


def test_yearly_means_count_every_patient(spark):
    rows = [(dt.date(2020, 1, 1), 1.0), (dt.date(2020, 5, 1), None), (None, 3.0)]
    df = spark.createDataFrame([(d, *[v] * 6) for d, v in rows], "most_recent_date date, " + ", ".join(f"{c} double" for c in features.FEATURES))
    got = {tuple(r) for r in features.feature_drift(df).filter("feature = 'MME_last_2_years'").collect()}
    assert got == {(2020, "MME_last_2_years", 2, 1.0), (None, "MME_last_2_years", 1, 3.0)}
