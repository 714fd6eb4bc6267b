"""Gaps, overlapping prescribers, outcome curves and codes before outcomes, against results
worked out by hand or by plain Python over single days."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from dosewise.operators import models
from dosewise.operators.outcomes import codes_before_outcome, outcome_curve
from dosewise.operators.spans import claim_gaps, prescriber_overlap

DOSES = "pat_id string, to_dt string, dayssup double, prscbr_id string, MME double"
day = dt.date


def test_overlap_equals_shared_days(spark):
    rng = random.Random(4)
    rows = [(f"p{rng.randrange(5)}", (day(2020, 1, 1) + dt.timedelta(days=rng.randrange(500))).isoformat(),
             float(rng.choice([1, 10, 90])), rng.choice(["a", " a", "b", "c\t", "d", "", None]), 1.0) for _ in range(150)]
    supplied = defaultdict(set)
    for patient, start, supply, prescriber, _ in rows:
        if prescriber and prescriber.strip():
            supplied[patient, prescriber.strip()] |= {day.fromisoformat(start) + dt.timedelta(days=i) for i in range(int(supply))}
    patients, days = Counter(), Counter()
    for (p, a), (q, b) in combinations(sorted(supplied), 2):
        if p == q and (shared := len(supplied[p, a] & supplied[p, b])):
            patients[a, b] += 1
            days[a, b] += shared
    odd = [(None, "2020-01-01", 5.0, "a", 1.0), ("p1", "2020-02-30", 5.0, "b", 1.0)]
    got = prescriber_overlap(spark.createDataFrame(rows + rows[:9] + odd, DOSES).repartition(5)).collect()
    assert {(r[0], r[1]): (r[2], r[3]) for r in got} == {pair: (patients[pair], days[pair]) for pair in days}


def test_gaps_by_hand(spark):
    doses = spark.createDataFrame([("p", "2020-01-01", 3.0, "a", 1.0), ("p", "2020-01-11", 1.0, "a", 1.0),
                                   ("q", "2020-01-01", 3.0, "a", 1.0), ("r", "bad", 3.0, "a", 1.0)], DOSES)
    # For p, claims cover 1, 3 (one valid date), 6-7 (dates swapped) and 11; supply covers 1-3 and 11.
    claims = spark.createDataFrame([("p", "2020-01-03", "NA"), ("p", "2020-01-07", "2020-01-06"), ("p", "NA", None),
                                    ("p", "2019-01-01", "2019-02-01"), ("p", "2020-01-12", "2020-03-01"), (None, "2020-01-04", "2020-01-05")],
                                   "pat_id string, from_dt string, to_dt string")
    got = {r["pat_id"]: tuple(r)[1:] for r in claim_gaps(doses, claims).collect()}
    assert got == {"p": (day(2020, 1, 1), day(2020, 1, 11), 9, 6, 7, 5, 3), "q": (day(2020, 1, 1), day(2020, 1, 1), 0, 0, 0, 0, 0)}
    assert claim_gaps(doses.limit(0), claims).count() == 0


def test_outcome_curve_by_hand(spark):
    doses = spark.createDataFrame([(p, "2010-01-01", 1.0, "a", 10.0) for p in "abcd"]
                                  + [("a", "2010-06-01", 1.0, "a", 500.0), ("old", "2006-05-01", 1.0, "a", 10.0)], DOSES)
    events = spark.createDataFrame([("a", day(2010, 1, 11)), ("a", day(2012, 1, 1)), ("b", day(2010, 1, 31)), ("d", day(2010, 1, 1)),
                                    ("old", day(2010, 1, 5))], "pat_id string, service_date date")
    claims = spark.createDataFrame([("c", "2010-01-21"), ("c", "bad"), ("b", "2011-01-01")], "pat_id string, from_dt string")
    got = sorted(tuple(r) for r in outcome_curve(doses, events, claims).collect())
    assert got == [("Low", 10, 3, 1, pytest.approx(2 / 3)), ("Low", 30, 1, 1, 0.0)]


def test_codes_before_outcome_by_hand(spark):
    panel = spark.createDataFrame([("p", day(2020, 12, 31), 1), ("p", day(2019, 12, 31), 0), ("q", day(2020, 12, 31), 0)],
                                  "pat_id string, index_date date, oud_label int")
    fields = "pat_id string, from_dt string, diag1 string, diag2 string, diag3 string, diag4 string, diag5 string, proc1 string, proc2 string, ndc string"
    claims = spark.createDataFrame([
        ("p", "2020-03-01", " a1\t", "A1", "", None, None, "x", None, "007"), ("p", "2020-04-01", "a1", None, None, None, None, None, None, None),
        ("p", "2020-01-01", "leap", None, None, None, None, None, None, None), ("q", "2020-12-31", None, None, None, None, "a1", None, None, None),
        ("p", "2019-01-01", None, None, None, None, None, None, "x", None), ("z", "2020-05-05", "b", None, None, None, None, None, None, None)], fields)
    got = {(r["kind"], r["code"]): tuple(r)[2:] for r in codes_before_outcome(panel, claims).collect()}
    assert got == {("diagnosis", "A1"): (2, 1, 0.5, 0.0, None), ("procedure", "X"): (2, 1, 0.5, 0.0, None), ("drug", "007"): (1, 1, 1.0, 0.0, None)}


def test_bounded_sample_keeps_small_tables_whole(spark):
    rows = spark.range(20_000).selectExpr("string(id) AS pat_id")
    assert models.bounded_sample(rows, 20_000).count() == 20_000
    assert models.bounded_sample(rows, 5_000).count() == pytest.approx(5_000, rel=0.1)
