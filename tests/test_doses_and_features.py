"""Dose conversion and look-back features on small hand-built rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from dosewise.operators import doses as dose_ops
from dosewise.operators import features as feature_ops

FILL_SCHEMA = ("claim_year int, part_file string, pat_id string, claimno string, linenum string, "
               "ndc string, from_dt string, to_dt string, dayssup string, prscbr_id string")
STRENGTH_SCHEMA = "row_no long, NDC string, NUMERATOR_VALUE double, MME_CONVERSION_FACTOR double"
DOSE_SCHEMA = "pat_id string, to_dt string, MME double, daily_MME double, prscbr_id string"


def _fills(spark, rows):
    return spark.createDataFrame(rows, FILL_SCHEMA)


def test_mme_conversion_rules(spark):
    strengths = spark.createDataFrame([
        (1, "00000000001", 10.0, 1.5),
        (2, "00000000001", 99.0, 9.0),   # a later row of the same code loses
        (3, "00000000002", 0.0, 1.0),    # zero strength is dropped
        (4, "00000000003", 5.0, None),   # no factor: MME is null
    ], STRENGTH_SCHEMA)
    fills = _fills(spark, [
        (2010, "a.csv", "p1", "c1", "1", "00000000001", "2010-01-05", "2010-01-05", "30", "d1"),
        (2010, "b.csv", "p1", "c1", "1", "00000000001", "2010-01-05", "2010-01-05", "30.0", "d1"),
        (2011, "c.csv", "p1", "c1", "1", "00000000001", "2010-01-05", "2010-01-05", "30", "d1"),
        (2010, "a.csv", "p2", "c2", "1", "00000000001", "2010-02-01", "2010-02-01", "2.5", "d1"),
        (2010, "a.csv", "p3", "c3", "1", "00000000001", "2010-02-01", "2010-02-01", "999", "d1"),
        (2010, "a.csv", "p4", "c4", "1", "00000000001", "2010-02-01", "2010-02-02", "10", "d1"),
        (2010, "a.csv", "p5", "c5", "1", "00000000001", None, None, "10", "d1"),
        (2010, "a.csv", "p6", "c6", "1", "00000000002", "2010-02-01", "2010-02-01", "10", "d1"),
        (2010, "a.csv", "p7", "c7", "1", "00000000003", "2010-02-01", "2010-02-01", "10", "d1"),
        (2010, "a.csv", "p8", "c8", "1", "00000000009", "2010-02-01", "2010-02-01", "10", "d1"),
        (2010, "a.csv", "p9", "c9", "1", "00000000001", "2010-02-01", "2010-02-01", "0", "d1"),
    ])
    out = {(r["claim_year"], r["pat_id"]): r for r in
           dose_ops.mme_conversion(fills, strengths).collect()}
    # 30 and 30.0 are one fill within 2010; the 2011 copy stays.
    assert sorted(out) == [(2010, "p1"), (2010, "p7"), (2011, "p1")]
    assert out[(2010, "p1")]["MME"] == (10.0 / 30.0) * 1.5
    assert out[(2010, "p7")]["MME"] is None
    unmatched = dose_ops.unmatched_codes(fills, strengths).collect()
    assert [(r["claim_year"], r["ndc"], r["fills"]) for r in unmatched] == [(2010, "00000000009", 1)]


def test_clean_doses_divides_again_and_drops_above_limit(spark):
    converted = spark.createDataFrame([
        ("p1", 10.0, 12000.0),   # daily 1200: dropped, not clipped
        ("p2", 10.0, 4000.0),    # daily exactly 400: kept
        ("p3", 10.0, 0.0),       # zero dose: dropped
        ("p4", 10.0, None),      # null dose: dropped
    ], "pat_id string, dayssup double, MME double")
    for c in dose_ops.CONVERTED_COLUMNS:
        if c not in converted.columns:
            converted = converted.withColumn(c, F.lit(None).cast("string"))
    rows = dose_ops.clean_doses(converted).select("pat_id", "daily_MME").collect()
    assert [(r["pat_id"], r["daily_MME"]) for r in rows] == [("p2", 400.0)]


def test_dose_window_edges(spark):
    anchor = dt.date(2015, 6, 30)

    def day(back: int) -> str:
        return (anchor - dt.timedelta(days=back)).isoformat()

    doses = spark.createDataFrame([
        ("p1", day(0), 1.0, 10.0, "a"),
        ("p1", day(364), 2.0, 130.0, "b"),    # last 365 days, high dose
        ("p1", day(365), 4.0, 10.0, "b"),     # exactly 365 back: 2-year sum only
        ("p1", day(366), 8.0, 10.0, "c"),     # prior year and 2-year
        ("p1", day(729), 16.0, 150.0, "c"),   # 2-year, high dose
        ("p1", day(730), 32.0, 10.0, None),   # outside 2 years, prior year
        ("p1", day(10), 64.0, 250.0, "d"),    # above the feature limit: not counted
        ("p1", "2015-02-30", 128.0, 10.0, "e"),  # invalid date counts nowhere
        (None, day(0), 1.0, 1.0, "a"),        # no patient
    ], DOSE_SCHEMA)
    (row,) = feature_ops.dose_features(doses).collect()
    assert row["pat_id"] == "p1"
    assert row["most_recent_date"] == anchor
    assert row["MME_last_365_days"] == 3.0
    assert row["MME_last_2_years"] == 1.0 + 2.0 + 4.0 + 8.0 + 16.0
    assert row["MME_prior_1_year"] == 8.0 + 16.0 + 32.0
    assert row["MME_120_2_years"] == 2


def test_prescriber_windows_and_missing_ids(spark):
    anchor = dt.date(2020, 1, 1)

    def day(back: int) -> str:
        return (anchor - dt.timedelta(days=back)).isoformat()

    doses = spark.createDataFrame([
        ("p1", day(0), 1.0, 1.0, "a"),
        ("p1", day(100), 1.0, 1.0, "a"),
        ("p1", day(179), 1.0, 1.0, "b"),
        ("p1", day(180), 1.0, 1.0, "c"),      # outside 180 days, inside 2 years
        ("p1", day(730), 1.0, 1.0, "d"),      # outside 2 years
        ("p1", day(5), 1.0, 1.0, None),       # unknown prescriber never counts
        ("p1", day(6), 1.0, 300.0, "e"),      # prescriber features use every dose
    ], DOSE_SCHEMA)
    (row,) = feature_ops.prescriber_features(doses).collect()
    assert row["most_recent_date"] == anchor
    assert row["prscbr_last_2_years"] == 4
    assert row["prscrbr_last_180_days"] == 3
    assert row["start_date_180_days"] == anchor - dt.timedelta(days=180)
    assert row["start_date_2_years"] == anchor - dt.timedelta(days=730)


def test_merge_drops_patients_with_two_anchors(spark):
    doses = spark.createDataFrame([
        ("p1", "2020-01-01", 10.0, 10.0, "a"),
        ("p2", "2020-01-01", 10.0, 10.0, "a"),
        ("p2", "2020-03-01", 10.0, 300.0, "a"),  # latest fill above 200: anchors differ
    ], DOSE_SCHEMA)
    merged = feature_ops.merge_patient_features(
        feature_ops.dose_features(doses), feature_ops.prescriber_features(doses))
    assert [r["pat_id"] for r in merged.collect()] == ["p1"]
    assert merged.columns == list(feature_ops.PATIENT_FEATURE_COLUMNS)


def test_features_do_not_depend_on_partitioning(spark):
    rows = [(f"p{i % 7}", f"2019-{1 + i % 12:02d}-{1 + i % 27:02d}", float(i), float(i % 250),
             None if i % 11 == 0 else f"d{i % 5}") for i in range(400)]
    doses = spark.createDataFrame(rows, DOSE_SCHEMA)
    one = sorted(feature_ops.dose_features(doses.coalesce(1)).collect())
    many = sorted(feature_ops.dose_features(doses.repartition(13)).collect())
    assert one == many
    p1 = sorted(feature_ops.prescriber_features(doses.coalesce(1)).collect())
    p2 = sorted(feature_ops.prescriber_features(doses.repartition(13)).collect())
    assert p1 == p2
    for r in feature_ops.dose_features(doses).collect():
        assert r["MME_last_365_days"] <= r["MME_last_2_years"]
    for r in p1:
        assert r["prscrbr_last_180_days"] <= r["prscbr_last_2_years"]
