"""Stored tables: restartable appends and versioned replacement."""

from __future__ import annotations

import os

from dosewise.sources.tables import VersionedTable, append_new_keys, load_or_build, read_table


def test_append_new_keys_is_idempotent(spark, scratch):
    path = os.path.join(scratch, "append_test")
    first = spark.createDataFrame([("p1", 1.0), ("p2", 2.0)], "pat_id string, v double")
    append_new_keys(spark, first, path, "pat_id")
    again = spark.createDataFrame([("p1", 9.0), ("p3", 3.0)], "pat_id string, v double")
    stored = append_new_keys(spark, again, path, "pat_id")
    assert sorted(map(tuple, stored.collect())) == [("p1", 1.0), ("p2", 2.0), ("p3", 3.0)]
    stored = append_new_keys(spark, again, path, "pat_id")
    assert stored.count() == 3


def test_versioned_table_switches_after_write(spark, scratch):
    table = VersionedTable(spark, os.path.join(scratch, "versioned_test"))
    assert table.read() is None
    table.write(spark.createDataFrame([(1,)], "x int"))
    current = table.read()
    # Writing a new version from the current one never overwrites what is read.
    table.write(current.selectExpr("x + 1 AS x"))
    assert [r["x"] for r in table.read().collect()] == [2]


def test_read_table_with_schema_and_columns(spark, scratch):
    path = os.path.join(scratch, "csv_table")
    df = spark.createDataFrame([("00012345678", 1.5, 3), ("00000000001", None, 4)],
                               "ndc string, strength double, n int")
    df.write.mode("overwrite").option("header", "true").csv(path)
    typed = read_table(spark, path, "ndc string, strength double, n int", ["ndc", "n"])
    assert typed.columns == ["ndc", "n"]
    assert sorted(map(tuple, typed.collect())) == [("00000000001", 4), ("00012345678", 3)]
    inferred = read_table(spark, path)
    assert dict(inferred.dtypes)["strength"] == "double"


def test_load_or_build_builds_once(spark, scratch):
    path = os.path.join(scratch, "built_table")
    calls = []

    def build():
        calls.append(1)
        return spark.createDataFrame([("p1", 0)], "pat_id string, oud_label int")

    first = load_or_build(spark, path, build)
    second = load_or_build(spark, path, build)
    assert len(calls) == 1
    assert first.collect() == second.collect()
