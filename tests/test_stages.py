"""Stages that outlive their session, and field positions and codes as data."""

from __future__ import annotations

import os
import shutil

import pytest

from dosewise.operators.diagnoses import CodeMatcher, expanded
from dosewise.plans import feature_job
from dosewise.plans.feature_job import run_feature_job
from dosewise.sources.claims import parse_claims
from dosewise.sources.layouts import Layouts
from dosewise.sources.stages import StageStore
from dosewise.sources.tables import ClaimSources


def test_finished_stages_are_reused_and_others_run(spark, scratch):
    root, runs = os.path.join(scratch, "stage_store"), []

    def numbers(n):
        runs.append(n)
        return spark.range(n)

    def broken():
        raise RuntimeError("killed")

    first = StageStore(spark, root)
    a = first.run("a", ["input 1"], lambda: numbers(3))
    with pytest.raises(RuntimeError):
        first.run("b", [a], broken)
    reader = first.read("a")
    second = StageStore(spark, root)
    assert second.run("a", ["input 1"], lambda: numbers(3)).reused
    assert not second.run("b", [second.done["a"]], lambda: numbers(4)).reused
    changed = second.run("a", ["input 2"], lambda: numbers(5))
    assert not changed.reused and not second.run("b", [changed], lambda: numbers(6)).reused
    assert runs == [3, 4, 5, 6]
    assert reader.count() == 3 and second.read("a").count() == 5


def files_of(root):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(root) for f in names}


def test_feature_job_resumes_and_overwrites_nothing(spark, small_dir, scratch):
    data, out = os.path.join(scratch, "resume_inputs"), os.path.join(scratch, "resume_job")
    shutil.copytree(small_dir, data)
    os.chmod(data, 0o755)
    sources = ClaimSources(spark, data)
    run_feature_job(spark, sources, out, last="converted")
    before = files_of(out)
    second = run_feature_job(spark, sources, out)
    assert [n for n, s in second.store.done.items() if s.reused] == ["claims_stage", "part_checks", "converted"]
    third = run_feature_job(spark, sources, out)
    assert all(s.reused for s in third.store.done.values())
    assert before.items() <= files_of(out).items()
    # New drug strengths change what depends on them, and nothing else.
    path = os.path.join(data, "drug_strengths.parquet")
    os.chmod(path, 0o644)
    os.utime(path, (1, 1))
    fourth = run_feature_job(spark, sources, out)
    assert [n for n, s in fourth.store.done.items() if s.reused] == ["claims_stage", "part_checks"]


def test_lines_are_read_by_the_layout_of_their_year(spark):
    """The claim lines are made up for the test."""
    layouts = Layouts({2010: ("ndc", "pat_id"), 2011: ("pat_id", "daw", "ndc")}, fallback=("pat_id", "qty"))
    lines = [("claims_2010/csv_in_parts/a.csv", "123|p1"), ("claims_2011/csv_in_parts/a.csv", "p2||45"),
             ("claims_2012/csv_in_parts/a.csv", "p3|7"), ("claims_2012/csv_in_parts/a.csv", "p3|7|8"),
             ("claims_2010/csv_in_parts/a.csv.bak", "123|p1"), ("claims_2011/csv_in_parts/a.csv", "p4| |")]
    parsed = parse_claims(spark.createDataFrame(lines, "part_file string, line string"), layouts)
    rows = sorted(tuple(r)[:1] + tuple(r)[2:] for r in parsed.rows.collect())
    assert parsed.rows.columns == ["claim_year", "part_file", "pat_id", "qty", "ndc", "daw"]
    assert rows == [(2010, "p1", None, "123", None), (2011, "p2", None, "45", None), (2011, "p4", None, None, " "), (2012, "p3", "7", None, None)]
    assert [tuple(r) for r in parsed.rejected.select("line", "field_count", "expected_count").collect()] == [("p3|7|8", 3, 2)]


def test_fields_are_taken_only_where_they_are_used(spark, small_dir):
    sources = ClaimSources(spark, small_dir)
    layouts = Layouts.from_headers(sources.claim_headers)

    def plan(df):
        return df._jdf.queryExecution().optimizedPlan().toString()

    # Lines are looked up in the code list before all their fields are put together.
    staged = plan(feature_job.stage_claims(sources, layouts))
    assert 0 < staged.index("transform(") < staged.index("Join LeftOuter") and staged.count("transform(") == 1
    # A few fields need no array, and a filter on one of them splits no line again.
    few = plan(parse_claims(sources.claim_lines, layouts, ["pat_id", "from_dt"]).rows.where("pat_id = 'x'"))
    assert "transform(" not in few and few.count("split(line") == 1


def test_wildcards_stand_for_digits(spark):
    found, wide = expanded(["T4X1x", "F11", "XXXXXX"])
    assert len(found) == 101 and {"F11", "T4010", "T4919"} <= found and wide == ["XXXXXX"]
    values = ["t4010 ", "T4X1X", "T4a10", "123456", "12345", "F11", "F111", "", None]
    rows = spark.createDataFrame([(v,) for v in values], "v string")
    for mode, wanted in (("digit", [0, 3, 5]), ("literal", [5]), ("either", [0, 3, 5])):
        matcher = CodeMatcher(("T4X1x", "F11", "XXXXXX"), mode)
        assert [i for i, r in enumerate(rows.select(matcher.matches(rows["v"])).collect()) if r[0]] == wanted


def test_opioid_fills_run_no_later_stage(spark, small_dir, monkeypatch):
    monkeypatch.setattr(feature_job, "_RUNS", {})
    assert feature_job.opioid_fills_table(spark, small_dir).count() > 0
    (run,) = feature_job._RUNS.values()
    assert set(run.store.done) == {"claims_stage", "part_checks"}
