"""The streaming dose job ends with the same doses as the batch job."""

from __future__ import annotations

import os

from dosewise.operators import doses as dose_ops
from dosewise.plans import feature_job
from dosewise.sources.tables import ClaimSources
from dosewise.streaming.claim_stream import load_handling, run_dose_stream, run_late_dose_streams
from dosewise.streaming.late_headers import current_quarantine, run_late_header_stream
from tests.conftest import as_bag


def test_stream_matches_batch_and_resumes(spark, odd_dir, scratch):
    sources = ClaimSources(spark, odd_dir)
    root = os.path.join(scratch, "stream_test")
    args = (spark, sources, f"{odd_dir}/claim_lines.parquet*", f"{root}/doses", f"{root}/checkpoint")
    streamed = run_dose_stream(*args, files_per_batch=1, base_path=odd_dir)
    cols = list(dose_ops.DOSE_COLUMNS)
    batch = feature_job.doses_table(spark, odd_dir)
    assert as_bag(streamed.select(*cols).collect()) == as_bag(batch.select(*cols).collect())
    # A second run finds no new files and adds nothing.
    again = run_dose_stream(*args, files_per_batch=1, base_path=odd_dir)
    assert again.count() == streamed.count()


def test_repeats_in_later_files_count_once_after_a_restart(spark, odd_dir, scratch):
    sources = ClaimSources(spark, odd_dir)
    root = os.path.join(scratch, "late_stream_test")
    lines = sources.claim_lines
    batch = feature_job.doses_table(spark, odd_dir)
    lines.where("crc32(line) % 2 = 0").coalesce(1).write.parquet(f"{root}/lines")
    first = run_late_dose_streams(spark, sources, f"{root}/lines", root).count()
    lines.coalesce(1).write.mode("append").parquet(f"{root}/lines")
    both = run_late_dose_streams(spark, sources, f"{root}/lines", root)
    cols = list(dose_ops.DOSE_COLUMNS)
    assert 0 < first < both.count()
    assert as_bag(both.select(*cols).collect()) == as_bag(batch.select(*cols).collect())


def test_late_fills_are_told_apart_by_their_own_dates(spark):
    cases = {"2020-01-01": "on_time", "2019-12-31": "corrected", "2019-07-05": "corrected", "2019-07-04": "left_to_batch",
             "2020-02-30": "left_to_batch", None: "left_to_batch"}
    df = spark.createDataFrame([(2020, d) for d in cases], "claim_year int, to_dt string")
    assert {r["to_dt"]: r["h"] for r in df.withColumn("h", load_handling()).collect()} == cases


def test_headers_may_arrive_in_any_order(spark, odd_dir, scratch):
    sources = ClaimSources(spark, odd_dir)
    cols = list(dose_ops.DOSE_COLUMNS)
    want = as_bag(feature_job.doses_table(spark, odd_dir).select(*cols).collect())
    rejected = sorted(r["line"] for r in feature_job.quarantine_table(spark, odd_dir).collect())
    root = os.path.join(scratch, "late_headers")
    lines, headers = sources.claim_lines, sources.claim_headers
    late = "header_file LIKE '%2012%' OR header_file LIKE '%2018%'"
    early = "crc32(line) % 2 = 0"
    steps = [(lines.where(early), headers.limit(0)), (lines.limit(0), headers.where(f"NOT ({late})")),
             (lines.where(f"NOT ({early})"), headers.limit(0)), (lines.limit(0), headers.where(late))]
    results = []
    for some_lines, some_headers in steps:
        some_lines.coalesce(1).write.mode("append").parquet(f"{root}/in/lines")
        some_headers.coalesce(1).write.mode("append").parquet(f"{root}/in/headers")
        doses = run_late_header_stream(spark, sources, f"{root}/in/lines", f"{root}/in/headers", f"{root}/job")
        results.append(as_bag(doses.select(*cols).collect()))
    assert results[-1] == want and all(r != want for r in results[:-1])
    assert sorted(r["line"] for r in current_quarantine(spark, f"{root}/job").collect()) == rejected
