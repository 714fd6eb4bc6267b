"""Streaming dose job: the doses table kept current as claim files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dosewise.operators.doses import DOSE_COLUMNS
from dosewise.session import job_folder
from dosewise.sources.tables import ClaimSources
from dosewise.streaming.claim_stream import run_dose_stream, run_late_dose_streams, run_rejected_stream
from dosewise.streaming.late_headers import run_late_header_stream


def claim_stream_doses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the claim lines of ``data_dir`` into a doses table and read it.

    The checkpoint lives beside the table, so calling this again resumes the
    same stream and only processes files it has not seen. Lines of the wrong width are
    kept in a table beside it.
    """
    root = job_folder(spark, "stream", data_dir)
    sources = ClaimSources(spark, data_dir)
    base = data_dir.rstrip("/")
    run_rejected_stream(spark, sources, f"{base}/claim_lines.parquet*", f"{root}/rejected",
                        f"{root}/rejected_checkpoint", base_path=base)
    return run_dose_stream(spark, sources, f"{base}/claim_lines.parquet*", f"{root}/doses",
                           f"{root}/checkpoint", base_path=base)


def claim_stream_doses_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Doses of the claim stream with how each late-loaded fill is handled."""
    base = data_dir.rstrip("/")
    doses = run_late_dose_streams(spark, ClaimSources(spark, data_dir), f"{base}/claim_lines.parquet*",
                                  job_folder(spark, "late_stream", data_dir), base_path=base)
    return doses.select(*DOSE_COLUMNS, "handling")


def claim_stream_late_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Doses from streams of claim lines and of header files, whichever come first."""
    base = data_dir.rstrip("/")
    doses = run_late_header_stream(
        spark, ClaimSources(spark, data_dir), f"{base}/claim_lines.parquet*", f"{base}/claim_headers.parquet*",
        job_folder(spark, "late_headers", data_dir), base_path=base)
    return doses.select(*DOSE_COLUMNS)
