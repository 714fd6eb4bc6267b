"""Spark session settings and the shared storage folder of the jobs."""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

# Settings that the jobs rely on: adaptive execution re-plans joins and
# coalesces partitions at run time, skew handling splits hot patient keys.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}

# Independent jobs (stages, models of a suite, folds of a cross-validation) are submitted from
# this many driver threads at once; each job's own work is distributed by Spark.
PARALLEL_JOBS = 8


def in_parallel(calls: Sequence[Callable[[], object]], workers: int = PARALLEL_JOBS) -> list:
    """Run independent jobs from several driver threads; results keep call order."""
    if len(calls) <= 1 or workers <= 1:
        return [c() for c in calls]
    with ThreadPoolExecutor(max_workers=min(workers, len(calls))) as pool:
        return [f.result() for f in [pool.submit(c) for c in calls]]


def build_session(
    app: str = "dosewise",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Build or reuse a session with the recommended settings.

    ``checkpoint_dir`` is only applied when the cluster does not already name one
    in ``spark.checkpoint.dir``.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and not checkpoint_root(spark, required=False):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession, required: bool = True) -> str | None:
    """The shared folder that the cluster names for checkpoints and job tables."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and required:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; the jobs store their tables under it"
        )
    return root


def table_states(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """For each input table, a digest of the names, sizes and times of its files.

    Only file listings are read, and they are summed up on the executors.
    """
    files = spark.read.format("binaryFile").load(f"{data_dir.rstrip('/')}/*.parquet")
    file_hash = F.xxhash64("path", "length", "modificationTime")
    rows = (files.select(F.regexp_extract("path", r"/([^/]+)\.parquet(/|$)", 1).alias("table"), file_hash.alias("file"))
            .groupBy("table").agg(F.count("*"), F.sum(F.col("file").cast("decimal(38,0)")), F.bit_xor("file")).collect())
    return {r["table"]: "/".join(map(str, r[1:])) for r in rows}


def input_state(spark: SparkSession, data_dir: str) -> str:
    """Digest of the state of all input tables.

    Jobs keep their tables apart by it, so new, changed or removed files start a new run
    and never mix with tables of an earlier state.
    """
    states = table_states(spark, data_dir)
    return hashlib.sha1("\n".join(f"{t} {states[t]}" for t in sorted(states)).encode()).hexdigest()[:12]


def job_folder(spark: SparkSession, job: str, data_dir: str) -> str:
    """Stable folder for the tables a job derives from one input folder.

    The folder lives under the session's checkpoint directory so that every
    executor sees it, and is keyed by the input path so reruns reuse it.
    """
    root = checkpoint_root(spark).rstrip("/")
    base = os.path.basename(os.path.normpath(data_dir)) or "data"
    slug = re.sub(r"[^A-Za-z0-9_.-]", "_", base)
    digest = hashlib.sha1(os.path.normpath(data_dir).encode()).hexdigest()[:10]
    return f"{root}/dosewise/{slug}-{digest}/{job}"
