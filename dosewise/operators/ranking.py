"""Exact seeded ranks within groups, without sending a group to one task.

Rows are ordered by a seeded hash. The hash also picks one of ``buckets``
buckets, so every bucket is a uniform slice of each group: ranks are taken
within ``(group, bucket)`` windows and shifted by the counts of the buckets
before it, which come from a small table of per-bucket counts. A group of any
size is spread over all buckets, so a class holding most rows still ranks in
parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dosewise.functions.sampling import seeded_hash
from dosewise.operators.joins import broadcast_if_small

DEFAULT_BUCKETS = 1024
# Spark limits the rows of a window group within each task up to this row number (its default
# spark.sql.window.group.limit.threshold).
MAX_TASK_LIMIT = 1000


def seeded_ranks(df: DataFrame, key: str, by: Sequence[str] = (), seed: int = 42,
                 buckets: int = DEFAULT_BUCKETS, rank_col: str = "_rank",
                 size_col: str = "_group_rows") -> DataFrame:
    """Add a 1-based pseudo-random rank within each group and the group's size.

    The same seed and data give the same ranks on any partitioning.
    """
    by = list(by)
    h = seeded_hash(seed, key)
    tagged = df.withColumn("_h", h).withColumn("_b", F.pmod(F.col("_h"), F.lit(buckets)))
    counts = tagged.groupBy(*by, "_b").agg(F.count(F.lit(1)).alias("_n"))
    # One row per group and bucket: groups are classes, bands or models, so this
    # window and the join below stay small.
    ordered = Window.partitionBy(*by).orderBy("_b")
    offsets = counts.select(
        *by, "_b",
        (F.sum("_n").over(ordered.rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
        F.sum("_n").over(Window.partitionBy(*by)).alias(size_col))
    offsets = offsets.fillna(0, subset=["_off"])
    inner = Window.partitionBy(*by, "_b").orderBy("_h", key)
    ranked = tagged.withColumn("_r", F.row_number().over(inner))
    keys = [*by, "_b"]
    offsets = offsets.select(*[F.col(c).alias(f"_k{i}") for i, c in enumerate(keys)], "_off", size_col)
    same = [F.col(c).eqNullSafe(F.col(f"_k{i}")) for i, c in enumerate(keys)]  # null is a group too
    joined = ranked.join(broadcast_if_small(offsets), same, "inner")
    return (joined.withColumn(rank_col, (F.col("_off") + F.col("_r")).cast("bigint"))
            .drop("_h", "_b", "_r", "_off", *[f"_k{i}" for i in range(len(keys))]))


def top_per_group(df: DataFrame, key: str, n: int, by: Sequence[str] = (), seed: int = 42) -> DataFrame:
    """Exactly ``min(n, group size)`` pseudo-random rows of every group, unchanged.

    For a small ``n``, each task keeps only its first ``n`` rows of a group before any row is
    moved. A larger sample takes exact ranks over all rows.
    """
    if n > MAX_TASK_LIMIT:
        return seeded_ranks(df, key, by, seed).where(F.col("_rank") <= n).drop("_rank", "_group_rows")
    order = Window.partitionBy(*by).orderBy("_h", key)
    return (df.withColumn("_h", seeded_hash(seed, key)).withColumn("_rank", F.row_number().over(order))
            .where(F.col("_rank") <= n).drop("_h", "_rank"))


def seeded_sample(df: DataFrame, key: str, n: int, seed: int = 42) -> DataFrame:
    """Exactly ``min(n, rows)`` pseudo-random rows: a distributed top-n by hash."""
    return (df.withColumn("_h", seeded_hash(seed, key)).orderBy("_h", key).limit(n)
            .drop("_h"))


def stored_ranks(df: DataFrame, by: Sequence[str], order: Sequence[Column], path: str) -> DataFrame:
    """Add ``_rank`` in the given order within each group, and ``_group_rows``.

    The sorted rows are stored at ``path`` with the number of the range they were sorted
    in. Ranks are then taken range by range and shifted by the sizes of the ranges before,
    so neither a large group nor many equal values end in one task.
    """
    (df.orderBy(*by, *order).withColumn("_range", F.spark_partition_id())
     .write.mode("overwrite").parquet(path))
    rows = df.sparkSession.read.parquet(path)
    sizes = rows.groupBy(*by, "_range").agg(F.count(F.lit(1)).alias("_n"))
    group = Window.partitionBy(*by)
    before = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*by, "_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
                           F.sum("_n").over(group).alias("_group_rows"))
    inner = Window.partitionBy(*by, "_range").orderBy(*order)
    return (rows.withColumn("_r", F.row_number().over(inner))
            .join(broadcast_if_small(offsets), [*by, "_range"])
            .withColumn("_rank", F.col("_before") + F.col("_r")).drop("_range", "_r", "_before"))
