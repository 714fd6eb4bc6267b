"""Continuous treatment episodes: runs of covered days without a gap."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dosewise.functions.dates import iso_date
from dosewise.operators.features import patient_days


def opioid_episodes(doses: DataFrame, per_day: DataFrame | None = None) -> DataFrame:
    """One row per patient and episode, with its length, fills, prescribers and dose.

    A fill covers its days of supply from its date on. Fills belong together while no
    day between them is uncovered; overlapping supply does not extend an episode. Fills
    without a patient or a valid date are left out.

    Fills are first combined per patient and day, so a patient with very many fills still
    has at most one row per day where episodes are told apart. ``per_day`` are the stored
    rows of ``patient_days``, if there are any.
    """
    days = (patient_days(doses) if per_day is None else per_day).where(F.col("d").isNotNull()).select(
        "pat_id", "d", F.col("supplied_to").alias("last"), "fills", F.col("all_mme").alias("mme"))
    by_day = Window.partitionBy("pat_id").orderBy("d")
    covered = F.max("last").over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    starts = days.withColumn("_covered", covered).withColumn(
        "_start", F.when(F.col("_covered").isNull() | (F.col("d") > F.date_add("_covered", 1)), F.col("d")))
    placed = starts.withColumn("episode_start", F.max("_start").over(
        by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    episodes = placed.groupBy("pat_id", "episode_start").agg(
        F.max("last").alias("episode_end"), F.sum("fills").alias("fills"), F.sum("mme").cast("double").alias("MME"))
    prescribers = (doses.where(F.col("prscbr_id").isNotNull()).select("pat_id", iso_date("to_dt").alias("d"), "prscbr_id").distinct()
                   .join(placed.select("pat_id", "d", "episode_start"), ["pat_id", "d"])
                   .select("pat_id", "episode_start", "prscbr_id").distinct()
                   .groupBy("pat_id", "episode_start").agg(F.count(F.lit(1)).alias("prescribers")))
    return episodes.join(prescribers, ["pat_id", "episode_start"], "left").select(
        "pat_id", "episode_start", "episode_end",
        (F.datediff("episode_end", "episode_start") + 1).alias("days"), "fills",
        F.coalesce("prescribers", F.lit(0)).cast("bigint").alias("prescribers"), "MME")
