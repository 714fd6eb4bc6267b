"""Yearly training rows whose features are known before their outcome."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dosewise.operators.features import (
    DOSE_FEATURE_COLUMNS, PATIENT_FEATURE_COLUMNS, daily_doses, dose_windows, prescriber_windows, prescriber_years,
)

OUTCOME_DAYS = 365


def _per_index_year(rows: DataFrame, years: Sequence[int]) -> DataFrame:
    """Each dated row once for every index year that may see it: a year of ``years``, not
    before the row's own, in which the patient has a row."""
    active = F.collect_set(F.year("d")).over(Window.partitionBy("pat_id"))
    seen_by = F.filter("_active", lambda y: (y >= F.year("d")) & y.isin(list(years)))
    return (rows.where(F.col("d").isNotNull()).withColumn("_active", active)
            .withColumn("index_year", F.explode(seen_by)).drop("_active"))


def risk_panel(doses: DataFrame, events: DataFrame, years: Sequence[int]) -> DataFrame:
    """One row per index date (31 December) and patient with a fill in that year.

    Features use the fills up to the index date. The label tells whether the patient's
    first outcome event falls in the 365 days after it; patients with an earlier event are
    left out. Fills and events count by their own dates, whatever year they were loaded.

    Doses are combined per patient and day, and prescribers per patient and year, before
    they are repeated for the index years.
    """
    return panel_of_days(daily_doses(doses), prescriber_years(doses), events, years)


def panel_of_days(days: DataFrame, visits: DataFrame, events: DataFrame, years: Sequence[int]) -> DataFrame:
    """``risk_panel`` from the rows of ``daily_doses`` and ``prescriber_years``."""
    keys = ["index_year", "pat_id"]
    dose = dose_windows(_per_index_year(days, years), keys)
    prescribers = prescriber_windows(_per_index_year(visits, years), keys)
    features = dose.select("index_year", *DOSE_FEATURE_COLUMNS).join(prescribers, [*keys, "most_recent_date"])
    first = (events.where(F.col("service_date").isNotNull()).groupBy("pat_id")
             .agg(F.min("service_date").alias("_first")))
    rows = (features.withColumn("index_date", F.make_date("index_year", F.lit(12), F.lit(31)))
            .join(first, "pat_id", "left")
            .where(F.col("_first").isNull() | (F.col("_first") > F.col("index_date"))))
    soon = F.col("_first") <= F.date_add("index_date", OUTCOME_DAYS)
    return rows.select("index_date", *PATIENT_FEATURE_COLUMNS,
                       F.coalesce(soon, F.lit(False)).cast("int").alias("oud_label"),
                       F.when(soon, F.col("_first")).alias("first_oud_date"))


def panel_report(panel: DataFrame) -> DataFrame:
    """Rows, cases and prevalence per index year."""
    return panel.groupBy(F.year("index_date").alias("index_year")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("oud_label").alias("cases"),
        F.avg("oud_label").alias("prevalence"))
