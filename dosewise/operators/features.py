"""Per-patient look-back features, measured back from each patient's latest fill.

The anchor ``a`` is the patient's latest fill date. Windows are in days, never
calendar years: a fill is in the last 365 days when ``a - 365 < d <= a``.

Both feature groups first combine rows per patient and day (doses) or per
patient and prescriber, with map-side partial aggregation. A patient then holds
at most one row per calendar day or per prescriber, however many fills the
patient has, so one very large patient never turns into one huge task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dosewise.functions.dates import iso_date
from dosewise.operators.doses import MAX_FEATURE_DAILY_MME

DOSE_FEATURE_COLUMNS = (
    "pat_id", "most_recent_date", "MME_last_365_days", "MME_last_2_years",
    "MME_prior_1_year", "MME_120_2_years",
)
# The 180-day count keeps its published (misspelled) name.
PRESCRIBER_FEATURE_COLUMNS = (
    "pat_id", "most_recent_date", "start_date_180_days", "start_date_2_years",
    "prscbr_last_2_years", "prscrbr_last_180_days",
)
PATIENT_FEATURE_COLUMNS = DOSE_FEATURE_COLUMNS + PRESCRIBER_FEATURE_COLUMNS[2:]
# The six model features, in their published order.
FEATURES = (
    "MME_last_365_days", "MME_last_2_years", "MME_prior_1_year", "MME_120_2_years",
    "prscbr_last_2_years", "prscrbr_last_180_days",
)

# Doses are summed as decimals, so that the order of the rows never changes a sum.
EXACT_DOSE = "decimal(28,18)"

SHORT_DAYS = 180
YEAR_DAYS = 365
TWO_YEAR_DAYS = 730
HIGH_DAILY_MME = 120.0


def dose_features(doses: DataFrame, max_daily: float = MAX_FEATURE_DAILY_MME,
                  high_daily: float = HIGH_DAILY_MME) -> DataFrame:
    """Dose sums over 365 days, 2 years and before the last year, and high-dose fills.

    Only doses with ``daily_MME <= max_daily`` count. A fill exactly 365 days
    before the anchor is in the 2-year sum only. Fills with an invalid date count
    nowhere; a patient without a valid date has a null anchor and zero sums.
    """
    return dose_windows(daily_doses(doses, max_daily, high_daily)).select(*DOSE_FEATURE_COLUMNS)


def daily_doses(doses: DataFrame, max_daily: float = MAX_FEATURE_DAILY_MME,
                high_daily: float = HIGH_DAILY_MME) -> DataFrame:
    """One row per patient and day ``d``: exact dose sum and number of high-dose fills."""
    rows = (doses.where(F.col("pat_id").isNotNull() & (F.col("daily_MME") <= max_daily))
            .select("pat_id", iso_date("to_dt").alias("d"), F.col("MME").cast(EXACT_DOSE).alias("MME"),
                    (F.col("daily_MME") > high_daily).alias("high")))
    return rows.groupBy("pat_id", "d").agg(F.sum("MME").alias("mme"), F.count_if("high").alias("high"))


def patient_days(doses: DataFrame, max_daily: float = MAX_FEATURE_DAILY_MME,
                 high_daily: float = HIGH_DAILY_MME) -> DataFrame:
    """One row per patient and day ``d`` (null for invalid dates), for every job that looks at days.

    ``mme`` and ``high`` are those of ``daily_doses``, over the ``counted`` fills up to
    ``max_daily``. ``fills``, ``all_mme`` and the last day ``supplied_to`` are over all fills.
    """
    d, counted = iso_date("to_dt"), F.col("daily_MME") <= max_daily
    rows = (doses.where(F.col("pat_id").isNotNull())
            .select("pat_id", d.alias("d"), F.col("MME").cast(EXACT_DOSE).alias("MME"), counted.alias("_counts"),
                    (counted & (F.col("daily_MME") > high_daily)).alias("_high"),
                    F.date_add(d, F.col("dayssup").cast("int") - 1).alias("_last")))
    return rows.groupBy("pat_id", "d").agg(
        F.sum(F.when(F.col("_counts"), F.col("MME"))).alias("mme"), F.count_if("_high").alias("high"),
        F.count_if("_counts").alias("counted"), F.count(F.lit(1)).alias("fills"), F.sum("MME").alias("all_mme"),
        F.max("_last").alias("supplied_to"))


def counted_days(days: DataFrame) -> DataFrame:
    """The rows of ``daily_doses``, from ``patient_days``."""
    return days.where(F.col("counted") > 0).select("pat_id", "d", "mme", "high")


def prescriber_years(doses: DataFrame) -> DataFrame:
    """The latest day ``d`` of each patient, prescriber and calendar year."""
    return (doses.where(F.col("pat_id").isNotNull()).select("pat_id", "prscbr_id", iso_date("to_dt").alias("d"))
            .groupBy("pat_id", "prscbr_id", F.year("d").alias("_year")).agg(F.max("d").alias("d")).drop("_year"))


def dose_windows(per_day: DataFrame, by: Sequence[str] = ("pat_id",)) -> DataFrame:
    """Dose features of each group of daily doses, back from the group's latest day."""
    anchored = per_day.withColumn("a", F.max("d").over(Window.partitionBy(*by)))
    d, a = F.col("d"), F.col("a")
    last_year = d > F.date_sub(a, YEAR_DAYS)
    two_years = d > F.date_sub(a, TWO_YEAR_DAYS)
    before_year = d < F.date_sub(a, YEAR_DAYS)
    return anchored.groupBy(*by, "a").agg(
        F.coalesce(F.sum(F.when(last_year, F.col("mme"))), F.lit(0)).cast("double").alias("MME_last_365_days"),
        F.coalesce(F.sum(F.when(two_years, F.col("mme"))), F.lit(0)).cast("double").alias("MME_last_2_years"),
        F.coalesce(F.sum(F.when(before_year, F.col("mme"))), F.lit(0)).cast("double").alias("MME_prior_1_year"),
        F.coalesce(F.sum(F.when(two_years, F.col("high"))), F.lit(0)).cast("bigint")
        .alias("MME_120_2_years"),
    ).withColumnRenamed("a", "most_recent_date")


def prescriber_features(doses: DataFrame) -> DataFrame:
    """Distinct prescribers over 180 days and 2 years up to the anchor.

    Uses every dose (up to the 400 limit). Prescriber ids compare as exact text.
    """
    rows = (doses.where(F.col("pat_id").isNotNull())
            .select("pat_id", "prscbr_id", iso_date("to_dt").alias("d")))
    return prescriber_windows(rows).select(*PRESCRIBER_FEATURE_COLUMNS)


def prescriber_windows(visits: DataFrame, by: Sequence[str] = ("pat_id",)) -> DataFrame:
    """Prescriber features of each group of ``(prscbr_id, d)`` rows.

    A prescriber counts in a window when its latest fill falls in it, which is
    the same as any of its fills falling in it, because no fill is after ``a``.
    """
    per_prescriber = visits.groupBy(*by, "prscbr_id").agg(F.max("d").alias("last_d"))
    anchored = per_prescriber.withColumn("a", F.max("last_d").over(Window.partitionBy(*by)))
    last_d, a = F.col("last_d"), F.col("a")
    start_short = F.date_sub(a, SHORT_DAYS)
    start_long = F.date_sub(a, TWO_YEAR_DAYS)
    known = F.col("prscbr_id").isNotNull()
    return anchored.groupBy(*by, "a").agg(
        F.count_if(known & (last_d > start_long)).alias("prscbr_last_2_years"),
        F.count_if(known & (last_d > start_short)).alias("prscrbr_last_180_days"),
    ).select(
        *by,
        F.col("a").alias("most_recent_date"),
        F.date_sub("a", SHORT_DAYS).alias("start_date_180_days"),
        F.date_sub("a", TWO_YEAR_DAYS).alias("start_date_2_years"),
        "prscbr_last_2_years",
        "prscrbr_last_180_days",
    )


def pharmacy_features(doses: DataFrame, pharmacies: DataFrame) -> DataFrame:
    """Distinct dispensing pharmacies over 180 days and 2 years up to the anchor.

    ``pharmacies`` gives the ``pharmacy_id`` of a ``claimno``. Fills without one count for
    the anchor only. Patients, dates and windows equal those of ``prescriber_features``.
    """
    known = pharmacies.select(F.col("claimno").alias("_claim"), F.col("pharmacy_id").alias("_pharmacy"))
    fills = (doses.select("pat_id", "claimno", "to_dt")
             .join(known, F.col("claimno") == F.col("_claim"), "left")
             .select("pat_id", F.col("_pharmacy").alias("prscbr_id"), "to_dt"))
    return prescriber_features(fills).withColumnsRenamed(
        {"prscbr_last_2_years": "pharmacy_last_2_years", "prscrbr_last_180_days": "pharmacy_last_180_days"})


def label_windows(labeled: DataFrame) -> DataFrame:
    """Where each patient's first outcome lies against the look-back window of two years:
    before, inside or after it, undated, or no_outcome; and the days from the anchor to it."""
    first, anchor = F.col("first_oud_date"), F.col("most_recent_date")
    position = (F.when(F.col("oud_label") == 0, "no_outcome")
                .when(first.isNull() | anchor.isNull(), "undated")
                .when(first <= F.date_sub(anchor, TWO_YEAR_DAYS), "before")
                .when(first <= anchor, "inside").otherwise("after"))
    return labeled.select("pat_id", "most_recent_date", "first_oud_date", position.alias("position"),
                          F.when(F.col("oud_label") != 0, F.datediff(first, anchor)).alias("days_after_anchor"))


def feature_drift(patients: DataFrame) -> DataFrame:
    """Patients and the mean of each feature per calendar year of the anchor."""
    year = F.year("most_recent_date").alias("anchor_year")
    means = patients.groupBy(year).agg(F.count(F.lit(1)).alias("patients"),
                                       *[F.avg(F.col(c).cast("double")).alias(c) for c in FEATURES])
    return (means.unpivot(["anchor_year", "patients"], list(FEATURES), "feature", "mean")
            .select("anchor_year", "feature", "patients", "mean"))


def merge_patient_features(dose: DataFrame, prescriber: DataFrame) -> DataFrame:
    """Patients in both feature tables with the same anchor (two null anchors match).

    The dose anchor ignores doses above the dose-feature limit while the
    prescriber anchor does not, so a patient whose latest fills are only such
    doses has two anchors and is left out on purpose.

    The tables are joined by patient alone and the anchors compared afterwards, so tables
    that are stored in buckets by patient need no shuffle.
    """
    p = prescriber.select(
        F.col("pat_id").alias("_p_pat"), F.col("most_recent_date").alias("_p_date"),
        *PRESCRIBER_FEATURE_COLUMNS[2:])
    days_apart = F.coalesce(F.datediff("most_recent_date", "_p_date"),
                            (F.col("most_recent_date").isNotNull() | F.col("_p_date").isNotNull()).cast("int"))
    cond = (F.col("pat_id") == F.col("_p_pat")) & (days_apart == 0)
    return dose.join(p, cond, "inner").select(*PATIENT_FEATURE_COLUMNS)


def feature_changes(old: DataFrame, new: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """The new features of every patient in either table and how they ``change``: new,
    removed, updated or unchanged. Doubles are equal within a relative ``tolerance``."""
    before = old.select("pat_id", F.struct(*PATIENT_FEATURE_COLUMNS[1:]).alias("_old"))
    after = new.select("pat_id", F.struct(*PATIENT_FEATURE_COLUMNS[1:]).alias("_new"))
    same = F.lit(True)
    for field in new.select(*PATIENT_FEATURE_COLUMNS[1:]).schema:
        a, b = F.col(f"_old.{field.name}"), F.col(f"_new.{field.name}")
        equal = a.eqNullSafe(b)
        if field.dataType.typeName() == "double":
            equal = equal | F.coalesce(F.abs(a - b) <= tolerance * F.greatest(F.abs(a), F.abs(b)), F.lit(False))
        same = same & equal
    change = (F.when(F.col("_old").isNull(), "new").when(F.col("_new").isNull(), "removed")
              .when(same, "unchanged").otherwise("updated"))
    return before.join(after, "pat_id", "full_outer").select("pat_id", "_new.*", change.alias("change"))


def feature_merge_report(dose: DataFrame, prescriber: DataFrame, merged: DataFrame) -> DataFrame:
    """Counts that explain the merge: overlap, anchor drops and duplicate keys."""
    d = dose.select("pat_id", F.lit(True).alias("in_d"))
    p = prescriber.select("pat_id", F.lit(True).alias("in_p"))
    overlap = d.join(p, "pat_id", "full_outer").agg(
        F.count_if(F.col("in_d")).alias("dose_patients"),
        F.count_if(F.col("in_p")).alias("prescriber_patients"),
        F.count_if(F.col("in_d") & F.col("in_p")).alias("common_patients"),
        F.count_if(F.col("in_d") & F.col("in_p").isNull()).alias("dose_only"),
        F.count_if(F.col("in_p") & F.col("in_d").isNull()).alias("prescriber_only"),
    )
    keys = merged.groupBy("pat_id", "most_recent_date").agg(F.count(F.lit(1)).alias("n")).agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("merged_rows"),
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("duplicate_keys"),
    )
    rows = _metric_rows(overlap, ["dose_patients", "prescriber_patients", "common_patients",
                                  "prescriber_only", "dose_only"]).unionByName(
        _metric_rows(keys, ["merged_rows", "duplicate_keys"]))

    def value(name: str):
        return F.sum(F.when(F.col("metric") == name, F.col("value")))

    dropped = rows.agg(
        (value("common_patients") - value("merged_rows")).alias("dropped_by_anchor"))
    order = ["dose_patients", "prescriber_patients", "common_patients", "merged_rows",
             "dropped_by_anchor", "prescriber_only", "dose_only", "duplicate_keys"]
    out = rows.unionByName(_metric_rows(dropped, ["dropped_by_anchor"]))
    rank = F.array_position(F.array(*[F.lit(m) for m in order]), F.col("metric"))
    return out.orderBy(rank).select("metric", "value")


def _metric_rows(wide: DataFrame, metrics: list[str]) -> DataFrame:
    """One ``(metric, value)`` row per named column of a one-row table."""
    return wide.select(
        F.explode(F.array(*[F.struct(F.lit(m).alias("metric"),
                                     F.col(m).cast("bigint").alias("value")) for m in metrics]))
        .alias("m")).select("m.metric", "m.value")


def with_placeholder_labels(features: DataFrame) -> DataFrame:
    """Patient features with empty outcome columns, for model runs before labels exist."""
    return features.select(
        *features.columns,
        F.lit(0).cast("int").alias("oud_label"),
        F.lit(0).cast("int").alias("num_oud_events"),
        F.lit(None).cast("date").alias("first_oud_date"),
        F.lit(None).cast("date").alias("latest_oud_date"),
    )
