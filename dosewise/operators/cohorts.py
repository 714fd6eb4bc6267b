"""Dose bands and the patient samples drawn from them.

Thresholds fit the published cohort samples but are not fixed by them, so they
are parameters.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dosewise.functions.sampling import seeded_hash
from dosewise.functions.text import blank_to_null, strip_ws
from dosewise.operators.ranking import seeded_sample, top_per_group

BANDS = ("Low", "Medium", "High", "Very High")


@dataclass(frozen=True)
class BandEdges:
    """Upper edges (inclusive) of the Low, Medium and High bands of 365-day MME."""

    low: float = 50.0
    medium: float = 90.0
    high: float = 120.0


@dataclass(frozen=True)
class PatternRules:
    high_dose: float = 120.0
    single_prescribers: int = 1
    low_dose: float = 50.0
    many_prescribers: int = 4
    stopped_dose: float = 10.0
    prior_dose: float = 100.0


@dataclass(frozen=True)
class HighRiskRule:
    min_high_fills: int = 1
    min_prescribers: int = 3
    band: str = "Very High"


PATTERNS = ("high_dose_single_prescriber", "low_dose_many_prescribers", "dose_stopped")


def dose_band(dose: Column, edges: BandEdges = BandEdges()) -> Column:
    """Band of a 365-day dose; null dose gives a null band."""
    return (F.when(dose.isNull(), F.lit(None).cast("string"))
            .when(dose <= edges.low, "Low")
            .when(dose <= edges.medium, "Medium")
            .when(dose <= edges.high, "High")
            .otherwise("Very High"))


def dose_category(features: DataFrame, edges: BandEdges = BandEdges()) -> DataFrame:
    """Patient features with ``MME_category``."""
    return features.withColumn("MME_category", dose_band(F.col("MME_last_365_days"), edges))


def pattern_tags(rules: PatternRules = PatternRules()) -> Column:
    """Array of the pattern tags a patient shows; tags may overlap."""
    m, p = F.col("MME_last_365_days"), F.col("prscbr_last_2_years")
    prior = F.col("MME_prior_1_year")
    return F.array_compact(F.array(
        F.when((m > rules.high_dose) & (p == rules.single_prescribers), F.lit(PATTERNS[0])),
        F.when((m < rules.low_dose) & (p >= rules.many_prescribers), F.lit(PATTERNS[1])),
        F.when((m < rules.stopped_dose) & (prior > rules.prior_dose), F.lit(PATTERNS[2])),
    ))


def high_risk(rule: HighRiskRule = HighRiskRule()) -> Column:
    return ((F.col("MME_120_2_years") >= rule.min_high_fills)
            & (F.col("prscbr_last_2_years") >= rule.min_prescribers)
            & (F.col("MME_category") == rule.band))


def random_sample(features: DataFrame, n: int = 100, seed: int = 42) -> DataFrame:
    """A seeded sample of ``min(n, rows)`` patient rows."""
    return seeded_sample(features, "pat_id", n, seed)


def stratified_dose_sample(banded: DataFrame, n: int = 25, seed: int = 42) -> DataFrame:
    """``min(n, band size)`` patients of each dose band."""
    return top_per_group(banded.where(F.col("MME_category").isNotNull()), "pat_id", n,
                         ["MME_category"], seed)


def high_risk_cohort(banded: DataFrame, n: int = 50, seed: int = 42,
                     rule: HighRiskRule = HighRiskRule()) -> DataFrame:
    """``min(n, eligible)`` high-risk patients."""
    return seeded_sample(banded.where(high_risk(rule)), "pat_id", n, seed)


def tagged_patients(features: DataFrame, rules: PatternRules = PatternRules()) -> DataFrame:
    """One row per (pattern, patient) the patient shows."""
    return features.select(F.explode(pattern_tags(rules)).alias("pattern"), *features.columns)


def pattern_cohorts(features: DataFrame, n: int = 10, seed: int = 42,
                    rules: PatternRules = PatternRules()) -> DataFrame:
    """``min(n, eligible)`` patients per pattern."""
    return top_per_group(tagged_patients(features, rules), "pat_id", n, ["pattern"], seed)


def cohort_counts(banded: DataFrame, rules: PatternRules = PatternRules(),
                  rule: HighRiskRule = HighRiskRule()) -> DataFrame:
    """Eligible patients per band, per pattern and for the high-risk rule, in one pass."""
    groups = F.concat(
        F.when(F.col("MME_category").isNotNull(),
               F.array(F.struct(F.lit("band").alias("kind"), F.col("MME_category").alias("name"))))
        .otherwise(F.array().cast("array<struct<kind:string,name:string>>")),
        F.transform(pattern_tags(rules), lambda t: F.struct(F.lit("pattern").alias("kind"),
                                                            t.alias("name"))),
        F.when(high_risk(rule), F.array(F.struct(F.lit("high_risk").alias("kind"),
                                                 F.lit("high_risk").alias("name"))))
        .otherwise(F.array().cast("array<struct<kind:string,name:string>>")),
    )
    counts = (banded.select(F.explode(groups).alias("g"))
              .groupBy("g.kind", "g.name").agg(F.count(F.lit(1)).alias("patients")))
    spark = banded.sparkSession
    names = ([("band", b) for b in BANDS] + [("pattern", p) for p in PATTERNS]
             + [("high_risk", "high_risk")])
    every = spark.createDataFrame(names, "kind string, name string")
    return every.join(counts, ["kind", "name"], "left").select(
        "kind", "name", F.coalesce("patients", F.lit(0)).cast("bigint").alias("patients"))


def prevalence_sample(labeled: DataFrame, n: int = 1000, seed: int = 42, label: str = "oud_label",
                      key: str = "pat_id") -> DataFrame:
    """A fixed-size sample that keeps the label prevalence, in shuffled order.

    With ``m = min(n, rows)``: ``k = min(floor(m * prevalence), positives)``
    cases and ``min(m - k, negatives)`` controls, drawn without replacement.
    """
    counts = labeled.agg(F.count(F.lit(1)).alias("rows"),
                         F.count_if(F.col(label) == 1).alias("pos"),
                         F.count_if(F.col(label) == 0).alias("neg")).collect()[0]
    rows, pos, neg = counts["rows"], counts["pos"], counts["neg"]
    m = min(n, rows)
    k = min(int(m * (pos / rows)) if rows else 0, pos)
    controls = min(m - k, neg)
    drawn = [seeded_sample(labeled.where(F.col(label) == value), key, size, seed) for value, size in ((1, k), (0, controls))]
    return shuffle_rows(drawn[0].unionByName(drawn[1]), key, seed)


def shuffle_rows(df: DataFrame, key: str = "pat_id", seed: int = 42) -> DataFrame:
    """Rows in a seeded pseudo-random order."""
    return df.withColumn("_h", seeded_hash(seed, key)).orderBy("_h", key).drop("_h")


def demographic_report(labeled: DataFrame, patients: DataFrame) -> DataFrame:
    """Patients, outcome prevalence and mean exposure per sex and ten-year age group.

    Age is taken in the year of the latest fill. Patients without a demographic row stay,
    in the group of unknown sex and age; case and outer blanks of the sex don't matter.
    """
    known = patients.select("pat_id", F.upper(blank_to_null(strip_ws("sex"))).alias("sex"),
                            F.col("birth_year").cast("int").alias("_born"))
    age = F.year("most_recent_date") - F.col("_born")
    rows = (labeled.select("pat_id", "most_recent_date", "oud_label", "MME_last_365_days", "prscbr_last_2_years")
            .join(known, "pat_id", "left").withColumn("age_from", (F.floor(age / 10) * 10).cast("int")))
    groups = rows.groupBy("sex", "age_from").agg(
        F.count(F.lit(1)).alias("patients"), F.count_if(F.col("oud_label") == 1).alias("positives"),
        F.avg("MME_last_365_days").alias("mean_MME_last_365_days"),
        F.avg("prscbr_last_2_years").alias("mean_prscbr_last_2_years"))
    return groups.select("sex", "age_from", "patients", "positives",
                         (F.col("positives") / F.col("patients")).alias("prevalence"),
                         "mean_MME_last_365_days", "mean_prscbr_last_2_years")
