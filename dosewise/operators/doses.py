"""Opioid fills to doses: code filter, per-year dedup, strength join, MME.

MME here follows the published features: ``MME = strength / days supply *
conversion factor`` ignores quantity and is already per day, and the daily dose
divides by days supply once more. This is not the usual clinical formula; it is
kept because the features are defined by it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosewise.functions.numeric import is_whole
from dosewise.operators.joins import broadcast_if_small

# Output columns of the converted fills, in order; other parsed fields follow.
CONVERTED_COLUMNS = (
    "claim_year", "pat_id", "claimno", "linenum", "ndc", "from_dt", "to_dt", "dayssup",
    "prscbr_id", "numerator_value", "mme_conversion_factor", "MME",
)
DOSE_COLUMNS = CONVERTED_COLUMNS + ("daily_MME",)

# Daily dose limits: all doses, then the stricter one of the dose features.
MAX_DAILY_MME = 400.0
MAX_FEATURE_DAILY_MME = 200.0


def same_day_fills(fills: DataFrame) -> DataFrame:
    """Fills whose service dates are present and equal as text."""
    return fills.where(F.col("from_dt").isNotNull() & (F.col("from_dt") == F.col("to_dt")))


def distinct_fills(fills: DataFrame) -> DataFrame:
    """Fills of one load year that are equal in every parsed field count once.

    The file a line came from is ignored and days supply compares as a number,
    so ``30`` and ``30.0`` are the same fill; equal rows of different load years
    both stay.
    """
    fields = [c for c in fills.columns if c not in ("part_file", "dayssup")]
    return (fills.select(*fields, F.expr("try_cast(dayssup AS DOUBLE)").alias("dayssup"))
            .distinct())


def first_strength_per_code(drug_strengths: DataFrame) -> DataFrame:
    """Strength and conversion factor per drug code: the row of the lowest row number."""
    best = F.min_by(F.struct("NUMERATOR_VALUE", "MME_CONVERSION_FACTOR"), "row_no")
    return (drug_strengths.where(F.col("NDC").isNotNull())
            .groupBy("NDC").agg(best.alias("s"))
            .select(F.col("NDC").alias("ndc"),
                    F.col("s.NUMERATOR_VALUE").cast("double").alias("numerator_value"),
                    F.col("s.MME_CONVERSION_FACTOR").cast("double").alias("mme_conversion_factor")))


def mme_conversion(opioid_fills: DataFrame, drug_strengths: DataFrame) -> DataFrame:
    """Deduplicated valid same-day fills with their strength and MME.

    Kept: a strength row exists for the exact code, strength is positive, and
    days supply is a whole number in ``[1, 999)``. ``MME`` is null when the
    conversion factor is.
    """
    fills = distinct_fills(same_day_fills(opioid_fills))
    strengths = broadcast_if_small(first_strength_per_code(drug_strengths))
    d = F.col("dayssup")
    joined = (fills.join(strengths, "ndc", "inner")
              .where((F.col("numerator_value") > 0) & (d >= 1) & (d < 999) & is_whole(d)))
    converted = joined.withColumn(
        "MME", (F.col("numerator_value") / d) * F.col("mme_conversion_factor"))
    rest = [c for c in converted.columns if c not in CONVERTED_COLUMNS]
    return converted.select(*CONVERTED_COLUMNS, *rest)


def unmatched_codes(opioid_fills: DataFrame, drug_strengths: DataFrame) -> DataFrame:
    """Listed codes on same-day fills that the strength table lacks, per load year.

    ``fills`` counts the deduplicated fills of each year and code.
    """
    known = broadcast_if_small(
        drug_strengths.where(F.col("NDC").isNotNull()).select(F.col("NDC").alias("ndc")).distinct())
    fills = distinct_fills(same_day_fills(opioid_fills))
    return (fills.join(known, "ndc", "left_anti")
            .groupBy("claim_year", "ndc").agg(F.count(F.lit(1)).alias("fills")))


def clean_doses(converted: DataFrame, max_daily: float = MAX_DAILY_MME) -> DataFrame:
    """Positive doses with ``daily_MME = MME / dayssup``, at most ``max_daily``.

    Rows above the limit are dropped, not clipped; a null MME is dropped.
    """
    kept = converted.where((F.col("MME") > 0) & (F.col("dayssup") > 0))
    daily = kept.withColumn("daily_MME", F.col("MME") / F.col("dayssup"))
    out = daily.where(F.col("daily_MME") <= max_daily)
    rest = [c for c in out.columns if c not in DOSE_COLUMNS]
    return out.select(*DOSE_COLUMNS, *rest)
