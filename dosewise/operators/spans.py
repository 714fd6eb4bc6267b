"""Days that claims and supplies cover: gaps in a patient's record and prescribers who overlap.

Days are counted from 1970-01-01. Spans are combined per first day before they are put in
order, so a patient with very many claims has at most one row per calendar day there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dosewise.functions.dates import iso_date
from dosewise.functions.text import strip_ws

# Overlaps are looked for in blocks of this many days, so that a long record is many small groups.
BLOCK_DAYS = 32


def day_number(col: str) -> Column:
    return F.unix_date(iso_date(col))


def supply_spans(doses: DataFrame, *columns: str | Column) -> DataFrame:
    """``first`` and ``last`` day that each fill supplies, for fills with a patient and a valid date."""
    start = day_number("to_dt")
    return (doses.select("pat_id", *columns, start.alias("first"), (start + F.col("dayssup").cast("int") - 1).alias("last"))
            .where(F.col("pat_id").isNotNull() & F.col("first").isNotNull()))


def _reached(by: Sequence[str]) -> Column:
    """The last day covered by the spans that start earlier in the group."""
    return F.max("last").over(Window.partitionBy(*by).orderBy("first").rowsBetween(Window.unboundedPreceding, -1))


def joined_spans(spans: DataFrame, by: Sequence[str]) -> DataFrame:
    """The spans of each group with overlapping and adjoining ones joined."""
    days = spans.groupBy(*by, "first").agg(F.max("last").alias("last")).withColumn("_reached", _reached(by))
    opens = F.when(F.col("_reached").isNull() | (F.col("first") > F.col("_reached") + 1), F.col("first"))
    upto = Window.partitionBy(*by).orderBy("first").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (days.withColumn("_opens", opens).withColumn("_span", F.max("_opens").over(upto))
            .groupBy(*by, F.col("_span").alias("first")).agg(F.max("last").alias("last")))


def prescriber_overlap(doses: DataFrame) -> DataFrame:
    """Pairs of prescribers whose supplies to the same patient share days.

    ``patients`` counts the patients for whom they do, ``days`` the shared days of all these
    patients. Prescriber ids are compared without white space around them; fills without a
    prescriber, patient or valid date are left out.
    """
    fills = supply_spans(doses, strip_ws("prscbr_id").alias("prescriber")).where(F.col("prescriber") != "")
    block = F.explode(F.sequence(F.floor(F.col("first") / BLOCK_DAYS), F.floor(F.col("last") / BLOCK_DAYS)))
    opening = F.col("block") * BLOCK_DAYS
    pieces = joined_spans(fills, ["pat_id", "prescriber"]).withColumn("block", block).select(
        "pat_id", "block", "prescriber", F.greatest("first", opening).alias("first"),
        F.least("last", opening + BLOCK_DAYS - 1).alias("last"))
    a = pieces.withColumnsRenamed({"prescriber": "prescriber_a", "first": "_first", "last": "_last"})
    b = pieces.withColumnRenamed("prescriber", "prescriber_b")
    shared = F.least("last", "_last") - F.greatest("first", "_first") + 1
    return (a.join(b, ["pat_id", "block"]).where((F.col("prescriber_a") < F.col("prescriber_b")) & (shared > 0))
            .groupBy("prescriber_a", "prescriber_b", "pat_id").agg(F.sum(shared).alias("days"))
            .groupBy("prescriber_a", "prescriber_b").agg(F.count(F.lit(1)).alias("patients"), F.sum("days").alias("days")))


def claim_gaps(doses: DataFrame, claims: DataFrame) -> DataFrame:
    """Per patient with a fill, the days between the first and the last fill that no claim
    covers, that no fill supplies, and that lack both; and the longest run without a claim.

    ``claims(pat_id, from_dt, to_dt)`` are all claims, medical ones included. A claim covers
    the days between its two dates in either order, or the only valid one. A long time without any claim
    hints at missing data, claims without supply at a pause in treatment.
    """
    fills = supply_spans(doses).groupBy("pat_id", "first").agg(F.max("last").alias("last"))
    ends = fills.groupBy("pat_id").agg(F.min("first").alias("_a"), F.max("first").alias("_z"))
    one, other = day_number("from_dt"), day_number("to_dt")
    seen = (claims.select("pat_id", F.least(one, other).alias("first"), F.greatest(one, other).alias("last"))
            .where(F.col("pat_id").isNotNull() & F.col("first").isNotNull())
            .groupBy("pat_id", "first").agg(F.max("last").alias("last")))

    def spans(rows: DataFrame, **last: str) -> DataFrame:
        kinds = [F.struct(F.lit(kind).alias("kind"), F.col("first"), F.col(end).alias("last")) for kind, end in last.items()]
        return rows.select("pat_id", F.explode(F.array(*kinds)).alias("s")).select("pat_id", "s.*")

    # A fill is a claim of its day, so the first and the last day are covered in every way.
    covered = (spans(fills, claim="first", supply="last", both="last").union(spans(seen, claim="last", both="last"))
               .join(ends, "pat_id").where((F.col("last") >= F.col("_a")) & (F.col("first") <= F.col("_z")))
               .groupBy("pat_id", "_a", "_z", "kind", F.greatest("first", "_a").alias("first"))
               .agg(F.max("last").alias("last")))
    gaps = covered.withColumn("gap", F.greatest(F.lit(0), F.col("first") - _reached(["pat_id", "kind"]) - 1))

    def days(kind: str) -> Column:
        return F.sum(F.when(F.col("kind") == kind, F.col("gap")).otherwise(0)).cast("int")

    return gaps.groupBy("pat_id", "_a", "_z").agg(
        days("claim").alias("days_without_claim"), days("supply").alias("days_without_supply"),
        days("both").alias("days_without_both"), F.max(F.when(F.col("kind") == "claim", F.col("gap"))).alias("longest_gap"),
    ).select("pat_id", F.date_from_unix_date("_a").alias("first_fill"), F.date_from_unix_date("_z").alias("last_fill"),
             F.greatest(F.lit(0), F.col("_z") - F.col("_a") - 1).alias("days_between"),
             "days_without_claim", "days_without_supply", "days_without_both", "longest_gap")
