"""How outcomes come about: outcome-free time after a first fill, and codes that come before."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dosewise.functions.dates import iso_date
from dosewise.functions.text import strip_ws
from dosewise.operators.cohorts import dose_band

# Claims start in 2006; who has a first fill before this day may have been treated before.
NEW_PATIENTS_FROM = dt.date(2007, 1, 1)

CODE_FIELDS = {
    "diagnosis": ("diag1", "diag2", "diag3", "diag4", "diag5"),
    "procedure": ("proc1", "proc2"),
    "drug": ("ndc",),
}
CODE_DAYS = 365


def outcome_curve(doses: DataFrame, events: DataFrame, claims: DataFrame,
                  new_from: dt.date = NEW_PATIENTS_FROM) -> DataFrame:
    """Kaplan-Meier curve of the outcome-free share by band of the starting dose.

    Patients are followed from their first fill to their first outcome event, or to their
    last claim of any kind. Those who start before ``new_from`` or have an outcome by then
    are left out. One row per band and day after the start on which an outcome occurs.
    """
    per_day = (doses.select("pat_id", iso_date("to_dt").alias("d"), "MME")
               .where(F.col("pat_id").isNotNull() & F.col("d").isNotNull())
               .groupBy("pat_id", "d").agg(F.max("MME").alias("dose")))
    starts = per_day.groupBy("pat_id").agg(F.min("d").alias("start"), F.min_by("dose", "d").alias("dose"))
    first = events.groupBy("pat_id").agg(F.min("service_date").alias("outcome"))
    seen = claims.groupBy("pat_id").agg(F.max(iso_date("from_dt")).alias("seen"))
    followed = (starts.where(F.col("start") >= F.lit(new_from)).join(first, "pat_id", "left").join(seen, "pat_id", "left")
                .where(F.col("outcome").isNull() | (F.col("outcome") > F.col("start"))))
    end = F.coalesce("outcome", F.greatest("seen", "start"))
    leaving = (followed.groupBy(dose_band(F.col("dose")).alias("band"), F.datediff(end, "start").alias("day"))
               .agg(F.count(F.lit(1)).alias("left"), F.count("outcome").alias("outcomes")))
    # From here on there is one row per band and day, however many patients there are.
    order = Window.partitionBy("band").orderBy("day")
    at_risk = F.sum("left").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    steps = leaving.withColumn("at_risk", at_risk).where(F.col("outcomes") > 0)
    share = F.product(1 - F.col("outcomes") / F.col("at_risk")).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return steps.select("band", "day", "at_risk", "outcomes", share.alias("outcome_free"))


def codes_before_outcome(panel: DataFrame, claims: DataFrame) -> DataFrame:
    """For each code on the claims of the year before an index date, how often the outcome
    follows with and without it.

    ``panel(pat_id, index_date, oud_label)`` has its index dates on 31 December, so a claim
    counts for one index date at most. Codes are compared stripped and in upper case.
    """
    codes = [F.struct(F.lit(kind).alias("kind"), F.upper(strip_ws(field)).alias("code"))
             for kind, fields in CODE_FIELDS.items() for field in fields]
    carried = (claims.withColumn("d", iso_date("from_dt")).withColumn("index_date", F.make_date(F.year("d"), F.lit(12), F.lit(31)))
               .where(F.col("d") > F.date_sub("index_date", CODE_DAYS))
               .select("pat_id", "index_date", F.explode(F.array(*codes)).alias("c")).select("pat_id", "index_date", "c.*")
               .where(F.col("code") != "").distinct())
    rows, cases = panel.agg(F.count(F.lit(1)), F.coalesce(F.sum("oud_label"), F.lit(0))).first()
    found = (carried.join(panel.select("pat_id", "index_date", "oud_label"), ["pat_id", "index_date"])
             .groupBy("kind", "code").agg(F.count(F.lit(1)).alias("with_code"), F.sum("oud_label").alias("cases")))
    others = F.lit(rows) - F.col("with_code")
    return (found.withColumn("share_with", F.col("cases") / F.col("with_code"))
            .withColumn("share_without", F.when(others > 0, (F.lit(cases) - F.col("cases")) / others))
            .withColumn("ratio", F.when(F.col("share_without") > 0, F.col("share_with") / F.col("share_without"))))
