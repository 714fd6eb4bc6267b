"""Risk job: a panel of past years to the outcome risk of every current patient."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dosewise.operators import metrics, models
from dosewise.operators.features import FEATURES, counted_days
from dosewise.operators.ranking import stored_ranks
from dosewise.operators.risk_panel import panel_of_days, panel_report
from dosewise.plans.feature_job import feature_job
from dosewise.plans.label_job import diagnosis_events_table
from dosewise.plans.model_suites import fit_balanced_logistic, require_two_classes
from dosewise.session import input_state, job_folder
from dosewise.sources.tables import write_table

log = logging.getLogger(__name__)

PANEL_YEARS = tuple(range(2006, 2022))
CHECK_YEAR = 2021    # earlier index years train the model
SCORED_YEAR = 2022   # its outcomes are not known yet


def _panel(spark: SparkSession, data_dir: str, years: Sequence[int]) -> DataFrame:
    job = feature_job(spark, data_dir)
    return panel_of_days(counted_days(job.read("patient_days")), job.read("prescriber_years"),
                         diagnosis_events_table(spark, data_dir), years)


_PANELS: dict[tuple[str, str], str] = {}


def yearly_risk_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The panel of all index years with a known outcome, built once per session and state
    of the input files. Its figures per year are stored beside it and logged."""
    folder = job_folder(spark, f"risk-{input_state(spark, data_dir)}", data_dir)
    key = (spark.sparkContext.applicationId, folder)
    if key not in _PANELS:
        panel = _panel(spark, data_dir, PANEL_YEARS)
        write_table(panel, f"{folder}/panel")
        write_table(panel_report(spark.read.parquet(f"{folder}/panel")), f"{folder}/panel_report")
        for row in spark.read.parquet(f"{folder}/panel_report").orderBy("index_year").collect():
            log.info("index year %d: %d rows, %d cases", row["index_year"], row["rows"], row["cases"])
        _PANELS[key] = f"{folder}/panel"
    return spark.read.parquet(_PANELS[key])


def score_patients(spark: SparkSession, panel: DataFrame, current: DataFrame, folder: str,
                   check_year: int = CHECK_YEAR) -> DataFrame:
    """Train on the panel's years before ``check_year`` and score the ``current`` patients.

    Everything is fitted on the training years alone. Stored in ``folder`` are the model,
    its preparation, the scores, and for the rows of ``check_year`` the ROC AUC, the average
    precision and the outcome share per tenth of risk. Tenth 1 holds the highest scores.
    """
    split = F.when(F.year("index_date") < check_year, "train").otherwise("check")
    columns = ["pat_id", "most_recent_date", *FEATURES]
    rows = panel.select(*columns, "oud_label", split.alias("split")).unionByName(
        current.select(*columns, F.lit(None).cast("int").alias("oud_label"), F.lit("current").alias("split")))
    write_table(rows, f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    require_two_classes(rows.where("split = 'train'"))
    prepared, model, preparation = fit_balanced_logistic(rows)
    model.write().overwrite().save(f"{folder}/model")
    write_table(preparation, f"{folder}/preparation")

    scored = model.transform(prepared.where("split != 'train'")).select(
        "split", "pat_id", "most_recent_date", "oud_label", models.positive_probability().alias("score"))
    ranked = stored_ranks(scored, ["split"], [F.col("score").desc(), F.col("pat_id")], f"{folder}/sorted")
    tenth = F.ceil(F.col("_rank") * 10 / F.col("_group_rows")).cast("int")
    write_table(ranked.withColumn("risk_tenth", tenth).drop("_rank", "_group_rows"), f"{folder}/ranked")
    ranked = spark.read.parquet(f"{folder}/ranked")

    check = ranked.where("split = 'check'").withColumn("model", F.lit("logistic_balanced"))
    write_table(metrics.ranking_metrics(check), f"{folder}/check_metrics")
    write_table(check.groupBy("risk_tenth").agg(F.count(F.lit(1)).alias("rows"), F.avg("oud_label").alias("outcome_share")),
                f"{folder}/check_tenths")
    for row in spark.read.parquet(f"{folder}/check_metrics").collect():
        log.info("check year %d: %s", check_year, row.asDict())
    write_table(ranked.where("split = 'current'").select("pat_id", "most_recent_date", "score", "risk_tenth"),
                f"{folder}/scores")
    return spark.read.parquet(f"{folder}/scores")


def current_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome risk in the year ahead of every patient with a fill in the latest year."""
    folder = job_folder(spark, f"risk-{input_state(spark, data_dir)}/scoring", data_dir)
    current = _panel(spark, data_dir, [SCORED_YEAR])
    return score_patients(spark, yearly_risk_panel(spark, data_dir), current, folder)
