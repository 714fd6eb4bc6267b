"""Course of treatment: gaps in the record, overlapping prescribers, and what precedes outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dosewise.operators import outcomes, spans
from dosewise.plans.feature_job import feature_job
from dosewise.plans.label_job import diagnosis_events_table
from dosewise.plans.risk_job import yearly_risk_panel
from dosewise.sources.claims import parse_claims
from dosewise.sources.layouts import Layouts
from dosewise.sources.tables import ClaimSources


def all_claims(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    """The named fields of every accepted claim line, medical claims included."""
    sources = ClaimSources(spark, data_dir)
    return parse_claims(sources.claim_lines, Layouts.from_headers(sources.claim_headers), columns).rows


def claim_gaps_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days without claims or supply between each patient's first and last fill."""
    return spans.claim_gaps(feature_job(spark, data_dir).doses, all_claims(spark, data_dir, ["pat_id", "from_dt", "to_dt"]))


def prescriber_overlap_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of prescribers who supply the same patients at the same time."""
    return spans.prescriber_overlap(feature_job(spark, data_dir).doses)


def outcome_curve_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome-free share of new patients over time, by starting dose."""
    return outcomes.outcome_curve(feature_job(spark, data_dir).doses, diagnosis_events_table(spark, data_dir),
                                  all_claims(spark, data_dir, ["pat_id", "from_dt"]))


def codes_before_outcome_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of the year before an index date, with the outcome's share with and without them."""
    fields = [f for names in outcomes.CODE_FIELDS.values() for f in names]
    return outcomes.codes_before_outcome(yearly_risk_panel(spark, data_dir),
                                         all_claims(spark, data_dir, ["pat_id", "from_dt", *fields]))
