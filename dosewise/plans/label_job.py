"""Labeling job: patient features plus a 0/1 outcome from listed diagnosis codes.

Every parsed claim line counts, not only opioid fills, so the scan extracts only
the patient, claim, date and diagnosis fields. Labels can come from any set of
load years. Taking them from years other than the feature years means the
outcome may precede its predictors; the default uses every load year.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from dosewise.operators import cohorts, profile
from dosewise.operators.diagnoses import (
    EVENT_COLUMNS, CodeMatcher, attach_labels, code_match_modes, collect_codes,
    diagnosed_patients, diagnosis_code_patterns, diagnosis_events, events_by_category,
)
from dosewise.operators.features import label_windows
from dosewise.plans.feature_job import feature_job
from dosewise.session import input_state, job_folder, table_states
from dosewise.sources.claims import parse_claims
from dosewise.sources.layouts import Layouts
from dosewise.sources.stages import Stage, StageStore
from dosewise.sources.tables import ClaimSources

log = logging.getLogger(__name__)

LABEL_YEARS = tuple(range(2006, 2023))
SAMPLE_ROWS = 1000


def event_claims(sources: ClaimSources) -> DataFrame:
    """Accepted claim lines with just the fields the events need."""
    layouts = Layouts.from_headers(sources.claim_headers)
    return parse_claims(sources.claim_lines, layouts, columns=list(EVENT_COLUMNS)).rows


@dataclass(frozen=True)
class LabelJobResult:
    """The stored stages of one run."""

    store: StageStore

    def path(self, name: str) -> str:
        return self.store.done[name].path

    def read(self, name: str) -> DataFrame:
        return self.store.read(name)


def stored_events(spark: SparkSession, data_dir: str, mode: str = "digit") -> tuple[StageStore, Stage]:
    """The diagnosis events of all claims, found once for every job that needs them."""
    sources, states = ClaimSources(spark, data_dir), table_states(spark, data_dir)
    store = StageStore(spark, job_folder(spark, "labels", data_dir))
    made_from = [mode, *(f"{name} {states.get(name)}" for name in ("claim_lines", "claim_headers", "diagnosis_codes"))]
    return store, store.run("diagnosis_events", made_from, lambda: diagnosis_events(
        event_claims(sources), CodeMatcher.from_table(sources.diagnosis_codes, mode)))


def run_label_job(spark: SparkSession, data_dir: str, label_years: Sequence[int] = LABEL_YEARS, mode: str = "digit",
                  sample_rows: int = SAMPLE_ROWS, seed: int = 42) -> LabelJobResult:
    """Store diagnosed patients, the labeled table, its reports, a sample and checks."""
    features = feature_job(spark, data_dir).store
    store, events = stored_events(spark, data_dir, mode)
    years = sorted(set(label_years))
    patients = store.run("diagnosed_patients", [events, f"years {years}"],
                         lambda: diagnosed_patients(store.read("diagnosis_events"), years))
    labeled = store.run("labeled", [patients, features.done["patient_features"]],
                        lambda: attach_labels(features.read("patient_features"), store.read("diagnosed_patients")))
    for name, report in (("class_balance", profile.class_balance), ("means_by_label", profile.means_by_label),
                         ("missing_report", profile.missing_report), ("validation", profile.validate_dataset)):
        store.run(name, [labeled], lambda: report(store.read("labeled")))
    store.run("sample", [labeled, f"{sample_rows} {seed}"],
              lambda: cohorts.prevalence_sample(store.read("labeled"), sample_rows, seed))
    profile.assert_valid(store.read("validation"))
    return LabelJobResult(store)


_RUNS: dict[tuple, LabelJobResult] = {}


def label_job(spark: SparkSession, data_dir: str, label_years: Sequence[int] = LABEL_YEARS) -> LabelJobResult:
    """The label job's tables for ``data_dir``. What any session has stored for this state of
    the input files and choice of label years is reused."""
    key = (spark.sparkContext.applicationId, data_dir, input_state(spark, data_dir), tuple(sorted(set(label_years))))
    if key not in _RUNS:
        _RUNS[key] = run_label_job(spark, data_dir, label_years)
    return _RUNS[key]


# Query entry points: each takes a session and the folder of input tables.

def labeled_dataset_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patient features with ``oud_label``, ``oud_icd_codes`` and ``first_oud_date``."""
    return label_job(spark, data_dir).read("labeled")


def diagnosed_patients_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_job(spark, data_dir).read("diagnosed_patients")


def validation_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_job(spark, data_dir).read("validation")


def label_window_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position of each first outcome; patients per position are logged."""
    windows = label_windows(label_job(spark, data_dir).read("labeled"))
    for row in windows.groupBy("position").count().orderBy("position").collect():
        log.info("first outcomes %s: %d patients", row["position"], row["count"])
    return windows


def demographic_report_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whom the labeled dataset represents, by sex and age group."""
    return cohorts.demographic_report(label_job(spark, data_dir).read("labeled"),
                                      ClaimSources(spark, data_dir).table("patients"))


def diagnosis_patterns_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnosis_code_patterns(ClaimSources(spark, data_dir).diagnosis_codes)


def diagnosis_events_table(spark: SparkSession, data_dir: str, mode: str = "digit") -> DataFrame:
    return stored_events(spark, data_dir, mode)[0].read("diagnosis_events")


def match_modes_table(spark: SparkSession, data_dir: str) -> DataFrame:
    sources = ClaimSources(spark, data_dir)
    return code_match_modes(event_claims(sources), collect_codes(sources.diagnosis_codes))


def category_events_table(spark: SparkSession, data_dir: str) -> DataFrame:
    sources = ClaimSources(spark, data_dir)
    return events_by_category(event_claims(sources), sources.diagnosis_codes)
