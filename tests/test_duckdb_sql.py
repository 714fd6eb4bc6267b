"""Every claim query with DuckDB SQL returns what DuckDB computes from the
same raw tables, on the small tables and on the tables with odd rows."""

from __future__ import annotations

import os

import duckdb
import pytest

from dosewise.plans import course_job, feature_job, label_job, reports, stream_job
from dosewise.plans.sql import oracle_queries
from tests.conftest import as_bag, assert_same_rows

# Query name -> the library function that computes it from an input folder.
QUERIES = {
    "claims_to_patient_features": feature_job.patient_features_table,
    "claims_to_labeled_dataset": label_job.labeled_dataset_table,
    "parse_claims": feature_job.parsed_claims_table,
    "year_layouts": feature_job.year_layout_table,
    "part_inventory": feature_job.part_inventory_table,
    "opioid_code_list": feature_job.opioid_code_table,
    "filter_opioid_claims": feature_job.opioid_fills_table,
    "mme_conversion": feature_job.converted_fills_table,
    "clean_doses": feature_job.doses_table,
    "claim_stream_doses": stream_job.claim_stream_doses,
    "dose_features": feature_job.dose_features_table,
    "prescriber_features": feature_job.prescriber_features_table,
    "unmatched_codes": feature_job.unmatched_codes_table,
    "update_code_ledger": feature_job.code_ledger_table,
    "feature_merge_report": feature_job.merge_report_table,
    "diagnosis_code_patterns": label_job.diagnosis_patterns_table,
    "diagnosis_events": label_job.diagnosis_events_table,
    "diagnosed_patients": label_job.diagnosed_patients_table,
    "placeholder_labeled_features": feature_job.placeholder_labeled_table,
    "describe_dose_columns_by_year": reports.describe_dose_columns,
    "feature_summary": reports.feature_summary,
    "class_balance": reports.class_balance,
    "means_by_label": reports.means_by_label,
    "duplicate_key_count": reports.duplicate_keys,
    "dose_category": reports.dose_category,
    "missing_report": reports.missing_report,
    "correlation_matrix": reports.correlation_matrix,
    "cohort_counts": reports.cohort_counts,
    "feature_histogram": reports.feature_histogram,
    "density_by_label": reports.density_by_label,
    "validate_dataset": label_job.validation_table,
    "events_by_category": label_job.category_events_table,
    "code_match_modes": label_job.match_modes_table,
    "claim_gaps_by_patient": course_job.claim_gaps_table,
    "prescriber_overlap": course_job.prescriber_overlap_table,
    "claims_to_outcome_curve": course_job.outcome_curve_table,
}
SQL = oracle_queries()


def test_every_sql_has_a_query():
    assert set(SQL) <= set(QUERIES)


def _duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{folder}/{name}')")
    return con


@pytest.fixture(scope="module")
def small_db(small_dir):
    return _duckdb(small_dir)


@pytest.fixture(scope="module")
def odd_db(odd_dir):
    return _duckdb(odd_dir)


def _compare(spark, folder, con, name):
    df = QUERIES[name](spark, folder)
    got = as_bag(df.collect())
    result = con.execute(SQL[name])
    want_cols = [d[0] for d in result.description]
    want = as_bag(result.fetchall())
    assert [c.lower() for c in df.columns] == [c.lower() for c in want_cols]
    assert_same_rows(got, want)


@pytest.mark.parametrize("name", sorted(SQL))
def test_small_tables_match_sql(spark, small_dir, small_db, name):
    _compare(spark, small_dir, small_db, name)


@pytest.mark.parametrize("name", sorted(SQL))
def test_odd_tables_match_sql(spark, odd_dir, odd_db, name):
    _compare(spark, odd_dir, odd_db, name)
