"""Profiles, cohorts and model-input tables built on the stored job outputs.

Each function takes a session and the folder of input tables, runs (or reuses)
the feature and label jobs, and returns a DataFrame over their stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dosewise.operators import cohorts, prepare, profile
from dosewise.operators.features import FEATURES
from dosewise.plans.feature_job import feature_job
from dosewise.plans.label_job import label_job
from dosewise.sources import claims as claim_sources
from dosewise.sources.layouts import Layouts
from dosewise.sources.tables import ClaimSources

CORRELATED = FEATURES + ("oud_label",)


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_job(spark, data_dir).read("patient_features")


def _labeled(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_job(spark, data_dir).read("labeled")


def _first(df: DataFrame, cols: list[str]) -> DataFrame:
    """Only the listed columns, in that order: the report's own layout."""
    return df.select(*cols)


def describe_dose_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load year statistics of days supply, strength, factor and MME."""
    return feature_job(spark, data_dir).read("converted_profile")


def approx_dose_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.approx_quantiles_by_year(feature_job(spark, data_dir).doses)


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.feature_summary(_features(spark, data_dir))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_job(spark, data_dir).read("class_balance")


def means_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_job(spark, data_dir).read("means_by_label")


def missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_job(spark, data_dir).read("missing_report")


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows beyond the first per key of the feature and labeled tables."""
    features, labeled = _features(spark, data_dir), _labeled(spark, data_dir)
    parts = [("features", "pat_id", features), ("features", "pat_id,most_recent_date", features),
             ("labeled", "pat_id", labeled)]
    out = None
    for table, key, df in parts:
        one = profile.duplicate_key_count(df, key.split(",")).select(
            F.lit(table).alias("table"), F.lit(key).alias("key"), "extra")
        out = one if out is None else out.unionByName(one)
    return out


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.correlation_matrix(_labeled(spark, data_dir), CORRELATED)


def feature_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.feature_histogram(_features(spark, data_dir), FEATURES, 50)


def density_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.density_by_label(_labeled(spark, data_dir), FEATURES, bins=30)


def _banded(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.dose_category(_features(spark, data_dir))


def dose_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return _first(_banded(spark, data_dir), ["pat_id", "MME_last_365_days", "MME_category"])


def random_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return _first(cohorts.random_sample(_features(spark, data_dir), 100, 42), ["pat_id"])


def stratified_dose_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    sample = cohorts.stratified_dose_sample(_banded(spark, data_dir), 25, 42)
    return _first(sample, ["pat_id", "MME_last_365_days", "MME_category"])


def high_risk_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    sample = cohorts.high_risk_cohort(_banded(spark, data_dir), 50, 42)
    return _first(sample, ["pat_id", "MME_120_2_years", "prscbr_last_2_years", "MME_category"])


def pattern_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _first(cohorts.pattern_cohorts(_features(spark, data_dir), 10, 42), ["pattern", "pat_id"])


def cohort_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.cohort_counts(_banded(spark, data_dir))


def prevalence_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return _first(label_job(spark, data_dir).read("sample"), ["pat_id", "oud_label"])


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.select_features(_labeled(spark, data_dir))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return _first(prepare.stratified_split(_labeled(spark, data_dir)), ["pat_id", "oud_label", "split"])


def three_way_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return _first(prepare.three_way_split(_labeled(spark, data_dir)), ["pat_id", "oud_label", "split"])


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    train = prepare.stratified_split(_labeled(spark, data_dir)).where(F.col("split") == "train")
    return _first(prepare.stratified_folds(train), ["pat_id", "oud_label", "fold"])


def _split_features(spark: SparkSession, data_dir: str) -> DataFrame:
    labeled = _labeled(spark, data_dir)
    prepare.present_features(labeled)
    return prepare.stratified_split(labeled).select("pat_id", "oud_label", "split", *FEATURES)


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.impute_median(_split_features(spark, data_dir))[1]


def _imputed(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.impute_median(_split_features(spark, data_dir))[0]


def cap_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.cap_outliers(_imputed(spark, data_dir))[1]


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.standard_scale(_imputed(spark, data_dir))[1]


def robust_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    capped = prepare.cap_outliers(_imputed(spark, data_dir))[0]
    return prepare.robust_scale(capped)[1]


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.class_weights(prepare.stratified_split(_labeled(spark, data_dir)))


def class_balance_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, cases and prevalence in the train and test parts of the 80/20 split,
    to confirm that the split kept the outcome's share."""
    split = prepare.stratified_split(_labeled(spark, data_dir))
    return profile.class_balance_by(split, "split")


def folder_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files, claim parts, lines, bytes and wrong-width part lines per load-year folder."""
    sources = ClaimSources(spark, data_dir)
    inventory = claim_sources.part_inventory(sources.claim_lines,
                                             Layouts.from_headers(sources.claim_headers))
    return claim_sources.folder_inventory(inventory)


def claim_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """A first look at a new export: a few accepted claim lines as named fields."""
    sources = ClaimSources(spark, data_dir)
    parsed = claim_sources.parse_claims(sources.claim_lines,
                                        Layouts.from_headers(sources.claim_headers))
    return claim_sources.preview_claims(parsed, n)
