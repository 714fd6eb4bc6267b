"""Feature job: raw claim lines to one row of look-back features per patient.

Stages, each stored once so that the next reads a table rather than a long lineage. Later
sessions take what is stored, and a killed run goes on where it stopped (``sources/stages``):

1. scan the claim parts with each load year's layout, in one pass that stores
   both the opioid fills (per load year) and the quarantined wrong-width lines;
2. deduplicate fills per year, join drug strengths and compute MME (per year),
   and update the ledger of codes missing from the strength table;
3. combine all years into the doses table;
4. combine the doses per patient and day, and per patient, prescriber and year, in
   buckets by patient, so that no later step shuffles them by patient again;
5. dose and prescriber features, their merge, a copy with placeholder labels
   and a report of the patients the merge drops.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dosewise.functions.text import load_year
from dosewise.operators import doses as dose_ops
from dosewise.operators import features as feature_ops
from dosewise.operators.episodes import opioid_episodes
from dosewise.operators.joins import broadcast_if_small
from dosewise.operators.profile import describe_columns_by_year
from dosewise.session import in_parallel, input_state, job_folder, table_states
from dosewise.sources.claims import LEAD_COLUMNS, is_claim_part, parse_claims, part_inventory
from dosewise.sources.codes import ledger_codes, opioid_code_list
from dosewise.sources.layouts import Layouts, year_layouts
from dosewise.sources.stages import Stage, StageStore
from dosewise.sources.tables import Buckets, ClaimSources, VersionedTable, append_new_keys, read_if_exists

log = logging.getLogger(__name__)

STAGE_OPIOID = "opioid_fill"
STAGE_REJECTED = "rejected"
DESCRIBED_DOSE_COLUMNS = ("dayssup", "numerator_value", "mme_conversion_factor", "MME")


@dataclass(frozen=True)
class FeatureJobResult:
    """The stored stages of one run."""

    store: StageStore
    ledger_root: str

    def read(self, name: str) -> DataFrame:
        return self.store.read(name)

    @property
    def opioid_fills(self) -> DataFrame:
        """Stage one: opioid fills in parsed-column order, read per load year."""
        stage = self.read("claims_stage").where(F.col("kind") == STAGE_OPIOID)
        rest = [c for c in stage.columns if c not in
                ("kind", "line", "field_count", "expected_count", *LEAD_COLUMNS)]
        return stage.select(*LEAD_COLUMNS, *rest)

    @property
    def quarantine(self) -> DataFrame:
        stage = self.read("claims_stage").where(F.col("kind") == STAGE_REJECTED)
        return stage.select("claim_year", "part_file", "line", "field_count", "expected_count")

    @property
    def converted(self) -> DataFrame:
        """Stage two: converted fills, stored per load year."""
        stored = self.read("converted")
        rest = [c for c in stored.columns if c not in dose_ops.CONVERTED_COLUMNS]
        return stored.select(*dose_ops.CONVERTED_COLUMNS, *rest)

    @property
    def doses(self) -> DataFrame:
        return self.read("doses")

    @property
    def ledger(self) -> DataFrame:
        return VersionedTable(self.store.spark, self.ledger_root).read()


def stage_claims(sources: ClaimSources, layouts: Layouts, years: list[int] | None = None) -> DataFrame:
    """One scan of the claim parts, tagged as opioid fills or rejected lines.

    Accepted lines with a listed opioid code keep their named fields; rejected
    lines keep the raw line and field counts. Other accepted lines are not kept.
    """
    lines = sources.claim_lines
    if years:
        lines = lines.where(load_year("part_file").isin(list(years)))
    parsed = parse_claims(lines, layouts)
    codes = broadcast_if_small(
        opioid_code_list(sources.ndc_code_file).withColumn("_opioid", F.lit(True)))
    tagged = parsed.lines.withColumn("ndc", parsed.field("ndc")).join(codes, "ndc", "left").drop("ndc")
    kind = (F.when(~F.col("accepted"), F.lit(STAGE_REJECTED))
            .when(F.col("_opioid"), F.lit(STAGE_OPIOID)))
    # Only the lines that are kept get all their named columns, and rejected ones get nulls.
    kept = tagged.withColumn("kind", kind).where(F.col("kind").isNotNull()).withColumns(
        {"line": F.when(~F.col("accepted"), F.col("line")), "_places": F.when(F.col("accepted"), F.col("_places"))})
    return parsed.named(kept, ["kind", "claim_year", "part_file", "line", "field_count", "expected_count"])


def part_file_checks(sources: ClaimSources, quarantine: DataFrame) -> DataFrame:
    """Per claim part: lines, rejected lines, and whether every line was rejected."""
    totals = (sources.claim_lines.where(is_claim_part("part_file"))
              .groupBy("part_file").agg(F.count(F.lit(1)).alias("lines")))
    rejected = quarantine.groupBy("part_file").agg(F.count(F.lit(1)).alias("rejected"))
    return (totals.join(rejected, "part_file", "left")
            .withColumn("rejected", F.coalesce("rejected", F.lit(0)).cast("bigint"))
            .withColumn("all_rejected", F.col("rejected") == F.col("lines")))


def updated_ledger(old_lines: DataFrame, unmatched: DataFrame,
                   stored: DataFrame | None = None) -> DataFrame:
    """Distinct union of old ledger codes, codes that earlier runs ``stored``, and newly
    unmatched codes. ``from_ledger`` tells whether a code is in the old ledger."""
    old = ledger_codes(old_lines).withColumn("old", F.lit(True))
    new = unmatched.select("ndc")
    if stored is not None:
        new = new.unionByName(stored.select("ndc"))
    return (old.unionByName(new.distinct().withColumn("old", F.lit(False))).groupBy("ndc")
            .agg(F.max("old").alias("from_ledger")))


def _stages(result: FeatureJobResult, sources: ClaimSources, years: list[int] | None) -> Iterator[Stage]:
    """Runs the stages one by one. Each names the tables and stages that its rows depend on."""
    store, states = result.store, table_states(sources.spark, sources.data_dir)
    layouts = Layouts.from_headers(sources.claim_headers)

    def state(*names: str) -> list[str]:
        return [f"{name} {states.get(name)}" for name in names]

    claims = store.run("claims_stage", [*state("claim_lines", "claim_headers", "ndc_code_file"), f"years {years}"],
                       lambda: stage_claims(sources, layouts, years), partition_by=["kind", "claim_year"])
    yield claims
    checks = store.run("part_checks", [claims], lambda: part_file_checks(sources, result.quarantine))
    if not checks.reused:
        totals = result.read("part_checks").agg(F.sum("lines"), F.sum("rejected")).first()
        if totals[0] and totals[0] == totals[1]:
            raise RuntimeError("every claim line was rejected: check the year layouts")
    yield checks

    # Rows of a year are brought together, so it has few files; a large year is several tasks.
    converted = store.run("converted", [claims, *state("drug_strengths")], partition_by=["claim_year"],
                          build=lambda: dose_ops.mme_conversion(result.opioid_fills, sources.drug_strengths).hint("rebalance", "claim_year"))
    yield converted
    doses = store.run("doses", [converted], lambda: dose_ops.clean_doses(result.converted))
    yield doses
    by_patient = Buckets.for_session(sources.spark, "pat_id")
    days = store.run("patient_days", [doses], lambda: feature_ops.patient_days(result.doses), buckets=by_patient)
    yield days
    visits = store.run("prescriber_years", [doses], lambda: feature_ops.prescriber_years(result.doses), buckets=by_patient)
    yield visits
    by_dose = store.run("dose_features", [days], buckets=by_patient, build=lambda: feature_ops.dose_windows(
        feature_ops.counted_days(result.read("patient_days"))).select(*feature_ops.DOSE_FEATURE_COLUMNS))
    yield by_dose
    by_prescriber = store.run("prescriber_features", [visits], buckets=by_patient, build=lambda: feature_ops.prescriber_windows(
        result.read("prescriber_years")).select(*feature_ops.PRESCRIBER_FEATURE_COLUMNS))
    yield by_prescriber
    merged = store.run("patient_features", [by_dose, by_prescriber], lambda: feature_ops.merge_patient_features(
        result.read("dose_features"), result.read("prescriber_features")))
    yield merged

    def ledger_rows() -> DataFrame:
        table = VersionedTable(sources.spark, result.ledger_root)
        table.write(updated_ledger(sources.unmatched_ndc_ledger, result.read("unmatched_codes"), table.read()))
        return table.read()

    def ledger() -> list[Stage]:
        unmatched = store.run("unmatched_codes", [claims, *state("drug_strengths")],
                              lambda: dose_ops.unmatched_codes(result.opioid_fills, sources.drug_strengths))
        return [unmatched, store.run("code_ledger", [unmatched, *state("unmatched_ndc_ledger"), result.ledger_root], ledger_rows)]

    # The rest reads only what is stored by now, so it runs side by side.
    for stages in in_parallel([
        lambda: [store.run("placeholder_labeled", [merged],
                           lambda: feature_ops.with_placeholder_labels(result.read("patient_features")))],
        lambda: [store.run("merge_report", [merged], lambda: feature_ops.feature_merge_report(
            *map(result.read, ("dose_features", "prescriber_features", "patient_features"))))],
        lambda: [store.run("converted_profile", [converted],
                           lambda: describe_columns_by_year(result.converted, DESCRIBED_DOSE_COLUMNS))],
        ledger,
    ]):
        yield from stages


def run_feature_job(spark: SparkSession, sources: ClaimSources, out_dir: str, years: list[int] | None = None,
                    ledger_dir: str | None = None, last: str | None = None) -> FeatureJobResult:
    """Every stage of the feature job, up to ``last`` if given, stored under ``out_dir``.

    Stages that an earlier run finished from the same input are taken as they are. The
    ledger of unmatched codes grows from run to run; runs share it if they name the same
    ``ledger_dir``. With ``years``, only claims of these load years count, and the tables are
    kept apart from those of other choices.
    """
    root = out_dir.rstrip("/")
    result = FeatureJobResult(StageStore(spark, root), ledger_dir or f"{root}/ledger")
    for stage in _stages(result, sources, years):
        if stage.name == last:
            break
    return result


_RUNS: dict[tuple, FeatureJobResult] = {}


def feature_job(spark: SparkSession, data_dir: str, last: str | None = None) -> FeatureJobResult:
    """The feature job's tables for ``data_dir``, up to the stage ``last`` if given. What any session
    has stored for this state of the input files is reused."""
    key = (spark.sparkContext.applicationId, data_dir, input_state(spark, data_dir), last)
    if key not in _RUNS:
        _RUNS[key] = run_feature_job(spark, ClaimSources(spark, data_dir), job_folder(spark, "features", data_dir),
                                     ledger_dir=job_folder(spark, "code_ledger", data_dir), last=last)
    return _RUNS[key]


# Query entry points: each takes a session and the folder of input tables.

def patient_features_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged dose and prescriber features, one row per patient."""
    return feature_job(spark, data_dir).read("patient_features")


def dose_features_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_job(spark, data_dir).read("dose_features")


def prescriber_features_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_job(spark, data_dir).read("prescriber_features")


def pharmacy_features_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct pharmacies per patient, stored beside the job's other feature tables."""
    result = feature_job(spark, data_dir)
    pharmacies = ClaimSources(spark, data_dir).table("claim_pharmacies")
    result.store.run("pharmacy_features", [result.store.done["doses"], table_states(spark, data_dir)["claim_pharmacies"]],
                     lambda: feature_ops.pharmacy_features(result.doses, pharmacies))
    return result.read("pharmacy_features")


def feature_drift_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_ops.feature_drift(feature_job(spark, data_dir).read("patient_features"))


def placeholder_labeled_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_job(spark, data_dir).read("placeholder_labeled")


def fully_rejected_files_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim parts whose every line had the wrong width, such as truncated exports."""
    return feature_job(spark, data_dir).read("part_checks").where("all_rejected")


def quarantine_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_job(spark, data_dir).quarantine


def merge_report_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_job(spark, data_dir).read("merge_report")


def opioid_fills_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_job(spark, data_dir, last="part_checks").opioid_fills


def converted_fills_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Converted fills: claim keys, strength, factor and MME."""
    return feature_job(spark, data_dir).converted.select(*dose_ops.CONVERTED_COLUMNS)


def doses_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The doses table: converted fills with daily MME."""
    return feature_job(spark, data_dir).doses.select(*dose_ops.DOSE_COLUMNS)


def unmatched_codes_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_job(spark, data_dir).read("unmatched_codes")


def code_ledger_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_job(spark, data_dir).ledger


def parsed_claims_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every accepted claim part line as named string columns.

    Rejected lines are stored beside the job's other tables, files whose every line is
    rejected are logged, and input without any accepted line is an error.
    """
    sources = ClaimSources(spark, data_dir)
    layouts = Layouts.from_headers(sources.claim_headers)
    store, states = StageStore(spark, job_folder(spark, "parsed", data_dir)), table_states(spark, data_dir)
    rejected = store.run("quarantine", [states["claim_lines"], states["claim_headers"]],
                         lambda: parse_claims(sources.claim_lines, layouts, columns=["pat_id"]).rejected)
    checks = store.run("part_checks", [rejected], lambda: part_file_checks(sources, store.read("quarantine")))
    totals = store.read("part_checks").agg(F.sum("lines"), F.sum("rejected"), F.count_if("all_rejected")).first()
    if totals[0] and totals[0] == totals[1]:
        raise RuntimeError("every claim line was rejected: check the year layouts")
    if totals[2]:
        log.warning("%d claim files have no usable line; see %s", totals[2], checks.path)
    return parse_claims(sources.claim_lines, layouts).rows


def year_layout_table(spark: SparkSession, data_dir: str) -> DataFrame:
    sources = ClaimSources(spark, data_dir)
    return year_layouts(sources.claim_headers, sources.claim_lines)


def part_inventory_table(spark: SparkSession, data_dir: str) -> DataFrame:
    sources = ClaimSources(spark, data_dir)
    return part_inventory(sources.claim_lines, Layouts.from_headers(sources.claim_headers))


def opioid_code_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return opioid_code_list(ClaimSources(spark, data_dir).ndc_code_file)


def resume_features(spark: SparkSession, doses: DataFrame, path: str,
                    build: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Patient features that resume after a stop, such as ``dose_features`` as ``build``.

    Only the doses of patients not yet stored at ``path`` are read into features, which
    are appended; stored patients keep their stored values, and a rerun appends nothing.
    """
    stored = read_if_exists(spark, path)
    if stored is not None:
        doses = doses.join(stored.select("pat_id"), "pat_id", "left_anti")
    return append_new_keys(spark, build(doses), path, "pat_id")


def refresh_patient_features(table: VersionedTable, doses: DataFrame, new_years: Sequence[int]) -> DataFrame:
    """Bring stored patient features up to date with newly loaded years and say what changed.

    Only patients with a dose in ``new_years`` are computed again, from all their doses.
    The result becomes a new version of ``table``; all other rows are carried over.
    """
    stored = table.read()
    touched = doses.where(F.col("claim_year").isin(list(new_years))).select("pat_id").distinct()
    theirs = doses.join(touched, "pat_id", "left_semi")
    fresh = feature_ops.merge_patient_features(feature_ops.dose_features(theirs),
                                               feature_ops.prescriber_features(theirs))
    table.write(stored.join(touched, "pat_id", "left_anti").unionByName(fresh))
    return feature_ops.feature_changes(stored, table.read())


def opioid_episodes_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuous treatment episodes per patient."""
    result = feature_job(spark, data_dir)
    return opioid_episodes(result.doses, result.read("patient_days"))
