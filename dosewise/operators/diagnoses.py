"""Outcome labels from listed diagnosis codes on any claim line.

A listed code ``X`` stands for one digit, so in the default ``digit`` mode a
code such as ``T400X1A`` matches ``T40011A`` but not its own text; ``literal``
compares the code as text and ``either`` accepts both. A claim value is
stripped of white space (tabs included) and upper-cased before matching; listed
codes are used as stored, and dotted values never match. The label means "any
listed event"; callers wanting a narrower outcome filter by category.

The code list is a small lookup file. Each wildcard code is expanded into the codes it
stands for, so a claim value is matched by one look into a hash set, whatever the number of
codes, modes or categories; no claim row leaves the executors.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product, zip_longest

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dosewise.functions.dates import iso_date
from dosewise.functions.text import code_pattern, code_pattern_text, strip_ws

MATCH_MODES = ("digit", "literal", "either")
DIAGNOSIS_FIELDS = ("diag1", "diag2", "diag3", "diag4", "diag5")
EVENT_COLUMNS = ("pat_id", "claimno", "from_dt") + DIAGNOSIS_FIELDS
# A diagnosis code list larger than this is not a code list.
MAX_CODES = 1_000_000
# A code with more wildcards than this is matched by its pattern instead of being expanded.
MAX_WILDCARDS = 4


def diagnosis_code_patterns(diagnosis_codes: DataFrame) -> DataFrame:
    """Each distinct listed code as stored, its anchored pattern and its X count."""
    codes = diagnosis_codes.select("ICD_Code").where(F.col("ICD_Code").isNotNull()).distinct()
    wildcards = F.length("ICD_Code") - F.length(F.regexp_replace("ICD_Code", "[Xx]", ""))
    return codes.select("ICD_Code", code_pattern("ICD_Code").alias("pattern"),
                        wildcards.cast("int").alias("wildcards"))


def normalized(value: Column) -> Column:
    """The form in which a claim value is compared: stripped and upper-cased."""
    return F.upper(strip_ws(value))


@dataclass(frozen=True)
class CodeMatcher:
    """Boolean match of a claim value against a code list in one mode."""

    codes: tuple[str, ...]
    mode: str = "digit"

    def __post_init__(self) -> None:
        if self.mode not in MATCH_MODES:
            raise ValueError(f"mode must be one of {MATCH_MODES}, not {self.mode!r}")

    @classmethod
    def from_table(cls, diagnosis_codes: DataFrame, mode: str = "digit") -> "CodeMatcher":
        return cls(collect_codes(diagnosis_codes), mode)

    def _digit(self, v: Column) -> Column:
        found, wide = expanded(self.codes)
        tests = [v.isin(sorted(found))] if found else []
        if wide:
            tests.append(v.rlike(f"^(?:{'|'.join(code_pattern_text(c)[1:-1] for c in wide)})$"))
        return _any(tests)

    def _literal(self, v: Column) -> Column:
        return v.isin(list(self.codes)) if self.codes else F.lit(False)

    def matches(self, value: Column) -> Column:
        """True when the value is present, not blank, and matches a listed code."""
        v = normalized(value)
        if self.mode == "digit":
            test = self._digit(v)
        elif self.mode == "literal":
            test = self._literal(v)
        else:
            test = self._digit(v) | self._literal(v)
        return F.coalesce(value.isNotNull() & test & (v != ""), F.lit(False))


def expanded(codes: Sequence[str]) -> tuple[set[str], list[str]]:
    """The values that the codes stand for, and the codes with too many wildcards to expand."""
    found, wide = set(), []
    for code in codes:
        parts = re.split("[Xx]", code)
        if len(parts) - 1 > MAX_WILDCARDS:
            wide.append(code)
            continue
        for digits in product("0123456789", repeat=len(parts) - 1):
            found.add("".join(map("".join, zip_longest(parts, digits, fillvalue=""))))
    return found, wide


def collect_codes(diagnosis_codes: DataFrame) -> tuple[str, ...]:
    rows = (diagnosis_codes.select("ICD_Code").where(F.col("ICD_Code").isNotNull()).distinct()
            .limit(MAX_CODES + 1).collect())
    if len(rows) > MAX_CODES:
        raise ValueError("diagnosis code list is too large")
    return tuple(sorted(r["ICD_Code"] for r in rows))


def matched_values(matcher: CodeMatcher, fields: Sequence[str] = DIAGNOSIS_FIELDS) -> Column:
    """Matching values among the diagnosis fields in column order, stripped but
    keeping case and repeats."""
    return F.array_compact(F.array(*[
        F.when(matcher.matches(F.col(f)), strip_ws(F.col(f))) for f in fields]))


def diagnosis_events(parsed_rows: DataFrame, matcher: CodeMatcher) -> DataFrame:
    """Claim lines (any kind) with at least one matching diagnosis field."""
    rows = parsed_rows.where(F.col("pat_id").isNotNull())
    tagged = rows.select("claim_year", "pat_id", "claimno",
                         iso_date("from_dt").alias("service_date"),
                         matched_values(matcher).alias("matched"))
    return tagged.where(F.size("matched") > 0)


def diagnosed_patients(events: DataFrame, label_years: Sequence[int] | None = None) -> DataFrame:
    """One row per patient with an event in the label years: the earliest event.

    Earliest by service date (unknown dates last), ties broken by the smallest
    joined code text. Partial aggregation keeps this one pass, whatever the
    number of events of a patient.
    """
    if label_years:
        events = events.where(F.col("claim_year").isin(list(label_years)))
    text = F.array_join("matched", "|")
    order = F.struct(F.col("service_date").isNull().alias("k0"), F.col("service_date").alias("k1"),
                     text.alias("k2"))
    first = events.groupBy("pat_id").agg(F.min(order).alias("e"))
    return first.select("pat_id", F.col("e.k2").alias("matched_icd_codes"),
                        F.col("e.k1").alias("service_date"), F.lit(1).alias("oud_label"))


def attach_labels(features: DataFrame, diagnosed: DataFrame) -> DataFrame:
    """Every feature row with ``oud_label`` 1 for diagnosed patients, else 0, and
    the earliest event's codes and date (null for controls)."""
    d = diagnosed.select("pat_id", F.col("oud_label").alias("_label"),
                         F.col("matched_icd_codes").alias("oud_icd_codes"),
                         F.col("service_date").alias("first_oud_date"))
    joined = features.join(d, "pat_id", "left")
    return joined.select(*features.columns,
                         F.coalesce("_label", F.lit(0)).cast("int").alias("oud_label"),
                         "oud_icd_codes", "first_oud_date")


def _listed_values(rows: DataFrame, codes: Sequence[str]) -> DataFrame:
    """(line, pat_id, value) of the few claim values that match a code in any mode, from one scan."""
    either = CodeMatcher(tuple(codes), "either")
    values = F.filter(F.array(*DIAGNOSIS_FIELDS), lambda v: either.matches(v))
    found = rows.select("pat_id", values.alias("values")).where(F.size("values") > 0)
    return found.select(F.monotonically_increasing_id().alias("line"), "pat_id", F.explode("values").alias("value"))


def code_match_modes(parsed_rows: DataFrame, codes: Sequence[str]) -> DataFrame:
    """Lines, patients and distinct values found by each match mode, in one scan."""
    values = _listed_values(parsed_rows.where(F.col("pat_id").isNotNull()), codes)
    modes = [F.when(CodeMatcher(tuple(codes), m).matches(F.col("value")), F.lit(m)) for m in MATCH_MODES]
    counts = (values.select("line", "pat_id", normalized(F.col("value")).alias("value"), F.explode(F.array_compact(F.array(*modes))).alias("mode"))
              .groupBy("mode").agg(F.count_distinct("line").alias("lines"), F.count_distinct("pat_id").alias("patients"),
                                   F.count_distinct("value").alias("values")))
    names = parsed_rows.sparkSession.createDataFrame([(m,) for m in MATCH_MODES], "mode string")
    return names.join(counts, "mode", "left").fillna(0)


def events_by_category(parsed_rows: DataFrame, diagnosis_codes: DataFrame) -> DataFrame:
    """Lines and patients with at least one value of each code category (digit mode)."""
    codes = diagnosis_codes.where("ICD_Code IS NOT NULL AND Category IS NOT NULL").select("Category", "ICD_Code").distinct()
    values = _listed_values(parsed_rows, collect_codes(diagnosis_codes)).withColumn("value", normalized(F.col("value")))
    # Few distinct values are listed; each is matched with the codes' patterns once.
    categories = (values.select("value").distinct().join(F.broadcast(codes), F.rlike("value", code_pattern("ICD_Code")))
                  .select("value", "Category").distinct())
    counts = (values.join(categories, "value").groupBy("Category")
              .agg(F.count_distinct("line").alias("lines"), F.count_distinct("pat_id").alias("patients")))
    return codes.select("Category").distinct().join(counts, "Category", "left").fillna(0, ["lines", "patients"])


def _any(tests: list[Column]) -> Column:
    if not tests:
        return F.lit(False)
    out = tests[0]
    for t in tests[1:]:
        out = out | t
    return out
