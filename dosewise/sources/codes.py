"""Code lists: opioid drug codes, outcome diagnosis codes and the missing-code ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosewise.functions.text import strip_quotes_ws, strip_ws


def opioid_code_list(ndc_code_file: DataFrame) -> DataFrame:
    """Distinct opioid drug codes from the code list file.

    Lines are split on commas; each token loses white space and quote marks at
    both ends; empty tokens go. Codes stay text, leading zeros included.
    """
    tokens = ndc_code_file.select(F.explode(F.split(F.col("text"), ",", -1)).alias("tok"))
    return (tokens.select(strip_quotes_ws("tok").alias("ndc"))
            .where(F.col("ndc") != "").distinct())


def ledger_codes(ledger_lines: DataFrame) -> DataFrame:
    """Codes of the missing-code ledger, one per line.

    Lines are stripped and empty ones dropped. An all-digit code shorter than 11
    characters lost its leading zeros on an earlier write and is padded back.
    """
    code = strip_ws("line")
    cleaned = ledger_lines.select(code.alias("ndc")).where(F.col("ndc") != "")
    padded = F.when(
        F.col("ndc").rlike(r"^[0-9]+$") & (F.length("ndc") < 11), F.lpad("ndc", 11, "0")
    ).otherwise(F.col("ndc"))
    return cleaned.select(padded.alias("ndc")).distinct()
