"""Scan of raw claim lines into named columns, and the inventory of claim files.

A claim line is one physical line of a headerless, pipe-delimited export. Its
load year comes from the ``claims_{year}`` folder in its path, and the year's
layout names its fields. Lines whose field count differs from the layout are
quarantined rather than guessed at.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dosewise.functions.text import load_year
from dosewise.sources.layouts import Layouts

# Parsed columns that come before the named fields.
LEAD_COLUMNS = ("claim_year", "part_file")
# Up to this many fields are taken one by one. The code for more of them would be a method too
# long for Java to compile, so they come through an array.
MAX_SINGLE_FIELDS = 16


def is_claim_part(path: Column | str) -> Column:
    """Claim parts end in ``.csv``; stray copies such as ``*.csv.bak`` do not."""
    c = F.col(path) if isinstance(path, str) else path
    return c.endswith(".csv")


def split_fields(line: Column | str) -> Column:
    c = F.col(line) if isinstance(line, str) else line
    return F.split(c, r"\|", -1)


@dataclass(frozen=True)
class ParsedClaims:
    """Result of one scan: every part line, accepted or rejected, with its split fields.

    ``_fields`` holds the fields in the order of the line, ``_places`` where the named ones are among them.
    """

    scan: DataFrame
    names: tuple[str, ...]

    @property
    def lines(self) -> DataFrame:
        """Filters on parsed fields stay above the inlined row. Otherwise Spark moves them below the
        parse, where each field that they name splits the line again."""
        return self.scan.select(F.inline(F.array(F.struct(*self.scan.columns))))

    def field(self, name: str) -> Column:
        """A named field of ``lines``, null if it is empty."""
        place = F.get("_places", F.lit(self.names.index(name)))
        return F.nullif(F.get("_fields", place), F.lit(""))

    def named(self, lines: DataFrame, lead: Sequence[str]) -> DataFrame:
        """The ``lead`` columns and all named fields of ``lines`` or a part of them."""
        if len(self.names) <= MAX_SINGLE_FIELDS:
            return lines.select(*lead, *[self.field(n).alias(n) for n in self.names])
        values = F.transform("_places", lambda place: F.nullif(F.get("_fields", place), F.lit("")))
        row = F.struct(*lead, values.alias("_values"))
        return lines.select(F.inline(F.array(row))).select(*lead, *[F.get("_values", F.lit(i)).alias(n) for i, n in enumerate(self.names)])

    @property
    def rows(self) -> DataFrame:
        """Accepted lines as named string columns; empty fields are null."""
        # Fields that come through an array are inlined by that step.
        lines = self.lines if len(self.names) <= MAX_SINGLE_FIELDS else self.scan
        return self.named(lines, [*LEAD_COLUMNS, "accepted"]).where("accepted").drop("accepted")

    @property
    def rejected(self) -> DataFrame:
        """Quarantined lines with their field counts."""
        return self.lines.where(~F.col("accepted")).select(
            "claim_year", "part_file", "line", "field_count", "expected_count")


def parse_claims(claim_lines: DataFrame, layouts: Layouts,
                 columns: list[str] | None = None) -> ParsedClaims:
    """Scan claim parts with each load year's own layout.

    ``columns`` limits the named fields. Each line is split once, and a field is taken
    from it only where a later step uses it.
    """
    names = tuple(columns) if columns else tuple(layouts.names())
    parts = claim_lines.where(is_claim_part("part_file"))
    base = parts.select(
        load_year("part_file").alias("claim_year"),
        F.col("part_file"),
        F.col("line"),
        split_fields("line").alias("_fields"),
    )
    year = F.col("claim_year")
    counted = base.select(
        "claim_year", "part_file", "line", "_fields",
        F.size("_fields").alias("field_count"),
        layouts.width(year).alias("expected_count"),
        layouts.positions(names, year).alias("_places"),
    ).withColumn("accepted", F.col("field_count") == F.col("expected_count"))
    return ParsedClaims(scan=counted, names=names)


def part_inventory(claim_lines: DataFrame, layouts: Layouts) -> DataFrame:
    """Lines, bytes and wrong-width lines per raw claim file (stray copies included)."""
    year = load_year("part_file")
    fields = split_fields("line")
    return (claim_lines
            .select("part_file", year.alias("claim_year"),
                    (F.octet_length("line") + 1).alias("_bytes"),
                    (F.size(fields) != layouts.width(year)).alias("_wrong"))
            .groupBy("part_file", "claim_year")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum("_bytes").cast("bigint").alias("bytes"),
                 F.count_if("_wrong").alias("wrong_width"))
            .select("part_file", "claim_year", is_claim_part("part_file").alias("is_part"),
                    "lines", "bytes", "wrong_width"))


def folder_inventory(inventory: DataFrame) -> DataFrame:
    """The file inventory rolled up per load-year folder."""
    return (inventory.groupBy("claim_year")
            .agg(F.count(F.lit(1)).alias("files"),
                 F.count_if("is_part").alias("parts"),
                 F.sum("lines").alias("lines"),
                 F.sum("bytes").alias("bytes"),
                 F.sum(F.when(F.col("is_part"), F.col("wrong_width"))).alias("wrong_width")))


def preview_claims(parsed: ParsedClaims, n: int = 5) -> DataFrame:
    """A few accepted rows of the scan, for a first look at a new export."""
    return parsed.rows.limit(n)
