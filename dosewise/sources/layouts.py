"""Field layouts of the raw claim exports, one per load year.

Each load year's header file names the pipe-delimited fields by position. A year
without a header file uses the fallback layout below. The layout table is tiny
(one row per year and field), so it becomes one array of field positions per layout.
Every claim line looks its array up once and is parsed in a single pass, with no join.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dosewise.functions.text import header_year, load_year, strip_ws

# Field names, in order, of claim parts whose year has no header file.
FALLBACK_LAYOUT: tuple[str, ...] = (
    "pat_id", "claimno", "linenum", "rectype", "tos_flag", "pos", "conf_num", "patstat",
    "billtype", "ndc", "from_dt", "to_dt", "diag1", "diag2", "diag3", "diag4", "diag5",
    "proc1", "proc2", "dayssup", "qty", "copay", "pay_typ", "prscbr_id", "prscbr_gender",
    "prscbr_yob", "prscbr_zip3", "specialty", "pharm_blk", "pharm_zip3",
)

# A header table larger than this is not a header table.
MAX_LAYOUT_ROWS = 100_000


def header_layout_rows(claim_headers: DataFrame) -> DataFrame:
    """``(claim_year, position, name)`` from the first line of every header file.

    Names are split on ``|`` and stripped of white space, carriage returns
    included; later lines (such as a line of type names) are ignored. When two
    files name the same year, the one with the smallest file name wins.
    """
    first_line = F.element_at(F.split(F.col("header_text"), "\n", -1), 1)
    per_file = claim_headers.select(
        header_year("header_file").alias("claim_year"),
        F.col("header_file"),
        F.split(first_line, r"\|", -1).alias("names"),
    ).where(F.col("claim_year").isNotNull())
    chosen = per_file.groupBy("claim_year").agg(
        F.min_by("names", "header_file").alias("names")
    )
    return chosen.select(
        "claim_year",
        F.posexplode("names").alias("position", "name"),
    ).select(
        "claim_year",
        (F.col("position") + 1).cast("int").alias("position"),
        strip_ws("name").alias("name"),
    )


def year_layouts(claim_headers: DataFrame, claim_lines: DataFrame,
                 fallback: tuple[str, ...] = FALLBACK_LAYOUT) -> DataFrame:
    """Layout of every load year found in claim part paths.

    One row per year and 1-based field position; ``from_header`` is false for
    years that take the fallback layout.
    """
    years = (claim_lines.select(load_year("part_file").alias("claim_year"))
             .where(F.col("claim_year").isNotNull()).distinct())
    headers = header_layout_rows(claim_headers)
    with_header = years.join(headers, "claim_year", "inner").withColumn(
        "from_header", F.lit(True))
    header_years = headers.select("claim_year").distinct()
    without = years.join(header_years, "claim_year", "left_anti").select(
        "claim_year",
        F.posexplode(F.array(*[F.lit(n) for n in fallback])).alias("position", "name"),
    ).select(
        "claim_year",
        (F.col("position") + 1).cast("int").alias("position"),
        "name",
        F.lit(False).alias("from_header"),
    )
    return with_header.select("claim_year", "position", "name", "from_header").unionByName(
        without)


@dataclass(frozen=True)
class Layouts:
    """Header layouts by year, plus the fallback for every other year."""

    by_year: dict[int, tuple[str, ...]]
    fallback: tuple[str, ...] = FALLBACK_LAYOUT
    _groups: list[tuple[tuple[str, ...], list[int]]] = field(default_factory=list, repr=False)

    def __post_init__(self) -> None:
        grouped: dict[tuple[str, ...], list[int]] = {}
        for year in sorted(self.by_year):
            grouped.setdefault(self.by_year[year], []).append(year)
        self._groups.extend(grouped.items())

    @classmethod
    def from_headers(cls, claim_headers: DataFrame,
                     fallback: tuple[str, ...] = FALLBACK_LAYOUT) -> "Layouts":
        rows = header_layout_rows(claim_headers).limit(MAX_LAYOUT_ROWS + 1).collect()
        if len(rows) > MAX_LAYOUT_ROWS:
            raise ValueError("header table is too large to be a set of layouts")
        by_year: dict[int, list[tuple[int, str]]] = {}
        for r in rows:
            by_year.setdefault(r["claim_year"], []).append((r["position"], r["name"]))
        layouts = {y: tuple(n for _, n in sorted(v)) for y, v in by_year.items()}
        return cls(by_year=layouts, fallback=tuple(fallback))

    def header_years(self) -> list[int]:
        return sorted(self.by_year)

    def names(self) -> list[str]:
        """Union of all layouts by name: fallback order first, then new names in
        order of first appearance by year."""
        out = list(self.fallback)
        for year in sorted(self.by_year):
            for name in self.by_year[year]:
                if name not in out:
                    out.append(name)
        return out

    def width(self, year: Column) -> Column:
        """Expected field count of a line of the given load year."""
        expr = None
        for layout, years in self._groups:
            cond = year.isin(years)
            expr = F.when(cond, F.lit(len(layout))) if expr is None else expr.when(
                cond, F.lit(len(layout)))
        fb = F.lit(len(self.fallback))
        return fb if expr is None else expr.otherwise(fb)

    def positions(self, names: Sequence[str], year: Column) -> Column:
        """Where the line's own year layout has each of ``names``: an array of indexes from 0,
        null for a name that the layout lacks. It is chosen once per line."""
        def places(layout: tuple[str, ...]) -> Column:
            return F.array(*[F.lit(layout.index(n) if n in layout else None).cast("int") for n in names])

        chosen = places(self.fallback)
        for layout, years in self._groups:
            chosen = F.when(year.isin(years), places(layout)).otherwise(chosen)
        return chosen
