"""Text column helpers: white space, code tokens, load years and code patterns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's \s covers blanks, tabs, carriage returns and other ASCII white space,
# which plain trim() would leave behind.
_EDGE_WS = r"^\s+|\s+$"
# Characters that have a meaning in Java regular expressions.
_REGEX_META = r"([\\.\[\]{}()*+?^$|\-])"


def strip_ws(col: Column | str) -> Column:
    """Remove white space of any kind (tabs included) at both ends."""
    return F.regexp_replace(_col(col), _EDGE_WS, "")


def strip_quotes_ws(col: Column | str) -> Column:
    """Remove white space and single or double quotes at both ends of a token."""
    return F.regexp_replace(_col(col), r"^[\s'\"]+|[\s'\"]+$", "")


def blank_to_null(col: Column | str) -> Column:
    """Empty text becomes null; other values are kept exactly."""
    c = _col(col)
    return F.when(c != "", c)


def load_year(path: Column | str) -> Column:
    """The four digits after ``claims_`` in a claim part path, as an int."""
    year = F.regexp_extract(_col(path), r"claims_(\d{4})", 1)
    return F.when(year != "", year.cast("int"))


def header_year(path: Column | str) -> Column:
    """The year in a ``header_claims_{year}`` file name, as an int."""
    year = F.regexp_extract(_col(path), r"header_claims_(\d{4})", 1)
    return F.when(year != "", year.cast("int"))


def code_pattern(code: Column | str) -> Column:
    """Anchored Java regex of a listed code: each X or x stands for one digit.

    Every other character is taken literally; regex metacharacters are escaped.
    """
    escaped = F.regexp_replace(_col(code), _REGEX_META, r"\\$1")
    return F.concat(F.lit("^"), F.regexp_replace(escaped, "[Xx]", "[0-9]"), F.lit("$"))


def code_pattern_text(code: str) -> str:
    """The same pattern as :func:`code_pattern`, built for one code on the driver."""
    out = []
    for ch in code:
        if ch in "Xx":
            out.append("[0-9]")
        elif ch in "\\.[]{}()*+?^$|-":
            out.append("\\" + ch)
        else:
            out.append(ch)
    return "^" + "".join(out) + "$"


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
