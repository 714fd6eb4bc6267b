"""Date helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE = "yyyy-MM-dd"


def iso_date(col: Column | str) -> Column:
    """Strict ``YYYY-MM-DD`` text to a date; anything else (``2014-02-30``,
    ``20140307``, ``NA``, blanks) becomes null instead of failing the job."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_to_date(c, ISO_DATE)
