"""Guarded arithmetic and metric formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def four_decimals(col: Column) -> Column:
    """Text form of a metric with four decimals."""
    return F.when(col.isNotNull(), F.format_string("%.4f", col))


def mean_std_text(mean: Column, std: Column) -> Column:
    """``mean (±std)`` text of a cross-validated metric, four decimals each."""
    return F.when(
        mean.isNotNull(), F.format_string("%.4f (±%.4f)", mean, F.coalesce(std, F.lit(0.0)))
    )


def is_whole(col: Column) -> Column:
    """True for a number without a fractional part."""
    return F.floor(col) == col
