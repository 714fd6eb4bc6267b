"""Seeded, repeatable row order used by samples, splits and folds.

A row's place is a hash of the seed and its key, so the same seed and data give
the same rows on any partitioning, and Spark never needs to bring rows together
to draw them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_hash(seed: int, *keys: Column | str) -> Column:
    """A 64-bit value that orders rows pseudo-randomly for a given seed."""
    cols = [F.coalesce((F.col(k) if isinstance(k, str) else k).cast("string"), F.lit("\u0000"))
            for k in keys]
    return F.xxhash64(F.lit(int(seed)), *cols)
