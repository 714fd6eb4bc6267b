"""Deep forests: splits by hand, and the same trees however the rows are stored."""

from __future__ import annotations

import numpy as np
import pytest
from dosewise.operators.features import FEATURES
from dosewise.plans import model_suites


def _noisy(spark, n=600):
    rng = np.random.default_rng(5)
    rows = [(f"p{i}", int(i % 3 == 0), *map(float, rng.random(len(FEATURES)) + (i % 3 == 0) * 0.3)) for i in range(n)]
    return spark.createDataFrame(rows, "pat_id string, oud_label int, " + ", ".join(f"{c} double" for c in FEATURES))


def test_plain_forest_does_not_depend_on_partitions(spark):
    rows = model_suites.split_rows(_noisy(spark))
    first, second = (dict(model_suites.forest_plain(r)[0].select("pat_id", "score").collect())
                     for r in (rows.coalesce(1), rows.repartition(7, "MME_last_365_days")))
    assert len(first) == 120 and first == second
