"""Exact quantiles of columns, whole or per group, without bringing a group to one task."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dosewise.operators.joins import broadcast_if_small

# Half the share of a group's values that is looked at one by one around each quantile.
MARGIN = 0.001


def group_quantiles(df: DataFrame, by: Sequence[str], columns: Sequence[str], shares: Sequence[float]) -> DataFrame:
    """``(by..., column, quantiles)``: interpolated quantiles of each column's non-null values
    per group. Null is a group of its own; a column without values in a group has no row.

    A mergeable sketch cuts each group's values closely below and above every quantile. The
    ranges between the cuts are counted exactly, and only values of the ranges that hold a
    wanted position are put in order. The sketch decides how few these are, never the result.
    """
    keys = [*by, "column"]
    values = (df.select(*by, *[F.col(c).cast("double").alias(c) for c in columns])
              .unpivot(list(by), list(columns), "column", "value").where(F.col("value").isNotNull()))
    edges = _edges(shares)
    cuts = values.groupBy(*keys).agg(F.percentile_approx("value", edges, math.ceil(10 / MARGIN)).alias("_cuts")).checkpoint()
    number = sum((F.col("value") > F.get("_cuts", F.lit(i))).cast("int") for i in range(len(edges)))
    placed = _join_groups(values, cuts, keys).withColumn("_range", number).drop("_cuts")

    # One row per group and range: these windows stay small.
    sizes = placed.groupBy(*keys, "_range").agg(F.count(F.lit(1)).alias("_n"))
    group = Window.partitionBy(*keys)
    upto = F.sum("_n").over(group.orderBy("_range"))
    targets = F.flatten(F.array(*[_positions(i, q, F.col("_total")) for i, q in enumerate(shares)]))
    wanted = (sizes.withColumn("_total", F.sum("_n").over(group)).withColumn("_before", upto - F.col("_n"))
              .withColumn("_targets", F.filter(targets, lambda t: (t["weight"] > 0) & (t["position"] >= F.col("_before"))
                                               & (t["position"] < F.col("_before") + F.col("_n"))))
              .where(F.size("_targets") > 0).select(*keys, "_range", "_before", "_targets").checkpoint())

    near = _join_groups(placed, wanted, [*keys, "_range"]).groupBy(*keys, "_range", "_before", "value").agg(
        F.count(F.lit(1)).alias("_n"), F.first("_targets").alias("_targets"))
    last = F.col("_before") + F.sum("_n").over(Window.partitionBy(*keys, "_range").orderBy("value"))
    hit = F.filter("_targets", lambda t: (t["position"] < F.col("_last")) & (t["position"] >= F.col("_last") - F.col("_n")))
    picked = near.withColumn("_last", last).select(*keys, "value", F.explode(hit).alias("t"))
    return (picked.groupBy(*keys, "t.number").agg(F.sum(F.col("t.weight") * F.col("value")).alias("q"))
            .groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("number", "q"))).alias("_q"))
            .select(*keys, F.col("_q.q").alias("quantiles")))


def _edges(shares: Sequence[float]) -> list[float]:
    """Shares closely below and above every wanted one."""
    return sorted({edge for q in shares for edge in (max(0.0, q - MARGIN), min(1.0, q + MARGIN))})


def _positions(number: int, share: float, total: Column) -> Column:
    """The two neighbouring places, counted from 0, that a quantile lies between, and their weights."""
    place = F.lit(float(share)) * (total - 1)
    below, part = F.floor(place), place - F.floor(place)
    return F.array(*[F.struct(F.lit(number).alias("number"), position.alias("position"), weight.alias("weight"))
                     for position, weight in ((below, 1 - part), (below + 1, part))])


def _join_groups(rows: DataFrame, groups: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``rows`` with the columns of their group, where null keys are equal."""
    renamed = groups.withColumnsRenamed({k: f"_key_{k}" for k in keys})
    same = [F.col(k).eqNullSafe(F.col(f"_key_{k}")) for k in keys]
    return rows.join(broadcast_if_small(renamed), same).drop(*[f"_key_{k}" for k in keys])


def exact_quantiles(df: DataFrame, columns: Sequence[str], shares: Sequence[float]) -> dict[str, list[float | None]]:
    """Quantiles of each whole column, null for an empty one.

    As ``group_quantiles``, but the few cuts and counts of whole columns are plain numbers, so three
    short jobs without joins are enough.
    """
    names = [f"_c{i}" for i in range(len(columns))]
    values = df.select(*[F.col(c).cast("double").alias(n) for c, n in zip(columns, names)])
    edges = _edges(shares)
    cut = values.agg(*[F.percentile_approx(n, edges, math.ceil(10 / MARGIN)).alias(n) for n in names]).first()
    cuts = {n: cut[n] or [] for n in names}
    counts = values.agg(*[F.array(F.count(n), *[F.count_if(F.col(n) <= F.lit(c)) for c in cuts[n]]).alias(n) for n in names]).first()

    # The places that the quantiles lie between, and the range of values that holds each place.
    places, ranges = {}, {}
    for n in names:
        total, *upto = counts[n]
        for number, share in enumerate(shares if total else []):
            place = float(share) * (total - 1)
            part = place - math.floor(place)
            places[n, number] = [(math.floor(place) + i, w) for i, w in ((0, 1 - part), (1, part)) if w > 0]
            for position, _ in places[n, number]:
                at = sum(u <= position for u in upto)
                ranges.setdefault((n, at), set()).add(position)
    if not ranges:
        return {c: [None] * len(shares) for c in columns}

    def in_range(n: str, at: int) -> Column:
        above = F.col(n) > F.lit(cuts[n][at - 1]) if at else F.col(n).isNotNull()
        return above & (F.col(n) <= F.lit(cuts[n][at])) if at < len(cuts[n]) else above

    near = F.array(*[F.when(in_range(n, at), F.struct(F.lit(i).alias("range"), F.col(n).alias("value")))
                     for i, (n, at) in enumerate(ranges)])
    sizes = (values.select(F.inline(F.filter(near, lambda x: x.isNotNull())))
             .groupBy("range", "value").agg(F.count(F.lit(1)).alias("n")))
    last = F.sum("n").over(Window.partitionBy("range").orderBy("value"))
    before = [counts[n][at] if at else 0 for n, at in ranges]
    wanted = F.array(*[F.array(*[F.lit(p - before[i]) for p in sorted(found)]) for i, found in enumerate(ranges.values())])
    hit = F.filter(wanted[F.col("range")], lambda p: (p < F.col("last")) & (p >= F.col("last") - F.col("n")))
    picked = sizes.withColumn("last", last).select("range", "value", F.explode(hit).alias("position")).collect()
    owner = list(ranges)
    value = {(owner[r["range"]][0], r["position"] + before[r["range"]]): r["value"] for r in picked}
    return {c: [sum(w * value[n, p] for p, w in places[n, i]) if (n, i) in places else None for i in range(len(shares))]
            for c, n in zip(columns, names)}
