"""Model input preparation: feature selection, seeded stratified splits and folds,
and fitted imputation, clipping, scaling and class weights.

Fitted steps compute a handful of statistics with a few aggregations over the
fitting rows; only those numbers reach the driver, and they are applied as
literals inside Spark's generated code. By default every step is fitted on
training rows only; ``fit_on='all'`` fits on all rows instead.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dosewise.operators.features import FEATURES
from dosewise.operators.quantiles import exact_quantiles
from dosewise.operators.ranking import seeded_ranks

LABEL = "oud_label"
KEY = "pat_id"


def present_features(df: DataFrame, expected: Sequence[str] = FEATURES, label: str = LABEL) -> list[str]:
    """The expected features that exist; fails without any or without the label."""
    cols = [c for c in expected if c in df.columns]
    if not cols:
        raise ValueError(f"none of the expected features {list(expected)} is present")
    if label not in df.columns:
        raise ValueError(f"label column {label!r} is missing")
    return cols


def select_features(df: DataFrame, expected: Sequence[str] = FEATURES, label: str = LABEL,
                    key: str = KEY) -> DataFrame:
    """``key``, the present expected features as an array of doubles (nulls kept), label."""
    cols = present_features(df, expected, label)
    return df.select(key, F.array(*[F.col(c).cast("double") for c in cols]).alias("features"),
                     F.col(label).cast("int").alias(label))


def _cut(share: float, n: Column) -> Column:
    """``ceil(share * n)`` as an integer."""
    return F.ceil(F.lit(float(share)) * n)


def stratified_split(df: DataFrame, test_share: float = 0.2, seed: int = 42,
                     label: str = LABEL, key: str = KEY) -> DataFrame:
    """Add ``split``: exactly ``ceil(test_share * c)`` rows of each class of size c are test."""
    ranked = seeded_ranks(df, key, [label], seed)
    split = F.when(F.col("_rank") <= _cut(test_share, F.col("_group_rows")), "test").otherwise("train")
    return ranked.withColumn("split", split).drop("_rank", "_group_rows")


def three_way_split(df: DataFrame, test_share: float = 0.15, validation_share: float = 0.176,
                    seed: int = 42, label: str = LABEL, key: str = KEY) -> DataFrame:
    """Add ``split``: ``t = ceil(0.15 c)`` test, then ``ceil(0.176 (c - t))`` validation."""
    ranked = seeded_ranks(df, key, [label], seed)
    c, r = F.col("_group_rows"), F.col("_rank")
    t = _cut(test_share, c)
    v = _cut(validation_share, c - t)
    split = F.when(r <= t, "test").when(r <= t + v, "validation").otherwise("train")
    return ranked.withColumn("split", split).drop("_rank", "_group_rows")


def stratified_folds(df: DataFrame, k: int = 5, seed: int = 42, label: str = LABEL,
                     key: str = KEY) -> DataFrame:
    """Add ``fold`` in ``0..k-1``; within a class fold sizes differ by at most one."""
    ranked = seeded_ranks(df, key, [label], seed)
    return (ranked.withColumn("fold", F.pmod(F.col("_rank") - 1, F.lit(k)).cast("int"))
            .drop("_rank", "_group_rows"))


def _fit_rows(df: DataFrame, fit_on: str, split_col: str = "split") -> DataFrame:
    if fit_on == "all" or split_col not in df.columns:
        return df
    if fit_on != "train":
        raise ValueError("fit_on must be 'train' or 'all'")
    return df.where(F.col(split_col) == "train")


@dataclass(frozen=True)
class Fitted:
    """Per-feature fitted numbers and a table of them."""

    values: dict[str, dict[str, float | None]]

    def get(self, feature: str, stat: str) -> float | None:
        return self.values[feature][stat]


def _fit(df: DataFrame, columns: Sequence[str], stats: dict[str, callable]) -> Fitted:
    aggs = [fn(F.col(c).cast("double")).alias(f"{i}__{name}")
            for i, c in enumerate(columns) for name, fn in stats.items()]
    row = df.agg(*aggs).collect()[0]
    return Fitted({c: {name: row[f"{i}__{name}"] for name in stats} for i, c in enumerate(columns)})


def _fit_quantiles(df: DataFrame, columns: Sequence[str], shares: dict[str, float]) -> Fitted:
    values = exact_quantiles(df, columns, list(shares.values()))
    return Fitted({c: dict(zip(shares, values[c])) for c in columns})


def fit_medians(df: DataFrame, columns: Sequence[str] = FEATURES, fit_on: str = "train") -> Fitted:
    return _fit_quantiles(_fit_rows(df, fit_on), columns, {"median": 0.5})


def impute_median(df: DataFrame, columns: Sequence[str] = FEATURES,
                  fit_on: str = "train") -> tuple[DataFrame, DataFrame]:
    """Fill nulls with the fitted median; returns the rows and ``(feature, median, filled)``."""
    fitted = fit_medians(df, columns, fit_on)
    filled = df.agg(*[F.count_if(F.col(c).isNull() & F.lit(fitted.get(c, "median") is not None))
                      .alias(c) for c in columns])
    out = df.select(*[
        (F.coalesce(F.col(c).cast("double"), F.lit(fitted.get(c, "median")).cast("double")).alias(c)
         if c in columns else F.col(c)) for c in df.columns])
    report = _report(df, fitted, ["median"], filled, "filled")
    return out, report


def cap_outliers(df: DataFrame, columns: Sequence[str] = FEATURES, q: float = 0.995,
                 fit_on: str = "train") -> tuple[DataFrame, DataFrame]:
    """Clip values above the fitted ``q`` quantile; returns rows and ``(feature, cap, clipped)``."""
    fitted = _fit_quantiles(_fit_rows(df, fit_on), columns, {"cap": q})
    clipped = df.agg(*[F.count_if(F.col(c) > F.lit(fitted.get(c, "cap"))).alias(c) for c in columns])
    out = df.select(*[
        (F.when(F.col(c) > F.lit(fitted.get(c, "cap")), F.lit(fitted.get(c, "cap")))
         .otherwise(F.col(c)).cast("double").alias(c) if c in columns else F.col(c))
        for c in df.columns])
    return out, _report(df, fitted, ["cap"], clipped, "clipped")


def standard_scale(df: DataFrame, columns: Sequence[str] = FEATURES,
                   fit_on: str = "train") -> tuple[DataFrame, DataFrame]:
    """``(x - mean) / population std`` fitted on train; a zero std counts as 1."""
    fitted = _fit(_fit_rows(df, fit_on), columns, {"mean": F.avg, "std": F.stddev_pop})

    def scaled(c: str) -> Column:
        mean, std = fitted.get(c, "mean"), fitted.get(c, "std")
        div = 1.0 if not std else std
        return ((F.col(c).cast("double") - F.lit(mean)) / F.lit(div)).alias(c)

    out = df.select(*[scaled(c) if c in columns else F.col(c) for c in df.columns])
    maxes = out.agg(*[F.max(c).alias(c) for c in columns])
    return out, _report(df, fitted, ["mean", "std"], maxes, "scaled_max")


def robust_scale(df: DataFrame, columns: Sequence[str] = FEATURES,
                 fit_on: str = "train") -> tuple[DataFrame, DataFrame]:
    """``(x - median) / IQR`` fitted on train with interpolated quartiles; IQR 0 counts as 1."""
    fitted = _fit_quantiles(_fit_rows(df, fit_on), columns, {"median": 0.5, "p25": 0.25, "p75": 0.75})
    iqr = {c: (None if fitted.get(c, "p75") is None else fitted.get(c, "p75") - fitted.get(c, "p25"))
           for c in columns}

    def scaled(c: str) -> Column:
        div = 1.0 if not iqr[c] else iqr[c]
        return ((F.col(c).cast("double") - F.lit(fitted.get(c, "median"))) / F.lit(div)).alias(c)

    out = df.select(*[scaled(c) if c in columns else F.col(c) for c in df.columns])
    maxes = out.agg(*[F.max(c).alias(c) for c in columns])
    spark = df.sparkSession
    rows = [(c, fitted.get(c, "median"), iqr[c]) for c in columns]
    stats = spark.createDataFrame(rows, "feature string, median double, iqr double")
    return out, _join_report(stats, maxes, columns, "scaled_max")


def class_weights(df: DataFrame, over: str = "train", label: str = LABEL) -> DataFrame:
    """``n / (2 * c)`` per class and, on the class 1 row, ``negatives / positives``."""
    rows = _fit_rows(df, over)
    counts = rows.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    total = rows.agg(F.count(F.lit(1)).alias("n"),
                     F.count_if(F.col(label) == 1).alias("pos"),
                     F.count_if(F.col(label) == 0).alias("neg")).collect()[0]
    weight = F.lit(float(total["n"])) / (F.lit(2.0) * F.col("rows"))
    boost = (F.when((F.col(label) == 1) & F.lit(total["pos"] > 0),
                    F.lit(float(total["neg"])) / F.lit(float(max(total["pos"], 1))))
             .cast("double"))
    return counts.where(F.col(label).isNotNull()).select(
        F.col(label).cast("int").alias(label), "rows", weight.alias("weight"),
        boost.alias("boost_weight"))


def weight_column(weights: DataFrame, label: str = LABEL) -> Column:
    """A per-row weight expression from a class weight table (one row per class)."""
    rows = weights.select(label, "weight").collect()
    expr = None
    for r in rows:
        cond = F.col(label) == r[label]
        expr = F.when(cond, F.lit(r["weight"])) if expr is None else expr.when(cond, F.lit(r["weight"]))
    return (expr.otherwise(F.lit(1.0)) if expr is not None else F.lit(1.0)).cast("double")


def _report(df: DataFrame, fitted: Fitted, stats: list[str], per_col: DataFrame,
            name: str) -> DataFrame:
    spark = df.sparkSession
    columns = list(fitted.values)
    rows = [(c, *[None if fitted.get(c, s) is None else float(fitted.get(c, s)) for s in stats])
            for c in columns]
    schema = "feature string, " + ", ".join(f"{s} double" for s in stats)
    return _join_report(spark.createDataFrame(rows, schema), per_col, columns, name)


def _join_report(stats: DataFrame, per_col: DataFrame, columns: Sequence[str], name: str) -> DataFrame:
    long = per_col.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).alias(name)) for c in columns])).alias("x")
    ).select("x.feature", f"x.{name}")
    return stats.join(long, "feature", "inner")
