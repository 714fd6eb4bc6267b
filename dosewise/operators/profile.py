"""Profiles of fills, features and labeled datasets.

Each profile is one aggregation pass over its input, unpivoted where a row per
column is wanted; the inputs are only read, never collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dosewise.operators.features import FEATURES
from dosewise.operators.joins import broadcast_if_small
from dosewise.operators.quantiles import exact_quantiles, group_quantiles

LABEL = "oud_label"
QUARTILES = (0.25, 0.5, 0.75)
DOSE_QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)
REQUIRED_COLUMNS = ("pat_id", "most_recent_date") + FEATURES + (LABEL,)


def long_values(df: DataFrame, columns: Sequence[str], ids: Sequence[str] = (),
                name: str = "column") -> DataFrame:
    """Unpivot ``columns`` (as doubles) into ``(ids..., name, value)`` rows."""
    wide = df.select(*ids, *[F.col(c).cast("double").alias(c) for c in columns])
    return wide.unpivot(list(ids), list(columns), name, "value")


def describe_columns_by_year(df: DataFrame, columns: Sequence[str],
                             by: str = "claim_year") -> DataFrame:
    """Count, mean, sample std, min, interpolated quartiles and max per year and column."""
    stats = long_values(df, columns, [by]).groupBy(by, "column").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    quartiles = group_quantiles(df, [by], columns, QUARTILES).withColumnsRenamed({by: "_by", "column": "_column"})
    joined = stats.join(quartiles, F.col(by).eqNullSafe(F.col("_by")) & (F.col("column") == F.col("_column")), "left")
    return joined.select(
        F.col(by).cast("int").alias(by), "column", "count", "mean", "std", "min",
        *[F.get("quantiles", F.lit(i)).alias(name) for i, name in enumerate(("p25", "p50", "p75"))], "max")


def approx_quantiles_by_year(df: DataFrame, column: str = "daily_MME",
                             qs: Sequence[float] = DOSE_QUANTILES, by: str = "claim_year",
                             accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles per year from mergeable sketches: each value is a real
    data value whose rank is within ``n / accuracy`` of the exact rank."""
    sketch = F.percentile_approx(F.col(column).cast("double"), list(qs), accuracy)
    per_year = df.groupBy(by).agg(sketch.alias("_v"))
    return per_year.select(
        F.col(by).cast("int").alias(by),
        F.posexplode("_v").alias("_i", "value"),
    ).select(by, F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("_i") + 1)
             .alias("q"), "value")


def feature_summary(df: DataFrame, columns: Sequence[str] = FEATURES) -> DataFrame:
    """Mean, median, sample std, min, max and null count of each feature."""
    medians = df.sparkSession.createDataFrame(
        [(c, *values) for c, values in exact_quantiles(df, columns, [0.5]).items()], "feature string, median double")
    stats = long_values(df, columns, name="feature").groupBy("feature").agg(
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.count_if(F.col("value").isNull()).alias("nulls"),
    )
    return stats.join(medians, "feature").select("feature", "mean", "median", "std", "min", "max", "nulls")


def class_balance(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Rows, class counts, prevalence and ``negatives / max(positives, 1)``."""
    y = F.col(label)
    counts = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(y == 1).alias("positives"),
        F.count_if(y == 0).alias("negatives"),
    )
    return counts.select(
        "rows", "positives", "negatives",
        F.try_divide(F.col("positives").cast("double"), F.col("rows")).alias("prevalence"),
        (F.col("negatives") / F.greatest(F.col("positives"), F.lit(1))).cast("double")
        .alias("imbalance"),
    )


def class_balance_by(df: DataFrame, by: str, label: str = LABEL) -> DataFrame:
    """Prevalence per group, such as per split."""
    y = F.col(label)
    return df.groupBy(by).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(y == 1).alias("positives"),
    ).withColumn("prevalence", F.try_divide(F.col("positives").cast("double"), F.col("rows")))


def means_by_label(df: DataFrame, columns: Sequence[str] = FEATURES, label: str = LABEL,
                   floor: float = 0.001) -> DataFrame:
    """Feature means among cases and controls and ``case / max(control, floor)``."""
    long = long_values(df, columns, [label], name="feature")
    y = F.col(label)
    means = long.groupBy("feature").agg(
        F.avg(F.when(y == 1, F.col("value"))).alias("case_mean"),
        F.avg(F.when(y == 0, F.col("value"))).alias("control_mean"),
    )
    ratio = F.when(F.col("case_mean").isNotNull(),
                   F.col("case_mean") / F.greatest(F.col("control_mean"), F.lit(floor)))
    return means.select("feature", "case_mean", "control_mean", ratio.alias("ratio"))


def missing_report(df: DataFrame) -> DataFrame:
    """Null count and percentage of every column, in one pass."""
    cols = df.columns
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"_n{i}")
                      for i, c in enumerate(cols)])
    rows = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"_n{i}").alias("nulls"))
                     for i, c in enumerate(cols)])
    long = counts.select("_rows", F.explode(rows).alias("r"))
    pct = F.when(F.col("_rows") == 0, F.lit(0.0)).otherwise(
        F.col("r.nulls") * 100.0 / F.col("_rows"))
    return long.select(F.col("r.column").alias("column"), F.col("r.nulls").alias("nulls"),
                       pct.alias("percent"))


def duplicate_key_count(df: DataFrame, keys: Sequence[str]) -> Column | DataFrame:
    """Rows beyond the first per key; null key parts compare as equal."""
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("extra"))


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson r of every ordered pair over rows where both are present.

    Null with fewer than two such rows or when either side is constant on them.
    Each unordered pair is computed once, so ``r(a, b) == r(b, a)`` exactly.
    """
    cols = list(columns)
    vals = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    aggs, pairs = [], []
    for i, a in enumerate(cols):
        for j in range(i, len(cols)):
            b = cols[j]
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            pa, pb = F.when(both, F.col(a)), F.when(both, F.col(b))
            k = len(pairs)
            aggs += [F.covar_samp(pa, pb).alias(f"c{k}"), F.stddev_samp(pa).alias(f"sa{k}"),
                     F.stddev_samp(pb).alias(f"sb{k}")]
            pairs.append((a, b))
    stats = vals.agg(*aggs)
    entries = []
    for k, (a, b) in enumerate(pairs):
        r = F.try_divide(F.col(f"c{k}"), F.col(f"sa{k}") * F.col(f"sb{k}"))
        r = F.when((F.col(f"sa{k}") > 0) & (F.col(f"sb{k}") > 0), r)
        entries.append(F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), r.alias("r")))
        if a != b:
            entries.append(F.struct(F.lit(b).alias("a"), F.lit(a).alias("b"), r.alias("r")))
    return stats.select(F.explode(F.array(*entries)).alias("e")).select("e.a", "e.b", "e.r")


def histogram(df: DataFrame, columns: Sequence[str] = FEATURES, bins: int = 50,
              by: str | None = None) -> DataFrame:
    """Equal-width bins between each column's min and max; the last bin holds the max.

    A constant column is widened by 0.5 on each side. With ``by``, every group
    gets its own range. Empty bins are listed with count 0; ``n`` is the group's
    number of non-null values and ``width`` the bin width.
    """
    ids = [by] if by else []
    long = long_values(df, columns, ids, name="feature").where(F.col("value").isNotNull())
    keys = ids + ["feature"]
    bounds = long.groupBy(*keys).agg(
        F.min("value").alias("_lo"), F.max("value").alias("_hi"), F.count("value").alias("n"))
    same = F.col("_lo") == F.col("_hi")
    bounds = bounds.select(
        *keys, "n",
        F.when(same, F.col("_lo") - 0.5).otherwise(F.col("_lo")).alias("lo"),
        F.when(same, F.col("_hi") + 0.5).otherwise(F.col("_hi")).alias("hi"),
    ).withColumn("width", (F.col("hi") - F.col("lo")) / bins)
    # One row per feature (and group): small enough to send to every task.
    small = broadcast_if_small(bounds.select(*keys, "lo", "width"), max_rows=100_000)
    # The quotient may round across an edge, so the guess is checked against its own edges.
    value, lo, width, guess = (F.col(c) for c in ("value", "lo", "width", "_guess"))
    moved = (guess - (value < lo + (guess - 1) * width).cast("int")
             + (value >= lo + guess * width).cast("int"))
    binned = (long.join(small, keys, "inner")
              .withColumn("_guess", F.floor((value - lo) / width).cast("int") + 1)
              .select(*keys, F.greatest(F.lit(1), F.least(moved, F.lit(bins))).alias("bin")))
    counts = binned.groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = bounds.select(*keys, "n", "lo", "width",
                         F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return grid.join(counts, keys + ["bin"], "left").select(
        *keys, "bin",
        (F.col("lo") + (F.col("bin") - 1) * F.col("width")).alias("lower"),
        (F.col("lo") + F.col("bin") * F.col("width")).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        "n", "width")


def feature_histogram(df: DataFrame, columns: Sequence[str] = FEATURES, bins: int = 50) -> DataFrame:
    return histogram(df, columns, bins).select("feature", "bin", "lower", "upper", "count")


def density_by_label(df: DataFrame, columns: Sequence[str] = FEATURES, label: str = LABEL,
                     bins: int = 30) -> DataFrame:
    """Per-class density histograms: ``count / (n * width)``, each class on its own range."""
    h = histogram(df.where(F.col(label).isNotNull()), columns, bins, by=label)
    return h.select("feature", F.col(label).cast("int").alias(label), "bin", "lower", "upper",
                    "count", (F.col("count") / (F.col("n") * F.col("width"))).alias("density"))


def validate_dataset(df: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS,
                     features: Sequence[str] = FEATURES, label: str = LABEL,
                     key: str = "pat_id") -> DataFrame:
    """Checks of a labeled dataset as ``(check, column, observed, passed, severity)``.

    Only a missing required column is an error; the other checks warn.
    """
    spark = df.sparkSession
    present = set(df.columns)
    rows = [("required_column", c, "present" if c in present else "missing",
             c in present, "error") for c in required]
    checks = spark.createDataFrame(rows, "check string, column string, observed string, "
                                         "passed boolean, severity string")
    parts = [checks]
    if label in present:
        dtype = df.schema[label].dataType
        is_int = isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType, T.ByteType))
        parts.append(spark.createDataFrame(
            [("label_integer", None, dtype.simpleString(), is_int, "warning")], checks.schema))
        values = df.agg(F.array_join(F.array_sort(F.collect_set(F.col(label).cast("string"))), ",")
                        .alias("observed"))
        parts.append(values.select(
            F.lit("label_values").alias("check"), F.lit(None).cast("string").alias("column"),
            "observed", (F.col("observed") == "0,1").alias("passed"),
            F.lit("warning").alias("severity")))
    neg = [c for c in features if c in present]
    if neg:
        counts = df.agg(*[F.count_if(F.col(c) < 0).alias(c) for c in neg])
        parts.append(counts.select(F.explode(F.array(*[
            F.struct(F.lit("non_negative").alias("check"), F.lit(c).alias("column"),
                     F.col(c).cast("string").alias("observed"), (F.col(c) == 0).alias("passed"),
                     F.lit("warning").alias("severity")) for c in neg])).alias("x")).select("x.*"))
    if key in present:
        extra = duplicate_key_count(df, [key])
        parts.append(extra.select(
            F.lit("unique_key").alias("check"), F.lit(None).cast("string").alias("column"),
            F.col("extra").cast("string").alias("observed"), (F.col("extra") == 0).alias("passed"),
            F.lit("warning").alias("severity")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def assert_valid(checks: DataFrame) -> None:
    """Fail when an error-level check failed (a required column is missing)."""
    failed = checks.where((F.col("severity") == "error") & ~F.col("passed")).select("column").collect()
    if failed:
        raise ValueError("dataset lacks required columns: " + ", ".join(r["column"] for r in failed))
