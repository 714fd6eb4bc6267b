"""Classification metrics over scored rows ``(model, pat_id, label, score)``.

Threshold metrics come from one aggregation per model. Curve metrics first
collapse rows to one per model and distinct score (map-side), then take running
class counts over the scores in descending order; ties in score therefore form
one step of the curve, which makes a tie count one half in the ROC area.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dosewise.functions.numeric import four_decimals, mean_std_text
from dosewise.operators.joins import broadcast_if_small

THRESHOLD = 0.5
LABEL = "oud_label"
CRITERIA = ("sensitivity", "precision", "f1", "roc_auc")
# Curve metrics take running sums over distinct scores in this many score
# ranges per model; range edges are approximate quantiles of the distinct scores.
SCORE_RANGES = 256
RANGE_ACCURACY = 10_000
SUMMARY_METRICS = ("accuracy", "sensitivity", "specificity", "precision", "f1", "roc_auc",
                   "average_precision")


def predicted(score: Column, threshold: float = THRESHOLD) -> Column:
    """Class 1 exactly when the score is above the threshold (0.5 itself is class 0)."""
    return (score > threshold).cast("int")


def _safe(num: Column, den: Column) -> Column:
    """Ratio that is 0 when the denominator is 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den)


def confusion_counts(scored: DataFrame, threshold: float = THRESHOLD,
                     label: str = LABEL) -> DataFrame:
    """``tn, fp, fn, tp`` per model; class 1 is predicted when ``score > threshold``."""
    y, p = F.col(label), F.col("score") > threshold
    return scored.groupBy("model").agg(
        F.count_if((y == 0) & ~p).alias("tn"), F.count_if((y == 0) & p).alias("fp"),
        F.count_if((y == 1) & ~p).alias("fn"), F.count_if((y == 1) & p).alias("tp"))


def threshold_metrics(scored: DataFrame, threshold: float = THRESHOLD,
                      label: str = LABEL) -> DataFrame:
    c = confusion_counts(scored, threshold, label)
    tn, fp, fn, tp = (F.col(x) for x in ("tn", "fp", "fn", "tp"))
    n = tn + fp + fn + tp
    sens = _safe(tp, tp + fn)
    prec = _safe(tp, tp + fp)
    f1 = F.when(prec + sens == 0, F.lit(0.0)).otherwise(2 * prec * sens / (prec + sens))
    return c.select("model", _safe(tp + tn, n).alias("accuracy"), sens.alias("sensitivity"),
                    _safe(tn, tn + fp).alias("specificity"), prec.alias("precision"), f1.alias("f1"))


def score_steps(scored: DataFrame, label: str = LABEL, ranges: int = SCORE_RANGES) -> DataFrame:
    """Per model and distinct score: class counts at the score and running counts
    of rows scoring at or above it, plus the model's class totals.

    Rows are first collapsed to one per distinct score (map-side). The distinct
    scores of a model are then cut into about ``ranges`` ranges of similar size
    at approximate quantiles, so running sums are taken in many small windows
    instead of one window per model; each range starts from the counts of the
    ranges above it, which come from a small table of per-range totals. Equal
    scores always fall in one range, so ties stay one step.
    """
    y = F.col(label)
    per_score = scored.groupBy("model", "score").agg(
        F.count_if(y == 1).alias("pos"), F.count_if(y == 0).alias("neg"))
    cuts = [i / ranges for i in range(1, ranges)]
    edges = per_score.groupBy("model").agg(
        F.percentile_approx("score", cuts, RANGE_ACCURACY).alias("_edges"))
    above = F.size(F.filter("_edges", lambda e: e > F.col("score")))
    tagged = (per_score.join(broadcast_if_small(edges), "model", "inner")
              .withColumn("_r", F.when(F.col("score").isNull(), F.lit(ranges)).otherwise(above))
              .drop("_edges"))
    totals = tagged.groupBy("model", "_r").agg(F.sum("pos").alias("_rp"), F.sum("neg").alias("_rn"))
    before = Window.partitionBy("model").orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("model")
    offsets = totals.select(
        "model", "_r",
        F.coalesce(F.sum("_rp").over(before), F.lit(0)).alias("_op"),
        F.coalesce(F.sum("_rn").over(before), F.lit(0)).alias("_on"),
        F.sum("_rp").over(whole).alias("P"), F.sum("_rn").over(whole).alias("N"))
    down = Window.partitionBy("model", "_r").orderBy(F.col("score").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (tagged.join(broadcast_if_small(offsets), ["model", "_r"], "inner")
            .select("model", "score", "pos", "neg",
                    (F.col("_op") + F.sum("pos").over(down)).alias("cum_pos"),
                    (F.col("_on") + F.sum("neg").over(down)).alias("cum_neg"),
                    "P", "N"))


def ranking_metrics(scored: DataFrame, label: str = LABEL) -> DataFrame:
    """``roc_auc`` and ``average_precision`` per model, from one pass over the score steps.

    The first is the probability that a case outscores a control, ties counting one half;
    the second sums the recall step times the precision over descending distinct scores.
    """
    above = F.col("cum_pos") - F.col("pos")
    area = F.col("neg") * (above + F.col("pos") / 2.0)
    step = (F.col("pos") / F.col("P")) * (F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg")))
    sums = score_steps(scored, label).groupBy("model").agg(
        F.sum(area).alias("_a"), F.sum(F.when(F.col("P") > 0, step)).alias("_ap"), F.first("P").alias("P"), F.first("N").alias("N"))
    cases, controls = F.col("P"), F.col("N")
    auc = F.when((cases > 0) & (controls > 0), F.col("_a") / (cases.cast("double") * controls))
    return sums.select("model", auc.alias("roc_auc"), F.when(cases > 0, F.col("_ap")).alias("average_precision"))


def roc_auc(scored: DataFrame, label: str = LABEL) -> DataFrame:
    return ranking_metrics(scored, label).select("model", "roc_auc")


def average_precision(scored: DataFrame, label: str = LABEL) -> DataFrame:
    return ranking_metrics(scored, label).select("model", "average_precision")


def roc_curve(scored: DataFrame, label: str = LABEL) -> DataFrame:
    """The origin, then one point per distinct score; collinear points kept."""
    s = score_steps(scored, label)
    points = s.select("model", F.col("score").alias("threshold"),
                      F.try_divide(F.col("cum_neg").cast("double"), F.col("N")).alias("fpr"),
                      F.try_divide(F.col("cum_pos").cast("double"), F.col("P")).alias("tpr"))
    origin = scored.select("model").distinct().select(
        "model", F.lit(None).cast("double").alias("threshold"), F.lit(0.0).alias("fpr"),
        F.lit(0.0).alias("tpr"))
    return origin.unionByName(points)


def pr_curve(scored: DataFrame, label: str = LABEL) -> DataFrame:
    s = score_steps(scored, label)
    return s.select(
        "model", F.col("score").alias("threshold"),
        (F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))).alias("precision"),
        F.try_divide(F.col("cum_pos").cast("double"), F.col("P")).alias("recall"),
        F.try_divide(F.col("P").cast("double"), F.col("P") + F.col("N")).alias("baseline"))


def classification_report(scored: DataFrame, threshold: float = THRESHOLD,
                          label: str = LABEL) -> DataFrame:
    c = confusion_counts(scored, threshold, label)
    tn, fp, fn, tp = (F.col(x) for x in ("tn", "fp", "fn", "tp"))

    def f1(p: Column, r: Column) -> Column:
        return F.when(p + r == 0, F.lit(0.0)).otherwise(2 * p * r / (p + r))

    p1, r1 = _safe(tp, tp + fp), _safe(tp, tp + fn)
    p0, r0 = _safe(tn, tn + fn), _safe(tn, tn + fp)
    s1, s0 = tp + fn, tn + fp
    total = s0 + s1
    wide = c.select("model", p0.alias("p0"), r0.alias("r0"), f1(p0, r0).alias("f0"),
                    s0.alias("s0"), p1.alias("p1"), r1.alias("r1"), f1(p1, r1).alias("f1"),
                    s1.alias("s1"), total.alias("n"))

    def row(name: str, p: Column, r: Column, f: Column, s: Column) -> Column:
        return F.struct(F.lit(name).alias("row_name"), p.alias("precision"), r.alias("recall"),
                        f.alias("f1"), s.cast("bigint").alias("support"))

    def weighted(a: str, b: str) -> Column:
        return _safe(F.col(a) * F.col("s0") + F.col(b) * F.col("s1"), F.col("n"))

    rows = F.array(
        row("0", F.col("p0"), F.col("r0"), F.col("f0"), F.col("s0")),
        row("1", F.col("p1"), F.col("r1"), F.col("f1"), F.col("s1")),
        row("macro avg", (F.col("p0") + F.col("p1")) / 2, (F.col("r0") + F.col("r1")) / 2,
            (F.col("f0") + F.col("f1")) / 2, F.col("n")),
        row("weighted avg", weighted("p0", "p1"), weighted("r0", "r1"), weighted("f0", "f1"),
            F.col("n")),
    )
    return wide.select("model", F.explode(rows).alias("x")).select("model", "x.*")


def screening_impact(scored: DataFrame, threshold: float = THRESHOLD,
                     label: str = LABEL) -> DataFrame:
    c = confusion_counts(scored, threshold, label)
    tn, fp, fn, tp = (F.col(x) for x in ("tn", "fp", "fn", "tp"))
    n = tn + fp + fn + tp
    return c.select("model", tp.alias("found"), fn.alias("missed"), fp.alias("false_alarms"),
                    _safe(tp, n).alias("found_share"), _safe(fn, n).alias("missed_share"),
                    _safe(fp, n).alias("false_alarm_share"),
                    F.when(tp > 0, (tp + fp) / tp.cast("double")).alias("nns"))


def model_summary(scored: DataFrame, cv: DataFrame | None = None,
                  threshold: float = THRESHOLD, label: str = LABEL) -> DataFrame:
    """Headline metrics per model; ``cv`` rows ``(model, mean, std)`` add the
    cross-validated AUC and its text."""
    out = (threshold_metrics(scored, threshold, label)
           .join(ranking_metrics(scored, label), "model", "left"))
    if cv is None:
        out = out.withColumn("cv_auc_mean", F.lit(None).cast("double")).withColumn(
            "cv_auc_std", F.lit(None).cast("double"))
    else:
        out = out.join(cv.select("model", F.col("mean").alias("cv_auc_mean"),
                                 F.col("std").alias("cv_auc_std")), "model", "left")
    return out.select("model", *SUMMARY_METRICS, "cv_auc_mean", "cv_auc_std",
                      four_decimals(F.col("roc_auc")).alias("auc_text"),
                      mean_std_text(F.col("cv_auc_mean"), F.col("cv_auc_std")).alias("cv_text"))


def best_models(summary: DataFrame, models: Sequence[str], criteria: Sequence[str] = CRITERIA) -> DataFrame:
    """Highest value per criterion; the earliest listed model wins ties, nulls lose."""
    position = F.array_position(F.array(*[F.lit(m) for m in models]), F.col("model"))
    long = summary.select("model", position.alias("_pos"), *criteria).unpivot(
        ["model", "_pos"], list(criteria), "criterion", "value").where(F.col("value").isNotNull())
    best = long.groupBy("criterion").agg(
        F.max_by(F.struct("model", "value"), F.struct(F.col("value"), -F.col("_pos"))).alias("b"))
    spark = summary.sparkSession
    every = spark.createDataFrame([(c, i) for i, c in enumerate(criteria)], "criterion string, _i int")
    return (every.join(best, "criterion", "left").orderBy("_i")
            .select("criterion", F.col("b.model").alias("model"), F.col("b.value").alias("value")))


def log_loss(scored: DataFrame, by: Sequence[str] = ("model",), label: str = LABEL,
             eps: float = 1e-15) -> DataFrame:
    """Mean binary cross-entropy per group, scores clipped to ``[eps, 1 - eps]``."""
    p = F.least(F.greatest(F.col("score"), F.lit(eps)), F.lit(1.0 - eps))
    y = F.col(label).cast("double")
    loss = -(y * F.log(p) + (1.0 - y) * F.log(1.0 - p))
    return scored.groupBy(*by).agg(F.avg(loss).alias("loss"))


def grouped_metrics(scored: DataFrame, by: Sequence[str], label: str = LABEL,
                    threshold: float = THRESHOLD) -> DataFrame:
    """Log loss, ROC AUC, precision and recall per group, one row per group and metric.

    Groups such as (model, round, split) are folded into the model column so the
    curve and threshold metrics above work on them unchanged.
    """
    keys = list(by)
    key = F.to_json(F.struct(*[F.col(k) for k in keys]))
    tagged = scored.select(key.alias("model"), F.col(label), "score")
    thr = threshold_metrics(tagged, threshold, label).select("model", "precision", "sensitivity")
    auc = roc_auc(tagged, label)
    loss = log_loss(tagged, ["model"], label)
    wide = thr.join(auc, "model", "full").join(loss, "model", "full")
    long = wide.select("model", F.explode(F.array(
        F.struct(F.lit("loss").alias("metric"), F.col("loss").alias("value")),
        F.struct(F.lit("auc").alias("metric"), F.col("roc_auc").alias("value")),
        F.struct(F.lit("precision").alias("metric"), F.col("precision").alias("value")),
        F.struct(F.lit("recall").alias("metric"), F.col("sensitivity").alias("value")),
    )).alias("m"))
    schema = ", ".join(f"`{k}` {scored.schema[k].dataType.simpleString()}" for k in keys)
    parsed = F.from_json("model", f"struct<{schema}>")
    return long.select(parsed.alias("k"), "m.metric", "m.value").select("k.*", "metric", "value")
