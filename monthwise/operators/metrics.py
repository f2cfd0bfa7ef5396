"""Evaluation of scored tables: ``(label, score)`` or ``(label, prediction)`` columns.

Counts come from one aggregation pass; everything after that is arithmetic on a
one-row table.  ROC AUC uses distributed running sums over distinct scores.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthwise.functions.scalars import equal_width_bin
from monthwise.operators.ranking import running_totals


def _ratio(num: Column, den: Column, zero: float = 0.0) -> Column:
    return F.when(den > 0, num.cast("double") / den.cast("double")).otherwise(F.lit(zero))


def _f1(p: Column, r: Column) -> Column:
    return F.when(p + r > 0, 2 * p * r / (p + r)).otherwise(F.lit(0.0))


def confusion_counts(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row with tp, fp, tn, fn (binary labels 0/1)."""
    y, p = F.col(label), F.col(prediction)

    def c(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, 1).otherwise(0)), F.lit(0)).cast("long")

    return df.agg(
        c((y == 1) & (p == 1)).alias("tp"),
        c((y == 0) & (p == 1)).alias("fp"),
        c((y == 0) & (p == 0)).alias("tn"),
        c((y == 1) & (p == 0)).alias("fn"),
    )


def confusion_matrix(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """All four (predicted, actual) cells, zero counts included."""
    counts = confusion_counts(df, label, prediction)
    cells = F.array(
        F.struct(F.lit(0).alias("predicted"), F.lit(0).alias("actual"), F.col("tn").alias("n")),
        F.struct(F.lit(0).alias("predicted"), F.lit(1).alias("actual"), F.col("fn").alias("n")),
        F.struct(F.lit(1).alias("predicted"), F.lit(0).alias("actual"), F.col("fp").alias("n")),
        F.struct(F.lit(1).alias("predicted"), F.lit(1).alias("actual"), F.col("tp").alias("n")),
    )
    return counts.select(F.inline(cells))


def per_class(counts: DataFrame) -> DataFrame:
    """Per-class precision, recall, F1 and support from the one-row counts."""
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    return counts.select(
        "*",
        p0.alias("p0"), r0.alias("r0"), _f1(p0, r0).alias("f0"), (tn + fp).alias("s0"),
        p1.alias("p1"), r1.alias("r1"), _f1(p1, r1).alias("f1_"), (tp + fn).alias("s1"),
        (tp + fp + tn + fn).alias("n"),
    )


def _weighted(a: str, b: str) -> Column:
    """Support-weighted mean of a per-class statistic."""
    return _ratio(F.col(a) * F.col("s0") + F.col(b) * F.col("s1"), F.col("n"))


def classification_score(counts: DataFrame) -> DataFrame:
    """Accuracy and support-weighted precision, recall and F1."""
    pc = per_class(counts)
    n = F.col("n")
    w = _weighted
    return pc.select(
        _ratio(F.col("tp") + F.col("tn"), n).alias("accuracy"),
        w("p0", "p1").alias("precision"),
        w("r0", "r1").alias("recall"),
        w("f0", "f1_").alias("f1"),
    )


def classification_report(counts: DataFrame) -> DataFrame:
    pc = per_class(counts)
    n = F.col("n")
    wavg = _weighted
    acc = _ratio(F.col("tp") + F.col("tn"), n)
    null = F.lit(None).cast("double")
    def row(label, p, r, f, sup):
        return F.struct(F.lit(label).alias("label"), p.cast("double").alias("precision"),
                        r.cast("double").alias("recall"), f.cast("double").alias("f1"),
                        sup.cast("long").alias("support"))

    rows = F.array(
        row("0", F.col("p0"), F.col("r0"), F.col("f0"), F.col("s0")),
        row("1", F.col("p1"), F.col("r1"), F.col("f1_"), F.col("s1")),
        row("accuracy", null, null, acc, n),
        row("macro avg", (F.col("p0") + F.col("p1")) / 2, (F.col("r0") + F.col("r1")) / 2,
            (F.col("f0") + F.col("f1_")) / 2, n),
        row("weighted avg", wavg("p0", "p1"), wavg("r0", "r1"), wavg("f0", "f1_"), n),
    )
    return pc.select(F.inline(rows)).select(
        "label", "precision", "recall", "f1", F.col("support").cast("long").alias("support"))


def f1_scores(counts: DataFrame) -> DataFrame:
    pc = per_class(counts)
    return pc.select(
        ((F.col("f0") + F.col("f1_")) / 2).alias("macro_f1"),
        F.col("f1_").alias("positive_f1"),
        _ratio(F.col("tp"), F.col("tp") + F.col("fp"), zero=1.0).alias("positive_precision"),
    )


def roc_auc(df: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """Exact ROC AUC with ties counted one half.

    Rows collapse to one per distinct score with positive and negative counts; a running
    sum of negatives over ascending scores gives, for each score, the negatives ranked below.
    """
    hist = df.where(F.col(label).isin(0, 1) & F.col(score).isNotNull()).groupBy(score).agg(
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("long").alias("_pos"),
        F.sum(F.when(F.col(label) == 0, 1).otherwise(0)).cast("long").alias("_neg"),
    )
    cum = running_totals(hist, [], score, ["_neg"])
    return cum.agg(
        F.sum(F.col("_pos") * ((F.col("_neg_cum") - F.col("_neg")) + 0.5 * F.col("_neg"))).alias("_num"),
        F.coalesce(F.sum("_pos"), F.lit(0)).cast("long").alias("n_pos"),
        F.coalesce(F.sum("_neg"), F.lit(0)).cast("long").alias("n_neg"),
    ).select(
        F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
               F.col("_num") / (F.col("n_pos").cast("double") * F.col("n_neg").cast("double"))).alias("auc"),
        "n_pos", "n_neg",
    )


def calibration_curve(df: DataFrame, bins: int = 50, label: str = "label", score: str = "score") -> DataFrame:
    """Mean score and positive share per non-empty right-closed equal-width bin."""
    return df.withColumn("bin", equal_width_bin(score, 0.0, 1.0, bins)).groupBy("bin").agg(
        F.avg(score).alias("mean_score"), F.avg(F.col(label).cast("double")).alias("frac_positive"),
        F.count(F.lit(1)).alias("n"),
    )


def score_histogram(df: DataFrame, bins: int = 20, score: str = "score") -> DataFrame:
    """Counts in every equal-width bin over [0, 1], empty bins included."""
    counts = df.withColumn("bin", equal_width_bin(score, 0.0, 1.0, bins)).where(F.col("bin").isNotNull()).groupBy(
        "bin").agg(F.count(F.lit(1)).alias("_n"))
    grid = df.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin"))
    return grid.join(F.broadcast(counts), "bin", "left").select(
        "bin",
        (F.col("bin") / F.lit(float(bins))).alias("lower"),
        ((F.col("bin") + 1) / F.lit(float(bins))).alias("upper"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("n"),
    )


def probability_loss(df: DataFrame, label: str = "label", score: str = "score", eps: float = 1e-7,
                     gamma: float = 2.0) -> DataFrame:
    """Mean log loss and focal loss of clipped probabilities."""
    p = F.least(F.greatest(F.col(score), F.lit(eps)), F.lit(1 - eps))
    pt = F.when(F.col(label) == 1, p).otherwise(1 - p)
    return df.agg(
        F.avg(-F.log(pt)).alias("log_loss"),
        F.avg(-F.pow(1 - pt, gamma) * F.log(pt)).alias("focal_loss"),
        F.count(F.lit(1)).alias("n"),
    )


def pearson_residuals(df: DataFrame, label: str = "label", score: str = "score") -> Column:
    s = F.col(score)
    return (F.col(label) - s) / F.sqrt(s * (1 - s))


def threshold_sweep(df: DataFrame, thresholds: Sequence[float], label: str = "label",
                    score: str = "score") -> DataFrame:
    """Macro F1 at each threshold from one aggregation pass; is_best marks the best, lowest on ties."""
    y, s = F.col(label), F.col(score)
    aggs = []
    for i, t in enumerate(thresholds):
        pred = s > F.lit(t)
        for name, cond in (("tp", (y == 1) & pred), ("fp", (y == 0) & pred),
                           ("tn", (y == 0) & ~pred), ("fn", (y == 1) & ~pred)):
            aggs.append(F.coalesce(F.sum(F.when(cond, 1).otherwise(0)), F.lit(0)).alias(f"{name}{i}"))
    wide = df.agg(*aggs)
    entries = F.array(*[
        F.struct(F.lit(float(t)).alias("threshold"), F.col(f"tp{i}").alias("tp"), F.col(f"fp{i}").alias("fp"),
                 F.col(f"tn{i}").alias("tn"), F.col(f"fn{i}").alias("fn"))
        for i, t in enumerate(thresholds)
    ])
    long = per_class(wide.select(F.inline(entries)))
    best = Window.orderBy(F.col("macro_f1").desc(), F.col("threshold").asc())
    # the window spans one row per threshold, a handful of rows
    return long.select("threshold", ((F.col("f0") + F.col("f1_")) / 2).alias("macro_f1")).withColumn(
        "is_best", F.row_number().over(best) == 1)
