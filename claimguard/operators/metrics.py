"""Evaluation of fraud scores: decisions, counts, curves and areas.

Inputs are (label, score) tables with labels 0/1. Scores are first reduced
to one row per distinct score (a partially aggregated group-by), so a score
shared by a third of all rows costs one row. Running totals over the score
order are computed per range partition plus broadcast partition offsets,
never in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from claimguard.functions.numeric import zero_if_undefined
from claimguard.operators.ordering import with_running_totals


def decision(score: Column | str, t: float, inclusive: bool = True) -> Column:
    """1 when the score reaches the threshold (``>=`` when inclusive, else ``>``)."""
    s = F.col(score) if isinstance(score, str) else score
    return (s >= F.lit(t) if inclusive else s > F.lit(t)).cast("int")


def apply_threshold(df: DataFrame, t: float = 0.05, inclusive: bool = True, score: str = "score",
                    out: str = "predicted") -> DataFrame:
    """Adds the 0/1 decision at threshold ``t``."""
    return df.withColumn(out, decision(score, t, inclusive))


def confusion_counts(df: DataFrame, t: float, inclusive: bool = True, label: str = "label",
                     score: str = "score") -> DataFrame:
    """One row: tp, fp, fn, tn."""
    p, y = decision(score, t, inclusive), F.col(label)
    return df.agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
    )


def confusion_matrix(df: DataFrame, t: float = 0.05, inclusive: bool = True, label: str = "label",
                     score: str = "score") -> DataFrame:
    """Four rows (actual, predicted, count), empty cells included."""
    c = confusion_counts(df, t, inclusive, label, score)
    return c.select(F.inline(F.array(
        F.struct(F.lit(0).alias("actual"), F.lit(0).alias("predicted"), F.col("tn").alias("count")),
        F.struct(F.lit(0).alias("actual"), F.lit(1).alias("predicted"), F.col("fp").alias("count")),
        F.struct(F.lit(1).alias("actual"), F.lit(0).alias("predicted"), F.col("fn").alias("count")),
        F.struct(F.lit(1).alias("actual"), F.lit(1).alias("predicted"), F.col("tp").alias("count")),
    )))


def _rates(c: DataFrame) -> DataFrame:
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    return c.select(
        "*",
        zero_if_undefined(tp, tp + fn).alias("recall"),
        zero_if_undefined(tp, tp + fp).alias("precision"),
        zero_if_undefined(2 * tp, 2 * tp + fp + fn).alias("f1"),
        zero_if_undefined(tp + tn, tp + fp + fn + tn).alias("accuracy"),
    )


def binary_metrics(df: DataFrame, t: float = 0.05, inclusive: bool = True, label: str = "label",
                   score: str = "score") -> DataFrame:
    """Recall, precision, F1 and accuracy; a zero divisor gives 0. One row."""
    return _rates(confusion_counts(df, t, inclusive, label, score)).select("recall", "precision", "f1", "accuracy")


def classification_report(df: DataFrame, t: float = 0.05, inclusive: bool = True, label: str = "label",
                          score: str = "score") -> DataFrame:
    """Per-class precision, recall, F1 and support, then accuracy, macro and
    weighted averages, as five rows."""
    c = confusion_counts(df, t, inclusive, label, score)
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    total = tp + fp + fn + tn
    p1, r1 = zero_if_undefined(tp, tp + fp), zero_if_undefined(tp, tp + fn)
    p0, r0 = zero_if_undefined(tn, tn + fn), zero_if_undefined(tn, tn + fp)
    f1_1 = zero_if_undefined(2 * tp, 2 * tp + fp + fn)
    f1_0 = zero_if_undefined(2 * tn, 2 * tn + fn + fp)
    s1, s0 = (tp + fn).cast("double"), (tn + fp).cast("double")

    def weighted(a, b):
        return zero_if_undefined(a * s0 + b * s1, s0 + s1)

    def row(name, precision, recall, f1, support):
        return F.struct(F.lit(name).alias("row"), precision.cast("double").alias("precision"),
                        recall.cast("double").alias("recall"), f1.cast("double").alias("f1"),
                        support.cast("bigint").alias("support"))

    rows = F.array(
        row("0", p0, r0, f1_0, tn + fp),
        row("1", p1, r1, f1_1, tp + fn),
        row("accuracy", F.lit(None), F.lit(None), zero_if_undefined(tp + tn, total), total),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, total),
        row("weighted avg", weighted(p0, p1), weighted(r0, r1), weighted(f1_0, f1_1), total),
    )
    return c.select(F.inline(rows))


def score_histogram(df: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """One row per distinct score: positives and negatives with that score."""
    return df.filter(F.col(score).isNotNull() & F.col(label).isNotNull()).groupBy(F.col(score).alias("score")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg")
    )


def _auc_from_histogram(h: DataFrame, order_col: str) -> DataFrame:
    """Exact AUC from a histogram with running negatives (ties count half)."""
    cum = with_running_totals(h, [F.col(order_col).asc()], ["pos", "neg"])
    below = F.col("cum_neg") - F.col("neg")
    agg = cum.agg(
        F.sum(F.col("pos") * (below + 0.5 * F.col("neg"))).alias("_area"),
        F.sum("pos").cast("bigint").alias("positives"),
        F.sum("neg").cast("bigint").alias("negatives"),
    )
    return agg.select(
        F.try_divide(F.col("_area"), F.col("positives").cast("double") * F.col("negatives")).alias("auc"),
        F.coalesce("positives", F.lit(0)).cast("bigint").alias("positives"),
        F.coalesce("negatives", F.lit(0)).cast("bigint").alias("negatives"),
    )


def roc_auc(df: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """Exact area under the ROC curve: the share of (positive, negative)
    pairs ranked correctly, ties counting one half; null when a class is
    empty. One row with the class counts."""
    return _auc_from_histogram(score_histogram(df, label, score), "score")


def approx_roc_auc(df: DataFrame, bins: int = 100_000, label: str = "label", score: str = "score") -> DataFrame:
    """AUC from scores grouped into ``bins`` equal-width bins between the
    smallest and largest score; pairs within one bin count one half.

    The binned table has at most ``bins`` rows, so its running totals are a
    bounded single-task window; no global sort of the scores is needed.
    """
    s = F.col(score).cast("double")
    rng = df.select(F.min(s).alias("lo"), F.max(s).alias("hi"))
    lo, hi = rng.select("lo").scalar(), rng.select("hi").scalar()
    width = F.when(hi > lo, (hi - lo) / bins).otherwise(F.lit(1.0))
    b = F.least(F.floor((s - lo) / width), F.lit(bins - 1)).cast("bigint")
    h = df.filter(s.isNotNull() & F.col(label).isNotNull()).groupBy(b.alias("bin")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg")
    )
    w = Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    area = h.withColumn("below", F.coalesce(F.sum("neg").over(w), F.lit(0)))
    agg = area.agg(
        F.sum(F.col("pos") * (F.col("below") + 0.5 * F.col("neg"))).alias("_area"),
        F.sum("pos").cast("bigint").alias("positives"), F.sum("neg").cast("bigint").alias("negatives"),
    )
    return agg.select(
        F.try_divide(F.col("_area"), F.col("positives").cast("double") * F.col("negatives")).alias("auc_estimate"),
        F.coalesce("positives", F.lit(0)).cast("bigint").alias("positives"),
        F.coalesce("negatives", F.lit(0)).cast("bigint").alias("negatives"),
    )


def precision_recall_curve(df: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """Precision and recall of predicting 1 at ``score >= s`` for every
    distinct score s, plus the end point (threshold null, precision 1,
    recall 0)."""
    h = score_histogram(df, label, score)
    cum = with_running_totals(h, [F.col("score").desc()], ["pos", "neg"])
    total_pos = h.select(F.sum("pos")).scalar()
    points = cum.select(
        F.col("score").alias("threshold"),
        zero_if_undefined(F.col("cum_pos"), F.col("cum_pos") + F.col("cum_neg")).alias("precision"),
        zero_if_undefined(F.col("cum_pos"), total_pos).alias("recall"),
    )
    end = df.sparkSession.range(1).select(
        F.lit(None).cast("double").alias("threshold"), F.lit(1.0).alias("precision"), F.lit(0.0).alias("recall")
    )
    return points.unionByName(end)


def candidate_threshold(i: Column) -> Column:
    """The i-th of 100 even steps from 0.1 to 0.9."""
    return F.lit(0.1) + (F.lit(0.8) * i) / F.lit(99)


def best_threshold(df: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """The threshold among 100 even steps from 0.1 to 0.9 with the best F1
    when predicting 1 at ``score > t`` (ties to the lowest threshold), with
    its F1, the AUC and the confusion counts; one row.

    Each distinct score is reduced to k, the number of candidates below it,
    so the counts for all candidates come from a histogram of at most 101
    values of k.
    """
    h = score_histogram(df, label, score)
    k = F.size(F.filter(F.sequence(F.lit(0), F.lit(99)), lambda i: candidate_threshold(i) < F.col("score")))
    by_k = h.groupBy(k.alias("k")).agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    spark = df.sparkSession
    ks = spark.range(0, 101).select(F.col("id").cast("int").alias("k"))
    full = ks.join(F.broadcast(by_k), "k", "left").fillna(0, subset=["pos", "neg"])
    at_or_above = Window.orderBy(F.col("k").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    suffix = full.select("k", F.sum("pos").over(at_or_above).alias("tp"), F.sum("neg").over(at_or_above).alias("fp"))
    totals = h.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    P, N = totals.select("P").scalar(), totals.select("N").scalar()
    # Candidate i predicts 1 for scores whose k exceeds i, i.e. suffix sums from k = i + 1.
    cand = suffix.filter(F.col("k") >= 1).select(
        (F.col("k") - 1).alias("i"), F.col("tp").cast("bigint").alias("tp"), F.col("fp").cast("bigint").alias("fp"),
    ).withColumn("fn", (F.coalesce(P, F.lit(0)) - F.col("tp")).cast("bigint")).withColumn(
        "tn", (F.coalesce(N, F.lit(0)) - F.col("fp")).cast("bigint")
    )
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    scored = cand.withColumn("f1", zero_if_undefined(2 * tp, 2 * tp + fp + fn)).withColumn(
        "threshold", candidate_threshold(F.col("i"))
    )
    best = scored.orderBy(F.col("f1").desc(), F.col("i").asc()).limit(1)
    auc = roc_auc(df, label, score).select("auc")
    return best.select("threshold", "f1", auc.scalar().alias("auc"), "tp", "fp", "fn", "tn")
