"""Classifier evaluation over scored rows ``(model, label, score)``.

Counts come from one grouped aggregate per model.  ROC quantities need, for
every distinct score, how many positives and negatives score at least as high;
a window ordered over all scores of a model would run in one task, so scores
are cut into buckets of equal width in log-odds, which also tell apart the many
scores near 0 and 1: bucket totals (a
table of at most ``models x buckets`` rows) give each bucket's offset, and a
window within each bucket adds the local running sums.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROC_BUCKETS = 1024
LEAST_ODDS = 1e-9


def _safe_div(a: Column, b: Column) -> Column:
    return F.when(b != 0, a.cast("double") / b).otherwise(F.lit(0.0))


def confusion_counts(scored: DataFrame, model: str = "model", label: str = "churn_binary",
                     score: str = "churn_probability", threshold: float = 0.5) -> DataFrame:
    """``tn, fp, fn, tp`` per model; predicted 1 when score > threshold."""
    s = scored.where(F.col(score).isNotNull())
    pred = F.col(score) > threshold
    y = F.col(label) == 1
    return s.groupBy(model).agg(
        F.count_if(~y & ~pred).alias("tn"), F.count_if(~y & pred).alias("fp"),
        F.count_if(y & ~pred).alias("fn"), F.count_if(y & pred).alias("tp"),
    )


def binary_metrics(counts: DataFrame, model: str = "model") -> DataFrame:
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    return counts.select(
        model,
        _safe_div(tp + tn, tp + tn + fp + fn).alias("accuracy"),
        _safe_div(tp, tp + fp).alias("precision"),
        _safe_div(tp, tp + fn).alias("recall"),
        _safe_div(2 * tp, 2 * tp + fp + fn).alias("f1"),
    )


def classification_report(counts: DataFrame, model: str = "model") -> DataFrame:
    """Per-class precision, recall, F1 and support, accuracy, macro and weighted averages."""
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    n = tn + fp + fn + tp
    p0, r0 = _safe_div(tn, tn + fn), _safe_div(tn, tn + fp)
    p1, r1 = _safe_div(tp, tp + fp), _safe_div(tp, tp + fn)

    def f1(p, r):
        return F.when(p + r > 0, 2 * p * r / (p + r)).otherwise(F.lit(0.0))

    f0, f1_ = f1(p0, r0), f1(p1, r1)
    s0, s1 = (tn + fp), (tp + fn)
    acc = _safe_div(tp + tn, n)

    def row(name, p, r, f, s):
        return F.struct(F.lit(name).alias("label"), p.cast("double").alias("precision"),
                        r.cast("double").alias("recall"), f.cast("double").alias("f1_score"),
                        s.cast("long").alias("support"))

    rows = F.array(
        row("No Churn", p0, r0, f0, s0),
        row("Churn", p1, r1, f1_, s1),
        row("accuracy", F.lit(None), F.lit(None), acc, n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1_) / 2, n),
        row("weighted avg", _safe_div(p0 * s0 + p1 * s1, n), _safe_div(r0 * s0 + r1 * s1, n),
            _safe_div(f0 * s0 + f1_ * s1, n), n),
    )
    return counts.select(model, F.inline(rows))


def score_counts(scored: DataFrame, model: str = "model", label: str = "churn_binary",
                 score: str = "churn_probability") -> DataFrame:
    """Positives and negatives per model and distinct score (NULL scores skipped)."""
    return (scored.where(F.col(score).isNotNull())
            .groupBy(model, F.col(score).alias("score"))
            .agg(F.count_if(F.col(label) == 1).alias("pos"),
                 F.count_if(F.col(label) != 1).alias("neg")))


def cumulative_from_top(counts: DataFrame, model: str = "model",
                        buckets: int = ROC_BUCKETS) -> DataFrame:
    """Adds ``pos_ge``/``neg_ge`` (rows scoring >= score) and class totals ``P``/``N``.

    Buckets are equal slices of the log-odds, numbered from the top (scores
    beyond ``LEAST_ODDS`` of 0 and 1 fall in the end buckets; only the order
    of buckets matters for correctness).  Bucket totals form a table of at most
    ``models x buckets`` rows, whose running sums give each bucket's offset
    and whose sums give the class totals; it is broadcast back, and a window
    within each bucket adds the local running sums.
    """
    p = F.least(F.greatest("score", F.lit(LEAST_ODDS)), F.lit(1 - LEAST_ODDS))
    widest = -math.log(LEAST_ODDS)
    b = F.floor((widest - F.log(p / (1 - p))) / (2 * widest) * (buckets - 1)).cast("int")
    with_b = counts.withColumn("bucket", b)
    totals = with_b.groupBy(model, "bucket").agg(F.sum("pos").alias("bp"), F.sum("neg").alias("bn"))
    above = Window.partitionBy(model).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(model)
    offsets = totals.select(model, "bucket",
                            F.coalesce(F.sum("bp").over(above), F.lit(0)).alias("off_pos"),
                            F.coalesce(F.sum("bn").over(above), F.lit(0)).alias("off_neg"),
                            F.sum("bp").over(whole).alias("P"), F.sum("bn").over(whole).alias("N"))
    within = (Window.partitionBy(model, "bucket").orderBy(F.col("score").desc())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (with_b.join(F.broadcast(offsets), [model, "bucket"])
            .select(model, "score", "pos", "neg", "P", "N",
                    (F.col("off_pos") + F.sum("pos").over(within)).alias("pos_ge"),
                    (F.col("off_neg") + F.sum("neg").over(within)).alias("neg_ge")))


def roc_curve(scored: DataFrame, model: str = "model", **kw) -> DataFrame:
    """FPR and TPR per model at every distinct score threshold."""
    cum = cumulative_from_top(score_counts(scored, model=model, **kw), model=model)
    return cum.select(
        model, F.col("score").alias("threshold"),
        F.when(F.col("N") > 0, F.col("neg_ge") / F.col("N")).alias("fpr"),
        F.when(F.col("P") > 0, F.col("pos_ge") / F.col("P")).alias("tpr"),
    )


def roc_auc(scored: DataFrame, model: str = "model", **kw) -> DataFrame:
    """Exact area under the ROC curve; a tied pair counts one half.

    ``sum over scores of pos * (2 * negatives below + negatives tied)``, over
    ``2 * P * N``, in decimal arithmetic so large counts do not lose precision.
    """
    cum = cumulative_from_top(score_counts(scored, model=model, **kw), model=model)
    dec = "decimal(38,0)"
    neg_below = F.col("N") - F.col("neg_ge")
    term = F.col("pos").cast(dec) * (neg_below * 2 + F.col("neg")).cast(dec)
    agg = cum.groupBy(model).agg(F.sum(term).alias("u2"), F.first("P").alias("P"),
                                 F.first("N").alias("N"))
    return agg.select(model, F.when((F.col("P") > 0) & (F.col("N") > 0),
                                    F.col("u2").cast("double") / (F.col("P").cast("double") * F.col("N") * 2))
                      .alias("roc_auc"))


def risk_level(p: Column) -> Column:
    """'High' at >= 0.66, 'Medium' at >= 0.33, else 'Low'; NULL stays NULL."""
    return F.when(p >= 0.66, "High").when(p >= 0.33, "Medium").when(p.isNotNull(), "Low")
