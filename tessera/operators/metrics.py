"""Evaluation metrics as aggregates.

Curve areas are exact: rows are first grouped by distinct score, then
running totals in score order (range-partitioned, see ``numbering``) give
the true and false positives above every threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.numbering import running_totals


def regression_metrics(scored: DataFrame, prediction: str = "prediction",
                       label: str = "label") -> DataFrame:
    """Rows, mean squared error and its root; non-finite errors are null."""
    err = F.col(prediction) - F.col(label)
    agg = scored.agg(F.count(F.lit(1)).alias("pairs"), F.avg(err * err).alias("mse"))
    finite = F.col("mse").isNotNull() & ~F.isnan("mse") & (F.abs("mse") != float("inf"))
    mse = F.when(finite, F.col("mse"))
    return agg.select(F.col("pairs").cast("bigint"), mse.alias("mse"), F.sqrt(mse).alias("rmse"))


def binary_metrics(scored: DataFrame, score: str = "score", label: str = "label",
                   threshold: float = 0.5, pr_start: str = "first_precision") -> DataFrame:
    """ROC area (ties count half), PR area (trapezoids from recall 0) and accuracy.

    The PR curve starts at recall 0 with the first precision; ``pr_start='one'``
    starts it at precision 1 instead, as older releases of Spark did.  With one
    class only, both areas are null.
    """
    y = F.col(label)
    by_score = (scored.groupBy(score)
                .agg(F.sum(F.when(y == 1, 1).otherwise(0)).cast("long").alias("pos"),
                     F.sum(F.when(y == 1, 0).otherwise(1)).cast("long").alias("neg"),
                     F.sum(F.when((F.col(score) > threshold) == (y == 1), 1).otherwise(0))
                     .cast("long").alias("hit")))
    desc = by_score.withColumn("_order", -F.col(score))
    cum = running_totals(desc, ["_order"], ["pos", "neg"])
    tp, fp = F.col("cum_pos"), F.col("cum_neg")
    precision = tp / (tp + fp)
    prev_tp, prev_fp = tp - F.col("pos"), fp - F.col("neg")
    first = precision if pr_start == "first_precision" else F.lit(1.0)
    prev_precision = F.when(prev_tp + prev_fp == 0, first).otherwise(prev_tp / (prev_tp + prev_fp))
    parts = cum.agg(
        F.sum(F.col("pos") * (F.lit(0.0) - fp + F.col("neg") * 0.5)).alias("roc_part"),
        F.sum(F.col("pos") * (precision + prev_precision) / 2.0).alias("pr_part"),
        # From the stored running sums as well, so that no row is scored again.
        F.sum("pos").alias("P"), F.sum("neg").alias("N"), F.sum("hit").alias("hits"))
    both = (F.col("P") > 0) & (F.col("N") > 0)
    # sum pos * (negatives below) = sum pos * (N - cum_neg + neg/2); N enters once per positive.
    roc = (F.col("roc_part") + F.col("P") * F.col("N")) / (F.col("P") * F.col("N"))
    return parts.select(F.when(both, roc).alias("roc_auc"),
                      F.when(both, F.col("pr_part") / F.col("P")).alias("pr_auc"),
                      (F.col("hits") / (F.col("P") + F.col("N"))).alias("accuracy"))


def multiclass_metrics(pred: DataFrame, label: str = "label",
                       prediction: str = "prediction") -> DataFrame:
    """Count, accuracy, weighted recall and weighted F1 (weights are true-class shares) from confusion counts."""
    conf = pred.groupBy(label, prediction).agg(F.count(F.lit(1)).alias("c"))
    hit = F.when(F.col(label) == F.col(prediction), F.col("c")).otherwise(0)
    per_true = conf.groupBy(F.col(label).alias("k")).agg(
        F.sum("c").alias("actual"), F.sum(hit).alias("tp"))
    per_pred = conf.groupBy(F.col(prediction).alias("k")).agg(F.sum("c").alias("predicted"))
    per_class = per_true.join(per_pred, "k", "left").fillna(0, ["predicted"])
    p = F.col("tp") / F.col("predicted")
    r = F.col("tp") / F.col("actual")
    f1 = F.when((F.col("tp") > 0), 2 * p * r / (p + r)).otherwise(0.0)
    return per_class.agg(
        F.sum("actual").cast("bigint").alias("n"),
        (F.sum("tp") / F.sum("actual")).alias("accuracy"),
        (F.sum(F.col("actual") * r) / F.sum("actual")).alias("weighted_recall"),
        (F.sum(F.col("actual") * f1) / F.sum("actual")).alias("weighted_f1"))


def class_report(pred: DataFrame, classes: DataFrame, label: str, prediction: str = "prediction") -> DataFrame:
    """Counts, precision, recall and F1 of each of ``classes``, and a null row with sums and weighted means.

    Rows whose true class is not listed stay out.  A quotient with divisor 0 is 0.
    """
    conf = (pred.join(classes, label, "left_semi").groupBy(label, prediction).agg(F.count("*").alias("c")))
    sides = (conf.select(label, F.col("c").alias("docs"), F.lit(0).alias("predicted"),
                         F.when(F.col(label) == F.col(prediction), F.col("c")).otherwise(0).alias("correct"))
             .union(conf.select(prediction, F.lit(0), "c", F.lit(0)))
             .union(classes.select(label, F.lit(0), F.lit(0), F.lit(0))))
    counts = ["docs", "predicted", "correct"]
    each = sides.groupBy(label).agg(*[F.sum(c).cast("bigint").alias(c) for c in counts])

    def ratio(a, b):
        return F.coalesce(F.try_divide(a.cast("double"), b), F.lit(0.0))

    each = (each.withColumn("precision", ratio(F.col("correct"), F.col("predicted")))
            .withColumn("recall", ratio(F.col("correct"), F.col("docs")))
            .withColumn("f1", ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))))
    means = [F.try_divide(F.sum(F.col(c) * F.col("docs")), F.sum("docs")).alias(c) for c in ("precision", "recall", "f1")]
    total = each.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in counts], *means)
    return each.unionByName(total, allowMissingColumns=True)


def binary_metrics_by(scored: DataFrame, by: str, score: str = "score", label: str = "label",
                      threshold: Column | float = 0.5) -> DataFrame:
    """``binary_metrics`` for many models at once, one row per value of ``by``.

    All models share one grouping by score and one range-partitioned running
    total in (model, score) order; each model's running sums are rebased by
    the totals of the models before it (a table with one row per model).
    ``threshold`` may be a column, so every model can have its own.
    """
    y = F.col(label)
    thr = threshold if isinstance(threshold, Column) else F.lit(threshold)
    by_score = (scored.groupBy(by, score)
                .agg(F.sum(F.when(y == 1, 1).otherwise(0)).cast("long").alias("pos"),
                     F.sum(F.when(y == 1, 0).otherwise(1)).cast("long").alias("neg"),
                     F.sum(F.when((F.col(score) > thr) == (y == 1), 1).otherwise(0))
                     .cast("long").alias("hit")))
    cum = running_totals(by_score.withColumn("_order", -F.col(score)), [by, "_order"], ["pos", "neg"])
    # From the stored running sums as well, so that no row is scored again.
    totals = cum.groupBy(by).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"), F.sum("hit").alias("hits"))
    earlier = Window.orderBy(by).rowsBetween(Window.unboundedPreceding, -1)
    totals = (totals.withColumn("P_before", F.coalesce(F.sum("P").over(earlier), F.lit(0)))
              .withColumn("N_before", F.coalesce(F.sum("N").over(earlier), F.lit(0))))
    cum = cum.join(totals.select(by, "P_before", "N_before"), by)
    tp = F.col("cum_pos") - F.col("P_before")
    fp = F.col("cum_neg") - F.col("N_before")
    precision = tp / (tp + fp)
    prev_tp, prev_fp = tp - F.col("pos"), fp - F.col("neg")
    prev_precision = F.when(prev_tp + prev_fp == 0, precision).otherwise(prev_tp / (prev_tp + prev_fp))
    parts = cum.groupBy(by).agg(
        F.sum(F.col("pos") * (F.lit(0.0) - fp + F.col("neg") * 0.5)).alias("roc_part"),
        F.sum(F.col("pos") * (precision + prev_precision) / 2.0).alias("pr_part"))
    one = parts.join(totals.select(by, "P", "N", "hits"), by)
    both = (F.col("P") > 0) & (F.col("N") > 0)
    roc = (F.col("roc_part") + F.col("P") * F.col("N")) / (F.col("P") * F.col("N"))
    return one.select(by, F.when(both, roc).alias("roc_auc"),
                      F.when(both, F.col("pr_part") / F.col("P")).alias("pr_auc"),
                      (F.col("hits") / (F.col("P") + F.col("N"))).alias("accuracy"))
