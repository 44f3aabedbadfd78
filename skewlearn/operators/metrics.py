"""Evaluation of hard predictions: confusion counts, recalls, their product, accuracy, ROC area.

Inputs are long tables of (group keys..., label, prediction) with class
indices as doubles. Everything is a grouped count followed by arithmetic on
the tiny confusion table, so scoring is one aggregation over the predictions.

Conventions: ``recall_0`` is the recall of class 0 and ``recall_1`` of class
1; their product is the competition's TPR x TNR (no square root). Accuracy is
diagonal over total (not weighted precision). With hard 0/1 predictions the ROC
curve has one inner point, so its area is the mean of the two recalls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skewlearn.session import cut_lineage


def confusion_counts(pairs: DataFrame, keys: list[str], class_grid: DataFrame) -> DataFrame:
    """Zero-filled counts per (keys..., label, prediction).

    ``class_grid`` holds (keys..., label, prediction) for every cell that must
    appear; observed pairs outside it are still counted.
    """
    # Counts are one row per cell: materialize them once, they are read twice below.
    counts = cut_lineage(pairs.groupBy(*keys, "label", "prediction").agg(F.count("*").alias("n")))
    cells = class_grid.select(*keys, "label", "prediction").unionByName(
        counts.select(*keys, "label", "prediction")
    ).distinct()
    return cells.join(counts, [*keys, "label", "prediction"], "left").select(
        *keys, "label", "prediction", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")
    )


def class_recall(confusion: DataFrame, keys: list[str]) -> DataFrame:
    """Recall per (keys..., label): diagonal cell over the row total; NULL for an empty row."""
    return confusion.groupBy(*keys, "label").agg(
        F.sum(F.when(F.col("label") == F.col("prediction"), F.col("n")).otherwise(0)).alias("hit"),
        F.sum("n").alias("row_n"),
    ).select(
        *keys, "label",
        F.when(F.col("row_n") > 0, F.col("hit") / F.col("row_n")).alias("recall"),
    )


def binary_recalls(recall: DataFrame, keys: list[str]) -> DataFrame:
    """recall_0, recall_1 and tpr_tnr = recall_0 * recall_1 per key (two-class tables)."""
    return recall.groupBy(*keys).agg(
        F.max(F.when(F.col("label") == 0.0, F.col("recall"))).alias("recall_0"),
        F.max(F.when(F.col("label") == 1.0, F.col("recall"))).alias("recall_1"),
    ).select(*keys, "recall_0", "recall_1", (F.col("recall_0") * F.col("recall_1")).alias("tpr_tnr"))


def accuracy(confusion: DataFrame, keys: list[str]) -> DataFrame:
    """n (all cells) and accuracy = diagonal / n per key; NULL when n = 0."""
    return confusion.groupBy(*keys).agg(
        F.sum("n").cast("bigint").alias("n"),
        F.sum(F.when(F.col("label") == F.col("prediction"), F.col("n")).otherwise(0)).alias("hit"),
    ).select(*keys, "n", F.when(F.col("n") > 0, F.col("hit") / F.col("n")).alias("accuracy"))


def roc_auc_from_recalls(recalls: DataFrame, keys: list[str]) -> DataFrame:
    """ROC area of hard binary predictions: (recall_0 + recall_1) / 2."""
    return recalls.select(*keys, ((F.col("recall_0") + F.col("recall_1")) / 2.0).alias("roc_auc"))


def binary_report(predictions: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row with n00, n01, n10, n11, recalls, tpr_tnr, accuracy and roc_auc of 0/1 predictions."""
    y = F.col(label)
    p = F.col(prediction)
    cells = predictions.agg(
        F.count_if((y == 0.0) & (p == 0.0)).alias("n00"),
        F.count_if((y == 0.0) & (p == 1.0)).alias("n01"),
        F.count_if((y == 1.0) & (p == 0.0)).alias("n10"),
        F.count_if((y == 1.0) & (p == 1.0)).alias("n11"),
    )
    n00, n01, n10, n11 = (F.col(c) for c in ("n00", "n01", "n10", "n11"))
    r0 = F.when(n00 + n01 > 0, n00 / (n00 + n01))
    r1 = F.when(n10 + n11 > 0, n11 / (n10 + n11))
    total = n00 + n01 + n10 + n11
    return cells.select(
        "n00", "n01", "n10", "n11",
        r0.alias("recall_0"),
        r1.alias("recall_1"),
        (r0 * r1).alias("tpr_tnr"),
        F.when(total > 0, (n00 + n11) / total).alias("accuracy"),
        ((r0 + r1) / 2.0).alias("roc_auc"),
    )


def _running(rows: DataFrame, sums: dict[str, str]) -> DataFrame:
    """Adds running sums from the highest threshold down, in exact decimals.

    Thresholds are summed within a thousandth, and thousandths among themselves, so no
    task sorts the whole curve.
    """
    rows = rows.withColumn("part", F.floor(F.col("threshold") * 1000))
    inside = Window.partitionBy("part").orderBy(F.desc("threshold"))
    above = Window.partitionBy(F.lit(0)).orderBy(F.desc("part")).rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy("part").agg(*(F.sum(c).alias(f"{c} of part") for c in sums))
    totals = totals.select("part", *(F.coalesce(F.sum(f"{c} of part").over(above), F.lit(0)).alias(f"{c} above") for c in sums))
    both = rows.join(totals, "part")
    return both.withColumns({new: F.sum(c).over(inside) + F.col(f"{c} above") for c, new in sums.items()}).select(*rows.columns[:-1], *sums.values())


def roc_curve(scored: DataFrame) -> DataFrame:
    """Every distinct ``score`` as a threshold for class 1, with what it finds of both classes.

    Returns ``threshold``, ``n01`` and ``n11`` (rows of class 0 and 1 that score at least that),
    ``false_alarm``, ``recall_1``, ``precision`` and ``area`` (under the straight lines through
    all points down to this one). Where a class has no rows, its measures are null.
    """
    own = scored.groupBy(F.col("score").alias("threshold")).agg(
        F.count_if(F.col("label") == 0.0).cast("decimal(18, 0)").alias("own0"), F.count_if(F.col("label") == 1.0).cast("decimal(18, 0)").alias("own1")
    )
    curve = _running(cut_lineage(own), {"own0": "n01", "own1": "n11"})
    # Twice the area between a point and the one before, in rows.
    curve = curve.withColumn("strip", (F.col("own0") * (2 * F.col("n11") - F.col("own1"))).cast("decimal(36, 0)"))
    curve = _running(cut_lineage(curve), {"strip": "twice"})
    totals = own.agg(F.sum("own0").alias("all0"), F.sum("own1").alias("all1"))
    n01, n11, all0, all1 = (F.col(c).cast("double") for c in ("n01", "n11", "all0", "all1"))
    return curve.crossJoin(F.broadcast(totals)).select(
        "threshold",
        F.col("n01").cast("long"),
        F.col("n11").cast("long"),
        F.try_divide(n01, all0).alias("false_alarm"),
        F.try_divide(n11, all1).alias("recall_1"),
        F.try_divide(n11, n01 + n11).alias("precision"),
        F.try_divide(F.col("twice").cast("double"), 2 * all0 * all1).alias("area"),
    )
