"""Held-out quality of a risk score: ROC-AUC, confusion counts and the classification report."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from workforce.operators.ordering import running_total

CLASS_NAMES = {0: "Stayed", 1: "Left"}


def roc_auc(scored: DataFrame, score_col: str = "score", label_col: str = "label") -> DataFrame:
    """One row ``auc``: the chance that a random positive outscores a random negative, ties half.

    Rows are first reduced to one per distinct score with positive and
    negative counts, then the negatives below each score come from an exact
    running total over the sorted scores (spread over many tasks), so the
    whole computation is two aggregations and a prefix sum.
    """
    per_score = scored.groupBy(score_col).agg(
        F.count_if(F.col(label_col) == 1).alias("_pos"), F.count_if(F.col(label_col) != 1).alias("_neg")
    )
    ranked = running_total(per_score, [F.asc(score_col)], ["_neg"], prefix="_below_")
    # Pairs of a positive and a negative soon exceed 64 bits.
    pos = F.col("_pos").cast("decimal(18,0)")
    totals = ranked.agg(
        F.sum(pos * (F.col("_below__neg") * 2 + F.col("_neg"))).alias("_twice_wins"),
        F.sum("_pos").alias("_p"),
        F.sum("_neg").alias("_n"),
    )
    return totals.select(
        F.when((F.col("_p") > 0) & (F.col("_n") > 0), F.col("_twice_wins").cast("double") / (F.col("_p").cast("double") * F.col("_n") * 2.0))
        .cast("double")
        .alias("auc")
    )


def confusion_matrix(scored: DataFrame, label_col: str = "label", predicted_col: str = "predicted") -> DataFrame:
    """Exactly four rows (actual, predicted, count) over {0, 1} x {0, 1}, empty cells counted as 0."""
    counts = scored.agg(
        *[
            F.count_if((F.col(label_col) == a) & (F.col(predicted_col) == p)).alias(f"c{a}{p}")
            for a in (0, 1)
            for p in (0, 1)
        ]
    )
    return counts.selectExpr(
        "stack(4, 0, 0, c00, 0, 1, c01, 1, 0, c10, 1, 1, c11) as (actual, predicted, count)"
    ).select(F.col("actual").cast("int"), F.col("predicted").cast("int"), F.col("count").cast("long"))


def classification_report(confusion: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support per class, accuracy, and macro and weighted averages.

    Takes :func:`confusion_matrix` output.  Undefined ratios are 0.
    """
    wide = confusion.agg(
        *[
            F.sum(F.when((F.col("actual") == a) & (F.col("predicted") == p), F.col("count")).otherwise(0)).alias(f"c{a}{p}")
            for a in (0, 1)
            for p in (0, 1)
        ]
    )

    def ratio(num, den):
        return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))

    c00, c01, c10, c11 = (F.col(n) for n in ("c00", "c01", "c10", "c11"))
    prec0, rec0 = ratio(c00, c00 + c10), ratio(c00, c00 + c01)
    prec1, rec1 = ratio(c11, c11 + c01), ratio(c11, c11 + c10)
    wide = wide.select(
        prec0.alias("p0"), rec0.alias("r0"), prec1.alias("p1"), rec1.alias("r1"),
        (c00 + c01).cast("double").alias("s0"), (c10 + c11).cast("double").alias("s1"),
        ratio(c00 + c11, c00 + c01 + c10 + c11).alias("acc"),
    )
    wide = wide.withColumn("f0", ratio(F.col("p0") * F.col("r0") * 2, F.col("p0") + F.col("r0"))).withColumn(
        "f1", ratio(F.col("p1") * F.col("r1") * 2, F.col("p1") + F.col("r1"))
    )
    n = F.col("s0") + F.col("s1")

    def weighted(a, b):
        return ratio(F.col(a) * F.col("s0") + F.col(b) * F.col("s1"), n)

    wide = wide.select(
        "*",
        ((F.col("p0") + F.col("p1")) / 2).alias("mp"), ((F.col("r0") + F.col("r1")) / 2).alias("mr"),
        ((F.col("f0") + F.col("f1")) / 2).alias("mf"),
        weighted("p0", "p1").alias("wp"), weighted("r0", "r1").alias("wr"), weighted("f0", "f1").alias("wf"),
    )
    rows = [
        ("precision", CLASS_NAMES[0], "p0"), ("recall", CLASS_NAMES[0], "r0"), ("f1", CLASS_NAMES[0], "f0"),
        ("support", CLASS_NAMES[0], "s0"),
        ("precision", CLASS_NAMES[1], "p1"), ("recall", CLASS_NAMES[1], "r1"), ("f1", CLASS_NAMES[1], "f1"),
        ("support", CLASS_NAMES[1], "s1"),
        ("accuracy", "all", "acc"),
        ("precision", "macro avg", "mp"), ("recall", "macro avg", "mr"), ("f1", "macro avg", "mf"),
        ("precision", "weighted avg", "wp"), ("recall", "weighted avg", "wr"), ("f1", "weighted avg", "wf"),
    ]
    pairs = ", ".join(f"'{m}', '{c}', CAST(`{col}` AS DOUBLE)" for m, c, col in rows)
    return wide.selectExpr(f"stack({len(rows)}, {pairs}) as (metric, class, value)")
