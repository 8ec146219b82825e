"""Detection metrics from confusion counts, 0.0 on a zero denominator."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

METRIC_COLUMNS = ["false_positive_rate", "accuracy", "precision", "recall", "f1"]


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as a double, 0.0 when den is 0 (never an ANSI error or null)."""
    den_d = den.cast("double")
    return F.when(den_d == 0, F.lit(0.0)).otherwise(num.cast("double") / den_d)


def detection_metrics(tp="tp", tn="tn", fp="fp", fn="fn") -> list[Column]:
    """The five rates over confusion-count columns, aliased by name."""
    tp, tn, fp, fn = (F.col(c) if isinstance(c, str) else c for c in (tp, tn, fp, fn))
    precision = safe_ratio(tp, tp + fp)
    recall = safe_ratio(tp, tp + fn)
    return [
        safe_ratio(fp, fp + tn).alias("false_positive_rate"),
        safe_ratio(tp + tn, tp + tn + fp + fn).alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
        safe_ratio(F.lit(2.0) * precision * recall, precision + recall).alias("f1"),
    ]


def confusion_counts(is_attack: Column, is_anomaly: Column) -> list[Column]:
    """tp, tn, fp, fn and anomaly (= tp + fp) as one aggregate, attack positive."""
    tp = F.count_if(is_attack & is_anomaly)
    return [
        tp.cast("bigint").alias("tp"),
        F.count_if(~is_attack & ~is_anomaly).cast("bigint").alias("tn"),
        F.count_if(~is_attack & is_anomaly).cast("bigint").alias("fp"),
        F.count_if(is_attack & ~is_anomaly).cast("bigint").alias("fn"),
        F.count_if(is_anomaly).cast("bigint").alias("anomaly"),
    ]
