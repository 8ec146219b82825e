"""Confusion counts and detection metrics, attack being the positive class."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netvigil.functions.rates import confusion_counts, detection_metrics

NORMAL_LABEL = "normal."


def is_attack(label: Column, normal: str = NORMAL_LABEL) -> Column:
    """Attack unless the label equals the normal label exactly; null is an attack."""
    return ~label.eqNullSafe(F.lit(normal))


def evaluate(
    scored: DataFrame, threshold: float, normal: str = NORMAL_LABEL, group: list[str] | None = None,
    with_rows: bool = False,
) -> DataFrame:
    """tp, tn, fp, fn, anomaly and the five rates from rows with label and score.

    One partial aggregate; an empty input gives zero counts and 0.0 rates.
    ``with_rows`` adds the row count as ``rows``.
    """
    attack = is_attack(F.col("label"), normal)
    anomaly = F.col("score") > F.lit(float(threshold))
    grouped = scored.groupBy(*group) if group else scored
    extra = [F.count(F.lit(1)).cast("bigint").alias("rows")] if with_rows else []
    counts = grouped.agg(*extra, *confusion_counts(attack, anomaly))
    return counts.select(*(group or []), *(["rows"] if with_rows else []), "tp", "tn", "fp", "fn", "anomaly",
                         *detection_metrics())


METRIC_ORDER = [
    ("TP", "tp"), ("TN", "tn"), ("FP", "fp"), ("FN", "fn"), ("Anomaly", "anomaly"),
    ("False Positive Rate", "false_positive_rate"), ("Accuracy", "accuracy"), ("Precision", "precision"),
    ("Recall", "recall"), ("F1-score", "f1"),
]


def report_rows(evaluation: DataFrame) -> DataFrame:
    """The one-row evaluation as ten (metric, value) rows with the report's names."""
    stacked = ", ".join(f"'{name}', CAST({col} AS DOUBLE)" for name, col in METRIC_ORDER)
    return evaluation.selectExpr(f"stack({len(METRIC_ORDER)}, {stacked}) AS (metric, value)")
