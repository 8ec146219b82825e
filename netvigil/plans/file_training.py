"""From CSV files to an anomaly count: train, save, load and score without any stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netvigil.operators.detector import Detector
from netvigil.operators.scoring import score_rows
from netvigil.operators.training import FitSettings, fit_detector
from netvigil.session import scratch_path
from netvigil.sources.connection_files import read_connections
from netvigil.sources.detector_store import load_detector, save_detector
from netvigil.sources.reports import write_key_values


def _rows_and_anomalies(rows: DataFrame, det: Detector) -> tuple[int, int]:
    return tuple(score_rows(rows, det).agg(F.count(F.lit(1)), F.count_if(F.col("score") > F.lit(det.threshold))).first())


def train_save_score(
    spark: SparkSession, labeled: str | list[str], unlabeled: str | list[str], out_dir: str | None = None,
    overwrite: bool = False, settings: FitSettings | None = None,
) -> DataFrame:
    """Fit a detector on the labeled files and count the anomalies in the unlabeled ones.

    The labels are ignored. The detector is saved to ``<out_dir>/detector`` and
    loaded from there before anything is scored, so the counts are those that any
    later job gets; ``<out_dir>/report`` holds ``anomaly_count=<n>``. One row:
    train_rows, threshold, train_anomalies, rows_scored and anomaly_count.
    """
    out = out_dir or scratch_path(spark, "file-training")
    train = read_connections(spark, labeled, labeled=True)
    traffic = read_connections(spark, unlabeled, labeled=False)
    save_detector(spark, fit_detector(train, settings, key="row_id").detector, f"{out}/detector", overwrite=overwrite)
    det = load_detector(spark, f"{out}/detector")
    train_rows, train_anomalies = _rows_and_anomalies(train, det)
    rows_scored, anomalies = _rows_and_anomalies(traffic, det)
    report = spark.createDataFrame([("anomaly_count", float(anomalies))], "metric string, value double")
    write_key_values(report, f"{out}/report", mode="overwrite" if overwrite else "errorifexists")
    return spark.createDataFrame(
        [(train_rows, det.threshold, train_anomalies, rows_scored, anomalies)],
        "train_rows bigint, threshold double, train_anomalies bigint, rows_scored bigint, anomaly_count bigint",
    )
