"""Jobs over the history of detectors and scores: past flags reproduced, and thresholds from stored summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netvigil.functions.distance import nearest_of_chosen
from netvigil.functions.validity import valid_features
from netvigil.operators.features import hashed_slots
from netvigil.plans.common import catalog_detector, one_row_each, scored_connections, traffic
from netvigil.schema import CATEGORICAL
from netvigil.session import scratch_path
from netvigil.sources.detector_store import load_all_from_catalog
from netvigil.sources.tables import read_table

SKETCH_SIZE = 2000  # ranks are then off by 0.15% at most, nearly always


def score_with_detector_in_force(spark: SparkSession, data_dir: str, detectors: DataFrame | None = None) -> DataFrame:
    """Every live connection scored by the newest detector that existed when it was captured.

    ``detectors`` is the history of detectors, by default the stored one; of two
    created at the same time the larger id counts. A connection captured before the
    first has no detector, one with an invalid feature no score. Each row looks its
    detector up by time and is scored where it is read.
    """
    detectors = read_table(spark, data_dir, "detectors") if detectors is None else detectors
    by_id = {d.detector_id: d for d in load_all_from_catalog(detectors, read_table(spark, data_dir, "detector_centers"))}
    created = sorted((r[0], r[1]) for r in detectors.select(F.unix_micros("created_ts"), "detector_id").collect())
    history = [by_id[i] for _, i in created]
    marked = traffic(spark, data_dir).withColumn("valid", valid_features()).withColumns({c: F.when(F.col("valid"), F.col(c)) for c in CATEGORICAL})
    if history:
        prepared, slots = hashed_slots(marked, history[0].buckets)
        nearest = nearest_of_chosen(slots, F.unix_micros("capture_ts"), [t for t, _ in created], [d.centers for d in history])
        scored = prepared.withColumn("n", nearest).select("conn_id", "arrival_ts", F.col("n.choice").alias("choice"), F.when(F.col("valid") & (F.col("n.choice") >= 0), F.col("n.score")).alias("score"))
    else:
        scored = marked.select("conn_id", "arrival_ts", F.lit(-1).alias("choice"), F.lit(None).cast("double").alias("score"))
    first = one_row_each(scored, ["conn_id", "choice", "score"])
    chosen = lambda values, kind: F.get(F.lit(values).cast(f"array<{kind}>"), F.when(F.col("choice") >= 0, F.col("choice")))
    return first.select(
        "conn_id", chosen([d.detector_id for d in history], "long").alias("detector_id"), "score",
        (F.col("score") > chosen([float(d.threshold) for d in history], "double")).alias("is_anomaly"),
    )


def save_daily_sketches(scored: DataFrame, path: str) -> None:
    """Write one quantile sketch of the scores of each UTC day of capture: day, rows and sketch.

    A sketch has the same size for any traffic, and is built up in partial
    aggregates. Days that are already there are replaced, others kept.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("capture_ts") / 86400).cast("int"))
    sketches = scored.groupBy(day.alias("day")).agg(F.count("*").alias("rows"), F.kll_sketch_agg_double("score", SKETCH_SIZE).alias("sketch"))
    sketches.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


def thresholds_of_ranges(sketches: DataFrame, percentile: float = 0.95) -> DataFrame:
    """first_day, last_day, rows and threshold for every range of days, from the stored sketches alone."""
    ends = sketches.select(F.col("day").alias("first_day")).join(sketches.select(F.col("day").alias("last_day")), F.col("first_day") <= F.col("last_day"))
    merged = ends.join(sketches, F.col("day").between(F.col("first_day"), F.col("last_day"))).groupBy("first_day", "last_day").agg(
        F.sum("rows").alias("rows"), F.kll_merge_agg_double("sketch").alias("sketch")
    )
    return merged.select("first_day", "last_day", "rows", F.kll_sketch_get_quantile_double("sketch", F.lit(float(percentile))).alias("threshold"))


def threshold_from_daily_sketches(
    spark: SparkSession, data_dir: str, detector_id: int | str | None = None, out_dir: str | None = None, percentile: float = 0.95
) -> DataFrame:
    """The anomaly threshold over every range of days of two weeks of live traffic.

    The daily summaries are kept in ``out_dir``, a fresh scratch folder by default.
    """
    out = out_dir or scratch_path(spark, "daily-sketches")
    det = catalog_detector(spark, data_dir, detector_id)
    weeks = [scored_connections(read_table(spark, data_dir, t), det, ["capture_ts"]) for t in ("conn_traffic", "conn_traffic_next")]
    save_daily_sketches(weeks[0].unionByName(weeks[1]), out)
    return thresholds_of_ranges(spark.read.schema("rows long, sketch binary, day date").parquet(out), percentile)
