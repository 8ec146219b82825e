"""Hourly capture-time windows of scored live traffic, emitted once when final.

A window [s, s + 1h) accepts a first arrival until s + 2h of arrival time;
later rows are counted as dropped.  Because the stream is in arrival order,
a window is final once the largest arrival seen passes its close time, and
it is then emitted exactly once.  ``finish`` emits the windows still open
when the input ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from netvigil.operators.detector import Detector
from netvigil.operators.scoring import score_all
from netvigil.streaming.common import earlier_batches, first_in_batch, read_table_or_empty, write_batch

SEEN_SCHEMA = (
    "conn_id bigint, window_start timestamp, arrival_ts timestamp, late boolean, valid boolean, anomaly boolean"
)
WINDOW_SCHEMA = (
    "window_start timestamp, window_end timestamp, rows bigint, rejected bigint, anomalies bigint"
)
HOUR = 3600
LATENESS = 3600


def _hour_start(ts):
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / HOUR) * HOUR)


def _close_time(window_start):
    return F.timestamp_seconds(F.unix_seconds(window_start) + HOUR + LATENESS)


def _windows(seen: DataFrame) -> DataFrame:
    counted = seen.where(~F.col("late"))
    return counted.groupBy("window_start").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(~F.col("valid")).cast("bigint").alias("rejected"),
        F.count_if(F.col("anomaly")).cast("bigint").alias("anomalies"),
    ).select("window_start", F.timestamp_seconds(F.unix_seconds("window_start") + HOUR).alias("window_end"),
             "rows", "rejected", "anomalies")


def count_batch(spark: SparkSession, batch: DataFrame, batch_id: int, det: Detector, seen_path: str, emitted_path: str) -> None:
    first = first_in_batch(batch)
    earlier = earlier_batches(spark, seen_path, batch_id, SEEN_SCHEMA)
    fresh = first.join(earlier.select("conn_id"), "conn_id", "left_anti")
    scored = score_all(fresh, det, ["conn_id", "capture_ts", "arrival_ts"])
    ws = _hour_start(F.col("capture_ts"))
    rows = scored.select(
        "conn_id", ws.alias("window_start"), "arrival_ts",
        (F.col("arrival_ts") > _close_time(ws)).alias("late"),
        "valid", F.coalesce(F.col("score") > F.lit(det.threshold), F.lit(False)).alias("anomaly"),
    )
    write_batch(rows, seen_path, batch_id)
    # Close every window whose close time the stream has passed and emit it once.
    all_seen = read_table_or_empty(spark, seen_path, SEEN_SCHEMA).where(F.col("batch_id") <= F.lit(batch_id))
    watermark = all_seen.agg(F.max("arrival_ts")).first()[0]
    emitted = earlier_batches(spark, emitted_path, batch_id, WINDOW_SCHEMA).select("window_start")
    closing = all_seen.where(_close_time(F.col("window_start")) < F.lit(watermark)) if watermark else all_seen.limit(0)
    final = _windows(closing).join(emitted, "window_start", "left_anti")
    write_batch(final, emitted_path, batch_id)


def start(
    spark: SparkSession, source: DataFrame, det: Detector, seen_path: str, emitted_path: str, checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    writer = source.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, bid: count_batch(spark, df, bid, det, seen_path, emitted_path)
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def finish(spark: SparkSession, seen_path: str, emitted_path: str) -> DataFrame:
    """Final result at the end of input: emitted windows, then the ones still open,
    each with the late first arrivals counted against it."""
    seen = read_table_or_empty(spark, seen_path, SEEN_SCHEMA)
    emitted = read_table_or_empty(spark, emitted_path, WINDOW_SCHEMA).drop("batch_id")
    still_open = _windows(seen).join(emitted.select("window_start"), "window_start", "left_anti")
    windows = emitted.unionByName(still_open)
    late = seen.where("late").groupBy("window_start").agg(F.count(F.lit(1)).cast("bigint").alias("late_dropped"))
    every = seen.select("window_start").distinct()
    base = every.join(windows, "window_start", "left")
    return base.join(late, "window_start", "left").select(
        "window_start",
        F.timestamp_seconds(F.unix_seconds("window_start") + HOUR).alias("window_end"),
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("rejected", F.lit(0)).cast("bigint").alias("rejected"),
        F.coalesce("anomalies", F.lit(0)).cast("bigint").alias("anomalies"),
        F.coalesce("late_dropped", F.lit(0)).cast("bigint").alias("late_dropped"),
    )
