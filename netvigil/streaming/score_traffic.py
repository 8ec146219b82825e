"""Continuous scoring of live traffic into an alert table.

Only the first delivery of a conn_id counts.  Within a micro-batch the earliest
arrival is kept; every connection seen is remembered by its id, so that a retry in
a later batch changes nothing, whatever values it carries.  Rows with invalid
features go to a reject table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from netvigil.operators.detector import Detector
from netvigil.operators.scoring import score_all
from netvigil.streaming.common import earlier_batches, first_in_batch, read_table_or_empty, write_batch

ALERT_SCHEMA = "conn_id bigint, capture_ts timestamp, arrival_ts timestamp, cluster int, score double"
SEEN_SCHEMA = "conn_id bigint"


def score_batch(spark: SparkSession, batch: DataFrame, batch_id: int, det: Detector, alerts: str, rejects: str, seen: str) -> None:
    scored = score_all(first_in_batch(batch), det, ["conn_id", "capture_ts", "arrival_ts"])
    fresh = scored.join(earlier_batches(spark, seen, batch_id, SEEN_SCHEMA), "conn_id", "left_anti").persist()
    try:
        write_batch(
            fresh.where(F.col("valid") & (F.col("score") > F.lit(det.threshold))).select(
                "conn_id", "capture_ts", "arrival_ts", "cluster", "score"
            ),
            alerts, batch_id,
        )
        write_batch(fresh.where(~F.col("valid")).select("conn_id", "capture_ts", "arrival_ts"), rejects, batch_id)
        write_batch(fresh.select("conn_id"), seen, batch_id)
    finally:
        fresh.unpersist()


def start(
    spark: SparkSession, source: DataFrame, det: Detector, alerts: str, rejects: str, seen: str, checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the alert stream; the detector is fixed when the stream starts."""
    writer = source.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, bid: score_batch(spark, df, bid, det, alerts, rejects, seen)
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def alert_table(spark: SparkSession, alerts: str) -> DataFrame:
    """Final alert rows (one per conn_id)."""
    return read_table_or_empty(spark, alerts, ALERT_SCHEMA).select(
        "conn_id", "capture_ts", "arrival_ts", "cluster", "score"
    )
