"""Continuous watch on the anomaly scores of each service, compared from day to day.

A running distribution of the scores is kept for each service and UTC day of
arrival, as quantile sketches that are merged when the day is over. The stream is
in arrival order, so a day is over for all services as soon as any row of a later
day arrives; it is then reported once. What is kept of closed days is one small
summary per service, so a batch never reads the scores of the past again.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from netvigil.operators.detector import Detector
from netvigil.operators.scoring import score_all
from netvigil.plans.common import first_delivery
from netvigil.streaming.common import earlier_batches, read_table_or_empty, write_batch

SEEN_SCHEMA = "conn_id bigint"
SKETCH_SCHEMA = "service string, day date, rows bigint, sketch binary"
REPORT_SCHEMA = "service string, day date, rows bigint, p95 double, drift double"
LATEST_SCHEMA = "service string, day date, points array<double>"
SKETCH_SIZE = 2000  # ranks are then off by 0.15% at most, nearly always
POINTS = 100  # a drift is off by one in so many, besides the error of the sketches


def largest_gap(a, b):
    """Largest difference between two distributions' shares of values up to any x.

    Both are arrays of equally many quantiles, evenly spaced in rank.
    """
    up_to = lambda values, x: F.size(F.filter(values, lambda v: v <= x))
    return F.array_max(F.transform(F.concat(a, b), lambda x: F.abs(up_to(a, x) - up_to(b, x)))) / F.size(a)


def days_over(spark: SparkSession, folder: str, batch_id: int, today: date | None) -> DataFrame:
    """The report, with each day's ``points``, of the days before ``today`` that are not reported yet; all if it is None."""
    latest = earlier_batches(spark, f"{folder}/latest", batch_id, LATEST_SCHEMA)
    newest, closed = latest.agg(F.max("batch_id"), F.max("day")).first()
    latest = latest.where(F.col("batch_id") == F.lit(newest)).drop("batch_id")
    open_days = read_table_or_empty(spark, f"{folder}/sketches", SKETCH_SCHEMA).where(F.col("batch_id") <= F.lit(batch_id))
    if closed:
        open_days = open_days.where(F.col("day") > F.lit(closed))
    if today:
        open_days = open_days.where(F.col("day") < F.lit(today))
    ranks = F.array(*(F.lit((i + 0.5) / POINTS) for i in range(POINTS)))
    days = open_days.groupBy("service", "day").agg(F.sum("rows").alias("rows"), F.kll_merge_agg_double("sketch").alias("sketch")).select(
        "service", "day", "rows", F.kll_sketch_get_quantile_double("sketch", F.lit(0.95)).alias("p95"), F.kll_sketch_get_quantile_double("sketch", ranks).alias("points"))
    before = F.lag("points").over(Window.partitionBy("service").orderBy("day"))
    followed = days.unionByName(latest, allowMissingColumns=True).withColumn("before", before).where("rows is not null")
    return followed.select("service", "day", "rows", "p95", largest_gap(F.col("before"), F.col("points")).alias("drift"), "points")


def watch_batch(spark: SparkSession, batch: DataFrame, batch_id: int, det: Detector, folder: str) -> None:
    """Add a micro-batch to the running distributions and report the days that it ends."""
    scored = first_delivery(score_all(batch, det, ["conn_id", "arrival_ts", "service"]), ["conn_id", "arrival_ts", "service", "score", "valid"])
    day = F.date_from_unix_date(F.floor(F.unix_seconds("arrival_ts") / 86400).cast("int"))
    fresh = scored.withColumn("day", day).join(earlier_batches(spark, f"{folder}/seen", batch_id, SEEN_SCHEMA), "conn_id", "left_anti").persist()
    try:
        write_batch(fresh.select("conn_id"), f"{folder}/seen", batch_id)
        sketches = fresh.where("valid").groupBy("service", "day").agg(F.count("*").alias("rows"), F.kll_sketch_agg_double("score", SKETCH_SIZE).alias("sketch"))
        write_batch(sketches, f"{folder}/sketches", batch_id)
        today = fresh.agg(F.max("day")).first()[0]
    finally:
        fresh.unpersist()
    if today is None:
        return
    over = days_over(spark, folder, batch_id, today).persist()
    try:
        if over.isEmpty():
            return
        write_batch(over.drop("points"), f"{folder}/report", batch_id)
        known = earlier_batches(spark, f"{folder}/latest", batch_id, LATEST_SCHEMA)
        known = known.where(F.col("batch_id") == F.lit(known.agg(F.max("batch_id")).first()[0])).drop("batch_id")
        latest = over.select("service", "day", "points").unionByName(known).groupBy("service").agg(F.max_by(F.struct("day", "points"), "day").alias("last"))
        write_batch(latest.select("service", "last.*"), f"{folder}/latest", batch_id)
    finally:
        over.unpersist()


def start(spark: SparkSession, source: DataFrame, det: Detector, folder: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the watch; its tables lie below ``folder``, the reported days in ``folder``/report."""
    writer = source.writeStream.option("checkpointLocation", checkpoint).foreachBatch(lambda df, bid: watch_batch(spark, df, bid, det, folder))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def finish(spark: SparkSession, folder: str) -> DataFrame:
    """service, day, rows, p95 and drift at the end of the input: the reported days, then those still open."""
    reported = read_table_or_empty(spark, f"{folder}/report", REPORT_SCHEMA).drop("batch_id")
    return reported.unionByName(days_over(spark, folder, 2**62, None).drop("points"))
