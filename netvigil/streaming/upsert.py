"""Continuous keyed merge of live traffic.

Each micro-batch is merged by conn_id and written under its batch id; the
connections table is the merge of these states, so batch sizes, restarts and a
replayed batch cannot add a second row for a conn_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from netvigil.operators.merge import merge_connections, merged_connections
from netvigil.streaming.common import TRAFFIC_SCHEMA, read_table_or_empty, write_batch


def start(spark: SparkSession, source: DataFrame, states_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    writer = source.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, bid: write_batch(merged_connections(df), states_path, bid)
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def connections_table(spark: SparkSession, states_path: str, with_features: bool = False) -> DataFrame:
    """The merged connections table: one row per conn_id."""
    columns = merged_connections(spark.createDataFrame([], TRAFFIC_SCHEMA)).schema.fields
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in columns)
    states = read_table_or_empty(spark, states_path, schema).drop("batch_id")
    merged = merge_connections(states, states.limit(0)).withColumn("deliveries", F.size("arrivals").cast("long")).drop("arrivals")
    return merged if with_features else merged.select("conn_id", "capture_ts", "first_arrival_ts", "last_arrival_ts", "deliveries")
