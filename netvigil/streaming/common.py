"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from netvigil.schema import FEATURE_NAMES, feature_struct

TRAFFIC_SCHEMA = T.StructType(
    [
        T.StructField("conn_id", T.LongType()),
        T.StructField("capture_ts", T.TimestampType()),
        T.StructField("arrival_ts", T.TimestampType()),
        *feature_struct(labeled=False).fields,
    ]
)


def traffic_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Live traffic files (parquet) landing in a folder, oldest first."""
    return (
        spark.readStream.schema(TRAFFIC_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows under ``batch_id=<id>``, replacing only that partition."""
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def read_table_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table of micro-batches, empty before the first write. Any other error is raised."""
    try:
        return spark.read.schema(f"{schema}, batch_id bigint").parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], f"{schema}, batch_id bigint")


def earlier_batches(spark: SparkSession, path: str, batch_id: int, schema: str) -> DataFrame:
    """Rows written by micro-batches before ``batch_id`` (empty before the first write)."""
    return read_table_or_empty(spark, path, schema).where(F.col("batch_id") < F.lit(batch_id))


def first_in_batch(batch: DataFrame) -> DataFrame:
    """One row per conn_id of a micro-batch: its earliest delivery."""
    cols = ["conn_id", "capture_ts", "arrival_ts", *FEATURE_NAMES]
    return batch.groupBy("conn_id").agg(F.min_by(F.struct(*cols), F.col("arrival_ts")).alias("r")).select("r.*")
