"""Watching a landing folder of delivered CSV files.

The file source hands every new file to exactly one micro-batch, whole, so a
file's width is decided over all of its lines.  Lines are numbered exactly
from their split offsets, parsed with the batch rules, and written to the
connections and quarantine tables under the batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from netvigil.sources.csv_lines import number_lines, parse_lines, quarantined, typed_rows
from netvigil.streaming.common import write_batch


def csv_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 10) -> DataFrame:
    return (
        spark.readStream.option("lineSep", "\n").option("maxFilesPerTrigger", files_per_batch).text(landing_dir)
        .select(
            F.input_file_name().alias("path"), F.input_file_block_start().alias("block"),
            F.col("value").alias("line"),
        )
    )


def ingest_batch(
    batch: DataFrame, batch_id: int, connections_path: str, quarantine_path: str, name_from: str = "file"
) -> None:
    numbered = number_lines(batch.withColumn("rid", F.monotonically_increasing_id()), name_from)
    parsed = parse_lines(numbered).persist()
    try:
        write_batch(typed_rows(parsed), connections_path, batch_id)
        write_batch(quarantined(parsed), quarantine_path, batch_id)
    finally:
        parsed.unpersist()


def start(
    spark: SparkSession, source: DataFrame, connections_path: str, quarantine_path: str, checkpoint: str,
    available_now: bool = True, name_from: str = "file",
) -> StreamingQuery:
    """Start ingesting landed files; ``name_from='folder'`` when each delivery is a folder."""
    writer = source.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, bid: ingest_batch(df, bid, connections_path, quarantine_path, name_from)
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()
