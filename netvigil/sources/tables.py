"""Reading the stored connection tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


#: Session setting: partitions to deal every table to after its scan. Unset, the reader's splits are kept.
SCAN_PARTITIONS = "netvigil.scanPartitions"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One parquet table of a data folder (``<data_dir>/<name>.parquet``)."""
    table = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    partitions = spark.conf.get(SCAN_PARTITIONS, None)
    return table.repartition(int(partitions)) if partitions else table


def one_per_key(df: DataFrame, key: str = "conn_id") -> DataFrame:
    """Keep one row per key when repeated rows of a key carry equal values.

    Callers project to the columns they need before calling this, so the
    shuffle carries only those columns; the aggregate is partial, so copies in
    the same input split collapse before the exchange.  The rest of a row is kept
    as one value: an aggregate for each of 45 columns is too long to be compiled.
    """
    rest = [c for c in df.columns if c != key]
    if not rest:
        return df.distinct()
    kept = df.groupBy(key).agg(F.first(F.struct(*rest)).alias("__row"))
    return kept.select(*[F.col(key) if c == key else F.col("__row").getField(c).alias(c) for c in df.columns])
