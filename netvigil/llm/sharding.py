"""Shuffling a table into shards with a permutation that can be computed in both directions.

Rows are numbered in key order across the whole table. A Feistel network permutes
the numbers, so where a row goes depends only on its number, the row count and
the seed: no random state is kept, and the row behind any shard and slot can be
found again without reading the table.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netvigil.llm.words import mixed, read_table
from netvigil.session import stored

SHARDS = 8
SEED = 42
_ROUNDS = 6
_IN_PARTITION = (1 << 33) - 1  # the bits of monotonically_increasing_id that count within a partition


def _feistel(values: np.ndarray, bits: int, seed: int, inverse: bool) -> np.ndarray:
    """Permute all numbers of ``bits`` bits: each round changes one half by a hash of the other."""
    low_bits = np.uint64(bits // 2)
    low_mask, high_mask = (np.uint64((1 << size) - 1) for size in (bits // 2, bits - bits // 2))
    low, high = values & low_mask, values >> low_bits
    keys = mixed(np.arange(1, _ROUNDS + 1, dtype=np.uint64) + mixed(np.array([seed], np.int64).astype(np.uint64)))
    for i in reversed(range(_ROUNDS)) if inverse else range(_ROUNDS):
        if i % 2:
            low = low ^ (mixed(high + keys[i]) & low_mask)
        else:
            high = high ^ (mixed(low + keys[i]) & high_mask)
    return (high << low_bits) | low


def permuted(numbers: np.ndarray, count: int, seed: int = SEED, *, inverse: bool = False) -> np.ndarray:
    """Where each of ``numbers`` in 0..count-1 goes in the shuffled order, or with ``inverse`` came from.

    The network works on a power of two of under twice ``count``; a number that
    leaves the range walks on along its cycle until it is back inside.
    """
    out = np.asarray(numbers).astype(np.uint64)
    bits = max(count - 1, 0).bit_length()
    walking = np.arange(len(out))
    while len(walking):
        out[walking] = _feistel(out[walking], bits, seed, inverse)
        walking = walking[out[walking] >= count]
    return out.astype(np.int64)


def row_number_at(shard: int, slot: int, count: int, *, shards: int = SHARDS, seed: int = SEED) -> int:
    """The number, in key order, of the row that a table of ``count`` rows has in a shard's slot."""
    position = slot * shards + shard
    if not (0 <= shard < shards and 0 <= position < count):
        raise ValueError(f"a table of {count} rows in {shards} shards has no slot {slot} in shard {shard}")
    return int(permuted(np.array([position]), count, seed, inverse=True)[0])


def numbered(rows: DataFrame, order_by: Sequence[str], name: str = "numbered") -> tuple[DataFrame, int]:
    """``rows`` with ``__number``, their place from 0 in the order of the whole table, and the number of rows.

    Rows equal in ``order_by`` (nulls first) are ordered by a hash of all their
    columns; rows equal in every column are interchangeable and spread over tasks
    like any others. The rows are written down on the way, so pass only what is needed.
    """
    spark = rows.sparkSession
    keyed = rows.select("*", F.xxhash64(*rows.columns).alias("__tie"), F.monotonically_increasing_id().alias("__copy"))
    ordered = keyed.repartitionByRange(*order_by, "__tie", "__copy").sortWithinPartitions(*order_by, "__tie")
    at = F.monotonically_increasing_id().bitwiseAND(F.lit(_IN_PARTITION))
    placed = stored(ordered.select(*rows.columns, F.spark_partition_id().alias("__part"), at.alias("__at")), name)

    firsts, count = [], 0
    for part, size in sorted(map(tuple, placed.groupBy("__part").agg(F.max("__at") + 1).collect())):  # one row per partition
        firsts.append((part, count))
        count += size
    starts = F.broadcast(spark.createDataFrame(firsts, "__part int, __first long"))
    return placed.join(starts, "__part").select(*rows.columns, (F.col("__first") + F.col("__at")).alias("__number")), count


def shuffle_into_shards(rows: DataFrame, order_by: Sequence[str] = ("doc_id",), *, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """``rows`` with shard (0 to shards - 1) and slot (from 0 without gaps in each shard).

    Shard sizes differ by one row at most. The result depends on the rows, the
    seed and the number of shards, not on partitions: rows are numbered by
    ``order_by`` (nulls first), then by a hash of all their columns. Columns named
    shard and slot are replaced; names that start with two underscores are reserved.
    Pass only the columns that the shards need, since all of them are sorted.
    """
    names = [c for c in rows.columns if c not in ("shard", "slot")]
    ordered, count = numbered(rows.select(*names), order_by, "shards")

    @F.pandas_udf("long")
    def position(numbers: pd.Series) -> pd.Series:
        return pd.Series(permuted(numbers.to_numpy(), count, seed))

    shuffled = ordered.withColumn("__position", position("__number"))
    return shuffled.select(*names, (F.col("__position") % shards).cast("int").alias("shard"), F.floor(F.col("__position") / shards).alias("slot"))


def shard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document, with its size and checksum; shards have equally many rows."""
    text = F.coalesce("text", F.lit(""))
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32")
    )
    return shuffle_into_shards(documents).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
