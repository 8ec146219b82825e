"""Running totals in an order over the whole table, without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netvigil.session import stored


def running_totals(df: DataFrame, groups: list[str], order: list[Column], totals: list[str]) -> DataFrame:
    """``df`` with ``running_<name>`` for each of ``totals``: its sum up to and including the row.

    Rows are dealt to partitions by ranges of the order and written down, each with
    its partition's number.  The sum over the partitions before, a few rows for each
    group, is added to the sum within the partition.  No two rows of a group may be
    equal in ``order``; groups are never null.
    """
    dealt = stored(df.repartitionByRange(*groups, *order).withColumn("__part", F.spark_partition_id()), "ordered")
    before = Window.partitionBy(*groups).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    parts = dealt.groupBy(*groups, "__part").agg(*[F.sum(t).alias(t) for t in totals])
    offsets = parts.select(*groups, "__part", *[F.coalesce(F.sum(t).over(before), F.lit(0)).alias(f"__{t}") for t in totals])
    within = Window.partitionBy(*groups, "__part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return dealt.join(offsets, [*groups, "__part"]).select(
        *df.columns, *[(F.sum(t).over(within) + F.col(f"__{t}")).alias(f"running_{t}") for t in totals]
    )
