"""Keyed merges: label corrections and repeated traffic deliveries.

Both are aggregations by key with partial (map-side) combining, so a key
delivered or corrected many times never concentrates raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netvigil.schema import FEATURE_NAMES


def latest_fixes(fixes: DataFrame) -> DataFrame:
    """Winning fix per conn_id: largest fixed_ts, ties to the larger fix_id."""
    order = F.struct("fixed_ts", "fix_id")
    return fixes.groupBy("conn_id").agg(
        F.max_by(F.struct("label", "fix_id"), order).alias("w")
    ).select("conn_id", F.col("w.label").alias("label"), F.col("w.fix_id").alias("fix_id"))


def apply_fixes(records: DataFrame, fixes: DataFrame) -> DataFrame:
    """One row per conn_id of ``records``: conn_id, old_label, label, fix_id.

    Labels are copied as stored.  Applying the result's fixes again changes
    nothing, because the winner of a conn_id does not depend on the row it
    replaces.
    """
    labels = records.select("conn_id", F.col("label").alias("old_label")).dropDuplicates(["conn_id"])
    win = latest_fixes(fixes)
    joined = labels.join(win, "conn_id", "left")
    return joined.select(
        "conn_id", "old_label",
        F.when(F.col("fix_id").isNotNull(), F.col("label")).otherwise(F.col("old_label")).alias("label"),
        "fix_id",
    )


def orphan_fixes(records: DataFrame, fixes: DataFrame) -> DataFrame:
    """Fixes whose conn_id does not occur in ``records``."""
    return fixes.join(records.select("conn_id").distinct(), "conn_id", "left_anti")


def merged_connections(deliveries: DataFrame) -> DataFrame:
    """One row per conn_id of a batch: the first arrival's capture_ts and features, and all arrival times.

    The distinct arrival times make the row a state that can be merged: merging a
    batch twice, or batches in another order, changes nothing.
    """
    first = F.min_by(F.struct("capture_ts", *FEATURE_NAMES), "arrival_ts")
    rows = deliveries.groupBy("conn_id").agg(first.alias("f"), F.sort_array(F.collect_set("arrival_ts")).alias("arrivals"))
    return _with_bounds(rows)


def _with_bounds(rows: DataFrame) -> DataFrame:
    bounds = [F.element_at("arrivals", at).alias(name) for at, name in ((1, "first_arrival_ts"), (-1, "last_arrival_ts"))]
    return rows.select("conn_id", "f.*", *bounds, "arrivals")


def merge_connections(known: DataFrame, batch: DataFrame) -> DataFrame:
    """Insert new connections and update known ones; both tables are from ``merged_connections``."""
    both = known.unionByName(batch)
    first = F.min_by(F.struct("capture_ts", *FEATURE_NAMES), "first_arrival_ts")
    rows = both.groupBy("conn_id").agg(first.alias("f"), F.sort_array(F.array_distinct(F.flatten(F.collect_list("arrivals")))).alias("arrivals"))
    return _with_bounds(rows)
