"""Data-quality and bookkeeping jobs over the stored tables: feature quality,
repeated deliveries, label categories, row counts, late arrivals, label
corrections and the keyed merge of live traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netvigil.functions.validity import valid_features
from netvigil.operators.evaluation import is_attack
from netvigil.operators.merge import apply_fixes, merge_connections, merged_connections, orphan_fixes
from netvigil.plans.common import records, traffic
from netvigil.schema import FEATURES, FEATURE_NAMES
from netvigil.session import scratch_path
from netvigil.sources.tables import read_table

def _quality(df: DataFrame, table: str) -> DataFrame:
    """One aggregate over the table, unpivoted to one row per feature column."""
    aggs = [F.count(F.lit(1)).cast("bigint").alias("rows"), F.count_if(~valid_features()).cast("bigint").alias("invalid_rows")]
    zero = F.lit(0).cast("bigint")
    for name, type_ in FEATURES:
        c = F.col(name)
        aggs.append(F.count_if(c.isNull()).cast("bigint").alias(f"{name}__nulls"))
        if type_ == "double":
            aggs += [
                F.count_if(F.isnan(c)).cast("bigint").alias(f"{name}__nans"),
                F.count_if(F.abs(c) == F.lit(float("inf"))).cast("bigint").alias(f"{name}__inf"),
            ]
        if type_ in ("double", "bigint"):
            aggs.append(F.count_if(c < 0).cast("bigint").alias(f"{name}__neg"))
        else:
            aggs.append(F.count_if(F.btrim(c, F.lit(" \t\n\x0b\x0c\r")) == "").cast("bigint").alias(f"{name}__blank"))
    one = df.agg(*aggs)
    rows = []
    for name, type_ in FEATURES:
        nans = F.col(f"{name}__nans") if type_ == "double" else zero
        inf = F.col(f"{name}__inf") if type_ == "double" else zero
        neg = F.col(f"{name}__neg") if type_ != "string" else zero
        blank = F.col(f"{name}__blank") if type_ == "string" else zero
        rows.append(F.struct(
            F.lit(name).alias("column_name"), F.col(f"{name}__nulls").alias("nulls"), nans.alias("nans"),
            inf.alias("infinities"), neg.alias("negatives"), blank.alias("blank_strings"),
        ))
    return one.select("rows", "invalid_rows", F.explode(F.array(*rows)).alias("q")).select(
        F.lit(table).alias("table_name"), "q.column_name", "rows", "q.nulls", "q.nans", "q.infinities",
        "q.negatives", "q.blank_strings", "invalid_rows",
    )


def feature_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls, NaNs, infinities, negatives and blank strings per feature column of both tables."""
    return _quality(records(spark, data_dir), "conn_records").unionByName(_quality(traffic(spark, data_dir), "conn_traffic"))


def _duplicates(df: DataFrame, table: str) -> DataFrame:
    """Counts of ids and of feature tuples; a conn_id's tuple is its first arrival's
    for live traffic and any copy's for the captures."""
    if "arrival_ts" in df.columns:
        row = F.min_by(F.struct(*FEATURE_NAMES), F.col("arrival_ts"))
    else:
        row = F.first(F.struct(*FEATURE_NAMES))
    per_id = df.groupBy("conn_id").agg(F.count(F.lit(1)).alias("n"), row.alias("r")).select(
        "conn_id", "n", *[F.col(f"r.{c}").alias(c) for c in FEATURE_NAMES]
    )
    ids = per_id.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_conn_ids"),
        F.count_if(F.col("n") > 1).cast("bigint").alias("repeated_conn_ids"),
    )
    # Grouping keys treat null = null and NaN = NaN; a hot tuple is combined map-side.
    groups = per_id.groupBy(*FEATURE_NAMES).agg(F.count(F.lit(1)).alias("g"))
    tuples = groups.agg(
        F.count(F.lit(1)).cast("bigint").alias("distinct_feature_records"),
        F.coalesce(F.max("g"), F.lit(0)).cast("bigint").alias("largest_feature_group"),
    )
    return ids.crossJoin(tuples).select(  # two one-row aggregates
        F.lit(table).alias("table_name"), "rows", "distinct_conn_ids", "repeated_conn_ids",
        "distinct_feature_records", "largest_feature_group",
    )


def duplicate_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated deliveries and repeated feature records in both connection tables."""
    return _duplicates(records(spark, data_dir), "conn_records").unionByName(_duplicates(traffic(spark, data_dir), "conn_traffic"))


def label_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per stored label (one per conn_id) and the catalog category it maps to."""
    labels = records(spark, data_dir).select("conn_id", "label").dropDuplicates(["conn_id"])
    per_label = labels.groupBy("label").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    catalog = read_table(spark, data_dir, "attack_types").select("attack", "category")
    keyed = per_label.withColumn("attack", F.regexp_replace(F.col("label"), r"\.$", ""))
    return keyed.join(catalog, "attack", "left").select("label", "rows", "category")


def _counts(df: DataFrame, table: str) -> DataFrame:
    """A live connection is judged by its first arrival, a capture by any copy."""
    ok = F.min_by(valid_features(), "arrival_ts") if "arrival_ts" in df.columns else F.first(valid_features())
    per_id = df.groupBy("conn_id").agg(F.count(F.lit(1)).alias("n"), ok.alias("ok"))
    return per_id.agg(
        F.lit(table).alias("table_name"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("stored_rows"),
        F.count(F.lit(1)).cast("bigint").alias("connections"),
        F.count_if("ok").cast("bigint").alias("valid_connections"),
    )


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows, distinct connections and encodable connections of both tables."""
    return _counts(records(spark, data_dir), "conn_records").unionByName(_counts(traffic(spark, data_dir), "conn_traffic"))


def late_arrival_report(spark: SparkSession, data_dir: str, late_after_seconds: int = 300) -> DataFrame:
    """Per UTC capture day: deliveries, connections, late and redelivered connections, worst delay."""
    per_id = traffic(spark, data_dir).groupBy("conn_id").agg(
        F.count(F.lit(1)).alias("n"), F.min_by("capture_ts", "arrival_ts").alias("capture_ts"), F.min("arrival_ts").alias("first_arrival")
    )
    delay = F.unix_micros("first_arrival") - F.unix_micros("capture_ts")
    day = F.date_from_unix_date(F.floor(F.unix_seconds("capture_ts") / 86400).cast("int"))
    return per_id.groupBy(day.alias("day")).agg(
        F.sum("n").cast("bigint").alias("deliveries"),
        F.count(F.lit(1)).cast("bigint").alias("connections"),
        F.count_if(delay > F.lit(late_after_seconds * 1_000_000)).cast("bigint").alias("late"),
        F.count_if(F.col("n") > 1).cast("bigint").alias("redelivered"),
        F.floor(F.max(delay) / 1_000_000).cast("bigint").alias("max_delay_seconds"),
    )


def apply_label_fixes(spark: SparkSession, data_dir: str, out_dir: str | None = None, overwrite: bool = False) -> DataFrame:
    """Stored and corrected label of every capture; the latest fix wins.

    The corrected labels are written to ``<out_dir>/labels`` and the fixes for
    unknown conn_ids to ``<out_dir>/orphan_fixes``, in a fresh scratch folder by
    default; an existing output is replaced only with ``overwrite``.  The result depends
    only on the stored tables, so re-running gives the same rows.
    """
    recs = records(spark, data_dir)
    fixes = read_table(spark, data_dir, "label_fixes")
    fixed = apply_fixes(recs, fixes)
    out_dir = out_dir or scratch_path(spark, "label-fixes")
    mode = "overwrite" if overwrite else "errorifexists"
    fixed.write.mode(mode).parquet(f"{out_dir}/labels")
    orphan_fixes(recs, fixes).write.mode(mode).parquet(f"{out_dir}/orphan_fixes")
    return spark.read.parquet(f"{out_dir}/labels")


def upsert_traffic(spark: SparkSession, data_dir: str, table: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Live traffic merged by conn_id: first and last arrival and distinct deliveries.

    The merged connections, with the 41 features of each first arrival, are written
    to ``out_dir``, a fresh scratch folder by default. ``table`` names what an
    earlier call wrote: its connections are kept and updated, in the new folder, so
    that a merge that fails leaves the old table whole.
    """
    out = out_dir or scratch_path(spark, "connections")
    batch = merged_connections(traffic(spark, data_dir))
    known = None if table is None else spark.read.parquet(table)
    (batch if known is None else merge_connections(known, batch)).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out).select("conn_id", "capture_ts", "first_arrival_ts", "last_arrival_ts", F.size("arrivals").cast("long").alias("deliveries"))


def binarize_label(spark: SparkSession, data_dir: str, normal_label: str = "normal.") -> DataFrame:
    """Evaluation truth of every capture: attack unless its label is exactly the normal label."""
    labels = records(spark, data_dir).select("conn_id", "label").dropDuplicates(["conn_id"])
    return labels.select("conn_id", is_attack(F.col("label"), normal_label).alias("is_attack"))
