"""Shared inputs of the jobs: tables, the chosen detector, scored connections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netvigil.functions.validity import valid_features
from netvigil.operators.detector import Detector
from netvigil.functions.distance import nearest_for_each
from netvigil.operators.features import hashed_slots
from netvigil.operators.scoring import score_all, score_rows
from netvigil.schema import CATEGORICAL, FEATURE_NAMES
from netvigil.sources.detector_store import load_all_from_catalog, load_detector, load_from_catalog
from netvigil.sources.tables import one_per_key, read_table


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "conn_records")


def traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "conn_traffic")


def catalog_detector(
    spark: SparkSession, data_dir: str, detector_id: int | str | None = None, threshold: float | None = None
) -> Detector:
    """A saved detector: by its catalog id, the latest of the catalog by default, or from the folder a training job saved it to."""
    if isinstance(detector_id, str):
        return load_detector(spark, detector_id, threshold)
    return load_from_catalog(
        read_table(spark, data_dir, "detectors"), read_table(spark, data_dir, "detector_centers"),
        detector_id, threshold,
    )


def catalog_detectors(spark: SparkSession, data_dir: str) -> list[Detector]:
    return load_all_from_catalog(read_table(spark, data_dir, "detectors"), read_table(spark, data_dir, "detector_centers"))


def with_attack_category(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add the catalog ``category`` of each label, 'unmatched' where the catalog lacks the attack."""
    known = catalog.select("attack", "category").dropDuplicates(["attack"])
    keyed = df.withColumn("attack", F.regexp_replace(F.col("label"), r"\.$", ""))
    return keyed.join(known, "attack", "left").withColumn("category", F.coalesce("category", F.lit("unmatched"))).drop("attack")


def first_delivery(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row per conn_id: ``cols`` of its earliest delivery (by arrival_ts).

    Live traffic promises nothing about retries carrying equal values, so the
    first arrival decides.  ``min_by`` is a partial aggregate: repeats in the
    same split combine before the shuffle.
    """
    rest = [c for c in cols if c != "conn_id"]
    agg = df.groupBy("conn_id").agg(F.min_by(F.struct(*rest), F.col("arrival_ts")).alias("r"))
    return agg.select("conn_id", *[F.col(f"r.{c}").alias(c) for c in rest])


def one_row_each(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row per conn_id with ``cols``: the first arrival for live traffic
    (which has arrival_ts), any copy for captures (whose repeats are equal)."""
    if "arrival_ts" in df.columns:
        keep = cols if "arrival_ts" in cols else [*cols, "arrival_ts"]
        return first_delivery(df.select(*keep), keep).select(*cols)
    return one_per_key(df.select(*cols))


def scored_connections(df: DataFrame, det: Detector, extra: list[str] | None = None) -> DataFrame:
    """One row per conn_id with valid features: conn_id, extra..., cluster, score.

    Rows are scored where they are read; only narrow scored rows cross the
    shuffle that keeps one row per conn_id.
    """
    extra = extra or []
    feats = [c for c in FEATURE_NAMES if c not in extra]
    if "arrival_ts" in df.columns:
        keep = ["conn_id", "arrival_ts", *[c for c in extra if c != "arrival_ts"]]
        scored = score_all(df.select(*dict.fromkeys([*keep, *extra, *feats])), det, keep)
        first = first_delivery(scored, [*keep, "cluster", "score", "valid"])
        return first.where("valid").select("conn_id", *extra, "cluster", "score")
    valid = df.select("conn_id", *extra, *feats).where(valid_features())
    scored = score_rows(valid, det).select("conn_id", *extra, "cluster", "score")
    return one_per_key(scored)


def all_connections_scored(df: DataFrame, det: Detector, extra: list[str] | None = None) -> DataFrame:
    """One row per conn_id, invalid ones included with a null cluster and score."""
    extra = extra or []
    feats = [c for c in FEATURE_NAMES if c not in extra]
    keep = ["conn_id", *extra]
    if "arrival_ts" in df.columns:
        keep_a = ["conn_id", "arrival_ts", *[c for c in extra if c != "arrival_ts"]]
        scored = score_all(df.select(*dict.fromkeys([*keep_a, *extra, *feats])), det, keep_a)
        return first_delivery(scored, [*keep_a, "cluster", "score", "valid"]).select(*keep, "cluster", "score", "valid")
    return one_per_key(score_all(df.select(*keep, *feats), det, keep))


def scored_by_each(df: DataFrame, dets: list[Detector], extra: list[str] | None = None, only_valid: bool = True) -> DataFrame:
    """One row per conn_id with ``valid``, ``score_<i>`` and ``cluster_<i>`` for each hashed detector.

    Rows are scored where they are read, by all detectors at once, and only the
    scores are shuffled.  Invalid rows are left out unless asked for.
    """
    extra = extra or []
    if len({tuple(sorted(d.buckets.items())) for d in dets}) != 1 or any(d.encoding != "hash" for d in dets):
        raise ValueError("scoring several detectors in one pass needs one hashed layout")
    keep = ["conn_id", *extra, *[c for c in ("arrival_ts",) if c in df.columns and c not in extra]]
    marked = df.select(*dict.fromkeys([*keep, *FEATURE_NAMES])).withColumn("valid", valid_features())
    blanked = marked.withColumns({f"{c}": F.when(F.col("valid"), F.col(c)) for c in CATEGORICAL})
    prepared, slots = hashed_slots(blanked, dets[0].buckets)
    results = [f"{kind}_{i}" for i in range(len(dets)) for kind in ("score", "cluster")]
    scored = prepared.withColumn("__n", nearest_for_each(slots, [d.centers for d in dets])).select(
        *keep, "valid", *[F.when(F.col("valid"), F.col(f"__n.{r}")).alias(r) for r in results]
    )
    first = one_row_each(scored, ["conn_id", *extra, "valid", *results])
    return first.where("valid") if only_valid else first
