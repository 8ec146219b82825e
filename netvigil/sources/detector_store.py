"""Saved detectors: the catalog tables, and one folder per detector.

A detector folder is a single parquet dataset with one row per cluster.  Each
row repeats the detector's settings and full-precision threshold, so writing
it with Spark's writer in ``overwrite`` mode replaces the old content as a
whole, and ``errorifexists`` refuses an existing folder.  A one-hot detector
also stores its vocabulary rows in the same dataset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netvigil.operators.detector import Detector
from netvigil.schema import CATEGORICAL, DEFAULT_BUCKETS
from netvigil.session import stored

SETTING_COLUMNS = [
    "name", "encoding", "k", "max_iter", "init_steps", "seed", "percentile", "sample_fraction", "created_ts",
]

FOLDER_SCHEMA = (
    "detector_id bigint, name string, encoding string, k int, max_iter int, init_steps int, seed bigint, "
    "percentile double, sample_fraction double, threshold double, created_ts timestamp, "
    "protocol_buckets int, service_buckets int, flag_buckets int, "
    "cluster int, center array<double>, vocab_column string, vocab_value string, vocab_index int"
)


def _latest(rows: list) -> dict:
    if not rows:
        raise ValueError("there is no saved detector")
    return max(rows, key=lambda r: (r["created_ts"], r["detector_id"])).asDict()


def load_from_catalog(
    detectors: DataFrame, centers: DataFrame, detector_id: int | None = None, threshold: float | None = None
) -> Detector:
    """Load one detector from the catalog tables.

    ``detector_id`` defaults to the latest; ``threshold`` overrides the saved
    one.  A missing id, or a centre count different from k, is an error.  The
    catalog row and the detector's centres are read in two small jobs.
    """
    if detector_id is None:
        meta = _latest(detectors.orderBy(F.col("created_ts").desc(), F.col("detector_id").desc()).limit(1).collect())
    else:
        found = detectors.where(F.col("detector_id") == F.lit(detector_id)).limit(1).collect()
        if not found:
            raise ValueError(f"no detector with id {detector_id}")
        meta = found[0].asDict()
    detector_id = int(meta["detector_id"])
    k = int(meta["k"])
    mine = centers.where(F.col("detector_id") == F.lit(detector_id)).select("cluster", "center")
    rows = mine.dropDuplicates(["cluster"]).collect()
    by_cluster: dict[int, list[float]] = {}
    for r in rows:
        by_cluster.setdefault(int(r["cluster"]), [float(v) for v in r["center"]])
    if sorted(by_cluster) != list(range(k)):
        raise ValueError(f"detector {detector_id} has {len(by_cluster)} distinct centres, expected k = {k}")
    if meta.get("encoding", "hash") != "hash":
        raise ValueError(f"detector {detector_id} uses encoding {meta.get('encoding')!r}; the catalog stores hashed ones")
    t = float(meta["threshold"]) if threshold is None else float(threshold)
    settings = {c: meta.get(c) for c in SETTING_COLUMNS if c in meta}
    return Detector(
        centers=[by_cluster[i] for i in range(k)], threshold=t, encoding="hash",
        buckets=dict(DEFAULT_BUCKETS), detector_id=detector_id, settings=settings,
    )


def load_all_from_catalog(detectors: DataFrame, centers: DataFrame) -> list[Detector]:
    """Every detector of the catalog, in detector_id order."""
    ids = [int(r["detector_id"]) for r in detectors.select("detector_id").orderBy("detector_id").collect()]
    return [load_from_catalog(detectors, centers, i) for i in ids]


def detector_frame(spark: SparkSession, det: Detector) -> DataFrame:
    """The folder content of a detector as a DataFrame."""
    s = det.settings
    common = (
        det.detector_id, s.get("name"), det.encoding, det.k, s.get("max_iter"), s.get("init_steps"),
        s.get("seed"), s.get("percentile"), s.get("sample_fraction"), det.threshold, s.get("created_ts"),
        det.buckets["protocol_type"], det.buckets["service"], det.buckets["flag"],
    )
    rows = [common + (i, [float(v) for v in c], None, None, None) for i, c in enumerate(det.centers)]
    frame = spark.createDataFrame(rows, FOLDER_SCHEMA).coalesce(1)
    return frame if det.vocabulary is None else frame.unionByName(_vocabulary_rows(det.vocabulary), allowMissingColumns=True)


def _vocabulary_rows(vocab: DataFrame) -> DataFrame:
    return vocab.select(
        F.col("column_name").alias("vocab_column"), F.col("value").alias("vocab_value"), F.col("index").alias("vocab_index")
    )


def _stored_vocabulary(folder: DataFrame) -> DataFrame:
    """The vocabulary rows of a folder, copied so that the folder may be replaced later."""
    rows = folder.where("vocab_column is not null")
    return stored(rows.selectExpr("vocab_column as column_name", "vocab_value as value", "vocab_index as index"), "vocabulary")


def save_detector(spark: SparkSession, det: Detector, path: str, overwrite: bool = False) -> None:
    """Write a detector to its own folder; an existing folder is an error unless ``overwrite``."""
    mode = "overwrite" if overwrite else "errorifexists"
    detector_frame(spark, det).write.mode(mode).parquet(path)


def load_detector(spark: SparkSession, path: str, threshold: float | None = None) -> Detector:
    """Read a detector folder back; ``threshold`` overrides the saved one."""
    folder = spark.read.schema(FOLDER_SCHEMA).parquet(path)
    centre_rows = sorted(folder.where("cluster is not null").collect(), key=lambda r: r["cluster"])
    if not centre_rows:
        raise ValueError(f"{path} holds no detector centres")
    first = centre_rows[0]
    saved_t = first["threshold"]
    return Detector(
        centers=[list(r["center"]) for r in centre_rows],
        threshold=float(threshold) if threshold is not None else (None if saved_t is None else float(saved_t)),
        encoding=first["encoding"],
        buckets=dict(zip(CATEGORICAL, (first["protocol_buckets"], first["service_buckets"], first["flag_buckets"]), strict=True)),
        vocabulary=_stored_vocabulary(folder) if first["encoding"] == "onehot" else None,
        detector_id=first["detector_id"],
        settings={c: first[c] for c in SETTING_COLUMNS if c != "encoding"},
    )


def centres_frame(spark: SparkSession, det: Detector) -> DataFrame:
    """detector_id, cluster, center, threshold of one loaded detector."""
    rows = [(det.detector_id, i, [float(v) for v in c], det.threshold) for i, c in enumerate(det.centers)]
    return spark.createDataFrame(rows, "detector_id bigint, cluster int, center array<double>, threshold double")


def save_encoders(spark: SparkSession, vocab: DataFrame | None, path: str, overwrite: bool = False) -> None:
    """Write fitted encoders alone (no centres) in the detector folder format."""
    row = {"encoding": "hash" if vocab is None else "onehot"}
    row |= {f"{c}_buckets": DEFAULT_BUCKETS[d] for c, d in zip(("protocol", "service", "flag"), CATEGORICAL, strict=True)}
    frame = spark.createDataFrame([row], FOLDER_SCHEMA)
    if vocab is not None:
        frame = frame.unionByName(_vocabulary_rows(vocab), allowMissingColumns=True)
    frame.write.mode("overwrite" if overwrite else "errorifexists").parquet(path)


def load_encoders(spark: SparkSession, path: str) -> tuple[str, DataFrame | None]:
    """(encoding, vocabulary) from a folder written by ``save_encoders`` or ``save_detector``."""
    folder = spark.read.schema(FOLDER_SCHEMA).parquet(path)
    row = folder.where("encoding is not null").first()
    if row is None:
        raise ValueError(f"{path} holds no encoders")
    return row["encoding"], _stored_vocabulary(folder) if row["encoding"] == "onehot" else None
