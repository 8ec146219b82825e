"""Training jobs: keyed split and sample, k-means fits, detector fitting and
evaluation, parameter sweeps, and saving and loading detectors."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from netvigil.functions.keyed_random import in_sample, in_split
from netvigil.functions.rates import METRIC_COLUMNS
from netvigil.operators.detector import Detector
from netvigil.operators.evaluation import evaluate, report_rows
from netvigil.operators.features import hashed_vectors
from netvigil.operators.kmeans import costs, fit_centres
from netvigil.operators.scoring import with_score
from netvigil.operators.training import FitSettings, fit_detector
from netvigil.operators.merge import latest_fixes
from netvigil.plans.common import catalog_detector, catalog_detectors, records, scored_connections, traffic
from netvigil.plans.encoding import valid_connections
from netvigil.session import materialize, require_new, scratch_path, stored
from netvigil.sources.detector_store import (
    FOLDER_SCHEMA, save_detector as write_detector_folder,
)
from netvigil.sources.reports import write_key_values
from netvigil.sources.tables import read_table

REPORT_COLUMNS = ["train_rows", "test_rows", "threshold", "tp", "tn", "fp", "fn", "anomaly", *METRIC_COLUMNS]


# ------------------------------------------------------------ split and sample


def train_test_split(spark: SparkSession, data_dir: str, fraction: float = 0.6, seed: int = 42) -> DataFrame:
    """Side ('train' or 'test') of every capture, from a keyed draw on conn_id."""
    ids = records(spark, data_dir).select("conn_id").distinct()
    side = F.when(in_split(F.col("conn_id"), fraction, seed), F.lit("train")).otherwise(F.lit("test"))
    return ids.select("conn_id", side.alias("side"))


def bernoulli_sample(spark: SparkSession, data_dir: str, fraction: float = 0.10, seed: int = 42) -> DataFrame:
    """The keyed sample of training captures on which thresholds are calibrated."""
    ids = records(spark, data_dir).select("conn_id").distinct()
    return ids.where(in_split(F.col("conn_id"), 0.6, seed) & in_sample(F.col("conn_id"), fraction, seed))


# ------------------------------------------------------------ k-means


def _vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """``v``: the hashed vector of every valid capture, persisted."""
    return hashed_vectors(valid_connections(records(spark, data_dir))).select("v").persist(StorageLevel.MEMORY_AND_DISK)


def _slots(feats: DataFrame, width: int) -> tuple[DataFrame, list[Column]]:
    arrays = feats.select(vector_to_array("v").alias("features"))
    return arrays, [F.col("features")[i] for i in range(width)]


def _cluster_sizes(feats: DataFrame, centres: list[list[float]]) -> DataFrame:
    return with_score(*_slots(feats, len(centres[0])), centres).groupBy("cluster").agg(F.count(F.lit(1)).cast("bigint").alias("size"))


def _centres_frame(spark: SparkSession, centres: list[list[float]]) -> DataFrame:
    return spark.createDataFrame(list(enumerate(centres)), "cluster int, center array<double>")


def kmeans_fit(
    spark: SparkSession, data_dir: str, k: int = 6, max_iter: int = 10, init_steps: int = 5, seed: int = 42
) -> DataFrame:
    """Centres of a k-means fit on the valid captures' hashed vectors, with cluster sizes."""
    feats = _vectors(spark, data_dir)
    try:
        centres = fit_centres(feats, k, max_iter, init_steps, seed, vector_col="v")
        sizes = _cluster_sizes(feats, centres).collect()
    finally:
        feats.unpersist()
    size_of = {r["cluster"]: r["size"] for r in sizes}
    rows = [(i, c, int(size_of.get(i, 0))) for i, c in enumerate(centres)]
    return spark.createDataFrame(rows, "cluster int, center array<double>, size bigint")


def _sweep(spark: SparkSession, data_dir: str, settings: list[dict]) -> list[tuple[list[list[float]], float]]:
    """Fit once per setting on the persisted captures; all costs in one pass."""
    feats = _vectors(spark, data_dir)
    try:
        fits = [fit_centres(feats, vector_col="v", **s) for s in settings]
        row = costs(*_slots(feats, len(fits[0][0])), fits).first()
    finally:
        feats.unpersist()
    return [(c, float(row[f"cost_{i}"])) for i, c in enumerate(fits)]


def sweep_k(spark: SparkSession, data_dir: str, ks: tuple[int, ...] = tuple(range(2, 11)), max_iter: int = 20,
            init_steps: int = 5, seed: int = 42) -> DataFrame:
    """Elbow curve: WSSSE of a fit for every k."""
    res = _sweep(spark, data_dir, [dict(k=k, max_iter=max_iter, init_steps=init_steps, seed=seed) for k in ks])
    rows = [(k, len(c), cost) for k, (c, cost) in zip(ks, res)]
    return spark.createDataFrame(rows, "k int, centers int, wssse double")


def sweep_init_steps(spark: SparkSession, data_dir: str, steps: tuple[int, ...] = (2, 5, 10, 20), k: int = 6,
                     max_iter: int = 20, seed: int = 42) -> DataFrame:
    """WSSSE for several numbers of initialisation steps."""
    res = _sweep(spark, data_dir, [dict(k=k, max_iter=max_iter, init_steps=s, seed=seed) for s in steps])
    return spark.createDataFrame([(s, cost) for s, (_, cost) in zip(steps, res)], "init_steps int, wssse double")


def sweep_max_iter(spark: SparkSession, data_dir: str, iters: tuple[int, ...] = (10, 20, 50, 100), k: int = 6,
                   init_steps: int = 5, seed: int = 42) -> DataFrame:
    """WSSSE after several iteration limits."""
    res = _sweep(spark, data_dir, [dict(k=k, max_iter=i, init_steps=init_steps, seed=seed) for i in iters])
    return spark.createDataFrame([(i, cost) for i, (_, cost) in zip(iters, res)], "max_iter int, wssse double")


def sweep_restarts(spark: SparkSession, data_dir: str, runs: tuple[int, ...] = (1, 3, 5, 10), k: int = 6,
                   max_iter: int = 20, init_steps: int = 5, first_seed: int = 42) -> DataFrame:
    """Best WSSSE over the first r seeded restarts, for several r."""
    seeds = list(range(first_seed, first_seed + max(runs)))
    res = _sweep(spark, data_dir, [dict(k=k, max_iter=max_iter, init_steps=init_steps, seed=s) for s in seeds])
    rows = []
    for r in runs:
        best = min(range(r), key=lambda i: (res[i][1], seeds[i]))
        rows.append((r, res[best][1], seeds[best]))
    return spark.createDataFrame(rows, "runs int, wssse double, best_seed bigint")


# ------------------------------------------------------------ detectors


def fit_detector_job(spark: SparkSession, data_dir: str, settings: FitSettings | None = None) -> DataFrame:
    """Detector fitted on all valid captures: centres, cluster sizes, and the threshold."""
    fit = fit_detector(valid_connections(records(spark, data_dir)), settings)
    det = fit.detector
    rows = [(i, c, int(fit.sizes.get(i, 0)), det.threshold) for i, c in enumerate(det.centers)]
    return spark.createDataFrame(rows, "cluster int, center array<double>, size bigint, threshold double")


def _report(train_rows: int, test_scored: DataFrame, det: Detector) -> DataFrame:
    """One-row report, checkpointed so writing it and returning it run the test pass once."""
    ev = evaluate(test_scored, det.threshold, with_rows=True)
    report = ev.select(
        F.lit(train_rows).cast("bigint").alias("train_rows"), F.col("rows").alias("test_rows"),
        F.lit(det.threshold).cast("double").alias("threshold"), "tp", "tn", "fp", "fn", "anomaly", *METRIC_COLUMNS,
    )
    return materialize(report)


def _output(spark: SparkSession, out_dir: str | None, overwrite: bool) -> str:
    """The folder for a run's detector and report; an existing one is refused before anything is fitted."""
    if out_dir is not None and not overwrite:
        require_new(spark, out_dir)
    return out_dir or scratch_path(spark, "detector-run")


def _persist_outputs(spark: SparkSession, det: Detector, report: DataFrame, out: str, overwrite: bool) -> None:
    write_detector_folder(spark, det, f"{out}/detector", overwrite=overwrite)
    write_key_values(report_rows(report), f"{out}/report", mode="overwrite" if overwrite else "errorifexists")


def split_train_evaluate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, overwrite: bool = False,
    settings: FitSettings | None = None, fraction: float = 0.6,
) -> DataFrame:
    """Train on the keyed 60% of valid captures, evaluate on the other 40%, save the detector.

    Test rows are scored where they are read; their repeats are dropped afterwards.
    """
    s, out = settings or FitSettings(), _output(spark, out_dir, overwrite)
    captures = records(spark, data_dir)
    is_train = in_split(F.col("conn_id"), fraction, s.seed)
    fit = fit_detector(valid_connections(captures.where(is_train)), s)
    det = fit.detector
    report = _report(fit.train_rows, scored_connections(captures.where(~is_train), det, ["label"]), det)
    _persist_outputs(spark, det, report, out, overwrite)
    return report


def train_evaluate_two_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, overwrite: bool = False,
    settings: FitSettings | None = None,
) -> DataFrame:
    """Train on valid live traffic, evaluate on the valid labeled captures, save the detector."""
    out = _output(spark, out_dir, overwrite)
    fit = fit_detector(valid_connections(traffic(spark, data_dir)), settings)
    det = fit.detector
    report = _report(fit.train_rows, scored_connections(records(spark, data_dir), det, ["label"]), det)
    _persist_outputs(spark, det, report, out, overwrite)
    return report


def train_and_list_anomalies(
    spark: SparkSession, data_dir: str, n: int = 10, settings: FitSettings | None = None, out_dir: str | None = None
) -> DataFrame:
    """One-hot detector fitted on the captures; the n highest-scoring traffic anomalies and their count.

    The detector is saved to ``<out_dir>/detector`` when a folder is given.
    """
    s = settings or FitSettings(encoding="onehot")
    out = _output(spark, out_dir, False)
    det = fit_detector(valid_connections(records(spark, data_dir)), s).detector
    if out_dir is not None:
        write_detector_folder(spark, det, f"{out}/detector")
    scored = scored_connections(traffic(spark, data_dir), det).select("conn_id", "score")
    hits = stored(scored.where(F.col("score") > F.lit(det.threshold)), "anomalies")
    total = hits.agg(F.count(F.lit(1)).cast("bigint").alias("anomaly_count"))
    top = hits.orderBy(F.col("score").desc(), F.col("conn_id").asc()).limit(n)
    w = Window.orderBy(F.col("score").desc(), F.col("conn_id").asc())
    ranked = top.select(F.row_number().over(w).cast("int").alias("rank"), "conn_id", "score")
    return ranked.crossJoin(total)  # one-row count beside at most n rows


def save_detector_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, overwrite: bool = False) -> DataFrame:
    """Save every catalog detector to its own folder, then read the folders back."""
    base = out_dir or scratch_path(spark, "detectors")
    dets = catalog_detectors(spark, data_dir)
    paths = []
    for det in dets:
        path = f"{base}/detector_{det.detector_id}"
        write_detector_folder(spark, det, path, overwrite=overwrite)
        paths.append(path)
    back = spark.read.schema(FOLDER_SCHEMA).parquet(*paths)
    return back.where(F.col("cluster").isNotNull()).select("detector_id", "cluster", "center", "threshold", "k")


def load_detector_job(
    spark: SparkSession, data_dir: str, detector_id: int | None = None, threshold: float | None = None
) -> DataFrame:
    """Centres of one catalog detector with its threshold or an override, checked for completeness."""
    det = catalog_detector(spark, data_dir, detector_id, threshold)  # validates id and centre count
    centres = read_table(spark, data_dir, "detector_centers").where(F.col("detector_id") == F.lit(det.detector_id))
    return centres.dropDuplicates(["cluster"]).select(
        "detector_id", "cluster", "center", F.lit(det.threshold).cast("double").alias("threshold")
    )


def rescore_after_label_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest detector's confusion counts and rates with stored and with corrected labels."""
    det = catalog_detector(spark, data_dir)
    scored = scored_connections(records(spark, data_dir), det, ["label"])
    fixes = latest_fixes(read_table(spark, data_dir, "label_fixes")).select("conn_id", F.col("label").alias("fixed"))
    joined = scored.join(fixes, "conn_id", "left")
    before = evaluate(joined, det.threshold).withColumn("version", F.lit("before"))
    after = evaluate(
        joined.withColumn("label", F.when(F.col("fixed").isNotNull(), F.col("fixed")).otherwise(F.col("label"))),
        det.threshold,
    ).withColumn("version", F.lit("after"))
    cols = ["version", "tp", "tn", "fp", "fn", "anomaly", *METRIC_COLUMNS]
    return before.select(*cols).unionByName(after.select(*cols))
