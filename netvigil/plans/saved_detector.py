"""Jobs that apply a saved detector from the catalog to the connection tables.

Every job scores rows where they are read (features and distances are one
projection with the centres inlined), then shuffles only narrow scored rows:
once to keep one row per conn_id, then into small partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from netvigil.functions.keyed_random import in_sample
from netvigil.functions.rates import confusion_counts, safe_ratio
from netvigil.functions.rates import detection_metrics as rates
from netvigil.operators.detector import Detector
from netvigil.operators.evaluation import evaluate, is_attack, report_rows
from netvigil.operators.threshold import approx_rank_value, percentile_threshold
from netvigil.plans.common import (
    all_connections_scored, catalog_detector, catalog_detectors, records, scored_by_each, with_attack_category,
    scored_connections, traffic,
)
from netvigil.schema import slot_names
from netvigil.session import materialize, scratch_path
from netvigil.sources.reports import write_key_values
from netvigil.sources.detector_store import centres_frame
from netvigil.sources.tables import read_table


# ----------------------------------------------------------- live traffic


def anomaly_score(spark: SparkSession, data_dir: str, detector_id: int | str | None = None) -> DataFrame:
    """Nearest cluster and squared distance of every valid traffic connection."""
    det = catalog_detector(spark, data_dir, detector_id)
    return scored_connections(traffic(spark, data_dir), det).select("conn_id", "cluster", "score")


def center_lookup(spark: SparkSession, data_dir: str, detector_id: int | str | None = None) -> DataFrame:
    """Each valid traffic connection with the centre of its cluster.

    The k centres, which the detector holds anyway, are broadcast; the traffic
    side is not shuffled for the lookup.
    """
    det = catalog_detector(spark, data_dir, detector_id)
    centres = centres_frame(spark, det).select("cluster", "center")
    scored = scored_connections(traffic(spark, data_dir), det).select("conn_id", "cluster")
    return scored.join(F.broadcast(centres), "cluster").select("conn_id", "cluster", "center")


def flag_anomaly(spark: SparkSession, data_dir: str, detector_id: int | str | None = None) -> DataFrame:
    """Every traffic connection with its score and flag; null for invalid features."""
    det = catalog_detector(spark, data_dir, detector_id)
    scored = all_connections_scored(traffic(spark, data_dir), det)
    return scored.select("conn_id", "score", (F.col("score") > F.lit(det.threshold)).alias("is_anomaly"))


def filter_anomalies(spark: SparkSession, data_dir: str, detector_id: int | str | None = None) -> DataFrame:
    """Valid traffic connections scoring above the threshold, with capture time and service."""
    det = catalog_detector(spark, data_dir, detector_id)
    scored = scored_connections(traffic(spark, data_dir), det, ["capture_ts", "service"])
    return scored.where(F.col("score") > F.lit(det.threshold)).select("conn_id", "capture_ts", "service", "score")


def _anomalies_first(spark: SparkSession, data_dir: str, det: Detector) -> DataFrame:
    """One row per anomalous valid traffic connection (its first arrival): conn_id, cluster, score."""
    scored = scored_connections(traffic(spark, data_dir), det)
    return scored.where(F.col("score") > F.lit(det.threshold)).select("conn_id", "cluster", "score")


def anomaly_sample(spark: SparkSession, data_dir: str, detector_id: int | str | None = None, n: int = 10) -> DataFrame:
    """The ``n`` highest-scoring anomalies, ties to the smaller conn_id, ranked from 1.

    Planned as a top-k (each partition keeps its best ``n``), not a full sort.
    """
    det = catalog_detector(spark, data_dir, detector_id)
    top = _anomalies_first(spark, data_dir, det).orderBy(F.col("score").desc(), F.col("conn_id").asc()).limit(n)
    w = Window.orderBy(F.col("score").desc(), F.col("conn_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "conn_id", "score")


def top_anomalies_per_cluster(spark: SparkSession, data_dir: str, detector_id: int | str | None = None, n: int = 3) -> DataFrame:
    """The ``n`` highest-scoring anomalies of each cluster.

    ``row_number() <= n`` lets Spark insert a partial group limit before the
    shuffle, so a cluster holding most rows still sends only ``n`` rows per
    input partition.
    """
    det = catalog_detector(spark, data_dir, detector_id)
    w = Window.partitionBy("cluster").orderBy(F.col("score").desc(), F.col("conn_id").asc())
    ranked = _anomalies_first(spark, data_dir, det).withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= n).select("cluster", "rank", "conn_id", "score")


def anomaly_count(spark: SparkSession, data_dir: str, detector_id: int | str | None = None) -> DataFrame:
    """Valid traffic connections scored and how many are above the threshold."""
    det = catalog_detector(spark, data_dir, detector_id)
    scored = scored_connections(traffic(spark, data_dir), det).select("conn_id", "score")
    return scored.agg(
        F.lit(det.detector_id).cast("bigint").alias("detector_id"),
        F.count(F.lit(1)).cast("bigint").alias("rows_scored"),
        F.count_if(F.col("score") > F.lit(det.threshold)).cast("bigint").alias("anomaly_count"),
    )


def cluster_profile(spark: SparkSession, data_dir: str, detector_id: int | str | None = None) -> DataFrame:
    """Per cluster: rows, anomalies, mean and max score, mean byte counts."""
    det = catalog_detector(spark, data_dir, detector_id)
    scored = scored_connections(traffic(spark, data_dir), det, ["src_bytes", "dst_bytes"])
    return scored.groupBy("cluster").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(F.col("score") > F.lit(det.threshold)).cast("bigint").alias("anomalies"),
        F.avg("score").alias("mean_score"),
        F.max("score").alias("max_score"),
        F.avg(F.col("src_bytes").cast("double")).alias("mean_src_bytes"),
        F.avg(F.col("dst_bytes").cast("double")).alias("mean_dst_bytes"),
    )


def score_histogram(spark: SparkSession, data_dir: str, detector_id: int | str | None = None) -> DataFrame:
    """Scores binned by floor(log10(score)) (-1 below 1), with anomalies per bin."""
    det = catalog_detector(spark, data_dir, detector_id)
    scored = scored_connections(traffic(spark, data_dir), det).select("conn_id", "score")
    bin_ = F.when(F.col("score") >= 1, F.floor(F.log10("score"))).otherwise(F.lit(-1)).cast("int")
    return scored.groupBy(bin_.alias("bin")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(F.col("score") > F.lit(det.threshold)).cast("bigint").alias("anomalies"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
    )


def utc_hour(ts) -> "F.Column":
    """Start of the UTC hour of a timestamp, independent of the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def anomaly_rate_by_hour(spark: SparkSession, data_dir: str, detector_id: int | str | None = None) -> DataFrame:
    """Per UTC capture hour: connections, scored, anomalies and their rate."""
    det = catalog_detector(spark, data_dir, detector_id)
    scored = all_connections_scored(traffic(spark, data_dir), det, ["capture_ts"])
    agg = scored.groupBy(utc_hour(F.col("capture_ts")).alias("hour")).agg(
        F.count(F.lit(1)).cast("bigint").alias("connections"),
        F.count_if(F.col("valid")).cast("bigint").alias("scored"),
        F.count_if(F.col("score") > F.lit(det.threshold)).cast("bigint").alias("anomalies"),
    )
    return agg.withColumn("anomaly_rate", safe_ratio(F.col("anomalies"), F.col("scored")))


def detection_by_service(spark: SparkSession, data_dir: str, detector_id: int | str | None = None) -> DataFrame:
    """Per stored service value: rows, anomalies and anomaly rate.

    ``service`` is skewed; the grouping is a partial aggregate, so a hot
    value is combined inside each task before anything is shuffled.
    """
    det = catalog_detector(spark, data_dir, detector_id)
    scored = scored_connections(traffic(spark, data_dir), det, ["service"])
    agg = scored.groupBy("service").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(F.col("score") > F.lit(det.threshold)).cast("bigint").alias("anomalies"),
    )
    return agg.withColumn("anomaly_rate", F.col("anomalies").cast("double") / F.col("rows").cast("double"))


def score_with_saved_detector(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """For every saved detector: traffic connections scored, rejected and flagged.

    All detectors are scored in one pass over the traffic. The report of each, an
    ``anomaly_count=<n>`` line, is written to ``<out_dir>/detector-<id>``, in a
    fresh scratch folder by default.
    """
    dets = catalog_detectors(spark, data_dir)
    t = traffic(spark, data_dir)
    scored = scored_by_each(t, dets, only_valid=False)
    aggs = [F.count_if("valid").alias("rows_scored"), F.count(F.lit(1)).alias("connections")]
    for i, d in enumerate(dets):
        aggs.append(F.count_if(F.col(f"score_{i}") > F.lit(d.threshold)).cast("bigint").alias(f"a{i}"))
    per = scored.agg(*aggs)
    stack = ", ".join(f"CAST({d.detector_id} AS BIGINT), a{i}" for i, d in enumerate(dets))
    result = materialize(per.selectExpr(
        f"stack({len(dets)}, {stack}) AS (detector_id, anomaly_count)", "rows_scored", "connections"
    ).select(
        "detector_id", "rows_scored",
        (F.col("connections") - F.col("rows_scored")).alias("rows_rejected"), "anomaly_count",
    ))
    out_dir = out_dir or scratch_path(spark, "anomaly-reports")
    for det in dets:
        own = result.where(F.col("detector_id") == det.detector_id).select(F.lit("anomaly_count").alias("metric"), "anomaly_count")
        write_key_values(own, f"{out_dir}/detector-{det.detector_id}", value="anomaly_count")
    return result


def detector_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every pair of saved detectors a < b: rows both, only one, or neither flag."""
    dets = sorted(catalog_detectors(spark, data_dir), key=lambda d: d.detector_id)
    scored = scored_by_each(traffic(spark, data_dir), dets)
    flags = [F.col(f"score_{i}") > F.lit(d.threshold) for i, d in enumerate(dets)]
    aggs, pairs = [], []
    for a in range(len(dets)):
        for b in range(a + 1, len(dets)):
            fa, fb = flags[a], flags[b]
            aggs += [
                F.count_if(fa & fb).alias(f"b_{a}_{b}"), F.count_if(fa & ~fb).alias(f"oa_{a}_{b}"),
                F.count_if(~fa & fb).alias(f"ob_{a}_{b}"), F.count_if(~fa & ~fb).alias(f"n_{a}_{b}"),
            ]
            pairs.append((a, b))
    if not pairs:
        return spark.createDataFrame([], "detector_a bigint, detector_b bigint, both bigint, only_a bigint, only_b bigint, neither bigint")
    counts = scored.agg(*aggs)
    stack = ", ".join(
        f"CAST({dets[a].detector_id} AS BIGINT), CAST({dets[b].detector_id} AS BIGINT), "
        f"CAST(b_{a}_{b} AS BIGINT), CAST(oa_{a}_{b} AS BIGINT), CAST(ob_{a}_{b} AS BIGINT), CAST(n_{a}_{b} AS BIGINT)"
        for a, b in pairs
    )
    return counts.selectExpr(f"stack({len(pairs)}, {stack}) AS (detector_a, detector_b, both, only_a, only_b, neither)")


def percentile_threshold_job(
    spark: SparkSession, data_dir: str, detector_id: int | str | None = None, p: float = 0.95, fraction: float = 0.10
) -> DataFrame:
    """Exact p-th percentile (rank floor(p(n-1))) of a keyed sample of traffic scores."""
    det = catalog_detector(spark, data_dir, detector_id)
    scored = scored_connections(traffic(spark, data_dir), det)
    sample = scored.where(in_sample(F.col("conn_id"), fraction))
    n, t = percentile_threshold(sample, p)
    return spark.createDataFrame([(n, t)], "sample_rows bigint, threshold double")


def approx_threshold(
    spark: SparkSession, data_dir: str, detector_id: int | str | None = None, p: float = 0.95, rel_error: float = 0.001
) -> DataFrame:
    """A sketch estimate of the p-th percentile of all valid traffic scores."""
    det = catalog_detector(spark, data_dir, detector_id)
    scored = scored_connections(traffic(spark, data_dir), det).select("score")
    n, est = approx_rank_value(scored, p, rel_error)
    return est.select(F.lit(n).cast("bigint").alias("rows"), F.col("threshold").cast("double"))


# ----------------------------------------------------------- labeled captures


def assign_cluster(spark: SparkSession, data_dir: str, detector_id: int | str | None = None) -> DataFrame:
    """Nearest centre of every valid labeled capture."""
    det = catalog_detector(spark, data_dir, detector_id)
    return scored_connections(records(spark, data_dir), det).select("conn_id", "cluster")


def attach_labels(spark: SparkSession, data_dir: str, detector_id: int | str | None = None) -> DataFrame:
    """Each valid capture's own label, paired by conn_id, with its cluster and score."""
    det = catalog_detector(spark, data_dir, detector_id)
    return scored_connections(records(spark, data_dir), det, ["label"]).select("conn_id", "label", "cluster", "score")


def _records_evaluation(spark: SparkSession, data_dir: str, detector_id: int | str | None) -> DataFrame:
    det = catalog_detector(spark, data_dir, detector_id)
    scored = scored_connections(records(spark, data_dir), det, ["label"])
    return evaluate(scored, det.threshold)


def confusion_matrix(spark: SparkSession, data_dir: str, detector_id: int | str | None = None) -> DataFrame:
    """tp, tn, fp, fn and anomaly of a saved detector on the labeled captures."""
    return _records_evaluation(spark, data_dir, detector_id).select("tp", "tn", "fp", "fn", "anomaly")


def detection_metrics(spark: SparkSession, data_dir: str, detector_id: int | str | None = None) -> DataFrame:
    """False-positive rate, accuracy, precision, recall and F1 on the labeled captures."""
    return _records_evaluation(spark, data_dir, detector_id).select(
        "false_positive_rate", "accuracy", "precision", "recall", "f1"
    )


def write_report(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """The latest detector's labeled report as (metric, value) rows.

    They are also written to ``out_path`` as ``metric=value`` text, in a fresh
    scratch folder by default.
    """
    rows = materialize(report_rows(_records_evaluation(spark, data_dir, None)))
    write_key_values(rows, out_path or scratch_path(spark, "report"))
    return rows


def clustering_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each saved detector's WSSSE over the valid labeled captures (one pass for all)."""
    dets = catalog_detectors(spark, data_dir)
    scored = scored_by_each(records(spark, data_dir), dets)
    counts = scored.agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"), *[F.sum(f"score_{i}").alias(f"c{i}") for i in range(len(dets))]
    )
    stack = ", ".join(f"CAST({d.detector_id} AS BIGINT), CAST(c{i} AS DOUBLE)" for i, d in enumerate(dets))
    return counts.selectExpr(f"stack({len(dets)}, {stack}) AS (detector_id, wssse)", "rows").select(
        "detector_id", "rows", F.coalesce("wssse", F.lit(0.0)).alias("wssse")
    )


def cluster_label_mix(spark: SparkSession, data_dir: str, detector_id: int | str | None = None) -> DataFrame:
    """Rows per (cluster, stored label) and their share of the cluster."""
    det = catalog_detector(spark, data_dir, detector_id)
    scored = scored_connections(records(spark, data_dir), det, ["label"])
    per = scored.groupBy("cluster", "label").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    w = Window.partitionBy("cluster")  # over the small grouped result only
    return per.withColumn("share", F.col("rows") / F.sum("rows").over(w))


def metrics_by_attack_category(spark: SparkSession, data_dir: str, detector_id: int | str | None = None) -> DataFrame:
    """Per catalog category (or 'unmatched'): captures, flagged ones and the flag rate."""
    det = catalog_detector(spark, data_dir, detector_id)
    scored = scored_connections(records(spark, data_dir), det, ["label"])
    agg = with_attack_category(scored, read_table(spark, data_dir, "attack_types")).groupBy("category").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(F.col("score") > F.lit(det.threshold)).cast("bigint").alias("flagged"),
    )
    return agg.withColumn("flag_rate", F.col("flagged").cast("double") / F.col("rows").cast("double"))


def threshold_sweep_metrics(
    spark: SparkSession, data_dir: str, detector_id: int | str | None = None,
    percentiles: tuple[float, ...] = (0.90, 0.95, 0.99), fraction: float = 0.10,
) -> DataFrame:
    """Detection quality with thresholds recalibrated at several percentiles.

    The scored captures are checkpointed once; each percentile's threshold is
    an exact rank selection on the keyed sample, and all percentiles are then
    evaluated in one aggregate.
    """
    det = catalog_detector(spark, data_dir, detector_id)
    scored = materialize(scored_connections(records(spark, data_dir), det, ["label"]))
    sample = scored.where(in_sample(F.col("conn_id"), fraction))
    thresholds = [(p, percentile_threshold(sample, p)[1]) for p in percentiles]
    attack = is_attack(F.col("label"))
    per_p = scored.select(
        "label", "score",
        F.explode(F.array(*[F.struct(F.lit(p).alias("p"), F.lit(t).alias("threshold")) for p, t in thresholds])).alias("pt"),
    ).select("label", "score", "pt.p", "pt.threshold")
    counts = per_p.groupBy("p", "threshold").agg(*confusion_counts(attack, F.col("score") > F.col("threshold")))
    return counts.select("p", "threshold", "tp", "tn", "fp", "fn", "anomaly", *rates())


def evaluate_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest detector on both tables: confusion counts and rates where labels exist."""
    det = catalog_detector(spark, data_dir)
    rec = scored_connections(records(spark, data_dir), det, ["label"])
    attack = is_attack(F.col("label"))
    anomaly = F.col("score") > F.lit(det.threshold)
    labeled = rec.agg(F.count(F.lit(1)).cast("bigint").alias("rows_scored"), *confusion_counts(attack, anomaly)).select(
        F.lit("conn_records").alias("table_name"), "rows_scored", "tp", "tn", "fp", "fn", "anomaly", *rates()
    )
    tra = scored_connections(traffic(spark, data_dir), det)
    null_long, null_double = F.lit(None).cast("bigint"), F.lit(None).cast("double")
    unlabeled = tra.agg(
        F.count(F.lit(1)).cast("bigint").alias("rows_scored"), F.count_if(anomaly).cast("bigint").alias("anomaly")
    ).select(
        F.lit("conn_traffic").alias("table_name"), "rows_scored",
        null_long.alias("tp"), null_long.alias("tn"), null_long.alias("fp"), null_long.alias("fn"), "anomaly",
        *[null_double.alias(c) for c in ("false_positive_rate", "accuracy", "precision", "recall", "f1")],
    )
    return labeled.unionByName(unlabeled)


# ----------------------------------------------------------- catalog views


def _catalog_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (detector_id, cluster) of the centre catalog (repeats are copies)."""
    return read_table(spark, data_dir, "detector_centers").dropDuplicates(["detector_id", "cluster"])


def cluster_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every saved centre as one row per slot, with the slot's readable name."""
    names = F.array(*[F.lit(n) for n in slot_names()])
    exploded = _catalog_centres(spark, data_dir).select(
        "detector_id", "cluster", F.posexplode("center").alias("slot", "value")
    )
    return exploded.select(
        "detector_id", "cluster", F.col("slot").cast("int").alias("slot"),
        F.get(names, F.col("slot")).alias("feature"), "value",
    )


def center_projection(spark: SparkSession, data_dir: str, i: int = 0, j: int = 1) -> DataFrame:
    """Every saved centre projected onto slots ``i`` and ``j``."""
    c = F.col("center")
    return _catalog_centres(spark, data_dir).select(
        "detector_id", "cluster", F.get(c, F.lit(i)).alias("x"), F.get(c, F.lit(j)).alias("y")
    )


def score_drift_by_day(
    spark: SparkSession, data_dir: str, detector_id: int | str | None = None, rel_error: float = 0.001
) -> DataFrame:
    """Per UTC capture day: valid traffic connections scored, sketched score
    quantiles (median, 95th, 99th) beside the detector's threshold, and the
    anomaly rate, to see when a detector needs recalibrating.

    The quantiles are per-group sketches (partial aggregates of bounded size),
    so a day holding most of the traffic costs no more than any other.
    """
    det = catalog_detector(spark, data_dir, detector_id)
    scored = scored_connections(traffic(spark, data_dir), det, ["capture_ts"])
    day = F.date_from_unix_date(F.floor(F.unix_seconds("capture_ts") / 86400).cast("int"))
    accuracy = int(1.0 / rel_error)
    q = F.percentile_approx("score", [0.5, 0.95, 0.99], accuracy)
    agg = scored.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(F.col("score") > F.lit(det.threshold)).cast("bigint").alias("anomalies"),
        q.alias("q"),
    )
    return agg.select(
        "day", "rows", F.col("q")[0].alias("p50_score"), F.col("q")[1].alias("p95_score"),
        F.col("q")[2].alias("p99_score"), F.lit(det.threshold).cast("double").alias("threshold"), "anomalies",
        (F.col("anomalies").cast("double") / F.col("rows").cast("double")).alias("anomaly_rate"),
    )
