"""Jobs over delivered CSV files: ingestion with quarantine, file reports,
strict scans, schema binding, and scoring, evaluating or training from files.

Every job reads the stored lines of ``csv_drops``, or the CSV files given as
``files``: paths of files or folders, in any form that Spark reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netvigil.functions.keyed_random import in_split
from netvigil.functions.rates import confusion_counts, detection_metrics
from netvigil.operators.detector import Detector
from netvigil.operators.evaluation import is_attack, report_rows
from netvigil.operators.scoring import score_rows
from netvigil.operators.training import FitSettings, fit_detector
from netvigil.plans.common import catalog_detector
from netvigil.schema import FEATURE_NAMES
from netvigil.session import materialize, planning_session, require_new, scratch_path
from netvigil.sources.csv_lines import all_typed_lines, column_names, file_report, parse_lines, quarantined, read_csv_lines, typed_rows
from netvigil.sources.detector_store import save_detector
from netvigil.sources.reports import write_file_reports, write_key_values
from netvigil.sources.tables import read_table

Files = str | list[str] | None


def delivered_lines(spark: SparkSession, data_dir: str | None, files: Files = None) -> DataFrame:
    """file_name, line_no and line of CSV files, or of the stored deliveries."""
    if files is not None:
        return read_csv_lines(spark, files)
    return read_table(spark, data_dir, "csv_drops").select("file_name", "line_no", "line")


def parsed_drops(spark: SparkSession, data_dir: str | None, files: Files = None) -> DataFrame:
    """Every delivered CSV line with its parse and validation."""
    return parse_lines(delivered_lines(spark, data_dir, files))


def typed_lines(spark: SparkSession, data_dir: str | None, files: Files = None) -> DataFrame:
    """Every delivered line, parsed once and written down with its values or its fault."""
    path = scratch_path(spark, "csv-lines")
    all_typed_lines(parsed_drops(planning_session(spark), data_dir, files)).write.parquet(path)
    return spark.read.parquet(path)


def write_tables(lines: DataFrame, out_dir: str, mode: str = "errorifexists") -> None:
    """Valid lines to ``<out_dir>/connections``, rejected ones with their reason to ``<out_dir>/quarantine``."""
    lines.where("valid").select("file_name", "line_no", *FEATURE_NAMES, "label").write.mode(mode).parquet(f"{out_dir}/connections")
    lines.where("reason is not null").select("file_name", "line_no", "reason", "line").write.mode(mode).parquet(f"{out_dir}/quarantine")


def ingest_connection_csv(spark: SparkSession, data_dir: str | None, out_dir: str | None = None, files: Files = None) -> DataFrame:
    """Valid delivered lines as typed connection rows (label null for unlabeled files).

    They are written to ``<out_dir>/connections`` and the rejected lines to
    ``<out_dir>/quarantine``, in a fresh scratch folder by default.
    """
    out = out_dir or scratch_path(spark, "ingested")
    write_tables(typed_lines(spark, data_dir, files), out)
    return spark.read.parquet(f"{out}/connections")


def quarantine_bad_lines(spark: SparkSession, data_dir: str | None, out_dir: str | None = None, files: Files = None) -> DataFrame:
    """Every non-blank delivered line that ingestion rejects, with the reason.

    They are written to ``out_dir``, a fresh scratch folder by default.
    """
    out_dir = out_dir or scratch_path(spark, "quarantine")
    quarantined(parsed_drops(spark, data_dir, files)).write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir)


def csv_file_report(spark: SparkSession, data_dir: str | None, files: Files = None) -> DataFrame:
    """Per delivered file: width, kind and counts of valid, bad and blank lines."""
    return file_report(parsed_drops(spark, data_dir, files))


def bind_schema(spark: SparkSession, data_dir: str | None, require_labels: bool = False, files: Files = None) -> DataFrame:
    """Per file: kind and the bound column names (null for rejected files).

    With ``require_labels`` an unlabeled or rejected file is an error.
    """
    report = file_report(parsed_drops(spark, data_dir, files)).select("file_name", "kind")
    if require_labels:
        bad = report.where(F.col("kind") != "labeled").select("file_name").orderBy("file_name").first()
        if bad is not None:
            raise ValueError(f"labels were requested but {bad['file_name']} has no label column")
    return report.select("file_name", "kind", column_names(F.col("kind")).alias("column_names"))


def csv_scan(spark: SparkSession, data_dir: str | None, file_name: str | None = None, files: Files = None) -> DataFrame:
    """Strict read of one delivered file: all rows, or an error naming the first bad line.

    ``file_name`` defaults to the first file by name.  Types are declared.
    """
    lines = delivered_lines(spark, data_dir, files)
    if file_name is None:
        file_name = lines.agg(F.min("file_name")).first()[0]
    parsed = parse_lines(lines.where(F.col("file_name") == F.lit(file_name)))
    found = parsed.where(~F.col("blank")).agg(F.count("*").alias("n"), F.min(F.when(~F.col("valid"), F.col("line_no"))).alias("bad")).first()
    if not found["n"]:
        raise ValueError(f"{file_name} is missing or has no lines")
    if found["bad"] is not None:
        raise ValueError(f"{file_name}: line {found['bad']} is malformed")
    return typed_rows(parsed).drop("file_name")


# ------------------------------------------------------------ saved detectors on files


def _counts_by_file(lines: DataFrame, det: Detector) -> DataFrame:
    """Per file: kind, valid_lines, bad_lines, anomaly_count and, where it has labels, tp, tn, fp and fn.

    One aggregate over all lines; those with a fault are scored like the others, and
    the result is left out of every count.
    """
    anomaly = F.when(F.col("valid"), F.col("score") > F.lit(det.threshold))
    attack = F.when(F.col("valid"), is_attack(F.col("label")))
    counts = score_rows(lines, det).groupBy("file_name").agg(
        F.coalesce(F.max("kind"), F.lit("rejected")).alias("kind"), F.count_if("valid").alias("valid_lines"),
        F.count_if(F.col("reason").isNotNull()).alias("bad_lines"), *confusion_counts(attack, anomaly),
    )
    own = lambda c, kinds, name: F.when(F.col("kind").isin(*kinds), F.col(c)).alias(name)
    return counts.select(
        "file_name", "kind", "valid_lines", "bad_lines", own("anomaly", ("labeled", "unlabeled"), "anomaly_count"),
        *[own(c, ("labeled",), c) for c in ("tp", "tn", "fp", "fn")],
    )


def score_and_evaluate_files(
    spark: SparkSession, data_dir: str | None, detector_id: int | str | None = None, out_dir: str | None = None, files: Files = None
) -> DataFrame:
    """Score every valid line of the delivered files, and evaluate the files that have labels.

    Written below ``out_dir``, a fresh scratch folder by default: the ``connections``
    and ``quarantine`` tables, and in ``reports`` a key=value report for each file.
    """
    out = out_dir or scratch_path(spark, "scored-files")
    det = catalog_detector(spark, data_dir, detector_id)
    lines = typed_lines(spark, data_dir, files)
    write_tables(lines, out)
    counts = materialize(_counts_by_file(lines, det))
    write_file_reports(counts, f"{out}/reports")
    return counts


def score_csv_files(
    spark: SparkSession, data_dir: str | None, detector_id: int | str | None = None, out_dir: str | None = None, files: Files = None
) -> DataFrame:
    """Per accepted file: valid lines scored, lines quarantined, anomalies under a saved detector."""
    counts = score_and_evaluate_files(spark, data_dir, detector_id, out_dir, files).where("kind <> 'rejected'")
    return counts.select("file_name", F.col("valid_lines").alias("rows_scored"), F.col("bad_lines").alias("rows_quarantined"), "anomaly_count")


def evaluate_csv_files(
    spark: SparkSession, data_dir: str | None, detector_id: int | str | None = None, out_dir: str | None = None, files: Files = None
) -> DataFrame:
    """Per labeled file: confusion counts and detection metrics under a saved detector.

    Only valid lines count; a labeled file without any has zeros.
    """
    counts = score_and_evaluate_files(spark, data_dir, detector_id, out_dir, files).where("kind = 'labeled'")
    return counts.select("file_name", "tp", "tn", "fp", "fn", F.col("anomaly_count").alias("anomaly"), *detection_metrics())


# ------------------------------------------------------------ training from files


def _fit_and_evaluate(
    spark: SparkSession, train: DataFrame, test: DataFrame, out: str, overwrite: bool, settings: FitSettings | None
) -> DataFrame:
    """Fit on ``train``, evaluate on ``test``, and write the detector and the metric report below ``out``.

    One row: train_rows, test_rows, threshold, the confusion counts and the rates.
    """
    fit = fit_detector(train.select("row_key", *FEATURE_NAMES), settings, key="row_key")
    det = fit.detector
    counts = score_rows(test, det).agg(
        F.count("*").alias("test_rows"), *confusion_counts(is_attack(F.col("label")), F.col("score") > F.lit(det.threshold))
    )
    report = materialize(counts.select(
        F.lit(fit.train_rows).cast("bigint").alias("train_rows"), "test_rows",
        F.lit(det.threshold).cast("double").alias("threshold"), "tp", "tn", "fp", "fn", "anomaly", *detection_metrics(),
    ))
    save_detector(spark, det, f"{out}/detector", overwrite=overwrite)
    write_key_values(report_rows(report), f"{out}/report", mode="overwrite" if overwrite else "errorifexists")
    return report


def _new_output(spark: SparkSession, out_dir: str | None, overwrite: bool) -> tuple[str, str]:
    """The output folder of a training job and the mode to write with."""
    if out_dir is not None and not overwrite:
        require_new(spark, out_dir)
    return out_dir or scratch_path(spark, "csv-training"), "overwrite" if overwrite else "errorifexists"


def _keyed_rows(lines: DataFrame) -> DataFrame:
    """The valid lines, each with a key made of its file and line number."""
    return lines.where("valid").withColumn("row_key", F.concat_ws(":", "file_name", F.col("line_no").cast("string")))


def _bad_lines(lines: DataFrame) -> int:
    return lines.where("reason is not null").count()


def split_and_train_files(
    spark: SparkSession, data_dir: str | None, out_dir: str | None = None, overwrite: bool = False,
    settings: FitSettings | None = None, fraction: float = 0.6, files: Files = None,
) -> DataFrame:
    """From the labeled delivered files alone: keyed 60/40 split, fit, evaluate, save.

    A line is identified by ``file_name:line_no``; the split and the
    threshold sample are keyed draws on that text.  The detector, the metric
    report and the ingested and quarantined lines are written under ``out_dir``.
    One row, as from ``train_and_evaluate_files``, but with all valid lines as rows
    and all rejected ones as bad_rows.
    """
    out, mode = _new_output(spark, out_dir, overwrite)
    lines = typed_lines(spark, data_dir, files)
    write_tables(lines, out, mode)
    rows = _keyed_rows(lines).where("kind = 'labeled'")
    is_train = in_split(F.col("row_key"), fraction, (settings or FitSettings()).seed)
    report = _fit_and_evaluate(spark, rows.where(is_train), rows.where(~is_train), out, overwrite, settings)
    return report.select(
        (F.col("train_rows") + F.col("test_rows")).alias("rows"), F.lit(_bad_lines(lines)).cast("bigint").alias("bad_rows"), *report.columns
    )


def train_from_csv_files(
    spark: SparkSession, data_dir: str | None, out_dir: str | None = None, overwrite: bool = False,
    settings: FitSettings | None = None, fraction: float = 0.6, files: Files = None,
) -> DataFrame:
    """``split_and_train_files`` without the counts of lines: the report of the detector alone."""
    return split_and_train_files(spark, data_dir, out_dir, overwrite, settings, fraction, files).drop("rows", "bad_rows")


def train_and_evaluate_files(
    spark: SparkSession, train_files: str | list[str], test_files: str | list[str], out_dir: str | None = None,
    overwrite: bool = False, settings: FitSettings | None = None,
) -> DataFrame:
    """Train on one set of CSV files, with labels or without, and evaluate on a second, labeled set.

    The detector and the metric report are written under ``out_dir``, the ingested
    and quarantined lines of each set under ``train`` and ``test`` within it.
    """
    out, mode = _new_output(spark, out_dir, overwrite)
    sets = {name: typed_lines(spark, None, files) for name, files in (("train", train_files), ("test", test_files))}
    for name, lines in sets.items():
        write_tables(lines, f"{out}/{name}", mode)
    report = _fit_and_evaluate(spark, *[_keyed_rows(x) for x in sets.values()], out, overwrite, settings)
    bad = {name: F.lit(_bad_lines(lines)).cast("bigint").alias(f"{name}_bad") for name, lines in sets.items()}
    return report.select("train_rows", bad["train"], "test_rows", bad["test"], *report.columns[2:])
