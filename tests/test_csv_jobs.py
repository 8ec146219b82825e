"""Jobs on dirty CSV files given by path, against counts made by hand."""

import os

import numpy as np
import pytest

from netvigil.functions.distance import nearest_of
from netvigil.operators.features import with_hashed_features
from netvigil.plans import ingest
from netvigil.plans.common import catalog_detector
from netvigil.schema import FEATURES
from netvigil.sources.detector_store import load_detector


def line(i: int, label: str | None = "normal.", **values) -> str:
    """A made-up connection; every tenth one sends very much."""
    base = {n: {"bigint": "0", "double": "0.5", "string": "tcp"}[t] for n, t in FEATURES}
    base |= {"duration": str(i), "src_bytes": str(10**8 + i if i % 10 == 0 else i)} | values
    return ",".join([*base.values(), *([label] if label else [])])


@pytest.fixture()
def folder(scratch):
    """Three made-up files: labeled, unlabeled and neither, with faulty, blank and repeated lines."""
    os.makedirs(f"{scratch}/in")
    files = {
        "labeled.csv": [line(i, "smurf." if i % 20 == 0 else "normal.") for i in range(200)] + ["", line(5, serror_rate="nan"), line(7), " " + line(8) + "\r"],
        "plain.csv": [line(i, None) for i in range(50)] + ["one,two"],
        "short.csv": ["1,2,3"] * 4,
    }
    for name, lines in files.items():
        with open(f"{scratch}/in/{name}", "w", newline="") as out:
            out.write("\n".join(lines) + "\n")
    return scratch


def report(spark, path):
    return dict(r.value.split("=") for r in spark.read.text(path).collect())


def test_files_are_scored_and_evaluated(spark, data_root, folder):
    tables = f"{data_root}/sf0.001"
    found = {r.file_name: r for r in ingest.score_and_evaluate_files(spark, tables, out_dir=f"{folder}/out", files=f"{folder}/in").collect()}
    det = catalog_detector(spark, tables)
    connections = spark.read.parquet(f"{folder}/out/connections")
    expected = {}
    for r in with_hashed_features(connections).collect():
        flagged = nearest_of(np.array([r.features]), np.array(det.centers))[1][0] > det.threshold
        cell = expected.setdefault(r.file_name, {"tp": 0, "tn": 0, "fp": 0, "fn": 0})
        cell[("t" if flagged == (r.label != "normal.") else "f") + ("p" if flagged else "n")] += 1
    own = found["labeled.csv"]
    assert (own.kind, own.valid_lines, own.bad_lines) == ("labeled", 202, 1)
    assert {k: own[k] for k in ("tp", "tn", "fp", "fn")} == expected["labeled.csv"] and own.tp + own.fp == own.anomaly_count > 0
    assert (found["plain.csv"].valid_lines, found["plain.csv"].bad_lines, found["plain.csv"].tp) == (50, 1, None)
    assert tuple(found["short.csv"]) == ("short.csv", "rejected", 0, 4, None, None, None, None, None)
    bad = {(r.file_name, r.line_no, r.reason) for r in spark.read.parquet(f"{folder}/out/quarantine").collect()}
    assert bad == {("labeled.csv", 202, "bad_value"), ("plain.csv", 51, "field_count")} | {("short.csv", i, "file_width") for i in range(1, 5)}
    assert report(spark, f"{folder}/out/reports/file_name=labeled.csv")["tp"] == str(own.tp)
    assert "tp" not in report(spark, f"{folder}/out/reports/file_name=plain.csv")


def test_training_on_one_folder_and_evaluating_on_another(spark, folder):
    row = ingest.train_and_evaluate_files(spark, f"{folder}/in/plain.csv", f"{folder}/in/labeled.csv", f"{folder}/run").first()
    assert (row.train_rows, row.train_bad, row.test_rows, row.test_bad) == (50, 1, 202, 1)
    assert row.tp + row.tn + row.fp + row.fn == 202 and row.anomaly == row.tp + row.fp
    assert load_detector(spark, f"{folder}/run/detector").threshold == row.threshold
    assert report(spark, f"{folder}/run/report")["TP"] == str(row.tp)
    assert spark.read.parquet(f"{folder}/run/test/quarantine").count() == 1
    with pytest.raises(FileExistsError):
        ingest.train_and_evaluate_files(spark, f"{folder}/in/missing", f"{folder}/in/missing", f"{folder}/run")


def test_splitting_one_folder(spark, folder):
    runs = [ingest.split_and_train_files(spark, None, files=[f"{folder}/in/labeled.csv"]).first() for _ in range(2)]
    assert runs[0] == runs[1] and (runs[0].rows, runs[0].bad_rows) == (202, 1)
    assert runs[0].train_rows + runs[0].test_rows == 202 and abs(runs[0].train_rows - 0.6 * 202) <= 2.5 * 202**0.5


def test_a_clean_file_is_read_strictly(spark, folder):
    with pytest.raises(ValueError, match="line 202 is malformed"):
        ingest.csv_scan(spark, None, "labeled.csv", files=f"{folder}/in")
    with open(f"{folder}/clean.csv", "w") as out:
        out.write("\n".join(line(i) for i in range(9)))
    assert [r.duration for r in ingest.csv_scan(spark, None, files=f"{folder}/clean.csv").orderBy("line_no").collect()] == list(range(9))
