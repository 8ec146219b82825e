"""Jobs on small made-up tables whose results are written out by hand."""

import os
from datetime import datetime, timedelta

import pytest

from netvigil.plans import data_quality, ingest, saved_detector
from netvigil.schema import FEATURES

KINDS = {"bigint": 0, "double": 0.5, "string": "tcp"}
GOOD = ",".join(str(KINDS[t]) for _, t in FEATURES)
COLUMNS = ", ".join(f"{n} {t}" for n, t in FEATURES)


@pytest.fixture()
def tables(spark, data_root, tmp_path):
    """A data folder with the stored detectors and whatever tables a test adds."""
    for name in ("detectors", "detector_centers", "attack_types"):
        os.symlink(f"{data_root}/sf0.001/{name}.parquet", tmp_path / f"{name}.parquet")

    def add(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")

    return str(tmp_path), add


def traffic(rows):
    return [(i, captured, arrived, *(KINDS[t] for _, t in FEATURES)) for i, captured, arrived in rows]


TRAFFIC = f"conn_id bigint, capture_ts timestamp, arrival_ts timestamp, {COLUMNS}"
RECORDS = f"conn_id bigint, capture_ts timestamp, {COLUMNS}, label string"
DAY = datetime(2026, 3, 2, 12)


def test_delay_is_that_of_the_first_arrival(spark, tables):
    folder, add = tables
    after = lambda seconds: DAY + timedelta(seconds=seconds)
    # Connection 1 arrives again with an earlier capture time, which does not count.
    add("conn_traffic", traffic([(1, after(0), after(10)), (1, after(-900), after(20)), (2, after(0), after(301))]), TRAFFIC)
    row = data_quality.late_arrival_report(spark, folder).first()
    assert (row.deliveries, row.connections, row.late, row.redelivered, row.max_delay_seconds) == (3, 2, 1, 1, 301)


def test_empty_tables_count_zero_rows(spark, tables):
    folder, add = tables
    add("conn_traffic", [], TRAFFIC)
    add("conn_records", [], RECORDS)
    assert [tuple(r)[1:] for r in data_quality.row_count(spark, folder).collect()] == [(0, 0, 0)] * 2
    assert [tuple(r)[1:] for r in data_quality.duplicate_delivery_report(spark, folder).collect()] == [(0, 0, 0, 0, 0)] * 2


def test_labeled_file_without_valid_lines_has_zeros(spark, tables):
    folder, add = tables
    bad = GOOD.replace("0.5", "x", 1)
    add("csv_drops", [("a.csv", 1, f"{bad},normal."), ("b.csv", 1, f"{GOOD},normal."), ("b.csv", 2, f"{bad},smurf."), ("c.csv", 1, GOOD)], "file_name string, line_no bigint, line string")
    found = {r.file_name: r for r in ingest.evaluate_csv_files(spark, folder).collect()}
    assert set(found) == {"a.csv", "b.csv"}
    assert tuple(found["a.csv"])[1:] == (0, 0, 0, 0, 0, 0.0, 0.0, 0.0, 0.0, 0.0)
    assert sum(tuple(found["b.csv"])[1:5]) == 1


def test_strict_scan_returns_clean_files_and_refuses_others(spark, tables):
    folder, add = tables
    add("csv_drops", [("clean.csv", 1, GOOD), ("clean.csv", 2, GOOD), ("blank.csv", 1, " "), ("bad.csv", 1, GOOD), ("bad.csv", 2, "1,2")], "file_name string, line_no bigint, line string")
    assert ingest.csv_scan(spark, folder, "clean.csv").count() == 2
    for name in ("blank.csv", "bad.csv", "absent.csv"):
        with pytest.raises(ValueError, match=name):
            ingest.csv_scan(spark, folder, name)


def test_each_detector_gets_its_report(spark, tables, tmp_path):
    folder, add = tables
    add("conn_traffic", traffic([(i, DAY, DAY) for i in range(5)]), TRAFFIC)
    rows = saved_detector.score_with_saved_detector(spark, folder, f"{tmp_path}/reports").collect()
    for row in rows:
        assert [r.value for r in spark.read.text(f"{tmp_path}/reports/detector-{row.detector_id}").collect()] == [f"anomaly_count={row.anomaly_count}"]


def test_merging_into_a_stored_table(spark, tables):
    folder, add = tables
    add("conn_traffic", traffic([(1, DAY, DAY + timedelta(seconds=5)), (1, DAY, DAY + timedelta(seconds=9)), (2, DAY, DAY)]), TRAFFIC)
    first = data_quality.upsert_traffic(spark, folder, out_dir=f"{folder}/first").collect()
    again = data_quality.upsert_traffic(spark, folder, f"{folder}/first", f"{folder}/second").collect()
    assert sorted(first) == sorted(again) == [(1, DAY, DAY + timedelta(seconds=5), DAY + timedelta(seconds=9), 2), (2, DAY, DAY, DAY, 1)]
    assert set(COLUMNS.replace(",", "").split()[::2]) <= set(spark.read.parquet(f"{folder}/second").columns)
