"""Comparing a Spark job with its DuckDB reference SQL."""

from __future__ import annotations

import math
import os

import duckdb
import datetime

TABLES = [
    "conn_records", "conn_traffic", "csv_drops", "label_fixes", "attack_types", "detectors", "detector_centers",
]


def duckdb_for(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return con


def _cell(v):
    if v is None:
        return None
    if isinstance(v, (list, tuple)):
        return tuple(_cell(x) for x in v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    return v


def rows_of(rows) -> list[tuple]:
    return sorted((tuple(_cell(v) for v in row) for row in rows), key=repr)


def assert_same(spark_df, sql: str, con) -> None:
    got = spark_df.collect()
    res = con.sql(sql)
    want = res.fetchall()
    assert spark_df.columns == res.columns
    assert len(got) == len(want)
    assert rows_of(got) == rows_of(want)
