"""Streams over small made-up traffic, landed in slices and restarted after each."""

import itertools
import random
from datetime import datetime, timedelta

import pytest

from netvigil.operators.detector import Detector
from netvigil.schema import FEATURES, vector_width
from netvigil.streaming import score_drift, score_traffic, upsert
from netvigil.streaming.common import TRAFFIC_SCHEMA, read_table_or_empty, traffic_stream

DAY = datetime(2026, 3, 2)


def delivery(conn_id, minute, sent, **others):
    values = {n: {"bigint": 0, "double": 0.0, "string": "tcp"}[t] for n, t in FEATURES} | {"src_bytes": sent} | others
    return (conn_id, DAY, DAY + timedelta(minutes=minute), *values.values())


@pytest.fixture()
def land(spark, scratch):
    def write(name, rows):
        spark.createDataFrame(rows, TRAFFIC_SCHEMA).coalesce(1).write.parquet(f"{scratch}/in/{name}")

    return write


def test_a_changed_retry_raises_no_alert(spark, scratch, land):
    # Connections 1 and 3 are first seen as normal or invalid, and change when they are sent again.
    slices = [[delivery(1, 0, 5), delivery(2, 0, 900), delivery(3, 0, None)], [delivery(1, 9, 900), delivery(2, 9, 5), delivery(3, 9, 900), delivery(4, 9, 900)]]
    det = Detector([[0.0] * vector_width()], threshold=1000.0)
    for name, rows in enumerate(slices):
        land(name, rows)
        paths = [f"{scratch}/{p}" for p in ("alerts", "rejects", "seen", "checkpoint")]
        score_traffic.start(spark, traffic_stream(spark, f"{scratch}/in/*"), det, *paths).awaitTermination()
    alerts = score_traffic.alert_table(spark, f"{scratch}/alerts").collect()
    assert sorted((r.conn_id, r.arrival_ts) for r in alerts) == [(2, DAY), (4, DAY + timedelta(minutes=9))]


def test_merged_connections_keep_their_first_arrival(spark, scratch, land):
    slices = [[delivery(1, 5, 50), delivery(2, 0, 20), delivery(2, 1, 21)], [delivery(1, 3, 30), delivery(1, 5, 50), delivery(3, 9, 90)]]
    for name, rows in enumerate(slices):
        land(name, rows)
        upsert.start(spark, traffic_stream(spark, f"{scratch}/in/*"), f"{scratch}/states", f"{scratch}/checkpoint").awaitTermination()
    table = upsert.connections_table(spark, f"{scratch}/states", with_features=True).collect()
    minutes = lambda ts: (ts - DAY).seconds // 60
    assert sorted((r.conn_id, r.src_bytes, minutes(r.first_arrival_ts), minutes(r.last_arrival_ts), r.deliveries) for r in table) == [(1, 30, 3, 5, 2), (2, 20, 0, 1, 2), (3, 90, 9, 9, 1)]


def test_drift_of_scores_from_day_to_day(spark, scratch, land):
    # Made-up traffic over four days. Scores rise with the bytes sent; mail sends nothing on the second day, and retries do not count.
    draw, sent = random.Random(3), {}
    for day, services in enumerate((("http", "mail"), ("http",), ("http", "mail"), ("http", "odd name"))):
        for name in services:
            sent[name, day] = [draw.randrange(10, 500) * (1 + day) for _ in range(3 if name == "odd name" else 300)]
    rows = [(day * 1440 + draw.randrange(1440), b, name) for (name, day), values in sent.items() for b in values]
    rows = [delivery(i, minute, b, service=name) for i, (minute, b, name) in enumerate(sorted(rows))]
    retries = [delivery(i, 5759, 10**6, service="http") for i in range(50)]
    invalid = [delivery(10**6, 5758, None, service="http")]
    cuts = [0, 250, 700, 1100, len(rows)]
    for n, (low, high) in enumerate(itertools.pairwise(cuts)):
        land(n, rows[low:high] + (retries + invalid if high == len(rows) else []))
        score_drift.start(spark, traffic_stream(spark, f"{scratch}/in/*"), Detector([[0.0] * vector_width()], threshold=1.0), f"{scratch}/drift", f"{scratch}/checkpoint").awaitTermination()
        if n == 2:
            reported = spark.read.parquet(f"{scratch}/drift/report").count()
    found = {(r.service, (r.day - DAY.date()).days): r for r in score_drift.finish(spark, f"{scratch}/drift").collect()}
    assert found.keys() == sent.keys() and 0 < reported < len(sent)
    share = lambda values, x: sum(v <= x for v in values) / len(values)
    for (name, day), row in found.items():
        values, earlier = sent[name, day], [sent[name, d] for d in range(day) if (name, d) in sent]
        assert row.rows == len(values)
        top = round((row.p95 - 3) ** 0.5)  # three categorical values add one each
        assert sum(v < top for v in values) / len(values) <= 0.96 and share(values, top) >= 0.94
        gap = max(abs(share(values, x) - share(earlier[-1], x)) for x in values + earlier[-1]) if earlier else None
        assert row.drift == (pytest.approx(gap, abs=0.02) if earlier else None)


def test_only_a_missing_table_counts_as_empty(spark, scratch):
    assert read_table_or_empty(spark, f"{scratch}/none", "a bigint").count() == 0
    spark.range(1).selectExpr("'x' as a", "0L as batch_id").write.parquet(f"{scratch}/other")
    with pytest.raises(Exception, match="bigint|BIGINT|INT64|long"):
        read_table_or_empty(spark, f"{scratch}/other", "a bigint").collect()
