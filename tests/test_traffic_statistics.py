"""Traffic statistics, compared with a count over all earlier connections."""

import random
from datetime import datetime, timedelta

import pytest

from netvigil.operators.features import with_traffic_statistics

START = datetime(2026, 3, 2, 0, 0, 50)


def test_statistics_match_a_count_over_all_pairs(spark):
    # Made-up logs over two minutes, many of them exactly two seconds apart or at the same instant.
    draw = random.Random(1)
    logs = [
        (i, START + timedelta(milliseconds=500 * draw.randrange(60)), draw.randrange(3), draw.choice(["http", "HTTP", "ftp data", None]), draw.choice(["SF", "s0", "S3", "REJ", None]))
        for i in range(300)
    ]
    found = {r.conn_id: r for r in with_traffic_statistics(spark.createDataFrame(logs, "conn_id long, capture_ts timestamp, host long, service string, flag string")).collect()}
    assert len(found) == len(logs)
    lower = lambda x: x and x.lower()
    share = lambda rows, test: sum(map(test, rows)) / len(rows)
    syn, rejected = (lambda r: lower(r[4]) in ("s0", "s1", "s2", "s3")), (lambda r: lower(r[4]) == "rej")
    for c in logs:
        near = [r for r in logs if timedelta(0) <= c[1] - r[1] <= timedelta(seconds=2)]
        host, service = [r for r in near if r[2] == c[2]], [r for r in near if lower(r[3]) == lower(c[3])]
        same = share(host, lambda r: lower(r[3]) == lower(c[3]))
        expected = [len(host), len(service), share(host, syn), share(service, syn), share(host, rejected), share(service, rejected), same, 1 - same, share(service, lambda r: r[2] != c[2])]
        assert list(found[c[0]])[-9:] == pytest.approx(expected)
