"""Summaries of anomalies, each recomputed from the scores of single connections."""

import itertools
import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from netvigil.operators.change_points import segments
from netvigil.plans import history, saved_detector
from netvigil.plans.common import catalog_detector, scored_connections


def first_arrivals(spark, folder, tables=("conn_traffic",)):
    """{(table, conn_id): row} of the earliest delivery of each connection."""
    first = {}
    for table in tables:
        for row in spark.read.parquet(f"{folder}/{table}.parquet").orderBy("arrival_ts").collect():
            first.setdefault((table, row.conn_id), row)
    return first


@pytest.fixture(scope="module")
def scored(spark, data_root):
    """The valid connections of the stored traffic as (row, score), and the threshold."""
    folder = f"{data_root}/sf0.01"
    scores = {r.conn_id: r.score for r in saved_detector.anomaly_score(spark, folder).collect()}
    rows = [(row, scores[i]) for (_, i), row in first_arrivals(spark, folder).items() if i in scores]
    return folder, rows, catalog_detector(spark, folder).threshold


def cut_cost(sizes, hits, cuts):
    total, edges = math.log(len(sizes)) * len(cuts), [0, *cuts, len(sizes)]
    for first, end in itertools.pairwise(edges):
        n, a = sum(sizes[first:end]), sum(hits[first:end])
        total -= sum(x * math.log(x / n) for x in (a, n - a) if x)
    return total


def test_segments_are_the_cheapest_of_all_cuts():
    draw = random.Random(2)
    for _ in range(60):
        count = draw.randint(1, 9)
        sizes = [draw.randint(1, 60) for _ in range(count)]
        hits = [min(n, int(n * draw.choice([0, 0.1, 0.6, 1]))) for n in sizes]
        found = segments(sizes, hits)
        assert [i for first, last in found for i in range(first, last + 1)] == list(range(count))
        best = min(cut_cost(sizes, hits, cuts) for k in range(count) for cuts in itertools.combinations(range(1, count), k))
        assert cut_cost(sizes, hits, [first for first, _ in found[1:]]) == pytest.approx(best, abs=1e-9)
    assert segments([10, 20, 30], [1, 2, 3]) == [(0, 2)] and segments([], []) == []


def patterns_by_hand(rows):
    held, flagged = Counter(), Counter()
    for items, hit in rows:
        for size in range(4):
            for pattern in itertools.combinations(items, size):
                held[pattern] += 1
                flagged[pattern] += hit
    rate = {p: flagged[p] / held[p] for p in held}
    smaller = lambda p: [s for size in range(len(p)) for s in itertools.combinations(p, size)]
    return sorted(
        (list(p), held[p], flagged[p], round(rate[p] / rate[()], 9)) for p in held
        if p and flagged[p] >= max(1, 0.05 * flagged[()]) and rate[p] >= 1.5 * max(rate[s] for s in smaller(p)) - 1e-12
    )


def test_connections_keep_the_detector_of_their_time(spark, scored):
    folder, rows, _ = scored
    stored = spark.read.parquet(f"{folder}/detectors.parquet")
    times = sorted(row.capture_ts for row, _ in rows)
    ids = sorted(r.detector_id for r in stored.collect())
    # Two of the detectors are created at the same time, late in the week; the first one after its start.
    created = dict(zip(ids, [times[len(times) // 4], times[len(times) // 2], times[len(times) // 2]]))
    dated = stored.drop("created_ts").join(spark.createDataFrame(list(created.items()), "detector_id long, created_ts timestamp"), "detector_id")
    scores = {i: {r.conn_id: r.score for r in saved_detector.anomaly_score(spark, folder, i).collect()} for i in ids}
    thresholds = {r.detector_id: r.threshold for r in stored.collect()}
    found = {r.conn_id: r for r in history.score_with_detector_in_force(spark, folder, dated).collect()}
    arrived = first_arrivals(spark, folder)
    assert len(found) == len(arrived)
    for (_, conn_id), row in arrived.items():
        current = max((i for i in ids if created[i] <= row.capture_ts), key=lambda i: (created[i], i), default=None)
        score = scores[current].get(conn_id) if current else None
        assert tuple(found[conn_id])[1:] == (current, score, None if score is None else score > thresholds[current])
    assert history.score_with_detector_in_force(spark, folder, dated.limit(0)).where("detector_id is not null or score is not null").count() == 0


def test_thresholds_of_day_ranges_hold_their_rank(spark, scored, scratch):
    folder, *_ = scored
    result = history.threshold_from_daily_sketches(spark, folder, out_dir=f"{scratch}/days").collect()
    assert spark.read.parquet(f"{scratch}/days").count() == len({r.first_day for r in result})
    days = defaultdict(list)
    for table in ("conn_traffic", "conn_traffic_next"):
        det = catalog_detector(spark, folder)
        for r in scored_connections(spark.read.parquet(f"{folder}/{table}.parquet"), det, ["capture_ts"]).select(F.date_format("capture_ts", "yyyy-MM-dd").alias("day"), "score").collect():
            days[r.day].append(r.score)
    assert len(result) == len(days) * (len(days) + 1) // 2
    for r in result:
        own = [s for day, scores in days.items() if str(r.first_day) <= day <= str(r.last_day) for s in scores]
        assert r.rows == len(own)
        assert sum(s < r.threshold for s in own) <= 0.955 * len(own) and sum(s <= r.threshold for s in own) >= 0.945 * len(own)
