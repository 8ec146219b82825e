"""Semantics on small hand-made inputs: thresholds, flags, labels, metrics,
encodings and keyed sampling."""

import math
import random

import numpy as np
import pytest
from hypothesis import settings
from pyspark.sql import functions as F

from netvigil.functions.distance import nearest_of
from netvigil.functions.tokens import tokenize
from netvigil.operators.evaluation import evaluate
from netvigil.operators.features import fit_vocabulary, one_hot, vocabulary_sizes, with_hashed_blocks, with_indexes


# Confusion cases with a threshold of 10 (scores and labels made up for the test).
CASES = [
    (11.0, "smurf."), (50.0, "neptune."), (20.0, None), (0.0, "normal."), (3.0, "normal."),
    (10.0, "normal."), (12.0, "normal."), (10.0, "smurf."), (1.0, "normal"),
]


def test_confusion_counts_and_metrics(spark):
    df = spark.createDataFrame(CASES, "score double, label string")
    r = evaluate(df, 10.0).first()
    assert (r.tp, r.tn, r.fp, r.fn, r.anomaly) == (3, 3, 1, 2, 4)
    assert r.precision == pytest.approx(0.75)
    assert r.recall == pytest.approx(0.6)
    assert r.accuracy == pytest.approx(2 / 3)
    assert r.f1 == pytest.approx(2 / 3)
    assert r.false_positive_rate == pytest.approx(0.25)


def test_zero_denominators_give_zero(spark):
    df = spark.createDataFrame([(0.0, "normal."), (3.0, "normal."), (10.0, "normal.")], "score double, label string")
    r = evaluate(df, 10.0).first()
    assert r.accuracy == 1.0
    assert (r.precision, r.recall, r.f1, r.false_positive_rate) == (0.0, 0.0, 0.0, 0.0)
    empty = evaluate(spark.createDataFrame([], "score double, label string"), 10.0).first()
    assert (empty.tp, empty.tn, empty.fp, empty.fn, empty.accuracy) == (0, 0, 0, 0, 0.0)


def test_tokenize_splits_ascii_space_only(spark):
    # made-up categorical values with padding, a no-break space and full-width letters
    df = spark.createDataFrame(
        [(" TCP ",), ("http alt",), ("Http Proxy",), ("ＨＴＴＰ",), ("  ",), (None,), ("a\tb\rc",)],
        "v string",
    )
    got = [r[0] for r in df.select(tokenize(F.col("v"))).collect()]
    assert got == [["tcp"], ["http alt"], ["http", "proxy"], ["ｈｔｔｐ"], [], None, ["a", "b", "c"]]


def test_hash_buckets_match_the_encoder(spark):
    df = spark.createDataFrame(
        [("tcp", "error", "sf"), ("udp", "view", "s0"), ("icmp", "error", "rej"), (None, "http proxy", "SF")],
        "protocol_type string, service string, flag string",
    )
    rows = with_hashed_blocks(df).select("protocol_vec", "service_vec", "flag_vec").collect()
    assert rows[0].protocol_vec.index(1.0) == 2 and rows[1].protocol_vec.index(1.0) == 2
    assert rows[2].protocol_vec.index(1.0) == 5
    assert rows[0].service_vec.index(1.0) == 15 and rows[1].service_vec.index(1.0) == 13
    assert [r.flag_vec.index(1.0) for r in rows[:3]] == [7, 3, 1]
    assert rows[3].protocol_vec is None
    assert sum(rows[3].service_vec) == 2.0


def test_vocabulary_and_one_hot(spark):
    values = ["icmp"] * 3 + ["tcp"] * 2 + ["gre", "udp"]
    df = spark.createDataFrame([(v, "x", "y") for v in values], "protocol_type string, service string, flag string")
    vocab_df = fit_vocabulary(df).where("column_name = 'protocol_type'").orderBy("index")
    assert [(r["value"], r["index"]) for r in vocab_df.collect()] == [("icmp", 0), ("tcp", 1), ("gre", 2), ("udp", 3)]
    vocab = fit_vocabulary(df)
    probe = spark.createDataFrame([("icmp", "x", "y"), ("udp", "x", "y"), ("sctp", "x", "y")],
                                  "protocol_type string, service string, flag string")
    idx = with_indexes(probe, vocab, vocabulary_sizes(vocab)).select("protocol_type", "protocol_index")
    blocks = {r[0]: (r[1], r[2]) for r in idx.select("*", one_hot(F.col("protocol_index"), 3)).collect()}
    assert blocks["icmp"] == (0, [1.0, 0.0, 0.0])
    assert blocks["udp"] == (3, [0.0, 0.0, 0.0])
    assert blocks["sctp"] == (4, [0.0, 0.0, 0.0])


def test_one_hot_blocks_have_one_slot_set_or_none(spark):
    rows = spark.range(5).select(*[one_hot(F.col("id").cast("int"), width).alias(f"w{width}") for width in (0, 1, 3)]).collect()
    assert [r.w0 for r in rows] == [[]] * 5
    assert [r.w1 for r in rows] == [[1.0], *[[0.0]] * 4]
    assert [r.w3 for r in rows] == [[1.0, 0.0, 0.0], [0.0, 1.0, 0.0], [0.0, 0.0, 1.0], [0.0] * 3, [0.0] * 3]


def test_nearest_centre_kernel_adds_slots_in_order_for_long_batches():
    random = np.random.default_rng(3)
    x, centres = random.random((9000, 70)) * 10.0 ** random.integers(-3, 9, 70), random.random((4, 70)) * 1e4
    expected = np.zeros((9000, 4))
    for i in range(70):
        expected += (x[:, i, None] - centres[None, :, i]) ** 2
    cluster, score = nearest_of(x, centres)
    assert (cluster == expected.argmin(axis=1)).all()
    assert (score == expected.min(axis=1)).all()


def test_nearest_centre_kernel_ties_and_order():
    x = np.array([[0.0, 0.0], [1.0, 1.0], [5.0, 5.0]])
    c = np.array([[1.0, 0.0], [0.0, 1.0], [5.0, 5.0]])
    cluster, score = nearest_of(x, c)
    assert list(cluster) == [0, 0, 2]  # equal distances go to the lower cluster
    assert list(score) == [1.0, 1.0, 0.0]
    rng = np.random.default_rng(3)
    x = rng.normal(size=(50, 7)) * 1e6
    c = rng.normal(size=(4, 7)) * 1e6
    cluster, score = nearest_of(x, c)
    brute = [min(range(4), key=lambda j: (sum((x[i, s] - c[j, s]) ** 2 for s in range(7)), j)) for i in range(50)]
    assert list(cluster) == brute
    assert all(math.isclose(score[i], sum((x[i, s] - c[cluster[i], s]) ** 2 for s in range(7))) for i in range(50))


def test_score_drift_by_day_agrees_with_exact_counts(spark, data_root):
    import os

    from netvigil.plans.saved_detector import anomaly_rate_by_hour, score_drift_by_day

    d = os.path.join(data_root, "sf0.001")
    days = score_drift_by_day(spark, d).collect()
    hours = anomaly_rate_by_hour(spark, d).collect()
    assert sum(r["rows"] for r in days) == sum(h["scored"] for h in hours)
    assert sum(r["anomalies"] for r in days) == sum(h["anomalies"] for h in hours)
    assert all(r["p50_score"] <= r["p95_score"] <= r["p99_score"] for r in days)
