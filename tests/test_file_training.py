"""Connection files on disk, training from them, and the classifier and clustering jobs."""

import os

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from netvigil.plans import classification, encoding, training
from netvigil.schema import FEATURES

SCHEMA = ", ".join(f"{n} {t}" for n, t in FEATURES)
# Made-up services with everything that CSV could spoil.
ODD_TEXTS = ["", " ", " http ", 'say "hi"', '"', "a,b", "two\nlines", "cr\r", "crlf\r\nend", "back\\slash", "\\", "#x", "ｈttp", "a b", "null", "x" * 400]


def connection(i: int, service: str) -> tuple:
    return tuple({"duration": i, "service": service}.get(n, {"bigint": i % 7, "double": i / 3, "string": "tcp"}[t]) for n, t in FEATURES)


def test_recognition_counts(spark):
    pairs = [("dos", "dos")] * 3 + [("dos", "probe"), ("r2l", "dos")]
    report = classification.recognition_report(spark.createDataFrame(pairs, "category string, predicted string"), ["dos", "u2r"])
    assert {tuple(r) for r in report.collect()} == {("dos", 4, 4, 3, 0.75, 0.75), ("probe", 0, 1, 0, 0.0, 0.0), ("r2l", 1, 0, 0, 0.0, 0.0), ("u2r", 0, 0, 0, 0.0, 0.0)}


def test_attack_categories_are_recognised(spark, data_root, scratch):
    rows = classification.train_attack_classifier(spark, os.path.join(data_root, "sf0.01"), f"{scratch}/forest").collect()
    assert sum(r.test_rows for r in rows) == sum(r.predicted_rows for r in rows) > 0
    known = [r for r in rows if r.category != "unmatched"]
    assert sum(r.correct for r in known) >= 0.9 * sum(r.test_rows for r in known)
    assert len(PipelineModel.load(f"{scratch}/forest/classifier").stages) == 3


def test_cluster_sizes_and_costs_match_the_centres(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    vectors = np.array([r.features for r in encoding.assemble_features(spark, folder).collect()])
    clusters = training.kmeans_fit(spark, folder, max_iter=3).collect()
    distances = np.stack([((vectors - np.array(c.center)) ** 2).sum(axis=1) for c in clusters])
    assert [c.size for c in clusters] == np.bincount(distances.argmin(axis=0), minlength=len(clusters)).tolist()
    (_, cost), = training._sweep(spark, folder, [{"k": 2, "max_iter": 2}])
    assert 0 < cost <= ((vectors - vectors.mean(axis=0)) ** 2).sum()


def test_more_restarts_never_cost_more(spark, data_root):
    rows = training.sweep_restarts(spark, os.path.join(data_root, "sf0.001"), runs=(1, 2, 3), max_iter=2).collect()
    assert rows[0].wssse >= rows[1].wssse >= rows[2].wssse and rows[0].best_seed == 42
