"""Reports of training jobs, recomputed with numpy from the detectors and centres that they leave."""

import numpy as np
import pytest
from pyspark.ml.linalg import SparseVector

from netvigil.functions.distance import nearest_of
from netvigil.operators.features import with_hashed_features
from netvigil.operators.scoring import score_rows
from netvigil.plans import encoding, training
from netvigil.plans.common import records, traffic
from netvigil.plans.encoding import valid_connections
from netvigil.schema import CATEGORICAL, FEATURE_NAMES, FEATURES
from netvigil.sources.detector_store import load_detector


@pytest.fixture(scope="module")
def captures(spark, data_root):
    """conn_id, label and vector of every valid capture."""
    folder = f"{data_root}/sf0.001"
    rows = with_hashed_features(valid_connections(records(spark, folder), ("label",))).select("conn_id", "label", "features").collect()
    return folder, {r.conn_id: r for r in rows}


def recount(rows, det):
    scores = nearest_of(np.array([r.features for r in rows]), np.array(det.centers))[1]
    flagged, attack = scores > det.threshold, np.array([r.label != "normal." for r in rows])
    return tuple(int(x.sum()) for x in (flagged & attack, ~flagged & ~attack, flagged & ~attack, ~flagged & attack))


def test_split_train_evaluate(spark, captures, scratch):
    folder, rows = captures
    report = training.split_train_evaluate(spark, folder, f"{scratch}/run").first()
    test = {r.conn_id for r in training.train_test_split(spark, folder).where("side = 'test'").collect()}
    own = [r for i, r in rows.items() if i in test]
    det = load_detector(spark, f"{scratch}/run/detector")
    assert (report.train_rows, report.test_rows) == (len(rows) - len(own), len(own))
    assert (report.tp, report.tn, report.fp, report.fn) == recount(own, det)
    with pytest.raises(FileExistsError):
        training.split_train_evaluate(spark, folder, f"{scratch}/run")


def test_train_evaluate_two_tables(spark, captures, scratch):
    folder, rows = captures
    report = training.train_evaluate_two_tables(spark, folder, f"{scratch}/run").first()
    assert report.train_rows == valid_connections(traffic(spark, folder)).count() and report.test_rows == len(rows)
    assert (report.tp, report.tn, report.fp, report.fn) == recount(rows.values(), load_detector(spark, f"{scratch}/run/detector"))


def test_train_and_list_anomalies(spark, captures, scratch):
    folder, _ = captures
    found = training.train_and_list_anomalies(spark, folder, out_dir=f"{scratch}/run").collect()
    det = load_detector(spark, f"{scratch}/run/detector")
    # The one-hot vector of each connection, built by hand from the saved vocabulary.
    place = {(r.column_name, r.value): r["index"] for r in det.vocabulary.collect()}
    scores = {}
    for r in valid_connections(traffic(spark, folder)).collect():
        blocks = [np.eye(det.buckets[c] + 1)[place.get((c, r[c]), det.buckets[c])][:-1] for c in CATEGORICAL]
        vector = np.concatenate([[r.duration], *blocks, [r[n] for n in FEATURE_NAMES[1:] if n not in CATEGORICAL]])
        scores[r.conn_id] = ((np.array(det.centers) - vector) ** 2).sum(axis=1).min()
    hits = sorted((-s, i) for i, s in scores.items() if s > det.threshold)
    assert [(r["rank"], r.conn_id, r.anomaly_count) for r in sorted(found, key=lambda r: r["rank"])] == [(k + 1, i, len(hits)) for k, (_, i) in enumerate(hits[:10])]


@pytest.mark.parametrize(("sweep", "values"), [("sweep_k", (2, 4)), ("sweep_init_steps", (2, 5)), ("sweep_max_iter", (1, 3))])
def test_sweeps_report_the_cost_of_each_fit(spark, captures, monkeypatch, sweep, values):
    folder, rows = captures
    fits, fit = [], training.fit_centres

    def recorded(*args, **settings):
        fits.append((settings, fit(*args, **settings)))
        return fits[-1][1]

    monkeypatch.setattr(training, "fit_centres", recorded)
    found = [(r[0], r.wssse) for r in getattr(training, sweep)(spark, folder, values).collect()]
    vectors = np.array([r.features for r in rows.values()])
    name = sweep.removeprefix("sweep_")
    assert [settings[name] for settings, _ in fits] == [v for v, _ in found] == list(values)
    for (_, cost), (_, centres) in zip(found, fits, strict=True):
        assert cost == pytest.approx(nearest_of(vectors, np.array(centres))[1].sum(), rel=1e-9)


def test_sweeps_fit_on_sparse_vectors(spark, captures, monkeypatch):
    folder, rows = captures
    given, fit = [], training.fit_centres

    def recorded(features, *args, **settings):
        given.extend(r[0] for r in features.collect())
        return fit(features, *args, **settings)

    monkeypatch.setattr(training, "fit_centres", recorded)
    training.sweep_k(spark, folder, (2,)).collect()
    assert sum(isinstance(v, SparseVector) for v in given) > len(given) / 2
    assert sorted(v.toArray().tolist() for v in given) == sorted(r.features for r in rows.values())


def test_slots_of_a_connection_written_out_by_hand(spark):
    values = {n: i + 100 for i, n in enumerate(FEATURE_NAMES)} | {"protocol_type": "ICMP", "service": "view click  View", "flag": " SF"}
    columns = ", ".join(f"{n} {t}" for n, t in FEATURES)
    row = with_hashed_features(spark.createDataFrame([tuple(float(values[n]) if t == "double" else values[n] for n, t in FEATURES)], columns)).first()
    expected = np.zeros(70)
    expected[0] = 100
    # Buckets: icmp 5 of 8, view 13 and click 11 of 16, sf 7 of 8.
    expected[1 + 5], expected[9 + 13], expected[9 + 11], expected[25 + 7] = 1, 2, 1, 1
    expected[33:] = [values[n] for n in FEATURE_NAMES[4:]]
    assert row.features == expected.tolist()
