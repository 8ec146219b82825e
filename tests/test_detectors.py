"""Detector persistence, catalog loading and fitting laws."""

import os

import pytest
from netvigil.plans.common import catalog_detector
from netvigil.sources.detector_store import load_detector, save_detector


def test_save_and_load_round_trip_and_overwrite(spark, data_root, scratch):
    det = catalog_detector(spark, os.path.join(data_root, "sf0.001"))
    path = os.path.join(scratch, "det")
    save_detector(spark, det, path)
    back = load_detector(spark, path)
    assert back.centers == det.centers and back.threshold == det.threshold and back.k == det.k
    with pytest.raises(Exception):
        save_detector(spark, det, path)
    other = det.with_threshold(1.5)
    save_detector(spark, other, path, overwrite=True)
    assert load_detector(spark, path).threshold == 1.5
    assert load_detector(spark, path, threshold=7.0).threshold == 7.0


def test_catalog_errors(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    with pytest.raises(ValueError, match="no detector"):
        catalog_detector(spark, d, detector_id=12345)
    assert catalog_detector(spark, d, threshold=3.0).threshold == 3.0
