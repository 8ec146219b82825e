"""Isolation forests and weighted summaries on made-up vectors and on the stored captures."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from netvigil.operators.isolation_forest import fit_isolation_forest, load_forest, save_forest

VECTORS = "conn_id long, features array<double>"


def scores(frame, forest, width=2):
    slots = [F.col("features")[i] for i in range(width)]
    return np.array([r.s for r in frame.orderBy("conn_id").select(forest.score(slots).alias("s")).collect()])


def test_forest_finds_the_outlier_and_settles_with_more_trees(spark, scratch):
    draw = np.random.default_rng(1)
    points = np.vstack([draw.normal(size=(1999, 2)), [[9.0, -9.0]]])
    frame = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], VECTORS)
    forest = fit_isolation_forest(frame)
    save_forest(spark, forest, f"{scratch}/forest")
    found = scores(frame, load_forest(spark, f"{scratch}/forest"))
    assert (found == scores(frame, forest)).all() and found.argmax() == 1999 and found[1999] > 0.7
    settled = scores(frame, fit_isolation_forest(frame, trees=1000, seed=5))
    assert (np.abs(found - settled) <= 0.03).mean() >= 0.95


def test_forest_on_few_and_equal_rows(spark):
    frame = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(5)], VECTORS)
    assert len(set(scores(frame, fit_isolation_forest(frame)))) == 1
    assert len(scores(frame.limit(1), fit_isolation_forest(frame.limit(1)))) == 1
    with pytest.raises(ValueError, match="no rows"):
        fit_isolation_forest(frame.limit(0))
