"""Isolation forest: rows that random cuts separate quickly from a small sample are unusual.

Trees are grown on samples of a few hundred rows and kept as full binary trees of
one depth, as plain number lists, so that a batch of rows descends a tree with a few
array operations. A finished branch goes on to the left with nothing left to cut.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SAMPLE_ROWS = 256
TREES = 100
DEPTH = 8


def _left_over(rows: int) -> float:
    """The mean depth at which ``rows`` rows would be separated below a leaf."""
    if rows < 2:
        return 0.0
    return 1.0 if rows == 2 else 2 * (np.log(rows - 1) + 0.5772) - 2 * (rows - 1) / rows


@dataclass(frozen=True)
class IsolationForest:
    """For each tree the slot and the cut of its inner nodes, and the path length of its leaves."""

    slot: np.ndarray
    cut: np.ndarray
    length: np.ndarray
    sample_rows: int

    def score(self, slots: list[Column]) -> Column:
        """2^(-mean path length / c(sample rows)): near 1 for unusual rows, 0.5 and less for common ones."""
        slot, cut, length, scale = self.slot, self.cut, self.length, max(_left_over(self.sample_rows), 1e-9)

        def batch(*columns):
            import numpy as np
            import pandas as pd

            x = np.column_stack([c.to_numpy(dtype=np.float64, na_value=np.nan) for c in columns])
            rows, total = np.arange(len(x)), np.zeros(len(x))
            for tree in range(len(slot)):
                node = np.zeros(len(x), np.int64)
                while len(node) and node[0] < slot.shape[1]:
                    node = 2 * node + 1 + (x[rows, slot[tree][node]] > cut[tree][node])
                total += length[tree][node - slot.shape[1]]
            return pd.Series(2.0 ** (-total / len(slot) / scale))

        return F.pandas_udf(batch, "double")(*[s.cast("double") for s in slots])


def _grow(rows: np.ndarray, draw: np.random.Generator) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    inner = 2**DEPTH - 1
    slot, cut, length = np.zeros(inner, np.int64), np.full(inner, np.inf), np.zeros(inner + 1)
    open_ = [(0, 0, rows)]
    while open_:
        node, depth, own = open_.pop()
        low, high = own.min(axis=0), own.max(axis=0)
        varied = np.flatnonzero(low < high)
        if depth == DEPTH or not len(varied):
            last = (node + 1) * 2 ** (DEPTH - depth) - 1  # the leftmost leaf below
            length[last - inner] = depth + _left_over(len(own))
            continue
        slot[node] = draw.choice(varied)
        at = draw.uniform(low[slot[node]], high[slot[node]])
        cut[node] = at if at < high[slot[node]] else low[slot[node]]
        right = own[:, slot[node]] > cut[node]
        open_ += [(2 * node + 1, depth + 1, own[~right]), (2 * node + 2, depth + 1, own[right])]
    return slot, cut, length


def fit_isolation_forest(vectors: DataFrame, key: str = "conn_id", *, trees: int = TREES, seed: int = 42) -> IsolationForest:
    """Grow ``trees`` trees, each on 256 random rows of ``features`` (on all, if there are fewer).

    The rows for all trees, at most 256 times their number, are chosen by a hash of
    their key and brought to the driver: 14 MB for 100 trees of 70 slots. While
    there are enough rows, no two trees share one.
    """
    order = F.xxhash64(F.lit(seed), key)
    sample = vectors.select(order.alias("o"), key, "features").orderBy("o", key).limit(trees * SAMPLE_ROWS).select("features").toPandas()
    if not len(sample):
        raise ValueError("there are no rows to grow an isolation forest on")
    rows, draw = np.stack(sample["features"].to_numpy()), np.random.default_rng(seed)
    size, own = min(SAMPLE_ROWS, len(rows)), len(rows) == trees * SAMPLE_ROWS
    grown = [_grow(rows[t * size : (t + 1) * size] if own else rows[draw.choice(len(rows), size, replace=False)], draw) for t in range(trees)]
    return IsolationForest(*(np.stack(part) for part in zip(*grown, strict=True)), size)


def save_forest(spark: SparkSession, forest: IsolationForest, path: str, overwrite: bool = False) -> None:
    """Write a forest to a folder, one row for each tree."""
    rows = [(t, forest.sample_rows, s.tolist(), c.tolist(), n.tolist()) for t, (s, c, n) in enumerate(zip(forest.slot, forest.cut, forest.length, strict=True))]
    frame = spark.createDataFrame(rows, "tree int, sample_rows int, slot array<int>, cut array<double>, length array<double>")
    frame.coalesce(1).write.mode("overwrite" if overwrite else "errorifexists").parquet(path)


def load_forest(spark: SparkSession, path: str) -> IsolationForest:
    """Read back what ``save_forest`` wrote."""
    rows = spark.read.parquet(path).orderBy("tree").collect()
    return IsolationForest(np.array([r["slot"] for r in rows]), np.array([r["cut"] for r in rows]), np.array([r["length"] for r in rows]), rows[0]["sample_rows"])
