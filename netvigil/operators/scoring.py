"""Scoring rows against a detector: nearest cluster, squared distance, flag."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netvigil.functions.distance import nearest_centre
from netvigil.functions.validity import valid_features
from netvigil.operators.detector import Detector
from netvigil.operators.features import hashed_slots
from netvigil.schema import CATEGORICAL, TAIL_NUMERIC
from netvigil.session import stored


def with_score(df: DataFrame, slots: list[Column], centers: list[list[float]], start: list[Column] | None = None) -> DataFrame:
    """Add ``cluster`` (nearest centre, ties to the lower index) and ``score``
    (squared Euclidean distance to it)."""
    out = df.withColumn("__nearest", nearest_centre(slots, centers, start))
    return out.withColumns({"cluster": F.col("__nearest.cluster"), "score": F.col("__nearest.score")}).drop(
        "__nearest"
    )


def score_rows(df: DataFrame, detector: Detector) -> DataFrame:
    """Add cluster and score to rows whose features are all valid."""
    if detector.encoding == "onehot":
        return _with_one_hot_score(df, detector)
    prepared, slots = hashed_slots(df, detector.buckets)
    return with_score(prepared, slots, detector.centers)


def _with_one_hot_score(df: DataFrame, detector: Detector) -> DataFrame:
    """Score rows without building their one-hot vectors.

    A categorical block holds a single one at most, so its part of the squared
    distance is sum(c^2), and 1 - 2 c_i more if slot i is set.  These parts are
    looked up by value, one number for each centre, and begin the numeric sum.
    """
    spark, centres = df.sparkSession, np.asarray(detector.centers)
    parts: list[list[Column]] = []
    first = 1
    for c in CATEGORICAL:
        block = centres[:, first : first + detector.buckets[c]]
        first += detector.buckets[c]
        unset = (block**2).sum(axis=1)
        by_index = list(enumerate(np.maximum(unset + 1 - 2 * block.T, 0.0).tolist()))
        terms = spark.createDataFrame(by_index, f"index int, `__{c}` array<double>")
        own = detector.vocabulary.where(F.col("column_name") == c)
        # Written down, so that Spark knows its size when it chooses the join.
        lookup = stored(own.join(terms, "index").select(F.col("value").alias(c), f"__{c}"), "one-hot-terms")
        df = df.join(lookup, c, "left")
        parts.append([F.coalesce(F.col(f"__{c}")[j], F.lit(float(u))) for j, u in enumerate(unset)])
    start = [p + s + f for p, s, f in zip(*parts, strict=True)]
    numbers = np.column_stack([centres[:, :1], centres[:, first:]]).tolist()
    scored = with_score(df, [F.col("duration"), *[F.col(n) for n in TAIL_NUMERIC]], numbers, start)
    return scored.drop(*[f"__{c}" for c in CATEGORICAL])


def flag(score: Column, threshold: float) -> Column:
    """Anomaly iff the score is strictly above the global threshold."""
    return score > F.lit(float(threshold))


def score_valid(df: DataFrame, detector: Detector, keep: list[str]) -> DataFrame:
    """Score the rows with encodable features: ``keep`` + cluster, score."""
    return score_rows(df.where(valid_features()), detector).select(*keep, "cluster", "score")


def score_all(df: DataFrame, detector: Detector, keep: list[str]) -> DataFrame:
    """Score every row; rows with an invalid feature get a null cluster and score.

    One pass with no join back: invalid rows are encoded with their
    categoricals blanked and their result discarded.
    """
    marked = df.withColumn("valid", valid_features())
    blanked = marked.withColumns(
        {c: F.when(F.col("valid"), F.col(c)) for c in ("protocol_type", "service", "flag")}
    )
    scored = score_rows(blanked, detector)
    return scored.select(
        *keep,
        F.when(F.col("valid"), F.col("cluster")).alias("cluster"),
        F.when(F.col("valid"), F.col("score")).alias("score"),
        "valid",
    )
