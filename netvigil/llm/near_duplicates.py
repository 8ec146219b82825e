"""Near-duplicate documents: a Jaccard join on word shingles with Bayesian pruning.

Documents with the same set of five-word shingles form one class from the start.
Class representatives that agree on a band of MinHash values meet in a bucket.
There their MinHash values are compared step by step, and a pair is dropped as
soon as its similarity is unlikely to reach the threshold. What the remaining
pairs connect is a group, and within a group the full texts of all pairs are
compared. Large buckets and groups are cut into blocks, and every two blocks meet,
so a task stays bounded and no pair is left out.
"""

from __future__ import annotations

import functools
import itertools
import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netvigil.llm.components import smallest_members
from netvigil.llm.words import mixed, read_table, shingle_hashes, split_words, word_hashes
from netvigil.session import materialize

THRESHOLD = 0.8
BANDS, BAND_ROWS = 20, 5
HASHES = BANDS * BAND_ROWS
TOLERANCE = 0.01
BLOCK = 1024
_STEP = 20
_COLUMNS = 4096
_SEEDS = mixed(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)


def minhash(shingles: np.ndarray) -> np.ndarray:
    """16 bits of each of the smallest hashes of a set of shingles, one per hash function."""
    best = np.full(HASHES, np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), 4096):
        best = np.minimum(best, np.multiply.outer(_SEEDS, shingles[at : at + 4096]).min(axis=1))
    return (mixed(best) >> np.uint64(48)).astype(np.uint16)


def _signatures(texts: pd.Series) -> pd.DataFrame:
    out = []
    for text in texts:
        shingles = shingle_hashes(word_hashes(split_words(text)))
        if not len(shingles):
            out.append((None, None))
            continue
        out.append((xxhash.xxh3_128_digest(np.unique(shingles).tobytes()), minhash(shingles).tobytes()))
    return pd.DataFrame(out, columns=["digest", "signature"])


@functools.cache
def matches_needed(compared: int, threshold: float, tolerance: float) -> int:
    """Fewest equal MinHash values of ``compared`` with which a pair may still reach the threshold.

    Under a uniform prior the chance that the similarity is at least t after m of
    n matches is that of at most m successes in n + 1 draws of probability t.
    """
    chance, n = 0.0, compared + 1
    for m in range(n):
        chance += math.comb(n, m) * threshold**m * (1 - threshold) ** (n - m)
        if chance >= tolerance:
            return m
    return n


def likely_near(signatures: np.ndarray, at: int, rest: np.ndarray, threshold: float) -> np.ndarray:
    """Which of the rows ``rest`` survive the pruning as neighbours of row ``at``."""
    near, matches = np.arange(len(rest)), np.zeros(len(rest), np.int64)
    for step in range(0, HASHES, _STEP):
        matches += (signatures[rest[near], step : step + _STEP] == signatures[at, step : step + _STEP]).sum(axis=1)
        alive = matches >= matches_needed(step + _STEP, threshold, TOLERANCE)
        near, matches = near[alive], matches[alive]
    found = np.zeros(len(rest), bool)
    found[near] = True
    return found


def reached_from(size: int, near: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """For each row the neighbour from which it was reached, itself for the first row of each connected part.

    ``near(at, rest)`` tells which of the rows ``rest`` are neighbours of row ``at``.
    Every row is compared with all that are not reached yet, so the parts are exact.
    """
    origin, rest = np.arange(size), np.arange(size)
    while len(rest) > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            at = reached.pop()
            found = near(at, rest)
            origin[rest[found]] = at
            reached += rest[found].tolist()
            rest = rest[~found]
    return origin


def similar_sets(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """Matrix of the pairs of sets with a Jaccard similarity of at least ``threshold``."""
    sizes = np.array([len(x) for x in sets])
    _, column, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = np.flatnonzero(held[column] > 1)
    column = (np.cumsum(held > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    column, row = column[order], np.repeat(np.arange(len(sets)), sizes)[shared[order]]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, _COLUMNS):
        inside = slice(*np.searchsorted(column, (first, first + _COLUMNS)))
        present = np.zeros((len(sets), min(_COLUMNS, int(column[-1]) + 1 - first)), np.float32)
        present[row[inside], column[inside] - first] = 1
        common += present @ present.T
    return common / np.maximum(sizes[:, None] + sizes - common.astype(np.float64), 1) >= threshold


def in_blocks(members: DataFrame, key: str) -> DataFrame:
    """``members`` (id, key) with the blocks ``low`` and ``high`` that meet, and the member's ``own``.

    Keys with a single member are left out. A member of a large one has a row for
    each block that its own block meets, itself included.
    """
    sizes = members.groupBy(key).agg(F.count("*").alias("n")).where("n > 1")
    placed = members.join(sizes, key).withColumn("blocks", F.ceil(F.col("n") / BLOCK).cast("int"))
    placed = placed.withColumn("own", F.pmod(F.xxhash64("id"), "blocks").cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return placed.select("id", key, F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own")


def _meetings(batches: Iterator[pd.DataFrame], key: str) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Sorted rows in parts that hold whole meetings of two blocks, with the bounds of these."""
    rest = None
    for batch in batches:
        rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        keys = rows[[key, "low", "high"]].to_numpy()
        starts = np.append(0, np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1)
        if len(starts) > 1:
            yield rows.iloc[: starts[-1]], starts
        rest = rows.iloc[starts[-1] :].reset_index(drop=True)
    if rest is not None and len(rest):
        yield rest, np.array([0, len(rest)])


def candidate_links(signed: DataFrame, threshold: float) -> DataFrame:
    """Links a - b that connect all rows of ``signed`` (id, signature) that may be similar."""
    width = 2 * BAND_ROWS
    bands = F.array(*(F.xxhash64(F.lit(i), F.substring("signature", 1 + width * i, width)) for i in range(BANDS)))
    placed = in_blocks(signed.select("id", F.explode(bands).alias("bucket")), "bucket").drop("own").join(signed, "id")

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, bounds in _meetings(batches, "bucket"):
            ids, signatures = rows["id"].to_numpy(), np.frombuffer(b"".join(rows["signature"]), np.uint16).reshape(-1, HASHES)
            origin = np.concatenate([start + reached_from(stop - start, functools.partial(likely_near, signatures[start:stop], threshold=threshold)) for start, stop in itertools.pairwise(bounds)])
            linked = np.flatnonzero(origin != np.arange(len(rows)))
            yield pd.DataFrame({"a": ids[origin[linked]], "b": ids[linked]}).drop_duplicates()

    met = placed.repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high", "id")
    return met.mapInPandas(link, "a long, b long")


def verified_links(groups: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """``id``, ``other`` and ``n``: the similar texts of each group, all pairs of it compared.

    n counts the texts similar to that of ``id`` in a meeting of two blocks; other is
    one of them, so chosen that these links connect what is similar, or id itself.
    """

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, bounds in _meetings(batches, "group"):
            out = []
            for start, stop in itertools.pairwise(bounds):
                part = rows.iloc[start:stop]
                close = similar_sets([np.unique(shingle_hashes(word_hashes(split_words(x)))) for x in part["text"]], threshold)
                # An id can have several rows; it is similar to what any of them is similar to.
                ids, first = np.unique(part["id"].to_numpy(), return_index=True)
                close = np.logical_or.reduceat(np.logical_or.reduceat(close, first, axis=0), first, axis=1)
                np.fill_diagonal(close, False)
                origin = reached_from(len(ids), lambda at, rest, close=close: close[at, rest])
                own = part["own"].to_numpy()[first]
                counted = close if part["low"].iat[0] == part["high"].iat[0] else close & (own[:, None] != own)
                out.append((ids, ids[origin], counted.sum(axis=1)))
            ids, other, n = (np.concatenate(x) for x in zip(*out, strict=True))
            yield pd.DataFrame({"id": ids, "other": other, "n": n})

    placed = in_blocks(groups, "group").join(texts, "id")
    met = placed.repartition("group", "low", "high").sortWithinPartitions("group", "low", "high", "id")
    return met.mapInPandas(compare, "id long, other long, n long")


def near_duplicate_classes(documents: DataFrame, *, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id``, ``class_id``, ``n_copies`` and ``n_links`` for every row of ``documents``.

    class_id is the smallest doc_id that a document is connected with through
    similarities of at least ``threshold``, its own if there is none. n_copies
    counts the rows with the same shingles. n_links counts the different texts
    that are similar to the document's own. Texts without words and rows without a
    doc_id stand alone.
    """
    own = documents.select("doc_id", "text")
    signed = own.select("doc_id", F.pandas_udf(_signatures, "digest binary, signature binary")("text").alias("s"))
    signed = materialize(signed.select("doc_id", F.when(F.col("doc_id").isNotNull(), F.col("s.digest")).alias("digest"), "s.signature"))
    classes = materialize(signed.where("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("id"), F.count("*").alias("n_copies"), F.first("signature").alias("signature")))
    groups = smallest_members(candidate_links(classes.select("id", "signature"), threshold)).select(F.col("node").alias("id"), F.col("root").alias("group"))
    verified = materialize(verified_links(groups, own.select(F.col("doc_id").alias("id"), "text"), threshold).where("n > 0 or other <> id"))
    degree = verified.groupBy("id").agg(F.sum("n").alias("n_links"))
    roots = smallest_members(verified.select(F.col("id").alias("a"), F.col("other").alias("b"))).withColumnRenamed("node", "id")
    named = classes.select("digest", "id", "n_copies").join(roots.join(degree, "id"), "id", "left")
    return signed.select("doc_id", "digest").join(named, "digest", "left").select(
        "doc_id", F.coalesce("root", "id", "doc_id").alias("class_id"), F.coalesce("n_copies", F.lit(1)).alias("n_copies"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document of the corpus."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))


def keep_one_per_class(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each near-duplicate class."""
    classes = near_duplicate_classes(documents)
    dropped = classes.where("class_id < doc_id").select("doc_id").distinct()
    return documents.join(dropped, "doc_id", "left_anti").select(*documents.columns)
