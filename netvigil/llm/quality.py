"""Quality rules: text statistics, fixed limits, and boosted trees over the statistics.

The trees are trained on a bounded sample of labelled documents. Chosen features
can only push the verdict one way (more symbols never make a text better), which
keeps the model sane on texts unlike the labelled ones. For scoring they are
flattened into numpy node arrays, so a batch of documents descends all trees
with a few array operations.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netvigil.llm.words import read_table

SYMBOLS = b"#*$%&|<>"
MAX_LABELLED = 20_000
#: Features in order, with the direction in which each may move the quality score (0: free).
FEATURES = {
    "log_words": 0,
    "mean_word_chars": 0,
    "symbols_per_word": -1,
    "duplicate_lines_per_line": -1,
    "repeated_word_share": -1,
    "upper_case_share": -1,
    "exclamations_per_word": -1,
    "digit_share": 0,
    "distinct_word_share": 0,
    "words_per_line": 0,
}
STATS_TYPE = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, " + ", ".join(f"{name} double" for name in FEATURES)


def repeated_window_words(ids: np.ndarray, distinct: int, size: int = 3) -> int:
    """How many words lie in a window of ``size`` words that occurs at least twice."""
    count = len(ids) - size + 1
    if count < 2:
        return 0
    key = ids[:count].astype(np.int64)
    radix = distinct
    for i in range(1, size):
        if radix * distinct >= 2**62:  # renumber, so that the exact key fits
            values, key = np.unique(key, return_inverse=True)
            radix = len(values)
        key = key * distinct + ids[i : i + count]
        radix *= distinct
    order = np.argsort(key, kind="stable")
    equal = key[order[1:]] == key[order[:-1]]
    found = np.concatenate((order[1:][equal], order[:-1][equal]))
    if not len(found):
        return 0
    covered = np.zeros(len(ids), bool)
    starts = np.unique(found)
    for i in range(size):
        covered[starts + i] = True
    return int(covered.sum())


def text_statistics(text: str | None) -> tuple:
    """The counts and features of one whole text; a null text counts as empty."""
    text = text or ""
    data = text.encode("utf-8", "replace")
    words = data.split()
    number: dict[bytes, int] = {}
    ids = np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, len(words))
    byte = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    word_chars = len(text) - int(byte[9:14].sum() + byte[32])
    symbols = int(byte[list(SYMBOLS)].sum())
    lines = [x for x in data.split(b"\n") if x and not x.isspace()]
    duplicates = len(lines) - len(set(lines))
    repeats = repeated_window_words(ids, len(number))
    n, chars = max(len(words), 1), max(word_chars, 1)
    return (
        len(words), word_chars, symbols, duplicates, repeats,
        np.log1p(len(words)), word_chars / n, symbols / n, duplicates / max(len(lines), 1), repeats / n,
        byte[65:91].sum() / chars, byte[33] / n, byte[48:58].sum() / chars, len(number) / n, len(words) / max(len(lines), 1),
    )


def _statistics_frame(texts: pd.Series) -> pd.DataFrame:
    names = [x.split()[0] for x in STATS_TYPE.split(", ")]
    return pd.DataFrame([text_statistics(x) for x in texts], columns=names)


@dataclass(frozen=True)
class Trees:
    """Full binary trees of one depth: ``feature`` and ``threshold`` per inner node, ``value`` per leaf."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    base: float
    cutoff: float = 0.0

    def score(self, x: np.ndarray) -> np.ndarray:
        """Log-odds of good quality for each row of features."""
        total = np.full(len(x), self.base)
        rows = np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, threshold, value in zip(self.feature, self.threshold, self.value, strict=True):
            node = np.zeros(len(x), np.int64)
            for _ in range(inner.bit_length()):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += value[node - inner]
        return total


def fit_trees(x: np.ndarray, y: np.ndarray, directions: list[int], *, trees: int = 60, depth: int = 3, rate: float = 0.2, bins: int = 32, smooth: float = 5.0) -> Trees:
    """Boost logistic-loss trees over quantile bins, honouring each feature's direction.

    A split on a directed feature is refused when its two sides would be ordered
    against the direction, and the middle of the two values bounds everything
    grown below it, so the whole model is monotone in that feature. Without both
    kinds of label the model scores every row the same.
    """
    inner = 2**depth - 1
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3) if len(y) else 0.5
    base = float(np.log(share / (1 - share)))
    if len(np.unique(y)) < 2:
        return Trees(np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, inner + 1)), abs(base))
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T]
    binned = np.stack([np.searchsorted(e, c, side="left") for e, c in zip(edges, x.T, strict=True)], axis=1)
    score = np.full(len(y), base)
    made = []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-score))
        gradient, weight = y - p, p * (1 - p)
        feature, threshold, value = np.zeros(inner, np.int64), np.full(inner, np.inf), np.zeros(inner + 1)
        rows = {0: (np.arange(len(y)), -np.inf, np.inf)}
        for node in range(2 * inner + 1):
            own, low, high = rows.get(node, (np.zeros(0, np.int64), 0.0, 0.0))
            g, h = gradient[own].sum(), weight[own].sum()
            if node >= inner:
                value[node - inner] = rate * np.clip(g / (h + smooth), low, high)
                score[own] += value[node - inner]
                continue
            best = (1e-6, None)
            for f, direction in enumerate(directions):
                size = len(edges[f]) + 1
                if size < 2 or not len(own):
                    continue
                gl = np.cumsum(np.bincount(binned[own, f], gradient[own], size))[:-1]
                hl = np.cumsum(np.bincount(binned[own, f], weight[own], size))[:-1]
                left, right = (np.clip(a / (b + smooth), low, high) for a, b in ((gl, hl), (g - gl, h - hl)))
                gain = gl * left + (g - gl) * right - (hl + smooth) * left**2 / 2 - (h - hl + smooth) * right**2 / 2 - g**2 / (h + smooth) / 2
                gain[direction * (right - left) < 0] = -np.inf
                at = int(np.argmax(gain))
                if gain[at] > best[0]:
                    best = (gain[at], (f, at, left[at], right[at]))
            if best[1] is None:  # everything goes left; the right side is never reached
                rows[2 * node + 1] = (own, low, high)
                continue
            f, at, left, right = best[1]
            feature[node], threshold[node] = f, edges[f][at]
            middle, goes_left = (left + right) / 2, binned[own, f] <= at
            bounds = {1: ((low, middle), (middle, high)), -1: ((middle, high), (low, middle)), 0: ((low, high), (low, high))}[directions[f]]
            rows[2 * node + 1] = (own[goes_left], *bounds[0])
            rows[2 * node + 2] = (own[~goes_left], *bounds[1])
        made.append((feature, threshold, value))
    return Trees(*(np.stack(part) for part in zip(*made, strict=True)), base)


def fit_quality_model(documents: DataFrame, labels: DataFrame, *, max_labelled: int = MAX_LABELLED, lost_good: float = 0.002) -> Trees:
    """Train on at most ``max_labelled`` labelled documents, chosen by a hash of their id.

    ``labels`` has doc_id and quality (1 good, 0 poor; nulls are ignored). The
    cutoff is even odds, or lower where needed to keep all but ``lost_good`` of
    the labelled good documents.
    """
    sample = (
        labels.where("doc_id is not null and quality is not null")
        .groupBy("doc_id").agg(F.min("quality").cast("double").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    )
    statistics = F.pandas_udf(_statistics_frame, STATS_TYPE)
    rows = (
        documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
        .select("doc_id", "quality", statistics("text").alias("s")).select("doc_id", "quality", *(f"s.{name}" for name in FEATURES))
        .toPandas().sort_values("doc_id", kind="stable")
    )
    x, y = rows[list(FEATURES)].to_numpy(float), rows["quality"].to_numpy(float)
    model = fit_trees(x, y, list(FEATURES.values()))
    good = model.score(x)[y > 0]
    cutoff = min(0.0, float(np.quantile(good, lost_good)) - 1e-9) if len(good) else 0.0
    return Trees(model.feature, model.threshold, model.value, model.base, cutoff)


def with_quality(documents: DataFrame, model: Trees) -> DataFrame:
    """``documents`` with a struct column ``quality_rules``: counts, features, score and verdicts.

    base_failed marks texts of under 50 words and texts more than half of whose
    words lie in repeated three-word windows. kept is false for those, else the
    trees' verdict. A null text is an empty one and fails.
    """

    def judge(texts: pd.Series) -> pd.DataFrame:
        out = _statistics_frame(texts)
        out["score"] = model.score(out[list(FEATURES)].to_numpy(float)) if len(out) else 0.0
        out["base_failed"] = (out["n_words"] < 50) | (100 * out["n_repeat_words"] > 50 * out["n_words"])
        out["kept"] = ~out["base_failed"] & (out["score"] >= model.cutoff)
        return out

    verdict = F.pandas_udf(judge, STATS_TYPE + ", score double, base_failed boolean, kept boolean").asNondeterministic()
    return documents.withColumn("quality_rules", verdict(F.col("text")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict for every document of the corpus."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_quality_model(documents, read_table(spark, data_dir, "labels"))
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score"]
    return with_quality(documents, model).select("doc_id", *(f"quality_rules.{c}" for c in columns))


def keep_good_documents(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the quality rules keep, unchanged."""
    model = fit_quality_model(documents, read_table(spark, data_dir, "labels"))
    return with_quality(documents, model).where("quality_rules.kept").drop("quality_rules")
