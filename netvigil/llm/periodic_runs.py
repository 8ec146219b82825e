"""Finding and collapsing stretches of text that repeat themselves, such as looping generated output.

A run is a longest possible stretch of words with one smallest period. The runs
of a text are found through the suffix trees of the words and of their reversal:
the trees tell in constant time how far two places agree to the right and to the
left. Each run holds a Lyndon word as long as its period, so it is enough to
extend the longest Lyndon word at every place, for both orders of the words.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netvigil.llm.words import mixed

MIN_WORDS = 24
MIN_PERIODS = 3
_PHRASE = 8  # every eight words of a run come back within it: it has 24 words and three periods at least


def repeating_stretches(ids: np.ndarray) -> list[tuple[int, int]]:
    """The parts (start, end) in which each phrase occurs elsewhere in the text; all runs lie inside them."""
    if len(ids) < MIN_WORDS:
        return []
    count = len(ids) - _PHRASE + 1
    keys, words = np.zeros(count, np.uint64), mixed(ids.astype(np.uint64) + np.uint64(1))
    for i in range(_PHRASE):
        keys = mixed(keys + words[i : i + count])
    order = np.argsort(keys)
    equal = keys[order[1:]] == keys[order[:-1]]
    again = np.zeros(count + 2, np.int8)
    again[order[1:][equal] + 1] = again[order[:-1][equal] + 1] = 1
    edges = np.diff(again)
    spans = zip(np.flatnonzero(edges == 1).tolist(), (np.flatnonzero(edges == -1) + _PHRASE - 1).tolist(), strict=True)
    return [(start, end) for start, end in spans if end - start >= MIN_WORDS]


class SuffixTree:
    """Ukkonen's suffix tree of a list of numbers from 0, built word by word.

    ``rank`` orders the suffixes (the empty one first). The tree's Euler tour is
    kept where it turns between two leaves; the lowest turn between two leaves is
    their lowest common ancestor, found with two look-ups in a table of minima.
    """

    def __init__(self, ids: list[int]):
        text = [*ids, -1]
        size = len(text)
        start, end, link, children = [0], [0], [0], [{}]
        node = edge = length = waiting = 0
        for i, word in enumerate(text):
            waiting += 1
            unlinked = 0
            while waiting:
                if not length:
                    edge = i
                below = children[node].get(text[edge])
                if below is None:
                    children[node][text[edge]] = len(start)
                    start.append(i), end.append(size), link.append(0), children.append(None)
                    link[unlinked], unlinked = node, node
                else:
                    span = min(end[below], i + 1) - start[below]
                    if length >= span:
                        edge, length, node = edge + span, length - span, below
                        continue
                    middle = start[below] + length
                    if text[middle] == word:
                        length += 1
                        link[unlinked] = node
                        break
                    inner = len(start)
                    start.append(start[below]), end.append(middle), link.append(0), children.append({word: inner + 1, text[middle]: below})
                    start.append(i), end.append(size), link.append(0), children.append(None)
                    children[node][text[edge]] = inner
                    start[below] = middle
                    link[unlinked], unlinked = inner, inner
                waiting -= 1
                if node:
                    node = link[node]
                elif length:
                    length -= 1
                    edge = i - waiting + 1
        suffixes, turns = [], []
        tour, turn = [(0, 0)], None
        while tour:
            at, depth = tour.pop()
            turn = depth if turn is None else turn
            depth += end[at] - start[at]
            if children[at] is None:
                suffixes.append(size - depth)
                turns.append(turn)
                turn = None
            else:
                tour.extend((child, depth) for _, child in sorted(children[at].items(), reverse=True))
        self.rank = np.empty(size, np.int64)
        self.rank[suffixes] = np.arange(size)
        self._lowest = [np.array(turns, np.int32)]
        while 2 ** len(self._lowest) <= size:
            last, half = self._lowest[-1], 2 ** (len(self._lowest) - 1)
            self._lowest.append(np.minimum(last[:-half], last[half:]))

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words the suffixes at ``a`` and at ``b`` (different places) share from their start."""
        left, right = np.minimum(self.rank[a], self.rank[b]) + 1, np.maximum(self.rank[a], self.rank[b]) + 1
        level = np.frexp(right - left)[1] - 1
        out = np.zeros(len(left), np.int64)
        for k in np.unique(level).tolist():
            own = level == k
            out[own] = np.minimum(self._lowest[k][left[own]], self._lowest[k][right[own] - 2**k])
        return out


def _next_beyond(rank: list[int]) -> list[int]:
    """For each place the next one with a smaller rank, or the number of places."""
    out, open_ = [len(rank)] * len(rank), []
    for i, value in enumerate(rank):
        while open_ and rank[open_[-1]] > value:
            out[open_.pop()] = i
        open_.append(i)
    return out


def runs_within(ids: np.ndarray) -> np.ndarray:
    """Rows (start, length, period) of all runs with enough words and periods, in that order."""
    size = len(ids)
    forward, backward = SuffixTree(ids.tolist()), SuffixTree(ids[::-1].tolist())
    found = []
    for rank, last in ((forward.rank, size), (-forward.rank[:-1], size - 1)):
        start, end = np.arange(size), np.array(_next_beyond(rank.tolist())[:size])
        period = end - start
        fits = (end <= last) & (MIN_PERIODS * period <= size)
        start, end, period = start[fits], end[fits], period[fits]
        right, left = np.zeros(len(start), np.int64), np.zeros(len(start), np.int64)
        inside, later = end < size, start > 0
        right[inside] = forward.common(start[inside], end[inside])
        left[later] = backward.common(size - start[later], size - end[later])
        found.append(np.stack([start - left, period + left + right, period], axis=1))
    runs = np.unique(np.concatenate(found), axis=0)
    runs = runs[runs[:, 1] >= np.maximum(MIN_WORDS, MIN_PERIODS * runs[:, 2])]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def text_runs(text: str | None) -> tuple[int, np.ndarray, str]:
    """The number of words of a text, its runs, and its words without what the runs repeat."""
    words = text.encode("utf-8", "replace").split() if text else []
    number: dict[bytes, int] = {}
    ids = np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, len(words))
    runs = [runs_within(ids[start:end]) + (start, 0, 0) for start, end in repeating_stretches(ids)]
    runs = np.concatenate(runs) if runs else np.zeros((0, 3), np.int64)
    if len(runs):
        cover = np.zeros(len(words) + 1, np.int64)
        np.add.at(cover, runs[:, 0] + runs[:, 2], 1)
        np.add.at(cover, runs[:, 0] + runs[:, 1], -1)
        words = [w for w, repeated in zip(words, np.cumsum(cover).tolist(), strict=False) if not repeated]
    return len(ids), runs, b" ".join(words).decode()


def collapse_runs(documents: DataFrame) -> DataFrame:
    """``documents`` with n_words, runs and collapsed.

    Words are split at ASCII white space and numbered from 0. runs lists, by start
    and then period, every stretch of at least 24 words and three periods as
    start, length and period. collapsed is the text's words joined by single
    spaces, without those that repeat the first period of a run. A null text has
    no words. Each row stands for itself, repeated or not; columns with the three
    new names are replaced.
    """

    @F.pandas_udf("n_words long, start array<long>, length array<long>, period array<long>, collapsed string")
    def find(texts: pd.Series) -> pd.DataFrame:
        rows = [(n, *runs.T.copy(), collapsed) for n, runs, collapsed in map(text_runs, texts)]
        return pd.DataFrame(rows, columns=["n_words", "start", "length", "period", "collapsed"])

    names = [c for c in documents.columns if c not in ("n_words", "runs", "collapsed")]
    found = documents.select(*names, find.asNondeterministic()("text").alias("__found"))
    return found.select(*names, "__found.n_words", F.arrays_zip("__found.start", "__found.length", "__found.period").alias("runs"), "__found.collapsed")
