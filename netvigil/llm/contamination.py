"""Benchmark passages in documents, paraphrases included, by latent semantic retrieval.

Passages are weighted by TF-IDF and projected on the leading singular directions
of corpus and benchmark passages, in which the benchmark counts for more. The
weights, and the randomised SVD that finds these directions, take in all documents.
Every document is then cut into windows
about as long as the benchmark passages, and each window is compared with them by
cosine. The close ones are checked word by word: by their longest common
subsequence, and for looser matches by whether the answer is there too. Items too
short to be paraphrased recognisably are matched word for word.
"""

from __future__ import annotations

import functools
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, replace
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netvigil.llm.words import read_table, shingle_hashes
from netvigil.session import materialize, stored

TERMS = 1 << 16
HALVES = (8, 16, 32)  # words; a window is two halves, and windows overlap by one
PASSAGE = 2 * HALVES[-1]
BLOCK = 224  # benchmark passages that share a latent space
BLOCK_TERMS = 4500  # and their terms, of which a task holds a square matrix
BLOCKS_A_PASS = 16  # latent spaces that a task holds at a time
SPARE_RANK = 8
BENCHMARK_WEIGHT = 30.0
CORPUS_WEIGHT = 4000.0  # all documents together count as much as this many for a latent space
MISSED = 0.03  # share of a passage's weakest acceptable versions that may be overlooked
COMMON = 0.25  # share of the highest weight below which a term counts as common
MIN_WORDS = 8  # shorter items are matched word for word
MIN_QUOTED = 3  # still shorter ones match only a text that has no other words
COPIED, PARAPHRASED, ANSWERED = 0.8, 0.55, 0.6
_TOKENS = 40_000
_PUNCTUATION = b""".,;:!?"()[]{}*%$&#|<>-_"""
_SPACED = bytes.maketrans(_PUNCTUATION, b" " * len(_PUNCTUATION))


def plain_words(text: str | None) -> list[bytes]:
    """The lower-cased words of a text without punctuation; null has none."""
    return text.lower().encode("utf-8", "replace").translate(_SPACED, b"'").split() if text else []


def term_ids(words) -> np.ndarray:
    """The hashed term of each word."""
    return np.fromiter(map(zlib.crc32, words), np.int64, len(words)) & (TERMS - 1)


def _batches(texts) -> Iterator[tuple[int, list[list[bytes]], list[np.ndarray]]]:
    """Texts as words and term ids, a bounded number of words at a time, with the number of the first."""
    first, held, size = 0, [], 0
    for i, text in enumerate(texts):
        held.append(plain_words(text))
        size += len(held[-1])
        if size >= _TOKENS:
            yield first, held, [term_ids(words) for words in held]
            first, held, size = i + 1, [], 0
    if held:
        yield first, held, [term_ids(words) for words in held]


def corpus_terms(texts: DataFrame) -> DataFrame:
    """The term ids of all texts, stored: in each row those of many texts, and how many each text has."""

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, _, terms in _batches(batch["text"]):
                sizes = np.array([len(t) for t in terms], np.int64)
                yield pd.DataFrame({"terms": [np.concatenate(terms).astype(np.uint16).tobytes()], "sizes": [sizes.tobytes()]})

    return stored(texts.select("text").mapInPandas(encode, "terms binary, sizes binary"), "terms")


def term_counts(corpus: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """The number of texts, and for each term the texts that have it and how often it stands in them."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        having, standing, texts = np.zeros(TERMS, np.int64), np.zeros(TERMS, np.int64), 0
        for batch in batches:
            for terms, sizes in zip(batch["terms"], batch["sizes"], strict=True):
                terms, sizes = np.frombuffer(terms, np.uint16), np.frombuffer(sizes, np.int64)
                once = np.unique(np.repeat(np.arange(len(sizes)), sizes) * TERMS + terms) % TERMS
                having += np.bincount(once, minlength=TERMS)
                standing += np.bincount(terms, minlength=TERMS)
                texts += len(sizes)
        seen = np.flatnonzero(having)
        yield pd.DataFrame({"term": np.append(seen, -1), "having": np.append(having[seen], texts), "standing": np.append(standing[seen], 0)})

    rows = corpus.mapInPandas(count, "term long, having long, standing long").groupBy("term").agg(F.sum("having").alias("having"), F.sum("standing").alias("standing")).toPandas()
    having, standing, seen = np.zeros(TERMS, np.int64), np.zeros(TERMS, np.int64), rows["term"] >= 0
    having[rows["term"][seen]], standing[rows["term"][seen]] = rows["having"][seen], rows["standing"][seen]
    return int(rows["having"][~seen].sum()), having, standing


@dataclass(frozen=True)
class Space:
    """A latent space: ``slot`` numbers the terms that have a row in ``rows``, others have -1.

    The rows are left out where only the scores of passages are needed.
    """

    weights: np.ndarray
    slot: np.ndarray
    rows: np.ndarray | None

    def vectors(self, passages: list[np.ndarray]) -> np.ndarray:
        """The unit vector of each passage; one without known terms is all zeros."""
        found = np.stack([self.rows[s[s >= 0]].sum(axis=0) for s in (self.slot[terms] for terms in passages)])
        return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)

    def similarities(self, texts: list[np.ndarray], half: int, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The cosines of each window of two halves, with the number of its text and its first word.

        ``scores`` has the product of each row of the space with each unit vector
        that windows are compared with, so a window's products are sums over its
        words. They are divided by its full TF-IDF length: what lies outside the
        space lowers the cosine as it should. Texts without words have no window,
        texts of up to one half have one.
        """
        sizes = np.array([len(t) for t in texts], np.int64)
        halves = -(-sizes // half)
        text = np.repeat(np.arange(len(texts)), halves)
        sums = np.zeros((len(text), scores.shape[1]), np.float32)
        if not len(text):
            return sums, text, text
        place = np.arange(len(text)) - np.repeat(np.cumsum(halves) - halves, halves)
        starts = np.repeat(np.cumsum(sizes) - sizes, halves) + place * half
        terms = np.concatenate(texts)
        squares = np.add.reduceat(self.weights[terms] ** 2, starts)
        slots = self.slot[terms]
        known = np.flatnonzero(slots >= 0)
        if len(known):
            own = np.searchsorted(starts, known, side="right") - 1
            first = np.flatnonzero(np.diff(own, prepend=-1))
            sums[own[first]] = np.add.reduceat(scores[slots[known]], first, axis=0)
        followed = np.append(text[1:] == text[:-1], False)
        sums[:-1][followed[:-1]] += sums[1:][followed[:-1]]
        squares[:-1][followed[:-1]] += squares[1:][followed[:-1]]
        keep = followed | (place == 0)
        return sums[keep] / np.sqrt(np.maximum(squares[keep], 1e-9))[:, None], text[keep], place[keep] * half


def _weighted_terms(batch: pd.DataFrame, weights: np.ndarray, slot: np.ndarray) -> Iterator[tuple]:
    """Sparse rows of the passage matrix: (passage starts, slots, values), a bounded number of words at a time."""
    for terms, sizes, scale in zip(batch["terms"], batch["sizes"], batch["scale"], strict=True):
        terms, sizes = np.frombuffer(terms, np.uint16), np.frombuffer(sizes, np.int64)
        known = np.flatnonzero(slot[terms] >= 0)
        if len(known):
            place = np.arange(len(terms)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            starts = np.flatnonzero(place % PASSAGE == 0)
            lengths = np.sqrt(np.maximum(np.add.reduceat(weights[terms] ** 2, starts), 1e-9))
            passage = np.searchsorted(starts, known, side="right") - 1
            values = weights[terms[known]] * (scale / lengths[passage])
            yield np.flatnonzero(np.diff(passage, prepend=-1)), slot[terms[known]], values.astype(np.float32)


def _added(parts: DataFrame) -> np.ndarray:
    """The sum of the matrices that the tasks found, added up in ever fewer tasks before the driver does."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for batch in batches:
            for part in batch["part"]:
                total = np.frombuffer(part, np.float32) + (0 if total is None else total)
        yield pd.DataFrame({"part": [] if total is None else [total.tobytes()]})

    for tasks in (48, 6):
        parts = parts.repartition(tasks).mapInPandas(add, "part binary")
    return sum(np.frombuffer(r.part, np.float32).astype(np.float64) for r in parts.collect())


def latent_space(passages: DataFrame, weights: np.ndarray, benchmark: list[np.ndarray], *, seed: int = 1) -> Space:
    """The leading singular directions of ``passages``: the terms of texts, and a scale for them.

    Only terms of the benchmark get a row, since no other can bring a passage
    closer to it, and not its most common words, which tell no passages apart.
    Randomised SVD in one pass over the passage matrix A: each task multiplies its
    part of A'A by a random matrix, and the sum gives the directions (Nystrom's method).
    """
    terms = np.unique(np.concatenate(benchmark))
    telling = weights[terms] >= COMMON * weights.max()
    terms = terms[telling] if telling.any() else terms
    slot = np.full(TERMS, -1, np.int64)
    slot[terms] = np.arange(len(terms))
    rank = min(len(terms), len(benchmark) + SPARE_RANK)
    width = min(len(terms), rank + 16)

    random = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(terms), width)))[0].astype(np.float32)

    def carried(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        size = len(random)
        total = np.zeros(size * size, np.float32)
        for batch in batches:
            for starts, slots, values in _weighted_terms(batch, weights, slot):
                # Each word meets those before it in its passage, and half of itself; the other half is the transpose.
                begin = np.repeat(starts, np.diff(np.append(starts, len(slots))))
                met = np.arange(len(slots)) - begin + 1
                last = np.cumsum(met)
                other = np.arange(last[-1]) + np.repeat(begin - last + met, met)
                product = np.repeat(values, met) * values[other]
                product[last - 1] /= 2
                np.add.at(total, np.repeat(slots * size, met) + slots[other], product)
        total = total.reshape(size, size)
        yield pd.DataFrame({"part": [(total @ random + total.T @ random).tobytes()]})

    image = _added(passages.mapInPandas(carried, "part binary")).reshape(-1, width)
    image += 1e-6 * np.linalg.norm(image) * random  # keeps the next step stable
    core = random.T @ image
    root = np.linalg.cholesky((core + core.T) / 2)
    leading = np.linalg.svd(np.linalg.solve(root, image.T).T, full_matrices=False)[0][:, :rank]
    return Space(weights, slot, (leading * weights[terms][:, None]).astype(np.float32))


class Wording:
    """Words whose longest common subsequence with others is asked for again and again."""

    def __init__(self, words: list[bytes]):
        self.size = len(words)
        self.places: dict[bytes, int] = {}
        for i, word in enumerate(words):
            self.places[word] = self.places.get(word, 0) | 1 << i

    def shared(self, words: list[bytes], needed: float) -> float:
        """The share of these words that ``words`` hold in order, 0 if below ``needed``."""
        held = [places for places in map(self.places.get, words) if places]
        if len(held) < needed * self.size:
            return 0.0
        # One bit per word; a whole row of the table of subsequences is one sum.
        row = full = (1 << self.size) - 1
        for places in held:
            if match := places & row:
                row = (row + match | row - match) & full
        share = (self.size - row.bit_count()) / self.size
        return share if share >= needed else 0.0


@dataclass(frozen=True)
class Passage:
    """A part of a benchmark item of up to 64 words, about; ``half`` is half the window to look for it in."""

    item: object
    words: Wording
    answer: Wording
    terms: np.ndarray
    half: int

    def share_found(self, near: list[bytes]) -> float:
        """Share of the passage that the words hold in order; 0 if not convincing."""
        share = self.words.shared(near, PARAPHRASED)
        return share if share >= COPIED or share and self.answer.shared(near, ANSWERED) else 0.0


def benchmark_passages(items: list[tuple]) -> tuple[list[Passage], dict[tuple, set]]:
    """The passages of the items (id, text, answer), and the items by their words where these are few.

    Longer items are cut into passages of about 64 words. Without an answer of its
    own, an item's last quarter stands for it.
    """
    passages, quoted = [], {}
    for item, text, answer in items:
        words = plain_words(text)
        if len(words) < MIN_WORDS:
            if words:
                quoted.setdefault(tuple(words), set()).add(item)
            continue
        for part in np.array_split(np.arange(len(words)), max(1, round(len(words) / PASSAGE))):
            own = words[part[0] : part[-1] + 1]
            half = next((x for x in HALVES if len(own) <= 2 * x), HALVES[-1])
            passages.append(Passage(item, Wording(own), Wording(plain_words(answer) or own[3 * len(own) // 4 :]), term_ids(own), half))
    return passages, quoted


def space_blocks(passages: list[Passage]) -> list[list[Passage]]:
    """The passages in blocks that share a latent space, each of bounded size and vocabulary."""
    blocks, terms = [[]], set()
    for passage in passages:
        terms |= (own := set(passage.terms.tolist()))
        if blocks[-1] and (len(blocks[-1]) == BLOCK or len(terms) > BLOCK_TERMS):
            blocks.append([])
            terms = own
        blocks[-1].append(passage)
    return blocks


def quotations(words: list[bytes], terms: np.ndarray, quoted: dict[tuple, set], hashes: dict[int, np.ndarray]) -> Iterator:
    """The short items that a text holds word for word. ``hashes`` has those of the items by their length."""
    for size, known in hashes.items():
        if len(words) == size or len(words) > size >= MIN_QUOTED:
            for at in np.flatnonzero(np.isin(shingle_hashes(terms.astype(np.uint64), size), known)):
                yield from quoted.get(tuple(words[at : at + size]), ())


@dataclass(frozen=True)
class Group:
    """Passages of one latent space and window size: their scores by term, and the cosines from which to look closer."""

    passages: list[Passage]
    half: int
    scores: np.ndarray
    cosines: np.ndarray


def weakest_cosines(space: Space, group: list[Passage], scores: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """For each passage the cosine that all but a few of its weakest acceptable versions reach.

    These keep just enough words for the word check, among other words that are as
    frequent as in the corpus; ``chance`` has the share of each term in all its words.
    The passage's telling words are taken out of these. A window's product with the
    passage and its squared length are sums over words, so their means and
    covariances follow from the counts, for every offset from the windows.
    """
    half, found = group[0].half, []
    deviations = NormalDist().inv_cdf(MISSED)
    worth = np.stack([np.zeros(TERMS), space.weights.astype(np.float64) ** 2])
    for number, passage in enumerate(group):
        worth[0, space.slot >= 0] = scores[:, number]
        telling = np.unique(passage.terms[space.slot[passage.terms] >= 0])
        around = chance + chance[telling].sum() / TERMS
        around[telling] = 0
        other = worth @ around
        other_spread = (worth * around) @ worth.T - np.outer(other, other)
        # Two windows overlap the passage most; one row for each of them at each offset.
        size = len(passage.terms)
        place = np.arange(half)[:, None, None] + np.arange(size) - np.array([0, half])[:, None]
        inside = ((place >= 0) & (place < 2 * half)).astype(np.float64)
        own = worth[:, passage.terms].T
        # A weak version lacks the word that counts most; any of the rest may be kept.
        rest = np.arange(size) != own[:, 0].argmax()
        inside, own, size = inside[..., rest], own[rest], size - 1
        kept = np.ceil(PARAPHRASED * len(rest)) / size
        sums = inside @ own
        spread = inside @ (own[:, :, None] * own[:, None, :]).reshape(size, 4)
        spread = spread.reshape(half, 2, 2, 2) - sums[..., :, None] * sums[..., None, :] / size
        others = 2 * half - kept * inside.sum(axis=-1)
        product, square = np.moveaxis(kept * sums + others[..., None] * other, -1, 0)
        covariance = kept * (1 - kept) * size / (size - 1) * spread + others[..., None, None] * other_spread
        slope = np.stack([square**-0.5, -product / 2 * square**-1.5], axis=-1)
        variance = np.einsum("...i,...ij,...j", slope, covariance, slope)
        lowest = product * square**-0.5 + deviations * np.sqrt(np.maximum(variance, 0))
        found.append(lowest.max(axis=1).min())
    return np.array(found, np.float32)


def placed_in(space: Space, passages: list[Passage], chance: np.ndarray) -> tuple[Space, list[Group]]:
    """The space without its rows, and its passages grouped by the size of their windows."""
    groups = []
    for half in HALVES:
        if own := [x for x in passages if x.half == half]:
            scores = space.rows @ space.vectors([x.terms for x in own]).T
            groups.append(Group(own, half, scores, weakest_cosines(space, own, scores, chance)))
    return replace(space, rows=None), groups


def _matches(batches: Iterator[pd.DataFrame], searched: list[tuple[Space, list[Group]]], quoted: dict[tuple, set]) -> Iterator[pd.DataFrame]:
    """The benchmark items in batches of documents (doc_id, text)."""
    by_size: dict[int, list] = {}
    for words in quoted:
        by_size.setdefault(len(words), []).append(shingle_hashes(term_ids(words).astype(np.uint64), len(words)))
    hashes = {size: np.concatenate(x) for size, x in by_size.items()}
    for batch in batches:
        found: dict[tuple, float] = {}
        for first, texts, terms in _batches(batch["text"]):
            if quoted:
                found |= {(first + i, item): 1.0 for i, words in enumerate(texts) for item in quotations(words, terms[i], quoted, hashes)}
            for space, groups in searched:
                for group in groups:
                    cosines, text, start = space.similarities(terms, group.half, group.scores)
                    for row, number in np.argwhere(cosines >= group.cosines):
                        passage, at = group.passages[number], start[row]
                        near = texts[text[row]][max(0, at - group.half) : at + 3 * group.half]
                        if share := passage.share_found(near):
                            key = first + int(text[row]), passage.item
                            found[key] = max(found.get(key, 0.0), share)
        yield pd.DataFrame([(batch["doc_id"].iloc[at], item, share) for (at, item), share in found.items()], columns=["doc_id", "item_id", "share"])


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, *, answer: str | None = None) -> DataFrame:
    """``doc_id``, ``item_id`` and ``share`` for each benchmark item that a document holds.

    share is the largest part of one of the item's passages found in order. Items
    of under eight words must stand in the document word for word, those of one or
    two words must be all of it. ``benchmark`` (item_id, text, perhaps an ``answer``
    column) is a query set that the driver can hold; all documents are searched for
    all of it, in passes that hold a bounded part of it. Null and empty texts match
    nothing; repeated rows give one match.
    """
    texts = documents.select("doc_id", "text")
    items = benchmark.where("item_id is not null").select("item_id", "text", F.col(answer) if answer else F.lit(None).cast("string")).distinct().collect()
    passages, quoted = benchmark_passages(sorted(map(tuple, items), key=lambda x: (x[0], x[1] or "")))
    kind = f"doc_id long, item_id {benchmark.schema['item_id'].dataType.simpleString()}, share double"
    search = lambda searched, quoted: texts.where("doc_id is not null").mapInPandas(functools.partial(_matches, searched=searched, quoted=quoted), kind)
    found = [search([], quoted)] if quoted or not passages else []
    if passages:
        corpus = corpus_terms(texts)
        count, having, standing = term_counts(corpus)
        weights = (0.1 + np.log((1 + count) / (1 + having))).astype(np.float32)
        share = min(1.0, (CORPUS_WEIGHT / max(count, 1)) ** 0.5)
        scaled = corpus.withColumn("scale", F.lit(share)).unionByName(corpus_terms(benchmark).withColumn("scale", F.lit(BENCHMARK_WEIGHT)))
        chance = standing / standing.sum() if standing.any() else np.full(TERMS, 1 / TERMS)
        blocks = space_blocks(passages)
        for at in range(0, len(blocks), BLOCKS_A_PASS):
            searched = [placed_in(latent_space(scaled, weights, [x.terms for x in block]), block, chance) for block in blocks[at : at + BLOCKS_A_PASS]]
            part = search(searched, {})
            found.append(materialize(part) if len(blocks) > BLOCKS_A_PASS else part)
    return functools.reduce(DataFrame.unionByName, found).groupBy("doc_id", "item_id").agg(F.max("share").alias("share"))


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document of the corpus that holds a benchmark item, with the item."""
    return benchmark_matches(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def drop_contaminated(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """The documents that hold no benchmark item."""
    held = benchmark_matches(documents, read_table(spark, data_dir, "benchmark")).select("doc_id").distinct()
    return documents.join(held, "doc_id", "left_anti").select(*documents.columns)
