"""Runs of repeated words on small made-up texts, compared with a search over all periods."""

import random

import pytest

from netvigil.llm.periodic_runs import collapse_runs, text_runs


def runs_by_hand(words):
    found = []
    for period in range(1, len(words) // 3 + 1):
        start = 0
        for end in range(period, len(words) + 1):
            if end == len(words) or words[end] != words[end - period]:
                own = words[start:end]
                smaller = any(own[d:] == own[:-d] for d in range(1, period))
                if len(own) >= max(24, 3 * period) and not smaller:
                    found.append((start, len(own), period))
                start = end - period + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def looping_words(seed):
    draw, words = random.Random(seed), []
    letters = "abcde"[: draw.choice([1, 2, 2, 3, 5])]
    while len(words) < draw.randint(20, 200):
        root = draw.choices(letters, k=draw.randint(1, 20))
        words += (root * 10)[: draw.randint(1, 80)]
    return words


@pytest.mark.parametrize("first", range(0, 500, 100))
def test_runs_match_a_search_over_all_periods(first):
    for seed in range(first, first + 100):
        words = looping_words(seed)
        count, runs, collapsed = text_runs("\n ".join(words))
        expected = runs_by_hand(words)
        assert (count, [tuple(r) for r in runs.tolist()]) == (len(words), expected)
        dropped = {i for start, length, period in expected for i in range(start + period, start + length)}
        assert collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_collapsing_a_table_with_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(30_000))
    rows = [(1, None), (2, ""), (3, "a  b\x1cc"), (4, "x " * 30), (4, "x " * 30), (None, "so it goes " * 9 + "on"), (5, f"{long} {long} {long} end")]
    documents = spark.createDataFrame([(*r, "old", 7) for r in rows], "doc_id long, text string, runs string, start int")
    found = sorted(((r.doc_id or 0, r.n_words, [tuple(x) for x in r.runs], r.collapsed, r.start) for r in collapse_runs(documents).collect()))
    assert found == [
        (0, 28, [(0, 27, 3)], "so it goes on", 7), (1, 0, [], "", 7), (2, 0, [], "", 7), (3, 2, [], "a b\x1cc", 7),
        (4, 30, [(0, 30, 1)], "x", 7), (4, 30, [(0, 30, 1)], "x", 7), (5, 90_001, [(0, 90_000, 30_000)], f"{long} end", 7),
    ]
    assert collapse_runs(documents.limit(0)).count() == 0
