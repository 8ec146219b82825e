"""Sharding of small made-up tables: an even, repeatable and invertible shuffle."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from netvigil.llm.sharding import permuted, row_number_at, shuffle_into_shards


@pytest.mark.parametrize("count", [0, 1, 2, 3, 7, 64, 65, 1000, 4097])
def test_the_shuffle_is_a_permutation_with_an_inverse(count):
    numbers = np.arange(count)
    moved = permuted(numbers, count, 3)
    assert sorted(moved) == numbers.tolist()
    assert permuted(moved, count, 3, inverse=True).tolist() == numbers.tolist()


def test_the_shuffle_mixes_neighbours():
    moved = permuted(np.arange(100_000), 100_000)
    assert abs(np.corrcoef(np.arange(100_000), moved)[0, 1]) < 0.02
    assert (np.abs(np.diff(moved)) < 100).mean() < 0.01
    assert (moved != permuted(np.arange(100_000), 100_000, 7)).mean() > 0.99


def placed(frame, **options):
    return sorted(map(tuple, shuffle_into_shards(frame, **options).collect()), key=repr)


def test_shards_are_even_and_do_not_depend_on_partitions(spark):
    rows = [(i, f"text {i % 40}", "old") for i in range(500)] + [(7, "text 7", "old")] * 300 + [(None, None, None)] * 200 + [(None, "a", "")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, slot string")
    found = placed(frame, shards=7)
    places = Counter(shard for *_, shard, _ in found)
    assert len(places) == 7 and max(places.values()) - min(places.values()) <= 1
    assert all(sorted(slot for *_, s, slot in found if s == shard) == list(range(size)) for shard, size in places.items())
    assert found == placed(frame.repartition(13, F.rand(1)), shards=7) != placed(frame, shards=7, seed=1)
    assert placed(frame.limit(0)) == []


def test_the_row_behind_a_slot_can_be_computed(spark):
    frame = spark.range(1000).withColumnRenamed("id", "doc_id")
    assert all(row_number_at(shard, slot, 1000) == doc_id for doc_id, shard, slot in placed(frame))
    with pytest.raises(ValueError, match="no slot"):
        row_number_at(0, 125, 1000)
