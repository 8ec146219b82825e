"""Words, word hashes and word shingles, computed inside tasks with numpy."""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
_MIX = np.uint64(0x9E3779B97F4A7C15)
_CACHED_WORDS = 500_000


class _WordHashes(dict):
    """Stable 64-bit word hashes, remembered until the cache reaches its bound."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _CACHED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_hashes = _WordHashes()


def split_words(text: str | None) -> list[bytes]:
    """The lower-cased words of a text, split at ASCII white space; null has none."""
    return text.lower().encode("utf-8", "replace").split() if text else []


def word_hashes(words: list[bytes]) -> np.ndarray:
    """One stable 64-bit hash per word."""
    return np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that any of their bits can serve as a hash."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    values = (values ^ (values >> np.uint64(29))) * _MIX
    return values ^ (values >> np.uint64(32))


def shingle_hashes(hashes: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """A hash for every run of ``size`` words; a shorter text is one shingle, an empty one none."""
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    count = len(hashes) - size + 1
    value = hashes[:count].copy()
    for i in range(1, size):
        value = value * _MIX + hashes[i : i + count]
    return mixed(value)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """``<data_dir>/<name>.parquet`` as stored."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def word_count(text) -> F.Column:
    """Words of a text column, counted by Spark's own functions; null has none."""
    words = F.split(F.trim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\f\r")), "[ \\t\\n\\x0B\\f\\r]+")
    return F.when(words[0] == "", F.lit(0)).otherwise(F.size(words)).cast("long")
