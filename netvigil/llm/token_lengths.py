"""Exact token counts of a corpus, answered for every context limit at once.

Each document is encoded whole and only its length is kept. The histogram of
lengths is small however large the corpus is, and sums over it from the long end
say what any context limit would cut off.
"""

from __future__ import annotations

import base64
import functools
import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from netvigil.llm.words import read_table
from netvigil.session import materialize

#: How the vocabulary's texts are cut before byte pairs are merged.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_BLOCK = 1024


@functools.lru_cache(maxsize=2)
def _encoding(ranks_file: bytes):
    import tiktoken

    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks_file.splitlines())}
    return tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def default_vocabulary() -> str:
    """The byte-pair rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def with_token_count(documents: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``documents`` with n_tokens, the encoded length of the whole text (null: 0).

    ``vocabulary`` is a rank file that the driver can read; tasks get its content
    (under a megabyte), not its path. A column named n_tokens is replaced.
    """
    with open(vocabulary or default_vocabulary(), "rb") as file:
        ranks = file.read()

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        encode = _encoding(ranks).encode_ordinary
        return pd.Series([len(encode(x)) if x else 0 for x in texts], dtype="int64")

    return documents.withColumn("n_tokens", count("text"))


def length_histogram(counted: DataFrame) -> DataFrame:
    """One row per distinct n_tokens: what a context limit of that length keeps and cuts.

    n_documents have exactly ``context_limit`` tokens and n_longer have more;
    share_within is the share of documents that fit; kept_tokens is the corpus
    total if every document is truncated at the limit, cut_tokens the rest.
    Sums run within blocks of lengths and over the blocks, never over all lengths
    in one task. An empty corpus gives no rows.
    """
    block = F.floor(F.col("context_limit") / _BLOCK)
    lengths = materialize(counted.groupBy(F.col("n_tokens").alias("context_limit")).agg(F.count("*").alias("n_documents"))).withColumn("block", block)
    totals = lengths.groupBy("block").agg(F.sum("n_documents").alias("docs"), F.sum(F.col("n_documents") * F.col("context_limit")).alias("tokens"))
    after = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    zero = lambda c: F.coalesce(c, F.lit(0))
    blocks = totals.select("block", *(zero(F.sum(c).over(after)).alias(f"later_{c}") for c in ("docs", "tokens")), *(F.sum(c).over(everything).alias(f"all_{c}") for c in ("docs", "tokens")))
    longer = Window.partitionBy("block").orderBy(F.desc("context_limit")).rowsBetween(Window.unboundedPreceding, -1)
    cut = F.col("longer_tokens") - F.col("n_longer") * F.col("context_limit")
    return (
        lengths.join(blocks, "block")
        .withColumn("n_longer", F.col("later_docs") + zero(F.sum("n_documents").over(longer)))
        .withColumn("longer_tokens", F.col("later_tokens") + zero(F.sum(F.col("n_documents") * F.col("context_limit")).over(longer)))
        .select("context_limit", "n_documents", "n_longer", (1 - F.col("n_longer") / F.col("all_docs")).alias("share_within"), (F.col("all_tokens") - cut).alias("kept_tokens"), cut.alias("cut_tokens"))
    )


def totals_at_limits(histogram: DataFrame, limits: list[int]) -> DataFrame:
    """What each of the given context limits keeps and cuts, from ``length_histogram``.

    Any limit can be asked for, whether or not a document has that length. Columns
    are those of the histogram but for n_documents; an empty corpus gives no rows.
    """
    asked = histogram.withColumn("limit", F.explode(F.array(*(F.lit(int(x)) for x in limits)).cast("array<bigint>")))
    longer = F.col("n_documents") + F.col("n_longer")
    above = F.struct(longer.alias("n"), (F.col("cut_tokens") + longer * (F.col("context_limit") - F.col("limit"))).alias("cut"))
    next_length = F.when(F.col("context_limit") > F.col("limit"), F.col("context_limit"))
    found = asked.groupBy("limit").agg(F.min_by(above, next_length).alias("above"), F.max(longer).alias("docs"), F.max(F.col("kept_tokens") + F.col("cut_tokens")).alias("tokens"))
    n, cut = (F.coalesce(F.col(f"above.{c}"), F.lit(0)) for c in ("n", "cut"))
    return found.select(F.col("limit").alias("context_limit"), n.alias("n_longer"), (1 - n / F.col("docs")).alias("share_within"), (F.col("tokens") - cut).alias("kept_tokens"), cut.alias("cut_tokens"))


def length_quantiles(histogram: DataFrame, shares: list[float]) -> DataFrame:
    """For each share the smallest document length within which at least that share of documents lies."""
    asked = histogram.withColumn("share", F.explode(F.array(*(F.lit(float(x)) for x in shares))))
    return asked.where(F.col("share_within") + 1e-12 >= F.col("share")).groupBy("share").agg(F.min("context_limit").alias("context_limit"))


def token_length_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exact length histogram of the whole corpus with totals for every context limit."""
    return length_histogram(with_token_count(read_table(spark, data_dir, "documents").select("text")))
