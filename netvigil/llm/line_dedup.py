"""Removing lines that many documents repeat, such as banners and licence notices.

Runs on Spark's own functions only. Lines meet by a 128-bit hash; a document
contributes each of its distinct lines once, so counting rows counts documents
and partial aggregation absorbs even a line that every document has.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netvigil.llm.words import read_table
from netvigil.session import stored

MIN_LINE_CHARS = 40
MIN_DOCUMENTS = 5


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _key(line: Column) -> Column:
    """The line without outer ASCII white space and with A-Z in lower case."""
    return F.translate(F.trim(line, F.lit(" \t\n\x0b\f\r")), string.ascii_uppercase, string.ascii_lowercase)


def _long_key_hash(line: Column, min_chars: int) -> Column:
    """The hash of a line's key, or null where the key is too short to count."""
    key = _key(line)
    return F.when(F.length(key) >= min_chars, F.unhex(F.md5(key)))


def drop_shared_lines(documents: DataFrame, *, min_chars: int = MIN_LINE_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``documents`` with ``text`` rid of shared lines, plus n_lines and n_dropped.

    A line whose key has at least ``min_chars`` characters and occurs in at least
    ``min_documents`` documents stays only in the document with the largest
    doc_id. Other lines keep their order. A null or empty text is one empty line.
    Each row counts as a document; rows without a doc_id are not counted and keep
    all their lines. Columns named n_lines and n_dropped are replaced; names that
    start with two underscores are reserved.
    """
    hashes = F.array_distinct(F.filter(F.transform(_lines(F.col("text")), lambda x: _long_key_hash(x, min_chars)), lambda h: h.isNotNull()))
    held = documents.where("doc_id is not null").select("doc_id", F.explode(hashes).alias("line"))
    shared = held.groupBy("line").agg(F.count("*").alias("n"), F.max("doc_id").alias("keeper")).where(F.col("n") >= min_documents)
    # As a table its size is known: Spark sends a small one to every task and splits a hot line's rows beside a large one.
    shared = stored(shared.select("line", "keeper"), "shared-lines")
    doomed = held.join(shared, "line").where("doc_id < keeper").groupBy("doc_id").agg(F.collect_set("line").alias("__doomed"))
    found = documents.join(doomed, "doc_id", "left")
    lines = _lines(F.col("text"))
    doomed_line = lambda x: F.coalesce(F.array_contains("__doomed", _long_key_hash(x, min_chars)), F.lit(False))
    kept = F.when(F.col("__doomed").isNull(), lines).otherwise(F.filter(lines, lambda x: ~doomed_line(x)))
    return (
        found.withColumns({"__kept": kept, "n_lines": F.size(lines).cast("long")})
        .withColumns({"text": F.array_join("__kept", "\n"), "n_dropped": F.col("n_lines") - F.size("__kept")})
        .select(*(c for c in documents.columns if c not in ("n_lines", "n_dropped")), "n_lines", "n_dropped")
    )


def line_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, dropped lines and the digest of the remaining text of every document."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_shared_lines(documents).select("doc_id", "n_lines", "n_dropped", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))


def drop_lines_of_corpus(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """The documents with shared lines removed and n_chars brought up to date."""
    return drop_shared_lines(documents).withColumn("n_chars", F.length("text").cast("long")).select(*documents.columns)
