"""Feature-encoding jobs: tokens, hash buckets, vocabularies, one-hot blocks,
assembled vectors, and reports on how well the encodings fit the data."""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netvigil.functions.validity import valid_features
from netvigil.operators.features import (
    fit_vocabulary, one_hot, vocabulary_sizes, with_hashed_blocks, with_hashed_features, with_indexes,
    with_one_hot_features, with_tokens,
)
from netvigil.plans.common import one_row_each, records, traffic
from netvigil.schema import CATEGORICAL, DEFAULT_BUCKETS, FEATURE_NAMES, SHORT
from netvigil.session import scratch_path, stored
from netvigil.sources.detector_store import load_encoders, save_encoders

BLOCKS = [f"{SHORT[c]}_vec" for c in CATEGORICAL]
TOKENS = [f"{SHORT[c]}_tokens" for c in CATEGORICAL]


def _traffic_categoricals(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per traffic conn_id with its three categorical values."""
    return one_row_each(traffic(spark, data_dir), ["conn_id", *CATEGORICAL])


def valid_connections(df: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per conn_id with valid features: conn_id, the 41 features and ``extra``.

    Repeats are dropped on the raw columns, before any wide encoding; for
    live traffic the first arrival decides and is then checked.
    """
    return one_row_each(df, ["conn_id", *FEATURE_NAMES, *extra]).where(valid_features())


def valid_categoricals(df: DataFrame) -> DataFrame:
    """conn_id and the categorical values of every connection with valid features.

    Validity is found where the rows are read, so the numbers are not shuffled.
    """
    cols = [c for c in ("conn_id", "arrival_ts", *CATEGORICAL) if c in df.columns]
    marked = df.select(*cols, valid_features().alias("valid"))
    return one_row_each(marked, ["conn_id", *CATEGORICAL, "valid"]).where("valid").drop("valid")


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased tokens of each categorical value of every traffic connection."""
    return with_tokens(_traffic_categoricals(spark, data_dir)).select("conn_id", *TOKENS)


def hash_encode(spark: SparkSession, data_dir: str, buckets: dict[str, int] | None = None) -> DataFrame:
    """Token counts per hash bucket (8 protocol, 16 service, 8 flag by default)."""
    return with_hashed_blocks(_traffic_categoricals(spark, data_dir), buckets).select("conn_id", *BLOCKS)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 70-slot hashed feature vector of every valid labeled capture."""
    return with_hashed_features(valid_connections(records(spark, data_dir))).select("conn_id", "features")


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary of each categorical column of the valid captures, by frequency."""
    return fit_vocabulary(valid_categoricals(records(spark, data_dir)))


def fitted_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The captures' vocabulary, written down so that its users do not count again."""
    return stored(category_vocabulary(spark, data_dir), "vocabulary")


def string_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index of each categorical value of valid traffic in the captures' vocabulary (V if unseen)."""
    vocab = fitted_vocabulary(spark, data_dir)
    idx = with_indexes(valid_categoricals(traffic(spark, data_dir)), vocab, vocabulary_sizes(vocab))
    return idx.select("conn_id", *[f"{SHORT[c]}_index" for c in CATEGORICAL])


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot blocks (V - 1 slots) of valid traffic; the last and unseen values are all zeros."""
    vocab = fitted_vocabulary(spark, data_dir)
    sizes = vocabulary_sizes(vocab)
    idx = with_indexes(valid_categoricals(traffic(spark, data_dir)), vocab, sizes)
    return idx.select(
        "conn_id", *[one_hot(F.col(f"{SHORT[c]}_index"), sizes[c] - 1).alias(f"{SHORT[c]}_vec") for c in CATEGORICAL]
    )


def feature_pipeline(spark: SparkSession, data_dir: str, encoding: str = "hash", save_path: str | None = None) -> DataFrame:
    """Encoders fitted on the captures, applied unchanged to valid traffic.

    The fitted encoders (the vocabulary for one-hot, the bucket widths for hashing)
    are written to ``save_path``, a fresh scratch folder by default, and applied as
    read back from there.
    """
    if encoding not in ("hash", "onehot"):
        raise ValueError(f"unknown encoding {encoding!r}")
    path = save_path or scratch_path(spark, "encoders")
    save_encoders(spark, fitted_vocabulary(spark, data_dir) if encoding == "onehot" else None, path)
    _, vocab = load_encoders(spark, path)
    target = valid_connections(traffic(spark, data_dir))
    out = with_hashed_features(target) if vocab is None else with_one_hot_features(target, vocab)
    return out.select("conn_id", "features")


def _bucket_of_token(tokens: DataFrame, widths: dict[str, int]) -> DataFrame:
    """column_name, token -> bucket, using the same hashing as the encoder."""
    outs = []
    for c in CATEGORICAL:
        part = tokens.where(F.col("column_name") == c).withColumn("__one", F.array("token"))
        part = HashingTF(inputCol="__one", outputCol="__hv", numFeatures=widths[c]).transform(part)
        outs.append(
            part.select(
                "column_name", "token",
                (F.array_position(vector_to_array(F.col("__hv")), 1.0) - 1).cast("int").alias("bucket"),
            )
        )
    return outs[0].unionByName(outs[1]).unionByName(outs[2])


def _used_buckets(vec, width: int):
    """Indexes of the non-zero slots of a bucket-count vector."""
    return F.filter(F.sequence(F.lit(0), F.lit(width - 1)), lambda i: vec[i] > 0)


def hash_bucket_collisions(spark: SparkSession, data_dir: str, buckets: dict[str, int] | None = None) -> DataFrame:
    """Buckets that hold two or more distinct tokens, with the rows that use them."""
    widths = {**DEFAULT_BUCKETS, **(buckets or {})}
    stored = records(spark, data_dir).select(*CATEGORICAL).unionByName(traffic(spark, data_dir).select(*CATEGORICAL))
    blocks = with_hashed_blocks(stored, widths)
    # rows per bucket: a stored row counts once per bucket its tokens touch
    used = blocks.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        _used_buckets(F.col(f"{SHORT[c]}_vec"), widths[c]).alias("bs"),
                    )
                    for c in CATEGORICAL
                ]
            )
        ).alias("cb")
    ).select("cb.column_name", F.explode_outer("cb.bs").alias("bucket"))
    rows = used.where(F.col("bucket").isNotNull()).groupBy("column_name", "bucket").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows")
    )
    # distinct tokens per bucket
    toks = with_tokens(stored).select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"{SHORT[c]}_tokens").alias("ts")) for c in CATEGORICAL])
        ).alias("ct")
    ).select("ct.column_name", F.explode("ct.ts").alias("token"))
    distinct = toks.groupBy("column_name", "token").agg(F.count(F.lit(1)).alias("_n")).drop("_n")
    per_bucket = _bucket_of_token(distinct, widths).groupBy("column_name", "bucket").agg(
        F.array_sort(F.collect_list("token")).alias("tokens")
    )
    shared = per_bucket.where(F.size("tokens") >= 2)
    return shared.join(rows, ["column_name", "bucket"]).select("column_name", "bucket", "tokens", "rows")


def _values(df: DataFrame) -> DataFrame:
    """(column_name, value) pairs of each row's three categorical values."""
    return df.select(
        "conn_id",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in CATEGORICAL])).alias("cv"),
    ).select("conn_id", "cv.column_name", "cv.value")


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorical values of valid traffic that no valid capture shows, with their connection counts."""
    known = _values(valid_categoricals(records(spark, data_dir))).select("column_name", "value").distinct()
    seen = _values(valid_categoricals(traffic(spark, data_dir))).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows")
    )
    return seen.join(known, ["column_name", "value"], "left_anti").select("column_name", "value", "rows")
