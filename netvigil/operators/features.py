"""Feature encoding: tokens, hashed buckets, vocabularies, one-hot blocks,
and the assembled feature vector of the detector.

Hashed layout (70 slots with the default widths): slot 0 duration; then the
bucket counts of protocol_type (8), service (16) and flag (8); then the other
37 numeric features in file order, unscaled.  The one-hot layout replaces
each bucket block by an indicator block of V - 1 slots.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF, OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netvigil.functions.tokens import tokenize
from netvigil.functions.validity import valid_features
from netvigil.operators.running import running_totals
from netvigil.schema import CATEGORICAL, DEFAULT_BUCKETS, SHORT, TAIL_NUMERIC


def with_tokens(df: DataFrame) -> DataFrame:
    """Add protocol_tokens, service_tokens and flag_tokens."""
    return df.withColumns({f"{SHORT[c]}_tokens": tokenize(F.col(c)) for c in CATEGORICAL})


def with_hashed_blocks(df: DataFrame, buckets: dict[str, int] | None = None) -> DataFrame:
    """Add protocol_vec, service_vec and flag_vec: token counts per hash bucket.

    The bucket of a token is murmur3_x86_32 (seed 42) of its UTF-8 bytes,
    modulo the width and made non-negative, as ``HashingTF`` computes it in
    the JVM.  A null value gives a null vector.
    """
    widths = {**DEFAULT_BUCKETS, **(buckets or {})}
    out = with_tokens(df)
    empty = F.array().cast("array<string>")
    tmp_cols = []
    for c in CATEGORICAL:
        s = SHORT[c]
        tok, safe, vec = f"{s}_tokens", f"__{s}_safe", f"__{s}_hv"
        out = out.withColumn(safe, F.coalesce(F.col(tok), empty))
        out = HashingTF(inputCol=safe, outputCol=vec, numFeatures=widths[c]).transform(out)
        out = out.withColumn(
            f"{s}_vec",
            F.when(F.col(tok).isNull(), F.lit(None)).otherwise(vector_to_array(F.col(vec))),
        )
        tmp_cols += [safe, vec]
    return out.drop(*tmp_cols)


def block_slots(widths: dict[str, int]) -> list[Column]:
    """Slot columns of a feature vector whose blocks are in ``<short>_vec`` columns."""
    slots = [F.col("duration").cast("double")]
    for c in CATEGORICAL:
        vec = F.col(f"{SHORT[c]}_vec")
        slots += [vec.getItem(i) for i in range(widths[c])]
    return slots + [F.col(n).cast("double") for n in TAIL_NUMERIC]


def hashed_slots(df: DataFrame, buckets: dict[str, int] | None = None) -> tuple[DataFrame, list[Column]]:
    """``df`` with the hashed blocks added, and the slot columns of its feature vector."""
    widths = {**DEFAULT_BUCKETS, **(buckets or {})}
    return with_hashed_blocks(df, widths), block_slots(widths)


def with_hashed_features(df: DataFrame, buckets: dict[str, int] | None = None) -> DataFrame:
    """Add ``features``: the hashed feature vector as array<double>."""
    out, slots = hashed_slots(df, buckets)
    drop = [f"{SHORT[c]}_{k}" for c in CATEGORICAL for k in ("tokens", "vec")]
    return out.withColumn("features", F.array(*slots)).drop(*drop)


def hashed_vectors(df: DataFrame, buckets: dict[str, int] | None = None) -> DataFrame:
    """Add ``v``: the hashed feature vector in the form that fitting takes.

    Most slots of a connection are zero, and such a vector is stored in sparse
    form, in less than half the memory.  Every feature must be valid.
    """
    widths, out = {**DEFAULT_BUCKETS, **(buckets or {})}, with_tokens(df)
    for c in CATEGORICAL:
        out = HashingTF(inputCol=f"{SHORT[c]}_tokens", outputCol=f"__{c}", numFeatures=widths[c]).transform(out)
    inputs = ["duration", *[f"__{c}" for c in CATEGORICAL], *TAIL_NUMERIC]
    return VectorAssembler(inputCols=inputs, outputCol="v").transform(out).select(*df.columns, "v")


def valid_rows(df: DataFrame) -> DataFrame:
    """Rows whose 41 features are all present and finite."""
    return df.where(valid_features())


# ---------------------------------------------------------------- vocabularies


def fit_vocabulary(df: DataFrame) -> DataFrame:
    """Vocabulary of each categorical column, numbered by frequency.

    ``df`` holds one row per connection.  Values are compared exactly as
    stored.  Output: column_name, value, rows, index (0 = most frequent, ties
    to the smaller value by code points).  Counting is one partial aggregate;
    only the distinct values are ranked.
    """
    stacked = df.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                    for c in CATEGORICAL
                ]
            )
        ).alias("kv")
    ).select("kv.column_name", "kv.value")
    counts = (
        stacked.where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    order = [F.col("rows").desc(), F.col("value").cast("binary").asc()]
    numbered = running_totals(counts.withColumn("one", F.lit(1)), ["column_name"], order, ["one"])
    return numbered.select("column_name", "value", "rows", (F.col("running_one") - 1).cast("int").alias("index"))


def vocabulary_sizes(vocab: DataFrame) -> dict[str, int]:
    """Number of values of each categorical column."""
    found = {r["column_name"]: r["count"] for r in vocab.groupBy("column_name").count().collect()}
    return {c: found.get(c, 0) for c in CATEGORICAL}


def with_indexes(df: DataFrame, vocab: DataFrame, sizes: dict[str, int]) -> DataFrame:
    """Add protocol_index, service_index and flag_index from a fitted vocabulary.

    A value missing from the vocabulary gets index V.  The vocabulary is joined
    as a table, so it may grow with the data; Spark broadcasts it while it is small.
    """
    for c in CATEGORICAL:
        name = f"{SHORT[c]}_index"
        own = vocab.where(F.col("column_name") == c).select(F.col("value").alias(c), F.col("index").alias(name))
        df = df.join(own, c, "left").withColumn(name, F.coalesce(name, F.lit(sizes[c])).cast("int"))
    return df


def one_hot(index: Column, width: int) -> Column:
    """Indicator block of ``width`` slots; an index >= width gives all zeros."""
    if width <= 0:
        return F.array().cast("array<double>")
    zeros = lambda count: F.array_repeat(F.lit(0.0), count)
    shown = F.concat(zeros(index), F.array(F.lit(1.0)), zeros(F.lit(width - 1) - index))
    return F.when(index < width, shown).otherwise(zeros(F.lit(width)))


def with_one_hot_features(df: DataFrame, vocab: DataFrame) -> DataFrame:
    """Add ``features``: the one-hot feature vector as array<double>."""
    sizes = vocabulary_sizes(vocab)
    blocks = [one_hot(F.col(f"{SHORT[c]}_index"), sizes[c] - 1) for c in CATEGORICAL]
    numbers = F.array(*[F.col(n).cast("double") for n in TAIL_NUMERIC])
    features = F.concat(F.array(F.col("duration").cast("double")), *blocks, numbers)
    return with_indexes(df, vocab, sizes).withColumn("features", features).drop(*[f"{SHORT[c]}_index" for c in CATEGORICAL])


def one_hot_vectors(df: DataFrame, vocab: DataFrame, sizes: dict[str, int], key: str) -> DataFrame:
    """``key`` and ``v``: the one-hot feature vector in sparse form, for fitting.

    Every value must be in the vocabulary. A column with a single value has no slots.
    """
    columns = []
    for c in CATEGORICAL:
        # The number of values, told to the encoder so that it need not look for it.
        known = {"ml_attr": {"type": "nominal", "num_vals": sizes[c]}}
        columns.append(F.col(f"{SHORT[c]}_index").cast("double").alias(f"__{c}", metadata=known))
    indexed = with_indexes(df, vocab, sizes).select(F.col(key).alias("key"), "duration", *columns, *TAIL_NUMERIC)
    varied = [c for c in CATEGORICAL if sizes[c] > 1]
    if varied:
        encoder = OneHotEncoder(inputCols=[f"__{c}" for c in varied], outputCols=varied, dropLast=True)
        indexed = encoder.fit(indexed).transform(indexed)
    return VectorAssembler(inputCols=["duration", *varied, *TAIL_NUMERIC], outputCol="v").transform(indexed).select("key", "v")


# ---------------------------------------------------------------- traffic statistics

WINDOW_SECONDS = 2
_CHUNK_SECONDS = 60
SYN_ERRORS = ["s0", "s1", "s2", "s3"]
REJECTIONS = ["rej"]


def with_traffic_statistics(logs: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """``logs`` with the nine statistics of the traffic just before each connection.

    ``logs`` has conn_id, capture_ts, host (the destination), service and flag, one row
    for each connection. The window of a connection holds all that were captured up
    to ``seconds`` before it and at the same instant. Services and flags are compared
    by their tokens, nulls as equal. Windows are computed within minutes, to each of
    which the end of the minute before is added, so that the traffic of a busy host
    or service is spread over many tasks.
    """
    micros, chunk = F.unix_micros("capture_ts"), _CHUNK_SECONDS * 1_000_000
    own = F.floor(micros / chunk)
    text = lambda c: F.coalesce(F.array_join(tokenize(F.col(c)), " "), F.lit("\0"))
    is_error = lambda kinds: (F.col("flag").isNotNull() & F.arrays_overlap(tokenize(F.col("flag")), F.lit(kinds))).cast("long")
    placed = logs.select(
        "conn_id", "host", text("service").alias("__service"), micros.alias("__at"), own.alias("__own"),
        is_error(SYN_ERRORS).alias("__syn"), is_error(REJECTIONS).alias("__rej"),
        # The next minute sees a connection, too, if its first windows reach back to it.
        F.explode(F.when(F.floor((micros + seconds * 1_000_000) / chunk) > own, F.array(own, own + 1)).otherwise(F.array(own))).alias("__chunk"),
    )
    recent = lambda *keys: Window.partitionBy("__chunk", *keys).orderBy("__at").rangeBetween(-seconds * 1_000_000, 0)
    host, service = recent("host"), recent("__service")
    counted = placed.select(
        "conn_id", "__own", "__chunk", F.count("*").over(host).alias("count"), F.count("*").over(service).alias("srv_count"),
        F.count("*").over(recent("host", "__service")).alias("__both"),
        *[F.sum(f"__{kind}").over(side).alias(f"__{kind}_{name}") for kind in ("syn", "rej") for name, side in (("host", host), ("service", service))],
    ).where("__own = __chunk")
    same = F.col("__both") / F.col("count")
    statistics = counted.select(
        "conn_id", "count", "srv_count", (F.col("__syn_host") / F.col("count")).alias("serror_rate"), (F.col("__syn_service") / F.col("srv_count")).alias("srv_serror_rate"),
        (F.col("__rej_host") / F.col("count")).alias("rerror_rate"), (F.col("__rej_service") / F.col("srv_count")).alias("srv_rerror_rate"),
        same.alias("same_srv_rate"), (1 - same).alias("diff_srv_rate"), (1 - F.col("__both") / F.col("srv_count")).alias("srv_diff_host_rate"),
    )
    return logs.drop(*statistics.columns[1:]).join(statistics, "conn_id")
