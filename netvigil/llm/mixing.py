"""Choosing documents so that a token budget is spread over sources as wished.

Sources form a tree, such as domain, language, source. The budget flows from the
root to the leaves by weight; what a node cannot supply goes to its siblings
first and to the siblings of its parent only when those are used up too. Each
leaf then reads its documents in a seeded order, epoch after epoch, until its
budget is met.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from netvigil.llm.words import read_table, word_count
from netvigil.session import materialize, stored

LEVELS = ("domain", "lang", "source")
BUDGET_SHARE = 0.5
MAX_EPOCHS = 4
TEMPERATURE = 0.5
#: Shares of the corpus by kind of text; languages and sources below them follow their size.
DOMAIN_WEIGHTS = {("note",): 0.2, ("article",): 0.6, ("book",): 0.2}
_SLICES = 4096


def _path(levels: list[str]) -> F.Column:
    """One string per node of the tree; nulls are a value of their own."""
    return F.to_json(F.array(*(F.col(c).cast("string") for c in levels))) if levels else F.lit("[]")


def node_budgets(leaves: DataFrame, levels: list[str], budget: float, weights: dict[tuple, float], temperature: float, max_epochs: int) -> DataFrame:
    """``leaf`` and its token ``budget``, from leaves with the level columns and ``tokens``.

    Among siblings the budget is shared as ``min(capacity, level x weight)`` with
    one water level for all, so a shortage is spread over those that have more.
    """
    given = F.create_map(*(F.lit(x) for path, w in weights.items() for x in (_json(path), float(w)))) if weights else None
    paths = leaves.select(*(_path(levels[:i]).alias(f"path{i}") for i in range(len(levels) + 1)), "tokens")
    budgets = paths.groupBy("path0").agg(F.lit(float(budget)).alias("budget"))
    for i in range(1, len(levels) + 1):
        nodes = paths.groupBy(f"path{i - 1}", f"path{i}").agg(F.sum("tokens").alias("tokens"))
        weight = F.pow("tokens", F.lit(temperature))
        nodes = nodes.withColumn("weight", F.coalesce(given[F.col(f"path{i}")], weight) if given is not None else weight).withColumn("capacity", F.col("tokens") * max_epochs)
        siblings = Window.partitionBy(f"path{i - 1}")
        by_need = siblings.orderBy(F.col("capacity") / F.greatest("weight", F.lit(1e-12)), f"path{i}")
        used = F.coalesce(F.sum("capacity").over(by_need.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        weight_left = F.sum("weight").over(by_need.rowsBetween(0, Window.unboundedFollowing))
        budgets = (
            nodes.join(budgets, f"path{i - 1}")
            .withColumn("water", (F.col("budget") - used) / F.greatest(weight_left, F.lit(1e-12)))
            .withColumn("water", F.max("water").over(siblings))
            .select(f"path{i}", F.least("capacity", F.col("weight") * F.greatest("water", F.lit(0.0))).alias("budget"))
        )
    return budgets.withColumnRenamed(f"path{len(levels)}", "leaf")


def _json(path: tuple) -> str:
    import json

    return json.dumps([None if x is None else str(x) for x in path], separators=(",", ":"), ensure_ascii=False)


def mix_sources(
    documents: DataFrame, levels: list[str], *, tokens: F.Column | None = None, budget: float | None = None, weights: dict[tuple, float] | None = None,
    temperature: float = TEMPERATURE, max_epochs: int = MAX_EPOCHS, seed: int = 42,
) -> DataFrame:
    """``documents`` that are chosen, with n_tokens and ``epochs``, how often each is to be read.

    ``weights`` gives weights by node, as tuples of level values from the top;
    other nodes weigh their tokens to the power ``temperature``. ``tokens`` says how
    long a document is, in words of its text by default. ``budget`` is in tokens
    and defaults to half of what there is. A leaf overshoots its
    budget by less than one document and gives at most ``max_epochs`` passes.
    Null level values are values of their own. Texts without words are never
    chosen; rows with equal doc_id and leaf are chosen together.
    """
    length = word_count(F.col("text")) if tokens is None else tokens
    work = materialize(documents.select("doc_id", _path(levels).alias("leaf"), *levels, length.alias("tokens"))).where("tokens > 0")
    leaves = materialize(work.groupBy("leaf", *levels).agg(F.sum("tokens").alias("tokens")))
    total = leaves.agg(F.sum("tokens")).first()[0] or 0
    budgets = node_budgets(leaves, levels, BUDGET_SHARE * total if budget is None else budget, weights or {}, temperature, max_epochs)
    plan = leaves.join(budgets, "leaf").select("leaf", F.floor(F.col("budget") / F.col("tokens")).alias("full"), (F.col("budget") % F.col("tokens")).alias("rest"))
    # Stored tables have a known size: Spark sends small ones to every task, so no leaf's documents meet in one task.
    plan = stored(plan, "leaf-plan")

    order = F.xxhash64(F.lit(seed), "full", "doc_id")
    part = F.shiftrightunsigned(order, 64 - _SLICES.bit_length() + 1)
    placed = work.join(plan, "leaf").select("leaf", "rest", "tokens", order.alias("order"), part.alias("slice"))
    before = Window.partitionBy("leaf").orderBy("slice")
    slices = placed.groupBy("leaf", "rest", "slice").agg(F.sum("tokens").alias("own")).withColumn("start", F.sum("own").over(before) - F.col("own"))
    edge = slices.where("start < rest and rest <= start + own").select("leaf", "slice", "start")
    within = Window.partitionBy("leaf").orderBy("order").rangeBetween(Window.unboundedPreceding, -1)
    last = (
        placed.join(edge, ["leaf", "slice"])
        .withColumn("at", F.col("start") + F.coalesce(F.sum("tokens").over(within), F.lit(0)))
        .where("at < rest").groupBy("leaf").agg(F.max("order").alias("last"))
    )
    # Slices are ordered as unsigned numbers, so the cut compares them the same way.
    cuts = plan.join(last, "leaf", "left").select(F.col("leaf").alias("__leaf"), F.col("full").alias("__full"), F.col("last").alias("__last"))
    cuts = stored(cuts, "leaf-cuts")
    chosen_order = F.xxhash64(F.lit(seed), "__full", "doc_id")
    unsigned = lambda x: x.bitwiseXOR(F.lit(-(2**63)))
    extra = F.coalesce((unsigned(chosen_order) <= unsigned(F.col("__last"))).cast("long"), F.lit(0))
    own = [c for c in documents.columns if c not in ("n_tokens", "epochs")]
    return (
        documents.withColumns({"__leaf": _path(levels), "n_tokens": length}).join(cuts, "__leaf")
        .withColumn("epochs", F.col("__full") + extra).where("epochs > 0 and n_tokens > 0")
        .select(*own, "n_tokens", "epochs")
    )


def with_domain(documents: DataFrame) -> DataFrame:
    """``documents`` with ``domain``, if they have none: the kind of text by its length, note, article or book."""
    if "domain" in documents.columns:
        return documents
    chars = F.coalesce(F.length("text"), F.lit(0))
    return documents.withColumn("domain", F.when(chars < 1_000, "note").when(chars < 10_000, "article").otherwise("book"))


def mixed_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents of the corpus to train on, and how often, for half of its tokens."""
    documents = with_domain(read_table(spark, data_dir, "documents"))
    counted = materialize(documents.select("doc_id", *LEVELS, word_count(F.col("text")).alias("n_tokens")))
    return mix_sources(counted, list(LEVELS), tokens=F.col("n_tokens"), weights=DOMAIN_WEIGHTS).select("doc_id", *LEVELS, "n_tokens", "epochs")


def mix_documents(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """The chosen documents with their texts and epochs."""
    return mix_sources(with_domain(documents), list(LEVELS), weights=DOMAIN_WEIGHTS)
