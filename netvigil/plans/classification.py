"""Telling attack categories apart with a random forest over the hashed features."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netvigil.functions.keyed_random import in_split
from netvigil.operators.features import with_hashed_features
from netvigil.plans.common import records, with_attack_category
from netvigil.plans.encoding import valid_connections
from netvigil.session import scratch_path, stored
from netvigil.sources.tables import read_table


def recognition_report(predicted: DataFrame, categories: list[str]) -> DataFrame:
    """Counts, precision and recall per category from rows with category and predicted.

    ``categories`` get a row even if no row has them; rates without a base are 0.0.
    """
    pairs = predicted.groupBy("category", "predicted").agg(F.count(F.lit(1)).alias("n"))
    row = lambda name, test, found, both: F.struct(name.alias("category"), test.alias("test"), found.alias("found"), both.alias("both"))
    zero, n = F.lit(0).cast("bigint"), F.col("n")
    both = F.when(F.col("category") == F.col("predicted"), n).otherwise(zero)
    sides = F.array(row(F.col("category"), n, zero, both), row(F.col("predicted"), zero, n, zero))
    seen = pairs.select(F.explode(sides).alias("r")).select("r.*")
    known = predicted.sparkSession.createDataFrame([(c, 0, 0, 0) for c in categories], seen.schema)
    counts = seen.unionByName(known).groupBy("category").agg(
        F.sum("test").alias("test_rows"), F.sum("found").alias("predicted_rows"), F.sum("both").alias("correct")
    )
    rate = lambda base: F.when(F.col(base) > 0, F.col("correct") / F.col(base)).otherwise(F.lit(0.0))
    return counts.withColumns({"precision": rate("predicted_rows"), "recall": rate("test_rows")})


def train_attack_classifier(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, fraction: float = 0.6, seed: int = 42,
    trees: int = 20, depth: int = 10,
) -> DataFrame:
    """Train on the keyed 60% of valid captures; per category, how well the other 40% are recognised.

    Text values are hashed, so values unseen in training are accepted. The fitted
    pipeline is saved to ``<out_dir>/classifier``, from where ``PipelineModel.load``
    reads it; it adds ``predicted`` to rows with a vector column ``v``.
    """
    labeled = with_attack_category(valid_connections(records(spark, data_dir), ("label",)), read_table(spark, data_dir, "attack_types"))
    vectors = with_hashed_features(labeled).select("conn_id", "category", array_to_vector("features").alias("v"))
    rows = stored(vectors, "classifier-rows")
    is_train = in_split(F.col("conn_id"), fraction, seed)
    train = rows.where(is_train)
    index = StringIndexer(inputCol="category", outputCol="category_index", stringOrderType="alphabetAsc", handleInvalid="keep").fit(train)
    forest = RandomForestClassifier(featuresCol="v", labelCol="category_index", numTrees=trees, maxDepth=depth, seed=seed)
    named = IndexToString(inputCol="prediction", outputCol="predicted", labels=index.labels)
    model = Pipeline(stages=[index, forest, named]).fit(train)
    model.save(f"{out_dir or scratch_path(spark, 'attack-classifier')}/classifier")
    return recognition_report(model.transform(rows.where(~is_train)), index.labels)
