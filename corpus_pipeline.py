"""Cleaning a text corpus in stages, from raw documents to a training mix.

Each stage gets what its predecessor kept, written out and read again, so a lost
executor or a restart repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from netvigil.llm.contamination import drop_contaminated
from netvigil.llm.line_dedup import drop_lines_of_corpus
from netvigil.llm.mixing import mix_documents
from netvigil.llm.near_duplicates import keep_one_per_class
from netvigil.llm.quality import keep_good_documents
from netvigil.llm.words import read_table
from netvigil.session import scratch_path

#: (name, function of the session, the documents so far and the data folder).
STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_lines_of_corpus),
    ("near-duplicate join", keep_one_per_class),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder and return the training mix."""
    documents = read_table(spark, data_dir, "documents")
    folder = scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, documents, data_dir).write.parquet(f"{folder}/{number}")
        documents = spark.read.parquet(f"{folder}/{number}")
    return documents
