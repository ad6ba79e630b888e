"""From raw documents to packed training sequences, in stages that each write their result.

Each stage takes (spark, docs, tables) and returns the documents it keeps, with their
columns; the last returns the pieces of the packed sequences.  `tables` is the folder with
the tables `labels` and `benchmark` that stages read beside the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadbay.llm import decision_lists, decontamination, packing, repeated_text, simhash
from loadbay.llm.staging import staged


def apply_quality_rules(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep documents that pass the base rules and the rules learned from `labels`."""
    return decision_lists.keep_documents(docs, spark.read.parquet(f"{tables}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.one_per_group(docs)


def cut_repeated_text(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cut long passages that several documents share, or one repeats, out of the texts."""
    return repeated_text.without_repeats(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep documents that hold no item of `benchmark`."""
    return decontamination.without_leaks(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pack the documents' tokens into sequences of at most 1024."""
    return packing.packing_report(docs)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near-duplicates", drop_near_duplicates),
    ("repeated text", cut_repeated_text),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages, one after the other, on the table `documents`."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
