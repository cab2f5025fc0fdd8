"""From raw documents to training sequences: quality rules, near-duplicates, benchmark passages, packing.

Each stage takes (spark, docs, tables folder) and returns a table; every stage
but the last returns the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.llm import decontaminate, near_dedup, packing, quality
from shoplens.session import work_dir


def good_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_dedup.keep_one_of_each(docs)


def clean_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without benchmark passages."""
    return decontaminate.remove_passages(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))


def training_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents' token ids in pieces of training sequences."""
    return packing.pack(docs)


STAGES = [
    ("quality rules", good_documents),
    ("near-duplicates", distinct_documents),
    ("benchmark passages", clean_documents),
    ("packing", training_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over ``documents``; each result is written to the shared folder and read again."""
    folder = work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables).write.mode("overwrite").parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
