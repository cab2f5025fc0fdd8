"""Rows without a key, repeated rows and columns with clashing names, in every operator that returns rows of its input."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shoplens.llm import chat, decontaminate, html, licenses, packing, quality, shards, urls

NAMES = ("key", "size", "passages", "place", "shard", "slot", "n_words", "start", "lines")
JOBS = {
    "passages": lambda docs: decontaminate.mark_passages(docs, docs.select(F.col("doc_id").alias("item_id"), "text")),
    "cleaning": lambda docs: decontaminate.remove_passages(docs, docs.select(F.col("doc_id").alias("item_id"), "text").limit(0)),
    "quality": quality.judge_quality,
    "html": lambda docs: html.extract_text(docs.withColumn("html", F.col("text"))),
    "licences": licenses.scan_licenses,
    "packing": packing.pack,
    "urls": lambda docs: urls.judge_urls(docs.withColumn("url", F.col("text"))),
    "shards": lambda docs: shards.assign_shards(docs, 3),
    "chat": lambda docs: chat.repair_chats(docs.selectExpr("*", "doc_id AS conv_id", "CAST(NULL AS INT) AS turn", "CAST(NULL AS STRING) AS role")),
}


@pytest.mark.parametrize("name", JOBS)
def test_every_row_has_a_result(spark, name):
    rows = [(1, "mit license"), (1, "mit license"), (None, "a b"), (None, None), (2, None), (2, "http://a.org/")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").select("*", *[F.lit("old").alias(n) for n in NAMES])
    assert JOBS[name](docs).count() == len(JOBS[name](docs).collect()) == len(rows)
