"""Small documents with odd rows; every text is made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ODD_TEXTS = [None, "", " ", "\n\n", "one", "a b c", "Ünï cödé wörds ünd mehr", "x y z", "tab\tand\x0bfeed\x0c.", "dup dup dup dup dup dup dup dup", "<|endoftext|> is text", "'s 'll I'd\r\n\r\n  trailing  "]


def sentence(rng: random.Random, n: int, vocabulary: int = 400) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return spark.createDataFrame([(i, t, "en", "s", None if t is None else len(t)) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="session")
def rng() -> random.Random:
    return random.Random(7)
