"""Ranked documents against scores computed one document and term at a time."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from shoplens.llm import queries, search
from tests.llm.conftest import ODD_TEXTS, documents, sentence


def words(text: str | None) -> list[str]:
    found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return ["".join(c.lower() if c.isascii() else c for c in word) for word in found]


def ranked(docs: list[tuple], items: list[tuple], top: int) -> list[tuple]:
    """(item, rank, document, score) of rows of (id, text); documents without an id come first among equals."""
    counted = [(key, Counter(words(text))) for key, text in docs if words(text)]
    total, length = len(counted), sum(sum(c.values()) for _, c in counted)
    df = Counter(word for _, c in counted for word in c)
    out = []
    for item, text in items:
        scores = []
        for key, counts in counted:
            m = 50 + 50 * sum(counts.values()) * total // length
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * df[w] + 1))) * (10**9 * counts[w] // (1000 * counts[w] + 20 * m)) for w in set(words(text)) & set(counts))
            if score > 0:
                scores.append((-score, key is not None, key))
        out += [(item, rank, key, -score) for rank, (score, _, key) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out, key=repr)


@pytest.mark.parametrize("block", [1 << 14, 40], ids=["one block", "several blocks"])
def test_ranks_equal_brute_force(spark, rng, monkeypatch, block):
    monkeypatch.setattr(search, "BLOCK_TERMS", block)
    texts = [*ODD_TEXTS, *(sentence(rng, rng.randrange(1, 80), 60) for _ in range(700)), "W1 w2 W3 É é", "w1 w2 w3 É é"]
    docs = [*enumerate(texts), (5, "w1 w2"), (5, "w1 w2"), (None, "w1 w2"), (None, None)]
    items = [*enumerate(sentence(rng, rng.randrange(1, 30), 60) for _ in range(12)), (50, None), (51, "?!"), (52, "É w1"), (None, "w1 w1 w2"), (3, "w7 unknown")]
    got = search.rank_documents(spark.createDataFrame(docs, "doc_id long, text string").repartition(3), spark.createDataFrame(items, "item_id long, text string"), 7)
    assert sorted((tuple(r) for r in got.collect()), key=repr) == ranked(docs, items, 7)


def test_job_returns_fifty_documents_of_each_item(spark, rng, tmp_path):
    docs, items = [sentence(rng, 20, 30) for _ in range(120)], [sentence(rng, 5, 30), "nothing"]
    documents(spark, docs).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(enumerate(items), "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = queries.ranked_search(spark, str(tmp_path)).collect()
    assert len(rows) == 50 and sorted((tuple(r) for r in rows), key=repr) == ranked(list(enumerate(docs)), list(enumerate(items)), 50)


def test_empty_tables(spark):
    none, some = documents(spark, []), documents(spark, ["a b"])
    for docs, items in ((none, some), (some, none), (none, none)):
        assert search.rank_documents(docs, items.selectExpr("doc_id AS item_id", "text")).collect() == []


def test_shared_sums_add_every_term_once(rng):
    queries = [set(rng.sample(range(50), rng.randrange(0, 30))) for _ in range(40)] + [set(range(20)), set(range(25))]
    plan = search.SharedSums(queries, 50)
    values = np.random.default_rng(1).integers(0, 1000, (50, 9))
    np.testing.assert_array_equal(plan.evaluate(values), [values[sorted(q)].sum(0) for q in queries])
    common = search.SharedSums([{*range(16), 16 + i} for i in range(8)], 24)
    assert len(common.pairs) == 15 and {len(p) for p in common.parts} == {2}
