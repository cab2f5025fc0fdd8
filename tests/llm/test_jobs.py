"""Jobs over whole tables, on small made-up tables with known results."""

from __future__ import annotations

import hashlib
import random

import corpus_pipeline
from shoplens.llm import queries
from tests.llm.conftest import documents


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_contamination(spark, tmp_path):
    first, second = (" ".join(f"{c}{n}" for n in range(12)) for c in "qr")
    texts = [f"before {first} after", f"{first.upper()} - {second}", "clean words only", " ".join(first.split()[:9]), None, "short item", f"x {' '.join(second.split()[1:11])}"]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    items = [("b10", first), ("b9", second), ("b2", "short item"), ("b1", None), ("b3", "")]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = {r.doc_id: tuple(r)[1:6] for r in queries.contamination(spark, str(tmp_path)).collect()}
    hits = {0: (14, 12, "b10"), 1: (24, 24, "b10,b9"), 2: (3, 0, ""), 3: (9, 0, ""), 4: (0, 0, ""), 5: (2, 2, "b2"), 6: (11, 10, "b9")}
    assert found == {i: (n, hit, len(ids.split(",")) if ids else 0, _sha(ids), hit > 0) for i, (n, hit, ids) in hits.items()}


def test_archived_pages(spark, tmp_path):
    long, other = "<p>ü</p>" * 20, "<p>b</p>" * 20
    pages = [(5, "http://a.org/1", long), (3, "http://a.org/2", long), (4, "http://b.org/", other), (7, "http://a.org/1", long), (8, "http://c.org/", "short"), (9, "http://c.org/2", "short"), (10, None, None)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    found = {(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in queries.archived_pages(spark, str(tmp_path)).collect()}
    revisits = {5: 3, 7: 3}
    assert found == {(i, len((html or "").encode()), _sha(html or ""), "revisit" if i in revisits else "response", revisits.get(i)) for i, _, html in pages}


def test_pipeline_keeps_what_is_clean_once(spark, tmp_path):
    rng = random.Random(9)
    texts = [" ".join(f"w{rng.randrange(5000)}" for _ in range(120)) for _ in range(6)]
    passage = " ".join(f"q{n}" for n in range(15))
    texts += [texts[0] + " end", "too short", "same words " * 60, None, f"{texts[5]} {passage}"]
    texts[5] = " ".join(f"v{n}" for n in range(80)) + f" {passage}"
    docs = documents(spark, texts)
    docs.unionAll(docs.where("doc_id = 1")).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("b1", passage)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ids = {r.doc_id: r.doc_tokens for r in pieces}
    assert {0, 1, 2, 3, 4} <= set(ids) and not {6, 7, 8, 9} & set(ids)
    assert all(sum(r.length for r in pieces if r.doc_id == i) == n for i, n in ids.items())
