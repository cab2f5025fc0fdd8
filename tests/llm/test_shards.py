"""Shards hold every row once, nearly equal bytes, and small groups of copies whole."""

from __future__ import annotations

import zlib
from collections import defaultdict

from shoplens.llm import shards
from tests.llm.conftest import ODD_TEXTS, documents, sentence


def test_shards(spark, rng):
    texts = [*ODD_TEXTS, *(sentence(rng, rng.randrange(1, 80)) for _ in range(3000))]
    texts += [texts[40]] * 3 + [sentence(rng, 60)] * 1500
    rows = shards.assign_shards(documents(spark, texts), 8).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    size, slots, copies = defaultdict(int), defaultdict(list), defaultdict(set)
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 16, zlib.crc32(data))
        size[r.shard] += r.size
        slots[r.shard].append(r.slot)
        copies[data].add(r.shard)
    assert set(size) == set(range(8))
    assert max(size.values()) - min(size.values()) <= 0.1 * sum(size.values()) / 8
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sum(len(s) > 1 for s in copies.values()) == 1  # only the group that is larger than a shard


def test_few_and_no_rows(spark):
    assert shards.assign_shards(documents(spark, []), 4).collect() == []
    rows = shards.assign_shards(documents(spark, ["a", None]), 4).collect()
    assert sorted(r.doc_id for r in rows) == [0, 1] and all(0 <= r.shard < 4 for r in rows)


def test_shards_hold_the_documents(spark, rng, tmp_path):
    texts = [*ODD_TEXTS, *(sentence(rng, 30) for _ in range(200))]
    docs = documents(spark, texts)
    assert {(r.doc_id, r.text, r.lang) for r in shards.assign_shards(docs, 3).collect()} == {(i, t, "en") for i, t in enumerate(texts)}
    written = shards.write_shards(docs, f"{tmp_path}/shards", 3)
    places = {r.doc_id: (r.shard, r.slot) for r in written.collect()}
    assert places == {r.doc_id: (r.shard, r.slot) for r in shards.assign_shards(docs, 3).collect()}
    for shard in range(3):
        files = spark.read.parquet(f"{tmp_path}/shards/shard={shard}").collect()
        assert {(r.doc_id, r.text) for r in files} == {(i, texts[i]) for i, (s, _) in places.items() if s == shard}
        assert [r.slot for r in files] == list(range(len(files)))
