"""Archives read back by URL hold every page."""

from __future__ import annotations

import gzip
import hashlib

from shoplens.llm import warc
from shoplens.session import work_dir


def test_round_trip(spark, rng, monkeypatch):
    monkeypatch.setattr(warc, "BLOCK_LINES", 7)
    long, short = "ü" * 80, "tiny"
    payloads = [None, "", "", short, short, long, long, "\r\n\r\nHTTP/1.1" * 20, *(rng.choice([long, f"{rng.random()}" * 9]) for _ in range(60))]
    places = [None, "", "http://a.org/x", "http://a.org/x", "https://b.a.org/ y\n?q#f", "no scheme", "http://long.org/" + "p" * 3000]
    rows = [(i, places[i] if i < len(places) else rng.choice([*places, f"http://h{i}.net/"]), p, "more") for i, p in enumerate(payloads)]
    rng.shuffle(rows)
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, length string").repartition(3)
    folder = work_dir(spark, "archive-test")
    warc.build_index(warc.write_archives(pages, folder), folder)
    found = warc.read_captures(spark, folder, pages.select("url")).collect()
    assert sorted(r.page_id for r in found) == list(range(len(rows)))
    for r in found:
        payload = (payloads[r.page_id] or "").encode()
        first = payloads.index(payloads[r.page_id]) if len(payload) >= 100 else r.page_id
        assert (r.length, r.digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (r.record_type, r.refers_to, r.payload) == (("response", None, payload) if first == r.page_id else ("revisit", first, None))
    one = spark.createDataFrame([("http://a.org/x",), ("http://missing.org/",)], "url string")
    assert {r.page_id for r in warc.read_captures(spark, folder, one).collect()} == {i for i, u, *_ in rows if u == "http://a.org/x"}


def test_missing_and_repeated_page_ids(spark):
    pages = spark.createDataFrame([(1, "x" * 200), (2, "x" * 200), (2, "y" * 200), (2, "y" * 200), (None, "x" * 200), (None, None)], "page_id long, html string")
    pages = pages.selectExpr("page_id", "'http://a.org/' AS url", "html", "1 AS digest", "2 AS refers_to")
    folder = work_dir(spark, "odd-archive-test")
    warc.build_index(warc.write_archives(pages, folder), folder)
    found = sorted(((r.page_id, r.refers_to, (r.payload or b"")[:1]) for r in warc.read_captures(spark, folder, pages.select("url")).collect()), key=repr)
    assert found == sorted([(1, None, b"x"), (2, 1, b""), (2, None, b"y"), (2, None, b"y"), (None, None, b"x"), (None, None, b"")], key=repr)


def test_members_are_records():
    data = warc.record(5, "http://a.org/", b"x" * 200, None)
    assert warc.parse_record(gzip.decompress(gzip.compress(data)))["payload"] == b"x" * 200


def test_empty_table(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    folder = work_dir(spark, "empty-archive-test")
    warc.build_index(warc.write_archives(pages, folder), folder)
    assert warc.read_captures(spark, folder, pages.select("url")).collect() == []
