"""URL rules against a check of every rule, on made-up URLs."""

from __future__ import annotations

import re

from shoplens.llm import urls

HOSTS = ["example.org", "www.EXAMPLE.org", "org", "other.org", "notexample.org", "a.com", "com", "x.net", "example.org.", "a.com:80", ""]
PATHS = ["", "/", "/es/", "/es", "/es/1?x=/de/", "/en/1", "/en/19/x", "/en/2", "/fr/", "/fr/de/", "/de/a#b", "/de", "//de/", "#/fr/", "?/fr/"]


def expected(url: str | None) -> tuple:
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (found[1].lower(), found[2]) if found else ("", "")
    fits = [(len(h), len(p), h + p, v) for v, h, p in urls.RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, max(fits)[2] if fits else None, max(fits)[3] if fits else "allow"


def test_longest_rule_decides(spark):
    values = [f"https://{h}{p}" for h in HOSTS for p in PATHS] + [None, "", "example.org/es/", "://", "ftp://a://b/c"]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(values)], "page_id long, url string, Verdict string")
    rows = urls.judge_urls(pages).collect()
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in rows} == {i: expected(u) for i, u in enumerate(values)}
    assert urls.judge_urls(pages.limit(0)).collect() == []


def test_long_lists_of_rules_go_in_parts(spark, monkeypatch):
    values = [f"https://{h}{p}" for h in HOSTS for p in PATHS] + [None]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(values)], "page_id long, url string")
    for rules in (urls.RULES, urls.RULES[::-1], (*urls.RULES, ("block", "org", ""), ("block", "org", "/"), ("allow", "www.example.org", ""))):
        whole = sorted(urls.judge_urls(pages, rules).collect())
        with monkeypatch.context() as short:
            short.setattr(urls, "TRIE_RULES", 2)
            assert sorted(urls.judge_urls(pages, rules).collect()) == whole
    named = pages.selectExpr("page_id", "url", "'kept' AS _url", "1 AS _found")
    assert {(r._url, r._found) for r in urls.judge_urls(named).collect()} == {("kept", 1)}


def test_longest_start_of_a_segment():
    trie = urls.build_trie((("allow", "a.org", "/x"), ("block", "a.org", "/xyz"), ("allow", "a.org", "/xyz/q"), ("block", "a.org", "/")))
    found = {p: urls.find_rule(trie, "www.a.org", p) for p in ("/xy", "/xyz", "/xyzz" * 1000, "/xyz/r", "/xyz/qr", "/w", "")}
    assert [r and r[0] for r in found.values()] == ["a.org/x", "a.org/xyz", "a.org/xyz", "a.org/xyz", "a.org/xyz/q", "a.org/", None]
