"""Allow and block rules for URLs, held in a trie over reversed host labels and then path segments.

The longest rule that fits a URL decides: more host labels first, then the
longer path.  A rule's last path segment may be the start of a segment.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.workers import prepare_workers
from shoplens.session import work_dir

#: Verdict, host, path.
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
#: Rules in one trie, which every executor holds; longer lists take one trie after the other.
TRIE_RULES = 500_000

RESULTS = ("host", "path", "rule", "verdict")
_PATHS = "/"  # no host label holds a slash


def build_trie(rules: tuple[tuple[str, str, str], ...]) -> dict:
    """Nested dicts: host labels from the right, then under ``_PATHS`` whole segments and the starts of segments."""
    trie: dict = {}
    for verdict, host, path in rules:
        node = trie
        for label in reversed(host.lower().split(".")):
            node = node.setdefault(label, {})
        *whole, rest = path.split("/")
        node = node.setdefault(_PATHS, {"next": {}, "starts": {}, "longest": 0})
        for segment in whole:
            node = node["next"].setdefault(segment, {"next": {}, "starts": {}, "longest": 0})
        node["starts"][rest] = (host + path, verdict)
        node["longest"] = max(node["longest"], len(rest))
    return trie


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    _, sign, rest = (url or "").partition("://")
    if not sign:
        return "", ""
    rest = rest.partition("?")[0].partition("#")[0]
    host, slash, path = rest.partition("/")
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in host), slash + path


def _path_rule(node: dict, path: str) -> tuple[str, str] | None:
    best = None
    segments = path.split("/")
    for at, segment in enumerate(segments):
        starts = node["starts"]
        if starts:
            lengths = range(min(len(segment), node["longest"]), -1, -1)
            best = next((starts[segment[:n]] for n in lengths if segment[:n] in starts), best)
        node = node["next"].get(segment) if at < len(segments) - 1 else None
        if node is None:
            break
    return best


def find_rule(trie: dict, host: str, path: str) -> tuple[str, str] | None:
    """The longest fitting rule as (rule, verdict)."""
    best, node = None, trie
    for label in reversed(host.split(".")):
        node = node.get(label)
        if node is None:
            break
        if _PATHS in node:
            best = _path_rule(node[_PATHS], path) or best
    return best


def _judged(pages: DataFrame, rules: tuple, url: str) -> Column:
    trie = pages.sparkSession.sparkContext.broadcast(build_trie(rules))
    fields = pa.struct([(name, pa.string()) for name in RESULTS])

    @F.arrow_udf("struct<host:string,path:string,rule:string,verdict:string>")
    def judged(urls: pa.Array) -> pa.Array:
        rows = []
        for value in urls.to_pylist():
            host, path = split_url(value)
            rows.append((host, path, *(find_rule(trie.value, host, path) or (None, None))))
        return pa.StructArray.from_arrays([pa.array(c, pa.string()) for c in zip(*rows, strict=True)], fields=list(fields)) if rows else pa.array([], fields)

    return judged(F.col(url))


def _length(found: Column) -> Column:
    """What makes one fitting rule longer than another: its host, then its path."""
    return F.struct(F.length(F.substring_index(found["rule"], "/", 1)), F.length(found["rule"]))


def judge_urls(pages: DataFrame, rules: tuple = RULES, default: str = "allow", url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` (null if none fits) and ``verdict`` (else ``default``).

    A null URL has an empty host and path and gets the default.  Columns that
    already have these names are replaced, repeated rows get the same result,
    and an empty table gives an empty one.  Of equal rules the last counts.
    Lists of more than ``TRIE_RULES`` rules are applied in parts, with the
    pages written in between, so that a worker holds one trie at a time.
    """
    spark = pages.sparkSession
    prepare_workers(spark)
    parts = [tuple(rules[n : n + TRIE_RULES]) for n in range(0, len(rules), TRIE_RULES)] or [()]
    folder = work_dir(spark, "url-verdicts") if len(parts) > 1 else ""
    kept = [c for c in pages.columns if c.lower() not in RESULTS]
    others, free = [F.col(f"`{c}`") for c in kept], "_" * (1 + max(map(len, kept), default=0))
    address, found, following = (free + name for name in ("url", "found", "next"))
    judged = pages.select(*others, F.col(url).alias(address), _judged(pages, parts[0], url).alias(found))
    for number, part in enumerate(parts[1:]):
        judged.write.mode("overwrite").parquet(f"{folder}/{number}")
        judged = spark.read.parquet(f"{folder}/{number}").withColumn(following, _judged(pages, part, address))
        old, new = F.col(found), F.col(following)
        longer = new["rule"].isNotNull() & (old["rule"].isNull() | (_length(new) >= _length(old)))
        judged = judged.withColumn(found, F.when(longer, new).otherwise(old)).drop(following)
    host, path, rule, verdict = (F.col(found)[name] for name in RESULTS)
    return judged.select(*others, host.alias("host"), path.alias("path"), rule.alias("rule"), F.coalesce(verdict, F.lit(default)).alias("verdict"))
