"""Quality rules for documents: simple counts, and repetition found with a suffix array over words.

The texts of a run are sorted together by prefix doubling: a position whose
rank is unique is done, so only repeated passages are sorted on.  The saved
ranks then give the longest common prefix of neighbours in the suffix array;
the deeper of a suffix's two neighbours is the longest repeat that starts
there, and the union of these spans is what maximal repeated passages cover.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.text import IS_SPACE, buffer_of, hashes, per_text, runs, slices
from shoplens.llm.workers import prepare_workers

MIN_WORDS = 50
#: A repeat shorter than this many words is ordinary language.
MIN_REPEAT = 10
#: Most of a text's words that repeats may cover, and most that the longest one may take.
MAX_COVERED, MAX_LONGEST = 0.3, 0.25

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_covered_words", "longest_repeat")


def longest_repeats(words: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """For each word, the length of the longest passage from it that starts at another word of its text too.

    ``edges`` holds the first word of each text and the end of the last.
    """
    n, found = len(words), np.zeros(len(words), np.int64)
    if not n:
        return found
    text = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
    end = edges[1:][text]
    order = np.lexsort((words, text))
    new = np.ones(n, bool)
    new[1:] = (np.diff(text[order]) != 0) | (words[order][1:] != words[order][:-1])
    rank, span, levels = np.empty(n, np.int64), 1, []
    first = np.flatnonzero(new)
    rank[order] = np.repeat(first, np.diff([*first, n]))
    shared = ~(new & np.append(new[1:], True))
    tied = order[shared]
    while len(tied):
        levels.append(rank)
        after = tied + span
        key = np.where(after < end[tied], rank[np.minimum(after, n - 1)] + 1, 0)
        order = np.argsort((rank[tied] << 32) | key, kind="stable")
        tied, key = tied[order], key[order]
        old = rank[tied]
        group = np.append(True, old[1:] != old[:-1])
        new = group | np.append(True, key[1:] != key[:-1])
        at = np.arange(len(tied))
        start = np.maximum.accumulate(np.where(group, at, 0))
        rank = rank.copy()
        rank[tied] = old + np.maximum.accumulate(np.where(new, at, 0)) - start
        tied = tied[~(new & np.append(new[1:], True))]
        span *= 2
    if not levels:
        return found
    suffixes = np.empty(n, np.int64)
    suffixes[rank] = np.arange(n)
    pair = np.flatnonzero(levels[0][suffixes[1:]] == levels[0][suffixes[:-1]])
    left, right = suffixes[pair], suffixes[pair + 1]
    common = np.zeros(len(pair), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        a, b = left + common, right + common
        inside = (a < end[left]) & (b < end[right])
        common += (inside & (levels[k][np.minimum(a, n - 1)] == levels[k][np.minimum(b, n - 1)])) * (1 << k)
    np.maximum.at(found, left, common)
    np.maximum.at(found, right, common)
    return found


def covered(lengths: np.ndarray) -> np.ndarray:
    """Which words lie in the union of spans that start at each word and have these lengths."""
    steps = np.zeros(len(lengths) + 1, np.int64)
    at = np.flatnonzero(lengths)
    steps[at] += 1
    np.subtract.at(steps, at + lengths[at], 1)
    return np.cumsum(steps[:-1]) > 0


def text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """The counts named in ``COUNTS`` for every text."""
    data, offsets = buffer_of(texts)
    inside = ~IS_SPACE[data]
    starts, ends, edges = runs(inside, offsets)
    repeats = longest_repeats(hashes(data, starts, ends), edges)
    long = np.where(repeats >= MIN_REPEAT, repeats, 0)
    line_starts, line_ends, _ = runs(data != 10, offsets)
    filled = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[filled], line_ends[filled]
    line_edges = np.searchsorted(line_starts, offsets)
    line_text = np.repeat(np.arange(len(texts)), np.diff(line_edges))
    lines = hashes(data, line_starts, line_ends)
    order = np.lexsort((lines, line_text))
    again = np.zeros(len(lines), bool)
    again[order[1:]] = (lines[order][1:] == lines[order][:-1]) & (line_text[order][1:] == line_text[order][:-1])
    longest = np.zeros(len(texts), np.int64)
    np.maximum.at(longest, np.repeat(np.arange(len(texts)), np.diff(edges)), repeats)
    return {
        "n_words": np.diff(edges),
        "word_chars": per_text(inside & ((data & 0xC0) != 0x80), offsets),
        "n_symbols": per_text(SYMBOLS[data], offsets),
        "n_dup_lines": per_text(again, line_edges),
        "n_repeat_words": per_text(covered(np.where(repeats >= 3, 3, 0)), edges),
        "n_covered_words": per_text(covered(long), edges),
        "longest_repeat": longest,
    }


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, 1):
            counts = text_counts(part.column(1))
            yield pa.RecordBatch.from_arrays([part.column(0), *(pa.array(counts[c], pa.int64()) for c in COUNTS)], [part.schema.names[0], *COUNTS])


def base_failed() -> Column:
    """Too short, or mostly made of three-word passages that occur twice."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def judge_quality(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key, the counts, ``base_failed`` and ``kept`` of every row.

    A null or empty text has no words and fails.  Repeated rows give repeated
    results, an empty table an empty result; other columns are not read.
    """
    prepare_workers(docs.sparkSession)
    kind = docs.schema[key].dataType.simpleString()
    counted = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(_count, f"key {kind}, " + ", ".join(f"{c} long" for c in COUNTS))
    failed = base_failed()
    repetitive = (F.col("n_covered_words") > MAX_COVERED * F.col("n_words")) | (F.col("longest_repeat") > F.greatest(F.lit(MIN_REPEAT), MAX_LONGEST * F.col("n_words")))
    return counted.withColumnRenamed("key", key).withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & ~repetitive)


def _keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = batch.schema.get_field_index("text")
        for part in slices(batch, at):
            c = text_counts(part.column(at))
            n = c["n_words"]
            kept = (n >= MIN_WORDS) & (100 * c["n_repeat_words"] <= 50 * n) & (c["n_covered_words"] <= MAX_COVERED * n) & (c["longest_repeat"] <= np.maximum(MIN_REPEAT, MAX_LONGEST * n))
            yield part.filter(pa.array(kept))


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, unchanged, whose ``text`` passes the rules of ``judge_quality``."""
    prepare_workers(docs.sparkSession)
    return docs.mapInArrow(_keep, docs.schema)
