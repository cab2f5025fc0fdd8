"""Quality counts against plain loops over words, lines and all pairs of positions."""

from __future__ import annotations

import re

import pyarrow as pa

from shoplens.llm import quality
from tests.llm.conftest import ODD_TEXTS, documents, sentence


def expected(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    longest = []
    for i in range(len(words)):
        best = 0
        for j in range(len(words)):
            n = 0
            while i != j and max(i, j) + n < len(words) and words[i + n] == words[j + n]:
                n += 1
            best = max(best, n)
        longest.append(best)
    covered = {i + k for i, n in enumerate(longest) if n >= quality.MIN_REPEAT for k in range(n)}
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), len(covered), max(longest, default=0)


def repetitive_texts(rng) -> list[str | None]:
    line = sentence(rng, 14)
    return [*ODD_TEXTS, "\n".join([line, sentence(rng, 30), line, line]), sentence(rng, 120, 3), f"{line} {line}", "a\nb\na\n a\n\n\n", " ".join(["x"] * 70), sentence(rng, 90)]


def test_counts(rng):
    texts = repetitive_texts(rng)
    counts = quality.text_counts(pa.array(texts, pa.string()))
    assert list(zip(*(counts[c].tolist() for c in quality.COUNTS), strict=True)) == [expected(t) for t in texts]


def test_verdicts_and_filter_agree(spark, rng):
    passage = sentence(rng, 40)
    texts = [*repetitive_texts(rng), sentence(rng, 300), f"{passage} {sentence(rng, 30)} {passage}"]
    docs = documents(spark, texts)
    judged = {r.doc_id: r for r in quality.judge_quality(docs).collect()}
    assert judged[len(texts) - 2].kept and not judged[len(texts) - 1].kept
    assert all(not r.kept for r in judged.values() if r.n_words < 50)
    assert sorted(quality.keep_good(docs).collect()) == sorted(r for r in docs.collect() if judged[r.doc_id].kept)
    assert quality.keep_good(docs.limit(0)).collect() == []
