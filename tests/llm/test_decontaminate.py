"""Benchmark passages against a search of every window in every document."""

from __future__ import annotations

import re

from shoplens.llm import decontaminate
from tests.llm.conftest import ODD_TEXTS, documents, sentence

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text: str | None, items: dict[str, str | None]) -> tuple[int, int, list[str]]:
    words, hit, found = words_of(text), set(), set()
    for item, content in items.items():
        passage = words_of(content)
        size = min(10, len(passage))
        windows = {tuple(passage[i : i + size]) for i in range(len(passage) - size + 1)} if passage else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in windows:
                hit |= set(range(i, i + size))
                found.add(item)
    return len(words), len(hit), sorted(found)


def case(rng):
    items = [sentence(rng, n, 30) for n in (9, 10, 11, 40, 60, 3)] + [None, "", "Hello, World!", "w1 w2 w1 w2 w1 w2 w1 w2 w1 w2 w1 w2 w1"]
    items += [f"{items[3]} {items[4]}", items[3]]
    texts = [*ODD_TEXTS, *items, "say hello world again"]
    for _ in range(60):
        words = (items[rng.choice([3, 4, 10])] or "").split()
        start, size = rng.randrange(30), rng.randrange(5, 25)
        texts.append(f"{sentence(rng, 20, 30)} {' '.join(words[start : start + size]).upper()}! {sentence(rng, 20, 30)}")
    return items, texts


def test_hits_equal_a_full_search(spark, rng, monkeypatch):
    items, texts = case(rng)
    named = {str(i): t for i, t in enumerate(items)}
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    for limit in (decontaminate.MAX_ITEM_WORDS, 70):  # one automaton, and several one after the other
        monkeypatch.setattr(decontaminate, "MAX_ITEM_WORDS", limit)
        for row in decontaminate.mark_passages(documents(spark, texts), table).collect():
            p = row.passages
            assert (p.n_words, sum(p.ends) - sum(p.starts), p.items) == expected(texts[row.doc_id], named)


def test_removal(spark, rng):
    passage = sentence(rng, 30)
    before, after = "Ä start, of it:", "and. The end"
    docs = documents(spark, [f"{before} {passage.upper()} {after} {sentence(rng, 40)}", passage, None, "clean  text\n"])
    items = spark.createDataFrame([("a", passage)], "item_id string, text string")
    kept = {r.doc_id: r for r in decontaminate.remove_passages(docs, items).collect()}
    assert set(kept) == {0, 2, 3}
    assert kept[0].text.startswith(f"{before} {after}") or kept[0].text.startswith(f"{before[:-1]}")
    assert passage.upper() not in kept[0].text and kept[0].n_chars == len(kept[0].text)
    assert kept[3].text == "clean  text\n"
    assert decontaminate.remove_passages(docs, items.limit(0)).count() == 4
    assert decontaminate.remove_passages(docs.limit(0), items).count() == 0
