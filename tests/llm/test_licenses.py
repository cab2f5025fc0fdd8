"""Licence phrases against a search at every word, and notices that only the index finds."""

from __future__ import annotations

from shoplens.llm import licenses
from tests.llm.conftest import ODD_TEXTS, documents, sentence


def expected(text: str | None) -> tuple:
    words = licenses.words_of(text or "")
    starts, labels = [], set()
    for phrase, label in licenses.PHRASES.items():
        p = licenses.words_of(phrase)
        here = [i for i in range(len(words)) if words[i : i + len(p)] == p]
        starts += here
        labels |= {label} if here else set()
    return len(words), len(starts), min(starts, default=None), max(starts, default=None), ",".join(sorted(labels))


def test_phrases_and_notices(spark, rng):
    notices = [t for _, t, _ in licenses.TEMPLATES]
    texts = [*ODD_TEXTS, "CC-BY cc by cc by. MIT\nLicense", "mit licenses", "the apache  LICENSE of mit license", *(f"{sentence(rng, 30)}\n{n}\n{sentence(rng, 20)}" for n in notices), sentence(rng, 50)]
    docs = documents(spark, texts).selectExpr("*", "'old' AS Labels")
    rows = {r.doc_id: r for r in licenses.scan_licenses(docs).collect()}
    for i, text in enumerate(texts):
        r = rows[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == expected(text), text
        assert 0 <= r.score <= 1 and set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(","))
    for i, (label, *_) in enumerate(licenses.TEMPLATES, len(ODD_TEXTS) + 3):
        assert label in rows[i].labels.split(",")
    assert rows[len(texts) - 1].labels == ""
    assert licenses.scan_licenses(docs.limit(0)).collect() == []


def test_full_names_give_their_own_label_only():
    index = licenses.Index({}, 0)
    names = {
        "a Creative Commons Attribution-ShareAlike 4.0 International License": ["cc-by-sa"],
        "the Creative Commons Attribution-NonCommercial 4.0 International License": ["cc-by-nc"],
        "Creative Commons Attribution-NonCommercial-NoDerivatives 3.0 Unported License": ["cc-by-nc-nd"],
        "Creative Commons Attribution 3.0 Unported License": ["cc-by"],
        "BSD 3-Clause License": ["bsd"],
        "a creative license for the commons, 4.0": [],
        "a clause of the license": [],
    }
    for name, labels in names.items():
        assert index.scan(licenses.words_of(f"All texts here are under {name} unless noted"))[4] == labels, name


def test_notice_with_a_word_more_or_less():
    index = licenses.Index({}, 0)
    for label, text, _ in licenses.TEMPLATES:
        words = licenses.words_of(text)
        if label == "mit" and len(words) > 40:
            for at in range(20, 30):
                for changed in (words[:at] + [b"also"] + words[at:], words[:at] + words[at + 1 :]):
                    assert label in index.scan([b"x"] * 9 + changed + [b"y"] * 9)[4] or b"without restriction" not in b" ".join(changed), at
