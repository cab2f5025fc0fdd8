"""Licence texts in documents, by a positional index of the licences' rarest words.

Licence words are weighed by how few documents hold them.  A document's rare
licence words are looked up in the postings of the templates; hits that agree
on where the template would start point to a candidate, which counts only if
its mandatory phrases stand there and enough of its words are in place.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from difflib import SequenceMatcher

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.text import ALNUM
from shoplens.llm.workers import prepare_workers

#: Phrases that name a licence wherever they stand.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

#: Creative Commons licences by their full names, each in two versions.
CREATIVE_COMMONS = {
    "cc-by": "Attribution",
    "cc-by-sa": "Attribution ShareAlike",
    "cc-by-nd": "Attribution NoDerivatives",
    "cc-by-nc": "Attribution NonCommercial",
    "cc-by-nc-sa": "Attribution NonCommercial ShareAlike",
    "cc-by-nc-nd": "Attribution NonCommercial NoDerivatives",
}
VERSIONS = ("4.0 International", "3.0 Unported")

#: Label, notice text, and phrases that it must hold. Standard notices of public licences.
TEMPLATES = (
    ("gpl-3.0", "This work is licensed under the GNU General Public License, version 3.", ("general public license version 3",)),
    ("gpl-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.", ("gnu general public license", "version 2")),
    ("gpl-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.", ("gnu general public license", "version 3")),
    ("lgpl", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation", ("lesser general public license",)),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0", ("apache license version 2 0",)),
    ("mit", "Released under the MIT License.", ("mit license",)),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software", ("permission is hereby granted free of charge", "without restriction")),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met", ("source and binary forms", "with or without modification")),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.", ("with or without fee",)),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", ("mozilla public license v 2 0",)),
    ("unlicense", "This is free and unencumbered software released into the public domain.", ("free and unencumbered software",)),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0.", ("cc by nc",)),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0.", ("cc by sa",)),
    ("cc-by-nd", "Licensed under CC BY-ND 4.0.", ("cc by nd",)),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License.", ("creative commons attribution 4 0 international",)),
    ("cc0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work. CC0 1.0 Universal", ("waived all copyright",)),
    ("gpl", "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.", ("in the hope that it will be useful", "without any warranty")),
    ("agpl", "under the terms of the GNU Affero General Public License", ("gnu affero general public license",)),
    ("apache-2.0", "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.", ("without warranties or conditions of any kind",)),
    ("mit", "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.", ("substantial portions of the software",)),
    ("bsd", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.", ("endorse or promote products derived from this software",)),
    ("bsd", "BSD 3-Clause License", ("bsd 3 clause",)),
    ("bsd", "BSD 2-Clause License", ("bsd 2 clause",)),
    ("epl", "This program and the accompanying materials are made available under the terms of the Eclipse Public License", ("eclipse public license",)),
    *((label, f"Creative Commons {name} {version} License", (f"creative commons {name} {version}".lower().replace(".", " "),)) for label, name in CREATIVE_COMMONS.items() for version in VERSIONS),
)

#: Rarest words of each template that are indexed, and the share of its words that must be in place.
RARE_WORDS, LEAST_SCORE = 6, 0.6
#: Words that may be added to a notice or missing from it before the rest counts as out of place.
SHIFT = 3


def words_of(text: str) -> list[bytes]:
    return text.encode().translate(ALNUM).split()


def places(words: list[bytes], at: dict[bytes, list[int]], phrase: list[bytes]) -> list[int]:
    """Where the phrase's words stand one after the other; ``at`` has the places of its words."""
    rarest = min(range(len(phrase)), key=lambda k: len(at.get(phrase[k], ())))
    starts = (p - rarest for p in at.get(phrase[rarest], ()))
    return [s for s in starts if s >= 0 and words[s : s + len(phrase)] == phrase]


class Index:
    """Templates with postings of their rarest words; ``documents`` counts the documents that hold each licence word."""

    def __init__(self, documents: dict[bytes, int], total: int, templates: tuple = TEMPLATES, phrases: dict[str, str] = PHRASES):
        self.phrases = [(words_of(p), label) for p, label in phrases.items()]
        self.templates = [(label, words_of(text), [words_of(k) for k in keys]) for label, text, keys in templates]
        self.postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        self.weight = {w: math.log((1 + total) / (1 + n)) for w, n in documents.items()}
        self.indexed = []
        for number, (_, words, _) in enumerate(self.templates):
            rare = sorted(set(words), key=lambda w: (-self.weight.get(w, math.inf), w))[:RARE_WORDS]
            self.indexed.append(len(rare))
            for place, word in enumerate(words):
                if word in rare:
                    self.postings[word].append((number, place))
        phrase_words = {w for p, _ in self.phrases for w in p}
        self.looked_up = phrase_words | set(self.postings)

    def scan(self, words: list[bytes]) -> tuple[int, int | None, int | None, list[str], list[str], float]:
        """Places of base phrases, the first and last of them, base labels, all labels, and the best template's score."""
        found = self.looked_up.intersection(words)
        if not found:
            return 0, None, None, [], [], 0.0
        at: dict[bytes, list[int]] = defaultdict(list)
        for place, word in enumerate(words):
            if word in found:
                at[word].append(place)
        base, starts = set(), []
        for phrase, label in self.phrases:
            if found.issuperset(phrase) and (here := places(words, at, phrase)):
                base.add(label)
                starts += here
        votes = Counter((number, p - place) for word in found if word in self.postings for number, place in self.postings[word] for p in at[word])
        labels, best = set(base), 1.0 if base else 0.0
        for number, start in votes:
            label, template, keys = self.templates[number]
            if 2 * sum(votes.get((number, start + d), 0) for d in range(-SHIFT, SHIFT + 1)) > self.indexed[number]:
                around = words[max(0, start - SHIFT) : max(0, start + len(template) + SHIFT)]
                joined = b" %b " % b" ".join(around)
                if not all(b" %b " % b" ".join(k) in joined for k in keys):
                    continue
                inside = words[max(0, start) : max(0, start + len(template))]
                score = sum(a == b for a, b in zip(inside, template[max(0, -start) :], strict=False)) / len(template)
                if score < LEAST_SCORE:
                    score = sum(m.size for m in SequenceMatcher(None, template, around, autojunk=False).get_matching_blocks()) / len(template)
                if score >= LEAST_SCORE:
                    labels.add(label)
                    best = max(best, score)
        return len(starts), min(starts, default=None), max(starts, default=None), sorted(base), sorted(labels), best


def scan_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``n_base``, ``first_word``, ``last_word``, ``base_labels``, ``labels`` and ``score``.

    Label columns are sorted and comma-joined.  ``score`` is 1 for a named
    licence, else the share of the best notice's words in place.  Null texts
    have no words.  Columns that already have these names are replaced.
    """
    prepare_workers(docs.sparkSession)
    vocabulary = {w for _, t, _ in TEMPLATES for w in words_of(t)} | {w for p in PHRASES for w in words_of(p)}

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()
        for batch in batches:
            for t in batch.column(0):
                total[b""] += 1
                total.update(vocabulary.intersection(words_of(t.as_py() or "")))
        yield pa.RecordBatch.from_pydict({"word": pa.array(list(total), pa.binary()), "n": pa.array(list(total.values()), pa.int64())})

    counts = docs.select(text).mapInArrow(counted, "word binary, n long").groupBy("word").agg(F.sum("n")).collect()
    documents = {bytes(word): n for word, n in counts}
    index = docs.sparkSession.sparkContext.broadcast(Index(documents, documents.pop(b"", 0)))
    names = ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")
    kinds = (pa.int64(),) * 4 + (pa.string(),) * 2 + (pa.float64(),)

    @F.arrow_udf("struct<n_words:long,n_base:long,first_word:long,last_word:long,base_labels:string,labels:string,score:double>")
    def scanned(texts: pa.Array) -> pa.Array:
        rows = []
        for t in texts:
            words = words_of(t.as_py() or "")
            n, first, last, base, labels, score = index.value.scan(words)
            rows.append((len(words), n, first, last, ",".join(base), ",".join(labels), score))
        columns = zip(*rows, strict=True) if rows else ([] for _ in names)
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    others = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in (*names, "_scanned")]
    return docs.select(*others, scanned(F.col(text)).alias("_scanned")).select(*others, "_scanned.*")
