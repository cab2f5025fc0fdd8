"""Finds and removes benchmark passages in training documents with a generalised suffix automaton of words.

The automaton holds every passage of every test item.  Reading a document word
by word keeps the length of the longest passage that ends at each word; a
passage of at least ``WINDOW`` words, or a whole shorter item, is a hit.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.text import ALNUM
from shoplens.llm.workers import prepare_workers
from shoplens.session import checkpoint_root

WINDOW = 10
#: Words of test items in one automaton (about 300 MB); more items make more automata, read one after the other.
MAX_ITEM_WORDS = 500_000
#: A document of which benchmark passages take a larger part than this goes whole.
MAX_COVERED = 0.5

WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(ALNUM).split()


class Automaton:
    """Generalised suffix automaton: states are numbers, ``step`` their transitions by word.

    ``size`` is a state's longest passage and ``link`` the state of the longest
    suffix that more contexts share.
    """

    def __init__(self, items: Iterable[tuple[str, list[bytes]]], window: int = WINDOW):
        self.step: list[dict[bytes, int]] = [{}]
        self.link, self.size = [-1], [0]
        self.window = window
        items = [(item, words) for item, words in items if words]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        order = sorted(range(len(self.size)), key=self.size.__getitem__)
        #: The state of a state's last ``window`` words, for the states that are that long.
        self.tail = [-1] * len(order)
        for state in order:
            if self.size[state] >= window:
                shorter = self.link[state]
                self.tail[state] = self.tail[shorter] if self.size[shorter] >= window else state
        self.items: dict[int, set[str]] = {}
        short: dict[int, list[tuple[int, str]]] = {}
        for item, words in items:
            state = 0
            for at, word in enumerate(words):
                state, _ = self.read(state, at, word)
                if at + 1 >= window:
                    self.items.setdefault(self.tail[state], set()).add(item)
            if len(words) < window:
                short.setdefault(state, []).append((len(words), item))
        #: Whole short items that end where a state's passages end.
        self.short: list[tuple[tuple[int, str], ...]] = [()] * len(order)
        for state in order[1:]:
            self.short[state] = (*self.short[self.link[state]], *short.get(state, ()))

    def _add(self, size: int, link: int, step: dict[bytes, int]) -> int:
        self.size.append(size)
        self.link.append(link)
        self.step.append(step)
        return len(self.size) - 1

    def _split(self, state: int, word: bytes) -> int:
        """The state reached by ``word`` whose longest passage is one word longer than that of ``state``."""
        target = self.step[state][word]
        if self.size[target] == self.size[state] + 1:
            return target
        copy = self._add(self.size[state] + 1, self.link[target], dict(self.step[target]))
        self.link[target] = copy
        while state >= 0 and self.step[state].get(word) == target:
            self.step[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.step[last]:
            return self._split(last, word)
        new = self._add(self.size[last] + 1, 0, {})
        while last >= 0 and word not in self.step[last]:
            self.step[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def read(self, state: int, length: int, word: bytes) -> tuple[int, int]:
        """State and matched length after one more word."""
        step = self.step
        while word not in step[state]:
            state = self.link[state]
            if state < 0:
                return 0, 0
            length = self.size[state]
        return step[state][word], length + 1

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Disjoint spans [start, end) of words inside test passages, in order, and the items they come from."""
        step, link, size, short, window = self.step, self.link, self.size, self.short, self.window
        state = length = 0
        spans: list[tuple[int, int]] = []
        found: set[str] = set()
        for at, word in enumerate(words, 1):
            target = step[state].get(word)
            while target is None:
                state = link[state]
                if state < 0:
                    break
                length = size[state]
                target = step[state].get(word)
            if target is None:
                state = length = 0
                continue
            state = target
            length += 1
            taken = 0
            if length >= window:
                taken = length
                found |= self.items[self.tail[state]]
            if short[state]:
                whole = [(n, item) for n, item in short[state] if n <= length]
                found.update(item for _, item in whole)
                taken = max([taken, *(n for n, _ in whole)])
            if taken:
                start = at - taken
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append((start, at))
        return spans, found


class Block(NamedTuple):
    """Test items that share one automaton, as executors get them."""

    items: list[tuple[str, str]]
    window: int


_built: dict[str, Automaton] = {}


def _automaton(name: str, block: Block) -> Automaton:
    """Each Python worker builds an automaton once and keeps the newest only."""
    if name not in _built:
        _built.clear()
        _built[name] = Automaton(((item, words_of(text)) for item, text in block.items), block.window)
    return _built[name]


def item_blocks(items: DataFrame, item: str, text: str) -> Iterator[list[tuple[str, str]]]:
    """The test items in lists of at most ``MAX_ITEM_WORDS`` words, or one longer item; null texts are left out."""
    block, words = [], 0
    for row in items.where(F.col(text).isNotNull()).select(F.col(item).cast("string"), F.col(text)).toLocalIterator():
        n = len(words_of(row[1]))
        if block and words + n > MAX_ITEM_WORDS:
            yield block
            block, words = [], 0
        block.append((row[0] or "", row[1]))
        words += n
    yield block


PASSAGES = "struct<n_words:long,starts:array<long>,ends:array<long>,items:array<string>>"
PASSAGE_FIELDS = pa.struct([("n_words", pa.int64()), ("starts", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())), ("items", pa.list_(pa.string()))])


def _finder(block):
    """The function of (text, passages found so far) that adds those of a broadcast block of items."""
    name = uuid.uuid4().hex

    @F.arrow_udf(PASSAGES)
    def passages(texts: pa.Array, before: pa.Array) -> pa.Array:
        automaton, out = _automaton(name, block.value), []
        for text, old in zip(texts, before.to_pylist(), strict=True):
            words = words_of(text.as_py())
            spans, found = automaton.find(words)
            if old:
                spans = merged([*spans, *zip(old["starts"], old["ends"], strict=True)])
                found |= set(old["items"])
            out.append({"n_words": len(words), "starts": [s for s, _ in spans], "ends": [e for _, e in spans], "items": sorted(found)})
        return pa.array(out, PASSAGE_FIELDS)

    return passages


def mark_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW, text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """``docs`` with ``passages``: its number of words, the spans of words inside test passages and the items they come from.

    Null and empty texts have no words; null and empty items match nothing.
    A column that is already called ``passages`` is replaced.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    marked = docs.drop("passages").withColumn("passages", F.lit(None).cast(PASSAGES))
    for number, rows in enumerate(item_blocks(items, item, item_text)):
        if number:
            checkpoint_root(spark)
            marked = marked.checkpoint()
        passages = _finder(spark.sparkContext.broadcast(Block(rows, window)))
        marked = marked.withColumn("passages", passages(F.col(text), F.col("passages")))
    return marked


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The union of spans as disjoint spans in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def cut_words(text: str, starts: list[int], ends: list[int]) -> str:
    """The text without these spans of words; what stood around a span is joined by one space."""
    data = text.encode()
    words = [m.span() for m in WORD.finditer(data)]
    kept, at = [], 0
    for start, end in zip(starts, ends, strict=True):
        kept.append(data[at : words[start][0]].strip())
        at = words[end - 1][1]
    kept.append(data[at:].strip())
    return b" ".join(k for k in kept if k).decode()


def remove_passages(docs: DataFrame, items: DataFrame, max_covered: float = MAX_COVERED, window: int = WINDOW) -> DataFrame:
    """``docs`` without test passages in ``text``; rows that are mostly test passages go.

    ``n_chars``, if there is such a column, follows the new text.  Rows without
    a hit stay as they are.
    """
    marked = mark_passages(docs, items, window)

    @F.arrow_udf("string")
    def cleaned(texts: pa.Array, passages: pa.Array) -> pa.Array:
        starts, ends = passages.field("starts").to_pylist(), passages.field("ends").to_pylist()
        return pa.array([cut_words(t.as_py(), s, e) if s else t.as_py() for t, s, e in zip(texts, starts, ends, strict=True)], pa.string())

    taken = F.aggregate(F.zip_with("passages.starts", "passages.ends", lambda s, e: e - s), F.lit(0).cast("long"), lambda a, b: a + b)
    hit = F.size("passages.starts") > 0
    marked = marked.where(~hit | (taken <= max_covered * F.col("passages.n_words"))).withColumn("text", cleaned("text", "passages"))
    if "n_chars" in docs.columns:
        marked = marked.withColumn("n_chars", F.when(hit, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return marked.drop("passages")
