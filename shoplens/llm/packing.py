"""Packs tokenised documents into sequences, in order, with little padding.

Windows may end after a document, after a sentence, or (where no sentence ends
for long) between words.  Dynamic programming over these cuts finds the windows
with the least padding and cutting cost; a monotone queue holds the useful
starts of a window, so each cut costs constant time.
"""

from __future__ import annotations

import base64
import json
import os
import re
from array import array
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.workers import prepare_workers

SEQUENCE = 1024
#: Id that ends each document.
END = 0
#: Costs in padding tokens of a cut inside a document: after a sentence, or elsewhere; and of one more sequence.
SENTENCE_CUT, WORD_CUT, NEW_SEQUENCE = 2, 64, 64
#: Where no sentence ends, a cut is offered after so many tokens.
LONGEST_STEP = 64
#: Tokens that are packed together; ends of such runs may leave one sequence short.
RUN_TOKENS = 1 << 19
#: A sequence of one of these lengths needs no padding; shorter ones are not worth a sequence.
EXACT = (512, 256, 128, 64)

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space that is encoded apart: finding the end of a long run within ``PATTERN`` takes a stack as long as the run.
LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{1000,}")


def read_vocabulary(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a byte-level BPE tokenizer file; merges rank in the order of ids.

    Such files write each byte as a printable character: itself if printable,
    else the next free one from U+0100.
    """
    with open(path, encoding="utf-8") as f:
        model = json.load(f)["model"]["vocab"]
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    return {bytes(byte_of[c] for c in token): i for token, i in model.items() if not re.fullmatch(r"<\|\w+\|>", token)}


class Tokenizer:
    """Encoder of ordinary text: names of special tokens in a text are text."""

    def __init__(self, vocabulary: dict[bytes, int]):
        self.encoding = tiktoken.Encoding("packing", pat_str=PATTERN, mergeable_ranks=vocabulary, special_tokens={})
        self.one_piece = tiktoken.Encoding("one piece", pat_str=r"[\s\S]+", mergeable_ranks=vocabulary, special_tokens={})
        self.ends_sentence = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_sentence[[i for token, i in vocabulary.items() if token[-1:] in (b".", b"!", b"?", b"\n")]] = True

    def ids(self, text: str) -> np.ndarray:
        """The text's ids and then ``END``."""
        found, at = array("I"), 0
        for run in LONG_SPACE.finditer(text):
            # The pattern leaves the last character of a run to the word after it.
            end = run.end() - (run.end() < len(text))
            found.extend(self.encoding.encode_ordinary(text[at : run.start()]))
            found.extend(self.one_piece.encode_ordinary(text[run.start() : end]))
            at = end
        found.extend(self.encoding.encode_ordinary(text[at:]))
        found.append(END)
        return np.frombuffer(found, np.uint32)


def candidate_cuts(tokens: np.ndarray, ends: np.ndarray, sentence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places where a window may end, ascending, with the cost of each; ``ends`` are the documents' ends."""
    offered = sentence[tokens]
    offered[ends - 1] = True
    cuts = np.flatnonzero(offered) + 1
    gaps = np.diff(cuts, prepend=0)
    wide = np.flatnonzero(gaps > LONGEST_STEP)
    extra = np.concatenate([np.arange(cuts[i] - gaps[i] + LONGEST_STEP, cuts[i], LONGEST_STEP) for i in wide] or [cuts[:0]])
    offered[extra - 1] = True
    cuts = np.flatnonzero(offered) + 1
    cost = np.full(len(cuts), SENTENCE_CUT)
    cost[np.searchsorted(cuts, extra)] = WORD_CUT
    cost[np.searchsorted(cuts, ends)] = 0
    return cuts, cost


def best_windows(cuts: np.ndarray, cost: np.ndarray, size: int = SEQUENCE) -> np.ndarray:
    """Ends of the cheapest windows of at most ``size`` tokens that cover everything up to the last cut."""
    places = np.append(0, cuts)
    exact: dict[int, list[int]] = {}  # by cut, the cuts that lie an exact length before it
    for length in EXACT:
        if length < size:
            before = np.searchsorted(places, places - length)
            for cut in np.flatnonzero(places[before] == places - length).tolist():
                exact.setdefault(cut, []).append(int(before[cut]))
    place, total, back = places.tolist(), [0], [0]
    queue, value = deque([0]), [0]  # useful starts; both their places and their values (cost so far + place) rise
    for cut, extra in enumerate(cost.tolist(), 1):
        here = place[cut]
        while place[queue[0]] < here - size:
            queue.popleft()
        start = queue[0]
        best = value[start] + size - here
        for other in exact.get(cut, ()):
            if total[other] < best:
                best, start = total[other], other
        best += extra + NEW_SEQUENCE
        total.append(best)
        back.append(start)
        best += here
        value.append(best)
        while queue and value[queue[-1]] >= best:
            queue.pop()
        queue.append(cut)
    windows, cut = [], len(cost)
    while cut:
        windows.append(place[cut])
        cut = back[cut]
    return np.array(windows[::-1])


def _pieces(keys: list, ids: list[np.ndarray], sentence: np.ndarray, first_sequence: int, kind: pa.DataType) -> tuple[pa.RecordBatch, int]:
    tokens = np.concatenate(ids)
    ends = np.cumsum([len(i) for i in ids])
    cuts, cost = candidate_cuts(tokens, ends, sentence)
    windows = best_windows(cuts, cost)
    edges = np.union1d(windows, ends)
    starts = np.append(0, edges[:-1])
    doc, sequence = np.searchsorted(ends, edges), np.searchsorted(windows, edges)
    doc_starts, window_starts = np.append(0, ends), np.append(0, windows)
    stored = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(edges), [None, pa.py_buffer(np.append(0, edges).astype(np.int64) * 4), pa.py_buffer(tokens.astype("<u4"))])
    columns = {
        "key": pa.array([keys[i] for i in doc], kind),
        "start": starts - doc_starts[doc],
        "length": edges - starts,
        "ids": stored.cast(pa.binary()),
        "doc_tokens": np.diff(doc_starts)[doc],
        "sequence_id": first_sequence + sequence,
        "offset": starts - window_starts[sequence],
    }
    return pa.RecordBatch.from_pydict({k: v if isinstance(v, pa.Array) else pa.array(v, pa.int64()) for k, v in columns.items()}), len(windows)


def pack(docs: DataFrame, tokenizer: str | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Pieces of documents in sequences of at most ``SEQUENCE`` tokens, the documents in the table's order.

    Returns per piece: the key, ``start`` (its document's ids before it),
    ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in the sequence.  Each document is its
    text's ids and ``END``; a null or empty text is ``END`` alone.
    ``tokenizer`` is a byte-level BPE file, by default ``byte_bpe_50k.json`` in
    the folder that the environment variable TOKENIZER_DIR names.  Every task
    packs its own part of the table, without an exchange.
    """
    prepare_workers(docs.sparkSession)
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    vocabulary = docs.sparkSession.sparkContext.broadcast({base64.b64encode(t): i for t, i in read_vocabulary(path).items()})

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Tokenizer({base64.b64decode(t): i for t, i in vocabulary.value.items()})
        sequence = TaskContext.get().partitionId() << 33
        keys, ids, waiting = [], [], 0
        kind = None
        for batch in batches:
            kind = batch.schema.types[0]
            for name, content in zip(batch.column(0), batch.column(1), strict=True):
                keys.append(name.as_py())
                ids.append(encoder.ids(content.as_py() or ""))
                waiting += len(ids[-1])
                if waiting >= RUN_TOKENS:
                    out, n = _pieces(keys, ids, encoder.ends_sentence, sequence, kind)
                    yield out
                    keys, ids, waiting, sequence = [], [], 0, sequence + n
        if keys:
            yield _pieces(keys, ids, encoder.ends_sentence, sequence, kind)[0]

    kind = docs.schema[key].dataType.simpleString()
    pieces = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(packed, f"key {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
    return pieces.withColumnRenamed("key", key)
