"""Token ids in compressed files that can be searched without unpacking them.

A file holds the ids of a shard of documents as a wavelet matrix: one plane of
bits for each binary digit of an id, the first for the highest digit.  Before
each next plane the ids are dealt out stably, those with a 0 first.  So ranks
(ones before a place) lead from plane to plane, to the id at any place or to
the number of times an id occurs, and selects (the place of a one) lead back up
to where it occurs.  Planes are cut into compressed chunks; the file's last part
says where each lies and how many ones stand before it, so a lookup reads a
chunk or two of each plane.
"""

from __future__ import annotations

import json
import os
import re
import uuid
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoplens.llm.workers import prepare_workers

#: Id that ends each document.
END = 2
#: Ids in a file; a longer document makes it longer.
SHARD_TOKENS = 1 << 22
#: Bits in a compressed chunk.
CHUNK = 1 << 17
#: Compressed bytes that a task reads.
TASK_BYTES = 1 << 25
MAGIC = b"TOKENS01"

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
#: Small Latin letters, then ASCII marks other than an apostrophe.
_PLAIN = re.compile(rb"((?:[a-z]|\xc3[\x9f-\xb6\xb8-\xbf])+)([!-&(-/:-@\[-`{-~]*)")
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
#: Byte-level models see bytes as printable characters: as themselves, or else the next free one from U+0100.
_PRINTED = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}


class Words(dict):
    """Ids (4 bytes each) of words between white space; each is tokenised when it is first asked for.

    The tokenizer folds case and lets no token reach across white space, nor
    from a letter to an ASCII mark other than an apostrophe, so the ids of a text
    are those of its words.  Plain words, which it would pass on to its model
    as they are, go there at once.
    """

    MOST, LONGEST = 1 << 20, 64

    def __init__(self, vocabulary: bytes):
        super().__init__()
        self.tokenizer = Tokenizer.from_buffer(vocabulary)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model

    def __missing__(self, word: bytes) -> bytes:
        plain = _PLAIN.fullmatch(word)
        if plain and plain[2]:
            ids = self[plain[1]] + self[plain[2]]
        elif plain:
            ids = array("I", [t.id for t in self.model.tokenize(word.decode("latin-1").translate(_PRINTED))]).tobytes()
        else:
            ids = array("I", self.tokenizer.encode(word.decode(), add_special_tokens=False).ids).tobytes()
        if len(word) <= self.LONGEST:
            if len(self) >= self.MOST:
                self.clear()
            self[word] = ids
        return ids

    def ids(self, text: str | None) -> np.ndarray:
        """The ids of a whole text and then ``END``."""
        found = b"".join(map(self.__getitem__, (text or "").encode().translate(_LOWER).split()))
        return np.frombuffer(found + array("I", [END]).tobytes(), np.uint32)


@lru_cache(1)
def known_words(vocabulary: bytes) -> Words:
    """One table of words for all tasks of a Python worker."""
    return Words(vocabulary)


def write_tokens(out, tokens: np.ndarray, documents: pa.RecordBatch) -> int:
    """Writes a shard's ids and its documents (``key``, ``length``) to an open stream; returns its bytes."""
    at = 0

    def put(data: bytes) -> list[int]:
        nonlocal at
        packed = pa.compress(data, "zstd", asbytes=True)
        out.write(packed)
        at += len(packed)
        return [at - len(packed), len(packed), len(data)]

    planes, greatest = [], int(tokens.max(initial=0))
    tokens = tokens.astype(np.min_scalar_type(greatest))
    for digit in reversed(range(greatest.bit_length())):
        ones = (tokens >> digit & 1).astype(bool)
        before = np.add.reduceat(ones, np.arange(0, len(ones), CHUNK), dtype=np.int64)
        planes.append({
            "zeros": int(len(ones) - before.sum()),
            "ones": [0, *np.cumsum(before).tolist()],
            "chunks": [put(np.packbits(ones[i : i + CHUNK]).tobytes()) for i in range(0, len(ones), CHUNK)],
        })
        tokens = np.concatenate([tokens[~ones], tokens[ones]])
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, documents.schema) as writer:
        writer.write_batch(documents)
    directory = json.dumps({"tokens": len(tokens), "planes": planes, "documents": put(sink.getvalue().to_pybytes())}).encode()
    out.write(directory + len(directory).to_bytes(8, "little") + MAGIC)
    return at + len(directory) + 16


class TokenFile:
    """A written shard.  Places count from 0 at its first document."""

    def __init__(self, file: pa.NativeFile):
        self.file = file
        size = file.size()
        tail = file.read_at(16, size - 16)
        if tail[8:] != MAGIC:
            raise ValueError("this is no token file, or it is cut off")
        length = int.from_bytes(tail[:8], "little")
        directory = json.loads(file.read_at(length, size - 16 - length))
        self.planes, self.n, self._documents = directory["planes"], directory["tokens"], directory["documents"]
        self._ranks = lru_cache(4 * len(self.planes) + 1)(self._count_chunk)

    def documents(self) -> pa.Table:
        """``key`` and ``length`` (ids) of the documents in their order."""
        return pa.ipc.open_stream(self._read(*self._documents)).read_all()

    def _read(self, start: int, length: int, unpacked: int) -> bytes:
        return pa.decompress(self.file.read_at(length, start), unpacked, "zstd", asbytes=True)

    def _bits(self, plane: int, chunk: int) -> np.ndarray:
        bits = np.unpackbits(np.frombuffer(self._read(*self.planes[plane]["chunks"][chunk]), np.uint8))
        return bits[: min(CHUNK, self.n - chunk * CHUNK)]

    def _count_chunk(self, plane: int, chunk: int) -> np.ndarray:
        """Ones before each place of a chunk and before its end."""
        return np.concatenate([[0], np.cumsum(self._bits(plane, chunk), dtype=np.int32)])

    def rank(self, plane: int, places: np.ndarray) -> np.ndarray:
        """Ones of a plane before each place."""
        chunks = np.minimum(places // CHUNK, len(self.planes[plane]["chunks"]) - 1)
        out = np.array(self.planes[plane]["ones"])[chunks]
        for chunk in np.unique(chunks):
            here = chunks == chunk
            out[here] += self._ranks(plane, int(chunk))[places[here] - chunk * CHUNK]
        return out

    def select(self, plane: int, bit: int, numbers: np.ndarray) -> np.ndarray:
        """Places of a plane's ones (or zeros) with these numbers, counted from 0."""
        ones = np.array(self.planes[plane]["ones"])
        before = ones if bit else np.minimum(np.arange(len(ones)) * CHUNK, self.n) - ones
        chunks = np.searchsorted(before, numbers, "right") - 1
        out = np.empty(len(numbers), np.int64)
        for chunk in np.unique(chunks):
            here = chunks == chunk
            ranks = self._ranks(plane, int(chunk))
            ranks = ranks if bit else np.arange(len(ranks)) - ranks
            out[here] = chunk * CHUNK + np.searchsorted(ranks, numbers[here] - before[chunk], "right") - 1
        return out

    def at(self, places: np.ndarray) -> np.ndarray:
        """The ids at these places."""
        places, out = np.array(places, np.int64), np.zeros(len(places), np.uint32)
        for plane, about in enumerate(self.planes):
            before = self.rank(plane, places)
            one = self.rank(plane, places + 1) > before
            out = out << np.uint32(1) | one
            places = np.where(one, about["zeros"] + before, places - before)
        return out

    def _span(self, token: int, start: int, end: int) -> np.ndarray:
        """Where the id's occurrences in [start, end) stand below the last plane: their first place and their end."""
        span = np.array([start, end])
        if token >> len(self.planes):
            return np.zeros(2, np.int64)
        for plane, about in enumerate(self.planes):
            before = self.rank(plane, span)
            span = about["zeros"] + before if token >> (len(self.planes) - 1 - plane) & 1 else span - before
        return span

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """How often the id occurs in [start, end)."""
        first, last = self._span(token, start, self.n if end is None else end)
        return int(last - first)

    def places(self, token: int, start: int = 0, end: int | None = None) -> np.ndarray:
        """Where the id occurs in [start, end), rising."""
        places = np.arange(*self._span(token, start, self.n if end is None else end))
        for plane in reversed(range(len(self.planes))):
            bit = token >> (len(self.planes) - 1 - plane) & 1
            places = self.select(plane, bit, places - self.planes[plane]["zeros"] if bit else places)
        return places

    def all(self) -> np.ndarray:
        """All ids in order; reads each plane once, from the last to the first."""
        tokens = np.zeros(self.n, np.uint32)
        for digit, plane in enumerate(reversed(range(len(self.planes)))):
            ones = np.concatenate([self._bits(plane, c) for c in range(len(self.planes[plane]["chunks"]))]).astype(bool)
            zeros, dealt = self.planes[plane]["zeros"], tokens
            tokens = np.empty_like(dealt)
            tokens[~ones], tokens[ones] = dealt[:zeros], dealt[zeros:] | np.uint32(1 << digit)
        return tokens


def write_token_files(docs: DataFrame, folder: str, tokenizer: str | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenises all texts and writes them to files in ``folder``, in rising order of ``key``.

    Returns the catalogue: per file its name, the number of the task that wrote
    it, the ids that this task had written ``before``, its ``tokens`` and
    ``bytes``.  Each text's ids are followed by ``END``; a null or empty text is
    ``END`` alone.  Rows without a key come first, and rows that share one are
    documents of their own.  An empty table gives no file.  ``tokenizer`` is a
    tokenizer file, by default ``word_bpe_49k.json`` in the folder that the
    environment variable TOKENIZER_DIR names.  A task that is run again writes
    files of its own; the catalogue names only those of the attempts that counted.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    vocabulary = spark.sparkContext.broadcast(open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), "rb").read())

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = FileSystem.from_uri(folder)
        words, keys, ids, waiting, before = None, [], [], 0, 0

        def write() -> pa.RecordBatch:
            name = f"{uuid.uuid4().hex}.tokens"
            lengths = pa.array([len(i) for i in ids], pa.int64())
            with files.open_output_stream(f"{path}/{name}", compression=None) as out:
                size = write_tokens(out, np.concatenate(ids), pa.RecordBatch.from_arrays([pa.array(keys, kind), lengths], ["key", "length"]))
            return pa.RecordBatch.from_pylist([{"file": name, "task": TaskContext.get().partitionId(), "before": before, "tokens": waiting, "bytes": size}])

        for batch in batches:
            kind = batch.schema.types[0]
            words = words or known_words(vocabulary.value)
            for name, content in zip(*batch.columns, strict=True):
                keys.append(name.as_py())
                ids.append(words.ids(content.as_py()))
                waiting += len(ids[-1])
                if waiting >= SHARD_TOKENS:
                    yield write()
                    keys, ids, waiting, before = [], [], 0, before + waiting
        if keys:
            yield write()

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    # Keys that many rows share are dealt out by their texts.
    order = ("key", F.xxhash64("text"))
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.mapInArrow(written, "file string, task long, before long, tokens long, bytes long").write.mode("overwrite").parquet(f"{folder}/catalogue")
    return spark.read.parquet(f"{folder}/catalogue")


def read_token_files(spark: SparkSession, folder: str, kind: str = "long") -> DataFrame:
    """All documents of the files in ``folder``: ``key`` (of type ``kind``), ``start`` (ids of all documents before it) and ``ids``, 4 bytes each."""
    prepare_workers(spark)
    catalogue = spark.read.parquet(f"{folder}/catalogue")
    by_task = sorted(tuple(r) for r in catalogue.groupBy("task").agg(F.sum("tokens"), F.sum("bytes")).collect())
    first = dict(zip([task for task, *_ in by_task], np.cumsum([0, *(n for _, n, _ in by_task)]).tolist(), strict=False))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = FileSystem.from_uri(folder)
        for batch in batches:
            for name, task, before in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                with files.open_input_file(f"{path}/{name}") as source:
                    shard = TokenFile(source)
                    documents, tokens = shard.documents(), shard.all().astype("<u4")
                ends = np.cumsum(documents["length"].to_numpy())
                starts = ends - documents["length"].to_numpy()
                stored = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(np.append(0, ends) * 4), pa.py_buffer(tokens)])
                keys = documents["key"].combine_chunks()
                for i in range(0, len(ends), 1000):
                    yield pa.RecordBatch.from_arrays([keys.slice(i, 1000), pa.array(first[task] + before + starts[i : i + 1000]), stored.slice(i, 1000).cast(pa.binary())], ["key", "start", "ids"])

    tasks = 1 + sum(size for *_, size in by_task) // TASK_BYTES
    dealt = catalogue.select("file", "task", "before").repartitionByRange(max(tasks, len(by_task)), "task", "before")
    return dealt.mapInArrow(read, f"key {kind}, start long, ids binary")
