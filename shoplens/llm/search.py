"""Ranks all documents for many queries at once, with BM25-like scores in whole numbers.

One pass over the texts keeps, of each document, the terms that occur in
queries.  A second pass over these postings computes each term's part of the
score once per document.  Queries that share terms share sums: term sets that
several queries contain are added up once, and each query's score is put
together from such sums (see :class:`SharedSums`).
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm import text as T
from shoplens.llm.workers import prepare_workers
from shoplens.session import work_dir

TOP = 50
#: Queries that are evaluated together have so many terms at most (or are one longer query); all documents' postings are read once for each such block.
BLOCK_TERMS = 1 << 14
#: Documents whose sums are held at once.
DOCS_AT_ONCE = 256
#: Pairs are looked for between a query's term and so many that fewer queries have, so that long queries stay cheap to plan.
NEIGHBOURS = 32


def term_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms of the texts in order, and where each text's terms start and the last ones end.

    Terms are runs of ASCII letters, digits and characters beyond ASCII; only A-Z are lower-cased.
    """
    data, offsets = T.buffer_of(texts)
    data = np.frombuffer(T.ALNUM, np.uint8)[data]
    starts, ends, edges = T.runs(data != 32, offsets)
    return T.hashes(data, starts, ends), edges


class SharedSums:
    """A plan that adds up term sets shared by several queries only once.

    ``queries`` are sets of term numbers below ``terms``.  Sums are numbered on
    from the terms; sum ``terms + i`` adds the two earlier numbers
    ``pairs[i]``.  Terms that occur in exactly the same queries come first, then
    again and again the pairs that most queries still contain.  ``parts`` are the
    numbers whose sum is a query's.
    """

    def __init__(self, queries: list[set[int]], terms: int):
        self.terms, self.pairs, self.levels = terms, [], []
        parts = [set(q) for q in queries]
        users: dict[int, set[int]] = {}
        for query, numbers in enumerate(parts):
            for number in numbers:
                users.setdefault(number, set()).add(query)
        while chosen := self._shared_pairs(parts, users):
            self.levels.append(len(self.pairs))
            for a, b in chosen:
                both = users[a] & users[b]
                new = terms + len(self.pairs)
                self.pairs.append((a, b))
                users[new] = both
                for number in (a, b):
                    users[number] = users[number] - both
                for query in both:
                    parts[query] -= {a, b}
                    parts[query].add(new)
        self.levels.append(len(self.pairs))
        self.parts = [sorted(p) for p in parts]

    @staticmethod
    def _shared_pairs(parts: list[set[int]], users: dict[int, set[int]]) -> list[tuple[int, int]]:
        """Disjoint pairs of numbers that at least two queries contain, those of most queries first."""
        groups: dict[frozenset[int], list[int]] = {}
        for number, queries in users.items():
            if len(queries) > 1:
                groups.setdefault(frozenset(queries), []).append(number)
        alike = [(g[i], g[i + 1]) for g in groups.values() for i in range(0, len(g) - 1, 2)]
        if alike:
            return alike
        counts: Counter = Counter()
        for numbers in parts:
            shared = sorted((n for n in numbers if len(users[n]) > 1), key=lambda n: (-len(users[n]), n))
            counts.update((a, b) for i, a in enumerate(shared) for b in shared[i + 1 : i + 1 + NEIGHBOURS])
        taken: set[int] = set()
        chosen = []
        for (a, b), n in sorted(counts.items(), key=lambda c: (-c[1], c[0])):
            if n < 2:
                break
            if a not in taken and b not in taken:
                taken |= {a, b}
                chosen.append((a, b))
        return chosen

    def evaluate(self, values: np.ndarray) -> np.ndarray:
        """The queries' sums (rows) of term values (rows) for several documents (columns)."""
        sums = np.empty((self.terms + len(self.pairs), values.shape[1]), values.dtype)
        sums[: self.terms] = values
        pairs = np.array(self.pairs, int).reshape(-1, 2)
        for start, end in zip(self.levels, self.levels[1:], strict=False):
            np.add(sums[pairs[start:end, 0]], sums[pairs[start:end, 1]], out=sums[self.terms + start : self.terms + end])
        return np.stack([sums[p].sum(0) for p in self.parts]) if self.parts else sums[:0]


@dataclass
class Block:
    """Queries with their terms' hashes (rising) and weights, and the plan of their sums."""

    queries: list
    terms: np.ndarray
    weights: np.ndarray
    plan: SharedSums


def query_blocks(items: DataFrame, item: str, text: str) -> Iterator[list[tuple]]:
    """Queries as (id, hashes of their distinct terms) in lists of at most ``BLOCK_TERMS`` terms; those without a term are left out."""
    block, size = [], 0
    for row in items.select(F.col(item), F.col(text)).toLocalIterator():
        terms = np.unique(term_hashes(pa.array([row[1]], pa.string()))[0])
        if block and size + len(terms) > BLOCK_TERMS:
            yield block
            block, size = [], 0
        if len(terms):
            block.append((row[0], terms))
            size += len(terms)
    if block:
        yield block


def postings(docs: DataFrame, terms: np.ndarray, key: str, text: str) -> DataFrame:
    """``key``, ``n_terms``, and the places in ``terms`` with their ``counts``, of every document with a term."""
    known = docs.sparkSession.sparkContext.broadcast(terms)
    kind = docs.schema[key].dataType.simpleString()

    def posted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = known.value
        for whole in batches:
            for batch in T.slices(whole, 1):
                found, edges = term_hashes(batch.column(1))
                lengths = np.diff(edges)
                place = np.minimum(np.searchsorted(wanted, found), len(wanted) - 1)
                hit = wanted[place] == found
                doc = np.repeat(np.arange(len(lengths)), lengths)[hit]
                pairs, counts = np.unique(doc * len(wanted) + place[hit], return_counts=True)
                ends = np.searchsorted(pairs, np.arange(len(lengths) + 1) * len(wanted)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(pa.array(ends), pa.array(v, pa.int32())) for v in (pairs % len(wanted), counts)]
                rows = pa.RecordBatch.from_arrays([batch.column(0), pa.array(lengths, pa.int64()), *lists], ["key", "n_terms", "terms", "counts"])
                yield rows.filter(pa.array(lengths > 0))

    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return texts.mapInArrow(posted, f"key {kind}, n_terms long, terms array<int>, counts array<int>")


def _ranked(posted: DataFrame, block: Block, documents: int, length: int, top: int) -> DataFrame:
    """Each task's best documents of its own postings: ``query``, ``key``, ``score``."""
    spark = posted.sparkSession
    shared = spark.sparkContext.broadcast(block)
    kind = posted.schema["key"].dataType.simpleString()

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = shared.value
        least = np.zeros(len(block.queries), np.int64)
        held: pa.Table | None = None
        waiting: list[pa.RecordBatch] = []

        def cut() -> pa.Table:
            """The best of all rows so far; their last scores become the least useful ones."""
            rows = pa.Table.from_batches(waiting) if held is None else pa.concat_tables([held, pa.Table.from_batches(waiting, held.schema)])
            order = [("query", "ascending"), ("score", "descending"), ("key", "ascending")]
            rows = rows.take(pc.sort_indices(rows, sort_keys=order, null_placement="at_start"))
            query = rows["query"].to_numpy()
            rank = np.arange(len(query)) - np.searchsorted(query, query)
            last = rank == top - 1
            least[query[last]] = rows["score"].to_numpy()[last]
            return rows.filter(pa.array(rank < top))

        for whole in batches:
            for start in range(0, whole.num_rows, DOCS_AT_ONCE):
                batch = whole.slice(start, DOCS_AT_ONCE)
                terms, counts = (batch.column(c) for c in (2, 3))
                m = 50 + 50 * batch.column(1).to_numpy() * documents // length
                doc = np.repeat(np.arange(batch.num_rows), np.diff(terms.offsets.to_numpy()))
                term, tf = terms.flatten().to_numpy(), counts.flatten().to_numpy().astype(np.int64)
                values = np.zeros((len(block.terms), batch.num_rows), np.int64)
                values[term, doc] = block.weights[term] * (1_000_000_000 * tf // (1000 * tf + 20 * m[doc]))
                scores = block.plan.evaluate(values)
                query, found = np.nonzero((scores > 0) & (scores >= least[:, None]))
                if len(query):
                    waiting.append(pa.RecordBatch.from_arrays([pa.array(query, pa.int32()), batch.column(0).take(pa.array(found)), pa.array(scores[query, found])], ["query", "key", "score"]))
                if sum(map(len, waiting)) > 4 * top * len(least):
                    held, waiting = cut(), []
        if waiting:
            held = cut()
        if held is not None:
            yield from held.to_batches()

    return posted.mapInArrow(best, f"query int, key {kind}, score long")


def rank_documents(docs: DataFrame, items: DataFrame, top: int = TOP, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """The ``top`` highest-scoring documents for each item's text: ``item``, ``rank``, ``key``, ``score``.

    A term's weight is ``floor(1000 * ln((2 * N + 2) / (2 * df + 1)))``, where N
    counts the documents with a term and df those with this one.  A document's
    score sums, over the query's distinct terms, the weight times
    ``10**9 * tf / (1000 * tf + 20 * m)`` in whole numbers, where m is 50 plus
    50 times the document's length over the mean length.  Equal scores rank by
    key.

    Null and empty texts have no terms; such documents aren't counted, and such
    items have no result.  Rows that are repeated, in either table, count and
    rank as rows of their own; documents without a key come before others of
    equal score.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    folder = work_dir(spark, "search")
    kind, item_kind = docs.schema[key].dataType.simpleString(), items.schema[item].dataType.simpleString()
    found = spark.createDataFrame([], f"item {item_kind}, rank int, key {kind}, score long")
    for number, queries in enumerate(query_blocks(items, item, item_text)):
        terms = np.unique(np.concatenate([t for _, t in queries]))
        postings(docs, terms, key, text).write.mode("overwrite").parquet(f"{folder}/postings-{number}")
        posted = spark.read.parquet(f"{folder}/postings-{number}")
        documents, length = posted.agg(F.count("*"), F.sum("n_terms")).first()
        df = np.zeros(len(terms), np.int64)
        for term, count in posted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            df[term] = count
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(n) + 1))) for n in df], np.int64)
        plan = SharedSums([set(np.searchsorted(terms, t).tolist()) for _, t in queries], len(terms))
        best = _ranked(posted, Block([q for q, _ in queries], terms, weights, plan), documents, length or 1, top)
        order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_first("key"))
        best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        names = spark.createDataFrame([(i, q) for i, (q, _) in enumerate(queries)], f"query int, item {item_kind}")
        best.join(F.broadcast(names), "query").select("item", "rank", "key", "score").write.mode("overwrite").parquet(f"{folder}/ranks-{number}")
        found = found.unionByName(spark.read.parquet(f"{folder}/ranks-{number}"))
    return found.withColumnsRenamed({"item": item, "key": key})
