"""Near-duplicate documents by bottom-k sketches of their word shingles.

One hash function orders all shingles; a document's sketch is the ``SKETCH``
smallest hashes of its set.

1. Documents with equal sets form a class; its smallest id stands for it.
2. The sketch's ``LISTED`` smallest values go into inverted lists.  Within a
   list, documents are ordered by a second value drawn from the sketch, and
   neighbours that agree on it become candidates: a list of any length gives
   at most one pair for each entry.  Where many documents hold one passage,
   many agree; three further values order them, so that near copies stand side
   by side.  Each value is listed with two such orders, and with four in small
   sets, which have few values to list.
3. The sketch of the union estimates each pair's similarity; unlikely pairs go.
4. Candidates that hang together form a neighbourhood.  A large one, such as
   texts that hold one long passage, is split first: sets at the threshold
   share one of the rarest quarter of their shingles, so only documents that
   hang together by those stay in one group.
5. The full sets of all members of a group are compared, and documents at or
   above the threshold are linked.  Groups that are still large, which are
   mostly near copies of one text, are compared block against block.

Two documents at the threshold miss each other in all lists with a probability
of about 1e-5, and less the more alike they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.graph import components, roots
from shoplens.llm.text import IS_SPACE, LOWER, buffer_of, hashes, mixed, per_text, runs, slices
from shoplens.llm.workers import prepare_workers
from shoplens.session import work_dir

SHINGLE = 5
#: Linked from 75 of 100 on: size of the intersection against that of the union.
PERCENT = 75
SKETCH, LISTED = 64, 16
#: Second values drawn for each listed value, and for those of sets that have fewer than ``LISTED``.
DRAWS, SMALL_DRAWS = 2, 4
#: Pairs estimated below this are no candidates; at a similarity of 0.75 the estimate's deviation is 0.054.
LEAST_ESTIMATE = 0.5
#: Documents in a block of a large group; neighbourhoods of more are split by rare shingles.
BLOCK = 250
#: Slots of the table of shingle counts that orders shingles by rarity: 8 MB however many there are.
SLOTS = 1 << 20

_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)
_STEP = np.uint64(0xD6E8FEB86659FD93)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct shingles, ascending, and where each text's begin.

    A text of fewer than ``SHINGLE`` words has its whole sequence as one; a
    text without words has none.
    """
    data, offsets = buffer_of(texts)
    data = LOWER[data]
    starts, ends, edges = runs(~IS_SPACE[data], offsets)
    words, count = hashes(data, starts, ends), np.diff(edges)
    text = np.repeat(np.arange(len(texts)), count)
    left = edges[1:][text] - np.arange(len(words))
    first = np.flatnonzero((left >= SHINGLE) | (left == count[text]))
    shingles = np.zeros(len(first), np.uint64)
    for k in range(SHINGLE):
        inside = left[first] > k
        shingles = np.where(inside, shingles * _STEP + words[np.minimum(first + k, len(words) - 1)], shingles) if len(words) else shingles
    shingles = mixed(shingles + np.minimum(left[first], SHINGLE).astype(np.uint64))
    order = np.lexsort((shingles, text[first]))
    shingles, text = shingles[order], text[first][order]
    new = np.ones(len(order), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (text[1:] != text[:-1])
    return shingles[new], np.searchsorted(text[new], np.arange(len(texts) + 1))


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, 1):
            values, edges = shingle_sets(part.column(1))
            n = np.diff(edges)
            sums = [per_text(mixed(values ^ np.uint64(salt)).view(np.int64), edges) for salt in (1, 2)]
            sketch = [values[s : s + min(k, SKETCH)].tobytes() for s, k in zip(edges, n, strict=False)]
            yield pa.RecordBatch.from_arrays([part.column(0).cast(pa.int64()), pa.array(n, pa.int64()), pa.array(sums[0]), pa.array(sums[1]), pa.array(sketch, pa.binary())], ["id", "n", "sum1", "sum2", "sketch"])


def _matrix(sketches: pa.Array) -> np.ndarray:
    """Sketches as rows of equal length, filled up with the largest value."""
    data, offsets = buffer_of(sketches)
    values, lengths = data.copy().view(np.uint64), np.diff(offsets) // 8
    out = np.full((len(sketches), SKETCH), _NONE)
    out[np.arange(SKETCH) < lengths[:, None]] = values
    return out


def _drawn(sketch: np.ndarray, value: np.ndarray, draw: int) -> np.ndarray:
    """A value drawn from each sketch without its listed one; similar sketches mostly give the same."""
    others = mixed(sketch ^ ((value + np.uint64(draw)) * _STEP)[:, None])
    others[(sketch == _NONE) | (sketch == value[:, None])] = _NONE
    return others.min(axis=1)


def _list(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sketch, ids = _matrix(batch.column(1)), np.asarray(batch.column(0))
        small = sketch[:, LISTED - 1] == _NONE
        for draw in range(SMALL_DRAWS):
            if draw == DRAWS:
                sketch, ids = sketch[small], ids[small]
            for k in range(LISTED):
                real = sketch[:, k] != _NONE
                value = sketch[real, k]
                second, *further = (_drawn(sketch[real], value, draw + SMALL_DRAWS * n) for n in range(4))
                place = np.zeros(len(value), np.uint64)
                for drawn in further:
                    place = place << np.uint64(21) | mixed(drawn) >> np.uint64(43)
                yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in (value, second, place, ids[real])], ["value", "second", "place", "id"])


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    last = np.zeros((4, 0), np.int64)
    for batch in batches:
        rows = np.concatenate([last, np.array([np.asarray(c) for c in batch.columns])], axis=1)
        same = (rows[0, 1:] == rows[0, :-1]) & (rows[1, 1:] == rows[1, :-1])
        last = rows[:, -1:]
        yield pa.RecordBatch.from_arrays([pa.array(rows[3, :-1][same]), pa.array(rows[3, 1:][same])], ["a", "b"])


def estimate(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Similarity of each pair of sets from the sketch of their union."""
    both = np.sort(np.concatenate([left, right], axis=1), axis=1)
    real = both != _NONE
    new = real.copy()
    new[:, 1:] &= both[:, 1:] != both[:, :-1]
    inside = np.cumsum(new, axis=1) <= SKETCH
    return (real & ~new & inside).sum(axis=1) / np.maximum(1, (new & inside).sum(axis=1))


def _likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        likely = estimate(_matrix(batch.column(2)), _matrix(batch.column(3))) >= LEAST_ESTIMATE
        yield batch.select([0, 1]).filter(pa.array(likely))


def _slots(values: np.ndarray) -> np.ndarray:
    return (values % np.uint64(SLOTS)).astype(np.int64)


def _count_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(SLOTS, np.int64)
    for batch in batches:
        for part in slices(batch, 0):
            np.add.at(counts, _slots(shingle_sets(part.column(0))[0]), 1)
    for used in np.array_split(np.flatnonzero(counts), 16):
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["slot", "n"])


def rarest(values: np.ndarray, edges: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rarest shingles of each set and the set of each: so many that two sets at the threshold share one."""
    sizes = np.diff(edges)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    order = np.lexsort((values, counts[_slots(values)], owner))
    needed = sizes - -(-PERCENT * sizes // 100) + 1
    first = np.arange(len(values)) - edges[owner] < needed[owner]
    return values[order][first], owner[first]


def split_by_rare_shingles(members: DataFrame) -> DataFrame:
    """``id`` and ``component`` of the groups, within each ``component`` of ``members`` (with ``id`` and ``text``), that share rare shingles.

    Documents that share none with another are left out.  The counts that say
    what is rare cover all members in a table of fixed size; where shingles
    fall into one slot, groups may be larger than needed, but none is cut.
    """
    spark = members.sparkSession
    slots = members.select("text").mapInArrow(_count_slots, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(SLOTS, np.int64)
    table[np.asarray(slots["slot"])] = np.asarray(slots["n"])
    counts = spark.sparkContext.broadcast(table)

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 2):
                values, owner = rarest(*shingle_sets(part.column(2)), counts.value)
                columns = [np.asarray(part.column(0))[owner], values.view(np.int64), np.zeros(len(owner), np.int64), np.asarray(part.column(1))[owner]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["component", "value", "place", "id"])

    listed = members.select("component", "id", "text").mapInArrow(rare, "component long, value long, place long, id long")
    listed = listed.repartitionByRange("component", "value").sortWithinPartitions("component", "value", "id")
    return _with_roots(components(listed.mapInArrow(_neighbours, "a long, b long")))


def _with_roots(hung: DataFrame) -> DataFrame:
    return hung.unionAll(hung.select(F.col("component").alias("id"), "component").distinct())


def linked(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """For each set, the first set of its component under links between similar sets."""
    n, sizes = len(edges) - 1, np.diff(edges)
    owner = np.repeat(np.arange(n), sizes)
    order = np.argsort(values, kind="stable")
    value, owner = values[order], owner[order]
    new = np.append(True, value[1:] != value[:-1])
    shared = ~(new & np.append(new[1:], True))
    owner, column = owner[shared], np.cumsum(new[shared]) - 1
    common = np.zeros((n, n), np.float32)
    for first in range(0, column[-1] + 1 if len(column) else 0, 2048):
        inside = slice(*np.searchsorted(column, [first, first + 2048]))
        has = np.zeros((n, min(2048, column[-1] + 1 - first)), np.float32)
        has[owner[inside], column[inside] - first] = 1
        common += has @ has.T
    a, b = np.nonzero(np.triu(100 * common.astype(np.int64) >= PERCENT * (sizes[:, None] + sizes - common), 1))
    return roots(a, b, n)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links in each run of rows with the same first three columns (neighbourhood and its two blocks)."""
    waiting: list[pa.RecordBatch] = []

    def links() -> pa.RecordBatch:
        rows = pa.Table.from_batches(waiting).combine_chunks()
        ids = np.asarray(rows["id"])
        root = linked(*shingle_sets(pa.concat_arrays(rows["text"].chunks)))
        moved = np.flatnonzero(root != np.arange(len(ids)))
        return pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(ids[root[moved]])], ["a", "b"])

    key = None
    for batch in batches:
        keys = np.array([np.asarray(c) for c in batch.columns[:3]]).T
        edges = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1), len(keys)]
        for start, end in zip(edges, edges[1:], strict=False):
            if end > start:
                if waiting and key != tuple(keys[start]):
                    yield links()
                    waiting = []
                key = tuple(keys[start])
                waiting.append(batch.slice(start, end - start))
    if waiting:
        yield links()


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key, ``n_shingles``, ``component_id`` and ``kept`` of every row.

    ``key`` holds whole numbers.  A component is all that links reach; its id is
    its smallest key, and ``kept`` marks that row.  Texts that are null or
    without words have no shingles and stand alone.  Repeated rows give
    repeated results.  A row without a key is kept if no row with a key has
    the same shingles.  Keys are taken to be unique but for repeated rows.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    folder = work_dir(spark, "near-duplicates")

    def kept(frame: DataFrame, name: str) -> DataFrame:
        frame.write.mode("overwrite").parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    sketched = kept(texts.mapInArrow(_sketch, "id long, n long, sum1 long, sum2 long, sketch binary"), "sketches")
    classes = kept(sketched.where("n > 0").groupBy("n", "sum1", "sum2").agg(F.min("id").alias("id")), "classes")
    single = kept(sketched.select("id", "sketch").join(classes.select("id"), "id", "left_semi").dropDuplicates(["id"]), "distinct")

    listed = kept(single.mapInArrow(_list, "value long, second long, place long, id long"), "lists")
    order = ["value", "second", "place", "id"]
    near = listed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_neighbours, "a long, b long")
    pairs = near.where("a != b").distinct()
    left, right = (single.select(F.col("id").alias(c), F.col("sketch").alias(f"sketch_{c}")) for c in "ab")
    likely = pairs.join(left, "a").join(right, "b").select("a", "b", "sketch_a", "sketch_b").mapInArrow(_likely, "a long, b long")
    hung = components(likely)

    members = kept(_with_roots(hung), "members")

    def sized(groups: DataFrame) -> DataFrame:
        large = groups.groupBy("component").count().where(F.col("count") > BLOCK).select("component", F.ceil(F.col("count") / BLOCK).alias("blocks"))
        return groups.join(large, "component", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1).cast("long")))

    groups = kept(sized(members), "neighbourhoods")
    wide = groups.where("blocks > 1")
    if not wide.isEmpty():
        wide = kept(texts.join(wide.select("id", "component"), "id"), "wide")
        split = kept(split_by_rare_shingles(wide), "split")
        groups = kept(groups.where("blocks = 1").unionByName(sized(split)), "groups")
    mine, other = F.pmod(F.xxhash64("id"), "blocks"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    compared = texts.join(groups, "id").select("component", "id", "text", mine.alias("mine"), other.alias("other"))
    compared = compared.select("component", F.least("mine", "other").alias("x"), F.greatest("mine", "other").alias("y"), "id", "text")
    links = compared.repartition("component", "x", "y").sortWithinPartitions("component", "x", "y").mapInArrow(_compare, "a long, b long")
    found = components(links)

    named = kept(classes.join(found, "id", "left").select("n", "sum1", "sum2", F.coalesce("component", "id").alias("component_id")), "named")
    result = sketched.select("id", "n", "sum1", "sum2").join(named, ["n", "sum1", "sum2"], "left")
    component = F.coalesce("component_id", "id")
    return result.select(F.col("id").alias(key), F.col("n").alias("n_shingles"), component.alias("component_id"), F.coalesce(F.col("id") == component, component.isNull()).alias("kept"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` but for near copies: of each component the row with the smallest ``doc_id`` stays, and rows without one.

    Of rows that are equal in every column one stays.
    """
    dropped = near_duplicates(docs).where("NOT kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns).distinct()
