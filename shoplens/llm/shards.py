"""Shards of near equal bytes by histogram sort.

Rows are ordered by a hash of the text and then of the key, so copies of a
text stand together.  Each round counts the exact bytes below candidate
boundaries, which are prefixes of that order, and looks further only inside
the prefixes that hold a wanted boundary.  With the boundaries known, every
row's shard follows from its own key, and one exchange deals the rows out with
their texts.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.session import work_dir

#: Characters of the order that each round resolves; the first 16 are the text's hash.
PREFIXES = (3, 6, 9, 12, 16, 19, 22, 25, 28, 32)
#: How far a boundary may be from its place, as a part of a shard's bytes. Between texts, the larger
#: part holds: a group of copies is cut only if it is larger than a tenth of a shard.
TOLERANCE, GROUP_TOLERANCE = 0.001, 0.05
SLOTS_PER_GROUP = 20_000


def _hex(value: Column) -> Column:
    return F.lpad(F.lower(F.hex(value)), 16, "0")


def find_boundaries(rows: DataFrame, shards: int) -> list[str]:
    """The smallest order value of each shard but the first; ``rows`` has ``place`` and ``size``."""
    total = rows.agg(F.sum("size")).first()[0] or 0
    share = total / shards
    open_, found = {k: ("", 0) for k in range(1, shards)}, {}
    for length in PREFIXES:
        if not open_ or not total:
            break
        asked = sorted({prefix for prefix, _ in open_.values()})
        inside = rows if asked == [""] else rows.where(F.substring("place", 1, len(asked[0])).isin(asked))
        counted = inside.groupBy(F.substring("place", 1, length).alias("prefix")).agg(F.sum("size").alias("bytes")).collect()
        within: dict[str, list] = {}
        for r in sorted(counted):
            within.setdefault(r["prefix"][: len(asked[0])], []).append((r["prefix"], r["bytes"]))
        slack = share * (GROUP_TOLERANCE if length == 16 else TOLERANCE)
        for k, (prefix, below) in list(open_.items()):
            wanted, parts = k * share, within[prefix]
            sums = [below, *accumulate((b for _, b in parts), initial=below)][1:]
            at = next((i for i in range(len(parts)) if sums[i + 1] >= wanted), len(parts) - 1)
            before, after = wanted - sums[at], sums[at + 1] - wanted
            if min(before, after) <= slack or length == PREFIXES[-1]:
                found[k] = parts[at][0] if before <= after else parts[at][0] + "~"  # "~" follows every digit
                del open_[k]
            else:
                open_[k] = (parts[at][0], sums[at])
    return [found.get(k, "") for k in range(1, shards)] if total else []


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text", overhead: int = 16) -> DataFrame:
    """All rows with their columns, dealt out by ``shard``, with their ``slot`` there, ``size`` (UTF-8 bytes and ``overhead``) and ``text_crc32``.

    ``slot`` numbers a shard's rows from 0 without gaps.  A null text counts
    as empty.  Rows repeated in full have the same shard and slots of their own.
    Columns that already have one of these names are replaced.
    """
    spark = docs.sparkSession
    content = F.coalesce(F.col(text), F.lit(""))
    size = (F.octet_length(content) + overhead).cast("long")
    place = F.concat(_hex(F.xxhash64(content)), _hex(F.xxhash64(F.col(key))))
    folder = work_dir(spark, "shard-sizes")
    docs.select(place.alias("place"), size.alias("size")).write.mode("overwrite").parquet(f"{folder}/rows")
    sizes = spark.read.parquet(f"{folder}/rows")
    shard = F.lit(0)
    for boundary in find_boundaries(sizes, shards):
        shard = shard + (F.col("place") >= boundary).cast("int")
    groups = max(1, sizes.count() // (shards * SLOTS_PER_GROUP))
    part = F.pmod(F.xxhash64("place", F.lit(1)), F.lit(groups))
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counted = sizes.groupBy(shard.alias("shard"), part.alias("part")).count()
    bases = counted.select("shard", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("base"))
    dealt = docs.select(F.struct("*").alias("row"), place.alias("place")).withColumns({"shard": shard, "part": part})
    numbered = dealt.withColumn("nth", F.row_number().over(Window.partitionBy("shard", "part").orderBy("place")) - 1)
    placed = numbered.join(F.broadcast(bases), ["shard", "part"])
    found = {"size": size, "text_crc32": F.crc32(content.cast("binary")), "shard": F.col("_shard"), "slot": F.col("_slot")}
    slot = (F.col("base") + F.col("nth")).cast("long")
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c not in found or c in (key, text)]
    return placed.select(*kept, F.col("shard").alias("_shard"), slot.alias("_slot")).withColumns(found).drop("_shard", "_slot")


def write_shards(docs: DataFrame, folder: str, shards: int, key: str = "doc_id", text: str = "text", overhead: int = 16) -> DataFrame:
    """Writes all rows as Parquet files to ``folder/shard=N``, in the order of their slots, and returns the written table."""
    placed = assign_shards(docs, shards, key, text, overhead)
    placed.sortWithinPartitions("shard", "slot").write.mode("overwrite").partitionBy("shard").parquet(folder)
    return docs.sparkSession.read.schema(placed.schema).parquet(folder)
