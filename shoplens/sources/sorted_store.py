"""Keyed stores laid out by key, so that a lookup reads only the files that can hold its keys.

A sorted store is a folder with the ``rows``, in folders ``part=N`` of
ascending key ranges, and a small table ``ranges`` of each part's first key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.sources.stores import write_table


def write_sorted(store: DataFrame, path: str, parts: int) -> None:
    """Write ``store`` in up to ``parts`` ranges of ``row_key``, about equal in rows; all rows of a key share a range."""
    ranged = store.repartitionByRange(parts, "row_key").sortWithinPartitions("row_key")
    write_table(ranged.withColumn("part", F.spark_partition_id()), f"{path}/rows", ("part",))
    rows = store.sparkSession.read.schema("row_key string, part int").parquet(f"{path}/rows")
    write_table(rows.groupBy("part").agg(F.min("row_key").alias("first")).coalesce(1), f"{path}/ranges")


def _place(key: Column, firsts: list[str]) -> Column:
    """Position of the last of the ascending ``firsts`` that is not above ``key``, else 0, by binary search."""
    bounds = F.array(*[F.lit(f) for f in firsts])
    steps = F.array(*[F.lit(1 << n) for n in reversed(range(len(firsts).bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(bounds, at + step) <= key, at + step).otherwise(at))


def rows_near(spark: SparkSession, path: str, keys: DataFrame, schema: str = "row_key string, cells map<string,string>") -> DataFrame:
    """The rows of all parts that can hold one of the ``keys`` (``row_key``); other parts are not read.

    Join or look up in the result as in the whole store.  The driver gets one
    short row for each part, never keys.
    """
    ranges = sorted((r.first, r.part) for r in spark.read.parquet(f"{path}/ranges").where("first IS NOT NULL").collect())
    wanted = []
    if ranges:
        places = keys.where("row_key IS NOT NULL").select(_place(F.col("row_key"), [first for first, _ in ranges]).alias("place")).distinct()
        wanted = sorted(ranges[r.place][1] for r in places.collect())
    return spark.read.schema(f"{schema}, part int").parquet(f"{path}/rows").where(F.col("part").isin(wanted)).drop("part")
