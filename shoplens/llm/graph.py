"""Connected components of a graph of links between numbered rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.workers import prepare_workers
from shoplens.session import work_dir

#: Links that a task joins at a time: some 10 MB.
LINKS_AT_ONCE = 1 << 18


def roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For nodes 0 to n-1 joined by links a-b, the smallest node of each one's component."""
    root = np.arange(n)
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low != high
        a, b, low, high = a[apart], b[apart], low[apart], high[apart]
        np.minimum.at(root, high, low)
        while True:
            up = root[root]
            if (up == root).all():
                break
            root = up
    return root


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A task's links as stars around the smallest nodes: no more links than nodes, same components.

    ``LINKS_AT_ONCE`` are held at a time, however many there are.
    """
    waiting: list[pa.RecordBatch] = []

    def stars() -> pa.RecordBatch:
        a, b = (np.concatenate([np.asarray(batch.column(k)) for batch in waiting]) for k in (0, 1))
        nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
        root = roots(ends[: len(a)], ends[len(a) :], len(nodes))
        members = np.flatnonzero(root != np.arange(len(nodes)))
        return pa.RecordBatch.from_arrays([pa.array(nodes[members], pa.int64()), pa.array(nodes[root[members]], pa.int64())], ["u", "v"])

    for batch in batches:
        waiting.append(batch)
        if sum(b.num_rows for b in waiting) >= LINKS_AT_ONCE:
            yield stars()
            waiting = []
    if waiting:
        yield stars()


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (its smallest node) of every node that is not the smallest of its own.

    ``links`` has two long columns; repeated links and links of a node with
    itself change nothing.  In each round every node goes up to its smallest
    neighbour's smallest neighbour, and each other link moves up with its two
    ends, until only stars are left; that takes about as many rounds as the
    logarithm of the largest component.  Every step is written to the shared
    folder.  A round groups the links once, and aggregates come before joins,
    so a node with many links is split.
    """
    spark = links.sparkSession
    prepare_workers(spark)
    folder = work_dir(spark, "components")

    def kept(frame: DataFrame, name: str) -> DataFrame:
        frame.write.mode("overwrite").parquet(f"{folder}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{folder}/{name}")

    left, turn = kept(links.toDF("u", "v").mapInArrow(_forest, "u long, v long"), "links"), 0
    while True:
        turn += 1
        up = kept(left.groupBy("u").agg(F.min("v").alias("up")), f"{turn}-up")
        further = up.select(F.col("u").alias("v"), F.col("up").alias("further"))
        top = F.coalesce("further", "v")
        nodes = up.select("u", F.col("up").alias("v")).join(further, "v", "left").select("u", top.alias("v"), F.col("further").isNotNull().alias("moved"))
        others = left.select("u", "v").join(up, "u").where("v != up").join(further, "v", "left")
        others = others.select(F.greatest("up", top).alias("u"), F.least("up", top).alias("v"), F.lit(True).alias("moved")).where("u != v")
        left = kept(nodes.unionAll(others), f"{turn}-links")
        if not left.agg(F.bool_or("moved")).first()[0]:
            return left.select(F.col("u").alias("id"), F.col("v").alias("component"))
