"""Keyed-store operations: scans, lookups, upserts and deletes as joins.

A keyed store is a table of ``row_key string, cells map<string,string>``,
sparse rows of named text cells.  Per-row get/put/delete calls become
set-at-a-time joins between the store and a DataFrame of keys or puts, so a
run touches each store partition once instead of once per event.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def empty_cells():
    """An empty ``map<string,string>``."""
    return F.create_map().cast("map<string,string>")


def scan_json(store: DataFrame) -> DataFrame:
    """Each row as its key and a JSON object of its cells (``{}`` for no cells)."""
    return store.select("row_key", F.to_json(F.coalesce(F.col("cells"), empty_cells())).alias("json"))


def range_scan(store: DataFrame, start: str = "", stop: str = "") -> DataFrame:
    """Rows with ``start <= row_key < stop`` in UTF-8 byte order; an empty bound is open.

    String comparison in Spark is binary, so the bounds push down to the
    Parquet reader as min/max filters.
    """
    cond = F.lit(True)
    if start:
        cond = cond & (F.col("row_key") >= F.lit(start))
    if stop:
        cond = cond & (F.col("row_key") < F.lit(stop))
    return store.where(cond)


def get_cell(store: DataFrame, keys: DataFrame, cell: str) -> DataFrame:
    """One cell per key; ``''`` when the row or the cell is missing."""
    found = store.select("row_key", F.col("cells")[cell].alias("value"))
    return keys.select("row_key").join(found, "row_key", "left").select(
        "row_key", F.coalesce(F.col("value"), F.lit("")).alias("value")
    )


def get_cells(store: DataFrame, keys: DataFrame, cells: Iterable[str]) -> DataFrame:
    """The named cells per key, leaving out missing and empty ones (an empty map if none)."""
    names = F.array(*[F.lit(c) for c in cells])
    kept = store.select(
        "row_key",
        F.map_filter("cells", lambda k, v: F.array_contains(names, k) & v.isNotNull() & (v != "")).alias("found"),
    )
    return keys.select("row_key").join(kept, "row_key", "left").select(
        "row_key", F.coalesce(F.col("found"), empty_cells()).alias("cells")
    )


def put_cells(store: DataFrame, puts: DataFrame) -> DataFrame:
    """Upsert cells: ``puts`` (row_key, cells) replace or add those cells, others are kept.

    A key new to the store gets a row holding just the put cells.
    """
    old = store.select("row_key", F.col("cells").alias("_old"))
    new = puts.select("row_key", F.col("cells").alias("_new"))
    merged = old.join(new, "row_key", "full")
    old_cells = F.coalesce(F.col("_old"), empty_cells())
    new_cells = F.coalesce(F.col("_new"), empty_cells())
    kept = F.map_filter(old_cells, lambda k, v: ~F.array_contains(F.map_keys(new_cells), k))
    return merged.select("row_key", F.map_concat(kept, new_cells).alias("cells"))


def put_cell(store: DataFrame, puts: DataFrame, cell: str) -> DataFrame:
    """Upsert one named cell: ``puts`` has ``row_key`` and ``value``."""
    return put_cells(store, puts.select("row_key", F.create_map(F.lit(cell), F.col("value")).alias("cells")))


def delete_rows(store: DataFrame, keys: DataFrame) -> DataFrame:
    """The store without the rows whose key is listed; unknown keys change nothing."""
    return store.join(keys.select("row_key"), "row_key", "left_anti")
