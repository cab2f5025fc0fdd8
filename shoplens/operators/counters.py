"""Report stores: stored counters plus a run's deltas.

The click reports accumulate: a run's totals are added to the counters that
earlier runs left in the store, a missing, empty or unreadable counter
counting as 0.  The order reports overwrite: a produced key replaces the
stored row, other keys are kept.  Both are one join between the store and the
run's (already aggregated, so small) results.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.text import integer_or_zero, row_key

# Store name -> (report measure, stored cell name) of the accumulating click stores.
CLICK_STORES = {
    "channel": (("visits", "visited"),),
    "channel_pvuv": (("pv", "pv"), ("uv", "uv")),
    "channel_freshness": (("new_count", "newCount"), ("old_count", "oldCount")),
    "channel_area": (("pv", "pv"), ("uv", "uv"), ("new_count", "newCount"), ("old_count", "oldCount")),
    "channel_network": (("pv", "pv"), ("uv", "uv"), ("new_count", "newCount"), ("old_count", "oldCount")),
    "channel_browser": (("pv", "pv"), ("uv", "uv"), ("new_count", "newCount"), ("old_count", "oldCount")),
}
ALL_MEASURES = ("visits", "pv", "uv", "new_count", "old_count")


def store_rows(counters: DataFrame, store: str) -> DataFrame:
    """One store's rows out of a table holding several (``table_name, row_key, cells``)."""
    return counters.where(F.col("table_name") == F.lit(store)).select("row_key", "cells")


def add_to_store(stored: DataFrame, deltas: DataFrame, measures: tuple) -> DataFrame:
    """Stored counters plus deltas, one row per key in either.

    ``deltas`` has ``row_key`` and one column per measure; ``measures`` pairs
    each measure with its stored cell name.  Result: ``row_key``, the stored
    ``cells`` (null for a new key), the delta row's other columns, and each
    measure as stored + delta.
    """
    names = [m for m, _ in measures]
    old = stored.select("row_key", "cells", *[
        integer_or_zero(F.col("cells")[cell]).alias(f"_stored_{m}") for m, cell in measures
    ])
    new = deltas.select("row_key", *[c for c in deltas.columns if c != "row_key" and c not in names],
                        *[F.col(m).alias(f"_delta_{m}") for m in names])
    joined = old.join(new, "row_key", "full")
    totals = {m: F.coalesce(F.col(f"_stored_{m}"), F.lit(0)) + F.coalesce(F.col(f"_delta_{m}"), F.lit(0))
              for m in names}
    return joined.withColumns({m: v.cast("bigint") for m, v in totals.items()}).drop(
        *[f"_stored_{m}" for m in names], *[f"_delta_{m}" for m in names]
    )


def keyed_deltas(report: DataFrame, key_parts: tuple[str, ...]) -> DataFrame:
    """A report with its store row key: the key parts joined by ':'."""
    return report.withColumn("row_key", row_key(*[F.col(c) for c in key_parts]))


def overwrite_store(stored: DataFrame, produced: DataFrame) -> DataFrame:
    """Produced rows (``table_name, row_key, cells``) replace stored rows with the same key; other stored rows stay."""
    columns = ("table_name", "row_key", "cells")
    kept = stored.join(produced.select("table_name", "row_key"), ["table_name", "row_key"], "left_anti")
    return kept.select(*columns).unionByName(produced.select(*columns))


def decimal_text(amount: Column) -> Column:
    """Plain decimal text with two decimals, e.g. ``-12.50``."""
    return amount.cast("decimal(18,2)").cast("string")


# Report measure -> stored cell name, shared by all click stores.
CELL_NAMES = (("visits", "visited"), ("pv", "pv"), ("uv", "uv"), ("new_count", "newCount"), ("old_count", "oldCount"))


def accumulate_stores(counters: DataFrame, deltas: DataFrame) -> DataFrame:
    """All click stores after adding a run's deltas, in one join on (store, row_key).

    ``deltas`` is :func:`shoplens.operators.reports.store_deltas`.  Each
    measure a store keeps is stored cell (missing, empty or unreadable = 0)
    plus delta; the others stay null.  Cells keep everything stored, take the
    naming cells for new rows, and get the new counter texts.
    """
    stored = counters.where(F.col("table_name").isin(list(CLICK_STORES))).select(
        F.col("table_name").alias("store"), "row_key", "cells")
    joined = stored.join(deltas.withColumnsRenamed({m: f"_d_{m}" for m, _ in CELL_NAMES}), ["store", "row_key"], "full")
    totals = {}
    for measure, cell in CELL_NAMES:
        owners = [s for s, ms in CLICK_STORES.items() if measure in {m for m, _ in ms}]
        total = integer_or_zero(F.col("cells")[cell]) + F.coalesce(F.col(f"_d_{measure}"), F.lit(0))
        totals[measure] = F.when(F.col("store").isin(owners), total.cast("bigint"))
    joined = joined.withColumns(totals)
    counter_cells = F.map_from_entries(F.filter(
        F.array(*[F.struct(F.lit(cell).alias("k"), F.col(m).cast("string").alias("v")) for m, cell in CELL_NAMES]),
        lambda e: e["v"].isNotNull()))
    # Names are compared one by one: Spark builds a map that is looked up in here again for every stored cell.
    replaced = [(cell, F.col(m).isNotNull()) for m, cell in CELL_NAMES]
    stored_cells = F.map_filter("cells", lambda k, v: ~reduce(or_, [(k == cell) & counted for cell, counted in replaced]))
    kept = F.coalesce(stored_cells, F.col("labels"))
    return joined.select("store", "row_key", *[m for m, _ in CELL_NAMES],
                         F.map_concat(kept, counter_cells).alias("cells"))
