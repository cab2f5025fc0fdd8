"""Revenue kept current from changes to the order table.

State holds, for each order, the latest cells that its revenue depends on and
when it was last deleted.  A change to an order gives what it counted for until
then with sign -1 and what it counts for now with +1, so a micro-batch adds to
the totals that its orders touch, and to no others.  Positions in the database
log decide which cell is the latest, not the order of arrival.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState

from shoplens.operators import changes as CH
from shoplens.operators import orders as O
from shoplens.session import ship_package
from shoplens.sources.stores import compact_batches, read_batches, write_table

#: Cells that decide where and with how much an order counts.
CELLS = ("merchantId", "payMethod", "payAmount", "createTime")
REPORTS = {"merchant_id": "merchant", "pay_method": "payment"}
KEYS = ("report", "group_id", "grain", "period")
SCHEMA = f"report string, group_id string, grain string, period string, order_count bigint, amount {O.MONEY}"
REJECT_COLUMNS = ("topic_partition", "topic_offset", "value", "reason")

Cells = dict[str, tuple[list[int], str | None]]


def merge_cells(cells: Cells, mutations: Iterable[tuple]) -> Cells:
    """Latest position and value of each cell after more mutations (column, value, file, offset).

    The column '' stands for the latest delete.
    """
    merged = dict(cells)
    for column, value, *position in mutations:
        if column not in merged or merged[column][0] < position:
            merged[column] = (position, value)
    return merged


def live_cells(cells: Cells) -> dict[str, str | None]:
    """Values of the cells that were put after the latest delete."""
    deleted = cells.get("", ([-1, -1], None))[0]
    return {column: value for column, (position, value) in cells.items() if column and position > deleted}


def _order_changes(key: tuple, pages: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    old: Cells = {c: (p, v) for c, p, v in json.loads(state.get[0])} if state.exists else {}
    new = old
    for page in pages:
        new = merge_cells(new, zip(*(page[c].tolist() for c in ("column_name", "value", "file", "offset")), strict=True))
    state.update((json.dumps([(c, p, v) for c, (p, v) in new.items()]),))
    before, after = live_cells(old), live_cells(new)
    if before != after:
        counted = [(sign, cells) for sign, cells in ((-1, before), (1, after)) if cells.get("createTime")]
        yield pd.DataFrame({"sign": [s for s, _ in counted], **{c: [cells.get(c) for _, cells in counted] for c in CELLS}}, dtype=object)


def order_changes(changes: DataFrame, target: str) -> DataFrame:
    """``sign`` and the revenue cells of orders that changed, from a stream of decoded changes."""
    ship_package(changes.sparkSession)
    muts = CH.mutations(CH.route(changes)).where((F.col("target") == target) & F.col("column_name").isin("", *CELLS))
    position = CH.position(F.col("log_file"), F.col("log_offset"))
    rows = muts.select("row_key", "column_name", "value", *[F.coalesce(position[c], F.lit(-1)).cast("long").alias(c) for c in ("file", "offset")])
    cells = ", ".join(f"{c} string" for c in CELLS)
    return rows.groupBy("row_key").applyInPandasWithState(_order_changes, f"sign int, {cells}", "cells string", "append", "NoTimeout")


def revenue_deltas(orders: DataFrame) -> DataFrame:
    """What signed orders add to the totals (see ``SCHEMA``)."""
    cells = F.create_map(*[x for c in CELLS for x in (F.lit(c), F.col(c))])

    def totals(sign: int) -> DataFrame:
        rows = orders.where(F.col("sign") == sign).select(F.lit(None).cast("string").alias("row_key"), cells.alias("cells"))
        return O.revenues(O.enrich_orders(rows), tuple(REPORTS)).withColumns({c: F.col(c) * sign for c in ("order_count", "amount")})

    name = F.create_map(*[F.lit(x) for pair in REPORTS.items() for x in pair])[F.col("by")]
    both = totals(1).unionByName(totals(-1))
    return summed(both.select(name.alias("report"), F.col("key").alias("group_id"), "grain", "period", "order_count", "amount"))


def summed(deltas: DataFrame) -> DataFrame:
    sums = [F.sum("order_count").cast("bigint").alias("order_count"), F.sum("amount").cast(O.MONEY).alias("amount")]
    return deltas.groupBy(*KEYS).agg(*sums)


def start_order_revenue(topic: DataFrame, target: str, store: str, checkpoint: str, available_now: bool = False, interval: str = "5 seconds") -> StreamingQuery:
    """Keeps revenue by merchant and payment method current from a stream of change messages.

    Each micro-batch's deltas go to ``store/deltas/batch_id=N`` and its rejected
    messages to ``store/rejects/batch_id=N``; a batch that is run again replaces both.
    """
    classified = CH.classify_changes(topic)
    valid, rejected = classified.where(F.col("reason").isNull()), classified.where(F.col("reason").isNotNull())
    rows = order_changes(valid.select(*CH.CHANGE_COLUMNS), target).unionByName(rejected.select(*REJECT_COLUMNS), allowMissingColumns=True)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_table(revenue_deltas(batch.where(F.col("sign").isNotNull())), f"{store}/deltas/batch_id={batch_id}")
        write_table(batch.where(F.col("sign").isNull()).select(*REJECT_COLUMNS), f"{store}/rejects/batch_id={batch_id}")
        batch.unpersist()

    writer = rows.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint).outputMode("append")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()


def read_revenue(spark: SparkSession, store: str) -> DataFrame:
    """Current totals: those that count at least one order."""
    return summed(read_batches(spark, f"{store}/deltas", SCHEMA)).where("order_count > 0")


def compact_revenue(spark: SparkSession, store: str, stopped: bool = False) -> None:
    """Folds the store's batches; readers go on as before."""
    compact_batches(spark, f"{store}/deltas", SCHEMA, summed, stopped)
