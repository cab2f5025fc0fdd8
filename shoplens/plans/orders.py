"""Order jobs over the keyed order replica: scans, decoding, revenue reports and their stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.text import row_key
from shoplens.operators import counters as K
from shoplens.operators import keyed
from shoplens.operators import orders as O
from shoplens.session import use_utc, work_dir
from shoplens.sources.stores import materialize
from shoplens.sources.tables import read_keyed, read_store


def _replica(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_keyed(spark, tables_dir, "order_replica")


def order_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each replica row as its key and a JSON object of its cells."""
    return keyed.scan_json(_replica(spark, tables_dir))


def order_range_scan(spark: SparkSession, tables_dir: str, start: str = "2", stop: str = "3") -> DataFrame:
    """Replica rows with ``start <= row_key < stop``."""
    return keyed.range_scan(_replica(spark, tables_dir), start, stop)


def order_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed order records of the rows with a usable creation time."""
    return O.decode_orders(_replica(spark, tables_dir))


def order_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replica rows that cannot be placed in time, with the reason."""
    return O.order_rejects(_replica(spark, tables_dir))


def order_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded orders with their creation day, month and year labels."""
    return O.enrich_orders(_replica(spark, tables_dir))


def merchant_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order count and paid amount per merchant by day, month and year."""
    return O.revenue(O.enrich_orders(_replica(spark, tables_dir)), "merchant_id")


def payment_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order count and paid amount per payment method by day, month and year."""
    return O.revenue(O.enrich_orders(_replica(spark, tables_dir)), "pay_method")


# Result store -> (key column of its report, cell names of key, period, amount and count).
REPORT_STORES = {
    "analysis_merchant": ("merchant_id", ("merchantId", "date", "amount", "count")),
    "analysis_payment": ("pay_method", ("payMethod", "date", "money", "count")),
}


def report_rows(orders: DataFrame) -> DataFrame:
    """Rows of both result stores from one aggregation: ``table_name, row_key, cells`` (orders without a key skipped)."""
    totals = O.revenues(orders, tuple(key for key, _ in REPORT_STORES.values())).where(F.col("key").isNotNull())
    values = (F.col("key"), F.col("period"), K.decimal_text(F.col("amount")), F.col("order_count").cast("string"))
    store, cells = F.lit(None).cast("string"), F.lit(None).cast("map<string,string>")
    for name, (key, cell_names) in REPORT_STORES.items():
        mine = F.col("by") == key
        store = F.when(mine, F.lit(name)).otherwise(store)
        cells = F.when(mine, F.create_map(*[x for c, v in zip(cell_names, values, strict=True) for x in (F.lit(c), v)])).otherwise(cells)
    return totals.select(store.alias("table_name"), row_key(F.col("key"), F.col("period")).alias("row_key"), cells.alias("cells"))


def order_report(produced: DataFrame, counters: DataFrame) -> DataFrame:
    """Both result stores after a run produced these rows; each store keeps its other keys."""
    stored = counters.where(F.col("table_name").isin(list(REPORT_STORES)))
    return K.overwrite_store(stored, produced).withColumnRenamed("table_name", "store")


def order_report_job(spark: SparkSession, tables_dir: str, run_id: str | int | None = None) -> DataFrame:
    """The batch order job: scan, quarantine, total and overwrite the result stores.

    The replica is decoded once into ``decoded`` (rows with a ``reason`` are
    set aside).  Writes the two stores, partitioned by store, to the run's
    work folder and returns them.
    """
    out = work_dir(spark, "order_report", run_id)
    needed = ("row_key", "order_id", "merchant_id", "pay_method", "pay_amount", "create_time", "_created_text", "reason")
    decoded = materialize(spark, O.classify_orders(_replica(spark, tables_dir)).select(*needed), f"{out}/decoded")
    produced = materialize(spark, report_rows(O.label_orders(decoded)), f"{out}/produced")
    counters = read_store(spark, tables_dir, "stored_counters")
    return materialize(spark, order_report(produced, counters), f"{out}/stores", ("store",)).select("store", "row_key", "cells")
