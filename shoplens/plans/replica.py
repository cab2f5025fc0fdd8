"""Change-capture jobs: publish the database log as change messages, and replicate tables from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import binlog as B
from shoplens.operators import changes as CH
from shoplens.operators import orders as O
from shoplens.session import use_utc, work_dir
from shoplens.sources.runs import finish_run, start_run, unread
from shoplens.sources.stores import materialize
from shoplens.sources.tables import read_table, read_topic

ORDERS_TARGET = "mysql.mall.orders"
PRODUCTS_TARGET = "mysql.mall.commodity"


def _entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "binlog_entries")


def _changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_topic(spark, tables_dir, "change_topic")


def binlog_filter(spark: SparkSession, tables_dir: str, table_pattern: str = B.ALL_TABLES) -> DataFrame:
    """Log entries without transaction markers, of the tables matching ``table_pattern``."""
    return B.filter_entries(_entries(spark, tables_dir), table_pattern)


def binlog_row_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One change per affected row of the kept entries."""
    return B.row_images(B.filter_entries(_entries(spark, tables_dir)))


def change_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row changes as change-topic JSON messages with their message keys."""
    return B.encode_changes(B.row_images(B.filter_entries(_entries(spark, tables_dir))))


def binlog_publish_job(spark: SparkSession, tables_dir: str, run_id: str | int | None = None) -> DataFrame:
    """The change-capture client: filter, split and publish the log as keyed change messages.

    The topic folder holds each key's messages in log order.  Returns the
    published messages.
    """
    messages = B.encode_changes(B.row_images(B.filter_entries(_entries(spark, tables_dir))))
    published = B.keyed_publish_order(messages)
    return materialize(spark, published, f"{work_dir(spark, 'change_topic', run_id)}/topic")


def change_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed changes of the change topic."""
    return CH.decode_changes(_changes(spark, tables_dir))


def change_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change messages that cannot be applied, with the first failing reason."""
    return CH.change_rejects(_changes(spark, tables_dir))


def change_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replica table and row key of each change."""
    routed = CH.route(CH.decode_changes(_changes(spark, tables_dir)))
    return routed.select("topic_partition", "topic_offset", "target", "row_key")


def _mutations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return CH.mutations(CH.route(CH.decode_changes(_changes(spark, tables_dir))))


def change_mutations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cell mutations of every change."""
    return _mutations(spark, tables_dir)


def replica_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live cells of every replica after all changes, last write wins per cell."""
    return CH.snapshot(_mutations(spark, tables_dir))


def sync_replicas(spark: SparkSession, topic: DataFrame, out: str, state: DataFrame | None = None) -> DataFrame:
    """Apply a change topic to the replica state and write the run's outputs under ``out``.

    Writes the ``decoded`` messages once (those with a ``reason`` are set
    aside), the reduced ``state`` (cell positions and tombstones, for later
    runs) and ``replicas`` partitioned by target.  Returns the written live cells.
    """
    classified = CH.classify_changes(topic).withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value")))
    decoded = materialize(spark, classified, f"{out}/decoded")
    muts = CH.mutations(CH.route(decoded.where(F.col("reason").isNull()).select(*CH.CHANGE_COLUMNS)))
    reduced = CH.reduce_state(CH.as_state_rows(muts)) if state is None else CH.merge_state(state, muts)
    written = materialize(spark, reduced, f"{out}/state")
    return materialize(spark, CH.live_cells(written), f"{out}/replicas", ("target",)).select(*CH.CELL_COLUMNS)


def replica_sync_job(spark: SparkSession, tables_dir: str, run_id: str | int | None = None,
                     after: str | int | None = None) -> DataFrame:
    """The sync job: decode the change topic, expand to mutations and write current-state replicas.

    A run ``after`` another reads only later changes and merges them into that run's state.
    """
    run, previous = start_run(spark, "replica_sync", run_id, after)
    topic = unread(_changes(spark, tables_dir), previous)
    state = None if previous is None else spark.read.parquet(f"{previous.folder}/state")
    cells = sync_replicas(spark, topic, run.folder, state)
    finish_run(spark, "replica_sync", run, previous, spark.read.parquet(f"{run.folder}/decoded"))
    return cells


def replica_row_history(spark: SparkSession, tables_dir: str, run_id: str | int | None = None) -> DataFrame:
    """Every past version of every replicated row, with its cells and the time for which it held.

    The topic is decoded once into the run's folder; messages with a ``reason`` are set aside there.
    """
    classified = CH.classify_changes(_changes(spark, tables_dir)).withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value")))
    decoded = materialize(spark, classified, f"{work_dir(spark, 'row_history', run_id)}/decoded")
    return CH.row_history(CH.route(decoded.where(F.col("reason").isNull())))


def viewed_products(spark: SparkSession, views: DataFrame, key: str, topic: DataFrame, run_id: str | int | None = None) -> DataFrame:
    """Product views with the ``name``, ``original_price`` and ``activity_price`` that the catalogue held at their ``event_time``, and since when.

    ``key`` names the views' column with the product's row key; ``topic`` has
    the shop's change messages, which are decoded once into the run's folder.
    """
    out = work_dir(spark, "viewed_products", run_id)
    changes = CH.route(CH.decode_changes(topic)).where(F.col("target") == PRODUCTS_TARGET)
    history = CH.row_history(materialize(spark, changes, f"{out}/changes"), shown=True)
    cells = F.col("cells")
    return CH.at_that_time(views, history, key, "event_time").withColumns({
        "name": cells["commodityName"], "original_price": O.amount(cells["originalPrice"]), "activity_price": O.amount(cells["activityPrice"])}).drop("cells")


def cdc_order_revenue(spark: SparkSession, tables_dir: str, run_id: str | int | None = None) -> DataFrame:
    """Merchant revenue from the order table replicated out of its change messages.

    The replica is written first; its live order rows are then decoded and
    totalled exactly as the order replica is.
    """
    out = work_dir(spark, "cdc_orders", run_id)
    cells = materialize(spark, CH.snapshot(_mutations(spark, tables_dir)), f"{out}/replicas",
                        partition_by=("target",))
    orders = CH.replica_rows(cells, ORDERS_TARGET)
    return O.revenue(O.enrich_orders(orders), "merchant_id")
