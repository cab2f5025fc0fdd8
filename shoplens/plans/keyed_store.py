"""Keyed-store jobs on the visit-history store: scans, lookups, upserts and deletes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions import periods as P
from shoplens.operators import clicks as C
from shoplens.operators import keyed
from shoplens.operators import visits as V
from shoplens.session import use_utc, work_dir
from shoplens.sources.sorted_store import rows_near, write_sorted
from shoplens.sources.stores import materialize
from shoplens.sources.tables import read_keyed, read_topic

HISTORY_CELLS = ("userid", "channelid", V.LAST_VISIT_CELL)


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_keyed(spark, tables_dir, "visit_history")


def _clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.decode_clicks(read_topic(spark, tables_dir, "click_topic"))


def visitor_keys(clicks: DataFrame) -> DataFrame:
    """Distinct visit-history keys (``user:channel``) of the clicks."""
    return clicks.select(V.visitor_key(F.col("user_id"), F.col("channel_id")).alias("row_key")).distinct()


def keyed_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each visit-history row as its key and a JSON object of its cells."""
    return keyed.scan_json(_history(spark, tables_dir))


def keyed_range_scan(spark: SparkSession, tables_dir: str, start: str = "10000050",
                     stop: str = "10000051") -> DataFrame:
    """Visit-history rows with ``start <= row_key < stop``; an empty bound is open."""
    return keyed.range_scan(_history(spark, tables_dir), start, stop)


def keyed_get_cell(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored last-visit cell of every visitor in the clicks; ``''`` when missing."""
    history = _history(spark, tables_dir)
    return keyed.get_cell(history, visitor_keys(_clicks(spark, tables_dir)), V.LAST_VISIT_CELL)


def keyed_get_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored history cells of every visitor in the clicks, leaving out missing and empty ones."""
    history = _history(spark, tables_dir)
    return keyed.get_cells(history, visitor_keys(_clicks(spark, tables_dir)), HISTORY_CELLS)


def recent_visitor_history(spark: SparkSession, tables_dir: str, parts: int = 64, run_id: str | int | None = None) -> DataFrame:
    """Stored history cells of the visitors that clicked in the topic's last minute.

    The store is written in order of its keys first, as a service would keep
    it; the lookup then reads only the key ranges that can hold these visitors.
    """
    out = work_dir(spark, "visit_history_sorted", run_id)
    write_sorted(_history(spark, tables_dir), f"{out}/store", parts)
    clicks = materialize(spark, _clicks(spark, tables_dir).select("user_id", "channel_id", "event_time"), f"{out}/clicks")
    last = clicks.agg(F.max("event_time").alias("last"))
    recent = clicks.join(F.broadcast(last), F.col("event_time") > F.col("last") - F.expr("INTERVAL 1 MINUTE"))
    keys = materialize(spark, visitor_keys(recent), f"{out}/keys")
    return keyed.get_cells(rows_near(spark, f"{out}/store", keys), keys, HISTORY_CELLS)


def keyed_put_cell(spark: SparkSession, tables_dir: str, run_id: str | int | None = None) -> DataFrame:
    """The store after putting each visitor's last visit into its ``lastVisitedTime`` cell."""
    history = _history(spark, tables_dir)
    last = V.last_seen(_clicks(spark, tables_dir))
    puts = last.select(V.visitor_key(F.col("user_id"), F.col("channel_id")).alias("row_key"),
                       P.epoch_ms(F.col("last_visit")).cast("string").alias("value"))
    out = keyed.put_cell(history, puts, V.LAST_VISIT_CELL)
    return materialize(spark, out, f"{work_dir(spark, 'visit_history_put', run_id)}/store")


def delete_user_history(history: DataFrame, clicks: DataFrame, users: tuple[str, ...]) -> DataFrame:
    """History without the rows of the given users' visitors seen in the clicks."""
    keys = visitor_keys(clicks.where(F.col("user_id").isin(list(users))))
    return keyed.delete_rows(history, keys)


def keyed_delete_rows(spark: SparkSession, tables_dir: str, users: tuple[str, ...] = ("1",),
                      run_id: str | int | None = None) -> DataFrame:
    """The store after deleting the visit history of the crawler (user 1 by default)."""
    out = delete_user_history(_history(spark, tables_dir), _clicks(spark, tables_dir), users)
    return materialize(spark, out, f"{work_dir(spark, 'visit_history_delete', run_id)}/store")
