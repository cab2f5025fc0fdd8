"""Change messages into current-state replicas.

A change message carries one source row image with its log position.  Each
change expands into cell mutations (every column for an insert, the changed
columns for an update, one row delete for a delete), and the replica is the
result of applying them in log-position order: last write wins **per cell**,
and a delete removes the row.

Applying is an aggregation, not a sequential replay: per key, the latest
delete position (a tombstone) and, per cell, the value of the latest put
(``max_by``) are both partially aggregated, and a cell is live when its put
is later than the key's tombstone.  So the result does not depend on arrival
order or repeated deliveries, and a hot key is combined map-side.

The reduced state (live cells with positions, plus tombstones) is what an
incremental run keeps: a later batch is reduced together with it and gives
the same state as one application of everything.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import json as J
from shoplens.functions.periods import from_epoch_ms
from shoplens.operators.binlog import log_file_number

ROW_OPS = ("INSERT", "UPDATE", "DELETE")
BAD_JSON = "bad_json"
NO_COLUMNS = "no_columns"
BAD_EVENT_TYPE = "bad_event_type"

CHANGE_COLUMNS = ("topic_partition", "topic_offset", "db_name", "table_name", "event_type", "log_file",
                  "log_offset", "row_index", "execute_time", "columns")
MUTATION_COLUMNS = ("topic_partition", "topic_offset", "target", "row_key", "log_file", "log_offset",
                    "kind", "column_name", "value")
STATE_SCHEMA = ("target string, row_key string, column_name string, kind string, value string, "
                "position struct<file:bigint,offset:bigint>")
STATE_COLUMNS = ("target", "row_key", "column_name", "kind", "value", "position")
CELL_COLUMNS = ("target", "row_key", "column_name", "value")
PUT, DELETE = "put", "delete"


def _changed(entry: Column) -> Column:
    flag = F.variant_get(entry, "$.isValid", "variant")
    kind = J.kind(flag)
    return (F.when(kind == J.BOOLEAN, F.variant_get(entry, "$.isValid", "boolean"))
             .when(kind == J.STRING, F.lower(F.variant_get(entry, "$.isValid", "string")) == "true")
             .otherwise(F.lit(False)))


def classify_changes(topic: DataFrame) -> DataFrame:
    parsed = J.with_parsed(topic.select("topic_partition", "topic_offset", "value"), F.col("value"), "_msg")
    msg = F.col("_msg")
    entries = F.variant_get(msg, "$.columnValueList", "array<variant>")
    columns = F.transform(entries, lambda e: F.struct(
        F.variant_get(e, "$.columnName", "string").alias("name"),
        F.variant_get(e, "$.columnValue", "string").alias("value"),
        _changed(e).alias("changed"),
    ))
    event = F.when(J.is_kind(msg, "eventType", J.STRING), J.text(msg, "eventType"))
    has_columns = J.is_array(msg, "columnValueList") & (F.size(entries) > 0)
    return parsed.withColumns({
        "db_name": J.text(msg, "dbName"),
        "table_name": J.text(msg, "tableName"),
        "event_type": J.text(msg, "eventType"),
        "log_file": J.text(msg, "logFileName"),
        "log_offset": F.try_variant_get(msg, "$.logFileOffset", "bigint"),
        "row_index": F.coalesce(F.try_variant_get(msg, "$.rowIndex", "int"), F.lit(0)),
        "execute_time": from_epoch_ms(F.try_variant_get(msg, "$.timestamp", "bigint")),
        "columns": F.when(has_columns, columns),
        "reason": F.when(~J.is_object(F.col("value"), msg), F.lit(BAD_JSON))
                   .when(~has_columns, F.lit(NO_COLUMNS))
                   .when(~F.coalesce(event.isin(*ROW_OPS), F.lit(False)), F.lit(BAD_EVENT_TYPE)),
    }).drop("_msg")


def decode_changes(topic: DataFrame) -> DataFrame:
    return classify_changes(topic).where(F.col("reason").isNull()).select(*CHANGE_COLUMNS)


def change_rejects(topic: DataFrame) -> DataFrame:
    return classify_changes(topic).where(F.col("reason").isNotNull()).select(
        "topic_partition", "topic_offset", "value", "reason")


def route(changes: DataFrame) -> DataFrame:
    """Target replica ``mysql.<db>.<table>`` and row key (the first column's value)."""
    return changes.withColumns({
        "target": F.concat(F.lit("mysql."), F.col("db_name"), F.lit("."), F.col("table_name")),
        "row_key": F.try_element_at(F.col("columns"), F.lit(1))["value"],
    })


def mutations(routed: DataFrame) -> DataFrame:
    """Cell mutations of routed changes: puts for inserts and changed update columns, one delete per delete."""
    puts = F.transform(
        F.filter("columns", lambda c: (F.col("event_type") == "INSERT") | F.coalesce(c["changed"], F.lit(False))),
        lambda c: F.struct(F.lit(PUT).alias("kind"), c["name"].alias("column_name"), c["value"].alias("value")),
    )
    delete = F.array(F.struct(F.lit(DELETE).alias("kind"), F.lit("").alias("column_name"),
                              F.lit("").alias("value")))
    cells = F.when(F.col("event_type") == "DELETE", delete).otherwise(puts)
    return routed.select("*", F.inline(cells)).select(*MUTATION_COLUMNS)


def position(log_file: Column, log_offset: Column) -> Column:
    """Log position: (log file number, offset), compared field by field."""
    return F.struct(log_file_number(log_file).alias("file"), log_offset.alias("offset"))


def as_state_rows(muts: DataFrame) -> DataFrame:
    """Mutations in the replica-state row form."""
    return muts.select("target", "row_key", "column_name", "kind", "value",
                       position(F.col("log_file"), F.col("log_offset")).alias("position"))


def reduce_state(rows: DataFrame) -> DataFrame:
    """Replica state from state rows: one tombstone per deleted key, the latest put per live cell.

    One partially-aggregated ``groupBy(target, row_key, column_name, kind)``
    keeps each cell's latest put (``max_by`` on the position) and each key's
    latest delete (deletes have column name ``''``); a window over each key,
    which holds at most one row per column, then drops the puts older than
    the key's tombstone.
    """
    latest = rows.groupBy("target", "row_key", "column_name", "kind").agg(
        F.max_by("value", "position").alias("value"), F.max("position").alias("position"))
    deleted = F.max(F.when(F.col("kind") == DELETE, F.col("position"))).over(
        Window.partitionBy("target", "row_key"))
    live = latest.withColumn("_deleted", deleted).where(
        (F.col("kind") == DELETE) | F.col("_deleted").isNull() | (F.col("position") > F.col("_deleted")))
    return live.select(*STATE_COLUMNS)


def merge_state(state: DataFrame, muts: DataFrame) -> DataFrame:
    """Apply a batch of mutations to a stored replica state."""
    return reduce_state(state.select(*STATE_COLUMNS).unionByName(as_state_rows(muts)))


def live_cells(state: DataFrame) -> DataFrame:
    return state.where(F.col("kind") == PUT).select(*CELL_COLUMNS)


def snapshot(muts: DataFrame) -> DataFrame:
    """Current state of every replica after all mutations: one row per live cell."""
    return live_cells(reduce_state(as_state_rows(muts)))


def replica_rows(cells: DataFrame, target: str) -> DataFrame:
    """One target's live cells as keyed-store rows (``row_key, cells``); a row has at most one cell per column."""
    return cells.where(F.col("target") == target).groupBy("row_key").agg(
        F.map_from_entries(F.collect_list(F.struct("column_name", "value"))).alias("cells"))


def row_history(routed: DataFrame, shown: bool = False) -> DataFrame:
    """Every version of every replicated row: its live cells, and from when to when it held.

    Each insert and each update that changed something opens a version, which
    the key's next change closes; a delete opens none.  Repeated deliveries
    count once.  The cells are found by running values, one for each column that
    the widest table has; the names in each table, a list as short as the
    source's schema, are broadcast.

    ``shown`` adds ``shown_until``: the first time from which a later change of
    the row counts.  It differs from ``valid_to`` where times fall in the log.
    """
    put = F.col("event_type") != DELETE.upper()
    written = F.filter("columns", lambda c: put & ((F.col("event_type") == "INSERT") | F.coalesce(c["changed"], F.lit(False))))
    changes = routed.withColumns({"_position": position(F.col("log_file"), F.col("log_offset")), "_written": written}).where(~put | (F.size("_written") > 0))
    order = ["_position", "topic_partition", "topic_offset"]
    in_order = Window.partitionBy("target", "row_key").orderBy(*order)
    once = changes.withColumn("_before", F.lag("_position").over(in_order)).where(~F.col("_before").eqNullSafe(F.col("_position")))
    once = once.withColumns({
        "version": F.sum(put.cast("bigint")).over(in_order),
        "_deletes": F.sum((~put).cast("bigint")).over(in_order),
        "valid_to": F.lead("execute_time").over(in_order),
        "is_current": F.lead(F.lit(True)).over(in_order).isNull(),
    })
    if shown:
        later = Window.partitionBy("target", "row_key").orderBy(*[F.desc(c) for c in order]).rowsBetween(Window.unboundedPreceding, -1)
        once = once.withColumn("shown_until", F.min("execute_time").over(later))
    written_names = changes.select("target", F.explode("_written.name").alias("name")).distinct()
    names = written_names.groupBy(F.col("target").alias("_table")).agg(F.sort_array(F.collect_set("name")).alias("_names"))
    widest = names.agg(F.max(F.size("_names"))).first()[0] or 0
    once = once.join(F.broadcast(names), F.col("target").eqNullSafe(F.col("_table")), "left")
    since_delete = Window.partitionBy("target", "row_key", "_deletes").orderBy(*order)

    def latest(place: int) -> Column:
        name = F.get("_names", F.lit(place))
        cell = F.try_element_at(F.filter("_written", lambda c: c["name"] == name), F.lit(-1))
        return F.last(F.when(cell.isNotNull(), F.struct(name.alias("key"), cell["value"].alias("value"))), ignorenulls=True).over(since_delete)

    held = once.withColumns({f"_cell_{n}": latest(n) for n in range(widest)}).where(put)
    cells = F.filter(F.array(*[F.col(f"_cell_{n}") for n in range(widest)]), lambda c: c.isNotNull())
    cells = F.map_from_entries(cells) if widest else F.create_map().cast("map<string,string>")
    return held.select("target", "row_key", "version", cells.alias("cells"), F.col("execute_time").alias("valid_from"), "valid_to", "is_current", *["shown_until"] * shown)


def at_that_time(events: DataFrame, history: DataFrame, key: str, time: str) -> DataFrame:
    """Events with the version of a row that held at their ``time``: ``cells`` and ``valid_from``, null if there was none.

    ``history`` is :func:`row_history` of one table with ``shown``, and ``key``
    names the events' column of row keys.  Versions are dealt out to the days on
    which they held, within the events' time span, so events of a busy row are
    spread by day and meet only that day's versions.
    """
    first, last = events.agg(F.min(time), F.max(time)).first()
    first, last = (F.lit(t).cast("timestamp") for t in (first, last))
    start, end = F.greatest("valid_from", first), F.least("shown_until", last)
    held = history.where((F.col("shown_until").isNull() | (F.col("valid_from") < F.col("shown_until"))) & (start <= end))
    held = held.select(F.col("row_key").alias("_key"), F.explode(F.sequence(F.to_date(start), F.to_date(end))).alias("_day"), "cells", "valid_from", "shown_until")
    now = F.col(time)
    match = (F.col(key) == F.col("_key")) & (F.to_date(now) == F.col("_day")) & (F.col("valid_from") <= now) & (F.col("shown_until").isNull() | (now < F.col("shown_until")))
    return events.join(held, match, "left").drop("_key", "_day", "shown_until")
