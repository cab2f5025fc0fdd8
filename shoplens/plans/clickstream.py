"""Click jobs: decode the click topic, flag visits and build the channel reports.

Each function takes ``(spark, tables_dir)``, where ``tables_dir`` holds the
``click_topic``, ``visit_history`` and ``stored_counters`` tables, and returns
a DataFrame.  Jobs whose result is a store write it first and return the
written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions import periods as P
from shoplens.functions.text import row_key
from shoplens.operators import clicks as C
from shoplens.operators import counters as K
from shoplens.operators import envelopes as E
from shoplens.operators import journeys as J
from shoplens.operators import keyed
from shoplens.operators import reports as R
from shoplens.operators import visits as V
from shoplens.session import use_utc, work_dir
from shoplens.sources.runs import Run, finish_run, start_run, unread
from shoplens.sources.stores import materialize, write_table
from shoplens.sources.tables import read_store, read_topic, table_path

FLAG_COLUMNS = ("topic_partition", "topic_offset", "user_id", "channel_id", "event_time", *V.FLAGS)
ENRICHED_COLUMNS = (
    "topic_partition", "topic_offset", "event_time", "weight", "channel_id", "user_id", "network",
    "source", "browser", "address", "month", "day", "hour", *V.FLAGS,
)


def _clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return C.decode_clicks(read_topic(spark, tables_dir, "click_topic"))


def _staged_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The decoded clicks, written once for jobs that read them several times."""
    return materialize(spark, _clicks(spark, tables_dir), f"{work_dir(spark, 'clicks')}/decoded")


def _last_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.stored_last_visits(read_store(spark, tables_dir, "visit_history"))


def click_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed clicks, one row per delivery of a decodable click message."""
    return _clicks(spark, tables_dir)


def click_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click topic rows that cannot become clicks, with the first failing reason."""
    use_utc(spark)
    return C.click_rejects(read_topic(spark, tables_dir, "click_topic"))


def visit_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per click, first-ever and first-in-hour/day/month flags from the clicks alone."""
    return V.flag_clicks(_staged_clicks(spark, tables_dir)).select(*FLAG_COLUMNS)


def visit_flags_with_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per click, the visit flags seeded from each visitor's stored last visit."""
    flagged = V.flag_clicks(_staged_clicks(spark, tables_dir), _last_visits(spark, tables_dir))
    return flagged.select(*FLAG_COLUMNS)


def enrich(clicks: DataFrame, last_visits: DataFrame | None) -> DataFrame:
    """Clicks widened with address, UTC period labels and history-seeded flags."""
    wide = R.with_dimensions(V.flag_clicks(clicks, last_visits))
    wide = wide.withColumns({"day": P.prefix(F.col("hour"), 8), "month": P.prefix(F.col("hour"), 6)})
    return wide.select(*ENRICHED_COLUMNS)


def click_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enriched click record every channel report is defined over."""
    return enrich(_staged_clicks(spark, tables_dir), _last_visits(spark, tables_dir))


def visit_last_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last visit time per (user, channel) from the clicks."""
    return V.last_seen(_clicks(spark, tables_dir))


def history_puts(last: DataFrame) -> DataFrame:
    """Visit-history cells for each visitor's last visit: userid, channelid, lastVisitedTime."""
    return last.select(
        V.visitor_key(F.col("user_id"), F.col("channel_id")).alias("row_key"),
        F.create_map(
            F.lit("userid"), F.col("user_id"),
            F.lit("channelid"), F.col("channel_id"),
            F.lit(V.LAST_VISIT_CELL), P.epoch_ms(F.col("last_visit")).cast("string"),
        ).alias("cells"),
    )


def updated_history(history: DataFrame, clicks: DataFrame) -> DataFrame:
    return keyed.put_cells(history, history_puts(V.last_seen(clicks)))


def visit_history_update(spark: SparkSession, tables_dir: str, run_id: str | int | None = None) -> DataFrame:
    """The visit-history store after this run's clicks, written and read back."""
    out = updated_history(read_store(spark, tables_dir, "visit_history"), _clicks(spark, tables_dir))
    return materialize(spark, out, f"{work_dir(spark, 'visit_history', run_id)}/store")


def channel_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time visits per channel."""
    return R.channel_visits(_clicks(spark, tables_dir))


def hot_channels_top_k(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The k most visited channels, ranked."""
    return R.top_channels(R.channel_visits(_clicks(spark, tables_dir)), k)


def channel_window_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits per channel in 3-second event-time windows, late clicks included."""
    return R.window_visits(_clicks(spark, tables_dir))


def _report(spark: SparkSession, tables_dir: str, dimensions: tuple[str, ...] = (), grains: tuple = R.ALL_GRAINS,
            measures: tuple[str, ...] = R.VISIT_MEASURES) -> DataFrame:
    return R.one_pass_report(_clicks(spark, tables_dir), _last_visits(spark, tables_dir), dimensions, grains,
                             measures)


def channel_pv_uv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page views and unique visitors per channel by hour, day and month."""
    return _report(spark, tables_dir, measures=("pv", "uv"))


def channel_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New and returning visitors per channel by hour, day and month."""
    return _report(spark, tables_dir, measures=("new_count", "old_count"))


def channel_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four visit measures per channel and area, first-touch attributed."""
    return _report(spark, tables_dir, ("address",)).withColumnRenamed("address", "area")


def channel_network(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four visit measures per channel and network carrier."""
    return _report(spark, tables_dir, ("network",))


def channel_browser(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four visit measures per channel and browser, hour grain."""
    out = _report(spark, tables_dir, ("browser",), grains=(R.HOUR,))
    return out.select("channel_id", "browser", F.col("period").alias("hour"), *R.VISIT_MEASURES)


def channel_report_custom(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A report defined with the template: the four measures by referral source."""
    return _report(spark, tables_dir, ("source",))


def channel_dwell_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long visitors stay: per channel and period the page views, stays, their total and greatest milliseconds.

    A stay is a click with both times that does not end before it began.
    """
    dwell = P.epoch_ms(F.col("leave_time")) - P.epoch_ms(F.col("entry_time"))
    stay = dwell >= 0
    sums = {"stays": F.when(stay, 1).otherwise(0), "dwell_ms": F.when(stay, dwell).otherwise(0)}
    return R.one_pass_report(_clicks(spark, tables_dir), None, measures=("pv",), sums=sums, greatest={"longest_ms": F.when(stay, dwell)})


def channel_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of the new visitors that a channel won on a day came back on each later day."""
    return J.retention(_clicks(spark, tables_dir), _last_visits(spark, tables_dir))


def visitor_sessions(spark: SparkSession, tables_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Each user's clicks on all channels in sessions, which end where no click follows within the gap."""
    return J.sessions(_clicks(spark, tables_dir), gap_minutes)


def category_interest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What visitors look at per product category by hour, day and month."""
    return R.category_interest(_staged_clicks(spark, tables_dir))


def active_users_job(spark: SparkSession, tables_dir: str, run_id: str | int | None = None, after: str | int | None = None) -> DataFrame:
    """Daily, weekly and monthly active users per channel and on the whole site.

    A run stores a sketch of the users of each channel and day.  One ``after``
    another reads only later clicks and merges their sketches with the stored ones.
    """
    run, previous = start_run(spark, "active_users", run_id, after)
    decoded, clicks = _read_new_clicks(spark, tables_dir, run.folder, previous)
    days = R.daily_users(clicks)
    if previous:
        days = R.merged_users(days.unionByName(spark.read.schema(days.schema).parquet(f"{previous.folder}/users")))
    stored = materialize(spark, days, f"{run.folder}/users")
    finish_run(spark, "active_users", run, previous, decoded)
    return R.active_users(stored)


def channel_uv_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct visitors and exact page views per channel and day."""
    return R.approx_daily_visitors(_clicks(spark, tables_dir))


def area_export(area: DataFrame) -> DataFrame:
    """Area report rows as keyed-store rows: ``channel:area:period`` and text cells."""
    return area.select(
        row_key(F.col("channel_id"), F.col("area"), F.col("period")).alias("row_key"),
        F.create_map(
            F.lit("channelId"), F.col("channel_id"),
            F.lit("area"), F.col("area"),
            F.lit("date"), F.col("period"),
            F.lit("pv"), F.col("pv").cast("string"),
            F.lit("uv"), F.col("uv").cast("string"),
            F.lit("newCount"), F.col("new_count").cast("string"),
            F.lit("oldCount"), F.col("old_count").cast("string"),
        ).alias("cells"),
    )


def report_keyed_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The area report exported as keyed-store rows."""
    return area_export(channel_area(spark, tables_dir))


def merge_pv_uv(stored: DataFrame, pv_uv: DataFrame) -> DataFrame:
    """PV/UV store rows after adding a run's report: row_key, channel_id, period, pv, uv, cells."""
    deltas = K.keyed_deltas(pv_uv, ("channel_id", "period")).select("row_key", "channel_id", "period", "pv", "uv")
    merged = K.add_to_store(stored, deltas, K.CLICK_STORES["channel_pvuv"])
    merged = merged.withColumns({
        "channel_id": F.coalesce(F.col("channel_id"), F.col("cells")["channelId"]),
        "period": F.coalesce(F.col("period"), F.col("cells")["yearMonthDayHour"]),
    })
    cells = _updated_cells(F.col("cells"), {
        "channelId": F.col("channel_id"), "yearMonthDayHour": F.col("period"),
        "pv": F.col("pv").cast("string"), "uv": F.col("uv").cast("string"),
    })
    return merged.select("row_key", "channel_id", "period", "pv", "uv", cells.alias("cells"))


def _updated_cells(old, new: dict):
    """Stored cells with the given cells replaced or added."""
    fresh = F.create_map(*[x for k, v in new.items() for x in (F.lit(k), v)])
    kept = F.map_filter(F.coalesce(old, keyed.empty_cells()),
                        lambda k, v: ~k.isin(list(new)))
    return F.map_concat(kept, fresh)


def _read_new_clicks(spark: SparkSession, tables_dir: str, out: str, previous: Run | None) -> tuple[DataFrame, DataFrame]:
    """Decode the unread part of the click topic once; returns all its rows, and the valid clicks.

    ``out`` is the folder of an attempt at a run.  The table goes to the run's
    ``decoded/attempt=N`` beside it, so that ``decoded`` shows what each attempt
    read.  It is split by ``status``; ``status=rejected`` is the run's quarantine,
    with each raw value and its reason.
    """
    use_utc(spark)
    classified = C.classify_clicks(unread(read_topic(spark, tables_dir, "click_topic"), previous))
    staged = classified.withColumns({
        "value": F.when(F.col("reason").isNotNull(), F.col("value")),
        "status": F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("rejected")),
    })
    run, _, attempt = out.rpartition("/")
    decoded = materialize(spark, staged, f"{run}/decoded/attempt={attempt}", ("status",))
    return decoded, decoded.where(F.col("status") == "valid").select(*C.CLICK_COLUMNS)


def _visited(spark: SparkSession, folders: dict[str, str]) -> DataFrame:
    """The visited days of some months, each read from the run that wrote it last."""
    found = spark.createDataFrame([], V.VISITED_SCHEMA)
    for folder in sorted(set(folders.values())):
        months = [month for month, owner in folders.items() if owner == folder]
        found = found.unionByName(spark.read.schema(V.VISITED_SCHEMA).parquet(f"{folder}/visited").where(F.col("month").isin(months)))
    return found


def _report_inputs(spark: SparkSession, clicks: DataFrame, history: DataFrame, out: str, previous: Run | None) -> tuple[DataFrame, DataFrame, dict[str, str]]:
    """Inputs of a run's reports, and the folder that has each month's visited days after the run.

    History has only a visitor's last visit, so the visited days tell whether a
    click that comes late is the first of its hour, day or month.  The first run
    starts them with the stored last visits; later ones read and write only
    the months of their clicks.
    """
    last = V.stored_last_visits(history)
    hours = clicks.select("user_id", "channel_id", P.label(F.col("event_time"), P.HOUR).alias("hour")).distinct()
    if previous is None:
        earlier, known = None, {}
        days = V.visited_days(hours.unionByName(V.stored_visit_hours(last)))
    else:
        months = {r[0] for r in hours.select(P.prefix(F.col("hour"), 6)).distinct().collect()}
        known = previous.parts
        earlier = _visited(spark, {month: folder for month, folder in known.items() if month in months})
        days = V.visited_days(hours, earlier)
    written = materialize(spark, days, f"{out}/visited", ("month",))
    parts = {**known, **{r[0]: out for r in written.select("month").distinct().collect()}}
    return *R.report_inputs(clicks, last, earlier), parts


def _stores(spark: SparkSession, tables_dir: str, previous: Run | None) -> tuple[DataFrame, DataFrame]:
    """Counters and visit history that a run starts from: those of the previous run, or else those of the data folder."""
    return tuple(read_store(spark, previous.folder if previous else tables_dir, name, written=previous is not None) for name in ("stored_counters", "visit_history"))


def counter_merge(spark: SparkSession, tables_dir: str, run_id: str | int | None = None,
                  after: str | int | None = None) -> DataFrame:
    """The PV/UV store after adding this run's channel report, written and read back.

    Runs follow each other as those of :func:`click_report_job` do.
    """
    run, previous = start_run(spark, "channel_pvuv", run_id, after)
    decoded, clicks = _read_new_clicks(spark, tables_dir, run.folder, previous)
    counters, history = _stores(spark, tables_dir, previous)
    wide, firsts, parts = _report_inputs(spark, clicks, history, run.folder, previous)
    report = R.visit_report(wide, firsts, measures=("pv", "uv"))
    merged = merge_pv_uv(K.store_rows(counters, "channel_pvuv"), report).withColumn("table_name", F.lit("channel_pvuv"))
    written = materialize(spark, merged, table_path(run.folder, "stored_counters"))
    write_table(updated_history(history, clicks), table_path(run.folder, "visit_history"))
    finish_run(spark, "channel_pvuv", run, previous, decoded, parts)
    return written.select("row_key", "channel_id", "period", "pv", "uv")


# Store name -> (key columns of its rows, label cells written for each row).
_STORE_KEYS = {
    "channel": (("channel_id",), (("channelId", "channel_id"),)),
    "channel_pvuv": (("channel_id", "period"), (("channelId", "channel_id"), ("yearMonthDayHour", "period"))),
    "channel_freshness": (("channel_id", "period"), (("channelId", "channel_id"), ("date", "period"))),
    "channel_area": (("channel_id", "area", "period"),
                     (("channelId", "channel_id"), ("area", "area"), ("date", "period"))),
    "channel_network": (("channel_id", "network", "period"),
                        (("channelId", "channel_id"), ("network", "network"), ("date", "period"))),
    "channel_browser": (("channel_id", "browser", "hour"),
                        (("channelId", "channel_id"), ("browser", "browser"), ("date", "hour"))),
}


def accumulate(counters: DataFrame, store: str, report: DataFrame) -> DataFrame:
    """One click store after adding a run's report: store, row_key, the five counters, cells."""
    key_parts, label_cells = _STORE_KEYS[store]
    measures = K.CLICK_STORES[store]
    deltas = K.keyed_deltas(report, key_parts).select(
        "row_key", *[F.col(c).alias(f"_label_{c}") for c in key_parts], *[m for m, _ in measures])
    merged = K.add_to_store(K.store_rows(counters, store), deltas, measures)
    new_cells = {cell: F.col(f"_label_{col}") for cell, col in label_cells}
    cells = F.when(F.col("cells").isNull(), F.create_map(*[x for k, v in new_cells.items() for x in (F.lit(k), v)])) \
             .otherwise(F.col("cells"))
    cells = _updated_cells(cells, {cell: F.col(m).cast("string") for m, cell in measures})
    names = {m for m, _ in measures}
    return merged.select(
        F.lit(store).alias("store"), "row_key",
        *[(F.col(m) if m in names else F.lit(None).cast("bigint")).alias(m) for m in K.ALL_MEASURES],
        cells.alias("cells"),
    )


def click_report(wide: DataFrame, firsts: DataFrame, counters: DataFrame) -> DataFrame:
    """All six click stores after adding this run's reports (inputs from ``R.report_inputs``)."""
    return K.accumulate_stores(counters, R.store_deltas(wide, firsts))


def _store_measures(stores: DataFrame) -> DataFrame:
    """Click store rows as ``store, row_key`` and the five counters read from their cells."""
    cell_of = {m: cell for ms in K.CLICK_STORES.values() for m, cell in ms}
    cols = []
    for m in K.ALL_MEASURES:
        owners = [s for s, ms in K.CLICK_STORES.items() if m in {x for x, _ in ms}]
        cols.append(F.when(F.col("store").isin(owners), F.col("cells")[cell_of[m]].cast("bigint")).alias(m))
    return stores.select("store", "row_key", *cols)


def click_report_job(spark: SparkSession, tables_dir: str, run_id: str | int | None = None,
                     after: str | int | None = None) -> DataFrame:
    """The click job end to end.

    1. Decode the click topic once into a staged table; rejected messages are
       set aside in it.
    2. Flag visits against stored history; the flagged first clicks are
       staged too, since six reports read them.
    3. Add the six channel reports to their stores; stores the run does not
       touch are copied unchanged.
    4. Upsert each visitor's last visit into the visit-history store.

    A run ``after`` another reads the topic from where that one stopped and
    starts from its stores, so no click counts twice; ``after="latest"`` goes on
    from the newest run that finished.  A run that stops midway leaves nothing
    that others read, and one that is repeated replaces what it gave before.
    Returns the six click stores.
    """
    run, previous = start_run(spark, "click_report", run_id, after)
    out = run.folder
    decoded, clicks = _read_new_clicks(spark, tables_dir, out, previous)
    counters, history = _stores(spark, tables_dir, previous)
    wide, firsts, parts = _report_inputs(spark, clicks, history, out, previous)
    firsts = materialize(spark, firsts, f"{out}/first_visits")
    updated = click_report(wide, firsts, counters).select(F.col("store").alias("table_name"), "row_key", "cells")
    untouched = counters.where(~F.col("table_name").isin(list(K.CLICK_STORES))).select("table_name", "row_key", "cells")
    stores = materialize(spark, updated.unionByName(untouched), table_path(out, "stored_counters"), ("table_name",))
    write_table(updated_history(history, clicks), table_path(out, "visit_history"))
    finish_run(spark, "click_report", run, previous, decoded, parts)
    return _store_measures(stores.where(F.col("table_name").isin(list(K.CLICK_STORES))).withColumnRenamed("table_name", "store"))


def envelope_ingest_job(spark: SparkSession, tables_dir: str, run_id: str | int | None = None) -> DataFrame:
    """Wrap raw click payloads as the collector does and publish them to a topic folder.

    The payloads are the messages of the captured click topic, received at
    their envelope time.  Returns the published envelopes.
    """
    use_utc(spark)
    published = E.envelopes(E.payloads_of_topic(read_topic(spark, tables_dir, "click_topic")))
    return materialize(spark, published, f"{work_dir(spark, 'click_envelopes', run_id)}/topic")
