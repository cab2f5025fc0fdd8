"""Stream jobs.

Each ``start_*`` function takes a streaming DataFrame of topic rows and the
folders to write to, and returns the started ``StreamingQuery`` objects.
Sinks are exactly-once: Parquet file sinks keep their own commit log, and
``foreachBatch`` writers put each micro-batch in its own ``batch_id=N``
folder in overwrite mode, so a batch replayed after a restart replaces its
own output instead of adding to it.  Readers of those stores reduce the batch
folders on read (sums for counters, the replica reducer for cells); the
``compact_*`` jobs fold older batches, so that reads stay short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.functions import periods as P
from shoplens.operators import ads as A
from shoplens.operators import binlog as B
from shoplens.operators import changes as CH
from shoplens.operators import clicks as C
from shoplens.operators import reports as R
from shoplens.operators import visits as V
from shoplens.session import keep_state_on_disk
from shoplens.sources.stores import compact_batches, materialize, read_batches, write_table
from shoplens.streaming import state as S
from shoplens.streaming.sources import folder_stream

WATERMARK_DELAY = "2 seconds"
CHECKPOINT_INTERVAL = "5 seconds"
#: Lengths of the labels that name a report's periods.
PERIOD_LENGTHS = tuple(length for _, length, _ in R.ALL_GRAINS)


def _trigger(writer, available_now: bool, interval: str = CHECKPOINT_INTERVAL):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def _file_sink(df: DataFrame, path: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = df.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    return _trigger(writer.outputMode("append"), available_now).start()


def _pin(df: DataFrame, path: str) -> DataFrame:
    """Write a static join side when a stream first starts, so each micro-batch only scans it.

    A stream-static join recomputes its static side every micro-batch; for a
    side derived from a large store (a distinct over visit history, parsed
    last visits) that would repeat the work per batch.  A resumed stream keeps
    the side it began with: newer history would hold visitors it never counted.
    """
    spark = df.sparkSession
    done = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    if done.getFileSystem(spark._jsc.hadoopConfiguration()).exists(done):
        return spark.read.parquet(path)
    return materialize(spark, df, path)


def _stored_labels(last_visits: DataFrame, path: str) -> DataFrame:
    """The labels of stored last visits as a stream that ends with the first micro-batch, for a stream whose state is kept on disk.

    The first micro-batch reads the written table twice, so it has one row per visitor, not one per label
    as those of streams that began earlier do.
    """
    keep_state_on_disk(last_visits.sparkSession)
    written = _pin(S.stored_hours(last_visits), path)
    stored = folder_stream(last_visits.sparkSession, path, written.schema)
    return stored if "label" in written.columns else S.stored_labels(stored)


def _held(batch: DataFrame) -> DataFrame:
    """A micro-batch kept until it is unpersisted, and computed before anything reads it.

    Steps that start together would each compute what is not there yet, and update the stream's state again.
    """
    batch = batch.persist()
    batch.count()
    return batch


def decoded_click_stream(topic: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid clicks with a 2 s event-time watermark, rejects) of a click topic stream."""
    valid, rejects = C.split_clicks(topic)
    return valid.withWatermark("event_time", WATERMARK_DELAY), rejects


def start_click_decode(topic: DataFrame, out: str, available_now: bool = False) -> list[StreamingQuery]:
    """Decoded clicks to ``out/clicks`` and rejects to ``out/rejects``, each with its checkpoint."""
    valid, rejects = decoded_click_stream(topic)
    return [
        _file_sink(valid, f"{out}/clicks", f"{out}/_checkpoints/clicks", available_now),
        _file_sink(rejects, f"{out}/rejects", f"{out}/_checkpoints/rejects", available_now),
    ]


def start_visit_flags(topic: DataFrame, last_visits: DataFrame, out: str,
                      available_now: bool = False) -> StreamingQuery:
    """Per-click visit flags of a click stream, each micro-batch's to ``out/flags/batch_id=N``."""
    columns = (*V.POSITION, "user_id", "channel_id", "event_time")
    clicks = S.with_hours(C.decode_clicks(topic).select(*columns))
    rows = S.with_new_labels(clicks, clicks, _stored_labels(last_visits, f"{out}/_static/stored_labels"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = _held(batch)
        clicks = batch.where(F.col("label").isNull())
        flagged = V.put_flags(clicks, S.first_clicks(batch, clicks)).select(*columns, *V.FLAGS)
        write_table(flagged, f"{out}/flags/batch_id={batch_id}")
        batch.unpersist()

    writer = rows.writeStream.foreachBatch(write_batch).option("checkpointLocation", f"{out}/_checkpoints/flags")
    return _trigger(writer.outputMode("append"), available_now).start()


def totals_rows(clicks: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows of which :func:`click_totals` makes the PV/UV deltas of a click stream.

    Page views come from every click, whose hour is its ``label`` and which has
    no ``found``; unique visitors from the labels that a visitor has for the
    first time.  Both ask for the ``weight``, so that they share one shuffle of
    the clicks, which are decoded once.  No row goes through Python.
    """
    hours = S.with_hours(clicks).select(*S.HOUR_KEYS, "weight")
    views = hours.select("channel_id", F.col("hour").alias("label"), "weight", F.lit(None).cast("int").alias("found"))
    visitors = S.new_labels(hours, stored.where(F.col("label") != ""), PERIOD_LENGTHS)
    return views.unionByName(visitors.select("channel_id", "label", "weight", "found"))


def batch_totals(rows: DataFrame) -> DataFrame:
    """PV and UV per channel, grain and period: the sum of several deltas."""
    return rows.groupBy("channel_id", "grain", "period").agg(
        F.sum("pv").cast("bigint").alias("pv"), F.sum("uv").cast("bigint").alias("uv"))


def click_totals(rows: DataFrame) -> DataFrame:
    """One micro-batch's deltas; periods in which only stored visits fall have none."""
    label, is_click = F.col("label"), F.col("found").isNull()
    periods = F.when(is_click, F.array(*[P.prefix(label, n) for n in PERIOD_LENGTHS])).otherwise(F.array(label))
    fanned = rows.select("channel_id", F.explode(periods).alias("period"), F.when(is_click, F.col("weight")).alias("pv"), F.coalesce("found", F.lit(0)).alias("uv"))
    sums = fanned.groupBy("channel_id", "period").agg(F.sum("pv").alias("pv"), F.sum("uv").alias("uv")).where(F.col("pv").isNotNull())
    grain = F.element_at(F.create_map(*[F.lit(x) for g, n, _ in R.ALL_GRAINS for x in (n, g)]), F.length("period"))
    return sums.select("channel_id", grain.alias("grain"), "period", "pv", "uv")


def start_channel_totals(topic: DataFrame, last_visits: DataFrame, store: str, checkpoint: str,
                         available_now: bool = False, interval: str = CHECKPOINT_INTERVAL) -> StreamingQuery:
    """Running PV/UV totals: each micro-batch's deltas go to ``store/deltas/batch_id=N``."""
    valid, _ = C.split_clicks(topic)
    rows = totals_rows(valid, _stored_labels(last_visits, f"{store}/_static/stored_labels"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        click_totals(batch).write.mode("overwrite").parquet(f"{store}/deltas/batch_id={batch_id}")

    writer = rows.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer.outputMode("append"), available_now, interval).start()


# Report name -> function of (batch clicks, batch first clicks) giving its rows.
STREAM_REPORTS = {
    "channel_visits": lambda wide, firsts: R.channel_visits(wide),
    "channel_pv_uv": R.pv_uv,
    "channel_freshness": R.freshness,
    "channel_area": R.by_area,
    "channel_network": R.by_network,
    "channel_browser": R.by_browser,
}
STREAM_DIMENSIONS = ("address", "network", "browser")
REPORT_KEYS = {
    "channel_visits": ("channel_id",),
    "channel_pv_uv": ("channel_id", "grain", "period"),
    "channel_freshness": ("channel_id", "grain", "period"),
    "channel_area": ("channel_id", "area", "grain", "period"),
    "channel_network": ("channel_id", "network", "grain", "period"),
    "channel_browser": ("channel_id", "browser", "hour"),
}


LAST_SEEN_SCHEMA = "user_id string, channel_id string, last_visit timestamp"
TOTALS_SCHEMA = "channel_id string, grain string, period string, pv bigint, uv bigint"


def start_click_reports(topic: DataFrame, last_visits: DataFrame, store: str, checkpoint: str,
                        available_now: bool = False, interval: str = CHECKPOINT_INTERVAL) -> StreamingQuery:
    """The click job on a stream: one flagged click stream feeds the six channel reports.

    Each micro-batch's report deltas go to ``store/<report>/deltas/batch_id=N``,
    the last visit of each of its visitors to ``store/last_seen/batch_id=N`` and
    its rejected messages to ``store/rejects/batch_id=N``.  Breakdowns attribute
    a visitor to the dimensions of the click carrying its flag.
    """
    classified = R.with_dimensions(C.classify_clicks(topic))
    rejected = F.col("reason").isNotNull()
    hours = classified.where(~rejected).select(*S.HOUR_KEYS)
    rows = classified.select(*V.ORDER, *S.HOUR_KEYS, "weight", *STREAM_DIMENSIONS, F.when(rejected, F.col("value")).alias("value"), "reason")
    rows = S.with_new_labels(rows, hours, _stored_labels(last_visits, f"{store}/_static/stored_labels"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = _held(batch)
        clicks = batch.where(F.col("label").isNull() & ~rejected)
        rejects = batch.where(rejected).select(*C.REJECT_COLUMNS)
        firsts = S.first_clicks(batch, clicks, STREAM_DIMENSIONS).persist()
        for name, build in STREAM_REPORTS.items():
            write_table(build(clicks, firsts), f"{store}/{name}/deltas/batch_id={batch_id}")
        write_table(V.last_seen(clicks), f"{store}/last_seen/batch_id={batch_id}")
        write_table(rejects, f"{store}/rejects/batch_id={batch_id}")
        firsts.unpersist()
        batch.unpersist()

    writer = rows.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer.outputMode("append"), available_now, interval).start()


def start_visit_history(topic: DataFrame, store: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """The last visit of each visitor of a click stream, for :func:`read_last_seen`.

    Each micro-batch's go to ``store/last_seen/batch_id=N`` and its rejected
    messages to ``store/rejects/batch_id=N``.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        classified = C.classify_clicks(batch).persist()
        write_table(V.last_seen(classified.where(F.col("reason").isNull())), f"{store}/last_seen/batch_id={batch_id}")
        write_table(classified.where(F.col("reason").isNotNull()).select(*C.REJECT_COLUMNS), f"{store}/rejects/batch_id={batch_id}")
        classified.unpersist()

    return _trigger(topic.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint), available_now).start()


def _report_schema(name: str) -> str:
    measures = {"channel_visits": ("visits",), "channel_pv_uv": ("pv", "uv"), "channel_freshness": ("new_count", "old_count")}
    return ", ".join([f"{k} string" for k in REPORT_KEYS[name]] + [f"{m} bigint" for m in measures.get(name, R.VISIT_MEASURES)])


def _summed(deltas: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    return deltas.groupBy(*keys).agg(*[F.sum(m).cast("bigint").alias(m) for m in deltas.columns if m not in keys])


def read_report(spark: SparkSession, store: str, name: str) -> DataFrame:
    """A stream-maintained report: the sum of every batch's deltas per report key."""
    return _summed(read_batches(spark, f"{store}/{name}/deltas", _report_schema(name)), REPORT_KEYS[name])


def _latest(visits: DataFrame) -> DataFrame:
    return visits.groupBy("user_id", "channel_id").agg(F.max("last_visit").alias("last_visit"))


def read_last_seen(spark: SparkSession, store: str) -> DataFrame:
    """Each visitor's last visit in the stream so far."""
    return _latest(read_batches(spark, f"{store}/last_seen", LAST_SEEN_SCHEMA))


def compact_reports(spark: SparkSession, store: str) -> None:
    """Fold the batches of the click job's six reports and last visits; readers go on as before."""
    for name, keys in REPORT_KEYS.items():
        compact_batches(spark, f"{store}/{name}/deltas", _report_schema(name), lambda deltas, keys=keys: _summed(deltas, keys))
    compact_batches(spark, f"{store}/last_seen", LAST_SEEN_SCHEMA, _latest)


def read_totals(spark: SparkSession, store: str) -> DataFrame:
    """Current totals of a running-totals store: the sum of every batch's deltas (empty before the first)."""
    return batch_totals(read_batches(spark, f"{store}/deltas", TOTALS_SCHEMA))


def compact_totals(spark: SparkSession, store: str, stopped: bool = False) -> None:
    """Fold a running-totals store's batches; readers go on as before."""
    compact_batches(spark, f"{store}/deltas", TOTALS_SCHEMA, batch_totals, stopped)


def start_ad_enrich(topic: DataFrame, history: DataFrame, out: str,
                    available_now: bool = False) -> list[StreamingQuery]:
    """Enriched ads published as JSON to ``out/topic``; undecodable messages to ``out/rejects``.

    The ad time carries a 2 s watermark; nothing downstream is stateful, so
    no row is dropped for lateness and rows without a time pass through.
    """
    classified = A.classify_ads(topic)
    ads = classified.where(F.col("reason").isNull()).select(*A.AD_COLUMNS).withWatermark("event_time", WATERMARK_DELAY)
    rejects = classified.where(F.col("reason").isNotNull()).select("topic_partition", "topic_offset", "value", "reason")
    known = _pin(A.known_users(history), f"{out}/_static/known_users")
    published = A.encode_ads(A.enrich_ads(ads, known))
    return [
        _file_sink(published, f"{out}/topic", f"{out}/_checkpoints/topic", available_now),
        _file_sink(rejects, f"{out}/rejects", f"{out}/_checkpoints/rejects", available_now),
    ]


def start_binlog_publish(entries: DataFrame, out: str, available_now: bool = False,
                         key_buckets: int = 64) -> StreamingQuery:
    """Change messages of a decoded-log stream, with their keys, to ``out/topic``.

    Like a keyed topic, the folder is split by a hash of the message key
    (``key_bucket``), so all messages of one source row land in one bucket,
    and each message carries its log position for ordering.
    """
    messages = B.encode_changes(B.row_images(B.filter_entries(entries)))
    messages = messages.withColumn("key_bucket", F.pmod(F.xxhash64("topic_key"), F.lit(key_buckets)))
    writer = (messages.writeStream.format("parquet").option("path", f"{out}/topic")
              .option("checkpointLocation", f"{out}/_checkpoints/topic").partitionBy("key_bucket"))
    return _trigger(writer.outputMode("append"), available_now).start()


def start_cdc_apply(topic: DataFrame, replica: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Merge each micro-batch of change messages into the replica at ``replica``.

    A batch's reduced state (cell positions and tombstones) goes to
    ``replica/state/batch_id=N`` and its rejects to ``replica/rejects/batch_id=N``.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        classified = CH.classify_changes(batch).persist()
        classified.where(F.col("reason").isNotNull()).select(
            "topic_partition", "topic_offset", "value", "reason"
        ).write.mode("overwrite").parquet(f"{replica}/rejects/batch_id={batch_id}")
        muts = CH.mutations(CH.route(classified.where(F.col("reason").isNull()).select(*CH.CHANGE_COLUMNS)))
        CH.reduce_state(CH.as_state_rows(muts)).write.mode("overwrite").parquet(
            f"{replica}/state/batch_id={batch_id}")
        classified.unpersist()

    writer = topic.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


def read_replica(spark: SparkSession, replica: str) -> DataFrame:
    """Live cells of a stream-maintained replica: all batch states reduced together (empty before the first)."""
    return CH.live_cells(CH.reduce_state(read_batches(spark, f"{replica}/state", CH.STATE_SCHEMA)))


def compact_replica(spark: SparkSession, replica: str, stopped: bool = False) -> None:
    """Fold a stream replica's batch states, positions and tombstones kept; readers go on as before."""
    compact_batches(spark, f"{replica}/state", CH.STATE_SCHEMA, CH.reduce_state, stopped)


def start_window_visits(topic: DataFrame, out: str, size: str = "3 seconds",
                        available_now: bool = False) -> StreamingQuery:
    """Visits per channel in tumbling event-time windows, emitted when the watermark closes a window.

    Clicks later than the 2 s watermark are dropped by this report (Spark
    reports them as ``numRowsDroppedByWatermark``); the running totals keep them.
    """
    valid, _ = decoded_click_stream(topic)
    windows = valid.groupBy("channel_id", F.window("event_time", size).alias("w")).agg(
        F.sum("weight").alias("visits"))
    rows = windows.select("channel_id", F.col("w.start").alias("window_start"),
                          F.col("w.end").alias("window_end"), "visits")
    return _file_sink(rows, f"{out}/windows", f"{out}/_checkpoints/windows", available_now)


def start_kafka_publish(messages: DataFrame, servers: str, topic: str, checkpoint: str,
                        key: str | None = None, available_now: bool = False) -> StreamingQuery:
    """Publish a stream of JSON messages (``value``, optional ``key`` column) to a Kafka topic.

    Kafka assigns partitions by key, so messages with one key (a source row
    for change messages) keep their order.  Needs the Kafka connector.
    """
    cols = [F.col("value").cast("string").alias("value")]
    if key:
        cols.insert(0, F.col(key).cast("string").alias("key"))
    writer = (messages.select(*cols).writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("topic", topic).option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now).start()


def start_console(df: DataFrame, rows: int = 20, available_now: bool = False) -> StreamingQuery:
    """Print each micro-batch of a stream, for looking at a job while developing it."""
    writer = df.writeStream.format("console").option("numRows", rows).option("truncate", "false")
    return _trigger(writer, available_now).start()


def await_all(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception():
            raise q.exception()
