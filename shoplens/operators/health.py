"""Daily health of message topics: rejected, repeated, missing and late messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import periods as P

POSITION = ("topic_partition", "topic_offset")
LATE_SECONDS = 2
#: Offsets of a partition that one task puts in order together; a partition may hold far more.
RUN_OFFSETS = 1 << 16


def skipped_offsets(topic: DataFrame) -> DataFrame:
    """``topic`` with ``missing``: the offsets between each message and the partition's next lower one."""
    run = F.floor(F.col("topic_offset") / RUN_OFFSETS)
    runs = topic.groupBy("topic_partition", run.alias("_run")).agg(F.max("topic_offset").alias("_last"))
    before = F.lag("_last").over(Window.partitionBy("topic_partition").orderBy("_run"))
    runs = runs.select("topic_partition", "_run", before.alias("_before"))
    own = F.lag("topic_offset").over(Window.partitionBy("topic_partition", "_run").orderBy("topic_offset"))
    rows = topic.withColumn("_run", run).join(runs, ["topic_partition", "_run"])
    gap = F.col("topic_offset") - F.coalesce(own, F.col("_before")) - 1
    return rows.withColumn("missing", F.coalesce(gap, F.lit(0))).drop("_run", "_before")


def topic_health(topic: DataFrame, classified: DataFrame, time: str) -> DataFrame:
    """Messages per partition and UTC day of arrival, and how many of them are rejected, repeated, missing or late.

    ``classified`` has each message's ``reason`` and event ``time``.  A message is
    repeated if an earlier one, by arrival and position, has the same text: all
    but the first of each text are, so only first ones are looked for.  Texts are
    told apart by their SHA-256 digests, so that no task has to sort whole messages.
    """
    day = P.label(F.col("broker_time"), P.DAY).alias("day")
    one, zero = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    judged = classified.select(*POSITION, "reason", F.col(time).alias("_time"))
    rows = skipped_offsets(topic.select(*POSITION, "broker_time", F.col("value").isNotNull().alias("_told"))).join(judged, list(POSITION))
    late = F.col("reason").isNull() & (F.col("broker_time") > F.col("_time") + F.expr(f"INTERVAL {LATE_SECONDS} SECONDS"))
    counted = rows.select(
        "topic_partition", day, one.alias("messages"), F.col("reason").isNotNull().cast("bigint").alias("rejected"),
        F.col("_told").cast("bigint").alias("repeated"), "missing", F.coalesce(late, F.lit(False)).cast("bigint").alias("late"))
    digest = F.unhex(F.sha2(F.col("value").cast("binary"), 256)).alias("_digest")
    first = topic.where("value IS NOT NULL").groupBy(digest).agg(F.min(F.struct("broker_time", *POSITION)).alias("first")).select("first.*")
    firsts = first.select("topic_partition", day, zero.alias("messages"), zero.alias("rejected"), (-one).alias("repeated"), zero.alias("missing"), zero.alias("late"))
    measures = ("messages", "rejected", "repeated", "missing", "late")
    return counted.unionByName(firsts).groupBy("topic_partition", "day").agg(*[F.sum(m).cast("bigint").alias(m) for m in measures])
