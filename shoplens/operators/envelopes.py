"""Collector envelopes: wrap a raw payload with a weight of one and its receive time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions import json as J


def wrap(payload: Column, received_ms: Column) -> Column:
    """``{"count": 1, "message": payload, "timestamp": received_ms}`` as JSON text."""
    return F.to_json(F.struct(
        F.lit(1).cast("bigint").alias("count"),
        payload.alias("message"),
        received_ms.cast("bigint").alias("timestamp"),
    ))


def payloads_of_topic(topic: DataFrame) -> DataFrame:
    """Payload and receive time of each topic row with an integer timestamp and a string message."""
    parsed = J.with_parsed(topic.select("topic_partition", "topic_offset", "value"), F.col("value"), "_env")
    env = F.col("_env")
    ok = J.is_object(F.col("value"), env) & J.is_kind(env, "timestamp", J.INTEGER) & J.is_kind(env, "message", J.STRING)
    return parsed.where(ok).select(
        "topic_partition", "topic_offset",
        J.text(env, "message").alias("payload"),
        J.long_value(env, "timestamp").alias("received_at"),
    )


def envelopes(payloads: DataFrame) -> DataFrame:
    return payloads.select("topic_partition", "topic_offset",
                           wrap(F.col("payload"), F.col("received_at")).alias("value"))


def wrap_received_now(payload: Column) -> Column:
    """Envelope stamped with the current time, as a collector does when a payload arrives."""
    return wrap(payload, F.unix_millis(F.current_timestamp()))
