"""Click envelopes from the click topic into typed clicks.

An envelope is ``{"count": long, "message": string, "timestamp": long}``;
``message`` is itself click JSON.  Event time is the envelope's receive time,
not the click's ``entryTime``.  Every delivery stays a row of its own, and a
message that cannot become a click is set aside with the first reason that
applies, so each topic row lands in exactly one of the two outputs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions import json as J
from shoplens.functions.periods import from_epoch_ms
from shoplens.functions.text import is_blank

# Reasons a click message is rejected, in the order they are tested.
BAD_ENVELOPE = "bad_envelope"
NO_TIMESTAMP = "no_timestamp"
NO_COUNT = "no_count"
BAD_MESSAGE = "bad_message"
NO_USER = "no_user"
NO_CHANNEL = "no_channel"

# Wire name -> column name of the click payload's text fields.
CLICK_TEXT_FIELDS = (
    ("channelID", "channel_id"),
    ("userID", "user_id"),
    ("categoryID", "category_id"),
    ("produceID", "product_id"),
    ("country", "country"),
    ("province", "province"),
    ("city", "city"),
    ("network", "network"),
    ("source", "source"),
    ("browserType", "browser"),
)

CLICK_COLUMNS = (
    "topic_partition", "topic_offset", "event_time", "weight", "channel_id", "user_id",
    "category_id", "product_id", "country", "province", "city", "network", "source",
    "browser", "entry_time", "leave_time",
)
REJECT_COLUMNS = ("topic_partition", "topic_offset", "value", "reason")


def _message_object(env: Column) -> tuple[Column, Column]:
    """(message text, parsed message) when ``message`` is a JSON string."""
    msg_text = F.when(J.is_kind(env, "message", J.STRING), J.text(env, "message"))
    return msg_text, J.parse(msg_text)


def classify_clicks(topic: DataFrame) -> DataFrame:
    """Topic rows with their decoded click columns and ``reason`` (null when valid).

    One narrow stage: the envelope and the message are each parsed once into a
    VARIANT, then every field and check reads from it.  What checks and filters
    ask for is evaluated once too, before the other fields.
    """
    parsed = J.with_parsed(topic.select("topic_partition", "topic_offset", "value"), F.col("value"), "_env")
    env = F.col("_env")
    msg_text, _ = _message_object(env)
    parsed = J.with_parsed(parsed.withColumn("_msg_text", msg_text), F.col("_msg_text"), "_msg")
    msg = F.col("_msg")

    texts = {col: J.text(msg, wire, F.col("_msg_text")) for wire, col in CLICK_TEXT_FIELDS}
    required = ("user_id", "channel_id")
    event_time = from_epoch_ms(J.long_value(env, "timestamp"))
    parsed = J.with_once(parsed, event_time=event_time, weight=J.long_value(env, "count"), **{col: texts.pop(col) for col in required})
    reason = (
        F.when(~J.is_object(F.col("value"), env), F.lit(BAD_ENVELOPE))
        .when(~J.is_kind(env, "timestamp", J.INTEGER) | F.col("event_time").isNull(), F.lit(NO_TIMESTAMP))
        .when(~J.is_kind(env, "count", J.INTEGER), F.lit(NO_COUNT))
        .when(~J.is_object(F.col("_msg_text"), msg), F.lit(BAD_MESSAGE))
        .when(is_blank(F.col("user_id")), F.lit(NO_USER))
        .when(is_blank(F.col("channel_id")), F.lit(NO_CHANNEL))
    )
    fields = {
        **texts,
        "entry_time": from_epoch_ms(F.try_variant_get(msg, "$.entryTime", "bigint")),
        "leave_time": from_epoch_ms(F.try_variant_get(msg, "$.leaveTime", "bigint")),
    }
    judged = J.with_once(parsed, reason=reason).withColumns(fields)
    return judged.select("topic_partition", "topic_offset", "value", *CLICK_COLUMNS[2:], "reason")


def decode_clicks(topic: DataFrame) -> DataFrame:
    """Valid clicks, one row per delivery."""
    return classify_clicks(topic).where(F.col("reason").isNull()).select(*CLICK_COLUMNS)


def click_rejects(topic: DataFrame) -> DataFrame:
    """Topic rows that cannot become clicks, with their raw value and first failing reason."""
    return classify_clicks(topic).where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def split_clicks(topic: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid clicks, rejects) from one classification of the topic."""
    classified = classify_clicks(topic)
    valid = classified.where(F.col("reason").isNull()).select(*CLICK_COLUMNS)
    rejects = classified.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)
    return valid, rejects
