"""Ad events: decode, flag clicks and new users, encode for the output topic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions import json as J
from shoplens.functions.text import is_blank

BAD_ENVELOPE = "bad_envelope"
BAD_MESSAGE = "bad_message"

# Wire name -> column name of the ad payload's text fields.
AD_TEXT_FIELDS = (
    ("t_id", "ad_id"),
    ("corpurin", "advertiser_id"),
    ("host", "host"),
    ("device_type", "device_type"),
    ("ad_source", "ad_source"),
    ("ad_media", "ad_media"),
    ("ad_campaign", "ad_campaign"),
    ("city", "city"),
    ("user_id", "user_id"),
    ("click_user_id", "click_user_id"),
    ("timestamp", "time_text"),
)
# Zone suffixes of ad time text and the UTC offsets they stand for; the ad
# producer writes China Standard Time as "CST".
ZONE_OFFSETS = (("CST", "+08:00"), ("GMT+08:00", "+08:00"), ("UTC", "+00:00"))
_LOCAL = r"^([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3})"

AD_COLUMNS = (
    "topic_partition", "topic_offset", "event_time", "time_text", "ad_id", "advertiser_id", "host",
    "device_type", "ad_source", "ad_media", "ad_campaign", "city", "user_id", "click_user_id",
)
ENRICHED_COLUMNS = (
    "topic_partition", "topic_offset", "event_time", "time_text", "ad_id", "advertiser_id", "host",
    "device_type", "ad_source", "ad_media", "ad_campaigns", "city", "user_id", "click_user_id",
    "is_new", "click_cnt",
)
# Output member name -> column, in the published message.
ENCODED_MEMBERS = (
    ("t_id", "ad_id"), ("corpurin", "advertiser_id"), ("host", "host"), ("device_type", "device_type"),
    ("ad_source", "ad_source"), ("ad_media", "ad_media"), ("ad_campaigns", "ad_campaigns"), ("city", "city"),
    ("timestamp", "time_text"), ("user_id", "user_id"), ("click_user_id", "click_user_id"),
    ("is_new", "is_new"), ("click_cnt", "click_cnt"),
)


def ad_time(text: Column) -> Column:
    """Instant of ``yyyy-MM-dd'T'HH:mm:ss.SSS<zone>`` text; null for another layout or zone."""
    offset = F.lit(None).cast("string")
    for zone, off in reversed(ZONE_OFFSETS):
        offset = F.when(text.rlike(_LOCAL + zone.replace("+", r"\+") + r"\z"), F.lit(off)).otherwise(offset)
    local = F.regexp_extract(text, _LOCAL, 1)
    return F.try_to_timestamp(F.concat(local, offset), F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSXXX"))


def classify_ads(topic: DataFrame) -> DataFrame:
    parsed = J.with_parsed(topic.select("topic_partition", "topic_offset", "value"), F.col("value"), "_env")
    env = F.col("_env")
    msg_text = F.when(J.is_kind(env, "message", J.STRING), J.text(env, "message"))
    parsed = J.with_parsed(parsed.withColumn("_msg_text", msg_text), F.col("_msg_text"), "_msg")
    msg = F.col("_msg")
    fields = {col: J.text(msg, wire, F.col("_msg_text")) for wire, col in AD_TEXT_FIELDS}
    parsed = parsed.withColumns(fields)
    return parsed.withColumns({
        "event_time": ad_time(F.col("time_text")),
        "reason": F.when(~J.is_object(F.col("value"), env), F.lit(BAD_ENVELOPE))
                   .when(~J.is_object(F.col("_msg_text"), msg), F.lit(BAD_MESSAGE)),
    }).drop("_env", "_msg", "_msg_text")


def decode_ads(topic: DataFrame) -> DataFrame:
    return classify_ads(topic).where(F.col("reason").isNull()).select(*AD_COLUMNS)


def ad_rejects(topic: DataFrame) -> DataFrame:
    return classify_ads(topic).where(F.col("reason").isNotNull()).select(
        "topic_partition", "topic_offset", "value", "reason")


def known_users(history: DataFrame) -> DataFrame:
    """Users present in visit history on any channel: the text before the row key's first ':'."""
    return history.select(F.substring_index("row_key", ":", 1).alias("_known_user")).distinct()


def enrich_ads(ads: DataFrame, known: DataFrame) -> DataFrame:
    """Ads with ``is_new`` (user unknown to history) and ``click_cnt`` (a non-blank click user).

    History is only read, so every event of an unknown user is new.  The
    known-user side is a distinct aggregate; adaptive execution broadcasts it
    when its measured size is small and keeps a shuffle join otherwise.
    """
    joined = ads.join(known, ads["user_id"] == known["_known_user"], "left")
    return joined.withColumns({
        "ad_campaigns": F.col("ad_campaign"),
        "is_new": F.col("_known_user").isNull().cast("bigint"),
        "click_cnt": F.when(is_blank(F.col("click_user_id")), 0).otherwise(1).cast("bigint"),
    }).select(*ENRICHED_COLUMNS)


def encode_ads(enriched: DataFrame) -> DataFrame:
    """Each enriched ad as the JSON message the ad job publishes; nulls are written as JSON null."""
    body = F.struct(*[F.col(col).alias(name) for name, col in ENCODED_MEMBERS])
    return enriched.select(
        "topic_partition", "topic_offset",
        F.to_json(body, {"ignoreNullFields": "false"}).alias("value"),
    )


def campaign_daily(enriched: DataFrame) -> DataFrame:
    """Ad events, clicks and events of new users per campaign, media and UTC day of the ad time.

    Events without a parsable time fall in a null day.
    """
    day = F.date_format("event_time", "yyyyMMdd")
    return enriched.groupBy("ad_campaigns", "ad_media", day.alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.sum("click_cnt").cast("bigint").alias("clicks"),
        F.sum("is_new").cast("bigint").alias("new_user_events"),
    )
