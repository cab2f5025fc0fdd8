"""Jobs over all message topics of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import ads, changes, clicks
from shoplens.operators.health import topic_health
from shoplens.session import use_utc
from shoplens.sources.tables import read_topic

#: Topic -> (its classifier, the time of its messages).
TOPICS = {
    "click_topic": (clicks.classify_clicks, "event_time"),
    "ad_topic": (ads.classify_ads, "event_time"),
    "change_topic": (changes.classify_changes, "execute_time"),
}


def topic_health_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected, repeated, missing and late messages per topic, partition and day."""
    use_utc(spark)
    found = None
    for name, (classify, time) in TOPICS.items():
        topic = read_topic(spark, tables_dir, name)
        health = topic_health(topic, classify(topic), time).select(F.lit(name).alias("topic"), "*")
        found = health if found is None else found.unionByName(health)
    return found
