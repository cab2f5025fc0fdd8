"""Ad jobs: decode ad events, flag clicks and users unknown to visit history, publish JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions import periods as P
from shoplens.operators import ads as A
from shoplens.operators import orders as O
from shoplens.operators.journeys import campaign_revenue, credit_orders
from shoplens.session import use_utc, work_dir
from shoplens.sources.stores import materialize
from shoplens.sources.tables import read_keyed, read_store, read_topic


def _ads(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return A.decode_ads(read_topic(spark, tables_dir, "ad_topic"))


def _known(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.known_users(read_store(spark, tables_dir, "visit_history"))


def ad_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed ad events with the parsed event time."""
    return _ads(spark, tables_dir)


def ad_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ad topic rows that cannot be decoded, with the reason."""
    use_utc(spark)
    return A.ad_rejects(read_topic(spark, tables_dir, "ad_topic"))


def ad_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ad events flagged for a click and for a user unknown to visit history."""
    return A.enrich_ads(_ads(spark, tables_dir), _known(spark, tables_dir))


def ad_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched ad events as the JSON messages the ad job publishes."""
    return A.encode_ads(A.enrich_ads(_ads(spark, tables_dir), _known(spark, tables_dir)))


def ad_campaign_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily ad events, clicks and new-user events per campaign and media."""
    return A.campaign_daily(A.enrich_ads(_ads(spark, tables_dir), _known(spark, tables_dir)))


def campaign_revenue_job(spark: SparkSession, tables_dir: str, run_id: str | int | None = None) -> DataFrame:
    """Revenue per ad campaign and day, each order credited to the last ad that its buyer clicked before.

    Ads and orders are decoded once into the run's folder; those with a
    ``reason`` are set aside there.
    """
    use_utc(spark)
    out = work_dir(spark, "campaign_revenue", run_id)
    ads = A.classify_ads(read_topic(spark, tables_dir, "ad_topic")).withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value")))
    ads = materialize(spark, ads.select("topic_partition", "topic_offset", "event_time", "click_user_id", "ad_campaign", "value", "reason"), f"{out}/ads")
    orders = O.classify_orders(read_keyed(spark, tables_dir, "order_replica")).select("row_key", "user_id", "create_time", "pay_amount", "reason")
    orders = materialize(spark, orders, f"{out}/orders").where(F.col("reason").isNull())
    credited = credit_orders(orders.withColumn("day", P.label(F.col("create_time"), P.DAY)), ads.where(F.col("reason").isNull()))
    return campaign_revenue(credited).select("ad_campaign", "day", "order_count", "buyers", "amount")
