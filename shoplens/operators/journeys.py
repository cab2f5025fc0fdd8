"""What visitors do over time: sessions, return visits, and the ad before an order.

A user may send a third of all events, so each of these first reduces a user's
events to one row per slot of time; only those rows, bounded by the data's
time span, meet in a window over the user.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import periods as P
from shoplens.functions.text import is_blank
from shoplens.operators import visits as V
from shoplens.operators.orders import MONEY


def sessions(clicks: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """One row per session of a user: bounds, clicks, page views, channels, and the source of the first click.

    A click more than ``gap_minutes`` after the user's previous one opens a
    session.  Clicks in one slot as long as the gap always belong together,
    so slots are reduced first and then joined to sessions.
    """
    gap = gap_minutes * 60_000
    at = P.epoch_ms(F.col("event_time"))
    place = [F.col(c) for c in V.ORDER]
    slots = clicks.groupBy("user_id", (at - F.pmod(at, F.lit(gap))).alias("slot")).agg(
        F.min(F.struct(*place, "channel_id", "source")).alias("entry"),
        F.max(F.struct(*place, "channel_id")).alias("exit"),
        F.count(F.lit(1)).alias("clicks"),
        F.sum("weight").alias("pv"),
        F.collect_set("channel_id").alias("channels"),
    )
    in_order = Window.partitionBy("user_id").orderBy("slot")
    pause = P.epoch_ms(F.col("entry.event_time")) - P.epoch_ms(F.lag("exit.event_time").over(in_order))
    slots = slots.withColumn("opens", F.coalesce(pause > gap, F.lit(True)).cast("int"))
    found = slots.withColumn("session", F.sum("opens").over(in_order)).groupBy("user_id", "session").agg(
        F.min("entry").alias("entry"), F.max("exit").alias("exit"), F.sum("clicks").alias("clicks"), F.sum("pv").alias("pv"),
        F.size(F.array_distinct(F.flatten(F.collect_list("channels")))).cast("bigint").alias("channels"),
    )
    return found.select(
        "user_id", F.col("entry.event_time").alias("session_start"), F.col("exit.event_time").alias("session_end"), "clicks", "pv", "channels",
        F.col("entry.channel_id").alias("entry_channel"), F.col("exit.channel_id").alias("exit_channel"), F.col("entry.source").alias("source"),
    )


def retention(clicks: DataFrame, last_visits: DataFrame) -> DataFrame:
    """Per channel and day, how many of the visitors won on that day came on each day since; ``last_visits`` are no new visitors."""
    days = clicks.select("user_id", "channel_id", F.to_date("event_time").alias("day")).distinct()
    new = days.join(last_visits, V.visitor_key(F.col("user_id"), F.col("channel_id")) == F.col("row_key"), "left_anti")
    first = F.min("day").over(Window.partitionBy("user_id", "channel_id"))
    came = new.withColumn("first", first).groupBy("channel_id", "first", F.datediff("day", "first").alias("days_after")).agg(F.count(F.lit(1)).alias("visitors"))
    won = F.max(F.when(F.col("days_after") == 0, F.col("visitors"))).over(Window.partitionBy("channel_id", "first"))
    return came.select("channel_id", P.label(F.col("first"), P.DAY).alias("cohort_day"), "days_after", "visitors", won.alias("cohort_size"))


def _ad(campaign: Column | str) -> Column:
    return F.struct("event_time", "topic_partition", "topic_offset", campaign)


def credit_orders(orders: DataFrame, ads: DataFrame) -> DataFrame:
    """Orders (``user_id, create_time, day, pay_amount``) with the ``ad_campaign`` of the last ad that the buyer clicked before.

    An order counts only ads at or before its time, however old; null if
    there is none.  The last ad of earlier hours is carried into each hour
    with orders, so every hour of a user is matched by itself.  Orders without
    a buyer match no ad; each stands alone, however many an hour has.
    """
    clicked = ads.where(F.col("event_time").isNotNull() & ~is_blank(F.col("click_user_id"))).select(
        F.col("click_user_id").alias("user_id"), F.col("event_time").alias("at"), _ad("ad_campaign").alias("ad"))
    events = orders.select("user_id", F.col("create_time").alias("at"), F.struct("day", "pay_amount").alias("order")).unionByName(clicked, allowMissingColumns=True)
    events = events.withColumn("hour", F.date_trunc("hour", "at"))
    hours = events.groupBy("user_id", "hour").agg(F.max("ad").alias("ad"), F.count("order").alias("orders"))
    earlier = F.last("ad", ignorenulls=True).over(Window.partitionBy("user_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1))
    carried = hours.withColumn("ad", earlier).where("orders > 0 AND ad IS NOT NULL").select("user_id", "hour", "ad", F.col("ad.event_time").alias("at"))
    alone = F.when(is_blank(F.col("user_id")), F.xxhash64("at", "order"))
    in_order = Window.partitionBy("user_id", "hour", alone).orderBy("at", F.col("order").isNotNull(), "ad").rowsBetween(Window.unboundedPreceding, 0)
    credited = events.unionByName(carried, allowMissingColumns=True).withColumn("ad", F.last("ad", ignorenulls=True).over(in_order))
    return credited.where(F.col("order").isNotNull()).select("user_id", "order.*", F.col("ad.ad_campaign").alias("ad_campaign"))


def campaign_revenue(credited: DataFrame) -> DataFrame:
    """Orders, distinct buyers and exact paid amount per campaign and day; buyers are reduced before they are counted."""
    per_buyer = credited.groupBy("ad_campaign", "day", "user_id").agg(F.count(F.lit(1)).alias("orders"), F.sum("pay_amount").alias("paid"))
    return per_buyer.groupBy("ad_campaign", "day").agg(
        F.sum("orders").alias("order_count"), F.count("user_id").alias("buyers"), F.coalesce(F.sum("paid"), F.lit(0)).cast(MONEY).alias("amount"))
