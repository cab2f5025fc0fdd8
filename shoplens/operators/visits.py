"""Visit flags: first click of a visitor ever, and first in each hour, day and month.

A visitor is a (user_id, channel_id) pair, compared as exact text.  Clicks of
a visitor are ordered by (event_time, topic_partition, topic_offset).

Because period labels never decrease along that order, "the label is greater
than the previous click's" is the same as "the first click carrying this
label".  So flags are found without a per-click sequential scan:

1. ``groupBy(user, channel, hour).min(struct(order, dims...))`` keeps one row
   per visitor-hour, the hour's first click.  The aggregate combines
   map-side, so a crawler sending a third of all clicks shrinks to one row per
   hour before the shuffle.
2. A window over those rows (``lag`` of the hour label per visitor) marks the
   first hour of each day and month and the first hour ever.  A visitor has at
   most one row per hour of the data's time span, so window partitions stay
   bounded however many clicks a visitor sends.
3. An optional stored last visit per visitor suppresses labels the visitor
   already had at that visit, and makes the visitor not new.

The flagged first clicks are a small table; reports aggregate it directly and
per-click outputs join it back by topic position, a unique key that spreads
evenly over partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import periods as P
from shoplens.functions.text import integer_or_null, row_key

POSITION = ("topic_partition", "topic_offset")
ORDER = ("event_time", "topic_partition", "topic_offset")
FLAGS = ("is_new", "is_hour_new", "is_day_new", "is_month_new")
#: Flag -> length of the label that it marks; the empty label stands for the first click ever.
LABEL_LENGTHS = {"is_new": 0, "is_hour_new": 10, "is_day_new": 8, "is_month_new": 6}
LAST_VISIT_CELL = "lastVisitedTime"
VISITED_SCHEMA = "user_id string, channel_id string, days map<int,int>, month string"


def visitor_key(user: Column, channel: Column) -> Column:
    """Row key of a visitor in the visit-history store: ``user:channel``."""
    return row_key(user, channel)


def stored_last_visits(history: DataFrame) -> DataFrame:
    """Usable stored last visits: ``row_key, last_visit_ms``.

    Rows whose ``lastVisitedTime`` cell is missing, empty, not an integer or no real time
    count as no history and are left out.
    """
    ms = integer_or_null(F.col("cells")[LAST_VISIT_CELL])
    return history.select("row_key", ms.alias("last_visit_ms")).where(P.from_epoch_ms(F.col("last_visit_ms")).isNotNull())


def hour_firsts(clicks: DataFrame, carry: tuple = ()) -> DataFrame:
    """First click of each visitor-hour: ``user_id, channel_id, hour, first`` (a struct of order and ``carry``)."""
    hour = P.label(F.col("event_time"), P.HOUR)
    first = F.min(F.struct(*[F.col(c) for c in ORDER + tuple(carry)])).alias("first")
    return clicks.groupBy("user_id", "channel_id", hour.alias("hour")).agg(first)


def visitors_of_key(key: Column) -> Column:
    """All visitors (``user_id``, ``channel_id``) that have this row key: one for each ':' in it."""
    parts = F.split(key, ":")
    return F.transform(F.sequence(F.lit(1), F.size(parts) - 1), lambda n: F.struct(
        F.array_join(F.slice(parts, F.lit(1), n), ":").alias("user_id"),
        F.array_join(F.slice(parts, n + 1, F.size(parts)), ":").alias("channel_id")))


def stored_visit_hours(last_visits: DataFrame) -> DataFrame:
    """``user_id, channel_id, hour`` of stored last visits."""
    keyed = last_visits.where(F.col("row_key").contains(":"))
    return keyed.select(F.inline(visitors_of_key(F.col("row_key"))), P.label(P.from_epoch_ms(F.col("last_visit_ms")), P.HOUR).alias("hour"))


def visited_days(hours: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """One row per visitor and month (see ``VISITED_SCHEMA``): its days with a bit for each hour in which the visitor came.

    ``hours`` has ``user_id, channel_id, hour``; ``earlier`` is a table of this kind that is added.
    """
    month, day = P.prefix(F.col("hour"), 6), F.substring("hour", 7, 2).cast("int")
    rows = hours.select("user_id", "channel_id", month.alias("month"), day.alias("day"), _hour_bit().alias("hours"))
    if earlier is not None:
        rows = rows.unionByName(earlier.select("user_id", "channel_id", "month", F.explode("days").alias("day", "hours")))
    days = rows.groupBy("user_id", "channel_id", "month", "day").agg(F.bit_or("hours").alias("hours"))
    entries = F.collect_list(F.struct("day", "hours"))
    return days.groupBy("user_id", "channel_id", "month").agg(F.map_from_entries(entries).alias("days")).select("user_id", "channel_id", "days", "month")


def _hour_bit() -> Column:
    return F.expr("shiftleft(1, int(substring(hour, 9, 2)))")


def drop_visited(flagged: DataFrame, visited: DataFrame) -> DataFrame:
    """Flags of visitor-hours without those for labels that the visitor has in ``visited`` (see :func:`visited_days`)."""
    known = visited.select("user_id", "channel_id", F.col("month").alias("_month"), F.col("days").alias("_days"))
    joined = flagged.withColumn("_month", P.prefix(F.col("hour"), 6)).join(known, ["user_id", "channel_id", "_month"], "left")
    hours = F.coalesce(F.try_element_at("_days", F.substring("hour", 7, 2).cast("int")), F.lit(0))
    in_month = F.col("_days").isNotNull()
    seen = {"is_new": in_month, "is_month_new": in_month, "is_day_new": hours != 0, "is_hour_new": hours.bitwiseAND(_hour_bit()) != 0}
    return joined.withColumns({flag: F.col(flag) * (~s).cast("int") for flag, s in seen.items()}).drop("_month", "_days").where("is_hour_new = 1")


def flag_hour_firsts(per_hour: DataFrame, last_visits: DataFrame | None = None) -> DataFrame:
    """Flags of visitor-hour first clicks (see :func:`first_visits`); keeps the rows whose hour flag is 1."""
    # One shuffle by the visitor's store key serves both the window (grouped by key, user and channel,
    # so two visitors whose key texts collide stay apart) and the join with stored history.
    # Without stored history it is by the visitor, as in later joins by visitor.
    visitor = ["user_id", "channel_id"]
    if last_visits is None:
        per_hour = per_hour.repartition(*visitor)
    else:
        per_hour = per_hour.withColumn("_visitor_key", visitor_key(*map(F.col, visitor))).repartition("_visitor_key")
        visitor = ["_visitor_key", *visitor]
    prev = F.lag("hour").over(Window.partitionBy(*visitor).orderBy("hour"))
    day, month = P.prefix(F.col("hour"), 8), P.prefix(F.col("hour"), 6)
    per_hour = per_hour.withColumns({
        "first_ever": prev.isNull(),
        "first_of_day": prev.isNull() | (P.prefix(prev, 8) != day),
        "first_of_month": prev.isNull() | (P.prefix(prev, 6) != month),
    })

    if last_visits is None:
        flags = {
            "is_new": F.col("first_ever"),
            "is_hour_new": F.lit(True),
            "is_day_new": F.col("first_of_day"),
            "is_month_new": F.col("first_of_month"),
        }
    else:
        stored = last_visits.select(
            F.col("row_key").alias("_stored_key"),
            P.label(P.from_epoch_ms(F.col("last_visit_ms")), P.HOUR).alias("_stored_hour"),
        )
        per_hour = per_hour.join(stored, F.col("_visitor_key") == F.col("_stored_key"), "left")
        seen = F.col("_stored_hour")
        no_history = F.col("_stored_key").isNull()
        flags = {
            "is_new": F.col("first_ever") & no_history,
            "is_hour_new": no_history | (F.col("hour") != seen),
            "is_day_new": F.col("first_of_day") & (no_history | (day != P.prefix(seen, 8))),
            "is_month_new": F.col("first_of_month") & (no_history | (month != P.prefix(seen, 6))),
        }
    per_hour = per_hour.withColumns({k: v.cast("int") for k, v in flags.items()})
    return per_hour.where(F.col("is_hour_new") == 1).select(
        "user_id", "channel_id", "hour", "first.*", *FLAGS
    )


def first_visits(clicks: DataFrame, last_visits: DataFrame | None = None, carry: tuple = (),
                 visited: DataFrame | None = None) -> DataFrame:
    """The flagged first clicks: one row per visitor-hour whose hour flag is 1.

    Columns: user_id, channel_id, hour, the click's position and event_time,
    the ``carry`` columns of that click, and the four flags as int.  Every
    other click of the input has all flags 0.  ``visited`` holds hours of
    earlier clicks, whose labels are not new.
    """
    flagged = flag_hour_firsts(hour_firsts(clicks, carry), last_visits)
    return flagged if visited is None else drop_visited(flagged, visited)


def put_flags(clicks: DataFrame, firsts: DataFrame) -> DataFrame:
    """Every click with its four visit flags: those of the flagged first clicks, 0 on all others."""
    joined = clicks.join(firsts.select(*POSITION, *FLAGS), list(POSITION), "left")
    return joined.fillna(0, subset=list(FLAGS))


def flag_clicks(clicks: DataFrame, last_visits: DataFrame | None = None) -> DataFrame:
    """Every click with its four visit flags."""
    return put_flags(clicks, first_visits(clicks, last_visits))


def last_seen(clicks: DataFrame) -> DataFrame:
    """Greatest event time per visitor, late arrivals counted by their event time."""
    return clicks.groupBy("user_id", "channel_id").agg(F.max("event_time").alias("last_visit"))
