"""Channel traffic reports.

Every report is one template: page views (``pv``, the sum of click weights),
unique visitors (``uv``, clicks whose flag for the grain is 1), new visitors
(first click ever) and returning visitors (``uv - new``: seen before, first
visit of the period), keyed by channel, optional dimensions, grain and period.

Attribution is first-touch: a visitor counts in ``uv``, ``new_count`` and
``old_count`` only under the dimension values of the click that carries the
flag, so a row may have ``pv > 0`` and ``uv = 0`` and each breakdown sums to
the channel report.

The template never joins clicks to flags.  Click rows contribute ``pv`` and
the flagged first clicks (see :mod:`shoplens.operators.visits`) contribute
``uv``/``new``; the two row sets are unioned, fanned out to one row per grain
with ``inline`` and summed in a single partially-aggregated ``groupBy``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import periods as P
from shoplens.operators import visits as V

# (grain, label length, flag column) of the click reports.
HOUR = ("hour", 10, "is_hour_new")
DAY = ("day", 8, "is_day_new")
MONTH = ("month", 6, "is_month_new")
ALL_GRAINS = (HOUR, DAY, MONTH)

VISIT_MEASURES = ("pv", "uv", "new_count", "old_count")

# Dimensions the report presets break channels down by.
REPORT_DIMENSIONS = ("address", "network", "browser", "source")


def address(country: Column, province: Column, city: Column) -> Column:
    """Country, province and city joined with no separator, null parts skipped."""
    return F.concat_ws("", country, province, city)


def with_dimensions(clicks: DataFrame, extra: dict[str, Column] | None = None) -> DataFrame:
    """Decoded clicks plus ``address``, the UTC ``hour`` label and any ``extra`` dimension columns.

    ``extra`` maps a dimension name to any column expression over the click,
    so a report can break channels down by something derived, for example
    ``{"device": F.lower(F.trim("browser"))}``.
    """
    return clicks.withColumns({
        "address": address(F.col("country"), F.col("province"), F.col("city")),
        "hour": P.label(F.col("event_time"), P.HOUR),
        **(extra or {}),
    })


def report_inputs(clicks: DataFrame, last_visits: DataFrame | None, visited: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(clicks with dimensions, flagged first clicks carrying those dimensions)."""
    wide = with_dimensions(clicks)
    firsts = V.first_visits(wide, last_visits, REPORT_DIMENSIONS, visited)
    return wide, firsts


def _hourly(clicks: DataFrame, firsts: DataFrame, keys: list[str]) -> DataFrame:
    """Page views, and visitors and new ones by flag, per ``keys`` and hour.

    Summed before they are fanned out to grains and breakdowns, so that the fan-out runs on rows bounded by values x hours.
    """
    flags = [flag for _, _, flag in ALL_GRAINS]
    zero = F.lit(0).cast("bigint")
    views = clicks.groupBy(*keys, "hour").agg(F.sum("weight").alias("pv")).select(
        *keys, "hour", "pv", *[zero.alias(name) for flag in flags for name in (flag, f"new_{flag}")])
    counts = [F.sum(value).alias(name) for flag in flags for name, value in ((flag, F.col(flag)), (f"new_{flag}", F.col(flag) * F.col("is_new")))]
    visits = firsts.groupBy(*keys, "hour").agg(*counts)
    return views.unionByName(visits.withColumn("pv", zero))


def _fan(grains: tuple) -> Column:
    """The periods that a row of :func:`_hourly` counts in."""
    return F.array(*[
        F.struct(
            F.lit(grain).alias("grain"),
            P.prefix(F.col("hour"), length).alias("period"),
            F.col(flag).alias("flag"),
            F.col(f"new_{flag}").alias("new"),
        )
        for grain, length, flag in grains
    ])


def visit_report(
    clicks: DataFrame,
    firsts: DataFrame,
    dimensions: tuple[str, ...] = (),
    grains: tuple = ALL_GRAINS,
    measures: tuple[str, ...] = VISIT_MEASURES,
) -> DataFrame:
    """The report template: measures by channel, ``dimensions``, grain and period.

    ``clicks`` must have the dimension columns and ``hour``; ``firsts`` is the
    output of :func:`report_inputs` (or ``first_visits`` carrying the same
    dimensions).  ``grains`` is a subset of :data:`ALL_GRAINS`.
    """
    keys = ["channel_id", *dimensions]
    rows = _hourly(clicks, firsts, keys).select(*keys, "pv", F.inline(_fan(grains)))
    out = rows.groupBy(*keys, "grain", "period").agg(
        F.sum("pv").alias("pv"),
        F.sum("flag").alias("uv"),
        F.sum("new").alias("new_count"),
    ).withColumn("old_count", F.col("uv") - F.col("new_count"))
    return out.select(*keys, "grain", "period", *measures)


def report(clicks: DataFrame, keys: tuple[str, ...], measures: dict[str, Column], grains: tuple = ALL_GRAINS) -> DataFrame:
    """A report of any measures: aggregates over the clicks of each of ``keys``, grain and period.

    Measures may be any aggregate, such as distinct counts, means or sketches.
    ``clicks`` need the columns of decoded clicks.
    """
    hour = P.label(F.col("event_time"), P.HOUR)
    fan = F.array(*[F.struct(F.lit(grain).alias("grain"), P.prefix(hour, length).alias("period")) for grain, length, _ in grains])
    return clicks.select("*", F.inline(fan)).groupBy(*keys, "grain", "period").agg(*[value.alias(name) for name, value in measures.items()])


def stay_ms() -> Column:
    """Length of a click's stay; null unless it has both times and ends no earlier than it began."""
    length = P.epoch_ms(F.col("leave_time")) - P.epoch_ms(F.col("entry_time"))
    return F.when(length >= 0, length)


def category_interest(clicks: DataFrame) -> DataFrame:
    """What visitors look at per product category: views, users, products, the most viewed product and the mean stay."""
    keys = ("category_id", "grain", "period")
    totals = report(clicks, keys[:1], {
        "pv": F.sum("weight"), "users": F.count_distinct("user_id"), "products": F.count_distinct("product_id"), "mean_stay_ms": F.avg(stay_ms())})
    views = report(clicks.where("product_id IS NOT NULL"), (keys[0], "product_id"), {"views": F.sum("weight")})
    first = F.min_by("product_id", F.struct(-F.col("views"), F.col("product_id")))
    top = views.groupBy(*keys).agg(first.alias("top_product")).withColumnsRenamed({k: f"_{k}" for k in keys})
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    return totals.join(top, same, "left").select(*keys, "pv", "users", "products", "top_product", "mean_stay_ms")


#: Registers of a sketch of users, as a power of two: a standard error of 1.6 %.
SKETCH_SIZE = 12


def daily_users(clicks: DataFrame) -> DataFrame:
    """``channel_id, day, users``: a sketch of the users of each channel and day, which can be merged with others."""
    day = P.label(F.col("event_time"), P.DAY)
    return clicks.groupBy("channel_id", day.alias("day")).agg(F.hll_sketch_agg("user_id", SKETCH_SIZE).alias("users"))


def merged_users(sketches: DataFrame) -> DataFrame:
    """One sketch per channel and day from several tables of :func:`daily_users`."""
    return sketches.groupBy("channel_id", "day").agg(F.hll_union_agg("users").alias("users"))


def active_users(sketches: DataFrame) -> DataFrame:
    """Estimated distinct users of the 1, 7 and 30 days that end with each day, per channel and (``channel_id`` null) on the whole site."""
    site = sketches.groupBy("day").agg(F.hll_union_agg("users").alias("users"))
    rows = sketches.select("channel_id", "day", "users").unionByName(site, allowMissingColumns=True)
    number = F.unix_date(F.to_date("day", P.DAY))
    spans = {"daily_users": 1, "weekly_users": 7, "monthly_users": 30}
    windows = {name: Window.partitionBy("channel_id").orderBy(number).rangeBetween(1 - days, 0) for name, days in spans.items()}
    estimates = [F.hll_sketch_estimate(F.hll_union_agg("users").over(w)).cast("double").alias(name) for name, w in windows.items()]
    return rows.select("channel_id", "day", *estimates)


def _click_report(wide: DataFrame, dimensions: tuple[str, ...], grains: tuple, measures: dict) -> DataFrame:
    """Measures of clicks alone, each (aggregate, column over the click): reduced per hour, then per grain."""
    keys = ["channel_id", *dimensions]
    per_hour = wide.groupBy(*keys, "hour").agg(*[reduce(value).alias(name) for name, (reduce, value) in measures.items()])
    fan = F.array(*[F.struct(F.lit(grain).alias("grain"), P.prefix(F.col("hour"), length).alias("period")) for grain, length, _ in grains])
    return per_hour.select(*keys, *measures, F.inline(fan)).groupBy(*keys, "grain", "period").agg(
        *[reduce(name).alias(name) for name, (reduce, _) in measures.items()])


def one_pass_report(
    clicks: DataFrame,
    last_visits: DataFrame | None,
    dimensions: tuple[str, ...] = (),
    grains: tuple = ALL_GRAINS,
    measures: tuple[str, ...] = VISIT_MEASURES,
    sums: dict[str, Column] | None = None,
    greatest: dict[str, Column] | None = None,
) -> DataFrame:
    """The report template straight from decoded clicks, decoding them once.

    ``sums`` and ``greatest`` add measures of the caller's own: each names a
    column over the click that is summed, or of which the greatest value is
    taken, per report row; nulls are skipped.  Visitors are only looked at if
    ``measures`` asks for them.

    One ``GROUPING SETS`` aggregate over the clicks yields both the page
    views per (channel, dimensions, hour) and the first click of each
    visitor-hour.  Both kinds of rows then travel one linear plan, so the
    clicks are scanned and parsed a single time:

    * the first-visit window partitions first-click rows per visitor and
      page-view rows per (channel, hour), so no window partition grows with
      the number of clicks;
    * the history join gives page-view rows a key that matches no store row
      and spreads over partitions instead of piling onto one null key;
    * a last fan-out to grains and one ``groupBy`` sum both kinds of rows.

    Same output as :func:`visit_report` on :func:`report_inputs`.
    """
    own = {name: (F.sum, value) for name, value in (sums or {}).items()}
    own |= {name: (F.max, value) for name, value in (greatest or {}).items()}
    wide = clicks if "hour" in clicks.columns else with_dimensions(clicks)
    if set(measures) <= {"pv"}:
        return _click_report(wide, dimensions, grains, {"pv": (F.sum, F.col("weight"))} | own).select(
            "channel_id", *dimensions, "grain", "period", *measures, *own)
    cols = ["user_id", "channel_id", *dimensions, "hour"]
    firsts_set = ["user_id", "channel_id", "hour"]
    views_set = ["channel_id", *dimensions, "hour"]
    bit = {c: 1 << (len(cols) - 1 - i) for i, c in enumerate(cols)}
    firsts_id = sum(bit[c] for c in cols if c not in firsts_set)
    order = F.struct(*[F.col(c) for c in V.ORDER + tuple(dimensions)])
    agg = wide.groupingSets([firsts_set, views_set], *cols).agg(
        F.sum("weight").alias("weight"), F.min(order).alias("first"), F.grouping_id().alias("_set"),
        *[reduce(value).alias(name) for name, (reduce, value) in own.items()])
    is_first = F.col("_set") == firsts_id

    hour = F.col("hour")
    # First-click rows are keyed by the visitor's store key, page-view rows by a key that matches no
    # store row (it starts with a NUL) and spreads by channel and hour.  One shuffle by that key serves
    # both the window below and the history join.
    key = F.when(is_first, V.visitor_key(F.col("user_id"), F.col("channel_id"))).otherwise(
        F.concat(F.lit("\u0000"), F.col("channel_id"), F.lit(":"), hour))
    agg = agg.withColumn("_key", key).repartition("_key")
    part = [F.col("_key"), F.col("user_id"), F.col("channel_id"), F.col("_set"), F.when(~is_first, hour)]
    prev = F.lag("hour").over(Window.partitionBy(*part).orderBy("hour"))
    rows = agg.withColumns({
        "_first_ever": prev.isNull(),
        "_first_of_day": prev.isNull() | (P.prefix(prev, 8) != P.prefix(hour, 8)),
        "_first_of_month": prev.isNull() | (P.prefix(prev, 6) != P.prefix(hour, 6)),
    })
    if last_visits is None:
        no_history, seen = F.lit(True), F.lit(None).cast("string")
    else:
        stored = last_visits.select(
            F.col("row_key").alias("_stored_key"),
            P.label(P.from_epoch_ms(F.col("last_visit_ms")), P.HOUR).alias("_stored_hour"))
        rows = rows.join(stored, F.col("_key") == F.col("_stored_key"), "left")
        no_history, seen = F.col("_stored_key").isNull(), F.col("_stored_hour")
    hour_new = no_history | (hour != seen)
    flags = {
        "is_new": F.col("_first_ever") & no_history,
        "is_hour_new": hour_new,
        "is_day_new": F.col("_first_of_day") & (no_history | (P.prefix(hour, 8) != P.prefix(seen, 8))),
        "is_month_new": F.col("_first_of_month") & (no_history | (P.prefix(hour, 6) != P.prefix(seen, 6))),
    }
    zero = F.lit(0).cast("bigint")
    keys = ["channel_id", *dimensions]
    rows = rows.where(~is_first | hour_new).select(
        "channel_id",
        *[F.when(is_first, F.col(f"first.{d}")).otherwise(F.col(d)).alias(d) for d in dimensions],
        "hour",
        F.when(is_first, zero).otherwise(F.col("weight")).alias("pv"),
        *[F.when(~is_first, F.col(name)).alias(name) for name in own],
        *[F.when(is_first, v.cast("bigint")).otherwise(zero).alias(k) for k, v in flags.items()],
    )
    fan = F.array(*[
        F.struct(F.lit(grain).alias("grain"), P.prefix(F.col("hour"), length).alias("period"),
                 F.col(flag).alias("flag"))
        for grain, length, flag in grains
    ])
    rows = rows.select(*keys, "pv", *own, "is_new", F.inline(fan))
    out = rows.groupBy(*keys, "grain", "period").agg(
        F.sum("pv").alias("pv"),
        F.sum("flag").alias("uv"),
        F.sum(F.col("flag") * F.col("is_new")).alias("new_count"),
        *[reduce(name).alias(name) for name, (reduce, _) in own.items()],
    ).withColumn("old_count", F.col("uv") - F.col("new_count"))
    return out.select(*keys, "grain", "period", *measures, *own)


def pv_uv(clicks: DataFrame, firsts: DataFrame) -> DataFrame:
    return visit_report(clicks, firsts, measures=("pv", "uv"))


def freshness(clicks: DataFrame, firsts: DataFrame) -> DataFrame:
    return visit_report(clicks, firsts, measures=("new_count", "old_count"))


def by_area(clicks: DataFrame, firsts: DataFrame) -> DataFrame:
    return visit_report(clicks, firsts, ("address",)).withColumnRenamed("address", "area")


def by_network(clicks: DataFrame, firsts: DataFrame) -> DataFrame:
    return visit_report(clicks, firsts, ("network",))


def by_browser(clicks: DataFrame, firsts: DataFrame) -> DataFrame:
    """Browser breakdown at the hour grain only."""
    out = visit_report(clicks, firsts, ("browser",), grains=(HOUR,))
    return out.select("channel_id", "browser", F.col("period").alias("hour"), *VISIT_MEASURES)


def channel_visits(clicks: DataFrame) -> DataFrame:
    """All-time visits per channel (sum of weights), the hot-channel counter."""
    return clicks.groupBy("channel_id").agg(F.sum("weight").alias("visits"))


def top_channels(visits: DataFrame, k: int) -> DataFrame:
    """The ``k`` channels with most visits, ties by channel id, ranked 1..k."""
    top = visits.orderBy(F.col("visits").desc(), F.col("channel_id").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("visits").desc(), F.col("channel_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "channel_id", "visits")


def window_visits(clicks: DataFrame, size: str = "3 seconds") -> DataFrame:
    """Visits per channel in tumbling event-time windows aligned to the epoch."""
    out = clicks.groupBy("channel_id", F.window("event_time", size).alias("w")).agg(
        F.sum("weight").alias("visits")
    )
    return out.select("channel_id", F.col("w.start").alias("window_start"),
                      F.col("w.end").alias("window_end"), "visits")


def approx_daily_visitors(clicks: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct users per channel and day (HyperLogLog++), exact page views."""
    day = P.label(F.col("event_time"), P.DAY)
    out = clicks.groupBy("channel_id", day.alias("day")).agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("uv_estimate"),
        F.sum("weight").alias("pv"),
    )
    return out


# grouping_id() of each grouping set of :func:`store_deltas`, with the grouped columns
# (channel_id, address, network, browser, grain, period): a set bit marks a column left out.
_CHANNEL_SET = 0b011101   # channel_id, grain
_PERIOD_SET = 0b011100    # channel_id, grain, period
_AREA_SET = 0b001100      # channel_id, address, grain, period
_NETWORK_SET = 0b010100   # channel_id, network, grain, period
_BROWSER_SET = 0b011000   # channel_id, browser, grain, period


def store_deltas(clicks: DataFrame, firsts: DataFrame) -> DataFrame:
    """A run's rows for all six click stores from one aggregation.

    Page views and flagged first clicks, summed per (channel, dimensions,
    hour), are fanned out to their grains once, and a single ``GROUPING SETS``
    aggregate computes the channel, area, network and browser breakdowns
    together: one Expand and one shuffle instead of one per report.  Each aggregated row then becomes the
    store rows it feeds.  Columns: ``store, row_key, labels`` (the cells that
    name a new row), ``visits, pv, uv, new_count, old_count`` (null where a
    store has no such counter).
    """
    dims = ["channel_id", "address", "network", "browser"]
    rows = _hourly(clicks, firsts, dims).select(*dims, "pv", F.inline(_fan(ALL_GRAINS)))
    c, a, n, b, g, p = (F.col(x) for x in ("channel_id", "address", "network", "browser", "grain", "period"))
    agg = rows.groupingSets([[c, g], [c, g, p], [c, a, g, p], [c, n, g, p], [c, b, g, p]], c, a, n, b, g, p).agg(
        F.sum("pv").alias("pv"), F.sum("flag").alias("uv"),
        F.sum("new").alias("new_count"), F.grouping_id().alias("_set"))
    agg = agg.withColumn("old_count", F.col("uv") - F.col("new_count"))

    def entry(store, when, key, labels, measures):
        values = {m: (F.col(m) if m in measures else F.lit(None).cast("bigint")) for m in
                  ("pv", "uv", "new_count", "old_count")}
        visits_value = F.col("pv") if "visits" in measures else F.lit(None).cast("bigint")
        label_map = F.create_map(*[x for k, v in labels for x in (F.lit(k), v)])
        return F.when(when, F.struct(
            F.lit(store).alias("store"), key.alias("row_key"), label_map.alias("labels"),
            visits_value.alias("visits"), *[v.alias(m) for m, v in values.items()]))

    s = F.col("_set")
    def key(*parts):
        return F.concat_ws(":", *parts)
    hour_only = g == "hour"
    entries = F.array(
        entry("channel", (s == _CHANNEL_SET) & hour_only, c, [("channelId", c)], ("visits",)),
        entry("channel_pvuv", s == _PERIOD_SET, key(c, p), [("channelId", c), ("yearMonthDayHour", p)], ("pv", "uv")),
        entry("channel_freshness", s == _PERIOD_SET, key(c, p), [("channelId", c), ("date", p)],
              ("new_count", "old_count")),
        entry("channel_area", s == _AREA_SET, key(c, a, p), [("channelId", c), ("area", a), ("date", p)],
              VISIT_MEASURES),
        entry("channel_network", s == _NETWORK_SET, key(c, n, p), [("channelId", c), ("network", n), ("date", p)],
              VISIT_MEASURES),
        entry("channel_browser", (s == _BROWSER_SET) & hour_only, key(c, b, p),
              [("channelId", c), ("browser", b), ("date", p)], VISIT_MEASURES),
    )
    return agg.select(F.inline(entries)).where(F.col("store").isNotNull())
