"""Visit flags and channel reports on hand-worked clicks."""

from __future__ import annotations

from pyspark.sql import functions as F

from shoplens.operators import clicks as C
from shoplens.operators import reports as R
from shoplens.operators import visits as V
from tests.builders import click_message, envelope, keyed, ms, topic

# seq, user, channel, time, network; user 11 on channel 1 must not be user 1 on channel 11.
CASE = [
    (1, 1, 11, "2024-01-31 22:10:00", "A"),
    (2, 1, 11, "2024-01-31 22:10:01", "B"),
    (3, 1, 11, "2024-01-31 23:00:00", "B"),
    (4, 11, 1, "2024-01-31 23:30:00", "A"),
    (5, 1, 11, "2024-02-01 00:00:00", "A"),
    (6, 1, 11, "2024-02-02 09:00:00", "A"),
]
# seq -> (new, hour, day, month)
EXPECTED = {1: (1, 1, 1, 1), 2: (0, 0, 0, 0), 3: (0, 1, 0, 0), 4: (1, 1, 1, 1), 5: (0, 1, 1, 1), 6: (0, 1, 1, 0)}


def _clicks(spark, rows=CASE):
    values = [envelope(click_message(u, c, network=n), ms(t)) for _, u, c, t, n in rows]
    return C.decode_clicks(topic(spark, values))


def test_flags_follow_first_click_per_label(spark):
    out = V.flag_clicks(_clicks(spark)).orderBy("topic_offset").collect()
    got = {r.topic_offset + 1: (r.is_new, r.is_hour_new, r.is_day_new, r.is_month_new) for r in out}
    assert got == EXPECTED


def test_flags_do_not_depend_on_row_order(spark):
    shuffled = [CASE[i] for i in (5, 2, 0, 4, 1, 3)]
    values = [envelope(click_message(u, c, network=n), ms(t)) for _, u, c, t, n in shuffled]
    out = V.flag_clicks(C.decode_clicks(topic(spark, values))).collect()
    by_time = {r.event_time.strftime("%Y-%m-%d %H:%M:%S"): (r.is_new, r.is_hour_new, r.is_day_new, r.is_month_new)
               for r in out}
    assert by_time == {t: EXPECTED[s] for s, _, _, t, _ in CASE}


def test_channel_reports_match_hand_worked_values(spark):
    wide, firsts = R.report_inputs(_clicks(spark), None)
    pv_uv = {(r.period): (r.pv, r.uv) for r in R.pv_uv(wide, firsts).where(F.col("channel_id") == "11").collect()}
    assert pv_uv["2024013122"] == (2, 1)
    assert pv_uv["2024013123"] == (1, 1)
    assert pv_uv["202401"] == (3, 1)
    assert pv_uv["202402"] == (2, 1)
    fresh = {r.period: (r.new_count, r.old_count) for r in R.freshness(wide, firsts).where(F.col("channel_id") == "11").collect()}
    assert fresh["2024013122"] == (1, 0)
    assert fresh["2024013123"] == (0, 1)
    assert fresh["202401"] == (1, 0)
    assert fresh["202402"] == (0, 1)
    net = {(r.network, r.period): (r.pv, r.uv, r.new_count, r.old_count)
           for r in R.by_network(wide, firsts).where(F.col("channel_id") == "11").collect()}
    assert net[("A", "20240131")] == (1, 1, 1, 0)
    assert net[("B", "20240131")] == (2, 0, 0, 0)


def test_own_measures_are_summed_per_report_row(spark):
    sums = {"long_ids": F.when(F.length("user_id") > 1, F.lit(10)), "clicks": F.lit(1)}
    rows = R.one_pass_report(_clicks(spark), None, ("network",), measures=("uv",), sums=sums).where("grain = 'month'").collect()
    assert {(r.channel_id, r.network, r.period): (r.uv, r.long_ids, r.clicks) for r in rows} == {
        ("11", "A", "202401"): (1, None, 1), ("11", "B", "202401"): (0, None, 2),
        ("11", "A", "202402"): (1, None, 2), ("1", "A", "202401"): (1, 10, 1)}


def test_stored_history_suppresses_seen_labels(spark):
    # Visitor 1:11 last visited in hour 2024013122; visitor 11:1 has an unusable stored time.
    history = keyed(spark, [("1:11", {"lastVisitedTime": str(ms("2024-01-31 22:59:00"))}),
                            ("11:1", {"lastVisitedTime": "n/a"})])
    out = V.flag_clicks(_clicks(spark), V.stored_last_visits(history)).orderBy("topic_offset").collect()
    got = {r.topic_offset + 1: (r.is_new, r.is_hour_new, r.is_day_new, r.is_month_new) for r in out}
    assert got == {1: (0, 0, 0, 0), 2: (0, 0, 0, 0), 3: (0, 1, 0, 0), 4: (1, 1, 1, 1),
                   5: (0, 1, 1, 1), 6: (0, 1, 1, 0)}


def test_late_click_counts_in_its_own_period(spark):
    rows = [(i, 5, 3, t, "A") for i, t in enumerate(
        ["2024-03-01 10:05:00", "2024-03-01 10:06:00", "2024-03-01 10:07:00",
         "2024-03-01 09:55:00", "2024-03-01 10:10:00"], start=1)]
    wide, firsts = R.report_inputs(_clicks(spark, rows), None)
    got = {r.period: (r.pv, r.uv) for r in R.pv_uv(wide, firsts).where(F.col("grain") == "hour").collect()}
    assert got == {"2024030109": (1, 1), "2024030110": (4, 1)}


def test_last_seen_uses_event_time_not_arrival(spark):
    rows = [(1, 7, 2, "2024-03-01 10:00:00", "A"), (2, 7, 2, "2024-03-01 09:00:00", "A")]
    (row,) = V.last_seen(_clicks(spark, rows)).collect()
    assert row.last_visit.strftime("%H:%M") == "10:00"


def test_address_skips_null_parts_and_month_rows_use_month_labels(spark):
    values = [envelope(click_message(1, 2, country="cn", province=None, city="c1"), ms("2024-01-31 22:10:00")),
              envelope(click_message(3, 2, country=None, province=None, city=None), ms("2024-01-31 23:10:00"))]
    wide, firsts = R.report_inputs(C.decode_clicks(topic(spark, values)), None)
    assert sorted(r.address for r in wide.collect()) == ["", "cnc1"]
    months = R.by_area(wide, firsts).where(F.col("grain") == "month").collect()
    assert sorted((r.area, r.period, r.pv) for r in months) == [("", "202401", 1), ("cnc1", "202401", 1)]


def test_labels_are_utc_whatever_the_session_zone(spark, sf0001):
    from shoplens.plans import clickstream

    spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
    try:
        hours = {r.period for r in clickstream.channel_pv_uv(spark, sf0001).where(F.col("grain") == "hour").collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    expected = {r.period for r in clickstream.channel_pv_uv(spark, sf0001).where(F.col("grain") == "hour").collect()}
    assert hours == expected
