"""Decoders set aside bad messages with the first failing reason and keep good text exactly."""

from __future__ import annotations

import json
import re

from shoplens.operators import ads as A
from shoplens.operators import changes as CH
from shoplens.operators import clicks as C
from shoplens.operators import orders as O
from tests.builders import click_message, envelope, keyed, ms, topic

T = ms("2026-03-01 00:00:00")


def test_click_rejects_reasons(spark):
    # Deliberately broken envelopes and messages, made up for the test.
    values = [
        None,
        '{"count":1,"message":"{\\"userID\\":1',
        json.dumps({"count": 1, "message": click_message(1, 2)}),
        json.dumps({"count": "1", "message": click_message(1, 2), "timestamp": T}),
        json.dumps({"count": 1, "message": "heartbeat", "timestamp": T}),
        envelope(click_message(" \t", 2), T),
        envelope(click_message(1, None), T),
        envelope(click_message("1", 2, network="中国 ", browserType=...), T, count=2),
    ]
    df = topic(spark, values)
    reasons = {r.topic_offset: r.reason for r in C.click_rejects(df).collect()}
    assert reasons == {0: "bad_envelope", 1: "bad_envelope", 2: "no_timestamp", 3: "no_count",
                       4: "bad_message", 5: "no_user", 6: "no_channel"}
    (good,) = C.decode_clicks(df).collect()
    assert (good.user_id, good.channel_id, good.weight, good.network, good.browser) == ("1", "2", 2, "中国 ", None)


def test_numbers_keep_their_digits_and_the_last_of_repeated_members_counts(spark):
    messages = [
        '{"channelID":1.50,"userID": 1e2,"categoryID":-0.10,"produceID":"2.50","source":"x 3.70"}',
        '{"channelID":7,"userID":1.5,"userID":2.50,"source":"\\"userID\\": 9.90"}',
        '{"channelID":12345678901234567890,"userID":1.0,"userID":"3.0"}',
    ]
    rows = C.decode_clicks(topic(spark, [envelope(m, T) for m in messages] + [envelope(messages[0], T).replace("{", '{"count":"none",', 1)]))
    assert [(r.channel_id, r.user_id, r.category_id, r.product_id, r.source) for r in rows.orderBy("topic_offset").collect()] == [
        ("1.50", "1e2", "-0.10", "2.50", "x 3.70"), ("7", "2.50", None, None, '"userID": 9.90'), ("12345678901234567890", "3.0", None, None, None), ("1.50", "1e2", "-0.10", "2.50", "x 3.70")]
    ad = A.decode_ads(topic(spark, [envelope('{"t_id":1.50,"t_id":2.50,"user_id":"7"}', T)]))
    assert "2.50" in ad.first().asDict().values()


def test_ad_time_zones_and_click_flag(spark):
    def ad(ts, click):
        body = {"t_id": 5, "corpurin": 6, "user_id": "1", "timestamp": ts}
        if click is not ...:
            body["click_user_id"] = click
        return envelope(json.dumps(body), T)
    values = [ad("2026-02-26T08:50:19.008CST", "1"), ad("2026-02-26T08:50:19.008GMT+08:00", ...),
              ad("2026-02-26T00:50:19.008UTC", "\t"), ad("2026/02/26 00:50", None), ad("2026-02-26T08:50:19.008PST", "2")]
    ads = A.decode_ads(topic(spark, values))
    history = keyed(spark, [("1:3", {})])
    out = A.enrich_ads(ads, A.known_users(history)).orderBy("topic_offset").collect()
    times = [r.event_time.strftime("%Y-%m-%d %H:%M:%S.%f") if r.event_time else None for r in out]
    assert times[:3] == ["2026-02-26 00:50:19.008000"] * 3
    assert times[3:] == [None, None]
    assert [r.click_cnt for r in out] == [1, 0, 0, 0, 1]
    assert [r.is_new for r in out] == [0] * 5
    assert out[0].ad_id == "5" and out[0].advertiser_id == "6"


def test_ad_encode_writes_nulls_and_round_trips_text(spark):
    body = {"t_id": 1, "corpurin": 2, "city": "翠屏市", "user_id": "9", "timestamp": "x"}
    ads = A.decode_ads(topic(spark, [envelope(json.dumps(body, ensure_ascii=False), T)]))
    (row,) = A.encode_ads(A.enrich_ads(ads, A.known_users(keyed(spark, [])))).collect()
    got = json.loads(row.value)
    assert got["city"] == "翠屏市" and got["host"] is None and got["click_user_id"] is None
    assert got["is_new"] == 1 and got["click_cnt"] == 0 and got["ad_campaigns"] is None
    assert set(got) == {"t_id", "corpurin", "host", "device_type", "ad_source", "ad_media", "ad_campaigns",
                        "city", "timestamp", "user_id", "click_user_id", "is_new", "click_cnt"}


def test_order_rejects_and_amounts(spark):
    base = {"orderId": "1", "merchantId": "m", "payMethod": "1", "payAmount": "300", "createTime": "2026-01-01 10:00:00"}
    rows = [("a", base), ("b", {**base, "createTime": ""}), ("c", {k: v for k, v in base.items() if k != "createTime"}),
            ("d", {**base, "createTime": "0000-00-00 00:00:00"}), ("e", {**base, "createTime": "2026-02-30 10:00:00"}),
            ("f", {**base, "createTime": "2026/01/01 10:00"}), ("g", {**base, "payAmount": "N/A"}),
            ("h", {**base, "payAmount": "-12.5"}), ("i", {**base, "payAmount": "1.234"})]
    replica = keyed(spark, rows)
    assert {r.row_key: r.reason for r in O.order_rejects(replica).collect()} == {
        "b": "no_create_time", "c": "no_create_time", "d": "bad_create_time", "e": "bad_create_time",
        "f": "bad_create_time"}
    amounts = {r.row_key: r.pay_amount for r in O.decode_orders(replica).collect()}
    assert str(amounts["a"]) == "300.00" and amounts["g"] is None and str(amounts["h"]) == "-12.50"
    assert amounts["i"] is None


def test_order_totals_by_grain(spark):
    rows = [(str(i), {"merchantId": "m", "payMethod": "1", "payAmount": a, "createTime": t})
            for i, (a, t) in enumerate([("10.00", "2023-12-31 10:00:00"), ("25.50", "2023-12-31 11:00:00"),
                                        ("10.00", "2024-01-01 00:00:00")])]
    orders = O.enrich_orders(keyed(spark, rows))
    for key in ("merchant_id", "pay_method"):
        got = {r.period: (r.order_count, str(r.amount)) for r in O.revenue(orders, key).collect()}
        assert got == {"20231231": (2, "35.50"), "202312": (2, "35.50"), "2023": (2, "35.50"),
                       "20240101": (1, "10.00"), "202401": (1, "10.00"), "2024": (1, "10.00")}


def _change(op, offset, columns, valid_as_text=False):
    entries = [{"columnName": n, "columnValue": v, "isValid": (str(c).lower() if valid_as_text else c)}
               for n, v, c in columns]
    return json.dumps({"columnValueList": entries, "dbName": "shop", "tableName": "items", "eventType": op,
                       "logFileName": "db-bin.000002", "logFileOffset": offset, "timestamp": T, "emptyCount": 1})


HISTORY = [
    _change("INSERT", 1, [("id", "7", True), ("name", "pen", True), ("price", "3", True)]),
    _change("UPDATE", 2, [("id", "7", False), ("name", "ink", False), ("price", "4", True)], valid_as_text=True),
    _change("UPDATE", 3, [("id", "7", False), ("name", "pen", False), ("price", "4", False)]),
    _change("DELETE", 4, [("id", "7", False), ("name", "pen", False), ("price", "4", False)]),
    _change("UPDATE", 5, [("id", "7", False), ("name", "pen", False), ("price", "5", True)]),
]


def _snapshot(spark, values):
    muts = CH.mutations(CH.route(CH.decode_changes(topic(spark, values))))
    return sorted((r.row_key, r.column_name, r.value) for r in CH.snapshot(muts).collect())


def test_change_mutations_per_operation(spark):
    muts = CH.mutations(CH.route(CH.decode_changes(topic(spark, HISTORY))))
    counts = {}
    for r in muts.collect():
        counts[r.topic_offset] = counts.get(r.topic_offset, 0) + 1
    assert counts == {0: 3, 1: 1, 3: 1, 4: 1}


def test_replica_steps_after_each_change(spark):
    assert _snapshot(spark, HISTORY[:1]) == [("7", "id", "7"), ("7", "name", "pen"), ("7", "price", "3")]
    assert _snapshot(spark, HISTORY[:2]) == [("7", "id", "7"), ("7", "name", "pen"), ("7", "price", "4")]
    assert _snapshot(spark, HISTORY[:3]) == [("7", "id", "7"), ("7", "name", "pen"), ("7", "price", "4")]
    assert _snapshot(spark, HISTORY[:4]) == []
    assert _snapshot(spark, HISTORY) == [("7", "price", "5")]


def test_replica_ignores_arrival_order_and_repeats(spark):
    mixed = [HISTORY[i] for i in (4, 2, 0, 3, 1, 0, 4)]
    assert _snapshot(spark, mixed) == _snapshot(spark, HISTORY)


def test_change_rejects(spark):
    # Deliberately broken change messages, made up for the test.
    values = ["{bad", json.dumps({"columnValueList": [], "eventType": "INSERT"}),
              json.dumps({"eventType": "INSERT"}),
              json.dumps({"columnValueList": [{"columnName": "id", "columnValue": "1"}], "eventType": "TRUNCATE"}),
              json.dumps({"columnValueList": [{"columnName": "id", "columnValue": "1"}], "eventType": "insert"})]
    got = {r.topic_offset: r.reason for r in CH.change_rejects(topic(spark, values)).collect()}
    assert got == {0: "bad_json", 1: "no_columns", 2: "no_columns", 3: "bad_event_type", 4: "bad_event_type"}


def test_incremental_merge_equals_full_application(spark):
    first, second = HISTORY[:4], HISTORY[4:] + HISTORY[1:2]
    state = CH.reduce_state(CH.as_state_rows(CH.mutations(CH.route(CH.decode_changes(topic(spark, first))))))
    state = spark.createDataFrame(state.collect(), state.schema)
    second_muts = CH.mutations(CH.route(CH.decode_changes(topic(spark, second, partition=1))))
    merged = CH.merge_state(state, second_muts)
    again = CH.merge_state(merged, second_muts)
    live = sorted((r.row_key, r.column_name, r.value) for r in CH.live_cells(merged).collect())
    assert live == _snapshot(spark, HISTORY)
    assert sorted(map(tuple, CH.live_cells(again).collect())) == sorted(map(tuple, CH.live_cells(merged).collect()))


def test_click_decoding_compiles_to_small_methods(spark):
    """The JVM never compiles a method of more than 8000 bytes, and interprets it for every click."""
    topic = spark.createDataFrame([(0, 1, "{}")], "topic_partition int, topic_offset long, value string")
    for clicks in (C.classify_clicks(topic), C.decode_clicks(topic)):
        plan = clicks._jdf.queryExecution().executedPlan()
        code = spark._jvm.org.apache.spark.sql.execution.debug.package.codegenString(plan)
        sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", code)]
        assert sizes and max(sizes) < 8000
