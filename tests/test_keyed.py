"""Keyed-store operations and the result stores."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from shoplens.operators import counters as K
from shoplens.operators import keyed
from shoplens.operators import orders as O
from shoplens.plans import clickstream, orders
from tests.builders import keyed as store


def _rows(df):
    return {r.row_key: dict(r.cells) if r.cells is not None else None for r in df.collect()}


def test_scan_and_range(spark):
    s = store(spark, [("10000050:3", {"a": "名"}), ("100000500:1", {}), ("10000051:1", {"b": "2"}), ("2", {})])
    assert {r.row_key: json.loads(r.json) for r in keyed.scan_json(s).collect()}["10000050:3"] == {"a": "名"}
    assert set(_rows(keyed.range_scan(s, "10000050", "10000051"))) == {"10000050:3", "100000500:1"}
    assert set(_rows(keyed.range_scan(s, "", "10000051"))) == {"10000050:3", "100000500:1"}
    assert set(_rows(keyed.range_scan(s, "10000051", ""))) == {"10000051:1", "2"}


def test_get_put_delete(spark):
    s = store(spark, [("a", {"x": "1", "y": ""}), ("b", {"y": "2"})])
    keys = spark.createDataFrame([("a",), ("b",), ("c",)], "row_key string")
    assert {r.row_key: r.value for r in keyed.get_cell(s, keys, "y").collect()} == {"a": "", "b": "2", "c": ""}
    assert {r.row_key: dict(r.cells) for r in keyed.get_cells(s, keys, ["x", "y"]).collect()} == {
        "a": {"x": "1"}, "b": {"y": "2"}, "c": {}}
    puts = spark.createDataFrame([("a", "9"), ("c", "3")], "row_key string, value string")
    assert _rows(keyed.put_cell(s, puts, "y")) == {"a": {"x": "1", "y": "9"}, "b": {"y": "2"}, "c": {"y": "3"}}
    assert _rows(keyed.delete_rows(s, keys.where(F.col("row_key") != "b"))) == {"b": {"y": "2"}}


def test_counters_add_with_missing_as_zero(spark):
    stored = store(spark, [("1:2024", {"pv": "5", "uv": "n/a"}), ("2:2024", {"pv": "1", "uv": "1"})])
    deltas = spark.createDataFrame([("1:2024", 2, 1), ("3:2024", 4, 4)], "row_key string, pv long, uv long")
    got = {r.row_key: (r.pv, r.uv) for r in K.add_to_store(stored, deltas, (("pv", "pv"), ("uv", "uv"))).collect()}
    assert got == {"1:2024": (7, 1), "2:2024": (1, 1), "3:2024": (4, 4)}


def test_counter_merge_is_idempotent(spark, sf001):
    first = sorted(map(tuple, clickstream.counter_merge(spark, sf001, run_id="run-7").collect()))
    again = sorted(map(tuple, clickstream.counter_merge(spark, sf001, run_id="run-7").collect()))
    assert first == again


def test_order_report_overwrites_only_produced_keys(spark):
    replica = store(spark, [("1", {"merchantId": "m", "payMethod": "1", "payAmount": "-12.5",
                                    "createTime": "2026-01-01 10:00:00"})])
    counters = spark.createDataFrame([
        ("analysis_merchant", "m:20260101", {"amount": "99"}), ("analysis_merchant", "x:2025", {"amount": "1"}),
        ("channel", "1", {"visited": "3"})], "table_name string, row_key string, cells map<string,string>")
    out = {(r.store, r.row_key): dict(r.cells) for r in orders.order_report(orders.report_rows(O.enrich_orders(replica)), counters).collect()}
    assert out[("analysis_merchant", "m:20260101")] == {"merchantId": "m", "date": "20260101", "amount": "-12.50", "count": "1"}
    assert out[("analysis_merchant", "x:2025")] == {"amount": "1"}
    assert out[("analysis_payment", "1:2026")] == {"date": "2026", "payMethod": "1", "count": "1", "money": "-12.50"}
    assert ("channel", "1") not in out


def test_click_report_job_adds_runs_to_stores(spark, sf001):
    out = {(r.store, r.row_key): r for r in clickstream.click_report_job(spark, sf001).collect()}
    pv_uv = {r.channel_id + ":" + r.period: r for r in clickstream.channel_pv_uv(spark, sf001).collect()}
    stored = {r.row_key: dict(r.cells) for r in spark.read.parquet(f"{sf001}/stored_counters.parquet")
              .where(F.col("table_name") == "channel_pvuv").collect()}
    for key, r in pv_uv.items():
        base = stored.get(key, {})
        old = int(base["pv"]) if base.get("pv", "").lstrip("-").isdigit() else 0
        assert out[("channel_pvuv", key)].pv == old + r.pv
    assert out[("channel", "1")].pv is None and out[("channel", "1")].visits is not None


def test_combined_store_update_equals_one_report_at_a_time(spark, sf001):
    from shoplens.operators import reports as R
    from shoplens.operators import visits as V
    from shoplens.sources.tables import read_keyed, read_table

    counters = read_table(spark, sf001, "stored_counters")
    wide, firsts = R.report_inputs(clickstream.click_decode(spark, sf001),
                                   V.stored_last_visits(read_keyed(spark, sf001, "visit_history")))
    combined = K.accumulate_stores(counters, R.store_deltas(wide, firsts))
    reports = {"channel": R.channel_visits(wide), "channel_pvuv": R.pv_uv(wide, firsts),
               "channel_freshness": R.freshness(wide, firsts), "channel_area": R.by_area(wide, firsts),
               "channel_network": R.by_network(wide, firsts), "channel_browser": R.by_browser(wide, firsts)}
    measures = ["visits", "pv", "uv", "new_count", "old_count"]
    for store, report in reports.items():
        one = {(r.row_key,): (tuple(r[m] for m in measures), dict(r.cells))
               for r in clickstream.accumulate(counters, store, report).collect()}
        both = {(r.row_key,): (tuple(r[m] for m in measures), dict(r.cells))
                for r in combined.where(F.col("store") == store).collect()}
        assert one == both, store


def test_click_report_job_quarantines_rejected_messages(spark, sf001):
    from shoplens.session import work_dir

    clickstream.click_report_job(spark, sf001, run_id="quarantine-1")
    decoded = spark.read.parquet(f"{work_dir(spark, 'click_report', 'quarantine-1')}/decoded")
    quarantined = decoded.where(F.col("status") == "rejected").select("topic_partition", "topic_offset", "value", "reason")
    assert sorted(map(tuple, quarantined.collect()), key=repr) == sorted(
        map(tuple, clickstream.click_rejects(spark, sf001).collect()), key=repr)


def test_run_folders_are_stable(spark):
    from shoplens.session import checkpoint_root, work_dir

    assert checkpoint_root(spark) == checkpoint_root(spark)
    assert work_dir(spark, "job", "r1") == work_dir(spark, "job", "r1")
    assert work_dir(spark, "job") != work_dir(spark, "job")
