"""Adding a run's reports to the click stores."""

from __future__ import annotations

import re

from shoplens.operators import counters, reports

COUNTERS = "table_name string, row_key string, cells map<string,string>"
DELTAS = "store string, row_key string, labels map<string,string>, visits long, pv long, uv long, new_count long, old_count long"
CLICKS = "channel_id string, address string, network string, browser string, hour string, weight long"
FIRSTS = "channel_id string, address string, network string, browser string, hour string, is_new int, is_hour_new int, is_day_new int, is_month_new int"


def test_counters_replace_stored_cells_and_others_stay(spark):
    stored = spark.createDataFrame([
        ("channel", "1", {"visited": "4", "pv": "7", "note": None}),
        ("channel", "2", {"visited": "x"}),
        ("channel", "3", None),
        ("channel", "4", None),
        ("channel_pvuv", "1:202401", {"channelId": "old", "pv": "", "uv": "2"}),
        ("other", "1", {"pv": "1"}),
    ], COUNTERS)
    deltas = spark.createDataFrame([
        ("channel", "1", {"channelId": "1"}, 5, None, None, None, None),
        ("channel", "3", {"channelId": "3"}, 6, None, None, None, None),
        ("channel", "5", {"channelId": "5"}, 7, None, None, None, None),
        ("channel_pvuv", "1:202401", {"channelId": "1"}, None, 3, 1, None, None),
    ], DELTAS)
    stores = counters.accumulate_stores(stored, deltas)
    assert {(r.store, r.row_key): r.cells for r in stores.collect()} == {
        ("channel", "1"): {"pv": "7", "note": None, "visited": "9"},
        ("channel", "2"): {"visited": "0"},
        ("channel", "3"): {"channelId": "3", "visited": "6"},
        ("channel", "4"): None,
        ("channel", "5"): {"channelId": "5", "visited": "7"},
        ("channel_pvuv", "1:202401"): {"channelId": "old", "pv": "3", "uv": "3"},
    }
    plan = stores._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("map_from_entries(") == 1, plan  # not once more for each stored cell


def test_store_rows_are_made_in_compiled_code(spark):
    """Made-up clicks, one without a network: each report row feeds its own stores only."""
    clicks = spark.createDataFrame([("1", "a", "n", "b", "2024011010", 2), ("1", "a", None, "b", "2024011011", 1)], CLICKS)
    firsts = spark.createDataFrame([("1", "a", "n", "b", "2024011010", 1, 1, 1, 1)], FIRSTS)
    deltas = reports.store_deltas(clicks, firsts)
    rows = deltas.collect()
    assert {(r.store, r.row_key) for r in rows if r.store in ("channel", "channel_network")} == {
        ("channel", "1"), ("channel_network", "1:n:2024011010"), ("channel_network", "1:n:20240110"), ("channel_network", "1:n:202401"),
        ("channel_network", "1:2024011011"), ("channel_network", "1:20240110"), ("channel_network", "1:202401")}
    assert len(rows) == 1 + 4 + 4 + 4 + 6 + 2
    assert "lambda" not in deltas._jdf.queryExecution().optimizedPlan().toString()
    code = spark._jvm.org.apache.spark.sql.execution.debug.package.codegenString(deltas._jdf.queryExecution().executedPlan())
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", code)]
    assert sizes and max(sizes) < 8000  # the JVM never compiles larger methods
