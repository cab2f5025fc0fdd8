"""Lookups in stores laid out by key: same answers as in the whole store, from few files.  All rows are made up."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from shoplens.operators import keyed
from shoplens.plans import keyed_store
from shoplens.sources.sorted_store import rows_near, write_sorted
from tests.builders import keyed as store


def _rows(df):
    return sorted((r.row_key, sorted(r.cells.items())) for r in df.collect())


def test_lookup_reads_few_parts(spark, tmp_path):
    rng = random.Random(4)
    names = [f"{rng.randrange(10**6)}:{n % 7}" for n in range(2000)] + ["", "名", "é:1"]
    whole = store(spark, [(name, {"a": str(n)}) for n, name in enumerate(names)] + [(None, {"a": "x"})])
    write_sorted(whole, str(tmp_path), 40)
    for wanted in (names[:3], ["", "zz", "名", "é:1", None], ["0"], names, []):
        keys = spark.createDataFrame([(k,) for k in dict.fromkeys(wanted)], "row_key string")
        near = rows_near(spark, str(tmp_path), keys)
        assert _rows(near.join(keys, "row_key", "left_semi")) == _rows(whole.join(keys, "row_key", "left_semi"))
        parts = near.select(F.input_file_name()).distinct().count()
        assert parts <= len(wanted) and (len(wanted) < 2000 or parts >= 39)


def test_keys_of_many_rows_and_empty_stores(spark, tmp_path):
    rows = [("b", {"n": str(n)}) for n in range(300)] + [("a", {}), ("c", {})]
    keys = spark.createDataFrame([("b",)], "row_key string")
    write_sorted(store(spark, rows), f"{tmp_path}/hot", 8)
    assert rows_near(spark, f"{tmp_path}/hot", keys).where("row_key = 'b'").count() == 300
    write_sorted(store(spark, []), f"{tmp_path}/empty", 8)
    assert rows_near(spark, f"{tmp_path}/empty", keys).count() == 0


def test_recent_visitors(spark, sf0001):
    clicks = keyed_store._clicks(spark, sf0001).collect()
    last = max(r.event_time for r in clicks)
    recent = {f"{r.user_id}:{r.channel_id}" for r in clicks if (last - r.event_time).total_seconds() < 60}
    found = _rows(keyed_store.recent_visitor_history(spark, sf0001))
    everyone = dict(_rows(keyed_store.keyed_get_cells(spark, sf0001)))
    assert found == sorted((key, everyone[key]) for key in recent)
