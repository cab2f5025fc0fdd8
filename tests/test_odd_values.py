"""Single odd values, made up here, never stop a job."""

from __future__ import annotations

import tempfile

import pytest

from shoplens.operators import clicks as C
from shoplens.operators import orders as O
from shoplens.operators import visits as V
from shoplens.plans import clickstream
from tests.builders import TOPIC_SCHEMA, click_message, envelope, ms

NOW = ms("2024-01-10 10:00:00")


@pytest.mark.parametrize("factor", [1_000, 1_000_000])
def test_times_in_finer_units(spark, factor):
    topic = spark.createDataFrame([(0, 0, None, envelope(click_message(5, 3), NOW * factor)), (0, 1, None, envelope(click_message(5, 3), NOW))], TOPIC_SCHEMA)
    reasons = {r.topic_offset: r.reason for r in C.classify_clicks(topic).collect()}
    assert reasons == {0: C.NO_TIMESTAMP, 1: None}
    history = spark.createDataFrame([("5:3", {V.LAST_VISIT_CELL: str(NOW * factor)}), ("5:4", {V.LAST_VISIT_CELL: str(NOW)})], "row_key string, cells map<string,string>")
    assert [r.row_key for r in V.stored_last_visits(history).collect()] == ["5:4"]


def test_amounts_end_with_the_text(spark):
    values = spark.createDataFrame([("12.5",), ("12.5\n",), ("-3",)], "a string")
    assert [r[0] and str(r[0]) for r in values.select(O.amount(values.a)).collect()] == ["12.50", None, "-3.00"]


def test_first_run_without_stores(spark, sf0001):
    root = tempfile.mkdtemp(prefix="run-")
    spark.read.parquet(f"{sf0001}/click_topic.parquet").write.parquet(f"{root}/click_topic.parquet")
    visits = {r.row_key: r.visits for r in clickstream.click_report_job(spark, root).where("store = 'channel'").collect()}
    assert visits == {r.channel_id: r.visits for r in clickstream.channel_visits(spark, root).collect()}
