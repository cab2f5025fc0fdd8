"""Laws the reports keep on the real tables, including the copy with nulls and repeated keys."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from shoplens.operators import clicks as C
from shoplens.operators import reports as R
from shoplens.operators import visits as V
from shoplens.plans import ads, clickstream, orders, replica
from shoplens.sources.tables import read_keyed, read_topic


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def report_inputs(spark, tables):
    clicks = C.decode_clicks(read_topic(spark, tables, "click_topic"))
    last = V.stored_last_visits(read_keyed(spark, tables, "visit_history"))
    wide, firsts = R.report_inputs(clicks, last)
    return wide.cache(), firsts.cache()


def test_every_topic_row_is_decoded_or_rejected(spark, tables):
    topic = read_topic(spark, tables, "click_topic")
    valid, rejects = clickstream.click_decode(spark, tables), clickstream.click_rejects(spark, tables)
    assert valid.count() + rejects.count() == topic.count()
    assert valid.join(rejects, ["topic_partition", "topic_offset"]).count() == 0


def test_ad_and_change_rows_are_decoded_or_rejected(spark, tables):
    for decode, rejects, name in ((ads.ad_decode, ads.ad_rejects, "ad_topic"),
                                  (replica.change_decode, replica.change_rejects, "change_topic")):
        total = read_topic(spark, tables, name).count()
        assert decode(spark, tables).count() + rejects(spark, tables).count() == total


def test_flag_laws(spark, tables):
    flags = clickstream.visit_flags_with_history(spark, tables)
    bad = flags.where((F.col("is_new") > F.col("is_month_new")) | (F.col("is_month_new") > F.col("is_day_new"))
                      | (F.col("is_day_new") > F.col("is_hour_new")))
    assert bad.count() == 0
    hour = F.date_format("event_time", "yyyyMMddHH")
    per_label = flags.groupBy("user_id", "channel_id", hour).agg(F.sum("is_hour_new").alias("n"))
    assert per_label.where(F.col("n") > 1).count() == 0
    assert flags.groupBy("user_id", "channel_id").agg(F.sum("is_new").alias("n")).where(F.col("n") > 1).count() == 0


def test_uv_splits_into_new_and_old_and_breakdowns_add_up(report_inputs):
    wide, firsts = report_inputs
    channel = {(r.channel_id, r.grain, r.period): tuple(r)[3:] for r in R.visit_report(wide, firsts).collect()}
    assert all(uv == new + old for _, uv, new, old in channel.values())
    for dim in ("address", "network", "browser", "source"):
        summed = R.visit_report(wide, firsts, (dim,)).groupBy("channel_id", "grain", "period").agg(
            *[F.sum(m).alias(m) for m in R.VISIT_MEASURES])
        assert {(r.channel_id, r.grain, r.period): tuple(r)[3:] for r in summed.collect()} == channel


def test_pv_and_new_totals_equal_across_grains(report_inputs):
    wide, firsts = report_inputs
    totals = R.visit_report(wide, firsts).groupBy("grain").agg(F.sum("pv"), F.sum("new_count")).collect()
    assert len({tuple(r)[1:] for r in totals}) == 1


def test_merchant_and_payment_totals_agree(spark, tables):
    m = orders.merchant_revenue(spark, tables).groupBy("grain").agg(F.sum("order_count"), F.sum("amount")).collect()
    p = orders.payment_revenue(spark, tables).groupBy("grain").agg(F.sum("order_count"), F.sum("amount")).collect()
    assert sorted(map(tuple, m)) == sorted(map(tuple, p))
    assert len({tuple(r)[1:] for r in m}) == 1


def test_encoded_ads_parse_back(spark, tables):
    enriched = {(r.topic_partition, r.topic_offset): r for r in ads.ad_enrich(spark, tables).collect()}
    for row in ads.ad_encode(spark, tables).collect():
        value = json.loads(row.value)
        src = enriched[(row.topic_partition, row.topic_offset)]
        assert value["t_id"] == src.ad_id and value["ad_campaigns"] == src.ad_campaigns
        assert value["is_new"] == src.is_new and value["click_user_id"] == src.click_user_id


def test_approximate_visitors_are_close(spark, tables):
    clicks = C.decode_clicks(read_topic(spark, tables, "click_topic"))
    exact = clicks.groupBy("channel_id", F.date_format("event_time", "yyyyMMdd").alias("day")).agg(
        F.countDistinct("user_id").alias("exact"))
    approx = clickstream.channel_uv_approx(spark, tables)
    for r in approx.join(exact, ["channel_id", "day"]).collect():
        if r.exact >= 100:
            assert abs(r.uv_estimate - r.exact) <= 0.05 * r.exact
        else:
            assert abs(r.uv_estimate - r.exact) <= 5


def test_batch_plans_have_no_python_or_cartesian_product(spark, tables):
    for df in (clickstream.click_enrich(spark, tables), clickstream.channel_area(spark, tables),
               orders.merchant_revenue(spark, tables), replica.replica_snapshot(spark, tables),
               ads.ad_encode(spark, tables)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_clicks_are_summed_per_hour_before_they_count_in_periods(spark):
    wide = spark.range(100).selectExpr("'c' AS channel_id", "'2026022610' AS hour", "2L AS weight")
    firsts = spark.range(100).selectExpr("'c' AS channel_id", "'2026022610' AS hour", "int(id < 30) AS is_new", *[f"1 AS {flag}" for _, _, flag in R.ALL_GRAINS])
    assert R._hourly(wide, firsts, ["channel_id"]).count() == 2
    assert {tuple(r)[3:] for r in R.visit_report(wide, firsts).collect()} == {(200, 100, 30, 70)}
