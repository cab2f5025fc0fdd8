"""Runs that follow each other over a growing topic equal one run over all of it."""

from __future__ import annotations

import random
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from shoplens.plans import clickstream, replica
from shoplens.sources import stores
from shoplens.sources.runs import LATEST, Run, finish_run, finished_run, start_run, unread
from tests.builders import TOPIC_SCHEMA, click_message, envelope, ms
from tests.compare import diff, spark_rows


def _same(a, b):
    left, right = spark_rows(a), spark_rows(b)
    assert left == right, diff(left, right)


@pytest.fixture
def growing_clicks(spark):
    """A folder without stores, and a function that appends the next clicks (made up, in the order of time)."""
    root, rng = tempfile.mkdtemp(prefix="run-"), random.Random(5)
    start, sent = ms("2026-01-30 20:00:00"), [0, 0]

    def append(n):
        rows = []
        for _ in range(n):
            part = rng.randrange(2)
            at = start + sum(sent) * 1_500_000
            message = click_message(rng.randrange(4), rng.randrange(3), network=rng.choice("AB"))
            rows.append((part, sent[part], None, envelope(message if rng.random() < 0.9 else "broken", at)))
            sent[part] += 1
        spark.createDataFrame(rows, TOPIC_SCHEMA).write.mode("append").parquet(f"{root}/click_topic.parquet")

    return root, append


@pytest.mark.parametrize("job,folder", [("click_report_job", "click_report"), ("counter_merge", "channel_pvuv")])
def test_click_runs_add_up(spark, growing_clicks, job, folder):
    root, append = growing_clicks
    run, name = getattr(clickstream, job), uuid.uuid4().hex
    append(60)
    run(spark, root, f"{name}-1")
    append(90)
    _same(run(spark, root, f"{name}-2", after=f"{name}-1"), run(spark, root, f"{name}-all"))
    _same(run(spark, root, f"{name}-2", after=f"{name}-1"), run(spark, root, f"{name}-all"))
    _same(run(spark, root, f"{name}-3", after=f"{name}-2"), run(spark, root, f"{name}-all"))
    history = [spark.read.parquet(f"{finished_run(spark, folder, f'{name}-{n}').folder}/visit_history.parquet") for n in ("3", "all")]
    assert history[0].count() > 0
    _same(*(h.select("row_key", "cells") for h in history))
    with pytest.raises(ValueError):
        run(spark, root, f"{name}-3", after=f"{name}-3")


def test_late_clicks_of_a_later_run_count_once(spark):
    root, name = tempfile.mkdtemp(prefix="run-"), uuid.uuid4().hex
    for run, times in enumerate((["2024-01-10 10:00:00", "2024-03-02 10:00:00"], ["2024-01-10 10:30:00", "2024-01-10 11:00:00", "2024-03-05 10:00:00"])):
        rows = [(run, i, None, envelope(click_message(5, 3), ms(t))) for i, t in enumerate(times)]
        spark.createDataFrame(rows, TOPIC_SCHEMA).write.mode("append").parquet(f"{root}/click_topic.parquet")
        stores = clickstream.click_report_job(spark, root, f"{name}-{run}", after=f"{name}-{run - 1}" if run else None)
    visitors = {r.row_key: (r.pv, r.uv) for r in stores.where("store = 'channel_pvuv'").collect()}
    assert visitors == {
        "3:2024011010": (2, 1), "3:2024011011": (1, 1), "3:20240110": (3, 1), "3:202401": (3, 1),
        "3:2024030210": (1, 1), "3:2024030510": (1, 1), "3:20240302": (1, 1), "3:20240305": (1, 1), "3:202403": (2, 1)}


def test_replica_runs_add_up(spark, sf0001):
    root, name = tempfile.mkdtemp(prefix="run-"), uuid.uuid4().hex
    topic = spark.read.parquet(f"{sf0001}/change_topic.parquet")
    middle = topic.agg(F.percentile_approx("topic_offset", 0.5)).first()[0]
    topic.where(F.col("topic_offset") <= middle).write.parquet(f"{root}/change_topic.parquet")
    replica.replica_sync_job(spark, root, f"{name}-1")
    topic.where(F.col("topic_offset") > middle).write.mode("append").parquet(f"{root}/change_topic.parquet")
    second = replica.replica_sync_job(spark, root, f"{name}-2", after=f"{name}-1")
    _same(second, replica.replica_snapshot(spark, sf0001))
    read = spark.read.parquet(f"{finished_run(spark, 'replica_sync', f'{name}-2').folder}/decoded")
    assert read.count() == topic.where(F.col("topic_offset") > middle).count()


class Stop(Exception):
    """Raised in place of a write."""


@pytest.mark.parametrize("job,writes", [("click_report_job", range(6)), ("counter_merge", (2, 4))])
def test_stopped_run_leaves_nothing_behind(spark, growing_clicks, monkeypatch, job, writes):
    """Whichever write a run stops at, the next one goes on from the last finished run."""
    root, append = growing_clicks
    run, name = getattr(clickstream, job), uuid.uuid4().hex
    append(40)
    run(spark, root, f"{name}-1")
    append(40)
    whole = spark_rows(run(spark, root, f"{name}-all"))
    write = stores.write_table
    for last in writes:
        left = [last]

        def stopping(*args, **kwargs):
            if not left[0]:
                raise Stop
            left[0] -= 1
            return write(*args, **kwargs)

        def unfinished(*args):
            raise Stop

        with monkeypatch.context() as patched, pytest.raises(Stop):
            for module in (stores, clickstream):
                patched.setattr(module, "write_table", stopping)
            patched.setattr(clickstream, "finish_run", unfinished)
            run(spark, root, f"{name}-2", after=f"{name}-1")
    with pytest.raises(ValueError):
        run(spark, root, f"{name}-3", after=f"{name}-2")
    found = spark_rows(run(spark, root, f"{name}-3", after=f"{name}-1"))
    assert found == whole, diff(found, whole)


def test_next_run_goes_on_from_the_newest_finished_one(spark):
    job = f"job-{uuid.uuid4().hex}"
    rows = spark.createDataFrame([(0, 7), (0, 9), (3, 1)], "topic_partition int, topic_offset long")
    assert start_run(spark, job, 1, LATEST)[1] is None
    first, _ = start_run(spark, job, 1, None)
    done = finish_run(spark, job, first, None, rows)
    assert done.offsets == {0: 9, 3: 1}
    start_run(spark, job, 2, 1)
    third, previous = start_run(spark, job, 3, LATEST)
    assert previous == done and third.number == 2
    assert finish_run(spark, job, third, previous, rows.limit(0)).offsets == done.offsets
    assert finished_run(spark, job).run == "3"


def test_next_run_skips_what_was_read(spark, tmp_path):
    rows = spark.range(40_000).selectExpr("int(id % 2) AS topic_partition", "id AS topic_offset", "'x' AS value")
    rows.coalesce(1).sortWithinPartitions("topic_offset").write.option("parquet.block.row.count.limit", 1000).parquet(str(tmp_path / "topic"))
    topic = spark.read.parquet(str(tmp_path / "topic"))
    later = unread(topic, Run("1", 1, "", {0: 39_900, 1: 39_901}))
    assert sorted(r.topic_offset for r in later.collect()) == list(range(39_902, 40_000))
    plan = later._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [Or(Or(Not(In(topic_partition, [0,1])),And(EqualTo(topic_partition,0),GreaterThan(topic_offset," in plan
    assert unread(topic, Run("1", 1, "", {0: 39_999})).count() == 20_000


def test_runs_write_only_the_months_of_their_clicks(spark):
    root, name = tempfile.mkdtemp(prefix="run-"), uuid.uuid4().hex
    for number, times in enumerate((["2024-01-10 10:00:00", "2024-02-10 10:00:00"], ["2024-02-10 11:00:00", "2024-03-01 00:00:00"])):
        rows = [(number, i, None, envelope(click_message(5, 3), ms(t))) for i, t in enumerate(times)]
        spark.createDataFrame(rows, TOPIC_SCHEMA).write.mode("append").parquet(f"{root}/click_topic.parquet")
        clickstream.click_report_job(spark, root, f"{name}-{number}", after=f"{name}-{number - 1}" if number else None)
    first, second = (finished_run(spark, "click_report", f"{name}-{n}") for n in range(2))
    assert second.parts == {"202401": first.folder, "202402": second.folder, "202403": second.folder}
    days = {r.month: r.days for r in spark.read.parquet(f"{second.folder}/visited").selectExpr("string(month) AS month", "days").collect()}
    assert days == {"202402": {10: 1 << 10 | 1 << 11}, "202403": {1: 1}}


def test_unreadable_store_fails_the_run(spark, growing_clicks):
    root, append = growing_clicks
    append(5)
    with open(f"{root}/stored_counters.parquet", "w") as broken:
        broken.write("no store")
    with pytest.raises(Exception, match="stored_counters"):
        clickstream.click_report_job(spark, root)
