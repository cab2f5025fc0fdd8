"""Topic health against a loop over made-up messages."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from shoplens.operators import clicks, health
from tests.builders import TOPIC_SCHEMA, UTC, click_message, envelope


def test_health_equals_loop(spark, monkeypatch):
    monkeypatch.setattr(health, "RUN_OFFSETS", 16)
    rng = random.Random(8)
    start = dt.datetime(2026, 3, 1, 12, tzinfo=UTC)
    rows = []
    for part in range(3):
        for offset in sorted(rng.sample(range(-3 + 100 * part, 400), 90)):
            sent = start + dt.timedelta(minutes=20 * rng.randrange(100))
            message = rng.choice([None, "broken", envelope(click_message(rng.randrange(3), 1), int(sent.timestamp() * 1000))])
            rows.append((part, offset, sent + dt.timedelta(seconds=rng.choice([0, 2, 3])), message))
    rejected = {(r.topic_partition, r.topic_offset) for r in clicks.click_rejects(spark.createDataFrame(rows, TOPIC_SCHEMA)).collect()}
    want, seen, last = defaultdict(lambda: [0] * 5), set(), {}
    for part, offset, arrived, message in sorted(rows, key=lambda r: (r[2], r[0], r[1])):
        want[part, arrived.strftime("%Y%m%d")][2] += message is not None and message in seen
        seen.add(message)
    for part, offset, arrived, message in rows:
        total = want[part, arrived.strftime("%Y%m%d")]
        total[0] += 1
        total[1] += (part, offset) in rejected
        total[3] += offset - last.get(part, offset - 1) - 1
        total[4] += (part, offset) not in rejected and arrived.second == 3
        last[part] = offset
    topic = spark.createDataFrame(rows, TOPIC_SCHEMA).repartition(4)
    found = health.topic_health(topic, clicks.classify_clicks(topic), "event_time").collect()
    assert {(r.topic_partition, r.day): list(r)[2:] for r in found} == dict(want)


def test_no_exchange_carries_whole_messages(spark):
    topic = spark.createDataFrame([(0, 1, dt.datetime(2026, 3, 1, tzinfo=UTC), "made up")], TOPIC_SCHEMA)
    plan = health.topic_health(topic, clicks.classify_clicks(topic), "event_time")._jdf.queryExecution().optimizedPlan().toString()
    grouped = [line for line in plan.splitlines() if "Aggregate [" in line]
    assert grouped and not [line for line in grouped if "Aggregate [value#" in line]
