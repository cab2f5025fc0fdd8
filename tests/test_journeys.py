"""Sessions, retention, credited orders and row versions against plain loops; all rows are made up."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

from shoplens.operators import changes as CH
from shoplens.operators import journeys as J

START = dt.datetime(2026, 3, 30, 22, tzinfo=dt.timezone.utc)
CLICKS = "event_time timestamp, topic_partition int, topic_offset long, user_id string, channel_id string, source string, weight long"


def _clicks(rng: random.Random, n: int, step: int) -> list[tuple]:
    times = [START + dt.timedelta(minutes=step * rng.randrange(120)) for _ in range(n)]
    return [(at, k % 3, k, rng.choice("abcd"), rng.choice(["1", "2", "11"]), rng.choice(["x", "y", None]), rng.randrange(1, 4)) for k, at in enumerate(times)]


def test_sessions(spark):
    clicks = _clicks(random.Random(1), 150, 10)
    want, last = [], {}
    for at, _, _, user, channel, source, weight in sorted(clicks, key=lambda c: c[:3]):
        if user not in last or at - last[user]["end"] > dt.timedelta(minutes=30):
            last[user] = {"user": user, "start": at, "clicks": 0, "pv": 0, "channels": set(), "entry": channel, "source": source}
            want.append(last[user])
        session = last[user]
        session.update(end=at, clicks=session["clicks"] + 1, pv=session["pv"] + weight, exit=channel)
        session["channels"].add(channel)
    found = J.sessions(spark.createDataFrame(clicks, CLICKS)).selectExpr("*", "unix_seconds(session_start) AS s", "unix_seconds(session_end) AS e").collect()
    assert len(want) > 20
    assert sorted((r.user_id, r.s, r.e, r.clicks, r.pv, r.channels, r.entry_channel, r.exit_channel, r.source or "") for r in found) == sorted(
        (w["user"], w["start"].timestamp(), w["end"].timestamp(), w["clicks"], w["pv"], len(w["channels"]), w["entry"], w["exit"], w["source"] or "") for w in want)


def test_retention(spark):
    clicks = _clicks(random.Random(2), 60, 60)
    days = defaultdict(set)
    for at, _, _, user, channel, *_ in clicks:
        if (user, channel) != ("a", "1"):
            days[user, channel].add(at.date())
    came = defaultdict(int)
    for (_, channel), seen in days.items():
        for day in seen:
            came[channel, min(seen), (day - min(seen)).days] += 1
    stored = spark.createDataFrame([("a:1",), ("z:2",)], "row_key string")
    found = J.retention(spark.createDataFrame(clicks, CLICKS), stored).collect()
    assert {tuple(r) for r in found} == {(c, f"{day:%Y%m%d}", n, visitors, came[c, day, 0]) for (c, day, n), visitors in came.items()}
    assert len(found) == len(came)


def test_orders_count_for_the_last_ad_before_them(spark):
    rng = random.Random(3)
    users = ["a", "b", "c", "", None]
    orders = [(rng.choice(users), START + dt.timedelta(minutes=10 * rng.randrange(60)), f"d{n % 3}", Decimal(n).scaleb(-2)) for n in range(120)]
    ads = [(START + dt.timedelta(minutes=10 * rng.randrange(-20, 60)), n % 2, n, rng.choice(users), rng.choice(["p", "q", None])) for n in range(40)]
    want = defaultdict(lambda: [0, set(), Decimal(0)])
    for user, at, day, amount in orders:
        seen = [ad for ad in ads if user and ad[3] == user and ad[0] <= at]
        total = want[max(seen, key=lambda ad: ad[:3])[4] if seen else None, day]
        total[0] += 1
        total[1] |= {user} - {None}
        total[2] += amount
    credited = J.credit_orders(
        spark.createDataFrame(orders, "user_id string, create_time timestamp, day string, pay_amount decimal(18,2)"),
        spark.createDataFrame(ads, "event_time timestamp, topic_partition int, topic_offset long, click_user_id string, ad_campaign string"))
    found = {(r.ad_campaign, r.day): (r.order_count, r.buyers, r.amount) for r in J.campaign_revenue(credited).collect()}
    assert found == {key: (n, len(buyers), amount) for key, (n, buyers, amount) in want.items()}


def test_row_versions_of_tables_with_different_columns(spark, capsys):
    rng = random.Random(4)
    tables = {"shop.orders": ["id", "state", "sum"], "shop.goods": ["id", "price"], "crm.users": ["id", "name", "city", "age", "state"]}
    changes = []
    for position in range(1, 200):
        table, key, op = rng.choice(list(tables)), rng.choice("12"), rng.choice(["INSERT", "UPDATE", "UPDATE", "UPDATE", "DELETE"])
        columns = [(name, key if name == "id" else rng.choice(["u", "v", None]), rng.random() < 0.4) for name in tables[table]]
        changes.append((0, position, table, key, op, "log.000001", position, START + dt.timedelta(seconds=position), columns))
    want, cells, last, versions = [], defaultdict(dict), {}, defaultdict(int)
    for _, _, table, key, op, _, _, at, columns in changes:
        written = {name: value for name, value, changed in columns if op == "INSERT" or changed}
        if op != "DELETE" and not written:
            continue
        if (table, key) in last:
            last.pop((table, key))["to"] = at.timestamp()
        if op == "DELETE":
            cells[table, key] = {}
            continue
        cells[table, key] = cells[table, key] | written
        versions[table, key] += 1
        last[table, key] = {"row": (table, key, versions[table, key]), "cells": cells[table, key], "from": at.timestamp(), "to": None}
        want.append(last[table, key])
    schema = ("topic_partition int, topic_offset long, target string, row_key string, event_type string, log_file string, log_offset long, "
              "execute_time timestamp, columns array<struct<name:string,value:string,changed:boolean>>")
    repeated = [(0, 1000 + c[1], *c[2:]) for c in changes[::7]]
    history = CH.row_history(spark.createDataFrame(changes + repeated, schema))
    rows = history.selectExpr("*", "unix_seconds(valid_from) AS f", "unix_seconds(valid_to) AS t").collect()
    assert {(r.target, r.row_key, r.version): (r.cells, r.f, r.t) for r in rows} == {w["row"]: (w["cells"], w["from"], w["to"]) for w in want}
    assert len(rows) == len(want) and {r.t is None for r in rows if r.is_current} <= {True}
    capsys.readouterr()
    history.explain("extended")
    plan = capsys.readouterr().out
    assert "_cell_4" in plan and "_cell_5" not in plan
