"""Visit flags and reports against a plain-Python loop over made-up clicks."""

from __future__ import annotations

import datetime as dt
import random

from shoplens.operators import clicks as C
from shoplens.operators import reports as R
from shoplens.operators import visits as V
from tests.builders import TOPIC_SCHEMA, click_message, envelope, keyed

UTC = dt.timezone.utc
START = dt.datetime(2024, 1, 30, tzinfo=UTC)


def _made_up_clicks(seed: int = 7, n: int = 600):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        user, channel = rng.choice(["1", "2", "11", "30"]), rng.choice(["1", "3", "11"])
        t = START + dt.timedelta(minutes=rng.choice([0, 1, 59, 60, 61, 1439, 1440, 2880, 4000]) + rng.randint(0, 3) * 30)
        net = rng.choice(["A", "B", None])
        rows.append((rng.randint(0, 2), i, user, channel, int(t.timestamp() * 1000), net))
    rows += rows[:20]   # repeated deliveries at later offsets
    return [(p, i, u, c, ms, net) for i, (p, _, u, c, ms, net) in enumerate(rows)]


def _brute_force(rows, stored):
    """Per click (partition, offset): (new, hour, day, month), walking each visitor's clicks in order."""
    out, seen = {}, {}
    for p, o, u, c, ms, _ in sorted(rows, key=lambda r: (r[4], r[0], r[1])):
        hour = dt.datetime.fromtimestamp(ms / 1000, UTC).strftime("%Y%m%d%H")
        labels = seen.setdefault((u, c), set())
        s = stored.get(f"{u}:{c}")
        flags = []
        for n in (10, 8, 6):
            first = hour[:n] not in {h[:n] for h in labels}
            flags.append(int(first and (s is None or s[:n] != hour[:n])))
        new = int(not labels and s is None)
        labels.add(hour)
        out[(p, o)] = (new, *flags)
    return out


def _clicks(spark, rows):
    values = [(p, o, None, envelope(click_message(u, c, network=net), ms)) for p, o, u, c, ms, net in rows]
    return C.decode_clicks(spark.createDataFrame(values, TOPIC_SCHEMA))


def test_flags_equal_brute_force_with_and_without_history(spark):
    rows = _made_up_clicks()
    clicks = _clicks(spark, rows)
    stored_ms = {"1:3": int((START + dt.timedelta(minutes=30)).timestamp() * 1000),
                 "2:11": int((START - dt.timedelta(days=40)).timestamp() * 1000),
                 "30:1": int((START + dt.timedelta(days=2)).timestamp() * 1000)}
    history = keyed(spark, [(k, {"lastVisitedTime": str(v)}) for k, v in stored_ms.items()] + [("11:1", {"lastVisitedTime": ""})])
    stored = {k: dt.datetime.fromtimestamp(v / 1000, UTC).strftime("%Y%m%d%H") for k, v in stored_ms.items()}
    for last, labels in ((None, {}), (V.stored_last_visits(history), stored)):
        got = {(r.topic_partition, r.topic_offset): (r.is_new, r.is_hour_new, r.is_day_new, r.is_month_new)
               for r in V.flag_clicks(clicks, last).collect()}
        assert got == _brute_force(rows, labels)


def test_reports_equal_brute_force_sums(spark):
    rows = _made_up_clicks(seed=11)
    flags = _brute_force(rows, {})
    want = {}
    for p, o, u, c, ms, net in rows:
        hour = dt.datetime.fromtimestamp(ms / 1000, UTC).strftime("%Y%m%d%H")
        new, fh, fd, fm = flags[(p, o)]
        for grain, n, f in (("hour", 10, fh), ("day", 8, fd), ("month", 6, fm)):
            key = (c, net, grain, hour[:n])
            pv, uv, nw, old = want.get(key, (0, 0, 0, 0))
            want[key] = (pv + 1, uv + f, nw + new, old + (f and not new))
    got = {(r.channel_id, r.network, r.grain, r.period): (r.pv, r.uv, r.new_count, r.old_count)
           for r in R.one_pass_report(_clicks(spark, rows), None, ("network",)).collect()}
    assert got == want


def test_two_runs_through_written_history_equal_one_run(spark, sf001):
    """Run 1 writes visit history, run 2 is seeded from it: together they flag like one run."""
    import tempfile

    from pyspark.sql import functions as F

    from shoplens.plans import clickstream
    from shoplens.sources.tables import read_keyed

    clicks = clickstream.click_decode(spark, sf001)
    history = read_keyed(spark, sf001, "visit_history")
    split = F.to_timestamp(F.lit("2026-03-10 00:00:00"))
    first, second = clicks.where(F.col("event_time") < split), clicks.where(F.col("event_time") >= split)

    path = tempfile.mkdtemp(prefix="run-") + "/history"
    clickstream.updated_history(history, first).write.parquet(path)
    after_first = spark.read.parquet(path)

    single = V.flag_clicks(clicks, V.stored_last_visits(history)).where(F.col("event_time") >= split)
    chained = V.flag_clicks(second, V.stored_last_visits(after_first))
    cols = ["topic_partition", "topic_offset", *V.FLAGS]
    assert sorted(map(tuple, single.select(cols).collect())) == sorted(map(tuple, chained.select(cols).collect()))


def test_replica_snapshot_equals_sequential_application(spark):
    from shoplens.operators import changes as CH

    rng = random.Random(3)
    positions = rng.sample(range(1, 5000), 400)
    muts = []
    for pos in positions:
        key = rng.choice(["k1", "k2", "k3", "k4", None])
        file_no, offset = divmod(pos, 1000)
        if rng.random() < 0.15:
            muts.append(("t", key, f"bin.{file_no:06d}", offset, "delete", "", ""))
        else:
            muts.append(("t", key, f"bin.{file_no:06d}", offset, "put", rng.choice(["a", "b", "c"]),
                         rng.choice(["1", "2", None, "名"])))
    state = {}
    for target, key, log_file, offset, kind, col, value in sorted(muts, key=lambda m: (int(m[2][4:]), m[3])):
        if kind == "delete":
            state.pop(key, None)
        else:
            state.setdefault(key, {})[col] = value
    want = sorted(((key, col, value) for key, cells in state.items() for col, value in cells.items()), key=repr)

    shuffled = muts + muts[:50]
    rng.shuffle(shuffled)
    df = spark.createDataFrame(shuffled, "target string, row_key string, log_file string, log_offset long, "
                                         "kind string, column_name string, value string")
    got = sorted(((r.row_key, r.column_name, r.value) for r in CH.snapshot(df).collect()), key=repr)
    assert got == want
