"""Operators against plain-Python models of their rules on random small inputs."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from tidemark.operators import aggregates, alerts, joins, lateness, sequences, windows
from tidemark.plans import ordered


def _with_buckets(monkeypatch, n):
    real = ordered.plan_buckets

    def few(df, column, num_buckets=None):
        return real(df, column, n)

    for mod in (ordered, sequences, alerts, windows, aggregates):
        monkeypatch.setattr(mod, "plan_buckets", few)


def test_fail_bursts_model(spark, monkeypatch):
    rnd = random.Random(3)
    rows = [(i + 1, rnd.choice([1, 1, 2]), rnd.choice(["fail", "fail", "fail", "success"]),
             rnd.randint(0, 60)) for i in range(300)]
    df = spark.createDataFrame(rows, "seq BIGINT, user_id BIGINT, event_type STRING, ts BIGINT")
    by = defaultdict(list)
    for r in rows:
        by[r[1]].append(r)
    want = set()
    for u, rs in by.items():
        rs.sort(key=lambda r: (r[3], r[0]))
        for i in range(len(rs)):
            if rs[i][2] != "fail":
                continue
            for j in range(i + 1, len(rs)):
                if rs[j][2] != "fail" or rs[j][3] - rs[i][3] >= 2:
                    break
                want.add((u, rs[i][0], rs[j][0], rs[i][3], rs[i + 1][3], rs[j][3], j - i + 1))
    for n in (1, 7, 100):
        _with_buckets(monkeypatch, n)
        got = {tuple(r) for r in sequences.fail_bursts(
            df, ["user_id"], F.col("event_type") == "fail").collect()}
        assert got == want


def _reconcile_model(events, retained):
    """events: (seq, side, row_id) of one id in arrival order; side 0/1."""
    pairs, waiting, cached_side = [], None, None
    for seq, side, _ in events:
        if retained:
            if cached_side is None:
                cached_side = side
            if side == cached_side:
                waiting = seq
            elif waiting is not None:
                pairs.append((waiting, seq) if cached_side == 0 else (seq, waiting))
        else:
            if waiting is None or waiting[1] == side:
                waiting = (seq, side)
            else:
                pairs.append((waiting[0], seq) if side == 1 else (seq, waiting[0]))
                waiting = None
    return pairs


def test_reconcile_model(spark, monkeypatch):
    rnd = random.Random(11)
    orders, receipts, events = [], [], defaultdict(list)
    seq = 0
    for _ in range(400):
        seq += 1
        tx = f"t{rnd.randint(1, 40)}"
        if rnd.random() < 0.5:
            orders.append((seq, seq * 10, tx))
            events[tx].append((seq, 0, seq))
        else:
            receipts.append((seq, tx, "card"))
            events[tx].append((seq, 1, seq))
    o = spark.createDataFrame(orders, "seq BIGINT, order_id BIGINT, tx_id STRING")
    r = spark.createDataFrame(receipts, "seq BIGINT, tx_id STRING, pay_channel STRING")
    for n in (1, 10, 1000):
        _with_buckets(monkeypatch, n)
        for retained, fn in ((False, joins.reconcile_once), (True, joins.reconcile_retained)):
            want = sorted(p for ev in events.values() for p in _reconcile_model(ev, retained))
            got = sorted((x.o.seq, x.r.seq) for x in fn(o, r).collect())
            assert got == want


def _rising_model(rows, delay):
    """rows: (t, vc) of one key in arrival order, nulls already removed."""
    out, armed, prev = [], None, None
    for t, v in rows:
        if armed is not None and t >= armed:
            out.append(armed)
            armed = None
        rise = prev is None or v > prev
        if rise and armed is None:
            armed = t + delay
        elif not rise:
            armed = None
        prev = v
    if armed is not None:
        out.append(armed)
    return out


def test_rising_alert_model(spark, monkeypatch):
    rnd = random.Random(5)
    rows, by = [], defaultdict(list)
    t = 0
    for i in range(500):
        t += rnd.choice([0, 1, 1, 2, 3])
        key = rnd.choice(["a", "a", "b"])
        vc = rnd.choice([None, rnd.randint(0, 6)])
        rows.append((i + 1, key, t, vc))
        if vc is not None:
            by[key].append((t, vc))
    df = spark.createDataFrame(rows, "seq BIGINT, id STRING, ts BIGINT, vc INT").withColumn(
        "arrival_time", F.timestamp_seconds("ts"))
    want = sorted((k, a) for k, rs in by.items() for a in _rising_model(rs, 5))
    for n in (1, 9, 100):
        _with_buckets(monkeypatch, n)
        got = sorted((r.id, int(r.alert_time.timestamp()))
                     for r in alerts.rising_alert(df, "id", "arrival_time").collect())
        assert got == want


def test_lateness_model(spark, monkeypatch):
    rnd = random.Random(8)
    rows = [(i + 1, rnd.choice(["a", "b"]), rnd.randint(0, 80), 1) for i in range(300)]
    df = spark.createDataFrame(rows, "seq BIGINT, id STRING, ts BIGINT, vc INT")
    want, m = {}, None
    for seq, _, ts, _ in rows:
        end = ts - ts % 5 + 5
        if m is None or m - 3 < end:
            want[seq] = "on_time"
        elif m - 3 < end + 4:
            want[seq] = "late"
        else:
            want[seq] = "too_late"
        m = ts if m is None else max(m, ts)
    for n in (1, 13, 1000):
        _with_buckets(monkeypatch, n)
        c = lateness.classify_lateness(df, "ts", size=5, delay=3, lateness=4)
        assert {r.seq: r.status for r in c.collect()} == want


def test_running_top3_model(spark, monkeypatch):
    rnd = random.Random(21)
    rows = [(i + 1, rnd.choice(["a", "a", "b", None]), i, rnd.choice([None, rnd.randint(-3, 9)]))
            for i in range(300)]
    df = spark.createDataFrame(rows, "seq BIGINT, id STRING, ts BIGINT, vc INT")
    seen, want = defaultdict(list), {}
    for seq, k, _, v in rows:
        if v is not None:
            seen[k] = sorted(seen[k] + [v], reverse=True)[:3]
        want[seq] = list(seen[k])
    for n in (1, 6, 500):
        _with_buckets(monkeypatch, n)
        got = {r.seq: list(r.top3) for r in aggregates.running_top_n(df, ["id"], n=3).collect()}
        assert got == want


def test_session_model(spark, monkeypatch):
    """Sessions that cross the edges of ranges, with fixed gaps and with one for each row."""
    rnd = random.Random(12)
    rows = [(i, rnd.choice(["a", "a", None]), rnd.randint(-50, 250), rnd.choice([0, 1, 2, 3, 30])) for i in range(260)]
    df = spark.createDataFrame(rows, "seq BIGINT, id STRING, ts BIGINT, gap BIGINT")
    for gap in (2, "gap"):
        want = []
        for key in ("a", None):
            found = []
            for _, _, t, own in sorted((r for r in rows if r[1] == key), key=lambda r: r[2]):
                end = t + (own if gap == "gap" else gap)
                if found and t <= found[-1][1]:
                    found[-1][1:] = [max(found[-1][1], end), found[-1][2] + 1]
                else:
                    found.append([t, end, 1])
            want += [(key, *session) for session in found]
        for n in (1, 7, 100):
            _with_buckets(monkeypatch, n)
            got = windows.sessions(df, ["id"], "ts", gap, [F.count(F.lit(1)).alias("cnt")])
            assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
