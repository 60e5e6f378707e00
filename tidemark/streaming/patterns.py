"""Pattern detection on streams, with a reorder buffer per key.

Patterns are defined in event-time order, but rows arrive in arrival order.
Each key's rows wait in its state until the watermark passes them; Spark
never delivers a row at or behind the watermark, so rows released in
(time, seq) order are final.  Open partial matches time out when the
watermark passes their deadline, from a new row or from an event-time
timeout when the key is idle.  The state survives restarts through the
checkpoint.  Rows already behind the watermark when they arrive are dropped
by Spark, so the watermark delay should cover the feed's disorder.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def run_in_event_order(df: DataFrame, key: str, time_s: str, fields: list[str],
                       fold, out_schema: str, watermark: str,
                       deadline=None) -> DataFrame:
    """Feed each key's rows to ``fold`` in (event time, seq) order on a stream.

    ``fold(key, state, rows, wm_s)`` receives the key's carried ``state`` (a
    JSON-able dict, ``{}`` at first), the newly final rows as dicts in order
    (possibly none) and the watermark in seconds; it returns the new state
    and a list of output tuples.  ``deadline(state)`` may name an event time
    (seconds) at which the key must be woken even if no row arrives.
    """
    from pyspark.sql.streaming.state import GroupStateTimeout

    from ..session import ship_package

    cols = [key, "seq", time_s, *[f for f in fields if f not in (key, "seq", time_s)]]
    rows = (df.withColumn("_et", F.timestamp_seconds(time_s)).withWatermark("_et", watermark)
            .select(*cols, "_et"))
    out_names = [c.strip().split(" ")[0] for c in out_schema.split(",")]

    def step(k, pdfs, group_state):
        saved = json.loads(group_state.get[0]) if group_state.exists else {"buf": [], "s": {}}
        if not group_state.hasTimedOut:
            for pdf in pdfs:
                for rec in pdf[cols].to_dict("records"):
                    saved["buf"].append({c: (None if pd.isna(v) else
                                             (int(v) if isinstance(v, float) else v))
                                         for c, v in rec.items()})
        wm_ms = group_state.getCurrentWatermarkMs()
        ready = sorted((r for r in saved["buf"] if r[time_s] * 1000 <= wm_ms),
                       key=lambda r: (r[time_s], r["seq"]))
        saved["buf"] = [r for r in saved["buf"] if r[time_s] * 1000 > wm_ms]
        saved["s"], out = fold(k[0], saved["s"], ready, wm_ms // 1000)
        wake = [r[time_s] * 1000 for r in saved["buf"]]
        due = deadline(saved["s"]) if deadline else None
        if due is not None:
            wake.append(due * 1000)
        if saved["buf"] or saved["s"]:
            group_state.update((json.dumps(saved),))
            if wake:
                group_state.setTimeoutTimestamp(max(min(wake), wm_ms + 1))
        else:
            group_state.remove()
        yield pd.DataFrame(out, columns=out_names)

    ship_package(df.sparkSession)
    return rows.groupBy(key).applyInPandasWithState(
        step, out_schema, "state STRING", "append", GroupStateTimeout.EventTimeTimeout)


_OUT = "order_id BIGINT, create_seq BIGINT, create_ts BIGINT, pay_ts BIGINT, status STRING"


def payment_watch_stream(orders: DataFrame, within_s: int = 900,
                         watermark: str = "10 minutes") -> DataFrame:
    """Paid and timed-out orders from a stream of order events.

    Same rules as :func:`tidemark.jobs.payments.payment_watch`: after each
    ``create`` the next row of the order decides - a ``pay`` less than
    ``within_s`` later is paid; no row before the deadline is a timeout; any
    other row ends the candidate silently.  A timeout is emitted as soon as
    the watermark reaches the deadline.
    """

    def fold(order_id, state, rows, wm_s):
        out, pending = [], state.get("pending")
        for r in rows:
            if pending is not None:
                c_seq, c_ts = pending
                if r["ts"] - c_ts >= within_s:
                    out.append((order_id, c_seq, c_ts, None, "timeout"))
                elif r["event_type"] == "pay":
                    out.append((order_id, c_seq, c_ts, r["ts"], "paid"))
                pending = None
            if r["event_type"] == "create":
                pending = [r["seq"], r["ts"]]
        if pending is not None and pending[1] + within_s <= wm_s:
            out.append((order_id, pending[0], pending[1], None, "timeout"))
            pending = None
        return ({"pending": pending} if pending is not None else {}), out

    def deadline(state):
        p = state.get("pending")
        return None if p is None else p[1] + within_s

    return run_in_event_order(orders, "order_id", "ts", ["event_type"], fold, _OUT,
                              watermark, deadline)


def adjacent_matches_stream(readings: DataFrame, threshold: int = 30, stages: int = 3,
                            watermark: str = "10 minutes") -> DataFrame:
    """Runs of ``stages`` adjacent readings of a sensor above ``threshold``,
    in event-time order, matches overlapping, on a stream.

    The state keeps the last ``stages - 1`` released readings of the sensor.
    """

    def fold(sensor, state, rows, wm_s):
        tail, out = state.get("tail", []), []
        for r in rows:
            tail = (tail + [[r["seq"], r["ts"], r["vc"]]])[-stages:]
            if len(tail) == stages and all(v is not None and v > threshold for _, _, v in tail):
                out.append((sensor, *[s for s, _, _ in tail], tail[0][1], tail[-1][1]))
        tail = tail[-(stages - 1):] if stages > 1 else []
        return ({"tail": tail} if tail else {}), out

    seq_cols = ", ".join(f"seq_{i} BIGINT" for i in range(1, stages + 1))
    return run_in_event_order(readings, "id", "ts", ["vc"], fold,
                              f"id STRING, {seq_cols}, ts_1 BIGINT, ts_{stages} BIGINT",
                              watermark)


# ---------------------------------------------------------------- arrival order

def run_in_arrival_order(df: DataFrame, key: str, fields: list[str], fold,
                         out_schema: str) -> DataFrame:
    """Feed each key's rows to ``fold`` in arrival (``seq``) order on a stream.

    ``fold(key, state, rows)`` gets the key's carried state (a JSON-able
    dict) and the micro-batch's rows of that key sorted by ``seq``; it returns
    the new state and output tuples.  Files of a feed are read in landing
    order, so rows of later batches arrived later.  When two feeds are
    unioned, they must be cut at common arrival positions (one topic, or
    files landed together) for that to hold across both.
    """
    from pyspark.sql.streaming.state import GroupStateTimeout

    from ..session import ship_package

    cols = [key, "seq", *[f for f in fields if f not in (key, "seq")]]
    out_names = [c.strip().split(" ")[0] for c in out_schema.split(",")]

    def step(k, pdfs, group_state):
        state = json.loads(group_state.get[0]) if group_state.exists else {}
        batch = pd.concat(list(pdfs), ignore_index=True).sort_values("seq", kind="stable")
        rows = [{c: (None if pd.isna(v) else (int(v) if isinstance(v, float) else v))
                 for c, v in rec.items()} for rec in batch[cols].to_dict("records")]
        state, out = fold(k[0], state, rows)
        if state:
            group_state.update((json.dumps(state),))
        else:
            group_state.remove()
        yield pd.DataFrame(out, columns=out_names)

    ship_package(df.sparkSession)
    return df.select(*cols).groupBy(key).applyInPandasWithState(
        step, out_schema, "state STRING", "append", GroupStateTimeout.NoTimeout)


def jump_alert_stream(readings: DataFrame, limit: int = 10) -> DataFrame:
    """Readings whose level differs from the sensor's previous non-null level
    by more than ``limit``."""

    def fold(sensor, state, rows):
        prev, out = state.get("prev"), []
        for r in rows:
            if r["vc"] is None:
                continue
            if prev is not None and abs(r["vc"] - prev) > limit:
                out.append((r["seq"], sensor, r["ts"], prev, r["vc"]))
            prev = r["vc"]
        return ({"prev": prev} if prev is not None else {}), out

    return run_in_arrival_order(readings, "id", ["ts", "vc"], fold,
                                "seq BIGINT, id STRING, ts BIGINT, prev_vc INT, vc INT")


def login_fail_pairs_stream(logins: DataFrame, within_s: int = 2) -> DataFrame:
    """A failure following the user's previous event, also a failure, by at
    most ``within_s`` (signed)."""

    def fold(user, state, rows):
        last, out = state.get("fail"), []
        for r in rows:
            if r["event_type"] == "fail":
                if last is not None and r["ts"] - last[1] <= within_s:
                    out.append((user, last[0], r["seq"], last[1], r["ts"]))
                last = [r["seq"], r["ts"]]
            else:
                last = None
        return ({"fail": last} if last is not None else {}), out

    return run_in_arrival_order(logins, "user_id", ["event_type", "ts"], fold,
                                "user_id BIGINT, prev_seq BIGINT, seq BIGINT, prev_ts BIGINT, "
                                "ts BIGINT")


_PAIR = "tx_id STRING, order_id BIGINT, order_seq BIGINT, receipt_seq BIGINT, pay_channel STRING"


def _tag_payments(pays: DataFrame, receipts: DataFrame) -> DataFrame:
    o = pays.select("tx_id", "seq", F.lit(0).alias("side"), "order_id",
                    F.lit(None).cast("string").alias("pay_channel"))
    r = receipts.select("tx_id", "seq", F.lit(1).alias("side"),
                        F.lit(None).cast("long").alias("order_id"), "pay_channel")
    u = o.unionByName(r)
    return u.where(F.col("tx_id").isNotNull() & (F.col("tx_id") != ""))


def _pair(tx, a, b):
    o, r = (a, b) if a["side"] == 0 else (b, a)
    return (tx, o["order_id"], o["seq"], r["seq"], r["pay_channel"])


def reconcile_once_stream(pays: DataFrame, receipts: DataFrame) -> DataFrame:
    """Real-time reconciliation: one row waits per id; a row of the other side
    matches it and both are consumed, a row of the same side replaces it."""

    def fold(tx, state, rows):
        wait, out = state.get("wait"), []
        for r in rows:
            if wait is None or wait["side"] == r["side"]:
                wait = r
            else:
                out.append(_pair(tx, wait, r))
                wait = None
        return ({"wait": wait} if wait is not None else {}), out

    return run_in_arrival_order(_tag_payments(pays, receipts), "tx_id",
                                ["side", "order_id", "pay_channel"], fold, _PAIR)


def reconcile_retained_stream(pays: DataFrame, receipts: DataFrame) -> DataFrame:
    """Reconciliation where the first side's latest row stays cached and
    matches every later row of the other side."""

    def fold(tx, state, rows):
        side, cached, out = state.get("side"), state.get("cached"), []
        for r in rows:
            if side is None:
                side = r["side"]
            if r["side"] == side:
                cached = r
            elif cached is not None:
                out.append(_pair(tx, cached, r))
        return {"side": side, "cached": cached}, out

    return run_in_arrival_order(_tag_payments(pays, receipts), "tx_id",
                                ["side", "order_id", "pay_channel"], fold, _PAIR)


def moving_sum_stream(readings: DataFrame, preceding: int = 2,
                      watermark: str = "10 minutes") -> DataFrame:
    """Per sensor, the level sum over each reading and up to ``preceding``
    readings before it in event-time order, on a stream."""

    def fold(sensor, state, rows, wm_s):
        tail, out = state.get("tail", []), []
        for r in rows:
            tail = (tail + [r["vc"]])[-(preceding + 1):]
            vals = [v for v in tail if v is not None]
            out.append((r["seq"], sensor, r["ts"], r["vc"], sum(vals) if vals else None))
        tail = tail[-preceding:] if preceding else []
        return ({"tail": tail} if tail else {}), out

    return run_in_event_order(readings, "id", "ts", ["vc"], fold,
                              "seq BIGINT, id STRING, ts BIGINT, vc INT, moving_sum BIGINT",
                              watermark)


def dedup_first_stream(readings: DataFrame) -> DataFrame:
    """The first-arriving reading of each (sensor, level) pair; the seen
    levels stay in the sensor's state and never expire."""

    def fold(sensor, state, rows):
        seen, out = set(state.get("seen", [])), []
        for r in rows:
            level = "null" if r["vc"] is None else str(r["vc"])
            if level not in seen:
                seen.add(level)
                out.append((r["seq"], sensor, r["ts"], r["vc"]))
        return {"seen": sorted(seen)}, out

    return run_in_arrival_order(readings, "id", ["ts", "vc"], fold,
                                "seq BIGINT, id STRING, ts BIGINT, vc INT")


def fail_bursts_stream(logins: DataFrame, within_s: int = 2,
                       watermark: str = "10 minutes") -> DataFrame:
    """Every stretch of two or more adjacent failed logins of a user spanning
    less than ``within_s``, on a stream (event-time order).

    The state keeps the user's current run of failures, trimmed to those
    that can still start a match, with their positions in the run.
    """

    def fold(user, state, rows, wm_s):
        run, pos, out = state.get("run", []), state.get("pos", 0), []
        for r in rows:
            if r["event_type"] != "fail":
                run, pos = [], 0
                continue
            pos += 1
            run = [f for f in run if r["ts"] - f[1] < within_s]
            for i, (seq, ts, p, second_ts) in enumerate(run):
                nxt = run[i + 1][1] if i + 1 < len(run) else r["ts"]
                out.append((user, seq, r["seq"], ts, second_ts if second_ts is not None
                            else nxt, r["ts"], pos - p + 1))
            if run and run[-1][3] is None:
                run[-1][3] = r["ts"]
            run.append([r["seq"], r["ts"], pos, None])
        return ({"run": run, "pos": pos} if run else {}), out

    return run_in_event_order(
        logins, "user_id", "ts", ["event_type"], fold,
        "user_id BIGINT, first_seq BIGINT, last_seq BIGINT, first_ts BIGINT, second_ts BIGINT, "
        "last_ts BIGINT, fail_count INT", watermark)


def expiring_matches_stream(readings: DataFrame, threshold: int = 30, stages: int = 3,
                            within_s: int = 10, watermark: str = "10 minutes") -> DataFrame:
    """Partial matches of ``stages`` adjacent readings above ``threshold``
    that expire before completing within ``within_s``, on a stream.

    Open partial matches live in the sensor's state.  The next released
    reading extends, completes or breaks each one; a match whose deadline the
    watermark passes with no next reading times out.
    """

    def fold(sensor, state, rows, wm_s):
        open_, out = state.get("open", []), []
        for r in rows:
            ok = r["vc"] is not None and r["vc"] > threshold
            still = []
            for seq, ts, reached in open_:
                if r["ts"] - ts >= within_s:
                    out.append((sensor, seq, ts, reached))
                elif ok and reached + 1 < stages:
                    still.append([seq, ts, reached + 1])
            open_ = still
            if ok:
                open_.append([r["seq"], r["ts"], 1])
        keep = []
        for seq, ts, reached in open_:
            if ts + within_s <= wm_s:
                out.append((sensor, seq, ts, reached))
            else:
                keep.append([seq, ts, reached])
        return ({"open": keep} if keep else {}), out

    def deadline(state):
        opened = state.get("open", [])
        return min(ts for _, ts, _ in opened) + within_s if opened else None

    return run_in_event_order(readings, "id", "ts", ["vc"], fold,
                              "id STRING, start_seq BIGINT, start_ts BIGINT, stages INT",
                              watermark, deadline)


def running_stream(df: DataFrame, key: str, value: str | None, time: str = "ts") -> DataFrame:
    """One output per row with the key's running count, level sum (64-bit,
    null while no level), maximum level and first time, on a stream."""

    def fold(k, state, rows):
        out = []
        cnt, total, top = state.get("cnt", 0), state.get("sum"), state.get("max")
        first = state.get("first")
        for r in rows:
            cnt += 1
            v = r.get(value) if value else None
            if v is not None:
                total = v if total is None else total + v
                top = v if top is None else max(top, v)
            if first is None:
                first = r[time]
            out.append((r["seq"], k, r[time], cnt, total, top, first))
        return {"cnt": cnt, "sum": total, "max": top, "first": first}, out

    fields = [time] + ([value] if value else [])
    key_type = df.schema[key].dataType.simpleString()
    return run_in_arrival_order(
        df, key, fields, fold,
        f"seq BIGINT, {key} {key_type}, {time} BIGINT, cnt BIGINT, vc_sum BIGINT, "
        f"vc_max INT, first_ts BIGINT")
