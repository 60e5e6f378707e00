"""Stream forms equal their batch forms, however the feed is cut and restarted."""

import datetime as dt
import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from tidemark.operators import lateness
from tidemark.sources.ingest import parse_sensor_lines
from tidemark.streaming import firings
from tidemark.sources.tables import SCHEMAS, read_stream_dir

from .conftest import data_root


def _stamp(path, i):
    """Files of a feed land one after another; the file source reads them in
    modification-time order, so give each file its own landing time."""
    t = 1_700_000_000 + i
    os.utime(path, (t, t))


def _land(folder, name, rows, cuts):
    """Write ``rows`` (dicts) as consecutive files in ``folder``."""
    os.makedirs(folder, exist_ok=True)
    bounds = [0, *cuts, len(rows)]
    for i, (a, b) in enumerate(zip(bounds, bounds[1:])):
        table = pa.Table.from_pylist(rows[a:b], schema=pa.schema(
            [(f.name, pa.int64() if f.dataType.typeName() == "long" else pa.string())
             for f in SCHEMAS[name].fields]))
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table, path)
        _stamp(path, i)


def test_late_data_job_independent_of_batches(spark, tmp_path):
    ts = [1, 7, 2, 8, 3, 12, 4, 13, 0, 30, 26, 29, 17]
    lines = [{"seq": i + 1, "line": f"s{i % 2},{t},1"} for i, t in enumerate(ts)]
    lines.insert(3, {"seq": 100, "line": "bad line"})
    lines = sorted(lines, key=lambda r: r["seq"])
    batch = spark.createDataFrame(lines, "seq BIGINT, line STRING")
    rows = parse_sensor_lines(batch).where("valid").select("seq", "id", "ts", "vc")
    want = lateness.final_window_counts(
        lateness.classify_lateness(rows, "ts", size=5, delay=3, lateness=4), ["id"])
    for cuts in ([3], [1, 2, 5, 9], [4, 8]):
        land = str(tmp_path / f"land{len(cuts)}")
        out = str(tmp_path / f"out{len(cuts)}")
        _land(land, "sensor_lines", lines, cuts)
        got = firings.event_windows_with_lateness(
            spark, read_stream_dir(spark, land, "sensor_lines", max_files_per_trigger=1), out)
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
        late = spark.read.parquet(os.path.join(out, "late")).select("ts")
        assert sorted(r.ts for r in late.collect()) == [0, 4, 17]


READING_SCHEMA = pa.schema([("seq", pa.int64()), ("id", pa.string()), ("ts", pa.int64()),
                            ("vc", pa.int32()), ("arrival_time", pa.timestamp("us", tz="UTC"))])


def _land_readings(folder, rows, cuts):
    os.makedirs(folder, exist_ok=True)
    bounds = [0, *cuts, len(rows)]
    for i, (a, b) in enumerate(zip(bounds, bounds[1:])):
        part = [{"seq": s, "id": k, "ts": t, "vc": v, "arrival_time": None}
                for s, k, t, v in rows[a:b]]
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(pa.Table.from_pylist(part, schema=READING_SCHEMA), path)
        _stamp(path, i)


def _random_readings(n=60, seed=4):
    import random

    rnd = random.Random(seed)
    return [(i + 1, rnd.choice(["a", "b"]), rnd.randint(0, 40), 1) for i in range(n)]


def test_closed_windows_emitted_once(spark, tmp_path):
    rows = _random_readings()
    batch = spark.createDataFrame(rows, "seq BIGINT, id STRING, ts BIGINT, vc INT")
    want = lateness.window_counts_closed(
        lateness.classify_lateness(batch, "ts", size=5, delay=3, lateness=0), ["id"])
    for cuts in ([30], [5, 17, 40, 55]):
        land, out = str(tmp_path / f"l{len(cuts)}"), str(tmp_path / f"o{len(cuts)}")
        _land_readings(land, rows, cuts)
        got = firings.closed_window_counts(
            spark, read_stream_dir(spark, land, "sensor_readings", max_files_per_trigger=1), out)
        assert got.count() == want.count()
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_event_time_notices_stream(spark, tmp_path):
    from tidemark.streaming import timers

    # times start well after the epoch: Spark's first watermark is the epoch
    rows = [(s, k, t + 1_000, v) for s, k, t, v in _random_readings(40)]
    rows.append((1000, "flush", 100_000, 1))
    land = str(tmp_path / "land")
    _land_readings(land, rows, [10, 25])
    stream = read_stream_dir(spark, land, "sensor_readings", max_files_per_trigger=1)
    # timestamps are shuffled over 40 s; a 60 s watermark delay admits them all
    notices = timers.delayed_notices_stream(
        stream.withColumn("et", F.timestamp_seconds("ts")), "id", "et", 5,
        watermark="60 seconds")
    out = str(tmp_path / "out")
    q = (notices.writeStream.format("parquet").option("path", out)
         .option("checkpointLocation", str(tmp_path / "ck")).trigger(availableNow=True).start())
    q.awaitTermination(300)
    got = {(r.id, int(r.fire_time.timestamp())) for r in spark.read.parquet(out).collect()}
    want = {(k, t + 5) for _, k, t, _ in rows if k != "flush"}
    assert got == want


def test_rising_alert_stream_equals_batch(spark, tmp_path):
    import random

    from tidemark.operators import alerts
    from tidemark.streaming import timers

    def at(seconds):
        return dt.datetime.fromtimestamp(seconds, dt.timezone.utc)

    rnd = random.Random(9)
    rows, t = [], 1_000_000
    for i in range(120):
        t += rnd.choice([0, 1, 2, 3])
        rows.append({"seq": i + 1, "id": rnd.choice(["a", "b"]), "ts": t,
                     "vc": rnd.choice([None, rnd.randint(0, 5)]), "arrival_time": at(t)})
    flush = {"seq": 10_000, "id": "flush", "ts": t + 10_000, "vc": 1,
             "arrival_time": at(t + 10_000)}
    land = str(tmp_path / "land")
    os.makedirs(land)
    for i, part in enumerate([rows[:50], rows[50:], [flush]]):
        path = os.path.join(land, f"p{i}.parquet")
        pq.write_table(pa.Table.from_pylist(part, schema=READING_SCHEMA), path)
        _stamp(path, i)
    stream = read_stream_dir(spark, land, "sensor_readings", max_files_per_trigger=1)
    out = str(tmp_path / "out")
    q = (timers.rising_alerts_stream(stream, "id", "arrival_time").writeStream
         .format("parquet").option("path", out)
         .option("checkpointLocation", str(tmp_path / "ck")).trigger(availableNow=True).start())
    q.awaitTermination(300)
    got = spark.read.parquet(out).where("id <> 'flush'")
    batch = spark.createDataFrame(
        rows, "seq BIGINT, id STRING, ts BIGINT, vc INT, arrival_time TIMESTAMP")
    want = alerts.rising_alert(batch, "id", "arrival_time")
    assert got.count() > 0
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_payment_watch_stream_equals_batch(spark, tmp_path):
    from tidemark.jobs.payments import payment_watch
    from tidemark.streaming.patterns import payment_watch_stream

    src = pq.read_table(os.path.join(data_root(), "odd", "order_log.parquet")).sort_by("seq")
    land = str(tmp_path / "land")
    os.makedirs(land)
    n = src.num_rows
    for i, (a, b) in enumerate([(0, n // 3), (n // 3, 2 * n // 3), (2 * n // 3, n)]):
        path = os.path.join(land, f"p{i}.parquet")
        pq.write_table(src.slice(a, b - a), path)
        _stamp(path, i)
    # a far-future event of another order moves the watermark past every deadline
    last = max(src.column("ts").to_pylist())
    flush = pa.Table.from_pylist([{"seq": 10**15, "order_id": -1, "event_type": "modify",
                                   "tx_id": None, "ts": last + 10**6}], schema=src.schema)
    path = os.path.join(land, "p9.parquet")
    pq.write_table(flush, path)
    _stamp(path, 9)
    stream = read_stream_dir(spark, land, "order_log", max_files_per_trigger=1)
    out = str(tmp_path / "out")
    # the log's rows arrive up to about 3 hours late; the watermark allows 4
    q = (payment_watch_stream(stream, watermark="4 hours").writeStream.format("parquet")
         .option("path", out).option("checkpointLocation", str(tmp_path / "ck"))
         .trigger(availableNow=True).start())
    q.awaitTermination(600)
    got = spark.read.parquet(out)
    want = payment_watch(spark.read.parquet(os.path.join(data_root(), "odd", "order_log.parquet")))
    assert got.count() > 0
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_adjacent_matches_stream_equals_batch(spark, tmp_path):
    from tidemark.jobs.sensors import sequence_strict
    from tidemark.streaming.patterns import adjacent_matches_stream

    odd = os.path.join(data_root(), "odd")
    src = pq.read_table(os.path.join(odd, "sensor_readings.parquet")).sort_by("seq")
    land = str(tmp_path / "land")
    os.makedirs(land)
    n = src.num_rows
    for i, (a, b) in enumerate([(0, n // 2), (n // 2, n)]):
        path = os.path.join(land, f"p{i}.parquet")
        pq.write_table(src.slice(a, b - a), path)
        _stamp(path, i)
    last = max(src.column("ts").to_pylist())
    flush = pa.Table.from_pylist([{"seq": 10**18, "id": "flush", "ts": last + 10**6, "vc": 0,
                                   "arrival_time": None}], schema=src.schema)
    path = os.path.join(land, "p9.parquet")
    pq.write_table(flush, path)
    _stamp(path, 9)
    stream = read_stream_dir(spark, land, "sensor_readings", max_files_per_trigger=1)
    out = str(tmp_path / "out")
    # readings arrive up to about 3 hours late; the watermark allows 4
    q = (adjacent_matches_stream(stream, watermark="4 hours").writeStream.format("parquet")
         .option("path", out).option("checkpointLocation", str(tmp_path / "ck"))
         .trigger(availableNow=True).start())
    q.awaitTermination(600)
    got = spark.read.parquet(out)
    want = sequence_strict(spark, odd)
    assert got.count() > 0
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def _land_copy(tmp_path, name, table, cuts):
    """Land a sorted copy of one odd table as several files, in seq order."""
    src = pq.read_table(os.path.join(data_root(), "odd", f"{table}.parquet")).sort_by("seq")
    land = str(tmp_path / name)
    os.makedirs(land)
    bounds = [0, *[int(src.num_rows * c) for c in cuts], src.num_rows]
    for i, (a, b) in enumerate(zip(bounds, bounds[1:])):
        path = os.path.join(land, f"p{i}.parquet")
        pq.write_table(src.slice(a, b - a), path)
        _stamp(path, i)
    return land


def _run_to_folder(df, tmp_path, name):
    out = str(tmp_path / name)
    q = (df.writeStream.format("parquet").option("path", out)
         .option("checkpointLocation", str(tmp_path / (name + "_ck")))
         .trigger(availableNow=True).start())
    q.awaitTermination(600)
    return out


def test_arrival_order_streams_equal_batch(spark, tmp_path):
    from tidemark.jobs import logins as login_jobs
    from tidemark.jobs import payments as pay_jobs
    from tidemark.jobs import sensors as sensor_jobs
    from tidemark.streaming import patterns

    odd = os.path.join(data_root(), "odd")

    def stream(name, table, cuts=(0.3, 0.7)):
        land = _land_copy(tmp_path, name, table, cuts)
        return read_stream_dir(spark, land, table, max_files_per_trigger=1)

    cases = [
        (patterns.jump_alert_stream(stream("r", "sensor_readings")),
         sensor_jobs.jump_alert(spark, odd)),
        (patterns.login_fail_pairs_stream(stream("l", "login_log")),
         login_jobs.login_fail_pairs(spark, odd)),
    ]
    pays = stream("o", "order_log").where(F.col("event_type") == "pay")
    cases.append((patterns.reconcile_once_stream(pays, stream("c", "receipt_log")),
                  pay_jobs.order_receipt_reconcile(spark, odd)))
    pays2 = stream("o2", "order_log").where(F.col("event_type") == "pay")
    retained = patterns.reconcile_retained_stream(pays2, stream("c2", "receipt_log"))
    cases.append((retained.select("tx_id", "order_seq", "receipt_seq", "order_id",
                                  "pay_channel"),
                  pay_jobs.order_receipt_reconcile_retained(spark, odd)))
    for i, (streamed, want) in enumerate(cases):
        got = spark.read.parquet(_run_to_folder(streamed, tmp_path, f"out{i}")).select(
            *want.columns)
        assert got.count() > 0
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_moving_sum_and_dedup_streams_equal_batch(spark, tmp_path):
    from tidemark.jobs import sensors as sensor_jobs
    from tidemark.streaming import patterns

    odd = os.path.join(data_root(), "odd")
    land = _land_copy(tmp_path, "r", "sensor_readings", (0.5,))
    src = pq.read_table(os.path.join(odd, "sensor_readings.parquet"))
    flush = pa.Table.from_pylist([{"seq": 10**18, "id": "flush",
                                   "ts": max(src.column("ts").to_pylist()) + 10**6, "vc": 0,
                                   "arrival_time": None}], schema=src.schema)
    path = os.path.join(land, "p9.parquet")
    pq.write_table(flush, path)
    _stamp(path, 9)
    readings = read_stream_dir(spark, land, "sensor_readings", max_files_per_trigger=1)
    # readings arrive up to about 3 hours late; the watermark allows 4
    moving = patterns.moving_sum_stream(readings, watermark="4 hours")
    got = spark.read.parquet(_run_to_folder(moving, tmp_path, "m")).where("id <> 'flush'")
    want = sensor_jobs.moving_sum_event_time(spark, odd)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    firsts = patterns.dedup_first_stream(readings.where("id <> 'flush'"))
    got = spark.read.parquet(_run_to_folder(firsts, tmp_path, "d"))
    want = sensor_jobs.dedup_first(spark, odd)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def _with_flush(land, table, row):
    src = pq.read_table(os.path.join(data_root(), "odd", f"{table}.parquet"))
    row = {**row, "ts": max(src.column("ts").to_pylist()) + 10**6}
    path = os.path.join(land, "p9.parquet")
    pq.write_table(pa.Table.from_pylist([row], schema=src.schema), path)
    _stamp(path, 9)


def test_burst_and_timeout_streams_equal_batch(spark, tmp_path):
    from tidemark.jobs import logins as login_jobs
    from tidemark.jobs import sensors as sensor_jobs
    from tidemark.streaming import patterns

    odd = os.path.join(data_root(), "odd")
    land = _land_copy(tmp_path, "l", "login_log", (0.4,))
    _with_flush(land, "login_log", {"seq": 10**18, "user_id": -1, "ip": None,
                                    "event_type": "success"})
    logins = read_stream_dir(spark, land, "login_log", max_files_per_trigger=1)
    got = spark.read.parquet(_run_to_folder(
        patterns.fail_bursts_stream(logins, watermark="4 hours"), tmp_path, "b"))
    want = login_jobs.login_fail_bursts(spark, odd)
    assert got.count() > 0
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0

    land = _land_copy(tmp_path, "r", "sensor_readings", (0.4,))
    _with_flush(land, "sensor_readings", {"seq": 10**18, "id": "flush", "vc": 0,
                                          "arrival_time": None})
    readings = read_stream_dir(spark, land, "sensor_readings", max_files_per_trigger=1)
    got = spark.read.parquet(_run_to_folder(
        patterns.expiring_matches_stream(readings, watermark="4 hours"), tmp_path, "t"))
    want = sensor_jobs.sequence_timeouts(spark, odd)
    assert got.count() > 0
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_native_window_streams_equal_batch(spark, tmp_path):
    from tidemark.jobs import sensors as sensor_jobs
    from tidemark.streaming import windows as stream_windows

    odd = os.path.join(data_root(), "odd")
    land = _land_copy(tmp_path, "r", "sensor_readings", (0.3, 0.6))
    src = pq.read_table(os.path.join(odd, "sensor_readings.parquet"))
    last = max(src.column("arrival_time").to_pylist())
    flush = pa.Table.from_pylist([{"seq": 10**18, "id": "flush", "ts": 0, "vc": 1,
                                   "arrival_time": last + dt.timedelta(days=1)}],
                                 schema=src.schema)
    path = os.path.join(land, "p9.parquet")
    pq.write_table(flush, path)
    _stamp(path, 9)
    readings = read_stream_dir(spark, land, "sensor_readings", max_files_per_trigger=1)
    count = F.count(F.lit(1)).alias("cnt")
    cases = [
        (stream_windows.window_aggregates_stream(readings, ["id"], "arrival_time", "5 seconds",
                                                 [count]),
         sensor_jobs.tumble_processing(spark, odd)),
        (stream_windows.window_aggregates_stream(readings, ["id"], "arrival_time", "6 seconds",
                                                 [count], step="3 seconds"),
         sensor_jobs.slide_processing(spark, odd)),
        (stream_windows.session_aggregates_stream(readings, ["id"], "arrival_time", "3 seconds",
                                                  [count]),
         sensor_jobs.session_processing(spark, odd)),
    ]
    for i, (streamed, want) in enumerate(cases):
        got = (spark.read.parquet(_run_to_folder(streamed, tmp_path, f"w{i}"))
               .where("id <> 'flush'").select(*want.columns))
        assert got.count() > 0
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_running_stream_equals_batch(spark, tmp_path):
    from tidemark.jobs import sensors as sensor_jobs
    from tidemark.streaming import patterns

    odd = os.path.join(data_root(), "odd")
    land = _land_copy(tmp_path, "r", "sensor_readings", (0.25, 0.5, 0.75))
    readings = read_stream_dir(spark, land, "sensor_readings", max_files_per_trigger=1)
    got = spark.read.parquet(_run_to_folder(patterns.running_stream(readings, "id", "vc"),
                                            tmp_path, "run"))
    for job, cols in ((sensor_jobs.running_sum, ["seq", "id", "ts", "vc_sum"]),
                      (sensor_jobs.running_max, ["seq", "id", "first_ts", "vc_max"]),
                      (sensor_jobs.running_reduce, ["seq", "id", "first_ts", "vc_sum"])):
        want = job(spark, odd).select(*cols)
        mine = got.select(*cols)
        assert mine.exceptAll(want).count() == 0 and want.exceptAll(mine).count() == 0
