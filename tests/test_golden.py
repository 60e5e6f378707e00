"""Small hand-worked cases for the edges of each operator."""

from pyspark.sql import functions as F

from tidemark.functions.text import split_words, utf16_length
from tidemark.operators import aggregates as agg
from tidemark.operators import alerts, joins, lateness, sequences, windows
from tidemark.jobs.payments import payment_watch

READING = "seq BIGINT, id STRING, ts BIGINT, vc INT"


def readings(spark, rows):
    """(ts, vc) pairs of one sensor in arrival order."""
    return spark.createDataFrame([(i + 1, "s", ts, vc) for i, (ts, vc) in enumerate(rows)],
                                 READING)


def above_30(get):
    return get("vc") > 30


def by_seq(df, *cols):
    return [tuple(r) for r in df.orderBy("seq").select(*cols).collect()]


def test_split_words(spark):
    df = spark.createDataFrame([("a  b  ",), ("",), ("  ",), ("\ta b\t",)], "line STRING")
    got = [r[0] for r in df.select(split_words(F.col("line"))).collect()]
    assert got == [["a", "", "b"], [""], [], ["\ta", "b\t"]]


def test_utf16_length(spark):
    df = spark.createDataFrame([("ab",), ("漢字",), ("a\U0001F600",)], "w STRING")
    assert [r[0] for r in df.select(utf16_length(F.col("w"))).collect()] == [2, 2, 3]


def test_running_family(spark):
    df = readings(spark, [(1, 5), (2, 9), (3, 9)])
    assert by_seq(agg.running_sum(df, ["id"]), "ts", "vc_sum") == [(1, 5), (2, 14), (3, 23)]
    assert by_seq(agg.running_reduce(df, ["id"]), "first_ts", "vc_sum") == [
        (1, 5), (1, 14), (1, 23)]
    assert by_seq(agg.running_max(df, ["id"]), "first_ts", "vc_max") == [(1, 5), (1, 9), (1, 9)]
    assert by_seq(agg.running_max_by(df, ["id"]), "max_ts", "max_vc") == [
        (1, 5), (2, 9), (2, 9)]


def test_count_windows(spark):
    df = readings(spark, [(i, 1) for i in range(7)])
    assert [r.vc_sum for r in agg.count_tumble(df, ["id"]).collect()] == [5]
    assert by_seq(agg.count_slide(df, ["id"]), "vc_sum") == [(2,), (4,), (5,)]


def test_allowed_lateness(spark):
    df = readings(spark, [(t, 1) for t in (1, 7, 2, 8, 3, 12, 4, 13, 0)])
    c = lateness.classify_lateness(df, "ts", size=5, delay=3, lateness=4)
    fires = lateness.lateness_firings(c, ["id"]).where("window_start = 0")
    assert sorted((r.firing, r.cnt) for r in fires.collect()) == [(1, 2), (2, 3)]
    too_late = [r.ts for r in c.where("status = 'too_late'").orderBy("seq").collect()]
    assert too_late == [4, 0]


def test_event_sessions(spark):
    df = readings(spark, [(t, 1) for t in (1, 4, 8, 9, 15)])
    out = windows.sessions(df, ["id"], "ts", 3, [F.count(F.lit(1)).alias("cnt")])
    got = sorted((r.session_start, r.session_end, r.cnt) for r in out.collect())
    assert got == [(1, 7, 2), (8, 12, 2), (15, 18, 1)]


def test_dynamic_gap_sessions(spark):
    df = readings(spark, [(1, 3), (4, 3), (8, 10), (9, 1), (15, 1)])
    out = windows.sessions(df, ["id"], "ts", "vc", [F.count(F.lit(1)).alias("cnt")])
    got = sorted((r.session_start, r.session_end, r.cnt) for r in out.collect())
    assert got == [(1, 7, 2), (8, 18, 3)]


def test_jump_alert(spark):
    df = readings(spark, [(1, 50), (2, 60), (3, None), (4, 71), (5, 55)])
    assert by_seq(alerts.jump_alert(df, ["id"]), "vc") == [(71,), (55,)]


def test_reconcile(spark):
    # one transaction id: order 1, order 2, receipt 1, receipt 2, order 3
    orders = spark.createDataFrame([(1, 101, "t"), (2, 102, "t"), (5, 103, "t")],
                                   "seq BIGINT, order_id BIGINT, tx_id STRING")
    receipts = spark.createDataFrame([(3, "t", "card"), (4, "t", "card")],
                                     "seq BIGINT, tx_id STRING, pay_channel STRING")
    once = joins.reconcile_once(orders, receipts)
    assert sorted((r.o.seq, r.r.seq) for r in once.collect()) == [(2, 3), (5, 4)]
    kept = joins.reconcile_retained(orders, receipts)
    assert sorted((r.o.seq, r.r.seq) for r in kept.collect()) == [(2, 3), (2, 4)]


def test_patterns(spark):
    df = readings(spark, [(t, v) for t, v in zip(range(1, 7), (31, 32, 33, 34, 30, 35))])
    strict = sequences.strict_sequence(df, ["id"], ["ts", "seq"], ["seq", "ts", "vc"], above_30)
    assert sorted(r.ts for r in strict.collect()) == [1, 2]
    relaxed = sequences.strict_sequence(df.where("vc > 30"), ["id"], ["ts", "seq"],
                                        ["seq", "ts", "vc"], above_30)
    assert sorted(r.ts for r in relaxed.collect()) == [1, 2, 3]


def test_pattern_timeouts(spark):
    df = readings(spark, [(1, 40), (2, 40), (11, 40)])
    none = sequences.strict_sequence(df, ["id"], ["ts", "seq"], ["seq", "ts", "vc"], above_30,
                                     within=10)
    assert none.count() == 0
    t = sequences.sequence_timeouts(df, ["id"], ["ts", "seq"], ["seq", "ts", "vc"], above_30)
    assert sorted((r.ts, r.stages) for r in t.collect()) == [(1, 2), (2, 2), (11, 1)]


def test_login_failures(spark):
    df = spark.createDataFrame([(i + 1, 7, "fail", t) for i, t in enumerate((1, 1, 2, 4))],
                               "seq BIGINT, user_id BIGINT, event_type STRING, ts BIGINT")
    bursts = sequences.fail_bursts(df, ["user_id"], F.col("event_type") == "fail")
    got = sorted((r.first_ts, r.last_ts, r.fail_count) for r in bursts.collect())
    assert got == sorted([(1, 1, 2), (1, 2, 3), (1, 2, 2)])


def test_payment_watch(spark):
    rows = [(1, 1, "create", 0), (2, 1, "pay", 899),
            (3, 2, "create", 0), (4, 2, "pay", 900),
            (5, 3, "create", 0),
            (6, 4, "create", 0), (7, 4, "modify", 10), (8, 4, "pay", 20)]
    df = spark.createDataFrame(rows, "seq BIGINT, order_id BIGINT, event_type STRING, ts BIGINT")
    got = sorted((r.order_id, r.status) for r in payment_watch(df).collect())
    assert got == [(1, "paid"), (2, "timeout"), (3, "timeout")]


def test_rising_alert(spark):
    rows = [(i + 1, "s", t, v) for i, (t, v) in enumerate([(0, 1), (2, 2), (4, 2), (6, 3),
                                                            (8, 4)])]
    df = spark.createDataFrame(rows, READING).withColumn("arrival_time",
                                                         F.timestamp_seconds("ts"))
    got = [r.alert_time for r in alerts.rising_alert(df, "id", "arrival_time").collect()]
    assert [int(t.timestamp()) for t in got] == [11]


def test_top_n(spark):
    df = readings(spark, [(1, -1), (2, 0), (3, -1), (4, -5)])
    assert by_seq(agg.running_top_n(df, ["id"], n=3, name="top3"), "top3") == [
        ([-1],), ([0, -1],), ([0, -1, -1],), ([0, -1, -1],)]
    ranked = agg.top_n_ranked(df, ["id"], n=2)
    assert sorted((r.vc, r.rank) for r in ranked.collect()) == [(-1, 2), (0, 1)]


def test_changelog(spark):
    df = readings(spark, [(1, 5), (2, 0), (3, 2)])
    got = sorted((r.seq, r.op, r.vc_sum) for r in agg.changelog(df, ["id"]).collect())
    assert got == [(1, "+I", 5), (3, "+U", 7), (3, "-U", 5)]


def test_decode_messages(spark):
    from tidemark.sources.ingest import decode_sensor_messages

    # message values made up for the test, valid and broken
    cases = [
        ('{"id":"s1","ts":5,"vc":3}', ("s1", 5, 3)),
        ('{"vc":3,"ts":5,"id":"s1","note":"x"}', ("s1", 5, 3)),
        ('{"id":"s1","ts":5}', ("s1", 5, None)),
        ('{"id":"s1","ts":5,"vc":null}', ("s1", 5, None)),
        ('  {"id":"s1","ts":5,"vc":3}  ', ("s1", 5, 3)),
        ('{"id":"s1","ts":5,"vc":"3"}', None),
        ('{"id":"s1","ts":5,"vc":1.5}', None),
        ('{"id":"s1","ts":5.0,"vc":1}', None),
        ('{"id":1,"ts":5,"vc":1}', None),
        ('{"id":"s1","ts":5,"vc":2147483648}', None),
        ('{"id":"s1","ts":9223372036854775808,"vc":1}', None),
        ('{"id":"s1","ts":5,"vc', None),
        ('{"id":"s1","ts":5,"vc":1} x', None),
        ('{"id":"s1","ts":5,"vc":1},{"id":"s2","ts":6}', None),
        ('{"id":"s1","ts":5,"vc":1}]', None),
        ('[{"id":"s1","ts":5,"vc":1}]', None),
    ]
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(cases)],
                               "seq BIGINT, msg_value STRING")
    got = {r.seq: ((r.id, r.ts, r.vc) if r.valid else None)
           for r in decode_sensor_messages(df).collect()}
    assert got == {i: want for i, (_, want) in enumerate(cases)}


def test_parse_lines(spark):
    from tidemark.sources.ingest import parse_sensor_lines

    # sensor lines made up for the test, valid and broken
    cases = [("sensor_1,5,3", ("sensor_1", 5, 3)), ("s,+5,-3", ("s", 5, -3)),
             (" s ,5,3", (" s ", 5, 3)), ("", None), ("s,5", None), ("s,5,n/a", None),
             ("s, 5,3", None), ("s,5,3,4", None), ("s,5.0,3", None), ("s;5;3", None),
             (",5,3", None), ("s,5,2147483648", None), ("#=====", None)]
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(cases)],
                               "seq BIGINT, line STRING")
    got = {r.seq: ((r.id, r.ts, r.vc) if r.valid else None)
           for r in parse_sensor_lines(df).collect()}
    assert got == {i: want for i, (_, want) in enumerate(cases)}
