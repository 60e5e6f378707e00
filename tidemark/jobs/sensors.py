"""Jobs over sensor readings: running aggregates, windows, alerts, patterns.

Every function takes ``(spark, base_dir)`` and reads
``{base_dir}/sensor_readings.parquet`` (columns ``seq, id, ts, vc,
arrival_time``; ``ts`` in epoch seconds, ``vc`` the water level, nullable).
Constants such as window sizes, gaps and thresholds are keyword arguments.
The ``*_SQL`` constants state the same results in plain SQL over a table
named ``sensor_readings``; the tests compare both.
"""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import udfs
from ..functions.time import floor_window_start
from ..operators import aggregates as agg
from ..operators import alerts, lateness, routing, sequences, windows
from ..operators.accumulators import Percentiles, aggregate_by
from ..plans.ordered import with_neighbors
from ..session import scratch_path
from ..sources.tables import SENSOR_DDL, read_table


def _readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "sensor_readings")


def _vc_sum():
    return F.sum(F.col("vc").cast("long")).alias("vc_sum")


def _cnt():
    return F.count(F.lit(1)).alias("cnt")


# ---------------------------------------------------------------- projection

def project(spark: SparkSession, base_dir: str) -> DataFrame:
    """Select, rename and compute columns: id as sensor_id, ts in milliseconds,
    and a constant 1 per row as in a word-count style pairing."""
    r = _readings(spark, base_dir)
    return r.select("seq", F.col("id").alias("sensor_id"),
                    (F.col("ts") * 1000).alias("ts_ms"), "vc", F.lit(1).alias("one"))


PROJECT_SQL = """
SELECT seq, id AS sensor_id, ts * 1000 AS ts_ms, vc, CAST(1 AS INTEGER) AS one
FROM sensor_readings
"""


def route_outputs(spark: SparkSession, base_dir: str, output: str | None = None
                  ) -> DataFrame:
    """Every reading to 'main'; levels above 5 also to 'high', below 3 also to 'low'.

    Each route is written to its own folder (``route=main`` and so on) in
    one pass; returns the written rows.
    """
    output = output or scratch_path(spark, "routes")
    r = _readings(spark, base_dir)
    routed = routing.route(r, [("high", F.col("vc") > 5), ("low", F.col("vc") < 3)])
    routed.select("seq", "id", "ts", "vc", "route").write.mode("errorifexists").partitionBy(
        "route").parquet(output)
    stored = spark.read.schema(f"seq BIGINT, {SENSOR_DDL}, route STRING").parquet(output)
    return stored.select("seq", "route", "id", "ts", "vc")


ROUTE_OUTPUTS_SQL = """
SELECT seq, 'main' AS route, id, ts, vc FROM sensor_readings
UNION ALL SELECT seq, 'high', id, ts, vc FROM sensor_readings WHERE vc > 5
UNION ALL SELECT seq, 'low', id, ts, vc FROM sensor_readings WHERE vc < 3
"""


def partition_by_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings hash-partitioned by sensor: all rows of a sensor in one partition."""
    return routing.partition_by_key(_readings(spark, base_dir), ["id"])


def rebalance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings spread evenly over partitions by a seeded hash of ``seq``."""
    return routing.rebalance(_readings(spark, base_dir))


IDENTITY_SQL = """
SELECT seq, id, ts, vc, make_timestamp(epoch_us(arrival_time)) AS arrival_time
FROM sensor_readings
"""


def sql_view(spark: SparkSession, base_dir: str, view: str = "sensor",
             sensor: str = "sensor_1") -> DataFrame:
    """Register readings as a view, list the registered names, query by SQL."""
    _readings(spark, base_dir).createOrReplaceTempView(view)
    names = [t.name for t in spark.catalog.listTables()]
    if view not in names:
        raise RuntimeError(f"view {view} was not registered")
    return spark.sql(f"SELECT seq, id, ts, vc FROM {view} WHERE id = '{sensor}'")


SQL_VIEW_SQL = "SELECT seq, id, ts, vc FROM sensor_readings WHERE id = 'sensor_1'"


def filtered_group_sum(spark: SparkSession, base_dir: str, sensor: str = "sensor_1"
                       ) -> DataFrame:
    """Filter one sensor, group by sensor and sum the level (64-bit)."""
    r = _readings(spark, base_dir).where(F.col("id") == sensor)
    return r.groupBy("id").agg(F.sum(F.col("vc").cast("long")).alias("vc"))


FILTERED_GROUP_SUM_SQL = """
SELECT id, CAST(sum(vc) AS BIGINT) AS vc FROM sensor_readings
WHERE id = 'sensor_1' GROUP BY id
"""


def dedup_first(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first-arriving reading of each (sensor, level) pair."""
    r = _readings(spark, base_dir).select("seq", "id", "ts", "vc")
    return agg.first_per_group(r, ["id", "vc"])


DEDUP_FIRST_SQL = """
SELECT seq, id, ts, vc FROM (
  SELECT *, row_number() OVER (PARTITION BY id, vc ORDER BY seq) AS rn FROM sensor_readings)
WHERE rn = 1
"""


# ---------------------------------------------------------------- running

def running_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running level sum per sensor, carrying the current row's timestamp."""
    out = agg.running_sum(_readings(spark, base_dir), ["id"])
    return out.select("seq", "id", "ts", "vc_sum")


RUNNING_SUM_SQL = """
SELECT seq, id, ts, CAST(sum(vc) OVER (PARTITION BY id ORDER BY seq
  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS vc_sum
FROM sensor_readings
"""


def running_reduce(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running fold per sensor: level sum, keeping the first row's timestamp."""
    out = agg.running_reduce(_readings(spark, base_dir), ["id"])
    return out.select("seq", "id", "first_ts", "vc_sum")


RUNNING_REDUCE_SQL = """
SELECT seq, id,
  first_value(ts) OVER (PARTITION BY id ORDER BY seq
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS first_ts,
  CAST(sum(vc) OVER (PARTITION BY id ORDER BY seq
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS vc_sum
FROM sensor_readings
"""


def running_max(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running maximum level per sensor; first_ts stays from the first row."""
    out = agg.running_max(_readings(spark, base_dir), ["id"])
    return out.select("seq", "id", "first_ts", "vc_max")


RUNNING_MAX_SQL = """
SELECT seq, id,
  first_value(ts) OVER (PARTITION BY id ORDER BY seq
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS first_ts,
  max(vc) OVER (PARTITION BY id ORDER BY seq
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS vc_max
FROM sensor_readings
"""


def running_max_by(spark: SparkSession, base_dir: str) -> DataFrame:
    """After each reading, the sensor's reading with the greatest level so far."""
    out = agg.running_max_by(_readings(spark, base_dir), ["id"])
    return out.select("seq", "id", "max_seq", "max_ts", "max_vc")


RUNNING_MAX_BY_SQL = """
WITH b AS (
  SELECT seq, id,
    max(CASE WHEN vc IS NOT NULL THEN struct_pack(v := vc, ns := -seq, s := seq, t := ts) END)
      OVER (PARTITION BY id ORDER BY seq
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best
  FROM sensor_readings)
SELECT seq, id, best.s AS max_seq, best.t AS max_ts, best.v AS max_vc FROM b
"""


def running_avg(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running mean level per sensor as a double."""
    out = agg.running_avg(_readings(spark, base_dir), ["id"])
    return out.select("seq", "id", "vc_avg")


RUNNING_AVG_SQL = """
SELECT seq, id, CAST(avg(vc) OVER (PARTITION BY id ORDER BY seq
  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS vc_avg
FROM sensor_readings
"""


def aggregate_changelog(spark: SparkSession, base_dir: str) -> DataFrame:
    """The running level sum per sensor as +I / -U / +U change records."""
    out = agg.changelog(_readings(spark, base_dir), ["id"])
    return out.select("id", "seq", "op", "vc_sum", "retract")


AGGREGATE_CHANGELOG_SQL = """
WITH s AS (
  SELECT id, seq, vc,
    CAST(sum(vc) OVER (PARTITION BY id ORDER BY seq
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cur,
    CAST(sum(vc) OVER (PARTITION BY id ORDER BY seq
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS BIGINT) AS prev
  FROM sensor_readings)
SELECT id, seq, '+I' AS op, cur AS vc_sum, true AS retract FROM s
  WHERE cur IS NOT NULL AND prev IS NULL
UNION ALL SELECT id, seq, '-U', prev, false FROM s
  WHERE prev IS NOT NULL AND cur <> prev
UNION ALL SELECT id, seq, '+U', cur, true FROM s
  WHERE prev IS NOT NULL AND cur <> prev
"""


def running_top3(spark: SparkSession, base_dir: str) -> DataFrame:
    """After each reading, the sensor's three highest levels so far."""
    out = agg.running_top_n(_readings(spark, base_dir), ["id"], n=3, name="top3")
    return out.select("seq", "id", "top3")


RUNNING_TOP3_SQL = """
SELECT seq, id, COALESCE(list_slice(list_reverse(list_sort(list_filter(list(vc) OVER (
  PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
  lambda x: x IS NOT NULL))), 1, 3), []::INTEGER[]) AS top3
FROM sensor_readings
"""


def top2_ranked(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each sensor's two highest levels as (value, rank) rows."""
    return agg.top_n_ranked(_readings(spark, base_dir), ["id"], n=2).select("id", "vc", "rank")


TOP2_RANKED_SQL = """
SELECT id, vc, CAST(rank AS INTEGER) AS rank FROM (
  SELECT id, vc, row_number() OVER (PARTITION BY id ORDER BY vc DESC) AS rank
  FROM sensor_readings WHERE vc IS NOT NULL)
WHERE rank <= 2
"""


def count_tumble(spark: SparkSession, base_dir: str) -> DataFrame:
    """Level sum over each full group of 5 consecutive readings per sensor."""
    out = agg.count_tumble(_readings(spark, base_dir), ["id"], size=5)
    return out.select("id", "group_no", "last_seq", "vc_sum")


COUNT_TUMBLE_SQL = """
WITH n AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq) AS rn
           FROM sensor_readings)
SELECT id, CAST((rn - 1) // 5 + 1 AS BIGINT) AS group_no, max(seq) AS last_seq,
       CAST(sum(vc) AS BIGINT) AS vc_sum
FROM n GROUP BY id, (rn - 1) // 5 HAVING count(*) = 5
"""


def count_slide(spark: SparkSession, base_dir: str) -> DataFrame:
    """On every second reading of a sensor, the level sum of the last five."""
    out = agg.count_slide(_readings(spark, base_dir), ["id"], size=5, slide=2)
    return out.select("id", "row_no", "seq", "vc_sum")


COUNT_SLIDE_SQL = """
WITH n AS (
  SELECT id, seq, row_number() OVER w AS row_no,
         CAST(sum(vc) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS BIGINT) AS vc_sum
  FROM sensor_readings WINDOW w AS (PARTITION BY id ORDER BY seq))
SELECT id, CAST(row_no AS BIGINT) AS row_no, seq, vc_sum FROM n WHERE row_no % 2 = 0
"""


def moving_sum_event_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Level sum over each reading and the two before it in event-time order."""
    out = agg.moving_sum(_readings(spark, base_dir), ["id"], ["ts", "seq"])
    return out.select("seq", "id", "ts", "vc", "moving_sum")


MOVING_SUM_EVENT_TIME_SQL = """
SELECT seq, id, ts, vc, CAST(sum(vc) OVER (PARTITION BY id ORDER BY ts, seq
  ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS BIGINT) AS moving_sum
FROM sensor_readings
"""


def moving_sum_arrival(spark: SparkSession, base_dir: str) -> DataFrame:
    """Level sum over each reading and the two before it in arrival order."""
    out = agg.moving_sum(_readings(spark, base_dir), ["id"], ["seq"])
    return out.select("seq", "id", "ts", "vc", "moving_sum")


MOVING_SUM_ARRIVAL_SQL = """
SELECT seq, id, ts, vc, CAST(sum(vc) OVER (PARTITION BY id ORDER BY seq
  ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS BIGINT) AS moving_sum
FROM sensor_readings
"""


# ---------------------------------------------------------------- windows

def tumble_event(spark: SparkSession, base_dir: str, size: int = 5) -> DataFrame:
    """Readings per sensor in 5-second event-time windows, with bounds."""
    return windows.tumble(_readings(spark, base_dir), ["id"], "ts", size, [_cnt()])


TUMBLE_EVENT_SQL = """
SELECT id, ts - (ts % 5 + 5) % 5 AS window_start, ts - (ts % 5 + 5) % 5 + 5 AS window_end,
       count(*) AS cnt
FROM sensor_readings GROUP BY ALL
"""


def tumble_event_sum(spark: SparkSession, base_dir: str, size: int = 5) -> DataFrame:
    """Level sum per sensor per 5-second window, with the first-arriving row's ts."""
    first_ts = F.min(F.struct("seq", "ts"))["ts"].alias("first_ts")
    return windows.tumble(_readings(spark, base_dir), ["id"], "ts", size,
                          [first_ts, _vc_sum()])


TUMBLE_EVENT_SUM_SQL = """
SELECT id, ts - (ts % 5 + 5) % 5 AS window_start, ts - (ts % 5 + 5) % 5 + 5 AS window_end,
       arg_min(ts, seq) AS first_ts, CAST(sum(vc) AS BIGINT) AS vc_sum
FROM sensor_readings GROUP BY ALL
"""


def slide_event(spark: SparkSession, base_dir: str, size: int = 6, step: int = 3
                ) -> DataFrame:
    """Readings per sensor in 6-second event-time windows every 3 seconds."""
    return windows.slide(_readings(spark, base_dir), ["id"], "ts", size, step, [_cnt()])


SLIDE_EVENT_SQL = """
WITH w AS (SELECT id, ts - (ts % 3 + 3) % 3 - 3 * k AS window_start
           FROM sensor_readings, range(0, 2) t(k))
SELECT id, window_start, window_start + 6 AS window_end, count(*) AS cnt
FROM w GROUP BY ALL
"""


def session_event(spark: SparkSession, base_dir: str, gap: int = 3) -> DataFrame:
    """Readings per sensor per event-time session with a 3-second gap."""
    return windows.sessions(_readings(spark, base_dir), ["id"], "ts", gap, [_cnt()])


def _session_sql(gap: int, measure: str) -> str:
    return f"""
WITH p AS (
  SELECT *, lag(ts) OVER (PARTITION BY id ORDER BY ts, seq) AS prev_ts FROM sensor_readings),
s AS (
  SELECT *, sum(CASE WHEN prev_ts IS NULL OR ts - prev_ts > {gap} THEN 1 ELSE 0 END)
    OVER (PARTITION BY id ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
    AS sess FROM p)
SELECT id, min(ts) AS session_start, max(ts) + {gap} AS session_end, {measure}
FROM s GROUP BY id, sess
"""


SESSION_EVENT_SQL = _session_sql(3, "count(*) AS cnt")


def sql_tumble(spark: SparkSession, base_dir: str, size: int = 10) -> DataFrame:
    """SQL group-by over a 10-second tumbling event-time window: level sum."""
    _readings(spark, base_dir).createOrReplaceTempView("sensor_readings_v")
    return spark.sql(f"""
        SELECT id, unix_seconds(window.start) AS window_start,
               unix_seconds(window.end) AS window_end, sum(CAST(vc AS BIGINT)) AS vc_sum
        FROM sensor_readings_v
        GROUP BY id, window(timestamp_seconds(ts), '{size} seconds')""")


SQL_TUMBLE_SQL = """
SELECT id, ts - (ts % 10 + 10) % 10 AS window_start, ts - (ts % 10 + 10) % 10 + 10 AS window_end,
       CAST(sum(vc) AS BIGINT) AS vc_sum
FROM sensor_readings GROUP BY ALL
"""


def sql_hop(spark: SparkSession, base_dir: str, size: int = 6, step: int = 2) -> DataFrame:
    """SQL hopping window: level sum per sensor over 6-second windows every 2 seconds."""
    _readings(spark, base_dir).createOrReplaceTempView("sensor_readings_v")
    return spark.sql(f"""
        SELECT id, unix_seconds(window.start) AS window_start,
               unix_seconds(window.end) AS window_end, sum(CAST(vc AS BIGINT)) AS vc_sum
        FROM sensor_readings_v
        GROUP BY id, window(timestamp_seconds(ts), '{size} seconds', '{step} seconds')""")


SQL_HOP_SQL = """
WITH w AS (SELECT id, vc, ts - (ts % 2 + 2) % 2 - 2 * k AS window_start
           FROM sensor_readings, range(0, 3) t(k))
SELECT id, window_start, window_start + 6 AS window_end, CAST(sum(vc) AS BIGINT) AS vc_sum
FROM w GROUP BY id, window_start
"""


def sql_session(spark: SparkSession, base_dir: str, gap: int = 10) -> DataFrame:
    """Session windows with a 10-second gap: level sum per sensor per session."""
    return windows.sessions(_readings(spark, base_dir), ["id"], "ts", gap, [_vc_sum()])


SQL_SESSION_SQL = _session_sql(10, "CAST(sum(vc) AS BIGINT) AS vc_sum")


def window_assign(spark: SparkSession, base_dir: str, size: int = 10) -> DataFrame:
    """Attach 10-second window bounds to every reading, then count and sum."""
    assigned = windows.assign_tumble(_readings(spark, base_dir), "ts", size)
    return assigned.groupBy("id", "window_start", "window_end").agg(_cnt(), _vc_sum())


WINDOW_ASSIGN_SQL = """
SELECT id, ts - (ts % 10 + 10) % 10 AS window_start, ts - (ts % 10 + 10) % 10 + 10 AS window_end,
       count(*) AS cnt, CAST(sum(vc) AS BIGINT) AS vc_sum
FROM sensor_readings GROUP BY ALL
"""


def tumble_processing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings per sensor in 5-second processing-time (arrival) windows."""
    return windows.time_window(_readings(spark, base_dir), ["id"], "arrival_time",
                               "5 seconds", [_cnt()])


def _proc_window_sql(size: int, measures: str, step: int | None = None) -> str:
    us = size * 1_000_000
    st = (step or size) * 1_000_000
    n = size // (step or size)
    return f"""
WITH w AS (
  SELECT *, make_timestamp(epoch_us(arrival_time) - epoch_us(arrival_time) % {st} - {st} * k)
    AS window_start
  FROM sensor_readings, range(0, {n}) t(k))
SELECT id, window_start, window_start + to_microseconds({us}) AS window_end, {measures}
FROM w GROUP BY id, window_start
"""


TUMBLE_PROCESSING_SQL = _proc_window_sql(5, "count(*) AS cnt")


def slide_processing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings per sensor in 6-second processing-time windows every 3 seconds."""
    return windows.time_window(_readings(spark, base_dir), ["id"], "arrival_time",
                               "6 seconds", [_cnt()], step="3 seconds")


SLIDE_PROCESSING_SQL = _proc_window_sql(6, "count(*) AS cnt", step=3)


def window_reduce(spark: SparkSession, base_dir: str) -> DataFrame:
    """Incremental level sum per sensor in 10-second processing-time windows."""
    return windows.time_window(_readings(spark, base_dir), ["id"], "arrival_time",
                               "10 seconds", [_vc_sum()])


WINDOW_REDUCE_SQL = _proc_window_sql(10, "CAST(sum(vc) AS BIGINT) AS vc_sum")


def window_aggregate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean level per sensor per 10-second processing-time window, from a
    mergeable (sum, count) accumulator finished by one division."""
    acc = windows.time_window(
        _readings(spark, base_dir), ["id"], "arrival_time", "10 seconds",
        [F.sum(F.col("vc").cast("long")).alias("_sum"), F.count("vc").alias("n")])
    return acc.select("id", "window_start", "window_end", "n",
                      F.when(F.col("n") > 0, F.col("_sum") / F.col("n")).alias("vc_avg"))


WINDOW_AGGREGATE_SQL = _proc_window_sql(
    10, "count(vc) AS n, CAST(avg(vc) AS DOUBLE) AS vc_avg")

_APPLY_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()), T.StructField("cnt", T.LongType()),
    T.StructField("vcs", T.ArrayType(T.IntegerType()))])


def count_and_levels(groups: pd.DataFrame) -> pd.DataFrame:
    """Sample window function: each window's row count and its levels in
    arrival order (nulls kept), for a batch of complete windows."""
    keys = ["id", "window_start", "window_end"]
    levels = groups["vc"].astype(object).where(groups["vc"].notna(), None)
    out = (groups.assign(vc=levels).groupby(keys, sort=False)
           .agg(cnt=("seq", "size"), vcs=("vc", list)).reset_index())
    out["vcs"] = [[None if v is None else int(v) for v in vs] for vs in out["vcs"]]
    return out[["id", "window_start", "window_end", "cnt", "vcs"]]


def window_apply(spark: SparkSession, base_dir: str) -> DataFrame:
    """A user function over all rows of each 10-second processing-time window."""
    r = _readings(spark, base_dir).select("id", "seq", "vc", "arrival_time")
    return windows.window_apply(r, ["id"], "arrival_time", "10 seconds",
                                count_and_levels, _APPLY_SCHEMA)


WINDOW_APPLY_SQL = _proc_window_sql(
    10, "count(*) AS cnt, list(vc ORDER BY seq) AS vcs")


def session_processing(spark: SparkSession, base_dir: str, gap: int = 3) -> DataFrame:
    """Readings per sensor per processing-time session with a 3-second gap."""
    return windows.time_sessions(_readings(spark, base_dir), ["id"], "arrival_time", gap,
                                 [_cnt()])


SESSION_PROCESSING_SQL = """
WITH p AS (
  SELECT *, epoch_us(arrival_time) AS t,
         lag(epoch_us(arrival_time)) OVER (PARTITION BY id ORDER BY arrival_time, seq) AS pt
  FROM sensor_readings),
s AS (
  SELECT *, sum(CASE WHEN pt IS NULL OR t - pt > 3000000 THEN 1 ELSE 0 END)
    OVER (PARTITION BY id ORDER BY arrival_time, seq
          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sess FROM p)
SELECT id, make_timestamp(min(t)) AS session_start,
       make_timestamp(max(t) + 3000000) AS session_end, count(*) AS cnt
FROM s GROUP BY id, sess
"""


def session_dynamic_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Processing-time sessions where each reading's level (seconds) is its gap."""
    r = _readings(spark, base_dir).where(F.col("vc") > 0)
    return windows.time_sessions(r, ["id"], "arrival_time", "vc", [_cnt()])


SESSION_DYNAMIC_GAP_SQL = """
WITH p AS (
  SELECT *, epoch_us(arrival_time) AS t, epoch_us(arrival_time) + CAST(vc AS BIGINT) * 1000000 AS e
  FROM sensor_readings WHERE vc > 0),
r AS (
  SELECT *, max(e) OVER (PARTITION BY id ORDER BY t, seq
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach FROM p),
s AS (
  SELECT *, sum(CASE WHEN reach IS NULL OR t > reach THEN 1 ELSE 0 END)
    OVER (PARTITION BY id ORDER BY t, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
    AS sess FROM r)
SELECT id, make_timestamp(min(t)) AS session_start, make_timestamp(max(e)) AS session_end,
       count(*) AS cnt
FROM s GROUP BY id, sess
"""


# ---------------------------------------------------------------- alerts

def jump_alert(spark: SparkSession, base_dir: str, limit: int = 10) -> DataFrame:
    """Readings whose level differs from the sensor's previous level by more than 10."""
    out = alerts.jump_alert(_readings(spark, base_dir), ["id"], limit=limit)
    return out.select("seq", "id", "ts", "prev_vc", "vc")


JUMP_ALERT_SQL = """
SELECT seq, id, ts, prev_vc, vc FROM (
  SELECT *, lag(vc) OVER (PARTITION BY id ORDER BY seq) AS prev_vc
  FROM sensor_readings WHERE vc IS NOT NULL)
WHERE prev_vc IS NOT NULL AND abs(vc - prev_vc) > 10
"""


def delayed_emit_processing(spark: SparkSession, base_dir: str, delay_s: int = 5
                            ) -> DataFrame:
    """One notice per sensor and due time, 5 seconds after each arrival."""
    due = F.col("arrival_time") + F.make_dt_interval(secs=F.lit(delay_s))
    return alerts.delayed_notices(_readings(spark, base_dir), ["id"], due, "fire_time")


DELAYED_EMIT_PROCESSING_SQL = """
SELECT DISTINCT id, make_timestamp(epoch_us(arrival_time) + 5000000) AS fire_time
FROM sensor_readings
"""


def delayed_emit_event(spark: SparkSession, base_dir: str, delay_s: int = 5) -> DataFrame:
    """One notice per sensor and due event time (ts + 5)."""
    return alerts.delayed_notices(_readings(spark, base_dir), ["id"],
                                  F.col("ts") + delay_s, "fire_ts")


DELAYED_EMIT_EVENT_SQL = "SELECT DISTINCT id, ts + 5 AS fire_ts FROM sensor_readings"


def rising_alert(spark: SparkSession, base_dir: str, duration_s: int = 5,
                 output: str | None = None) -> DataFrame:
    """Alert when a sensor's level keeps rising for 5 seconds of arrival time.

    The alerts go to an output of their own; returns what was written there.
    """
    output = output or scratch_path(spark, "rising_alerts")
    found = alerts.rising_alert(_readings(spark, base_dir), "id", "arrival_time",
                                duration_s=duration_s)
    found.write.mode("errorifexists").parquet(output)
    return spark.read.schema(found.schema).parquet(output)


# The timer chain in SQL: within each run of rises, the first rise arms a
# timer; each timer fires if the run reaches its due time (a later reading at
# or after it, or the reading ending the run, or the end of input), and the
# first reading at or after it re-arms.
RISING_ALERT_SQL = """
WITH RECURSIVE base AS (
  SELECT id, seq, epoch_us(arrival_time) AS t,
         coalesce(vc > lag(vc) OVER w, true) AS rise,
         lead(epoch_us(arrival_time)) OVER w AS next_t
  FROM sensor_readings WHERE vc IS NOT NULL
  WINDOW w AS (PARTITION BY id ORDER BY seq)),
runs AS (
  SELECT *, sum(CASE WHEN rise THEN 0 ELSE 1 END) OVER (PARTITION BY id ORDER BY seq
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM base),
ends AS (
  SELECT id, run, arg_max_null(next_t, seq) AS end_t, max(t) AS last_t FROM runs GROUP BY id, run),
chain(id, run, due) AS (
  SELECT id, run, min(t) + 5000000 FROM runs WHERE rise GROUP BY id, run
  UNION ALL
  SELECT c.id, c.run, min(r.t) + 5000000
  FROM chain c JOIN runs r ON r.id = c.id AND r.run = c.run AND r.t >= c.due
  GROUP BY c.id, c.run, c.due)
SELECT c.id, make_timestamp(c.due) AS alert_time
FROM chain c JOIN ends e ON e.id = c.id AND e.run = c.run
WHERE e.last_t >= c.due OR e.end_t IS NULL OR e.end_t >= c.due
"""
KEYED_PROCESS_SQL = RISING_ALERT_SQL


# ---------------------------------------------------------------- patterns

def _above_30(get):
    return get("vc") > 30


_STAGE_FIELDS = ["seq", "ts", "vc"]


def _stages_out(m: DataFrame) -> DataFrame:
    return m.select("id", F.col("stage_1.seq").alias("seq_1"), F.col("stage_2.seq").alias("seq_2"),
                    F.col("stage_3.seq").alias("seq_3"), F.col("stage_1.ts").alias("ts_1"),
                    F.col("stage_3.ts").alias("ts_3"))


def sequence_strict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three adjacent readings of a sensor above 30, as named stages."""
    m = sequences.strict_sequence(_readings(spark, base_dir), ["id"], ["ts", "seq"],
                                  _STAGE_FIELDS, _above_30, stages=3)
    return _stages_out(m)


_STRICT_SQL = """
WITH n AS (
  SELECT id, seq AS seq_1, ts AS ts_1, vc AS v1,
    lead(seq, 1) OVER w AS seq_2, lead(vc, 1) OVER w AS v2,
    lead(seq, 2) OVER w AS seq_3, lead(ts, 2) OVER w AS ts_3, lead(vc, 2) OVER w AS v3
  FROM sensor_readings WINDOW w AS (PARTITION BY id ORDER BY ts, seq))
SELECT id, seq_1, seq_2, seq_3, ts_1, ts_3 FROM n
WHERE v1 > 30 AND v2 > 30 AND v3 > 30 {extra}
"""
SEQUENCE_STRICT_SQL = _STRICT_SQL.format(extra="")
SEQUENCE_WITHIN_SQL = _STRICT_SQL.format(extra="AND ts_3 - ts_1 < 10")


def sequence_within(spark: SparkSession, base_dir: str, within: int = 10) -> DataFrame:
    """Three adjacent readings above 30 completed within 10 seconds."""
    m = sequences.strict_sequence(_readings(spark, base_dir), ["id"], ["ts", "seq"],
                                  _STAGE_FIELDS, _above_30, stages=3, within=within)
    return _stages_out(m)


def sequence_timeouts(spark: SparkSession, base_dir: str, within: int = 10) -> DataFrame:
    """Partial three-stage matches that expire, with the stages reached."""
    t = sequences.sequence_timeouts(_readings(spark, base_dir), ["id"], ["ts", "seq"],
                                    _STAGE_FIELDS, _above_30, stages=3, within=within)
    return t.select("id", F.col("seq").alias("start_seq"), F.col("ts").alias("start_ts"),
                    "stages")


SEQUENCE_TIMEOUTS_SQL = """
WITH n AS (
  SELECT id, seq, ts, vc,
    lead(ts, 1) OVER w AS t2, lead(vc, 1) OVER w AS v2,
    lead(ts, 2) OVER w AS t3, lead(vc, 2) OVER w AS v3
  FROM sensor_readings WINDOW w AS (PARTITION BY id ORDER BY ts, seq)),
o AS (
  SELECT id, seq, ts, CASE
    WHEN t2 IS NULL OR t2 - ts >= 10 THEN 1
    WHEN coalesce(v2 > 30, false) THEN CASE
      WHEN t3 IS NULL OR t3 - ts >= 10 THEN 2 ELSE 0 END
    ELSE 0 END AS stages
  FROM n WHERE vc > 30)
SELECT id, seq AS start_seq, ts AS start_ts, CAST(stages AS INTEGER) AS stages
FROM o WHERE stages > 0
"""


def repeat_consecutive(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """Runs of three adjacent readings above 30, returned as a list of levels."""
    m = sequences.strict_sequence(_readings(spark, base_dir), ["id"], ["ts", "seq"],
                                  _STAGE_FIELDS, _above_30, stages=n)
    return m.select("id", F.col("stage_1.seq").alias("start_seq"),
                    F.array(*[F.col(f"stage_{i}.vc") for i in range(1, n + 1)]).alias("vcs"))


REPEAT_CONSECUTIVE_SQL = """
WITH n AS (
  SELECT id, seq, vc AS v1, lead(vc, 1) OVER w AS v2, lead(vc, 2) OVER w AS v3
  FROM sensor_readings WINDOW w AS (PARTITION BY id ORDER BY ts, seq))
SELECT id, seq AS start_seq, [v1, v2, v3] AS vcs FROM n WHERE v1 > 30 AND v2 > 30 AND v3 > 30
"""


def repeat_relaxed(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """Three readings above 30 per sensor, other readings allowed between them."""
    kept = _readings(spark, base_dir).where(F.col("vc") > 30)
    m = sequences.strict_sequence(kept, ["id"], ["ts", "seq"], _STAGE_FIELDS,
                                  _above_30, stages=n)
    return m.select("id", F.col("stage_1.seq").alias("start_seq"),
                    F.col(f"stage_{n}.seq").alias("end_seq"),
                    F.array(*[F.col(f"stage_{i}.vc") for i in range(1, n + 1)]).alias("vcs"))


REPEAT_RELAXED_SQL = """
WITH n AS (
  SELECT id, seq, vc AS v1, lead(vc, 1) OVER w AS v2, lead(seq, 2) OVER w AS s3,
         lead(vc, 2) OVER w AS v3
  FROM sensor_readings WHERE vc > 30 WINDOW w AS (PARTITION BY id ORDER BY ts, seq))
SELECT id, seq AS start_seq, s3 AS end_seq, [v1, v2, v3] AS vcs FROM n WHERE s3 IS NOT NULL
"""


# ---------------------------------------------------------------- late data

def watermark_audit(spark: SparkSession, base_dir: str, delay_s: int = 3) -> DataFrame:
    """Each reading with the stream-wide watermark it met and how far behind it was."""
    out = lateness.watermark_audit(_readings(spark, base_dir), delay_s=delay_s)
    return out.select("seq", "id", "ts", "max_ts_before", "watermark_ms", "behind_s")


WATERMARK_AUDIT_SQL = """
WITH m AS (
  SELECT seq, id, ts, max(ts) OVER (ORDER BY seq
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_ts_before
  FROM sensor_readings)
SELECT seq, id, ts, max_ts_before, max_ts_before * 1000 - 3000 - 1 AS watermark_ms,
       max_ts_before - ts AS behind_s
FROM m
"""


def _classified(spark: SparkSession, base_dir: str, delay: int, lateness_s: int) -> DataFrame:
    return lateness.classify_lateness(_readings(spark, base_dir), "ts", size=5, delay=delay,
                                      lateness=lateness_s)


_CLASSIFY_SQL = """
WITH m AS (
  SELECT *, max(ts) OVER (ORDER BY seq
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mb,
    ts - (ts % 5 + 5) % 5 AS window_start, ts - (ts % 5 + 5) % 5 + 5 AS window_end
  FROM sensor_readings),
c AS (
  SELECT *, CASE WHEN mb IS NULL OR mb - {delay} < window_end THEN 'on_time'
                 WHEN mb - {delay} < window_end + {lateness} THEN 'late'
                 ELSE 'too_late' END AS status
  FROM m)
"""


def allowed_lateness_firings(spark: SparkSession, base_dir: str, output: str | None = None
                             ) -> DataFrame:
    """5 s window counts per sensor with 3 s disorder and 4 s lateness: every firing.

    Rows are classified once and written to ``output/classified`` (shared
    storage, which also cuts the lineage); the too-late rows go to the side
    output ``output/late`` and the firings are computed from the same table.
    """
    output = output or scratch_path(spark, "lateness")
    classified_path = os.path.join(output, "classified")
    (_classified(spark, base_dir, 3, 4)
     .select("seq", "id", "ts", "vc", "window_start", "window_end", "status")
     .write.mode("errorifexists").parquet(classified_path))
    classified = spark.read.parquet(classified_path)
    (classified.where(F.col("status") == "too_late").select("seq", "id", "ts", "vc")
     .write.mode("errorifexists").parquet(os.path.join(output, "late")))
    fires = lateness.lateness_firings(classified, ["id"])
    return fires.select("id", "window_start", "window_end", "firing", "cnt")


ALLOWED_LATENESS_FIRINGS_SQL = _CLASSIFY_SQL.format(delay=3, lateness=4) + """,
o AS (SELECT id, window_start, window_end, count(*) AS n_on FROM c
      WHERE status = 'on_time' GROUP BY ALL),
l AS (SELECT id, window_start, window_end,
             row_number() OVER (PARTITION BY id, window_start ORDER BY seq) AS r
      FROM c WHERE status = 'late')
SELECT id, window_start, window_end, CAST(1 AS INTEGER) AS firing, n_on AS cnt FROM o
UNION ALL
SELECT l.id, l.window_start, l.window_end,
       CAST(r + CASE WHEN coalesce(n_on, 0) > 0 THEN 1 ELSE 0 END AS INTEGER) AS firing,
       CAST(coalesce(n_on, 0) + r AS BIGINT) AS cnt
FROM l LEFT JOIN o USING (id, window_start, window_end)
"""


def late_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings too late even for the 4 s allowed lateness of their window."""
    c = _classified(spark, base_dir, 3, 4)
    return c.where(F.col("status") == "too_late").select("seq", "id", "ts", "vc")


LATE_ROWS_SQL = _CLASSIFY_SQL.format(delay=3, lateness=4) + """
SELECT seq, id, ts, vc FROM c WHERE status = 'too_late'
"""


def watermark_bounded_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """5 s window counts per sensor, tolerating 3 s of disorder, late rows dropped."""
    out = lateness.window_counts_closed(_classified(spark, base_dir, 3, 0), ["id"])
    return out.select("id", "window_start", "window_end", "cnt")


WATERMARK_BOUNDED_WINDOWS_SQL = _CLASSIFY_SQL.format(delay=3, lateness=0) + """
SELECT id, window_start, window_end, count(*) AS cnt FROM c WHERE status = 'on_time' GROUP BY ALL
"""


def watermark_monotonic_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """5 s window counts per sensor assuming ordered time (no disorder allowed)."""
    out = lateness.window_counts_closed(_classified(spark, base_dir, 0, 0), ["id"])
    return out.select("id", "window_start", "window_end", "cnt")


WATERMARK_MONOTONIC_WINDOWS_SQL = _CLASSIFY_SQL.format(delay=0, lateness=0) + """
SELECT id, window_start, window_end, count(*) AS cnt FROM c WHERE status = 'on_time' GROUP BY ALL
"""


# ---------------------------------------------------------------- functions

def udf_scalar(spark: SparkSession, base_dir: str) -> DataFrame:
    """A registered scalar function (upper case) called from SQL."""
    udfs.register_scalar(spark, "to_upper")
    _readings(spark, base_dir).createOrReplaceTempView("sensor_readings_v")
    return spark.sql("SELECT seq, id, to_upper(id) AS id_upper FROM sensor_readings_v")


UDF_SCALAR_SQL = "SELECT seq, id, upper(id) AS id_upper FROM sensor_readings"


def udaf(spark: SparkSession, base_dir: str) -> DataFrame:
    """A registered aggregate function (integer maximum) in a SQL group-by."""
    udfs.register_aggregate(spark, "int_max")
    _readings(spark, base_dir).createOrReplaceTempView("sensor_readings_v")
    return spark.sql(udfs.salted_aggregate_sql("sensor_readings_v", "id", "vc", "int_max",
                                               "vc_max"))


UDAF_SQL = "SELECT id, max(vc) AS vc_max FROM sensor_readings GROUP BY id"


def keyed_process(spark: SparkSession, base_dir: str, duration_s: int = 5) -> DataFrame:
    """General per-key logic with value, list and map state and timers; the
    sample process raises the rising-level alert, per sensor in arrival order."""
    from ..operators import keyed

    r = keyed.with_time_us(_readings(spark, base_dir).where(F.col("vc").isNotNull()),
                           "arrival_time")
    alerts_us = keyed.run_keyed(r, "id", keyed.RisingLevelAlert(duration_s * 1_000_000), "t_us",
                                "id STRING, alert_us BIGINT", ["seq", "t_us", "vc"])
    return alerts_us.select("id", F.timestamp_micros("alert_us").alias("alert_time"))


def user_accumulator(spark: SparkSession, base_dir: str) -> DataFrame:
    """User logic with create, add, merge and finish; the sample gives exact
    level percentiles per sensor."""
    return aggregate_by(_readings(spark, base_dir).select("id", "vc"), ["id"], Percentiles("vc"), "pct INT, vc INT")


USER_ACCUMULATOR_SQL = """
WITH ranked AS (
  SELECT id, vc, row_number() OVER (PARTITION BY id ORDER BY vc) AS nth, count(*) OVER (PARTITION BY id) AS n
  FROM sensor_readings WHERE vc IS NOT NULL
)
SELECT id, CAST(pct AS INT) AS pct, vc FROM ranked, (VALUES (50), (90), (99)) p(pct) WHERE nth = (pct * n + 99) // 100
"""


def sensor_time_average(spark: SparkSession, base_dir: str, hour_s: int = 3600) -> DataFrame:
    """Mean level per sensor and hour, each level weighted by how long it lasted.

    Of several levels at one second the last to arrive counts.  A level that
    lasts beyond an hour's end counts in each hour for its seconds there.
    """
    levels = _readings(spark, base_dir).where("vc IS NOT NULL").groupBy("id", "ts").agg(F.max_by("vc", "seq").alias("vc"))
    spans = with_neighbors(levels, ["id"], ["ts"], ["ts"], after=1).select(
        "id", "ts", "vc", F.col("next_1.ts").alias("until")).where("until IS NOT NULL")
    first, last = (floor_window_start(t, hour_s) for t in (F.col("ts"), F.col("until") - 1))
    parts = spans.withColumn("window_start", F.explode(F.sequence(first, last, F.lit(hour_s).cast("long")))).withColumn(
        "seconds", F.least("until", F.col("window_start") + hour_s) - F.greatest("ts", "window_start"))
    return parts.groupBy("id", "window_start").agg(
        F.sum("seconds").alias("seconds"), (F.sum(F.col("vc") * F.col("seconds")) / F.sum("seconds")).alias("vc_avg"))


SENSOR_TIME_AVERAGE_SQL = """
WITH levels AS (
  SELECT id, ts, arg_max(vc, seq) AS vc FROM sensor_readings WHERE vc IS NOT NULL GROUP BY id, ts
), spans AS (
  SELECT *, lead(ts) OVER (PARTITION BY id ORDER BY ts) AS until FROM levels
), parts AS (
  SELECT *, unnest(range(ts - (ts % 3600 + 3600) % 3600, until, 3600)) AS window_start FROM spans WHERE until IS NOT NULL
)
SELECT id, window_start, CAST(sum(least(until, window_start + 3600) - greatest(ts, window_start)) AS BIGINT) AS seconds,
       sum(vc * (least(until, window_start + 3600) - greatest(ts, window_start)))
       / sum(least(until, window_start + 3600) - greatest(ts, window_start)) AS vc_avg
FROM parts GROUP BY id, window_start
"""
