"""Jobs over the login log: bursts and pairs of failed logins.

Reads ``login_log`` (``seq, user_id, ip, event_type, ts``) from ``base_dir``.
A failure is ``event_type = 'fail'`` exactly; any other event breaks a run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import alerts, sequences
from ..sources.tables import read_table


def login_fail_bursts(spark: SparkSession, base_dir: str, within_s: int = 2) -> DataFrame:
    """Every stretch of two or more adjacent failures by one user spanning
    less than 2 seconds of event time."""
    logins = read_table(spark, base_dir, "login_log").select("seq", "user_id", "event_type", "ts")
    return sequences.fail_bursts(logins, ["user_id"], F.col("event_type") == "fail",
                                 within=within_s)


LOGIN_FAIL_BURSTS_SQL = """
WITH o AS (
  SELECT seq, user_id, ts, event_type = 'fail' AS f,
         row_number() OVER (PARTITION BY user_id ORDER BY ts, seq) AS rn
  FROM login_log),
b AS (
  SELECT *, sum(CASE WHEN f THEN 0 ELSE 1 END) OVER (PARTITION BY user_id ORDER BY rn
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM o),
x AS (SELECT * FROM b WHERE f)
SELECT a.user_id, a.seq AS first_seq, c.seq AS last_seq, a.ts AS first_ts,
       (SELECT s.ts FROM x s WHERE s.user_id = a.user_id AND s.rn = a.rn + 1) AS second_ts,
       c.ts AS last_ts, CAST(c.rn - a.rn + 1 AS INTEGER) AS fail_count
FROM x a JOIN x c ON a.user_id = c.user_id AND a.run = c.run AND c.rn > a.rn
WHERE c.ts - a.ts < 2
"""


def login_fail_pairs(spark: SparkSession, base_dir: str, within_s: int = 2) -> DataFrame:
    """A failure that follows the user's previous event, also a failure, by at
    most 2 seconds (signed, in arrival order)."""
    logins = read_table(spark, base_dir, "login_log").select("seq", "user_id", "event_type", "ts")
    near = alerts.pair_with_previous(logins, ["user_id"], ["seq", "event_type", "ts"])
    prev = F.col("prev_1")
    hit = ((F.col("event_type") == "fail") & (prev["event_type"] == "fail")
           & (F.col("ts") - prev["ts"] <= within_s))
    return near.where(F.coalesce(hit, F.lit(False))).select(
        "user_id", prev["seq"].alias("prev_seq"), "seq", prev["ts"].alias("prev_ts"), "ts")


LOGIN_FAIL_PAIRS_SQL = """
WITH l AS (
  SELECT *, lag(event_type) OVER w AS p_type, lag(seq) OVER w AS prev_seq,
         lag(ts) OVER w AS prev_ts
  FROM login_log WINDOW w AS (PARTITION BY user_id ORDER BY seq))
SELECT user_id, prev_seq, seq, prev_ts, ts FROM l
WHERE event_type = 'fail' AND p_type = 'fail' AND ts - prev_ts <= 2
"""
