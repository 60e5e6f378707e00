"""Ingest jobs: raw sensor lines and messages into typed readings.

``sensor_lines`` (``seq, line``) holds comma-separated ``id,ts,vc`` text and
``sensor_messages`` (``seq, msg_key, msg_value, msg_time``) JSON objects.
Valid rows go to a typed table and invalid ones, with their ``seq``, to a
quarantine table; both are written in a single pass over the input, as two
partitions of one output, so a bad line is never lost and never counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import joins, routing
from ..session import scratch_path
from ..sources.files import csv_sink
from ..sources.ingest import decode_sensor_messages, parse_sensor_lines, record
from ..sources.tables import FEED_RECORDS, SENSOR_DDL, read_table


def _write_split(parsed: DataFrame, good_cols: list[str], bad_cols: list[str],
                 output: str) -> None:
    """Write valid and quarantined rows in one job, as partitions
    ``part=valid`` and ``part=quarantine`` of ``output``."""
    cols = sorted(set(good_cols) | set(bad_cols))
    (parsed.select(*cols, F.when(F.col("valid"), "valid").otherwise("quarantine").alias("part"))
     .write.mode("errorifexists").partitionBy("part").parquet(output))


def read_part(spark: SparkSession, output: str, part: str, cols: list[str], ddl: str
              ) -> DataFrame:
    """Read one partition (``valid`` or ``quarantine``) of an ingest output."""
    return (spark.read.schema(f"{ddl}, part STRING").parquet(output)
            .where(F.col("part") == part).select(*cols))


def parsed_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid sensor lines as typed readings (``seq, id, ts, vc``)."""
    p = parse_sensor_lines(read_table(spark, base_dir, "sensor_lines"))
    return p.where("valid").select("seq", "id", "ts", "vc")


def decoded_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid sensor messages as typed readings (``seq, id, ts, vc, msg_time``)."""
    p = decode_sensor_messages(read_table(spark, base_dir, "sensor_messages"))
    return p.where("valid").select("seq", "id", "ts", "vc", "msg_time")


def sensor_csv_ingest(spark: SparkSession, base_dir: str, output: str | None = None
                      ) -> DataFrame:
    """Parse sensor lines with a fixed schema; quarantine lines that do not parse."""
    output = output or scratch_path(spark, "sensor_csv_ingest")
    parsed = parse_sensor_lines(read_table(spark, base_dir, "sensor_lines"))
    _write_split(parsed, ["seq", "id", "ts", "vc"], ["seq", "line"], output)
    return read_part(spark, output, "valid", ["seq", "id", "ts", "vc"],
                     f"seq BIGINT, {SENSOR_DDL}, line STRING")


_LINES_SQL = """
WITH p AS (
  SELECT seq, line, string_split(line, ',') AS f FROM sensor_lines),
v AS (
  SELECT seq, f[1] AS id, TRY_CAST(f[2] AS BIGINT) AS ts, TRY_CAST(f[3] AS INTEGER) AS vc,
    len(f) = 3 AND f[1] <> ''
    AND regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
    AND regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL AS ok
  FROM p)
"""

SENSOR_CSV_INGEST_SQL = _LINES_SQL + "SELECT seq, id, ts, vc FROM v WHERE ok"


def sensor_json_ingest(spark: SparkSession, base_dir: str, output: str | None = None
                       ) -> DataFrame:
    """Decode JSON reading messages; quarantine undecodable ones."""
    output = output or scratch_path(spark, "sensor_json_ingest")
    parsed = decode_sensor_messages(read_table(spark, base_dir, "sensor_messages"))
    cols = ["seq", "id", "ts", "vc", "msg_time"]
    _write_split(parsed, cols, ["seq", "msg_value"], output)
    return read_part(spark, output, "valid", cols,
                     f"seq BIGINT, {SENSOR_DDL}, msg_time TIMESTAMP, msg_value STRING")


SENSOR_JSON_INGEST_SQL = """
WITH p AS (
  SELECT seq, msg_value, msg_time,
         CASE WHEN json_valid(msg_value) THEN msg_value::JSON END AS j
  FROM sensor_messages),
v AS (
  SELECT *, json_type(j) = 'OBJECT' AS is_obj, json_type(j, '$.id') AS t_id,
         json_type(j, '$.ts') AS t_ts, json_type(j, '$.vc') AS t_vc
  FROM p)
SELECT seq, j->>'$.id' AS id, CAST(j->>'$.ts' AS BIGINT) AS ts,
       CASE WHEN t_vc IN ('BIGINT', 'UBIGINT') THEN CAST(j->>'$.vc' AS INTEGER) END AS vc,
       make_timestamp(epoch_us(msg_time)) AS msg_time
FROM v
WHERE is_obj AND t_id = 'VARCHAR' AND t_ts IN ('BIGINT', 'UBIGINT')
  AND TRY_CAST(j->>'$.ts' AS BIGINT) IS NOT NULL
  AND (t_vc IS NULL OR t_vc = 'NULL'
       OR (t_vc IN ('BIGINT', 'UBIGINT') AND TRY_CAST(j->>'$.vc' AS INTEGER) IS NOT NULL))
"""


def raw_log_ingest(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Load a mixed feed of raw log lines into one typed table per kind of log.

    Each table lies under ``output`` by the name of its feed and has only that
    record's columns; lines that do not parse, and lines of unknown feeds, go
    to ``quarantine`` as they are.  Returns the rows of all typed tables.
    """
    output = output or scratch_path(spark, "raw_logs")
    lines = read_table(spark, base_dir, "raw_log_lines")
    known, tables = F.lit(False), []
    for feed, ddl in FEED_RECORDS.items():
        fields = record(F.col("line"), ddl)
        known = F.when(F.col("feed") == feed, fields.isNotNull()).otherwise(known)
        path = f"{output}/{feed}"
        (lines.where(F.col("feed") == feed).select("seq", fields.alias("r"))
         .where("r IS NOT NULL").select("seq", "r.*").write.mode("errorifexists").parquet(path))
        tables.append(spark.read.schema(f"seq BIGINT, {ddl}").parquet(path)
                      .withColumn("feed", F.lit(feed)))
    lines.where(~known).write.mode("errorifexists").parquet(f"{output}/quarantine")
    rows = tables[0]
    for table in tables[1:]:
        rows = rows.unionByName(table, allowMissingColumns=True)
    return rows.select("seq", "feed", "user_id", "item_id", "category_id", "behavior", "ad_id",
                       "province", "city", "ip", "order_id", "event_type", "tx_id",
                       "pay_channel", "ts")


RAW_LOG_INGEST_SQL = """
WITH p AS (
  SELECT seq, feed, line, string_split(line, ',') AS f,
         TRY_CAST(f[1] AS BIGINT) AS n1, TRY_CAST(f[2] AS BIGINT) AS n2,
         TRY_CAST(f[3] AS INTEGER) AS n3, TRY_CAST(f[-1] AS BIGINT) AS ts
  FROM raw_log_lines),
t AS (SELECT * FROM p WHERE ts IS NOT NULL)
SELECT seq, feed, n1 AS user_id, n2 AS item_id, n3 AS category_id, f[4] AS behavior,
       NULL::BIGINT AS ad_id, NULL AS province, NULL AS city, NULL AS ip,
       NULL::BIGINT AS order_id, NULL AS event_type, NULL AS tx_id, NULL AS pay_channel, ts
FROM t WHERE feed = 'behavior' AND n1 IS NOT NULL AND n2 IS NOT NULL AND n3 IS NOT NULL
  AND regexp_full_match(line, '([+-]?[0-9]+,){3}[^,]*,[+-]?[0-9]+')
UNION ALL
SELECT seq, feed, n1, NULL, NULL, NULL, n2, f[3], f[4], NULL, NULL, NULL, NULL, NULL, ts
FROM t WHERE feed = 'ad_click' AND n1 IS NOT NULL AND n2 IS NOT NULL
  AND regexp_full_match(line, '([+-]?[0-9]+,){2}([^,]*,){2}[+-]?[0-9]+')
UNION ALL
SELECT seq, feed, n1, NULL, NULL, NULL, NULL, NULL, NULL, f[2], NULL, f[3], NULL, NULL, ts
FROM t WHERE feed = 'login' AND n1 IS NOT NULL
  AND regexp_full_match(line, '[+-]?[0-9]+,([^,]*,){2}[+-]?[0-9]+')
UNION ALL
SELECT seq, feed, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, n1, f[2], f[3], NULL, ts
FROM t WHERE feed = 'order' AND n1 IS NOT NULL
  AND regexp_full_match(line, '[+-]?[0-9]+,([^,]*,){2}[+-]?[0-9]+')
UNION ALL
SELECT seq, feed, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, f[1], f[2], ts
FROM t WHERE feed = 'receipt' AND regexp_full_match(line, '([^,]*,){2}[+-]?[0-9]+')
"""


def sensor_csv_filter_export(spark: SparkSession, base_dir: str, output: str | None = None,
                             min_id: str = "sensor_2") -> DataFrame:
    """Keep readings whose sensor name sorts at or after ``min_id`` (binary
    comparison) and write them as pipe-delimited text without a header."""
    output = output or scratch_path(spark, "sensor_export")
    kept = parsed_lines(spark, base_dir).where(F.col("id") >= min_id).select("id", "ts", "vc")
    csv_sink(kept, output, mode="errorifexists")
    return spark.read.schema(SENSOR_DDL).option("sep", "|").csv(output)


SENSOR_CSV_FILTER_EXPORT_SQL = _LINES_SQL + """
SELECT id, ts, vc FROM v WHERE ok AND id >= 'sensor_2'
"""


def union_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings, valid parsed lines and valid decoded messages merged into
    one feed, each row tagged with its source, duplicates kept."""
    cols = ["seq", "id", "ts", "vc"]
    return routing.union_all({
        "readings": read_table(spark, base_dir, "sensor_readings").select(*cols),
        "lines": parsed_lines(spark, base_dir).select(*cols),
        "messages": decoded_messages(spark, base_dir).select(*cols),
    }).select("source", *cols)


def control_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Route each reading to branch 1, 2 or 3 by the latest control value
    that arrived before it; no control or an unknown value gives branch 3."""
    readings = read_table(spark, base_dir, "sensor_readings").select("seq", "id", "vc")
    control = read_table(spark, base_dir, "switch_log")
    tagged = joins.as_of_control(readings, control, "switch", name="_switch")
    branch = (F.when(F.col("_switch") == "1", 1).when(F.col("_switch") == "2", 2)
              .otherwise(3).cast("int"))
    return tagged.select("seq", "id", "vc", branch.alias("branch"))


CONTROL_JOIN_SQL = """
WITH u AS (
  SELECT seq, 0 AS tag, id, vc, NULL::VARCHAR AS sw FROM sensor_readings
  UNION ALL SELECT seq, 1, NULL, NULL, switch FROM switch_log),
l AS (
  SELECT *, last_value(sw IGNORE NULLS) OVER (ORDER BY seq, tag
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cur
  FROM u)
SELECT seq, id, vc, CAST(CASE cur WHEN '1' THEN 1 WHEN '2' THEN 2 ELSE 3 END AS INTEGER) AS branch
FROM l WHERE tag = 0
"""

def sensor_limit_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings above the level limit in force when they arrived.

    The latest earlier limit decides, be it for the sensor or for all sensors
    (null ``id``); one without a level lifts the limit.
    """
    limits = read_table(spark, base_dir, "limit_log").select(
        "seq", "id", F.struct(F.col("seq").alias("limit_seq"), "max_vc").alias("limit"))
    readings = (read_table(spark, base_dir, "sensor_readings").where("vc IS NOT NULL")
                .select("seq", "id", "ts", "vc"))
    judged = joins.as_of_control(readings, limits.where("id IS NOT NULL"), "limit",
                                 name="own", keys=["id"])
    judged = joins.as_of_control(judged, limits.where("id IS NULL"), "limit", name="common")
    return (judged.withColumn("limit", F.greatest("own", "common"))
            .where("vc > limit.max_vc")
            .select("seq", "id", "ts", "vc", "limit.max_vc", "limit.limit_seq"))


SENSOR_LIMIT_ALERTS_SQL = """
WITH own AS (
  SELECT r.*, l.seq AS own_seq, l.max_vc AS own_vc
  FROM sensor_readings r ASOF LEFT JOIN (SELECT * FROM limit_log WHERE id IS NOT NULL) l
    ON r.id = l.id AND r.seq > l.seq),
both_limits AS (
  SELECT o.*, l.seq AS all_seq, l.max_vc AS all_vc
  FROM own o ASOF LEFT JOIN (SELECT * FROM limit_log WHERE id IS NULL) l ON o.seq > l.seq),
f AS (
  SELECT seq, id, ts, vc,
    CASE WHEN coalesce(own_seq, -1) > coalesce(all_seq, -1) THEN own_vc ELSE all_vc END AS max_vc,
    greatest(own_seq, all_seq) AS limit_seq
  FROM both_limits)
SELECT * FROM f WHERE vc > max_vc
"""


SENSOR_TOPIC_ETL_SQL = _LINES_SQL + """
SELECT seq, json_object('id', id, 'ts', ts, 'vc', vc)::VARCHAR AS value
FROM v WHERE ok AND id >= 'sensor_2'
"""

SENSOR_EVENT_WINDOWS_JOB_SQL = _LINES_SQL + """,
m AS (
  SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mb,
    ts - (ts % 5 + 5) % 5 AS window_start
  FROM v WHERE ok)
SELECT id, window_start, window_start + 5 AS window_end, count(*) AS cnt
FROM m WHERE mb IS NULL OR mb - 3 < window_start + 5 + 4
GROUP BY id, window_start
"""

UNION_ALL_SQL = _LINES_SQL + """
SELECT 'readings' AS source, seq, id, ts, vc FROM sensor_readings
UNION ALL SELECT 'lines', seq, id, ts, vc FROM v WHERE ok
UNION ALL SELECT 'messages', seq, id, ts, vc FROM (""" + SENSOR_JSON_INGEST_SQL + """)
"""
