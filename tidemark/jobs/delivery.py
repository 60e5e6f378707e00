"""Jobs that read feeds as streams, use catalogs, and deliver to external stores.

Outputs go to a fresh folder under the session's shared checkpoint folder
(``spark.checkpoint.dir``) unless ``output`` is given; passing the same
``output`` again resumes a streaming job from its checkpoint.
"""

from __future__ import annotations

import os
import uuid
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import processing_time
from ..operators.aggregates import latest_per_group
from ..session import default_parallelism, scratch_path, ship_package
from ..sinks import writers
from ..sources.tables import SENSOR_DDL, read_table, read_table_stream
from ..streaming import jobs as streams
from ..streaming import changelogs, controls, firings, timers, visitors

# ---------------------------------------------------------------- catalog


def catalog_scan(spark: SparkSession, base_dir: str, database: str = "tidemark_events",
                 table: str | None = None) -> DataFrame:
    """Store the control log as a catalog table, then read it back by name.

    The database is created if missing (its location under the shared
    folder), the log saved as a new table in it (named ``switch_log_<run>``
    unless ``table`` is given; an existing table is never replaced), the
    current catalog and database selected, and the table read by its name.
    The previous current database is restored afterwards; the returned
    DataFrame is already bound to the table.
    """
    table = table or f"switch_log_{uuid.uuid4().hex[:12]}"
    location = scratch_path(spark, "catalog")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    read_table(spark, base_dir, "switch_log").write.mode("errorifexists").saveAsTable(
        f"{database}.{table}")
    previous = spark.catalog.currentDatabase()
    spark.catalog.setCurrentCatalog("spark_catalog")
    spark.catalog.setCurrentDatabase(database)
    try:
        result = spark.table(table).select("seq", "switch")
    finally:
        spark.catalog.setCurrentDatabase(previous)
    return result


CATALOG_SCAN_SQL = "SELECT seq, switch FROM switch_log"

# ---------------------------------------------------------------- streams


def kafka_raw_source(spark: SparkSession, base_dir: str, output: str | None = None
                     ) -> DataFrame:
    """Consume the message feed as raw text values and land them.

    The landed message log is read as a stream of files; a Kafka topic is
    read the same way with :func:`tidemark.streaming.jobs.kafka_source`.
    Offsets are committed in the checkpoint, so a restart resumes after the
    last processed message.
    """
    output = output or scratch_path(spark, "raw_messages")
    messages = read_table_stream(spark, base_dir, "sensor_messages")
    return streams.copy_raw_messages(spark, messages, output)


KAFKA_RAW_SOURCE_SQL = "SELECT seq, msg_key AS key, msg_value AS value FROM sensor_messages"


def streaming_word_count(spark: SparkSession, base_dir: str, output: str | None = None
                         ) -> DataFrame:
    """Running word counts over a stream of text lines, restartable from
    its checkpoint without losing or double-counting a line."""
    output = output or scratch_path(spark, "streaming_word_count")
    lines = read_table_stream(spark, base_dir, "word_lines")
    return streams.streaming_word_counts(spark, lines, output)


def sensor_topic_etl(spark: SparkSession, base_dir: str, output: str | None = None
                     ) -> DataFrame:
    """Continuous job: CSV sensor feed in, JSON messages for sensors named
    ``sensor_2`` or later out."""
    output = output or scratch_path(spark, "sensor_topic_etl")
    lines = read_table_stream(spark, base_dir, "sensor_lines")
    return streams.sensor_feed_etl(spark, lines, output)


def sensor_count_upsert(spark: SparkSession, base_dir: str, output: str | None = None
                        ) -> DataFrame:
    """A streaming SQL aggregate per sensor published as upserts keyed by
    sensor; returns the table obtained by applying the upserts by key."""
    output = output or scratch_path(spark, "sensor_count_upsert")
    read_table_stream(spark, base_dir, "sensor_readings").createOrReplaceTempView(
        "sensor_readings_stream")
    agg = spark.sql("""
        SELECT id, count(*) AS cnt, sum(CAST(vc AS BIGINT)) AS vc_sum
        FROM sensor_readings_stream GROUP BY id""")
    log = streams.publish_upserts(spark, agg, ["id"], output)
    return streams.materialize_upserts(log, "id STRING, cnt BIGINT, vc_sum BIGINT")


SENSOR_COUNT_UPSERT_SQL = """
SELECT id, count(*) AS cnt, CAST(sum(vc) AS BIGINT) AS vc_sum FROM sensor_readings GROUP BY id
"""


def sensor_event_windows_job(spark: SparkSession, base_dir: str, output: str | None = None
                             ) -> DataFrame:
    """The whole late-data job on the raw sensor feed: parse, event time,
    5 s windows with 3 s disorder and 4 s lateness, too-late rows aside."""
    output = output or scratch_path(spark, "sensor_event_windows")
    lines = read_table_stream(spark, base_dir, "sensor_lines")
    return firings.event_windows_with_lateness(spark, lines, output)


def traffic_hourly_topic(spark: SparkSession, base_dir: str, output: str | None = None,
                         finish: bool = True) -> DataFrame:
    """Page views and unique visitors of each hour, published when the hour
    closes and again for each page view up to an hour late; later ones go to
    a side output.  Every kind of behaviour moves the clock on."""
    output = output or scratch_path(spark, "traffic")
    rows = read_table_stream(spark, base_dir, "user_behavior").select("seq", "user_id", "behavior", "ts")
    messages = firings.window_firings_stream(rows, output, [], 3600, 3, 3600, F.col("behavior") == "pv", "user_id", finish)
    return messages.select("window_start", "window_end", "firing", F.col("cnt").alias("pv"), F.col("uniques").alias("uv"))


def visitors_today(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Page views and unique visitors since midnight, for every ten minutes of
    each day.  A late page view changes all rows of its day that cover it."""
    output = output or scratch_path(spark, "visitors_today")
    views = read_table_stream(spark, base_dir, "user_behavior").where("behavior = 'pv'")
    return visitors.visitors_so_far_stream(views, output)


VISITORS_TODAY_SQL = """
WITH v AS (SELECT user_id, ts, ts - (ts % 86400 + 86400) % 86400 AS day FROM user_behavior WHERE behavior = 'pv'),
f AS (SELECT day, ts, row_number() OVER (PARTITION BY day, user_id ORDER BY ts) = 1 AS first FROM v),
s AS (SELECT day, (ts - day) // 600 AS step, count(*) AS pv, count(*) FILTER (first) AS uv FROM f GROUP BY ALL),
every AS (SELECT day, unnest(range(144)) AS step FROM (SELECT DISTINCT day FROM v))
SELECT day AS window_start, day + (step + 1) * 600 AS window_end,
  CAST(coalesce(sum(pv) OVER w, 0) AS BIGINT) AS pv, CAST(coalesce(sum(uv) OVER w, 0) AS BIGINT) AS uv
FROM every LEFT JOIN s USING (day, step) WINDOW w AS (PARTITION BY day ORDER BY step)
"""


def sensor_alarms(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Alarms with start, end and peak: while a sensor's level is above the
    limit in force, readings and limits both arriving as streams."""
    output = output or scratch_path(spark, "sensor_alarms")
    return controls.alarms_stream(read_table_stream(spark, base_dir, "sensor_readings"),
                                  read_table_stream(spark, base_dir, "limit_log"), output)


SENSOR_ALARMS_SQL = """
WITH e AS (
  SELECT id, seq, 0 AS turn, vc, NULL AS cap FROM sensor_readings WHERE vc IS NOT NULL
  UNION ALL SELECT id, seq, 1, NULL, {'max_vc': max_vc} FROM limit_log WHERE id IS NOT NULL
  UNION ALL SELECT s.id, l.seq, 1, NULL, {'max_vc': l.max_vc}
  FROM (SELECT DISTINCT id FROM sensor_readings) s, limit_log l WHERE l.id IS NULL),
a AS (
  SELECT id, seq, turn, last_value(vc IGNORE NULLS) OVER w AS level,
    coalesce(last_value(vc IGNORE NULLS) OVER w > (last_value(cap IGNORE NULLS) OVER w).max_vc, false) AS alarm
  FROM e WINDOW w AS (PARTITION BY id ORDER BY seq, turn ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
g AS (
  SELECT *, count(*) FILTER (NOT alarm) OVER (PARTITION BY id ORDER BY seq, turn ROWS BETWEEN UNBOUNDED PRECEDING
    AND CURRENT ROW) - CASE WHEN alarm THEN 0 ELSE 1 END AS stretch FROM a)
SELECT id, min(seq) FILTER (alarm) AS start_seq, min(seq) FILTER (NOT alarm) AS end_seq, max(level) FILTER (alarm) AS peak
FROM g GROUP BY id, stretch HAVING count(*) FILTER (alarm) > 0
"""


TRAFFIC_HOURLY_TOPIC_SQL = """
WITH clock AS (
  SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3 AS m,
         ts - (ts % 3600 + 3600) % 3600 AS window_start FROM user_behavior
), views AS (
  SELECT *, m IS NULL OR m < window_start + 3600 AS on_time FROM clock
  WHERE behavior = 'pv' AND (m IS NULL OR m < window_start + 7200)
), firsts AS (
  SELECT *, (row_number() OVER (PARTITION BY window_start, user_id ORDER BY seq) = 1)::INT AS is_new FROM views
), counts AS (
  SELECT *, count(*) OVER w AS pv, sum(is_new) OVER w AS uv,
         lead(on_time) OVER (PARTITION BY window_start ORDER BY seq) AS next_on_time
  FROM firsts WINDOW w AS (PARTITION BY window_start ORDER BY seq)
)
SELECT window_start, window_start + 3600 AS window_end,
       CAST(row_number() OVER (PARTITION BY window_start ORDER BY seq) AS INT) AS firing, pv, CAST(uv AS BIGINT) AS uv
FROM counts WHERE NOT on_time OR next_on_time IS NOT TRUE
"""


def order_status_board(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """How many orders are in each status: every order that moves on changes
    two counts, and the old counts are taken back."""
    output = output or scratch_path(spark, "order_status")
    rows = read_table_stream(spark, base_dir, "order_log").select(
        "order_id", "seq", "ts", F.col("event_type").alias("status"))
    return changelogs.status_board_stream(rows, "order_id", output)


ORDER_STATUS_BOARD_SQL = """
WITH states AS (
  SELECT order_id, seq, max({'ts': ts, 'seq': seq, 'status': event_type}) OVER (PARTITION BY order_id ORDER BY seq).status
    AS status FROM order_log
), moves AS (
  SELECT seq, status, lag(status) OVER (PARTITION BY order_id ORDER BY seq) AS old FROM states
), steps AS (
  SELECT seq, status, 1 AS step FROM moves WHERE old IS DISTINCT FROM status
  UNION ALL SELECT seq, old, -1 FROM moves WHERE old <> status
), counts AS (
  SELECT *, sum(step) OVER (PARTITION BY status ORDER BY seq) AS now FROM steps
)
SELECT seq, CASE WHEN now = step THEN '+I' ELSE '+U' END AS op, status, CAST(now AS BIGINT) AS orders FROM counts WHERE now > 0
UNION ALL
SELECT seq, CASE WHEN now = 0 THEN '-D' ELSE '-U' END, status, CAST(now - step AS BIGINT) FROM counts WHERE now <> step
"""


def keyed_process_stream(spark: SparkSession, base_dir: str, output: str | None = None,
                         finish: bool = True) -> DataFrame:
    """Per-key logic with state and timers on the stream of readings: each
    sensor that falls silent for 5 seconds of arrival time, and what it sent
    since the last report.  ``finish=False`` leaves open reports to a later
    run with the same ``output``."""
    output = output or scratch_path(spark, "silent_sensors")
    readings = read_table_stream(spark, base_dir, "sensor_readings")
    return timers.run_to_end(readings, "arrival_time", "1 second",
                             lambda rows: timers.silent_keys(rows, "id", "arrival_time"), output, finish)


KEYED_PROCESS_STREAM_SQL = """
WITH gaps AS (
  SELECT *, coalesce(arrival_time - lag(arrival_time) OVER (PARTITION BY id ORDER BY seq)
                     >= INTERVAL 5 SECOND, true) AS first FROM sensor_readings
), bursts AS (
  SELECT *, sum(first::INT) OVER (PARTITION BY id ORDER BY seq) AS burst FROM gaps
)
SELECT id, max(arrival_time) + INTERVAL 5 SECOND AS fire_time, count(*) AS cnt,
       coalesce(list_sort(list(vc) FILTER (WHERE vc IS NOT NULL), 'DESC')[1:3], []) AS top3,
       count(DISTINCT vc) AS levels
FROM bursts GROUP BY id, burst
"""

# ---------------------------------------------------------------- sinks


def custom_sink(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Deliver every reading through a user writer holding one connection per
    task; returns what the target received."""
    output = output or scratch_path(spark, "custom_sink")
    readings = read_table(spark, base_dir, "sensor_readings").select("id", "ts", "vc")
    writers.deliver(readings, writers.JsonLinesFolder(output))
    return spark.read.schema(SENSOR_DDL).json(output)


CUSTOM_SINK_SQL = "SELECT id, ts, vc FROM sensor_readings"


def latest_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The last-arriving reading of each sensor (greatest ``seq``)."""
    r = read_table(spark, base_dir, "sensor_readings").select("seq", "id", "ts", "vc")
    return latest_per_group(r, ["id"]).select("id", "seq", "ts", "vc")


LATEST_READINGS_SQL = """
SELECT id, arg_max(seq, seq) AS seq, arg_max(ts, seq) AS ts, arg_max_null(vc, seq) AS vc
FROM sensor_readings GROUP BY id
"""


def sensor_latest_kv(spark: SparkSession, base_dir: str, output: str | None = None,
                     hash_name: str = "sensor") -> DataFrame:
    """Keep each sensor's latest reading as JSON (id, ts, vc; a null level is
    left out) under the sensor's name in a key-value hash, with its arrival
    position as version; returns what the hash holds."""
    output = output or scratch_path(spark, "sensor_kv")
    latest = latest_readings(spark, base_dir).withColumn("json", F.to_json(F.struct("id", "ts", "vc")))
    stored = writers.write_hash(latest, "id", "json", "seq", hash_name, output)
    return stored.select(F.col("version").alias("seq"), F.from_json("value", SENSOR_DDL).alias("v")).select(
        "v.id", "seq", "v.ts", "v.vc")


SENSOR_LATEST_KV_SQL = LATEST_READINGS_SQL


def sensor_document_index(spark: SparkSession, base_dir: str, output: str | None = None,
                          index: str = "sensor", batch_size: int = 500) -> DataFrame:
    """Each sensor's latest reading as a search document whose id is the
    sensor's name, in bulk requests of bounded size; returns the documents."""
    output = output or scratch_path(spark, "sensor_index")
    docs = latest_readings(spark, base_dir).withColumnRenamed("id", "doc_id")
    writers.write_bulk_requests(docs, "doc_id", index, output, batch_size)
    return writers.read_bulk_requests(spark, output, index, "doc_id STRING, seq BIGINT, ts BIGINT, vc INT")


SENSOR_DOCUMENT_INDEX_SQL = """
SELECT id AS doc_id, arg_max(seq, seq) AS seq, arg_max(ts, seq) AS ts, arg_max_null(vc, seq) AS vc
FROM sensor_readings GROUP BY id
"""


def sensor_jdbc_append(spark: SparkSession, base_dir: str, url: str | None = None,
                       table: str = "SENSOR_READINGS", output: str | None = None) -> DataFrame:
    """Append every reading of the stream to a relational table in batches.

    A replayed batch adds no copies.  Without a ``url``, a local session uses an
    embedded Derby database in the output folder, which only its own process
    can see; a cluster needs the address of a database that all machines reach.
    Returns the table's rows.
    """
    output = output or scratch_path(spark, "sensor_jdbc")
    if not url:
        folder = urlparse(output)
        if folder.scheme not in ("", "file") or not spark.sparkContext.master.startswith("local["):
            raise ValueError("sensor_jdbc_append needs the url of a database on a cluster")
        url = f"jdbc:derby:{os.path.join(folder.path, 'db')};create=true"
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"} if "derby" in url else {}
    writers.ensure_jdbc_table(spark, url, table, "id VARCHAR(256), ts BIGINT, vc INT", props)
    readings = read_table_stream(spark, base_dir, "sensor_readings").select("id", "ts", "vc")

    def append(batch: DataFrame, batch_id: int) -> None:
        writers.append_jdbc(batch, url, table, batch_id, batch_size=1000, props=props)

    streams._run(readings.writeStream.foreachBatch(append).option(
        "checkpointLocation", os.path.join(output, streams.CHECKPOINT)), None)
    stored = writers.read_jdbc(spark, url, table, "TS", default_parallelism(spark), props)
    return stored.select(F.col("ID").alias("id"), F.col("TS").alias("ts"),
                         F.col("VC").alias("vc"))


# ---------------------------------------------------------------- per-task work


def processing_time_stamp(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stamp each reading with the wall-clock time at which the job runs it."""
    r = read_table(spark, base_dir, "sensor_readings").select("seq", "id", "ts", "vc")
    return r.withColumn("processing_time", processing_time())


def partition_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Map sensor lines with per-task setup, teardown and task context.

    Each task opens one parser "connection" before its first batch and
    closes it after the last, also on failure, and tags rows with the
    partition and attempt that produced them.
    """
    ship_package(spark)
    lines = read_table(spark, base_dir, "sensor_lines")
    schema = "seq BIGINT, id STRING, ts BIGINT, vc INT, partition_id INT, attempt INT"

    def run(batches):
        import pandas as pd
        from pyspark import TaskContext

        from tidemark.sources.linecodec import LineParser

        ctx = TaskContext.get()
        parser = LineParser()
        parser.open()
        try:
            for pdf in batches:
                parsed = [parser.parse(line) for line in pdf["line"]]
                out = pd.DataFrame(parsed, columns=["id", "ts", "vc"])
                out.insert(0, "seq", pdf["seq"].to_numpy())
                out["partition_id"] = ctx.partitionId()
                out["attempt"] = ctx.attemptNumber()
                yield out[out["id"].notna()]
        finally:
            parser.close()

    return lines.mapInPandas(run, schema)
