"""Windows that fire again for late rows, on streams cut in different ways."""

import os

import pytest
from pyspark.sql import functions as F

from tidemark.jobs import delivery
from tidemark.operators.lateness import classify_lateness, lateness_firings
from tidemark.sources.tables import SCHEMAS, read_stream_dir
from tidemark.streaming.firings import window_firings_stream

from .compare import assert_same, duck, spark_rows
from .conftest import data_root

# user, behavior, ts; hours of 100 s. The 'cart' moves the clock on.
VIEWS = [(1, "pv", 10), (2, "pv", 20), (1, "pv", 30), (9, "cart", 104), (2, "pv", 40), (3, "pv", 50), (3, "pv", 60),
         (4, "pv", 150), (5, "pv", 99), (9, "buy", 210), (5, "pv", 5), (6, "pv", 204), (1, "pv", 120), (6, "pv", 130)]
MESSAGES = [(0, 100, 1, 3, 2), (0, 100, 2, 4, 2), (0, 100, 3, 5, 3), (0, 100, 4, 6, 3), (0, 100, 5, 7, 4),
            (100, 200, 1, 1, 1), (100, 200, 2, 2, 2), (100, 200, 3, 3, 3), (200, 300, 1, 1, 1)]


def land(spark, folder, start, end):
    rows = [(seq, user, 0, 0, behavior, ts) for seq, (user, behavior, ts) in enumerate(VIEWS)]
    spark.createDataFrame(rows[start:end], SCHEMAS["user_behavior"]).coalesce(1).write.mode("append").parquet(folder)


@pytest.mark.parametrize("cuts", [[14], [4, 6, 7, 14], [3, 9, 12, 14]])
def test_hand_worked_case_with_restarts(spark, tmp_path, cuts):
    feed, output = str(tmp_path / "feed"), str(tmp_path / "out")
    for start, end in zip([0, *cuts], cuts):
        land(spark, feed, start, end)
        got = window_firings_stream(
            read_stream_dir(spark, feed, "user_behavior").select("seq", "user_id", "behavior", "ts"), output, [], 100, 3,
            100, F.col("behavior") == "pv", "user_id", finish=end == 14)
    assert sorted(map(tuple, got.collect())) == MESSAGES
    late = spark.read.parquet(os.path.join(output, "late"))
    assert [r.ts for r in late.collect()] == [5]


def test_firings_per_key_equal_the_table(spark, tmp_path):
    """Every late reading fires, also where several come in one batch."""
    table = spark.read.schema(SCHEMAS["sensor_readings"]).parquet(
        os.path.join(data_root(), "sf0.001", "sensor_readings.parquet")).select("seq", "id", "ts", "vc", "arrival_time")
    rows = table.orderBy("seq").collect()
    feed = str(tmp_path / "feed")
    for i in range(3):
        spark.createDataFrame(rows[len(rows) * i // 3: len(rows) * (i + 1) // 3], table.schema).coalesce(
            1).write.mode("append").parquet(feed)
    got = window_firings_stream(read_stream_dir(spark, feed, "sensor_readings", max_files_per_trigger=1).select(
        "seq", "id", "ts"), str(tmp_path / "out"), ["id"], 5, 3, 4).drop("uniques")
    want = lateness_firings(classify_lateness(table, "ts", 5, 3, 4), ["id"]).select(got.columns)
    assert spark_rows(got) == spark_rows(want)
    assert want.where("firing > 1").count() > 5


def test_traffic_job_matches_sql(spark):
    folder = os.path.join(data_root(), "odd")
    assert assert_same(delivery.traffic_hourly_topic(spark, folder), duck(folder), delivery.TRAFFIC_HOURLY_TOPIC_SQL) > 70
