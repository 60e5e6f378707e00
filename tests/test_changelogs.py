"""Streams of changes: the same records however the stream is cut, and current values that follow from them."""

import os

import pytest

from tidemark.jobs import delivery, sensors
from tidemark.sources.tables import read_stream_dir, read_table
from tidemark.streaming.changelogs import status_board_stream, sums_stream

from .compare import assert_same, duck, spark_rows
from .conftest import data_root

# order, event, ts; the late 'create' of order 1 and the second 'pay' of order 2 change nothing.
ORDERS = [(1, "create", 10), (2, "create", 11), (1, "pay", 12), (1, "create", 9), (2, "pay", 11), (2, "pay", 20)]
RECORDS = [(0, "+I", "create", 1), (1, "-U", "create", 1), (1, "+U", "create", 2), (2, "-U", "create", 2),
           (2, "+U", "create", 1), (2, "+I", "pay", 1), (4, "-D", "create", 1), (4, "-U", "pay", 1), (4, "+U", "pay", 2)]


@pytest.mark.parametrize("cuts", [[6], [1, 3, 4, 6]])
def test_records_of_a_restarted_stream(spark, tmp_path, cuts):
    feed, output = str(tmp_path / "feed"), str(tmp_path / "out")
    rows = [(seq, order, status, None, ts) for seq, (order, status, ts) in enumerate(ORDERS)]
    for start, end in zip([0, *cuts], cuts):
        spark.createDataFrame(rows[start:end], "seq BIGINT, order_id BIGINT, event_type STRING, tx_id STRING, ts BIGINT"
                              ).coalesce(1).write.mode("append").parquet(feed)
        orders = read_stream_dir(spark, feed, "order_log").selectExpr("order_id", "seq", "ts", "event_type AS status")
        got = status_board_stream(orders, "order_id", output)
    assert sorted(map(tuple, got.collect())) == sorted(RECORDS)


def test_order_board_matches_sql_and_adds_up(spark):
    folder = os.path.join(data_root(), "odd")
    board = delivery.order_status_board(spark, folder)
    assert_same(board, duck(folder), delivery.ORDER_STATUS_BOARD_SQL)
    current = {}
    for r in sorted(board.collect(), key=lambda r: (r.seq, r.op.startswith("+"))):
        if r.op.startswith("+"):
            current[r.status] = r.orders
        else:
            assert current.pop(r.status) == r.orders
    assert sum(current.values()) == duck(folder).sql("SELECT count(DISTINCT order_id) FROM order_log").fetchall()[0][0]


def test_sums_of_a_stream_equal_the_table(spark, tmp_path):
    folder, feed = os.path.join(data_root(), "sf0.001"), str(tmp_path / "feed")
    rows = read_table(spark, folder, "sensor_readings").orderBy("seq").collect()
    for i in range(3):
        spark.createDataFrame(rows[len(rows) * i // 3: len(rows) * (i + 1) // 3], read_table(
            spark, folder, "sensor_readings").schema).coalesce(1).write.mode("append").parquet(feed)
        got = sums_stream(read_stream_dir(spark, feed, "sensor_readings"), "id", str(tmp_path / "out"))
    assert spark_rows(got) == spark_rows(sensors.aggregate_changelog(spark, folder))
