"""Streams that keep current values: the same results however their feeds are cut, and after restarts."""

import os

import pytest
from pyspark.sql import functions as F

from tidemark.jobs import behavior, delivery
from tidemark.operators.joins import as_of_control
from tidemark.sources.tables import read_stream_dir, read_table
from tidemark.streaming.controls import alarms_stream, as_of_control_stream
from tidemark.streaming.current import CurrentTable
from tidemark.streaming.visitors import running_visitors_stream, visitors_so_far_stream

from .compare import duck, duck_rows, spark_rows
from .conftest import data_root


def _land(spark, rows, schema, feed):
    """Add one file to a feed."""
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(feed)


def _parts(rows, cuts):
    return [rows[a:b] for a, b in zip([0, *cuts], [*cuts, len(rows)])]


def test_current_table_reads_a_bounded_number_of_folders(spark, tmp_path):
    table = CurrentTable(spark, str(tmp_path / "t"), "k STRING, v INT", ["k"], every=3)
    want = {}
    assert table.last_batch() == -1 and table.read(-1).count() == 0
    for batch in range(8):
        rows = {None if batch % 4 == 0 else f"k{batch % 4}": batch, "always": batch * 10}
        table.write(spark.createDataFrame(list(rows.items()), "k STRING, v INT"), batch)
        want |= rows
        got = table.read(batch)
        assert dict(map(tuple, got.collect())) == want
        assert len({os.path.dirname(f) for f in got.inputFiles()}) <= 3
    assert table.last_batch() == 7
    # A replayed batch replaces its own rows.
    table.write(spark.createDataFrame([("always", 1)], "k STRING, v INT"), 7)
    assert dict(map(tuple, table.read(7).collect())) == want | {"always": 1, "k3": 3}


READINGS = "seq BIGINT, id STRING, ts BIGINT, vc INT, arrival_time TIMESTAMP"
LIMITS = "seq BIGINT, id STRING, max_vc INT"


@pytest.mark.parametrize("cuts", [([], []), ([2, 4], [1, 5])])
def test_alarms_of_a_restarted_stream(spark, tmp_path, cuts):
    levels = [(1, "a", 50), (3, "a", 70), (5, "b", 40), (6, "a", None), (9, "a", 90), (20, "b", 99)]
    limits = [(3, "a", 60), (7, None, 45), (8, "b", 30), (10, "a", None), (12, None, 95), (14, "c", 1)]
    # The limit at 3 comes after the reading at 3.  At 20, b passes the limit for all.
    want = {("a", 3, 10, 90), ("b", 8, 12, 40), ("b", 20, None, 99)}
    output, feeds = str(tmp_path / "out"), [str(tmp_path / name) for name in ("readings", "limits")]
    for some, others in zip(_parts(levels, cuts[0]), _parts(limits, cuts[1])):
        _land(spark, [(s, i, 0, v, None) for s, i, v in some], READINGS, feeds[0])
        _land(spark, others, LIMITS, feeds[1])
        got = alarms_stream(read_stream_dir(spark, feeds[0], "sensor_readings"),
                            read_stream_dir(spark, feeds[1], "limit_log"), output)
        got.collect()
    assert set(map(tuple, got.collect())) == want


def test_alarms_read_each_row_once(spark, tmp_path):
    read = spark.sparkContext.accumulator(0)

    def counted(vc):
        read.add(1)
        return vc

    feeds = [str(tmp_path / name) for name in ("readings", "limits")]
    _land(spark, [(s, "a" if s % 3 else None, 0, s % 7 or None, None) for s in range(40)], READINGS, feeds[0])
    _land(spark, [(5, None, 3), (20, "a", None), (30, "a", 5)], LIMITS, feeds[1])
    readings = read_stream_dir(spark, feeds[0], "sensor_readings").withColumn("vc", F.udf(counted, "int")("vc"))
    alarms_stream(readings, read_stream_dir(spark, feeds[1], "limit_log"), str(tmp_path / "out"))
    assert read.value == 40


def _feed(spark, name, tmp_path, cuts):
    """A table as a feed that grows by one file with each step."""
    table = read_table(spark, os.path.join(data_root(), "sf0.001"), name)
    rows = table.orderBy("seq").collect()
    for part in _parts(rows, [int(len(rows) * c) for c in cuts]):
        _land(spark, part, table.schema, str(tmp_path / name))
        yield read_stream_dir(spark, str(tmp_path / name), name)


def test_alarms_and_controls_do_not_depend_on_cuts(spark, tmp_path):
    base = os.path.join(data_root(), "sf0.001")
    for readings, limits in zip(_feed(spark, "sensor_readings", tmp_path, [0.2, 0.7]),
                                _feed(spark, "limit_log", tmp_path, [0.5, 0.6])):
        alarms = alarms_stream(readings, limits, str(tmp_path / "alarms"))
        judged = as_of_control_stream(readings.select("seq", "id", "vc"), limits.where("id IS NOT NULL"), "max_vc",
                                      str(tmp_path / "judged"), keys=["id"])
    assert spark_rows(alarms)[1] == duck_rows(duck(base), delivery.SENSOR_ALARMS_SQL, alarms.columns)
    whole = as_of_control(read_table(spark, base, "sensor_readings").select("seq", "id", "vc"),
                          read_table(spark, base, "limit_log").where("id IS NOT NULL"), "max_vc", keys=["id"])
    assert spark_rows(judged) == spark_rows(whole)


def test_visitors_do_not_depend_on_cuts(spark, tmp_path):
    base = os.path.join(data_root(), "sf0.001")
    for rows in _feed(spark, "user_behavior", tmp_path, [0.1, 0.6]):
        views = rows.where("behavior = 'pv'")
        running = running_visitors_stream(views, str(tmp_path / "running"))
        today = visitors_so_far_stream(views, str(tmp_path / "today"))
    assert spark_rows(running) == spark_rows(behavior.unique_visitor_running(spark, base))
    assert spark_rows(today)[1] == duck_rows(duck(base), delivery.VISITORS_TODAY_SQL, today.columns)
