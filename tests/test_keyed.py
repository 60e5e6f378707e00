"""Per-key logic with typed state and timers, on tables and on streams cut in different ways."""

import datetime as dt
import os
import random
import tracemalloc

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.jobs import delivery
from tidemark.operators import keyed
from tidemark.operators.keyed import KeyedProcess, run_keyed
from tidemark.sources.tables import SCHEMAS, read_stream_dir, read_table
from tidemark.streaming import timers

from .compare import assert_same, duck, spark_rows
from .conftest import data_root

START = dt.datetime(2026, 3, 1)


def at(seconds):
    return START + dt.timedelta(seconds=seconds)


def readings(spark, rows):
    """Rows of (seq, id, vc, seconds of arrival)."""
    return spark.createDataFrame([(seq, key, 0, vc, at(t)) for seq, key, vc, t in rows], SCHEMAS["sensor_readings"])


HAND_WORKED = [(1, "a", 4, 0), (2, "a", None, 3), (3, "a", 9, 8), (4, "b", None, 8.5), (5, "a", 9, 9)]
# The timer moved to 8 s fires before the reading at 8 s.
REPORTS = [("a", at(8), 2, [4], 1), ("a", at(14), 2, [9, 9], 1), ("b", at(13.5), 1, [], 0)]


def test_silent_keys_of_a_table(spark):
    got = timers.silent_keys(readings(spark, HAND_WORKED).repartition(3), "id", "arrival_time").collect()
    assert sorted(map(tuple, got)) == REPORTS


def test_readings_reach_silent_keys_in_columns(spark, monkeypatch):
    """With the same reports as row by row, for sensors without a name and readings without a level, too."""
    table = readings(spark, [*HAND_WORKED, (6, None, None, 1), (7, None, 2**31 - 1, 2), (8, "", 0, 3), (9, "", 0, 3)])
    form = lambda df: [word for word in ("pandas", "row") if f", {word}, " in df._jdf.queryExecution().analyzed().toString().lower()]
    quick = timers.silent_keys(table, "id", "arrival_time")
    monkeypatch.setattr(keyed.SilentKeys, "many_rows", False)
    by_row = timers.silent_keys(table, "id", "arrival_time")
    assert form(quick) == ["pandas"] != form(by_row)
    got = quick.collect()
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, by_row.collect()), key=str)
    assert (None, at(7), 2, [2**31 - 1], 1) in got and ("", at(8), 2, [0, 0], 1) in got


def test_only_columns_that_pandas_keeps_exact():
    fields = lambda ddl: keyed._column_fields(T.StructType.fromDDL(ddl), "id", "t_us")
    assert fields("id STRING, seq BIGINT, vc INT, t_us BIGINT, t TIMESTAMP") == ["id", "seq", "vc", "t_us"]
    assert fields("id STRING, seq BIGINT, vc BIGINT, t_us BIGINT") is None
    assert fields("id BIGINT, seq BIGINT, vc INT, t_us BIGINT") is None


@pytest.mark.parametrize("cuts", [[5], [1, 2, 3, 4, 5], [2, 3]])
def test_restarted_stream_keeps_state_and_timers(spark, tmp_path, cuts):
    """A run for each part of the input; the last one also ends it."""
    feed, output = str(tmp_path / "feed"), str(tmp_path / "out")
    cuts = sorted({*cuts, len(HAND_WORKED)})
    for start, end in zip([0, *cuts], cuts):
        readings(spark, HAND_WORKED[start:end]).coalesce(1).write.mode("append").parquet(feed)
        got = timers.run_to_end(
            read_stream_dir(spark, feed, "sensor_readings"), "arrival_time", "1 second",
            lambda rows: timers.silent_keys(rows, "id", "arrival_time"), output, finish=end == cuts[-1])
    assert sorted(map(tuple, got.collect())) == REPORTS


def test_stream_cut_by_files_equals_table(spark, tmp_path):
    table = read_table(spark, os.path.join(data_root(), "sf0.001"), "sensor_readings").where("seq % 3 = 0")
    feed = str(tmp_path / "feed")
    parts = table.orderBy("seq").collect()
    for i in range(4):
        part = parts[len(parts) * i // 4: len(parts) * (i + 1) // 4]
        spark.createDataFrame(part, table.schema).coalesce(1).write.mode("append").parquet(feed)
    got = timers.run_to_end(
        read_stream_dir(spark, feed, "sensor_readings", max_files_per_trigger=1), "arrival_time", "1 second",
        lambda rows: timers.silent_keys(rows, "id", "arrival_time"), str(tmp_path / "out"))
    want = timers.silent_keys(table, "id", "arrival_time")
    assert spark_rows(got) == spark_rows(want)
    assert got.agg(F.sum("cnt")).first()[0] == len(parts)


def test_job_matches_sql(spark):
    folder = os.path.join(data_root(), "odd")
    assert assert_same(delivery.keyed_process_stream(spark, folder), duck(folder), delivery.KEYED_PROCESS_STREAM_SQL)


class Texts(KeyedProcess):
    """State of other types than numbers, taken away again by a timer."""

    value_type, item_type, mapping_types = "STRING", "STRUCT<n: INT, s: STRING>", ("STRING", "ARRAY<INT>")

    def process(self, key, row, state):
        out = [(key, state.value, len(state.items), sorted(state.mapping))]
        state.value = f"{state.value or ''}{row.vc}"
        state.items.append((row.vc, "x"))
        state.mapping[str(row.vc)] = [row.vc, row.vc]
        state.register_timer(row.t_us + 100)
        state.delete_timer(row.t_us - 10)
        return out

    def on_timer(self, key, due, state):
        state.value, state.items, state.mapping = None, [], {}
        return [(key, f"timer {due}", 0, [])]


def test_other_types_of_state(spark):
    rows = spark.createDataFrame([(1, 7, 5, 0), (2, 7, 6, 50), (3, 7, 8, 110), (4, 8, 1, 3)],
                                 "seq long, k long, vc int, t_us long")
    got = run_keyed(rows, "k", Texts(), "t_us", "k long, value string, items int, keys array<string>", ["seq", "vc", "t_us"])
    assert sorted([tuple(r) for r in got.collect()], key=str) == [
        (7, "5", 1, ["5"]), (7, "timer 100", 0, []), (7, "timer 150", 0, []), (7, "timer 210", 0, []),
        (7, None, 0, []), (7, None, 0, []), (8, "timer 103", 0, []), (8, None, 0, [])]


class CountRows(KeyedProcess):
    """Counts rows, and those that come before an earlier one."""

    value_type, item_type, mapping_types, timed = "STRUCT<n: BIGINT, seq: BIGINT, wrong: BIGINT>", None, None, False

    def process(self, key, row, state):
        n, seq, wrong = state.value or (0, -1, 0)
        state.value = (n + 1, row.seq, wrong + (row.seq < seq))
        return []


class _Value:
    value = None

    def get(self):
        return self.value

    def update(self, value):
        self.value = value


def test_many_rows_of_a_key_in_one_batch_take_little_memory():
    order = list(range(120_000))
    random.Random(3).shuffle(order)
    reading, count = Row("id", "seq", "t_us"), CountRows()
    runner = keyed._Runner(count, "t_us", [], True)
    runner.value, runner.items, runner.mapping, runner.timers = _Value(), None, None, None
    runner.value.update((None,))
    tracemalloc.start()
    try:
        assert list(runner.handleInputRows(("a",), (reading("a", i, START + dt.timedelta(seconds=i)) for i in order), None)) == []
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert runner.value.get()[0] == (120_000, 119_999, 0)
    assert peak < 30_000_000
