"""Hand-worked cases of jobs over clicks, levels and user aggregates."""

import os

import pytest

from tidemark.jobs import adverts, sensors
from tidemark.operators.accumulators import UserAggregate, aggregate_by
from tidemark.sources.tables import SCHEMAS


@pytest.fixture
def table(spark, tmp_path):
    def write(name, rows):
        schema = SCHEMAS[name]
        full = [tuple(r.get(f) for f in schema.fieldNames()) for r in rows]
        spark.createDataFrame(full, schema).repartition(2).write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)
    return write


def test_clicks_within_a_minute_are_charged_once(spark, table, tmp_path):
    times = [(1, 0, "a"), (2, 40, "b"), (3, 60, "a"), (5, 130, "a"), (4, 100, "b"), (6, 130, "a")]
    folder = table("ad_click_log", [dict(seq=s, user_id=1, ad_id=7, province=p, ts=t) for s, t, p in times])
    got = adverts.ad_click_billing(spark, folder, output=str(tmp_path / "out")).collect()
    assert sorted(map(tuple, got)) == [("a", 7, 3, 1), ("b", 7, 0, 2)]
    refused = spark.read.parquet(os.path.join(tmp_path, "out", "refused"))
    assert sorted(r.seq for r in refused.collect()) == [2, 4, 6]


def test_purchases_are_credited_to_the_last_click(spark, table):
    table("ad_click_log", [dict(seq=s, user_id=1, ad_id=a, ts=t) for s, a, t in [(9, 1, 50), (3, 2, 50), (4, 3, 10)]])
    folder = table("user_behavior", [dict(seq=s, user_id=u, item_id=5, behavior="buy", ts=t) for s, u, t in [
        (1, 1, 50), (2, 1, 49), (3, 1, 9), (4, 1, 50 + 86_400), (5, 1, 51 + 86_400), (6, 2, 60)]])
    got = {r.seq: (r.ad_id, r.click_seq) for r in adverts.ad_attribution(spark, folder).collect()}
    assert got == {1: (2, 3), 2: (3, 4), 3: (None, None), 4: (2, 3), 5: (None, None), 6: (None, None)}


def test_levels_count_as_long_as_they_lasted(spark, table):
    folder = table("sensor_readings", [dict(seq=s, id="a", ts=t, vc=v) for s, t, v in [
        (1, 0, 10), (2, 1800, 99), (3, 1800, 20), (4, 5400, 30), (5, 2000, None)]] + [dict(seq=6, id="b", ts=5, vc=1)])
    got = sensors.sensor_time_average(spark, folder).collect()
    assert sorted(map(tuple, got)) == [("a", 0, 3600, 15.0), ("a", 3600, 1800, 20.0)]


class Longest(UserAggregate):
    """A text and a number for each key; keys whose rows are all null give nothing."""

    def create(self):
        return []

    def add(self, accumulator, row):
        return self.merge(accumulator, [row["word"]] if row["word"] is not None else [])

    def merge(self, accumulator, other):
        return sorted({*accumulator, *other}, key=lambda w: (-len(w), w))[:2]

    def finish(self, accumulator):
        return [(word, len(word)) for word in accumulator]


def test_user_aggregate(spark):
    rows = [("a", 1, "xx"), ("a", 1, "yyy"), ("a", 1, "x"), ("a", None, "z"), (None, 1, "w"), ("b", 1, None), ("a", 1, "yyy")]
    df = spark.createDataFrame(rows, "k STRING, n INT, word STRING").repartition(5)
    got = aggregate_by(df, ["k", "n"], Longest(), "longest STRING, size BIGINT").collect()
    assert sorted(map(tuple, got), key=str) == sorted(
        [("a", 1, "yyy", 3), ("a", 1, "xx", 2), ("a", None, "z", 1), (None, 1, "w", 1)], key=str)
    assert aggregate_by(df.limit(0), ["k"], Longest(), "longest STRING, size BIGINT").collect() == []
