"""Jobs whose results SQL cannot state exactly, checked another way."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tidemark.jobs import behavior, delivery
from tidemark.sources.ingest import parse_sensor_lines
from tidemark.sources.tables import read_table

from .conftest import data_root


def test_unique_visitors_approx_within_five_percent(spark):
    base = os.path.join(data_root(), "sf0.01")
    approx = behavior.unique_visitors_approx(spark, base)
    exact = (read_table(spark, base, "user_behavior").where(F.col("behavior") == "pv")
             .groupBy((F.col("ts") - F.pmod("ts", F.lit(3600))).alias("window_start"))
             .agg(F.countDistinct("user_id").alias("uv")))
    both = approx.join(exact, "window_start", "full_outer").collect()
    assert both
    for r in both:
        assert r.uv_estimate is not None and r.uv is not None
        assert abs(r.uv_estimate - r.uv) <= 0.05 * r.uv


def test_processing_time_stamp_is_wall_clock(spark):
    base = os.path.join(data_root(), "sf0.001")
    before = dt.datetime.now()
    rows = delivery.processing_time_stamp(spark, base).collect()
    after = dt.datetime.now()
    assert len(rows) == read_table(spark, base, "sensor_readings").count()
    stamps = {r.processing_time for r in rows}
    assert all(before - dt.timedelta(seconds=1) <= s <= after + dt.timedelta(seconds=1)
               for s in stamps)


def test_partition_map_matches_column_parser(spark):
    base = os.path.join(data_root(), "odd")
    mapped = delivery.partition_map(spark, base)
    parsed = (parse_sensor_lines(read_table(spark, base, "sensor_lines"))
              .where("valid").select("seq", "id", "ts", "vc"))
    got = mapped.select("seq", "id", "ts", "vc")
    assert got.exceptAll(parsed).count() == 0 and parsed.exceptAll(got).count() == 0
    tasks = mapped.select("partition_id", "attempt").distinct().collect()
    assert all(t.attempt == 0 for t in tasks)
