"""Round trips through the file sources and sinks."""

import os

from pyspark.sql import functions as F

from tidemark.sources import files
from tidemark.sources.tables import SENSOR_DDL


def test_text_round_trip(spark, tmp_path):
    lines = ["a b", "", "  x", "é ü 漢"]
    df = spark.createDataFrame([(line,) for line in lines], "line STRING")
    df.coalesce(1).write.text(str(tmp_path / "t"))
    got = [r.line for r in files.text_scan(spark, str(tmp_path / "t")).collect()]
    assert got == lines


def test_csv_round_trip(spark, tmp_path):
    rows = [("sensor_1", 1, 5), ("sensor_2", 2, None), ("sensor_10", -3, 7), (" sensor_5 ", 4, 1)]
    df = spark.createDataFrame(rows, SENSOR_DDL)
    files.csv_sink(df.coalesce(1), str(tmp_path / "c"), sep="|")
    text = open([os.path.join(tmp_path / "c", f) for f in os.listdir(tmp_path / "c")
                 if f.endswith(".csv")][0]).read()
    assert "sensor_1|1|5" in text
    back = files.csv_scan(spark, str(tmp_path / "c"), SENSOR_DDL, sep="|")
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows, key=lambda r: r)


def test_line_stream(spark, tmp_path):
    land = tmp_path / "land"
    land.mkdir()
    (land / "a.txt").write_text("x y\nz\n")
    stream = files.line_stream(spark, str(land))
    q = (stream.writeStream.format("parquet").option("path", str(tmp_path / "o"))
         .option("checkpointLocation", str(tmp_path / "ck")).trigger(availableNow=True).start())
    q.awaitTermination(120)
    assert sorted(r.line for r in spark.read.parquet(str(tmp_path / "o")).collect()) == [
        "x y", "z"]


def test_generated_readings_deterministic(spark):
    a = files.generate_readings(spark, 5000, sensors=50, partitions=3)
    b = files.generate_readings(spark, 5000, sensors=50, partitions=7)
    assert a.exceptAll(b).count() == 0
    stats = a.agg(F.countDistinct("id").alias("k"), F.min("vc").alias("lo"),
                  F.max("vc").alias("hi")).first()
    assert stats.k == 50 and stats.lo >= 0 and stats.hi <= 120
