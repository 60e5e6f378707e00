"""Tables stored as folders of part files, and lines from other systems."""

import os

import pytest

from tidemark.jobs import delivery, ingest, sensors
from tidemark.sources.ingest import parse_sensor_lines
from tidemark.sources.tables import read_table_stream

TABLES = ("sensor_lines", "sensor_messages", "sensor_readings", "word_lines")


@pytest.fixture(scope="module")
def both(spark, tmp_path_factory):
    """The same tables as single files and as folders of several part files."""
    files = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    folders = str(tmp_path_factory.mktemp("tables"))
    for name in TABLES:
        spark.read.parquet(f"{files}/{name}.parquet").repartition(3).write.parquet(
            f"{folders}/{name}.parquet")
    return files, folders


@pytest.mark.parametrize("job", [
    delivery.kafka_raw_source, delivery.streaming_word_count, delivery.sensor_topic_etl,
    delivery.sensor_count_upsert])
def test_stream_jobs_read_folders(spark, both, job):
    one, many = (sorted(map(repr, job(spark, base).collect())) for base in both)
    assert one and one == many


def test_files_that_arrive_between_two_runs(spark, tmp_path):
    rows = lambda a, b: spark.range(a, b).selectExpr("id AS seq", "concat('line ', id) AS line")
    table, out = str(tmp_path / "word_lines.parquet"), str(tmp_path / "out")

    def run():
        query = (read_table_stream(spark, str(tmp_path), "word_lines").writeStream.format("parquet")
                 .option("path", out).option("checkpointLocation", str(tmp_path / "state"))
                 .trigger(availableNow=True).start())
        query.awaitTermination(120)
        return sorted(r.seq for r in spark.read.parquet(out).collect())

    rows(0, 10).repartition(2).write.parquet(table)
    assert run() == list(range(10))
    rows(10, 15).write.mode("append").parquet(table)
    assert run() == list(range(15))


def test_line_ends_are_no_part_of_a_number(spark):
    lines = ["sensor_3,123,45\r", "sensor_3,123,45\n", "sensor_3,123\r,45", " sensor_3 ,123,45"]
    df = spark.createDataFrame([(x,) for x in lines], "line STRING")
    assert [r.valid for r in parse_sensor_lines(df).collect()] == [False, False, False, True]


def test_alerts_have_their_own_output(spark, both, tmp_path):
    out = str(tmp_path / "alerts")
    found = sensors.rising_alert(spark, both[0], output=out)
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, spark.read.parquet(out).collect()))
    assert found.columns == ["id", "alert_time"]


def test_export_keeps_spaces(spark, tmp_path):
    spark.createDataFrame([(1, "sensor_5 ,1,2")], "seq BIGINT, line STRING").write.parquet(
        str(tmp_path / "sensor_lines.parquet"))
    assert [r.id for r in ingest.sensor_csv_filter_export(spark, str(tmp_path)).collect()] == ["sensor_5 "]
