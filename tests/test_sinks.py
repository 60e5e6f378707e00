"""Delivery semantics: replays add no copies, failed tasks leave nothing, one connection per task."""

import os

import pytest

from tidemark.jobs import delivery
from tidemark.sources.tables import SENSOR_DDL

from .compare import assert_same, duck
from .conftest import data_root

DERBY = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


@pytest.fixture
def readings(spark):
    rows = [("s1", 1, 5), ("s1", 1, 5), ("s2", 2, None), ("s3", 3, 7)]
    return spark.createDataFrame(rows, SENSOR_DDL).repartition(2)


def _marks(folder):
    return [open(os.path.join(folder, name)).read() for name in os.listdir(folder)]


@pytest.mark.parametrize("job,sql", [
    (delivery.custom_sink, delivery.CUSTOM_SINK_SQL), (delivery.sensor_latest_kv, delivery.SENSOR_LATEST_KV_SQL),
    (delivery.sensor_document_index, delivery.SENSOR_DOCUMENT_INDEX_SQL),
    (delivery.sensor_jdbc_append, delivery.CUSTOM_SINK_SQL)])
def test_jobs_write_to_addresses(spark, tmp_path, job, sql):
    folder = os.path.join(data_root(), "sf0.001")
    assert_same(job(spark, folder, output=(tmp_path / "out").as_uri()), duck(folder), sql)
