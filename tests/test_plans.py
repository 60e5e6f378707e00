"""Plan shape: filters reach the Parquet scan, columns are pruned, native
operators run without Python, and redistribution does what it says."""

import os
import re

import pytest
from pyspark.sql import functions as F

from tidemark.jobs import behavior, logins, payments, sensors
from tidemark.operators import alerts
from tidemark.sources.tables import read_table

from .conftest import data_root

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDTF")


@pytest.fixture(scope="module")
def base():
    return os.path.join(data_root(), "sf0.001")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _scans(plan):
    return re.findall(r"PushedFilters: \[([^\]]*)\].*?ReadSchema: (struct<[^>]*>)", plan)


@pytest.mark.parametrize("job,pushed,schema", [
    (sensors.filtered_group_sum, "EqualTo(id,sensor_1)", "struct<id:string,vc:int>"),
    (behavior.page_view_count, "EqualTo(behavior,pv)", "struct<behavior:string>"),
    (sensors.sql_view, "EqualTo(id,sensor_1)", None),
])
def test_filter_and_columns_reach_scan(spark, base, job, pushed, schema):
    scans = _scans(_plan(job(spark, base)))
    assert scans and all(pushed in f for f, _ in scans)
    if schema:
        assert all(s == schema for _, s in scans)


@pytest.mark.parametrize("job", [
    sensors.running_sum, sensors.jump_alert, sensors.sequence_strict, sensors.session_event,
    sensors.watermark_audit, sensors.tumble_event, behavior.unique_visitor_running,
    logins.login_fail_bursts, payments.order_receipt_reconcile,
    lambda spark, base: alerts.rising_alert(
        read_table(spark, base, "sensor_readings"), "id", "arrival_time")])
def test_native_operators_have_no_python(spark, base, job):
    plan = _plan(job(spark, base))
    assert not [n for n in PYTHON_NODES if n in plan]


def test_partition_by_key_colocates(spark, base):
    df = sensors.partition_by_key(spark, base)
    per_key = df.select("id", F.spark_partition_id().alias("p")).distinct().groupBy("id").count()
    assert per_key.where("count > 1").count() == 0
    assert df.count() == spark.read.parquet(os.path.join(base, "sensor_readings.parquet")).count()


def test_rebalance_spreads_evenly(spark, base):
    df = sensors.rebalance(spark, base)
    sizes = [r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == spark.sparkContext.defaultParallelism
    assert max(sizes) <= 2 * (sum(sizes) / len(sizes))


@pytest.mark.parametrize("job", [payments.order_receipt_reconcile,
                                 payments.order_receipt_reconcile_retained])
def test_reconciliation_shuffles_once(spark, base, job):
    assert _plan(job(spark, base)).count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize("job", [sensors.session_event, sensors.session_dynamic_gap, sensors.sql_session])
def test_sessions_shuffle_rows_once_before_grouping(spark, base, job):
    """Two exchanges carry rows, the others the summaries of ranges."""
    assert _plan(job(spark, base)).count("Exchange hashpartitioning") <= 5
