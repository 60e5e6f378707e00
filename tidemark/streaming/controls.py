"""Control values applied to a running stream.

Data and control values come in two feeds, each in order of ``seq`` but cut into
batches at different places.  A row is held back until the other feed has come
as far, so every row meets the control value of its own position.  Rows still
held when the input ends are judged by what is known then; a later run
judges them anew.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.joins import as_of_control
from ..plans.ordered import plan_buckets, running
from .current import CurrentTable
from .jobs import CHECKPOINT, _run

DATA, CONTROL = 0, 1


def _one_feed(data: DataFrame, control: DataFrame) -> DataFrame:
    """Both feeds in one; ``feed`` tells them apart, and each has its columns in a struct."""
    side = lambda df, tag: df.select(
        "seq", F.lit(tag).alias("feed"),
        *((F.struct(*own.columns) if own is df else F.lit(None).cast(own.select(F.struct(*own.columns)).schema[0].dataType))
          .alias(name) for name, own in (("data", data), ("control", control))))
    return side(data, DATA).unionByName(side(control, CONTROL))


def _in_order(data: DataFrame, control: DataFrame, output: str, judge, timeout_s: int | None) -> tuple[int, DataFrame | None]:
    """Call ``judge(rows, batch_id, since)`` with the rows of both feeds up to where both have come.

    ``since`` is where the rows before ended (null at first).  Returns the last batch and the rows still held.
    """
    both = _one_feed(data, control)
    spark = both.sparkSession
    reach = CurrentTable(spark, os.path.join(output, "reach"), "data BIGINT, control BIGINT", [])
    held = lambda batch_id: spark.read.schema(both.schema).parquet(os.path.join(output, "held", f"batch_id={batch_id}"))
    position = lambda batch_id: reach.read(batch_id).select(F.when(
        F.col("data").isNotNull() & F.col("control").isNotNull(), F.least("data", "control"))).first()

    def process(batch: DataFrame, batch_id: int) -> None:
        # Kept from the first look at them on, so that both feeds are read once.
        rows = (batch.unionByName(held(batch_id - 1)) if batch_id else batch).persist()
        try:
            came = rows.agg(*(F.max(F.when(F.col("feed") == tag, F.col("seq"))).alias(c)
                              for c, tag in (("data", DATA), ("control", CONTROL))))
            reach.write(reach.read(batch_id - 1).unionByName(came).agg(
                F.max("data").alias("data"), F.max("control").alias("control")), batch_id)
            since, now = position(batch_id - 1), position(batch_id)[0]
            ready = F.coalesce(F.col("seq") <= F.lit(now).cast("long"), F.lit(False))
            rows.where(~ready).write.mode("overwrite").parquet(os.path.join(output, "held", f"batch_id={batch_id}"))
            judge(rows.where(ready), batch_id, since and since[0])
        finally:
            rows.unpersist()

    _run(both.writeStream.foreachBatch(process).option("checkpointLocation", os.path.join(output, CHECKPOINT)), timeout_s)
    last = reach.last_batch()
    return last, (held(last) if last >= 0 else None)


def as_of_control_stream(data: DataFrame, control: DataFrame, value: str, output: str, name: str = "control",
                         keys: list[str] | None = None, timeout_s: int | None = None) -> DataFrame:
    """:func:`tidemark.operators.joins.as_of_control` for two streams.

    Gives each data row the control ``value`` of the latest control row with a
    smaller ``seq`` and the same ``keys``.  Only the latest control row of each key is
    kept between batches.  A run with the same ``output`` goes on where the last one ended.
    """
    spark, keys = data.sparkSession, keys or []
    control = control.select("seq", *keys, value)
    typed = lambda df: ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
    in_force = CurrentTable(spark, os.path.join(output, "in_force"), typed(control), keys)
    folder = os.path.join(output, "rows")
    schema = data.withColumn(name, F.lit(None).cast(control.schema[value].dataType)).schema

    def judged(rows: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
        controls = rows.where(F.col("feed") == CONTROL).select("control.*")
        return controls, as_of_control(rows.where(F.col("feed") == DATA).select("data.*"),
                                       in_force.read(batch_id).unionByName(controls), value, name, keys)

    def judge(rows: DataFrame, batch_id: int, since: int | None) -> None:
        controls, found = judged(rows, batch_id - 1)
        found.write.mode("overwrite").parquet(os.path.join(folder, f"batch_id={batch_id}"))
        latest = controls.groupBy(*keys).agg(F.max_by(F.struct(*controls.columns), "seq").alias("c"))
        in_force.write(latest.where("c IS NOT NULL").select("c.*"), batch_id)

    last, held = _in_order(data, control, output, judge, timeout_s)
    if held is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(folder).select(schema.names).unionByName(judged(held, last)[1])


ALARM_STATE = "id STRING, level INT, cap STRUCT<max_vc: INT>, start_seq BIGINT, peak INT"


@contextmanager
def _alarms(rows: DataFrame, known: DataFrame, since: int | None) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Alarms that ``rows`` start, end or raise, and the new state of each sensor they concern.

    ``known`` is the state before them.  Its row without ``id`` has the latest limit for all sensors.
    """
    readings = rows.where(F.col("feed") == DATA).select("data.*").where("vc IS NOT NULL")
    limits = rows.where(F.col("feed") == CONTROL).select("control.*")
    common = limits.where("id IS NULL")
    old = known.where("id IS NULL").select("cap").first()
    default = F.lit(None).cast("struct<max_vc: int>") if old is None else F.struct(
        F.lit(old.cap.max_vc).cast("int").alias("max_vc"))
    ids = readings.select("id").unionAll(limits.where("id IS NOT NULL").select("id"))
    if not common.isEmpty():
        ids = ids.unionAll(known.where("id IS NOT NULL").select("id"))
    ids = ids.distinct()

    def event(df: DataFrame, seq: Column, order: int, **given: Column) -> DataFrame:
        return df.select("id", seq.alias("seq"), F.lit(order).alias("turn"), *(
            given.get(c, F.lit(None)).cast(t).alias(c) for c, t in (
                ("level", "int"), ("cap", "struct<max_vc: int>"), ("start_seq", "long"), ("peak", "int"))))

    cap, seq = F.struct("max_vc"), F.col("seq")
    opening = ids.join(known, "id", "left").withColumn("cap", F.coalesce("cap", default))
    events = (event(opening, F.lit(since or 0).cast("long"), -1,
                    **{c: F.col(c) for c in ("level", "cap", "start_seq", "peak")})
              .unionAll(event(readings, seq, DATA, level=F.col("vc")))
              .unionAll(event(limits.where("id IS NOT NULL"), seq, CONTROL, cap=cap))
              # Limits for all sensors are few.
              .unionAll(event(ids.crossJoin(common.drop("id")), seq, CONTROL, cap=cap))).persist()
    ranges = plan_buckets(events, "seq")
    levels = running(events.withColumnsRenamed({"level": "new_level", "cap": "new_cap"}), ["id"], ["seq", "turn"],
                     {"level": ("last", F.col("new_level")), "cap": ("last", F.col("new_cap"))}, bucketing=ranges)
    levels = levels.drop("new_level", "new_cap").withColumn(
        "alarm", F.coalesce(F.col("level") > F.col("cap.max_vc"), F.lit(False))).persist()
    # Rows of one unbroken stretch in alarm have the same number of calm rows before them.
    calm = running(levels, ["id"], ["seq", "turn"], {"calm": ("count", F.when(~F.col("alarm"), 1))}, bucketing=ranges).persist()
    stretch = calm.withColumn("stretch", F.col("calm") - F.when(F.col("alarm"), 0).otherwise(1))
    in_alarm = lambda c: F.when(F.col("alarm"), c)
    alarms = stretch.groupBy("id", "stretch").agg(
        F.min(in_alarm(F.coalesce("start_seq", "seq"))).alias("start_seq"),
        F.min(F.when(~F.col("alarm"), F.col("seq"))).alias("end_seq"),
        F.max(in_alarm(F.greatest("level", "peak"))).alias("peak"), F.max("peak").alias("old_peak")
    ).where("start_seq IS NOT NULL").persist()
    now = calm.groupBy("id").agg(F.max_by(F.struct("level", "cap", "alarm", "calm"), F.struct("seq", "turn")).alias("s")).select(
        "id", "s.level", "s.cap", F.when(F.col("s.alarm"), F.col("s.calm")).alias("stretch"))
    now = now.join(alarms, ["id", "stretch"], "left").select("id", "level", "cap", "start_seq", "peak")
    latest = common.agg(F.max_by(cap, "seq").alias("cap")).where("cap IS NOT NULL").selectExpr(
        "CAST(NULL AS STRING) AS id", "CAST(NULL AS INT) AS level", "cap", "CAST(NULL AS BIGINT) AS start_seq",
        "CAST(NULL AS INT) AS peak")
    changed = alarms.where("end_seq IS NOT NULL OR old_peak IS NULL OR peak > old_peak")
    try:
        yield changed.select("id", "start_seq", "end_seq", "peak"), now.unionByName(latest)
    finally:
        for stored in (alarms, calm, levels, events):
            stored.unpersist()


def alarms_stream(readings: DataFrame, limits: DataFrame, output: str, timeout_s: int | None = None) -> DataFrame:
    """While a sensor's level is above the limit in force: one row per alarm, from its start on.

    ``readings`` is a stream with ``seq``, ``id`` and ``vc``, ``limits`` one with ``seq``, ``id`` (null: every
    sensor) and ``max_vc`` (null: no limit).  A new limit starts or ends alarms as a reading does.
    A sensor's state is its level, its limit and its open alarm.

    An alarm is published in ``output/alarms`` when it starts, when its peak rises and
    when it ends.  Returns the current rows: ``id``, ``start_seq``, ``end_seq`` (null: it lasts) and ``peak``.
    """
    spark = readings.sparkSession
    sensors = CurrentTable(spark, os.path.join(output, "sensors"), ALARM_STATE, ["id"])
    alarms = CurrentTable(spark, os.path.join(output, "alarms"), "id STRING, start_seq BIGINT, end_seq BIGINT, peak INT",
                          ["id", "start_seq"])

    def judge(rows: DataFrame, batch_id: int, since: int | None) -> None:
        with _alarms(rows, sensors.read(batch_id - 1), since) as (found, state):
            alarms.write(found, batch_id)
            sensors.write(state, batch_id)

    last, held = _in_order(readings.select("seq", "id", "vc"), limits.select("seq", "id", "max_vc"), output, judge, timeout_s)
    first = held.agg(F.min("seq")).first()[0] if held is not None else None
    if first is None:
        return alarms.read(last)
    # Replaced after each run, as rows held now may meet other limits later.
    at_end = os.path.join(output, "alarms_at_end")
    with _alarms(held, sensors.read(last), first - 1) as (found, _):
        found.write.mode("overwrite").parquet(at_end)
    return alarms.read(last, spark.read.schema(found.schema).parquet(at_end))
